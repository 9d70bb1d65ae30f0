"""JSON configuration for the CLI: input locations and the experiments to run."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from pathlib import Path

from featuresweep.datasets import DATASETS, Dataset, dataset_from_json
from featuresweep.plans.experiment import (
    STANDARD_SUITE,
    Experiment,
    feature_count_range,
)
from featuresweep.sources.deliveries import CsvSource


@dataclass(frozen=True)
class Config:
    """Input sources by dataset name, and the experiments to run. See ``examples/suite.json`` for the format."""

    deliveries: Mapping[str, CsvSource]
    experiments: Sequence[Experiment]

    @classmethod
    def read(cls, path: str) -> Config:
        """Read and validate a config file, raising ``ValueError`` if it is invalid.

        ``experiments`` defaults to the standard suite, filtered to the datasets listed in ``inputs``.
        """
        raw_config = json.loads(Path(path).read_text(encoding="utf-8"))
        try:
            custom_datasets = [
                dataset_from_json(fields) for fields in raw_config.get("datasets", [])
            ]
            datasets = DATASETS | {dataset.name: dataset for dataset in custom_datasets}
            inputs = {
                name: CsvSource(_lookup_dataset(datasets, name), **paths)
                for name, paths in raw_config["inputs"].items()
            }
            experiments = [
                _build_experiment(datasets, **fields)
                for fields in raw_config.get("experiments", [])
            ]
        except (KeyError, TypeError) as error:
            raise ValueError(
                f"{path} has a missing or unknown field: {error}"
            ) from error
        for source in inputs.values():
            source.require_sets(list(source.files))
        return cls(
            inputs,
            experiments
            or [exp for exp in STANDARD_SUITE if exp.dataset.name in inputs],
        )

    def delivery(self, dataset: str) -> CsvSource:
        """Return the input source for a dataset."""
        return _lookup_dataset(self.deliveries, dataset)


def _lookup_dataset(by_dataset: Mapping, name: str):
    if name not in by_dataset:
        raise ValueError(f"Unknown data set {name!r}; choose from {list(by_dataset)}")
    return by_dataset[name]


def _build_experiment(
    datasets: Mapping[str, Dataset],
    dataset: str,
    k_from: int = 2,
    k_to: int = 4,
    k_step: int = 1,
    with_chi: bool = True,
    **options,
) -> Experiment:
    feature_counts = feature_count_range(k_from, k_to, k_step)
    return Experiment(
        _lookup_dataset(datasets, dataset),
        ks=feature_counts if with_chi else None,
        **options,
    )
