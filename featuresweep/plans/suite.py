"""The main job: run experiments on raw files and descriptors, and write the results table and text reports."""

from __future__ import annotations

import time
from collections.abc import Iterator, Sequence
from contextlib import ExitStack, contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from featuresweep.operators.validation import filter_valid_records
from featuresweep.plans.experiment import Experiment
from featuresweep.plans.loading import REJECT_COLUMNS, with_rejection_reason
from featuresweep.plans.sweep import run_sweep
from featuresweep.scratch import staged
from featuresweep.session import run_concurrently
from featuresweep.sinks.reports import render_blocks, get_report_store
from featuresweep.sinks.results import get_results_table
from featuresweep.sinks.tables import quarantine
from featuresweep.sources.deliveries import RawSource


def run_suite(
    spark: SparkSession,
    sources: Sequence[RawSource],
    experiments: Sequence[Experiment],
    output: str,
    run_id: int | None = None,
) -> DataFrame:
    """Run ``experiments`` and return one row per experiment, model and k, as ``run_sweep`` does.

    Under ``output``, appends the rows to ``results``, one block per experiment to each model's
    report in ``reports``, and invalid lines to ``quarantine``. Existing data is left unchanged.
    """
    required_inputs = _sets_to_read(sources, experiments)
    with ExitStack() as stack:
        staging_contexts = (
            _stage_parsed_records(spark, source, sets, output)
            for source, sets in required_inputs
        )
        dfs = run_concurrently(
            spark,
            *(partial(stack.enter_context, context) for context in staging_contexts),
        )
        results = run_sweep(
            {source.dataset.name: df for (source, _), df in zip(required_inputs, dfs)},
            experiments,
        )
    run_concurrently(
        spark,
        lambda: append_results(results, output, run_id),
        lambda: get_report_store(spark, output).append(
            render_blocks(results, "experiment_no"), "experiment_no"
        ),
    )
    return results


def append_results(
    results: DataFrame, output: str, run_id: int | None = None, attempt: int = 1
) -> DataFrame:
    """Append sweep results to the results table and return the stored rows.

    ``run_id`` defaults to the current time in microseconds.
    """
    run_id = time.time_ns() // 1000 if run_id is None else run_id
    table = get_results_table(results.sparkSession, output)
    output_df = results.withColumns(
        {"run_id": lit(run_id), "attempt": lit(attempt), "n_rows": col("n_test")}
    )
    # With one row per requested model, each append is small enough to coalesce into a single file.
    return table.read([table.append(output_df.coalesce(1))])


def _sets_to_read(
    sources: Sequence[RawSource], experiments: Sequence[Experiment]
) -> list[tuple[RawSource, list[str]]]:
    sources_by_dataset = {source.dataset.name: source for source in sources}
    sets_by_dataset: dict[str, set[str]] = {}
    for experiment in experiments:
        name = experiment.dataset.name
        if name not in sources_by_dataset:
            raise ValueError(f"No input is given for data set {name!r}")
        sources_by_dataset[name].require_sets(experiment.sets)
        sets_by_dataset.setdefault(name, set()).update(experiment.sets)
    return [
        (sources_by_dataset[name], sorted(set_names))
        for name, set_names in sets_by_dataset.items()
    ]


@contextmanager
def _stage_parsed_records(
    spark: SparkSession, delivery: RawSource, sets: Sequence[str], output: str
) -> Iterator[DataFrame]:
    """Quarantine invalid lines and yield the valid records, staged as Parquet so later scans skip text parsing."""
    with staged(
        with_rejection_reason(delivery.scan(spark, sets), delivery.dataset)
    ) as validated_df:
        quarantine(
            validated_df.filter("reason IS NOT NULL").select(*REJECT_COLUMNS), output
        )
        yield filter_valid_records(
            validated_df.drop("file_name", "line", "reason"), delivery.dataset
        )
