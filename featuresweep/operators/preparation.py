"""Preprocessing that encodes, scales and labels valid records using statistics fitted on training data."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

from featuresweep.datasets import Dataset
from featuresweep.functions.expressions import text_columns
from featuresweep.operators.labels import LabelMapping
from featuresweep.operators.scaling import (
    rescale_large_rows,
    normalize_rows,
    scale_to_unit_deviation,
    scale_to_unit_range,
)
from featuresweep.operators.summary import FeatureSummary, Summary


@dataclass(frozen=True)
class Recipe:
    """Optional row normalisation followed by optional column scaling."""

    norm: str | None
    scale: Callable[[DataFrame, Mapping[str, FeatureSummary]], DataFrame] | None

    def normalized(self, records: DataFrame, dataset: Dataset) -> DataFrame:
        """Apply any row normalisation before scaling and selection. Unlike scaling, it affects chi-square scores."""
        features = dataset.features(records)
        if self.norm and text_columns(records, features):
            raise ValueError(
                f"Normalising rows by {self.norm!r} needs numeric features only"
            )
        return normalize_rows(records, features, self.norm) if self.norm else records


RECIPES = {
    "standard": Recipe(None, scale_to_unit_deviation),
    "minmax": Recipe(None, scale_to_unit_range),
    "l1": Recipe("l1", None),
    "linf": Recipe("linf", None),
    "l1_scaled": Recipe("l1", scale_to_unit_deviation),
    "linf_scaled": Recipe("linf", scale_to_unit_deviation),
}


def get_recipe(name: str) -> Recipe:
    """Look up a recipe in ``RECIPES``, raising ``ValueError`` if the name is unknown."""
    if name not in RECIPES:
        raise ValueError(f"Unknown recipe {name!r}; choose from {list(RECIPES)}")
    return RECIPES[name]


@dataclass(frozen=True)
class FittedRecipe:
    """A recipe fitted on training data. Features remain named columns to allow column pruning."""

    dataset: Dataset
    recipe: str
    summary: Summary

    @classmethod
    def fit(
        cls, records: DataFrame, dataset: Dataset, recipe: str | None = None
    ) -> FittedRecipe:
        """Fit on valid records in a single scan. ``recipe`` defaults to the dataset's recipe."""
        recipe = recipe or dataset.recipe
        return cls(
            dataset,
            recipe,
            Summary.of(get_recipe(recipe).normalized(records, dataset), dataset),
        )

    @property
    def features(self) -> tuple[str, ...]:
        """The feature names, in column order."""
        return tuple(self.summary.features)

    @property
    def labels(self) -> LabelMapping:
        """The class-to-label mapping."""
        return LabelMapping(self.dataset, self.summary.class_rows)

    @property
    def saw_both_classes(self) -> bool:
        """Whether the training data contains both classes, as required to fit a classifier."""
        return all(self.summary.class_rows)

    def apply(self, records: DataFrame, with_unit: bool = False) -> DataFrame:
        """Preprocess valid records, adding ``label`` if the target column is present. Other columns pass through.

        Values at scoring time can be far larger than those seen in training. ``with_unit`` expresses
        features as multiples of a per-row scale factor, ``UNIT_COLUMN``, which margins are then multiplied by.
        """
        recipe = get_recipe(self.recipe)
        examples = self.summary.dictionary.encode(records)
        if recipe.norm:
            examples = normalize_rows(examples, self.features, recipe.norm)
        if with_unit:
            is_unbounded = recipe.scale is scale_to_unit_deviation
            examples = rescale_large_rows(
                examples, self.summary.features if is_unbounded else {}
            )
        if recipe.scale:
            examples = recipe.scale(examples, self.summary.features)
        if self.dataset.target in examples.columns:
            examples = examples.withColumn("label", self.labels.label())
        return examples
