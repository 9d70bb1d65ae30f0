"""Multinomial naive Bayes, fitted from per-label sums that can be reused for any feature subset."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from featuresweep.functions.expressions import create_small_df
from featuresweep.models.linear import NB, LinearModel
from featuresweep.operators.cells import unpivot_features
from featuresweep.operators.preparation import FittedRecipe

SMOOTHING = 1.0
PARAMETERS_SCHEMA = "label double, feature string, log_prior double, log_theta double"


@dataclass(frozen=True)
class NaiveBayes:
    """Sufficient statistics: row counts and per-feature sums, stored as pairs for labels 0 and 1."""

    label_rows: Sequence[int]
    label_sums: Mapping[str, Sequence[float]]
    negative_features: frozenset[str] = frozenset()

    @classmethod
    def fit(cls, examples: DataFrame, features: Sequence[str]) -> NaiveBayes:
        """Aggregate per-label counts and feature sums in a single scan."""
        unpivoted_df = unpivot_features(examples, features, "label")
        stats_df = unpivoted_df.groupBy("label", "position").agg(
            count("*"), F.sum("value"), F.min("value")
        )
        row_counts = [0, 0]
        sums = {name: [0.0, 0.0] for name in features}
        negative_features = set()
        for label, position, n_rows, total, min_value in stats_df.collect():
            row_counts[int(label)] = n_rows
            sums[features[position]][int(label)] = total
            if min_value < 0:
                negative_features.add(features[position])
        return cls(row_counts, sums, frozenset(negative_features))

    @classmethod
    def from_preparation(cls, fitted_recipe: FittedRecipe) -> NaiveBayes:
        """Build the model from a fitted ``standard`` recipe's statistics, without rescanning the data."""
        if fitted_recipe.recipe != "standard":
            raise ValueError(
                f"Sums under recipe {fitted_recipe.recipe!r} need a scan; use NaiveBayes.fit"
            )
        by_label = fitted_recipe.labels.by_label
        feature_stats = fitted_recipe.summary.features
        sums = {
            name: by_label(stats.scaled_class_sums)
            for name, stats in feature_stats.items()
        }
        negative_features = frozenset(
            name
            for name, stats in feature_stats.items()
            if stats.low < 0 and stats.deviation
        )
        return cls(by_label(fitted_recipe.summary.class_rows), sums, negative_features)

    @classmethod
    def of_training(
        cls, fitted_recipe: FittedRecipe, examples: DataFrame
    ) -> NaiveBayes:
        """Fit on the same examples that ``fitted_recipe`` was fitted on, scanning them only if needed."""
        if fitted_recipe.recipe == "standard":
            return cls.from_preparation(fitted_recipe)
        return cls.fit(examples, fitted_recipe.features)

    @property
    def labels(self) -> list[int]:
        """The labels present in the training data."""
        return [label for label, n_rows in enumerate(self.label_rows) if n_rows]

    def log_prior(self, label: int) -> float:
        """Return the smoothed log prior probability of ``label``."""
        return math.log(
            (self.label_rows[label] + SMOOTHING)
            / (sum(self.label_rows) + SMOOTHING * len(self.labels))
        )

    def log_theta(self, label: int, subset: Sequence[str]) -> dict[str, float]:
        """Return each feature's smoothed log probability given ``label``, normalised over ``subset``."""
        if negative_features := self.negative_features.intersection(subset):
            raise ValueError(
                f"Naive Bayes needs non-negative features; rescale {sorted(negative_features)}"
            )
        smoothed = {name: self.label_sums[name][label] + SMOOTHING for name in subset}
        total = math.fsum(smoothed.values())
        return {name: math.log(value / total) for name, value in smoothed.items()}

    def model(self, subset: Sequence[str]) -> LinearModel:
        """Return the linear classifier for ``subset``. Its margin is the log-odds of label 1."""
        log_theta_0 = self.log_theta(0, subset)
        log_theta_1 = self.log_theta(1, subset)
        return LinearModel(
            NB,
            {name: log_theta_1[name] - log_theta_0[name] for name in subset},
            self.log_prior(1) - self.log_prior(0),
        )

    def parameters(self, spark: SparkSession) -> DataFrame:
        """Return the model parameters, with one row per observed label and feature."""
        rows = [
            (float(label), name, self.log_prior(label), log_theta)
            for label in self.labels
            for name, log_theta in self.log_theta(label, list(self.label_sums)).items()
        ]
        return create_small_df(spark, rows, PARAMETERS_SCHEMA)
