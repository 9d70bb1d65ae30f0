"""An MLlib random forest, used as a nonlinear baseline for the linear classifiers."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame

from featuresweep.functions.expressions import columns_to_array
from featuresweep.operators.sizing import ensure_min_partitions
from featuresweep.operators.splitting import DEFAULT_SEED
from featuresweep.scratch import checkpoint_to_scratch


def _assemble_features(features: Sequence[str]) -> Column:
    return array_to_vector(columns_to_array(features)).alias("features")


@dataclass(frozen=True)
class ForestModel:
    """A trained random forest and its input feature names."""

    features: Sequence[str]
    trees: RandomForestClassificationModel

    @classmethod
    def fit(
        cls,
        examples: DataFrame,
        features: Sequence[str],
        n_trees: int = 20,
        max_depth: int = 10,
        seed: int = DEFAULT_SEED,
    ) -> ForestModel:
        """Train on all ``examples``, which must contain both labels.

        Bootstrap sampling depends on row order within a partition, so checkpointing keeps task retries deterministic.
        """
        train_df = checkpoint_to_scratch(
            ensure_min_partitions(
                examples.select("label", _assemble_features(features))
            )
        )
        return cls(
            features,
            RandomForestClassifier(numTrees=n_trees, maxDepth=max_depth, seed=seed).fit(
                train_df
            ),
        )

    def score(self, examples: DataFrame, *keep_cols: str) -> DataFrame:
        """Return ``keep_cols`` and ``score``, the leaf probability of label 1 averaged over the trees."""
        scored_df = self.trees.transform(
            examples.select(*keep_cols, _assemble_features(self.features))
        )
        return scored_df.select(
            *keep_cols, vector_to_array("probability")[1].alias("score")
        )
