"""Split raw lines that have no key into training and test files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if

from featuresweep.operators.splitting import (
    DEFAULT_SEED,
    TEST,
    TRAIN,
    TRAIN_FRACTION,
    split_randomly,
)
from featuresweep.scratch import checkpoint_to_scratch
from featuresweep.sources.lines import is_blank


def split_lines(
    lines: DataFrame,
    output: str,
    seed: int = DEFAULT_SEED,
    train_fraction: float = TRAIN_FRACTION,
) -> DataFrame:
    """Write non-blank lines to ``<output>/split/side=train`` and ``side=test``, without headers.

    Returns each ``line`` with its ``side``. The random split is checkpointed so the result matches the files.
    """
    split_df = checkpoint_to_scratch(
        split_randomly(lines.filter(~is_blank()).select("line"), seed, train_fraction)
    )
    split_df.write.partitionBy("side").text(f"{output}/split")
    return split_df


def count_lines_per_split(split_df: DataFrame) -> DataFrame:
    """Count occurrences of each distinct line per split. Lines present in both splits inflate test scores."""
    split_counts = (
        count_if(col("side") == split).alias(f"n_{split}") for split in (TRAIN, TEST)
    )
    return split_df.groupBy("line").agg(count("*").alias("n_copies"), *split_counts)
