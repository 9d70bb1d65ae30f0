"""Reproducible train/test splits. Split sizes are approximate and sampling is not stratified."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, conv, lit, md5, rand, substring, when

from featuresweep.functions.expressions import quoted

TRAIN = "train"
TEST = "test"
DEFAULT_SEED = 11
TRAIN_FRACTION = 0.6


def _validate_fraction(train_fraction: float) -> float:
    if not 0 < train_fraction < 1:
        raise ValueError(
            f"The training share must lie strictly between 0 and 1, not {train_fraction}"
        )
    return train_fraction


def _hash_key(key: str, seed: int) -> Column:
    return md5(concat(lit(f"{seed}:"), col(key).cast("string")))


def fold_by_key(key: str, n_folds: int, seed: int = DEFAULT_SEED) -> Column:
    """Return a record's 0-based fold: the first 32 bits of the MD5 of ``<seed>:<key>``, modulo ``n_folds``."""
    return conv(substring(_hash_key(key, seed), 1, 8), 16, 10).cast("long") % n_folds


def assign_split_by_key(
    key: str, seed: int = DEFAULT_SEED, train_fraction: float = TRAIN_FRACTION
) -> Column:
    """Assign each record to train or test, independently of other rows and of partitioning.

    A record goes to train if the first 32 bits of the MD5 of ``<seed>:<key>`` are below ``train_fraction * 2**32``.
    Hex strings sort in numeric order, so the digest is compared without conversion.
    """
    threshold = min(math.ceil(_validate_fraction(train_fraction) * 2**32), 2**32 - 1)
    return when(_hash_key(key, seed) < f"{threshold:08x}", TRAIN).otherwise(TEST)


def split_by_key(
    records: DataFrame,
    key: str,
    seed: int = DEFAULT_SEED,
    train_fraction: float = TRAIN_FRACTION,
) -> DataFrame:
    """Add a train/test ``side`` column based on a hash of ``key``."""
    return records.withColumn("side", assign_split_by_key(key, seed, train_fraction))


def split_randomly(
    records: DataFrame, seed: int = DEFAULT_SEED, train_fraction: float = TRAIN_FRACTION
) -> DataFrame:
    """Add a random train/test ``side`` column to records without a key. Duplicates are assigned independently.

    Each partition is sorted first, so task retries and reruns over the same partitions
    produce the same assignments. No shuffle is required.
    """
    split = when(rand(seed) < _validate_fraction(train_fraction), TRAIN).otherwise(TEST)
    return records.sortWithinPartitions(*map(quoted, records.columns)).withColumn(
        "side", split
    )
