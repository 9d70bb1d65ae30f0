"""Size-balanced sharding by range partitioning on sampled split points, using only DataFrame operations."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Sequence
from itertools import accumulate, pairwise

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    count,
    explode,
    get,
    greatest,
    lit,
    octet_length,
    row_number,
    struct,
    when,
    xxhash64,
)

from featuresweep.functions.expressions import nested_literal
from featuresweep.llm.columns import (
    deterministic_uniform,
    unique_column_name,
    text_or_empty,
)
from featuresweep.llm.tables import join_skewed, add_row_number_per_key
from featuresweep.scratch import checkpoint_to_scratch

Key = tuple[int, int]
INT64_MIN = -(1 << 63)
SAMPLES_PER_SPLIT = 4
SPLITS_PER_TASK = 4
BOUNDARY_SPLITS = 1 << 16
MIN_TASK_ROWS = 200
SALT_THRESHOLD = 8


def text_size() -> Column:
    """Return a document's size in a shard: the UTF-8 bytes of its text plus one terminator byte."""
    return octet_length(text_or_empty()).cast("long") + 1


def _lookup(values: Sequence[float], index: Column | str, element_type: str) -> Column:
    return get(nested_literal(list(values), f"array<{element_type}>"), index)


def _range_index(key: Column, boundaries: Sequence[Key]) -> Column:
    """Count the ascending ``boundaries`` at or below ``key`` using binary search."""
    boundary_array = nested_literal(
        [{"group": group, "tie": tiebreaker} for group, tiebreaker in boundaries],
        "array<struct<group: long, tie: long>>",
    )
    steps = lit([1 << power for power in range(len(boundaries).bit_length(), -1, -1)])
    return aggregate(
        steps,
        lit(0),
        lambda index, step: when(
            key >= get(boundary_array, index + step - 1), index + step
        ).otherwise(index),
    )


def _collect_range_stats(keyed: DataFrame, boundaries: Sequence[Key]) -> list[Row]:
    """Collect the ``first`` and ``last`` key and exact ``bytes`` and ``rows`` of each non-empty range, in key order."""
    aggregations = F.min("key"), F.max("key"), F.sum("size"), count("*")
    ranges = keyed.groupBy(_range_index(col("key"), boundaries)).agg(*aggregations)
    return sorted(ranges.toDF("number", "first", "last", "bytes", "rows").collect())


def _compute_split_counts(
    ranges: Sequence[Row], n_shards: int, n_tasks: int, tolerance: float
) -> list[int]:
    """Return the number of subranges to split each range into, or 0 if it is not oversized."""
    total_bytes = sum(key_range.bytes for key_range in ranges)
    total_rows = sum(key_range.rows for key_range in ranges)
    splits_per_boundary = min(max(BOUNDARY_SPLITS // n_shards, 2), 64)
    split_counts = []
    for key_range, end in zip(
        ranges, accumulate(key_range.bytes for key_range in ranges)
    ):
        task_load = min(
            n_tasks * max(key_range.bytes / total_bytes, key_range.rows / total_rows),
            key_range.rows / MIN_TASK_ROWS,
        )
        n_shard_boundaries = (end * n_shards - 1) // total_bytes - (
            end - key_range.bytes
        ) * n_shards // total_bytes
        task_splits = math.ceil(SPLITS_PER_TASK * task_load) if task_load > 1 else 0
        boundary_splits = (
            splits_per_boundary * n_shard_boundaries
            if key_range.bytes * n_shards > tolerance * total_bytes
            else 0
        )
        split_counts.append(max(task_splits, boundary_splits))
    return split_counts


def _sample_split_points(
    keyed: DataFrame, ranges: Sequence[Row], split_counts: Sequence[int], seed: int
) -> set[Key]:
    """Choose new boundaries from the quantiles of a size-weighted sample of each oversized range.

    In a range with several groups, boundaries fall between groups, and a group that spans a whole
    quantile gets its own range. A group is only split when it is alone in its range.
    """
    range_id = _range_index(
        col("key"), [tuple(key_range.first) for key_range in ranges[1:]]
    )
    sample_rates = [
        SAMPLES_PER_SPLIT * n_splits / key_range.bytes
        for key_range, n_splits in zip(ranges, split_counts)
    ]
    is_sampled = deterministic_uniform(seed, "key") < col("size") * _lookup(
        sample_rates, "number", "double"
    )
    samples = defaultdict(list)
    for row in (
        keyed.withColumn("number", range_id)
        .filter(is_sampled)
        .select("number", "key")
        .distinct()
        .collect()
    ):
        samples[row.number].append(tuple(row.key))

    boundaries: set[Key] = set()
    for index, key_range in enumerate(ranges):
        if split_counts[index]:
            quantiles = [
                *sorted(samples[index])[SAMPLES_PER_SPLIT - 1 :: SAMPLES_PER_SPLIT],
                tuple(key_range.last),
            ]
            if key_range.first.group == key_range.last.group:
                boundaries.update(quantiles)
            else:
                groups = [group for group, _ in quantiles]
                hot_group_ends = [
                    group + 1
                    for group, next_group in pairwise(groups)
                    if group == next_group < groups[-1]
                ]
                boundaries.update(
                    (group, INT64_MIN) for group in groups + hot_group_ends
                )
    return boundaries


def _partition_key_ranges(
    key_sizes: DataFrame, n_shards: int, tolerance: float, seed: int
) -> tuple[list[Row], bool]:
    """Split oversized ranges as far as the keys allow. Return the range stats and whether any hot keys remain."""
    keyed = checkpoint_to_scratch(key_sizes.toDF("key", "size"))
    n_tasks = int(keyed.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranges = _collect_range_stats(keyed, [])
    while True:
        split_plan = list(
            zip(ranges, _compute_split_counts(ranges, n_shards, n_tasks, tolerance))
        )
        split_counts = [
            n_splits if key_range.first != key_range.last else 0
            for key_range, n_splits in split_plan
        ]
        if not any(split_counts):
            return ranges, any(
                n_splits and key_range.rows > SALT_THRESHOLD
                for key_range, n_splits in split_plan
            )
        boundaries = _sample_split_points(
            keyed, ranges, split_counts, seed + len(ranges)
        ).union(tuple(key_range.first) for key_range in ranges)
        ranges = _collect_range_stats(keyed, sorted(boundaries))


def _salt_hot_keys(df: DataFrame, key_col: str) -> DataFrame:
    """Salt keys shared by more than ``SALT_THRESHOLD`` rows, giving each row its own key within the same group."""
    hot_keys = checkpoint_to_scratch(
        df.groupBy(key_col)
        .count()
        .filter(col("count") > SALT_THRESHOLD)
        .select(key_col)
    )
    salt_col = unique_column_name(df, "number")
    hot_rows = add_row_number_per_key(
        join_skewed(df, hot_keys, key_col, "semi"), key_col, salt_col
    )
    salted = hot_rows.withColumn(
        key_col, col(key_col).withField("tie", xxhash64(key_col, salt_col))
    ).drop(salt_col)
    return join_skewed(df, hot_keys, key_col, "anti").unionByName(
        checkpoint_to_scratch(salted)
    )


def assign_shards(
    docs: DataFrame,
    n_shards: int,
    size: Column | None = None,
    group: Column | None = None,
    tolerance: float = 0.005,
    seed: int = 11,
) -> DataFrame:
    """Assign each row a size-balanced ``shard`` and a consecutive ``slot`` within it, both zero-based.

    Rows are ordered by a seeded hash of ``group`` (the text by default), then by a hash of ``doc_id``. Key
    ranges are split at sampled quantiles and measured exactly. A range is oversized, and is split again, if
    it exceeds one task's share, or if it contains a shard boundary and exceeds ``tolerance`` of a shard.
    Each shard therefore deviates from the mean ``size`` (:func:`text_size` by default) by at most that
    tolerance or the largest row. A group stays in one shard unless it is itself oversized. Rows are shuffled
    once, and no task processes a whole shard unless shards are small.

    Null and empty texts form one group. A size that is null or below 1 counts as 1. Up to ``SALT_THRESHOLD``
    rows with the same group and id, including nulls, count as one large row and get adjacent slots. Beyond
    that, they are split like any other group. With too few rows, some shards stay empty. Other columns pass
    through, and empty input gives an empty result.
    """
    if n_shards < 1:
        raise ValueError("There must be at least one shard")
    group_hash = xxhash64(lit(seed), text_or_empty() if group is None else group)
    key = struct(group_hash.alias("group"), xxhash64("doc_id").alias("tie"))
    weight = greatest((text_size() if size is None else size).cast("long"), lit(1))
    key_col, size_col, range_col = (
        unique_column_name(docs, base_name) for base_name in ("key", "size", "number")
    )
    # Without the explode, Spark would run the binary search on an in-memory table before parsing the boundaries.
    keyed = docs.withColumn(size_col, weight).withColumn(key_col, explode(array(key)))
    ranges, has_hot_keys = _partition_key_ranges(
        keyed.select(key_col, size_col), n_shards, tolerance, seed
    )
    if has_hot_keys:
        keyed = _salt_hot_keys(keyed, key_col)
        ranges, _ = _partition_key_ranges(
            keyed.select(key_col, size_col), n_shards, tolerance, seed
        )

    total_bytes = sum(key_range.bytes for key_range in ranges)
    shards = []
    slot_offsets = []
    rows_per_shard = defaultdict(int)
    for key_range, end in zip(
        ranges, accumulate(key_range.bytes for key_range in ranges)
    ):
        shards.append((2 * end - key_range.bytes) * n_shards // (2 * total_bytes))
        slot_offsets.append(rows_per_shard[shards[-1]])
        rows_per_shard[shards[-1]] += key_range.rows

    boundaries = [tuple(key_range.first) for key_range in ranges[1:]]
    with_range_ids = keyed.drop(size_col).withColumn(
        range_col, _range_index(col(key_col), boundaries)
    )
    row_index = row_number().over(Window.partitionBy(range_col).orderBy(key_col)) - 1
    shard_cols = {
        "shard": _lookup(shards, range_col, "int"),
        "slot": _lookup(slot_offsets, range_col, "long") + row_index,
    }
    return with_range_ids.withColumns(shard_cols).drop(key_col, range_col)


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write each shard as Parquet to ``<path>/shard=<n>``. Reading its files in name order gives slot order."""
    ordered = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(path)
