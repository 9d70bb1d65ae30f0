"""Read, join and running-total helpers for tables with skewed keys."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    xxhash64,
)

from featuresweep import folders
from featuresweep.operators.sizing import measure_table_bytes
from featuresweep.scratch import checkpoint_to_scratch

SMALL_BYTES_PER_CORE = 4 << 20


def read_texts(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet table of texts. Text processing is slow, so small tables are repartitioned to use every core."""
    df = spark.read.parquet(path)
    n_cores = spark.sparkContext.defaultParallelism
    is_small = (
        2 * len(df.inputFiles()) <= n_cores
        and folders.size_in_bytes(spark, path) < n_cores * SMALL_BYTES_PER_CORE
    )
    return df.repartition(n_cores) if is_small else df


def _get_broadcast_threshold(spark: SparkSession) -> int:
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    number, unit = re.fullmatch(r"(-?[0-9]+)([kmgt]?)b?", setting).groups()
    return int(number) * 1024 ** ("", "k", "m", "g", "t").index(unit)


def _join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: str | Sequence[str],
    how: str,
    fallback_hint: str,
) -> DataFrame:
    lookup_df = checkpoint_to_scratch(lookup_df)
    can_broadcast = measure_table_bytes(lookup_df) <= _get_broadcast_threshold(
        df.sparkSession
    )
    return df.join(
        lookup_df.hint("broadcast" if can_broadcast else fallback_hint),
        on if isinstance(on, str) else list(on),
        how,
    )


def join_skewed(
    df: DataFrame, lookup_df: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df``, whose join keys may be skewed, to a ``lookup_df`` with one row per key.

    The lookup table is checkpointed and broadcast only if its measured size is within the session's
    broadcast threshold. Otherwise each side gets its own shuffle, which lets AQE split skewed partitions.
    """
    return _join(df, lookup_df, on, how, "merge")


def join_wide_rows(
    wide_df: DataFrame,
    lookup_df: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join like :func:`join_skewed`, but fall back to a shuffle hash join so wide rows are streamed, not sorted."""
    return _join(wide_df, lookup_df, on, how, "shuffle_hash")


def add_running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    totals: Mapping[str, str],
) -> DataFrame:
    """Add inclusive running totals within each group. ``totals`` maps output columns to source columns.

    Rows are range-partitioned into similar sizes, so a skewed group spans many tasks. Within a group,
    each partition then gets an offset row holding the totals of the preceding partitions. Integer and
    decimal totals do not depend on the partition boundaries.
    """
    source_cols = sorted(set(totals.values()))
    partitioned_df = checkpoint_to_scratch(
        df.repartitionByRange(*group_cols, *order_cols).withColumn(
            "_range", spark_partition_id()
        )
    )
    preceding_window = (
        Window.partitionBy(*group_cols or [lit(0)])
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    subtotals_df = partitioned_df.groupBy(*group_cols, "_range").agg(
        *(F.sum(name).alias(name) for name in source_cols)
    )
    offsets_df = subtotals_df.select(
        *group_cols,
        "_range",
        *(F.sum(name).over(preceding_window).alias(name) for name in source_cols),
    )
    with_offsets_df = partitioned_df.withColumn("_real", lit(True)).unionByName(
        offsets_df.dropna(how="all", subset=source_cols).withColumn(
            "_real", lit(False)
        ),
        allowMissingColumns=True,
    )
    running_window = (
        Window.partitionBy(*group_cols, "_range")
        .orderBy("_real", *order_cols)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    totals_df = with_offsets_df.withColumns(
        {name: F.sum(source).over(running_window) for name, source in totals.items()}
    )
    return totals_df.filter("_real").drop("_range", "_real")


def add_row_number_per_key(df: DataFrame, key_col: str, output_col: str) -> DataFrame:
    """Add a 1-based row number per ``key_col`` as ``output_col``, supporting groups of any size.

    Rows are ordered by a hash of all their columns, so the result does not depend on partitioning.
    Entire rows are checkpointed and shuffled, so pass only rows known to have duplicate keys.
    """
    row_id = monotonically_increasing_id().alias("place")
    packed_df = df.select(
        struct("*").alias("row"), col(key_col).alias("key"), row_id, lit(1).alias("one")
    )
    hashed_df = checkpoint_to_scratch(
        packed_df.withColumn("content", xxhash64(col("row").cast("string")))
    )
    numbered_df = add_running_totals(
        hashed_df, ["key"], ["content", "place"], {"number": "one"}
    )
    return numbered_df.select("row.*", col("number").alias(output_col))
