"""Size-aware helpers for collecting, broadcasting and joining on skewed keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    expr,
    lit,
    sequence,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    NumericType,
    StringType,
    StructType,
)

from featuresweep.functions.expressions import quoted
from featuresweep.scratch import checkpoint_to_scratch

BROADCAST_BYTES = 32 << 20
MAX_COLLECTED_ROW_BYTES = 16 << 10


def _value_bytes(value_sql: str, data_type: DataType) -> str:
    """Build SQL for a value's size in bytes: fixed overhead plus payload, summed over fields for a struct."""
    if isinstance(data_type, StringType | BinaryType):
        return f"16L + coalesce(octet_length({value_sql}), 0)"
    if isinstance(data_type, ArrayType) and isinstance(
        data_type.elementType, NumericType
    ):
        return f"16L + 8L * coalesce(array_size({value_sql}), 0)"
    if isinstance(data_type, StructType):
        return " + ".join(
            _value_bytes(f"{value_sql}.{quoted(field.name)}", field.dataType)
            for field in data_type
        )
    if isinstance(data_type, ArrayType | MapType):
        raise TypeError(f"Cannot measure the nested column {value_sql}")
    return "16L"


def _row_bytes(df: DataFrame) -> Column:
    return expr(
        " + ".join(
            _value_bytes(quoted(field.name), field.dataType) for field in df.schema
        )
    )


def measure_table_bytes(df: DataFrame) -> int:
    """Scan a DataFrame to estimate its in-memory size in bytes."""
    return df.agg(F.sum(_row_bytes(df))).first()[0] or 0


def collect_if_small(df: DataFrame, max_rows: int) -> list[Row] | None:
    """Collect all rows, or return ``None`` if there are more than ``max_rows`` or any row is oversized."""
    row_if_small = when(
        _row_bytes(df) <= MAX_COLLECTED_ROW_BYTES, struct(*map(quoted, df.columns))
    )
    rows = [row[0] for row in df.select(row_if_small).take(max_rows + 1)]
    return rows if len(rows) <= max_rows and None not in rows else None


def lookup_join(
    facts_df: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``facts_df`` to a lookup table with one row per join key, handling skew in the fact keys.

    ``lookup_df`` is broadcast only if its measured size is small enough. Otherwise, keys with more fact
    rows than the per-task average are salted across several tasks. ``how`` is ``left``, ``inner``,
    ``semi`` or ``anti``. Both inputs may be scanned more than once, so checkpoint expensive ones.
    """
    if measure_table_bytes(lookup_df) <= BROADCAST_BYTES:
        return facts_df.join(broadcast(lookup_df), list(on), how)

    key_hash = xxhash64(*on)
    hot_keys_df = broadcast(_find_hot_keys(facts_df.select(key_hash.alias("_hash"))))

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        flagged_df = df.withColumn("_hash", key_hash).join(hot_keys_df, "_hash", "left")
        return flagged_df.withColumn("_salt", salt).drop("_hash", "_ways")

    # Salt by input partition ID: it spreads identical rows and is deterministic across task retries.
    n_salts = coalesce("_ways", lit(1))
    salted_facts_df = add_salt(facts_df, spark_partition_id() % n_salts)
    replicated_lookup_df = add_salt(lookup_df, explode(sequence(lit(0), n_salts - 1)))
    return salted_facts_df.join(
        replicated_lookup_df.hint("merge"), [*on, "_salt"], how
    ).drop("_salt")


def _find_hot_keys(hashes_df: DataFrame) -> DataFrame:
    """Find key hashes with more rows than the per-task average. There are fewer of these than shuffle partitions."""
    n_partitions = int(hashes_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    counts_df = hashes_df.groupBy("_hash").count()
    skew_ratio = col("count") * n_partitions / counts_df.agg(F.sum("count")).scalar()
    return checkpoint_to_scratch(
        counts_df.select("_hash", ceil(skew_ratio).cast("int").alias("_ways")).filter(
            "_ways > 1"
        )
    )


def ensure_min_partitions(df: DataFrame) -> DataFrame:
    """Repartition to the default parallelism if the input has at most half that many partitions."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism)
        if 2 * df.rdd.getNumPartitions() <= parallelism
        else df
    )
