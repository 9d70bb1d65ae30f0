"""Raw feature profiling, used to choose a recipe and check whether a chi-square test is reliable."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, posexplode

from featuresweep.functions.expressions import (
    is_finite,
    quoted,
    create_small_df,
    text_columns,
)
from featuresweep.functions.moments import mean, sample_stddev
from featuresweep.operators.cells import unpivot_features, feature_name
from featuresweep.session import run_concurrently

# 2**14 registers give a standard error of 0.8% in 16 KB.
SKETCH_BITS = 14


def describe_numeric_features(
    records: DataFrame, features: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Count null, non-finite, finite and negative values per group and numeric feature,
    and compute the mean, sample standard deviation, min and max of the finite values.
    """
    text_cols = text_columns(records, features)
    numeric_cols = [name for name in features if name not in text_cols]
    unpivoted_df = unpivot_features(records, numeric_cols, *by).withColumn(
        "finite", expr(f"if({is_finite('value')}, value, NULL)")
    )
    statistics = {
        "n_null": "count(*) - count(value)",
        "n_not_finite": "count(value) - count(finite)",
        "n_finite": "count(finite)",
        "n_negative": "count_if(finite < 0)",
        "mean_value": mean("finite"),
        "std_value": sample_stddev("finite"),
        "min_value": "min(finite)",
        "max_value": "max(finite)",
    }
    stats_df = unpivoted_df.groupBy(*by, "position").agg(
        *(expr(sql).alias(name) for name, sql in statistics.items())
    )
    return stats_df.select(*by, feature_name(numeric_cols), *statistics)


def estimate_cardinalities(
    records: DataFrame, features: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Count valid values (``n_rows``) and estimate distinct values (``n_values``) per group and feature.

    Only fixed-size HyperLogLog sketches are shuffled. They are aggregated in one wide row per group,
    because Spark falls back to sort-based aggregation once a task holds sketches for many groups.
    """
    text_cols = text_columns(records, features)
    numeric_cols = [name for name in features if name not in text_cols]

    def build_hash_sql(names: Sequence[str], condition: str) -> str:
        return f"transform(array({', '.join(map(quoted, names))}), value -> if({condition}, xxhash64(value), NULL))"

    column_groups = (
        (text_cols, "value IS NOT NULL"),
        (numeric_cols, is_finite("value")),
    )
    digests = ", ".join(
        build_hash_sql(names, condition) for names, condition in column_groups if names
    )
    estimates = ", ".join(
        f"struct(count({digest}) AS n_rows, hll_sketch_estimate(hll_sketch_agg({digest}, {SKETCH_BITS})) AS n_values)"
        for digest in (f"_digests[{position}]" for position in range(len(features)))
    )
    return (
        records.withColumn("_digests", expr(f"concat({digests})"))
        .groupBy(*by)
        .agg(expr(f"array({estimates}) AS estimates"))
        .select(*by, posexplode("estimates").alias("position", "estimate"))
        .select(*by, feature_name([*text_cols, *numeric_cols]), "estimate.*")
    )


def estimate_deciles(
    records: DataFrame, features: Sequence[str], rank_error: float = 0.0005
) -> DataFrame:
    """Estimate the boundary (``edge``) per feature and ``decile``, to within ``rank_error * n_rows`` ranks.

    Per-partition quantile sketches are merged by tree aggregation; no records are sorted or shuffled.
    """
    spark = records.sparkSession
    probabilities = [decile / 10 for decile in range(1, 10)]
    n_rows, quantiles = run_concurrently(
        spark,
        records.count,
        lambda: records.approxQuantile(
            [quoted(name) for name in features], probabilities, rank_error
        ),
    )
    rows = [
        (name, decile, n_rows, quantile)
        for name, feature_quantiles in zip(features, quantiles, strict=True)
        for decile, quantile in enumerate(feature_quantiles, start=1)
    ]
    return create_small_df(
        spark, rows, "feature string, decile int, n_rows bigint, edge double"
    )
