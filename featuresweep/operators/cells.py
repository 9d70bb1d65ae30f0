"""Unpivot records to long format, with one row per record and feature.

Statistics for all features then need one scan and one small aggregation, whose generated code does
not grow with the feature count. The rows are aggregated map-side and never materialised.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, get, lit

from featuresweep.functions.expressions import nested_literal, quoted, text_columns


def unpivot_features(
    records: DataFrame, features: Sequence[str], *ids: Column | str
) -> DataFrame:
    """Unpivot features into rows of the ``ids`` columns, zero-based ``position``, ``value`` and ``category``.

    String features get value 0 and numeric features get an empty category. Using nulls instead would
    take every row off the fast path of Spark's hash aggregation.
    """
    text_cols = text_columns(records, features)
    values_sql = ", ".join(
        "0D" if name in text_cols else f"double({quoted(name)})" for name in features
    )
    text_aliases = [
        col(quoted(name)).alias(f"_text{i}") for i, name in enumerate(text_cols)
    ]
    when_clauses = " ".join(
        f"WHEN {features.index(name)} THEN _text{i}" for i, name in enumerate(text_cols)
    )
    category = (
        expr(f"CASE position {when_clauses} ELSE '' END") if text_cols else lit("")
    )
    # Evaluate per-record expressions before the explode so they are not repeated for each feature.
    packed_df = records.select(
        *ids, *text_aliases, expr(f"array({values_sql}) AS _numbers")
    )
    long_df = packed_df.selectExpr(
        "*", "posexplode_outer(_numbers) AS (position, value)"
    )
    return long_df.select(
        *map(quoted, packed_df.columns[: len(ids)]),
        "position",
        "value",
        category.alias("category"),
    )


def feature_name(features: Sequence[str]) -> Column:
    """Map the ``position`` column to its feature name, aliased as ``feature``."""
    return get(nested_literal(list(features), "array<string>"), "position").alias(
        "feature"
    )
