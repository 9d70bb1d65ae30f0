"""Helpers for building expressions over many columns.

Wide expressions are built as SQL strings, which take a single Py4J call, whereas the Column API
needs several calls per operator.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, from_json, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType, StringType, StructType


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def string(text: str) -> str:
    """Format text as an escaped SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def double_literal(value: float) -> str:
    """Format a number as a SQL double literal without losing precision."""
    return f"{float(value)!r}D" if math.isfinite(value) else f"double('{value}')"


def is_finite(name: str) -> str:
    """Build a SQL predicate for finite values. Spark orders NaN above infinity, so one comparison excludes both."""
    return f"abs({quoted(name)}) < {double_literal(math.inf)}"


def nested_literal(value: list | dict, data_type: str | DataType) -> Column:
    """Encode nested Python data as a single literal so the query plan does not grow with the data."""
    return from_json(lit(json.dumps(value)), data_type)


def columns_to_array(columns: Sequence[str]) -> Column:
    """Combine the columns into one array column, in the given order."""
    return expr(f"array({', '.join(map(quoted, columns))})")


def text_columns(df: DataFrame, columns: Iterable[str]) -> tuple[str, ...]:
    """Return the names in ``columns`` that are string columns of ``df``."""
    return tuple(
        name for name in columns if isinstance(df.schema[name].dataType, StringType)
    )


def replace_columns(df: DataFrame, sql_by_name: Mapping[str, str]) -> DataFrame:
    """Replace columns with SQL expressions in a single projection, preserving column order."""
    return df.selectExpr(
        *(
            f"{sql_by_name.get(name, quoted(name))} AS {quoted(name)}"
            for name in df.columns
        )
    )


def select_as_doubles(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select the columns, cast to double and aliased by position, for use with NumPy."""
    return df.selectExpr(
        *(f"double({quoted(name)}) AS _{idx}" for idx, name in enumerate(columns))
    )


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], ddl: str
) -> DataFrame:
    """Create a DataFrame from small (model-sized) local data via Arrow, so reading it needs no Python worker."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
