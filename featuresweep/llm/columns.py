"""Column expressions shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    shiftrightunsigned,
    struct,
    transform,
    xxhash64,
)

WHITESPACE = " \t\n\v\f\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text").cast("string"), lit(""))


def valid_utf8_text() -> Column:
    """Return the full text with invalid UTF-8 replaced by U+FFFD, since Arrow requires valid UTF-8."""
    return make_valid_utf8(text_or_empty())


def row_key(*extra_columns: str) -> Column:
    """Build a join key from the document id and a hash of the text and ``extra_columns``.

    Null struct fields compare as equal, so a join on this key also matches rows with null or
    duplicate ids. Keys sort by id, nulls first.
    """
    return struct(
        col("doc_id").alias("doc_id"),
        xxhash64(text_or_empty(), *extra_columns).alias("content"),
    )


def deterministic_uniform(seed: int, *keys: Column | str) -> Column:
    """Return a uniform value in [0, 1) that depends only on the seed and keys, so it is stable across task retries."""
    return shiftrightunsigned(xxhash64(lit(seed), *keys), 11) / float(1 << 53)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once per row even if ``body`` uses it inside a loop."""
    return transform(array(value), lambda bound: body(bound))[0]


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name
