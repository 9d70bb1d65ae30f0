"""Read text files as numbered lines and parse CSV lines into typed columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    expr,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    regexp_replace,
    size,
    split,
    trim,
    xxhash64,
)
from pyspark.sql.types import DoubleType, StructType

from featuresweep.functions.expressions import quoted, string
from featuresweep.operators.running import Ordering
from featuresweep.operators.sizing import lookup_join
from featuresweep.scratch import checkpoint_to_scratch

FILE_KEY = ("set_name", "file_name")
ID_BASE_LIMIT = 2**63 - 2**48

# Accepted number formats. Stricter than Spark's cast, which also accepts "12d", "0x1p3" or "infinity".
_NUMBER_PATTERN = (
    r"^(?: *[-+]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][-+]?[0-9]+)? *|NaN|-?Inf)\z"
)
_PLAIN_NUMBER_PATTERN = "[-.0-9]*+"
# Exclude U+FFFF: the CSV reader treats it as a line terminator and then misparses the next line too.
_PLAIN_TEXT_PATTERN = r'[^,"\x00-\x1F\x{FFFF}]*+'
_ANY_FIELD_PATTERN = '(?:"[^"]*+")*+[^,]*+'
# Quotes inside a quoted field are escaped by doubling; backslash is not an escape character.
_UNQUOTE_EXPR = r"""if(raw RLIKE r'^(?:"[^"]*+")++\z', replace(substr(raw, 2, length(raw) - 2), '""', '"'), raw)"""
_CSV_OPTIONS = """map('mode', 'PERMISSIVE', 'escape', '"')"""


def with_file_metadata(text_df: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select ``extra_cols``, ``file_name``, the split offset and ``line`` from a batch or streaming text source."""
    source_exprs = (
        "_metadata.file_path AS file_name",
        "_metadata.file_block_start AS _split",
        "value AS line",
    )
    return text_df.select(*extra_cols, *map(expr, source_exprs))


def id_base(set_name: str, root_depth: int) -> Column:
    """Return the base offset of a file's line IDs, for use with ``with_file_metadata``.

    It hashes the set name, the file size and the path relative to the set's root directory, which is at
    ``root_depth``. It is therefore independent of other files, of the load and of the root's location.
    """
    path_parts = split(
        regexp_replace("_metadata.file_path", "^[^/]*(//[^/]*)?/", ""), "/"
    )
    relative_parts = F.slice(
        path_parts, least(lit(root_depth + 1), size(path_parts)), size(path_parts)
    )
    return pmod(
        xxhash64(lit(set_name), relative_parts, "_metadata.file_size"),
        lit(ID_BASE_LIMIT),
    ).alias("_base")


def _with_fixed_splits(df: DataFrame) -> DataFrame:
    """Plan the scan once so that every later job reads the same rows in the same partitions."""
    spark = df.sparkSession
    return DataFrame(
        spark._jsparkSession.createDataFrame(df._jdf.rdd(), df._jdf.schema()), spark
    )


def _number_lines(
    lines: DataFrame, group_cols: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Return the lines with a one-based ``_number`` per group, and the ``n_lines`` count of each input split.

    An initial pass only counts the lines per split. The lines themselves are never sorted or materialized.
    """
    lines = _with_fixed_splits(lines.withColumn("_row", monotonically_increasing_id()))
    order_cols = [name for name in ("file_name", "_split") if name not in group_cols]
    split_key = [*group_cols, *order_cols]
    split_sizes = checkpoint_to_scratch(
        lines.groupBy(*split_key).agg(
            count("*").alias("n_lines"), F.max("_row").alias("last_row")
        )
    )
    cumulative_counts = Ordering.fit(split_sizes, group_cols, order_cols).running_sums(
        split_sizes, {"last_number": "n_lines"}
    )
    offsets = cumulative_counts.select(
        *split_key, expr("last_number - last_row AS _shift")
    )
    return (
        lookup_join(lines, offsets, split_key).withColumn(
            "_number", expr("_row + _shift")
        ),
        split_sizes,
    )


def assign_line_ids(
    lines: DataFrame, loaded_files: DataFrame | None = None
) -> DataFrame:
    """Return ``line_id`` (the file's ``id_base`` plus the line number), ``set_name``, ``file_name`` and ``line``.

    Raises ``ValueError`` if two files' ID ranges overlap, including the ``first_line_id`` to ``last_line_id``
    ranges in ``loaded_files``. For distinct files, the collision probability is files * lines / 2**63.
    """
    numbered, split_sizes = _number_lines(lines, [*FILE_KEY, "_base"])
    id_ranges = split_sizes.groupBy(*FILE_KEY).agg(
        expr("max(_base) + 1 AS first_line_id"),
        expr("max(_base) + sum(n_lines) AS last_line_id"),
    )
    if loaded_files is not None:
        id_ranges = id_ranges.union(loaded_files.select(*id_ranges.columns)).distinct()
    boundaries = id_ranges.selectExpr(
        "file_name", "stack(2, first_line_id, 1, last_line_id + 1, -1) AS (id, step)"
    )
    overlap_counts = Ordering.fit(boundaries, [], ["id", "step"]).running_sums(
        boundaries, {"n_files": "step"}
    )
    if collision := overlap_counts.filter("n_files > 1").first():
        raise ValueError(
            f"{collision.file_name} shares line ids with another file; unless it is a copy, rename one"
        )
    return numbered.selectExpr("_base + _number AS line_id", *FILE_KEY, "line")


def read_lines(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Read text files as ``line_id``, ``file_name`` and ``line``, numbered from 1 across files in name order."""
    numbered, _ = _number_lines(with_file_metadata(spark.read.text(paths)), [])
    return numbered.selectExpr("_number AS line_id", "file_name", "line")


def is_blank() -> Column:
    """Return a predicate that is true when ``line`` is empty or contains only spaces."""
    return trim("line") == ""


def parse_lines(lines: DataFrame, schema: StructType) -> DataFrame:
    """Parse ``line`` as CSV and append its fields as columns, matched to ``schema`` by position.

    Extra fields are dropped. Missing fields, empty fields and invalid values in numeric columns
    become null without affecting the other fields. Text values are preserved exactly.
    """
    numeric_by_col = {
        quoted(field.name): isinstance(field.dataType, DoubleType) for field in schema
    }
    plain_pattern = ",".join(
        _PLAIN_NUMBER_PATTERN if is_numeric else _PLAIN_TEXT_PATTERN
        for is_numeric in numeric_by_col.values()
    )
    schema_ddl = ", ".join(
        f"{name} {'double' if is_numeric else 'string'}"
        for name, is_numeric in numeric_by_col.items()
    )

    def cast_field(field: str, is_numeric: bool) -> str:
        return (
            f"if({field} RLIKE r'{_NUMBER_PATTERN}', double({field}), NULL)"
            if is_numeric
            else f"nullif({field}, '')"
        )

    # Nearly all lines match the plain pattern and are parsed by from_csv. The rest fall back to a regex
    # split, which keeps no state between lines, and are validated field by field.
    split_expr = f"transform(regexp_extract_all(concat(line, ','), r'({_ANY_FIELD_PATTERN}),'), raw -> {_UNQUOTE_EXPR})"
    field_exprs = (
        f"{cast_field(f'get(parts, {index})', numeric_by_col[name])} AS {name}"
        for index, name in enumerate(numeric_by_col)
    )
    fallback_expr = (
        f"transform(array({split_expr}), parts -> struct({', '.join(field_exprs)}))"
    )
    parse_expr = rf"if(line RLIKE r'^{plain_pattern}\z', array(from_csv(line, {string(schema_ddl)}, {_CSV_OPTIONS})), {fallback_expr})"
    # Using a generator blocks predicate pushdown, which would otherwise re-parse the line once per field.
    return lines.selectExpr("*", f"inline({parse_expr})")
