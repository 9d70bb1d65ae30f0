"""Build schemas from descriptors, which list one ``name,kind`` line per field of a headerless file, in order."""

from __future__ import annotations

from collections.abc import Collection, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from featuresweep import folders
from featuresweep.datasets import RESERVED_COLUMNS, Dataset

MAX_FIELDS = 10_000


def parse_descriptor_schema(
    lines: Iterable[str], text_columns: Collection[str]
) -> StructType:
    """Parse descriptor lines into a schema with ``text_columns`` as strings and all other columns as doubles.

    The declared kind is ignored because it marks 0/1 flags as symbolic even though they are used as numbers.
    """
    names = [line.split(",")[0] for line in lines if line.strip()]
    if not 0 < len(names) <= MAX_FIELDS:
        raise ValueError(f"A descriptor must name between 1 and {MAX_FIELDS} columns")
    if len({name.lower() for name in names} - RESERVED_COLUMNS) < len(names):
        raise ValueError(
            f"Descriptor names must be distinct and none of {sorted(RESERVED_COLUMNS)}"
        )
    return StructType(
        [
            StructField(name, StringType() if name in text_columns else DoubleType())
            for name in names
        ]
    )


def schema_from_file(spark: SparkSession, path: str, dataset: Dataset) -> StructType:
    """Read the schema from a descriptor file."""
    return parse_descriptor_schema(
        folders.read_text(spark, path).removeprefix("\ufeff").splitlines(),
        dataset.text_columns,
    )


def schema_from_table(descriptor_lines: DataFrame, dataset: Dataset) -> StructType:
    """Read the schema from a descriptor table with columns ``line_no``, ``dataset`` and ``line``."""
    rows = (
        descriptor_lines.filter(col("dataset") == dataset.name)
        .select("line_no", "line")
        .take(MAX_FIELDS + 1)
    )
    return parse_descriptor_schema(
        (row.line for row in sorted(rows)), dataset.text_columns
    )
