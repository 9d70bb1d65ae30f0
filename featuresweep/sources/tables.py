"""Read input tables from a data directory. Each is a file or directory named ``<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

BATCH_BYTES_PER_CORE = 512 << 20


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in a data directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table as a batch DataFrame."""
    return spark.read.parquet(table_path(data_dir, name))


def to_glob_pattern(path: str) -> str:
    """Convert ``path`` to an equivalent glob, since streaming sources reject a plain path to a single file."""
    parent, slash, name = path.rstrip("/").rpartition("/")
    return f"{parent}{slash}{{{name}}}"


def stream_reader(
    spark: SparkSession, files_per_batch: int | None = None
) -> DataStreamReader:
    """Return a reader that processes a backlog in bounded micro-batches, limiting the work lost on failure."""
    if files_per_batch:
        return spark.readStream.option("maxFilesPerTrigger", files_per_batch)
    return spark.readStream.option(
        "maxBytesPerTrigger",
        BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism,
    )


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a table's existing and newly added files as a stream."""
    reader = stream_reader(spark, files_per_batch).schema(
        read_table(spark, data_dir, name).schema
    )
    return reader.parquet(to_glob_pattern(table_path(data_dir, name)))
