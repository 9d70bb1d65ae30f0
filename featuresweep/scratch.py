"""Scratch storage for intermediate results, in the shared checkpoint directory so they survive executor loss."""

from __future__ import annotations

import atexit
import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from featuresweep.folders import temporary_folder


def _get_process_temp_dir() -> str:
    temp_dir = tempfile.TemporaryDirectory(
        prefix="featuresweep-", ignore_cleanup_errors=True
    )
    atexit.register(temp_dir.cleanup)
    return temp_dir.name


def get_scratch_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    Only a local session, whose tasks all run on this machine, may go without the setting. It gets a
    temporary folder that lasts as long as the process.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    if sc.getCheckpointDir() is None:
        if not configured_dir and not re.fullmatch(r"local(\[.*])?", sc.master):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach"
            )
        sc.setCheckpointDir(configured_dir or _get_process_temp_dir())
    return (configured_dir or sc.getCheckpointDir()).rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the scratch directory, for jobs run without an output directory."""
    return f"{get_scratch_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint_to_scratch(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to the scratch directory, so downstream plans do not recompute it."""
    get_scratch_dir(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def staged(rows: DataFrame, rows_per_file: int | None = None) -> Iterator[DataFrame]:
    """Stage ``rows`` as Parquet in the scratch directory for the duration of the ``with`` block.

    This suits wide tables better than a checkpoint, thanks to compression, column pruning and predicate pushdown.
    """
    spark = rows.sparkSession
    with temporary_folder(spark, get_scratch_dir(spark), "staged") as staging_dir:
        rows.write.option("maxRecordsPerFile", rows_per_file or 0).parquet(
            f"{staging_dir}/rows"
        )
        yield spark.read.schema(rows.schema).parquet(f"{staging_dir}/rows")


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of the ``with`` block. Lineage is kept, so lost partitions are recomputed."""
    rows = rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
