"""Hadoop FileSystem helpers that work on any file system Spark can write to."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def glob_exists(spark: SparkSession, pattern: str) -> bool:
    """Return whether any file or directory matches the glob pattern."""
    fs, hadoop_path = _get_fs_and_path(spark, pattern)
    return bool(fs.globStatus(hadoop_path))


def list_dir(spark: SparkSession, path: str) -> list[str]:
    """Return the entry names directly under a directory, or an empty list if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    # Concatenate the paths in the JVM to fetch them in one Py4J call instead of three per entry.
    paths = spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
        fs.listStatus(hadoop_path)
    )
    joined_paths = spark._jvm.scala.Predef.genericWrapArray(paths).mkString("\0")
    return [entry.rpartition("/")[2] for entry in joined_paths.split("\0") if entry]


def size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the size of a file, or the total size of all files under a directory."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def get_glob_prefix_depth(spark: SparkSession, pattern: str) -> int:
    """Count the path segments in the fully qualified ``pattern`` before the first one with a wildcard."""
    fs, hadoop_path = _get_fs_and_path(spark, pattern)
    segments = fs.makeQualified(hadoop_path).toUri().getPath().strip("/").split("/")
    return next(
        (depth for depth, segment in enumerate(segments) if set(segment) & set("*?[{")),
        len(segments),
    )


def make_dirs(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def move_if_absent(spark: SparkSession, source: str, target: str) -> bool:
    """Atomically rename ``source`` to ``target``. Return false and change nothing if ``target`` exists."""
    fs_package = spark._jvm.org.apache.hadoop.fs
    fs, target_path = _get_fs_and_path(spark, target)
    file_context = fs_package.FileContext.getFileContext(
        fs.getUri(), spark._jsc.hadoopConfiguration()
    )
    no_overwrite_options = spark.sparkContext._gateway.new_array(
        fs_package.Options.Rename, 0
    )
    try:
        file_context.rename(fs_package.Path(source), target_path, no_overwrite_options)
    except Py4JJavaError:
        if fs.exists(target_path):
            return False
        raise
    return True


@contextmanager
def temporary_folder(spark: SparkSession, parent: str, prefix: str) -> Iterator[str]:
    """Create a uniquely named directory under ``parent`` and delete only that directory on exit."""
    path = f"{parent}/{prefix}-{uuid.uuid4().hex}"
    fs, temp_path = _get_fs_and_path(spark, path)
    fs.mkdirs(temp_path)
    try:
        yield path
    finally:
        fs.delete(temp_path, True)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 file, failing if it already exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(
            spark._jvm.org.apache.hadoop.io.IOUtils.readFullyToByteArray(stream)
        ).decode()
    finally:
        stream.close()
