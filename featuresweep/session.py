"""Spark session configuration, and helpers to run jobs concurrently and cache their results."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from functools import cache
from threading import Lock
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

# Performance and housekeeping settings; no job depends on them for correctness.
SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Training runs many short Python tasks, each of which would otherwise wait on TCP delayed ACKs.
    "spark.python.unix.domain.socket.enabled": "true",
    # Recording the Python call site of every column expression slows down building wide plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # On wide rows, small generated methods warm up faster than one whole-stage codegen method.
    "spark.sql.codegen.maxFields": "32",
    # A job repeats the same scans; these let it reuse their generated, already optimised classes.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.artifact.isolation.enabled": "false",
}
MAX_CONCURRENT_JOBS = 8


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Create or reuse a session. Leave ``master`` unset under ``spark-submit``."""
    builder = SparkSession.builder.appName("featuresweep").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently to use otherwise idle cores.

    Results are returned in argument order. Every action inherits the caller's job group and tags.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


class SharedWork:
    """Thread-safe cache that lets callers share the result of a computation on the same DataFrame."""

    def __init__(self) -> None:
        self._lock = Lock()
        self._known = []

    def once(self, df: DataFrame, task_key: Any, action: Callable[[], Any]) -> Any:
        """Run ``action``, or return the cached result for an equal ``task_key`` and an equivalent query plan.

        ``task_key`` must include everything besides ``df`` that the result depends on.
        """
        key = task_key, df.columns
        with self._lock:
            entry = next(
                (
                    entry
                    for entry_key, entry_df, entry in self._known
                    if entry_key == key and entry_df.sameSemantics(df)
                ),
                None,
            )
            if entry is None:
                entry = Lock(), cache(action)
                self._known.append((key, df, entry))
        entry_lock, cached_action = entry
        with entry_lock:
            return cached_action()
