"""Start streaming queries that write each micro-batch to tables as a numbered load.

Spark replays an interrupted batch with the same batch ID, and tables skip IDs they have already
committed. Together, these guarantee exactly-once writes.
"""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from featuresweep import folders
from featuresweep.sinks.loads import LoadDirectory

# State grows with the data, so keep it off-heap in RocksDB unless the session is configured otherwise.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_stream_start_lock = threading.Lock()

BatchHandler = Callable[[DataFrame, int], None]


def require_empty_tables_for_new_stream(output: str, *tables: LoadDirectory) -> None:
    """Reject a new stream if its tables already have loads, as its first batches would be skipped as replays."""
    if not folders.exists(tables[0].spark, f"{output}/checkpoint") and any(
        table.loads() for table in tables
    ):
        raise ValueError(
            f"{output} holds loads but no checkpoint; start the stream in a new folder"
        )


def start(
    stream: DataFrame,
    handler: BatchHandler,
    output: str,
    every: str | None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that passes each micro-batch and its ID to ``handler``, checkpointing to ``<output>/checkpoint``.

    ``every`` is a trigger interval such as ``"1 minute"``. Without it, the query processes all available
    data and then stops. For stateful queries, ``handler`` must fully consume each batch.
    """
    writer = stream.writeStream.foreachBatch(handler).outputMode(output_mode)
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    with _temporary_state_settings(stream.sparkSession):
        return writer.start(checkpointLocation=f"{output}/checkpoint")


@contextmanager
def _temporary_state_settings(spark: SparkSession) -> Iterator[None]:
    """Temporarily set state store defaults. A query copies the session config on start, so reverting is safe."""
    with _stream_start_lock:
        unset_keys = [
            key for key in _STATE_SETTINGS if spark.conf.get(key, None) is None
        ]
        for key in unset_keys:
            spark.conf.set(key, _STATE_SETTINGS[key])
        try:
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)
