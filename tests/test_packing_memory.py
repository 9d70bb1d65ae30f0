"""Packing training examples uses constant worker memory, regardless of partition size."""

import mmap
from concurrent.futures import ProcessPoolExecutor
from multiprocessing import get_context
from pathlib import Path

import numpy as np
import pyarrow as pa

from featuresweep.models import passes

N_BATCHES, BATCH_ROWS = 300, 10_000
MAX_GROWTH_BYTES = 10 << 20


def get_rss_bytes():
    return int(Path("/proc/self/statm").read_text().split()[1]) * mmap.PAGESIZE


def rows_and_memory_per_block(path):
    with path.open("rb") as stream:
        return [
            (block["n_rows"][0].as_py(), get_rss_bytes())
            for block in passes._pack_blocks(0, pa.ipc.open_stream(stream))
        ]


def test_packing_large_partition_uses_bounded_memory(tmp_path):
    rng = np.random.default_rng(0)
    path = tmp_path / "examples.arrows"
    schema = pa.schema((str(i), pa.float64()) for i in range(5))
    with pa.ipc.new_stream(str(path), schema) as writer:
        for _ in range(N_BATCHES):
            # These values compress poorly, and the compressed size varies from block to block.
            features = (rng.normal(0, 3, (4, BATCH_ROWS)).round(4) + 20) / 40.123
            writer.write(
                pa.record_batch(
                    [rng.random(BATCH_ROWS).round(), *features], schema=schema
                )
            )

    # Heap fragmentation only shows up in RSS. Use a fresh process so memory freed by other tests cannot mask it.
    with ProcessPoolExecutor(1, get_context("spawn")) as pool:
        row_counts, rss_bytes = zip(
            *pool.submit(rows_and_memory_per_block, path).result()
        )
    assert sum(row_counts) == N_BATCHES * BATCH_ROWS
    assert max(rss_bytes) - rss_bytes[0] < MAX_GROWTH_BYTES
