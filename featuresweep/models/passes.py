"""Full-batch training as repeated aggregations over cached examples.

At scale, training cost is driven by the number of scans over the examples, so all active models,
across feature counts and experiments, share one aggregation pass. The examples are packed once
into compressed columnar blocks, which each task multiplies by all weights at once.
"""

from __future__ import annotations

import gc
import logging
import math
import sys
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel, cloudpickle
from pyspark.sql import DataFrame

from featuresweep.functions.expressions import select_as_doubles
from featuresweep.scratch import staged

# Pickle this module's task functions by value, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BLOCK_BYTES = 1 << 20
MIN_TASK_BYTES = 8 << 20
MAX_TASK_BYTES = 512 << 20
MERGE_FAN_IN = 256

_CODEC = "lz4_raw"
_GC_FREEZE_THRESHOLD = 10_000

log = logging.getLogger(__name__)

Kernel = Callable[[np.ndarray], np.ndarray]


class Learner(Protocol):
    """An iterative training algorithm that only requires sums over the examples."""

    @property
    def done(self) -> bool:
        """Whether no more passes are needed."""

    def kernel(self) -> Kernel:
        """Return a function that computes a block's partial sums for the next iteration.

        A block has one row per feature and one column per example, negated for label 0. The
        function may use only NumPy and its closure, since executors may not have this package.
        """

    def advance(self, means: np.ndarray) -> None:
        """Update the learner from the kernel's flattened sums over all blocks, divided by the example count."""


@dataclass(frozen=True)
class TrainingSet:
    """Examples with a ``label`` and numeric ``features``, and the learners to fit on them."""

    examples: DataFrame
    features: Sequence[str]
    n_rows: int
    learners: Sequence[Learner]


def run_passes(sets: Sequence[TrainingSet]) -> None:
    """Train all learners to completion, running one Spark job per iteration."""
    sets = [dataset for dataset in sets if dataset.learners]
    if not sets:
        return
    learners = [
        (set_no, learner)
        for set_no, dataset in enumerate(sets)
        for learner in dataset.learners
    ]
    blocks_df = reduce(
        DataFrame.union,
        (_build_blocks(dataset, set_no) for set_no, dataset in enumerate(sets)),
    )
    total_bytes = sum(8 * dataset.n_rows * len(dataset.features) for dataset in sets)
    n_tasks = _choose_task_count(
        total_bytes, blocks_df.sparkSession.sparkContext.defaultParallelism
    )
    # After an executor failure, only its staged blocks need rereading. Task-sized files avoid a shuffle.
    with staged(
        blocks_df, rows_per_file=math.ceil(total_bytes / n_tasks / BLOCK_BYTES)
    ) as staged_df:
        # As in MLlib, iterate on an RDD: a DataFrame would be reanalysed and replanned on every pass.
        blocks = (
            staged_df.coalesce(n_tasks)
            .rdd.map(tuple)
            .persist(StorageLevel.MEMORY_AND_DISK)
        )
        try:
            n_passes = 0
            while active := [
                (set_no, learner) for set_no, learner in learners if not learner.done
            ]:
                sums = _sum_over_blocks(
                    blocks, [(set_no, learner.kernel()) for set_no, learner in active]
                )
                for (set_no, learner), learner_sums in zip(active, sums, strict=True):
                    learner.advance(learner_sums.ravel() / sets[set_no].n_rows)
                n_passes += 1
                if n_passes % 10 == 0:
                    log.info(
                        "Finished pass %d, with %d of %d learners active",
                        n_passes,
                        len(active),
                        len(learners),
                    )
        finally:
            blocks.unpersist()


def _choose_task_count(total_bytes: int, cores: int) -> int:
    """Target one task per core, bounding task size to limit startup overhead and retry cost."""
    return max(
        2,
        min(cores, math.ceil(total_bytes / MIN_TASK_BYTES)),
        math.ceil(total_bytes / MAX_TASK_BYTES),
    )


def _build_blocks(dataset: TrainingSet, set_no: int) -> DataFrame:
    doubles_df = select_as_doubles(dataset.examples, ["label", *dataset.features])
    return doubles_df.mapInArrow(
        partial(_pack_blocks, set_no),
        "set_no long, width long, n_rows long, block binary",
    )


def _sum_over_blocks(
    blocks: RDD, kernels: Sequence[tuple[int, Kernel]]
) -> list[np.ndarray]:
    """Sum each kernel's output over the blocks of its training set.

    With many partitions, use a tree reduction so that no step merges more than a few hundred partial sums.
    """
    depth = math.ceil(math.log(blocks.getNumPartitions(), MERGE_FAN_IN))
    sums = blocks.mapPartitions(partial(_apply_kernels, kernels))
    return (
        sums.treeReduce(_add_elementwise, depth)
        if depth > 1
        else reduce(_add_elementwise, sums.collect())
    )


def _pack_blocks(set_no, batches):
    for batch in batches:
        block_rows = math.ceil(BLOCK_BYTES / (8 * batch.num_columns))
        for start in range(0, batch.num_rows, block_rows):
            label, *columns = (
                column.to_numpy() for column in batch.slice(start, block_rows).columns
            )
            # Adding zero turns -0.0 into 0.0, so that runs of zeros compress.
            block = np.stack(columns) * (2.0 * label - 1.0) + 0.0
            # ``asbytes`` would shrink the result in place, increasing heap fragmentation with each block.
            data = pa.compress(block, _CODEC).to_pybytes()
            row = {
                "set_no": set_no,
                "width": len(columns),
                "n_rows": len(label),
                "block": data,
            }
            yield pa.RecordBatch.from_pylist([row])


def _freeze_gc_once() -> None:
    """Freeze a worker's loaded objects once, excluding them from the full garbage collection after each task.

    Scanning library objects takes longer than a short pass and delays the next one.
    """
    if gc.get_freeze_count() < _GC_FREEZE_THRESHOLD:
        gc.freeze()


def _apply_kernels(kernels, blocks):
    _freeze_gc_once()
    sums = [0.0] * len(kernels)
    for set_no, width, n_rows, data in blocks:
        if set_kernels := [
            (i, kernel)
            for i, (kernel_set_no, kernel) in enumerate(kernels)
            if kernel_set_no == set_no
        ]:
            block = np.frombuffer(
                pa.decompress(data, 8 * width * n_rows, _CODEC)
            ).reshape(width, n_rows)
            for i, kernel in set_kernels:
                sums[i] += kernel(block)
    yield sums


def _add_elementwise(some: list, others: list) -> list:
    return [left + right for left, right in zip(some, others)]
