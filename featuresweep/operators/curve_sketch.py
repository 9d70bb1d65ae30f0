"""Approximate ROC and precision-recall AUC from curve sketches, in one pass with no join or window.

A sketch is a downsampled curve. In descending score order, it keeps only the points around which the
cumulative count of either label grows by a fraction ``STEP``. Dropped points are counted in the next
retained point. Every cumulative count thus has relative error at most ``STEP``, even at the highest
scores, where precision is most sensitive. Partial sketches of a group merge with the same accuracy.
Workers sketch small chunks of rows and merge sketches about one chunk of points at a time.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, expr, flatten, spark_partition_id

# Pickle this module's task functions by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

STEP = 0.001
CHUNK_ROWS = 1 << 16
MERGE_FAN_IN = 64

_POINTS_SCHEMA = "array<double>"
_AREA_SUMS_SCHEMA = "struct<n_pos: double, n_neg: double, roc: double, pr: double>"


def estimate_auc(scores: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return exact ``n_pos`` and ``n_neg``, ``au_roc`` within 0.002 and ``au_pr`` within 0.02 per group.

    The error bounds hold for any score range, ties or class balance. Groups with fewer than ``1 / STEP`` scores
    per label are exact. A tree reduction limits each task to a few dozen sketches per group.
    """

    def build_sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk_idx, chunk in enumerate(_iter_chunks(batches)):
            groups = chunk.group_by(by, use_threads=False).aggregate(
                [("score", "list"), ("label", "list")]
            )
            score, label = (
                groups[name].combine_chunks() for name in ("score_list", "label_list")
            )
            pos = label.flatten().to_numpy()
            curves = _Curves(
                score.value_lengths().to_numpy(),
                score.flatten().to_numpy(),
                pos,
                1 - pos,
            )
            keys = groups.select(by).append_column(
                "_lane", pa.repeat(chunk_idx // MERGE_FAN_IN, len(groups))
            )
            yield from keys.append_column("curve", curves.thinned()).to_batches()

    def merge_sketches(
        df: DataFrame,
        keys: Sequence[str],
        fn: Callable[[_Curves], pa.Array],
        dtype: str,
    ) -> DataFrame:
        def merge_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in _pieces(batches):
                for curves in _Curves.of(batch["curve"]):
                    yield batch.select(by).append_column("curve", fn(curves))

        grouped_df = df.groupBy(*keys).agg(
            flatten(collect_list("curve")).alias("curve")
        )
        return grouped_df.mapInArrow(merge_batches, f"{key_schema}, curve {dtype}")

    key_schema = scores.select(*by).schema.toDDL()
    input_df = scores.select(
        *by, col("score").cast("double"), col("label").cast("double")
    )
    chunk_sketches = input_df.mapInArrow(
        build_sketches, f"{key_schema}, _lane long, curve {_POINTS_SCHEMA}"
    )
    chunk_sketches = chunk_sketches.withColumn("_task", spark_partition_id())
    sketches = merge_sketches(
        chunk_sketches, [*by, "_task", "_lane"], _Curves.thinned, _POINTS_SCHEMA
    )
    n_tasks = int(scores.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    while n_tasks > MERGE_FAN_IN:
        n_tasks = math.ceil(n_tasks / MERGE_FAN_IN)
        bucketed_df = sketches.withColumn("_lane", spark_partition_id() % n_tasks)
        sketches = merge_sketches(
            bucketed_df, [*by, "_lane"], _Curves.thinned, _POINTS_SCHEMA
        )
    partial_sums = merge_sketches(
        sketches, by, _Curves.area_sums, _AREA_SUMS_SCHEMA
    ).groupBy(*by)
    sums = partial_sums.agg(
        *(
            F.sum(f"curve.{name}").alias(name)
            for name in ("n_pos", "n_neg", "roc", "pr")
        )
    )
    return sums.select(
        *by,
        *(col(name).cast("long") for name in ("n_pos", "n_neg")),
        expr("try_divide(least(roc, n_pos * n_neg), n_pos * n_neg) AS au_roc"),
        expr("try_divide(least(pr, n_pos), n_pos) AS au_pr"),
    )


def _iter_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    pending, n_rows = [], 0
    for batch in batches:
        pending.append(batch)
        n_rows += len(batch)
        if n_rows >= CHUNK_ROWS:
            yield pa.Table.from_batches(pending)
            pending, n_rows = [], 0
    if n_rows:
        yield pa.Table.from_batches(pending)


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split sketch batches into slices of about ``CHUNK_ROWS`` points. A large group gets its own slice."""
    for batch in filter(len, batches):
        sizes = batch["curve"].value_lengths().to_numpy() // 3
        chunk_ids = sizes.cumsum() // CHUNK_ROWS
        is_large = 2 * sizes > CHUNK_ROWS
        starts = np.flatnonzero(
            np.append(
                True, (chunk_ids[1:] != chunk_ids[:-1]) | is_large[1:] | is_large[:-1]
            )
        )
        yield from map(batch.slice, starts, np.diff(starts, append=len(batch)))


class _Curves:
    """Concatenated curves of several groups, with one point per distinct score in descending order."""

    def __init__(
        self,
        group_sizes: np.ndarray,
        score: np.ndarray,
        pos: np.ndarray,
        neg: np.ndarray,
    ) -> None:
        group = np.repeat(np.arange(len(group_sizes)), group_sizes)
        order = np.lexsort((-score, group))
        score = score[order]
        distinct_idx = np.flatnonzero(
            np.append(True, (score[1:] != score[:-1]) | (group[1:] != group[:-1]))
        )
        self.group = group[distinct_idx]
        self.score = score[distinct_idx]
        self.starts = np.searchsorted(self.group, np.arange(len(group_sizes)))
        self.counts = np.add.reduceat(
            np.stack([pos[order], neg[order]]), distinct_idx, axis=1
        )
        self.running = self.counts.cumsum(axis=1)
        self.so_far = (
            self.running - (self.running - self.counts)[:, self.starts[self.group]]
        )

    @classmethod
    def of(cls, points: pa.Array) -> Iterator[_Curves]:
        """Build curves from one flat list of (score, positives, negatives) triples per group.

        A single group is yielded in descending score ranges, with cumulative counts carried across ranges.
        """
        columns = points.flatten().to_numpy().reshape(-1, 3).T
        if len(points) > 1:
            yield cls(points.value_lengths().to_numpy() // 3, *columns)
            return
        range_ids = np.searchsorted(
            np.sort(-columns[0])[CHUNK_ROWS::CHUNK_ROWS], -columns[0]
        )
        offset = 0
        for range_id in np.unique(range_ids):
            range_points = columns[:, range_ids == range_id]
            curve = cls(np.array([range_points.shape[1]]), *range_points)
            curve.so_far += offset
            offset = curve.so_far[:, [-1]]
            yield curve

    def thinned(self) -> pa.Array:
        """Downsample to the endpoints of each segment where neither cumulative count grows by a fraction ``STEP``."""
        bins = np.vstack([self.group, np.floor(np.log(self.so_far + 0.5) / STEP)])
        is_boundary = (bins[:, 1:] != bins[:, :-1]).any(axis=0)
        indices = np.flatnonzero(
            np.append(True, is_boundary) | np.append(is_boundary, True)
        )
        points = np.column_stack(
            [self.score[indices], *np.diff(self.running[:, indices], prepend=0)]
        )
        offsets = 3 * np.append(np.searchsorted(indices, self.starts), len(indices))
        return pa.ListArray.from_arrays(offsets.astype(np.int32), points.ravel())

    def area_sums(self) -> pa.Array:
        """Return the positive and negative counts and the unnormalised ROC and PR areas per group."""
        (pos, neg), (tp, fp) = self.counts, self.so_far
        precision = tp / (tp + fp)
        previous_precision = np.divide(
            tp - pos,
            tp + fp - pos - neg,
            out=precision.copy(),
            where=tp + fp > pos + neg,
        )
        terms = (
            pos,
            neg,
            neg * (tp - pos / 2),
            pos * (precision + previous_precision) / 2,
        )
        sums = [np.add.reduceat(term, self.starts) for term in terms]
        return pa.StructArray.from_arrays(sums, ["n_pos", "n_neg", "roc", "pr"])
