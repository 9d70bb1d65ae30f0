"""Compute exact ROC AUC, PR AUC and accuracy for many models on holdout data in a single query plan.

A sweep produces dozens of scores per test example, and one row per score would cost far more than
training. Instead, each task scores its examples as arrays, aggregates tied scores, and splits them at
fixed boundaries into sorted runs. Spark shuffles whole runs, and one task aggregates each slice (score
range) of each curve. A worker holds one chunk of examples or one slice at a time, regardless of partition size.
The results match ``operators.evaluation``, which handles scores already stored as rows.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, desc, expr, lit

from featuresweep.functions.expressions import select_as_doubles
from featuresweep.models.linear import LOGREG, NB, SVM, LinearModel
from featuresweep.operators.scaling import UNIT_COLUMN
from featuresweep.scratch import checkpoint_to_scratch
from featuresweep.session import run_concurrently

# Pickle this module's functions by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MARGIN = "margin"
PROBABILITY = "probability"
HARD_CLASS = "hard_class"
DEFAULT_SCORE_TYPES = {SVM: MARGIN, LOGREG: PROBABILITY, NB: HARD_CLASS}

CHUNK_BYTES = 12 << 20
SLICE_SCORES = 200_000
MAX_SLICE_BOUNDARIES = 4_000_000
SAMPLE_ROWS_PER_SLICE = 16

_POINT_DTYPE = np.dtype([("score", "f8"), ("pos", "u4"), ("neg", "u4")])
_RUNS_SCHEMA = "model_no long, slice long, pos double, neg double, points binary"
_SLICE_SUMS_SCHEMA = (
    "model_no long, pos double, neg double, roc double, pr double, hits double"
)


@dataclass(frozen=True)
class HoldoutSet:
    """Labelled examples and the models to evaluate on them. ``scores`` overrides the default score types."""

    examples: DataFrame
    n_rows: int
    models: Sequence[LinearModel]
    scores: Sequence[str] | None = None

    @property
    def score_kinds(self) -> Sequence[str]:
        """The score type used for each model."""
        return self.scores or [DEFAULT_SCORE_TYPES[model.kind] for model in self.models]


def evaluate_models(test_sets: Sequence[HoldoutSet]) -> list[list[Row | None]]:
    """Return a row of ``au_roc``, ``au_pr`` and ``accuracy`` per test set and model, or ``None`` if the set is empty."""
    scoring_jobs, thresholds, model_ids_by_set = [], [], []
    for test in test_sets:
        model_ids_by_set.append(
            range(len(thresholds), len(thresholds) + len(test.models))
        )
        thresholds += [0.0 if kind == MARGIN else 0.5 for kind in test.score_kinds]
        if test.models and test.n_rows:
            scoring_jobs.append(partial(_build_sliced_runs, test, model_ids_by_set[-1]))

    metrics_by_model = {}
    if scoring_jobs:
        runs = run_concurrently(test_sets[0].examples.sparkSession, *scoring_jobs)
        slices = reduce(DataFrame.union, runs).groupBy("model_no", "slice")
        slice_sums_df = slices.applyInArrow(
            lambda table: _slice_sums(table, thresholds), _SLICE_SUMS_SCHEMA
        )
        metrics_df = slice_sums_df.groupBy("model_no").agg(
            expr("try_divide(sum(roc), sum(pos) * sum(neg)) AS au_roc"),
            expr("try_divide(sum(pr), sum(pos)) AS au_pr"),
            expr("sum(hits) / sum(pos + neg) AS accuracy"),
        )
        metrics_by_model = {row.model_no: row for row in metrics_df.collect()}
    return [
        [metrics_by_model.get(model_no) for model_no in model_ids]
        for model_ids in model_ids_by_set
    ]


def _build_sliced_runs(test: HoldoutSet, numbers: Sequence[int]) -> DataFrame:
    """Build score runs for all models on a test set, adding totals of higher slices if the curves are sliced."""
    edges = _compute_slice_boundaries(test, numbers)
    runs = _build_score_runs(test.examples, test, numbers, edges)
    if not edges:
        return runs
    runs = checkpoint_to_scratch(runs)
    return _sum_higher_slices(runs).union(runs)


def _compute_slice_boundaries(
    test: HoldoutSet, numbers: Sequence[int]
) -> dict[int, np.ndarray]:
    """Estimate score quantiles that split each model's curve into similar-sized slices. They do not affect the metrics."""
    n_slices = min(
        math.ceil(test.n_rows / SLICE_SCORES), MAX_SLICE_BOUNDARIES // len(test.models)
    )
    if n_slices <= 1:
        return {}

    def compute_quantiles(table: pa.Table) -> pa.Table:
        scores, pos, neg = _merge_runs(table)
        sampled_scores = np.repeat(scores, (pos + neg).astype(int))
        edges = np.unique(sampled_scores[SAMPLE_ROWS_PER_SLICE::SAMPLE_ROWS_PER_SLICE])
        return pa.table({"model_no": table["model_no"][:1], "edges": [edges.tobytes()]})

    sample_df = test.examples.sample(
        min(1.0, n_slices * SAMPLE_ROWS_PER_SLICE / test.n_rows), seed=0
    )
    runs_by_model = _build_score_runs(sample_df, test, numbers, {}).groupBy("model_no")
    edges_df = runs_by_model.applyInArrow(
        compute_quantiles, "model_no long, edges binary"
    )
    return {model_no: np.frombuffer(edges) for model_no, edges in edges_df.collect()}


def _build_score_runs(
    examples: DataFrame,
    test: HoldoutSet,
    numbers: Sequence[int],
    edges: dict[int, np.ndarray],
) -> DataFrame:
    """Return one row per chunk, ``model_no`` and ``slice``, with its packed ``points`` and class totals."""
    used_features = {name for model in test.models for name in model.weights}
    examples = (
        examples
        if UNIT_COLUMN in examples.columns
        else examples.withColumn(UNIT_COLUMN, lit(1.0))
    )
    columns = [
        "label",
        UNIT_COLUMN,
        *(name for name in examples.columns if name in used_features),
    ]
    scorers = [
        (
            model_no,
            [(columns.index(name), weight) for name, weight in model.weights.items()],
            model.intercept,
            kind,
        )
        for model_no, model, kind in zip(
            numbers, test.models, test.score_kinds, strict=True
        )
    ]
    return select_as_doubles(examples, columns).mapInArrow(
        partial(_score_batches, scorers, edges), _RUNS_SCHEMA
    )


def _sum_higher_slices(runs: DataFrame) -> DataFrame:
    """Return one offset row per slice, with null ``points`` and the class totals of all higher slices."""
    higher_window = (
        Window.partitionBy("model_no")
        .orderBy(desc("slice"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offset_exprs = (
        coalesce(F.sum(F.sum(name)).over(higher_window), lit(0.0)).alias(name)
        for name in ("pos", "neg")
    )
    return (
        runs.groupBy("model_no", "slice")
        .agg(*offset_exprs)
        .withColumn("points", lit(None).cast("binary"))
    )


def _next_chunk(batches: Iterator[pa.RecordBatch]) -> list[np.ndarray]:
    """Return the next chunk as column arrays, or an empty list when exhausted. Source batches are not retained."""
    buffered_batches, n_bytes = [], 0
    for batch in batches:
        buffered_batches.append(batch)
        n_bytes += batch.nbytes
        if n_bytes >= CHUNK_BYTES:
            break
    return (
        [
            np.concatenate(parts)
            for parts in zip(*(batch.columns for batch in buffered_batches))
        ]
        if n_bytes
        else []
    )


def _score_batches(scorers, edges, batches):
    while columns := _next_chunk(batches):
        positive_indices = np.flatnonzero(columns[0])
        for model_no, terms, intercept, kind in scorers:
            points = _count_labels(
                _scores(columns, terms, intercept, kind), positive_indices
            )
            yield _points_to_runs(model_no, points, edges.get(model_no, []))
        # Release this chunk so it does not stay in memory while the next one is read.
        del columns, points


def _scores(
    columns: Sequence[np.ndarray], terms: Sequence[tuple], intercept: float, kind: str
) -> np.ndarray:
    with np.errstate(over="ignore", invalid="ignore"):
        # Sum term by term, because a matrix product can round identical rows differently.
        weighted_sums = (
            sum(columns[col_index] * weight for col_index, weight in terms) * columns[1]
        )
        margins = np.where(np.isnan(weighted_sums), 0.0, weighted_sums) + intercept
        if kind == PROBABILITY:
            return 1 / (1 + np.exp(-margins))
    return (margins > 0).astype(float) if kind == HARD_CLASS else margins


def _points_to_runs(
    model_no: int, points: np.ndarray, edges: Sequence[float]
) -> pa.RecordBatch:
    """Return one row per non-empty slice. Rows are zero-copy views of ``points``, so extra slices are cheap."""
    bounds = np.concatenate(
        [[0], np.searchsorted(points["score"], edges), [len(points)]]
    )
    slices = np.flatnonzero(np.diff(bounds))
    offsets = (np.append(bounds[slices], len(points)) * points.itemsize).astype(
        np.int32
    )
    runs = pa.Array.from_buffers(
        pa.binary(), len(slices), [None, pa.py_buffer(offsets), pa.py_buffer(points)]
    )
    pos, neg = (
        np.add.reduceat(points[name], bounds[slices], dtype=float)
        for name in ("pos", "neg")
    )
    model_ids = np.full(len(slices), model_no)
    return pa.record_batch(
        {"model_no": model_ids, "slice": slices, "pos": pos, "neg": neg, "points": runs}
    )


def _count_labels(scores: np.ndarray, positive_indices: np.ndarray) -> np.ndarray:
    """Count positives (label 1) and negatives per distinct score in a chunk, in ascending score order."""
    distinct_scores, n_rows = np.unique(scores, return_counts=True)
    pos = np.bincount(
        np.searchsorted(distinct_scores, np.sort(scores[positive_indices])),
        minlength=len(distinct_scores),
    )
    points = np.empty(len(distinct_scores), _POINT_DTYPE)
    points["score"], points["pos"], points["neg"] = distinct_scores, pos, n_rows - pos
    return points


def _merge_runs(runs: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge runs into distinct scores in ascending order, with positive and negative counts for each."""
    points = np.frombuffer(
        b"".join(runs["points"].drop_null().to_pylist()), _POINT_DTYPE
    )
    distinct_scores, score_indices = np.unique(points["score"], return_inverse=True)
    return (
        distinct_scores,
        np.bincount(score_indices, points["pos"]),
        np.bincount(score_indices, points["neg"]),
    )


def _slice_sums(runs: pa.Table, cuts: Sequence[float]) -> pa.Table:
    """Compute a slice's class totals, unnormalised ROC and PR areas, and number of correct predictions."""
    scores, pos, neg = (column[::-1] for column in _merge_runs(runs))
    offset_rows = runs.filter(runs["points"].is_null())
    tp = offset_rows["pos"].to_numpy().sum() + pos.cumsum()
    predicted_pos = tp + offset_rows["neg"].to_numpy().sum() + neg.cumsum()
    precision = tp / predicted_pos
    prev_precision = np.divide(
        tp - pos,
        predicted_pos - pos - neg,
        out=precision.copy(),
        where=predicted_pos > pos + neg,
    )
    model_no = runs["model_no"][0].as_py()
    sums = {
        "model_no": model_no,
        "pos": pos.sum(),
        "neg": neg.sum(),
        "roc": neg @ (tp - pos / 2),
        "pr": pos @ (precision + prev_precision) / 2,
        "hits": np.where(scores > cuts[model_no], pos, neg).sum(),
    }
    return pa.Table.from_pylist([sums])
