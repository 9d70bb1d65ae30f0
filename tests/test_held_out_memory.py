"""Model evaluation uses bounded worker memory, regardless of the number of examples."""

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from featuresweep.models import held_out
from featuresweep.models.held_out import MARGIN, HoldoutSet, evaluate_models
from featuresweep.models.linear import SVM, LinearModel

MAX_BYTES = 48 << 20


@pytest.mark.parametrize("n_features, n_batches", [(40, 60), (4, 300)])
def test_scoring_large_partition_uses_bounded_memory(n_features, n_batches):
    rng = np.random.default_rng(0)
    column_names = [str(i) for i in range(n_features + 2)]
    label = pa.array(np.arange(10_000.0) % 2)
    unit = pa.array(np.ones(10_000))
    batches = (
        pa.record_batch([label, unit, *rng.random((n_features, 10_000))], column_names)
        for _ in range(n_batches)
    )
    scorer = (0, [(i + 2, 1.0) for i in range(n_features)], 0.0, MARGIN)
    tracemalloc.start()
    try:
        runs = held_out._score_batches([scorer], {}, batches)
        class_counts = [(run["pos"][0].as_py(), run["neg"][0].as_py()) for run in runs]
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert np.sum(class_counts, axis=0).tolist() == [5_000 * n_batches] * 2
    assert peak_bytes < MAX_BYTES


def test_aggregating_large_curve_uses_bounded_memory(spark, monkeypatch):
    n_over_limit = spark.sparkContext.accumulator(0)
    original_slice_sums = held_out._slice_sums

    def profiled_slice_sums(runs, cuts):
        # Warm up first so that libraries loaded on a worker's first call are not measured.
        original_slice_sums(runs, cuts)
        tracemalloc.start()
        sums = original_slice_sums(runs, cuts)
        n_over_limit.add(int(tracemalloc.get_traced_memory()[1] > MAX_BYTES))
        tracemalloc.stop()
        return sums

    monkeypatch.setattr(held_out, "_slice_sums", profiled_slice_sums)
    examples_df = spark.range(1_000_000).selectExpr(
        "double(id % 2) AS label", "double(id + 1) AS x"
    )
    [[metrics]] = evaluate_models(
        [HoldoutSet(examples_df, 1_000_000, [LinearModel(SVM, {"x": 1.0})])]
    )
    assert (metrics.au_roc, metrics.accuracy) == pytest.approx(
        (0.500001, 0.5), abs=1e-12
    )
    assert n_over_limit.value == 0
