"""Test ROC/PR curves and AUC against known values and MLlib, and check the error bounds of the approximations."""

from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql.functions import array_repeat, col, explode, lit

from featuresweep.functions.expressions import create_small_df
from featuresweep.models import held_out
from featuresweep.models.held_out import HoldoutSet, evaluate_models
from featuresweep.models.linear import LOGREG, NB, SVM, LinearModel, sigmoid
from featuresweep.operators.curve_sketch import estimate_auc
from featuresweep.operators.evaluation import Curves
from featuresweep.queries import evaluation, evaluation_sql, streams_sql
from tests import brute_force
from tests.comparing import run_sql
from tests.hard_predictions import KNOWN_AUC_CASES


@pytest.fixture(scope="module")
def hard_cases(spark):
    """Build large groups that stress the approximations: class imbalance, ties, clustered and extreme scores."""
    uniform = "pmod(xxhash64(id), 1000003) / 1000003"
    noise = "pmod(xxhash64(-id, 1), 1000003) / 1000003"
    cases = {
        "balanced": (uniform, f"{noise} < {uniform}"),
        "rare positives": (uniform, f"{noise} < pow({uniform}, 300)"),
        "rare negatives": (uniform, f"{noise} > pow({uniform}, 300)"),
        "heavy ties": (f"if(id % 2 = 0, 0.5D, {uniform})", f"{noise} < {uniform}"),
        "crowded": (f"1 - pow({uniform}, 40)", f"{noise} < 0.3"),
        "huge": (f"sinh(1400 * ({uniform} - 0.5))", f"{noise} > {uniform}"),
        "stripes": ("id", "id div 37 % 2 = 0"),
        "constant": ("1", "id % 5 = 0"),
    }
    stack_args = ", ".join(
        f"'{name}', double({score}), double({label})"
        for name, (score, label) in cases.items()
    )
    return spark.range(30_000).selectExpr(
        f"stack({len(cases)}, {stack_args}) AS (name, score, label)"
    )


@settings(max_examples=15, deadline=None, database=None)
@given(
    st.lists(
        st.tuples(
            st.sampled_from([-1.5, -0.0, 0.0, 0.25, 0.5, 9.0]),
            st.sampled_from([0.0, 1.0]),
        ),
        min_size=1,
    )
)
def test_metrics_match_reference_implementation(spark, rows):
    scores = create_small_df(spark, rows, "score double, label double")
    expected = pytest.approx(brute_force.compute_metrics(*np.array(rows).T, cut=0))
    assert Curves.of(scores, []).areas(cut=lit(0)).first()[2:] == expected
    [[holdout_metrics]] = evaluate_models(
        [HoldoutSet(scores, len(rows), [LinearModel(SVM, {"score": 1.0})])]
    )
    assert holdout_metrics[1:] == expected


def test_auc_of_hard_predictions_matches_known_values(spark):
    confusion_cells = [(1.0, 1.0), (1.0, 0.0), (0.0, 1.0), (0.0, 0.0)]
    rows = [
        (case, *cell, n)
        for case, (counts, _) in enumerate(KNOWN_AUC_CASES)
        for cell, n in zip(confusion_cells, counts)
    ]
    counts_df = create_small_df(
        spark, rows, "matrix int, score double, label double, n int"
    )
    scores = counts_df.withColumn("n", explode(array_repeat("n", col("n"))))
    actual = sorted(Curves.of(scores, ["matrix"]).areas().collect())
    assert [row[3:] for row in actual] == [
        pytest.approx(aucs, abs=1e-12) for _, aucs in KNOWN_AUC_CASES
    ]


def test_sliced_auc_matches_mllib(spark, monkeypatch, hard_cases):
    monkeypatch.setattr("featuresweep.operators.running.SLICE_ROWS", 2000)
    scores = hard_cases.filter("name = 'heavy ties'")
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="score", numBins=0)
    expected = [
        evaluator.setMetricName(name).evaluate(scores)
        for name in ("areaUnderROC", "areaUnderPR")
    ]
    assert Curves.of(scores, ["name"]).areas().first()[3:] == pytest.approx(
        expected, abs=1e-12
    )


def test_holdout_metrics_are_exact_across_slices_and_chunks(
    spark, monkeypatch, hard_cases
):
    monkeypatch.setattr("featuresweep.models.held_out.SLICE_SCORES", 700)
    monkeypatch.setattr("featuresweep.models.held_out.CHUNK_BYTES", 1)
    tied_scores = hard_cases.filter("name = 'heavy ties'").coalesce(2)
    examples = tied_scores.selectExpr("label", "score AS x", "sin(9 * score) AS y")
    svm, logreg, nb = models = [
        LinearModel(SVM, {"x": 1.0, "y": -0.3}),
        LinearModel(LOGREG, {"y": 2.0}),
        LinearModel(NB, {"x": 1.0}, intercept=-0.5),
    ]
    scores_and_thresholds = [
        (svm.margin(), 0),
        (sigmoid(logreg.margin()), 0.5),
        ((nb.margin() > 0).cast("double"), 0.5),
    ]

    empty_metrics, metrics = evaluate_models(
        [HoldoutSet(examples.limit(0), 0, models), HoldoutSet(examples, 30_000, models)]
    )
    assert empty_metrics == [None] * 3
    for row, (score, threshold) in zip(metrics, scores_and_thresholds, strict=True):
        expected = (
            Curves.of(examples.withColumn("score", score), [])
            .areas(lit(threshold))
            .first()
        )
        assert row[1:] == pytest.approx(expected[2:], abs=1e-12)


def test_sliced_evaluation_scores_each_example_once(spark, monkeypatch, hard_cases):
    n_scored = spark.sparkContext.accumulator(0)
    original_scores = held_out._scores

    def count_and_score(columns, *model_args):
        n_scored.add(len(columns[0]))
        return original_scores(columns, *model_args)

    monkeypatch.setattr(held_out, "SLICE_SCORES", 700)
    monkeypatch.setattr(held_out, "_scores", count_and_score)
    evaluate_models(
        [
            HoldoutSet(
                hard_cases.filter("name = 'balanced'"),
                30_000,
                [LinearModel(SVM, {"score": 1.0})],
            )
        ]
    )
    n_boundary_samples = 30_000 / 700 * held_out.SAMPLE_ROWS_PER_SLICE
    assert 30_000 <= n_scored.value < 30_000 + 2 * n_boundary_samples


def assert_within_bounds(estimates, exact):
    estimates, exact = sorted(map(tuple, estimates)), sorted(map(tuple, exact))
    assert [row[:-2] for row in estimates] == [row[:-2] for row in exact]
    assert [row[-2] for row in estimates] == pytest.approx(
        [row[-2] for row in exact], abs=0.002
    )
    assert [row[-1] for row in estimates] == pytest.approx(
        [row[-1] for row in exact], abs=0.02
    )


@pytest.mark.parametrize("fan_in", [2, 64])
def test_approximate_auc_is_within_bounds_on_edge_cases(
    spark, hard_cases, monkeypatch, fan_in
):
    monkeypatch.setattr("featuresweep.operators.curve_sketch.MERGE_FAN_IN", fan_in)
    exact = Curves.of(hard_cases, ["name"]).areas()
    assert_within_bounds(estimate_auc(hard_cases, ["name"]).collect(), exact.collect())


@pytest.mark.parametrize("data_dir", ["sample", "odd", "empty"], indirect=True)
def test_approximate_auc_query_is_within_bounds(spark, everything_is_large, data_dir):
    exact = run_sql(data_dir, streams_sql.ROC_AND_PR_AUC).to_pylist()
    assert_within_bounds(
        evaluation.areas_approx(spark, data_dir).collect(),
        (row.values() for row in exact),
    )


def assert_approximates_curve(downsampled, points):
    """Check a downsampled curve against the full one. Rows of both are ``(*group_keys, threshold, tp, fp)``."""
    sampled_points = set(map(tuple, downsampled))
    curves = defaultdict(list)
    assert len(sampled_points) == len(downsampled) and sampled_points <= set(points)
    for point in sorted(points, reverse=True):
        curves[point[:-3]].append(point)
    for curve in curves.values():
        assert {curve[0], curve[-1]} <= sampled_points and len(
            sampled_points.intersection(curve)
        ) <= 201
        last_sampled = curve[0]
        for point in curve:
            last_sampled = point if point in sampled_points else last_sampled
            assert all(
                point[axis] - last_sampled[axis] <= 0.01 * curve[-1][axis]
                for axis in (-2, -1)
            )


def test_downsampled_curves_are_within_bounds_on_edge_cases(spark, hard_cases):
    curves = Curves.of(hard_cases, ["name"])
    assert_approximates_curve(
        curves.thinned().collect(), [row[:4] for row in curves.points().collect()]
    )


@pytest.mark.parametrize("data_dir", ["sample", "odd", "empty"], indirect=True)
def test_downsampled_curve_query_is_within_bounds(spark, everything_is_large, data_dir):
    points = [
        tuple(row.values())[:6]
        for row in run_sql(data_dir, evaluation_sql.CURVE_POINTS).to_pylist()
    ]
    assert_approximates_curve(
        evaluation.threshold_curve_thinned(spark, data_dir).collect(), points
    )
