"""Test the numerical stability of scaling and scoring for finite values near the limits of a double."""

import statistics
from fractions import Fraction

import pytest

from featuresweep.datasets import Dataset
from featuresweep.functions.expressions import create_small_df
from featuresweep.models.held_out import HoldoutSet, evaluate_models
from featuresweep.models.linear import LOGREG, NB
from featuresweep.operators.preparation import FittedRecipe
from featuresweep.operators.profiling import describe_numeric_features
from featuresweep.operators.scaling import normalize_rows
from featuresweep.plans.classifier import Classifier

READINGS = Dataset("readings", "id", (0.0, 1.0), ("all",), "standard")
COLUMNS = {
    "plain": [0.0, 1.0, 2.0, 7.0],
    "large": [1e160, 1.0, 2.0, 0.0],
    "largest": [1e308, 1.7e308, 1.5e308, 3.0],
    "signed": [-1e308, 1e308, 0.0, 5.0],
    "tiny": [1e-200, 3e-200, 0.0, 0.0],
}


@pytest.fixture(scope="module")
def records(spark):
    schema = ", ".join(f"{name} double" for name in ("id", "class", *COLUMNS))
    return create_small_df(
        spark, zip(range(4), [0, 0, 1, 1], *COLUMNS.values()), schema
    ).repartition(2)


def test_statistics_match_exact_arithmetic(records):
    for row in describe_numeric_features(records, list(COLUMNS)).collect():
        values = COLUMNS[row.feature]
        assert row.std_value == pytest.approx(
            statistics.stdev(values), rel=1e-12, abs=0
        )
        assert row.mean_value == pytest.approx(
            statistics.mean(values), abs=1e-12 * max(values)
        )


def test_scaled_columns_have_unit_stddev_or_unit_range(records):
    standard_rows = FittedRecipe.fit(records, READINGS).apply(records).collect()
    minmax_rows = FittedRecipe.fit(records, READINGS, "minmax").apply(records).collect()
    for name in COLUMNS:
        assert statistics.stdev(row[name] for row in standard_rows) == pytest.approx(1)
        assert (
            min(row[name] for row in minmax_rows),
            max(row[name] for row in minmax_rows),
        ) == (0, 1)
    assert sorted(row.signed for row in minmax_rows) == [0, 0.5, 0.5, 1]


def test_row_normalization_does_not_overflow(spark):
    df = create_small_df(spark, [(1e308, -1e308, 1.0)], "a double, b double, c double")
    assert normalize_rows(df, df.columns, "l1").first() == pytest.approx((0.5, -0.5, 0))
    assert normalize_rows(df, df.columns, "linf").first() == pytest.approx((1, -1, 0))


def test_extreme_training_values_produce_valid_probabilities(records):
    records = records.drop("signed")
    for row in (
        Classifier.fit(records, READINGS, kinds=[LOGREG, NB]).score(records).collect()
    ):
        assert 0 <= row.logreg_probability <= 1 and 0 < row.nb_probability < 1


def test_extreme_test_values_preserve_margin_sign(spark):
    schema = "id int, class double, a double, b double"
    train_rows = [
        (0, 0, 0.2, 0.1),
        (1, 0, 0.3, 0.0),
        (2, 0, 0.1, 0.2),
        (3, 1, 0.0, 0.3),
        (4, 1, 0.2, 0.2),
        (5, 1, 0.1, 0.4),
    ]
    classifier = Classifier.fit(
        create_small_df(spark, train_rows, schema), READINGS, kinds=[LOGREG, NB]
    )
    extreme_rows = [(0, 0, 1e308, 3e307), (1, 1, 3e307, 1e308)]
    feature_stats = classifier.preparation.summary.features
    models = list(classifier.models.values())
    for model in models:
        coefficients = [
            Fraction(weight / feature_stats[name].deviation)
            for name, weight in model.weights.items()
        ]
        assert [
            sum(coef * Fraction(x) for coef, x in zip(coefficients, row[2:])) > 0
            for row in extreme_rows
        ] == [False, True]

    test_df = create_small_df(spark, extreme_rows, schema)
    scores = classifier.score(test_df, "id").select(
        "id", "logreg_probability", "nb_probability"
    )
    assert sorted(scores.collect()) == [(0, 0, 0), (1, 1, 1)]
    [metrics] = evaluate_models(
        [HoldoutSet(classifier.preparation.apply(test_df, with_unit=True), 2, models)]
    )
    assert [row[1:] for row in metrics] == [(1, 1, 1)] * 2
