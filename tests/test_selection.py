"""Tests for chi-square feature selection (against closed forms and MLlib) and approximate feature profiling."""

import math

import numpy as np
import pytest
from pyspark.ml.feature import UnivariateFeatureSelector, VectorAssembler
from pyspark.ml.linalg import Vectors
from pyspark.ml.stat import ChiSquareTest
from pyspark.sql.functions import col

from featuresweep.datasets import BANKNOTE
from featuresweep.functions.chi_square import chi_square_p_value
from featuresweep.operators.profiling import estimate_cardinalities
from featuresweep.operators.selection import FeatureRanking, chi_square_scores
from featuresweep.queries import preparation, selection
from featuresweep.queries.inputs_sql import CONNECTION_FEATURES, BANKNOTE_FEATURES
from tests import brute_force
from tests.comparing import assert_same_rows, run_sql


def compute_p_values(spark, cases):
    df = spark.createDataFrame(cases, "statistic double, dof bigint")
    return [
        row[0]
        for row in df.select(chi_square_p_value(col("statistic"), col("dof"))).collect()
    ]


def test_p_value_matches_power_series(spark):
    cases = [
        (max(dof + z * math.sqrt(2 * dof), 1e-12), dof)
        for dof in (1, 2, 3, 4, 9, 50, 80, 81, 82, 1000, 9999)
        for z in (-12, -3, -0.7, 0, 0.5, 2, 6, 30)
    ]
    cases += [(0.0, 0), (0.0, 1), (0.0, 500), (5000.0, 1)]
    assert compute_p_values(spark, cases) == pytest.approx(
        [brute_force.upper_tail(*case) for case in cases], abs=2e-11
    )


def test_p_value_is_accurate_for_large_degrees_of_freedom(spark):
    dof, z_scores = 10**12, (-2, 0, 1, 4)
    variance = 2 / (9 * dof)
    cases = [
        (dof * (1 - variance + z * math.sqrt(variance)) ** 3, dof) for z in z_scores
    ]
    assert compute_p_values(spark, cases) == pytest.approx(
        [math.erfc(z / math.sqrt(2)) / 2 for z in z_scores], abs=1e-9
    )


@pytest.fixture(scope="module")
def signals(spark):
    """Return labeled rows with five features: two with zero p-values, one weak, one uninformative and one constant."""
    return spark.range(20_000).selectExpr(
        "7D AS constant",
        "double(id div 2 % 2) AS useless",
        "double(if(id % 20 < 2, 1 - id % 2, id % 2)) AS strong",
        "double(id % 2) AS perfect",
        "double(pmod(hash(id), 5) + if(id % 2000 = 1, 1, 0)) AS weak",
        "double(id % 2) AS class",
    )


def test_scores_and_positional_tie_breaking_match_mllib(spark, signals):
    features = BANKNOTE.features(signals)
    vectors_df = VectorAssembler(
        inputCols=list(features), outputCol="features"
    ).transform(signals)
    mllib_df = ChiSquareTest.test(vectors_df, "features", "class", flatten=True)
    expected = mllib_df.selectExpr(
        "featureIndex + 1", "statistic", "degreesOfFreedom", "pValue"
    ).collect()
    assert_same_rows(
        chi_square_scores(signals, BANKNOTE).drop("feature", "n_values").collect(),
        expected,
    )

    selector = (
        UnivariateFeatureSelector(labelCol="class")
        .setFeatureType("categorical")
        .setLabelType("categorical")
    )
    selected = selector.setSelectionThreshold(5).fit(vectors_df).selectedFeatures
    assert FeatureRanking.fit(
        signals, BANKNOTE, ties_by_position=True
    ).best_first == tuple(features[i] for i in selected)


def test_tie_breaking_rules_match_references_on_connections(spark, sample_dir):
    records = brute_force.read_connections(sample_dir, "train_full")
    examples = brute_force.connection_examples(records, records)
    vectors_df = spark.createDataFrame(
        zip(examples.y.tolist(), map(Vectors.dense, examples.x)), ["label", "features"]
    )
    selector = (
        UnivariateFeatureSelector()
        .setFeatureType("categorical")
        .setLabelType("categorical")
    )

    ranks = selection.chi2_tie_rules(spark, sample_dir).orderBy("feature_no").toPandas()
    assert ranks.feature_rank.argsort().tolist() == brute_force.best_first(examples)
    assert (
        ranks.rank_by_position.argsort().tolist()
        == selector.setSelectionThreshold(41).fit(vectors_df).selectedFeatures
    )


def test_ranking_breaks_ties_by_strength_and_puts_constants_last(spark, signals):
    ranking = FeatureRanking.fit(signals, BANKNOTE)
    assert ranking.best_first == ("perfect", "strong", "weak", "useless", "constant")
    assert ranking.keep(2) == ("strong", "perfect")
    assert ranking.keep(99) == ranking.keep(None) == ranking.features
    with pytest.raises(ValueError):
        ranking.keep(0)


def test_chi_square_supports_high_cardinality_features(spark):
    unique_df = spark.range(50_000).selectExpr(
        "double(id) AS x", "double(id % 2) AS class"
    )
    row = chi_square_scores(unique_df, BANKNOTE).first()
    assert (row.n_values, row.dof, row.statistic) == (
        50_000,
        49_999,
        pytest.approx(50_000),
    )
    assert row.p_value == pytest.approx(
        brute_force.upper_tail(50_000, 49_999), abs=1e-9
    )


def test_examples_are_unchanged_when_selection_is_disabled(spark, odd_dir):
    expected_df = preparation.prepare_mixed_examples(spark, odd_dir)
    assert_same_rows(
        selection.chi2_project(spark, odd_dir, k=None).collect(), expected_df.collect()
    )


@pytest.mark.parametrize("data_dir", ["sample", "odd", "empty"], indirect=True)
def test_approx_cardinality_is_within_tolerance(spark, data_dir):
    records = run_sql(data_dir, "FROM connections").to_pylist()
    rows = selection.feature_cardinality_approx(spark, data_dir).collect()
    assert sorted(row[:2] for row in rows) == sorted(
        {(r["set_name"], f) for r in records for f in CONNECTION_FEATURES}
    )
    for set_name, feature, n_rows, n_distinct in rows:
        values = [
            record[feature] for record in records if record["set_name"] == set_name
        ]
        values = [
            value
            for value in values
            if isinstance(value, str) or value is not None and math.isfinite(value)
        ]
        assert n_rows == len(values)
        assert abs(n_distinct - len(set(values))) <= max(0.05 * len(set(values)), 2)


def test_approx_cardinality_handles_unique_nan_blank_and_signed_zero_values(spark):
    exprs = [
        "id / 7 AS huge",
        "double('NaN') AS void",
        "'' AS blank",
        "(id % 2 - 0.5D) * 0D AS zero",
    ]
    df = spark.range(300_000).selectExpr(*exprs)
    estimates = {
        row.feature: row[1:] for row in estimate_cardinalities(df, df.columns).collect()
    }
    assert estimates.pop("huge") == (300_000, pytest.approx(300_000, rel=0.05))
    assert estimates == {"void": (0, 0), "blank": (300_000, 1), "zero": (300_000, 1)}


@pytest.mark.parametrize("data_dir", ["sample", "odd", "empty"], indirect=True)
def test_approx_decile_rank_error_is_within_tolerance(spark, data_dir):
    records = [
        record
        for split in brute_force.read_banknote_splits(data_dir)
        for record in split
    ]
    rows = selection.feature_quantiles_approx(spark, data_dir).collect()
    assert [row[:3] for row in rows] == [
        (f, d, len(records)) for f in BANKNOTE_FEATURES for d in range(1, 10) if records
    ]
    for feature, decile, n_rows, boundary in rows:
        values = np.array([record[feature] for record in records])
        assert boundary in values
        assert (values < boundary).sum() <= (decile / 10 + 0.001) * n_rows + 1
        assert (values <= boundary).sum() >= (decile / 10 - 0.001) * n_rows - 1
