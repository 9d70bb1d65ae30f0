"""Test model training on small datasets: known weights, MLlib parity, edge cases and persistence."""

import math
from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml import Pipeline
from pyspark.ml.feature import StandardScaler, StringIndexer, VectorAssembler
from pyspark.mllib.classification import SVMWithSGD
from pyspark.mllib.regression import LabeledPoint

from featuresweep.datasets import BANKNOTE, INTRUSION
from featuresweep.functions.expressions import create_small_df
from featuresweep.models.bayes import NaiveBayes
from featuresweep.models.linear import LOGREG, MODEL_KINDS, NB
from featuresweep.models.newton import HingeNewton, LogisticNewton, fit_converged_svm
from featuresweep.models.svm import HingeDescent
from featuresweep.models.training import TrainingRequest, train_all
from featuresweep.operators.labels import LabelMapping, collapse_classes
from featuresweep.plans.classifier import Classifier
from featuresweep.queries import preparation
from featuresweep.queries.inputs import filter_by_set, read_valid_connections
from featuresweep.queries.inputs_sql import CONNECTION_FEATURES, TEXT_FEATURES
from tests.comparing import assert_same_rows

TINY_DATASET = [
    (0, 1, 0),
    (0, 2, 1),
    (0, 2, 0),
    (0, 1, 2),
    (0, 1, 1),
    (1, 0, 2),
    (1, 1, 2),
    (1, 2, 1),
]
FEATURE_NAMES = ("first x", "second.x")


def train(spark, rows, kinds):
    train_df = create_small_df(spark, rows, "label double, a double, b double").toDF(
        "label", *FEATURE_NAMES
    )
    [models] = train_all(
        [
            TrainingRequest(
                train_df,
                NaiveBayes.fit(train_df, FEATURE_NAMES),
                [FEATURE_NAMES],
                kinds,
            )
        ]
    )
    return [models[kind, FEATURE_NAMES] for kind in kinds]


def test_weights_match_reference_values(spark, monkeypatch):
    passes = []
    original_advance = HingeDescent.advance
    monkeypatch.setattr(
        HingeDescent, "advance", lambda *args: passes.append(original_advance(*args))
    )
    svm, logreg, bayes = train(spark, TINY_DATASET, MODEL_KINDS)
    points = spark.sparkContext.parallelize(
        [LabeledPoint(label, features) for label, *features in TINY_DATASET], 1
    )
    assert list(svm.weights.values()) == pytest.approx(
        SVMWithSGD.train(points, 100).weights.toArray(), abs=1e-12
    )
    assert svm.n_steps == len(passes) == 87
    assert list(logreg.weights.values()) == pytest.approx(
        [-1.0495054, 0.7775603], abs=1e-3
    )
    assert list(bayes.weights.values()) == pytest.approx(
        [math.log(0.4 * 13 / 8), math.log(0.6 * 13 / 5)]
    )
    assert bayes.intercept == pytest.approx(math.log(0.4 / 0.6))


def test_tree_aggregation_matches_flat_aggregation(spark, monkeypatch):
    [flat_model] = train(spark, TINY_DATASET, [LOGREG])
    monkeypatch.setattr("featuresweep.models.passes.MAX_TASK_BYTES", 1)
    monkeypatch.setattr("featuresweep.models.passes.BLOCK_BYTES", 1)
    monkeypatch.setattr("featuresweep.models.passes.MERGE_FAN_IN", 2)
    [tree_agg_model] = train(spark, TINY_DATASET, [LOGREG])
    assert tree_agg_model.weights == pytest.approx(flat_model.weights, abs=1e-12)


def test_training_recovers_from_cache_eviction(spark, monkeypatch):
    [baseline_model] = train(spark, TINY_DATASET, [LOGREG])
    evicted_rdds = []
    original_advance = LogisticNewton.advance

    def advance_and_evict_cache(learner, means):
        original_advance(learner, means)
        evicted_rdds.extend(
            rdd.unpersist(True)
            for rdd in spark.sparkContext._jsc.getPersistentRDDs().values()
        )

    monkeypatch.setattr(LogisticNewton, "advance", advance_and_evict_cache)
    assert train(spark, TINY_DATASET, [LOGREG]) == [baseline_model] and evicted_rdds


def test_logreg_fits_separable_classes_with_finite_weights(spark):
    [model] = train(spark, [(0, 1, 0), (0, 2, 0.5), (1, 0, 1), (1, 0.5, 3)], [LOGREG])
    w1, w2 = model.weights.values()
    assert np.isfinite([w1, w2]).all() and 2 * w1 + 0.5 * w2 < -5 and w2 > 5


def test_svm_raises_when_not_converged(spark, monkeypatch):
    monkeypatch.setattr(HingeNewton, "MAX_PASSES", 2)
    with pytest.raises(RuntimeError, match="not converged"):
        fit_converged_svm(
            create_small_df(spark, TINY_DATASET, "label double, a double, b double"),
            ["a", "b"],
            len(TINY_DATASET),
        )


def test_duplicate_features_split_weight_equally(spark):
    [model] = train(spark, [(1, 1, 1)] * 3 + [(0, 1, 1)], [LOGREG])
    assert list(model.weights.values()) == pytest.approx(
        [math.log(3) / 2] * 2, abs=1e-3
    )


def test_naive_bayes_rejects_negative_features(spark):
    with pytest.raises(ValueError, match="second.x"):
        train(spark, [(0, 1, -1), (1, 1, 1)], [NB])


def test_positive_class_defaults_to_minority_unless_specified():
    assert [
        LabelMapping(BANKNOTE, counts).second_is_positive
        for counts in ((2, 1), (1, 1), (1, 2))
    ] == [True, True, False]
    assert LabelMapping(replace(BANKNOTE, positive=1.0), (1, 2)).second_is_positive
    assert not LabelMapping(replace(BANKNOTE, positive=0.0), (2, 1)).second_is_positive


def test_preprocessing_matches_mllib_pipeline(spark, sample_dir):
    connections_df = collapse_classes(
        read_valid_connections(spark, sample_dir), INTRUSION
    )
    feature_cols = [
        f"{name}_code" if name in TEXT_FEATURES else name
        for name in CONNECTION_FEATURES
    ]
    stages = [
        StringIndexer(
            inputCols=TEXT_FEATURES, outputCols=feature_cols[1:4], handleInvalid="keep"
        ),
        VectorAssembler(inputCols=feature_cols, outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features"),
        StringIndexer(inputCol="class", outputCol="label"),
    ]
    mllib_rows = (
        Pipeline(stages=stages)
        .fit(filter_by_set(connections_df, "train_full"))
        .transform(connections_df)
        .collect()
    )
    expected = [
        (row.conn_id, row.set_name, row.label, row.features.toArray().tolist())
        for row in mllib_rows
    ]
    assert_same_rows(
        preparation.prepare_mixed_examples(spark, sample_dir).collect(), expected
    )


@pytest.mark.parametrize("inline_categories", [0, 1000])
def test_save_load_round_trip_preserves_scores(
    spark, monkeypatch, odd_dir, tmp_path, inline_categories
):
    monkeypatch.setattr(
        "featuresweep.operators.categories.MAX_INLINE_CATEGORIES", inline_categories
    )
    connections_df = read_valid_connections(spark, odd_dir)
    model_dir = str(tmp_path / "model")
    classifier = Classifier.fit(
        filter_by_set(connections_df, "train_full"), INTRUSION, 30, [LOGREG, NB]
    )
    classifier.save(spark, model_dir)

    reloaded_scores_df = Classifier.load(spark, model_dir).score(
        connections_df.drop("class", "level"), "conn_id"
    )
    assert_same_rows(
        reloaded_scores_df.collect(),
        classifier.score(connections_df, "conn_id").collect(),
        tolerance=0,
    )
    with pytest.raises(FileExistsError):
        classifier.save(spark, model_dir)
    assert [path.name for path in tmp_path.iterdir()] == ["model"]
