"""Test toxicity features against hand-computed values and scores against held-out labels. Insults are synthetic."""

import os
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import expr

from featuresweep.functions.expressions import create_small_df
from featuresweep.llm import queries
from featuresweep.llm.toxicity import ToxicityModel, TrainingConfig
from featuresweep.llm.toxicity_features import (
    FEATURES,
    extract_dense_features,
    extract_vocabulary_terms,
)
from featuresweep.sources.tables import read_table
from tests.comparing import assert_same_rows
from tests.llm.corpora import make_documents, generate_text

LABELS_SCHEMA = "doc_id long, toxic int"
SMALL_TRAINING_CONFIG = TrainingConfig(n_trees=3)


def compute_features(*texts):
    terms = pa.array(["zorgle", "zorgl*"])
    weights = np.array([[2.0], [3.0], [0.0]])
    rows = extract_dense_features(
        pa.array(texts), terms, weights, np.zeros(len(texts), int)
    )
    return dict(zip(FEATURES, rows.T.tolist()))


@pytest.fixture(scope="module")
def model(spark):
    """Train a model on texts where the made-up word ``zorgle`` marks the toxic class."""
    docs = make_documents(
        spark, [generate_text(i, 30) + " zorgle" * (i % 4 == 0) for i in range(400)]
    )
    return ToxicityModel.fit(
        docs,
        create_small_df(
            spark, [(i, int(i % 4 == 0)) for i in range(400)], LABELS_SCHEMA
        ),
        SMALL_TRAINING_CONFIG,
    )


def test_features_match_hand_computed_values():
    features = compute_features(
        "YOU are 1d!0t, st00pid s.c.u.m!! Zorgle zorglers id10t", "", "idiot", "you"
    )
    assert features["listed_hits"] == [3, 0, 1, 0] and features["listed_density"] == [
        3 / 8,
        0,
        1,
        0,
    ]
    assert features["learned_evidence"] == [2, 0, 0, 0] and features[
        "stem_evidence"
    ] == [6, 0, 0, 0]
    assert features["second_person_proximity"] == [0.9, 0, 0, 0]
    assert features["obfuscation_rate"] == [4 / 8, 0, 0, 0] and features[
        "shouted_rate"
    ] == [1 / 8, 0, 0, 0]
    assert features["capital_rate"] == [4 / 54, 0, 0, 0] and features[
        "punctuation_rate"
    ] == [7 / 54, 0, 0, 0]
    assert features["exclamation_rate"] == [3 / 8, 0, 0, 0]


def test_terms_are_words_and_stems():
    terms = extract_vocabulary_terms(
        pa.array(["Éléphants, ÉLÉPHANTS at éléphe", "", "at"])
    ).to_pylist()
    assert terms == [
        ["éléphants", "éléph*", "éléphan*", "at", "éléphe", "éléph*"],
        [],
        ["at"],
    ]


def test_learned_toxic_word_is_detected_at_any_position(spark, model):
    texts = [
        generate_text("a", 30),
        f"ZORGLE! {generate_text('b', 30)}",
        f"{generate_text('c', 5000)} zorgle",
        generate_text("d", 5000),
        None,
    ]
    assert [
        round(row.score)
        for row in sorted(model.score(make_documents(spark, texts)).collect())
    ] == [0, 1, 1, 0, 0]


def test_save_and_load_preserves_edge_case_scores(
    spark, model, awkward, no_documents, tmp_path
):
    model.save(spark, f"{tmp_path}/model")
    scored_rows = model.score(awkward).collect()
    assert_same_rows([row[:-1] for row in scored_rows], awkward.collect())
    assert all(0 <= row.score < 0.5 for row in scored_rows)
    assert_same_rows(
        ToxicityModel.load(spark, f"{tmp_path}/model").score(awkward).collect(),
        scored_rows,
    )
    assert model.score(no_documents).collect() == []


@pytest.mark.parametrize(
    ("labels", "score"),
    [([], 0), ([(4, 1), (6, None), (None, 0)], 1), ([(4, 0), (4, 0)], 0)],
)
def test_scores_are_constant_when_a_class_is_missing(spark, awkward, labels, score):
    scored_df = ToxicityModel.fit(
        awkward, create_small_df(spark, labels, LABELS_SCHEMA), SMALL_TRAINING_CONFIG
    ).score(awkward)
    assert {row.score for row in scored_df.collect()} == {score}


def test_fit_handles_edge_case_rows(spark, awkward):
    labels = create_small_df(
        spark, [(1, 0), (3, 0), (4, 1), (6, 1), (7, 0), (2**63 - 1, 0)], LABELS_SCHEMA
    )
    assert all(
        0 <= row.score <= 1
        for row in ToxicityModel.fit(awkward, labels, SMALL_TRAINING_CONFIG)
        .score(awkward)
        .collect()
    )


def test_held_out_scores_are_accurate_and_calibrated(spark, samples):
    data_dir = os.path.join(samples, "sf0.1")
    rows = (
        queries.toxicity_scores(spark, data_dir)
        .join(read_table(spark, data_dir, "labels"), "doc_id")
        .collect()
    )
    assert all(
        row.held_out == (crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    score, predicted, toxic = np.array(
        [(row.score, row.predicted, row.toxic) for row in rows if row.held_out]
    ).T
    assert (predicted == (score >= 0.5)).all()
    assert predicted[toxic == 1].mean() > 0.9 and predicted[toxic == 0].mean() < 0.01
    assert abs(score.mean() - toxic.mean()) < 0.01


def test_model_trained_on_small_sample_generalizes_across_languages(
    spark, samples, corpus_dir
):
    model = ToxicityModel.fit(
        queries.read_documents(spark, corpus_dir),
        read_table(spark, corpus_dir, "labels"),
    )
    eval_dir = os.path.join(samples, "sf0.1")
    unseen_df = queries.read_documents(spark, eval_dir).join(
        queries.read_documents(spark, corpus_dir), "text", "anti"
    )
    scored_df = model.score(
        unseen_df.join(read_table(spark, eval_dir, "labels"), "doc_id")
    )
    flagged_rate = dict(
        scored_df.groupBy("toxic").agg(expr("avg(int(score >= 0.5))")).collect()
    )
    assert flagged_rate[1] > 0.9 and flagged_rate[0] < 0.01


def test_held_out_labels_do_not_leak_into_scores(spark, sample_dir, tmp_path):
    flipped_label = expr("if(crc32(string(doc_id)) % 5 = 0, 1 - toxic, toxic)")
    read_table(spark, sample_dir, "labels").withColumn(
        "toxic", flipped_label
    ).write.parquet(f"{tmp_path}/labels.parquet")
    read_table(spark, sample_dir, "documents").select("doc_id", "text").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert_same_rows(
        *(
            queries.toxicity_scores(spark, data_dir).collect()
            for data_dir in (sample_dir, str(tmp_path))
        )
    )
