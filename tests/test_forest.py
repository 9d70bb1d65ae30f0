"""Test that the random forest scores every example deterministically and performs no worse than the linear SVM."""

import numpy as np
import pytest

from featuresweep.queries.classifiers import random_forest_score
from tests import brute_force
from tests.comparing import assert_same_rows


def test_random_forest_is_deterministic_and_no_worse_than_svm(spark, sample_dir):
    rows = random_forest_score(spark, sample_dir).collect()
    assert_same_rows(
        random_forest_score(spark, sample_dir).collect(), rows, tolerance=0
    )
    rows_by_id = {row.conn_id: row for row in rows}
    train_records = brute_force.read_connections(sample_dir, "train_full")
    train_examples = brute_force.connection_examples(train_records, train_records)
    top_features = brute_force.best_first(train_examples)[:25]
    weights, _ = brute_force.train_svm(train_examples.keep(top_features))
    for records in (
        train_records,
        brute_force.read_connections(sample_dir, "test_full"),
    ):
        examples = brute_force.connection_examples(records, train_records).keep(
            top_features
        )
        labels, scores = np.array(
            [rows_by_id.pop(record["conn_id"])[2:] for record in records]
        ).T
        assert (labels == examples.y).all() and ((scores >= 0) & (scores <= 1)).all()
        svm_auc = brute_force.compute_metrics(
            brute_force.compute_margins(examples.x, weights), labels, 0
        )[0]
        assert brute_force.compute_metrics(scores, labels, 0.5)[0] >= svm_auc - 0.01
    assert not rows_by_id


@pytest.mark.parametrize("data_dir", ["one_class", "empty"], indirect=True)
def test_returns_no_scores_when_training_data_is_missing_a_class(spark, data_dir):
    assert random_forest_score(spark, data_dir).collect() == []
