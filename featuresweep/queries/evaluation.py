"""Queries that evaluate every run, model and feature count from the feed of scored test rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from featuresweep.models.linear import decision_threshold
from featuresweep.operators.curve_sketch import estimate_auc
from featuresweep.operators.evaluation import confusion_counts
from featuresweep.plans.run_history import RESULT_KEY
from featuresweep.plans.score_feed import (
    evaluate_feed,
    build_feed_curves,
    deduplicate_valid_scores,
)
from featuresweep.scratch import new_scratch_path
from featuresweep.sources.tables import read_table


def _read_score_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "scored_rows")


def accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute confusion counts and accuracy, predicting 1 above margin 0 for the SVM and above 0.5 otherwise."""
    return confusion_counts(
        deduplicate_valid_scores(_read_score_feed(spark, data_dir)),
        RESULT_KEY,
        decision_threshold(col("model")),
    )


def threshold_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every point on the ROC and precision-recall curves."""
    return build_feed_curves(_read_score_feed(spark, data_dir)).points()


def threshold_curve_thinned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample each curve to at most 201 of its points, approximating it to within 1% on both axes."""
    return build_feed_curves(_read_score_feed(spark, data_dir)).thinned()


def area_under_roc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact area under the ROC curve."""
    return build_feed_curves(_read_score_feed(spark, data_dir)).areas().drop("au_pr")


def area_confidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ROC AUC with its standard error and 95% confidence interval.

    The interval helps distinguish real differences between feature counts from noise.
    """
    return build_feed_curves(_read_score_feed(spark, data_dir)).roc_confidence()


def area_under_pr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact trapezoidal area under the precision-recall curve."""
    return build_feed_curves(_read_score_feed(spark, data_dir)).areas().drop("au_roc")


def areas_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate ROC AUC to within 0.002 and PR AUC to within 0.02 from compact curve sketches."""
    return estimate_auc(
        deduplicate_valid_scores(_read_score_feed(spark, data_dir)), RESULT_KEY
    )


def f_measure_by_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute F1 using each distinct score as the threshold."""
    return (
        build_feed_curves(_read_score_feed(spark, data_dir))
        .f1()
        .select(*RESULT_KEY, "threshold", "f1")
    )


def best_f1_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the decision threshold with the highest F1, along with its confusion counts."""
    return build_feed_curves(_read_score_feed(spark, data_dir)).best_f1()


def evaluate_and_record(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write ROC AUC and PR AUC to the results table and text reports, then read the results back."""
    runs = read_table(spark, data_dir, "sweep_runs")
    results = evaluate_feed(
        _read_score_feed(spark, data_dir),
        runs,
        output or new_scratch_path(spark, "evaluation"),
    )
    return results.select(
        *RESULT_KEY, "dataset", "train_set", "test_set", "n_rows", "au_roc", "au_pr"
    )
