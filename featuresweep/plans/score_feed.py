"""Evaluate the feed of scored test rows, which has at-least-once delivery per ``score_id``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, when

from featuresweep.functions.expressions import is_finite
from featuresweep.operators.evaluation import Curves, score_counts
from featuresweep.plans.run_history import RESULT_KEY, with_experiment
from featuresweep.scratch import checkpoint_to_scratch
from featuresweep.session import run_concurrently
from featuresweep.sinks.reports import render_blocks, get_report_store
from featuresweep.sinks.results import get_results_table
from featuresweep.sinks.tables import quarantine


def _rejection_reason() -> Column:
    is_invalid_score = expr(f"({is_finite('score')}) IS NOT TRUE")
    return when(is_invalid_score, "unusable_score").when(
        expr("(label IN (0, 1)) IS NOT TRUE"), "unusable_label"
    )


def filter_valid_scores(feed: DataFrame, *extra_columns: Column) -> DataFrame:
    """Return rows with a finite score and a label of 0 or 1, including redelivered duplicates."""
    return feed.filter(_rejection_reason().isNull()).select(
        "score_id", *RESULT_KEY, "score", "label", *extra_columns
    )


def deduplicate_valid_scores(feed: DataFrame) -> DataFrame:
    """Return the valid rows, deduplicated to one per ``score_id``.

    Rows with the same ID are exact duplicates, so comparing whole rows works and allows a hash aggregation.
    """
    return filter_valid_scores(feed).distinct()


def get_rejected_scores(feed: DataFrame) -> DataFrame:
    """Return the invalid rows, one per ``score_id``, with their rejection ``reason``."""
    return (
        feed.withColumn("reason", _rejection_reason())
        .filter("reason IS NOT NULL")
        .distinct()
    )


def build_feed_curves(feed: DataFrame) -> Curves:
    """Build the ROC and PR curves for each run, model and k. Slices are sized from the raw feed to avoid a shuffle."""
    return Curves.from_counts(
        score_counts(deduplicate_valid_scores(feed), RESULT_KEY),
        RESULT_KEY,
        sized_by=feed,
    )


def evaluate_feed(feed: DataFrame, runs: DataFrame, output: str) -> DataFrame:
    """Compute and store ROC AUC and PR AUC for each run, model and k, and return the stored rows.

    Appends to ``results``, each model's report and ``quarantine`` under ``output``.
    """
    spark = feed.sparkSession
    table = get_results_table(spark, output)
    auc_df, _ = run_concurrently(
        spark,
        lambda: checkpoint_to_scratch(build_feed_curves(feed).areas()),
        lambda: quarantine(get_rejected_scores(feed), output),
    )
    results = with_experiment(auc_df.withColumn("n_rows", expr("n_pos + n_neg")), runs)
    written_df = table.read([table.append(results)])
    get_report_store(spark, output).append(render_blocks(written_df))
    return written_df
