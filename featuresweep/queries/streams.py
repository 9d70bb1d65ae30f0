"""Streaming queries that process all available input files and return the stored output.

Rerunning a query with the same ``output`` processes only the files added since the last run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from featuresweep import folders
from featuresweep.datasets import INTRUSION
from featuresweep.models.linear import SVM
from featuresweep.operators.validation import BLANK
from featuresweep.plans.classifier import Classifier
from featuresweep.queries.inputs import (
    DEFAULT_K,
    TRAIN_SET,
    connection_source,
    filter_by_set,
    read_valid_connections,
)
from featuresweep.scratch import new_scratch_path
from featuresweep.sources.tables import stream_table
from featuresweep.streaming.evaluation import start_areas, start_daily_accuracy
from featuresweep.streaming.learning import start_feature_scores, start_naive_bayes
from featuresweep.streaming.records import start_loading, start_scoring


def stream_load_connections(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load connection lines as a stream, and return the load status of each non-blank line."""
    lines = stream_table(spark, data_dir, "connection_lines")
    schema = connection_source(data_dir).schema(spark)
    query, target = start_loading(
        lines, INTRUSION, schema, output or new_scratch_path(spark, "stream")
    )
    query.awaitTermination()
    loaded_df = target.read_records().select(
        "line_id", "set_name", lit("loaded").alias("status"), "service", "class"
    )
    rejected_df = target.read_quarantine().filter(col("reason") != BLANK)
    return loaded_df.unionByName(
        rejected_df.selectExpr("line_id", "set_name", "reason AS status"),
        allowMissingColumns=True,
    )


def stream_score_connections(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Classify the test connections as a stream. The SVM is trained once and saved, so restarts reuse it."""
    output = output or new_scratch_path(spark, "stream")
    model_dir = f"{output}/model"
    if not folders.exists(spark, model_dir):
        train_df = filter_by_set(read_valid_connections(spark, data_dir), TRAIN_SET)
        Classifier.fit(train_df, INTRUSION, DEFAULT_K, [SVM]).save(spark, model_dir)
    stream_df = filter_by_set(
        stream_table(spark, data_dir, "connections"), "test_full", "test_hard"
    )
    query, scores_table = start_scoring(
        stream_df, Classifier.load(spark, model_dir), output
    )
    query.awaitTermination()
    return scores_table.read().selectExpr(
        "conn_id", "set_name", "svm_margin AS score", "svm_class AS predicted_class"
    )


def stream_chi2_scores(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute chi-square scores per set from the connection stream, and return the latest snapshot."""
    stream_df = stream_table(spark, data_dir, "connections")
    query, scores_table = start_feature_scores(
        stream_df, INTRUSION, output or new_scratch_path(spark, "stream")
    )
    query.awaitTermination()
    return scores_table.newest()


def stream_nb_train(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train naive Bayes on the stream of training connections, and return the latest model snapshot."""
    stream_df = filter_by_set(stream_table(spark, data_dir, "connections"), TRAIN_SET)
    query, models_table = start_naive_bayes(
        stream_df, INTRUSION, output or new_scratch_path(spark, "stream")
    )
    query.awaitTermination()
    return models_table.newest()


def stream_daily_accuracy(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally compute confusion counts and accuracy per run, model, k and day from the score stream."""
    stream_df = stream_table(spark, data_dir, "scored_rows")
    query, accuracy_table = start_daily_accuracy(
        stream_df, output or new_scratch_path(spark, "stream")
    )
    query.awaitTermination()
    return accuracy_table.current()


def stream_areas(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally compute exact ROC AUC and PR AUC per run, model and k from the score stream."""
    query, auc_table = start_areas(
        stream_table(spark, data_dir, "scored_rows"),
        output or new_scratch_path(spark, "stream"),
    )
    query.awaitTermination()
    return auc_table.current()
