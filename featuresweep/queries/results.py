"""Queries that store, upsert, render, import and analyse the results of past runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from featuresweep.plans.report_import import import_reports
from featuresweep.plans.run_history import (
    get_best_and_worst_k,
    get_latest_results,
    upsert_results,
    get_resume_points,
    with_experiment,
)
from featuresweep.scratch import checkpoint_to_scratch, new_scratch_path
from featuresweep.sinks.reports import (
    render_blocks,
    get_report_store,
    with_line_numbers,
)
from featuresweep.sinks.results import get_results_table
from featuresweep.sources.tables import read_table

SECOND_LOAD_FROM = "2024-03-16"


def _split_into_two_loads(
    results: DataFrame, second_from: str
) -> tuple[DataFrame, DataFrame]:
    is_first_load = col("written_at") < second_from
    return results.filter(is_first_load), results.filter(~is_first_load)


def metrics_sink(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    second_from: str = SECOND_LOAD_FROM,
) -> DataFrame:
    """Append the unvalidated results log to the results table in two loads, and read it back."""
    table = get_results_table(spark, output or new_scratch_path(spark, "results"))
    results = with_experiment(
        read_table(spark, data_dir, "run_results"),
        read_table(spark, data_dir, "sweep_runs"),
    )
    for load_df in _split_into_two_loads(results, second_from):
        table.append(load_df)
    return table.read().select(
        "run_id", "dataset", "train_set", "test_set", "model", "k", "au_roc", "au_pr"
    )


def metrics_upsert(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    second_from: str = SECOND_LOAD_FROM,
) -> DataFrame:
    """Upsert the results log in two loads, keeping the latest result per run, model and k."""
    output = output or new_scratch_path(spark, "results")
    first_load_df, second_load_df = _split_into_two_loads(
        read_table(spark, data_dir, "run_results"), second_from
    )
    upsert_results(first_load_df, output)
    return upsert_results(second_load_df, output).drop("written_at")


def metrics_report_lines(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the latest results of known runs as one text report per model, and return the numbered lines."""
    latest_df = get_latest_results(read_table(spark, data_dir, "run_results"))
    lines = checkpoint_to_scratch(
        render_blocks(
            with_experiment(
                latest_df, read_table(spark, data_dir, "sweep_runs"), "inner"
            )
        )
    )
    get_report_store(spark, output or new_scratch_path(spark, "reports")).append(lines)
    return with_line_numbers(lines).select("model", "line_no", "run_id", "line")


def report_import(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Import the result lines of legacy text reports into a table, each with its block's header fields."""
    return import_reports(
        read_table(spark, data_dir, "report_lines"),
        output or new_scratch_path(spark, "import"),
    )


def sweep_resume_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sweep request's validation status, its progress and the feature count to resume from."""
    return get_resume_points(
        read_table(spark, data_dir, "sweep_runs"),
        read_table(spark, data_dir, "run_results"),
    )


def best_feature_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best and worst feature count for each run and model."""
    return get_best_and_worst_k(read_table(spark, data_dir, "run_results"))
