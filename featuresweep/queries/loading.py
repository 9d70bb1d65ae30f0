"""Queries that parse raw CSV lines into typed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from featuresweep.plans.loading import ID_RANGE_COLUMNS, load_delivery
from featuresweep.queries.inputs import banknote_source, connection_source
from featuresweep.scratch import new_scratch_path


def descriptor_csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse non-blank connection lines into the typed columns defined by the descriptor."""
    return connection_source(data_dir).scan(spark).drop("file_name", "line")


def descriptor_csv_scan_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse non-blank banknote lines into the double columns defined by the descriptor."""
    return banknote_source(data_dir).scan(spark).drop("set_name", "file_name", "line")


def load_connections_validated(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the connection lines into clean and quarantine tables, and return per-file line counts by status."""
    target = load_delivery(
        spark,
        connection_source(data_dir),
        output or new_scratch_path(spark, "connections"),
    )
    return (
        target.ledger.read()
        .drop("n_unknown_class", *ID_RANGE_COLUMNS)
        .withColumnRenamed("n_first_class", "n_attack")
    )
