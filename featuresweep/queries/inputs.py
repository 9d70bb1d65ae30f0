"""Shared readers and sources for the query inputs in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from featuresweep.datasets import BANKNOTE, INTRUSION
from featuresweep.operators.validation import filter_valid_records
from featuresweep.sources.deliveries import LandingTableSource
from featuresweep.sources.tables import read_table, table_path

TRAIN_SET = "train_full"
TEST_SET = "test_full"
DEFAULT_K = 25


def read_valid_connections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the connection records, across all sets, whose features are all non-null, finite and non-negative."""
    return filter_valid_records(read_table(spark, data_dir, "connections"), INTRUSION)


def read_valid_banknotes(
    spark: SparkSession, data_dir: str, labelled: bool = True
) -> DataFrame:
    """Read the banknote records with finite features and, if ``labelled``, class 0 or 1."""
    return filter_valid_records(
        read_table(spark, data_dir, "banknotes"), BANKNOTE, labelled
    )


def filter_by_set(records: DataFrame, *set_names: str) -> DataFrame:
    """Return the records that belong to the given sets."""
    return records.filter(col("set_name").isin(*set_names))


def connection_source(data_dir: str) -> LandingTableSource:
    """Return the source for the raw connection lines and their descriptor."""
    return LandingTableSource(
        INTRUSION,
        table_path(data_dir, "descriptor_lines"),
        table_path(data_dir, "connection_lines"),
    )


def banknote_source(data_dir: str) -> LandingTableSource:
    """Return the source for the raw banknote lines and their descriptor."""
    return LandingTableSource(
        BANKNOTE,
        table_path(data_dir, "descriptor_lines"),
        table_path(data_dir, "banknote_lines"),
    )
