"""The results table, which all experiments and evaluations append to."""

from __future__ import annotations

from pyspark.sql import SparkSession

from featuresweep.sinks.tables import Table

RESULTS_SCHEMA = (
    "run_id bigint, attempt int, dataset string, train_set string, test_set string, "
    "fit_on string, recipe string, seed int, ties_by_position boolean, model string, k int, "
    "n_rows bigint, au_roc double, au_pr double, accuracy double"
)


def get_results_table(spark: SparkSession, output: str) -> Table:
    """Return the table at ``<output>/results``, partitioned by model. Use ``read(only=...)`` to read one model."""
    return Table(spark, f"{output}/results", RESULTS_SCHEMA, kept_apart="model")
