"""Incrementally update feature scores and a model from a stream of labelled records.

Both jobs keep only sums in Spark's state store, never records. Values that depend on the full dataset, such as
category indices, standard deviations and label encodings, are recomputed from the sums for each snapshot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from featuresweep.datasets import Dataset
from featuresweep.functions.expressions import text_columns
from featuresweep.models.bayes import PARAMETERS_SCHEMA, NaiveBayes
from featuresweep.operators.cells import unpivot_features
from featuresweep.operators.preparation import FittedRecipe
from featuresweep.operators.selection import scores_from_variation, value_counts
from featuresweep.operators.summary import Summary, aggregate_features
from featuresweep.operators.validation import filter_valid_records
from featuresweep.scratch import checkpoint_to_scratch
from featuresweep.sinks.tables import Table
from featuresweep.streaming.batches import require_empty_tables_for_new_stream, start

_SCORES_SCHEMA = (
    "set_name string, feature string, statistic double, dof bigint, p_value double"
)
_SUMS_SCHEMA = "set_name string, position int, n_values bigint, total bigint, second bigint, whole bigint, rest decimal(38, 18)"


def _squared_ratio_parts(second: str, total: str) -> tuple[str, str]:
    """Return SQL for the integer and fractional parts of ``second**2 / total``, which add and subtract exactly."""
    square = f"cast({second} AS decimal(18, 0)) * cast({second} AS decimal(18, 0))"
    divisor = f"greatest({total}, 1)"
    return (
        f"({square} div {divisor})",
        f"cast(double({square} % {divisor}) / {divisor} AS decimal(19, 18))",
    )


def _changes_of_sums(touched: DataFrame) -> DataFrame:
    """Compute each updated value's delta to its feature's sums, from its current counts and the batch's new rows."""
    counts = touched.groupBy("set_name", "position", "value", "category").agg(
        expr("max(n_rows) AS n_rows"),
        expr("max(n_second) AS n_second"),
        expr("max(n_rows) - count(second) AS old_rows"),
        expr("max(n_second) - count_if(second) AS old_second"),
    )
    ratio_parts = zip(
        ("whole", "rest"),
        _squared_ratio_parts("n_second", "n_rows"),
        _squared_ratio_parts("old_second", "old_rows"),
    )
    return counts.selectExpr(
        "set_name",
        "position",
        "bigint(old_rows = 0) AS n_values",
        "n_rows - old_rows AS total",
        "n_second - old_second AS second",
        *(
            f"{current} - {previous} AS {name}"
            for name, current, previous in ratio_parts
        ),
    )


def start_feature_scores(
    records: DataFrame, dataset: Dataset, output: str, every: str | None = None
) -> tuple[StreamingQuery, Table]:
    """Publish each set's chi-square scores after every batch. The table's ``newest`` load is the current snapshot.

    Each score is derived from a few sums over a feature's values. A batch updates these sums using only
    the values it contains, so its cost does not grow with the history of the stream.
    """
    features = dataset.features(records)
    records = filter_valid_records(records, dataset)
    scores_table = Table(
        records.sparkSession, f"{output}/feature_scores", _SCORES_SCHEMA
    )
    sums_table = Table(records.sparkSession, f"{output}/feature_sums", _SUMS_SCHEMA)
    require_empty_tables_for_new_stream(output, scores_table, sums_table)

    def publish_scores(touched: DataFrame, batch_id: int) -> None:
        terms = _changes_of_sums(touched).unionByName(
            sums_table.read([batch_id - 1] if batch_id else [])
        )
        sum_exprs = (F.sum(name).alias(name) for name in terms.columns[2:])
        sums_table.append(
            terms.groupBy("set_name", "position").agg(*sum_exprs), batch_id
        )
        integer_part, fractional_part = _squared_ratio_parts("second", "total")
        variation = expr(
            f"greatest(whole - {integer_part} + double(rest - {fractional_part}), 0D)"
        )
        current_sums = sums_table.read([batch_id]).withColumn("variation", variation)
        scores_table.append(
            scores_from_variation(current_sums, features, ["set_name"]), batch_id
        )

    # The aggregation emits only updated counts. Include the batch's unpivoted rows to recover the previous counts.
    unpivoted = unpivot_features(
        records, features, "set_name", dataset.is_second_class().alias("second")
    )
    updates = value_counts(records, dataset, ["set_name"]).unionByName(
        unpivoted, allowMissingColumns=True
    )
    return start(updates, publish_scores, output, every, "update"), scores_table


def start_naive_bayes(
    records: DataFrame, dataset: Dataset, output: str, every: str | None = None
) -> tuple[StreamingQuery, Table]:
    """Refit naive Bayes on standard-scaled features after every batch and publish it as the ``newest`` load."""
    features = dataset.features(records)
    text_features = text_columns(records, features)
    table = Table(records.sparkSession, f"{output}/naive_bayes", PARAMETERS_SCHEMA)
    require_empty_tables_for_new_stream(output, table)

    def publish_model(totals: DataFrame, batch_id: int) -> None:
        fitted_recipe = FittedRecipe(
            dataset,
            "standard",
            Summary.from_totals(checkpoint_to_scratch(totals), features, text_features),
        )
        table.append(
            NaiveBayes.from_preparation(fitted_recipe).parameters(totals.sparkSession),
            batch_id,
        )

    return (
        start(
            aggregate_features(filter_valid_records(records, dataset), dataset),
            publish_model,
            output,
            every,
            "complete",
        ),
        table,
    )
