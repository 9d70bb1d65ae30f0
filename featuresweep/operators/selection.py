"""Feature selection using Pearson's chi-square test of each feature against the class label.

Each distinct value is treated as a category, regardless of cardinality. The contingency tables stay
distributed, partitioned by value, and are reduced to one row per feature.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_remove,
    asc,
    col,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    row_number,
    size,
    sort_array,
    struct,
    zip_with,
)

from featuresweep.datasets import Dataset
from featuresweep.functions.chi_square import normal_score, chi_square_p_value
from featuresweep.functions.expressions import nested_literal
from featuresweep.operators.cells import unpivot_features, feature_name
from featuresweep.operators.running import Ordering
from featuresweep.scratch import checkpoint_to_scratch

_N_BANDS = 65_536


def value_counts(
    records: DataFrame, dataset: Dataset, by: Sequence[str] = ()
) -> DataFrame:
    """Count rows (``n_rows``) and second-class rows (``n_second``) per group, feature ``position`` and value.

    Also supports streaming DataFrames.
    """
    unpivoted_df = unpivot_features(
        records,
        dataset.features(records),
        *by,
        dataset.is_second_class().alias("second"),
    )
    return unpivoted_df.groupBy(*by, "position", "value", "category").agg(
        count("*").alias("n_rows"), count_if("second").alias("n_second")
    )


def bucket_counts(counts_df: DataFrame, n_buckets: int = 10) -> DataFrame:
    """Aggregate numeric value counts into exact quantile buckets, keeping equal values in the same bucket.

    Without bucketing, a nearly unique feature has a p-value near 0.5 regardless of its predictive power.
    """
    counts_df = checkpoint_to_scratch(counts_df)
    ordering = Ordering.fit(counts_df, ["position"], ["value"])
    cumulative_df = ordering.running_sums(
        counts_df, {"up_to": "n_rows"}, {"total": "n_rows"}
    )
    bucket = expr(f"({n_buckets:d} * (up_to - n_rows)) div total").alias("bucket")
    return cumulative_df.groupBy("position", bucket).agg(
        F.sum("n_rows").alias("n_rows"), F.sum("n_second").alias("n_second")
    )


def scores_from_counts(
    counts_df: DataFrame, features: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``feature_no``, ``n_values``, ``statistic``, ``dof`` and ``p_value`` per group and feature.

    With two classes, the statistic is the weighted variance of the second-class proportion across
    values, divided by ``p * (1 - p)``, where ``p`` is the overall proportion. The variance is summed
    within and between narrow bands of that proportion. This avoids a join with the class totals,
    avoids catastrophic cancellation, and bounds the number of rows per feature in the window.
    """
    group_keys = (*by, "position")
    bands_df = (
        counts_df.withColumn(
            "band", expr(f"rint(n_second / n_rows * {_N_BANDS}) / {_N_BANDS}")
        )
        .groupBy(*group_keys, "band")
        .agg(
            expr("count(*) AS n_values"),
            expr("sum(n_rows) AS band_rows"),
            expr("sum(n_second) AS band_second"),
            expr("sum(pow(n_second - band * n_rows, 2) / n_rows) AS squares"),
        )
    )
    feature_window = Window.partitionBy(*group_keys)
    within_band = (
        "greatest(squares - pow(band_second - band * band_rows, 2) / band_rows, 0D)"
    )
    between_bands = "band_rows * pow(band_second / band_rows - second / total, 2)"
    variation_df = (
        bands_df.withColumns(
            {
                "total": F.sum("band_rows").over(feature_window),
                "second": F.sum("band_second").over(feature_window),
            }
        )
        .groupBy(*group_keys, "total", "second")
        .agg(
            expr("sum(n_values) AS n_values"),
            expr(f"sum({within_band} + {between_bands}) AS variation"),
        )
    )
    return scores_from_variation(variation_df, features, by)


def scores_from_variation(
    variation_df: DataFrame,
    features: Sequence[str],
    passthrough_cols: Sequence[str] = (),
) -> DataFrame:
    """Compute chi-square scores from each feature's ``n_values``, ``total``, ``second`` and ``variation``."""
    statistic = expr(
        "if(dof = 0, 0D, variation * (total / second) * (total / (total - second)))"
    )
    variation_df = variation_df.withColumn(
        "dof", expr("if(second IN (0, total), 0L, n_values - 1)")
    )
    variation_df = variation_df.withColumn("statistic", statistic)
    p_value = F.round(chi_square_p_value(col("statistic"), col("dof")), 9).alias(
        "p_value"
    )
    feature_no = (col("position") + 1).alias("feature_no")
    return variation_df.select(
        *passthrough_cols,
        feature_name(features),
        feature_no,
        "n_values",
        "statistic",
        "dof",
        p_value,
    )


def chi_square_scores(
    records: DataFrame, dataset: Dataset, by: Sequence[str] = ()
) -> DataFrame:
    """Run the chi-square test on each feature of valid records. Encoding or scaling does not affect the result."""
    return scores_from_counts(
        value_counts(records, dataset, by), dataset.features(records), by
    )


def _order_by_significance() -> list[Column]:
    """Return sort keys for p-value, then normal score, then column order. Constant features sort last."""
    z_score = F.round(normal_score(col("statistic"), col("dof")), 6)
    return [asc("p_value"), z_score.desc_nulls_last(), asc("feature_no")]


def _order_by_p_value() -> list[Column]:
    """Return MLlib's selector sort keys: p-values below about 1e-16 round to zero and column order breaks ties."""
    return [
        1 - (1 - chi_square_p_value(col("statistic"), col("dof"))),
        col("feature_no"),
    ]


def add_feature_ranks(scores_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Add 1-based ``feature_rank`` and ``rank_by_position`` columns. Each group has one row per feature.

    ``feature_rank`` breaks p-value ties by normal score; ``rank_by_position`` breaks them by column order.
    """
    sort_orders = {
        "feature_rank": _order_by_significance(),
        "rank_by_position": _order_by_p_value(),
    }
    window = Window.partitionBy(*by)
    return scores_df.withColumns(
        {
            name: row_number().over(window.orderBy(*order))
            for name, order in sort_orders.items()
        }
    )


@dataclass(frozen=True)
class FeatureRanking:
    """Feature names in column order and in rank order, reusable for any top-k selection."""

    features: tuple[str, ...]
    best_first: tuple[str, ...]

    @classmethod
    def fit(
        cls, records: DataFrame, dataset: Dataset, ties_by_position: bool = False
    ) -> FeatureRanking:
        """Rank the features of valid records, falling back to column order if the input is empty.

        ``ties_by_position`` matches MLlib, which on large tables favours earlier columns over stronger features.
        """
        features = dataset.features(records)
        order = _order_by_p_value() if ties_by_position else _order_by_significance()
        ranked_rows = (
            chi_square_scores(records, dataset).orderBy(*order).take(len(features))
        )
        return cls(features, tuple(row.feature for row in ranked_rows) or features)

    def keep(self, k: int | None) -> tuple[str, ...]:
        """Return the top ``k`` features in column order, or all if ``k`` is ``None`` or exceeds their count."""
        if k is not None and k < 1:
            raise ValueError(f"At least one feature must be kept, not {k}")
        selected = set(self.best_first[:k])
        return tuple(name for name in self.features if name in selected)


def select_features(
    records: DataFrame, dataset: Dataset, k: int | None
) -> tuple[str, ...]:
    """Return the top ``k`` features in column order. ``None`` returns all features without scanning the data."""
    return (
        dataset.features(records)
        if k is None
        else FeatureRanking.fit(records, dataset).keep(k)
    )


def compare_selections(
    records: DataFrame, dataset: Dataset, train_set: str, k_values: Sequence[int]
) -> DataFrame:
    """Count the top-k features each other set shares with ``train_set``, overall and at the same index, per k.

    A model's i-th weight applies to the i-th selected feature, so any index mismatch scores the wrong column.
    """
    ranked_df = add_feature_ranks(
        chi_square_scores(records, dataset, ["set_name"]), ["set_name"]
    )
    ranked_features = sort_array(collect_list(struct("feature_rank", "feature_no")))[
        "feature_no"
    ]
    rankings_df = checkpoint_to_scratch(
        ranked_df.groupBy("set_name").agg(ranked_features.alias("own"))
    )
    is_training = col("set_name") == train_set
    pairs_df = (
        rankings_df.filter(~is_training)
        .withColumn("trained", rankings_df.filter(is_training).select("own").scalar())
        .filter("trained IS NOT NULL")
        .withColumn("k", explode(nested_literal(list(k_values), "array<int>")))
    )
    set_top_k, train_top_k = (
        sort_array(F.slice(name, 1, col("k"))) for name in ("own", "trained")
    )
    n_shared = size(array_intersect(set_top_k, train_top_k))
    n_same_slot = size(
        array_remove(
            zip_with(set_top_k, train_top_k, lambda left, right: left == right), False
        )
    )
    return pairs_df.select(
        "set_name", "k", n_shared.alias("n_shared"), n_same_slot.alias("n_same_slot")
    )
