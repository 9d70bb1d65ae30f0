"""Training set statistics needed for preprocessing, computed in a single scan."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col, expr

from featuresweep.datasets import Dataset
from featuresweep.functions.expressions import text_columns
from featuresweep.functions.moments import SUM_UNIT, sample_stddev, scaled_sum
from featuresweep.operators import categories
from featuresweep.operators.categories import (
    Dictionary,
    InlineDictionary,
    JoinedDictionary,
)
from featuresweep.operators.cells import unpivot_features, feature_name
from featuresweep.operators.sizing import collect_if_small
from featuresweep.scratch import checkpoint_to_scratch


@dataclass(frozen=True)
class FeatureSummary:
    """The min, max, sample standard deviation and per-class sums of a feature's values or category codes."""

    low: float = 0.0
    high: float = 0.0
    deviation: float = 0.0
    class_sums: Sequence[float] = (0.0, 0.0)
    sum_unit: float = 1.0

    @property
    def scaled_class_sums(self) -> list[float]:
        """The per-class sums at unit standard deviation. ``class_sums`` is stored in multiples of ``sum_unit``."""
        return [
            total / self.deviation * self.sum_unit if self.deviation else 0.0
            for total in self.class_sums
        ]

    @property
    def is_constant(self) -> bool:
        """Whether the feature has fewer than two distinct values."""
        return self.low == self.high


@dataclass(frozen=True)
class Summary:
    """Class counts, category codes and feature statistics. Per-class pairs follow ``Dataset.classes`` order."""

    class_rows: Sequence[int]
    dictionary: Dictionary
    features: Mapping[str, FeatureSummary]

    @classmethod
    def of(cls, records: DataFrame, dataset: Dataset) -> Summary:
        """Compute summary statistics from valid records."""
        features = dataset.features(records)
        return cls.from_totals(
            aggregate_features(records, dataset),
            features,
            text_columns(records, features),
        )

    @classmethod
    def from_totals(
        cls, totals_df: DataFrame, features: Sequence[str], text_cols: Sequence[str]
    ) -> Summary:
        """Build a summary from ``aggregate_features`` output. Large dictionaries are not collected to the driver."""
        rows = collect_if_small(
            totals_df, len(features) + categories.MAX_INLINE_CATEGORIES
        )
        if rows is None:
            totals_df = checkpoint_to_scratch(totals_df)
            is_text = col("feature").isin(*text_cols)
            rows = totals_df.filter(~is_text).collect()
            dictionary, code_sums = _rank_on_cluster(
                totals_df.filter(is_text), text_cols
            )
        else:
            dictionary, code_sums = _rank_on_driver(rows, text_cols)

        numeric_rows = [row for row in rows if row.feature not in text_cols]
        summaries = {row.feature: _summarise_numeric(row) for row in numeric_rows}
        summaries |= {row.feature: _summarise_categorical(row) for row in code_sums}
        first_row = next(iter([*numeric_rows, *code_sums]), Row(n_rows=0, n_second=0))
        class_rows = (first_row.n_rows - first_row.n_second, first_row.n_second)
        return cls(
            class_rows,
            dictionary,
            {name: summaries.get(name, FeatureSummary()) for name in features},
        )

    @property
    def n_rows(self) -> int:
        """The number of records summarised."""
        return sum(self.class_rows)


def aggregate_features(records: DataFrame, dataset: Dataset) -> DataFrame:
    """Aggregate to one row per numeric feature and per text feature category. Also supports streaming DataFrames."""
    features = dataset.features(records)
    unpivoted_df = unpivot_features(
        records, features, dataset.is_second_class().alias("second")
    )
    totals_df = unpivoted_df.groupBy("position", "category").agg(
        expr("count(*) AS n_rows"),
        expr("count_if(second) AS n_second"),
        expr("min(value) AS low"),
        expr("max(value) AS high"),
        expr(sample_stddev("value")).alias("deviation"),
        expr(scaled_sum("if(second, 0D, value)")).alias("sum_first"),
        expr(scaled_sum("if(second, value, 0D)")).alias("sum_second"),
    )
    return totals_df.withColumn("feature", feature_name(features))


def _summarise_numeric(row: Row) -> FeatureSummary:
    return FeatureSummary(
        row.low,
        row.high,
        row.deviation or 0.0,
        (row.sum_first, row.sum_second),
        SUM_UNIT,
    )


def _summarise_categorical(row: Row) -> FeatureSummary:
    """Summarise category codes. Raw sums of squares are accurate as low codes are frequent, so the mean is small."""
    sum_squared_deviations = row.sum_squares - row.sum_codes**2 / row.n_rows
    stddev = math.sqrt(sum_squared_deviations / (row.n_rows - 1)) if row.high else 0.0
    class_sums = (float(row.sum_codes - row.sum_second), float(row.sum_second))
    return FeatureSummary(0.0, float(row.high), stddev, class_sums)


def _rank_on_driver(
    rows: Sequence[Row], text_cols: Sequence[str]
) -> tuple[Dictionary, list[Row]]:
    ranked = {name: categories.sort_in_code_order(rows, name) for name in text_cols}
    code_sums = [
        Row(
            feature=name,
            high=len(counts) - 1,
            n_rows=sum(row.n_rows for row in counts),
            n_second=sum(row.n_second for row in counts),
            sum_codes=sum(code * row.n_rows for code, row in enumerate(counts)),
            sum_second=sum(code * row.n_second for code, row in enumerate(counts)),
            sum_squares=sum(
                code * code * row.n_rows for code, row in enumerate(counts)
            ),
        )
        for name, counts in ranked.items()
        if counts
    ]
    return (
        InlineDictionary(
            {name: [row.category for row in counts] for name, counts in ranked.items()}
        ),
        code_sums,
    )


def _rank_on_cluster(
    counts_df: DataFrame, text_cols: Sequence[str]
) -> tuple[Dictionary, list[Row]]:
    codes_df = checkpoint_to_scratch(
        categories.add_category_codes(
            counts_df.select("feature", "category", "n_rows", "n_second")
        )
    )
    code_sums_df = codes_df.groupBy("feature").agg(
        expr("max(code) AS high"),
        expr("sum(n_rows) AS n_rows"),
        expr("sum(n_second) AS n_second"),
        expr("sum(double(code) * n_rows) AS sum_codes"),
        expr("sum(double(code) * n_second) AS sum_second"),
        expr("sum(double(code) * code * n_rows) AS sum_squares"),
    )
    return JoinedDictionary.of(codes_df, text_cols), code_sums_df.collect()
