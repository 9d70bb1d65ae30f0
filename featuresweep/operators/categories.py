"""Ordinal encoding of string features: a category's code is its zero-based rank by descending frequency.

Ties are broken by code point order. Null and unseen categories get the next unused code. Matching
is sensitive to case, whitespace and Unicode normalisation form.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_position, coalesce, col, lit, pmod

from featuresweep.functions.expressions import nested_literal, quoted, create_small_df
from featuresweep.operators.cells import unpivot_features, feature_name
from featuresweep.operators.running import Ordering
from featuresweep.operators.sizing import collect_if_small, lookup_join
from featuresweep.scratch import checkpoint_to_scratch

CODES_SCHEMA = "feature string, category string, code bigint"
MAX_INLINE_CATEGORIES = 1024


def count_categories(
    records: DataFrame, features: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Count rows per group, ``feature`` and ``category`` as ``n_rows``."""
    counts = (
        unpivot_features(records, features, *by)
        .groupBy(*by, "position", "category")
        .count()
    )
    return counts.select(
        *by, feature_name(features), "category", col("count").alias("n_rows")
    )


def add_category_codes(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add a ``code`` column to category counts. Scales to any cardinality."""
    counts = checkpoint_to_scratch(counts.withColumn("_rarity", -col("n_rows")))
    ranked_df = Ordering.fit(
        counts, (*by, "feature"), ("_rarity", "category")
    ).numbered(counts, "code")
    return ranked_df.withColumn("code", col("code") - 1).drop("_rarity")


def sort_in_code_order(counts: Sequence, feature: str) -> list:
    """Return one feature's collected count rows in the order used by ``add_category_codes``."""
    return sorted(
        (row for row in counts if row.feature == feature),
        key=lambda row: (-row.n_rows, row.category),
    )


@dataclass(frozen=True)
class InlineDictionary:
    """A category dictionary small enough to inline in the query plan, so encoding is a simple projection."""

    categories: Mapping[str, Sequence[str]]

    @property
    def features(self) -> list[str]:
        """The string features this dictionary encodes."""
        return list(self.categories)

    def encode(self, records: DataFrame) -> DataFrame:
        """Replace each string feature with its code, cast to double."""
        code_exprs = {}
        for name, values in self.categories.items():
            position = array_position(
                nested_literal(list(values), "array<string>"), col(quoted(name))
            )
            code_exprs[name] = pmod(
                coalesce(position, lit(0)) - 1, len(values) + 1
            ).cast("double")
        return records.withColumns(code_exprs) if code_exprs else records

    def as_table(self, spark: SparkSession) -> DataFrame:
        """Return one row per feature and category, with its code."""
        rows = [
            (name, value, code)
            for name, values in self.categories.items()
            for code, value in enumerate(values)
        ]
        return create_small_df(spark, rows, CODES_SCHEMA)


@dataclass(frozen=True)
class JoinedDictionary:
    """A category dictionary of any cardinality, applied by joining a lookup table."""

    codes: DataFrame
    sizes: Mapping[str, int]

    @classmethod
    def of(cls, codes: DataFrame, features: Sequence[str]) -> JoinedDictionary:
        """Wrap a stored or checkpointed table of codes."""
        sizes = dict(codes.groupBy("feature").count().collect())
        return cls(
            codes.select("feature", "category", "code"),
            {name: sizes.get(name, 0) for name in features},
        )

    @property
    def features(self) -> list[str]:
        """The string features this dictionary encodes."""
        return list(self.sizes)

    def encode(self, records: DataFrame) -> DataFrame:
        """Replace each string feature with its code, cast to double."""
        encoded_df = records
        for name, cardinality in self.sizes.items():
            lookup_df = (
                self.codes.filter(col("feature") == name)
                .select("category", "code")
                .toDF(name, "_code")
            )
            code = coalesce("_code", lit(cardinality)).cast("double")
            encoded_df = (
                lookup_join(encoded_df, lookup_df, [name])
                .withColumn(name, code)
                .drop("_code")
            )
        return encoded_df.select(*map(quoted, records.columns))

    def as_table(self, spark: SparkSession) -> DataFrame:
        """Return one row per feature and category, with its code."""
        return self.codes


Dictionary = InlineDictionary | JoinedDictionary


def fit_dictionary(records: DataFrame, features: Sequence[str]) -> Dictionary:
    """Fit a category dictionary for the given string features."""
    counts = count_categories(records, features)
    rows = collect_if_small(counts, MAX_INLINE_CATEGORIES)
    if rows is None:
        return JoinedDictionary.of(
            checkpoint_to_scratch(add_category_codes(counts)), features
        )
    return InlineDictionary(
        {
            name: [row.category for row in sort_in_code_order(rows, name)]
            for name in features
        }
    )


def read_dictionary(codes: DataFrame, features: Sequence[str]) -> Dictionary:
    """Load a category dictionary from a stored table of codes."""
    rows = collect_if_small(codes, MAX_INLINE_CATEGORIES)
    if rows is None:
        return JoinedDictionary.of(codes, features)
    rows.sort(key=lambda row: row.code)
    return InlineDictionary(
        {
            name: [row.category for row in rows if row.feature == name]
            for name in features
        }
    )
