"""Mix sources to target weights by systematic sampling, using only DataFrame operations."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    expr,
    floor,
    get,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    regexp_count,
    sequence,
    struct,
    try_divide,
)

from featuresweep.llm.columns import (
    WORD_PATTERN,
    row_key,
    deterministic_uniform,
    unique_column_name,
    text_or_empty,
)
from featuresweep.llm.tables import (
    join_skewed,
    join_wide_rows,
    add_row_number_per_key,
    add_running_totals,
)
from featuresweep.scratch import checkpoint_to_scratch

# Decimal addition is exact, so a prefix sum does not depend on how it is partitioned across tasks.
COPIES_TYPE = "decimal(28, 12)"


@dataclass(frozen=True)
class MixtureConfig:
    """Settings for a mix of ``share`` times the corpus word count, with at most ``max_repeats`` copies per document."""

    share: float = 1.5
    max_repeats: int = 2
    seed: int = 11

    def __post_init__(self) -> None:
        if not 0 <= self.share < math.inf or self.max_repeats < 1:
            raise ValueError(
                "A mixture needs a finite share from 0 on and at least one repeat"
            )


def _source_join_key() -> Column:
    """Build a null-safe join key for ``source`` that sorts by code point, nulls last."""
    source = col("source").cast("string")
    return struct(source.isNull().alias("is_null"), source.alias("source")).alias(
        "origin"
    )


def assign_cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` from ``cycle``, round-robin in code point order with nulls last."""
    sources = docs.select(_source_join_key(), lit(1).alias("one")).distinct()
    numbered = add_running_totals(sources, [], ["origin"], {"number": "one"})
    weight_idx = ((col("number") - 1) % len(cycle)).cast("int")
    return numbered.select(
        "origin.source", get(lit(list(map(float, cycle))), weight_idx).alias("weight")
    )


def _compute_source_targets(
    doc_sizes: DataFrame, weights: DataFrame, mixture: MixtureConfig
) -> DataFrame:
    """Compute each source's target word count, ``min(cap, level * weight)``, at the level that uses the full budget.

    Sources reach their caps in order of cap / weight. Capping the first k and splitting the rest by
    weight never overestimates the level and is exact for some k, so the level is the maximum over all k.
    """
    valid_weights = weights.filter((col("weight") > 0) & (col("weight") < math.inf))
    source_weights = valid_weights.groupBy(_source_join_key()).agg(
        F.max("weight").cast("double").alias("weight")
    )
    source_sizes = doc_sizes.groupBy("origin").agg(F.sum("size").alias("source_size"))
    cap = col("source_size") * mixture.max_repeats
    sources = checkpoint_to_scratch(
        source_sizes.join(source_weights, "origin", "left")
        .fillna(0.0, "weight")
        .withColumn("cap", cap)
    )
    total_words, total_weight = sources.agg(
        F.sum("source_size"), F.sum("weight")
    ).first()

    weighted = sources.filter("weight > 0").withColumn(
        "full_at", col("cap") / col("weight")
    )
    with_totals = add_running_totals(
        weighted, [], ["full_at", "origin"], {"caps": "cap", "weights": "weight"}
    )
    remaining_words = mixture.share * (total_words or 0) - (col("caps") - col("cap"))
    remaining_weight = greatest(
        (total_weight or 0.0) - (col("weights") - col("weight")), col("weight")
    )
    level = with_totals.agg(F.max(remaining_words / remaining_weight)).first()[0] or 0.0
    return sources.select(
        "origin",
        "source_size",
        least(cap.cast("double"), level * col("weight")).alias("target"),
    )


def _sample_copy_counts(
    docs: DataFrame, weights: DataFrame, mixture: MixtureConfig
) -> DataFrame:
    """Sample the ``copies`` of each row. ``place`` only breaks ties between duplicates, letting them span tasks."""
    size = regexp_count(text_or_empty(), lit(WORD_PATTERN)).cast("long").alias("size")
    tiebreaker = monotonically_increasing_id().alias("place")
    doc_sizes = checkpoint_to_scratch(
        docs.select(
            row_key("source").alias("key"), _source_join_key(), size, tiebreaker
        )
    )
    expected_copies = coalesce(try_divide("target", "source_size"), lit(0)).cast(
        COPIES_TYPE
    )
    with_targets = join_skewed(
        doc_sizes, _compute_source_targets(doc_sizes, weights, mixture), "origin"
    ).withColumns(
        {"expected": expected_copies, "lot": deterministic_uniform(mixture.seed, "key")}
    )
    with_totals = add_running_totals(
        with_targets,
        ["origin"],
        ["size", "lot", "key", "place"],
        {"so_far": "expected"},
    )
    end = col("so_far").cast(COPIES_TYPE) + deterministic_uniform(
        mixture.seed, "origin"
    ).cast(COPIES_TYPE)
    return with_totals.withColumn(
        "copies",
        (floor(end) - floor(end - col("expected").cast(COPIES_TYPE))).cast("int"),
    )


def plan_mix(
    docs: DataFrame, weights: DataFrame, mixture: MixtureConfig = MixtureConfig()
) -> DataFrame:
    """Return each row's ``doc_id``, ``size``, ``source_size``, ``target``, ``taken``, ``copies`` and ``source``.

    Sizes are in words. The word budget is split across sources according to ``weights`` (``source``, ``weight``).
    Each target is capped at ``max_repeats`` times the source size, and the excess is redistributed to the others.

    Each document's expected copy count is target / source_size. These are accumulated per source, shortest
    document first, from a single random offset, and a document is sampled once for each integer its
    interval crosses. Its copy count is therefore the expected value rounded up or down, and a source misses
    its target by less than the size of its longest document. Sampling is deterministic for a given seed.

    A null source is treated as a separate source. Null text has size 0. A source with no words, or without a
    positive, finite weight, gets no copies. If a source has multiple weights, the largest is used. Rows with the
    same id, text and source are sampled individually, like any others. Empty input returns an empty plan.
    """
    plan = _sample_copy_counts(docs, weights, mixture)
    sampled_words = (col("size") * col("copies")).alias("taken")
    return plan.select(
        "key.doc_id",
        "size",
        "source_size",
        "target",
        sampled_words,
        "copies",
        "origin.source",
    )


def mix(
    docs: DataFrame, weights: DataFrame, mixture: MixtureConfig = MixtureConfig()
) -> DataFrame:
    """Return each row of ``docs`` as many times as :func:`plan_mix` specifies, preserving all columns.

    Copies planned for rows with the same id, text and source are distributed among them as evenly as possible.
    """
    key_col, copies_col, count_col, row_number_col = (
        unique_column_name(docs, name) for name in ("key", "copies", "rows", "number")
    )
    totals = (
        _sample_copy_counts(docs, weights, mixture)
        .groupBy("key")
        .agg(F.sum("copies"), count("*"))
        .toDF(key_col, copies_col, count_col)
    )
    sampled_keys = checkpoint_to_scratch(totals.filter(col(copies_col) > 0))
    keyed_docs = docs.withColumn(key_col, row_key("source"))
    sampled_docs = join_wide_rows(
        keyed_docs, sampled_keys.filter(col(count_col) == 1).drop(count_col), key_col
    )
    duplicate_keys = sampled_keys.filter(col(count_col) > 1)
    if duplicate_keys.count():
        duplicate_docs = add_row_number_per_key(
            join_skewed(keyed_docs, duplicate_keys, key_col), key_col, row_number_col
        )
        allocated = duplicate_docs.withColumn(
            copies_col,
            expr(f"({copies_col} + {count_col} - {row_number_col}) div {count_col}"),
        )
        sampled_docs = sampled_docs.unionByName(
            allocated.filter(col(copies_col) > 0).drop(count_col, row_number_col)
        )
    return sampled_docs.withColumn(
        copies_col, explode(sequence(lit(1), copies_col))
    ).drop(key_col, copies_col)
