"""Find and remove documents that contain an exact or fuzzy match of a benchmark item."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_set,
    explode,
    expr,
    from_json,
    lit,
    octet_length,
    size,
    sort_array,
    to_json,
    xxhash64,
)

from featuresweep.llm.cgk import ItemIndex
from featuresweep.llm.columns import row_key, unique_column_name, valid_utf8_text
from featuresweep.llm.hashing import iter_text_chunks
from featuresweep.llm.shipping import broadcast_with_code
from featuresweep.llm.tables import join_wide_rows, add_running_totals
from featuresweep.scratch import checkpoint_to_scratch

BLOCK_BYTES = 4 << 20
ITEM_OVERHEAD_BYTES = 200
LEAKS_SCHEMA = "array<struct<distance: int, item_id: long, item_words: int>>"


@dataclass(frozen=True)
class Matching:
    """Settings for matching a document span to a benchmark item.

    A span matches if its word-level edit distance is at most ``max_edit_percent`` of the item's word count.
    Case, punctuation and whitespace are ignored. Items with fewer than ``min_words`` words are skipped,
    because clean texts contain them by chance. Exact matches are always found; for matches at the
    edit limit, hash tables are added until the target ``recall`` is reached on simulated cases.
    """

    max_edit_percent: int = 20
    min_words: int = 5
    recall: float = 0.995
    seed: int = 11

    def __post_init__(self) -> None:
        if not (
            0 <= self.max_edit_percent <= 35
            and self.min_words >= 1
            and 0 < self.recall < 1
        ):
            raise ValueError(
                "Matching needs 0 to 35 percent of edits, at least one word and a recall below 1"
            )


def _split_into_blocks(benchmark: DataFrame) -> list[DataFrame]:
    """Deduplicate the items and split them into blocks of at most ``BLOCK_BYTES`` plus one item."""
    items = benchmark.select(
        col("item_id").cast("long"), valid_utf8_text().alias("text")
    ).distinct()
    items = checkpoint_to_scratch(
        items.withColumn(
            "size", octet_length("text").cast("long") + ITEM_OVERHEAD_BYTES
        )
    )
    n_blocks = -(-(items.agg(F.sum("size")).first()[0] or 1) // BLOCK_BYTES)
    if n_blocks == 1:
        return [items]
    with_totals = add_running_totals(
        items.withColumn("lot", xxhash64("item_id", "text")),
        [],
        ["lot"],
        {"end": "size"},
    )
    with_blocks = checkpoint_to_scratch(
        with_totals.withColumn("block", expr(f"(end - size) div {BLOCK_BYTES}"))
    )
    return [with_blocks.filter(col("block") == block) for block in range(n_blocks)]


def _broadcast_index(block: DataFrame, matching: Matching) -> Broadcast:
    index = ItemIndex(
        block.toArrow(),
        matching.max_edit_percent,
        matching.min_words,
        matching.recall,
        matching.seed,
    )
    return broadcast_with_code(block.sparkSession, index)


def _search_index(index: Broadcast) -> Column:
    leak_type = pa.struct(
        {"distance": pa.int32(), "item_id": pa.int64(), "item_words": pa.int32()}
    )

    @arrow_udf(LEAKS_SCHEMA)
    def search_texts(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                matches
                for chunk in iter_text_chunks(texts)
                for matches in index.value.search(chunk)
            ],
            pa.list_(leak_type),
        )

    return search_texts(valid_utf8_text())


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    matching: Matching = Matching(),
    column: str = "leaks",
) -> DataFrame:
    """Add ``column`` to ``docs``, listing the ``benchmark`` items (``item_id``, ``text``) found in each document.

    Each entry has the word-level edit ``distance``, ``item_id`` and ``item_words``, closest match first.
    Item-sized sliding windows are embedded by random walks, looked up in hash tables of sampled
    steps, and verified by exact edit distance, so no match beyond the limit is reported.

    A benchmark that fits in one block is matched without a shuffle. A larger one takes one scan
    per block, so that no task or broadcast holds more than one block.

    Null and empty texts in either table never match. Duplicate items count once, duplicate documents
    each get a result, ids may be null, and other columns pass through. Either table may be empty.
    """
    blocks = _split_into_blocks(benchmark)
    if len(blocks) == 1:
        return docs.withColumn(
            column, sort_array(_search_index(_broadcast_index(blocks[0], matching)))
        )

    def find_block_matches(block: DataFrame) -> DataFrame:
        index = _broadcast_index(block, matching)
        matches = checkpoint_to_scratch(
            docs.select(
                row_key().alias("key"), explode(_search_index(index)).alias("leak")
            )
        )
        index.destroy()
        return matches

    key_col = unique_column_name(docs, f"{column}_key")
    leaks_col = unique_column_name(docs, f"{column}_found")
    matches = (
        reduce(DataFrame.union, map(find_block_matches, blocks))
        .groupBy("key")
        .agg(collect_set("leak").alias("leaks"))
    )
    serialized = matches.select(
        col("key").alias(key_col), to_json(sort_array("leaks")).alias(leaks_col)
    )
    joined = join_wide_rows(
        docs.withColumn(key_col, row_key()), serialized, key_col, "left"
    )
    return joined.withColumn(
        column, from_json(coalesce(leaks_col, lit("[]")), LEAKS_SCHEMA)
    ).drop(key_col, leaks_col)


def decontaminate(
    docs: DataFrame, benchmark: DataFrame, matching: Matching = Matching()
) -> DataFrame:
    """Drop the rows of ``docs`` in which :func:`find_leaks` finds a benchmark item. Other rows are unchanged."""
    leaks_col = unique_column_name(docs, "leaks")
    return (
        find_leaks(docs, benchmark, matching, leaks_col)
        .filter(size(leaks_col) == 0)
        .drop(leaks_col)
    )
