"""Format chat logs as training text. Logs often hold a snapshot after every turn; only the longest is rendered."""

from __future__ import annotations

import re
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    btrim,
    coalesce,
    collect_list,
    concat,
    concat_ws,
    count,
    floor,
    length,
    lit,
    lower,
    max_by,
    md5,
    nullif,
    regexp_replace,
    size,
    sort_array,
    struct,
    transform,
    unhex,
    xxhash64,
)

from featuresweep.llm.columns import WHITESPACE, text_or_empty
from featuresweep.llm.tables import join_wide_rows, add_running_totals
from featuresweep.operators.sizing import lookup_join
from featuresweep.scratch import checkpoint_to_scratch

MAX_PART_CHARS = 1 << 22
HASH_COLUMNS = ("hash_1", "hash_2")


@dataclass(frozen=True)
class ChatTemplate:
    """Template that renders a turn as ``start``, role, newline, text, ``end``, newline. Defaults to ChatML.

    The model is trained on the text and ``end`` marker of turns whose role is ``trained_role``.
    """

    start: str = "<|im_start|>"
    end: str = "<|im_end|>"
    trained_role: str = "assistant"
    unknown_role: str = "unknown"

    def __post_init__(self) -> None:
        if not self.start or not self.end:
            raise ValueError("A template needs both markers")

    def defused(self, text: Column) -> Column:
        """Replace template markers in the text with U+FFFD so that it cannot inject a fake turn."""
        return regexp_replace(
            text, f"{re.escape(self.start)}|{re.escape(self.end)}", "\ufffd"
        )


def _render_turns(turns: DataFrame, template: ChatTemplate) -> DataFrame:
    """Render each turn as ``head`` and ``body``, with its length in ``chars`` and an identifying sort ``key``."""
    normalized_role = nullif(
        lower(btrim(F.col("role").cast("string"), lit(WHITESPACE))), lit("")
    )
    role = coalesce(normalized_role, lit(template.unknown_role))
    content_hash = md5(concat_ws(":", length(role), role, text_or_empty()))
    rendered = turns.select(
        struct(
            F.col("conv_id").isNull().alias("is_null"), F.col("conv_id").alias("id")
        ).alias("conversation"),
        struct(
            F.col("turn").isNull().alias("is_null"),
            "turn",
            unhex(content_hash).alias("content"),
        ).alias("key"),
        concat(lit(template.start), template.defused(role), lit("\n")).alias("head"),
        concat(template.defused(text_or_empty()), lit(template.end)).alias("body"),
        (role == template.trained_role).alias("is_trained"),
    )
    return rendered.withColumn(
        "chars", (length("head") + length("body") + 1).cast("long")
    )


def _add_conversation_running_totals(
    turns: DataFrame, totals: Mapping[str, str], are_long: bool
) -> DataFrame:
    """Add running totals per conversation, distributed across tasks for long ones and with a window otherwise."""
    if are_long:
        return add_running_totals(turns, ["conversation"], ["key"], totals)
    window = (
        Window.partitionBy("conversation")
        .orderBy("key")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return turns.withColumns(
        {name: F.sum(source).over(window) for name, source in totals.items()}
    )


def _add_turn_positions(turns: DataFrame, are_long: bool) -> DataFrame:
    """Deduplicate turns and add their 1-based ``position`` and their ``offset`` in the rendered conversation."""
    # Repartition short conversations up front so that later steps need no further shuffle.
    deduplicated = (
        (turns if are_long else turns.repartition("conversation"))
        .distinct()
        .withColumn("one", lit(1))
    )
    numbered = _add_conversation_running_totals(
        deduplicated, {"position": "one", "end": "chars"}, are_long
    )
    return numbered.withColumn("offset", F.col("end") - F.col("chars"))


def _compute_prefix_hashes(turns: DataFrame, are_long: bool) -> DataFrame:
    """Return each distinct turn's ``position`` and the conversation's prefix hashes ``before`` and ``after`` it.

    The rolling hash adds a 128-bit hash of each turn's position and content, so it is computed as a running total.
    """
    numbered = _add_turn_positions(
        turns.select("conversation", "key", "chars"), are_long
    )
    hashes = {
        col: xxhash64(lit(col), "position", "key.content").cast("decimal(20, 0)")
        for col in HASH_COLUMNS
    }
    totals = {f"sum_of_{col}": col for col in HASH_COLUMNS}
    with_totals = _add_conversation_running_totals(
        numbered.withColumns(hashes), totals, are_long
    )
    states = {
        "before": [F.col(total) - F.col(col) for total, col in totals.items()],
        "after": list(totals),
    }
    digests = (
        unhex(md5(concat_ws(":", *state))).alias(name) for name, state in states.items()
    )
    return with_totals.select("conversation", "position", *digests)


def _find_maximal_conversations(prefix_hashes: DataFrame) -> DataFrame:
    """Return conversations that are not a prefix of a longer one, keeping the smallest id among duplicates."""
    full_hashes = prefix_hashes.groupBy("conversation").agg(
        max_by("after", "position").alias("hash")
    )
    deduplicated = full_hashes.groupBy("hash").agg(
        F.min("conversation").alias("conversation"), count("*").alias("n_copies")
    )
    proper_prefixes = (
        prefix_hashes.filter("position > 1")
        .select(F.col("before").alias("hash"))
        .distinct()
    )
    return deduplicated.join(proper_prefixes.hint("merge"), "hash", "anti").drop("hash")


def _concat_turns(turns: DataFrame) -> DataFrame:
    """Concatenate turns into one row per conversation part, bucketing start offsets by ``MAX_PART_CHARS``."""
    turn_struct = struct("position", "offset", "head", "body", "is_trained")
    grouped = turns.groupBy(
        "conversation", "n_copies", floor(F.col("offset") / MAX_PART_CHARS)
    )
    parts = grouped.agg(sort_array(collect_list(turn_struct)).alias("turns"))
    first_turn = F.col("turns")[0]

    def get_body_span(turn: Column) -> Column:
        start = turn["offset"] - first_turn["offset"] + length(turn["head"])
        return struct(start.alias("start"), (start + length(turn["body"])).alias("end"))

    texts = transform(
        "turns", lambda turn: concat(turn["head"], turn["body"], lit("\n"))
    )
    return parts.select(
        F.col("conversation.id").alias("conv_id"),
        (first_turn["position"] - 1).alias("first_turn"),
        size("turns").cast("long").alias("n_turns"),
        "n_copies",
        array_join(texts, "").alias("text"),
        transform(
            F.filter("turns", lambda turn: turn["is_trained"]), get_body_span
        ).alias("trained_spans"),
    )


def format_conversations(
    turns: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Render the conversations in ``turns`` (``conv_id``, ``turn``, ``role``, ``text``), dropping prefixes of others.

    Each output row has ``conv_id``, the 0-based ``first_turn``, ``n_turns``, ``n_copies`` (occurrences in
    the log), ``text``, and ``trained_spans`` (``start`` and exclusive ``end``, in code points).
    Conversations longer than ``MAX_PART_CHARS`` are split into rows at turn boundaries and distributed
    across tasks. The text of all others is shuffled once. Conversations are compared by their sequence
    of roles and texts, not by turn numbers.

    Rows equal in all four columns are deduplicated. Distinct rows that share a turn number are all kept,
    ordered by hash, and null turn numbers sort last. Roles are trimmed and lowercased; a null or blank role
    becomes the template's unknown role. Null text is treated as empty. Rows with a null ``conv_id`` form
    one conversation. Other columns are ignored, and empty input returns an empty result.
    """
    rendered = _render_turns(turns, template)
    sizes = rendered.groupBy("conversation").agg(F.sum("chars").alias("chars"))
    long_ids = checkpoint_to_scratch(
        sizes.filter(F.col("chars") > MAX_PART_CHARS).select("conversation")
    )
    has_long = long_ids.count() > 0
    short_df = (
        lookup_join(rendered, long_ids, ["conversation"], "anti")
        if has_long
        else rendered
    )
    prefix_hashes = _compute_prefix_hashes(short_df, are_long=False)
    if has_long:
        long_df = lookup_join(rendered, long_ids, ["conversation"], "semi")
        prefix_hashes = prefix_hashes.union(
            _compute_prefix_hashes(long_df, are_long=True)
        )

    maximal = _find_maximal_conversations(checkpoint_to_scratch(prefix_hashes))
    texts = _concat_turns(
        _add_turn_positions(
            join_wide_rows(short_df, maximal, "conversation"), are_long=False
        )
    )
    if has_long:
        long_df = lookup_join(
            rendered,
            checkpoint_to_scratch(maximal.join(long_ids, "conversation")),
            ["conversation"],
            "inner",
        )
        texts = texts.union(_concat_turns(_add_turn_positions(long_df, are_long=True)))
    return texts
