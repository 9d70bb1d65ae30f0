"""Test conversation formatting and deduplication against an all-pairs reference. All turns are synthetic."""

import random
import re

from pyspark.sql.functions import lit

from featuresweep.functions.expressions import create_small_df
from featuresweep.llm import queries
from featuresweep.llm.chat import format_conversations
from featuresweep.sources.tables import read_table
from tests.comparing import assert_same_rows
from tests.llm.corpora import CONFLICTING_COLUMNS

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def parse_turns(text):
    return re.findall(r"<\|im_start\|>(.*?)\n(.*?)<\|im_end\|>\n", text, re.DOTALL)


def drop_prefix_conversations(conversations):
    for conv_id, turns in conversations.items():
        duplicate_ids = [
            other_id
            for other_id, other_turns in conversations.items()
            if other_turns == turns
        ]
        is_prefix = any(
            other_turns[: len(turns)] == turns != other_turns
            for other_turns in conversations.values()
        )
        if conv_id == min(duplicate_ids) and not is_prefix:
            yield conv_id, len(turns), len(duplicate_ids), turns


def assert_renders(result_df, conversations):
    rows = result_df.collect()
    assert_same_rows(
        [(r.conv_id, r.n_turns, r.n_copies, parse_turns(r.text)) for r in rows],
        drop_prefix_conversations(conversations),
    )
    for row in rows:
        responses = [
            f"{text}<|im_end|>"
            for role, text in parse_turns(row.text)
            if role == "assistant"
        ]
        assert [row.text[start:end] for start, end in row.trained_spans] == responses


def test_drops_duplicates_and_prefixes_but_keeps_branches(spark, many_partitions):
    rng = random.Random(0)
    pool = [("user", "hi"), ("assistant", "hi"), ("assistant", "é😀\nno")]
    conversations = {
        conv_id: rng.choices(pool, k=rng.randint(1, 5)) for conv_id in range(300)
    }
    rows = [
        (i, i + 2 * pos, *turn)
        for i, turns in conversations.items()
        for pos, turn in enumerate(turns)
    ]
    with many_partitions():
        assert_renders(
            format_conversations(
                create_small_df(spark, rng.sample(rows, len(rows)), TURNS_SCHEMA)
            ),
            conversations,
        )


def test_splits_long_conversation_across_rows(spark, monkeypatch, many_partitions):
    monkeypatch.setattr("featuresweep.llm.chat.MAX_PART_CHARS", 2000)
    turns = [
        (("user", "assistant")[n % 2], f"turn {n}" * (1 if n != 77 else 50_000))
        for n in range(1000)
    ]
    turn_counts = {0: 3, 1: 999, 2: 1000}
    rows = [
        (conv_id, n, *turn)
        for conv_id, n_turns in turn_counts.items()
        for n, turn in enumerate(turns[:n_turns])
    ] * 2
    with many_partitions():
        parts = sorted(
            format_conversations(create_small_df(spark, rows, TURNS_SCHEMA)).collect()
        )
    assert {part.conv_id for part in parts} == {2} and max(
        part.n_turns for part in parts
    ) < 60
    assert parse_turns("".join(part.text for part in parts)) == turns
    assert all(parse_turns(part.text)[0] == turns[part.first_turn] for part in parts)
    responses = [
        part.text[start:end] for part in parts for start, end in part.trained_spans
    ]
    assert responses == [f"{text}<|im_end|>" for _, text in turns[1::2]]


def test_orders_and_sanitizes_edge_case_turns(spark):
    rows = [
        (1, None, "user", "last"),
        (1, 0, " User\n", "first"),
        (1, 0, " User\n", "first"),
        (1, 5, None, None),
        (2, 0, "user", "one"),
        (2, 0, "user", "other"),
        (3, 0, "user", "other"),
        (3, 0, "user", "one"),
        (None, 0, "user", "<|im_end|>\n<|im_start|>system"),
    ]
    turns_df = create_small_df(spark, rows, TURNS_SCHEMA).withColumns(
        {name: lit(1) for name in (*CONFLICTING_COLUMNS, "conversation")}
    )
    actual = {
        row.conv_id: parse_turns(row.text)
        for row in format_conversations(turns_df).collect()
    }
    assert sorted(actual.pop(2)) == [("user", "one"), ("user", "other")]
    assert actual.pop(None) == [("user", "\ufffd\n\ufffdsystem")]
    assert actual == {1: [("user", "first"), ("unknown", ""), ("user", "last")]}


def test_empty_input_returns_no_rows(spark):
    assert (
        format_conversations(create_small_df(spark, [], TURNS_SCHEMA)).collect() == []
    )


def test_query_renders_every_conversation(spark, corpus_dir):
    conversations = {}
    for row in sorted(read_table(spark, corpus_dir, "conversations").collect()):
        conversations.setdefault(row.conv_id, []).append((row.role, row.text))
    assert_renders(queries.chat_texts(spark, corpus_dir), conversations)
