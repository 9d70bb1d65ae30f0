"""Test benchmark leak detection against brute-force edit distances for every item and document pair."""

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from featuresweep.functions.expressions import create_small_df
from featuresweep.llm import queries
from featuresweep.llm.cgk import ItemIndex, substring_edit_distance
from featuresweep.llm.decontamination import Matching, decontaminate, find_leaks
from featuresweep.llm.hashing import iter_text_chunks
from featuresweep.sources.tables import read_table
from tests.comparing import assert_same_rows
from tests.llm.corpora import make_documents, generate_text


def reference_edit_distance(item, text):
    positions = np.arange(len(text) + 1)
    row = np.zeros(len(text) + 1, int)
    text = np.array(text, object)
    for word in item:
        row = np.minimum(row + 1, np.append(row[0] + 1, row[:-1] + (text != word)))
        row = np.minimum.accumulate(row - positions) + positions
    return int(row.min())


def make_contaminated_text(item, n_edits, seed):
    rng, words = random.Random(seed), item.split()
    for _ in range(n_edits):
        pos = rng.randrange(len(words))
        edit_type = rng.randrange(3)
        words[pos : pos + (edit_type > 0)] = ["edit"] * (edit_type < 2)
    return " ".join(
        [
            generate_text(f"before {seed}", seed % 30),
            *words,
            generate_text(f"after {seed}", seed % 7),
        ]
    )


def make_benchmark(spark, items):
    return create_small_df(spark, items, "item_id long, text string")


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.integers(0, 3), min_size=1, max_size=80),
    st.lists(st.integers(0, 3), max_size=90),
)
def test_bit_vector_edit_distance_matches_dynamic_programming(item, text):
    assert substring_edit_distance(item, text) == reference_edit_distance(item, text)


@pytest.mark.parametrize("block_bytes", [1 << 20, 2000])
def test_leaks_match_brute_force(spark, monkeypatch, block_bytes):
    monkeypatch.setattr("featuresweep.llm.decontamination.BLOCK_BYTES", block_bytes)
    items = [
        generate_text(length, length, 300)
        for length in (5, 9, 15, 31, 64, 65, 127, 300)
    ]
    texts = [
        make_contaminated_text(item, len(item.split()) * edit_pct // 100, edit_pct)
        for item in items
        for edit_pct in (0, 9, 20, 30, 50)
    ]
    texts += [
        f"{items[1]} {items[2]}",
        *(generate_text(seed, 200, 300) for seed in "abcde"),
    ]
    expected = [
        (doc_id, distance, item_id, len(item))
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(map(str.split, items))
        if (distance := reference_edit_distance(item, text.split())) <= len(item) // 5
    ]
    leaks_df = find_leaks(
        make_documents(spark, texts), make_benchmark(spark, enumerate(items))
    )
    assert_same_rows(leaks_df.selectExpr("doc_id", "inline(leaks)").collect(), expected)


def test_recall_meets_target_at_max_edit_distance():
    items = [generate_text(seed, 10 + seed % 90, 500) for seed in range(200)]
    config = Matching()
    table = pa.table({"item_id": range(len(items)), "text": items})
    index = ItemIndex(
        table, config.max_edit_percent, config.min_words, config.recall, config.seed
    )
    texts = pa.array(
        make_contaminated_text(items[n % 200], len(items[n % 200].split()) // 5, n)
        for n in range(2000)
    )
    leaks_per_text = [
        leaks for chunk in iter_text_chunks(texts) for leaks in index.search(chunk)
    ]
    assert (
        np.mean(
            [
                [leak["item_id"] for leak in leaks] == [n % 200]
                for n, leaks in enumerate(leaks_per_text)
            ]
        )
        >= 0.995
    )


def test_matches_ignore_case_punctuation_and_whitespace_but_do_not_span_documents(
    spark,
):
    items = ["Die Straße ist, wie sie sagt, lang.", "这是一个测试句子", "too short"]
    texts = [
        "x DIE STRASSE\nist — “wie”\xa0sie sagt lang!",
        "前面这是一个测试句子后面",
        "too short",
    ]
    texts += ["die straße ist", "wie sie sagt lang"]
    leaks_df = find_leaks(
        make_documents(spark, texts), make_benchmark(spark, enumerate(items))
    )
    assert_same_rows(
        leaks_df.selectExpr("doc_id", "inline(leaks)").collect(),
        [(0, 0, 0, 7), (1, 0, 1, 8)],
    )


def test_edge_case_rows_are_dropped_only_if_contaminated(spark, awkward):
    longest_text_suffix = " ".join(generate_text(9, 150_000, 10**6).split()[-20:])
    items = [
        (1, generate_text(4, 20)),
        (1, generate_text(4, 20)),
        (None, generate_text(8, 20)),
        (2, None),
        (3, ""),
        (4, longest_text_suffix),
    ]
    expected = [
        row
        for row in awkward.collect()
        if row.doc_id not in (4, 5, None, 2**63 - 1) or row.text is None
    ]
    assert_same_rows(
        decontaminate(awkward, make_benchmark(spark, items)).collect(), expected
    )


def test_handles_empty_corpus_or_benchmark(spark, no_documents):
    assert (
        decontaminate(
            no_documents, make_benchmark(spark, [(1, generate_text(1, 20))])
        ).collect()
        == []
    )
    assert (
        decontaminate(
            make_documents(spark, [generate_text(1, 20)]), make_benchmark(spark, [])
        ).count()
        == 1
    )


def test_query_flags_documents_containing_benchmark_items(spark, corpus_dir):
    items = [
        row.text.casefold()
        for row in read_table(spark, corpus_dir, "benchmark").collect()
    ]
    docs = queries.read_documents(spark, corpus_dir).collect()
    expected = [
        (row.doc_id, any(item in row.text.casefold() for item in items)) for row in docs
    ]
    assert_same_rows(
        queries.benchmark_leaks(spark, corpus_dir)
        .select("doc_id", "contaminated")
        .collect(),
        expected,
    )
