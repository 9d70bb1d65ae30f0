"""Test near-duplicate grouping against brute-force pairwise Jaccard similarity."""

import random
from collections import defaultdict
from itertools import combinations, product

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from featuresweep.functions.expressions import create_small_df
from featuresweep.llm import near_dedup, queries, queries_sql
from featuresweep.llm.components import components
from featuresweep.llm.near_dedup import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicates,
)
from featuresweep.llm.shingles import ShingleSets
from tests.comparing import assert_matches_sql, assert_same_rows
from tests.llm.corpora import make_edge_case_rows, make_documents, generate_text


def get_shingles(text, width=5):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, 1))
        if words
    }


def reference_connected_components(nodes, edges):
    labels = {node: node for node in nodes}
    while pending_edges := [
        edge for edge in edges if labels[edge[0]] != labels[edge[1]]
    ]:
        for src, dst in pending_edges:
            labels[src] = labels[dst] = min(labels[src], labels[dst])
    return labels


def reference_near_dedup(texts, width=5):
    shingle_sets = [get_shingles(text, width) for text in texts]
    pairs = combinations(enumerate(shingle_sets), 2)
    edges = [
        (src, dst)
        for (src, a), (dst, b) in pairs
        if a and 100 * len(a & b) >= 75 * len(a | b)
    ]
    labels = reference_connected_components(range(len(shingle_sets)), edges)
    return [
        (doc_id, len(shingles), labels[doc_id], labels[doc_id] == doc_id)
        for doc_id, shingles in enumerate(shingle_sets)
    ]


def apply_random_edits(text, n_edits, seed):
    rng, words = random.Random(seed), text.split()
    for i in range(n_edits):
        words[rng.randrange(len(words))] = f"edit{seed}x{i}"
    return " ".join(words)


def make_near_duplicate_texts():
    """Return shuffled texts: near-threshold variants, a long transitive chain, a shared template, duplicates and singletons."""
    chain_words = generate_text("chain", 600).split()
    texts = [
        apply_random_edits(generate_text("crowd", 100), 1 + seed % 4, seed)
        for seed in range(120)
    ]
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 500, 12)]
    texts += [
        f"{generate_text('template', 70)} {generate_text(seed, 9 + seed % 20)}"
        for seed in range(60)
    ]
    texts += [generate_text("copy", 30), generate_text("copy", 30).upper()] * 10 + [
        generate_text(seed, 50) for seed in range(100, 130)
    ]
    random.Random(0).shuffle(texts)
    return texts


@settings(max_examples=200, deadline=None)
@given(
    st.lists(
        st.none() | st.text("aAbÉé \n\x0b\xa0\x00", max_size=30),
        min_size=1,
        max_size=12,
    ),
    st.integers(1, 5),
)
def test_shingle_set_sizes_and_local_groups_match_brute_force(texts, width):
    shingle_sets = ShingleSets.of(pa.array(texts, pa.string()), width)
    assert list(zip(shingle_sets.sizes, shingle_sets.groups(75))) == [
        row[1:3] for row in reference_near_dedup(texts, width)
    ]


def test_long_words_differing_at_any_position_do_not_collide():
    words = ["x" * pos + "y" + "x" * (40 - pos) for pos in range(41)] + [
        "x" * length for length in range(1, 42)
    ]
    assert ShingleSets.of(pa.array([" ".join(words * 2)]), 1).sizes.tolist() == [
        len(words)
    ]


def test_groups_match_brute_force(spark):
    assert_same_rows(
        find_near_duplicates(
            make_documents(spark, make_near_duplicate_texts())
        ).collect(),
        reference_near_dedup(make_near_duplicate_texts()),
    )


def test_multi_block_clusters_match_brute_force(spark, monkeypatch, many_partitions):
    monkeypatch.setattr(near_dedup, "BLOCK_SHINGLES", 1500)
    with many_partitions():
        assert_same_rows(
            find_near_duplicates(
                make_documents(spark, make_near_duplicate_texts())
            ).collect(),
            reference_near_dedup(make_near_duplicate_texts()),
        )


def test_large_group_and_common_template_need_one_verification_pass(spark, monkeypatch):
    calls = []
    original_fn = near_dedup._confirmed_links
    monkeypatch.setattr(near_dedup, "BLOCK_SHINGLES", 4000)
    monkeypatch.setattr(
        near_dedup,
        "_confirmed_links",
        lambda *args: calls.append(args) or original_fn(*args),
    )
    texts = [
        apply_random_edits(generate_text("hot", 150), 1, seed) for seed in range(500)
    ]
    texts += [
        f"{generate_text('template', 80)} {generate_text(seed, 20, 10**9)}"
        for seed in range(500)
    ]
    component_ids = dict(
        find_near_duplicates(make_documents(spark, texts))
        .select("doc_id", "component_id")
        .collect()
    )
    assert component_ids == {
        doc_id: 0 if doc_id < 500 else doc_id for doc_id in range(1000)
    }
    assert len(calls) == 1


def test_pruned_lsh_buckets_match_all_tables_and_emit_isolated_pair_once(spark):
    base_text = generate_text("pair", 200)
    docs_df = make_documents(
        spark,
        [base_text, apply_random_edits(base_text, 1, 0), *make_near_duplicate_texts()],
    )
    signatures_df = docs_df.select(
        "doc_id", near_dedup._minhash_signature(SimilarityConfig()).alias("set")
    ).select("doc_id", "set.*")
    all_buckets = defaultdict(set)
    pruned_buckets = defaultdict(set)
    for row in signatures_df.collect():
        for key in product(row.halves[:20], row.halves[20:]):
            all_buckets[key].add(row.doc_id)
    for row in near_dedup._assign_lsh_buckets(
        signatures_df, SimilarityConfig()
    ).collect():
        pruned_buckets[row.bucket].add(row.doc_id)
    expected, actual = (
        {frozenset(ids) for ids in buckets.values() if len(ids) > 1}
        for buckets in (all_buckets, pruned_buckets)
    )
    assert actual == expected
    assert list(pruned_buckets.values()).count({0, 1}) == 1


def test_similarity_threshold_is_inclusive(spark):
    texts = [
        generate_text("at", 104, 10**9),
        generate_text("at", 79, 10**9),
        generate_text("below", 104, 10**9),
        generate_text("below", 78, 10**9),
    ]
    assert [
        row.component_id
        for row in sorted(find_near_duplicates(make_documents(spark, texts)).collect())
    ] == [0, 0, 2, 3]
    assert SimilarityConfig().miss_chance() < 4e-5


def test_drops_only_later_duplicate_from_edge_case_rows(awkward):
    expected = [
        (i, len(get_shingles(text)), 4 if i == 5 else i, i != 5)
        for i, text, _ in make_edge_case_rows()
    ]
    assert_same_rows(find_near_duplicates(awkward).collect(), expected)
    assert_same_rows(
        drop_near_duplicates(awkward).collect(),
        [row for row in awkward.collect() if row.doc_id != 5],
    )


def test_doc_id_with_two_texts_merges_both_components(spark):
    text_a = generate_text(1, 100)
    text_b = generate_text(2, 100)
    rows = [
        (1, apply_random_edits(text_a, 1, 0), "a"),
        (2, text_b, "a"),
        (3, text_a, "a"),
        (3, text_b, "a"),
    ]
    assert {
        row.component_id
        for row in find_near_duplicates(make_documents(spark, rows)).collect()
    } == {1}


def test_empty_input_returns_no_rows(no_documents):
    assert drop_near_duplicates(no_documents).collect() == []


@pytest.mark.parametrize("task_links", [1 << 19, 20])
def test_connected_components_of_paths_stars_and_cycles(spark, monkeypatch, task_links):
    monkeypatch.setattr("featuresweep.llm.components.TASK_LINKS", task_links)
    path = random.Random(1).sample(range(100), 100)
    edges = [
        *zip(path, path[1:]),
        *((n, n + 1) for n in range(200, 220)),
        *((399, n) for n in range(300, 340)),
    ]
    edges += [(500, 501), (501, 502), (502, 500), (501, 500), (600, 600)]
    expected = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    components_df = components(create_small_df(spark, edges, "one long, other long"))
    assert_same_rows(
        components_df.collect(),
        [(node, root) for node, root in expected.items() if node != root],
    )


def test_query_matches_reference_sql(spark, corpus_dir):
    assert_matches_sql(
        queries.near_duplicate_groups(spark, corpus_dir),
        corpus_dir,
        queries_sql.NEAR_DUPLICATE_GROUPS_SQL,
    )
