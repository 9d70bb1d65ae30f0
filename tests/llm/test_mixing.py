"""Test source targets against iterative budget redistribution, and check systematic sampling invariants."""

import math
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import cycle

import pytest

from featuresweep.functions.expressions import create_small_df
from featuresweep.llm import queries
from featuresweep.llm.mixing import MixtureConfig, assign_cyclic_weights, mix, plan_mix
from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    make_edge_case_rows,
    make_documents,
    generate_text,
    split_words,
)


def reference_source_targets(sizes, weights, share=Fraction(3, 2), max_repeats=2):
    targets, budget = {
        source: 0 for source in sizes if source not in weights
    }, share * sum(sizes.values())
    while unallocated := [source for source in sizes if source not in targets]:
        scale = (budget - sum(targets.values())) / sum(
            weights[source] for source in unallocated
        )
        capped = {
            source: max_repeats * sizes[source]
            for source in unallocated
            if scale * weights[source] > max_repeats * sizes[source]
        }
        targets |= capped or {source: scale * weights[source] for source in unallocated}
    return targets


def assert_mixture_invariants(plan, rows, weights=None, **config):
    assert_same_rows(
        [(r.doc_id, r.size, r.source) for r in plan],
        [(i, len(split_words(t)), s) for i, t, s in rows],
    )
    by_source = defaultdict(list)
    for row in plan:
        by_source[row.source].append(row)
    sizes = {
        source: sum(row.size for row in source_rows)
        for source, source_rows in by_source.items()
    }
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    for source, target in reference_source_targets(
        sizes, weights or dict(zip(sorted_sources, cycle((3, 1, 2)))), **config
    ).items():
        source_rows, rate = by_source[source], target / (sizes[source] or 1)
        assert abs(sum(row.taken for row in source_rows) - target) <= max(
            row.size for row in source_rows
        )
        for row in source_rows:
            assert (row.source_size, row.target) == (
                sizes[source],
                pytest.approx(float(target)),
            )
            assert (
                math.floor(rate) <= row.copies <= math.ceil(rate)
                and row.taken == row.copies * row.size
            )


def make_skewed_rows():
    sources = ["hot", "hot", "hot", "Z", "é", "😀", "\uffff", None, "hot"]
    return [
        (i, generate_text(i, 1 + i * 7 % 40), sources[i % 9] if i % 50 else "tiny")
        for i in range(900)
    ]


def test_query_meets_every_source_target(spark, corpus_dir):
    rows = (
        queries.read_documents(spark, corpus_dir)
        .select("doc_id", "text", "source")
        .collect()
    )
    assert_mixture_invariants(queries.source_mix(spark, corpus_dir).collect(), rows)


def test_sampling_depends_on_seed_but_not_partitioning(spark, many_partitions):
    docs_df = make_documents(spark, make_skewed_rows())
    weights_df = assign_cyclic_weights(docs_df, (3, 1, 2))
    plan = plan_mix(docs_df, weights_df).collect()
    assert_mixture_invariants(plan, make_skewed_rows())
    with many_partitions():
        assert_same_rows(plan_mix(docs_df.repartition(5), weights_df).collect(), plan)
    assert set(plan_mix(docs_df, weights_df, MixtureConfig(seed=12)).collect()) != set(
        plan
    )


def test_excludes_sources_without_valid_weight_and_caps_the_rest(spark):
    weight_rows = [
        ("hot", 1.0),
        ("hot", 0.5),
        (None, 2.0),
        ("Z", None),
        ("é", -1.0),
        ("tiny", math.nan),
        ("absent", 9.0),
    ]
    weights_df = create_small_df(spark, weight_rows, "source string, weight double")
    plan = plan_mix(
        make_documents(spark, make_skewed_rows()),
        weights_df,
        MixtureConfig(share=5, max_repeats=3),
    ).collect()
    assert_mixture_invariants(
        plan, make_skewed_rows(), {"hot": 1, None: 2}, share=Fraction(5), max_repeats=3
    )


def test_edge_case_rows_are_repeated_as_planned(awkward):
    weights_df = assign_cyclic_weights(awkward, (3, 1, 2))
    plan = plan_mix(awkward, weights_df).collect()
    mixed_df = mix(awkward, weights_df)
    assert_mixture_invariants(plan, make_edge_case_rows())
    assert mixed_df.columns == awkward.columns
    sampled_rows = mixed_df.collect()
    assert Counter(row.doc_id for row in sampled_rows) == Counter(
        row.doc_id for row in plan for _ in range(row.copies)
    )
    assert set(sampled_rows) <= set(awkward.collect())


@pytest.mark.parametrize("share", [Fraction(1, 2), Fraction(3, 2)])
def test_source_meets_target_with_heavily_duplicated_row(spark, many_partitions, share):
    rows = [
        (
            (i, generate_text(i, 10), "web")
            if i % 3
            else (None, generate_text("hot", 10), "web")
        )
        for i in range(900)
    ]
    docs_df = make_documents(spark, rows)
    config = MixtureConfig(share=float(share))
    weights_df = create_small_df(spark, [("web", 1.0)], "source string, weight double")
    plan = plan_mix(docs_df, weights_df, config).collect()
    assert_mixture_invariants(plan, rows, share=share)
    with many_partitions():
        sampled_rows = mix(docs_df.repartition(5), weights_df, config).collect()
    assert Counter(row.doc_id for row in sampled_rows) == Counter(
        row.doc_id for row in plan for _ in range(row.copies)
    )


def test_empty_input_returns_no_rows(no_documents):
    assert mix(no_documents, assign_cyclic_weights(no_documents, (1,))).collect() == []
