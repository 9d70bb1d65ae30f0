"""Test line deduplication against a brute-force sliding-window scan of every document."""

import random

import pytest

from featuresweep.llm import queries, queries_sql
from featuresweep.llm.line_dedup import remove_duplicate_line_runs
from tests.comparing import assert_matches_sql, assert_same_rows
from tests.llm.corpora import make_documents, generate_text, split_words


def reference_line_dedup(texts, min_lines, long_line_bytes, max_short_words=50):
    def is_long(run):
        n_bytes = sum(len(line.encode()) for _, line in run)
        n_words = sum(len(split_words(line)) for _, line in run)
        return n_bytes >= long_line_bytes or n_words > max_short_words

    seen = set()
    for doc_id, text in enumerate(texts):
        lines = text.split("\n")
        non_blank = [
            (line_number, line.strip(" \t\v\f\r"))
            for line_number, line in enumerate(lines)
            if line.strip(" \t\v\f\r")
        ]
        runs = [
            non_blank[start : start + min_lines]
            for start in range(len(non_blank) - min_lines + 1)
        ]
        for width in range(1, min_lines):
            runs += filter(
                is_long,
                (
                    non_blank[start : start + width]
                    for start in range(len(non_blank) - width + 1)
                ),
            )
        removed = set()
        for line_numbers, content in (zip(*run) for run in runs):
            if content in seen:
                removed.update(range(line_numbers[0], line_numbers[-1] + 1))
            seen.add(content)
        yield doc_id, "\n".join(
            line for n, line in enumerate(lines) if n not in removed
        ), "web", sorted(removed)


@pytest.mark.parametrize("min_lines", [1, 3, 5])
def test_removed_runs_match_brute_force(spark, many_partitions, min_lines):
    rng = random.Random(min_lines)
    pool = [
        "a",
        "a",
        "a",
        " a\r",
        "b",
        "c",
        "d",
        "",
        " \t",
        "é" * 6,
        "a much longer line",
    ]
    texts = ["\n".join(rng.choices(pool, k=rng.randrange(1, 25))) for _ in range(150)]
    with many_partitions():
        deduped = remove_duplicate_line_runs(
            make_documents(spark, texts), min_lines, long_line_bytes=12
        ).collect()
    assert_same_rows(deduped, reference_line_dedup(texts, min_lines, 12))


def test_word_counts_are_summed_over_runs_of_any_width(spark):
    rng = random.Random(0)
    pool = ["a", "a", "b", "a b", " a\tb  c\r", "a b c d e", ""]
    texts = ["\n".join(rng.choices(pool, k=rng.randrange(1, 12))) for _ in range(100)]
    deduped = remove_duplicate_line_runs(
        make_documents(spark, texts), min_lines=5, max_short_words=4
    ).collect()
    assert_same_rows(deduped, reference_line_dedup(texts, 5, 200, 4))


def test_removes_duplicate_passage_of_two_short_lines(spark):
    first = generate_text(1, 30)
    second = generate_text(2, 30)
    assert max(len(first), len(second)) < 200
    texts = [
        f"{first}\n{second}",
        f"{first}\n{second}",
        f"x\n{first}\n\n{second}\ny",
        f"{second}\n{first}",
    ]
    deduped = sorted(remove_duplicate_line_runs(make_documents(spark, texts)).collect())
    assert [row.text for row in deduped] == [texts[0], "", "x\ny", texts[3]]


def test_runs_below_min_lines_are_deduplicated_at_200_bytes_or_51_words(spark):
    def make_passages(n_bytes, n_words):
        return [
            "é" * 50 + " \n" + "a" * (n_bytes - 100),
            "b " * 25 + "\n" + "c " * (n_words - 25),
            "d " * n_words,
        ]

    short = make_passages(199, 50)
    long = make_passages(200, 51)
    deduped = sorted(
        remove_duplicate_line_runs(make_documents(spark, 2 * (short + long))).collect()
    )
    assert [row.text for row in deduped] == short + long + short + ["", "", ""]


def test_removes_duplicate_long_line_with_matching_adjacent_lines(spark):
    long_line = generate_text(3, 80)
    texts = [
        f"above\n{long_line}\nbelow",
        f"above\n{long_line}\nx",
        f"y\n{long_line}\n\nbelow",
        f"below\n{long_line}\nabove",
    ]
    deduped = sorted(remove_duplicate_line_runs(make_documents(spark, texts)).collect())
    assert [row.text for row in deduped] == [texts[0], "x", "y", "below\nabove"]


def test_detects_duplicate_run_whose_lines_first_occur_separately(spark):
    docs_df = make_documents(
        spark, ["a\n1\nb\n2\nc\n3\nd", "x\na\nb\nc\nd", "y\na\nb\n\nc\nd\nz"]
    )
    assert [row.text for row in sorted(remove_duplicate_line_runs(docs_df).collect())][
        1:
    ] == ["x\na\nb\nc\nd", "y\nz"]


def test_removes_duplicate_half_of_large_document(spark):
    half = "\n".join(map(str, range(100_000)))
    assert (
        remove_duplicate_line_runs(make_documents(spark, [f"{half}\n{half}"]))
        .first()
        .text
        == half
    )


def test_removes_only_duplicate_paragraph_from_edge_case_rows(awkward):
    expected = [
        (5, "", *row[2:], [0]) if row.doc_id == 5 else (*row, [])
        for row in awkward.collect()
    ]
    assert_same_rows(remove_duplicate_line_runs(awkward).collect(), expected)


def test_empty_input_returns_no_rows(no_documents):
    assert remove_duplicate_line_runs(no_documents).collect() == []


def test_query_matches_reference_sql(spark, corpus_dir):
    deduped_df = queries.deduplicated_lines(spark, corpus_dir)
    assert_matches_sql(deduped_df, corpus_dir, queries_sql.LINE_DEDUP_SQL)
