"""Test quality statistics against a pure-Python reference, and learned rules against the ground-truth rule."""

import random
import re
from collections import Counter
from unicodedata import category

from pyspark.sql.functions import avg, col, expr, lit

from featuresweep.functions.expressions import create_small_df
from featuresweep.llm import queries
from featuresweep.llm.decision_list import Condition, DecisionList, learn_decision_list
from featuresweep.llm.labelled import sample_labelled_texts
from featuresweep.llm.quality import (
    drop_low_quality,
    evaluate_quality,
    learn_quality_rules,
)
from featuresweep.sources.tables import read_table
from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    make_edge_case_rows,
    make_documents,
    generate_text,
    split_words,
)

BASE_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]
LABELS_SCHEMA = "doc_id long, quality int"


def reference_base_counts(doc_id, text, *_):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    n_repeat = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols, failed = len(re.findall("[#*$%&|<>]", text or "")), len(
        words
    ) < 50 or 2 * n_repeat > len(words)
    return (
        doc_id,
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat,
        failed,
    )


def examples(spark, seed, is_positive, noise):
    rng = random.Random(seed)
    points = [[rng.random() for _ in range(4)] for _ in range(1500)]
    rows = [
        (*point, is_positive(*point[:3]) != (rng.random() < noise)) for point in points
    ]
    return create_small_df(
        spark, rows, "x double, y double, z double, lot double, positive boolean"
    ).coalesce(1)


def test_counts_match_brute_force(spark):
    rng = random.Random(0)
    pool = [
        "a ",
        "a ",
        "b ",
        "a",
        "1 ",
        "é😀",
        "\n",
        "\r\n",
        "\x0b",
        "\xa0",
        "\x01",
        "#<",
        " ",
    ]
    texts = ["".join(rng.choices(pool, k=rng.randrange(200))) for _ in range(300)]
    texts += [
        "a",
        "a a",
        "a a a",
        "a a a a",
        generate_text(1, 49),
        generate_text(1, 50),
        f"{generate_text(1, 45)} {generate_text(1, 15)}",
    ]
    quality_df = evaluate_quality(make_documents(spark, texts), DecisionList())
    assert_same_rows(
        quality_df.select(BASE_COLUMNS).collect(),
        [reference_base_counts(*row) for row in enumerate(texts)],
    )


def test_character_class_counts_match_brute_force(spark):
    rng = random.Random(1)
    texts = [
        "".join(rng.choices("az AZÉéßЖ中😀1#.\t\f\xa0\u0301", k=rng.randrange(60)))
        for _ in range(200)
    ]
    categories_per_text = [
        list(map(category, "".join(split_words(text)))) for text in texts
    ]
    expected = [
        (n, categories.count("Lu"), sum(code[0] not in "LM" for code in categories))
        for n, categories in enumerate(categories_per_text)
    ]
    quality_df = evaluate_quality(make_documents(spark, texts), DecisionList())
    assert_same_rows(
        quality_df.select("doc_id", "n_capitals", "n_non_letters").collect(), expected
    )


def test_partial_hash_collisions_are_not_counted_as_repeated_trigrams(spark):
    text = " ".join(map(str, [*range(400_000), 0, 1, 2]))
    assert (
        evaluate_quality(make_documents(spark, [text]), DecisionList())
        .first()
        .n_repeat_words
        == 6
    )


def test_learns_two_conjunctions_from_noisy_labels(spark):
    def ground_truth(x, y, z):
        return x > 0.7 and y <= 0.4 or z <= 0.1

    rules = learn_decision_list(
        examples(spark, 1, ground_truth, noise=0.03), ["x", "y", "z"]
    )
    holdout_df = examples(spark, 2, ground_truth, noise=0)
    assert (
        holdout_df.filter(expr(rules.sql()).isNotNull() != col("positive")).count() < 30
    )
    assert sorted(
        sorted(condition.statistic for condition in rule) for rule in rules.rules
    ) == [["x", "y"], ["z"]]


def test_learns_no_rules_from_pure_noise(spark):
    assert (
        learn_decision_list(
            examples(spark, 1, lambda *_: False, noise=0.1), ["x", "y", "z"]
        )
        == DecisionList()
    )


def test_first_matching_rule_determines_reason(spark):
    rules = DecisionList(
        (
            (Condition("capital_share", ">", 0.5),),
            (Condition("symbols_per_word", ">", 0.0),),
        )
    )
    texts = [
        generate_text(1, 60),
        f"{generate_text(1, 60)} #",
        f"{generate_text(1, 60).upper()} #",
        "SHORT #",
    ]
    reasons = [
        row.reason
        for row in sorted(
            evaluate_quality(make_documents(spark, texts), rules).collect()
        )
    ]
    assert reasons == [
        None,
        "symbols_per_word > 0",
        "capital_share > 0.5",
        "too short or repetitive",
    ]


def test_training_sample_is_bounded_and_excludes_invalid_or_conflicting_labels(spark):
    docs_df = make_documents(
        spark, ["both", "both", *(f"text {doc_id}" for doc_id in range(2, 500))]
    )
    invalid_labels = [
        (0, 0),
        (1, 1),
        (2, 0),
        (2, 1),
        (3, None),
        (4, 7),
        (None, 1),
        (999, 1),
    ]
    assert (
        sample_labelled_texts(
            docs_df,
            create_small_df(spark, invalid_labels, LABELS_SCHEMA),
            "quality",
            100,
            0,
        ).collect()
        == []
    )
    labels_df = create_small_df(
        spark, [(doc_id, 1) for doc_id in range(2, 2000)], LABELS_SCHEMA
    )
    assert sample_labelled_texts(docs_df, labels_df, "quality", 30, 0).count() == 30
    assert sample_labelled_texts(
        docs_df.withColumn("doc_id", lit(2)), labels_df, "quality", 30, 0
    ).collect() == [("both", 1)]


def test_edge_case_rows_with_single_class_labels_use_only_base_rules(spark, awkward):
    rules = learn_quality_rules(
        awkward,
        create_small_df(
            spark, [(4, 1), (4, 1), (6, 1), (1, None), (None, 0)], LABELS_SCHEMA
        ),
    )
    assert rules == DecisionList()
    assert_same_rows(
        evaluate_quality(awkward, rules).select(BASE_COLUMNS).collect(),
        [reference_base_counts(*r) for r in make_edge_case_rows()],
    )
    expected = [row for row in awkward.collect() if not reference_base_counts(*row)[-1]]
    assert_same_rows(drop_low_quality(awkward, rules).collect(), expected)


def test_empty_input_returns_no_rules_or_rows(spark, no_documents):
    rules = learn_quality_rules(no_documents, create_small_df(spark, [], LABELS_SCHEMA))
    assert (
        rules == DecisionList()
        and drop_low_quality(no_documents, rules).collect() == []
    )


def test_rules_generalize_to_holdout_set(spark, corpus_dir):
    docs_df = queries.read_documents(spark, corpus_dir)
    labels_df = read_table(spark, corpus_dir, "labels")
    quality_df = evaluate_quality(
        docs_df, learn_quality_rules(docs_df, labels_df.filter("doc_id % 2 = 0"))
    ).filter("NOT base_failed")
    holdout_df = quality_df.join(labels_df.filter("doc_id % 2 = 1"), "doc_id")
    pass_rates = dict(
        holdout_df.groupBy("quality").agg(avg(col("kept").cast("int"))).collect()
    )
    assert pass_rates[1] > 0.99 and pass_rates[0] < 0.1


def test_query_computes_counts_for_every_document(spark, sample_dir):
    results = queries.quality_verdicts(spark, sample_dir).collect()
    expected = [
        reference_base_counts(*row)
        for row in queries.read_documents(spark, sample_dir).collect()
    ]
    assert_same_rows(
        [[row[name] for name in BASE_COLUMNS] for row in results], expected
    )
    assert not any(row.kept and row.base_failed for row in results)
