"""Test token counts against the tokenizer libraries, and token count cache writes and hits."""

import os

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from featuresweep.llm import queries
from featuresweep.llm.token_counts import CACHE_SCHEMA, TokenizerFile, count_tokens
from featuresweep.sinks.tables import Table
from tests.comparing import assert_same_rows
from tests.llm.corpora import make_edge_case_rows, make_documents

WORD_BPE = "word_bpe_49k.json"
EDGE_CASE_TEXTS = [
    "a<|endoftext|>b",
    "<|ENDOFTEXT|>",
    "it 's  IT'S",
    "e \u0301 e\u0301",
]
EDGE_CASE_TEXTS += ["ΟΔΟΣ ΟΔΟΣ.", "a\x1cb\x85c\xa0d", " 1 2"]


def get_tokenizer_path(name):
    tokenizer_dir = os.environ.get("TOKENIZER_DIR") or pytest.skip(
        "TOKENIZER_DIR does not name the folder of tokenizers"
    )
    return os.path.join(tokenizer_dir, name)


def make_token_counter(name):
    if name.endswith(".model"):
        processor = SentencePieceProcessor(model_file=get_tokenizer_path(name))
        return lambda text: len(processor.encode(text))
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    return lambda text: len(tokenizer.encode(text, add_special_tokens=False).ids)


def expected_token_counts(rows, name):
    token_counter = make_token_counter(name)
    return [
        (doc_id, len((text or "").encode()), token_counter(text or ""))
        for doc_id, text, *_ in rows
    ]


@pytest.fixture(scope="module")
def count_words():
    return make_token_counter(WORD_BPE)


@pytest.mark.parametrize("name", [WORD_BPE, "byte_bpe_50k.json", "piece_bpe_32k.model"])
def test_counts_match_tokenizer_library_on_edge_cases(spark, awkward, tmp_path, name):
    extra_rows = [(100 + i, text, "a") for i, text in enumerate(EDGE_CASE_TEXTS)]
    docs = awkward.unionByName(
        make_documents(spark, extra_rows), allowMissingColumns=True
    )
    counts = count_tokens(docs, get_tokenizer_path(name), str(tmp_path))
    assert_same_rows(
        counts.collect(),
        expected_token_counts(make_edge_case_rows() + extra_rows, name),
    )
    assert TokenizerFile.read(get_tokenizer_path(name)).ignores_spacing() == (
        name == WORD_BPE
    )


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.text(max_size=4) | st.sampled_from([" ", "\n", "\v", *EDGE_CASE_TEXTS]),
        max_size=12,
    ).map("".join)
)
def test_per_word_counts_sum_to_total_when_whitespace_is_ignored(count_words, text):
    assert sum(
        count_words(word.decode()) for word in text.encode().split()
    ) == count_words(text)


def test_only_distinct_cache_misses_are_appended(spark, tmp_path):
    cache = Table(spark, str(tmp_path), CACHE_SCHEMA, kept_apart="tokenizer")
    for name, texts in [
        (WORD_BPE, ["one two", "one two", " one\n\ttwo ", "three"]),
        (WORD_BPE, ["three", "one two"]),
        (WORD_BPE, ["three", "four"]),
        ("byte_bpe_50k.json", ["one two", " one\n\ttwo ", "three"]),
    ]:
        counts = count_tokens(
            make_documents(spark, texts), get_tokenizer_path(name), cache.path
        )
        assert_same_rows(
            counts.collect(), expected_token_counts(enumerate(texts), name)
        )
    assert [cache.read([load]).count() for load in cache.loads()] == [2, 1, 3]


def test_duplicate_cache_entries_do_not_duplicate_rows(spark, tmp_path):
    docs = make_documents(spark, ["one two"])
    count_tokens(docs, get_tokenizer_path(WORD_BPE), f"{tmp_path}/real")
    seeded_cache = Table(
        spark, f"{tmp_path}/planted", CACHE_SCHEMA, kept_apart="tokenizer"
    )
    for _ in range(2):
        seeded_cache.append(
            spark.read.parquet(f"{tmp_path}/real").withColumn("n_tokens", lit(99))
        )
    assert_same_rows(
        count_tokens(docs, get_tokenizer_path(WORD_BPE), seeded_cache.path).collect(),
        [(0, 7, 99)],
    )


def test_empty_input_returns_no_counts(no_documents, tmp_path):
    assert (
        count_tokens(
            no_documents, get_tokenizer_path(WORD_BPE), str(tmp_path)
        ).collect()
        == []
    )


def test_query_counts_tokens_for_every_document(spark, sample_dir):
    rows = expected_token_counts(
        queries.read_documents(spark, sample_dir).collect(), WORD_BPE
    )
    assert_same_rows(
        queries.token_counts(spark, sample_dir).collect(),
        [(*row, row[2] > 2048) for row in rows],
    )
