"""Token counting, cached by content digest to avoid re-encoding a text with the same tokenizer."""

from __future__ import annotations

import hashlib
import json
from collections.abc import Callable
from dataclasses import dataclass, field
from importlib.metadata import version
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    lit,
    octet_length,
    regexp_replace,
    sha2,
    substring,
    trim,
    unhex,
)

from featuresweep.llm.columns import row_key, valid_utf8_text, text_or_empty
from featuresweep.llm.hashing import iter_text_chunks
from featuresweep.llm.shipping import broadcast_with_code
from featuresweep.llm.tables import join_skewed, join_wide_rows
from featuresweep.scratch import checkpoint_to_scratch
from featuresweep.sinks.tables import Table

TOKENIZER_LIBRARIES = {".json": "tokenizers", ".model": "sentencepiece"}
CACHE_SCHEMA = "tokenizer string, digest binary, n_tokens long"
MAX_TOKENIZER_BYTES = 64 << 20
WORD_CACHE_BYTES = 96 << 20
WORD_CACHE_ENTRY_BYTES = 100

# Pre-tokenizer regex used by lowercasing BPE tokenizers with end-of-word markers.
PRETOKENIZER_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"


@dataclass(frozen=True)
class TokenizerFile:
    """The contents of a tokenizer file: ``.json`` for ``tokenizers`` or ``.model`` for ``sentencepiece``."""

    library: str
    content: bytes = field(repr=False)

    @classmethod
    def read(cls, path: str) -> TokenizerFile:
        """Read the file on the driver. Executors receive a copy."""
        file = Path(path)
        if file.suffix not in TOKENIZER_LIBRARIES:
            raise ValueError(
                f"A tokenizer file ends in {' or '.join(TOKENIZER_LIBRARIES)}, unlike {path}"
            )
        if file.stat().st_size > MAX_TOKENIZER_BYTES:
            raise ValueError(f"{path} is too large for a tokenizer")
        return cls(TOKENIZER_LIBRARIES[file.suffix], file.read_bytes())

    def digest(self) -> str:
        """Return a SHA-256 digest of the file contents and the library's name and version."""
        return hashlib.sha256(
            f"{self.library} {version(self.library)}\n".encode() + self.content
        ).hexdigest()

    def ignores_spacing(self) -> bool:
        """Return whether the tokenizer config shows that whitespace acts only as a word delimiter."""
        if self.library != "tokenizers":
            return False
        config = json.loads(self.content)
        normalizers = _flatten_steps(config.get("normalizer"), "normalizers")
        pretokenizers = _flatten_steps(config.get("pre_tokenizer"), "pretokenizers")
        return (
            all(_preserves_word_boundaries(step) for step in normalizers)
            and bool(pretokenizers)
            and _drops_spaces(pretokenizers[0])
            and all(step["type"] != "Metaspace" for step in pretokenizers)
            and all(
                token["content"].split() == [token["content"]]
                for token in config.get("added_tokens", [])
            )
        )

    def encoder(self) -> Callable[[list[str]], list[int]]:
        """Return a function that counts tokens per text, without special tokens, truncation or padding."""
        if self.library == "sentencepiece":
            from sentencepiece import SentencePieceProcessor

            processor = SentencePieceProcessor(model_proto=self.content)
            return lambda texts: [
                len(ids) for ids in processor.encode(texts, num_threads=1)
            ]
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_buffer(self.content)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return lambda texts: [
            len(tokenizer.encode(text, add_special_tokens=False)) for text in texts
        ]


def _flatten_steps(step: dict | None, children_key: str) -> list[dict]:
    return [] if step is None else step.get(children_key, [step])


def _preserves_word_boundaries(normalizer: dict) -> bool:
    collapse_whitespace_step = {
        "type": "Replace",
        "pattern": {"Regex": r"\s+"},
        "content": " ",
    }
    return (
        normalizer["type"] in ("NFC", "NFD", "NFKC", "NFKD", "Lowercase")
        or normalizer == collapse_whitespace_step
    )


def _drops_spaces(pretokenizer: dict) -> bool:
    word_split_step = {
        "type": "Split",
        "pattern": {"Regex": PRETOKENIZER_PATTERN},
        "behavior": "Removed",
        "invert": True,
    }
    return (
        pretokenizer["type"] in ("Whitespace", "WhitespaceSplit", "BertPreTokenizer")
        or pretokenizer == word_split_step
    )


class _TokenCounter:
    """Counts tokens on a worker, using a bounded per-word cache if the tokenizer ignores spacing."""

    def __init__(self, tokenizer: TokenizerFile) -> None:
        self.tokenizer = tokenizer
        self.by_word = tokenizer.ignores_spacing()
        self.encode = None
        self.memo = {}
        self.memo_bytes = 0

    def __call__(self, texts: pa.Array) -> list[int]:
        self.encode = self.encode or self.tokenizer.encoder()
        if not self.by_word:
            return self.encode(texts.to_pylist())
        return [
            self._sum_of_words(text.split())
            for text in texts.cast(pa.large_binary()).to_pylist()
        ]

    def _sum_of_words(self, words: list[bytes]) -> int:
        if self.memo_bytes > WORD_CACHE_BYTES:
            self.memo, self.memo_bytes = {}, 0
        uncached_words = list(set(words).difference(self.memo))
        self.memo.update(
            zip(uncached_words, self.encode([word.decode() for word in uncached_words]))
        )
        self.memo_bytes += sum(map(len, uncached_words)) + WORD_CACHE_ENTRY_BYTES * len(
            uncached_words
        )
        return sum(map(self.memo.__getitem__, words))


def content_digest(tokenizer: TokenizerFile) -> Column:
    """Return the first 128 bits of the text's SHA-256, after normalisation that preserves its token count."""
    text = valid_utf8_text()
    if tokenizer.ignores_spacing():
        text = trim(regexp_replace(text, r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " "))
    return unhex(substring(sha2(text, 256), 1, 32))


def count_tokens(docs: DataFrame, tokenizer_path: str, cache_path: str) -> DataFrame:
    """Return ``doc_id`` and the full text's ``n_bytes`` and ``n_tokens`` for each row of ``docs``.

    Counts are cached in the table at ``cache_path``, keyed by text and tokenizer digest. One text per
    uncached digest is encoded, and the new counts are appended atomically. Jobs can share a cache;
    duplicate digests are deduplicated on read.

    Null or empty texts have zero bytes and tokens. Duplicate rows and null ids are preserved, other
    columns are ignored, and empty input returns an empty result.
    """
    spark = docs.sparkSession
    tokenizer = TokenizerFile.read(tokenizer_path)
    cache = Table(spark, cache_path, CACHE_SCHEMA, kept_apart="tokenizer")
    tokenizer_digest = tokenizer.digest()
    n_bytes = octet_length(text_or_empty()).cast("long").alias("n_bytes")
    digests_df = checkpoint_to_scratch(
        docs.select(
            row_key().alias("key"), n_bytes, content_digest(tokenizer).alias("digest")
        )
    )

    distinct_digests_df = digests_df.groupBy("digest").agg(F.min("key").alias("key"))
    cache_misses_df = checkpoint_to_scratch(
        distinct_digests_df.join(cache.read(only=tokenizer_digest), "digest", "anti")
    )
    if not cache_misses_df.isEmpty():
        counter = broadcast_with_code(spark, _TokenCounter(tokenizer))

        @arrow_udf("long")
        def count_tokens_udf(texts: pa.Array) -> pa.Array:
            return pa.array(
                [
                    count
                    for chunk in iter_text_chunks(texts)
                    for count in counter.value(chunk)
                ],
                pa.int64(),
            )

        texts_df = join_wide_rows(
            docs.select(row_key().alias("key"), "text"), cache_misses_df, "key"
        )
        new_counts_df = texts_df.select(
            "digest", count_tokens_udf(valid_utf8_text()).alias("n_tokens")
        )
        cache.append(
            new_counts_df.distinct().withColumn("tokenizer", lit(tokenizer_digest))
        )
        counter.unpersist()

    cached_counts_df = cache.read(only=tokenizer_digest).join(
        distinct_digests_df, "digest", "semi"
    )
    counts_df = cached_counts_df.groupBy("digest").agg(
        F.min("n_tokens").alias("n_tokens")
    )
    return join_skewed(digests_df, counts_df, "digest").select(
        "key.doc_id", "n_bytes", "n_tokens"
    )
