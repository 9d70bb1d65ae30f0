"""Queries that run each corpus operator on the full tables in a data directory, given ``(spark, data_dir)``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    lit,
    sha2,
    size,
    transform,
    xxhash64,
)

from featuresweep.llm import (
    chat,
    decontamination,
    line_dedup,
    mixing,
    near_dedup,
    pii,
    quality,
    sharding,
)
from featuresweep.llm.columns import text_or_empty
from featuresweep.llm.tables import read_texts
from featuresweep.llm.token_counts import count_tokens
from featuresweep.llm.toxicity import ToxicityModel
from featuresweep.scratch import checkpoint_to_scratch, new_scratch_path
from featuresweep.sources.tables import read_table, table_path

TOKENIZER_FILE = "word_bpe_49k.json"
CONTEXT_TOKENS = 2048
SOURCE_WEIGHTS = (3, 1, 2)
N_SHARDS = 16


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table: ``doc_id``, ``text``, ``source`` and any other columns."""
    return read_texts(spark, table_path(data_dir, "documents"))


def token_counts(
    spark: SparkSession,
    data_dir: str,
    tokenizer_dir: str | None = None,
    cache: str | None = None,
) -> DataFrame:
    """Count the bytes and tokens in each document and flag those over the context limit.

    ``tokenizer_dir`` defaults to the ``TOKENIZER_DIR`` environment variable. If ``cache`` is omitted, a new
    cache is created.
    """
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    counts = count_tokens(
        read_documents(spark, data_dir),
        tokenizer_path,
        cache or new_scratch_path(spark, "token-counts"),
    )
    return counts.withColumn("over_limit", col("n_tokens") > CONTEXT_TOKENS)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan the words taken from each document for a mix of 150% of the corpus, using each at most twice."""
    docs = read_documents(spark, data_dir)
    return mixing.plan_mix(docs, mixing.assign_cyclic_weights(docs, SOURCE_WEIGHTS))


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen runs of lines from each document and report which lines were removed."""
    cleaned = line_dedup.remove_duplicate_line_runs(
        read_documents(spark, data_dir).select("doc_id", "text")
    )
    return cleaned.withColumn("n_removed_lines", size("removed_lines").cast("long"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report benchmark contamination per document: a flag, the item count, and the closest item and its edit distance."""
    with_leaks = decontamination.find_leaks(
        read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )
    return with_leaks.selectExpr(
        "doc_id",
        "size(leaks) > 0 AS contaminated",
        "bigint(size(leaks)) AS n_items",
        "get(leaks, 0).item_id AS closest_item",
        "get(leaks, 0).distance AS edit_distance",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity. A fifth of the ids are held out from training for evaluation."""
    held_out = crc32(col("doc_id").cast("string")) % 5 == 0
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    scored = ToxicityModel.fit(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    ).score(docs)
    predicted = (col("score") >= 0.5).cast("int")
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report PII per document: counts and a digest of the unobfuscated spans, and a list of all spans."""

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    def count_plain_spans(pii_type: str) -> Column:
        return (
            size(F.filter(plain_spans, lambda span: span["kind"] == pii_type))
            .cast("long")
            .alias(f"n_{pii_type}")
        )

    all_spans = col("found")
    plain_spans = F.filter(all_spans, lambda span: ~span["disguised"])
    return pii.find_personal_data(read_documents(spark, data_dir), "found").select(
        "doc_id",
        *map(count_plain_spans, pii.PII_TYPES),
        sha2(format_spans(plain_spans), 256).alias("base_sha256"),
        format_spans(all_spans).alias("spans"),
        (size(all_spans) - size(plain_spans)).cast("long").alias("n_disguised"),
    )


def chat_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format conversations as ChatML with their training spans, dropping snapshots of longer conversations."""
    return chat.format_conversations(
        read_texts(spark, table_path(data_dir, "conversations"))
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using five-word shingles and a Jaccard threshold of 0.75."""
    return near_dedup.find_near_duplicates(read_documents(spark, data_dir))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's counts, whether it passes the base and learned rules, and any rejection reason."""
    docs = read_documents(spark, data_dir)
    evaluated = quality.evaluate_quality(
        docs, quality.learn_quality_rules(docs, read_table(spark, data_dir, "labels"))
    )
    count_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    return evaluated.select("doc_id", *count_cols, "base_failed", "kept", "reason")


def shard_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a shard and slot, balancing shards by bytes and keeping identical texts adjacent."""
    digests = crc32(text_or_empty()).alias("text_crc32"), xxhash64(
        text_or_empty()
    ).alias("group")
    doc_sizes = checkpoint_to_scratch(
        read_documents(spark, data_dir).select(
            "doc_id", sharding.text_size().alias("size"), *digests
        )
    )
    sharded = sharding.assign_shards(
        doc_sizes, N_SHARDS, size=col("size"), group=col("group")
    )
    strategy = lit("bytes").alias("law")
    grown_shard = lit(None).cast("int").alias("grown_shard")
    return sharded.select(
        "doc_id", "size", "text_crc32", strategy, "shard", "slot", grown_shard
    )
