"""Near-duplicate detection using MinHash LSH with tensored banding and exact verification.

1. Compute left and right half keys for every text in one scan, and deduplicate identical shingle sets.
2. Use each (left, right) pair of half keys as the key of one hash table, so n half keys per side give
   n * n tables. Sets that share a key are candidates, and connected candidates form a cluster.
3. Split each cluster into task-sized blocks and verify its edges on the full shingle sets. One join
   fetches the candidate texts, which are then shuffled once per block pair instead of per document pair.
4. In clusters with several blocks, compare the leading blocks with all others. Prune the remaining
   candidates with bounds that never drop a true edge, then recluster and repeat until none remain.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_remove,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    explode,
    expr,
    floor,
    least,
    lit,
    posexplode,
    sequence,
    struct,
    when,
    xxhash64,
)

from featuresweep.llm.columns import unique_column_name, valid_utf8_text
from featuresweep.llm.components import components
from featuresweep.llm.hashing import mix64, iter_text_chunks
from featuresweep.llm.shingles import ShingleSets
from featuresweep.llm.tables import join_skewed, join_wide_rows, add_running_totals
from featuresweep.scratch import checkpoint_to_scratch

# A task holds two blocks, at about 60 bytes per shingle. The overhead limits the number of tiny sets per block.
BLOCK_SHINGLES = 1 << 20
SET_OVERHEAD_SHINGLES = 128


@dataclass(frozen=True)
class SimilarityConfig:
    """MinHash LSH settings. Documents match if their shingle sets have a Jaccard similarity of at least ``percent``.

    The defaults build 400 hash tables from 120 minhashes, where standard banding would need 2,400.
    """

    shingle_words: int = 5
    percent: int = 75
    halves_per_side: int = 20
    hashes_per_half: int = 3
    seed: int = 11

    def __post_init__(self) -> None:
        if (
            min(
                self.shingle_words,
                self.percent,
                self.halves_per_side,
                self.hashes_per_half,
            )
            < 1
            or self.percent > 100
        ):
            raise ValueError(
                "A similarity needs positive counts and at most 100 percent"
            )

    def miss_chance(self) -> float:
        """Return the false negative probability for a pair exactly at the threshold. It falls steeply above that."""
        side_miss_probability = (
            1 - (self.percent / 100) ** self.hashes_per_half
        ) ** self.halves_per_side
        return 1 - (1 - side_miss_probability) ** 2


def _to_list_array(values: np.ndarray, sizes: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(
        np.append(0, np.cumsum(sizes)).astype(np.int32), values.ravel().view(np.int64)
    )


def _minhash_signature(similarity: SimilarityConfig) -> Column:
    """Return a struct of the shingle set's ``size``, ``digest`` and ``halves`` (left half keys, then right)."""
    shape = 2 * similarity.halves_per_side, similarity.hashes_per_half
    multipliers = np.random.default_rng(similarity.seed).integers(
        0, 1 << 64, shape, np.uint64
    ).ravel() | np.uint64(1)

    def compute_chunk_signatures(texts: pa.Array) -> pa.Array:
        shingle_sets = ShingleSets.of(texts, similarity.shingle_words)
        half_keys = (
            mix64(shingle_sets.minhashes(multipliers)).reshape(-1, *shape).sum(axis=2)
        )
        digests = pa.array(
            [digest.tobytes() for digest in shingle_sets.digests()], pa.binary()
        )
        fields = (
            shingle_sets.sizes,
            digests,
            _to_list_array(half_keys, np.full(len(texts), shape[0])),
        )
        return pa.StructArray.from_arrays(fields, ["size", "digest", "halves"])

    @arrow_udf("size long, digest binary, halves array<long>")
    def compute_signatures(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [compute_chunk_signatures(chunk) for chunk in iter_text_chunks(texts)]
        )

    return compute_signatures(valid_utf8_text())


def _select_candidate_half_keys(
    signatures: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the (``doc_id``, ``size``, ``half``, ``is_left``) rows needed to find every candidate.

    Half keys unique to one set cannot collide and are dropped. Half keys on the same side that occur in
    the same sets produce identical buckets, so only one is kept. Two near duplicates then collide in one
    hash table instead of hundreds.
    """
    exploded = signatures.select(
        "doc_id", "size", posexplode("halves").alias("number", "half")
    )
    half_keys = exploded.withColumn(
        "is_left", col("number") < similarity.halves_per_side
    ).drop("number")
    shared_keys = half_keys.groupBy("half").count().filter("count > 1").select("half")
    candidates = checkpoint_to_scratch(
        join_skewed(half_keys, shared_keys, "half", "semi")
    )
    doc_set_fingerprint = struct(
        F.min("doc_id"), F.sum(xxhash64("doc_id", "size").cast("decimal(20, 0)"))
    ).alias("holders")
    equivalent_keys = (
        candidates.groupBy("half", "is_left")
        .agg(doc_set_fingerprint)
        .groupBy("holders", "is_left")
    )
    return join_skewed(
        candidates,
        equivalent_keys.agg(F.min("half").alias("half")).select("half"),
        "half",
        "semi",
    )


def _assign_lsh_buckets(
    signatures: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Assign each set one ``bucket`` key per (left, right) pair of half keys."""
    is_left = col("is_left")
    keys_by_side = (
        _select_candidate_half_keys(signatures, similarity)
        .groupBy("doc_id", "size")
        .agg(
            collect_set(when(is_left, col("half"))).alias("lefts"),
            collect_set(when(~is_left, col("half"))).alias("rights"),
        )
    )
    with_both_sides = checkpoint_to_scratch(
        keys_by_side.filter("size(lefts) > 0 AND size(rights) > 0")
    )
    pairs = with_both_sides.withColumn("left", explode("lefts")).withColumn(
        "right", explode("rights")
    )
    bucket = xxhash64("left", "right").alias("bucket")
    return pairs.select(bucket, "doc_id", "size", col("doc_id").alias("component"))


def _add_component_labels(df: DataFrame, labels: DataFrame, name: str) -> DataFrame:
    """Set column ``name`` to each document's component in ``labels``, defaulting to its own ``doc_id``."""
    joined = join_skewed(df.drop(name), labels.toDF("doc_id", name), "doc_id", "left")
    return joined.withColumn(name, coalesce(name, "doc_id"))


def _has_multiple_values(column: str) -> Column:
    return F.min(column) != F.max(column)


def _assign_blocks(bucket_members: DataFrame) -> DataFrame:
    """Assign a ``cluster`` and ``block`` to each document that shares a bucket with another component.

    Documents are sorted by the smallest id in any of their buckets, so most buckets fall within one block.
    Components large enough to fill a block sort last, because their members need no comparison with each other.
    """
    buckets = bucket_members.groupBy("bucket").agg(
        F.min("doc_id").alias("mate"),
        _has_multiple_values("component").alias("is_open"),
    )
    candidates = join_skewed(
        bucket_members, buckets.filter("is_open").drop("is_open"), "bucket"
    )
    weight = (F.max("size") + SET_OVERHEAD_SHINGLES).alias("weight")
    docs = checkpoint_to_scratch(
        candidates.groupBy("doc_id", "component").agg(
            weight, collect_set("mate").alias("mates")
        )
    )
    clustered = _add_component_labels(
        docs, components(docs.select("doc_id", explode("mates"))), "cluster"
    )

    large_components = (
        docs.groupBy("component")
        .agg(floor(F.sum("weight") / BLOCK_SHINGLES).alias("fills"))
        .filter("fills > 0")
    )
    with_sort_keys = join_skewed(
        clustered, large_components, "component", "left"
    ).withColumn("mate", array_min("mates"))
    with_totals = add_running_totals(
        with_sort_keys.drop("mates"),
        ["cluster"],
        ["fills", "mate", "doc_id"],
        {"end": "weight"},
    )
    block = expr(f"(end - weight) div {BLOCK_SHINGLES}").alias("block")
    return checkpoint_to_scratch(with_totals.select("doc_id", "cluster", block))


def _confirmed_links(
    placed: DataFrame, n_leading: int, similarity: SimilarityConfig
) -> DataFrame:
    """Return edges that connect all verified matches within a block, or between a leading block and any other."""

    def find_tile_edges(tile: pa.Table) -> pa.Table:
        ids = tile["doc_id"].to_numpy()
        root_ids = ids[
            ShingleSets.of(
                tile["text"].combine_chunks(), similarity.shingle_words
            ).groups(similarity.percent)
        ]
        return pa.table(
            {"doc_id": ids[ids != root_ids], "component": root_ids[ids != root_ids]}
        )

    block = col("block")
    last_block = col("last")
    other_block = col("other")
    last_blocks = (
        placed.groupBy("cluster").agg(F.max(block).alias("last")).filter(last_block > 0)
    )
    max_other_block = when(block < n_leading, last_block).otherwise(n_leading - 1)
    other_blocks = when(last_block.isNull(), array(block)).otherwise(
        array_remove(sequence(lit(0), max_other_block), block)
    )
    block_pairs = join_skewed(placed, last_blocks, "cluster", "left").withColumn(
        "other", explode(other_blocks)
    )
    tiles = block_pairs.select(
        "doc_id",
        "text",
        array("cluster", least(block, other_block), block + other_block).alias("tile"),
    )
    return tiles.groupBy("tile").applyInArrow(
        find_tile_edges, "doc_id long, component long"
    )


def _filter_unmerged_clusters(placed: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the documents, with their ``component``, of clusters that still span multiple components."""
    assignments = _add_component_labels(
        placed.drop("text").distinct(), labels, "component"
    )
    unmerged = (
        assignments.groupBy("cluster")
        .agg(_has_multiple_values("component").alias("is_divided"))
        .filter("is_divided")
    )
    return join_wide_rows(
        placed.select("doc_id", "text"),
        join_skewed(assignments, unmerged, "cluster", "semi"),
        "doc_id",
    )


def _find_remaining_candidates(
    bucket_members: DataFrame, remaining_docs: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the bucket members in ``remaining_docs`` that could still match one in another block and component.

    A set's overlap with any set in another component is bounded by how many of its shingles occur in
    other components at all. This prunes documents that only share a template, in linear time.
    """

    @arrow_udf("array<long>")
    def extract_shingles(texts: pa.Array) -> pa.Array:
        shingle_sets = ShingleSets.of(texts, similarity.shingle_words)
        return _to_list_array(shingle_sets.shingles, shingle_sets.sizes)

    doc_shingles = remaining_docs.select(
        "doc_id",
        "component",
        "block",
        explode(extract_shingles("text")).alias("shingle"),
    )
    shared_shingles = (
        doc_shingles.groupBy("shingle")
        .agg(_has_multiple_values("component").alias("crosses"))
        .filter("crosses")
        .select("shingle")
    )
    overlap_bounds = (
        join_skewed(doc_shingles, shared_shingles, "shingle", "semi")
        .groupBy("doc_id", "component", "block")
        .count()
    )
    max_overlap = col("count")
    size = col("size")
    percent = similarity.percent
    candidates = checkpoint_to_scratch(
        join_skewed(bucket_members.drop("component"), overlap_bounds, "doc_id").filter(
            100 * max_overlap >= percent * size
        )
    )

    is_unresolved = (
        _has_multiple_values("component") & _has_multiple_values("block")
    ).alias("is_open")
    buckets = (
        candidates.groupBy("bucket")
        .agg(F.min(size).alias("smallest"), is_unresolved)
        .filter("is_open")
    )
    can_meet_threshold = (100 + percent) * max_overlap >= percent * (
        size + col("smallest")
    )
    return checkpoint_to_scratch(
        join_skewed(candidates, buckets, "bucket")
        .filter(can_meet_threshold)
        .select(*bucket_members.columns)
    )


def _find_duplicate_components(
    texts: DataFrame, signatures: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the component of each distinct set connected, directly or transitively, to one with a smaller id."""
    bucket_members = _assign_lsh_buckets(signatures, similarity)
    labels = None
    n_leading = 1
    while True:
        placed = checkpoint_to_scratch(
            join_wide_rows(texts, _assign_blocks(bucket_members), "doc_id").distinct()
        )
        edges = _confirmed_links(placed, n_leading, similarity)
        labels = components(edges if labels is None else edges.unionByName(labels))
        remaining_docs = placed.filter(col("block") >= n_leading)
        if remaining_docs.count() == 0:
            return labels
        bucket_members = _find_remaining_candidates(
            bucket_members,
            _filter_unmerged_clusters(remaining_docs, labels),
            similarity,
        )
        if bucket_members.count() == 0:
            return labels
        texts = remaining_docs.select("doc_id", "text")
        n_leading = 4 * n_leading


def find_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row of ``docs``.

    ``component_id`` is the smallest integer id in the connected component, and that document is marked
    ``kept``. Every match is verified on the full shingle sets, and bucket and cluster sizes are not capped.
    The probability of missing a match is at most :meth:`SimilarityConfig.miss_chance`.

    Null texts and texts without words have no shingles and match nothing. Rows that share an id count as
    one document, which can match through any of its texts. Rows with a null id are not compared: they get
    a null component and are kept. Other columns are ignored, and empty input gives an empty result.
    """
    texts = docs.select(col("doc_id").cast("long"), valid_utf8_text().alias("text"))
    signatures = checkpoint_to_scratch(
        texts.select("doc_id", _minhash_signature(similarity).alias("set")).select(
            "doc_id", "set.*"
        )
    )
    valid_signatures = signatures.filter("doc_id IS NOT NULL AND size > 0")
    aggregations = F.min("doc_id").alias("doc_id"), _has_multiple_values(
        "doc_id"
    ).alias("has_copies")
    distinct_signatures = checkpoint_to_scratch(
        valid_signatures.groupBy("digest", "size", "halves").agg(*aggregations)
    )
    duplicate_digests = distinct_signatures.filter("has_copies").select(
        "digest", col("doc_id").alias("component")
    )
    exact_edges = join_skewed(
        valid_signatures.select("digest", "doc_id"), duplicate_digests, "digest"
    ).drop("digest")

    labels = components(
        exact_edges.unionByName(
            _find_duplicate_components(texts, distinct_signatures, similarity)
        )
    )
    report = _add_component_labels(
        signatures.select("doc_id", col("size").alias("n_shingles")),
        labels,
        "component_id",
    )
    return report.withColumn("kept", col("doc_id").eqNullSafe(col("component_id")))


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows of ``docs`` that :func:`find_near_duplicates` keeps, with all their columns."""
    join_key = unique_column_name(docs, "key")
    duplicate_ids = (
        find_near_duplicates(docs, similarity)
        .filter("NOT kept")
        .select(col("doc_id").alias(join_key))
    )
    return join_wide_rows(
        docs.withColumn(join_key, col("doc_id").cast("long")),
        duplicate_ids,
        join_key,
        "anti",
    ).drop(join_key)
