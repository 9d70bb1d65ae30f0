"""Test sharding invariants: balanced byte sizes, contiguous slots, and assignments independent of partitioning."""

from collections import defaultdict
from glob import glob
from zlib import crc32

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from featuresweep.llm import queries
from featuresweep.llm.sharding import assign_shards, write_shards
from tests.comparing import assert_same_rows
from tests.llm.corpora import CONFLICTING_COLUMNS, make_documents, generate_text


def size_of(text):
    return len((text or "").encode()) + 1


def assert_balanced_and_gapless(assignments, n_shards):
    """Assert that ``(shard, slot, size)`` assignments form size-balanced shards with contiguous slots."""
    sizes = [size for *_, size in assignments]
    mean_shard_size = sum(sizes) / n_shards
    assert {shard for shard, *_ in assignments} <= set(range(n_shards))
    for shard_id in range(n_shards):
        shard_rows = [
            (slot, size) for shard, slot, size in assignments if shard == shard_id
        ]
        assert sorted(slot for slot, _ in shard_rows) == list(range(len(shard_rows)))
        assert abs(sum(size for _, size in shard_rows) - mean_shard_size) <= max(
            0.005 * mean_shard_size, *sizes
        )


def make_skewed_texts():
    """Return texts where a third are identical, a third are null, and the rest form small duplicate groups."""
    return [
        [generate_text("hot", 30), None, generate_text(i // 9, 1 + i // 9 % 50)][i % 3]
        for i in range(6000)
    ]


@pytest.mark.parametrize("n_shards", [1, 5, 16])
def test_splits_skewed_groups_and_colocates_small_groups(spark, n_shards):
    assignments = assign_shards(
        make_documents(spark, make_skewed_texts()), n_shards
    ).collect()
    assert sorted(row.doc_id for row in assignments) == list(range(6000))
    assert_balanced_and_gapless(
        [(row.shard, row.slot, size_of(row.text)) for row in assignments], n_shards
    )
    shards_by_text = defaultdict(list)
    max_group_bytes = 0.005 * sum(map(size_of, make_skewed_texts())) / n_shards
    for row in assignments:
        shards_by_text[row.text].append(row.shard)
    assert all(
        len(set(shards)) == 1
        for text, shards in shards_by_text.items()
        if text and len(shards) * size_of(text) <= max_group_bytes
    )


def test_assignments_do_not_depend_on_partitioning(spark):
    docs_df = make_documents(spark, make_skewed_texts())
    assert_same_rows(
        assign_shards(docs_df.repartition(7), 16).collect(),
        assign_shards(docs_df, 16).collect(),
    )


def test_heavily_duplicated_rows_are_split_independently_of_partitioning(
    spark, many_partitions
):
    rows = [
        (
            (i, generate_text(i, 10), "web")
            if i % 3
            else (None, generate_text("hot", 10), "ab"[i % 2])
        )
        for i in range(1500)
    ]
    docs_df = make_documents(spark, rows).withColumns(
        {name: lit("mine") for name in CONFLICTING_COLUMNS}
    )
    assignments = assign_shards(docs_df, 16).collect()
    assert_same_rows([row[:-2] for row in assignments], docs_df.collect())
    assert_balanced_and_gapless(
        [(row.shard, row.slot, size_of(row.text)) for row in assignments], 16
    )
    with many_partitions():
        assert_same_rows(
            assign_shards(docs_df.repartition(7), 16).collect(), assignments
        )


def test_written_shards_read_back_in_slot_order(spark, tmp_path, many_partitions):
    assignments_df = assign_shards(make_documents(spark, make_skewed_texts()), 3)
    with many_partitions():
        write_shards(assignments_df, f"{tmp_path}/shards")
    files = sorted(glob(f"{tmp_path}/shards/shard=*/part-*"))
    written_ids = [
        doc_id
        for file in files
        for doc_id in pq.ParquetFile(file).read()["doc_id"].to_pylist()
    ]
    assert written_ids == [
        row.doc_id for row in assignments_df.orderBy("shard", "slot").collect()
    ]


def test_assigns_shard_to_every_edge_case_row(awkward):
    assignments = assign_shards(awkward.withColumn("shard", lit("old")), 16).collect()
    assert_same_rows([row[:-2] for row in assignments], awkward.collect())
    assert_balanced_and_gapless(
        [(row.shard, row.slot, size_of(row.text)) for row in assignments], 16
    )


def test_empty_input_returns_no_rows(no_documents):
    assert assign_shards(no_documents, 16).collect() == []


def test_query_assigns_shard_to_every_document(spark, corpus_dir):
    assignments = queries.shard_places(spark, corpus_dir).collect()
    docs_df = queries.read_documents(spark, corpus_dir)
    assert_balanced_and_gapless(
        [(row.shard, row.slot, row.size) for row in assignments], 16
    )
    expected = [
        (row.doc_id, size_of(row.text), crc32(row.text.encode()), "bytes", None)
        for row in docs_df.collect()
    ]
    assert_same_rows([(*row[:4], row.grown_shard) for row in assignments], expected)
