"""Streaming queries match batch results regardless of micro-batch boundaries, restarts and replays."""

import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from featuresweep import folders
from featuresweep.datasets import INTRUSION
from featuresweep.models.linear import NB
from featuresweep.plans.classifier import Classifier
from featuresweep.queries import classifiers_sql, streams, streams_sql
from featuresweep.queries.inputs import filter_by_set, read_valid_connections
from featuresweep.scratch import checkpoint_to_scratch
from featuresweep.sources.tables import read_table, stream_table
from featuresweep.streaming import learning
from featuresweep.streaming.evaluation import start_areas, start_daily_accuracy
from featuresweep.streaming.records import start_scoring
from tests.comparing import assert_matches_sql, assert_same_rows


class IncrementalSource:
    """A source directory that receives one table incrementally, as three Parquet files."""

    def __init__(self, source_dir, data_dir, name):
        self.rows = pq.read_table(f"{source_dir}/{name}.parquet")
        self.table_folder = Path(data_dir, f"{name}.parquet")
        self.table_folder.mkdir(parents=True)
        self.data_dir = str(data_dir)
        shutil.copy(f"{source_dir}/descriptor_lines.parquet", data_dir)

    def deliver(self, shard):
        pq.write_table(
            self.rows.take(list(range(shard, len(self.rows), 3))),
            self.table_folder / f"{shard}.parquet",
        )


def crash_after_first_write(patch):
    """Fail the stream right after the next load is written, before Spark commits the micro-batch."""
    original_move = folders.move_if_absent

    def move_and_crash(*args):
        original_move(*args)
        raise RuntimeError("made-up crash")

    patch.setattr(folders, "move_if_absent", move_and_crash)


@pytest.mark.parametrize(
    ("query", "table", "sql"),
    [
        pytest.param(
            streams.stream_load_connections,
            "connection_lines",
            streams_sql.LINE_STATUSES,
            id="loading",
        ),
        pytest.param(
            streams.stream_chi2_scores,
            "connections",
            streams_sql.SCORES_PER_SET,
            id="feature scores",
        ),
        pytest.param(
            streams.stream_nb_train,
            "connections",
            classifiers_sql.NAIVE_BAYES_PARAMETERS,
            id="naive Bayes",
        ),
        pytest.param(
            streams.stream_daily_accuracy,
            "scored_rows",
            streams_sql.DAILY_CONFUSION_COUNTS,
            id="accuracy",
        ),
        pytest.param(
            streams.stream_areas, "scored_rows", streams_sql.ROC_AND_PR_AUC, id="areas"
        ),
    ],
)
def test_stream_matches_sql_after_restart_and_replay(
    spark, odd_dir, tmp_path, monkeypatch, query, table, sql
):
    source = IncrementalSource(odd_dir, tmp_path / "data", table)
    output_dir = str(tmp_path / "out")
    source.deliver(2)
    assert_matches_sql(query(spark, source.data_dir, output_dir), source.data_dir, sql)

    source.deliver(0)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made-up crash"
    ):
        crash_after_first_write(patch)
        query(spark, source.data_dir, output_dir)

    source.deliver(1)
    assert_matches_sql(query(spark, source.data_dir, output_dir), odd_dir, sql)


@pytest.mark.parametrize(
    ("start_stream", "sql"),
    [
        pytest.param(
            start_daily_accuracy, streams_sql.DAILY_CONFUSION_COUNTS, id="accuracy"
        ),
        pytest.param(start_areas, streams_sql.ROC_AND_PR_AUC, id="areas"),
    ],
)
def test_compaction_writes_full_snapshot(
    spark, odd_dir, tmp_path, monkeypatch, start_stream, sql
):
    monkeypatch.setattr("featuresweep.sinks.tables.RESTATE_EVERY", 2)
    source = IncrementalSource(odd_dir, tmp_path / "data", "scored_rows")
    for shard in range(3):
        source.deliver(shard)
    stream_df = stream_table(spark, source.data_dir, "scored_rows", files_per_batch=1)
    query, table = start_stream(stream_df, str(tmp_path / "out"))
    query.awaitTermination()
    assert_matches_sql(table.read([2]), odd_dir, sql)


def test_scoring_is_idempotent_on_replay(spark, odd_dir, tmp_path, monkeypatch):
    valid_df = read_valid_connections(spark, odd_dir)
    classifier = Classifier.fit(
        filter_by_set(valid_df, "train_full"), INTRUSION, kinds=[NB]
    )
    source = IncrementalSource(odd_dir, tmp_path / "data", "connections")
    output_dir = str(tmp_path / "out")
    for shard in range(3):
        source.deliver(shard)
    stream_df = stream_table(spark, source.data_dir, "connections", files_per_batch=1)

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made-up crash"
    ):
        crash_after_first_write(patch)
        start_scoring(stream_df, classifier, output_dir)[0].awaitTermination()
    query, scores_table = start_scoring(stream_df, classifier, output_dir)
    query.awaitTermination()

    assert scores_table.loads() == [0, 1, 2]
    assert_same_rows(
        scores_table.read().collect(),
        classifier.score(valid_df, "conn_id", "set_name").collect(),
    )
    n_rejected = read_table(spark, odd_dir, "connections").count() - valid_df.count()
    assert spark.read.parquet(f"{output_dir}/quarantine").count() == n_rejected


def test_running_stream_updates_only_groups_with_new_scores(spark, odd_dir, tmp_path):
    source = IncrementalSource(odd_dir, tmp_path / "data", "scored_rows")
    source.deliver(0)
    original_conf = spark.conf.getAll
    stream_df = stream_table(spark, source.data_dir, "scored_rows")
    query, auc_table = start_areas(stream_df, str(tmp_path / "out"), "1 second")

    def ingest_batch(rows, name):
        pq.write_table(rows, tmp_path / name)
        (tmp_path / name).rename(source.table_folder / name)
        query.processAllAvailable()
        return {row.model for row in auc_table.newest().collect()}

    try:
        query.processAllAvailable()
        n_groups = auc_table.current().count()
        nb_rows = source.rows.filter(
            [model == "nb" for model in source.rows["model"].to_pylist()]
        )
        assert ingest_batch(nb_rows, "new.parquet") == {"nb"}
        assert ingest_batch(nb_rows, "again.parquet") == set()
    finally:
        query.stop()
    assert auc_table.current().count() == n_groups
    assert spark.conf.getAll == original_conf


def test_chi_square_update_processes_only_values_in_batch(
    spark, odd_dir, tmp_path, monkeypatch
):
    source = IncrementalSource(odd_dir, tmp_path / "data", "connections")
    output_dir = str(tmp_path / "out")
    source.deliver(0)
    streams.stream_chi2_scores(spark, source.data_dir, output_dir)

    captured = []
    get_deltas = learning._changes_of_sums
    monkeypatch.setattr(
        learning,
        "_changes_of_sums",
        lambda df: captured.append(checkpoint_to_scratch(df))
        or get_deltas(captured[-1]),
    )
    read_valid_connections(spark, odd_dir).limit(1).write.parquet(
        str(source.table_folder), mode="append"
    )
    scores_df = streams.stream_chi2_scores(spark, source.data_dir, output_dir)
    assert_matches_sql(scores_df, source.data_dir, streams_sql.SCORES_PER_SET)
    assert [df.count() for df in captured] == [2 * 41]


def test_auc_update_reads_only_buckets_for_runs_in_batch(spark, sample_dir, tmp_path):
    source = IncrementalSource(sample_dir, tmp_path / "data", "scored_rows")
    output_dir = tmp_path / "out"
    source.deliver(0)
    streams.stream_areas(spark, source.data_dir, str(output_dir))

    run_ids = source.rows["run_id"].to_pylist()
    batch_runs = {min(run_ids), max(run_ids)}
    files = output_dir.glob("score_counts/*/*/*.parquet")
    unrelated_files = [
        file
        for file in files
        if batch_runs.isdisjoint(pq.ParquetFile(file).read()["run_id"].to_pylist())
    ]
    assert unrelated_files
    for file in unrelated_files:
        # Corrupted on purpose: reading this bucket would fail the batch.
        file.write_text("not Parquet")
    pq.write_table(
        source.rows.filter([run_id in batch_runs for run_id in run_ids]),
        source.table_folder / "ends.parquet",
    )
    auc_df = streams.stream_areas(spark, source.data_dir, str(output_dir))
    assert_matches_sql(auc_df, source.data_dir, streams_sql.ROC_AND_PR_AUC)
