"""Tests for tables, reports and the jobs that write them: no data loss, duplicates or visible partial writes."""

import glob
from dataclasses import replace
from functools import partial
from pathlib import Path

import pytest
from pyspark.sql.functions import assert_true, expr, lit, pmod, rand, xxhash64

from featuresweep.datasets import BANKNOTE
from featuresweep.functions.expressions import create_small_df
from featuresweep.models.linear import LOGREG, NB
from featuresweep.operators.selection import FeatureRanking
from featuresweep.plans.experiment import Experiment
from featuresweep.plans.restart import resume_sweep
from featuresweep.plans.run_history import upsert_results
from featuresweep.queries import evaluation, preparation, results, results_sql
from featuresweep.queries.inputs import read_valid_banknotes
from featuresweep.session import run_concurrently
from featuresweep.sinks.reports import get_report_store
from featuresweep.sinks.results import get_results_table
from featuresweep.sinks.tables import Table, UpsertTable
from featuresweep.sources.tables import read_table
from tests.comparing import assert_matches_sql, assert_same_rows


def read_text_lines(pattern):
    return [
        line
        for path in sorted(glob.glob(str(pattern)))
        for line in Path(path).read_text().splitlines()
    ]


def inject_failure(df):
    """Return the DataFrame with a filter that raises an error when evaluated."""
    return df.filter(assert_true(rand() < 0, "made-up failure").isNull())


@pytest.fixture
def table(spark, tmp_path):
    return Table(
        spark, str(tmp_path / "table"), "name string, value bigint", kept_apart="name"
    )


def test_arbitrary_partition_values_round_trip_and_can_be_read_separately(spark, table):
    rows = [
        (name, i)
        for i, name in enumerate(
            ["svm", "SVM", "", None, "007", "a/b=c%", "\u00e9" * 500, "svm\n"]
        )
    ]
    table.append(create_small_df(spark, rows, table.schema))
    assert_same_rows(table.read().collect(), rows)
    assert [table.read(only=name).collect() for name in ("svm", "")] == [
        [("svm", 0)],
        [("", 2)],
    ]
    assert spark.read.parquet(f"{table.path}/load=*/part=svm").collect() == [("svm", 0)]


def test_replayed_or_failed_append_adds_no_rows(spark, table):
    df = spark.range(3).selectExpr("'a' AS name", "id AS value")
    assert table.read().count() == 0
    assert [table.append(df, 7), table.append(df, 7), table.append(df)] == [7, 7, 8]
    with pytest.raises(Exception, match="made-up failure"):
        table.append(inject_failure(df))
    assert table.read().count() == spark.read.parquet(table.path).count() == 6
    assert sorted(path.name for path in Path(table.path).iterdir()) == [
        "load=000007",
        "load=000008",
    ]


def test_concurrent_appends_all_commit(spark, table):
    dfs = [spark.range(1).selectExpr("'a' AS name", f"{i}L AS value") for i in range(6)]
    assert sorted(
        run_concurrently(spark, *(partial(table.append, df) for df in dfs))
    ) == [1, 2, 3, 4, 5, 6]
    assert sorted(row.value for row in table.read().collect()) == list(range(6))


@pytest.mark.parametrize(
    ("adds_up", "expected"),
    [
        (False, [("a", None), ("b", 0), ("c", 3)]),
        (True, [("a", 6), ("b", 2), ("c", 3)]),
    ],
)
def test_upserts_overwrite_or_accumulate_across_compaction(
    spark, table, monkeypatch, adds_up, expected
):
    monkeypatch.setattr("featuresweep.sinks.tables.RESTATE_EVERY", 2)
    upsert_table = UpsertTable(
        spark, table.path, table.schema, key=["name"], adds_up=adds_up
    )
    batches = [[("a", 1), ("b", 2), ("c", 3)], [("b", 0)], [("a", 5)], [("a", None)]]
    assert upsert_table.current().count() == 0
    for load_id in (0, 1, 2, 2, 3, 3):
        upsert_table.update(
            create_small_df(spark, batches[load_id], table.schema), load_id
        )
    assert_same_rows(upsert_table.current().collect(), expected)
    assert {row.load for row in upsert_table.changes().collect()} == {2, 3}


def test_upsert_is_order_independent_idempotent_and_atomic(spark, odd_dir, tmp_path):
    log_df = read_table(spark, odd_dir, "run_results")
    batches = [log_df.filter(pmod(xxhash64(*log_df.columns), 3) == i) for i in range(3)]
    for batch_df in (batches[2], batches[0], batches[2], batches[1]):
        upsert_results(batch_df, str(tmp_path))
    with pytest.raises(Exception, match="made-up failure"):
        upsert_results(inject_failure(log_df), str(tmp_path))
    merged_df = upsert_results(log_df.limit(0), str(tmp_path))
    assert_matches_sql(
        merged_df.drop("written_at"), odd_dir, results_sql.CURRENT_RESULTS
    )
    assert spark.read.parquet(str(tmp_path / "quarantine")).count() == 5


def test_upsert_writes_only_changed_rows(spark, odd_dir, tmp_path):
    log_df = read_table(spark, odd_dir, "run_results")
    row_df = create_small_df(
        spark,
        upsert_results(log_df, str(tmp_path)).select(*log_df.columns).take(1),
        log_df.schema.toDDL(),
    )
    upsert_results(log_df, str(tmp_path))
    n_keys = upsert_results(
        row_df.withColumn("written_at", expr("written_at + INTERVAL 1 DAY")),
        str(tmp_path),
    ).count()
    load_counts_df = (
        spark.read.parquet(f"{tmp_path}/current_results").groupBy("load").count()
    )
    assert dict(load_counts_df.collect()) == {1: n_keys, 2: 1}


def test_only_frequently_updated_bucket_is_compacted(spark, table, monkeypatch):
    monkeypatch.setattr("featuresweep.sinks.tables.RESTATE_EVERY", 2)
    upsert_table = UpsertTable(
        spark, table.path, table.schema, key=["name"], adds_up=True, n_buckets=64
    )
    for load_id, names in enumerate(["abc", "a", "a", "", "b"]):
        upsert_table.update(
            create_small_df(spark, [(name, 1) for name in names], table.schema), load_id
        )
    assert_same_rows(
        upsert_table.changes().collect(),
        [("a", 3, 2), ("b", 1, 0), ("b", 1, 4), ("c", 1, 0)],
    )
    with pytest.raises(ValueError, match="has 64 buckets"):
        replace(upsert_table, n_buckets=8).current()


def test_multi_file_report_preserves_line_order(spark, odd_dir, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "12")
    lines_df = (
        results.metrics_report_lines(session, odd_dir, str(tmp_path))
        .filter("model = 'svm'")
        .orderBy("line_no")
    )
    pattern = get_report_store(session, str(tmp_path)).pattern("svm")
    assert len(glob.glob(pattern)) > 1
    assert read_text_lines(pattern) == [row.line for row in lines_df.collect()]


def test_evaluation_writes_report_and_quarantines_invalid_rows(
    spark, odd_dir, tmp_path
):
    evaluation.evaluate_and_record(spark, odd_dir, str(tmp_path))
    report_lines = read_text_lines(
        get_report_store(spark, str(tmp_path)).pattern("svm")
    )
    assert len(report_lines) == 15
    assert report_lines[-3:] == [
        "Dataset: ",
        "Train dataset: ; Test dataset: ",
        "chiSqNum: 2 NaN NaN",
    ]
    reason_counts_df = (
        spark.read.parquet(str(tmp_path / "quarantine")).groupBy("reason").count()
    )
    assert dict(reason_counts_df.collect()) == {
        "unusable_score": 4,
        "unusable_label": 3,
    }


@pytest.mark.parametrize(
    ("query", "n_rejected"),
    [(results.report_import, 10), (preparation.assemble_features, 4)],
)
def test_rejected_rows_are_quarantined(spark, odd_dir, tmp_path, query, n_rejected):
    query(spark, odd_dir, str(tmp_path))
    assert (
        spark.read.parquet(str(tmp_path / "quarantine"))
        .filter("reason IS NOT NULL")
        .count()
        == n_rejected
    )


@pytest.mark.parametrize("data_dir", ["sample", "odd", "empty"], indirect=True)
def test_keyless_split_is_complete_deterministic_and_saved(spark, data_dir, tmp_path):
    lines = sorted(
        row.line
        for row in read_table(spark, data_dir, "banknote_lines").collect()
        if row.line.strip(" ")
    )
    rows = preparation.train_test_split_keyless(
        spark, data_dir, str(tmp_path)
    ).collect()

    assert sorted(row.line for row in rows for _ in range(row.n_copies)) == lines
    assert all(row.n_train + row.n_test == row.n_copies for row in rows)
    assert (
        abs(sum(row.n_train for row in rows) - 0.6 * len(lines))
        <= 2.5 * len(lines) ** 0.5
    )
    for split in ("train", "test"):
        expected = sorted(row.line for row in rows for _ in range(row[f"n_{split}"]))
        assert (
            sorted(read_text_lines(tmp_path / "split" / f"side={split}" / "part-*"))
            == expected
        )
    assert sorted(
        preparation.train_test_split_keyless(spark, data_dir).collect()
    ) == sorted(rows)


def test_resume_completes_partial_results_without_duplicates(spark, odd_dir, tmp_path):
    banknotes_df = read_valid_banknotes(spark, odd_dir)
    results_table = get_results_table(spark, str(tmp_path))
    experiment = Experiment(
        BANKNOTE, "banknote", "banknote", [2, 3, 4], models=[LOGREG, NB]
    )
    existing = [
        (5, 1, LOGREG, 2),
        (5, 1, NB, 2),
        (5, 1, NB, 3),
        (6, 4, NB, 4),
        (6, 4, LOGREG, 4),
    ]
    tags = {name: lit(value) for name, value in experiment.tags.items()}
    results_table.append(
        create_small_df(
            spark, existing, "run_id bigint, attempt int, model string, k int"
        ).withColumns(tags)
    )

    assert resume_sweep(
        banknotes_df, experiment, str(tmp_path), run_id=5, ks_per_load=1
    ) == [3, 4]
    assert resume_sweep(banknotes_df, experiment, str(tmp_path), run_id=5) == []
    added = [(5, 2, LOGREG, 3), (5, 2, LOGREG, 4), (5, 2, NB, 4)]
    assert_same_rows(
        results_table.read().select("run_id", "attempt", "model", "k").collect(),
        existing + added,
    )
    assert results_table.loads() == [1, 2, 3]


def test_experiments_on_same_datasets_resume_independently(spark, odd_dir, tmp_path):
    banknotes_df = read_valid_banknotes(spark, odd_dir)
    baseline = Experiment(BANKNOTE, "banknote", "banknote", None, models=[NB])
    experiments = [baseline, replace(baseline, seed=12), baseline]
    assert [
        resume_sweep(banknotes_df, exp, str(tmp_path), run_id=5) for exp in experiments
    ] == [[4], [4], []]


def test_resume_fits_once_per_attempt_and_recovers_report_after_crash(
    spark, odd_dir, tmp_path, monkeypatch
):
    banknotes_df = read_valid_banknotes(spark, odd_dir)
    output_dir = str(tmp_path)
    experiment = Experiment(BANKNOTE, "banknote", "banknote", [2, 3, 4], models=[NB])
    fit_calls, original_fit = [], FeatureRanking.fit
    monkeypatch.setattr(
        FeatureRanking,
        "fit",
        lambda *args: fit_calls.append(args) or original_fit(*args),
    )
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr("featuresweep.folders.write_text", lambda *_: 1 / 0)
        resume_sweep(banknotes_df, experiment, output_dir, run_id=5, ks_per_load=1)
    assert read_text_lines(get_report_store(spark, output_dir).pattern(NB)) == []

    assert [
        resume_sweep(banknotes_df, experiment, output_dir, run_id)
        for run_id in (5, 5, 6)
    ] == [[], [], [2, 3, 4]]
    lines = read_text_lines(get_report_store(spark, output_dir).pattern(NB))
    assert len(fit_calls) == 2 and len(set(lines)) == 5 and lines == lines[:5] * 2
