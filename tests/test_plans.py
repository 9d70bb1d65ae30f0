"""Tests for query plans and job setup: shuffles, predicate pushdown, column pruning and executor requirements."""

import os
import subprocess
import sys
from pathlib import Path
from types import SimpleNamespace

import pytest

from featuresweep.queries import (
    classifiers,
    evaluation,
    loading,
    preparation,
    results,
    selection,
)
from featuresweep.scratch import get_scratch_dir, staged


def get_query_plan(df, capsys):
    df.explain("formatted")
    return capsys.readouterr().out


@pytest.mark.parametrize(
    "query",
    [
        preparation.binarize_label,
        preparation.index_categories,
        preparation.feature_projection,
        preparation.train_test_split,
        preparation.prepare_mixed_examples,
        preparation.prepare_numeric_examples,
        preparation.normalize_then_scale,
        selection.chi2_project,
        classifiers.nb_predict,
    ],
)
def test_transform_uses_single_scan_without_shuffle_or_python_udf(
    spark, odd_dir, capsys, query
):
    plan = get_query_plan(query(spark, odd_dir), capsys)
    assert plan.count("ReadSchema") == 1
    assert not any(
        keyword in plan for keyword in ("Exchange", "Join", "Python", "Arrow")
    )


@pytest.mark.parametrize(
    "query",
    [
        preparation.category_dictionary,
        selection.chi2_scores_bucketed,
        selection.chi2_top_k,
        selection.feature_statistics,
        evaluation.threshold_curve,
        evaluation.areas_approx,
        results.metrics_report_lines,
        results.sweep_resume_points,
    ],
)
def test_plan_avoids_single_partition_and_cross_join(
    spark, odd_dir, everything_is_large, capsys, query
):
    plan = get_query_plan(query(spark, odd_dir), capsys)
    assert not any(
        keyword in plan
        for keyword in ("SinglePartition", "Cartesian", "NestedLoop", "Python")
    )


def test_scans_use_predicate_pushdown_and_column_pruning(spark, odd_dir, capsys):
    plan = get_query_plan(selection.chi2_scores(spark, odd_dir), capsys)
    assert plan.count("ReadSchema") == 1
    assert (
        "EqualTo(set_name,train_full)" in plan
        and "conn_id" not in plan
        and "level" not in plan
    )
    pruned_plan = get_query_plan(preparation.binarize_label(spark, odd_dir), capsys)
    assert "struct<conn_id:bigint,set_name:string,class:string>" in pruned_plan


def test_approx_auc_uses_single_scan_without_join_or_window(
    spark, odd_dir, everything_is_large, capsys
):
    plan = get_query_plan(evaluation.areas_approx(spark, odd_dir), capsys)
    assert plan.count("ReadSchema") == 1 and not any(
        keyword in plan for keyword in ("Join", "Window", "Sort")
    )


def test_filters_do_not_duplicate_csv_parsing(spark, odd_dir, capsys):
    parsed_df = loading.descriptor_csv_scan(spark, odd_dir)
    filtered_df = parsed_df.filter("duration > 0 AND hot > 0 AND service = 'web'")
    assert get_query_plan(filtered_df, capsys).count("from_csv") == get_query_plan(
        parsed_df, capsys
    ).count("from_csv")


def test_staged_tables_use_scratch_dir_and_are_cleaned_up(spark):
    with staged(spark.range(3)) as staged_df:
        path = Path(staged_df.inputFiles()[0].removeprefix("file://"))
        assert path.exists() and path.is_relative_to(
            get_scratch_dir(spark).removeprefix("file:")
        )
    assert not path.exists()


def test_cluster_requires_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_dir(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_sweep_runs_in_default_session_without_package_on_workers(odd_dir, tmp_path):
    script = f"""
import sys
sys.path.insert(0, {str(Path(__file__).parent.parent)!r})
from pyspark.sql import SparkSession
from featuresweep.queries.experiments import banknote_sweep_split_first
spark = SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false").getOrCreate()
assert banknote_sweep_split_first(spark, {odd_dir!r}).na.drop().count() == 3
"""
    env = {name: value for name, value in os.environ.items() if name != "PYTHONPATH"}
    env["SPARK_CONF_DIR"] = str(tmp_path)
    subprocess.run(
        [sys.executable, "-c", script], cwd=tmp_path, env=env, check=True, timeout=300
    )
