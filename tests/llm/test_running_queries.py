"""Test running the corpus queries from the CLI and on workers without the package installed."""

import os
import subprocess
import sys
from pathlib import Path

from featuresweep.llm import queries
from featuresweep.llm.__main__ import main
from tests.comparing import assert_same_rows


def test_cli_saves_query_result(spark, sample_dir, tmp_path):
    main(["personal_data", sample_dir, "--save", f"{tmp_path}/found"])
    saved_df = spark.read.parquet(f"{tmp_path}/found")
    assert_same_rows(
        saved_df.collect(), queries.personal_data(spark, sample_dir).collect()
    )


def test_queries_run_in_default_session_without_package_on_workers(
    sample_dir, tmp_path
):
    script = f"""
import sys
sys.path.insert(0, {str(Path(__file__).parents[2])!r})
from pyspark.sql import SparkSession
from featuresweep.llm import queries
spark = SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false").getOrCreate()
assert queries.benchmark_leaks(spark, {sample_dir!r}).where("contaminated").count() > 0
assert queries.personal_data(spark, {sample_dir!r}).where("spans != ''").count() > 0
"""
    env = {name: value for name, value in os.environ.items() if name != "PYTHONPATH"}
    subprocess.run(
        [sys.executable, "-c", script], cwd=tmp_path, env=env, check=True, timeout=300
    )
