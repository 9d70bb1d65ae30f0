"""Text reports, one per model, made of one block per experiment::

    Dataset: intrusion
    Train dataset: train_full; Test dataset: test_full
    chiSqNum: 4 0.912345 0.898765

A report is the model's part files concatenated in path order: ``cat reports/load=*/part=svm/part-*``.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    format_string,
    lit,
    posexplode,
)

from featuresweep import folders
from featuresweep.operators.running import Ordering
from featuresweep.sinks.loads import LoadDirectory, partition_dir_name
from featuresweep.sources.lines import read_lines

# Literal prefixes of the report format.
DATASET_PREFIX = "Dataset: "
TRAIN_PREFIX = "Train dataset: "
TEST_PREFIX = "; Test dataset: "
RESULT_PREFIX = "chiSqNum: "


def _format_auc(col_name: str) -> Column:
    """Format an AUC column to six decimals. Null prints as NaN, and adding zero removes the sign of -0.0."""
    return format_string("%.6f", coalesce(col(col_name) + 0.0, lit(float("nan"))))


def render_blocks(results: DataFrame, block_col: str = "run_id") -> DataFrame:
    """Render one row per report ``line``. Sort by ``model``, ``block_col``, ``section`` and ``k`` for report order.

    ``results`` has one row per model, block and k, with the dataset and set names, ROC AUC and PR AUC.
    """
    dataset_line = concat_ws("", lit(DATASET_PREFIX), "dataset")
    sets_line = concat_ws(
        "", lit(TRAIN_PREFIX), "train_set", lit(TEST_PREFIX), "test_set"
    )
    result_line = concat(
        lit(RESULT_PREFIX),
        concat_ws(" ", "k", _format_auc("au_roc"), _format_auc("au_pr")),
    )
    experiments = results.select(
        "model", block_col, "dataset", "train_set", "test_set"
    ).distinct()
    header_lines = posexplode(array(dataset_line, sets_line)).alias("section", "line")
    headers = experiments.select("model", block_col, header_lines)
    body = results.select(
        "model", block_col, lit(2).alias("section"), "k", result_line.alias("line")
    )
    return body.unionByName(headers.withColumn("k", lit(0)))


def with_line_numbers(lines: DataFrame, block_col: str = "run_id") -> DataFrame:
    """Add ``line_no`` to rendered lines, starting at 1 in each model's report."""
    return Ordering.fit(lines, ["model"], [block_col, "section", "k"]).numbered(
        lines, "line_no"
    )


def _marker_file_name(block_name: str) -> str:
    return f"_block-{hashlib.sha256(block_name.encode()).hexdigest()}"


class ReportStore(LoadDirectory):
    """A directory containing the text reports of all models."""

    def append(
        self, lines: DataFrame, block_col: str = "run_id", names: Iterable[str] = ()
    ) -> int:
        """Append rendered lines to the reports. Large reports are written by parallel tasks.

        A marker file for each block in ``names`` is committed atomically with the lines, for ``holds`` to check.
        """
        sorted_df = lines.withColumn("part", partition_dir_name(col("model"))).orderBy(
            "part", block_col, "section", "k"
        )

        def write_load(load_dir: str) -> None:
            sorted_df.select("part", "line").write.partitionBy("part").text(load_dir)
            for block_name in names:
                folders.write_text(
                    self.spark,
                    f"{load_dir}/{_marker_file_name(block_name)}",
                    block_name,
                )

        return self._add_load(write_load, None)

    def holds(self, block_name: str) -> bool:
        """Return whether a block with this name has been appended."""
        return folders.glob_exists(
            self.spark, f"{self.path}/load=*/{_marker_file_name(block_name)}"
        )

    def pattern(self, model: str) -> str:
        """Return the glob pattern for a model's files. Only valid for names that ``partition_dir_name`` does not hash."""
        return f"{self.path}/load=*/part={model}/part-*"

    def read(self, model: str) -> DataFrame:
        """Read a model's report: 1-based ``line_no``, ``line_start`` (the text before any AUCs) and the parsed AUCs."""
        is_result = f"startswith(line, '{RESULT_PREFIX}')"
        auc_exprs = (
            f"if({is_result}, nanvl(double(split_part(line, ' ', {position})), NULL), NULL) AS {col_name}"
            for position, col_name in ((3, "au_roc"), (4, "au_pr"))
        )
        line_start_expr = (
            f"if({is_result}, substring_index(line, ' ', 2), line) AS line_start"
        )
        lines = read_lines(self.spark, self.pattern(model)).withColumn(
            "model", lit(model)
        )
        return lines.selectExpr(
            "model", "line_id AS line_no", line_start_expr, *auc_exprs
        )


def get_report_store(spark: SparkSession, output: str) -> ReportStore:
    """Return the report store at ``<output>/reports``."""
    return ReportStore(spark, f"{output}/reports")
