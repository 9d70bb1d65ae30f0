"""Parse historical text reports into a table, joining each result line to its block's header."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    expr,
    lit,
    nanvl,
    regexp_extract,
    regexp_replace,
    rtrim,
    substr,
    substring_index,
    when,
)

from featuresweep.operators.running import Ordering
from featuresweep.operators.sizing import lookup_join
from featuresweep.scratch import checkpoint_to_scratch
from featuresweep.session import run_concurrently
from featuresweep.sinks.reports import (
    DATASET_PREFIX,
    RESULT_PREFIX,
    TEST_PREFIX,
    TRAIN_PREFIX,
)
from featuresweep.sinks.tables import Table, quarantine

_AUC_PATTERN = r"([0-9]+\.[0-9]+(?:E[-+]?[0-9]+)?|NaN)"
_RESULT_LINE_PATTERN = (
    rf"^{RESULT_PREFIX}([0-9]{{1,9}}) {_AUC_PATTERN} {_AUC_PATTERN}\z"
)
_SETS_LINE_PATTERN = rf"(?s)^{TRAIN_PREFIX}(.*?){TEST_PREFIX}(.*)\z"


def _trimmed_line() -> Column:
    return rtrim("line")


def parse_reports(lines: DataFrame) -> DataFrame:
    """Parse a DataFrame of ``line_id``, ``file_name`` and ``line`` into one row per result line.

    A block runs from one ``Dataset:`` line to the next in the same file; its second line names the sets.
    Missing header fields and NaN AUC values become null. The model name is the file's base name.
    Neither a file nor a block needs to fit in a single task.
    """
    block_start_id = when(_trimmed_line().startswith(DATASET_PREFIX), col("line_id"))
    marked_lines = lines.select(
        "line_id",
        "file_name",
        _trimmed_line().alias("text"),
        block_start_id.alias("opens"),
    )
    block_lines = checkpoint_to_scratch(
        Ordering.fit(lines, ["file_name"], ["line_id"]).running_max(
            marked_lines, {"block": "opens"}
        )
    )
    results = lookup_join(
        block_lines.filter(col("text").rlike(_RESULT_LINE_PATTERN)),
        _parse_headers(block_lines),
        ["block"],
    )
    k, au_roc, au_pr = (
        regexp_extract("text", _RESULT_LINE_PATTERN, group) for group in (1, 2, 3)
    )
    return results.select(
        "line_id",
        "file_name",
        regexp_replace(substring_index("file_name", "/", -1), r"\.txt\z", "").alias(
            "model"
        ),
        "dataset",
        "train_set",
        "test_set",
        k.cast("int").alias("k"),
        nanvl(au_roc.cast("double"), lit(None)).alias("au_roc"),
        nanvl(au_pr.cast("double"), lit(None)).alias("au_pr"),
    )


def _parse_headers(block_lines: DataFrame) -> DataFrame:
    """Extract the dataset, training set and test set names from the first two lines of each block."""
    header_lines = (
        block_lines.filter("block IS NOT NULL")
        .groupBy("block")
        .agg(
            expr("max(if(line_id = block, text, NULL)) AS first"),
            expr("min_by(text, nullif(line_id, block)) AS second"),
        )
    )
    has_set_names = col("second").rlike(_SETS_LINE_PATTERN)
    return checkpoint_to_scratch(
        header_lines.select(
            "block",
            substr("first", lit(len(DATASET_PREFIX) + 1)).alias("dataset"),
            when(has_set_names, regexp_extract("second", _SETS_LINE_PATTERN, 1)).alias(
                "train_set"
            ),
            when(has_set_names, regexp_extract("second", _SETS_LINE_PATTERN, 2)).alias(
                "test_set"
            ),
        )
    )


def filter_unparseable_lines(lines: DataFrame) -> DataFrame:
    """Return non-blank lines that match neither the header nor the result format."""
    text = _trimmed_line()
    is_parseable = (
        (text == "")
        | text.startswith(DATASET_PREFIX)
        | text.rlike(_RESULT_LINE_PATTERN)
        | text.rlike(_SETS_LINE_PATTERN)
    )
    return lines.filter(~is_parseable).withColumn("reason", lit("unreadable"))


def import_reports(lines: DataFrame, output: str) -> DataFrame:
    """Append results to ``<output>/imported_results``, quarantine unparseable lines, and return the stored results."""

    def write_results() -> DataFrame:
        results = parse_reports(lines)
        table = Table.like(results, f"{output}/imported_results")
        return table.read([table.append(results)])

    return run_concurrently(
        lines.sparkSession,
        write_results,
        lambda: quarantine(filter_unparseable_lines(lines), output),
    )[0]
