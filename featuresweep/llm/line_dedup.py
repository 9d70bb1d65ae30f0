"""Deduplicate runs of lines across the corpus by winnowing over line hashes, keeping the first occurrence."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_except,
    array_join,
    array_max,
    array_min,
    array_position,
    btrim,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    explode,
    flatten,
    get,
    inline,
    least,
    lit,
    octet_length,
    regexp_count,
    sequence,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from featuresweep.llm.columns import (
    WHITESPACE,
    WORD_PATTERN,
    let,
    row_key,
    unique_column_name,
    text_or_empty,
)
from featuresweep.llm.tables import join_skewed, join_wide_rows
from featuresweep.scratch import checkpoint_to_scratch


@dataclass(frozen=True)
class _RunThresholds:
    """Size thresholds at which consecutive lines count as a run."""

    min_lines: int
    long_line_bytes: int
    max_short_words: int

    def is_long(self, window: Column) -> Column:
        """Check whether a window is paragraph-sized, by total bytes or total words."""

        def sum_field(field: str) -> Column:
            return aggregate(window, lit(0), lambda acc, line: acc + line[field])

        return (sum_field("bytes") >= self.long_line_bytes) | (
            sum_field("words") > self.max_short_words
        )


def _hash_lines(long_line_bytes: int) -> Column:
    """Return the ``number``, ``hash``, ``bytes`` and ``words`` of every non-blank line."""

    def build_line_struct(line: Column, number: Column) -> Column:
        size = octet_length(line)
        # Counting words is slow, so skip it for lines that already meet the byte threshold.
        words = when(
            size < long_line_bytes, regexp_count(line, lit(WORD_PATTERN))
        ).otherwise(0)
        fields = (
            number.alias("number"),
            xxhash64(line).alias("hash"),
            size.alias("bytes"),
            words.alias("words"),
        )
        return when(size > 0, struct(*fields))

    trimmed = transform(
        split(text_or_empty(), "\n"), lambda line: btrim(line, lit(WHITESPACE))
    )
    return array_compact(transform(trimmed, build_line_struct))


def _sliding_windows(lines: Column, width: int) -> Column:
    """Return every window of ``width`` consecutive lines, in order."""
    windows = transform(lines, lambda _, start: F.slice(lines, start + 1, width))
    return F.filter(windows, lambda window: F.size(window) == width)


def _min_hash_position(window: Column, start: Column) -> Column:
    """Return the position of a window's smallest hash, taking the first on ties."""
    return (
        start
        + array_position(window["hash"], array_min(window["hash"])).cast("int")
        - 1
    )


def _find_candidate_runs(lines: Column, thresholds: _RunThresholds) -> Column:
    """Return ``lines`` and ``minimum`` for each window of ``min_lines`` lines and each narrower paragraph-sized one."""

    def find_runs_of_width(width: int) -> Column:
        def build_run_struct(window: Column, start: Column) -> Column:
            run = struct(
                window.alias("lines"),
                _min_hash_position(window, start).alias("minimum"),
            )
            return (
                run
                if width == thresholds.min_lines
                else when(thresholds.is_long(window), run)
            )

        return transform(_sliding_windows(lines, width), build_run_struct)

    return array_compact(
        concat(*map(find_runs_of_width, range(1, thresholds.min_lines + 1)))
    )


def _compute_fingerprints(hashed: DataFrame, thresholds: _RunThresholds) -> DataFrame:
    """Return each run's minimum hash, with its context lines (``around``) and its index in them (``place``)."""
    lines = col("lines")

    def build_fingerprint_struct(position: Column) -> Column:
        offset = least(position, lit(thresholds.min_lines - 1))
        context = F.slice(
            lines, position - offset + 1, offset + thresholds.min_lines
        ).alias("around")
        return struct(
            get(lines, position)["hash"].alias("fingerprint"),
            offset.alias("place"),
            context,
        )

    min_positions = array_distinct(_find_candidate_runs(lines, thresholds)["minimum"])
    return hashed.select(
        "key", inline(transform(min_positions, build_fingerprint_struct))
    )


def _extend_matches(matches: DataFrame, thresholds: _RunThresholds) -> DataFrame:
    """Extend each fingerprint in both directions to every window that selected it."""
    context = col("around")
    offset = col("place")
    run = col("run")
    matching_windows = F.filter(
        _find_candidate_runs(context, thresholds),
        lambda window: window["minimum"] == offset,
    )
    runs = matches.select(
        "fingerprint", "key", explode(matching_windows["lines"]).alias("run")
    )
    span = struct(
        "key",
        array_min(run["number"]).alias("first"),
        array_max(run["number"]).alias("last"),
    )
    return runs.select(
        "fingerprint", xxhash64(run["hash"]).alias("content"), span.alias("span")
    )


def _find_duplicate_lines(docs: DataFrame, thresholds: _RunThresholds) -> DataFrame:
    """Return the ``key`` of each document with duplicate runs and the sorted line ``numbers`` to remove."""
    hashed = checkpoint_to_scratch(
        docs.select(
            row_key().alias("key"),
            _hash_lines(thresholds.long_line_bytes).alias("lines"),
        )
    )
    fingerprints = _compute_fingerprints(hashed, thresholds)
    duplicate_fingerprints = (
        fingerprints.groupBy("fingerprint")
        .count()
        .filter("count > 1")
        .select("fingerprint")
    )
    runs = checkpoint_to_scratch(
        _extend_matches(
            join_skewed(fingerprints, duplicate_fingerprints, "fingerprint", "semi"),
            thresholds,
        )
    )

    join_keys = ["fingerprint", "content"]
    first_occurrences = runs.groupBy(*join_keys).agg(
        F.min("span").alias("earliest"), count("*").alias("count")
    )
    duplicate_runs = join_skewed(
        runs, first_occurrences.filter("count > 1").drop("count"), join_keys
    ).filter("span > earliest")
    line_numbers = flatten(collect_set(sequence("span.first", "span.last")))
    return duplicate_runs.groupBy("span.key").agg(
        sort_array(array_distinct(line_numbers)).alias("numbers")
    )


def remove_duplicate_line_runs(
    docs: DataFrame,
    min_lines: int = 3,
    long_line_bytes: int = 200,
    max_short_words: int = 50,
) -> DataFrame:
    """Remove duplicate runs of lines from ``text`` and record their 0-based line numbers in ``removed_lines``.

    A run is ``min_lines`` or more consecutive lines, or fewer if they are paragraph-sized: at least
    ``long_line_bytes`` bytes or more than ``max_short_words`` words in total.

    A run is removed if it also starts earlier, either in a document with a smaller id or in the same
    document. Lines are trimmed before being compared and measured. Blank lines are ignored, and are removed
    only inside a removed run. At least one occurrence of every distinct line is therefore kept.

    Only the smallest hash of each run of up to ``min_lines`` lines is looked up; identical runs always
    share it. Positions with a duplicate fingerprint are extended in both directions and compared with the
    earliest identical extension, never pairwise, so the cost stays linear however common a line is.
    Overlapping extensions are merged into maximal runs.

    Null and empty texts are unchanged, and a text with all lines removed becomes empty. Null ids sort
    first; different texts with the same id are ordered by hash. Rows with the same id and text count as one
    document and get the same result. Other columns pass through. Empty input returns an empty result.
    """
    if min_lines < 1:
        raise ValueError("A run has at least one line")
    key_col = unique_column_name(docs, "key")
    numbers_col = unique_column_name(docs, "numbers")
    duplicates = _find_duplicate_lines(
        docs, _RunThresholds(min_lines, long_line_bytes, max_short_words)
    ).toDF(key_col, numbers_col)
    joined = join_wide_rows(
        docs.withColumn(key_col, row_key()), duplicates, key_col, "left"
    )

    def drop_duplicate_lines(lines: Column) -> Column:
        retained_numbers = array_except(
            sequence(lit(0), F.size(lines) - 1), col(numbers_col)
        )
        return array_join(
            transform(retained_numbers, lambda number: get(lines, number)), "\n"
        )

    text = when(col(numbers_col).isNull(), col("text")).otherwise(
        let(split(text_or_empty(), "\n"), drop_duplicate_lines)
    )
    removed_lines = coalesce(numbers_col, array().cast("array<int>"))
    return joined.withColumns({"text": text, "removed_lines": removed_lines}).drop(
        key_col, numbers_col
    )
