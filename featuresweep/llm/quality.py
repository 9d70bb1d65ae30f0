"""Quality filtering with fixed base rules and a decision list learned from labels, using only Spark expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    array_remove,
    col,
    concat_ws,
    expr,
    flatten,
    get,
    greatest,
    inline,
    length,
    lit,
    regexp_count,
    regexp_replace,
    replace,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    when,
    xxhash64,
    zip_with,
)

from featuresweep.llm.columns import (
    WHITESPACE,
    WORD_PATTERN,
    let,
    deterministic_uniform,
    text_or_empty,
)
from featuresweep.llm.decision_list import DecisionList, learn_decision_list
from featuresweep.llm.labelled import sample_labelled_texts
from featuresweep.scratch import cached, checkpoint_to_scratch

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
MAX_TRAINING_ROWS = 20_000

# Language-independent features available to the rules, as (numerator, denominator) columns.
STATISTICS = {
    "symbols_per_word": ("n_symbols", "n_words"),
    "repeated_word_share": ("n_repeat_words", "n_words"),
    "repeated_line_share": ("n_dup_lines", "n_lines"),
    "capital_share": ("n_capitals", "word_chars"),
    "non_letter_share": ("n_non_letters", "word_chars"),
    "distinct_word_share": ("n_distinct_words", "n_words"),
    "mean_word_length": ("word_chars", "n_words"),
    "words_per_line": ("n_words", "n_lines"),
}


def _split_words(text: Column) -> Column:
    """Split text into the words that ``WORD_PATTERN`` matches. Splitting on one literal character is faster."""
    for space in WHITESPACE.replace(" ", ""):
        text = replace(text, lit(space), lit(" "))
    return array_remove(split(text, " "), "")


def _filter_adjacent_matches(
    values: Column, is_match: Callable[[Column, Column], Column]
) -> Column:
    """Return the distinct ``values`` that match another value. Matches must be adjacent when sorted."""

    def collect_matches(sorted_values: Column) -> Column:
        next_values = F.slice(sorted_values, 2, size(sorted_values))
        pairs = zip_with(
            sorted_values,
            next_values,
            lambda left, right: when(is_match(left, right), array(left, right)),
        )
        return array_distinct(flatten(array_compact(pairs)))

    return let(sort_array(values), collect_matches)


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by a trigram that occurs more than once.

    The count is 0 if all trigram hashes are distinct. Otherwise, trigrams are packed into longs (hash in the
    high bits, position in the low bits) and sorted. Those with equal hashes are compared as text, so hash
    collisions do not affect the count.
    """

    def get_trigram(pos: Column) -> list[Column]:
        return [get(words, pos), get(words, pos + 1), get(words, pos + 2)]

    def is_same_trigram(left: Column, right: Column) -> Column:
        return substring_index(left, " ", 3) == substring_index(right, " ", 3)

    def count_covered_words(hashes: Column) -> Column:
        packed_keys = transform(
            hashes, lambda value, pos: shiftleft(value, 32).bitwiseOR(pos)
        )
        candidates = _filter_adjacent_matches(
            packed_keys, lambda left, right: shiftright(left.bitwiseXOR(right), 32) == 0
        )
        positions = transform(
            candidates, lambda key: key.bitwiseAND(2**31 - 1).cast("int")
        )
        indexed_trigrams = transform(
            positions, lambda pos: concat_ws(" ", *get_trigram(pos), pos.cast("string"))
        )
        starts = transform(
            _filter_adjacent_matches(indexed_trigrams, is_same_trigram),
            lambda entry: substring_index(entry, " ", -1).cast("int"),
        )
        covered = array_distinct(
            flatten(transform(starts, lambda pos: array(pos, pos + 1, pos + 2)))
        )
        return when(
            size(array_distinct(hashes)) < size(hashes), size(covered)
        ).otherwise(0)

    first_words = F.slice(words, 1, greatest(size(words) - 2, lit(0)))
    return let(
        transform(first_words, lambda _, pos: xxhash64(*get_trigram(pos))),
        count_covered_words,
    )


def _compute_text_counts(text: Column) -> Column:
    """Return a struct of the text's word, line and character counts."""

    def build_counts(parts: Column) -> Column:
        words = parts["words"]
        lines = parts["lines"]
        filtered_chars = parts["marks"]
        counts = {
            "n_words": size(words),
            "word_chars": length(array_join(words, "")),
            "n_symbols": regexp_count(filtered_chars, lit("[#*$%&|<>]")),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
            "n_lines": size(lines),
            "n_distinct_words": size(array_distinct(words)),
            "n_capitals": regexp_count(filtered_chars, lit(r"\p{Lu}")),
            "n_non_letters": regexp_count(
                filtered_chars, lit(r"[^\p{L}\p{M}\x20\x09-\x0D]")
            ),
        }
        return struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    lines_with_words = F.filter(
        split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)
    )
    # Lowercase letters and spaces make up most of a text and match no counted class, so strip them once up front.
    filtered_text = regexp_replace(text, "[a-z ]+", "")
    return let(
        struct(
            _split_words(text).alias("words"),
            lines_with_words.alias("lines"),
            filtered_text.alias("marks"),
        ),
        build_counts,
    )


def _compute_quality_stats(
    docs: DataFrame, *passthrough_cols: Column | str
) -> DataFrame:
    """Return ``passthrough_cols`` with the text counts and statistics. Ratios with a zero denominator are 0.

    The counts come from a generator expression so that downstream filters do not recompute them per predicate.
    """
    counts = docs.select(
        *passthrough_cols, inline(array(_compute_text_counts(text_or_empty())))
    )
    ratios = {
        name: col(numerator) / greatest(denominator, lit(1))
        for name, (numerator, denominator) in STATISTICS.items()
    }
    too_repetitive = 100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * col("n_words")
    return counts.withColumns(
        ratios | {"base_failed": (col("n_words") < MIN_WORDS) | too_repetitive}
    )


def learn_quality_rules(
    docs: DataFrame,
    labels: DataFrame,
    max_training_rows: int = MAX_TRAINING_ROWS,
    seed: int = 11,
) -> DecisionList:
    """Learn rules to reject documents that pass the base rules but have 0 in ``labels`` (``doc_id``, ``quality``).

    Training uses at most ``max_training_rows`` labelled documents. Null labels are ignored.
    Unless both classes are present, the decision list is empty and rejects nothing.
    """
    sample = sample_labelled_texts(docs, labels, "quality", max_training_rows, seed)
    examples = _compute_quality_stats(
        sample,
        (col("label") == 0).alias("positive"),
        deterministic_uniform(seed, "text").alias("lot"),
    )
    checkpointed = checkpoint_to_scratch(
        examples.filter("NOT base_failed").select("positive", "lot", *STATISTICS)
    )
    with cached(checkpointed.coalesce(1)) as examples:
        return learn_decision_list(examples, list(STATISTICS))


def _apply_quality_rules(
    docs: DataFrame, rules: DecisionList, *passthrough_cols: Column | str
) -> DataFrame:
    reason = when(col("base_failed"), "too short or repetitive").otherwise(
        expr(rules.sql())
    )
    return _compute_quality_stats(docs, *passthrough_cols).withColumns(
        {"kept": reason.isNull(), "reason": reason}
    )


def evaluate_quality(docs: DataFrame, rules: DecisionList) -> DataFrame:
    """Return ``doc_id``, counts, statistics, ``base_failed``, ``kept`` and any rejection ``reason`` for each row.

    The base rules reject texts with fewer than ``MIN_WORDS`` words, or with more than ``MAX_REPEAT_PERCENT``
    of their words in repeated trigrams. Other texts are rejected by the first matching rule in ``rules``,
    if any. All computation is per row, so no shuffle is required.

    Null and empty texts have zero counts and fail the base rules. Duplicate rows and rows with null ids
    are preserved, other columns are ignored, and empty input gives an empty result.
    """
    return _apply_quality_rules(docs, rules, "doc_id")


def drop_low_quality(docs: DataFrame, rules: DecisionList) -> DataFrame:
    """Return the rows of ``docs`` that :func:`evaluate_quality` keeps, with all their columns."""
    return (
        _apply_quality_rules(docs, rules, struct("*").alias("row"))
        .filter("kept")
        .select("row.*")
    )
