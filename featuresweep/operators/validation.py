"""Validation rules that separate valid model input from records to quarantine."""

from __future__ import annotations

import math
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, when

from featuresweep.datasets import Dataset
from featuresweep.functions.expressions import double_literal, quoted, text_columns

BLANK = "blank"
MISSING = "missing"
OUT_OF_RANGE = "out_of_range"
UNKNOWN_CLASS = "unknown_class"


def _build_validation_rules(
    records: DataFrame, dataset: Dataset, labelled: bool
) -> dict[str, Column]:
    """Map each rejection reason to the condition a valid record must satisfy."""
    features = dataset.features(records)
    text_cols = text_columns(records, features)
    numeric_cols = [quoted(name) for name in features if name not in text_cols]
    not_null_checks = [f"{name} IS NOT NULL" for name in numeric_cols]
    if text_cols:
        # ``forall`` also makes Spark compile this wide filter separately from the scan and downstream operators.
        # Whole-stage codegen would otherwise fuse them into a method so large the JIT optimises it late or never.
        not_null_checks.append(
            f"forall(array({', '.join(map(quoted, text_cols))}), text -> text IS NOT NULL)"
        )
    numeric_args = ", ".join(["0D", "0D", *numeric_cols])
    lower_bound = ">= 0" if dataset.non_negative else f"> {double_literal(-math.inf)}"
    rules = {
        MISSING: expr(" AND ".join(not_null_checks)),
        OUT_OF_RANGE: expr(
            f"least({numeric_args}) {lower_bound} AND greatest({numeric_args}) < {double_literal(math.inf)}"
        ),
    }
    if labelled and not dataset.catch_all:
        rules[UNKNOWN_CLASS] = (
            col(dataset.target).isin(*dataset.classes).eqNullSafe(True)
        )
    return rules


def rejection_reason(
    records: DataFrame, dataset: Dataset, labelled: bool = True
) -> Column:
    """Return the first rejection reason that applies to a record, or null if it is valid.

    ``missing``: a feature is null. ``out_of_range``: a feature is NaN or infinite, or negative
    in a non-negative dataset. ``unknown_class``: the label is not one of the two classes; this is
    checked only for ``labelled`` records in a dataset without a catch-all class.
    """
    return coalesce(
        *(
            when(~is_valid, reason)
            for reason, is_valid in _build_validation_rules(
                records, dataset, labelled
            ).items()
        )
    )


def filter_valid_records(
    records: DataFrame, dataset: Dataset, labelled: bool = True
) -> DataFrame:
    """Return the records that pass validation. Duplicates are preserved."""
    return records.filter(
        reduce(and_, _build_validation_rules(records, dataset, labelled).values())
    )


def filter_rejected_records(
    records: DataFrame, dataset: Dataset, labelled: bool = True
) -> DataFrame:
    """Return the records that fail validation, with a ``reason`` column."""
    return records.withColumn(
        "reason", rejection_reason(records, dataset, labelled)
    ).filter("reason IS NOT NULL")
