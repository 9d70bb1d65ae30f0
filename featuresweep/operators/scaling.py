"""Column-wise scaling with fitted statistics, and row-wise scaling. Each transform is a single projection."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from featuresweep.functions.expressions import double_literal, quoted, replace_columns
from featuresweep.operators.summary import FeatureSummary

NORMS = ("l1", "linf")
UNIT_COLUMN = "_unit"


def scale_to_unit_deviation(
    records: DataFrame, learned: Mapping[str, FeatureSummary]
) -> DataFrame:
    """Divide each feature by its standard deviation without centring, preserving zeros and signs.

    Features that were constant in the training data are set to 0.
    """
    return replace_columns(
        records,
        {
            name: (
                f"{quoted(name)} / {double_literal(summary.deviation)}"
                if summary.deviation
                else "0D"
            )
            for name, summary in learned.items()
        },
    )


def rescale_large_rows(
    records: DataFrame, learned: Mapping[str, FeatureSummary]
) -> DataFrame:
    """Divide features by a per-row scale factor (``UNIT_COLUMN``) so scaling and weighting cannot overflow.

    The factor is a power of two for rows with very large values and 1 otherwise. Multiplying a weighted
    sum by the factor recovers the true sum, or infinity with the correct sign.
    """
    magnitudes = [
        f"abs({quoted(name)}) / {double_literal(summary.deviation)}"
        for name, summary in learned.items()
        if summary.deviation
    ]
    # ``exists`` makes Spark compile this check separately from the downstream scaling.
    # Whole-stage codegen would otherwise fuse them into a method too large for the JVM to JIT-compile.
    may_overflow = (
        f"exists(array({', '.join(magnitudes)}), size -> size > {double_literal(2.0**900)})"
        if magnitudes
        else "false"
    )
    scale_factor = f"if({may_overflow}, {double_literal(2.0**700)}, 1D)"
    rescaled_exprs = {name: f"{quoted(name)} / {UNIT_COLUMN}" for name in learned}
    return replace_columns(
        records.withColumn(UNIT_COLUMN, expr(scale_factor)), rescaled_exprs
    )


def scale_to_unit_range(
    records: DataFrame, learned: Mapping[str, FeatureSummary], clip: bool = True
) -> DataFrame:
    """Min-max scale each feature to [0, 1] using its fitted range; constant features are set to 0.5.

    New records can fall outside that range. ``clip`` clamps them to [0, 1], as naive Bayes requires.
    """

    def build_min_max_sql(name: str, summary: FeatureSummary) -> str:
        if summary.is_constant:
            return "0.5D"
        value = quoted(name)
        low = summary.low
        high = summary.high
        if math.isinf(high - low):
            value = f"{value} / 2"
            low = low / 2
            high = high / 2
        scaled = f"({value} - {double_literal(low)}) / {double_literal(high - low)}"
        return f"least(greatest({scaled}, 0D), 1D)" if clip else scaled

    return replace_columns(
        records,
        {name: build_min_max_sql(name, summary) for name, summary in learned.items()},
    )


def normalize_rows(records: DataFrame, features: Sequence[str], norm: str) -> DataFrame:
    """Divide each row by the sum (``l1``) or maximum (``linf``) of its absolute feature values.

    All-zero rows remain zero.
    """
    if norm not in NORMS:
        raise ValueError(f"Unknown norm {norm!r}; choose from {list(NORMS)}")
    max_abs = f"greatest(0D, {', '.join(f'abs({quoted(name)})' for name in features)})"
    # Scale rows with very large values down by a power of two. This preserves ratios and keeps the sum finite.
    records = records.withColumn(
        "_shrink",
        expr(
            f"if({max_abs} > {double_literal(2.0**1000)}, {double_literal(2.0**-24)}, 1D)"
        ),
    )
    magnitudes = (
        [f"abs({quoted(name)})" for name in features] if norm == "l1" else [max_abs]
    )
    norm_sql = " + ".join(f"{magnitude} * _shrink" for magnitude in magnitudes)
    normalized_exprs = {
        name: f"if(_length = 0, 0D, {quoted(name)} * _shrink / _length)"
        for name in features
    }
    return replace_columns(
        records.withColumn("_length", expr(norm_sql)), normalized_exprs
    ).drop("_length", "_shrink")
