"""SQL aggregates that stay accurate when sums or squares of finite values would overflow or underflow a double.

Multiplying by a power of two is exact, so extreme values are scaled into range and the result is scaled back.
For columns of ordinary values, the results are identical to those of the built-in aggregates.
"""

from __future__ import annotations

import sys

from featuresweep.functions.expressions import double_literal

SUM_UNIT = 2.0**64


def _power_of_two(exponent: int) -> str:
    return double_literal(2.0**exponent)


def _max_abs(expr: str) -> str:
    return f"greatest(max({expr}), -min({expr}))"


def scaled_sum(expr: str) -> str:
    """Build SQL for the sum divided by ``SUM_UNIT``, which cannot overflow at any realistic row count."""
    return f"sum({expr} * {double_literal(1 / SUM_UNIT)})"


def mean(expr: str) -> str:
    """Build SQL for an overflow-safe arithmetic mean."""
    return f"if({_max_abs(expr)} > {_power_of_two(900)}, avg({expr} * {_power_of_two(-64)}) * {_power_of_two(64)}, avg({expr}))"


def sample_stddev(expr: str) -> str:
    """Build SQL for the sample standard deviation: null for one value, exactly 0 for equal values, never infinite.

    If any magnitude exceeds 2**450, those below 2**350 are negligible and treated as zero.
    """
    downscaled_stddev = f"stddev_samp(if(abs({expr}) > {_power_of_two(350)}, {expr} * {_power_of_two(-600)}, 0 * {expr}))"
    upscaled_stddev = f"stddev_samp(if(abs({expr}) < {_power_of_two(-450)}, {expr} * {_power_of_two(600)}, 0 * {expr}))"
    return f"""CASE
        WHEN count({expr}) < 2 THEN NULL
        WHEN min({expr}) = max({expr}) THEN 0D
        WHEN {_max_abs(expr)} > {_power_of_two(450)} THEN least({downscaled_stddev} * {_power_of_two(600)}, {double_literal(sys.float_info.max)})
        WHEN {_max_abs(expr)} < {_power_of_two(-450)} THEN {upscaled_stddev} * {_power_of_two(-600)}
        ELSE stddev_samp({expr})
    END"""
