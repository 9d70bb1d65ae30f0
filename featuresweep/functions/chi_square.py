"""Column expressions for the chi-square distribution, which Spark SQL has no built-in function for."""

from __future__ import annotations

from numpy.polynomial.legendre import leggauss
from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    cbrt,
    exp,
    greatest,
    least,
    lit,
    log1p,
    sqrt,
    when,
)

from featuresweep.functions.expressions import nested_literal

# Gauss-Legendre nodes and weights, rescaled to the interval [0, 1].
_QUADRATURE_NODES = [
    {"at": (x + 1) / 2, "weight": weight / 2}
    for x, weight in zip(*leggauss(64), strict=True)
]
# The square root of a chi-square variable lies within this distance of sqrt(dof),
# except with a probability below 1e-17.
_INTEGRATION_RANGE = 9.0


def chi_square_p_value(statistic: Column, dof: Column) -> Column:
    """Return the probability that a chi-square variable with ``dof`` degrees of freedom exceeds ``statistic``.

    The variable's square root has a smooth bell-shaped density of nearly constant width, so a
    fixed-size quadrature is accurate from one degree of freedom to trillions, whereas a series expansion
    would need more and more terms. Normalizing by the full integral avoids evaluating the gamma function.
    Returns 1 when ``dof`` is zero.
    """
    centre = sqrt(dof)
    lower_bound = greatest(-centre, lit(-_INTEGRATION_RANGE))
    observed = least(
        greatest(sqrt(statistic) - centre, lower_bound), lit(_INTEGRATION_RANGE)
    )
    nodes = nested_literal(
        _QUADRATURE_NODES, "array<struct<at: double, weight: double>>"
    )

    def integrate_tail(start: Column) -> Column:
        def add_node(acc: Column, node: Column) -> Column:
            offset = start + (_INTEGRATION_RANGE - start) * node["at"]
            log_density = (dof - 1) * log1p(offset / centre) - offset * (
                centre + offset / 2
            )
            return acc + node["weight"] * exp(log_density)

        return (_INTEGRATION_RANGE - start) * aggregate(nodes, lit(0.0), add_node)

    return when(
        dof > 0, least(integrate_tail(observed) / integrate_tail(lower_bound), lit(1.0))
    ).otherwise(1.0)


def normal_score(statistic: Column, dof: Column) -> Column:
    """Convert the statistic to a z-score (Wilson and Hilferty, 1931), or null when ``dof`` is zero.

    The z-score can still rank strong features whose p-values have all underflowed to zero.
    """
    variance = 2 / (9 * dof)
    return when(dof > 0, (cbrt(statistic / dof) - 1 + variance) / sqrt(variance))
