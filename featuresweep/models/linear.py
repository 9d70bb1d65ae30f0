"""Trained linear classifiers and scoring expressions. All three model types reduce to a weighted sum of features."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column
from pyspark.sql.functions import exp, expr, when

from featuresweep.functions.expressions import double_literal, quoted

SVM = "svm"
LOGREG = "logreg"
NB = "nb"
MODEL_KINDS = (SVM, LOGREG, NB)


@dataclass(frozen=True)
class LinearModel:
    """A linear classifier with weights keyed by feature name. A margin above 0 predicts label 1.

    Iterative trainers set ``n_steps``. Gradient descent on hinge loss can also set ``loss``, the mean
    training loss excluding the regularisation term.
    """

    kind: str
    weights: Mapping[str, float]
    intercept: float = 0.0
    n_steps: int | None = None
    loss: float | None = None

    def margin(self, scale_sql: str = "1D") -> Column:
        """Return the margin, summing terms in a fixed order so identical examples get identical scores.

        ``scale_sql`` is a SQL expression for the features' scale factor. If terms overflow in both
        directions, the resulting NaN is replaced with 0 before the intercept is added.
        """
        terms = [
            f"{quoted(name)} * {double_literal(weight)}"
            for name, weight in self.weights.items()
        ]
        return expr(
            f"nanvl(({' + '.join(terms)}) * {scale_sql}, 0D) + {double_literal(self.intercept)}"
        )

    def rebound(self, features: Sequence[str]) -> LinearModel:
        """Return a copy with the same weights mapped to ``features`` by position."""
        return replace(
            self, weights=dict(zip(features, self.weights.values(), strict=True))
        )


def sigmoid(margin: Column) -> Column:
    """Apply the logistic function. Extreme margins saturate to 0 or 1, never NaN."""
    return 1 / (1 + exp(-margin))


def decision_threshold(kind: Column) -> Column:
    """Return the score above which a model predicts label 1: 0 for SVM margins, 0.5 for scores in [0, 1]."""
    return when(kind == SVM, 0.0).otherwise(0.5)
