"""Linear models trained to convergence with Newton's method.

Newton's method needs one or two dozen passes over the data where quasi-Newton methods need hundreds.
Each model's Hessian is quadratic in the feature count, so it suits up to a few hundred features.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from featuresweep.models.linear import LOGREG, SVM, LinearModel
from featuresweep.models.passes import Kernel, TrainingSet, run_passes
from featuresweep.models.svm import PENALTY


class LogisticNewton:
    """Logistic regression on one feature subset, without regularisation or an intercept.

    Minimises the mean of ``width * ln(1 + exp((target - margin) / width))``, which is the log-loss
    for target 0 and width 1, and backtracks if a step increases it. Separable classes have no finite
    optimum; in that case training stops with finite weights once the loss is effectively zero.
    """

    TARGET = 0.0
    TOLERANCE = 1e-7
    MAX_PASSES = 100

    def __init__(self, features: Sequence[str], subset: Sequence[str]):
        self._subset = subset
        self._rows = np.array([features.index(name) for name in subset])
        self._width = 1.0
        self._penalties = np.zeros(len(subset))
        self._weights = np.zeros(len(subset))
        self._step = np.zeros(len(subset))
        self._objective = np.inf
        self._passes = 0
        self.converged = False

    @property
    def done(self) -> bool:
        return self.converged or self._passes >= self.MAX_PASSES

    def kernel(self) -> Kernel:
        indices = self._rows
        trial_weights = self._weights + self._step
        target = self.TARGET
        width = self._width

        def compute_newton_terms(block):
            x = block[indices]
            z = (target - trial_weights @ x) / width
            # Clip to avoid slow denormal arithmetic; every term is negligible beyond this bound.
            abs_z = np.minimum(np.abs(z), 200)
            tail_odds = np.exp(-abs_z)
            tail_prob = tail_odds / (1 + tail_odds)
            loss = width * np.sum(np.maximum(z, 0) + np.log1p(tail_odds))
            neg_grad = x @ np.where(z > 0, 1 - tail_prob, tail_prob)
            weighted = np.multiply(
                x, np.sqrt(tail_prob * (1 - tail_prob) / width), out=x
            )
            return np.concatenate(
                [
                    [loss, width * abs_z @ tail_prob],
                    neg_grad,
                    (weighted @ weighted.T).ravel(),
                ]
            )

        return compute_newton_terms

    def advance(self, means: np.ndarray) -> None:
        n_features = len(self._subset)
        trial_weights = self._weights + self._step
        (loss, duality_gap), neg_grad, hessian = np.split(means, [2, 2 + n_features])
        objective = loss + self._penalties @ trial_weights**2 / 2
        self._passes += 1
        if not objective <= self._objective:
            self._step = self._step / 4
            return
        neg_grad = neg_grad - self._penalties * trial_weights
        hessian = hessian.reshape(n_features, n_features)
        # Diagonal damping handles duplicate features and keeps all-zero features at weight 0.
        step = np.linalg.solve(
            hessian + np.diag(self._penalties + 1e-10 * np.diag(hessian) + 1e-12),
            neg_grad,
        )
        self._weights, self._step, self._objective = trial_weights, step, objective
        if neg_grad @ step / 2 < self.TOLERANCE:
            self._at_optimum(duality_gap)

    def _at_optimum(self, duality_gap: float) -> None:
        self.converged = True

    def model(self) -> LinearModel:
        """Return a model with the best weights found so far."""
        return LinearModel(
            LOGREG,
            dict(zip(self._subset, self._weights.tolist())),
            n_steps=self._passes,
        )


class HingeNewton(LogisticNewton):
    """Linear SVM solver. With target 1, the inherited loss is a hinge loss smoothed over ``width``.

    At the smoothed optimum, the duality gap bounds the suboptimality of the true objective.
    Smoothing is reduced until the gap is below ``MAX_GAP``. The last feature must be the constant 1:
    its weight is the intercept and is not regularised.
    """

    TARGET = 1.0
    TOLERANCE = 1e-5
    MAX_PASSES = 300
    MAX_GAP = 0.001

    def __init__(self, features: Sequence[str], penalty: float):
        super().__init__(features, features)
        self._width = 0.5
        self._penalties[:-1] = penalty

    def _at_optimum(self, duality_gap: float) -> None:
        self.converged = bool(duality_gap < self.MAX_GAP)
        self._width, self._objective = self._width / 3, np.inf

    def model(self) -> LinearModel:
        *weights, intercept = self._weights.tolist()
        return LinearModel(
            SVM, dict(zip(self._subset, weights)), intercept, self._passes
        )


def fit_converged_svm(
    examples: DataFrame, features: Sequence[str], n_rows: int, penalty: float = PENALTY
) -> LinearModel:
    """Train a linear SVM with an intercept to convergence.

    Unlike descent with a fixed iteration budget, this shows what a linear SVM can achieve. Raises
    ``RuntimeError`` if the pass limit is reached before the duality gap confirms convergence.
    """
    augmented = [*features, "_one"]
    learner = HingeNewton(augmented, penalty)
    run_passes(
        [
            TrainingSet(
                examples.withColumn("_one", lit(1.0)), augmented, n_rows, [learner]
            )
        ]
    )
    if not learner.converged:
        raise RuntimeError(
            f"The SVM has not converged after {learner.MAX_PASSES} passes"
        )
    return learner.model()
