"""Linear support vector machines: hinge loss with an L2 penalty."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from featuresweep.models.linear import SVM, LinearModel
from featuresweep.models.passes import Kernel

PENALTY = 0.01
MAX_STEPS = 100
TOLERANCE = 0.001


class HingeDescent:
    """Subgradient descent without an intercept, for several feature subsets at once.

    Weights start at zero and step ``t`` uses learning rate ``1 / sqrt(t)``. Each subset stops
    independently: after ``max_steps``, or when the norm of an update after the first is below
    ``TOLERANCE * max(norm(weights), 1)``. If ``with_loss`` is set, each subset runs one extra pass
    after its last step to compute its final loss.
    """

    def __init__(
        self,
        features: Sequence[str],
        subsets: Sequence[Sequence[str]],
        penalty: float = PENALTY,
        max_steps: int = MAX_STEPS,
        with_loss: bool = False,
    ):
        self._features = features
        self._penalty = penalty
        self._max_steps = max_steps
        self._kept = np.array(
            [[name in subset for name in features] for subset in subsets]
        )
        self._weights = np.zeros(self._kept.shape)
        self._steps = np.zeros(len(subsets), dtype=int)
        self._with_loss = with_loss
        self._losses: list[float | None] = [None] * len(subsets)
        self._moving = np.ones(len(subsets), dtype=bool)
        self._finished = np.zeros(len(subsets), dtype=bool)

    @property
    def done(self) -> bool:
        return bool(self._finished.all())

    def kernel(self) -> Kernel:
        weights = self._weights[~self._finished]

        def aggregate_margin_violations(block):
            violations = (weights @ block < 1).astype(float)
            return np.column_stack([violations @ block.T, violations.sum(axis=1)])

        return aggregate_margin_violations

    def advance(self, means: np.ndarray) -> None:
        for subset_idx, row in zip(
            np.flatnonzero(~self._finished), means.reshape(-1, len(self._features) + 1)
        ):
            neg_grad = row[:-1] * self._kept[subset_idx]
            violation_rate = row[-1]
            if self._moving[subset_idx]:
                self._step(subset_idx, neg_grad)
                self._finished[subset_idx] = not (
                    self._moving[subset_idx] or self._with_loss
                )
            else:
                self._losses[subset_idx] = float(
                    violation_rate - self._weights[subset_idx] @ neg_grad
                )
                self._finished[subset_idx] = True

    def _step(self, subset_idx: int, neg_grad: np.ndarray) -> None:
        self._steps[subset_idx] += 1
        step = self._steps[subset_idx]
        w_old = self._weights[subset_idx]
        learning_rate = 1 / np.sqrt(step)
        w_new = w_old * (1 - self._penalty * learning_rate) + learning_rate * neg_grad
        converged = step > 1 and np.linalg.norm(w_new - w_old) < TOLERANCE * max(
            np.linalg.norm(w_new), 1
        )
        self._moving[subset_idx] = step < self._max_steps and not converged
        self._weights[subset_idx] = w_new

    def models(self) -> list[LinearModel]:
        """Return one model per subset, in input order."""
        return [
            LinearModel(
                SVM,
                {
                    name: weight
                    for name, weight, selected in zip(
                        self._features, weights.tolist(), mask
                    )
                    if selected
                },
                n_steps=int(steps),
                loss=loss,
            )
            for weights, mask, steps, loss in zip(
                self._weights, self._kept, self._steps, self._losses
            )
        ]
