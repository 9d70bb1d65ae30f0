"""Batch training of classifiers across feature subsets and datasets, with as few scans as possible."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame

from featuresweep.models.bayes import NaiveBayes
from featuresweep.models.linear import LOGREG, MODEL_KINDS, NB, SVM, LinearModel
from featuresweep.models.newton import LogisticNewton
from featuresweep.models.passes import TrainingSet, run_passes
from featuresweep.models.svm import HingeDescent
from featuresweep.session import SharedWork

Subset = tuple[str, ...]
TrainedModels = dict[tuple[str, Subset], LinearModel]


@dataclass(frozen=True)
class TrainingRequest:
    """A request to train each of ``kinds`` per feature subset. ``totals`` must be computed from ``examples``."""

    examples: DataFrame
    totals: NaiveBayes
    subsets: Sequence[Subset]
    kinds: Sequence[str] = MODEL_KINDS
    with_loss: bool = False


class _TrainingJob:
    """The learners for a single training request."""

    def __init__(self, request: TrainingRequest):
        self._request = request
        self._n_rows = sum(request.totals.label_rows)
        self._subsets = list(dict.fromkeys(request.subsets)) if self._n_rows else []
        self._features = [
            name
            for name in request.examples.columns
            if any(name in s for s in self._subsets)
        ]
        self._svms = []
        if SVM in request.kinds and self._subsets:
            self._svms.append(
                HingeDescent(self._features, self._subsets, with_loss=request.with_loss)
            )
        self._logistic = [
            LogisticNewton(self._features, s)
            for s in self._subsets
            if LOGREG in request.kinds
        ]
        self._bayes = [
            request.totals.model(s) for s in self._subsets if NB in request.kinds
        ]

    def training_set(self) -> TrainingSet:
        return TrainingSet(
            self._request.examples,
            self._features,
            self._n_rows,
            [*self._svms, *self._logistic],
        )

    def models(self) -> TrainedModels:
        svms = [model for learner in self._svms for model in learner.models()]
        logistic = [learner.model() for learner in self._logistic]
        return {
            (model.kind, tuple(model.weights)): model
            for model in (*svms, *logistic, *self._bayes)
        }


def train_all(requests: Sequence[TrainingRequest]) -> list[TrainedModels]:
    """Train and return each request's models, keyed by kind and subset (empty if it has no examples).

    Requests share passes over the data, but produce the same models as independent runs.
    Duplicate requests are trained only once.
    """
    once = SharedWork().once
    jobs = [
        once(req.examples, replace(req, examples=None), partial(_TrainingJob, req))
        for req in requests
    ]
    run_passes([job.training_set() for job in dict.fromkeys(jobs)])
    return [job.models() for job in jobs]
