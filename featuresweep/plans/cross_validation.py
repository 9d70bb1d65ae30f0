"""Select each classifier's feature count by cross-validation, then evaluate it once on the test set."""

from __future__ import annotations

from collections import defaultdict
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from featuresweep.functions.expressions import create_small_df
from featuresweep.models.training import train_all
from featuresweep.operators.splitting import fold_by_key
from featuresweep.plans.experiment import Experiment, FitScope
from featuresweep.plans.sweep import Trial, evaluate_trials
from featuresweep.scratch import staged
from featuresweep.session import run_concurrently

SELECTION_METRICS = ("cv_au_roc", "chosen", "test_au_roc", "test_au_pr")
SELECTION_SCHEMA = "model string, k int, cv_au_roc double, chosen boolean, test_au_roc double, test_au_pr double"


def select_k_by_cross_validation(
    records: DataFrame, experiment: Experiment, n_folds: int = 3
) -> DataFrame:
    """Return the mean ROC AUC across training folds for each model and k, flagging the best k as ``chosen``.

    The whole pipeline is refitted for each fold on the remaining folds. The highest mean, rounded to
    six decimals, is selected, with ties going to the smaller k. A mean is null if any fold's AUC is null.
    Only the selected models, fitted on the full training set, are evaluated on the test set. The full
    fits share their training passes with the per-fold fits.
    """
    if experiment.splits or experiment.fit_on != FitScope.TRAINING or n_folds < 2:
        raise ValueError(
            "Cross-validation needs two folds or more, a separate test set, and fitting on training"
        )
    spark = records.sparkSession
    set_name = col("set_name")
    fold = col("side")
    is_train = set_name == experiment.train_set
    is_test = set_name == experiment.test_set
    fold_assignment = fold_by_key(
        experiment.dataset.key_of(records), n_folds, experiment.seed
    )
    with staged(
        records.filter(is_train).withColumn("side", fold_assignment)
    ) as folds_df:
        splits = [
            (records, is_train, is_test),
            *(
                (folds_df, fold != fold_id, fold == fold_id)
                for fold_id in range(n_folds)
            ),
        ]
        full_trial, *fold_trials = run_concurrently(
            spark, *(partial(Trial.prepare, experiment, *split) for split in splits)
        )
        full_models, *fold_models = train_all(
            [trial.request() for trial in (full_trial, *fold_trials)]
        )
        fold_aucs = defaultdict(list)
        for row in evaluate_trials(fold_trials, fold_models):
            fold_aucs[row.model, row.k].append(row.au_roc)

    mean_aucs = {
        point: sum(aucs) / n_folds
        for point, aucs in fold_aucs.items()
        if None not in aucs
    }
    worst_to_best = sorted(
        mean_aucs, key=lambda point: (round(mean_aucs[point], 6), -point[1])
    )
    best_trials = [
        full_trial.narrowed([k], [kind]) for kind, k in dict(worst_to_best).items()
    ]
    test_aucs = {
        (row.model, row.k): (row.au_roc, row.au_pr)
        for row in evaluate_trials(best_trials, [full_models] * len(best_trials))
    }
    rows = [
        (
            *point,
            mean_aucs.get(point),
            point in test_aucs,
            *test_aucs.get(point, (None, None)),
        )
        for point in full_trial.cells
    ]
    return create_small_df(spark, rows, SELECTION_SCHEMA)
