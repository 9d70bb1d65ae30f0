"""Run the sweep: preprocess, rank features, train and evaluate at every feature count of several experiments.

Preprocessing and ranking are fitted once and reused across feature counts and across experiments that fit
on the same records. All models share their training passes and are scored and evaluated in one query plan.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import col, expr, struct

from featuresweep.datasets import Dataset
from featuresweep.functions.expressions import create_small_df
from featuresweep.models.bayes import NaiveBayes
from featuresweep.models.held_out import HoldoutSet, evaluate_models
from featuresweep.models.linear import MODEL_KINDS, NB, LinearModel
from featuresweep.models.training import TrainedModels, TrainingRequest, train_all
from featuresweep.operators.preparation import FittedRecipe, get_recipe
from featuresweep.operators.selection import FeatureRanking
from featuresweep.operators.splitting import TEST, TRAIN, assign_split_by_key
from featuresweep.plans.experiment import Experiment, FitScope
from featuresweep.scratch import staged
from featuresweep.session import SharedWork, run_concurrently

AUC_METRICS = ("au_roc", "au_pr")
METRICS = (*AUC_METRICS, "accuracy")
SWEEP_RESULT_SCHEMA = (
    "experiment_no int, dataset string, train_set string, test_set string, "
    "fit_on string, recipe string, seed int, ties_by_position boolean, model string, k int, "
    "train_positive string, test_positive string, "
    "n_train bigint, n_test bigint, n_steps int, au_roc double, au_pr double, accuracy double"
)

SweepResult = Row(*(column.split()[0] for column in SWEEP_RESULT_SCHEMA.split(", ")))
GridPoint = tuple[str, int]
Records = DataFrame | Mapping[str, DataFrame]

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Trial:
    """An experiment's preprocessed train and test splits, with the feature ranking and positive class of each."""

    experiment: Experiment
    train: DataFrame
    train_ranking: FeatureRanking
    train_totals: NaiveBayes
    test: DataFrame
    test_ranking: FeatureRanking
    n_test: int
    positives: tuple[str, str]

    @classmethod
    def prepare(
        cls,
        experiment: Experiment,
        records: DataFrame,
        is_train: Column,
        is_test: Column,
        shared: SharedWork | None = None,
    ) -> Trial:
        """Fit preprocessing and feature ranking on the records in the experiment's fit scope, and apply them.

        Trials given the same ``shared`` instance reuse each other's results to avoid repeated scans.
        """
        compute_once = (shared or SharedWork()).once
        spark = records.sparkSession
        dataset = experiment.dataset
        features = experiment.dataset.features(records)
        recipe = experiment.recipe or dataset.recipe
        train_df = records.filter(is_train)
        test_df = records.filter(is_test)
        combined_df = records.filter(is_train | is_test)

        def rank_features(df: DataFrame) -> FeatureRanking:
            if experiment.ks is None:
                return FeatureRanking(features, features)
            normalized_df = get_recipe(recipe).normalized(df, dataset)
            settings = (dataset, experiment.ties_by_position)
            return compute_once(
                normalized_df,
                ("rank", *settings),
                partial(FeatureRanking.fit, normalized_df, *settings),
            )

        def fit_recipe(df: DataFrame) -> FittedRecipe:
            return compute_once(
                df,
                ("fit", dataset, recipe),
                partial(FittedRecipe.fit, df, dataset, recipe),
            )

        def fit_and_rank(df: DataFrame) -> list:
            return run_concurrently(
                spark, lambda: fit_recipe(df), lambda: rank_features(df)
            )

        fit_dfs = {
            FitScope.TRAINING: [train_df],
            FitScope.EACH_SIDE: [train_df, test_df],
            FitScope.BOTH_SIDES: [combined_df],
        }[experiment.fit_on]
        count_test = partial(compute_once, test_df, "count", test_df.count)
        n_test, *fitted = run_concurrently(
            spark, count_test, *(partial(fit_and_rank, df) for df in fit_dfs)
        )
        (train_recipe, train_ranking), (test_recipe, test_ranking) = (
            fitted[0],
            fitted[-1],
        )
        train_examples = train_recipe.apply(train_df)
        test_examples = test_recipe.apply(test_df, with_unit=True)
        if fit_dfs[0] is train_df:
            totals = NaiveBayes.of_training(train_recipe, train_examples)
        else:
            totals = NaiveBayes.fit(train_examples, features)
        log.info(
            "%s against %s: %d training and %d test examples",
            *experiment.sets,
            sum(totals.label_rows),
            n_test,
        )
        positive_classes = str(train_recipe.labels.positive), str(
            test_recipe.labels.positive
        )
        if positive_classes[0] != positive_classes[1]:
            log.warning(
                "%s and %s give label 1 to different classes, which inverts the measures",
                *experiment.sets,
            )
        return cls(
            experiment,
            train_examples,
            train_ranking,
            totals,
            test_examples,
            test_ranking,
            n_test,
            positive_classes,
        )

    @property
    def ks(self) -> Sequence[int]:
        """The feature counts to sweep, or just the total feature count if selection is disabled."""
        return self.experiment.ks or [len(self.train_ranking.features)]

    def narrowed(self, ks: Sequence[int], models: Sequence[str] | None = None) -> Trial:
        """Return a copy restricted to the given feature counts and models, reusing the prepared splits."""
        return replace(
            self,
            experiment=replace(
                self.experiment, ks=ks, models=models or self.experiment.models
            ),
        )

    def request(self) -> TrainingRequest:
        """Build the training request. It is empty unless both labels occur, and omits naive Bayes, which needs no passes."""
        subsets = (
            [self.train_ranking.keep(k) for k in self.ks]
            if all(self.train_totals.label_rows)
            else []
        )
        kinds = [kind for kind in self.experiment.models if kind != NB]
        return TrainingRequest(self.train, self.train_totals, subsets, kinds)

    @property
    def cells(self) -> list[GridPoint]:
        """All grid points (model kind and k) that the experiment reports on."""
        return [(kind, k) for kind in self.experiment.models for k in self.ks]

    def models(self, trained: TrainedModels) -> dict[GridPoint, LinearModel]:
        """Return the models by grid point, bound to the test split's selected features.

        Empty unless both labels occur in training. Naive Bayes is omitted where a selected feature can be negative.
        """
        models_by_point = {}
        for kind, k in self.cells if all(self.train_totals.label_rows) else ():
            selected_features = self.train_ranking.keep(k)
            if kind != NB or self.train_totals.negative_features.isdisjoint(
                selected_features
            ):
                model = (
                    self.train_totals.model(selected_features)
                    if kind == NB
                    else trained[kind, selected_features]
                )
                models_by_point[kind, k] = model.rebound(self.test_ranking.keep(k))
        return models_by_point

    def outcomes(
        self,
        experiment_no: int,
        models: Mapping[GridPoint, LinearModel],
        metrics: Sequence[Row | None],
    ) -> list[Row]:
        """Build one result row per grid point, with nulls where the model or its metrics are missing."""
        split_stats = (*self.positives, sum(self.train_totals.label_rows), self.n_test)
        metrics_by_point = dict(zip(models, metrics, strict=True))
        rows = []
        for point in self.cells:
            n_steps = models[point].n_steps if point in models else None
            metric_values = (
                metrics_by_point[point][name] if metrics_by_point.get(point) else None
                for name in METRICS
            )
            rows.append(
                SweepResult(
                    experiment_no,
                    *self.experiment.tags.values(),
                    *point,
                    *split_stats,
                    n_steps,
                    *metric_values,
                )
            )
        return rows


def run_sweep(records: Records, experiments: Sequence[Experiment]) -> DataFrame:
    """Run experiments on valid records, given as one DataFrame or a mapping keyed by dataset name.

    Returns one row per experiment, model and k, following ``SWEEP_RESULT_SCHEMA``. Metrics are null if
    the training split lacks a class or the test split is empty, and for naive Bayes on negative features.
    Experiments are independent of each other.
    """
    with prepared(records, experiments) as trials:
        return create_small_df(
            trials[0].train.sparkSession, run_trials(trials), SWEEP_RESULT_SCHEMA
        )


def get_dataset_records(records: Records, dataset: Dataset) -> DataFrame:
    """Return the DataFrame for ``dataset``."""
    return records if isinstance(records, DataFrame) else records[dataset.name]


@contextmanager
def prepared(
    records: Records, experiments: Sequence[Experiment]
) -> Iterator[list[Trial]]:
    """Yield one prepared trial per experiment. Trials can be run, in full or in batches, until the context exits."""
    if not experiments:
        raise ValueError("At least one experiment is needed")
    with ExitStack() as stack:
        dfs_by_dataset = {}
        for dataset in {experiment.dataset for experiment in experiments}:
            df = get_dataset_records(records, dataset)
            seeds = {
                experiment.seed
                for experiment in experiments
                if experiment.dataset == dataset and experiment.splits
            }
            # Hashing a key costs more than reading a record, so materialize the split assignments for later scans.
            dfs_by_dataset[dataset] = (
                stack.enter_context(staged(_with_split_assignments(df, dataset, seeds)))
                if seeds
                else df
            )
        prepare = partial(Trial.prepare, shared=SharedWork())
        prepare_tasks = (
            partial(
                prepare,
                experiment,
                *_resolve_train_test_split(
                    dfs_by_dataset[experiment.dataset], experiment
                ),
            )
            for experiment in experiments
        )
        yield run_concurrently(df.sparkSession, *prepare_tasks)


def run_trials(trials: Sequence[Trial]) -> list[Row]:
    """Train and evaluate every grid point of the trials, returning rows that follow ``SWEEP_RESULT_SCHEMA``."""
    return evaluate_trials(trials, train_all([trial.request() for trial in trials]))


def evaluate_trials(
    trials: Sequence[Trial], trained: Sequence[TrainedModels]
) -> list[Row]:
    """Evaluate already trained models in a single query plan."""
    models = [
        trial.models(trained_models)
        for trial, trained_models in zip(trials, trained, strict=True)
    ]
    holdout_sets = [
        HoldoutSet(trial.test, trial.n_test, list(trial_models.values()))
        for trial, trial_models in zip(trials, models)
    ]
    evaluations = enumerate(zip(trials, models, evaluate_models(holdout_sets)), start=1)
    return [
        row
        for experiment_no, (trial, trial_models, metrics) in evaluations
        for row in trial.outcomes(experiment_no, trial_models, metrics)
    ]


def _with_split_assignments(
    records: DataFrame, dataset: Dataset, seeds: Iterable[int]
) -> DataFrame:
    split_columns = (
        assign_split_by_key(dataset.key_of(records), seed).alias(str(seed))
        for seed in seeds
    )
    return records.withColumn("side", struct(*split_columns))


def _resolve_train_test_split(
    records: DataFrame, experiment: Experiment
) -> tuple[DataFrame, Column, Column]:
    """Return the experiment's records and the predicates that select its train and test splits."""
    experiment_df = (
        records.filter(col("set_name").isin(*experiment.sets))
        if "set_name" in records.columns
        else records
    )
    if experiment.splits:
        split_column, (train_value, test_value) = col("side")[str(experiment.seed)], (
            TRAIN,
            TEST,
        )
    else:
        split_column, (train_value, test_value) = col("set_name"), experiment.sets
    return experiment_df, split_column == train_value, split_column == test_value


def pivot_by_model(
    results: DataFrame, group_keys: Sequence[str], metrics: Sequence[str]
) -> DataFrame:
    """Pivot to one row per ``group_keys``, with a ``<model>_<metric>`` column for each model and metric."""
    columns = [
        f"max(if(model = '{kind}', {name}, NULL)) AS {kind}_{name}"
        for kind in MODEL_KINDS
        for name in metrics
    ]
    return results.groupBy(*group_keys).agg(*map(expr, columns))
