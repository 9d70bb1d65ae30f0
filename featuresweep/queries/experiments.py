"""End-to-end experiments that compare classifier performance across feature counts, recipes and splits."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import avg, col

from featuresweep.functions.expressions import create_small_df
from featuresweep.models.linear import MODEL_KINDS, SVM
from featuresweep.plans.cross_validation import (
    SELECTION_METRICS,
    select_k_by_cross_validation,
)
from featuresweep.plans.experiment import (
    BANKNOTE_SPLIT,
    INTRUSION_FULL,
    INTRUSION_HARD,
    STANDARD_SUITE,
    Experiment,
    FitScope,
)
from featuresweep.plans.loading import load_delivery
from featuresweep.plans.restart import resume_suite, resume_sweep
from featuresweep.plans.suite import append_results, run_suite
from featuresweep.plans.sweep import (
    AUC_METRICS,
    METRICS,
    SWEEP_RESULT_SCHEMA,
    Trial,
    prepared,
    run_trials,
    pivot_by_model,
    run_sweep,
)
from featuresweep.queries.inputs import (
    DEFAULT_K,
    banknote_source,
    connection_source,
    read_valid_banknotes,
    read_valid_connections,
)
from featuresweep.scratch import new_scratch_path
from featuresweep.session import run_concurrently
from featuresweep.sinks.reports import get_report_store
from featuresweep.sinks.results import get_results_table
from featuresweep.sources.deliveries import LandingTableSource

# The standard experiments, fitted on training data only to avoid test set leakage.
_FULL, _HARD, _BANKNOTE = (
    replace(experiment, fit_on=FitScope.TRAINING) for experiment in STANDARD_SUITE
)

COMPARED_RECIPES = ("minmax", "l1", "linf", "l1_scaled", "linf_scaled")
COMPARED_SEEDS = (11, 12, 13, 14, 15)
FIT_SCOPES = {
    FitScope.TRAINING.value: "train",
    FitScope.EACH_SIDE.value: "per_split",
    FitScope.BOTH_SIDES.value: "all",
}


def _run_from_raw_lines(
    spark: SparkSession,
    data_dir: str,
    experiments: Sequence[Experiment],
    output: str | None,
) -> DataFrame:
    sources = [connection_source(data_dir), banknote_source(data_dir)]
    return run_suite(
        spark, sources, experiments, output or new_scratch_path(spark, "experiments")
    )


def experiment_suite(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run all three standard experiments from raw lines, writing the results table and text reports."""
    results = _run_from_raw_lines(spark, data_dir, STANDARD_SUITE, output)
    return pivot_by_model(
        results, ["dataset", "train_set", "test_set", "k"], AUC_METRICS
    )


def intrusion_sweep_full(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the sweep on the full training and test sets, fitting preprocessing and feature ranking per set."""
    return pivot_by_model(
        _run_from_raw_lines(spark, data_dir, [INTRUSION_FULL], output),
        ["k"],
        AUC_METRICS,
    )


def intrusion_sweep_hard(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the sweep on the reduced training and hard test sets, fitting preprocessing and feature ranking per set."""
    return pivot_by_model(
        _run_from_raw_lines(spark, data_dir, [INTRUSION_HARD], output),
        ["k"],
        AUC_METRICS,
    )


def banknote_sweep(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the sweep on the raw banknote lines, scaling and ranking features before the 60/40 split."""
    return pivot_by_model(
        _run_from_raw_lines(spark, data_dir, [BANKNOTE_SPLIT], output),
        ["k"],
        AUC_METRICS,
    )


def single_k_comparison(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compare the three classifiers on the top 25 features, from raw lines, fitting on the training set only."""
    results = _run_from_raw_lines(
        spark, data_dir, [replace(_FULL, ks=[DEFAULT_K])], output
    )
    return pivot_by_model(results, ["k", "n_train", "n_test"], METRICS)


def all_features_comparison(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run both intrusion experiments on all features, as a baseline for feature selection."""
    results = _run_from_raw_lines(
        spark, data_dir, [replace(_FULL, ks=None), replace(_HARD, ks=None)], output
    )
    return pivot_by_model(results, ["train_set", "test_set"], METRICS)


def feature_count_sweep(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the main sweep on the typed connections table, fitting on the training set only."""
    results = run_sweep(read_valid_connections(spark, data_dir), [_FULL])
    return pivot_by_model(
        append_results(results, output or new_scratch_path(spark, "sweep")),
        ["k"],
        METRICS,
    )


def banknote_sweep_split_first(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the sweep on the typed banknotes table, splitting before any fitting."""
    results = run_sweep(read_valid_banknotes(spark, data_dir), [_BANKNOTE])
    return pivot_by_model(
        append_results(results, output or new_scratch_path(spark, "sweep")),
        ["k"],
        METRICS,
    )


def sweep_restart(
    spark: SparkSession, data_dir: str, output: str | None = None, run_id: int = 1
) -> DataFrame:
    """Run one sweep in three attempts: the first stops after k = 20, the second finishes, the third is a no-op."""
    output = output or new_scratch_path(spark, "sweep")
    records = read_valid_connections(spark, data_dir)
    for stop_after in (20, None, None):
        resume_sweep(records, _HARD, output, run_id, stop_after=stop_after)
    results = get_results_table(spark, output).read().filter(col("run_id") == run_id)
    return pivot_by_model(results, ["k", "attempt"], AUC_METRICS)


def load_sweep_report(
    spark: SparkSession, data_dir: str, output: str | None = None, run_id: int = 1
) -> DataFrame:
    """Run the large-scale workflow: load once, run the standard suite from storage with a restart, and report.

    Each dataset is loaded in two batches, and the first is replayed. The first attempt stops after
    k = 20 of the second experiment, the second finishes, and the third is a no-op. Returns the three text
    reports, read back and pivoted by model.
    """
    output = output or new_scratch_path(spark, "experiments")

    def load_source(source: LandingTableSource) -> tuple[str, DataFrame]:
        name = source.dataset.name
        for batch_index in (0, 1, 0):
            target = load_delivery(
                spark,
                replace(source, portion=(batch_index, 2)),
                f"{output}/loaded/{name}",
            )
        return name, target.read_records()

    sources = connection_source(data_dir), banknote_source(data_dir)
    records = dict(
        run_concurrently(spark, *(partial(load_source, source) for source in sources))
    )
    for experiments, stop_after in (
        (STANDARD_SUITE[:2], 20),
        (STANDARD_SUITE, None),
        (STANDARD_SUITE, None),
    ):
        resume_suite(
            records, experiments, output, run_id, ks_per_load=20, stop_after=stop_after
        )
    reports = run_concurrently(
        spark,
        *(partial(get_report_store(spark, output).read, kind) for kind in MODEL_KINDS),
    )
    return pivot_by_model(
        reduce(DataFrame.union, reports), ["line_no", "line_start"], AUC_METRICS
    )


def normalizer_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare banknote SVM performance across feature scaling recipes."""
    experiments = [
        replace(_BANKNOTE, ks=None, models=[SVM], recipe=recipe)
        for recipe in COMPARED_RECIPES
    ]
    return run_sweep(read_valid_banknotes(spark, data_dir), experiments).select(
        "recipe", "n_steps", *AUC_METRICS
    )


def normalized_selection_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the banknote sweep for each scaling recipe and report the features selected after normalization."""
    experiments = [replace(_BANKNOTE, recipe=recipe) for recipe in COMPARED_RECIPES]
    with prepared(read_valid_banknotes(spark, data_dir), experiments) as trials:
        results = run_trials(trials)

    def format_selected_features(trial: Trial, k: int) -> str | None:
        return (
            ",".join(trial.train_ranking.keep(k))
            if all(trial.train_totals.label_rows)
            else None
        )

    rows = [
        (*row, format_selected_features(trials[row.experiment_no - 1], row.k))
        for row in results
    ]
    results_df = create_small_df(spark, rows, f"{SWEEP_RESULT_SCHEMA}, selected string")
    return pivot_by_model(results_df, ["recipe", "k", "selected"], AUC_METRICS)


def fit_scope_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the main sweep with preprocessing fitted on the training set, per split, and on both splits combined.

    The comparison shows the impact of data leakage and label inversion.
    """
    results = run_sweep(
        read_valid_connections(spark, data_dir),
        [replace(_FULL, fit_on=fit_on) for fit_on in FitScope],
    )
    scope_results = results.replace(FIT_SCOPES, subset="fit_on").withColumnRenamed(
        "fit_on", "fit_scope"
    )
    return pivot_by_model(
        scope_results,
        ["fit_scope", "k", "train_positive", "test_positive"],
        AUC_METRICS,
    )


def cross_validated_choice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each classifier's feature count by 3-fold cross-validation on the training set and report test AUCs."""
    return pivot_by_model(
        select_k_by_cross_validation(read_valid_connections(spark, data_dir), _FULL),
        ["k"],
        SELECTION_METRICS,
    )


def split_seed_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the banknote SVM sweep with five split seeds, to distinguish real differences from sampling noise."""
    experiments = [
        replace(_BANKNOTE, models=[SVM], seed=seed) for seed in COMPARED_SEEDS
    ]
    results = run_sweep(
        read_valid_banknotes(spark, data_dir), experiments
    ).withColumnRenamed("seed", "split_seed")
    mean_au_roc = avg("au_roc").over(Window.partitionBy("k")).alias("mean_au_roc")
    return results.select(
        "split_seed", "k", "n_train", "n_test", *AUC_METRICS, mean_au_roc
    )
