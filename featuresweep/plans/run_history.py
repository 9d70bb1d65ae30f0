"""Jobs over the sweep request log and the results log, which includes reruns and late-arriving rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    coalesce,
    col,
    count,
    expr,
    lit,
    struct,
    when,
    xxhash64,
)

from featuresweep.datasets import DATASETS
from featuresweep.models.linear import MODEL_KINDS
from featuresweep.operators.sizing import lookup_join
from featuresweep.scratch import checkpoint_to_scratch
from featuresweep.session import run_concurrently
from featuresweep.sinks.tables import UpsertTable, quarantine

RESULT_KEY = ("run_id", "model", "k")
_DEDUP_ORDER_COLUMNS = ("written_at", "au_roc", "au_pr")
_CURRENT_SCHEMA = "run_id bigint, model string, k int, written_at timestamp_ntz, au_roc double, au_pr double"


def has_valid_auc() -> Column:
    """Return a predicate that both AUC values are in [0, 1]. Null and NaN are invalid."""
    return expr("coalesce(au_roc BETWEEN 0 AND 1 AND au_pr BETWEEN 0 AND 1, false)")


def with_experiment(
    results: DataFrame, runs: DataFrame, how: str = "left"
) -> DataFrame:
    """Add the ``dataset``, ``train_set`` and ``test_set`` of each row's run."""
    return lookup_join(
        results,
        runs.select("run_id", "dataset", "train_set", "test_set"),
        ["run_id"],
        how,
    )


def get_latest_results(results: DataFrame) -> DataFrame:
    """Return the latest valid result for each run, model and k, breaking ties by higher ROC AUC, then PR AUC."""
    latest = F.max(struct(*_DEDUP_ORDER_COLUMNS)).alias("latest")
    return (
        results.filter(has_valid_auc())
        .groupBy(*RESULT_KEY)
        .agg(latest)
        .select(*RESULT_KEY, "latest.*")
    )


def upsert_results(batch_df: DataFrame, output: str, n_buckets: int = 16) -> DataFrame:
    """Merge newly delivered results into ``<output>/current_results`` and return the table.

    Only the buckets of the delivered runs are read, and only results that replace or add one are written,
    whole or not at all. The outcome does not depend on the order of deliveries, and a replay adds nothing,
    to the quarantine either. Run one merge at a time.
    """
    spark = batch_df.sparkSession
    table = UpsertTable(
        spark,
        f"{output}/current_results",
        _CURRENT_SCHEMA,
        key=RESULT_KEY,
        n_buckets=n_buckets,
    )

    def write_changes() -> None:
        candidates = batch_df.filter(has_valid_auc()).select(
            *RESULT_KEY, *_DEDUP_ORDER_COLUMNS, lit(False).alias("is_stored")
        )
        if table.loads():
            existing_df = table.changes(table.buckets_of(batch_df))
            candidates = candidates.union(
                existing_df.select(*RESULT_KEY, *_DEDUP_ORDER_COLUMNS, lit(True))
            )
        latest_df = candidates.groupBy(*RESULT_KEY).agg(
            F.max(struct(*_DEDUP_ORDER_COLUMNS, "is_stored")).alias("winner")
        )
        changes = checkpoint_to_scratch(
            latest_df.filter("NOT winner.is_stored")
            .select(*RESULT_KEY, "winner.*")
            .drop("is_stored")
        )
        if not changes.isEmpty():
            table.update(changes, table.next_load())

    def quarantine_invalid_rows() -> None:
        rejected_df = batch_df.filter(~has_valid_auc()).withColumn(
            "reason", lit("unusable_area")
        )
        quarantine(rejected_df, output, load=_compute_batch_fingerprint(batch_df))

    run_concurrently(spark, write_changes, quarantine_invalid_rows)
    return table.current()


def _compute_batch_fingerprint(batch_df: DataFrame) -> int:
    """Compute an order-independent hash of a batch's rows, used to detect replays."""
    return (
        int(batch_df.agg(F.sum(xxhash64("*").cast("decimal(20, 0)"))).first()[0] or 0)
        % 10**18
    )


def get_best_and_worst_k(results: DataFrame) -> DataFrame:
    """Return the k with the highest and lowest current ROC AUC per run and model. Ties go to the smaller k."""
    best = F.max(struct("au_roc", bitwise_not("k"), "k", "au_pr")).alias("best")
    worst = F.min(struct("au_roc", "k", "au_pr")).alias("worst")
    extremes = (
        get_latest_results(results)
        .groupBy("run_id", "model")
        .agg(count("*").alias("n_k"), best, worst)
    )
    select_exprs = [
        f"{prefix}.{name} AS {prefix}_{name}"
        for prefix in ("best", "worst")
        for name in ("k", "au_roc", "au_pr")
    ]
    return extremes.selectExpr("run_id", "model", "n_k", *select_exprs)


def validate_requests(runs: DataFrame) -> DataFrame:
    """Return each run's feature count range, with defaults applied, and its first validation ``problem``, if any."""
    defaults = {"k_from": 2, "k_to": 4, "k_step": 1}
    runs = runs.withColumns(
        {
            name: coalesce(name, lit(value)).cast("bigint")
            for name, value in defaults.items()
        }
    )

    def null_safe_isin(column: str, names) -> Column:
        return col(column).isin(*names).eqNullSafe(True)

    problem = when(~null_safe_isin("dataset", DATASETS), "unknown_dataset")
    # Skip set name validation for datasets with a single set, where the requested names do not matter.
    for dataset in (
        candidate for candidate in DATASETS.values() if len(candidate.set_names) > 1
    ):
        has_known_sets = null_safe_isin(
            "train_set", dataset.set_names
        ) & null_safe_isin("test_set", dataset.set_names)
        problem = problem.when(
            (col("dataset") == dataset.name) & ~has_known_sets, "unknown_set"
        )
    problem = problem.when(
        expr("k_from < 1 OR k_to < k_from OR k_step < 1"), "bad_range"
    )
    return runs.select("run_id", "k_from", "k_to", "k_step", problem.alias("problem"))


def _count_completed_models(results: DataFrame) -> DataFrame:
    """Count how many of the three models have a valid result for each run and k."""
    has_result = (f"max(int(model = '{kind}'))" for kind in MODEL_KINDS)
    return (
        results.filter(has_valid_auc())
        .groupBy("run_id", "k")
        .agg(expr(f"{' + '.join(has_result)} AS n_models"))
    )


def get_resume_points(runs: DataFrame, results: DataFrame) -> DataFrame:
    """Return each request's ``status``, counts of planned and completed grid points (model and k), and ``next_k``.

    The planned range is never materialized, so a request for billions of feature counts adds no cost.
    The first incomplete k is either the start of the range or one step after a completed k.
    """
    n_kinds = len(MODEL_KINDS)
    requests = validate_requests(runs)
    valid_requests = requests.filter("problem IS NULL").drop("problem")
    started_and_next_ks = (
        lookup_join(
            _count_completed_models(results), valid_requests, ["run_id"], "inner"
        )
        .filter("k BETWEEN k_from AND k_to AND try_mod(k - k_from, k_step) = 0")
        .selectExpr(
            "run_id",
            "k_to",
            "stack(2, bigint(k), n_models, k + k_step, 0) AS (k, n_models)",
        )
    )
    candidates = started_and_next_ks.union(
        valid_requests.select("run_id", "k_to", "k_from", lit(0))
    ).filter("k <= k_to")
    progress = (
        candidates.groupBy("run_id", "k")
        .agg(F.sum("n_models").alias("n_models"))
        .groupBy("run_id")
        .agg(
            expr("sum(n_models) AS n_done"),
            expr(f"int(min(if(n_models < {n_kinds}, k, NULL))) AS next_k"),
        )
    )
    return requests.join(progress, "run_id", "left").selectExpr(
        "run_id",
        "coalesce(problem, if(next_k IS NULL, 'complete', if(n_done = 0, 'not_started', 'stopped'))) AS status",
        f"if(problem IS NULL, {n_kinds} * ((k_to - k_from) div k_step + 1), NULL) AS n_planned",
        "n_done",
        "next_k",
    )
