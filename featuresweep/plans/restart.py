"""Resumable experiments. The results table and the reports are the only persisted state."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import replace
from itertools import takewhile

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import broadcast, col

from featuresweep.functions.expressions import create_small_df
from featuresweep.plans.experiment import Experiment
from featuresweep.plans.suite import append_results
from featuresweep.plans.sweep import (
    SWEEP_RESULT_SCHEMA,
    Records,
    prepared,
    get_dataset_records,
    run_trials,
)
from featuresweep.sinks.reports import render_blocks, get_report_store
from featuresweep.sinks.results import RESULTS_SCHEMA, get_results_table

log = logging.getLogger(__name__)

# An experiment's tag values, followed by the model and k.
ResultKey = tuple


def resume_suite(
    records: Records,
    experiments: Sequence[Experiment],
    output: str,
    run_id: int,
    ks_per_load: int = 10,
    stop_after: int | None = None,
) -> list[list[int]]:
    """Compute, store and report a run's missing results. Return the feature counts trained per experiment.

    Preprocessing and ranking are fitted once per attempt. Feature counts are then trained and stored in
    batches of ``ks_per_load`` per experiment: larger batches share more passes over the data, while smaller
    ones lose less work on failure. ``stop_after`` defers the last experiment's larger counts to a later
    attempt. A feature count is complete only when results for all its models are stored; if some already
    exist, only the missing ones are appended.

    An experiment's block is appended to each model's report once it and all earlier experiments are complete.
    The final reports match those of an uninterrupted run, regardless of where attempts stop.
    """
    if ks_per_load < 1 or not experiments:
        raise ValueError(
            "A run needs an experiment, and a load must hold at least one feature count"
        )
    dfs = [
        get_dataset_records(records, experiment.dataset) for experiment in experiments
    ]
    spark = dfs[0].sparkSession
    experiments = [
        replace(
            experiment,
            ks=sorted(experiment.ks or [len(experiment.dataset.features(df))]),
        )
        for experiment, df in zip(experiments, dfs)
    ]
    stored_results = _read_stored_results(spark, output, run_id, experiments)
    attempt = max((row.attempt or 1 for row in stored_results.values()), default=0) + 1
    pending_ks = [
        sorted(
            {
                key[-1]
                for key in _get_result_keys(experiment)
                if key not in stored_results
            }
        )
        for experiment in experiments
    ]
    pending_ks[-1] = [
        k for k in pending_ks[-1] if stop_after is None or k <= stop_after
    ]
    log.info(
        "Run %d, attempt %d: feature counts still to train are %s",
        run_id,
        attempt,
        pending_ks,
    )

    if pending_experiments := [
        replace(experiment, ks=ks)
        for experiment, ks in zip(experiments, pending_ks)
        if ks
    ]:
        with prepared(records, pending_experiments) as trials:
            for start in range(0, max(map(len, pending_ks)), ks_per_load):
                batch = [
                    trial.narrowed(ks)
                    for trial in trials
                    if (ks := trial.ks[start : start + ks_per_load])
                ]
                new_rows = [
                    row
                    for key, row in _index_by_key(
                        run_trials(batch), experiments[0]
                    ).items()
                    if key not in stored_results
                ]
                written_df = append_results(
                    create_small_df(spark, new_rows, SWEEP_RESULT_SCHEMA),
                    output,
                    run_id,
                    attempt,
                )
                stored_results |= _index_by_key(written_df.collect(), experiments[0])
    _report_completed_experiments(spark, output, run_id, experiments, stored_results)
    return pending_ks


def resume_sweep(
    records: DataFrame,
    experiment: Experiment,
    output: str,
    run_id: int,
    ks_per_load: int = 10,
    stop_after: int | None = None,
) -> list[int]:
    """Run :func:`resume_suite` for a single experiment."""
    return resume_suite(records, [experiment], output, run_id, ks_per_load, stop_after)[
        0
    ]


def _get_result_keys(experiment: Experiment) -> list[ResultKey]:
    return [
        (*experiment.tags.values(), kind, k)
        for kind in sorted(experiment.models)
        for k in experiment.ks
    ]


def _index_by_key(rows: Sequence[Row], experiment: Experiment) -> dict[ResultKey, Row]:
    return {
        tuple(row[name] for name in (*experiment.tags, "model", "k")): row
        for row in rows
    }


def _read_stored_results(
    spark: SparkSession, output: str, run_id: int, experiments: Sequence[Experiment]
) -> dict[ResultKey, Row]:
    """Collect the stored results for the requested keys. At most one row per key reaches the driver."""
    join_keys = [*experiments[0].tags, "model", "k"]
    run_results = (
        get_results_table(spark, output).read().filter(col("run_id") == run_id)
    )
    requested_keys = create_small_df(
        spark,
        (key for experiment in experiments for key in _get_result_keys(experiment)),
        run_results.select(join_keys).schema.toDDL(),
    )
    matched_df = run_results.join(
        broadcast(requested_keys), join_keys, "semi"
    ).dropDuplicates(join_keys)
    return _index_by_key(
        matched_df.select(run_results.columns).collect(), experiments[0]
    )


def _report_completed_experiments(
    spark: SparkSession,
    output: str,
    run_id: int,
    experiments: Sequence[Experiment],
    stored_results: Mapping[ResultKey, Row],
) -> None:
    reports = get_report_store(spark, output)
    completed_keys = takewhile(
        lambda keys: all(key in stored_results for key in keys),
        map(_get_result_keys, experiments),
    )
    blocks = {
        name: keys
        for keys in completed_keys
        if not reports.holds(name := repr((run_id, keys)))
    }
    if blocks:
        rows = [
            (block_id, *stored_results[key])
            for block_id, keys in enumerate(blocks.values())
            for key in keys
        ]
        lines = render_blocks(
            create_small_df(spark, rows, f"block int, {RESULTS_SCHEMA}"), "block"
        )
        reports.append(lines, "block", names=blocks)
