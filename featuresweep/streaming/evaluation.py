"""Incrementally update model evaluation metrics from a stream of scores.

Each score is counted once, however late it arrives or is redelivered. A watermark cannot guarantee this,
so the state store retains every ``score_id``, distributed evenly across its partitions.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, to_date
from pyspark.sql.streaming import StreamingQuery

from featuresweep.models.linear import decision_threshold
from featuresweep.operators.evaluation import Curves, confusion_counts, score_counts
from featuresweep.operators.sizing import lookup_join
from featuresweep.plans.run_history import RESULT_KEY
from featuresweep.plans.score_feed import filter_valid_scores
from featuresweep.scratch import checkpoint_to_scratch
from featuresweep.sinks.tables import UpsertTable
from featuresweep.streaming.batches import require_empty_tables_for_new_stream, start

DAILY_KEY = (*RESULT_KEY, "score_day")
_COUNTS_SCHEMA = (
    "run_id bigint, model string, k int, score double, pos bigint, neg bigint"
)
_AREAS_SCHEMA = "run_id bigint, model string, k int, n_pos bigint, n_neg bigint, au_roc double, au_pr double"


def _deduplicate_scores(feed: DataFrame, *extra_cols: Column) -> DataFrame:
    """Return valid scores, deduplicated by ``score_id`` across the whole stream."""

    def deduplicate_arrow_batches(batches):
        for batch in batches:
            yield batch.take(np.unique(batch["score_id"], return_index=True)[1])

    # Deduplicate locally first: streaming dropDuplicates has no map-side combine, so a hot key would overload one task.
    scores = filter_valid_scores(feed, *extra_cols)
    return scores.mapInArrow(deduplicate_arrow_batches, scores.schema).dropDuplicates(
        ["score_id"]
    )


def start_daily_accuracy(
    feed: DataFrame, output: str, every: str | None = None
) -> tuple[StreamingQuery, UpsertTable]:
    """Maintain confusion counts per run, model, k and day. Late rows update the counts for their event date."""
    scores = _deduplicate_scores(feed, to_date("scored_at").alias("score_day"))
    daily_counts = confusion_counts(scores, DAILY_KEY, decision_threshold(col("model")))
    table = UpsertTable(
        feed.sparkSession,
        f"{output}/daily_accuracy",
        daily_counts.schema,
        key=DAILY_KEY,
    )
    require_empty_tables_for_new_stream(output, table)
    return start(daily_counts, table.update, output, every, "update"), table


def start_areas(
    feed: DataFrame, output: str, every: str | None = None, n_buckets: int = 32
) -> tuple[StreamingQuery, UpsertTable]:
    """Maintain exact ROC AUC and PR AUC per run, model and k.

    One new score can move every point on a curve, so each group's per-score counts are stored in a
    table rather than a single state entry. The table is bucketed by run, and ``n_buckets`` should far exceed
    the number of concurrently active runs. Each batch reads only affected buckets and evaluates only affected groups.
    """
    spark = feed.sparkSession
    key = (*RESULT_KEY, "score")
    counts_table = UpsertTable(
        spark,
        f"{output}/score_counts",
        _COUNTS_SCHEMA,
        key=key,
        adds_up=True,
        n_buckets=n_buckets,
    )
    auc_table = UpsertTable(spark, f"{output}/areas", _AREAS_SCHEMA, key=RESULT_KEY)
    require_empty_tables_for_new_stream(output, counts_table, auc_table)

    def update_auc(scores: DataFrame, batch_id: int) -> None:
        batch_counts = checkpoint_to_scratch(score_counts(scores, RESULT_KEY))
        counts_table.update(batch_counts, batch_id)
        stored_counts = counts_table.changes(counts_table.buckets_of(batch_counts))
        affected_counts = checkpoint_to_scratch(
            lookup_join(
                stored_counts,
                batch_counts.select(*RESULT_KEY).distinct(),
                RESULT_KEY,
                "semi",
            )
        )
        auc_table.update(
            Curves.from_counts(
                counts_table.merged(affected_counts),
                RESULT_KEY,
                sized_by=affected_counts,
            ).areas(),
            batch_id,
        )

    return start(_deduplicate_scores(feed), update_auc, output, every), auc_table
