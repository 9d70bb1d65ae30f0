"""Streaming jobs that load and score records. Neither keeps state beyond its source offsets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from featuresweep.datasets import Dataset
from featuresweep.functions.expressions import create_small_df
from featuresweep.operators.sizing import ensure_min_partitions
from featuresweep.operators.validation import (
    filter_rejected_records,
    filter_valid_records,
)
from featuresweep.plans.classifier import Classifier
from featuresweep.plans.loading import ID_RANGE_COLUMNS, LoadTarget
from featuresweep.session import run_concurrently
from featuresweep.sinks.tables import Table, UpsertTable, quarantine
from featuresweep.sources.lines import FILE_KEY, assign_line_ids, parse_lines
from featuresweep.streaming.batches import require_empty_tables_for_new_stream, start

_ID_RANGES_SCHEMA = (
    "set_name string, file_name string, first_line_id bigint, last_line_id bigint"
)


def start_loading(
    lines: DataFrame,
    dataset: Dataset,
    schema: StructType,
    output: str,
    every: str | None = None,
) -> tuple[StreamingQuery, LoadTarget]:
    """Parse a stream of raw lines and write the records, quarantine and ledger tables under ``output``.

    Lines read directly from files have no ``line_id`` and are assigned IDs independent of batch boundaries.
    """
    target = LoadTarget.at(lines.sparkSession, output, dataset, schema)
    require_empty_tables_for_new_stream(
        output, target.records, target.quarantine, target.ledger
    )

    # Unlike the ledger, this table is compacted, so checking a batch for ID collisions opens only a few files.
    id_ranges = UpsertTable(
        lines.sparkSession, f"{output}/id_ranges", _ID_RANGES_SCHEMA, key=FILE_KEY
    )

    def load_batch(batch_df: DataFrame, batch_id: int) -> None:
        target.add(parse_lines(ensure_min_partitions(batch_df), schema), batch_id)

    def assign_ids_and_load(batch_df: DataFrame, batch_id: int) -> None:
        load_batch(assign_line_ids(batch_df, id_ranges.changes()), batch_id)
        id_ranges.update(
            target.ledger.read([batch_id]).select(*FILE_KEY, *ID_RANGE_COLUMNS),
            batch_id,
        )

    return (
        start(
            lines,
            load_batch if "line_id" in lines.columns else assign_ids_and_load,
            output,
            every,
        ),
        target,
    )


def start_scoring(
    records: DataFrame, classifier: Classifier, output: str, every: str | None = None
) -> tuple[StreamingQuery, Table]:
    """Classify a stream of typed records, writing results to ``<output>/scores`` and quarantining invalid records."""
    spark = records.sparkSession
    dataset = classifier.preparation.dataset
    passthrough_cols = [
        name
        for name in (dataset.key_of(records), "set_name")
        if name in records.columns
    ]

    def classify(df: DataFrame) -> DataFrame:
        return classifier.classify(
            filter_valid_records(df, dataset, labelled=False), *passthrough_cols
        )

    scores_table = Table.like(
        classify(create_small_df(spark, [], records.schema.toDDL())), f"{output}/scores"
    )
    require_empty_tables_for_new_stream(output, scores_table)

    def score_batch(batch_df: DataFrame, batch_id: int) -> None:
        run_concurrently(
            batch_df.sparkSession,
            lambda: scores_table.append(classify(batch_df), batch_id),
            lambda: quarantine(
                filter_rejected_records(batch_df, dataset, labelled=False),
                output,
                batch_id,
            ),
        )

    return start(records, score_batch, output, every), scores_table
