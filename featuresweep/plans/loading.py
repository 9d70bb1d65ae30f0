"""Load raw lines into a clean, typed table, with a quarantine table and a ledger that accounts for every line."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, when
from pyspark.sql.types import StructType

from featuresweep.datasets import Dataset
from featuresweep.operators.labels import collapse_classes
from featuresweep.operators.sizing import ensure_min_partitions
from featuresweep.operators.validation import (
    BLANK,
    MISSING,
    OUT_OF_RANGE,
    UNKNOWN_CLASS,
    rejection_reason,
)
from featuresweep.sinks.tables import Table, append_routed
from featuresweep.sources.deliveries import RawSource
from featuresweep.sources.lines import FILE_KEY, is_blank, parse_lines

REJECT_COLUMNS = ("line_id", *FILE_KEY, "line", "reason")
_REJECTION_REASONS = (BLANK, MISSING, OUT_OF_RANGE, UNKNOWN_CLASS)
_LINEAGE_SCHEMA = "line_id bigint, set_name string, file_name string"
_COUNT_COLUMNS = (
    "n_lines",
    *(f"n_{reason}" for reason in _REJECTION_REASONS),
    "n_loaded",
    "n_first_class",
)
ID_RANGE_COLUMNS = ("first_line_id", "last_line_id")


def with_rejection_reason(
    parsed_df: DataFrame, dataset: Dataset, labelled: bool = True
) -> DataFrame:
    """Add a rejection ``reason`` column and null out the raw text of valid lines."""
    reason = when(is_blank(), BLANK).otherwise(
        rejection_reason(parsed_df, dataset, labelled)
    )
    return parsed_df.withColumn("reason", reason).withColumn(
        "line", expr("if(reason IS NULL, NULL, line)")
    )


@dataclass(frozen=True)
class LoadTarget:
    """The records, quarantine and ledger tables under one output directory."""

    dataset: Dataset
    records: Table
    quarantine: Table
    ledger: Table

    @classmethod
    def at(
        cls, spark: SparkSession, output: str, dataset: Dataset, schema: StructType
    ) -> LoadTarget:
        """Define the target tables under ``output`` for records with the given ``schema``."""
        fields = [
            *StructType.fromDDL(_LINEAGE_SCHEMA),
            *(field for field in schema if field.name not in dataset.ignored),
        ]
        stats_ddl = ", ".join(
            f"{name} bigint" for name in (*_COUNT_COLUMNS, *ID_RANGE_COLUMNS)
        )
        return cls(
            dataset,
            Table(
                spark, f"{output}/records", StructType(fields), kept_apart="set_name"
            ),
            Table(
                spark,
                f"{output}/quarantine",
                f"{_LINEAGE_SCHEMA}, line string, reason string",
                kept_apart="set_name",
            ),
            Table(
                spark,
                f"{output}/ledger",
                f"set_name string, file_name string, {stats_ddl}",
            ),
        )

    def add(self, parsed_df: DataFrame, load_id: int) -> None:
        """Write parsed lines as one load. The ledger entry records the written row counts and commits the load."""
        validated_df = collapse_classes(
            with_rejection_reason(parsed_df, self.dataset), self.dataset
        )
        append_routed(
            validated_df,
            expr("int(reason IS NOT NULL)"),
            [self.records, self.quarantine],
            load_id,
        )
        written_df = self.records.read([load_id]).unionByName(
            self.quarantine.read([load_id]), allowMissingColumns=True
        )
        self.ledger.append(self._count_per_file(written_df), load_id)

    def read_records(self, set_name: str | None = None) -> DataFrame:
        """Read records from committed loads, optionally filtered to one set."""
        return self.records.read(self.ledger.loads(), only=set_name)

    def read_quarantine(self) -> DataFrame:
        """Read rejected lines from committed loads."""
        return self.quarantine.read(self.ledger.loads())

    def _count_per_file(self, lines: DataFrame) -> DataFrame:
        is_loaded = col("reason").isNull()
        counts = (
            count("*"),
            *(count_if(col("reason") == reason) for reason in _REJECTION_REASONS),
            count_if(is_loaded),
            count_if(is_loaded & ~self.dataset.is_second_class()),
        )
        file_stats = lines.groupBy(*FILE_KEY).agg(
            *counts, F.min("line_id"), F.max("line_id")
        )
        return file_stats.toDF(*FILE_KEY, *_COUNT_COLUMNS, *ID_RANGE_COLUMNS)


def load_delivery(spark: SparkSession, source: RawSource, output: str) -> LoadTarget:
    """Incrementally load files not yet listed in the ledger under ``output``. Reloading a file is a no-op."""
    schema = source.schema(spark)
    target = LoadTarget.at(spark, output, source.dataset, schema)
    lines = (
        source.new_lines(spark, target.ledger.read())
        if target.ledger.loads()
        else source.lines(spark)
    )
    if lines is None:
        return target
    # Skip load IDs used by interrupted runs: their directories may hold data from different files.
    load_id = max(
        table.next_load()
        for table in (target.records, target.quarantine, target.ledger)
    )
    target.add(parse_lines(ensure_min_partitions(lines), schema), load_id)
    return target
