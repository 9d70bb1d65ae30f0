"""Append-only Parquet tables. ``spark.read.parquet(path)`` reads all loads of a table without this library."""

from __future__ import annotations

import json
from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by, pmod, xxhash64
from pyspark.sql.types import LongType, StringType, StructField, StructType

from featuresweep import folders
from featuresweep.functions.expressions import quoted, create_small_df
from featuresweep.scratch import checkpoint_to_scratch
from featuresweep.sinks.loads import LoadDirectory, partition_dir_name

RESTATE_EVERY = 32
_PIECES_FILE = "_pieces.json"


@dataclass(frozen=True)
class Table(LoadDirectory):
    """A table with a declared schema. Each load is partitioned by the ``kept_apart`` column, if set."""

    schema: StructType | str
    kept_apart: str | None = None

    @classmethod
    def like(cls, df: DataFrame, path: str, partition_col: str | None = None) -> Table:
        """Return a table with the same schema as ``df``."""
        return cls(df.sparkSession, path, df.schema, partition_col)

    def append(self, df: DataFrame, load: int | None = None) -> int:
        """Append ``df`` as one load and return its ID. Missing columns are filled with nulls.

        Reusing a ``load`` ID appends nothing, which makes retries idempotent.
        """
        return self._add_load(self._writer(df).parquet, load)

    def read(
        self, loads: Sequence[int] | None = None, only: str | None = None
    ) -> DataFrame:
        """Read the given loads, or all currently committed ones. ``only`` selects one ``kept_apart`` partition."""
        df = self._scan(
            [
                self.load_path(load)
                for load in (self.loads() if loads is None else loads)
            ]
        )
        if only is not None:
            df = df.filter(col("part") == partition_dir_name(lit(only)))
        return df.drop("load", "part")

    def newest(self) -> DataFrame:
        """Read the latest load, for tables where every load is a full snapshot."""
        return self.read(self.loads()[-1:])

    def _columns(self) -> StructType:
        return (
            StructType.fromDDL(self.schema)
            if isinstance(self.schema, str)
            else self.schema
        )

    def _conformed(self, df: DataFrame) -> DataFrame:
        input_cols = set(df.columns)
        return df.selectExpr(
            *(
                (
                    quoted(field.name)
                    if field.name in input_cols
                    else f"cast(NULL AS {field.dataType.simpleString()}) AS {quoted(field.name)}"
                )
                for field in self._columns()
            )
        ).to(self._columns().toNullable())

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        if not self.kept_apart:
            return self._conformed(df).write
        return (
            self._conformed(df)
            .withColumn("part", partition_dir_name(col(self.kept_apart)))
            .write.partitionBy("part")
        )

    def _scan(self, paths: Sequence[str]) -> DataFrame:
        read_schema = StructType(
            [
                *self._columns(),
                StructField("load", LongType()),
                StructField("part", StringType()),
            ]
        )
        if not paths:
            return create_small_df(self.spark, [], read_schema.toDDL())
        return (
            self.spark.read.schema(read_schema)
            .option("basePath", self.path)
            .parquet(*paths)
        )


@dataclass(frozen=True)
class UpsertTable(Table):
    """A merge-on-read table with one current row per ``key``. Each load contains only the changed keys.

    A change overwrites a key's values or, with ``adds_up``, increments them. A plain Parquet read returns
    the change log, while ``current`` returns the merged table. Rows are hashed into ``n_buckets`` buckets
    by the first key column, so key lookups scan only the matching buckets. A bucket that spans
    ``RESTATE_EVERY`` loads is compacted on its next update. Each load includes a manifest of the
    active loads for every bucket.
    """

    key: Sequence[str] = ()
    adds_up: bool = False
    n_buckets: int = 1

    def update(self, changes: DataFrame, load: int) -> None:
        """Upsert ``changes`` under the given load ID. Replaying a committed ID adds nothing.

        With multiple buckets ``changes`` is evaluated twice, so checkpoint it if it is expensive to compute.
        """
        loads_by_bucket = self._pieces()
        if buckets_to_compact := {
            bucket
            for bucket, loads in loads_by_bucket.items()
            if len(loads) >= RESTATE_EVERY
        }:
            changes = checkpoint_to_scratch(changes)
            buckets_to_compact &= self.buckets_of(changes)
            changes = self.merged(
                changes.withColumn("load", lit(load)).unionByName(
                    self.changes(buckets_to_compact)
                )
            )
        df = self._conformed(changes).withColumn("part", self._bucket())
        # Range partitioning writes a small bucket as one file, and splits a skewed bucket across tasks.
        df = df.repartitionByRange("part", *self.key) if self.n_buckets > 1 else df

        def write_load(load_dir: str) -> None:
            df.sortWithinPartitions("part", self.key[0]).write.partitionBy(
                "part"
            ).parquet(load_dir)
            for name in folders.list_dir(self.spark, load_dir):
                if (bucket := name.removeprefix("part=")) != name:
                    loads_by_bucket[bucket] = (
                        [load]
                        if bucket in buckets_to_compact
                        else [*loads_by_bucket.get(bucket, []), load]
                    )
            manifest = {"n_buckets": self.n_buckets, "pieces": loads_by_bucket}
            folders.write_text(
                self.spark, f"{load_dir}/{_PIECES_FILE}", json.dumps(manifest)
            )

        self._add_load(write_load, load)

    def buckets_of(self, df: DataFrame) -> set[str]:
        """Return the buckets that the keys in ``df`` hash to."""
        return {bucket for (bucket,) in df.select(self._bucket()).distinct().collect()}

    def changes(self, buckets: Collection[str] | None = None) -> DataFrame:
        """Read the rows of the given buckets (default: all) from their last compaction onward, each with its ``load``."""
        loads_by_bucket = {
            bucket: loads
            for bucket, loads in self._pieces().items()
            if buckets is None or bucket in buckets
        }
        paths = [
            f"{self.load_path(load)}/part={bucket}"
            for bucket, loads in loads_by_bucket.items()
            for load in loads
        ]
        return self._scan(paths).drop("part")

    def merged(self, changes: DataFrame) -> DataFrame:
        """Merge ``changes`` into one row per key, taking the latest values or, with ``adds_up``, their sums."""
        value_cols = [name for name in self._columns().names if name not in self.key]
        agg_exprs = (
            (F.sum(name) if self.adds_up else max_by(name, "load")).alias(name)
            for name in value_cols
        )
        return changes.groupBy(*self.key).agg(*agg_exprs)

    def current(self) -> DataFrame:
        """Return the current row for each key."""
        return self.merged(self.changes())

    def _bucket(self) -> Column:
        return pmod(xxhash64(col(self.key[0]).cast("string")), self.n_buckets).cast(
            "string"
        )

    def _pieces(self) -> dict[str, list[int]]:
        """Read each bucket's active load IDs from the latest manifest."""
        if not (loads := self.loads()):
            return {}
        manifest = json.loads(
            folders.read_text(self.spark, f"{self.load_path(loads[-1])}/{_PIECES_FILE}")
        )
        if manifest["n_buckets"] != self.n_buckets:
            raise ValueError(
                f"{self.path} has {manifest['n_buckets']} buckets, not {self.n_buckets}"
            )
        return manifest["pieces"]


def append_routed(
    df: DataFrame, route: Column, tables: Sequence[Table], load: int
) -> None:
    """Append each row to the table at index ``route``, computing and writing ``df`` in a single pass.

    The tables must share the same partition column. Their files contain all columns of ``df``.
    """
    spark = df.sparkSession
    routed_df = df.withColumns(
        {"_route": route, "part": partition_dir_name(col(tables[0].kept_apart))}
    )
    with folders.temporary_folder(spark, tables[0].path, "_writing") as staging_dir:
        routed_df.write.partitionBy("_route", "part").parquet(f"{staging_dir}/load")
        for index, table in enumerate(tables):
            folders.make_dirs(spark, f"{staging_dir}/load/_route={index}")
            folders.make_dirs(spark, table.path)
            folders.move_if_absent(
                spark, f"{staging_dir}/load/_route={index}", table.load_path(load)
            )


def quarantine(
    rejected_df: DataFrame, output_dir: str, load: int | None = None
) -> Table:
    """Append rejected rows, each with its ``reason``, to the quarantine table in ``output_dir``."""
    table = Table.like(rejected_df, f"{output_dir}/quarantine")
    table.append(rejected_df, load)
    return table
