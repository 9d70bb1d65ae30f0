"""Raw record sources for a dataset: CSV files or a landing table of raw lines."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_list, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from featuresweep import folders
from featuresweep.datasets import Dataset
from featuresweep.functions.expressions import string
from featuresweep.operators.sizing import lookup_join, ensure_min_partitions
from featuresweep.sources.descriptor import schema_from_file, schema_from_table
from featuresweep.sources.lines import (
    FILE_KEY,
    id_base,
    assign_line_ids,
    is_blank,
    parse_lines,
    with_file_metadata,
)
from featuresweep.sources.tables import to_glob_pattern, stream_reader


@dataclass(frozen=True)
class RawSource(ABC):
    """Base class for sources of raw lines, grouped into named sets that share one descriptor."""

    dataset: Dataset

    @abstractmethod
    def schema(self, spark: SparkSession) -> StructType:
        """Return the record schema from the descriptor. It is never inferred from the data."""

    @abstractmethod
    def lines(
        self, spark: SparkSession, sets: Sequence[str] | None = None
    ) -> DataFrame:
        """Return ``line_id``, ``set_name``, ``file_name`` and ``line`` for the given sets (default: all)."""

    @abstractmethod
    def new_lines(
        self, spark: SparkSession, loaded_files: DataFrame
    ) -> DataFrame | None:
        """Return lines from files not yet in the ``loaded_files`` ledger, or ``None`` if there are none."""

    def require_sets(self, sets: Sequence[str]) -> None:
        """Raise ``ValueError`` unless every one of ``sets`` can be read."""
        self.dataset.require_sets(sets)

    def scan(self, spark: SparkSession, sets: Sequence[str] | None = None) -> DataFrame:
        """Return the non-blank lines with their fields parsed into typed columns."""
        return parse_lines(
            ensure_min_partitions(self.lines(spark, sets).filter(~is_blank())),
            self.schema(spark),
        )


@dataclass(frozen=True)
class CsvSource(RawSource):
    """Source backed by a descriptor file and headerless CSV data, with one file, directory or glob per set."""

    descriptor: str
    files: Mapping[str, str]

    def schema(self, spark: SparkSession) -> StructType:
        return schema_from_file(spark, self.descriptor, self.dataset)

    def require_sets(self, sets: Sequence[str]) -> None:
        super().require_sets(sets)
        if missing := [name for name in sets if name not in self.files]:
            raise ValueError(
                f"No files are given for the sets {missing} of {self.dataset.name}"
            )

    def lines(
        self, spark: SparkSession, sets: Sequence[str] | None = None
    ) -> DataFrame:
        return assign_line_ids(self._texts(spark.read.text, sets))

    def new_lines(
        self, spark: SparkSession, loaded_files: DataFrame
    ) -> DataFrame | None:
        """Read only new files. A path filter prunes loaded files at planning time, so they are never opened."""
        all_files = self._texts(
            lambda path: spark.read.load(path, "binaryFile").withColumn(
                "value", lit("")
            ),
            None,
        )
        new_files = all_files.select(*FILE_KEY).join(
            loaded_files, list(FILE_KEY), "anti"
        )
        predicates = [
            f"set_name = {string(set_name)} AND file_name IN ({', '.join(map(string, paths))})"
            for set_name, paths in new_files.groupBy("set_name")
            .agg(collect_list("file_name"))
            .collect()
        ]
        return (
            assign_line_ids(
                self._texts(spark.read.text, None).filter(" OR ".join(predicates)),
                loaded_files,
            )
            if predicates
            else None
        )

    def stream(
        self, spark: SparkSession, files_per_batch: int | None = None
    ) -> DataFrame:
        """Stream lines from arriving files, reading each file once. Use ``assign_line_ids`` on each micro-batch."""
        return self._texts(
            lambda path: stream_reader(spark, files_per_batch).text(
                to_glob_pattern(path)
            ),
            None,
        )

    def _texts(
        self, read: Callable[[str], DataFrame], sets: Sequence[str] | None
    ) -> DataFrame:
        sets = sorted(set(sets or self.files))
        self.require_sets(sets)

        def read_set(name: str) -> DataFrame:
            text_df = read(self.files[name])
            base_id = id_base(
                name,
                folders.get_glob_prefix_depth(text_df.sparkSession, self.files[name]),
            )
            return with_file_metadata(text_df, lit(name).alias("set_name"), base_id)

        return reduce(DataFrame.union, map(read_set, sets))


@dataclass(frozen=True)
class LandingTableSource(RawSource):
    """Source backed by Parquet tables of descriptor lines and numbered raw lines.

    The ``set_name`` column is optional for a dataset with a single set. ``portion=(i, n)`` hashes whole
    files into n shards and reads only shard i (zero-based), so a large table can be loaded incrementally.
    """

    descriptor_table: str
    lines_table: str
    portion: tuple[int, int] | None = None

    def schema(self, spark: SparkSession) -> StructType:
        return schema_from_table(
            spark.read.parquet(self.descriptor_table), self.dataset
        )

    def lines(
        self, spark: SparkSession, sets: Sequence[str] | None = None
    ) -> DataFrame:
        self.require_sets(sets or ())
        lines = spark.read.parquet(self.lines_table)
        if len(self.dataset.set_names) == 1 and "set_name" not in lines.columns:
            lines = lines.withColumn("set_name", lit(self.dataset.set_names[0]))
        if sets:
            lines = lines.filter(col("set_name").isin(*sets))
        if self.portion:
            lines = lines.filter(
                pmod(xxhash64(*FILE_KEY), self.portion[1]) == self.portion[0]
            )
        return lines.select("line_id", *FILE_KEY, "line")

    def new_lines(
        self, spark: SparkSession, loaded_files: DataFrame
    ) -> DataFrame | None:
        lines = lookup_join(
            self.lines(spark), loaded_files.select(*FILE_KEY), FILE_KEY, "anti"
        )
        return None if lines.isEmpty() else lines
