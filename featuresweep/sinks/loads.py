"""Append-only directories of numbered loads: ``<path>/load=000001``, ``<path>/load=000002`` and so on.

Each load is written to a hidden staging directory and committed by renaming it, so readers never see a
partial load and existing data is never modified. This requires a file system with atomic directory renames.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import concat_ws, lit, md5, when

from featuresweep import folders


def partition_dir_name(value: Column) -> Column:
    """Return a safe partition directory name: the value if it is a short lowercase identifier, otherwise its hash.

    Values that are empty, very long or differ only in case are not safe as directory names.
    """
    return when(value.rlike(r"^[a-z][a-z0-9_]{0,63}\z"), value).otherwise(
        concat_ws("-", lit("x"), md5(value))
    )


@dataclass(frozen=True)
class LoadDirectory:
    """A directory of numbered loads."""

    spark: SparkSession
    path: str

    def loads(self) -> list[int]:
        """Return the IDs of the committed loads in ascending order."""
        matches = (
            re.fullmatch(r"load=([0-9]+)", name)
            for name in folders.list_dir(self.spark, self.path)
        )
        return sorted(int(match[1]) for match in matches if match)

    def next_load(self) -> int:
        """Return the next sequential load ID."""
        return max(self.loads(), default=0) + 1

    def load_path(self, load: int) -> str:
        """Return the directory of the given load."""
        return f"{self.path}/load={load:06d}"

    def _add_load(self, write_fn: Callable[[str], None], load: int | None) -> int:
        """Stage a load with ``write_fn``, then commit it as ``load`` or, if that is ``None``, under the next free ID.

        An explicit ID that already exists is treated as a replay and commits nothing. Its rows are
        still computed, because a streaming query only saves its state when the batch is evaluated.
        """
        with folders.temporary_folder(self.spark, self.path, "_writing") as staging_dir:
            write_fn(f"{staging_dir}/load")
            while True:
                load_id = self.next_load() if load is None else load
                if (
                    folders.move_if_absent(
                        self.spark, f"{staging_dir}/load", self.load_path(load_id)
                    )
                    or load is not None
                ):
                    return load_id
