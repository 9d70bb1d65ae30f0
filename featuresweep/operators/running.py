"""Running totals and maxima within groups of any size.

A window function processes each group in a single task, so large groups are first range-partitioned
into slices. Each slice gets two summary rows that aggregate the preceding and following slices, so a
window over one slice gives exactly the same result as a window over the whole group.
"""

from __future__ import annotations

import json
import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    col,
    collect_list,
    desc,
    get,
    inline,
    lit,
    sort_array,
    struct,
    substring,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from featuresweep.functions.expressions import nested_literal, text_columns

SLICE_ROWS = 250_000
MAX_SLICES = 32_768
SAMPLE_KEYS_PER_SLICE = 32
MAX_BOUNDARY_CHARS = 64


@dataclass(frozen=True)
class Ordering:
    """Grouping columns, ascending sort columns, and the boundary keys that split groups into slices.

    The boundaries (``edges``) only affect load balancing. Any ascending boundaries give the same results.
    """

    by: tuple[str, ...]
    order: tuple[str, ...]
    edges: tuple[dict, ...] = ()

    @classmethod
    def fit(cls, df: DataFrame, by: Sequence[str], order: Sequence[str]) -> Ordering:
        """Choose boundaries that give roughly equal-sized slices, or none if every group is small.

        ``df`` is scanned twice. Passing the table before aggregation is allowed and often cheaper.
        Boundaries need not be existing keys, so strings are truncated to limit the sample's size in bytes.
        """
        unsliced = cls(tuple(by), tuple(order))
        n_rows = df.count()
        n_slices = min(math.ceil(n_rows / SLICE_ROWS), MAX_SLICES)
        if n_slices <= 1:
            return unsliced
        sample_size = min(n_rows, n_slices * SAMPLE_KEYS_PER_SLICE)
        stride = sample_size // n_slices
        text_cols = text_columns(df, order)
        df = df.withColumns(
            {name: substring(name, 1, MAX_BOUNDARY_CHARS) for name in text_cols}
        )
        sorted_keys = sort_array(collect_list(unsliced._key()))
        boundary_keys = F.filter(
            sorted_keys, lambda _, index: (index + 1) % stride == 0
        )
        edges = json.loads(
            df.sample(sample_size / n_rows, seed=0)
            .agg(to_json(boundary_keys))
            .first()[0]
        )
        all_groups_small = len({edge["group"] for edge in edges}) == len(edges)
        return (
            unsliced
            if all_groups_small
            else cls(unsliced.by, unsliced.order, tuple(edges))
        )

    def running_sums(
        self,
        df: DataFrame,
        running_cols: Mapping[str, str],
        total_cols: Mapping[str, str] | None = None,
    ) -> DataFrame:
        """Add cumulative sums through the current row (``running_cols``) and group totals (``total_cols``).

        Both arguments map output column names to the source columns to sum.
        """
        return self._accumulate(df, F.sum, running_cols, total_cols or {})

    def running_max(self, df: DataFrame, running_cols: Mapping[str, str]) -> DataFrame:
        """Add the cumulative maximum through the current row, ignoring nulls."""
        return self._accumulate(df, F.max, running_cols, {})

    def numbered(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add a 1-based, 64-bit row number within each group."""
        return self.running_sums(
            df.withColumn("_one", lit(1)), {output_col: "_one"}
        ).drop("_one")

    def _key(self) -> Column:
        group_hash = xxhash64(*self.by) if self.by else lit(0)
        return struct(
            group_hash.alias("group"),
            *(col(name).alias(f"o{i}") for i, name in enumerate(self.order)),
        )

    def _accumulate(
        self,
        df: DataFrame,
        agg_func: Callable[[str], Column],
        running_cols: Mapping[str, str],
        total_cols: Mapping[str, str],
    ) -> DataFrame:
        def apply_window(
            input_df: DataFrame, by: Sequence[str], order: Sequence[str]
        ) -> DataFrame:
            window = Window.partitionBy(*by).orderBy(*order)
            running_frame = window.rowsBetween(
                Window.unboundedPreceding, Window.currentRow
            )
            full_frame = window.rowsBetween(
                Window.unboundedPreceding, Window.unboundedFollowing
            )
            return input_df.withColumns(
                {
                    name: agg_func(source).over(running_frame)
                    for name, source in running_cols.items()
                }
                | {
                    name: agg_func(source).over(full_frame)
                    for name, source in total_cols.items()
                }
            )

        if not self.edges:
            return apply_window(df, self.by, self.order)
        sliced_df = self._sliced(df)
        summary_df = self._stand_ins(
            sliced_df, agg_func, sorted({*running_cols.values(), *total_cols.values()})
        )
        padded_df = sliced_df.withColumn("_place", lit(0)).unionByName(
            summary_df, allowMissingColumns=True
        )
        result_df = apply_window(
            padded_df, (*self.by, "_slice"), ("_place", *self.order)
        )
        return result_df.filter("_place = 0").drop("_slice", "_place")

    def _sliced(self, df: DataFrame) -> DataFrame:
        """Add ``_slice``, the number of boundaries at or below each row's key, using binary search."""
        df = df.withColumns({"_key": self._key(), "_slice": lit(0)})
        edges_type = ArrayType(df.schema["_key"].dataType)
        for depth in reversed(range(len(self.edges).bit_length())):
            level_edges = nested_literal(
                list(self.edges[2**depth - 1 :: 2 ** (depth + 1)]), edges_type
            )
            branch_bit = when(col("_key") >= get(level_edges, "_slice"), 1).otherwise(0)
            df = df.withColumn("_slice", 2 * col("_slice") + branch_bit)
        return df.drop("_key")

    def _stand_ins(
        self,
        sliced_df: DataFrame,
        agg_func: Callable[[str], Column],
        source_cols: Sequence[str],
    ) -> DataFrame:
        """Build two summary rows per slice. The window has one row per slice, so at most about ``MAX_SLICES``."""

        def build_summary_row(sort_position: int, slice_order: Column) -> Column:
            window = (
                Window.partitionBy(*self.by)
                .orderBy(slice_order)
                .rowsBetween(Window.unboundedPreceding, -1)
            )
            return struct(
                lit(sort_position).alias("_place"),
                *(agg_func(c).over(window).alias(c) for c in source_cols),
            )

        per_slice_df = sliced_df.groupBy(*self.by, "_slice").agg(
            *(agg_func(c).alias(c) for c in source_cols)
        )
        summary_rows = array(
            build_summary_row(-1, asc("_slice")), build_summary_row(1, desc("_slice"))
        )
        return per_slice_df.withColumn("_both", summary_rows).select(
            *self.by, "_slice", inline("_both")
        )
