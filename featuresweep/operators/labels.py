"""Binary label encoding. The minority class gets label 1 unless the dataset specifies a positive class."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_if, when

from featuresweep.datasets import Dataset
from featuresweep.operators.sizing import lookup_join
from featuresweep.scratch import checkpoint_to_scratch


@dataclass(frozen=True)
class LabelMapping:
    """A mapping between classes and labels, derived from per-class row counts."""

    dataset: Dataset
    class_rows: Sequence[int]

    @property
    def second_is_positive(self) -> bool:
        """Whether ``dataset.classes[1]`` has label 1."""
        if self.dataset.positive is not None:
            return self.dataset.positive == self.dataset.classes[1]
        return self.class_rows[1] <= self.class_rows[0]

    @property
    def positive(self) -> str | float:
        """The class that has label 1."""
        return self.dataset.classes[self.second_is_positive]

    def by_label(self, per_class: Sequence) -> tuple:
        """Reorder a pair from class order to label order."""
        return tuple(per_class if self.second_is_positive else reversed(per_class))

    def label(self) -> Column:
        """Return the label expression, cast to double."""
        return (self.dataset.is_second_class() == self.second_is_positive).cast(
            "double"
        )

    def class_of(self, is_positive: Column) -> Column:
        """Map a boolean prediction back to its class value."""
        negative, positive = self.by_label(self.dataset.classes)
        return when(is_positive, positive).otherwise(negative)


def collapse_classes(records: DataFrame, dataset: Dataset) -> DataFrame:
    """Binarise the target column and drop the dataset's ignored columns."""
    return records.withColumn(dataset.target, dataset.two_valued_class()).drop(
        *dataset.ignored
    )


def compare_labels(records: DataFrame, dataset: Dataset, train_set: str) -> DataFrame:
    """Add ``own_label``, fitted on each record's own set, and ``train_label``, fitted on ``train_set``.

    A mismatch means that preprocessing that set independently would invert its labels.
    """
    is_second = dataset.is_second_class()
    counts = checkpoint_to_scratch(
        records.groupBy("set_name").agg(
            count_if(~is_second).alias("_first"), count_if(is_second).alias("_second")
        )
    )
    mapping = LabelMapping(
        dataset,
        counts.filter(col("set_name") == train_set).drop("set_name").first() or (0, 0),
    )
    own_label = (is_second == (col("_second") <= col("_first"))).cast("double")
    joined_df = lookup_join(records, counts, ["set_name"])
    return joined_df.withColumns(
        {"own_label": own_label, "train_label": mapping.label()}
    ).drop("_first", "_second")
