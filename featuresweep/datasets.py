"""Dataset metadata: column roles, class labels and validation rules."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

# Columns that the library adds to records. They are never features.
RESERVED_COLUMNS = frozenset(
    {
        "line_id",
        "set_name",
        "file_name",
        "line",
        "reason",
        "side",
        "label",
        "load",
        "part",
    }
)


@dataclass(frozen=True)
class Dataset:
    """Column roles and class labeling rules for a dataset.

    Attributes:
        name: The dataset name used in experiments, descriptors and results.
        key: The primary key column of the typed table.
        classes: The two class values. The minority class gets label 1; on a tie, the second does.
        set_names: The named record sets. A set used for both training and testing in an experiment is split.
        recipe: The default feature scaling method, which an experiment can override.
        catch_all: Whether any other class value, including null, maps to the first class.
            If false, records with such a value are rejected.
        non_negative: Whether a negative feature value makes a record invalid.
        text_columns: Columns loaded as strings. All others are doubles.
        ignored: Columns that are neither features nor the target.
        target: The class column.
        positive: Optional class that gets label 1 regardless of its frequency.
    """

    name: str
    key: str
    classes: tuple[str, str] | tuple[float, float]
    set_names: tuple[str, ...]
    recipe: str
    catch_all: bool = False
    non_negative: bool = False
    text_columns: tuple[str, ...] = ()
    ignored: tuple[str, ...] = ()
    target: str = "class"
    positive: str | float | None = None

    def __post_init__(self):
        if len(set(self.classes)) != 2 or self.positive not in (None, *self.classes):
            raise ValueError(
                f"Data set {self.name!r} needs two distinct classes, with its positive one among them"
            )

    def features(self, df: DataFrame) -> tuple[str, ...]:
        """Return the feature column names of ``df``, in schema order."""
        excluded_columns = {self.key, self.target, *self.ignored, *RESERVED_COLUMNS}
        return tuple(name for name in df.columns if name not in excluded_columns)

    def key_of(self, df: DataFrame) -> str:
        """Return the key column name, falling back to ``line_id`` for records parsed from files."""
        return self.key if self.key in df.columns else "line_id"

    def is_second_class(self) -> Column:
        """Return a non-null boolean column that is true where the target equals ``classes[1]``."""
        return col(self.target).eqNullSafe(self.classes[1])

    def two_valued_class(self) -> Column:
        """Binarize the target, mapping every value other than ``classes[1]`` to ``classes[0]``."""
        return when(self.is_second_class(), self.classes[1]).otherwise(self.classes[0])

    def require_sets(self, names: Iterable[str]) -> None:
        """Raise ``ValueError`` if any name is not in ``set_names``."""
        for name in names:
            if name not in self.set_names:
                raise ValueError(
                    f"Unknown set {name!r} of {self.name}; choose from {list(self.set_names)}"
                )


INTRUSION = Dataset(
    name="intrusion",
    key="conn_id",
    classes=("attack", "normal"),
    set_names=("train_full", "train_fifth", "test_full", "test_hard"),
    recipe="standard",
    catch_all=True,
    non_negative=True,
    text_columns=("protocol_type", "service", "flag", "class"),
    ignored=("level",),
)
BANKNOTE = Dataset(
    name="banknote",
    key="note_id",
    classes=(0.0, 1.0),
    set_names=("banknote",),
    recipe="minmax",
)
DATASETS = {dataset.name: dataset for dataset in (INTRUSION, BANKNOTE)}


def dataset_from_json(fields: dict) -> Dataset:
    """Build a ``Dataset`` from parsed JSON fields, converting lists to tuples."""
    return Dataset(
        **{
            name: tuple(value) if isinstance(value, list) else value
            for name, value in fields.items()
        }
    )
