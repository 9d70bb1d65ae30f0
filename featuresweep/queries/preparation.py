"""Queries for each preprocessing step: label binarization, category encoding, splitting and scaling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from featuresweep.datasets import BANKNOTE, INTRUSION
from featuresweep.functions.expressions import text_columns, columns_to_array
from featuresweep.operators.categories import (
    count_categories,
    fit_dictionary,
    add_category_codes,
)
from featuresweep.operators.labels import collapse_classes, compare_labels
from featuresweep.operators.preparation import FittedRecipe
from featuresweep.operators.scaling import (
    normalize_rows,
    scale_to_unit_deviation,
    scale_to_unit_range,
)
from featuresweep.operators.splitting import TRAIN, split_by_key
from featuresweep.operators.summary import Summary
from featuresweep.operators.validation import (
    filter_rejected_records,
    filter_valid_records,
)
from featuresweep.plans.file_split import count_lines_per_split, split_lines
from featuresweep.queries.inputs import (
    TRAIN_SET,
    filter_by_set,
    read_valid_banknotes,
    read_valid_connections,
)
from featuresweep.scratch import new_scratch_path
from featuresweep.sinks.tables import quarantine
from featuresweep.sources.tables import read_table


def _get_text_features(connections: DataFrame) -> tuple[str, ...]:
    return text_columns(connections, INTRUSION.features(connections))


def _filter_train_split(split_df: DataFrame) -> DataFrame:
    return split_df.filter(col("side") == TRAIN)


def binarize_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each connection's class to ``normal`` on an exact match and to ``attack`` otherwise."""
    connections = read_table(spark, data_dir, "connections")
    return collapse_classes(connections, INTRUSION).select(
        "conn_id", "set_name", "class"
    )


def category_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each set's category codes with the training set's to show what refitting would change."""
    records = read_valid_connections(spark, data_dir)
    codes = add_category_codes(
        count_categories(records, _get_text_features(records), ["set_name"]),
        ["set_name"],
    )
    train_codes = filter_by_set(codes, TRAIN_SET).selectExpr(
        "feature", "category", "int(code) AS train_code"
    )
    return codes.join(train_codes, ["feature", "category"], "left").selectExpr(
        "set_name", "feature", "category", "n_rows", "int(code) AS code", "train_code"
    )


def index_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the text features of all connections, valid or not, with a dictionary fitted on the training set."""
    connections = read_table(spark, data_dir, "connections")
    text_cols = _get_text_features(connections)
    dictionary = fit_dictionary(
        filter_valid_records(filter_by_set(connections, TRAIN_SET), INTRUSION),
        text_cols,
    )
    encoded_df = dictionary.encode(
        connections.select("conn_id", "set_name", *text_cols)
    )
    return encoded_df.withColumnsRenamed({name: f"{name}_code" for name in text_cols})


def index_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid connection's label under both its own set's encoding and the training set's."""
    labelled_df = compare_labels(
        collapse_classes(read_valid_connections(spark, data_dir), INTRUSION),
        INTRUSION,
        TRAIN_SET,
    )
    return labelled_df.select(
        "conn_id", "set_name", "class", "own_label", "train_label"
    )


def feature_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid connections with numeric feature columns and a binary class."""
    records = collapse_classes(read_valid_connections(spark, data_dir), INTRUSION)
    return fit_dictionary(
        filter_by_set(records, TRAIN_SET), _get_text_features(records)
    ).encode(records)


def assemble_features(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Assemble each banknote's features into a vector, quarantining invalid records."""
    banknotes = read_table(spark, data_dir, "banknotes")
    quarantine(
        filter_rejected_records(banknotes, BANKNOTE, labelled=False),
        output or new_scratch_path(spark, "vectors"),
    )
    valid_df = filter_valid_records(banknotes, BANKNOTE, labelled=False)
    return valid_df.select(
        "note_id",
        columns_to_array(BANKNOTE.features(banknotes)).alias("features"),
        "class",
    )


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each banknote to train or test using a 60/40 split by key."""
    return split_by_key(read_table(spark, data_dir, "banknotes"), "note_id").select(
        "note_id", "side"
    )


def train_test_split_keyless(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Split the raw banknote lines 60/40 into train and test files, and count each line's occurrences per split."""
    return count_lines_per_split(
        split_lines(
            read_table(spark, data_dir, "banknote_lines"),
            output or new_scratch_path(spark, "split"),
        )
    )


def prepare_mixed_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert valid connections from all sets to labelled vectors, fitting preprocessing on the training set."""
    records = read_valid_connections(spark, data_dir)
    recipe = FittedRecipe.fit(filter_by_set(records, TRAIN_SET), INTRUSION)
    features = columns_to_array(recipe.features).alias("features")
    return recipe.apply(records).select("conn_id", "set_name", "label", features)


def prepare_numeric_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert valid banknotes to labelled vectors in [0, 1], fitting preprocessing on the training split.

    The result is empty if the training split is empty.
    """
    split_df = split_by_key(read_valid_banknotes(spark, data_dir), "note_id")
    recipe = FittedRecipe.fit(_filter_train_split(split_df), BANKNOTE)
    examples = recipe.apply(split_df).filter(lit(recipe.summary.n_rows > 0))
    return examples.select(
        "note_id", "side", "label", columns_to_array(recipe.features).alias("features")
    )


def scale_standard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Divide the numeric features of valid connections by their standard deviation in the training set."""
    records = read_valid_connections(spark, data_dir)
    numeric_df = records.drop(*_get_text_features(records), *INTRUSION.ignored)
    train_summary = Summary.of(filter_by_set(numeric_df, TRAIN_SET), INTRUSION)
    return scale_to_unit_deviation(numeric_df, train_summary.features).drop("class")


def scale_minmax(spark: SparkSession, data_dir: str) -> DataFrame:
    """Min-max scale banknote features so that the training split spans [0, 1]. Test values are not clipped."""
    split_df = split_by_key(
        read_valid_banknotes(spark, data_dir, labelled=False), "note_id"
    )
    train_summary = Summary.of(_filter_train_split(split_df), BANKNOTE)
    scaled_df = scale_to_unit_range(
        split_df, train_summary.features, clip=False
    ).filter(lit(train_summary.n_rows > 0))
    return scaled_df.select("note_id", "side", *train_summary.features)


def normalize_l1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Divide each banknote's features by their L1 norm (sum of absolute values)."""
    banknotes = read_valid_banknotes(spark, data_dir, labelled=False)
    return normalize_rows(banknotes, BANKNOTE.features(banknotes), "l1").drop("class")


def normalize_linf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Divide each banknote's features by their L-infinity norm (maximum absolute value)."""
    banknotes = read_valid_banknotes(spark, data_dir, labelled=False)
    return normalize_rows(banknotes, BANKNOTE.features(banknotes), "linf").drop("class")


def normalize_then_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """L1-normalize banknote features by row, then scale them to unit standard deviation over all records."""
    banknotes = read_valid_banknotes(spark, data_dir, labelled=False)
    return FittedRecipe.fit(banknotes, BANKNOTE, "l1_scaled").apply(
        banknotes.drop("class")
    )
