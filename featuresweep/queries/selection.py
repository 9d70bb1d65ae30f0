"""Queries for feature profiling, chi-square testing and feature selection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from featuresweep.datasets import BANKNOTE, INTRUSION
from featuresweep.functions.expressions import columns_to_array
from featuresweep.operators.preparation import FittedRecipe
from featuresweep.operators.profiling import (
    describe_numeric_features,
    estimate_cardinalities,
    estimate_deciles,
)
from featuresweep.operators.selection import (
    bucket_counts,
    chi_square_scores,
    compare_selections,
    scores_from_counts,
    select_features,
    value_counts,
    add_feature_ranks,
)
from featuresweep.operators.shift import (
    compute_feature_distances,
    compute_record_overlap,
)
from featuresweep.plans.experiment import INTRUSION_KS
from featuresweep.queries.inputs import (
    DEFAULT_K,
    TEST_SET,
    TRAIN_SET,
    filter_by_set,
    read_valid_banknotes,
    read_valid_connections,
)
from featuresweep.session import run_concurrently
from featuresweep.sources.tables import read_table


def feature_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return scaler statistics and counts of values that would break training, per set and numeric feature."""
    connections = read_table(spark, data_dir, "connections")
    return describe_numeric_features(
        connections, INTRUSION.features(connections), ["set_name"]
    )


def feature_cardinality_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct count per set and feature. High-cardinality features need bucketing."""
    connections = read_table(spark, data_dir, "connections")
    return estimate_cardinalities(
        connections, INTRUSION.features(connections), ["set_name"]
    )


def feature_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the decile boundaries of each banknote feature."""
    banknotes = read_valid_banknotes(spark, data_dir)
    return estimate_deciles(banknotes, BANKNOTE.features(banknotes))


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each feature's distribution drift from the training set to the test set, to find unreliable features."""
    return compute_feature_distances(
        read_valid_connections(spark, data_dir), INTRUSION, TRAIN_SET, TEST_SET
    )


def train_test_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicates and label conflicts within each set and against the training set. Both distort test scores."""
    return compute_record_overlap(
        read_valid_connections(spark, data_dir), INTRUSION, TRAIN_SET
    )


def chi2_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the chi-square test on each connection feature in the training set."""
    return chi_square_scores(
        filter_by_set(read_valid_connections(spark, data_dir), TRAIN_SET), INTRUSION
    )


def chi2_scores_continuous(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the chi-square test on each banknote feature, treating each distinct value as a category."""
    return chi_square_scores(read_valid_banknotes(spark, data_dir), BANKNOTE).drop(
        "feature_no"
    )


def chi2_scores_bucketed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the chi-square test on each banknote feature, bucketed into exact deciles."""
    banknotes = read_valid_banknotes(spark, data_dir)
    scores = scores_from_counts(
        bucket_counts(value_counts(banknotes, BANKNOTE)), BANKNOTE.features(banknotes)
    )
    return scores.drop("feature_no").withColumnRenamed("n_values", "n_buckets")


def _rank_training_features(spark: SparkSession, data_dir: str) -> DataFrame:
    train_df = filter_by_set(read_valid_connections(spark, data_dir), TRAIN_SET)
    return add_feature_ranks(
        chi_square_scores(train_df, INTRUSION, ["set_name"]), ["set_name"]
    )


def chi2_top_k(spark: SparkSession, data_dir: str, k: int = DEFAULT_K) -> DataFrame:
    """Return the top ``k`` connection features of the training set, with their ranks."""
    top_k_df = _rank_training_features(spark, data_dir).filter(col("feature_rank") <= k)
    return top_k_df.select("feature", "feature_rank", "statistic", "dof", "p_value")


def chi2_tie_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank features under two p-value tie-breakers: association strength, and column order as in MLlib.

    On a large table most p-values are zero, so the two rules can select very different features.
    """
    ranked_df = _rank_training_features(spark, data_dir)
    return ranked_df.select(
        "feature", "feature_no", "p_value", "feature_rank", "rank_by_position"
    )


def chi2_project(
    spark: SparkSession, data_dir: str, k: int | None = DEFAULT_K
) -> DataFrame:
    """Project the examples of every set onto the top ``k`` features. ``None`` keeps all features."""
    connections = read_valid_connections(spark, data_dir)
    train_df = filter_by_set(connections, TRAIN_SET)
    fitted_recipe, selected_features = run_concurrently(
        spark,
        lambda: FittedRecipe.fit(train_df, INTRUSION),
        lambda: select_features(train_df, INTRUSION, k),
    )
    return fitted_recipe.apply(connections).select(
        "conn_id",
        "set_name",
        "label",
        columns_to_array(selected_features).alias("features"),
    )


def selection_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each set's selected features with the training set's, for each feature count."""
    return compare_selections(
        read_valid_connections(spark, data_dir), INTRUSION, TRAIN_SET, INTRUSION_KS
    )
