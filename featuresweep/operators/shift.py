"""Distribution shift and record overlap between training and test sets."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import bool_or, col, count_if, expr, lit, when, xxhash64

from featuresweep.datasets import Dataset
from featuresweep.functions.expressions import quoted, text_columns
from featuresweep.operators.cells import unpivot_features, feature_name
from featuresweep.operators.running import Ordering
from featuresweep.scratch import checkpoint_to_scratch


def compute_feature_distances(
    records: DataFrame, dataset: Dataset, train_set: str, test_set: str
) -> DataFrame:
    """Compute the exact ``distance`` (0 to 1) between each feature's distributions in two sets of valid records.

    ``measure`` is ``ks`` (Kolmogorov-Smirnov statistic) for numeric features and ``variation`` (total
    variation distance) for text features. ``n_unseen`` counts test records whose value does not appear
    in the training set. The distance is null if either set is empty.
    """
    features = dataset.features(records)
    is_training = (col("set_name") == train_set).alias("trains")
    unpivoted_df = unpivot_features(
        records.filter(col("set_name").isin(train_set, test_set)), features, is_training
    )
    split_counts = count_if("trains").alias("in_train"), count_if(~col("trains")).alias(
        "in_test"
    )
    counts_df = checkpoint_to_scratch(
        unpivoted_df.groupBy("position", "value", "category").agg(*split_counts)
    )
    cumulative_df = Ordering.fit(
        counts_df, ["position"], ["value", "category"]
    ).running_sums(
        counts_df,
        {"train_so_far": "in_train", "test_so_far": "in_test"},
        {"n_train": "in_train", "n_test": "in_test"},
    )
    distances_df = cumulative_df.groupBy(feature_name(features)).agg(
        expr(
            "max(abs(try_divide(train_so_far, n_train) - try_divide(test_so_far, n_test))) AS ks"
        ),
        expr(
            "sum(abs(try_divide(in_train, n_train) - try_divide(in_test, n_test))) / 2 AS variation"
        ),
        expr("sum(if(in_train = 0, in_test, 0)) AS n_unseen"),
    )
    is_text = col("feature").isin(*text_columns(records, features))
    measure = when(is_text, "variation").otherwise("ks").alias("measure")
    distance = when(is_text, col("variation")).otherwise(col("ks")).alias("distance")
    return distances_df.select("feature", measure, distance, "n_unseen")


def compute_record_overlap(
    records: DataFrame, dataset: Dataset, train_set: str
) -> DataFrame:
    """Count rows (``n_rows``), distinct feature vectors (``n_distinct``) and overlap per set of valid records.

    ``n_conflicting`` counts rows whose vector also has the opposite label in the same set, which caps
    any model's accuracy. ``n_seen`` counts rows whose vector appears in ``train_set``, indicating data
    leakage; ``n_contradicted`` counts those that appear there only with the opposite label. Only 128-bit
    hashes of the vectors are shuffled.
    """
    feature_cols = [col(quoted(name)) for name in dataset.features(records)]
    is_second_class = dataset.is_second_class()
    hash_cols = [
        xxhash64(lit(half), *feature_cols).alias(half) for half in ("high", "low")
    ]
    class_counts = count_if(~is_second_class).alias("n_first"), count_if(
        is_second_class
    ).alias("n_second")
    vectors_df = records.groupBy("set_name", *hash_cols).agg(*class_counts)
    is_training = col("set_name") == train_set
    vector_window = Window.partitionBy("high", "low")
    flagged_df = vectors_df.withColumns(
        {
            f"seen_{name}": bool_or(is_training & (col(f"n_{name}") > 0)).over(
                vector_window
            )
            for name in ("first", "second")
        }
    )
    return flagged_df.groupBy("set_name").agg(
        expr("sum(n_first + n_second) AS n_rows"),
        expr("count(*) AS n_distinct"),
        expr(
            "sum(if(n_first > 0 AND n_second > 0, n_first + n_second, 0)) AS n_conflicting"
        ),
        expr("sum(if(seen_first OR seen_second, n_first + n_second, 0)) AS n_seen"),
        expr(
            "sum(if(seen_first = seen_second, 0, if(seen_first, n_second, n_first))) AS n_contradicted"
        ),
    )
