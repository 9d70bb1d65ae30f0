"""Sliced running aggregates and size-aware joins split skewed groups without changing the results."""

import random
from collections import Counter, defaultdict
from itertools import accumulate

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from featuresweep.operators.running import Ordering
from featuresweep.operators.sizing import collect_if_small, lookup_join
from tests.comparing import assert_same_rows


@pytest.fixture(scope="module")
def skewed_rows():
    """Return rows where about half share one hot key. Includes null keys and null values."""
    rng = random.Random(3)
    group_keys = ["hot"] * 20 + [None] * 5 + [f"small {i}" for i in range(15)]
    values = [None, 1, 5, -2]
    return [
        (rng.choice(group_keys), rng.randrange(3), f"{i:04d}\u00e9", rng.choice(values))
        for i in range(1200)
    ]


def reference_running_aggregate(rows, agg_func):
    groups = defaultdict(list)
    for row in sorted(rows, key=lambda row: row[1:3]):
        groups[row[0]].append(row)
    for group_rows in groups.values():
        values = (row[3] for row in group_rows)
        cumulative = list(
            accumulate(
                values,
                lambda acc, x: (
                    acc if x is None else x if acc is None else agg_func([acc, x])
                ),
            )
        )
        yield from (
            (*row, value, cumulative[-1]) for row, value in zip(group_rows, cumulative)
        )


@pytest.mark.parametrize("slice_rows", [1, 50, 10_000])
def test_running_sum_and_max_match_reference(
    spark, monkeypatch, skewed_rows, slice_rows
):
    monkeypatch.setattr("featuresweep.operators.running.SLICE_ROWS", slice_rows)
    df = spark.createDataFrame(
        skewed_rows, "name string, major int, minor string, value bigint"
    )
    ordering = Ordering.fit(df, ["name"], ["major", "minor"])

    assert bool(ordering.edges) == (slice_rows < len(skewed_rows))
    sums_df = ordering.running_sums(df, {"so_far": "value"}, {"overall": "value"})
    assert_same_rows(sums_df.collect(), reference_running_aggregate(skewed_rows, sum))
    max_df = ordering.running_max(df, {"so_far": "value"})
    assert_same_rows(
        max_df.collect(),
        (row[:-1] for row in reference_running_aggregate(skewed_rows, max)),
    )


def test_skewed_group_is_split_into_balanced_slices(spark, monkeypatch):
    monkeypatch.setattr("featuresweep.operators.running.SLICE_ROWS", 1000)
    skewed_df = spark.range(30_000).selectExpr(
        "if(id % 3 = 0, -1, id % 500) AS name", "1 - 1 / (id + 1) AS score"
    )
    sizes_df = (
        Ordering.fit(skewed_df, ["name"], ["score"])
        ._sliced(skewed_df)
        .groupBy("name", "_slice")
        .count()
    )
    assert sizes_df.agg(F.max("count")).first()[0] < 2000


@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
def test_salted_join_matches_unsalted_join(
    spark, everything_is_large, skewed_rows, how
):
    fact_df = spark.createDataFrame(
        skewed_rows, "name string, major int, minor string, value bigint"
    )
    lookup_df = spark.createDataFrame(
        [("hot", 1), ("small 3", 2), ("absent", 3), (None, 4)], "name string, extra int"
    )
    joined_df = lookup_join(fact_df, lookup_df, ["name"], how)
    expected_df = fact_df.join(lookup_df, "name", how)
    assert joined_df.columns == expected_df.columns
    assert_same_rows(joined_df.collect(), expected_df.collect())


def test_salted_join_spreads_duplicate_rows_across_partitions(
    spark, everything_is_large
):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "32")
    fact_df = session.range(3200, numPartitions=32).selectExpr(
        "if(id % 2 = 0, 0, id) AS key"
    )
    joined_df = lookup_join(fact_df, session.range(3200).toDF("key"), ["key"], "inner")
    partition_counts = Counter(
        pid
        for key, pid in joined_df.select("key", spark_partition_id()).collect()
        if key == 0
    )
    assert partition_counts.total() == 1600 and max(partition_counts.values()) <= 400


def test_only_small_tables_are_collected(spark):
    assert len(collect_if_small(spark.range(10), max_rows=10)) == 10
    assert collect_if_small(spark.range(11), max_rows=10) is None
    assert (
        collect_if_small(
            spark.range(1).selectExpr("repeat('x', 100000) AS text"), max_rows=10
        )
        is None
    )
