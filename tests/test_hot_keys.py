"""Test code paths for large or skewed data by lowering the thresholds that trigger them."""

from collections import Counter
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from lossloom.operators import joins
from lossloom.operators.ranking import (
    get_latest_per_key,
    numbered,
    add_running_totals,
    get_top_n_per_group,
)
from lossloom.operators.small_tables import create_small_table
from tests.compare import assert_rows_equal, get_physical_plan

KEYS = ["hot"] * 200 + [None] * 100 + [f"key {number % 60}" for number in range(300)]


@pytest.mark.parametrize(
    ("budget", "shuffles"), [(1 << 20, False), (1000, True), (1, True)]
)
def test_lookup_join_returns_all_matches_for_any_budget(
    spark, monkeypatch, budget, shuffles
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", budget)
    df = create_small_table(spark, enumerate([*KEYS, "unknown"]), "id int, key string")
    lookup_rows = ((key, f"for {key}", count) for key, count in Counter(KEYS).items())
    lookup_df = create_small_table(
        spark, lookup_rows, "key string, answer string, uses bigint"
    )
    joined_df = joins.lookup_join(df, lookup_df, ["key"], weight="uses")
    assert ("SortMergeJoin" in get_physical_plan(joined_df)) == shuffles
    assert_rows_equal(joined_df, [(i, key, f"for {key}") for i, key in enumerate(KEYS)])


@pytest.mark.parametrize(
    ("budget", "strategy"), [(1600, "BuildRight"), (1599, "SortMergeJoin")]
)
def test_join_hint_broadcasts_only_within_budget(spark, monkeypatch, budget, strategy):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", budget)
    assert strategy in get_physical_plan(
        spark.range(2).join(joins.with_join_hint(spark.range(100)), "id")
    )


def test_skew_join_returns_each_match_once_when_both_sides_are_skewed(
    spark, monkeypatch
):
    monkeypatch.setattr(joins, "BLOCK_ROWS", 7)
    left = list(enumerate(KEYS[::5]))
    right = list(enumerate(KEYS[::9]))
    joined_df = joins.skew_join(
        create_small_table(spark, left, "a int, key string"),
        create_small_table(spark, right, "b int, key string"),
        ["key"],
    )
    expected = [
        (key, a, b)
        for a, key in left
        for b, right_key in right
        if key and key == right_key
    ]
    assert_rows_equal(joined_df, expected)


def test_running_totals_accumulate_across_partitions(spark, spark_setting):
    spark_setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = spark.range(900).selectExpr("if(id < 600, 0, id % 4) AS key", "id")
    expected = []
    for key in range(4):
        ids = [i for i in reversed(range(900)) if (0 if i < 600 else i % 4) == key]
        expected += [
            (key, i, running_total, sum(ids))
            for i, running_total in zip(ids, accumulate(ids))
        ]
    assert_rows_equal(
        add_running_totals(df, ["key"], [F.desc("id")], {"ids": F.col("id")}), expected
    )


def test_row_numbering_balances_large_group_across_partitions(spark, spark_setting):
    spark_setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    numbered_df = numbered(spark.range(80_000), [], ["id"], "place")
    stats_df = numbered_df.groupBy(F.spark_partition_id()).agg(
        F.count("*").alias("rows"), F.max("place")
    )
    assert [stats.rows for stats in stats_df.collect()] == pytest.approx(
        [10_000] * 8, rel=0.3
    )


@pytest.mark.parametrize("limit", [3, 1200])
def test_top_rows_per_group_for_small_and_large_limits(spark, limit):
    top_df = get_top_n_per_group(
        spark.range(3000).selectExpr("id % 2 AS key", "id"), ["key"], ["id"], limit
    )
    assert_rows_equal(top_df, [(i % 2, i, i // 2 + 1) for i in range(2 * limit)])


def test_latest_per_key_treats_null_as_earliest(spark):
    versions = [(1, None, 9), (1, 5, 2), (1, 5, 3), (2, None, 1), (2, None, 4)]
    df = create_small_table(spark, versions, "id int, at int, number int")
    assert_rows_equal(
        get_latest_per_key(df, "id", ["at", "number"]), [(1, 5, 3), (2, None, 4)]
    )
