"""Test operators that shuffle wide claim rows once and sort them only in small partitions."""

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lossloom.operators import joins, ranking
from tests.compare import assert_rows_equal


@pytest.fixture(autouse=True)
def small_limits(monkeypatch) -> None:
    monkeypatch.setattr(ranking, "CELLS_PER_SORT", 300)
    monkeypatch.setattr(ranking, "HOT_KEY_ROWS", 50)


def max_partition_rows(df: DataFrame) -> int:
    return max(size for _, size in df.groupBy(F.spark_partition_id()).count().collect())


@pytest.mark.parametrize("claims", [1000, 4000])
def test_deduplication_keeps_partition_size_bounded(spark, claims):
    df = spark.range(2 * claims).selectExpr(
        "id div 2 AS id", "string(id div 2) AS cat1"
    )
    deduplicated_df = ranking.deduplicate_by_key(df, "id")
    assert_rows_equal(deduplicated_df, [(i, str(i)) for i in range(claims)])
    assert max_partition_rows(deduplicated_df) < 120


@pytest.mark.parametrize("budget", [1 << 20, 1])
def test_latest_per_key_wide_handles_hot_and_null_keys(spark, monkeypatch, budget):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", budget)
    df = spark.range(900).selectExpr(
        "CASE id % 3 WHEN 0 THEN -1 WHEN 1 THEN id % 100 END AS key",
        "if(id % 3 < 2 AND id % 5 > 0, id % 7, null) AS at",
        "id AS number",
    )
    expected = ranking.get_latest_per_key(df, "key", ["at", "number"]).collect()
    assert_rows_equal(
        ranking.get_latest_per_key_wide(df.union(df), "key", ["at", "number"]), expected
    )
