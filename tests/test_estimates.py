"""Test sketch-based cardinality and quantile estimates against exact values."""

import numpy as np
import pandas as pd
import pytest
from pytest import approx
from lossloom.operators.quantiles import build_approx_quantile_table
from lossloom.operators.sketches import estimate_cardinality
from lossloom.queries import estimates
from lossloom.schema import CATEGORICAL
from tests.compare import read_labelled_pandas, read_pandas_table


@pytest.fixture(params=["odd_tables", "medium_tables"])
def tables(request) -> str:
    return request.getfixturevalue(request.param)


def assert_quantile(
    values: pd.Series, probability: float, row_count: int, estimate: float | None
) -> None:
    finite = values.to_numpy()[np.isfinite(values)]
    assert row_count == len(finite)
    if not row_count:
        assert estimate is None
        return
    min_rank = (finite < estimate).sum() + 1
    max_rank = (finite <= estimate).sum()
    tolerance = row_count / 1000 + 1
    assert (
        min_rank <= max_rank
        and min_rank - tolerance <= probability * row_count <= max_rank + tolerance
    )


def test_distinct_estimates(spark, tables):
    claims_pdf = pd.concat(
        read_pandas_table(tables, name) for name in ("claims_train", "claims_test")
    )
    result_rows = (
        estimates.cardinality_profile_approx(spark, tables)
        .orderBy("cat_index")
        .collect()
    )
    assert [row.feature for row in result_rows] == list(CATEGORICAL)
    for row in result_rows:
        assert row.filled_rows == claims_pdf[row.feature].count()
        assert row.cat_num_estimate == approx(
            claims_pdf[row.feature].nunique(), rel=0.05
        )


def test_weekly_and_running_estimates(spark, tables):
    feed_pdf = read_pandas_table(tables, "claim_feed").drop_duplicates("message_id")
    week_starts = (
        feed_pdf.received_at.dt.tz_localize(None)
        .dt.to_period("W")
        .dt.start_time.dt.date
    )
    result_rows = estimates.running_cardinality_approx(spark, tables).collect()
    assert len(result_rows) == week_starts.nunique() * len(CATEGORICAL)
    for row in result_rows:
        values = feed_pdf[row.feature]
        week_mask = week_starts == row.week_start
        assert row.messages == week_mask.sum()
        assert row.week_estimate == approx(values[week_mask].nunique(), rel=0.05)
        assert row.running_estimate == approx(
            values[week_starts <= row.week_start].nunique(), rel=0.05
        )


def test_loss_percentiles(spark, tables):
    losses = read_labelled_pandas(tables).loss
    result_rows = estimates.loss_quantile_cuts_approx(spark, tables).collect()
    assert sorted(row.percent_point for row in result_rows) == list(range(1, 100))
    for percentile, row_count, estimate in result_rows:
        assert_quantile(losses, percentile / 100, row_count, estimate)


def test_feature_deciles(spark, tables):
    claims_by_source = {
        source: read_pandas_table(tables, f"claims_{source}")
        for source in ("train", "test")
    }
    result_rows = estimates.continuous_quantiles_approx(spark, tables).collect()
    assert len({row[:3] for row in result_rows}) == len(result_rows) == 252
    for source, feature, decile, row_count, estimate in result_rows:
        assert_quantile(
            claims_by_source[source][feature], decile / 10, row_count, estimate
        )


def test_loss_quantiles_by_category(spark, tables):
    claims_pdf = read_labelled_pandas(tables)
    losses_by_code = dict(list(claims_pdf.loss.groupby(claims_pdf.cat116.map(repr))))
    result_rows = estimates.loss_quantiles_by_category_approx(spark, tables).collect()
    assert len(result_rows) == len(losses_by_code)
    for code, row_count, *quantiles in result_rows:
        for probability, estimate in zip((0.5, 0.9, 0.99), quantiles):
            assert_quantile(
                losses_by_code[repr(code)], probability, row_count, estimate
            )


def test_error_bounds_hold_after_merging_many_full_sketches(spark):
    df = spark.range(1, 400_001, numPartitions=40).selectExpr(
        "string(id) AS cat1", "id AS x"
    )
    assert estimate_cardinality(df, ["cat1"]).first()[-1] == approx(400_000, rel=0.05)
    for row in build_approx_quantile_table(df, ["x"], 100).collect():
        assert row.estimate == approx(row.point * 4000, abs=401)


def test_distinct_estimate_is_invariant_to_order_duplicates_and_partitioning(spark):
    df = spark.range(50_000, numPartitions=1).selectExpr("string(id) AS cat1")
    variants = df, df.sortWithinPartitions("cat1"), df.union(df), df.repartition(40)
    assert (
        len(
            {
                estimate_cardinality(variant_df, ["cat1"]).first()[-1]
                for variant_df in variants
            }
        )
        == 1
    )
