"""Test the physical plan properties that determine performance at scale."""

import re

import pytest

from lossloom.learning.base import fit_on_all
from lossloom.learning.trees import Forest
from lossloom.operators.roles import labelled
from lossloom.operators.scorecard import fit_scorecard
from lossloom.queries import buckets, encoding, profiles, sampling, streams
from lossloom.schema import CATEGORICAL
from lossloom.streaming import claims
from tests.compare import get_physical_plan


def get_scanned_columns(plan: str) -> list[str]:
    return sorted(re.findall(r"(\w+):", "".join(re.findall(r"ReadSchema: (.*)", plan))))


@pytest.mark.parametrize(
    "query",
    [
        sampling.train_test_union,
        sampling.bernoulli_sample,
        sampling.holdout_split,
        sampling.kfold_assignment,
        encoding.category_index_apply,
        buckets.loss_buckets,
    ],
)
def test_row_wise_queries_avoid_shuffles_and_python_udfs(spark, small_tables, query):
    assert not re.search(
        "Exchange|Python", get_physical_plan(query(spark, small_tables))
    )


def test_scoring_avoids_shuffles_and_python_udfs(narrow_train, spark, odd_tables):
    model = fit_on_all(Forest(trees=1, depth=1), narrow_train)
    plan = get_physical_plan(
        model.score(spark.read.parquet(f"{odd_tables}/claims_test.parquet"))
    )
    assert not re.search("Exchange|Python", plan)
    assert get_scanned_columns(plan) == [
        "cat1",
        "cat2",
        "cat3",
        "cont1",
        "cont2",
        "cont3",
        "id",
    ]


def test_scorecard_scores_in_one_projection(narrow_train, narrow_test):
    scorecard = fit_scorecard(labelled(narrow_train), ["cat1", "cat2", "cat3"])
    assert not re.search(
        "Exchange|Python|Join", get_physical_plan(scorecard.score(narrow_test))
    )


def test_kfold_assignment_prunes_columns_and_pushes_down_filter(spark, small_tables):
    plan = get_physical_plan(sampling.kfold_assignment(spark, small_tables))
    assert get_scanned_columns(plan) == ["id", "loss"]
    assert "PushedFilters: [IsNotNull(loss)]" in plan


def test_category_profile_scans_each_column_once(spark, small_tables):
    plan = get_physical_plan(profiles.category_column_profile(spark, small_tables))
    assert get_scanned_columns(plan) == sorted(CATEGORICAL)


def test_mixed_type_profile_scans_each_column_separately(spark, small_tables):
    plan = get_physical_plan(
        profiles.mixed_type_cardinality_profile(spark, small_tables)
    )
    columns = spark.read.parquet(f"{small_tables}/lineitem.parquet").columns
    assert get_scanned_columns(plan) == sorted(columns) and plan.count(
        "ReadSchema"
    ) == len(columns)


def test_top_categories_applies_partial_limit_before_shuffle(spark, small_tables):
    assert "row_number(), 10, Partial" in get_physical_plan(
        profiles.top_categories(spark, small_tables)
    )


def test_streaming_csv_ingest_does_not_cache_cells_column(
    spark, odd_tables, monkeypatch
):
    cached_cols = []
    monkeypatch.setattr(
        claims,
        "run_batches",
        lambda stream_df, *_: cached_cols.extend(stream_df.columns),
    )
    streams.stream_csv_ingest(spark, odd_tables)
    assert "verdict" in cached_cols and "cells" not in cached_cols
