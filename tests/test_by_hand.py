"""Test exact queries on a few synthetic claims against hand-computed or brute-force results."""

from itertools import combinations
from math import nan, sqrt

import numpy as np
import pandas as pd
import pytest

from lossloom.operators import associations
from lossloom.queries import baselines, buckets, profiles
from tests import made_up
from tests.compare import assert_rows_equal, to_pandas


def tables(tmp_path, train, test=()) -> str:
    return made_up.write_tables(
        tmp_path, {"claims_train": train, "claims_test": list(test)}
    )


def test_quantile_cuts(spark, tmp_path):
    # With four valid losses, percentile i is the value at rank ceil(4 * i / 100).
    train = [{"id": 1, "loss": loss} for loss in (7.0, -1.0, 2.0, 2.0, None, nan)]
    expected = [(1, -1.0, 1, 25, 0), (2, 2.0, 26, 75, 1), (3, 7.0, 76, 99, 3)]
    assert_rows_equal(
        buckets.loss_quantile_cuts(spark, tables(tmp_path, train)), expected
    )


def test_correlations(spark, tmp_path):
    # Deviations (-1, 0, 1) and (-1, 1, 0) have a dot product of 1 and a sum of squares of 2 each.
    values = [(1.0, 1.0, 5.0), (2.0, 3.0, 5.0), (3.0, 2.0, 5.0), (nan, 9.0, None)]
    train = [dict(zip(("cont1", "cont2", "loss"), row), id=1) for row in values]
    result_df = profiles.continuous_correlations(spark, tables(tmp_path, train)).where(
        "row_count > 0"
    )
    expected = [
        ("cont1", "cont2", 3, 0.5),
        ("cont1", "loss", 3, None),
        ("cont2", "loss", 3, None),
    ]
    assert_rows_equal(result_df, expected)


def test_bin_check(spark, tmp_path):
    # 34 codes with two rows each, two codes with one row each, and one null.
    train = [{"id": i, "cat1": f"c{i % 34}"} for i in range(68)]
    test = [{"id": i, "cat1": code} for i, code in enumerate(["x", "", None])]
    result_df = profiles.tree_bin_check(spark, tables(tmp_path, train, test)).where(
        "feature = 'cat1'"
    )
    expected = [
        (32, 37, False, 7, True),
        (36, 37, False, 1, True),
        (40, 37, True, 0, False),
    ]
    assert_rows_equal(result_df.drop("feature"), expected)


def test_baseline_cross_validation(spark, tmp_path):
    # IDs 0 and 10 are in fold 0, both with prediction 40; ID 1 is in fold 9 with prediction 10.
    claims = [(0, "a", 10.0), (10, "b", 80.0), (1, "a", 40.0)]
    train = [dict(zip(("id", "cat1", "loss"), claim)) for claim in claims]
    result_df = baselines.baseline_cross_validation(spark, tables(tmp_path, train))
    assert_rows_equal(
        result_df.where("feature = 'cat1'"),
        [("cat1", 2, (sqrt(1250) + 30) / 2, 32.5, 1)],
    )


def compute_association(left: pd.Series, right: pd.Series) -> tuple:
    observed = pd.crosstab(left.map(repr), right.map(repr)).to_numpy()
    row_count = len(left)
    expected = np.outer(observed.sum(1), observed.sum(0)) / row_count
    chi_squared, (left_levels, right_levels) = (
        (observed - expected) ** 2 / expected
    ).sum(), observed.shape
    denominator = min(
        (k - 1) * (row_count - k) / (row_count - 1) for k in (left_levels, right_levels)
    )
    corrected_phi2 = max(
        0,
        chi_squared / row_count
        - (left_levels - 1) * (right_levels - 1) / (row_count - 1),
    )
    return (
        left_levels,
        right_levels,
        np.count_nonzero(observed),
        sqrt(corrected_phi2 / denominator) if denominator else None,
    )


@pytest.mark.parametrize("resident_levels", [2000, 8])
def test_associations(narrow_train, monkeypatch, resident_levels):
    monkeypatch.setattr(associations, "RESIDENT_LEVELS", resident_levels)
    claims_df = narrow_train.selectExpr("*", "concat(cat1, cat2) AS cat5")
    columns = ["cat1", "cat2", "cat3", "cat4", "cat5", "cat116"]
    claims_pdf = to_pandas(claims_df)
    expected = [
        (a, b, *compute_association(claims_pdf[a], claims_pdf[b]))
        for a, b in combinations(columns, 2)
    ]
    assert_rows_equal(associations.associations(claims_df, columns), expected)


@pytest.mark.parametrize("folder", ["small_tables", "empty_tables"])
def test_associations_cover_all_column_pairs(spark, request, folder):
    assert (
        profiles.category_associations(spark, request.getfixturevalue(folder)).count()
        == 6670
    )
