"""Test that training rows are shuffled with one byte per category, before vector assembly."""

from unittest.mock import Mock

import pytest

from lossloom.learning import data as layout
from lossloom.learning.data import (
    ROW_COLUMNS,
    WITHOUT_HOLDOUT,
    LabelledClaims,
    ModelData,
)


def test_feature_vectors_are_not_shuffled(narrow_train, monkeypatch):
    monkeypatch.setattr(layout, "_dealt", Mock(wraps=layout._dealt))
    ModelData.of(LabelledClaims.of(narrow_train))
    shuffled_df = layout._dealt.call_args.args[0].drop(*ROW_COLUMNS)
    assert [dtype for _, dtype in shuffled_df.dtypes] == [
        "array<tinyint>",
        *["double"] * 3,
    ]


@pytest.mark.parametrize("values", [127, 128, 300])
def test_packing_preserves_vectors_partitioning_and_row_order(
    spark, monkeypatch, values
):
    monkeypatch.setattr(layout, "MIN_ROWS_PER_TASK", 100)
    train_df = (
        spark.range(1000)
        .selectExpr("id % 700 AS number")
        .selectExpr(
            "nullif(number % 5, 0) AS id",
            "string(number % 3) AS cat1",
            "nullif(number % 7 - 3.5D, 0.5D) AS cont1",
            f"if(number = 699, null, string(number % {values})) AS cat2",
            "double(number % 2) AS loss",
        )
    )
    claims = LabelledClaims.of(train_df, settings=WITHOUT_HOLDOUT)
    data = ModelData.of(claims)
    expected_df = layout._dealt(
        claims.encoder.encode(claims.rows, ROW_COLUMNS), data.tasks
    )
    assert data.training.schema == expected_df.schema
    assert data.training.rdd.glom().collect() == expected_df.rdd.glom().collect()
