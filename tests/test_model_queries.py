"""Test output completeness and holdout accuracy of the model queries with default settings."""

import numpy as np
import pandas as pd
import pytest
from pytest import approx
from lossloom.queries import sql_fragments as sql
from lossloom.queries.buckets import BUCKET_DECODE_TABLE_SQL
from lossloom.schema import CONTINUOUS, KEPT_CATEGORICAL
from tests.compare import (
    assert_rows_equal,
    read_labelled_pandas,
    read_pandas_table,
    sql_to_pandas,
    weighted_f1,
)
from tests.model_results import error_ratio, parametrize_result

KEPT_FEATURES = [*KEPT_CATEGORICAL, *CONTINUOUS]


@pytest.fixture(scope="module")
def tables(odd_tables) -> str:
    return odd_tables


@pytest.fixture(scope="module")
def labelled(odd_tables) -> pd.DataFrame:
    return read_labelled_pandas(odd_tables)


@pytest.fixture(scope="module")
def open_ids(odd_tables) -> list[int]:
    return sorted(read_pandas_table(odd_tables, "claims_test").id)


def assert_has_every_row(
    pdf: pd.DataFrame, labelled_pdf: pd.DataFrame, split_col: str = "part"
):
    assert_rows_equal(zip(pdf.id, pdf.loss), zip(labelled_pdf.id, labelled_pdf.loss))
    assert pdf.groupby("id")[split_col].nunique().max() == 1


def assert_beats_mean_baseline(pdf: pd.DataFrame, prediction_col: str = "prediction"):
    assert error_ratio(pdf, prediction_col) < 0.6


def compute_validation_mae(pdf: pd.DataFrame, *model_names: str) -> dict[str, float]:
    holdout_pdf = pdf[pdf.part == "validation"]
    return {
        name: (holdout_pdf[f"{name}_prediction"] - holdout_pdf.loss).abs().mean()
        for name in model_names
    }


def assert_fold_metrics(report: dict, metric: str, pdf: pd.DataFrame, metric_col: str):
    scores = pdf.groupby("fold")[metric_col].first()
    expected = scores.to_dict() | {"mean": scores.mean()}
    assert {row["fold"]: row[metric] for row in report["rows"]} == approx(expected)


@parametrize_result("stream_claim_scoring")
def test_streamed_scores_equal_batch_scores(result, odd_tables):
    messages = sql_to_pandas(f"FROM {sql.MESSAGES} WHERE id IS NOT NULL", odd_tables)
    assert_rows_equal(
        zip(result.message_id, result.id), zip(messages.message_id, messages.id)
    )
    assert (
        result.prediction.equals(result.batch_prediction)
        and result.prediction.nunique() > 1
    )
