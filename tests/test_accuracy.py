"""Test model query accuracy on a few thousand labelled claims."""

import numpy as np
import pandas as pd
import pytest
from pytest import approx

from lossloom.queries import sql_fragments as sql
from tests.compare import read_labelled_pandas
from tests.model_results import parametrize_result


@pytest.fixture(scope="module")
def tables(medium_tables) -> str:
    return medium_tables


@pytest.fixture(scope="module")
def labelled(tables) -> pd.DataFrame:
    claims_pdf = read_labelled_pandas(tables)
    assert len(claims_pdf) >= 5000
    return claims_pdf


def overall_error_ratio(pdf: pd.DataFrame) -> float:
    return (pdf.prediction - pdf.loss).abs().mean() / (
        pdf.loss - pdf.loss.mean()
    ).abs().mean()


@parametrize_result("stream_claim_scoring")
def test_streaming_predictions_vary_and_approximate_mean_loss(result, labelled):
    assert result.prediction.nunique() > 1
    assert result.prediction.mean() == approx(labelled.loss.mean(), rel=0.3)
