"""Fixtures that run model queries concurrently, since fitting a small model uses only one core.

Test modules that use these fixtures must define a ``tables`` fixture.
"""

import json
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import SparkSession

from lossloom.queries.catalog import all_queries
from tests.compare import to_pandas


def parametrize_result(
    *query_names: str, slow: Sequence[str] = ()
) -> pytest.MarkDecorator:
    slow_params = (pytest.param(name, marks=pytest.mark.slow) for name in slow)
    return pytest.mark.parametrize(
        "result", [*slow_params, *query_names], indirect=True
    )


@pytest.fixture(scope="module")
def wait_for(request, spark, tables) -> Iterator[Callable[[str], pd.DataFrame]]:
    """Submit the queries for the module's selected tests and yield a blocking result lookup."""
    selected_params = (
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    )
    query_names = dict.fromkeys(params["result"] for params in selected_params)
    queries = all_queries()

    def run_query(name: str) -> pd.DataFrame:
        return to_pandas(queries[name](spark, tables))

    pool = ThreadPoolExecutor(8)
    futures = {name: pool.submit(run_query, name) for name in query_names}
    yield lambda name: futures[name].result()
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def result(request, wait_for) -> pd.DataFrame:
    return wait_for(request.param)


def read_latest_report(spark: SparkSession, prefix: str) -> dict:
    """Read the latest query report from the checkpoint subdirectories with the given prefix."""
    report_paths = Path(spark.conf.get("spark.checkpoint.dir")).glob(
        f"{prefix}-*/report.json"
    )
    return json.loads(
        max(report_paths, key=lambda path: path.stat().st_mtime).read_text()
    )


def error_ratio(pdf: pd.DataFrame, prediction_col: str = "prediction") -> float:
    """Return the validation MAE divided by that of a baseline predicting the training mean."""
    validation_pdf = pdf[pdf.part == "validation"]
    baseline_mae = (
        (validation_pdf.loss - pdf.loss[pdf.part == "training"].mean()).abs().mean()
    )
    assert np.isfinite(pdf[prediction_col]).all()
    return (
        validation_pdf.loss - validation_pdf[prediction_col]
    ).abs().mean() / baseline_mae
