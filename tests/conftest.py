"""Shared fixtures for the Spark session and test datasets."""

import os
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import DataFrame, SparkSession

from lossloom.session import open_session
from tests import made_up
from tests.model_results import result, wait_for

__all__ = ["result", "wait_for"]


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    scratch = tmp_path_factory.mktemp("spark")
    settings = {
        "spark.master": "local[*]",
        "spark.log.level": "OFF",
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(scratch / "shared"),
        "spark.sql.warehouse.dir": str(scratch / "warehouse"),
        # Use a large UTC offset to expose results that depend on the session time zone.
        "spark.sql.session.timeZone": "America/Los_Angeles",
    }
    session = open_session("lossloom tests", settings)
    yield session
    session.stop()


@pytest.fixture
def spark_setting(spark: SparkSession) -> Iterator[Callable[[str, str], None]]:
    """Override Spark config values for one test and restore them afterwards."""
    original_values = {}

    def set_conf(key: str, value: str) -> None:
        original_values.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_values.items():
        spark.conf.set(key, value)


@pytest.fixture(scope="session")
def small_tables() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_tables() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_tables(tmp_path_factory: pytest.TempPathFactory) -> str:
    return made_up.write_tables(tmp_path_factory.mktemp("odd"), made_up.EDGE_CASE_ROWS)


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory: pytest.TempPathFactory) -> str:
    return made_up.write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="session")
def narrow_train(spark: SparkSession) -> DataFrame:
    return made_up.make_narrow_claims(spark, "claims_train")


@pytest.fixture(scope="session")
def narrow_test(spark: SparkSession) -> DataFrame:
    return made_up.make_narrow_claims(spark, "claims_test")
