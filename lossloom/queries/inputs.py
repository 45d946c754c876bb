"""Batch and streaming readers for the claim tables in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession

from lossloom.functions.columns import array_of
from lossloom.operators.roles import union_claims
from lossloom.schema import (
    CATEGORICAL,
    CONTINUOUS,
    CSV_LINE_SCHEMA,
    FEED_SCHEMA,
    SETTLEMENT_SCHEMA,
)
from lossloom.sources.tables import (
    read_stream,
    read_table,
    ensure_min_partitions,
    table_path,
)


def read_train_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the training claims with their loss. Rows that share an id are duplicates."""
    return read_table(spark, data_dir, "claims_train")


def read_test_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the test claims to be scored, one row per id."""
    return read_table(spark, data_dir, "claims_test")


def all_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the union of the training and test claims."""
    return union_claims(
        read_train_claims(spark, data_dir), read_test_claims(spark, data_dir)
    )


def read_csv_line_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw lines of the source CSV files."""
    return ensure_min_partitions(read_table(spark, data_dir, "claim_csv_lines"))


def feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the feed messages that report or correct a claim."""
    return read_table(spark, data_dir, "claim_feed")


def settlements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the settled losses and their revisions."""
    return read_table(spark, data_dir, "claim_settlements")


def read_csv_line_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw CSV lines as a stream."""
    return read_stream(spark, table_path(data_dir, "claim_csv_lines"), CSV_LINE_SCHEMA)


def read_feed_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the claim feed as a stream."""
    return read_stream(spark, table_path(data_dir, "claim_feed"), FEED_SCHEMA)


def read_settlement_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the settlements as a stream."""
    return read_stream(
        spark, table_path(data_dir, "claim_settlements"), SETTLEMENT_SCHEMA
    )


def feature_arrays() -> list[Column]:
    """Return all features as array columns ``cats`` and ``conts``, ordered by column number."""
    return [array_of(CATEGORICAL).alias("cats"), array_of(CONTINUOUS).alias("conts")]
