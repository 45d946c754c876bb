"""Sketch-based distinct counts and quantiles, for tables too large for the exact queries."""

from pyspark.sql import DataFrame, SparkSession

from lossloom.operators.quantiles import (
    build_approx_quantile_table,
    approx_quantiles_by_group,
)
from lossloom.operators.roles import labelled, union_sources
from lossloom.operators.sketches import estimate_cardinality
from lossloom.plans.upkeep import add_sketch_weeks
from lossloom.queries import inputs
from lossloom.schema import CATEGORICAL, CONTINUOUS, LOSS_BUCKETS
from lossloom.sources.tables import ensure_min_partitions
from lossloom.workspace import new_folder


def cardinality_profile_approx(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the cardinality of every categorical column in a single pass."""
    return estimate_cardinality(inputs.all_claims(spark, sf_dir), CATEGORICAL)


def running_cardinality_approx(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate each column's cumulative distinct count by week from stored weekly sketches."""
    path = new_folder(spark, "weekly-sketches")
    return add_sketch_weeks(inputs.feed(spark, sf_dir), CATEGORICAL, path)


def loss_quantile_cuts_approx(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the 99 percentile cut points of the loss, for bucketing very large training sets."""
    cuts = build_approx_quantile_table(
        inputs.read_train_claims(spark, sf_dir), ["loss"], LOSS_BUCKETS
    )
    return cuts.selectExpr(
        "point AS percent_point", "row_count", "estimate AS cut_value"
    )


def continuous_quantiles_approx(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate each continuous feature's deciles, to compare training and test distributions."""
    tables = inputs.read_train_claims(spark, sf_dir), inputs.read_test_claims(
        spark, sf_dir
    )
    deciles = (
        build_approx_quantile_table(ensure_min_partitions(claims), CONTINUOUS, 10)
        for claims in tables
    )
    return union_sources(*deciles).withColumnsRenamed(
        {"point": "decile", "estimate": "decile_value"}
    )


def loss_quantiles_by_category_approx(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the median (the MAE-optimal constant), p90 and p99 loss per cat116 category."""
    probabilities = {"median_loss": 0.5, "p90_loss": 0.9, "p99_loss": 0.99}
    claims = labelled(inputs.read_train_claims(spark, sf_dir))
    return approx_quantiles_by_group(claims, "cat116", "loss", probabilities)
