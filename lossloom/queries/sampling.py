"""Queries that union, sample and split the claims."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from lossloom.operators import sampling
from lossloom.operators.roles import labelled, union_claims, union_sources
from lossloom.queries import inputs
from lossloom.queries import sql_fragments as sql
from lossloom.schema import DEFAULT_SEED

CLAIMS_VIEW = "all_claims"


def train_test_union(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Union the training and test claims and register the result as the view ``all_claims``."""
    union_claims(
        inputs.read_train_claims(spark, sf_dir),
        inputs.read_test_claims(spark, sf_dir),
        CLAIMS_VIEW,
    )
    return spark.table(CLAIMS_VIEW).select(
        "source", "id", *inputs.feature_arrays(), "label"
    )


TRAIN_TEST_UNION_SQL = f"""
SELECT source, id, {sql.FEATURE_ARRAYS}, loss AS label FROM {sql.ALL_CLAIMS}
"""


def bernoulli_sample(
    spark: SparkSession,
    sf_dir: str,
    train_rate: float = 0.25,
    test_rate: float = 0.5,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Draw reproducible samples of training and test claims at separate rates, for trial runs."""
    train_sample = sampling.sample_claims(
        inputs.read_train_claims(spark, sf_dir), train_rate, seed, "train"
    )
    test_sample = sampling.sample_claims(
        inputs.read_test_claims(spark, sf_dir), test_rate, seed, "test"
    )
    return union_sources(train_sample.select("id", "loss"), test_sample.select("id"))


def holdout_split(
    spark: SparkSession,
    sf_dir: str,
    weights: Mapping[str, float] = sampling.HOLDOUT_WEIGHTS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Split training claims reproducibly (70/30 by default), keeping duplicates in the same split.

    The views ``training_claims`` and ``validation_claims`` expose the splits with all columns.
    """
    claims = inputs.read_train_claims(spark, sf_dir).withColumnRenamed("loss", "label")
    for name, split_df in sampling.split_claims(claims, weights, seed).items():
        split_df.createOrReplaceTempView(f"{name}_claims")
    return sampling.with_split(claims, weights, seed).select("id", "label", "part")


def kfold_assignment(
    spark: SparkSession,
    sf_dir: str,
    folds: int = sampling.DEFAULT_NUM_FOLDS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Assign the labelled claims to cross-validation folds that every model can reuse."""
    claims_with_fold = sampling.with_fold(
        labelled(inputs.read_train_claims(spark, sf_dir)), folds, seed
    )
    return claims_with_fold.selectExpr("id", "loss AS label", "fold")


def keyed_split_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare the splits and folds assigned by a claim id hash that any system can reproduce."""
    return sampling.summarize_portable_split(inputs.all_claims(spark, sf_dir))


KEYED_SPLIT_COUNTS_SQL = f"""
SELECT CASE WHEN source = 'test' THEN 'test' WHEN isfinite(loss) IS NOT TRUE THEN 'rejected'
            WHEN {sql.PORTABLE_HASH} < 700 THEN 'training' ELSE 'validation' END AS part,
       if(part = 'training', {sql.PORTABLE_HASH} % 10, -1)::INT AS fold,
       count(*) AS row_count, count(DISTINCT id) AS claim_count,
       avg(loss) FILTER (isfinite(loss)) AS mean_loss
FROM {sql.ALL_CLAIMS} GROUP BY ALL
"""
