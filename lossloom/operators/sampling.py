"""Deterministic sampling, holdout splits and folds, assigned by claim id without a shuffle.

Duplicates of a claim get the same assignment, preventing leakage from training into validation.
"""

from collections.abc import Mapping
from itertools import accumulate
from types import MappingProxyType

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lossloom.errors import InputError
from lossloom.functions.columns import finite_or_null, is_finite
from lossloom.functions.draws import portable_hash, uniform_draw
from lossloom.schema import DEFAULT_SEED

HOLDOUT_WEIGHTS = MappingProxyType({"training": 0.7, "validation": 0.3})
DEFAULT_NUM_FOLDS = 10

_PORTABLE_TRAINING_THRESHOLD = 700


def sample_claims(
    claims_df: DataFrame, rate: float, seed: int = DEFAULT_SEED, name: str = "train"
) -> DataFrame:
    """Sample claims, keeping each id with probability ``rate``.

    Samples with the same ``name`` and seed are nested: a higher rate only adds claims. Samples with
    different names are independent.
    """
    if not 0 <= rate <= 1:
        raise InputError(f"A sample rate must be from 0 to 1, not {rate}")
    return (
        claims_df
        if rate == 1
        else claims_df.filter(uniform_draw(f"sample {name}", seed) < rate)
    )


def with_split(
    claims_df: DataFrame,
    weights: Mapping[str, float] = HOLDOUT_WEIGHTS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add a ``part`` column that assigns each id to a named split in proportion to ``weights``."""
    if min(weights.values(), default=0) < 0 or sum(weights.values()) <= 0:
        raise InputError(f"Weights must not be negative or all zero: {dict(weights)}")
    bounds = list(accumulate(weights.values()))
    draw = uniform_draw("part", seed)
    split_cases = (
        F.when(draw < bound / bounds[-1], name) for name, bound in zip(weights, bounds)
    )
    return claims_df.withColumn("part", F.coalesce(*split_cases))


def split_claims(
    claims_df: DataFrame,
    weights: Mapping[str, float] = HOLDOUT_WEIGHTS,
    seed: int = DEFAULT_SEED,
) -> dict[str, DataFrame]:
    """Return one DataFrame per split assigned by ``with_split``, without the ``part`` column."""
    split_df = with_split(claims_df, weights, seed)
    return {
        name: split_df.filter(F.col("part") == name).drop("part") for name in weights
    }


def with_fold(
    claims_df: DataFrame, num_folds: int = DEFAULT_NUM_FOLDS, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add ``fold``, from 0 to ``num_folds - 1``, assigned per id independently of its split."""
    if num_folds < 2:
        raise InputError(f"Cross-validation needs at least two folds, not {num_folds}")
    return claims_df.withColumn(
        "fold", F.floor(uniform_draw("fold", seed) * num_folds).cast("int")
    )


def with_portable_fold(claims_df: DataFrame) -> DataFrame:
    """Assign each claim to one of ten folds using an id hash that any system can reproduce."""
    return claims_df.withColumn("fold", portable_hash() % DEFAULT_NUM_FOLDS)


def summarize_portable_split(combined_df: DataFrame) -> DataFrame:
    """Return row count, claim count and mean loss per split and fold of the portable 70/30 split.

    Only the training split has folds; the other splits have fold -1.
    """
    split = (
        F.when(F.col("source") == "test", "test")
        .when(~is_finite("label"), "rejected")
        .when(portable_hash() < _PORTABLE_TRAINING_THRESHOLD, "training")
        .otherwise("validation")
    )
    fold = F.when(F.col("part") == "training", F.col("fold")).otherwise(-1)
    return (
        with_portable_fold(combined_df.select("id", "label", split.alias("part")))
        .groupBy("part", fold.alias("fold"))
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("id").alias("claim_count"),
            F.avg(finite_or_null("label")).alias("mean_loss"),
        )
    )
