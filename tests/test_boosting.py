"""Test that boosting produces MLlib's trees despite aggregating far fewer histogram bins."""

from dataclasses import replace

import pytest
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pytest import approx

from lossloom.errors import InputError
from lossloom.learning import data as layout
from lossloom.learning.base import prepare_training_data
from lossloom.learning.data import ModelData
from lossloom.learning.trees import BoostedTrees

BOOSTING = BoostedTrees(rounds=3, depth=4)


def fit_mllib_gbt(
    learner: BoostedTrees, data: ModelData, label_scale: float = 1.0
) -> GBTRegressionModel:
    return GBTRegressor(
        maxIter=learner.rounds,
        maxDepth=learner.depth,
        maxBins=learner.bins,
        lossType=learner.objective,
        seed=learner.seed,
    ).fit(data.training.withColumn("label", data.training.loss / label_scale))


def describe_trees(model: GBTRegressionModel) -> list[str]:
    return model.toDebugString.splitlines()[1:]


@pytest.fixture(scope="module")
def many_claims(spark) -> ModelData:
    """Generate enough synthetic claims for multiple partitions and sampled split thresholds."""
    claims_df = spark.range(60_000).selectExpr(
        "id",
        "string(pmod(hash(id, 1), 2)) AS cat1",
        "nullif(string(pmod(hash(id, 2), 7)), '3') AS cat2",
        "'A' AS cat3",
        "hash(id, 3) / 2e9 AS cont1",
        "greatest(hash(id, 4) / 2e9, 0) AS cont2",
        "0D AS cont3",
    )
    loss_expr = "cat1 * 9D * cont1 + nvl(cat2, '9') % 4D + exp(2 * cont2) + hash(id) / 1e9 AS loss"
    return prepare_training_data([BOOSTING], claims_df.selectExpr("*", loss_expr))


@pytest.mark.parametrize(("one_hot", "depth"), [(False, 0), (False, 7), (True, 3)])
def test_trees_with_small_nodes_match_mllib_exactly(narrow_train, one_hot, depth):
    claims = layout.LabelledClaims.of(narrow_train)
    learner = replace(BOOSTING, depth=depth)
    data = ModelData.of(
        replace(claims, encoder=replace(claims.encoder, one_hot=one_hot))
    )
    actual = learner.fit(data).fitted
    expected = fit_mllib_gbt(learner, data)
    assert describe_trees(actual) == describe_trees(expected)
    assert actual.featureImportances.toArray() == approx(
        expected.featureImportances.toArray()
    )


def test_fit_does_not_leak_cached_rdds(spark, many_claims):
    cached_before = set(spark._jsc.getPersistentRDDs())
    replace(BOOSTING, depth=1).fit(many_claims)
    assert set(spark._jsc.getPersistentRDDs()) <= cached_before


@pytest.mark.parametrize(
    "wrong", [{"rounds": 0}, {"bins": 1}, {"step": 0}, {"depth": 31}]
)
def test_rejects_invalid_hyperparameters(many_claims, wrong):
    with pytest.raises(InputError):
        replace(BOOSTING, **wrong).fit(many_claims)
