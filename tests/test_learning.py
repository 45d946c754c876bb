"""Test learners, cross-validation and saved models against plain MLlib and exact results."""

import json
from dataclasses import replace
from itertools import count
from threading import get_ident
from time import sleep

import pytest
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.sql import functions as F
from pytest import approx

from lossloom.errors import InputError, TooManyCategoriesError
from lossloom.learning import data as layout
from lossloom.learning.base import fit_on_all, prepare_training_data
from lossloom.learning.data import DataSettings, ModelData
from lossloom.learning.network import BucketNetwork
from lossloom.learning.trees import BoostedTrees, Forest
from lossloom.operators.roles import labelled
from lossloom.operators.sampling import with_fold, with_split
from tests.compare import assert_rows_equal, to_pandas

FOREST = Forest(trees=3, depth=3)
BOOSTING = BoostedTrees(rounds=3, depth=2)
NETWORK = BucketNetwork(layers=(None, 8, None), iterations=15)
SETTINGS = DataSettings(folds=3, buckets=3)


@pytest.fixture(scope="module")
def data(narrow_train) -> ModelData:
    return prepare_training_data([NETWORK], narrow_train, settings=SETTINGS)


def test_single_boosted_stump_predicts_group_means_of_best_split(narrow_train):
    claims_df = labelled(narrow_train)
    stump = fit_on_all(BoostedTrees(rounds=1, depth=1), narrow_train)
    scored_pdf = to_pandas(stump.score(claims_df, ["cat1", "loss"]))
    means = scored_pdf.loss.groupby(scored_pdf.cat1 == "B").transform("mean")
    assert list(scored_pdf.prediction) == approx(list(means))


def test_duplicate_claims_are_preserved_and_evenly_partitioned(
    narrow_train, monkeypatch
):
    monkeypatch.setattr(layout, "MAX_ROWS_PER_TASK", 250)
    repeated_ids = F.explode(F.array_repeat("id", F.expr("if(id = 0, 333, 1)")))
    claims_df = labelled(narrow_train.fillna(1.0, ["loss"])).withColumn(
        "id", repeated_ids
    )
    train_df = prepare_training_data(
        [FOREST], claims_df, settings=replace(SETTINGS, training_share=1.0)
    ).training
    assert_rows_equal(
        train_df.select("id", "loss"), claims_df.select("id", "loss").collect()
    )
    partition_sizes = [
        size for _, size in train_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert partition_sizes == approx([claims_df.count() / 4] * 4, rel=0.15)


def test_network_is_evaluated_by_weighted_f1_on_true_buckets(data):
    scored_df = NETWORK.fit(data).predict(data.validation)
    eval_df = scored_df.selectExpr(
        "double(bucket) AS label", "double(predicted_bucket) AS prediction"
    )
    expected = MulticlassClassificationEvaluator(metricName="f1").evaluate(eval_df)
    assert BucketNetwork.score_family([NETWORK], data, "weighted F1") == approx(
        [expected]
    )
    assert expected > 0.7


def test_too_many_categories_error_names_the_column(spark):
    claims_df = spark.range(200).selectExpr(
        "id", "'A' cat1", "string(id % 40) cat2", "id % 40 loss"
    )
    with pytest.raises(TooManyCategoriesError, match=r"32 bins in cat2 \(40\)"):
        fit_on_all(BOOSTING, claims_df)
    model = fit_on_all(replace(BOOSTING, bins=40), claims_df)
    assert model.importances() == {"idx_cat1": 0, "idx_cat2": 1}


@pytest.mark.parametrize(
    ("layers", "complaint"),
    [((6, 4, None), "7 inputs"), ((None, 4, 2), "3 buckets"), ((None,), "two ends")],
)
def test_rejects_invalid_layer_sizes(data, layers, complaint):
    with pytest.raises(InputError, match=complaint):
        BucketNetwork(layers).check(data.claims)


def test_rejects_training_data_without_labels(narrow_train):
    with pytest.raises(InputError, match="no training rows"):
        fit_on_all(FOREST, narrow_train.withColumn("loss", F.lit(float("nan"))))


@pytest.mark.parametrize("learner", [FOREST, BOOSTING])
def test_trees_reject_fewer_rows_than_categories(data, learner):
    for num_rows in (0, 10):
        with pytest.raises(InputError, match="fewer training rows"):
            learner.fit(replace(data, training=data.training.limit(num_rows)))


def test_fits_that_saturate_the_cluster_run_sequentially(data, monkeypatch):
    def get_thread_id(_: int) -> int:
        sleep(0.05)
        return get_ident()

    assert len(set(data.map_fits(get_thread_id, range(4)))) > 1
    monkeypatch.setattr(layout, "MAX_ROWS_PER_TASK", 1)
    assert len(set(data.map_fits(get_thread_id, range(4)))) == 1
