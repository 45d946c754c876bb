"""Test the network's custom optimizer against MLlib's trainer."""

from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml import Pipeline
from pyspark.ml.classification import MultilayerPerceptronClassifier
from pyspark.ml.feature import StandardScaler
from pytest import approx

from lossloom.functions.buckets import bucket_index
from lossloom.learning.base import prepare_training_data
from lossloom.learning.data import DataSettings, ModelData
from lossloom.learning.network import BucketNetwork

NETWORK = BucketNetwork(layers=(None, 8, 6, None), block_size=50, iterations=12)


@pytest.fixture(scope="module")
def data(narrow_train) -> ModelData:
    return prepare_training_data(
        [NETWORK], narrow_train, settings=DataSettings(folds=2, buckets=3)
    )


@pytest.mark.parametrize(
    "learner", [NETWORK, replace(NETWORK, layers=(None, 5), block_size=512)]
)
def test_fitted_weights_match_mllib(data, learner):
    scaler = StandardScaler(inputCol="features", outputCol="inputs", withMean=True)
    classifier = MultilayerPerceptronClassifier(
        featuresCol="inputs",
        layers=learner.widths(data.claims),
        blockSize=learner.block_size,
        maxIter=learner.iterations,
        seed=learner.seed,
    )
    train_df = data.training.withColumn(
        "label", bucket_index("loss", data.claims.cuts)
    ).repartition(2)
    expected = Pipeline(stages=[scaler, classifier]).fit(train_df).stages[1].weights
    actual = learner.fit(data).fitted.stages[1].weights
    assert actual.toArray() == approx(expected.toArray(), abs=1e-9)
