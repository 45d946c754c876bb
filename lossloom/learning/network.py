"""A neural network that classifies claims into quantile buckets of the loss."""

from collections.abc import Hashable, Sequence
from dataclasses import dataclass, replace
from itertools import pairwise
from typing import ClassVar, Self

from pyspark.ml import Model, PipelineModel
from pyspark.ml.classification import MultilayerPerceptronClassifier
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lossloom.errors import InputError
from lossloom.functions.buckets import bucket_index
from lossloom.functions.columns import double_array
from lossloom.learning.base import (
    ERRORS,
    MIN_HEAP_FRACTION,
    WEIGHTED_F1,
    Learner,
    LossModel,
)
from lossloom.learning.data import LabelledClaims, ModelData
from lossloom.learning.descent import descend
from lossloom.learning.gradients import cross_entropy
from lossloom.operators.evaluation import (
    classification_summary,
    compute_confusion_counts,
)
from lossloom.operators.quantiles import compute_bucket_means
from lossloom.schema import DEFAULT_SEED

# A network needs far more compute per row than a tree, so its data uses more partitions.
_TASK_FACTOR = 2

# A network with this many weights gets the same heap budget as the largest default forest.
_WEIGHTS_PER_HEAP = 500_000


@dataclass(frozen=True)
class NetworkModel(LossModel):
    """A fitted network with its ``cuts`` and the mean training loss of each bucket."""

    cuts: Sequence[float]
    amounts: Sequence[float | None]

    def predict(self, df: DataFrame) -> DataFrame:
        """Add the most probable bucket as ``predicted_bucket`` and a loss amount as ``prediction``.

        A bucket without training rows has no mean loss, so the amount comes from
        ``decoded_bucket``, the most probable non-empty bucket, whose ``probability`` is also added.
        Labelled rows also get their true ``bucket`` and its predicted ``bucket_probability``.
        """

        def argmax(array_col: str) -> Column:
            return (F.array_position(array_col, F.array_max(array_col)) - 1).cast("int")

        means = double_array(self.amounts)
        masked_probs = F.zip_with(
            "chances", means, lambda p, mean: F.when(mean.isNotNull(), p)
        )
        scored_df = (
            self.fitted.transform(df)
            .select(*df.columns, vector_to_array("probability").alias("chances"))
            .withColumn("eligible", masked_probs)
            .withColumn("probability", F.array_max("eligible"))
            .withColumn("predicted_bucket", argmax("chances"))
            .withColumn("decoded_bucket", argmax("eligible"))
            .withColumn("prediction", F.get(means, "decoded_bucket"))
        )
        if "loss" in df.columns:
            scored_df = scored_df.withColumn("bucket", bucket_index("loss", self.cuts))
            scored_df = scored_df.withColumn(
                "bucket_probability", F.get("chances", "bucket")
            )
        return scored_df.drop("chances", "eligible")

    def measure(self, df: DataFrame, metric: str) -> float:
        if metric != WEIGHTED_F1:
            return super().measure(df, metric)
        confusion_df = compute_confusion_counts(
            self.predict(df), "bucket", "predicted_bucket"
        )
        return classification_summary(confusion_df).first().weighted_f1

    def parameters(self) -> object:
        scaler, network = self.fitted.stages
        params = [
            vec.toArray().tolist() for vec in (scaler.mean, scaler.std, network.weights)
        ]
        return params, list(self.amounts)


@dataclass(frozen=True)
class BucketNetwork(Learner):
    """A multilayer perceptron trained by L-BFGS.

    ``layers`` lists the layer sizes from input to output. ``None`` at either end infers the size
    from the data, which is safer, since tied losses can merge buckets.
    """

    layers: tuple[int | None, ...] = (None, 150, 150, 150, None)
    block_size: int = 128
    iterations: int = 20
    seed: int = DEFAULT_SEED

    metrics: ClassVar[tuple[str, ...]] = (WEIGHTED_F1, *ERRORS)
    needs_cuts: ClassVar[bool] = True

    def widths(self, claims: LabelledClaims) -> list[int]:
        """Resolve the layer sizes and validate them against the feature and bucket counts."""
        if len(self.layers) < 2 or not all(
            width and width > 0 for width in self.layers[1:-1]
        ):
            raise InputError(
                f"Layers need two ends and positive widths between: {self.layers}"
            )
        inputs = len(claims.encoder.element_names)
        buckets = len(claims.cuts) + 1
        first, *hidden, last = self.layers
        if first not in (None, inputs):
            raise InputError(
                f"The input layer is {first} wide, but there are {inputs} inputs"
            )
        if last is not None and last < buckets:
            raise InputError(
                f"The output layer is {last} wide, but there are {buckets} buckets"
            )
        return [inputs, *hidden, last or buckets]

    def check(self, claims: LabelledClaims) -> None:
        if self.block_size < 1 or self.iterations < 0:
            raise InputError(
                f"Blocks need a row, and iterations cannot be negative: {self}"
            )
        self.widths(claims)

    def fit(self, data: ModelData) -> NetworkModel:
        return self._models_after(data, [self.iterations])[self.iterations]

    @property
    def heap_share(self) -> float:
        """Relative heap usage, dominated by per-task gradients, each as large as the weights."""
        max_width = max(filter(None, self.layers), default=0)
        fraction = (len(self.layers) - 1) * max_width**2 / _WEIGHTS_PER_HEAP
        return min(max(fraction, MIN_HEAP_FRACTION), 1.0)

    @property
    def family(self) -> Hashable:
        return replace(self, iterations=0)

    @classmethod
    def score_family(
        cls, learners: Sequence[Self], data: ModelData, metric: str
    ) -> list[float]:
        models = learners[0]._models_after(
            data, [learner.iterations for learner in learners]
        )
        return [
            models[learner.iterations].measure(data.validation, metric)
            for learner in learners
        ]

    def _models_after(
        self, data: ModelData, iterations: Sequence[int]
    ) -> dict[int, NetworkModel]:
        """Run the optimiser once and return a model snapshot at each given iteration count."""
        # Standardise: category ranks and fractions differ in scale, which slows convergence.
        scaler_estimator = StandardScaler(
            inputCol="features", outputCol="inputs", withMean=True
        )
        scaler = scaler_estimator.fit(data.training)
        widths = self.widths(data.claims)
        cuts = data.claims.cuts
        bucket_means = compute_bucket_means(data.training, "loss", cuts)
        train_df = data.training.select(
            "features", bucket_index("loss", cuts).alias("bucket")
        )
        train_df = train_df.repartition(_TASK_FACTOR * data.tasks)

        weights = _init_perceptron(data.spark, widths, seed=self.seed).weights.toArray()
        models = {}
        with cross_entropy(train_df, scaler, widths, self.block_size) as objective:
            optimiser = descend(objective, weights)
            for start_iter, end_iter in pairwise([0, *sorted(iterations)]):
                for _ in range(start_iter, end_iter):
                    weights = next(optimiser, weights)
                stages = [
                    scaler,
                    _init_perceptron(data.spark, widths, initialWeights=weights),
                ]
                models[end_iter] = NetworkModel(
                    data.claims.encoder, PipelineModel(stages), cuts, bucket_means
                )
        return models


def _init_perceptron(
    spark: SparkSession, widths: Sequence[int], **init_params: object
) -> Model:
    """Create an MLlib model from ``initialWeights``, or with random weights from a ``seed``.

    MLlib only creates models by fitting, so fit a dummy row for zero iterations, which leaves the
    weights unchanged.
    """
    inputs = array_to_vector(F.array_repeat(F.lit(0.0), widths[0])).alias("inputs")
    dummy_df = spark.range(1, numPartitions=1).select(inputs, F.lit(0.0).alias("label"))
    network = MultilayerPerceptronClassifier(
        featuresCol="inputs", layers=widths, **init_params
    )
    model = network.setMaxIter(0).fit(dummy_df)
    model.clear(model.initialWeights)
    return model
