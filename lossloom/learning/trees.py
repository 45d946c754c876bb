"""Random forests and gradient-boosted trees."""

import math
from collections.abc import Hashable, Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.errors import IllegalArgumentException
from pyspark.ml import Estimator, Model
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lossloom.errors import InputError, TooFewRowsError, TooManyCategoriesError
from lossloom.learning.base import MIN_HEAP_FRACTION, Learner, LossModel
from lossloom.learning.binning import fit_binning
from lossloom.learning.boosting import as_model, boost
from lossloom.learning.data import LabelledClaims, ModelData
from lossloom.schema import DEFAULT_SEED, TREE_BINS

OBJECTIVES = ("absolute", "squared")

# The maximum tree depth that MLlib models support.
_MAX_DEPTH = 30


@dataclass(frozen=True)
class TreeModel(LossModel):
    """A tree ensemble fitted on the loss divided by the scale factor ``unit``."""

    unit: float = 1.0

    def predict(self, df: DataFrame) -> DataFrame:
        scored_df = self.fitted.transform(df)
        return scored_df.withColumn("prediction", F.col("prediction") * self.unit)

    def importances(self) -> dict[str, float]:
        """Return feature importances as fractions of the total reduction in squared error."""
        importances = self.fitted.featureImportances.toArray().tolist()
        return dict(zip(self.encoder.element_names, importances, strict=True))

    def parameters(self) -> object:
        # Skip the header line, which only identifies this model instance.
        return self.unit, self.fitted.toDebugString.partition("\n")[2]


class BoostedModel(TreeModel):
    """A boosted ensemble in which every prefix of the trees is also a valid model."""

    def errors_by_round(self, df: DataFrame, objective: str) -> list[float]:
        """Compute RMSE (``squared``) or MAE (``absolute``) per boosting round in one pass."""
        errors = self.fitted.evaluateEachIteration(
            _with_label(df, self.unit), objective
        )
        return [
            self.unit * (math.sqrt(e) if objective == "squared" else e) for e in errors
        ]


def _with_label(df: DataFrame, label_scale: float) -> DataFrame:
    return df.withColumn("label", F.col("loss") / label_scale)


def _fit_trees(estimator: Estimator, df: DataFrame) -> Model:
    """Fit a tree estimator, raising ``TooFewRowsError`` if the input is too small.

    MLlib caps the number of bins at the row count, but needs one bin per category.
    """
    try:
        return estimator.fit(df)
    except IllegalArgumentException as exc:
        if "requires maxBins" not in str(exc) and "size of input RDD" not in str(exc):
            raise
        raise TooFewRowsError from exc


def _check_bins(claims: LabelledClaims, bins: int) -> None:
    vocabularies = {} if claims.encoder.one_hot else claims.encoder.index.vocabularies
    over_limit = {
        name: v.categories for name, v in vocabularies.items() if v.categories > bins
    }
    if over_limit:
        raise TooManyCategoriesError(over_limit, bins)


@dataclass(frozen=True)
class Forest(Learner):
    """A random forest on bootstrap samples that considers a third of the features at each node."""

    trees: int = 20
    depth: int = 8
    bins: int = TREE_BINS
    seed: int = DEFAULT_SEED

    def check(self, claims: LabelledClaims) -> None:
        _check_bins(claims, self.bins)

    def fit(self, data: ModelData) -> TreeModel:
        forest = RandomForestRegressor(
            labelCol="loss",
            numTrees=self.trees,
            maxDepth=self.depth,
            maxBins=self.bins,
            featureSubsetStrategy="onethird",
            bootstrap=True,
            cacheNodeIds=True,
            seed=self.seed,
        )
        return TreeModel(data.claims.encoder, _fit_trees(forest, data.training))


@dataclass(frozen=True)
class BoostedTrees(Learner):
    """Gradient-boosted trees on all rows and features, for ``squared`` or ``absolute`` error."""

    rounds: int = 30
    depth: int = 8
    step: float = 0.1
    bins: int = TREE_BINS
    objective: str = "squared"
    seed: int = DEFAULT_SEED

    def check(self, claims: LabelledClaims) -> None:
        self._check_settings()
        _check_bins(claims, self.bins)

    def _check_settings(self) -> None:
        if self.objective not in OBJECTIVES:
            raise InputError(
                f"The objective must be one of {OBJECTIVES}, not {self.objective!r}"
            )
        if self.rounds < 1 or self.bins < 2 or not 0 < self.step <= 1:
            raise InputError(
                f"Boosting needs a round, two bins and a step in (0, 1]: {self}"
            )
        if not 0 <= self.depth <= _MAX_DEPTH:
            raise InputError(
                f"The depth must be from 0 to {_MAX_DEPTH}, not {self.depth}"
            )

    def fit(self, data: ModelData) -> BoostedModel:
        self._check_settings()
        # The gradient of absolute error is a sign, so each round changes a prediction by at most
        # ``step``. That is negligible in currency units, so scale the label.
        label_scale = 1.0
        if self.objective == "absolute":
            label_scale = data.training.agg(F.stddev_pop("loss")).first()[0] or 1.0
        train_df = _with_label(data.training, label_scale)
        binning = fit_binning(train_df, self.bins, self.seed)
        weights = [1.0, *[float(self.step)] * (self.rounds - 1)]
        trees = boost(train_df, binning, weights, self.depth, self.objective)
        params = {
            "maxIter": self.rounds,
            "maxDepth": self.depth,
            "maxBins": self.bins,
            "stepSize": float(self.step),
            "lossType": self.objective,
            "impurity": "variance",
            "seed": self.seed,
        }
        model = as_model(data.spark, trees, weights, binning, params)
        return BoostedModel(data.claims.encoder, model, label_scale)

    @property
    def heap_share(self) -> float:
        """Relative heap usage, dominated by completed trees since boosting builds one at a time."""
        fraction = (self.rounds * 2**self.depth) / (
            max(FOREST_TREES) * 2 ** max(FOREST_DEPTHS)
        )
        return min(max(fraction, MIN_HEAP_FRACTION), 1.0)

    @property
    def family(self) -> Hashable:
        return replace(self, rounds=0)

    @classmethod
    def score_family(
        cls, learners: Sequence[Self], data: ModelData, metric: str
    ) -> list[float]:
        largest_learner = max(learners, key=lambda learner: learner.rounds)
        objective = {"RMSE": "squared", "MAE": "absolute"}[metric]
        errors = largest_learner.fit(data).errors_by_round(data.validation, objective)
        return [errors[learner.rounds - 1] for learner in learners]


FOREST_TREES = (20, 30, 40)
FOREST_DEPTHS = (4, 6, 8, 10)
FOREST_BINS = (32, 36, 40)
FOREST_GRID = Forest.grid(trees=FOREST_TREES, depth=FOREST_DEPTHS, bins=FOREST_BINS)
