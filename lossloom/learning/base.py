"""What all learners and all fitted models have in common."""

import hashlib
from abc import ABC, abstractmethod
from collections.abc import Hashable, Sequence
from dataclasses import dataclass
from itertools import product
from typing import ClassVar, Self

from pyspark.ml import Model
from pyspark.sql import DataFrame

from lossloom.functions import metrics
from lossloom.learning.data import (
    WITH_HOLDOUT,
    WITHOUT_HOLDOUT,
    DataSettings,
    LabelledClaims,
    ModelData,
)
from lossloom.learning.encoder import FeatureEncoder

# The measures that cross-validation can select by. Every learner has the two errors.
ERRORS = {"RMSE": metrics.rmse, "MAE": metrics.mae}
WEIGHTED_F1 = "weighted F1"

# However small its model, a fit needs room for the records of its many jobs.
MIN_HEAP_FRACTION = 0.2


@dataclass(frozen=True)
class LossModel(ABC):
    """A fitted MLlib model with the encodings it was trained on."""

    encoder: FeatureEncoder
    fitted: Model

    @abstractmethod
    def predict(self, vectors: DataFrame) -> DataFrame:
        """Add ``prediction``, the predicted loss, to rows with ``features``."""

    def score(self, claims: DataFrame, keep: Sequence[str] = ("id",)) -> DataFrame:
        """The ``keep`` columns and the predictions for raw claims, which need no loss."""
        return self.predict(self.encoder.encode(claims, keep)).drop("features")

    def importances(self) -> dict[str, float]:
        """Each feature's importance in vector order, if the model has such a measure."""
        return {}

    def measure(self, vectors: DataFrame, metric: str) -> float:
        """One metric of the predictions for rows with ``features`` and ``loss``."""
        return (
            self.predict(vectors).agg(ERRORS[metric]("loss", "prediction")).first()[0]
        )

    @abstractmethod
    def parameters(self) -> object:
        """All that was learnt besides the encodings, as plain values."""

    def fingerprint(self) -> str:
        """A digest of all that predictions depend on. Saving and loading does not change it."""
        learnt = self.encoder.identity(), self.parameters()
        return hashlib.sha256(repr(learnt).encode()).hexdigest()


class Learner(ABC):
    """The settings of one way to fit a model. Equal settings are equal learners."""

    # The first metric is the one that cross-validation selects by unless it is told otherwise.
    metrics: ClassVar[tuple[str, ...]] = tuple(ERRORS)
    needs_cuts: ClassVar[bool] = False

    @classmethod
    def grid(cls, **choices: Sequence) -> tuple[Self, ...]:
        """A learner for every combination of the choices, with the last setting varying first."""
        return tuple(
            cls(**dict(zip(choices, values))) for values in product(*choices.values())
        )

    @abstractmethod
    def check(self, claims: LabelledClaims) -> None:
        """Raise ``InputError`` if the settings cannot work on these claims."""

    @abstractmethod
    def fit(self, data: ModelData) -> LossModel:
        """Fit on the training rows."""

    @property
    def heap_share(self) -> float:
        """The heap that a running fit needs, as a share of that for the largest default forest."""
        return 1.0

    @property
    def family(self) -> Hashable:
        """Learners of one family get exactly their own scores from a single fit."""
        return self

    @classmethod
    def score_family(
        cls, members: Sequence[Self], data: ModelData, metric: str
    ) -> list[float]:
        """Each member's ``metric`` on the validation rows after fitting on the training rows."""
        return [member.fit(data).measure(data.validation, metric) for member in members]


def prepare_training_data(
    learners: Sequence[Learner],
    train: DataFrame,
    test: DataFrame | None = None,
    settings: DataSettings = WITH_HOLDOUT,
) -> ModelData:
    """Training data for the learners. Any that cannot work is refused before rows are encoded."""
    with_cuts = any(learner.needs_cuts for learner in learners)
    claims = LabelledClaims.of(train, test, settings, with_cuts)
    for learner in learners:
        learner.check(claims)
    return ModelData.of(claims)


def fit_on_all(learner: Learner, train: DataFrame) -> LossModel:
    """Fit on every claim with a finite loss, holding none out."""
    return learner.fit(
        prepare_training_data([learner], train, settings=WITHOUT_HOLDOUT)
    )
