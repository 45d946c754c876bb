"""Sample, split and encode labelled claims once for reuse across model fits."""

import math
from collections.abc import Callable, Collection, Iterable
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lossloom.concurrency import (
    MAX_CONCURRENT,
    cache_bytes,
    map_concurrently,
    max_concurrent_fits,
    run_concurrently,
)
from lossloom.errors import InputError
from lossloom.learning.encoder import FeatureEncoder
from lossloom.operators.quantiles import estimated_cuts, exact_cuts
from lossloom.operators.roles import feature_columns, labelled, require_columns
from lossloom.operators.sampling import (
    DEFAULT_NUM_FOLDS,
    sample_claims,
    with_fold,
    with_split,
)
from lossloom.schema import DEFAULT_SEED, LOSS_BUCKETS, WIDE_CATEGORICAL
from lossloom.workspace import checkpoint_rows

# Each training task sends histograms or a gradient whose size is independent of its row count, so
# the task count scales with sqrt(rows) until partitions reach the size a task can safely cache.
MIN_ROWS_PER_TASK = 4_000
MAX_ROWS_PER_TASK = 500_000

# For each row, a tree fit caches one bin index per feature, plus residuals or bootstrap counts.
_CACHED_BYTES_PER_ELEMENT = 4
_CACHED_BYTES_PER_ROW = 300

ROW_COLUMNS = ("id", "loss", "part", "fold")


@dataclass(frozen=True)
class DataSettings:
    """Settings for preparing training data from claims.

    ``encode_from_training`` fits categories and means on the training split only instead of on
    all claims. ``buckets`` and ``exact_cuts`` apply only to the neural network. Approximate cut
    points avoid sorting the distinct losses, but vary with the partitioning.
    """

    train_rate: float = 1.0
    test_rate: float = 1.0
    training_share: float = 0.7
    folds: int = DEFAULT_NUM_FOLDS
    dropped: Collection[str] = WIDE_CATEGORICAL
    encode_from_training: bool = False
    buckets: int = LOSS_BUCKETS
    exact_cuts: bool = True
    seed: int = DEFAULT_SEED

    def split(self, train: DataFrame) -> DataFrame:
        """Sample the claims with a finite loss and assign each a split (``part``) and ``fold``."""
        require_columns(train, ["id", "loss"])
        weights = {
            "training": self.training_share,
            "validation": 1 - self.training_share,
        }
        sampled_df = sample_claims(labelled(train), self.train_rate, self.seed)
        split_df = with_fold(
            with_split(sampled_df, weights, self.seed), self.folds, self.seed
        )
        return split_df.withColumn("loss", F.col("loss").cast("double"))


WITH_HOLDOUT = DataSettings()
WITHOUT_HOLDOUT = DataSettings(training_share=1.0)


@dataclass(frozen=True)
class LabelledClaims:
    """Claims with a finite loss, ``part`` and ``fold``, plus the fitted encoder and statistics."""

    rows: DataFrame
    encoder: FeatureEncoder
    cuts: tuple[float, ...]
    fold_rows: dict[int, int]
    validation_rows: int
    training_mean: float

    @classmethod
    def of(
        cls,
        train: DataFrame,
        test: DataFrame | None = None,
        settings: DataSettings = WITH_HOLDOUT,
        with_cuts: bool = False,
    ) -> Self:
        """Sample and split ``train``, and fit the encoder, including categories from ``test``."""
        split_df = settings.split(train)
        feature_cols = feature_columns(train.columns, settings.dropped)
        if test is not None:
            require_columns(test, ["id", *feature_cols])
        if settings.encode_from_training:
            train, test = split_df.filter(F.col("part") == "training"), None

        compute_cuts = exact_cuts if settings.exact_cuts else estimated_cuts
        fold_stats_df = split_df.groupBy("part", "fold").agg(
            F.count("*").alias("rows"), F.sum("loss").alias("loss")
        )
        encoder, cuts, fold_stats = run_concurrently(
            split_df.sparkSession,
            lambda: FeatureEncoder.fit(train, feature_cols, test),
            lambda: (
                compute_cuts(split_df, "loss", settings.buckets) if with_cuts else ()
            ),
            fold_stats_df.collect,
        )
        folds = sorted(row for row in fold_stats if row.part == "training")
        if not folds:
            raise InputError("There are no training rows with a finite loss")
        return cls(
            split_df,
            encoder,
            cuts,
            fold_rows={row.fold: row.rows for row in folds},
            validation_rows=sum(
                row.rows for row in fold_stats if row.part == "validation"
            ),
            training_mean=sum(row.loss for row in folds)
            / sum(row.rows for row in folds),
        )

    @property
    def training_rows(self) -> int:
        """The number of training rows across all folds."""
        return sum(self.fold_rows.values())

    @property
    def all_rows(self) -> int:
        """The total number of training and validation rows."""
        return self.training_rows + self.validation_rows

    def part(self, name: str) -> DataFrame:
        """Return the rows of the named split."""
        return self.rows.filter(F.col("part") == name)

    def baseline_mae(self) -> float | None:
        """Return the validation MAE of always predicting the training mean."""
        abs_error = F.abs(F.col("loss") - self.training_mean)
        return self.part("validation").agg(F.avg(abs_error)).first()[0]


@dataclass(frozen=True)
class ModelData:
    """Checkpointed splits with columns ``id``, ``loss``, ``part``, ``fold`` and ``features``."""

    claims: LabelledClaims
    training: DataFrame
    validation: DataFrame

    @classmethod
    def of(cls, claims: LabelledClaims) -> Self:
        """Encode both splits, with partitioning and row order determined only by their contents.

        Bootstrap samples and tree thresholds are drawn per partition, so partitioning affects the
        model. The splits are partitioned separately, so validation data cannot influence even the
        order of the training rows.
        """
        row_counts = {
            "training": claims.training_rows,
            "validation": claims.validation_rows,
        }

        def encode_split(split: str) -> DataFrame:
            df = claims.part(split) if row_counts[split] else claims.rows.limit(0)
            packed_df = _dealt(
                claims.encoder.pack(df, ROW_COLUMNS), task_count(row_counts[split])
            )
            return checkpoint_rows(claims.encoder.unpack(packed_df, ROW_COLUMNS))

        return cls(
            claims,
            *map_concurrently(claims.rows.sparkSession, encode_split, row_counts),
        )

    @property
    def tasks(self) -> int:
        """The number of partitions of the training data."""
        return task_count(self.claims.training_rows)

    @property
    def spark(self) -> SparkSession:
        """The SparkSession of the training DataFrame."""
        return self.training.sparkSession

    def fits_at_once(self, heap_share: float = 1.0) -> int:
        """Return how many concurrent fits memory allows, given the largest ``Learner.heap_share``.

        Each running fit caches its own copy of the data and scans it hundreds of times. Spilling
        a copy to disk costs more time than the concurrency saves.
        """
        num_rows = self.claims.training_rows
        num_features = len(self.claims.encoder.element_names)
        row_capacity = (
            2 * self.spark.sparkContext.defaultParallelism * MAX_ROWS_PER_TASK
        )
        copy_bytes = num_rows * (
            _CACHED_BYTES_PER_ROW + _CACHED_BYTES_PER_ELEMENT * num_features
        )
        max_copies = max(1, cache_bytes(self.spark) // copy_bytes)
        max_models = int(max_concurrent_fits(self.spark) / heap_share)
        return min(
            math.ceil(row_capacity / num_rows), max_copies, max_models, MAX_CONCURRENT
        )

    def map_fits[T, R](
        self, fit: Callable[[T], R], items: Iterable[T], heap_share: float = 1.0
    ) -> list[R]:
        """Run ``fit`` on each item, concurrently as memory allows, without affecting results."""
        return map_concurrently(self.spark, fit, items, self.fits_at_once(heap_share))

    def both_parts(self) -> DataFrame:
        """Return the union of the training and validation splits."""
        return self.training.union(self.validation)

    def holding_out(self, fold: int) -> Self:
        """Return a copy that validates on one training fold and trains on the remaining folds."""
        held_out = F.col("fold") == fold
        return replace(
            self,
            training=self.training.filter(~held_out),
            validation=self.training.filter(held_out),
        )


def task_count(rows: int) -> int:
    """Return the number of tasks for a row count, independent of cluster size."""
    return max(
        1, math.isqrt(rows // MIN_ROWS_PER_TASK), math.ceil(rows / MAX_ROWS_PER_TASK)
    )


def _dealt(rows: DataFrame, tasks: int) -> DataFrame:
    """Hash-partition rows, distributing duplicates round-robin from their hash partition.

    The result is independent of the input partitioning, and heavily duplicated rows do not cause
    skew.
    """
    columns = rows.columns
    salts = F.explode(F.sequence(F.lit(0), F.least("count", F.lit(tasks)) - 1))
    salted_df = rows.groupBy(*columns).count().withColumn("turn", salts)
    partition_id = (F.pmod(F.xxhash64("id", "loss"), tasks) + F.col("turn")) % tasks
    df = salted_df.repartitionById(
        tasks, partition_id.cast("int")
    ).sortWithinPartitions(*columns)
    duplicates = F.expr(
        f"explode(array_repeat(0, int((count - turn - 1) div {tasks} + 1)))"
    )
    return df.withColumn("copy", duplicates).select(*columns)
