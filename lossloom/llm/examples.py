"""Size-limited sampling of labelled documents for classifier training."""

from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lossloom.errors import InputError
from lossloom.llm.frames import quoted_col, text_or_empty
from lossloom.operators.small_tables import create_small_table
from lossloom.workspace import ScratchFolder

MAX_CLASSES = 100
_DRAW_RANGE = 1 << 52


@dataclass(frozen=True)
class SampleLimits:
    """Maximum document count and total bytes of untruncated text in a training sample."""

    documents: int = 20_000
    text_bytes: int = 48 << 20


def is_held_out(id_column: str, folds: int = 5) -> Column:
    """Flag one in ``folds`` ids as held out, using CRC32 for portability. False for null ids."""
    return F.coalesce(
        F.crc32(quoted_col(id_column).cast("string")) % folds == 0, F.lit(False)
    )


def clean_labels(labels: DataFrame, label: Column, id_column: str) -> DataFrame:
    """Return non-null ``id`` and integer ``label`` pairs, keeping the highest label per id."""
    typed_df = labels.select(
        quoted_col(id_column).alias("id"), label.try_cast("int").alias("label")
    )
    return typed_df.dropna().groupBy("id").agg(F.max("label").alias("label"))


def stratified_sample(
    documents: DataFrame,
    labels: DataFrame,
    limits: SampleLimits,
    id_column: str,
    text: str,
    scratch: ScratchFolder,
) -> DataFrame:
    """Sample ``clean_labels`` output, returning ``text``, ``label``, ``weight`` and a random ``draw``.

    Each class gets an equal share of the limit so that rare classes are represented, and ``weight``
    restores the original class distribution. Texts are deduplicated within each label. Sampling
    depends only on the ids, not on row order or partitioning.
    """
    class_counts = labels.groupBy("label").count().limit(MAX_CLASSES + 1).collect()
    if len(class_counts) > MAX_CLASSES:
        raise InputError(f"The labels have more than {MAX_CLASSES} different values")
    weights = [
        (label, max(1.0, count * len(class_counts) / limits.documents))
        for label, count in class_counts
    ]
    weights_df = create_small_table(
        documents.sparkSession, weights, "label int, weight double"
    )
    draw = F.pmod(F.xxhash64("id"), _DRAW_RANGE) / _DRAW_RANGE * F.col("weight")
    candidates = (
        labels.join(F.broadcast(weights_df), "label")
        .withColumn("draw", draw)
        .filter("draw < 1")
    )
    sampled_labels = F.broadcast(candidates.orderBy("draw").limit(limits.documents))

    texts = documents.select(
        quoted_col(id_column).alias("id"), text_or_empty(text).alias("text")
    )
    deduplicated_df = (
        texts.join(sampled_labels, "id")
        .groupBy(*candidates.columns)
        .agg(F.min("text").alias("text"))
    )
    sample_df = scratch.staged(
        deduplicated_df.groupBy("text", "label", "weight").agg(
            F.min("draw").alias("draw")
        )
    )

    eligible_df = sample_df.filter(F.octet_length("text") <= limits.text_bytes)
    lengths = sorted(eligible_df.select("draw", F.octet_length("text")).collect())
    cumulative_bytes = accumulate(length for _, length in lengths)
    over_limit_draws = (
        row.draw
        for row, total_bytes in zip(lengths, cumulative_bytes)
        if total_bytes > limits.text_bytes
    )
    return eligible_df.filter(F.col("draw") < next(over_limit_draws, 1.0))
