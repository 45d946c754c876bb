"""Score document quality with ordinal regression on hashed text features.

All grades share the same feature weights and differ only in their ordered thresholds, so
P(grade >= g) never increases with g.
"""

from collections.abc import Sequence
from dataclasses import dataclass, fields
from typing import Self

import numpy as np
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lossloom.llm.arrays import (
    element_indices,
    to_list_array,
    mix64,
    sigmoid,
    sorted_distinct,
)
from lossloom.llm.examples import SampleLimits, stratified_sample, clean_labels
from lossloom.llm.frames import quoted_col, map_text_batches, with_fields
from lossloom.llm.model_tables import table_to_arrays, arrays_to_table
from lossloom.llm.ordinal_regression import SparseRows, fit_cumulative_link
from lossloom.llm.words import Words
from lossloom.workspace import ScratchFolder

NUM_FEATURES = 1 << 17
_NGRAM_SIZE = 3
_DIVERSITY_BINS = 10


def _build_character_classes() -> np.ndarray:
    """Build a lookup table from byte value to character class.

    Uppercase letters, digits and lowercase letters each form a class, with non-ASCII bytes treated
    as lowercase. Every other byte is its own class.
    """
    classes = np.arange(256)
    classes[ord("A") : ord("Z") + 1] = ord("A")
    classes[ord("0") : ord("9") + 1] = ord("0")
    classes[ord("a") : ord("z") + 1] = classes[128:] = ord("a")
    return classes


_CHARACTER_CLASSES = _build_character_classes()


def _ngram_diversity(words: Words) -> np.ndarray:
    """Return the ratio of distinct to total word trigrams for each text, or 1 if it has none."""
    counts = np.maximum(words.counts - _NGRAM_SIZE + 1, 0)
    doc_indices, positions = element_indices(counts)
    ngram_hashes = words.run_hashes(words.offsets[doc_indices] + positions, _NGRAM_SIZE)
    distinct_ngram_docs = (
        sorted_distinct(doc_indices << 40 | ngram_hashes & (1 << 40) - 1) >> 40
    )
    return np.maximum(
        np.bincount(distinct_ngram_docs, minlength=len(counts)), 1
    ) / np.maximum(counts, 1)


def hashed_features(texts: Sequence[bytes]) -> SparseRows:
    """Extract hashed features for each text: the square roots of its relative word and word-shape
    frequencies, plus one-hot features for its binned length and trigram diversity."""
    words = Words(texts)
    doc_indices = element_indices(words.counts)[0]
    codes = np.frombuffer(words.data, np.uint8)
    first_class = _CHARACTER_CLASSES[codes[words.starts]]
    last_class = _CHARACTER_CLASSES[codes[words.ends - 1]]
    shapes = (
        first_class
        | last_class << 8
        | np.minimum((words.ends - words.starts) // 4, 8) << 16
    )
    length_bins = np.log2(words.counts + 1).astype(np.int64)
    diversity_bins = (
        (_ngram_diversity(words) * _DIVERSITY_BINS).round().astype(np.int64)
    )

    def hash_to_indices(
        row_indices: np.ndarray, namespace: int, values: np.ndarray
    ) -> np.ndarray:
        hashes = mix64(values.view(np.uint64) + (namespace << 56))
        return row_indices * NUM_FEATURES + (hashes & NUM_FEATURES - 1).view(np.int64)

    all_docs = np.arange(len(texts))
    term_indices, term_counts = np.unique(
        np.concatenate(
            [
                hash_to_indices(doc_indices, 1, words.hashes),
                hash_to_indices(doc_indices, 2, shapes),
            ]
        ),
        return_counts=True,
    )
    bin_indices = np.concatenate(
        [
            hash_to_indices(all_docs, 3, length_bins),
            hash_to_indices(all_docs, 4, diversity_bins),
        ]
    )
    flat_indices = np.concatenate([term_indices, bin_indices])
    values = np.append(
        np.sqrt(term_counts / words.counts[term_indices // NUM_FEATURES]),
        np.ones(len(bin_indices)),
    )
    order = np.argsort(flat_indices, kind="stable")
    columns = (flat_indices[order] & NUM_FEATURES - 1).astype(np.int32)
    return SparseRows(
        np.bincount(flat_indices // NUM_FEATURES),
        columns,
        values[order].astype(np.float32),
    )


@dataclass(frozen=True)
class QualityModel:
    """An ordinal model of the sorted training ``grades``, with a threshold between adjacent grades."""

    grades: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Serialise the model to a small table that can be saved as Parquet."""
        return arrays_to_table(spark, vars(self))

    @classmethod
    def from_table(cls, table: DataFrame) -> Self:
        """Load a model serialised by ``to_table``. Its predictions match the original exactly."""
        return cls(**table_to_arrays(table, [field.name for field in fields(cls)]))

    def score(
        self,
        documents: DataFrame,
        min_grade: int,
        min_probability: float = 0.5,
        *,
        text: str = "text",
    ) -> DataFrame:
        """Add ``expected_grade``, ``tail_probability`` (the probability of at least ``min_grade``)
        and ``selected`` (whether that probability is at least ``min_probability``).

        Null text is scored as empty, and duplicate rows get identical scores. A model trained on no
        ratings returns a null expected grade and selects every row.
        """
        broadcast_model = documents.sparkSession.sparkContext.broadcast(self)

        def score_batch(texts: list[bytes]) -> Sequence:
            model = broadcast_model.value
            if not len(model.grades):
                return [None] * len(texts), np.ones(len(texts))
            edges = np.concatenate([[-np.inf], model.thresholds, [np.inf]])
            tail_probs = sigmoid(
                hashed_features(texts).times(model.weights)[:, None] - edges
            )
            expected_grades = -np.diff(tail_probs) @ model.grades
            return (
                expected_grades,
                tail_probs[:, np.searchsorted(model.grades, min_grade)],
            )

        result = map_text_batches(
            score_batch, "expected_grade double, tail_probability double", text
        )
        scored = with_fields(documents, result)
        return scored.withColumn(
            "selected", F.col("tail_probability") >= min_probability
        )


def _feature_lists(texts: list[bytes]) -> Sequence:
    rows = hashed_features(texts)
    return to_list_array(rows.lengths, rows.columns), to_list_array(
        rows.lengths, rows.values
    )


def fit_quality(
    documents: DataFrame,
    ratings: DataFrame,
    sample_limits: SampleLimits = SampleLimits(10_000, 24 << 20),
    penalty: float = 1e-4,
    iterations: int = 80,
    *,
    id_column: str = "doc_id",
    text: str = "text",
    grade: str = "quality",
) -> QualityModel:
    """Fit a quality model on a stratified sample of rated documents, capped by ``sample_limits``.

    Grades are integers; higher is better. Ratings with a null grade, a null id or no matching
    document are ignored, and duplicate ids keep the highest rating. If only one grade occurs, the
    model predicts it for every text.
    """
    with ScratchFolder(documents.sparkSession, "quality") as scratch:
        labels = clean_labels(ratings, quoted_col(grade), id_column)
        sample = stratified_sample(
            documents, labels, sample_limits, id_column, text, scratch
        )
        features = map_text_batches(
            _feature_lists, "columns array<int>, values array<float>", "text"
        )
        examples = with_fields(sample, features).drop("text").toArrow().sort_by("draw")

    grades, grade_indices = np.unique(examples["label"].to_numpy(), return_inverse=True)
    if len(grades) < 2:
        return QualityModel(grades, np.zeros(NUM_FEATURES), np.zeros(0))
    rows = SparseRows(
        pc.list_value_length(examples["columns"]).to_numpy(),
        *(pc.list_flatten(examples[name]).to_numpy() for name in ("columns", "values")),
    )
    sample_weights = examples["weight"].to_numpy()
    return QualityModel(
        grades,
        *fit_cumulative_link(
            rows, grade_indices, sample_weights, NUM_FEATURES, penalty, iterations
        ),
    )
