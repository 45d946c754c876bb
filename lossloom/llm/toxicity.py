"""Score toxicity with a convolutional network and flag documents using per-language thresholds.

The network is fitted on a bounded sample. Scoring and threshold calibration use all rows.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lossloom.llm.arrays import each_list, to_list_array, to_struct_array
from lossloom.llm.examples import SampleLimits, stratified_sample, clean_labels
from lossloom.llm.frames import (
    quoted_col,
    map_text_batches,
    unique_column_name,
    with_fields,
)
from lossloom.llm.model_tables import table_to_arrays, arrays_to_table
from lossloom.llm.text_network import (
    NETWORK_ARRAYS,
    Examples,
    NetworkSettings,
    TextNetwork,
)
from lossloom.llm.words import PUNCTUATION, Words
from lossloom.operators.joins import with_join_hint
from lossloom.workspace import ScratchFolder

DEFAULT_THRESHOLD = 0.5
_THRESHOLD_STEPS = 1000
_MIN_WORD_DOCUMENTS = 2
_SLOTS_PER_FORM = 4
_WILSON_Z_SCORE = 2.0
_STEM_BYTES = (4, 6)


def _hash_word_forms(words: Words) -> np.ndarray:
    """Return one row of positive word hashes, plus one row of negative hashes per stem length."""
    stems = ((words.stem_hashes(length) + length) | 1 << 63 for length in _STEM_BYTES)
    return np.array([words.hashes >> 1, *stems]).view(np.int64)


@dataclass(frozen=True)
class HashedWords:
    """Maps a word to an embedding row by its hash, or its stem's hash if that is more predictive.

    Each slot stores its key, so out-of-vocabulary words never pick up another word's embedding.
    Collisions are resolved by linear probing. More predictive forms (words or stems) have higher
    row indices, and an empty slot has row 0.
    """

    owners: np.ndarray
    rows: np.ndarray

    @classmethod
    def from_forms(cls, forms: np.ndarray, min_slots: int) -> Self:
        """Assign rows starting at 1 to distinct forms, in a hash table sized to hold them all."""
        size = max(min_slots, _SLOTS_PER_FORM * len(forms))
        keys = np.zeros(size, np.int64)
        rows = np.zeros(size, np.int32)
        pending = np.arange(len(forms)) + 1
        slots = forms % size
        while len(pending):
            is_free = rows[slots] == 0
            np.maximum.at(rows, slots[is_free], pending[is_free])
            collided = rows[slots] != pending
            pending = pending[collided]
            slots = (slots[collided] + 1) % size
        keys[rows > 0] = forms[rows[rows > 0] - 1]
        return cls(keys, rows)

    def rows_of(self, forms: np.ndarray) -> np.ndarray:
        """Look up the embedding row of each form, returning 0 for unknown forms."""
        keys = forms.ravel()
        slots = keys % len(self.owners)
        rows = self.rows[slots]
        pending = np.flatnonzero((rows > 0) & (self.owners[slots] != keys))
        while len(pending):
            slots[pending] = next_slots = (slots[pending] + 1) % len(self.owners)
            rows[pending] = self.rows[next_slots]
            pending = pending[
                (rows[pending] > 0) & (self.owners[next_slots] != keys[pending])
            ]
        return rows.reshape(forms.shape)

    def encode(self, texts: Sequence[bytes]) -> list[np.ndarray]:
        """Encode each text as embedding rows, using the most predictive form of each word."""
        words = Words(texts, PUNCTUATION, lower=True)
        return np.split(
            self.rows_of(_hash_word_forms(words)).max(0), words.offsets[1:-1]
        )


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted network and its word lookup. Model size scales with the sample's vocabulary."""

    words: HashedWords
    network: TextNetwork

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Serialize the model to a small DataFrame that can be saved as Parquet."""
        return arrays_to_table(spark, vars(self.words) | self.network.to_arrays())

    @classmethod
    def from_table(cls, table: DataFrame) -> Self:
        """Load a model serialized by ``to_table``. It produces exactly the same scores."""
        arrays = table_to_arrays(table, ("owners", "rows", *NETWORK_ARRAYS))
        return cls(
            HashedWords(arrays["owners"], arrays["rows"]),
            TextNetwork.from_arrays(arrays),
        )

    def score(self, documents: DataFrame, *, text: str = "text") -> DataFrame:
        """Add a ``score`` between 0 and 1, computed solely from the row's full text.

        Null text is scored as empty text, and duplicate rows get identical scores.
        """
        model_bc = documents.sparkSession.sparkContext.broadcast(self)

        def score_batch(texts: list[bytes]) -> Sequence:
            return [
                model_bc.value.network.probabilities(model_bc.value.words.encode(texts))
            ]

        return with_fields(
            documents,
            map_text_batches(score_batch, "score double", text, batch_bytes=1 << 17),
        )


def _toxic_labels(labels: DataFrame, label: str, id_column: str) -> DataFrame:
    return clean_labels(labels, quoted_col(label).try_cast("int") > 0, id_column)


def _compute_votes(
    texts: Sequence[bytes],
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield each text's word forms, its distinct forms, and its votes for each distinct form.

    Votes are log-scaled term frequencies. They are rounded to multiples of 0.25 so that
    floating-point sums are exact in any order.
    """
    words = Words(texts, PUNCTUATION, lower=True)
    for forms in np.split(_hash_word_forms(words), words.offsets[1:-1], 1):
        distinct_forms, counts = np.unique(forms, return_counts=True)
        yield forms, distinct_forms, np.round(4 * np.log2(1 + counts)) / 4


def _vote_lists(texts: list[bytes]) -> Sequence:
    _, forms, votes = zip(*_compute_votes(texts))
    records = to_struct_array(form=np.concatenate(forms), votes=np.concatenate(votes))
    return [to_list_array([len(text_forms) for text_forms in forms], records)]


def _wilson_excess[T: (Column, np.ndarray)](toxic: T, clean: T, base_rate: float) -> T:
    """Return the Wilson lower bound on the toxic vote share, rescaling [base_rate, 1] to [0, 1]."""
    z_squared = _WILSON_Z_SCORE**2
    margin = _WILSON_Z_SCORE * (toxic * clean / (toxic + clean) + z_squared / 4) ** 0.5
    return (
        (toxic + z_squared / 2 - margin) / (toxic + clean + z_squared) - base_rate
    ) / (1 - base_rate)


@dataclass(frozen=True)
class _Vocabulary:
    """The selected forms, with the sample's ``toxic`` and ``clean`` votes per embedding row."""

    words: HashedWords
    toxic: np.ndarray
    clean: np.ndarray
    base: float

    def evidence(
        self, rows: np.ndarray, label: int = 0, held_out: np.ndarray | int = 0
    ):
        """Return each row's evidence of toxicity, excluding ``held_out`` votes for ``label``."""
        toxic = self.toxic[rows] - label * held_out
        clean = self.clean[rows] - (1 - label) * held_out
        return _wilson_excess(toxic, clean, self.base).clip(0)

    def examples(self, texts: list[bytes], labels: pa.Array) -> Sequence:
        """Return each sampled text's embedding rows and its own contribution to their evidence."""
        encoded = []
        own_evidence = []
        delta_by_row = np.zeros(len(self.toxic), np.float32)
        for (forms, distinct_forms, votes), label in zip(
            _compute_votes(texts), labels.to_pylist()
        ):
            rows = self.words.rows_of(distinct_forms)
            rows, votes = rows[rows > 0], votes[rows > 0]
            delta_by_row[rows] = self.evidence(rows) - self.evidence(rows, label, votes)
            encoded.append(self.words.rows_of(forms).max(0))
            own_evidence.append(delta_by_row[encoded[-1]])
        counts = [len(sequence) for sequence in encoded]
        return [
            to_list_array(counts, np.concatenate(parts))
            for parts in (encoded, own_evidence)
        ]


def _build_vocabulary(sample: DataFrame, min_slots: int) -> _Vocabulary:
    """Build a vocabulary of the words and predictive stems found in at least two sampled texts."""
    base_rate = sample.agg((F.sum("label") + 1) / (F.count("*") + 2)).first()[0] or 0.5
    vote_lists = map_text_batches(
        _vote_lists, "forms array<struct<form: long, votes: double>>", "text"
    )
    form_votes = sample.select("label", vote_lists["forms"].alias("forms")).select(
        "label", F.inline("forms")
    )
    toxic = F.expr("sum(votes * label)")
    clean = F.expr("sum(votes * (1 - label))")
    form_stats = form_votes.groupBy("form").agg(
        F.count("*").alias("documents"),
        toxic.alias("toxic"),
        clean.alias("clean"),
        F.greatest(_wilson_excess(toxic, clean, base_rate), F.lit(0.0)).alias(
            "evidence"
        ),
    )
    selected = form_stats.filter(
        f"documents >= {_MIN_WORD_DOCUMENTS} AND (form >= 0 OR evidence > 0)"
    )
    ranked = selected.orderBy("evidence", "documents", F.desc("form")).toArrow()

    words = HashedWords.from_forms(ranked["form"].to_numpy(), min_slots)
    # Row 0 is reserved for out-of-vocabulary words and gets a single clean vote.
    toxic_votes, clean_votes = (ranked[name].to_numpy() for name in ("toxic", "clean"))
    return _Vocabulary(
        words, np.append(0.0, toxic_votes), np.append(1.0, clean_votes), base_rate
    )


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    limits: SampleLimits = SampleLimits(),
    settings: NetworkSettings = NetworkSettings(),
    *,
    id_column: str = "doc_id",
    text: str = "text",
    label: str = "toxic",
) -> ToxicityModel:
    """Fit the network on a sample of the labelled documents, capped by ``limits``.

    A label above 0 is toxic. Labels that are null or have no id or matching document are ignored,
    and an id with conflicting labels is toxic. With no labels, every text gets the same low score.
    """
    with ScratchFolder(documents.sparkSession, "toxicity") as scratch:
        binary_labels = _toxic_labels(labels, label, id_column)
        sample = stratified_sample(
            documents, binary_labels, limits, id_column, text, scratch
        )
        vocabulary = _build_vocabulary(sample, settings.slots)
        schema = "rows array<int>, own_evidence array<float>"
        encoded = map_text_batches(vocabulary.examples, schema, "text", F.col("label"))
        table = with_fields(sample, encoded).drop("text").toArrow()

    network = TextNetwork(
        settings, vocabulary.evidence(np.arange(len(vocabulary.toxic)))
    )
    if len(table):
        # Reorder only views of the lists, to avoid a second copy of the sample in memory.
        order = np.argsort(table["draw"].to_numpy())
        list_columns = (each_list(table[name]) for name in ("rows", "own_evidence"))
        texts, own_evidence = ([column[i] for i in order] for column in list_columns)
        targets, weights = (
            table[name].to_numpy()[order] for name in ("label", "weight")
        )
        network.train(Examples(texts, own_evidence, targets, weights))
    return ToxicityModel(vocabulary.words, network)


def calibrate_thresholds(
    scored: DataFrame,
    labels: DataFrame,
    min_examples: int = 20,
    *,
    id_column: str = "doc_id",
    language: str = "lang",
    label: str = "toxic",
) -> DataFrame:
    """Find each language's ``threshold`` on ``score`` that maximizes ``f1`` over all labelled rows.

    Thresholds are multiples of 0.001; ties go to the one closest to 0.5. Languages with fewer than
    ``min_examples`` toxic or clean rows are omitted. Null is treated as a separate language.
    """
    score_bin = F.least(
        F.floor(F.col("score") * _THRESHOLD_STEPS), F.lit(_THRESHOLD_STEPS - 1)
    )
    binned = scored.select(
        quoted_col(id_column).alias("id"),
        quoted_col(language).alias("language"),
        score_bin.alias("step"),
    )
    labelled = binned.join(_toxic_labels(labels, label, id_column), "id")
    histogram = labelled.groupBy("language", "step").agg(
        F.sum("label").alias("toxic"), F.count("*").alias("rows")
    )

    language_window = Window.partitionBy("language")
    desc_window = language_window.orderBy(F.desc("step"))
    positives = F.sum("toxic").over(language_window)
    true_positives = F.sum("toxic").over(desc_window)
    # All thresholds above the next lower non-empty bin, up to this bin, flag the same rows.
    min_bin = F.coalesce(F.lead("step").over(desc_window) + 1, F.lit(0))
    default_bin = F.lit(DEFAULT_THRESHOLD * _THRESHOLD_STEPS)
    candidates = histogram.select(
        "language",
        (F.least("step", F.greatest(min_bin, default_bin)) / _THRESHOLD_STEPS).alias(
            "threshold"
        ),
        (2 * true_positives / (F.sum("rows").over(desc_window) + positives)).alias(
            "f1"
        ),
        F.least(positives, F.sum("rows").over(language_window) - positives).alias(
            "examples"
        ),
    )
    rank_key = F.struct(
        "f1", -F.abs(F.col("threshold") - DEFAULT_THRESHOLD), "threshold"
    )
    eligible = candidates.filter(F.col("examples") >= min_examples).groupBy("language")
    return eligible.agg(
        F.max_by("threshold", rank_key).alias("threshold"), F.max("f1").alias("f1")
    )


def flag_toxic(
    scored: DataFrame, thresholds: DataFrame, *, language: str = "lang"
) -> DataFrame:
    """Add the ``threshold`` for each row's language (0.5 if missing) and a ``flagged`` column."""
    lookup_col = unique_column_name(scored, "calibration")
    lookup = with_join_hint(thresholds).select(
        F.struct("language", "threshold").alias(lookup_col)
    )
    joined = scored.join(
        lookup, quoted_col(language).eqNullSafe(F.col(lookup_col)["language"]), "left"
    )
    threshold = F.coalesce(F.col(lookup_col)["threshold"], F.lit(DEFAULT_THRESHOLD))
    result = joined.withColumns(
        {"threshold": threshold, "flagged": F.col("score") >= threshold}
    )
    return result.drop(lookup_col)


def drop_toxic(
    documents: DataFrame,
    labels: DataFrame,
    *,
    id_column: str = "doc_id",
    text: str = "text",
    language: str = "lang",
) -> DataFrame:
    """Fit on the labelled documents, calibrate thresholds on all of them, and drop flagged rows."""
    model = fit_toxicity(documents, labels, id_column=id_column, text=text)
    labelled_ids = with_join_hint(labels.select(quoted_col(id_column)).distinct())
    labelled = model.score(
        documents.join(labelled_ids, id_column, "left_semi"), text=text
    )
    thresholds = calibrate_thresholds(
        labelled, labels, id_column=id_column, language=language
    )

    inputs = documents.select(
        quoted_col(text), quoted_col(language), F.struct("*")
    ).toDF("text", "lang", "row")
    return (
        flag_toxic(model.score(inputs), thresholds)
        .filter("NOT flagged")
        .select("row.*")
    )
