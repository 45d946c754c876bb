"""Remove repeated passages using seed-and-extend matching.

Winnowing assigns each window of words an anchor: its n-gram with the lowest hash. Equal windows
have equal anchors, so only positions that share an anchor can match. Each such seed is extended
left and right to cover its windows. If all occurrences of an anchor have the same extension, they
match in full. Otherwise the seeds are unresolved: each is expanded into its individual windows,
and the windows that occur nowhere else mark the boundaries of the repeat. Overlapping extensions
are merged into maximal repeats.

Extensions are compared by counting (anchor, fingerprint) keys, 128 bits in total. Occurrences are
never compared pairwise, so the cost per copy of a passage is constant. The texts are shuffled once,
to join them with their seeds, and both the extension and removal steps reuse that shuffle.
"""

from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lossloom.errors import InputError
from lossloom.llm.arrays import (
    ranges_to_mask,
    each_list,
    element_indices,
    to_list_array,
    to_struct_array,
    mask_to_ranges,
)
from lossloom.llm.frames import (
    DOCUMENT_KEY,
    document_key,
    quoted_col,
    map_text_batches,
    salted_join,
    join_document_attributes,
    with_fields,
)
from lossloom.llm.words import Words
from lossloom.workspace import ScratchFolder, checkpoint_rows

_SEEDS_SCHEMA = (
    "seeds array<struct<anchor: long, extension: long, start: int, end: int>>"
)
_EXTENSIONS_SCHEMA = (
    "extensions array<struct<anchor: long, extension: long, start: int>>"
)
_RESULT_SCHEMA = "n_words long, n_removed long, repeats array<struct<start: int, end: int>>, kept_text string"
_UNRESOLVED_SEED_FIELDS = {
    "open_anchors": "anchor",
    "open_starts": "start",
    "open_ends": "end",
}
_POSITION_MASK = (1 << 32) - 1


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    span = 1
    while span < width:
        step = min(span, width - span)
        values = np.minimum(values[:-step], values[step:])
        span += step
    return values


def _extract_seeds(texts: list[bytes], window: int, anchor: int) -> Sequence:
    """Return each anchor, the ``[start, end)`` windows that select it, and a hash of their span."""
    words = Words(texts)
    positions = np.arange(len(words) - anchor + 1)
    ngram_hashes = words.run_hashes(positions, anchor)
    # Pack the position into the low bits so the minimum carries its index; the leftmost wins ties.
    min_hashes = _sliding_minimum(
        ngram_hashes & ~_POSITION_MASK | positions, window - anchor + 1
    )

    doc_indices, starts = element_indices(np.maximum(words.counts - window + 1, 0))
    window_offsets = words.offsets[doc_indices] + starts
    anchor_positions = min_hashes[window_offsets] & _POSITION_MASK
    first_windows = np.flatnonzero(np.diff(anchor_positions, prepend=-1))
    window_counts = np.diff(first_windows, append=len(anchor_positions))
    seeds = to_struct_array(
        anchor=ngram_hashes[anchor_positions[first_windows]],
        extension=words.run_hashes(
            window_offsets[first_windows], window_counts + window - 1
        ),
        start=starts[first_windows],
        end=starts[first_windows] + window_counts,
    )
    return [
        to_list_array(
            np.bincount(doc_indices[first_windows], minlength=len(texts)), seeds
        )
    ]


def _extend_seeds(
    texts: list[bytes], anchors: pa.Array, starts: pa.Array, ends: pa.Array, window: int
) -> Sequence:
    """Expand each seed into its individual windows and hash each window."""
    words = Words(texts)
    seed_starts = starts.flatten().to_numpy()
    seed_indices, offsets = element_indices(ends.flatten().to_numpy() - seed_starts)
    doc_indices = element_indices(starts.value_lengths().to_numpy())[0][seed_indices]
    window_starts = seed_starts[seed_indices] + offsets
    extensions = to_struct_array(
        anchor=anchors.flatten().to_numpy()[seed_indices],
        extension=words.run_hashes(words.offsets[doc_indices] + window_starts, window),
        start=window_starts,
    )
    return [to_list_array(np.bincount(doc_indices, minlength=len(texts)), extensions)]


def _remove_repeats(
    text: bytes,
    starts: np.ndarray,
    ends: np.ndarray,
    unmatched: np.ndarray,
    window: int,
):
    words = text.split()
    if not len(starts):
        return len(words), 0, [], b" ".join(words)
    is_repeated = ranges_to_mask(len(words), starts, ends)
    is_repeated[unmatched] = False
    window_starts = np.flatnonzero(is_repeated)
    is_removed = ranges_to_mask(len(words), window_starts, window_starts + window)
    kept_segments = (
        b" ".join(words[start:end])
        for start, end in mask_to_ranges(~is_removed).tolist()
    )
    repeats = list(map(tuple, mask_to_ranges(is_removed).tolist()))
    return len(words), int(is_removed.sum()), repeats, b" ".join(kept_segments)


def _remove_repeats_batch(
    texts: list[bytes], *findings: pa.Array, window: int
) -> Sequence:
    return list(
        zip(
            *map(
                partial(_remove_repeats, window=window),
                texts,
                *map(each_list, findings),
            )
        )
    )


def _collect_per_document(rows: DataFrame, **exprs: Column) -> DataFrame:
    """Collect each expression's non-null values per document; document length bounds each list."""
    aggregations = (F.collect_list(expr).alias(name) for name, expr in exprs.items())
    distinct_rows = rows.repartition(*DOCUMENT_KEY).distinct()
    return distinct_rows.groupBy(*DOCUMENT_KEY).agg(*aggregations)


def _shared_seeds(keyed_docs: DataFrame, window: int, anchor: int) -> DataFrame:
    """Return, per document, the ``starts`` and ``ends`` of seeds whose anchor is repeated. The
    ``_UNRESOLVED_SEED_FIELDS`` columns list those whose anchor has differing extensions.
    """
    extract_fn = partial(_extract_seeds, window=window, anchor=anchor)
    with ScratchFolder(keyed_docs.sparkSession, "seeds") as scratch:
        doc_seeds = keyed_docs.select(
            *DOCUMENT_KEY,
            map_text_batches(extract_fn, _SEEDS_SCHEMA, "text")["seeds"].alias("seeds"),
        )
        seeds = scratch.staged(doc_seeds.select(*DOCUMENT_KEY, F.inline("seeds")))
        diverges = (F.min("extension") != F.max("extension")).alias("diverges")
        anchor_stats = seeds.groupBy("anchor").agg(
            F.count("*").alias("weight"), diverges
        )
        occurrences = seeds.drop("extension")
        repeated_anchors = anchor_stats.filter("weight > 1")
        shared_seeds = salted_join(
            occurrences, repeated_anchors, ["anchor"], ["id", "start"], scratch
        ).drop("weight")
        unresolved_exprs = {
            name: F.when(F.col("diverges"), F.col(field))
            for name, field in _UNRESOLVED_SEED_FIELDS.items()
        }
        exprs = {"starts": F.col("start"), "ends": F.col("end")} | unresolved_exprs
        return checkpoint_rows(_collect_per_document(shared_seeds, **exprs))


def _unmatched_windows(
    documents: DataFrame, seeds: DataFrame, window: int, id_column: str, text: str
) -> DataFrame:
    """Return, per document, the starts of unique windows in unresolved seeds, as ``alone``."""
    unresolved_seeds = seeds.filter(F.size("open_anchors") > 0).select(
        *DOCUMENT_KEY, *_UNRESOLVED_SEED_FIELDS
    )
    joined, attrs_column = join_document_attributes(
        documents, unresolved_seeds.hint("merge"), id_column, text, "inner"
    )
    seed_cols = (F.col(attrs_column)[name] for name in _UNRESOLVED_SEED_FIELDS)
    extended = map_text_batches(
        partial(_extend_seeds, window=window), _EXTENSIONS_SCHEMA, text, *seed_cols
    )
    key_cols = (F.col(attrs_column)[name].alias(name) for name in DOCUMENT_KEY)
    doc_extensions = joined.select(
        *key_cols, extended["extensions"].alias("extensions")
    )
    extensions = doc_extensions.select(*DOCUMENT_KEY, F.inline("extensions"))
    # For a single-row group, min() returns that row's location, which avoids a join back.
    location_aggs = (F.min(name).alias(name) for name in (*DOCUMENT_KEY, "start"))
    extension_counts = extensions.groupBy("anchor", "extension").agg(
        F.count("*").alias("places"), *location_aggs
    )
    unique_windows = extension_counts.filter("places = 1").select(
        *DOCUMENT_KEY, "start"
    )
    return _collect_per_document(unique_windows, alone=F.col("start"))


def remove_repeats(
    documents: DataFrame,
    min_words: int = 35,
    anchor_words: int = 12,
    *,
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Remove repeated passages, adding ``n_words``, ``n_removed``, ``repeats`` and ``kept_text``.

    Words are split on ASCII whitespace and compared without normalization. A word is removed if it
    is part of ``min_words`` consecutive words that also occur elsewhere, in any document. Every
    occurrence is removed, including the first. ``repeats`` holds the maximal removed spans as
    zero-based, end-exclusive word ranges, and ``kept_text`` joins the remaining words with single
    spaces. ``anchor_words`` only affects performance.

    A null or empty text has no words and an empty ``kept_text``. Each row is a separate document,
    so duplicate rows count as repeats of each other. IDs may be duplicated or null.
    """
    if min(min_words, anchor_words) < 1:
        raise InputError("Repeats and anchors need at least one word")
    keyed_docs = documents.select(
        *document_key(id_column, text), quoted_col(text).alias("text")
    )
    seeds = _shared_seeds(keyed_docs, min_words, min(anchor_words, min_words))
    unmatched = _unmatched_windows(documents, seeds, min_words, id_column, text)
    findings = seeds.drop(*_UNRESOLVED_SEED_FIELDS).join(
        unmatched.hint("merge"), list(DOCUMENT_KEY), "left"
    )

    joined, attrs_column = join_document_attributes(
        documents, findings.hint("merge"), id_column, text
    )
    position_cols = (F.col(attrs_column)[name] for name in ("starts", "ends", "alone"))
    result = map_text_batches(
        partial(_remove_repeats_batch, window=min_words),
        _RESULT_SCHEMA,
        text,
        *position_cols,
    )
    return with_fields(joined, result).drop(attrs_column)
