"""Find and remove benchmark passages by streaming documents through a suffix automaton."""

import json
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, field
from functools import reduce
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from lossloom.errors import InputError
from lossloom.functions.columns import sum_or_zero
from lossloom.llm.arrays import ranges_to_mask, mix64, mask_to_ranges
from lossloom.llm.frames import (
    DOCUMENT_KEY,
    document_key,
    quoted_col,
    map_text_batches,
    text_or_empty,
    unique_column_name,
    join_document_attributes,
    with_fields,
)
from lossloom.llm.suffix_automaton import SuffixAutomaton
from lossloom.llm.window_filter import WindowFilter
from lossloom.llm.words import PUNCTUATION, Words
from lossloom.operators.joins import with_join_hint
from lossloom.operators.ranking import add_running_totals
from lossloom.workspace import ScratchFolder, checkpoint_rows

_FINDINGS_SCHEMA = (
    "n_words long, n_hit long, longest_match int, spans array<struct<start: int, end: int>>, "
    "item_ids array<string>, contaminated boolean, clean_text string"
)
_HITS_SCHEMA = "struct<start: array<int>, end: array<int>, item_ids: array<string>, longest_match: int>"
_FILTER_SLOTS = 1 << 22
AUTOMATA_PER_SCAN = 32


@dataclass(frozen=True)
class ContaminationThresholds:
    """Thresholds for detecting and removing benchmark matches.

    A document is contaminated if at least ``coverage_percent`` of its words match, and all its
    matched spans are removed. Otherwise, only spans of at least ``span_words`` words are removed.
    """

    window_words: int = 13
    span_words: int = 13
    coverage_percent: int = 5


@dataclass
class _Hits:
    spans: list[tuple[int, int]] = field(default_factory=list)
    items: set[str | None] = field(default_factory=set)
    longest: int = 0

    def add(
        self, spans: Iterable[tuple[int, int]], item_ids: Iterable, match_length: int
    ) -> None:
        self.spans += spans
        self.items.update(item_ids)
        self.longest = max(self.longest, match_length)


def _slots(hashes: np.ndarray) -> np.ndarray:
    return (hashes & (_FILTER_SLOTS - 1)).view(np.int64)


def _pair_slots(words: Words) -> np.ndarray:
    return _slots(mix64(words.hashes[:-1]) + words.hashes[1:])


class _Matcher:
    """A suffix automaton with a bigram prefilter that skips segments that cannot match."""

    def __init__(self, items: Sequence[Row], window: int):
        words = Words([item.text.encode() for item in items], PUNCTUATION, lower=True)
        item_tokens = map(
            words.spelled, map(slice, words.offsets[:-1], words.offsets[1:])
        )
        self._automaton = SuffixAutomaton(
            list(zip((item.id for item in items), item_tokens)), window
        )
        self._shortest = words.counts[words.counts > 1].min(initial=window)
        self._known = np.zeros(_FILTER_SLOTS, bool)
        self._known[_pair_slots(words)] = True
        self._one_word_items = words.hashes[words.offsets[:-1][words.counts == 1]]

    def _stretches(self, words: Words) -> Iterator[tuple[int, int, int]]:
        """Return candidate segments. A match cannot span a bigram that occurs in no item."""
        is_boundary = np.ones(len(words) + 1, bool)
        is_boundary[1:-1] = ~self._known[_pair_slots(words)]
        is_boundary[words.offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        starts, ends = boundaries[:-1], boundaries[1:]
        may_match = ends - starts >= self._shortest
        may_match |= np.logical_or.reduceat(
            np.isin(words.hashes, self._one_word_items), starts
        )
        starts, ends = starts[may_match], ends[may_match]
        row_indices = np.searchsorted(words.offsets, starts, "right") - 1
        return zip(row_indices.tolist(), starts.tolist(), ends.tolist())

    def add_hits(self, words: Words, hits_by_row: defaultdict[int, _Hits]) -> None:
        for row, segment_start, segment_end in self._stretches(words):
            offset = segment_start - int(words.offsets[row])
            segment = words.spelled(slice(segment_start, segment_end))
            for start, end, match_length, item_ids in self._automaton.occurrences(
                segment
            ):
                hits_by_row[row].add(
                    [(offset + start, offset + end)], item_ids, match_length
                )


def _evaluate_contamination(
    text: bytes,
    words: Words,
    row: int,
    hits: _Hits | None,
    limits: ContaminationThresholds,
) -> tuple:
    n_words = int(words.counts[row])
    if hits is None:
        return n_words, 0, 0, [], [], False, None
    spans = mask_to_ranges(ranges_to_mask(n_words, *np.array(hits.spans).T))
    lengths = spans[:, 1] - spans[:, 0]
    n_hit = int(lengths.sum())
    contaminated = 100 * n_hit >= limits.coverage_percent * n_words

    removal_spans = (
        spans[contaminated | (lengths >= limits.span_words)] + words.offsets[row]
    )
    removal_starts = words.starts[removal_spans[:, 0]] - words.text_starts[row]
    removal_ends = words.ends[removal_spans[:, 1] - 1] - words.text_starts[row]
    clean_text = b"".join(
        text[start:end]
        for start, end in zip([0, *removal_ends], [*removal_starts, None])
    )
    item_ids = sorted(hits.items - {None})
    return (
        n_words,
        n_hit,
        hits.longest,
        list(map(tuple, spans.tolist())),
        item_ids,
        contaminated,
        clean_text,
    )


def _match_shard(
    items: DataFrame, text: str, prior_hits: Column, limits: ContaminationThresholds
) -> Column:
    """Match one benchmark shard and merge the results with the JSON-encoded ``prior_hits``."""
    sc = items.sparkSession.sparkContext
    matcher = sc.broadcast(_Matcher(items.collect(), limits.window_words))

    def scan_batch(texts: list[bytes], prior_hits_json: pa.Array) -> Sequence:
        words = Words(texts, PUNCTUATION, lower=True)
        hits_by_row = defaultdict(_Hits)
        for row, hits_json in enumerate(prior_hits_json.to_pylist()):
            for shard_hits in json.loads(hits_json or "[]"):
                spans = zip(shard_hits["start"], shard_hits["end"])
                hits_by_row[row].add(
                    spans, shard_hits["item_ids"], shard_hits["longest_match"]
                )
        matcher.value.add_hits(words, hits_by_row)
        results = (
            _evaluate_contamination(doc_text, words, row, hits_by_row.get(row), limits)
            for row, doc_text in enumerate(texts)
        )
        return list(zip(*results))

    return map_text_batches(scan_batch, _FINDINGS_SCHEMA, text, prior_hits)


def _filter_candidates(
    keyed_df: DataFrame, shards: Sequence[DataFrame], shard_bytes: int, window: int
):
    """Return the rows that may contain a window from any shard, using a single scan."""
    # Prose has about one window per six bytes, so a filter half its size has three bytes per window.
    window_filter = WindowFilter(window, len(shards) * shard_bytes // 2 + 1)
    for shard in shards:
        window_filter.add([item.text.encode() for item in shard.collect()])
    broadcast_filter = keyed_df.sparkSession.sparkContext.broadcast(window_filter)
    filter_result = map_text_batches(
        lambda texts: [broadcast_filter.value.may_hit(texts)], "may_hit boolean", "text"
    )
    return with_fields(keyed_df, filter_result).filter("may_hit").drop("may_hit")


def _collect_shard_hits(
    keyed_df: DataFrame,
    shards: Sequence[DataFrame],
    shard_bytes: int,
    limits: ContaminationThresholds,
) -> DataFrame:
    """Return a JSON list of per-shard ``hits`` for each document that matches any shard."""

    def find_hits(candidates: DataFrame, shard: DataFrame) -> DataFrame:
        findings = _match_shard(shard, "text", F.lit(""), limits).alias("it")
        matched_df = candidates.select(*DOCUMENT_KEY, findings).filter("it.n_hit > 0")
        hits = F.struct(
            "it.spans.start", "it.spans.end", "it.item_ids", "it.longest_match"
        )
        return matched_df.select(*DOCUMENT_KEY, hits.cast(_HITS_SCHEMA).alias("hits"))

    with ScratchFolder(keyed_df.sparkSession, "benchmark-hits") as scratch:
        hit_dfs = []
        for shard_batch in batched(shards, AUTOMATA_PER_SCAN):
            candidates = scratch.staged(
                _filter_candidates(
                    keyed_df, shard_batch, shard_bytes, limits.window_words
                )
            )
            hit_dfs += [
                scratch.staged(find_hits(candidates, shard)) for shard in shard_batch
            ]
        hits_json = F.to_json(F.collect_set("hits")).alias("hits")
        return with_join_hint(
            reduce(DataFrame.union, hit_dfs).groupBy(*DOCUMENT_KEY).agg(hits_json)
        )


def _split_into_shards(items: DataFrame, shard_bytes: int) -> list[DataFrame]:
    """Split the items into shards of at most ``shard_bytes`` of text plus one item."""
    item_bytes = F.octet_length("text") + 1
    if items.agg(sum_or_zero(item_bytes)).first()[0] <= shard_bytes:
        return [items]
    running_totals = add_running_totals(
        items, [], ["text", "id"], {"bytes": item_bytes}
    )
    shard_col = F.floor(F.col("running_bytes") / shard_bytes).alias("shard")
    sharded_df = checkpoint_rows(running_totals.select("id", "text", shard_col))
    shard_ids = sorted(
        row.shard for row in sharded_df.select("shard").distinct().collect()
    )
    return [sharded_df.filter(F.col("shard") == shard_id) for shard_id in shard_ids]


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    limits: ContaminationThresholds = ContaminationThresholds(),
    *,
    id_column: str = "doc_id",
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    automaton_bytes: int = 2 << 20,
) -> DataFrame:
    """Add benchmark overlap metrics and decontaminated text to each document.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lower-cased. A
    window is ``limits.window_words`` consecutive words of an item, or the whole item if shorter.
    Every word in an occurrence of a window is a hit. The added columns are ``n_words``, ``n_hit``,
    ``longest_match`` (in words; 0 without a hit), ``spans`` (maximal runs of hits, zero-based, end
    exclusive), ``item_ids`` (distinct, sorted strings), ``contaminated`` and ``clean_text``.

    One automaton indexes ``automaton_bytes`` of item text, uses about 80 times that much memory,
    and needs no shuffle. A larger benchmark takes one extra scan per ``AUTOMATA_PER_SCAN``
    automata, using a Bloom filter half the size of their text. Those automata process only the
    documents that pass the filter.

    Null or empty text has no words and is returned unchanged. Rows are evaluated independently, so
    ids and duplicate rows do not affect the result. Items without words match nothing, items with
    a null id match but are not listed, and an empty benchmark leaves all documents clean.
    """
    if limits.window_words < 1:
        raise InputError("A window needs at least one word")
    item_id_col = quoted_col(item_id).cast("string").alias("id")
    items = benchmark.select(
        item_id_col, text_or_empty(item_text).alias("text")
    ).distinct()

    *prior_shards, last_shard = _split_into_shards(items, automaton_bytes)
    df = documents
    struct_name = unique_column_name(documents, "findings")
    prior_hits = F.lit("")
    if prior_shards:
        keyed_df = documents.select(
            *document_key(id_column, text), text_or_empty(text).alias("text")
        )
        hits = _collect_shard_hits(keyed_df, prior_shards, automaton_bytes, limits)
        df, struct_name = join_document_attributes(documents, hits, id_column, text)
        prior_hits = F.col(struct_name)["hits"]
    df = df.withColumn(struct_name, _match_shard(last_shard, text, prior_hits, limits))
    clean_text = F.coalesce(F.col(struct_name)["clean_text"], quoted_col(text))
    return with_fields(df, F.col(struct_name).withField("clean_text", clean_text)).drop(
        struct_name
    )
