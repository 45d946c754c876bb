"""Remove boilerplate lines that appear in many documents.

Spark computes the document frequency of each distinct line hash. Frequent hashes are partitioned
into shards, each a minimal perfect hash with fingerprint and count arrays, at about 12.5 bytes per
line. Lines are looked up in these arrays by hash, so line text is never shuffled or joined.
"""

import math
from collections.abc import Sequence
from dataclasses import fields
from itertools import compress

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lossloom.errors import InputError
from lossloom.functions.columns import sum_or_zero
from lossloom.llm.arrays import (
    each_list,
    element_indices,
    to_list_array,
    lengths_to_offsets,
    to_struct_array,
)
from lossloom.llm.frames import (
    DOCUMENT_KEY,
    document_key,
    quoted_col,
    map_text_batches,
    shuffle_partitions,
    unique_column_name,
    join_document_attributes,
    with_fields,
)
from lossloom.llm.perfect_hash import CountTable
from lossloom.operators.joins import with_join_hint
from lossloom.workspace import ScratchFolder, checkpoint_rows

SHARD_LINES = 1 << 20
BROADCAST_BYTES = 64 << 20
PROBES_PER_TASK = 1 << 21
_MIN_SHARD_LINES = 256
_ARRAY_FIELDS = [field.name for field in fields(CountTable)]
_SHARD_SCHEMA = (
    "shard long, level_bits array<long>, bitmap array<long>, fingerprints array<long>, "
    "counts array<int>"
)
_RESULT_SCHEMA = "n_lines long, n_dropped long, kept_text string"


def _line_keys(text: bytes) -> list[bytes]:
    return [line.strip() for line in text.lower().split(b"\n")]


def _hash_keys(keys_by_text: Sequence) -> tuple[np.ndarray, np.ndarray]:
    """Return the key count per text and the 128-bit hash of every key as a pair of int64 values."""
    digests = b"".join(
        xxhash.xxh3_128_digest(key) for keys in keys_by_text for key in keys
    )
    counts = np.array([len(keys) for keys in keys_by_text])
    return counts, np.frombuffer(digests, "<i8").reshape(-1, 2)


def _line_hashes(
    documents: DataFrame, text: str, key_columns: Sequence[Column], distinct: bool
):
    """Explode documents into one row per line, with its hash (``high``, ``low``) and ``line`` index.

    If ``distinct`` is set, emit one row per distinct non-empty key in each document instead.
    """

    def hash_batch(texts: list[bytes]) -> Sequence:
        keys = [
            set(_line_keys(doc)) - {b""} if distinct else _line_keys(doc)
            for doc in texts
        ]
        counts, hashes = _hash_keys(keys)
        lines = to_struct_array(
            high=hashes[:, 0], low=hashes[:, 1], line=element_indices(counts)[1]
        )
        return [to_list_array(counts, lines)]

    result = map_text_batches(
        hash_batch, "lines array<struct<high: long, low: long, line: int>>", text
    )
    hashed = documents.select(*key_columns, result["lines"].alias("lines"))
    return hashed.select("*", F.inline("lines")).drop("lines")


def _hash_pairs(rows: pa.Table) -> np.ndarray:
    return np.column_stack([rows["high"].to_numpy(), rows["low"].to_numpy()])


def _build_shard(rows: pa.Table) -> pa.Table:
    table = CountTable.build(_hash_pairs(rows), rows["count"].to_numpy())
    arrays = {name: getattr(table, name) for name in _ARRAY_FIELDS}
    list_columns = {
        name: to_list_array([len(array)], array) for name, array in arrays.items()
    }
    return pa.table({"shard": rows["shard"][:1]} | list_columns)


def _load_count_tables(shards: pa.Table) -> dict[int, CountTable]:
    tables = map(CountTable, *(each_list(shards[name]) for name in _ARRAY_FIELDS))
    return dict(zip(shards["shard"].to_pylist(), tables))


def build_line_index(
    documents: DataFrame, min_documents: int = 2, *, text: str = "text"
) -> DataFrame:
    """Build a document frequency index of the line keys found in at least ``min_documents`` rows.

    The index has one row per shard. It can be saved as Parquet and reused with a higher threshold
    or on other documents.
    """
    spark = documents.sparkSession
    doc_counts = (
        _line_hashes(documents, text, [], distinct=True).groupBy("high", "low").count()
    )
    with ScratchFolder(spark, "line-index") as scratch:
        frequent = scratch.staged(doc_counts.filter(F.col("count") >= min_documents))
        num_lines = frequent.count()
        parallelism = min(
            shuffle_partitions(spark), math.isqrt(num_lines // _MIN_SHARD_LINES)
        )
        num_shards = max(1, parallelism, math.ceil(num_lines / SHARD_LINES))
        by_shard = frequent.withColumn("shard", F.pmod("high", num_shards)).groupBy(
            "shard"
        )
        index = by_shard.applyInArrow(_build_shard, _SHARD_SCHEMA).withColumn(
            "shards", F.lit(num_shards)
        )
        return checkpoint_rows(index)


def _drop_lines(texts: list[bytes], dropped: Sequence[np.ndarray]) -> Sequence:
    """Drop the lines at the given indices and return the result columns. Unchanged texts are null."""

    def remove_lines(text: bytes, indices: np.ndarray) -> bytes:
        lines = text.split(b"\n")
        keep_mask = np.ones(len(lines), bool)
        keep_mask[indices] = False
        return b"\n".join(compress(lines, keep_mask.tolist()))

    return (
        [text.count(b"\n") + 1 for text in texts],
        [len(indices) for indices in dropped],
        [
            remove_lines(text, indices) if len(indices) else None
            for text, indices in zip(texts, dropped)
        ],
    )


def _probe_broadcast(
    index: DataFrame, num_shards: int, min_documents: int, text: str
) -> Column:
    broadcast_tables = index.sparkSession.sparkContext.broadcast(
        _load_count_tables(index.toArrow())
    )

    def probe_batch(texts: list[bytes]) -> Sequence:
        counts, hashes = _hash_keys([_line_keys(doc) for doc in texts])
        shard_ids = hashes[:, 0] % num_shards
        is_common = np.zeros(len(hashes), bool)
        for shard, table in broadcast_tables.value.items():
            indices = np.flatnonzero(shard_ids == shard)
            is_common[indices] = table.counts_of(hashes[indices]) >= min_documents
        drop_masks = np.split(is_common, lengths_to_offsets(counts)[1:-1])
        return _drop_lines(texts, [np.flatnonzero(mask) for mask in drop_masks])

    return map_text_batches(probe_batch, _RESULT_SCHEMA, text, batch_bytes=4 << 20)


def _probe_shuffled(
    index: DataFrame, num_shards: int, min_documents: int, probes: DataFrame
):
    """Shuffle line hashes to their shards to find the indices of each document's common ``lines``.

    Probes are salted and each shard is replicated according to its probe count, so a hot key is
    spread across many tasks.
    """
    sharded = probes.withColumn("shard", F.pmod("high", num_shards))
    num_tasks = F.ceil(F.count("*") / PROBES_PER_TASK).alias("tasks")
    task_counts = F.broadcast(checkpoint_rows(sharded.groupBy("shard").agg(num_tasks)))
    salt = F.pmod(F.xxhash64(*DOCUMENT_KEY, "line"), "tasks")
    all_salts = F.explode(F.sequence(F.lit(0), F.col("tasks") - 1))
    probe_groups = (
        sharded.join(task_counts, "shard")
        .withColumn("task", salt)
        .groupBy("shard", "task")
    )
    index_groups = (
        index.join(task_counts, "shard")
        .withColumn("task", all_salts)
        .groupBy("shard", "task")
    )
    key_columns = [*DOCUMENT_KEY, "line"]

    def probe_shard(rows: pa.Table, shard: pa.Table) -> pa.Table:
        is_common = np.zeros(len(rows), bool)
        for table in _load_count_tables(shard).values():
            is_common = table.counts_of(_hash_pairs(rows)) >= min_documents
        return rows.select(key_columns).filter(is_common)

    matches = probe_groups.cogroup(index_groups).applyInArrow(
        probe_shard, probes.select(key_columns).schema
    )
    return matches.groupBy(*DOCUMENT_KEY).agg(F.collect_set("line").alias("lines"))


def drop_common_lines(
    documents: DataFrame,
    min_documents: int = 10,
    index: DataFrame | None = None,
    *,
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Add ``n_lines``, ``n_dropped`` and ``kept_text`` (the text with common lines removed).

    Text is split on line feeds. Each line is normalised to a key by trimming ASCII whitespace and
    lowercasing A to Z. A line is dropped if its key is non-empty and appears in at least
    ``min_documents`` rows. Counts come from ``index``, which is built from ``documents`` by default.

    An index of up to ``BROADCAST_BYTES`` is broadcast. For a larger one, the line hashes are
    shuffled to the shards instead. Both strategies give the same result.

    A null or empty text counts as one empty line and is left unchanged. Every row counts as a
    document, including duplicates. Ids may be duplicated or null.
    """
    if not 1 <= min_documents < 2**31:
        raise InputError("The number of documents must be from 1 to 2**31 - 1")
    if index is None:
        index = build_line_index(documents, min_documents, text=text)
    shard_bytes = 12 * F.size("counts").cast("long") + 8 * F.size("bitmap")
    index_bytes, num_shards = index.agg(
        sum_or_zero(shard_bytes), F.coalesce(F.max("shards"), F.lit(1))
    ).first()

    if index_bytes <= BROADCAST_BYTES:
        temp_column = unique_column_name(documents, "result")
        rows = documents.withColumn(
            temp_column, _probe_broadcast(index, num_shards, min_documents, text)
        )
    else:
        with ScratchFolder(documents.sparkSession, "line-probes") as scratch:
            probes = _line_hashes(
                documents, text, document_key(id_column, text), distinct=False
            )
            common = _probe_shuffled(
                index, num_shards, min_documents, scratch.staged(probes)
            )
            rows, temp_column = join_document_attributes(
                documents, with_join_hint(common), id_column, text
            )
        result = map_text_batches(
            lambda texts, lines: _drop_lines(texts, each_list(lines)),
            _RESULT_SCHEMA,
            text,
            F.col(temp_column)["lines"],
        )
        rows = rows.withColumn(temp_column, result)
    kept_text = F.coalesce(F.col(temp_column)["kept_text"], quoted_col(text))
    return with_fields(rows, F.col(temp_column).withField("kept_text", kept_text)).drop(
        temp_column
    )
