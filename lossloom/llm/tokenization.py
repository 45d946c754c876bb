"""SentencePiece encoding via a lookup table of distinct chunks, and decoding.

Each distinct chunk (a word with its boundary marker) is segmented once, and its token ids are
joined back by position. The most frequent chunks are broadcast, up to a size limit, so hot keys are
never shuffled. The remaining occurrences are repartitioned by chunk, encoded and joined back to
their documents. For that join, a document is shuffled in a packed short form with one character per
chunk, a third of the size of its text.
"""

import sys
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lossloom.llm.arrays import (
    element_indices,
    to_list_array,
    lengths_to_offsets,
    to_struct_array,
)
from lossloom.llm.frames import (
    DOCUMENT_KEY,
    bounded_slices,
    document_key,
    quoted_col,
    map_text_batches,
    unique_column_name,
    with_fields,
)
from lossloom.llm.piece_model import loaded
from lossloom.llm.shipping import ship_library
from lossloom.workspace import ScratchFolder, dropping_shuffles, staged

TABLE_BYTES = 32 << 20
_BATCH_BYTES = 4 << 20
_BATCH_IDS = 1 << 20


def _broadcast_model(spark: SparkSession, model_path: str) -> Broadcast:
    """Validate the serialized model on the driver, then broadcast it to the executors."""
    ship_library(spark)
    serialized = Path(model_path).read_bytes()
    loaded(serialized)
    return spark.sparkContext.broadcast(serialized)


def _id_type(model_bc: Broadcast) -> tuple[str, pa.DataType]:
    """Return the narrowest Spark and Arrow types that can hold the model's token ids."""
    return (
        ("short", pa.int16())
        if len(loaded(model_bc.value)) <= 1 << 15
        else ("int", pa.int32())
    )


def _encode_chunks(model_bc: Broadcast) -> Column:
    """Encode each row's ``chunk`` as ``ids``, segmenting each distinct chunk once per batch."""
    spark_type, arrow_type = _id_type(model_bc)

    def segment(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for chunks in map(pc.dictionary_encode, batches):
            ids = loaded(model_bc.value).segment(chunks.dictionary)
            yield ids.cast(pa.list_(arrow_type)).take(chunks.indices)

    return (
        F.arrow_udf(segment, f"array<{spark_type}>")
        .asNondeterministic()("chunk")
        .alias("ids")
    )


@dataclass(frozen=True)
class _FrequentChunks:
    """The broadcast part of the lookup table, most frequent first. A chunk's *code* is its 1-based
    row number; code 0 marks a chunk that is not in the table."""

    chunks: pa.Array
    ids: pa.ListArray

    def codes(self, chunks: pa.DictionaryArray) -> np.ndarray:
        # This argument order makes Arrow build its hash table on the small side, the batch.
        positions = pc.index_in(self.chunks, chunks.dictionary).fill_null(-1).to_numpy()
        rows = np.flatnonzero(positions >= 0)
        codes = np.zeros(len(chunks.dictionary), np.int32)
        codes[positions[rows]] = rows + 1
        return codes[chunks.indices.to_numpy()]

    def text_ids(
        self,
        codes: np.ndarray,
        offsets: np.ndarray,
        rare_chunks: pa.ListArray | None = None,
    ) -> pa.ListArray:
        """Return token ids for the texts starting at ``offsets``, merging in ``rare_chunks``."""
        rows, ids = codes - 1, self.ids
        if rare_chunks is not None:
            text_idx, _ = element_indices(
                rare_chunks.value_lengths().fill_null(0).to_numpy()
            )
            positions, rare_ids = rare_chunks.flatten().flatten()
            rows[offsets[text_idx] + positions.to_numpy()] = len(ids) + np.arange(
                len(positions)
            )
            ids = pa.concat_arrays([ids, rare_ids.cast(ids.type)])
        ordered_ids = ids.take(rows)
        counts = np.diff(
            lengths_to_offsets(ordered_ids.value_lengths().to_numpy())[offsets]
        )
        return to_list_array(counts, ordered_ids.flatten())


def _frequent_chunks(
    documents: DataFrame, model_bc: Broadcast, text: str, table_bytes: int
) -> tuple[_FrequentChunks, bool]:
    """Return the top chunks by frequency per byte within ``table_bytes``, and whether all fit."""

    def count_chunks(texts: list[bytes]) -> Sequence:
        chunks, _ = loaded(model_bc.value).chunks(texts)
        records = to_struct_array(
            chunk=chunks.dictionary, uses=np.bincount(chunks.indices.to_numpy())
        )
        return [to_list_array([len(records)] + [0] * (len(texts) - 1), records)]

    schema = "chunks array<struct<chunk: string, uses: long>>"
    batch_counts = map_text_batches(
        count_chunks, schema, text, batch_bytes=_BATCH_BYTES
    )["chunks"]
    chunks = documents.select(batch_counts.alias("chunks")).select(F.inline("chunks"))
    # Size bound: a chunk stores its bytes, at most one token id per byte, and two offsets.
    entry_bytes = (1 + _id_type(model_bc)[1].byte_width) * F.octet_length("chunk").cast(
        "long"
    ) + 8
    # Bucket chunks into fewer than 400 tiers, then keep the highest tiers that fit.
    tier = F.floor(4 * F.log2(F.col("uses") / entry_bytes))
    with ScratchFolder(documents.sparkSession, "chunk-table") as scratch:
        chunk_counts = scratch.staged(
            chunks.groupBy("chunk").agg(F.sum("uses").alias("uses"))
        )
        tiers = chunk_counts.groupBy(tier.alias("tier")).agg(
            F.sum(entry_bytes).alias("bytes")
        )
        tier_sizes = sorted(tiers.collect(), reverse=True)
        cum_bytes = np.cumsum([row.bytes for row in tier_sizes])
        top_tiers = [
            row.tier
            for row, total in zip(tier_sizes, cum_bytes)
            if total <= table_bytes
        ]
        top_chunks = chunk_counts.filter(tier.isin(top_tiers)).orderBy(
            F.desc("uses"), "chunk"
        )
        # Each code must fit in a single Unicode character of the short form.
        table = top_chunks.select("chunk", _encode_chunks(model_bc)).toArrow()[
            : sys.maxunicode
        ]
        frequent_chunks = _FrequentChunks(
            *(column.combine_chunks() for column in table.columns)
        )
        return frequent_chunks, len(table) == chunk_counts.count()


def _rare_chunks(
    keyed_documents: DataFrame, model_bc: Broadcast, table_bc: Broadcast
) -> DataFrame:
    """Collect the ``place`` and ``ids`` of each document's non-broadcast chunks into ``rare``."""

    def find_rare_chunks(texts: list[bytes]) -> Sequence:
        chunks, offsets = loaded(model_bc.value).chunks(texts)
        positions = np.flatnonzero(table_bc.value.codes(chunks) == 0)
        counts = np.diff(np.searchsorted(positions, offsets))
        text_positions = positions - np.repeat(offsets[:-1], counts)
        records = to_struct_array(
            place=text_positions, chunk=chunks.take(positions).dictionary_decode()
        )
        return [to_list_array(counts, records)]

    schema = "rare array<struct<place: int, chunk: string>>"
    rare_col = map_text_batches(
        find_rare_chunks, schema, "text", batch_bytes=_BATCH_BYTES
    )["rare"].alias("rare")
    occurrences = keyed_documents.select(*DOCUMENT_KEY, rare_col).select(
        *DOCUMENT_KEY, F.inline("rare")
    )
    by_chunk = occurrences.repartition("chunk").sortWithinPartitions("chunk")
    encoded = by_chunk.select(
        *DOCUMENT_KEY, "place", _encode_chunks(model_bc)
    ).repartition(*DOCUMENT_KEY)
    rare_agg = F.collect_set(F.struct("place", "ids")).alias("rare")
    with dropping_shuffles(keyed_documents.sparkSession):
        return staged(encoded.groupBy(*DOCUMENT_KEY).agg(rare_agg), "rare-chunks")


def _pack_codes(codes: np.ndarray) -> bytes:
    """Pack codes as UTF-8 characters, so the most frequent chunks take the fewest bytes."""
    characters = codes.astype("<i4").tobytes().decode("utf-32-le", "surrogatepass")
    return characters.encode("utf-8", "surrogatepass")


def _unpack_codes(short_forms: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Unpack short forms into a flat array of codes and the offset of each text."""
    texts = [packed.decode("utf-8", "surrogatepass") for packed in short_forms]
    codes = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), "<i4")
    return codes, lengths_to_offsets([len(text) for text in texts])


def encode(
    documents: DataFrame,
    model_path: str,
    *,
    id_column: str = "doc_id",
    text: str = "text",
    with_decoded: bool = False,
    table_bytes: int = TABLE_BYTES,
) -> DataFrame:
    """Add ``ids`` and ``n_tokens``, matching SentencePiece without BOS/EOS tokens or sampling.

    ``with_decoded`` also adds ``decoded``, as ``decode`` would, in the same pass. ``table_bytes``
    limits the broadcast part of the lookup table and only affects performance; if the whole table
    fits, no document is shuffled. Otherwise every column used downstream is shuffled, so drop the
    text from the result if you can. The model file is read on the driver; a model whose pieces can
    span words is rejected.

    Null or empty text yields no tokens. Duplicate rows and duplicate or null ids are allowed.
    """
    spark = documents.sparkSession
    model_bc = _broadcast_model(spark, model_path)
    table, is_complete = _frequent_chunks(documents, model_bc, text, table_bytes)
    table_bc = spark.sparkContext.broadcast(table)
    schema = "ids array<int>, n_tokens long" + (
        ", decoded string" if with_decoded else ""
    )

    def lookup_codes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        chunks, offsets = loaded(model_bc.value).chunks(texts)
        return table_bc.value.codes(chunks), offsets

    def pack_texts(texts: list[bytes]) -> Sequence:
        codes, offsets = lookup_codes(texts)
        return [list(map(_pack_codes, np.split(codes, offsets[1:-1])))]

    def encode_batch(
        texts: list[bytes], rare_chunks: pa.ListArray | None = None
    ) -> Sequence:
        ids = table_bc.value.text_ids(
            *(lookup_codes if is_complete else _unpack_codes)(texts), rare_chunks
        )
        decoded = [loaded(model_bc.value).decode(ids)] if with_decoded else []
        return ids, ids.value_lengths(), *decoded

    if is_complete:
        return with_fields(
            documents,
            map_text_batches(encode_batch, schema, text, batch_bytes=_BATCH_BYTES),
        )

    key_columns = document_key(id_column, text)
    rare_df = _rare_chunks(
        documents.select(*key_columns, quoted_col(text).alias("text")),
        model_bc,
        table_bc,
    )
    join_key, packed_col, rare_col = (
        unique_column_name(documents, name) for name in ("key", "short_form", "facts")
    )
    packed = map_text_batches(
        pack_texts, "form binary", text, batch_bytes=_BATCH_BYTES
    )["form"]
    lookup = rare_df.select(
        F.struct(*DOCUMENT_KEY).alias(join_key), F.col("rare").alias(rare_col)
    )
    packed_df = documents.withColumns(
        {join_key: F.struct(*key_columns), packed_col: packed}
    )
    joined = packed_df.join(lookup.hint("merge"), join_key, "left")
    result = map_text_batches(encode_batch, schema, packed_col, F.col(rare_col))
    return with_fields(joined, result).drop(join_key, packed_col, rare_col)


def decode(rows: DataFrame, model_path: str, *, ids: str = "ids") -> DataFrame:
    """Add ``decoded``, the text SentencePiece produces for each list of token ids.

    An empty list decodes to an empty string. A list that is null, or contains a null or an
    out-of-vocabulary id, decodes to null.
    """
    model_bc = _broadcast_model(rows.sparkSession, model_path)

    @F.arrow_udf("string")
    def decode_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for id_lists in bounded_slices(batch, batch.value_lengths(), _BATCH_IDS):
                yield pa.array(loaded(model_bc.value).decode(id_lists), pa.string())

    max_id = len(loaded(model_bc.value)) - 1
    is_valid = F.forall(quoted_col(ids), lambda token_id: token_id.between(0, max_id))
    return rows.withColumn(
        "decoded", decode_ids(F.when(is_valid, quoted_col(ids).cast("array<int>")))
    )
