"""A SentencePiece wrapper that encodes word-level chunks instead of whole texts."""

import re
from collections.abc import Sequence
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from lossloom.errors import InputError
from lossloom.llm.arrays import lengths_to_offsets

WHITESPACE_MARKER = "\N{LOWER ONE EIGHTH BLOCK}"
_INVALID_UTF8_BYTE = b"\xff"

# Concatenated protobuf messages are merged when parsed. Appending this one disables a model's
# normaliser: no character map, no dummy prefix and no whitespace removal.
_WITHOUT_NORMALISER = b"\x1a\x06" + b"\x12\x00" + b"\x18\x00" + b"\x20\x00"


class PieceModel:
    """A tokenizer that encodes text chunk by chunk.

    A chunk is a run of whitespace markers plus the characters up to the next marker. As long as no
    piece spans two chunks, a text's token ids are the concatenation of its chunks' token ids.
    """

    def __init__(self, serialized: bytes):
        self._whole = SentencePieceProcessor(model_proto=serialized)
        self._chunkwise = SentencePieceProcessor(
            model_proto=serialized + _WITHOUT_NORMALISER
        )
        self._pieces = self._whole.id_to_piece(list(range(len(self._whole))))
        multiword_piece = next(
            filter(
                re.compile(f"[^{WHITESPACE_MARKER}]{WHITESPACE_MARKER}").search,
                self._pieces,
            ),
            None,
        )
        if multiword_piece or WHITESPACE_MARKER not in self._pieces:
            raise InputError(
                f"The piece {multiword_piece or '<unk>'!r} can span words in this model"
            )

    def __len__(self) -> int:
        return len(self._pieces)

    def chunks(self, texts: Sequence[bytes]) -> tuple[pa.DictionaryArray, np.ndarray]:
        """Normalise and split the texts, returning the chunks in order and per-text chunk offsets."""
        normalised = [
            self._whole.normalize(text.decode(errors="replace")).encode()
            for text in texts
        ]
        data = b"".join([*normalised, b"\0\0\0"])
        codes, (first, second, third) = (
            np.frombuffer(data, np.uint8),
            WHITESPACE_MARKER.encode(),
        )
        is_start = (
            (codes[:-2] == first) & (codes[1:-1] == second) & (codes[2:] == third)
        )
        is_start[3:] &= ~is_start[:-3]
        text_starts = lengths_to_offsets([len(text) for text in normalised])
        is_start[text_starts] = True
        chunk_starts = np.flatnonzero(is_start).astype(np.int32)
        chunks = pa.StringArray.from_buffers(
            len(chunk_starts) - 1, pa.py_buffer(chunk_starts), pa.py_buffer(data)
        )
        return chunks.dictionary_encode(), np.searchsorted(chunk_starts, text_starts)

    def segment(self, chunks: pa.Array) -> pa.ListArray:
        """Encode each chunk as a list of token ids."""
        ids = (
            self._chunkwise.encode(chunks.to_pylist(), num_threads=1)
            if len(chunks)
            else []
        )
        return pa.array(ids, pa.list_(pa.int32()))

    @cached_property
    def _surfaces(self) -> tuple[pa.Array, list[bytes]]:
        """The surface form of each piece within a text and at the start of a text.

        The leading form is empty for byte and control pieces.
        """
        interior, leading = [], []
        for token_id, piece in enumerate(self._pieces):
            decoded = self._whole.decode([token_id]).encode()
            if self._whole.is_byte(token_id):
                interior.append(bytes.fromhex(piece[3:5]))
                leading.append(b"")
            elif self._whole.is_control(token_id):
                interior.append(_INVALID_UTF8_BYTE)
                leading.append(b"")
            else:
                is_unknown = self._whole.is_unknown(token_id)
                interior.append(
                    decoded
                    if is_unknown
                    else piece.replace(WHITESPACE_MARKER, " ").encode()
                )
                leading.append(decoded)
        return pa.array(interior, pa.binary()), leading

    def decode(self, ids: pa.ListArray) -> list[str | None]:
        """Decode each list of token ids by concatenating the surface forms of its pieces.

        Lists that start with a byte piece or a piece that decodes to nothing, or that contain a
        control id or invalid UTF-8, need special handling and fall back to SentencePiece's decoder.
        """
        interior, leading = self._surfaces
        flat_ids = ids.flatten()
        surfaces = interior.take(flat_ids)
        byte_offsets = np.frombuffer(surfaces.buffers()[1], np.int32)
        data = memoryview(surfaces.buffers()[2] or b"")
        token_ids = flat_ids.to_numpy()
        row_offsets = lengths_to_offsets(
            ids.value_lengths().fill_null(0).to_numpy()
        ).tolist()

        def decode_span(start: int, end: int) -> str:
            if start < end and (head := leading[token_ids[start]]):
                try:
                    return (
                        head + data[byte_offsets[start + 1] : byte_offsets[end]]
                    ).decode()
                except UnicodeDecodeError:
                    pass
            return (
                self._whole.decode(token_ids[start:end].tolist()) if start < end else ""
            )

        rows = zip(ids.is_valid().to_pylist(), row_offsets, row_offsets[1:])
        return [
            decode_span(start, end) if is_valid else None
            for is_valid, start, end in rows
        ]


@lru_cache(maxsize=2)
def loaded(serialized: bytes) -> PieceModel:
    """Load a model from bytes, caching the result per process."""
    return PieceModel(serialized)
