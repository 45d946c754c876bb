"""Vectorized word splitting and hashing for batches of UTF-8 texts."""

from collections.abc import Sequence
from functools import cache, cached_property

import numpy as np

from lossloom.llm.arrays import element_indices, mix64, lengths_to_offsets

# Separator sets: ASCII whitespace, and all non-alphanumeric ASCII characters.
WHITESPACE = b" \t\n\v\f\r"
PUNCTUATION = bytes(code for code in range(128) if not chr(code).isalnum())

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_BASE = 0x9E3779B97F4A7C15
_INVERSE_BASE = pow(_BASE, -1, 1 << 64)


@cache
def _word_byte_mask(separators: bytes) -> bytes:
    return bytes(code not in separators for code in range(256))


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.full(count, base, np.uint64))


class Words:
    """Words indexed across a batch: text ``i`` spans words ``offsets[i]`` to ``offsets[i + 1]``.

    ``starts`` and ``ends`` hold each word's byte offsets in ``data``, and ``text_starts`` holds
    each text's start offset. ``lower`` lowercases ASCII letters only.
    """

    def __init__(
        self,
        texts: Sequence[bytes],
        separators: bytes = WHITESPACE,
        lower: bool = False,
    ):
        # Pad with trailing newlines so every word can be read in 8-byte blocks.
        joined = b"\n".join([b"", *texts, b"\n" * 8])
        self.data = joined.lower() if lower else joined
        in_word = np.frombuffer(joined.translate(_word_byte_mask(separators)), bool)
        boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
        self.starts = boundaries[0::2]
        self.ends = boundaries[1::2]
        self.text_starts = lengths_to_offsets([len(text) + 1 for text in texts]) + 1
        self.offsets = np.searchsorted(self.starts, self.text_starts)
        self.counts = np.diff(self.offsets)

    def __len__(self) -> int:
        return len(self.starts)

    def spelled(self, selection: slice | np.ndarray) -> list[bytes]:
        """Return the selected words as bytes."""
        bounds = zip(self.starts[selection].tolist(), self.ends[selection].tolist())
        return [self.data[start:end] for start, end in bounds]

    def _block_hashes(self, starts: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        """Hash up to eight bytes from each start offset, together with the remaining length."""
        blocks = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        content = blocks[starts] & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
        return mix64(mix64(content) + remaining.view(np.uint64))

    def stem_hashes(self, length: int) -> np.ndarray:
        """Hash the first ``length`` bytes (at most eight) of each word."""
        return self._block_hashes(
            self.starts, np.minimum(self.ends - self.starts, length)
        )

    @cached_property
    def hashes(self) -> np.ndarray:
        """The 64-bit hash of each full word, stable across batches."""
        lengths = self.ends - self.starts
        hashes = self._block_hashes(self.starts, lengths)
        long_words = np.flatnonzero(lengths > 8)
        extra_blocks = (lengths[long_words] - 1) // 8
        long_word_idx, block_idx = element_indices(extra_blocks)
        word_idx = long_words[long_word_idx]
        offsets = 8 * (block_idx + 1)
        tail_hashes = self._block_hashes(
            self.starts[word_idx] + offsets, lengths[word_idx] - offsets
        )
        hashes[long_words] += np.add.reduceat(
            tail_hashes, lengths_to_offsets(extra_blocks)[:-1]
        )
        return hashes

    @cached_property
    def _polynomial(self) -> tuple[np.ndarray, np.ndarray]:
        prefix_sums = np.zeros(len(self) + 1, np.uint64)
        np.cumsum(self.hashes * _powers(_BASE, len(self)), out=prefix_sums[1:])
        return prefix_sums, _powers(_INVERSE_BASE, len(self))

    def run_hashes(self, starts: np.ndarray, length: int | np.ndarray) -> np.ndarray:
        """Return a signed 64-bit rolling hash per n-gram of ``length`` words, each in O(1) time."""
        prefix_sums, inv_powers = self._polynomial
        return mix64(
            (prefix_sums[starts + length] - prefix_sums[starts]) * inv_powers[starts]
        ).view(np.int64)

    def window_hashes(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the number of sliding windows of ``width`` words per text, and their hashes in
        order. A shorter text with at least one word counts as a single window."""
        counts = np.maximum(self.counts - width + 1, self.counts > 0)
        text_idx, positions = element_indices(counts)
        lengths = np.minimum(self.counts, width)[text_idx]
        return counts, self.run_hashes(self.offsets[text_idx] + positions, lengths)
