"""A Bloom filter of benchmark word windows (n-grams), to prefilter texts for automaton matching."""

from collections.abc import Sequence

import numpy as np

from lossloom.llm.arrays import element_indices, mix64
from lossloom.llm.words import PUNCTUATION, Words

_NUM_PROBES = 12


class WindowFilter:
    """A Bloom filter over word windows. It has no false negatives, and at three bytes per window
    its false positive rate is about 1 in 70,000 windows."""

    def __init__(self, window: int, size_bytes: int):
        self._window = window
        self._bytes = np.zeros(size_bytes, np.uint8)
        self._lengths: set[int] = set()

    def _bits(self, hashes: np.ndarray, probe: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the byte index and bit mask of each hash for the given probe."""
        mixed = mix64(hashes.view(np.uint64) + probe)
        return (mixed >> 3) % len(self._bytes), np.uint8(1) << (mixed & 7).astype(
            np.uint8
        )

    def add(self, items: Sequence[bytes]) -> None:
        """Insert the items' windows. An item shorter than the window size counts as one window."""
        words = Words(items, PUNCTUATION, lower=True)
        self._lengths.update(
            np.minimum(words.counts[words.counts > 0], self._window).tolist()
        )
        _, hashes = words.window_hashes(self._window)
        for probe in range(_NUM_PROBES):
            np.bitwise_or.at(self._bytes, *self._bits(hashes, probe))

    def may_hit(self, texts: Sequence[bytes]) -> np.ndarray:
        """Return a mask of texts that may contain a window; false means definitely no match."""
        words = Words(texts, PUNCTUATION, lower=True)
        is_candidate = np.zeros(len(texts), bool)
        for length in self._lengths:
            text_idx, positions = element_indices(
                np.maximum(words.counts - length + 1, 0)
            )
            hashes = words.run_hashes(words.offsets[text_idx] + positions, length)
            for probe in range(_NUM_PROBES):
                byte_idx, bit_masks = self._bits(hashes, probe)
                is_set = self._bytes[byte_idx] & bit_masks != 0
                text_idx = text_idx[is_set]
                hashes = hashes[is_set]
            is_candidate[text_idx] = True
        return is_candidate
