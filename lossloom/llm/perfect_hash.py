"""A count table for 128-bit keys, indexed by a minimal perfect hash.

Uses the multi-level construction of Limasset et al., "Fast and scalable minimal perfect hashing for
massive key sets" (2017). Each level sets the bits that exactly one remaining key hashes to, and a
key's slot is the rank of its bit. The hash takes about 3.3 bits per key.
"""

from dataclasses import dataclass
from functools import cached_property
from typing import Self

import numpy as np

from lossloom.llm.arrays import mix64, lengths_to_offsets

_BITS_PER_KEY = 2


def _positions(keys: np.ndarray, level: int, num_bits: int) -> np.ndarray:
    halves = keys.view(np.uint64)
    return (mix64(mix64(halves[:, 0] + level) ^ halves[:, 1]) % num_bits).view(np.int64)


@dataclass(frozen=True)
class CountTable:
    """A mapping from keys to counts, where each key is a pair of 64-bit integers. Only the second
    integer is stored, as a fingerprint for rejecting unknown keys."""

    level_bits: np.ndarray
    bitmap: np.ndarray
    fingerprints: np.ndarray
    counts: np.ndarray

    @classmethod
    def build(cls, keys: np.ndarray, counts: np.ndarray) -> Self:
        """Build a table from one or more distinct keys and their counts."""
        levels, remaining = [], keys
        while len(remaining):
            num_bits = 64 * (_BITS_PER_KEY * len(remaining) // 64 + 1)
            positions = _positions(remaining, len(levels), num_bits)
            levels.append(np.bincount(positions, minlength=num_bits) == 1)
            remaining = remaining[~levels[-1][positions]]
        table = cls(
            np.array([len(level) for level in levels]),
            np.packbits(np.concatenate(levels), bitorder="little").view("<i8"),
            np.empty(len(keys), np.int64),
            np.empty(len(keys), np.int32),
        )
        slots = table.slots(keys)
        table.fingerprints[slots] = keys[:, 1]
        table.counts[slots] = np.minimum(counts, np.iinfo(np.int32).max)
        return table

    @cached_property
    def _ranks(self) -> np.ndarray:
        return lengths_to_offsets(np.bitwise_count(self.bitmap.view(np.uint64)))

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Return the unique slot of each known key. Unknown keys get an arbitrary slot or -1."""
        slots = np.full(len(keys), -1)
        unresolved = np.arange(len(keys))
        offset = 0
        for level, num_bits in enumerate(self.level_bits.tolist()):
            positions = offset + _positions(keys[unresolved], level, num_bits)
            words = self.bitmap.view(np.uint64)[positions >> 6]
            bit_mask = np.uint64(1) << (positions & 63).view(np.uint64)
            is_set = words & bit_mask != 0
            ranks = self._ranks[positions >> 6] + np.bitwise_count(
                words & (bit_mask - 1)
            )
            slots[unresolved[is_set]] = ranks[is_set]
            unresolved = unresolved[~is_set]
            offset = offset + num_bits
        return slots

    def counts_of(self, keys: np.ndarray) -> np.ndarray:
        """Return each key's count, capped at 2**31 - 1, or 0 for an unknown key."""
        slots = self.slots(keys)
        is_known = (slots >= 0) & (self.fingerprints[slots] == keys[:, 1])
        return np.where(is_known, self.counts[slots], 0)
