"""A path-compressed trie of ordered sets for batched Jaccard similarity search."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np


@dataclass(frozen=True)
class OrderedSets:
    """Sets stored as ascending ranks in a shared ordering. ``sizes`` includes elements that were
    omitted because they cannot occur on the other side of the join."""

    ranks: Sequence[np.ndarray]
    sizes: np.ndarray


def to_bitsets(ranks: Sequence[np.ndarray], universe_size: int) -> np.ndarray:
    """Encode each set as a row of 64-bit words with one bit set per rank."""
    bitsets = np.zeros((len(ranks), universe_size // 64 + 1), np.uint64)
    set_indices = np.repeat(
        np.arange(len(ranks)), [len(set_ranks) for set_ranks in ranks]
    )
    flat_ranks = np.concatenate(ranks)
    np.bitwise_or.at(
        bitsets,
        (set_indices, flat_ranks >> 6),
        np.uint64(1) << (flat_ranks & 63).astype(np.uint64),
    )
    return bitsets


def _common_prefix(left: np.ndarray, right: np.ndarray) -> int:
    length = min(len(left), len(right))
    mismatches = np.flatnonzero(left[:length] != right[:length])
    return mismatches[0] if len(mismatches) else length


def _range_mask(start: int, end: int) -> tuple[slice, np.ndarray]:
    """Return the slice of 64-bit words covering bits ``[start, end)`` and a mask for those bits."""
    words = slice(start >> 6, (end >> 6) + 1)
    mask = np.full(words.stop - words.start, (1 << 64) - 1, np.uint64)
    mask[0] &= (1 << 64) - (1 << (start & 63))
    mask[-1] &= (1 << (end & 63)) - 1
    return words, mask


class PrefixTree:
    """An implicit trie over lexicographically sorted sets. Each node is a range of sets whose path
    is their common prefix. It branches where adjacent sets diverge right after that prefix.
    """

    def __init__(self, sets: OrderedSets, universe_size: int):
        sort_keys = [ranks.astype(">u4").tobytes() for ranks in sets.ranks]
        self._members = sorted(range(len(sort_keys)), key=sort_keys.__getitem__)
        self._paths = [sets.ranks[set_index] for set_index in self._members]
        self._lengths = np.array([len(path) for path in self._paths])
        self._sizes = sets.sizes[self._members]
        self._shared = np.array(
            [_common_prefix(*pair) for pair in pairwise(self._paths)], int
        )
        self._universe = universe_size
        self._bits = to_bitsets(self._paths, universe_size)

    def matches(
        self, probes: OrderedSets, threshold: Fraction
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each matched set's index with the indices of the probes that meet ``threshold``.

        A probe's overlap with a prefix is computed once for the whole subtree. The probe is pruned
        as soon as too few elements remain on either side to reach the required overlap.
        """
        probe_bits = to_bitsets(probes.ranks, self._universe)
        size_factor = threshold.numerator
        overlap_factor = threshold.numerator + threshold.denominator
        lengths = np.array([len(ranks) for ranks in probes.ranks])
        probe_indices = np.arange(len(lengths))
        stack = [
            (0, len(self._paths), 0, probe_indices, np.zeros_like(lengths), lengths)
        ]
        while stack:
            low, high, start_rank, active, overlap, remaining = stack.pop()
            prefix_lengths = self._shared[low : high - 1]
            depth = prefix_lengths.min(initial=self._lengths[low])
            end_rank = int(self._paths[low][depth - 1]) + 1 if depth else 0
            words, mask = _range_mask(start_rank, end_rank)
            edge_bits = probe_bits[active, words] & mask
            remaining = remaining - np.bitwise_count(edge_bits).sum(1, int)
            overlap = overlap + np.bitwise_count(
                edge_bits & self._bits[low, words]
            ).sum(1, int)

            max_overlap = overlap + np.minimum(
                remaining, self._lengths[low:high].max() - depth
            )
            can_match = overlap_factor * max_overlap >= size_factor * (
                probes.sizes[active] + self._sizes[low:high].min()
            )
            if not can_match.any():
                continue
            state = (
                end_rank,
                active[can_match],
                overlap[can_match],
                remaining[can_match],
            )
            if high - low == 1:
                yield self._members[low], active[can_match]
            else:
                child_bounds = [
                    low,
                    *(low + 1 + np.flatnonzero(prefix_lengths == depth)),
                    high,
                ]
                stack.extend(
                    (start, end, *state) for start, end in pairwise(child_bounds)
                )
