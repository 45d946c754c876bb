"""A vantage-point tree for batched nearest-neighbour search by cosine similarity.

The metric is the chord (Euclidean) distance between unit vectors, which decreases as cosine
similarity increases. The tree is stored implicitly, without pointers: a node is a range of rows
holding its vantage point, then the nearer half of the remaining rows, then the farther half.
"""

from dataclasses import dataclass
from typing import Self

import numpy as np

LEAF_ROWS = 64
# Larger than any floating-point error in a chord distance or cosine similarity.
_TOLERANCE = 1e-6


def _rescale(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return scaled vectors and their norms. Power-of-two scaling is exact and avoids overflow."""
    scaled = np.ldexp(vectors, -np.frexp(np.abs(vectors).max(1, keepdims=True))[1])
    return scaled, np.sqrt((scaled * scaled).sum(1))


def _chord_distances(cosines: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * cosines, 0))


def _midpoint(low: int, high: int) -> int:
    return (low + 1 + high) // 2


@dataclass(frozen=True)
class VantageTree:
    """Rows stored in tree order. ``radii`` holds the split distance at each vantage point."""

    ids: np.ndarray
    vectors: np.ndarray
    radii: np.ndarray

    @classmethod
    def build(cls, ids: np.ndarray, vectors: np.ndarray) -> Self:
        """Build the tree, splitting by rank so that duplicate vectors cannot unbalance it."""
        scaled, norms = _rescale(vectors)
        unit_vectors = scaled / norms[:, None]
        order, radii = np.argsort(ids), np.zeros(len(ids))
        stack = [(0, len(ids))]
        while stack:
            low, high = stack.pop()
            if high - low > LEAF_ROWS:
                # Pick the row farthest from the parent's vantage point: boundary points split well.
                order[[low, high - 1]] = order[[high - 1, low]]
                remaining = order[low + 1 : high]
                middle = _midpoint(low, high)
                distances = _chord_distances(
                    unit_vectors[remaining] @ unit_vectors[order[low]]
                )
                nearest_first = np.argsort(distances, kind="stable")
                radii[low] = distances[nearest_first[middle - low - 1]]
                order[low + 1 : high] = remaining[nearest_first]
                stack += [(low + 1, middle), (middle, high)]
        return cls(ids[order], vectors[order], radii)


class KnnSearch:
    """Finds each query's ``k`` nearest neighbours, stored best first in ``ids`` and ``scores``.

    Unfilled result slots have a score of negative infinity.
    """

    def __init__(self, tree: VantageTree, ids: np.ndarray, vectors: np.ndarray, k: int):
        self._tree = tree
        self._query_ids = ids
        self._k = k
        self._rows, self._row_norms = _rescale(tree.vectors)
        self._queries, self._query_norms = _rescale(vectors)
        self.ids = np.zeros((len(ids), k), np.int64)
        self.scores = np.full((len(ids), k), -np.inf)
        self.comparisons = 0

    def run(self, relaxation: float) -> Self:
        """Descend to each query's leaf, then visit every node that could improve its results."""
        all_queries = np.arange(len(self._query_ids))
        for is_first_pass in (True, False):
            stack = [
                (0, len(self._tree.ids), all_queries, np.full(len(all_queries), -1.0))
            ]
            while stack:
                low, high, queries, bounds = stack.pop()
                kth_distances = _chord_distances(self.scores[queries, -1])
                search_radius = (
                    0 if is_first_pass else kth_distances / relaxation + _TOLERANCE
                )
                queries = queries[bounds < search_radius]
                bounds = bounds[bounds < search_radius]
                if len(queries):
                    stack += self._visit(
                        low, high, queries, bounds, (bounds < 0) == is_first_pass
                    )
        return self

    def _visit(
        self,
        low: int,
        high: int,
        queries: np.ndarray,
        bounds: np.ndarray,
        active: np.ndarray,
    ):
        """Update the ``active`` queries' results with a node's own rows, and return its children.

        ``bounds`` holds each query's triangle-inequality lower bound on the distance to any row
        in the node.
        """
        if high - low <= LEAF_ROWS:
            self._offer(queries[active], low, self._cosines(queries[active], low, high))
            return []
        cosines = self._cosines(queries, low, low + 1)
        self._offer(queries[active], low, cosines[active])
        margins = _chord_distances(self._exact(queries, low)) - self._tree.radii[low]
        middle = _midpoint(low, high)
        return [
            (middle, high, queries, np.maximum(bounds, -margins)),
            (low + 1, middle, queries, np.maximum(bounds, margins)),
        ]

    def _cosines(self, queries: np.ndarray, low: int, high: int) -> np.ndarray:
        products = self._queries[queries] @ self._rows[low:high].T
        return products / np.outer(
            self._query_norms[queries], self._row_norms[low:high]
        )

    def _exact(self, queries: np.ndarray, rows: np.ndarray | int) -> np.ndarray:
        """Compute cosines per pair so equal vectors tie exactly, which matmul cannot guarantee."""
        products = (self._queries[queries] * self._rows[rows]).sum(1)
        return products / (self._query_norms[queries] * self._row_norms[rows])

    def _offer(self, queries: np.ndarray, low: int, cosines: np.ndarray) -> None:
        self.comparisons += cosines.size
        query_idx, rows = np.nonzero(cosines >= self.scores[queries, -1:] - _TOLERANCE)
        query_idx, rows = queries[query_idx], low + rows
        not_self_match = self._query_ids[query_idx] != self._tree.ids[rows]
        query_idx = query_idx[not_self_match]
        rows = rows[not_self_match]
        if not len(rows):
            return
        affected = np.unique(query_idx)
        group_keys = np.concatenate([np.repeat(affected, self._k), query_idx])
        ids = np.concatenate([self.ids[affected].ravel(), self._tree.ids[rows]])
        scores = np.concatenate(
            [self.scores[affected].ravel(), self._exact(query_idx, rows)]
        )
        order = np.lexsort((ids, -scores, group_keys))
        top_k = order[
            np.searchsorted(group_keys[order], affected)[:, None] + np.arange(self._k)
        ]
        self.ids[affected], self.scores[affected] = ids[top_k], scores[top_k]
