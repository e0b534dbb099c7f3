"""Exact top-k inner product search over a block of integer vectors, using pivot pruning (Micó et al., 1994).

The table stores each vector's distance to a set of pivots. By the triangle inequality, the distance from
a query to a vector is at least the difference between their distances to any pivot. Since
``2 <q, x> = |q|^2 + |x|^2 - |q - x|^2``, the largest such difference gives an upper bound on the inner product.
"""

import numpy as np

_INITIAL_CANDIDATES = 64
# Upper bounds are padded by this fraction of the squared norms, which far exceeds floating-point error.
_TOLERANCE = 1e-9


class PivotTable:
    """A pivot index built by farthest-first traversal. ``evaluated`` counts the inner products computed."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, pivots: int):
        self._ids = ids
        self._vectors = vectors
        self.evaluated = 0
        points = vectors.astype(np.float64)
        self._squares = np.einsum("ij,ij->i", points, points)
        pivot_indices = []
        distances = []
        min_distances = np.full(len(points), np.inf)
        for _ in range(min(pivots, len(points))):
            pivot_indices.append(int(np.argmax(min_distances)))
            distances.append(_distances(points, points[pivot_indices[-1]]))
            min_distances = np.minimum(min_distances, distances[-1])
        self._pivots = points[pivot_indices]
        self._table = np.array(distances)

    def search(
        self, query: np.ndarray, k: int, exclude_id: int | None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and scores of the top k vectors, breaking ties by ascending id.

        Candidates are scored in growing batches, highest upper bound first, until no bound reaches the k-th score.
        """
        bounds = self._upper_bounds(query.astype(np.float64))
        candidates = np.argsort(-bounds)
        candidates = candidates[self._ids[candidates] != exclude_id]
        ids = np.empty(0, np.int64)
        scores = np.empty(0, np.int64)
        batch_size = max(k, _INITIAL_CANDIDATES)
        while candidates.size:
            batch = candidates[:batch_size]
            candidates = candidates[batch_size:]
            batch_size = 4 * batch_size
            batch_scores = np.einsum(
                "ij,j->i", self._vectors.take(batch, axis=0), query
            )
            self.evaluated += len(batch)
            if len(scores) == k:
                batch = batch[batch_scores >= scores[-1]]
                batch_scores = batch_scores[batch_scores >= scores[-1]]
            ids = np.append(ids, self._ids[batch])
            scores = np.append(scores, batch_scores)
            top_k = np.lexsort((ids, -scores))[:k]
            ids, scores = ids[top_k], scores[top_k]
            if len(scores) == k:
                candidates = candidates[bounds[candidates] >= scores[-1]]
        return ids, scores

    def _upper_bounds(self, query: np.ndarray) -> np.ndarray:
        distance_diffs = self._table - _distances(self._pivots, query)[:, None]
        lower_bounds = np.abs(distance_diffs, out=distance_diffs).max(axis=0)
        squared_norm = query @ query
        return (squared_norm + self._squares - lower_bounds**2) / 2 + _TOLERANCE * (
            squared_norm + self._squares.max()
        )


def _distances(points: np.ndarray, point: np.ndarray) -> np.ndarray:
    differences = points - point
    return np.sqrt(np.einsum("ij,ij->i", differences, differences))
