"""Product quantiser for an inverted multi-index, with one codebook per half of a unit vector.

See Babenko and Lempitsky, "The inverted multi-index" (2012). A cell is a pair of centroids.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

_KMEANS_ITERATIONS = 12
_BATCH_ROWS = 2048


@dataclass(frozen=True)
class Codebooks:
    first: np.ndarray
    second: np.ndarray

    @classmethod
    def fit(cls, unit_vectors: np.ndarray, num_centroids: int) -> Codebooks:
        """Fit up to ``num_centroids`` per half with k-means. The input must be in random order."""
        return cls(
            *[_fit_kmeans(half, num_centroids) for half in _split_halves(unit_vectors)]
        )

    @property
    def cell_count(self) -> int:
        return len(self.first) * len(self.second)

    def cells_of(self, unit_vectors: np.ndarray) -> np.ndarray:
        first, second = _split_halves(unit_vectors)
        return _find_nearest_centroids(first, self.first) * len(
            self.second
        ) + _find_nearest_centroids(second, self.second)

    def traverse(self, unit_vector: np.ndarray) -> Iterator[int]:
        """Yield all cells, ordered by the summed squared distances from each half to its centroid.

        Each codebook is sorted by distance, and a pair is pushed onto the heap only after the
        previous pair in its row is popped, so a search that stops early sorts only a few cells.
        """
        first, second = map(
            _rank_centroids, _split_halves(unit_vector), (self.first, self.second)
        )
        heap = [(first[0][0] + second[0][0], 0, 0)]
        while heap:
            _, i, j = heapq.heappop(heap)
            yield first[i][1] * len(second) + second[j][1]
            if j + 1 < len(second):
                heapq.heappush(heap, (first[i][0] + second[j + 1][0], i, j + 1))
            if j == 0 and i + 1 < len(first):
                heapq.heappush(heap, (first[i + 1][0] + second[0][0], i + 1, 0))


def _split_halves(vectors: np.ndarray) -> list[np.ndarray]:
    return np.array_split(vectors, 2, axis=-1)


def _rank_centroids(
    point: np.ndarray, centroids: np.ndarray
) -> list[tuple[float, int]]:
    return sorted(
        zip(((centroids - point) ** 2).sum(axis=1).tolist(), range(len(centroids)))
    )


def _find_nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    squared_norms = (centroids**2).sum(axis=1)
    batches = np.array_split(points, len(points) // _BATCH_ROWS + 1)
    return np.concatenate(
        [(squared_norms - 2 * batch @ centroids.T).argmin(axis=1) for batch in batches]
    )


def _fit_kmeans(points: np.ndarray, num_centroids: int) -> np.ndarray:
    centroids = points[:num_centroids].copy()
    for _ in range(_KMEANS_ITERATIONS):
        assignments = _find_nearest_centroids(points, centroids)
        sums = np.zeros_like(centroids)
        counts = np.bincount(assignments, minlength=len(centroids))
        np.add.at(sums, assignments, points)
        centroids[counts > 0] = sums[counts > 0] / counts[counts > 0, None]
    return centroids
