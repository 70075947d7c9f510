"""Product quantisation grid for an inverted multi-index (Babenko and Lempitsky, 2012).

Each half of a vector has its own codebook. A cell is a pair of codewords, with the row given by the
first half and the column by the second, so two codebooks of K codewords define K * K cells.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_KMEANS_STEPS = 15


@dataclass(frozen=True)
class ProductGrid:
    """Two equal-sized codebooks. Cell ids are `row * size + column`; vectors must be unit-norm."""

    codebooks: tuple[np.ndarray, np.ndarray]

    @classmethod
    def fit(
        cls, vectors: np.ndarray, size: int, rng: np.random.Generator
    ) -> ProductGrid:
        halves = np.array_split(vectors, 2, axis=1)
        return cls(
            tuple(_fit_kmeans(half, min(size, len(vectors)), rng) for half in halves)
        )

    @property
    def size(self) -> int:
        return len(self.codebooks[0])

    def nearest_cells(
        self, vectors: np.ndarray, margin: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return (vector index, cell) pairs, nearest first, up to `margin` beyond the nearest cell.

        This is the multi-sequence algorithm, vectorised over all inputs. Rows and columns are
        sorted by distance. The frontier holds the nearest unvisited column of each row reached so
        far, and its closest entry is visited next. The first `len(vectors)` pairs give each
        vector's nearest cell.
        """
        distances = self._distances(vectors)
        rows, columns = (np.argsort(half, axis=1, kind="stable") for half in distances)
        row_dists, column_dists = (np.sort(half, axis=1) for half in distances)
        column_dists = np.column_stack([column_dists, np.full(len(vectors), np.inf)])
        frontier = row_dists + column_dists[:, :1]
        max_dists = frontier[:, 0] + margin
        next_column = np.zeros(frontier.shape, np.int64)
        active = np.arange(len(vectors))
        rows_reached = 1
        probes = []
        while len(active):
            row = frontier[active, :rows_reached].argmin(axis=1)
            within_margin = frontier[active, row] <= max_dists[active]
            active = active[within_margin]
            row = row[within_margin]
            column = next_column[active, row]
            probes.append(
                (active, rows[active, row] * self.size + columns[active, column])
            )
            next_column[active, row] += 1
            frontier[active, row] = (
                row_dists[active, row] + column_dists[active, column + 1]
            )
            rows_reached = max(rows_reached, row.max(initial=0) + 2)
        return tuple(map(np.concatenate, zip(*probes)))

    def margins_needed(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """Return, per pair, the margin at which the lower cell's vector probes the other's cell."""
        pairs = np.arange(len(first))
        half_dists = list(zip(self._distances(first), self._distances(second)))
        forward = sum(a[pairs, b.argmin(axis=1)] - a.min(axis=1) for a, b in half_dists)
        backward = sum(
            b[pairs, a.argmin(axis=1)] - b.min(axis=1) for a, b in half_dists
        )
        row_delta, column_delta = (
            b.argmin(axis=1) - a.argmin(axis=1) for a, b in half_dists
        )
        return np.where(row_delta * self.size + column_delta > 0, forward, backward)

    def _distances(self, vectors: np.ndarray) -> list[np.ndarray]:
        halves = np.array_split(vectors, 2, axis=1)
        return [
            _relative_distances(half, codebook)
            for half, codebook in zip(halves, self.codebooks)
        ]


def _relative_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return squared distances to the centroids, omitting each point's constant squared norm."""
    return (centroids**2).sum(axis=1) - 2 * points @ centroids.T


def _fit_kmeans(
    points: np.ndarray, num_clusters: int, rng: np.random.Generator
) -> np.ndarray:
    centroids = points[rng.choice(len(points), num_clusters, replace=False)]
    for _ in range(_KMEANS_STEPS):
        assignments = _relative_distances(points, centroids).argmin(axis=1)
        sums = np.zeros_like(centroids)
        np.add.at(sums, assignments, points)
        counts = np.bincount(assignments, minlength=num_clusters)[:, None]
        centroids = np.where(counts > 0, sums / np.maximum(counts, 1), centroids)
    return centroids
