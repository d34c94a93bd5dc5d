"""In-memory layer of the vector index: balanced centroids and a k-NN graph for searching them."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from parcelwise.llm.arrays import lengths_to_offsets, concat_ranges

_BATCH_CELLS = 1 << 20
_GRAPH_DEGREE = 16
_BEAM_WIDTH = 16
_N_ENTRY_POINTS = 32
_SPLIT_STEPS = 4
_REFINE_STEPS = 6


def fit_balanced_centroids(
    points: np.ndarray, n_clusters: int, seed: int = 0
) -> np.ndarray:
    """Fit ``n_clusters`` centroids with roughly equal cluster sizes. Adjacent centroids are close in space.

    Recursive 2-means splits at the median produce equal-sized clusters. Lloyd iterations then refine
    the boundaries, with a distance penalty for oversized clusters.
    """
    clusters = _bisect_clusters(points, n_clusters, np.random.default_rng(seed))
    centroids, penalty = np.array(
        [cluster.mean(axis=0) for cluster in clusters]
    ), np.ones(n_clusters)
    chunks = np.array_split(points, -(-len(points) * n_clusters // _BATCH_CELLS))
    for _ in range(_REFINE_STEPS):
        labels = np.concatenate(
            [
                (squared_distances(chunk, centroids) * penalty).argmin(1)
                for chunk in chunks
            ]
        )
        sizes = np.bincount(labels, minlength=n_clusters)
        sums = np.zeros_like(centroids)
        np.add.at(sums, labels, points)
        centroids[sizes > 0] = sums[sizes > 0] / sizes[sizes > 0, None]
        penalty *= np.clip(sizes * n_clusters / len(points), 0.5, 2) ** 0.03
    return centroids


def _bisect_clusters(
    points: np.ndarray, n_clusters: int, rng: np.random.Generator
) -> list[np.ndarray]:
    if n_clusters == 1:
        return [points]
    split_idx = len(points) * (n_clusters // 2) // n_clusters
    direction = rng.normal(size=points.shape[1])
    for _ in range(_SPLIT_STEPS):
        low, high = np.split(
            points[np.argpartition(points @ direction, split_idx)], [split_idx]
        )
        direction = high.mean(axis=0) - low.mean(axis=0)
    return _bisect_clusters(low, n_clusters // 2, rng) + _bisect_clusters(
        high, n_clusters - n_clusters // 2, rng
    )


def squared_distances(points: np.ndarray, targets: np.ndarray) -> np.ndarray:
    return np.maximum(
        (points**2).sum(1)[:, None] - 2 * points @ targets.T + (targets**2).sum(1), 0
    )


@dataclass(frozen=True)
class CentroidGraph:
    """A k-NN graph over centroids. Each also links to the next by index, so the graph stays connected."""

    centroids: np.ndarray
    links: np.ndarray

    @classmethod
    def of(cls, centroids: np.ndarray) -> CentroidGraph:
        n_centroids = len(centroids)
        degree = min(_GRAPH_DEGREE, n_centroids - 1)
        chunks = np.array_split(
            centroids, -(-n_centroids * n_centroids // _BATCH_CELLS)
        )
        nearest = [
            np.argpartition(squared_distances(chunk, centroids), degree)[
                :, : degree + 1
            ]
            for chunk in chunks
        ]
        links = np.column_stack(
            [np.concatenate(nearest), np.roll(np.arange(n_centroids), -1)]
        )
        return cls(centroids.astype(np.float32), links)

    @property
    def batch_size(self) -> int:
        """Number of points to search per batch."""
        return max(_BATCH_CELLS // (4 * len(self.centroids)), 1)

    def search(
        self, points: np.ndarray, ratio: float
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return point indices, centroid indices and distance ratios, nearest first for each point.

        The ratio is a centroid's squared distance divided by that of the nearest. The beam search is
        vectorized over all points. It expands and returns centroids that are within ``ratio`` or in the beam.
        """
        points = points.astype(np.float32)
        n_centroids = len(self.centroids)
        entry_points = np.unique(
            np.linspace(0, n_centroids - 1, _N_ENTRY_POINTS).astype(np.int64)
        )
        frontier = (
            np.arange(len(points))[:, None] * n_centroids + entry_points
        ).ravel()
        visited = np.zeros(len(points) * n_centroids, bool)
        pairs = frontier[:0]
        distances = np.empty(0, np.float32)
        ratios = np.empty(0)
        while len(frontier):
            visited[frontier] = True
            n_expanded = len(pairs)
            pairs = np.append(pairs, frontier)
            distances = np.append(distances, self._distances(points, frontier))
            order = np.argsort(
                pairs // n_centroids << 32 | distances.view(np.int32), kind="stable"
            )
            sizes = np.bincount(pairs // n_centroids)
            ratios = distance_ratios(
                distances[order],
                np.repeat(distances[order[lengths_to_offsets(sizes)[:-1]]], sizes),
            )
            keep_mask = (ratios <= ratio) | (concat_ranges(0, sizes) < _BEAM_WIDTH)
            order = order[keep_mask]
            ratios = ratios[keep_mask]
            pairs, distances = pairs[order], distances[order]
            point_idx, centroid_idx = np.divmod(pairs[order >= n_expanded], n_centroids)
            neighbours = (
                point_idx[:, None] * n_centroids + self.links[centroid_idx]
            ).ravel()
            frontier = np.unique(neighbours[~visited[neighbours]], return_counts=True)[
                0
            ]
        return *np.divmod(pairs, n_centroids), ratios

    def _distances(self, points: np.ndarray, pairs: np.ndarray) -> np.ndarray:
        distances = []
        for chunk in np.array_split(
            pairs, -(-len(pairs) * points.shape[1] // _BATCH_CELLS)
        ):
            point_idx, centroid_idx = np.divmod(chunk, len(self.centroids))
            diffs = points[point_idx] - self.centroids[centroid_idx]
            distances.append(np.einsum("ij,ij->i", diffs, diffs))
        return np.concatenate(distances)


def distance_ratios(distances: np.ndarray, min_distances: np.ndarray) -> np.ndarray:
    """Divide squared unit-sphere distances by the minimum, with an epsilon for points on a centroid."""
    return (distances + 1e-4) / (min_distances + 1e-4)
