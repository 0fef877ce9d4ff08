"""In-memory components of the vector index: balanced centroids and a nearest-neighbour graph for searching them."""

from __future__ import annotations

from itertools import combinations
from typing import NamedTuple

import numpy as np

# Maximum number of cells in the distance matrix for one batch.
MAX_DISTANCE_CELLS = 1 << 21

_SPLIT_STEPS = 8
_GRAPH_DEGREE = 24
_BEAM_WIDTH = 16


def squared_distances(vectors: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Compute pairwise squared Euclidean distances with one matrix product, at the cost of some rounding error."""
    squared_norm_sums = np.square(vectors).sum(axis=1)[:, None] + np.square(
        candidates
    ).sum(axis=1)
    return np.maximum(squared_norm_sums - 2 * vectors @ candidates.T, 0)


def find_nearest(
    vectors: np.ndarray, candidates: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and distances of up to ``k`` nearest ``candidates`` for each vector, nearest first."""
    k = min(k, len(candidates))
    step = max(1, MAX_DISTANCE_CELLS // len(candidates))
    indices = np.empty((len(vectors), k), int)
    distances = np.empty((len(vectors), k))
    for start in range(0, len(vectors), step):
        sq_dists = squared_distances(vectors[start : start + step], candidates)
        top_k = np.argpartition(sq_dists, k - 1, axis=1)[:, :k]
        top_k = np.take_along_axis(
            top_k, np.argsort(np.take_along_axis(sq_dists, top_k, 1), axis=1), 1
        )
        indices[start : start + step], distances[start : start + step] = (
            top_k,
            np.take_along_axis(sq_dists, top_k, 1),
        )
    return indices, np.sqrt(distances)


def assign_posting_lists(
    vectors: np.ndarray, centroids: np.ndarray, most: int, ratio: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return up to ``most`` nearest centroids per vector and a mask of the posting lists it is assigned to.

    Each vector is assigned to its nearest centroid and replicated to others within ``ratio`` times that
    distance. A centroid is pruned if it is closer to an already assigned centroid than to the vector: the two
    lists are usually probed together, so the replica would only cause a duplicate read.
    """
    list_ids, distances = find_nearest(vectors, centroids, most)
    assigned = distances <= ratio * distances[:, :1]
    assigned[:, 0] = True
    for nearer, farther in combinations(range(list_ids.shape[1]), 2):
        rows = np.flatnonzero(assigned[:, nearer] & assigned[:, farther])
        centroid_dists = np.linalg.norm(
            centroids[list_ids[rows, nearer]] - centroids[list_ids[rows, farther]],
            axis=1,
        )
        assigned[rows, farther] = centroid_dists >= distances[rows, farther]
    return list_ids, assigned


def fit_balanced_centroids(sample: np.ndarray, k: int) -> np.ndarray:
    """Return the centroids of ``k`` equal-sized clusters, using bisecting k-means.

    Adjacent centroids in the result come from related splits.
    """
    if k == 1:
        return sample.mean(axis=0, keepdims=True)
    left_k = k // 2
    split_index = len(sample) * left_k // k
    direction = sample[0] - sample.mean(axis=0)
    for _ in range(_SPLIT_STEPS):
        order = np.argsort(sample @ direction, kind="stable")
        left = sample[order[:split_index]]
        right = sample[order[split_index:]]
        direction = right.mean(axis=0) - left.mean(axis=0)
    return np.concatenate(
        [
            fit_balanced_centroids(left, left_k),
            fit_balanced_centroids(right, k - left_k),
        ]
    )


class CentroidGraph(NamedTuple):
    """A k-nearest-neighbour graph of centroids, with ring edges between consecutive ones to ensure connectivity."""

    centroids: np.ndarray
    links: np.ndarray

    @classmethod
    def build(cls, centroids: np.ndarray) -> CentroidGraph:
        indices = np.arange(len(centroids))
        neighbours = find_nearest(centroids, centroids, _GRAPH_DEGREE + 1)[0]
        return cls(
            centroids,
            np.column_stack([neighbours, np.roll(indices, 1), np.roll(indices, -1)]),
        )

    def select(
        self, query: np.ndarray, ratio: float, list_sizes: np.ndarray, min_rows: int
    ) -> np.ndarray:
        """Select the posting lists to probe for ``query``.

        Returns lists whose centroids are within ``ratio`` times the nearest centroid's distance, adding more
        until their ``list_sizes`` total at least ``min_rows``. Uses beam search from a few evenly spaced
        entry points.
        """
        num_centroids = len(self.centroids)
        distances = np.zeros(num_centroids)
        visited = np.zeros(num_centroids, bool)
        expanded = np.zeros(num_centroids, bool)
        candidates = np.empty(0, int)
        new_ids = np.arange(0, num_centroids, max(1, num_centroids // _BEAM_WIDTH))
        while True:
            distances[new_ids], visited[new_ids] = (
                np.linalg.norm(self.centroids[new_ids] - query, axis=1),
                True,
            )
            candidates = np.concatenate([candidates, new_ids])
            candidates = candidates[np.argsort(distances[candidates], kind="stable")]
            num_in_range = np.searchsorted(
                distances[candidates], ratio * distances[candidates[0]], "right"
            )
            num_probes = max(
                num_in_range,
                np.searchsorted(np.cumsum(list_sizes[candidates]), min_rows) + 1,
            )
            frontier = candidates[: num_probes + _BEAM_WIDTH]
            frontier = frontier[~expanded[frontier]]
            if not len(frontier):
                return candidates[:num_probes]
            expanded[frontier] = True
            neighbours = self.links[frontier].ravel()
            new_ids = np.unique(neighbours[~visited[neighbours]])
