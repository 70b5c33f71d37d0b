"""The in-memory part of a vector index: centroids, their neighbor graph, and posting list assignment and probing.

All vectors are L2-normalized. Distances are cosine distances (1 - cosine), equal to half the squared Euclidean distance.
"""

from dataclasses import dataclass, replace

import numpy as np

_GRAPH_DEGREE = 24
_BEAM_WIDTH = 16
_CENTROIDS_PER_ENTRY = 16
_SPLIT_ITERATIONS = 8
# A vector is replicated to lists whose centroids are within this multiple of its nearest centroid's distance.
_CLOSURE_RATIO = 2.0
# Added to distances before dividing, so that ratios stay finite when a query coincides with a centroid.
_DISTANCE_FLOOR = 0.01
_N_TRIALS = 256


@dataclass(frozen=True)
class CentroidGraph:
    """Neighbor graph in which centroid `i` represents posting list `i` and has edges to the centroids `links[i]`."""

    centroids: np.ndarray
    links: np.ndarray
    max_replicas: int
    probe_ratio: float = np.inf

    @classmethod
    def fit(
        cls, sample: np.ndarray, n_lists: int, max_replicas: int
    ) -> "CentroidGraph":
        """Run balanced k-means on the sample and link each centroid to its nearest neighbors and the next centroid."""
        centroids = normalize_rows(
            np.stack(_fit_balanced_kmeans(sample, n_lists, np.random.default_rng(0)))
        )
        centroids = centroids[
            np.sort(np.unique(centroids.round(5), axis=0, return_index=True)[1])
        ]
        neighbors = np.concatenate(
            [
                _find_nearest(block, centroids, _GRAPH_DEGREE)[0]
                for block in _split_into_blocks(centroids)
            ]
        )
        return cls(
            centroids,
            np.column_stack([neighbors, np.roll(np.arange(len(centroids)), -1)]),
            max_replicas,
        )

    def lists_of(self, vectors: np.ndarray) -> np.ndarray:
        """Return the posting list ids assigned to each vector, one row per vector, padded with -1.

        A vector near a cluster boundary is replicated to several lists. A centroid is pruned if it is much closer to
        an already selected centroid than to the vector, since queries tend to probe those two together.
        """
        return np.concatenate(
            [self._replicas(block) for block in _split_into_blocks(vectors)]
        )

    def _replicas(self, vectors: np.ndarray) -> np.ndarray:
        list_ids, distances = _find_nearest(vectors, self.centroids, self.max_replicas)
        pairwise_distances = 1 - self.centroids[list_ids] @ self.centroids[
            list_ids
        ].transpose(0, 2, 1)
        is_assigned = distances <= _CLOSURE_RATIO * distances[:, :1]
        for rank in range(1, list_ids.shape[1]):
            is_redundant = is_assigned[:, :rank] & (
                pairwise_distances[:, rank, :rank] < distances[:, rank, None] / 2
            )
            is_assigned[:, rank] &= ~is_redundant.any(axis=1)
        return np.where(is_assigned, list_ids, -1)

    def probes(
        self, queries: np.ndarray, is_long: np.ndarray | bool = True
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the (query, list) pairs to probe: lists within `probe_ratio` times the query's nearest distance.

        The search radius always includes the nearest list that `is_long` marks as large enough to fill the result.
        """
        ratios = np.concatenate(
            [self._ratios(block) for block in _split_into_blocks(queries)]
        )
        max_ratios = np.maximum(
            np.where(is_long, ratios, np.inf).min(axis=1, keepdims=True),
            self.probe_ratio,
        )
        return np.nonzero(ratios <= max_ratios)

    def _ratios(self, queries: np.ndarray) -> np.ndarray:
        """Return each centroid's distance divided by the nearest centroid's, or infinity for unvisited centroids.

        The beam search starts from evenly spaced entry points and expands every node that is in the beam or within
        the probe ratio.
        """
        distances = np.full((len(queries), len(self.centroids)), np.inf, np.float32)
        expanded = np.zeros(distances.shape, dtype=bool)
        frontier = np.zeros(distances.shape, dtype=bool)
        frontier[:, ::_CENTROIDS_PER_ENTRY] = True
        beam_index = min(_BEAM_WIDTH, len(self.centroids)) - 1
        while (frontier := frontier & np.isinf(distances)).any():
            columns = np.flatnonzero(frontier.any(axis=0))
            frontier_distances = (
                _cosine_distances(queries, self.centroids[columns]) + _DISTANCE_FLOOR
            )
            distances[:, columns] = np.where(
                frontier[:, columns], frontier_distances, distances[:, columns]
            )
            cutoff = np.maximum(
                np.partition(distances, beam_index)[:, beam_index],
                self.probe_ratio * distances.min(axis=1),
            )
            rows, nodes = np.nonzero(
                (distances <= cutoff[:, None]) & np.isfinite(distances) & ~expanded
            )
            expanded[rows, nodes] = True
            frontier[rows[:, None], self.links[nodes]] = True
        return distances / distances.min(axis=1, keepdims=True)

    def calibrated(
        self, sample: np.ndarray, k: int, target_recall: float
    ) -> "CentroidGraph":
        """Return a copy with the smallest probe ratio that achieves `target_recall` of the `k` nearest neighbors.

        Recall is measured by querying the sample with its own first rows.
        """
        queries, k = sample[:_N_TRIALS], min(k, len(sample) - 1)
        if k < 1:
            return self
        neighbors = np.concatenate(
            [_find_nearest(query[None], sample, k + 1)[0][:, 1:] for query in queries]
        )
        list_ids = self.lists_of(sample[neighbors.ravel()]).reshape(len(queries), -1)
        ratios = np.where(
            list_ids >= 0,
            np.take_along_axis(self._ratios(queries), list_ids, axis=1),
            np.inf,
        )
        required_ratios = ratios.reshape(len(queries), k, -1).min(axis=2)
        return replace(
            self,
            probe_ratio=1.001
            * float(np.quantile(required_ratios, target_recall, method="higher")),
        )


def normalize_rows(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize each row, leaving zero rows unchanged."""
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    return vectors / np.where(norms > 0, norms, 1)


def _fit_balanced_kmeans(
    vectors: np.ndarray, n_clusters: int, rng: np.random.Generator
) -> list[np.ndarray]:
    """Return centroids from bisecting k-means, splitting the rows in proportion to each side's cluster count."""
    if n_clusters == 1:
        return [vectors.mean(axis=0)]
    n_left = n_clusters // 2
    split_index = len(vectors) * n_left // n_clusters
    direction = rng.normal(size=vectors.shape[1]).astype(vectors.dtype)
    for _ in range(_SPLIT_ITERATIONS):
        left, right = np.split(
            vectors[np.argpartition(vectors @ direction, split_index)], [split_index]
        )
        direction = right.mean(axis=0) - left.mean(axis=0)
    return _fit_balanced_kmeans(left, n_left, rng) + _fit_balanced_kmeans(
        right, n_clusters - n_left, rng
    )


def _split_into_blocks(vectors: np.ndarray, block_size: int = 256) -> list[np.ndarray]:
    return np.split(vectors, range(block_size, len(vectors), block_size))


def _cosine_distances(vectors: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    return np.maximum(1 - vectors.astype(candidates.dtype) @ candidates.T, 0)


def _find_nearest(
    vectors: np.ndarray, candidates: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and distances of each vector's `k` nearest candidates, nearest first."""
    distances = _cosine_distances(vectors, candidates)
    indices = np.argpartition(distances, min(k, len(candidates)) - 1)[:, :k]
    indices = np.take_along_axis(
        indices, np.argsort(np.take_along_axis(distances, indices, axis=1)), axis=1
    )
    return indices, np.take_along_axis(distances, indices, axis=1)
