"""Cluster embeddings with k-means, using Orchard's algorithm (Orchard, 1991) for nearest-centroid search.

Each centroid has a list of the others, sorted by distance. The search scans the list of the current best centroid and
switches lists whenever it finds a better one. By the triangle inequality, a centroid more than twice the current
distance from the best one must be farther from the vector, so the search can stop there with an exact result.

Vectors are never shuffled. Fitting reads them once per iteration, and cluster assignment is a projection.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, count, get, lit, sha2, try_sum

from caretrail.llm.arrays import to_struct_array
from caretrail.llm.documents import array_literal, with_struct_fields
from caretrail.llm.vectors import QuantizationGrid, update_centroids, squared_distances

# Every task holds the neighbour lists in memory, at 10 bytes per pair of centroids: 170 MB at this limit.
MAX_CLUSTERS = 4096


class NeighbourLists:
    """Per-centroid lists of all centroids, sorted by squared distance and terminated by a sentinel."""

    def __init__(self, centroids: np.ndarray):
        self.centroids = centroids
        n_centroids = len(centroids)
        self._neighbours = np.zeros((n_centroids, n_centroids + 1), np.int16)
        self._gaps = np.full((n_centroids, n_centroids + 1), np.iinfo(np.int64).max)
        for centroid, neighbours, sorted_distances in zip(
            centroids, self._neighbours, self._gaps
        ):
            distances = squared_distances(centroids, centroid)
            neighbours[:-1] = distances.argsort(kind="stable")
            sorted_distances[:-1] = distances[neighbours[:-1]]

    def nearest(
        self, points: np.ndarray, start: np.ndarray | None = None
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each point's nearest centroid (lowest index on ties), squared distance and number of centroids visited.

        The nearest centroid doesn't depend on the initial guesses in ``start``. The search is vectorized across
        points and computes each point-to-centroid distance at most once.
        """
        active = np.arange(len(points))
        best = self._guess(points) if start is None else start.copy()
        best_dist = squared_distances(points, self.centroids[best])
        cursor = np.zeros_like(active)
        visited = np.zeros((len(points), len(self.centroids)), bool)
        visited[active, best] = True
        # A centroid at exactly twice the distance can tie, so the bound is inclusive.
        while len(
            active := active[
                self._gaps[best[active], cursor[active]] <= 4 * best_dist[active]
            ]
        ):
            neighbours = self._neighbours[best[active], cursor[active]]
            cursor[active] += 1
            is_unvisited = ~visited[active, neighbours]
            point_ids = active[is_unvisited]
            candidates = neighbours[is_unvisited]
            visited[point_ids, candidates] = True
            distances = squared_distances(
                points.take(point_ids, axis=0), self.centroids.take(candidates, axis=0)
            )
            is_better = (distances < best_dist[point_ids]) | (
                (distances == best_dist[point_ids]) & (candidates < best[point_ids])
            )
            improved = point_ids[is_better]
            best[improved], best_dist[improved], cursor[improved] = (
                candidates[is_better],
                distances[is_better],
                0,
            )
        return best, best_dist, visited.sum(axis=1)

    def _guess(self, points: np.ndarray) -> np.ndarray:
        """Return each point's nearest centroid along the dimension with the highest centroid variance."""
        max_variance_dim = self.centroids.var(axis=0).argmax()
        order = self.centroids[:, max_variance_dim].argsort(kind="stable")
        coordinates = self.centroids[order, max_variance_dim]
        return order[
            (coordinates[:-1] + coordinates[1:]).searchsorted(
                2 * points[:, max_variance_dim]
            )
        ]


@dataclass(frozen=True)
class Clustering:
    """A k-means model: ``centroids`` of shape (clusters, dimensions) on a quantization ``grid``."""

    grid: QuantizationGrid
    centroids: np.ndarray

    @cached_property
    def lists(self) -> NeighbourLists:
        """The neighbour lists, built lazily in each task so that only the centroids are serialized."""
        return NeighbourLists(self.centroids)

    def refined(self, vectors: DataFrame) -> Clustering:
        """Return the clustering after one k-means iteration over all valid vectors."""
        new_centroids = update_centroids(
            self.centroids,
            vectors,
            self.grid,
            lambda points: self.lists.nearest(points)[0],
        )
        return Clustering(self.grid, new_centroids)


def fit_centroids(
    vectors: DataFrame,
    grid: QuantizationGrid,
    k: int = 16,
    iterations: int = 3,
    seed: int = 1,
) -> Clustering:
    """Fit ``k`` centroids to all vectors that match the grid's dimensions and have no null or non-finite component.

    Centroids are initialized to the vectors with the lowest SHA-256 of ``<seed>:<vec_id>`` (null ids last, ties broken
    by vector). Fewer than ``k`` rows give fewer centroids, and an empty table gives none. Each iteration sets every
    centroid to the floored mean of its vectors, leaving those of empty clusters unchanged. Fitting stops early once
    no centroid changes. Duplicate rows are counted separately.
    """
    if not 1 <= k <= MAX_CLUSTERS:
        raise ValueError(f"k must be between 1 and {MAX_CLUSTERS}.")
    sample_key = sha2(concat(lit(f"{seed}:"), col("vec_id").cast("string")), 256)
    clustering = Clustering(grid, grid.first_points(vectors, sample_key, k))
    for _ in range(iterations if len(clustering.centroids) else 0):
        previous = clustering
        clustering = clustering.refined(vectors)
        if np.array_equal(previous.centroids, clustering.centroids):
            break
    return clustering


def assign_clusters(vectors: DataFrame, clustering: Clustering) -> DataFrame:
    """Add each valid vector's nearest ``cluster`` and its squared ``distance`` to that centroid on the grid.

    ``n_measured`` is the number of centroid distances computed. Ties go to the lowest cluster id, and duplicate rows
    get the same cluster. Rows with invalid vectors are dropped, and the result is empty if there are no centroids.
    """

    def assign_batch(points: np.ndarray) -> pa.Array:
        cluster, distance, n_measured = clustering.lists.nearest(points)
        return to_struct_array(
            cluster=cluster.astype(np.int32), distance=distance, n_measured=n_measured
        )

    valid_df = clustering.grid.usable(vectors).filter(
        lit(len(clustering.centroids) > 0)
    )
    return with_struct_fields(
        valid_df,
        clustering.grid.apply(
            assign_batch, "cluster int, distance long, n_measured long"
        ),
    )


def describe_clusters(assigned_df: DataFrame, clustering: Clustering) -> DataFrame:
    """Return the ``size``, ``centroid`` and ``inertia`` (null on 64-bit overflow) of each non-empty ``cluster``."""
    stats_df = assigned_df.groupBy("cluster").agg(
        count("*").alias("size"), try_sum("distance").alias("inertia")
    )
    centroids = array_literal(clustering.centroids.tolist(), "array<bigint>")
    return stats_df.withColumn("centroid", get(centroids, "cluster"))
