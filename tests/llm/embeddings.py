"""Small synthetic embedding tables and a brute-force reference k-means in pure Python."""

from __future__ import annotations

import math
import random
from collections.abc import Sequence

import numpy as np

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<float>, label int"


def generate_random_vectors(
    n: int, seed: int = 0, dimensions: int = 64
) -> list[list[float]]:
    """Generate single-precision vectors clustered around five centroids."""
    rng = np.random.default_rng(seed)
    centroids = rng.normal(0, 0.3, (5, dimensions))
    return (
        (centroids[rng.integers(5, size=n)] + rng.normal(0, 0.05, (n, dimensions)))
        .astype(np.float32)
        .tolist()
    )


def make_edge_case_embeddings() -> list[tuple]:
    """Return valid rows (a third share one vector) mixed with null IDs and labels, duplicates and invalid vectors."""
    rng = random.Random(1)
    vectors = generate_random_vectors(150)
    rows = [
        (3 * n - 20, vectors[n if n % 3 else 0], rng.choice([None, 0, 1, 1]))
        for n in range(150)
    ]
    rows += [
        rows[1],
        (rows[2][0], vectors[9], 5),
        (None, vectors[3], None),
        (700, [-3000.0] * 64, 1),
    ]
    invalid_vectors = [None, [], vectors[0][:48], vectors[0] + [0.0]]
    invalid_vectors += [
        [*vectors[0][:63], last] for last in (None, math.nan, math.inf, -math.inf)
    ]
    return rng.sample(
        rows + [(-100 - n, vector, 0) for n, vector in enumerate(invalid_vectors)],
        len(rows) + len(invalid_vectors),
    )


def quantize_valid_rows(rows: Sequence[tuple], scale: int) -> list[tuple]:
    """Keep rows whose vectors have exactly 64 finite components and quantize them to integers."""
    valid_rows = [
        row
        for row in rows
        if len(row[1] or []) == 64
        and None not in row[1]
        and all(map(math.isfinite, row[1]))
    ]
    return [
        (vec_id, [math.floor(scale * x) for x in vector], label)
        for vec_id, vector, label in valid_rows
    ]


def find_nearest_centroid_brute_force(
    point: Sequence[int], centroids: Sequence[Sequence[int]]
) -> tuple[int, int]:
    """Return the squared distance to the nearest centroid and its index."""
    return min(
        (sum((a - b) ** 2 for a, b in zip(point, centroid)), index)
        for index, centroid in enumerate(centroids)
    )


def fit_reference_k_means(
    points: Sequence[Sequence[int]], k: int, iterations: int
) -> list[list[int]]:
    """Run k-means initialized with the first ``k`` points and return the centroids."""
    centroids = list(points[:k])
    for _ in range(iterations):
        assignments = [
            find_nearest_centroid_brute_force(point, centroids)[1] for point in points
        ]
        for cluster_id in set(assignments):
            members = [
                point
                for point, assigned_id in zip(points, assignments)
                if assigned_id == cluster_id
            ]
            centroids[cluster_id] = [
                sum(values) // len(members) for values in zip(*members)
            ]
    return centroids
