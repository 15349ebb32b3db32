"""Shared utilities for embedding operators: an integer quantization grid and the k-means (Lloyd) centroid update.

Distances and sums on the grid are exact, so results are independent of partitioning and task retries.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from typing import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_max,
    array_min,
    arrow_udf,
    col,
    lit,
    size,
)

# Maximum number of vectors a task processes at a time, regardless of Spark's batch size.
POINTS_PER_BLOCK = 8192


def is_finite(column: str) -> Column:
    """Return true if the vector is non-empty with no null, NaN or infinite components, and null or false otherwise."""
    # array_contains returns null if the value is absent and the array has a null, so one check covers NaN and null.
    has_no_missing = ~array_contains(column, lit(math.nan).cast("float"))
    return (
        has_no_missing
        & (array_min(column) > -math.inf)
        & (array_max(column) < math.inf)
    )


@dataclass(frozen=True)
class QuantizationGrid:
    """Quantizes each component x of the vectors in ``column`` to the integer ``floor(scale * x)``.

    Components are clipped at :attr:`limit`, about 95 million for 64 dimensions, to keep squared distances
    from overflowing 64 bits.
    """

    dimensions: int
    scale: int
    column: str = "embedding"

    @property
    def limit(self) -> int:
        """The maximum coordinate magnitude, chosen so that four times any squared distance fits in a ``bigint``."""
        return math.isqrt((2**63 - 1) // self.dimensions) // 4

    def usable(self, df: DataFrame) -> DataFrame:
        """Filter to valid rows, whose vector is finite and matches the grid's dimensions."""
        return df.filter(
            (size(self.column) == self.dimensions) & is_finite(self.column)
        )

    def points(self, vectors: pa.Array) -> np.ndarray:
        """Quantize valid vectors to a matrix of grid coordinates."""
        scaled = np.floor(vectors.flatten().to_numpy().astype(np.float64) * self.scale)
        return (
            scaled.clip(-self.limit, self.limit)
            .astype(np.int64)
            .reshape(len(vectors), self.dimensions)
        )

    def blocks(self, vectors: pa.Array) -> Iterator[np.ndarray]:
        """Yield the quantized :meth:`points` in blocks of bounded size."""
        for start in range(0, len(vectors), POINTS_PER_BLOCK):
            yield self.points(vectors.slice(start, POINTS_PER_BLOCK))

    def first_points(self, df: DataFrame, order_by: Column, n: int) -> np.ndarray:
        """Return the points of up to ``n`` valid rows in ``order_by`` order (nulls last, ties broken by vector)."""
        first_rows = (
            self.usable(df)
            .orderBy(order_by.asc_nulls_last(), self.column)
            .select(self.column)
            .take(n)
        )
        return self.points(
            pa.array([vector for (vector,) in first_rows], pa.list_(pa.float64()))
        )

    def apply(self, func: Callable[[np.ndarray], pa.Array], result_type: str) -> Column:
        """Apply ``func`` to blocks of points as an Arrow UDF. All rows must have valid vectors."""

        def map_blocks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for vectors in batches:
                yield from map(func, self.blocks(vectors))

        # Mark as nondeterministic so the optimizer doesn't evaluate the UDF twice or before the validity filter.
        return arrow_udf(map_blocks, result_type).asNondeterministic()(self.column)


def update_centroids(
    centroids: np.ndarray,
    df: DataFrame,
    grid: QuantizationGrid,
    assign: Callable[[np.ndarray], np.ndarray],
) -> np.ndarray:
    """Return each centroid updated to the floored mean of its assigned points, or unchanged if its cluster is empty.

    ``assign`` returns the centroid index for each point in a block, or for each consecutive subvector if centroids
    have fewer dimensions than points. Each task pre-aggregates its rows and emits one partial sum per centroid, so
    skewed cluster sizes add no cost.
    """
    n_centroids, n_dims = centroids.shape

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((n_dims, n_centroids), np.int64)
        counts = np.zeros(n_centroids, np.int64)
        for batch in batches:
            for points in grid.blocks(batch[0]):
                assignments = assign(points).ravel()
                counts += np.bincount(assignments, minlength=n_centroids)
                for dim_sums, coordinates in zip(sums, points.reshape(-1, n_dims).T):
                    np.add.at(dim_sums, assignments, coordinates)
        cells = np.flatnonzero(counts.repeat(n_dims))
        yield pa.record_batch(
            {
                "cell": cells,
                "total": sums.T.ravel()[cells],
                "n": counts[cells // n_dims],
            }
        )

    partial_sums = (
        grid.usable(df)
        .select(grid.column)
        .mapInArrow(aggregate_partition, "cell long, total long, n long")
    )
    totals = partial_sums.groupBy("cell").agg(
        F.sum(col("total").cast("decimal(28,0)")), F.sum("n")
    )
    updated_centroids = centroids.copy()
    for cell, total, n in totals.collect():
        updated_centroids.flat[cell] = int(total) // n
    return updated_centroids


def squared_distances(points: np.ndarray, other_points: np.ndarray) -> np.ndarray:
    """Return the row-wise squared Euclidean distances between two arrays of points."""
    differences = points - other_points
    return np.einsum("ij,ij->i", differences, differences)
