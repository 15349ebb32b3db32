"""Compress embeddings to one byte per subvector with product quantization (Jégou, Douze and Schmid, 2011).

Each vector is split into equal-length subvectors, and each subvector is replaced by the index of the nearest entry in
its codebook. The search uses slicing (Nene and Nayar, 1997): distances are computed only for entries in a hypercube
around the subvector. With at most 64 entries, this candidate set is an intersection of 64-bit masks.

Vectors are never shuffled. Training scans them once per iteration, and encoding is a projection.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    conv,
    desc,
    flatten,
    get,
    lit,
    size,
    substring,
    transform,
)

from caretrail.llm.arrays import to_binary_array, to_struct_array
from caretrail.llm.documents import array_literal, with_struct_fields
from caretrail.llm.vectors import (
    QuantizationGrid,
    is_finite,
    update_centroids,
    squared_distances,
)

MAX_ENTRIES = 64
_UNKNOWN = np.iinfo(np.int64).max


class SlicedCodebook:
    """A search index over one codebook: coordinates sorted per dimension, each with a bitmask of preceding entries."""

    def __init__(self, entries: np.ndarray):
        self.entries = entries
        order = entries.T.argsort(axis=1, kind="stable")
        self._sorted = np.take_along_axis(entries.T, order, axis=1)
        bits = np.uint64(1) << order.astype(np.uint64)
        self._prefixes = np.pad(
            np.bitwise_or.accumulate(bits, axis=1), [(0, 0), (1, 0)]
        )

        # Points are distributed like the entries, so the median nearest-neighbour distance is a good initial radius.
        nn_distances = np.sort(((entries[:, None] - entries) ** 2).sum(axis=2), axis=1)[
            :, 1:2
        ]
        self.first_radius = 1 + (
            int(np.sqrt(np.median(nn_distances))) if nn_distances.size else 0
        )

    def candidates(self, points: np.ndarray, radii: np.ndarray) -> np.ndarray:
        """Return a bitmask per point of the entries within its radius in every dimension."""
        masks = np.full(len(points), self._prefixes[0, -1])
        for values, coordinates, prefixes in zip(
            points.T, self._sorted, self._prefixes
        ):
            start = coordinates.searchsorted(values - radii)
            end = coordinates.searchsorted(values + radii, "right")
            masks &= prefixes[end] ^ prefixes[start]
        return masks

    def nearest(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each point's nearest entry (lowest index on ties), squared distance and number of entries evaluated.

        Entries outside a point's hypercube are farther than the radius, so the best candidate is final once it is
        within the radius. Otherwise the radius grows to that candidate's distance, or doubles if there was none.
        """
        best_entries = np.zeros(len(points), np.int64)
        best_distances = np.full(len(points), _UNKNOWN)
        radii = np.full(len(points), self.first_radius)
        visited = np.zeros(len(points), np.uint64)
        pending = np.arange(len(points))
        while len(pending):
            masks = self.candidates(points[pending], radii[pending]) & ~visited[pending]
            visited[pending] |= masks
            self._try(points, pending, masks, best_entries, best_distances)
            required_radii = np.ceil(np.sqrt(best_distances[pending])).astype(np.int64)
            needs_expansion = required_radii > radii[pending]
            pending = pending[needs_expansion]
            required_radii = required_radii[needs_expansion]
            radii[pending] = np.where(
                best_distances[pending] == _UNKNOWN, 2 * radii[pending], required_radii
            )
        return best_entries, best_distances, np.bitwise_count(visited).astype(np.int64)

    def _try(
        self,
        points: np.ndarray,
        rows: np.ndarray,
        masks: np.ndarray,
        best_entries: np.ndarray,
        best_distances: np.ndarray,
    ):
        """Evaluate the candidates in each row's mask, updating ``best_entries`` and ``best_distances`` in place."""
        bits = np.unpackbits(
            masks.astype("<u8").view(np.uint8), bitorder="little"
        ).view(bool)
        mask_idx, entry_idx = np.divmod(np.flatnonzero(bits), MAX_ENTRIES)
        row_idx = rows[mask_idx]
        distances = squared_distances(
            points.take(row_idx, axis=0), self.entries.take(entry_idx, axis=0)
        )
        best_entries[row_idx[distances < best_distances[row_idx]]] = MAX_ENTRIES
        np.minimum.at(best_distances, row_idx, distances)
        is_nearest = distances == best_distances[row_idx]
        np.minimum.at(best_entries, row_idx[is_nearest], entry_idx[is_nearest])


@dataclass(frozen=True)
class Quantizer:
    """A product quantizer with ``codebooks`` in ``grid`` coordinates, indexed by subvector, entry and dimension."""

    grid: QuantizationGrid
    codebooks: np.ndarray

    def search(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the results of :meth:`SlicedCodebook.nearest`, each indexed by point and subvector."""
        subvectors = (
            points.reshape(len(points), len(self.codebooks), -1)
            .transpose(1, 0, 2)
            .copy()
        )
        results = [
            codebook.nearest(queries)
            for codebook, queries in zip(self._sliced, subvectors)
        ]
        return tuple(map(np.column_stack, zip(*results)))

    def refined(self, vectors: DataFrame) -> Quantizer:
        """Return the quantizer after one k-means iteration, updating all codebooks in one pass over the vectors."""
        n_parts, n_entries, subvector_dim = self.codebooks.shape
        offsets = n_entries * np.arange(n_parts)
        entries = self.codebooks.reshape(-1, subvector_dim)
        updated_entries = update_centroids(
            entries, vectors, self.grid, lambda points: offsets + self.search(points)[0]
        )
        return Quantizer(self.grid, updated_entries.reshape(self.codebooks.shape))

    @cached_property
    def _sliced(self) -> list[SlicedCodebook]:
        return [SlicedCodebook(entries) for entries in self.codebooks]


def fit_quantizer(
    vectors: DataFrame,
    n_parts: int = 16,
    n_entries: int = MAX_ENTRIES,
    iterations: int = 2,
    scale: int = 256,
    dimensions: int | None = None,
    column: str = "embedding",
) -> Quantizer:
    """Train a codebook for each of ``n_parts`` subvectors on all valid vectors, quantized to ``floor(scale * x)``.

    A vector is valid if it has ``dimensions`` components, all non-null and finite. ``dimensions`` defaults to the most
    common length divisible by ``n_parts`` (shortest on ties). Entries are initialized from the rows with the lowest
    ``vec_id`` (nulls last, ties broken by vector); fewer rows give fewer entries, and empty input gives none. Each
    iteration updates every entry to the floored mean of its assigned subvectors and leaves unused entries unchanged.
    Rows are not deduplicated.
    """
    if not 1 <= n_entries <= MAX_ENTRIES:
        raise ValueError(
            f"A codebook has 1 to {MAX_ENTRIES} entries, one for each bit of a mask."
        )
    grid = QuantizationGrid(
        dimensions or _infer_vector_length(vectors, column, n_parts), scale, column
    )
    if grid.dimensions % n_parts:
        raise ValueError(
            f"{grid.dimensions} components can't be cut into {n_parts} equal parts."
        )

    seeds = grid.first_points(vectors, col("vec_id"), n_entries)
    quantizer = Quantizer(
        grid,
        seeds.reshape(len(seeds), n_parts, grid.dimensions // n_parts).transpose(
            1, 0, 2
        ),
    )
    for _ in range(iterations if len(seeds) else 0):
        quantizer = quantizer.refined(vectors)
    return quantizer


def encode_vectors(vectors: DataFrame, quantizer: Quantizer) -> DataFrame:
    """Return valid rows with their ``code`` (one byte per subvector) and squared quantization ``error`` in grid units.

    ``n_measured`` is the number of distances computed. Ties resolve to the lowest entry index, and duplicate rows get
    the same code. Rows with invalid vectors are dropped, and the result is empty if the codebooks are empty.
    """

    def encode(points: np.ndarray) -> pa.Array:
        entries, distances, n_measured = quantizer.search(points)
        codes = to_binary_array(
            entries.astype(np.uint8).ravel(),
            np.arange(len(points) + 1) * entries.shape[1],
        )
        return to_struct_array(
            code=codes, error=distances.sum(axis=1), n_measured=n_measured.sum(axis=1)
        )

    valid_vectors = quantizer.grid.usable(vectors).filter(
        lit(quantizer.codebooks.size > 0)
    )
    return with_struct_fields(
        valid_vectors,
        quantizer.grid.apply(encode, "code binary, error long, n_measured long"),
    )


def decode_vector(code: Column | str, quantizer: Quantizer) -> Column:
    """Reconstruct a vector from its code, in the original units, using the midpoints of the entries' grid cells."""
    midpoints = (quantizer.codebooks + 0.5) / quantizer.grid.scale

    def lookup_entry(codebook: Column, subvector_idx: Column) -> Column:
        return get(
            codebook,
            conv(F.hex(substring(code, subvector_idx + 1, 1)), 16, 10).cast("int"),
        )

    return flatten(
        transform(
            array_literal(midpoints.tolist(), "array<array<double>>"), lookup_entry
        )
    )


def _infer_vector_length(vectors: DataFrame, column: str, n_parts: int) -> int:
    length_counts = (
        vectors.filter(is_finite(column)).groupBy(size(column).alias("length")).count()
    )
    most_common = (
        length_counts.filter(col("length") % n_parts == 0)
        .orderBy(desc("count"), "length")
        .first()
    )
    return most_common.length if most_common else n_parts
