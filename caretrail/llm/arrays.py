"""Shared executor-side helpers for size-limited Arrow slices and ragged arrays stored as flat values with offsets."""

from __future__ import annotations

import copy
from collections.abc import Callable, Iterable
from typing import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

SLICE_BYTES = 4 << 20


def sliced_udf(
    make_transform: Callable[[], Callable[[pa.Array], pa.Array]],
    return_type: str,
    max_bytes: int = SLICE_BYTES,
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF over a string or binary column, treating nulls as empty values.

    Each task calls ``make_transform`` once and applies the returned function to each slice from :func:`iter_slices`.
    """

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        transform = None
        for values in iter_slices(batches, max_bytes):
            transform = transform or make_transform()
            yield transform(values)

    # Mark the UDF nondeterministic so the optimizer does not evaluate it once for a filter and again for the output.
    return arrow_udf(apply, return_type).asNondeterministic()


def iter_slices(
    batches: Iterable[pa.Array], max_bytes: int = SLICE_BYTES
) -> Iterator[pa.Array]:
    """Split batches into slices of at most ``max_bytes``, replacing nulls with empty values.

    Values are never split, so an oversized value gets its own slice.
    """
    for batch in batches:
        for start, end in iter_row_ranges(byte_view(batch)[1], max_bytes):
            yield batch[start:end].fill_null("")
            pa.default_memory_pool().release_unused()


def iter_row_ranges(
    offsets: np.ndarray, max_elements: int
) -> Iterator[tuple[int, int]]:
    """Yield half-open row ranges with at most ``max_elements`` elements each. An oversized row gets its own range."""
    start = 0
    while start < len(offsets) - 1:
        end = max(
            start + 1,
            int(offsets.searchsorted(offsets[start] + max_elements, "right")) - 1,
        )
        yield start, end
        start = end


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to start offsets, followed by the end offset of the last row."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``[start, start + length)`` into one index array."""
    offsets = lengths_to_offsets(lengths)
    indices = np.arange(offsets[-1])
    indices += np.repeat(starts - offsets[:-1], lengths)
    return indices


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each row using a 64-bit accumulator. Empty rows sum to 0."""
    sums = np.zeros(
        len(offsets) - 1, np.float64 if values.dtype.kind == "f" else np.int64
    )
    is_nonempty = np.diff(offsets) > 0
    sums[is_nonempty] = np.add.reduceat(
        values, offsets[:-1][is_nonempty], dtype=sums.dtype
    )
    return sums


def byte_view(
    values: pa.Array, dtype: np.typing.DTypeLike = np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat ``dtype`` view of a string or binary array's data buffer, and the row offsets into that view."""
    values = values.cast(pa.large_binary())
    itemsize = np.dtype(dtype).itemsize
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    data = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
    return data.view(dtype), (offsets - offsets[0]) // itemsize


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from flat data and row offsets. This is the inverse of :func:`byte_view`."""
    byte_offsets = pa.array(np.asarray(offsets) * data.itemsize, pa.int32())
    return pa.Array.from_buffers(
        pa.binary(),
        len(offsets) - 1,
        [None, byte_offsets.buffers()[1], pa.py_buffer(data)],
    )


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.Array:
    """Build an Arrow struct array from one array per field."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def hash_values(values: pa.Array) -> np.ndarray:
    """Compute a 64-bit hash of each string or binary value. Hashes are stable across processes."""
    byte_strings = values.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, byte_strings), np.uint64, len(byte_strings)
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


class EncodedWords:
    """Texts split on ASCII whitespace and dictionary-encoded, so that each distinct word can be processed once.

    ``codes`` holds each word's index in ``distinct``, and ``offsets`` holds each text's start index in ``codes``.
    """

    def __init__(self, texts: pa.Array):
        word_lists = pc.ascii_split_whitespace(texts)
        encoded = word_lists.flatten().dictionary_encode()
        self.distinct = encoded.dictionary
        codes = encoded.indices.to_numpy()
        offsets = word_lists.offsets.to_numpy()
        empty_indices = np.flatnonzero(codes == self.distinct.index("").as_py())
        self.codes = np.delete(codes, empty_indices)
        self.offsets = offsets - empty_indices.searchsorted(offsets)
        self.lengths = np.diff(self.offsets)

    def padded(self, min_length: int | np.ndarray) -> EncodedWords:
        """Return a copy with each text right-padded with empty strings to at least ``min_length`` words."""
        padded = copy.copy(self)
        pad_lengths = np.maximum(min_length - self.lengths, 0)
        padded.distinct = pa.concat_arrays(
            [self.distinct, pa.array([""], self.distinct.type)]
        )
        padded.codes = np.insert(
            self.codes, np.repeat(self.offsets[1:], pad_lengths), len(self.distinct)
        )
        padded.lengths = self.lengths + pad_lengths
        padded.offsets = lengths_to_offsets(padded.lengths)
        return padded

    def windows(self, ngram_size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the hash, text index and start index in ``codes`` of every word n-gram within each text."""
        ngram_counts = np.maximum(self.lengths - ngram_size + 1, 0)
        starts = concat_ranges(self.offsets[:-1], ngram_counts)
        hashes = word_hashes = hash_values(self.distinct)[self.codes]
        for shift in range(1, ngram_size):
            hashes = mix64(hashes[:-1]) + word_hashes[shift:]
        return (
            mix64(hashes[starts]),
            offsets_to_row_indices(lengths_to_offsets(ngram_counts)),
            starts,
        )
