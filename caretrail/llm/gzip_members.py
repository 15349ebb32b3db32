"""Read and write multi-member gzip files, in which each member is compressed separately and readable by byte range.

Any gzip reader sees such a file as one stream. Web archives and their index both use this format.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter
from typing import BinaryIO, NamedTuple

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, floor

from caretrail.sources.task_files import TaskFolder

LOCATION_SCHEMA = "file string, offset long, length long"
COMPRESSION_LEVEL = 4

# Adjacent members are coalesced into range requests of up to this size. Tasks are assigned stripes of a few requests.
REQUEST_BYTES = 1 << 20
STRIPE_BYTES = 4 * REQUEST_BYTES

# A scan copies any bytes read past the end of a member, so the read buffer is kept small.
SCAN_BYTES = 1 << 15

_GZIP_WBITS = 16 + zlib.MAX_WBITS


class Location(NamedTuple):
    """The file and byte range of a gzip member."""

    file: str
    offset: int
    length: int


class MemberWriter:
    """Appends gzip members to per-task files, rolling over to a new file once one reaches ``target_file_bytes``.

    Each task attempt uses unique file names, so retried or speculative tasks never conflict, and orphaned files from
    a lost executor are never referenced.
    """

    def __init__(self, folder: str, suffix: str, target_file_bytes: int):
        self._folder = TaskFolder(folder)
        self._suffix = suffix
        self._file_bytes = target_file_bytes
        self._stem = (
            f"part-{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex[:12]}"
        )
        self._stream: pa.NativeFile | None = None
        self._name, self._size, self._n_files = "", 0, 0

    def __enter__(self) -> MemberWriter:
        return self

    def __exit__(self, *_: object) -> None:
        self._close()

    def add(self, content: bytes) -> Location:
        """Compress and append one member."""
        if self._stream is None or self._size >= self._file_bytes:
            self._close()
            self._name = f"{self._stem}-{self._n_files:05d}{self._suffix}"
            self._stream, self._size, self._n_files = (
                self._folder.create(self._name),
                0,
                self._n_files + 1,
            )
        compressor = zlib.compressobj(COMPRESSION_LEVEL, wbits=_GZIP_WBITS)
        length = self._stream.write(compressor.compress(content) + compressor.flush())
        self._size += length
        return Location(self._name, self._size - length, length)

    def _close(self) -> None:
        if self._stream is not None:
            self._stream.close()


def repartition_by_stripe(
    locations_df: DataFrame, stripe_bytes: int = STRIPE_BYTES
) -> DataFrame:
    """Repartition rows by file and byte-range stripe, and sort each partition by ``file`` and ``offset``.

    The rows are tiny compared with the data they reference, so the partition count is fixed rather than left to AQE.
    """
    n_partitions = int(
        locations_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    stripe = floor(col("offset") / stripe_bytes)
    return locations_df.repartition(n_partitions, "file", stripe).sortWithinPartitions(
        "file", "offset"
    )


def read_members(folder: str, locations: Iterable[Location]) -> Iterator[bytes]:
    """Yield each member's decompressed, CRC-checked content. Sorted, adjacent locations share a range request."""
    task_folder = TaskFolder(folder)
    for file_name, file_locations in groupby(locations, itemgetter(0)):
        with task_folder.open(file_name) as stream:
            for group in _group_adjacent_locations(file_locations):
                start, end = group[0].offset, group[-1].offset + group[-1].length
                buffer = memoryview(stream.read_at(end - start, start))
                for _, offset, length in group:
                    try:
                        yield zlib.decompress(
                            buffer[offset - start : offset - start + length],
                            _GZIP_WBITS,
                        )
                    except zlib.error as error:
                        raise OSError(
                            f"{file_name} is damaged at byte {offset}: {error}"
                        ) from error


def scan_members(
    file_name: str, stream: BinaryIO
) -> Iterator[tuple[Location, bytes, int]]:
    """Yield each member's location, first ``REQUEST_BYTES`` of content and uncompressed size, in file order.

    Members of any size are checked against their CRC in bounded memory.
    """
    offset, buffer = 0, b""
    while buffer := buffer or stream.read(SCAN_BYTES):
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        head = b""
        size = 0
        while not decompressor.eof:
            buffer = buffer or stream.read(SCAN_BYTES)
            try:
                content = decompressor.decompress(buffer, REQUEST_BYTES)
            except zlib.error as error:
                raise OSError(
                    f"{file_name} is damaged at byte {offset}: {error}"
                ) from error
            if not (buffer or content or decompressor.eof):
                raise OSError(
                    f"{file_name} is damaged at byte {offset}: the file is cut off"
                )
            head = head + content[: REQUEST_BYTES - len(head)]
            size = size + len(content)
            buffer = (
                decompressor.unused_data
                if decompressor.eof
                else decompressor.unconsumed_tail
            )
        start = offset
        offset = stream.tell() - len(buffer)
        yield Location(file_name, start, offset - start), head, size


def _group_adjacent_locations(
    locations: Iterable[Location],
) -> Iterator[list[Location]]:
    group: list[Location] = []
    for location in locations:
        if group and (
            location.offset != group[-1].offset + group[-1].length
            or location.offset - group[0].offset >= REQUEST_BYTES
        ):
            yield group
            group = []
        group.append(location)
    yield group
