"""A two-level index from URLs to the archive records that captured them.

The lower level stores one sorted line per capture, ``<key> <JSON>``, in compressed blocks. The upper level is a sparse
block directory with the first and last key of each block. A lookup binary-searches the directory and then reads only
the byte ranges of the blocks that may contain its keys. Keys begin with the reversed host, so a page, a site section
and a domain with all its subdomains each map to a key range.

An index folder contains ``blocks/*.cdxj.gz``, a sidecar block directory for each of these files, and the manifest
table ``files`` with their key ranges. Only files listed in the manifest belong to the index.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterable, Iterator, Sequence
from functools import cached_property, lru_cache
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    concat,
    explode,
    from_json,
    inline,
    left,
    lit,
    lower,
    md5,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    reverse,
    sort_array,
    split,
    struct,
    to_json,
    transform,
    when,
)

from caretrail.functions.columns import as_column, null_to_empty
from caretrail.llm.gzip_members import (
    LOCATION_SCHEMA,
    Location,
    MemberWriter,
    repartition_by_stripe,
    read_members,
)
from caretrail.sources.folders import Folder
from caretrail.sources.tables import read_parquet
from caretrail.sources.task_files import TaskFolder

CAPTURE_SCHEMA = f"page_id long, record_type string, digest string, {LOCATION_SCHEMA}"
PLACEHOLDER_URL = "about:blank"

LINES_PER_BLOCK = 3000
INDEX_FILE_BYTES = 1 << 30

# Longer keys are truncated and suffixed with a hash of the full key. With at most MAX_WRITERS tasks, each starting a
# new file per gigabyte of index, this keeps the manifest below 40 MB for 100 billion captures.
KEY_BYTES = 1000
MAX_WRITERS = 8192

ROWS_PER_BATCH = 10_000

_FILE_RANGES_SCHEMA = "first string, last string, file string"
_DIRECTORY_SUFFIX = ".idx"
_URL_PATTERN = r"\A(?:[A-Za-z][A-Za-z0-9+.-]*+://(?:[^/?#@]*+@)?+([^/?#]*+))?+([^?#]*+)\??+([^#]*+)"

# Keys are printable ASCII, so these sentinels sort before and after any character that can follow a key prefix.
_LOWEST, _HIGHEST = " ", "\x7f"


def as_uri(url: Column | str) -> Column:
    """Percent-encode spaces and characters outside printable ASCII. Null or empty URLs become ``about:blank``."""
    url, unprintable = as_column(url), "[^!-~]"

    def percent_encode(segment: Column) -> Column:
        return when(
            segment.rlike(unprintable), regexp_replace(F.hex(segment), "..", "%$0")
        ).otherwise(segment)

    segments = regexp_extract_all(url, lit(f"[!-~]++|{unprintable}++"), 0)
    encoded_url = when(
        url.rlike(unprintable), array_join(transform(segments, percent_encode), "")
    ).otherwise(url)
    return when(null_to_empty(url) == "", PLACEHOLDER_URL).otherwise(encoded_url)


def with_url_key(rows: DataFrame, url_col: str = "url") -> DataFrame:
    """Add a canonical URL sort ``key``: ``http://www.Example.org:80/a?y&x#z`` becomes ``org,example)/a?x&y``.

    Scheme, user, a leading ``www``, ports 80 and 443 and the fragment are dropped, the host is lower-cased and
    reversed, and query parameters are sorted. Text without ``://`` is treated as a path on an empty host.
    """
    url_parts = [
        regexp_extract("key", _URL_PATTERN, i).alias(name)
        for i, name in enumerate(["site", "path", "query"], 1)
    ]
    parsed_df = rows.withColumn("key", as_uri(url_col)).withColumn(
        "key", struct(*url_parts)
    )
    host = regexp_replace(lower("key.site"), r"\Awww\d*\.|\.?(:\d*)?\z", "")
    port = regexp_extract("key.site", r":(?!80\z|443\z)\d+\z", 0)
    sorted_params = array_join(sort_array(split("key.query", "&")), "&")
    query = when(col("key.query") != "", concat(lit("?"), sorted_params)).otherwise("")
    full_key = concat(
        array_join(reverse(split(host, r"\.")), ","), port, lit(")"), "key.path", query
    )
    truncated_key = concat(left("key", lit(KEY_BYTES)), lit("#"), md5("key"))
    bounded_key = when(octet_length("key") > KEY_BYTES, truncated_key).otherwise(
        col("key")
    )
    return parsed_df.withColumn("key", full_key).withColumn("key", bounded_key)


class CaptureIndex:
    """A capture index in ``folder``. Lookups return each match once, with ``key`` and the ``CAPTURE_SCHEMA`` columns.

    Lookup DataFrames can be of any size. Blocks are assigned to tasks after the directory search, so a range covering
    a large fraction of the captures is read in parallel, and a block needed by many lookups is read only once.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = Folder(spark, folder).path

    def write(
        self, captures: DataFrame, lines_per_block: int = LINES_PER_BLOCK
    ) -> None:
        """Index a materialized table with ``key`` and the ``CAPTURE_SCHEMA`` columns. Hot keys are split across tasks."""
        Folder(self.spark, self.folder).make("blocks")
        blocks_dir = f"{self.folder}/blocks"

        def write_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            with MemberWriter(blocks_dir, ".cdxj.gz", INDEX_FILE_BYTES) as writer:
                blocks = [
                    (
                        lines[0][0],
                        lines[-1][0],
                        *writer.add(
                            "".join(
                                f"{key} {payload}\n" for key, payload in lines
                            ).encode()
                        ),
                    )
                    for lines in _iter_chunks(_iter_rows(batches), lines_per_block)
                ]
            for file_name, file_blocks in groupby(blocks, itemgetter(2)):
                entries = [
                    (first, last, str(offset), str(length))
                    for first, last, _, offset, length in file_blocks
                ]
                with TaskFolder(blocks_dir).create(
                    file_name + _DIRECTORY_SUFFIX
                ) as sidecar:
                    sidecar.write(
                        "".join(" ".join(entry) + "\n" for entry in entries).encode()
                    )
                yield from _iter_record_batches(
                    [(entries[0][0], entries[-1][1], file_name)],
                    ["first", "last", "file"],
                )

        sort_cols = ["key", "file", "offset"]
        exceeds_max_writers = (
            int(self.spark.conf.get("spark.sql.shuffle.partitions")) > MAX_WRITERS
        )
        sorted_df = captures.repartitionByRange(
            *([MAX_WRITERS] if exceeds_max_writers else []), *sort_cols
        ).sortWithinPartitions(*sort_cols)
        lines = sorted_df.select("key", to_json(struct(*captures.drop("key").columns)))
        lines.mapInArrow(write_blocks, _FILE_RANGES_SCHEMA).write.parquet(
            f"{self.folder}/files"
        )

    def of_urls(self, urls_df: DataFrame) -> DataFrame:
        """Look up the captures of each ``url`` by its canonical key. Duplicate and unknown URLs add no rows."""
        keys_df = (
            with_url_key(urls_df.select("url"))
            .select(col("key").alias("low"))
            .distinct()
        )
        return self.between(keys_df.withColumn("high", concat("low", lit(_LOWEST))))

    def of_prefix(self, url: str) -> DataFrame:
        """Return the captures that match the host and path prefix of ``url``."""
        key = self._key(url)
        if len(key) > KEY_BYTES:
            raise ValueError(f"A prefix can have {KEY_BYTES} characters at most.")
        return self._beginning_with(key)

    def of_domain(self, domain: str) -> DataFrame:
        """Return the captures for a host such as ``example.org`` and all its subdomains, on any port."""
        host = self._key(f"http://{domain}").partition(")")[0]
        return self._beginning_with(*[host + delimiter for delimiter in "),:"])

    def everything(self) -> DataFrame:
        """Return all captures."""
        return self._beginning_with("")

    def between(self, ranges: DataFrame) -> DataFrame:
        """Return the captures whose key falls in one of the ``[low, high)`` ranges, which must be disjoint."""
        blocks_dir = f"{self.folder}/blocks"

        def search_blocks(requests: Iterator[tuple]) -> Iterator[tuple[str, str]]:
            for location, block_requests in groupby(
                requests, lambda request: Location(*request[2:])
            ):
                [block] = read_members(blocks_dir, [location])
                lines = block.decode().splitlines()
                keys = [line[: line.index(" ")] for line in lines]
                for low, high, *_ in block_requests:
                    for i in range(bisect_left(keys, low), bisect_left(keys, high)):
                        yield keys[i], lines[i][len(keys[i]) + 1 :]

        requests_df = repartition_by_stripe(self.blocks(ranges), stripe_bytes=1)
        schema = "key string, rest string"
        matches_df = requests_df.mapInArrow(
            lambda rows: _iter_record_batches(
                search_blocks(_iter_rows(rows)), ["key", "rest"]
            ),
            schema,
        )
        return matches_df.select(
            "key", inline(array(from_json("rest", CAPTURE_SCHEMA)))
        )

    def blocks(self, ranges: DataFrame) -> DataFrame:
        """Pair each range with the location of every block it overlaps, without reading any blocks.

        The ranges are partitioned and sorted by key, so each task loads only the few block directories it needs.
        """
        blocks_dir = f"{self.folder}/blocks"
        manifest = self._listing

        def locate_blocks(requests: Iterator[tuple[str, str]]) -> Iterator[tuple]:
            file_ranges = _KeyRanges(manifest.value)
            load_directory = lru_cache(4)(
                lambda file_name: _read_directory(blocks_dir, file_name)
            )
            for low, high in requests:
                for (file_name,) in file_ranges.overlapping(low, high):
                    for offset, length in load_directory(file_name).overlapping(
                        low, high
                    ):
                        yield low, high, file_name, int(offset), int(length)

        sorted_df = (
            ranges.select("low", "high")
            .repartitionByRange("low")
            .sortWithinPartitions("low")
        )
        column_names = ["low", "high", *Location._fields]
        schema = f"low string, high string, {LOCATION_SCHEMA}"
        return sorted_df.mapInArrow(
            lambda rows: _iter_record_batches(
                locate_blocks(_iter_rows(rows)), column_names
            ),
            schema,
        )

    @cached_property
    def _listing(self) -> Broadcast:
        file_ranges = read_parquet(
            self.spark, _FILE_RANGES_SCHEMA, f"{self.folder}/files"
        ).collect()
        return self.spark.sparkContext.broadcast(sorted(map(tuple, file_ranges)))

    def _key(self, url: str) -> str:
        return (
            with_url_key(
                self.spark.range(1, numPartitions=1).select(lit(url).alias("url"))
            )
            .first()
            .key
        )

    def _beginning_with(self, *prefixes: str) -> DataFrame:
        prefixes_df = self.spark.range(1, numPartitions=1).select(
            explode(lit(list(prefixes))).alias("low")
        )
        return self.between(
            prefixes_df.withColumn("high", concat("low", lit(_HIGHEST)))
        )


class _KeyRanges:
    """A range lookup over sorted ``(first_key, last_key, *metadata)`` rows. A key can span several ranges."""

    def __init__(self, rows: Sequence[Sequence[str]]):
        self._firsts = [row[0] for row in rows]
        self._lasts = [row[1] for row in rows]
        self._details = [row[2:] for row in rows]

    def overlapping(self, low: str, high: str) -> Sequence[Sequence[str]]:
        return self._details[
            bisect_left(self._lasts, low) : bisect_left(self._firsts, high)
        ]


def _read_directory(blocks_dir: str, file_name: str) -> _KeyRanges:
    with TaskFolder(blocks_dir).open(file_name + _DIRECTORY_SUFFIX) as sidecar:
        return _KeyRanges(
            [line.split(" ") for line in sidecar.read().decode().splitlines()]
        )


def _iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*[column.to_pylist() for column in batch.columns])


def _iter_chunks(rows: Iterable[tuple], chunk_size: int) -> Iterator[list[tuple]]:
    rows = iter(rows)
    return iter(lambda: list(islice(rows, chunk_size)), [])


def _iter_record_batches(
    rows: Iterable[tuple], column_names: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    for chunk in _iter_chunks(rows, ROWS_PER_BATCH):
        yield pa.record_batch([*map(pa.array, zip(*chunk))], names=column_names)
