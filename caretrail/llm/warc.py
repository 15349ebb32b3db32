"""Store web pages in WARC 1.1 archives (ISO 28500) and retrieve them through a capture index.

Spark expressions serialize and parse the records; Python tasks only write compressed files and read byte ranges. An
archive folder contains ``archives/*.warc.gz``, an ``index`` (see :mod:`caretrail.llm.capture_index`) and a text
``manifest``. External tools should read only the archives in the manifest, since failed tasks may leave orphan files.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from datetime import datetime, timezone
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    format_string,
    isnull,
    length,
    lit,
    md5,
    raise_error,
    regexp_extract_all,
    regexp_replace,
    sha2,
    str_to_map,
    struct,
    substring_index,
    when,
)

from caretrail.functions.columns import null_to_empty
from caretrail.llm.capture_index import (
    LINES_PER_BLOCK,
    CaptureIndex,
    as_uri,
    with_url_key,
)
from caretrail.llm.documents import ARROW_BATCH_BYTES, checkpoint_to_table
from caretrail.llm.gzip_members import (
    LOCATION_SCHEMA,
    Location,
    MemberWriter,
    repartition_by_stripe,
    read_members,
    scan_members,
)
from caretrail.operators.joins import join_lookup
from caretrail.operators.ordering import first_per_key
from caretrail.sources.folders import Folder
from caretrail.sources.inbox import Inbox

RESPONSE, REVISIT = "response", "revisit"
MIN_REVISIT_BYTES = 100

# The WARC standard's recommended archive size, and its profile URI for identical-payload revisits.
ARCHIVE_BYTES = 10**9
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_LINE_END = "\r\n"
_HEADER_END = b"\r\n\r\n"
_READ_FIELDS = (
    "WARC-Type",
    "WARC-Record-ID",
    "WARC-Target-URI",
    "WARC-Payload-Digest",
    "WARC-Refers-To",
    "WARC-Refers-To-Target-URI",
    "Page-ID",
    "Content-Type",
    "Content-Length",
)


class WebArchive:
    """WARC archives and their capture index under ``folder``, which must be accessible from every executor."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = Folder(spark, folder).path
        self.index = CaptureIndex(spark, f"{self.folder}/index")

    def write(
        self,
        pages: DataFrame,
        captured_at: datetime | None = None,
        min_revisit_bytes: int = MIN_REVISIT_BYTES,
        archive_bytes: int = ARCHIVE_BYTES,
        lines_per_block: int = LINES_PER_BLOCK,
    ) -> None:
        """Write and index one record per ``(page_id, url, html)`` row, timestamped ``captured_at`` (default: now).

        The payload is the full UTF-8 HTML, or empty for null. Payloads of at least ``min_revisit_bytes`` are
        deduplicated: the page with the lowest id (nulls last, ties broken by URL) becomes a ``response``, and the rest
        become ``revisit`` records with no payload. Rows equal in all three columns each produce an identical record.
        URLs are encoded with :func:`as_uri`. Other columns are ignored, and empty input produces no archives.

        The input is scanned twice, first to compute digests. Pages are shuffled only if the duplicate digests are too
        many to broadcast, in which case skewed digests are split across tasks.
        """
        Folder(self.spark, self.folder).make("archives")
        archives_dir = f"{self.folder}/archives"

        def write_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            with MemberWriter(archives_dir, ".warc.gz", archive_bytes) as writer:
                for batch in filter(len, batches):
                    locations = zip(
                        *[writer.add(record.as_py()) for record in batch["record"]]
                    )
                    columns = [*batch.columns[:-1], *map(pa.array, locations)]
                    yield pa.record_batch(
                        columns, names=[*batch.schema.names[:-1], *Location._fields]
                    )

        record = _build_warc_record(captured_at or datetime.now(timezone.utc)).alias(
            "record"
        )
        keyed_pages = with_url_key(_with_originals(pages, min_revisit_bytes))
        records = keyed_pages.select("key", "page_id", "record_type", "digest", record)
        schema = f"key string, page_id long, record_type string, digest string, {LOCATION_SCHEMA}"
        captures = checkpoint_to_table(records.mapInArrow(write_partition, schema))
        captures.select("file").distinct().write.text(f"{self.folder}/manifest")
        self.index.write(captures, lines_per_block)

    def index_archives(self, lines_per_block: int = LINES_PER_BLOCK) -> None:
        """Index existing files in ``archives``, such as crawler output. The folder must not have an index yet.

        Reads the files in the manifest, or all ``.warc.gz`` files if there is none; tasks stream one file at a time.
        Only HTTP responses and revisits are indexed. The job fails without writing an index if a file is corrupt
        or does not compress each record separately, which range reads require.
        """
        archives, manifest = (
            Folder(self.spark, f"{self.folder}/{name}")
            for name in ("archives", "manifest")
        )
        if manifest.exists():
            names = [name for (name,) in self.spark.read.text(manifest.path).collect()]
        else:
            names = archives.files("*.warc.gz")
        members = Inbox(self.spark, archives.path, names).visit(
            _scan_headers, f"{LOCATION_SCHEMA}, header string, n_bytes long"
        )
        fields = col("fields")
        is_single_record = (
            fields["Content-Length"].try_cast("long").eqNullSafe(col("n_bytes"))
        )
        format_error = raise_error(
            format_string("%s has no single WARC record at byte %d", "file", "offset")
        )
        parsed = members.withColumn("fields", _fields("header")).select(
            fields["WARC-Target-URI"].alias("url"),
            fields["Page-ID"].cast("long").alias("page_id"),
            when(is_single_record, fields["WARC-Type"])
            .otherwise(format_error)
            .alias("record_type"),
            substring_index(fields["WARC-Payload-Digest"], ":", -1).alias("digest"),
            fields["Content-Type"].startswith("application/http").alias("is_http"),
            *Location._fields,
        )
        record_type = col("record_type")
        captures = parsed.filter(
            (record_type == REVISIT) | ((record_type == RESPONSE) & col("is_http"))
        )
        self.index.write(
            checkpoint_to_table(with_url_key(captures).drop("url", "is_http")),
            lines_per_block,
        )

    def records(self, captures: DataFrame) -> DataFrame:
        """Read the record at each capture's location without resolving revisits. A corrupt record fails the job.

        Returns ``page_id``, ``url``, ``record_type``, ``record_id``, the declared ``digest`` and the ``payload``.
        Revisits have no payload and reference their response through ``original_id`` and ``original_url``.
        """
        archives_dir = f"{self.folder}/archives"

        def read_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            locations = (
                Location(**row) for batch in batches for row in batch.to_pylist()
            )
            rows, buffered_bytes = [], 0
            for record in read_members(archives_dir, locations):
                header, *block = record.removesuffix(_HEADER_END).split(_HEADER_END, 2)
                rows.append(
                    {
                        "header": header.decode(errors="replace"),
                        "payload": b"".join(block[1:]),
                    }
                )
                buffered_bytes += len(record)
                if buffered_bytes >= ARROW_BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows)
                    rows, buffered_bytes = [], 0
            if rows:
                yield pa.RecordBatch.from_pylist(rows)

        raw = repartition_by_stripe(captures.select(*Location._fields)).mapInArrow(
            read_partition, "header string, payload binary"
        )
        fields = col("fields")
        return raw.withColumn("fields", _fields("header")).select(
            fields["Page-ID"].cast("long").alias("page_id"),
            fields["WARC-Target-URI"].alias("url"),
            fields["WARC-Type"].alias("record_type"),
            fields["WARC-Record-ID"].alias("record_id"),
            substring_index(fields["WARC-Payload-Digest"], ":", -1).alias("digest"),
            fields["WARC-Refers-To"].alias("original_id"),
            fields["WARC-Refers-To-Target-URI"].alias("original_url"),
            "payload",
        )

    def fetch(
        self, captures: DataFrame, payload_exprs: Mapping[str, Column] | None = None
    ) -> DataFrame:
        """Return each capture's ``page_id``, ``url``, ``record_type``, full ``payload`` and ``refers_to`` page id.

        Revisits resolve to the payload of their response, which is looked up in the index and read once, even if it
        is not in ``captures``. ``payload_exprs`` maps output names to expressions over ``payload``, which are evaluated
        in the reading task and returned instead of it. A revisit with no original URL falls back to its own, and one
        whose response is missing gets nulls. Payloads are returned as stored; transfer encodings are not decoded.
        """
        payload_cols = [
            column.alias(name)
            for name, column in (payload_exprs or {"payload": col("payload")}).items()
        ]
        metadata_cols = ["page_id", "url", "record_type"]
        is_revisit = col("record_type") == REVISIT
        captures = checkpoint_to_table(
            captures.select("record_type", *Location._fields)
        )
        null_refers_to = lit(None).cast("long").alias("refers_to")
        responses = self.records(captures.filter(~is_revisit)).select(
            *metadata_cols, *payload_cols, null_refers_to
        )
        if captures.filter(is_revisit).isEmpty():
            return responses

        revisits = checkpoint_to_table(
            self.records(captures.filter(is_revisit)).drop("payload")
        )
        lookup_keys = checkpoint_to_table(
            revisits.select(
                coalesce("original_url", "url").alias("url"), "digest"
            ).distinct()
        )
        candidates = join_lookup(
            self.index.of_urls(lookup_keys).filter(~is_revisit),
            lookup_keys.select("digest"),
            "digest",
            "semi",
        )
        originals = self.records(
            first_per_key(candidates, ["digest"], ["file", "offset"])
        )
        join_key = col("digest").alias("_digest")
        originals = checkpoint_to_table(
            originals.select(join_key, *payload_cols, col("page_id").alias("refers_to"))
        )
        resolved = join_lookup(
            revisits.select(*metadata_cols, join_key), originals, "_digest", "left"
        )
        return responses.unionByName(resolved.drop("_digest"))


def _scan_headers(name: str, stream: BinaryIO) -> Iterator[dict]:
    """Yield each gzip member's location, WARC header and block size ``n_bytes`` (assuming it holds a single record)."""
    for location, head, size in scan_members(name, stream):
        header = head.partition(_HEADER_END)[0]
        n_bytes = size - len(header) - 2 * len(_HEADER_END)
        yield location._asdict() | {
            "header": header.decode(errors="replace"),
            "n_bytes": n_bytes,
        }


def _fields(header_col: str) -> Column:
    """Parse a header's ``_READ_FIELDS`` into a map. Other fields are skipped, as they could produce duplicate keys."""
    lines = regexp_extract_all(
        header_col, lit(rf"\r\n((?:{'|'.join(_READ_FIELDS)}):[^\r]*+)")
    )
    return str_to_map(array_join(lines, _LINE_END), lit(_LINE_END), lit(": *"))


def _with_originals(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Return pages with their ``payload``, ``digest``, ``record_type`` and, for duplicate payloads, ``original``."""
    payload = null_to_empty("html").cast("binary").alias("payload")
    df = pages.select(col("page_id").cast("long"), as_uri("url").alias("url"), payload)
    df = df.withColumn("digest", sha2("payload", 256))
    sort_key = struct(isnull("page_id").alias("unnumbered"), "page_id", "url")
    by_digest = df.filter(length("payload") >= min_revisit_bytes).groupBy("digest")
    duplicates = (
        by_digest.agg(F.min(sort_key).alias("original"), count("*").alias("n"))
        .filter(col("n") > 1)
        .drop("n")
    )
    record_type = when(sort_key != col("original"), REVISIT).otherwise(RESPONSE)
    return join_lookup(
        df, checkpoint_to_table(duplicates), "digest", "left"
    ).withColumn("record_type", record_type)


def _build_warc_record(captured_at: datetime) -> Column:
    """Serialize a full record: the WARC header, the HTTP header and, for responses, the payload."""
    is_revisit = col("record_type") == REVISIT
    payload_size = length("payload")
    http_header = _build_header(
        "HTTP/1.1 200 OK",
        {
            "Content-Type": lit("text/html; charset=utf-8"),
            "Content-Length": payload_size,
        },
    )
    fields = {
        "WARC-Type": col("record_type"),
        "WARC-Record-ID": _record_id("page_id", "url"),
        "WARC-Date": lit(f"{captured_at.astimezone(timezone.utc):%Y-%m-%dT%H:%M:%SZ}"),
        "WARC-Target-URI": col("url"),
        "WARC-Payload-Digest": concat(lit("sha256:"), "digest"),
        "WARC-Profile": when(is_revisit, REVISIT_PROFILE),
        "WARC-Refers-To": when(
            is_revisit, _record_id("original.page_id", "original.url")
        ),
        "WARC-Refers-To-Target-URI": when(is_revisit, col("original.url")),
        "Page-ID": col("page_id"),
        "Content-Type": lit("application/http; msgtype=response"),
        "Content-Length": length(http_header)
        + when(is_revisit, 0).otherwise(payload_size),
    }
    payload = when(is_revisit, lit(b"")).otherwise(col("payload"))
    return concat(
        _build_header("WARC/1.1", fields), http_header, payload, lit(_HEADER_END)
    )


def _build_header(first_line: str, fields: Mapping[str, Column]) -> Column:
    """Serialize a header and its terminating blank line, omitting null fields."""
    lines = [
        concat(lit(f"{name}: "), value.cast("string")) for name, value in fields.items()
    ]
    return concat_ws(_LINE_END, lit(first_line), *lines, lit(_LINE_END)).cast("binary")


def _record_id(page_id_col: str, url_col: str) -> Column:
    """Build a name-based UUID, so revisits can derive their response's id without a join and retries give the same id."""
    md5_hex = md5(concat_ws(" ", "digest", url_col, col(page_id_col).cast("string")))
    return regexp_replace(
        md5_hex, r"\A(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )
