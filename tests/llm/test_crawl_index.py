"""Tests for indexing and range reads of existing archives. All records are synthetic, some intentionally corrupt."""

from __future__ import annotations

import gzip
import io
import random
import shutil

import pytest

from caretrail.llm import jobs
from caretrail.llm.gzip_members import REQUEST_BYTES, SCAN_BYTES, scan_members
from caretrail.llm.warc import WebArchive
from tests.files import deliver
from tests.llm.corpus import create_partitioned_df
from tests.llm.test_warc import PAGES_SCHEMA, make_skewed_pages, make_edge_case_pages
from tests.support import assert_rows

HTTP_CONTENT_TYPE_HEADER = "Content-Type: application/http; msgtype=response"


def record(record_type, block, *headers):
    lines = [
        "WARC/1.0",
        f"WARC-Type: {record_type}",
        *headers,
        f"Content-Length: {len(block)}",
    ]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def make_capture_record(record_type, url, digest, payload=None, *headers):
    block = b"" if payload is None else b"HTTP/1.1 200 OK\r\n\r\n" + payload
    return record(
        record_type,
        block,
        f"WARC-Target-URI: {url}",
        f"WARC-Payload-Digest: sha1:{digest}",
        *headers,
    )


def test_scan_finds_members_of_any_size_and_detects_corruption():
    random_bytes = random.Random(2).randbytes
    contents = [
        b"",
        bytes(3 * REQUEST_BYTES),
        *[random_bytes(SCAN_BYTES + delta) for delta in range(-40, 5)],
        b"x",
    ]
    compressed = b"".join(map(gzip.compress, contents))
    members = list(scan_members("a", io.BytesIO(compressed)))
    assert [
        gzip.decompress(compressed[offset : offset + length])
        for (_, offset, length), _, _ in members
    ] == contents
    assert [rest for _, *rest in members] == [
        [content[:REQUEST_BYTES], len(content)] for content in contents
    ]
    for corrupted in (compressed[:-1], compressed[:-8] + bytes(8)):
        with pytest.raises(
            OSError, match=f"a is damaged at byte {members[-1][0].offset}"
        ):
            list(scan_members("a", io.BytesIO(corrupted)))


def test_fetches_third_party_crawl_pages_via_index(spark, tmp_path):
    repeated_headers = ["WARC-Concurrent-To: <urn:a>", "WARC-Concurrent-To: <urn:b>"]
    files = {
        "1.warc.gz": [
            record("warcinfo", b"software: none"),
            record(
                "response",
                b"a.example. 60 IN A 192.0.2.1",
                "WARC-Target-URI: dns:a.example",
            ),
            make_capture_record(
                "request", "http://a.example/", "R", b"", HTTP_CONTENT_TYPE_HEADER
            ),
            make_capture_record(
                "response",
                "http://a.example/",
                "A",
                b"one\r\n\r\n\xff",
                HTTP_CONTENT_TYPE_HEADER,
                *repeated_headers,
            ),
            make_capture_record(
                "response", "http://b.example/", "B", b"two", HTTP_CONTENT_TYPE_HEADER
            ),
        ],
        "2.warc.gz": [
            make_capture_record("revisit", "https://www.a.example/", "A"),
            make_capture_record(
                "revisit",
                "http://m.a.example/",
                "B",
                b"",
                HTTP_CONTENT_TYPE_HEADER,
                "WARC-Refers-To-Target-URI: http://b.example/",
            ),
            make_capture_record("revisit", "http://a.example/elsewhere", "C"),
        ],
        "3.warc.gz": [],
    }
    deliver(
        tmp_path / "archives",
        {
            name: b"".join(map(gzip.compress, records))
            for name, records in files.items()
        },
    )
    assert jobs.index_crawl(spark, str(tmp_path)).count() == 5
    archive = WebArchive(spark, str(tmp_path))
    assert_rows(
        archive.fetch(archive.index.of_domain("a.example")).select(
            "url", "record_type", "payload"
        ),
        [
            ("http://a.example/", "response", b"one\r\n\r\n\xff"),
            ("https://www.a.example/", "revisit", b"one\r\n\r\n\xff"),
            ("http://m.a.example/", "revisit", b"two"),
            ("http://a.example/elsewhere", "revisit", None),
        ],
    )


def test_rebuilds_missing_index_from_archives_in_manifest(spark, tmp_path):
    archive = WebArchive(spark, str(tmp_path / "written"))
    archive.write(
        create_partitioned_df(
            spark, make_skewed_pages() + make_edge_case_pages(), PAGES_SCHEMA
        ),
        archive_bytes=20_000,
    )
    copy_dir = shutil.copytree(
        tmp_path / "written", tmp_path / "copy", ignore=shutil.ignore_patterns("index")
    )
    deliver(copy_dir / "archives", {"left-by-a-lost-task.warc.gz": b"\x1f"})
    assert_rows(jobs.index_crawl(spark, str(copy_dir)), archive.index.everything())


def test_rejects_archive_compressed_as_single_gzip_member(spark, tmp_path):
    warc_bytes = record("warcinfo", b"") + make_capture_record(
        "response", "http://a.example/", "A", b"one", HTTP_CONTENT_TYPE_HEADER
    )
    deliver(tmp_path / "archives", {"1.warc.gz": gzip.compress(warc_bytes)})
    with pytest.raises(
        Exception, match="1.warc.gz has no single WARC record at byte 0"
    ):
        jobs.index_crawl(spark, str(tmp_path))
    assert not (tmp_path / "index").exists()


def test_crawl_without_archives_returns_empty_index(spark, tmp_path):
    deliver(tmp_path / "archives", {})
    assert jobs.index_crawl(spark, str(tmp_path)).isEmpty()
