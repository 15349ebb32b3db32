"""Tests that archives are valid WARC files, pages round-trip, and index lookups match a full scan.

All pages and URLs are synthetic, and one archive is deliberately corrupted.
"""

from __future__ import annotations

import gzip
import hashlib
import random
import uuid
from datetime import datetime, timezone
from urllib.parse import quote, urlsplit

import pyarrow.parquet as pq
import pytest

from caretrail.llm import jobs
from caretrail.llm.capture_index import KEY_BYTES, with_url_key
from caretrail.llm.warc import WebArchive
from tests.llm.corpus import (
    create_partitioned_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_rows

PAGES_SCHEMA = "page_id long, url string, html string"
HOSTS = [
    "a.example",
    "www.a.example",
    "m.a.example",
    "a.example:8080",
    "ab.example",
    "a-b.example",
    "b.test",
]
PRINTABLE_ASCII = bytes(range(33, 127))


def make_skewed_pages():
    """Generate pages where one third share a URL and another third share a payload."""
    rng = random.Random(4)
    urls = [
        f"https://{rng.choice(HOSTS)}/{rng.choice(['en', 'end', 'fr'])}/{n}"
        for n in range(300)
    ]
    return [
        (
            n,
            url if n % 3 else "http://b.test/hot",
            generate_text(0 if n % 3 == 1 else n, 40),
        )
        for n, url in enumerate(urls)
    ]


def make_edge_case_pages():
    warc_like_payload = "x\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n" * 5
    return [
        *[
            (n, "http://a.example/", html)
            for n, html in enumerate([None, "", "é" * 49 + "x", "é" * 50] * 2)
        ],
        (20, None, warc_like_payload),
        (21, "", warc_like_payload),
        (None, "http://a.example/unnumbered", warc_like_payload),
        (None, None, None),
        (-3, "no scheme \r\nWARC-Type: 文字 🙂", "\x00" * 200),
        *[(-4, "http://a.example/" + "p" * 50_000, "\x00" * 200)] * 2,
        (2**62, "http://a.example/" + "p" * 50_001, generate_text(1, 200_000)),
    ]


def compute_expected_report(pages):
    payloads = [(html or "").encode() for *_, html in pages]
    expected = []
    for (page_id, _, _), payload in zip(pages, payloads):
        ids = [
            page[0]
            for page, other in zip(pages, payloads)
            if other == payload and page[0] is not None
        ]
        dedup_fields = (
            ("revisit", min(ids))
            if len(payload) >= 100 and page_id != min(ids)
            else ("response", None)
        )
        expected.append(
            (page_id, len(payload), hashlib.sha256(payload).hexdigest(), *dedup_fields)
        )
    return expected


def read_warc_records(path):
    """Yield each record's header fields and content block, parsed according to the WARC standard."""
    with gzip.open(path) as stream:
        while version := stream.readline():
            assert version == b"WARC/1.1\r\n"
            fields = dict(
                line.decode().removesuffix("\r\n").split(": ", 1)
                for line in iter(stream.readline, b"\r\n")
            )
            yield fields, stream.read(int(fields["Content-Length"]))
            assert stream.read(4) == b"\r\n\r\n"


@pytest.fixture(scope="module")
def folder(shuffling_spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("archive") / "a b%41"
    captured_at = datetime(2024, 5, 6, 7, 8, 9, tzinfo=timezone.utc)
    pages = create_partitioned_df(shuffling_spark, make_skewed_pages(), PAGES_SCHEMA)
    WebArchive(shuffling_spark, str(path)).write(
        pages, captured_at, archive_bytes=5000, lines_per_block=7
    )
    return path


@pytest.fixture(scope="module")
def archive(spark, folder):
    return WebArchive(spark, str(folder))


def test_url_keys_are_canonicalized_with_reversed_host(spark):
    expected = {
        "HTTPS://me:secret@WWW2.News.Example.org.:443/A/b?z=1&a=2#top": "org,example,news)/A/b?a=2&z=1",
        "http://example.org:8080?": "org,example:8080)",
        "http://example.org/a b/é?x=http://y": "org,example)/a%20b/%C3%A9?x=http://y",
        "example.org/a": ")example.org/a",
        None: ")about:blank",
    }
    assert_rows(
        with_url_key(
            create_partitioned_df(spark, [(url,) for url in expected], "url string")
        ),
        expected.items(),
    )
    long_keys = with_url_key(
        create_partitioned_df(
            spark, [("x" * 5000 + suffix,) for suffix in "ab"], "url string"
        )
    ).collect()
    assert len({row.key for row in long_keys if len(row.key) < KEY_BYTES + 40}) == 2


def test_independent_reader_recovers_all_pages_from_manifest_archives(folder):
    names = [
        name
        for part in folder.glob("manifest/part-*")
        for name in part.read_text().split()
    ]
    records = [
        record
        for name in names
        for record in read_warc_records(folder / "archives" / name)
    ]
    payloads = {
        fields["WARC-Record-ID"]: block.split(b"\r\n\r\n", 1)[1]
        for fields, block in records
    }
    assert len(names) > 10 and len(payloads) == len(records)
    actual = []
    for fields, _ in records:
        payload = payloads[fields.get("WARC-Refers-To", fields["WARC-Record-ID"])]
        assert (
            fields["WARC-Payload-Digest"]
            == f"sha256:{hashlib.sha256(payload).hexdigest()}"
        )
        has_empty_payload = payloads[fields["WARC-Record-ID"]] == b""
        assert (
            (fields["WARC-Type"] == "revisit")
            == ("WARC-Profile" in fields)
            == has_empty_payload
        )
        assert (
            uuid.UUID(fields["WARC-Record-ID"][1:-1]).version,
            fields["WARC-Date"],
        ) == (3, "2024-05-06T07:08:09Z")
        actual.append(
            (int(fields["Page-ID"]), fields["WARC-Target-URI"], payload.decode())
        )
    assert_rows(actual, make_skewed_pages())


def test_index_is_sorted_and_hot_url_spans_multiple_files(folder):
    contents = [
        gzip.decompress(path.read_bytes()).decode()
        for path in sorted(folder.glob("index/blocks/*.cdxj.gz"))
    ]
    keys = [line.split(" ")[0] for text in contents for line in text.splitlines()]
    assert keys == sorted(keys) and len(keys) == 300
    assert sum("test,b)/hot " in text for text in contents) > 1


def test_index_lookups_match_full_scan(spark, archive):
    def find_page_ids(predicate):
        return [
            (page_id,)
            for page_id, url, _ in make_skewed_pages()
            if predicate(urlsplit(url.replace("www.", "")))
        ]

    urls = [
        "https://WWW.b.test:443/hot#x",
        "http://b.test/hot",
        "http://b.test/ho",
        make_skewed_pages()[1][1],
        "http://z.zz",
        None,
    ]
    by_url = archive.index.of_urls(
        create_partitioned_df(spark, [(url,) for url in urls], "url string")
    )
    assert_rows(
        by_url.select("page_id"), [(1,), *find_page_ids(lambda url: url.path == "/hot")]
    )
    by_prefix = archive.index.of_prefix("http://a.example/en")
    assert_rows(
        by_prefix.select("page_id"),
        find_page_ids(lambda url: url.netloc == "a.example" and url.path[:3] == "/en"),
    )
    by_domain = archive.index.of_domain("a.example")
    assert_rows(
        by_domain.select("page_id"),
        find_page_ids(lambda url: f".{url.hostname}".endswith(".a.example")),
    )
    assert archive.index.everything().count() == 300


def test_single_url_lookup_reads_one_block_and_resolves_revisit(spark, archive):
    page_id, url, html = make_skewed_pages()[100]
    urls_df = create_partitioned_df(spark, [(url,)], "url string")
    assert (
        archive.index.blocks(
            with_url_key(urls_df).selectExpr("key low", "key || ' ' high")
        ).count()
        == 1
    )
    assert_rows(
        archive.fetch(archive.index.of_urls(urls_df)),
        [(page_id, url, "revisit", html.encode(), 0)],
    )


@pytest.mark.parametrize("pages", [make_edge_case_pages(), []], ids=["odd", "empty"])
def test_edge_case_pages_round_trip(spark, pages, tmp_path):
    pages_df = with_conflicting_columns(
        create_partitioned_df(spark, pages, PAGES_SCHEMA),
        "payload",
        "digest",
        "record_type",
        "original",
    )
    pages_df.write.parquet(f"{tmp_path}/pages.parquet")
    assert_rows(
        jobs.archive_pages(spark, str(tmp_path), str(tmp_path)),
        compute_expected_report(pages),
    )

    archive = WebArchive(spark, f"{tmp_path}/web_archive/v00000001")
    expected = [
        (i, quote(url or "about:blank", PRINTABLE_ASCII), (html or "").encode())
        for i, url, html in pages
    ]
    assert_rows(
        archive.fetch(archive.index.everything()).select("page_id", "url", "payload"),
        expected,
    )


def test_sample_is_archived_and_fetched_by_domain(spark, sample_dir, tmp_path):
    pages = [
        tuple(row.values())
        for row in pq.read_table(f"{sample_dir}/pages.parquet").to_pylist()
    ]
    assert_rows(
        jobs.archive_pages(spark, sample_dir, str(tmp_path)),
        compute_expected_report(pages),
    )
    fetched = jobs.fetch_domain(spark, str(tmp_path), "example.org").select(
        "page_id", "url", "html"
    )
    assert_rows(
        fetched,
        [page for page in pages if urlsplit(page[1]).hostname.endswith(".example.org")],
    )


def test_orphaned_task_files_are_ignored_and_corruption_raises(spark, tmp_path):
    archive = WebArchive(spark, str(tmp_path))
    archive.write(create_partitioned_df(spark, make_skewed_pages()[:1], PAGES_SCHEMA))
    [warc_path] = tmp_path.glob("archives/*.warc.gz")
    for path in [warc_path, *tmp_path.glob("index/blocks/*")]:
        path.with_name(f"lost-{path.name}").write_bytes(path.read_bytes())
    assert len(archive.fetch(archive.index.everything()).collect()) == 1

    warc_path.write_bytes(warc_path.read_bytes()[:-8] + bytes(8))
    with pytest.raises(Exception, match="is damaged at byte 0"):
        archive.fetch(archive.index.everything()).collect()
