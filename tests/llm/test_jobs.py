"""Tests that run the jobs on the sample corpus and check them against pure-Python references and sample labels."""

from __future__ import annotations

import hashlib
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
import regex

from caretrail.cli import main
from caretrail.llm import jobs, language_id
from caretrail.llm.__main__ import JOBS
from caretrail.llm.tokens import Vocabulary
from tests.llm.corpus import (
    LANGUAGES,
    create_partitioned_df,
    encode_with_reference_tokenizer,
    generate_text,
)
from tests.llm.test_pii import base_spans_by_plain_patterns
from tests.support import assert_rows, read_latest_part

pytestmark = pytest.mark.usefixtures("vocabulary_files")


@pytest.fixture(scope="module")
def documents(sample_dir):
    rows = (
        pq.read_table(f"{sample_dir}/documents.parquet").sort_by("doc_id").to_pylist()
    )
    return {row["doc_id"]: row for row in rows}


def test_stored_token_offsets_and_checksums_match_reference_tokenizer(
    spark, sample_dir, documents
):
    all_ids = encode_with_reference_tokenizer(
        "word_bpe_49k.json", [row["text"] for row in documents.values()], 1
    )
    offsets = np.cumsum([0, *map(len, all_ids)]).tolist()
    checksums = [zlib.crc32(np.array(ids, "<u4")) for ids in all_ids]
    assert_rows(
        jobs.store_tokens(spark, sample_dir),
        zip(documents, offsets, map(len, all_ids), checksums),
    )


def test_packed_pieces_cover_reference_token_ids_without_gaps(
    spark, sample_dir, documents
):
    expected = []
    all_ids = encode_with_reference_tokenizer(
        "byte_bpe_50k.json", [row["text"] for row in documents.values()], 2
    )
    for doc_id, ids in zip(documents, all_ids):
        ends = range(len(ids) % 1024 or 1024, len(ids) + 1, 1024)
        for piece, (start, end) in enumerate(zip([0, *ends], ends)):
            expected.append(
                (
                    doc_id,
                    piece,
                    start,
                    end - start,
                    zlib.crc32(np.array(ids[start:end], "<u4")),
                )
            )
    pieces = jobs.pack_documents(spark, sample_dir).collect()
    sequence_lengths = Counter()
    assert_rows(
        [
            (row.doc_id, row.piece, row.start, row.length, row.ids_crc32)
            for row in pieces
        ],
        expected,
    )
    for row in sorted(pieces, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert (
        max(sequence_lengths.values()) == 1024
        and len(sequence_lengths) <= 1.005 * sequence_lengths.total() / 1024
    )


def test_flags_documents_matching_benchmark_item_in_11_of_13_words(
    spark, sample_dir, documents
):
    def enumerate_words(text):
        return enumerate(regex.findall(r"[\pL\pN]+", text.lower()))

    def find_leaked_items(text):
        alignments = defaultdict(list)
        for pos, word in enumerate_words(text):
            for item_id, item_pos in inverted_index.get(word, ()):
                alignments[item_id, pos - item_pos].append(pos)
        return {
            item
            for (item, _), hits in alignments.items()
            if any(b - a < 13 for a, b in zip(hits, hits[10:]))
        }

    inverted_index = defaultdict(list)
    for item in pq.read_table(f"{sample_dir}/benchmark.parquet").to_pylist():
        for pos, word in enumerate_words(item["text"]):
            inverted_index[word].append((item["item_id"], pos))
    leaks_by_doc = {
        doc_id: find_leaked_items(row["text"]) for doc_id, row in documents.items()
    }
    assert any(leaks_by_doc.values())
    expected = [
        (doc_id, bool(items), len(items), min(items, default=None), 0)
        for doc_id, items in leaks_by_doc.items()
    ]
    assert_rows(jobs.decontaminate(spark, sample_dir), expected)


def test_held_out_language_predictions_match_labels(spark, sample_dir, documents):
    held_out = jobs.identify_languages(spark, sample_dir).filter("held_out").collect()
    assert {row.doc_id for row in held_out} == {
        doc_id for doc_id in documents if zlib.crc32(str(doc_id).encode()) % 3 == 1
    }
    assert (
        np.mean([row.lang_pred == documents[row.doc_id]["lang"] for row in held_out])
        >= 0.99
    )


def test_quality_predictions_match_labels(spark, sample_dir):
    predictions = (
        jobs.judge_quality(spark, sample_dir)
        .join(jobs.read(spark, sample_dir, "labels"), "doc_id")
        .collect()
    )
    assert (
        np.mean(
            [
                row.kept == bool(row.quality)
                for row in predictions
                if not row.base_failed
            ]
        )
        >= 0.98
    )


def test_pii_counts_and_digests_match_reference_patterns(spark, sample_dir, documents):
    expected = []
    for doc_id, row in documents.items():
        spans = base_spans_by_plain_patterns(row["text"])
        counts, serialized_spans = Counter(
            pii_type for pii_type, *_ in spans
        ), ",".join("{}:{}:{}".format(*span) for span in spans)
        counts_by_type = [
            counts[pii_type] for pii_type in ("email", "ip", "card", "phone")
        ]
        expected.append(
            (
                doc_id,
                *counts_by_type,
                hashlib.sha256(serialized_spans.encode()).hexdigest(),
            )
        )
    assert_rows(jobs.find_personal_data(spark, sample_dir).drop("spans"), expected)


@pytest.mark.parametrize("job", [jobs.identify_languages, jobs.judge_quality])
def test_raises_when_max_languages_is_exceeded(spark, sample_dir, job):
    with pytest.raises(ValueError, match="more than 3 values"):
        job(spark, sample_dir, max_languages=3)


def test_removes_short_near_duplicate_lines_with_lower_thresholds(spark, tmp_path):
    create_partitioned_df(
        spark, [(1, "page1\npage2\nread the rest\nread some rest")]
    ).write.parquet(f"{tmp_path}/documents.parquet")
    assert (
        jobs.dedup_lines(spark, str(tmp_path), min_chars=5, min_words=3).first().text
        == "page1\nread the rest"
    )


def test_language_id_handles_long_unspaced_text_and_breaks_ties_by_order(spark):
    rows = [
        (n, generate_text(0, 400, language), language)
        for n, language in enumerate([*LANGUAGES] * 4)
    ]
    rows += [(100 + n, generate_text(0, 400, "east"), "east again") for n in range(4)]
    rows += [
        (200, "".join(filter(str.isalpha, generate_text(1, 40_000, "south"))), None)
    ]
    docs_df = create_partitioned_df(
        spark, rows, "doc_id long, text string, lang string"
    )
    models = language_id.fit_language_models(
        docs_df, Vocabulary(jobs.MULTILINGUAL_VOCABULARY), iterations=1
    )
    models.log_probabilities[:, 1] = models.log_probabilities[:, 0]
    predictions_df = language_id.identify_languages(
        docs_df.filter("doc_id in (100, 200)"), models
    )
    assert_rows(
        predictions_df.select("doc_id", "lang_pred"), [(100, "east"), (200, "south")]
    )


def test_cli_writes_sequences_containing_all_token_ids(
    spark, sample_dir, documents, tmp_path
):
    main(
        [
            "write_sequences",
            "--data-dir",
            sample_dir,
            "--output-dir",
            str(tmp_path),
            "--capacity",
            "512",
        ],
        JOBS,
    )
    sequences = [
        np.frombuffer(row.ids, "<u4")
        for row in read_latest_part(spark, tmp_path, "sequences", "rows").collect()
    ]
    expected = encode_with_reference_tokenizer(
        "byte_bpe_50k.json", [row["text"] for row in documents.values()], 2
    )
    np.testing.assert_array_equal(
        np.sort(np.concatenate(sequences)), np.sort(np.concatenate(expected))
    )
    assert max(map(len, sequences)) == 512
