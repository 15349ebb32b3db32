"""Tests that token stores round-trip losslessly, compress to near the entropy bound and detect corruption."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.errors import AnalysisException

from caretrail.llm.rans import (
    SCALE_BITS,
    RansCodec,
    CorruptBlockError,
    normalize_frequencies,
)
from caretrail.llm.token_store import read_token_store, write_token_store
from caretrail.llm.tokens import Vocabulary
from tests.llm.corpus import (
    create_partitioned_df,
    encode_with_reference_tokenizer,
    make_edge_case_documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_rows

pytestmark = pytest.mark.usefixtures("vocabulary_files")

VOCABULARY_FILE = "word_bpe_49k.json"


def skewed_ids(n):
    return (np.random.default_rng(n).zipf(1.2, n) % 70_000).astype("<u4")


def build_coder(ids):
    return RansCodec(normalize_frequencies(np.bincount(ids)))


@pytest.mark.parametrize(
    "ids",
    [*map(skewed_ids, (1, 2, 255, 257, 262_144, 600_001)), np.full(999, 5, "<u4")],
    ids=len,
)
def test_segments_decode_independently_in_any_order(ids):
    codec = build_coder(ids)
    stream, checkpoints = codec.encode(ids)
    reversed_segments = [
        codec.decode(stream, checkpoint) for checkpoint in reversed(checkpoints)
    ]
    assert np.array_equal(np.concatenate(reversed_segments[::-1]), ids)


def test_encoded_block_size_is_near_entropy_bound():
    ids = skewed_ids(1_000_000)
    stream, checkpoints = build_coder(ids).encode(ids)
    entropy_bytes = -np.log2(np.bincount(ids)[ids] / len(ids)).sum() / 8
    assert (
        len(stream) + sum(len(checkpoint["states"]) for checkpoint in checkpoints)
        < 1.04 * entropy_bytes
    )


def test_observed_ids_have_nonzero_normalized_frequency():
    assert normalize_frequencies(np.array([10**15, 0, 1, 2])).tolist() == [
        2**SCALE_BITS - 2,
        0,
        1,
        1,
    ]


@pytest.mark.parametrize(
    "damage", [lambda s: s[:100] + bytes([s[100] ^ 4]) + s[101:], lambda s: s[:-41]]
)
def test_decode_detects_corruption(damage):
    ids = skewed_ids(5000)
    stream, [checkpoint] = build_coder(ids).encode(ids)
    with pytest.raises(CorruptBlockError):
        build_coder(ids).decode(damage(stream), checkpoint)


@pytest.fixture(scope="module")
def stored(spark, tmp_path_factory):
    rows = [
        *make_edge_case_documents(),
        *[(i * 37 % 100, generate_text(i)) for i in range(100)],
    ]
    path = str(tmp_path_factory.mktemp("tokens") / "store")
    docs_df = with_conflicting_columns(
        create_partitioned_df(spark, rows), "shard", "start"
    )
    write_token_store(
        docs_df, path, Vocabulary(VOCABULARY_FILE), 1, block_text_bytes=4000
    )
    return (
        path,
        rows,
        sorted(read_token_store(spark, path).collect(), key=lambda row: row.start),
    )


def test_stores_all_rows_contiguously_in_doc_id_order(stored):
    _, rows, stored_rows = stored
    expected = zip(
        [doc_id for doc_id, _ in rows],
        encode_with_reference_tokenizer(VOCABULARY_FILE, [text for _, text in rows], 1),
    )
    assert_rows(
        [(row.doc_id, np.frombuffer(row.ids, "<u4").tolist()) for row in stored_rows],
        expected,
    )
    assert [row.doc_id for row in stored_rows] == [
        *sorted(doc_id for doc_id, _ in rows if doc_id is not None),
        None,
        None,
    ]
    assert [row.n_tokens for row in stored_rows] == [
        len(row.ids) // 4 for row in stored_rows
    ]
    assert [row.start for row in stored_rows] == [
        0,
        *np.cumsum([row.n_tokens for row in stored_rows[:-1]]),
    ]


@pytest.mark.parametrize(
    "between", [(41, 58), (1004, 1004), (500, 600), (2**62, 2**63 - 1)]
)
def test_range_read_returns_only_documents_in_range(spark, stored, between):
    path, _, stored_rows = stored
    expected = [
        row
        for row in stored_rows
        if row.doc_id is not None and between[0] <= row.doc_id <= between[1]
    ]
    assert_rows(read_token_store(spark, path, between), expected)


def test_range_read_can_start_at_mid_block_checkpoint(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "1")
    texts = [generate_text(1, 1000) * 120, generate_text(2), generate_text(3)]
    write_token_store(
        create_partitioned_df(session, list(enumerate(texts))),
        str(tmp_path),
        Vocabulary(VOCABULARY_FILE),
        1,
    )
    [block] = spark.read.parquet(f"{tmp_path}/blocks").collect()
    [row] = read_token_store(spark, str(tmp_path), (1, 1)).collect()
    assert row.start > block.checkpoints[1].first_id
    assert [np.frombuffer(row.ids, "<u4").tolist()] == encode_with_reference_tokenizer(
        VOCABULARY_FILE, texts[1:2], 1
    )


def test_empty_input_creates_empty_store_that_is_not_overwritten(spark, tmp_path):
    write_token_store(
        create_partitioned_df(spark, []), str(tmp_path), Vocabulary(VOCABULARY_FILE), 1
    )
    assert read_token_store(spark, str(tmp_path)).count() == 0
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_store(
            create_partitioned_df(spark, [(1, "a")]),
            str(tmp_path),
            Vocabulary(VOCABULARY_FILE),
            1,
        )
