"""Tests that sequence packing uses each token once, splits only long documents and leaves little unused capacity."""

from __future__ import annotations

import math
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from caretrail.llm.packing import assemble_sequences, split_into_pieces, pack_pieces
from caretrail.llm.packing_plan import (
    _PieceInventory,
    best_fit_decreasing,
    plan_sequences,
)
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

VOCABULARY_FILE = "byte_bpe_50k.json"
PIECES_SCHEMA = "doc_id long, piece int, length long"
LENGTH_COUNTS_STRATEGY = st.dictionaries(st.integers(1, 40), st.integers(1, 9))


def compute_best_fit_remaining_capacity(counts, capacity):
    gaps = []
    for length in sorted(Counter(counts).elements(), reverse=True):
        best_gap = min((gap for gap in gaps if gap >= length), default=None)
        if best_gap is not None:
            gaps.remove(best_gap)
        gaps.append((best_gap or capacity) - length)
    return sorted(gaps)


@settings(deadline=None, database=None)
@given(LENGTH_COUNTS_STRATEGY, st.integers(40, 90))
def test_plan_uses_each_piece_once_within_capacity(counts, capacity):
    sequences = list(plan_sequences(counts, capacity).elements())
    assert Counter(length for pattern in sequences for length in pattern) == counts
    assert all(0 < sum(pattern) <= capacity for pattern in sequences)


@settings(deadline=None, database=None)
@given(LENGTH_COUNTS_STRATEGY)
def test_best_fit_on_counts_matches_best_fit_on_pieces(counts):
    assert sorted(
        40 - sum(pattern) for pattern in best_fit_decreasing(counts, 40).elements()
    ) == compute_best_fit_remaining_capacity(counts, 40)


@settings(deadline=None, database=None, derandomize=True)
@given(st.lists(st.integers(1, 40), max_size=25), st.integers(41, 90), st.booleans())
def test_inventory_finds_smallest_complement_when_brute_force_does(
    lengths, capacity, even_first
):
    remaining = Counter(lengths)
    inventory = _PieceInventory(remaining, even_first)
    while remaining:
        longest, *others = sorted(remaining.elements(), reverse=True)
        complement_sizes = [
            size
            for size in (1, 2, 3)
            if capacity - longest in map(sum, combinations(others, size))
        ]
        pattern = inventory.complete(capacity)
        assert pattern[0] == longest and Counter(pattern) <= remaining
        if complement_sizes:
            assert (sum(pattern), len(pattern)) == (capacity, 1 + complement_sizes[0])
        remaining -= Counter(pattern * inventory.take(pattern))


@pytest.mark.parametrize(
    "patterns",
    [
        [(60, 40), (50, 50)],
        [(51, 26, 23), (27, 27, 23, 23)],
        [(44, 32, 24), (40, 30, 30)],
        [(1,) * 100],
    ],
)
def test_finds_exact_complements_for_any_number_of_pieces(patterns):
    counts = {length: n * 10**12 for length, n in Counter(sum(patterns, ())).items()}
    assert plan_sequences(counts, 100) == dict.fromkeys(patterns, 10**12)


@pytest.mark.parametrize("n_docs", [1000, 20_000])
def test_sequence_count_is_near_lower_bound_for_realistic_lengths(n_docs):
    lengths = np.random.default_rng(1).lognormal(6.3, 1, n_docs).astype(int) % 1024 + 1
    assert plan_sequences(Counter(lengths.tolist()), 1024).total() <= math.ceil(
        1.003 * lengths.sum() / 1024
    )


@pytest.mark.parametrize("session", ["spark", "shuffling_spark"])
def test_sequences_contain_exactly_the_document_pieces(request, session):
    rows = [
        *make_edge_case_documents(),
        *[(i, generate_text(i, 1 + i % 50)) for i in range(150)],
    ]
    rows += [(200, " a" * 127), (201, " a" * 128), (202, " a" * 255)]
    docs_df = with_conflicting_columns(
        create_partitioned_df(request.getfixturevalue(session), rows), "piece", "length"
    )
    packed_df = pack_pieces(
        split_into_pieces(docs_df, Vocabulary(VOCABULARY_FILE), 2, 128), 128
    )
    sequence_rows = assemble_sequences(packed_df).collect()
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4").tolist() for row in sequence_rows
    }

    expected = []
    for (doc_id, _), ids in zip(
        rows,
        encode_with_reference_tokenizer(VOCABULARY_FILE, [text for _, text in rows], 2),
    ):
        ends = sorted(range(len(ids), 0, -128))
        expected += [
            (doc_id, piece, start, ids[start:end])
            for piece, (start, end) in enumerate(zip([0, *ends], ends))
        ]
    actual = [
        (
            row.doc_id,
            row.piece,
            row.start,
            sequences[row.sequence_id][row.offset : row.offset + row.length],
        )
        for row in packed_df.collect()
    ]
    assert_rows(actual, expected)
    assert max(map(len, sequences.values())) == 128
    assert sum(map(len, sequences.values())) == sum(len(ids) for *_, ids in expected)


def test_duplicate_pieces_get_distinct_positions_and_preserve_columns(spark):
    pieces_df = with_conflicting_columns(
        create_partitioned_df(spark, [(None, 0, 4)] * 5, PIECES_SCHEMA),
        "rank",
        "offset",
    )
    packed_df = pack_pieces(pieces_df, 8).select("sequence_id", "offset", "rank")
    assert_rows(
        packed_df,
        [
            (0, 0, "mine"),
            (0, 4, "mine"),
            (1, 0, "mine"),
            (1, 4, "mine"),
            (2, 0, "mine"),
        ],
    )


def test_empty_input_returns_no_pieces(spark):
    assert (
        pack_pieces(
            split_into_pieces(
                create_partitioned_df(spark, []), Vocabulary(VOCABULARY_FILE), 2, 8
            ),
            8,
        ).count()
        == 0
    )


def test_rejects_oversized_and_null_length_pieces(spark):
    with pytest.raises(ValueError, match="2 pieces"):
        pack_pieces(
            create_partitioned_df(
                spark, [(1, 0, 9), (2, 0, None), (3, 0, 8)], PIECES_SCHEMA
            ),
            8,
        )
