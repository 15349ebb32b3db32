"""Pack documents into fixed-length training sequences, splitting only those that exceed the sequence length."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    call_function,
    col,
    collect_list,
    concat,
    lit,
    posexplode,
    sort_array,
    struct,
    when,
    xxhash64,
)

from caretrail.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    offsets_to_row_indices,
    sliced_udf,
    to_struct_array,
)
from caretrail.llm.documents import checkpoint_to_table, unwrap_row
from caretrail.llm.packing_plan import Pattern, plan_sequences
from caretrail.llm.tokens import TEXT_BYTES_PER_SLICE, Vocabulary
from caretrail.operators.joins import join_lookup
from caretrail.operators.ordering import with_row_id


def split_into_pieces(
    docs: DataFrame, vocabulary: Vocabulary, end_id: int, capacity: int
) -> DataFrame:
    """Tokenize every text, append ``end_id`` and return ``doc_id, piece, start, length, ids`` for each piece.

    A document of at most ``capacity`` tokens is a single piece. In a longer one, the first piece holds the
    remainder and the rest are full. Null or empty text yields one piece containing only ``end_id``. Rows with a
    null ``doc_id`` are kept, and duplicate rows produce duplicate pieces.
    """
    shared_encoder = vocabulary.shared_encoder()

    def make_splitter():
        encoder = shared_encoder()
        return lambda texts: _split_token_ids(*encoder.encode(texts, end_id), capacity)

    pieces = sliced_udf(
        make_splitter,
        "array<struct<start:bigint,length:bigint,ids:binary>>",
        TEXT_BYTES_PER_SLICE,
    )("text")
    return docs.select("doc_id", posexplode(pieces).alias("piece", "cut")).select(
        "doc_id", "piece", "cut.*"
    )


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` within that sequence, starting at 0 with no gaps.

    Only the piece count per ``length`` is collected to the driver for planning. Pieces of each length are assigned
    to slots by rank, ordered by ``doc_id`` and ``piece``; ranking a frequent length is spread across tasks.
    Rows that tie on all three columns get consecutive ranks. Empty input returns no rows. Raises ``ValueError``
    if a length is null or not between 1 and ``capacity``.
    """
    rows = checkpoint_to_table(
        pieces.select(struct("*").alias("row"), col("length").cast("long"))
    )
    valid_length = when(col("length").between(1, capacity), col("length"))
    counts = dict(rows.groupBy(valid_length).count().collect())
    if None in counts:
        raise ValueError(
            f"{counts[None]} pieces don't have a length between 1 and {capacity}."
        )

    slots = rows.sparkSession.createDataFrame(
        _build_slot_table(plan_sequences(counts, capacity), counts)
    )
    ranked = with_row_id(
        rows, "rank", ["length", "row.doc_id", "row.piece", xxhash64("row")]
    )
    rank_in_slot = col("rank") - col("first_rank")
    assigned = join_lookup(ranked, slots, "length", "inner").filter(
        (rank_in_slot >= 0) & (rank_in_slot < col("n_pieces"))
    )
    return unwrap_row(
        assigned,
        sequence_id=col("first_sequence")
        + call_function("div", rank_in_slot, col("per_sequence")),
        offset=col("first_offset") + rank_in_slot % col("per_sequence") * col("length"),
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``ids``, plus its pieces' ``doc_ids`` and ``offsets`` for attention masks."""
    pieces = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias("pieces")
    return (
        packed.groupBy("sequence_id")
        .agg(pieces)
        .select(
            "sequence_id",
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.offset").alias("offsets"),
            aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
        )
    )


def _split_token_ids(ids: np.ndarray, offsets: np.ndarray, capacity: int) -> pa.Array:
    piece_offsets = lengths_to_offsets(-(-np.diff(offsets) // capacity))
    doc_indices = offsets_to_row_indices(piece_offsets)
    n_remaining_pieces = (
        piece_offsets[doc_indices + 1] - 1 - np.arange(len(doc_indices))
    )
    bounds = np.concatenate(
        [[0], offsets[doc_indices + 1] - n_remaining_pieces * capacity]
    )
    fields = to_struct_array(
        start=bounds[:-1] - offsets[doc_indices],
        length=np.diff(bounds),
        ids=to_binary_array(ids, bounds),
    )
    return pa.ListArray.from_arrays(piece_offsets, fields)


def _build_slot_table(plan: Counter[Pattern], counts: dict[int, int]) -> pa.Table:
    """Build a lookup table from rank ranges to sequence positions, with one row per pattern and length."""
    lengths = sorted(counts)
    next_rank = dict(
        zip(lengths, lengths_to_offsets([counts[length] for length in lengths]))
    )
    slots, first_sequence = [], 0
    for pattern, n_sequences in sorted(plan.items(), reverse=True):
        offset = 0
        for length, per_sequence in Counter(pattern).items():
            slots.append(
                (
                    length,
                    next_rank[length],
                    per_sequence * n_sequences,
                    per_sequence,
                    first_sequence,
                    offset,
                )
            )
            next_rank[length] += per_sequence * n_sequences
            offset += per_sequence * length
        first_sequence += n_sequences
    columns = [
        "length",
        "first_rank",
        "n_pieces",
        "per_sequence",
        "first_sequence",
        "first_offset",
    ]
    return pa.table(
        list(np.array(slots, np.int64).reshape(-1, len(columns)).T), columns
    )
