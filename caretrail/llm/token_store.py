"""Read and write a tokenized corpus as entropy-coded binary blocks, in document order.

A store is a directory with two Parquet tables, so it can be written safely to any file system Spark supports:

``manifest``
    A single row with the vocabulary name, the end-of-document id and the frequency table shared by all blocks.
``blocks/shard=<n>``
    One row per block of consecutive whole documents: its ``start`` offset in the corpus, the ``doc_ids`` and their
    ``lengths``, and the ``stream`` and ``checkpoints`` described in :mod:`caretrail.llm.rans`.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_max,
    array_min,
    asc_nulls_last,
    col,
    get,
    inline,
    lit,
    spark_partition_id,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from caretrail.llm.arrays import (
    to_binary_array,
    byte_view,
    lengths_to_offsets,
    iter_row_ranges,
    sliced_udf,
    to_struct_array,
)
from caretrail.llm.documents import (
    LARGE_ROW_OPTIONS,
    array_literal,
    checkpoint_to_table,
)
from caretrail.llm.rans import CHECKPOINT_TYPE, RansCodec, normalize_frequencies
from caretrail.llm.tokens import ID_TYPE, Vocabulary, merge_partial_counts
from caretrail.sources.tables import read_parquet

BLOCK_TEXT_BYTES = 3 << 20

_PAYLOAD_SCHEMA = f"stream binary, checkpoints array<{CHECKPOINT_TYPE}>"
_DOCUMENTS_SCHEMA = "doc_ids array<bigint>, lengths array<bigint>"
BLOCK_SCHEMA = f"start bigint, lowest_doc_id bigint, highest_doc_id bigint, {_DOCUMENTS_SCHEMA}, {_PAYLOAD_SCHEMA}"


def write_token_store(
    docs: DataFrame,
    path: str,
    vocabulary: Vocabulary,
    end_id: int,
    block_text_bytes: int = BLOCK_TEXT_BYTES,
) -> None:
    """Write each text's token ids, followed by ``end_id``, to a new directory at ``path``, ordered by ``doc_id``.

    Null texts are treated as empty, null document ids sort last, ties are broken by a hash of the text, and
    duplicate rows are preserved. A text is never split across blocks. Empty input produces an empty store.
    The manifest is written last, so its presence marks the store as complete.
    """
    sort_keys = [asc_nulls_last("doc_id"), xxhash64("text")]
    sorted_df = (
        docs.select(col("doc_id").cast("long"), "text")
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    tokenized_df = checkpoint_to_table(
        _tokenize_into_blocks(sorted_df, vocabulary, end_id, block_text_bytes)
    )
    frequencies = normalize_frequencies(
        merge_partial_counts(tokenized_df.select(inline("counts")))
    )

    blocks_df = tokenized_df.withColumn(
        "payload", _encode_token_ids("ids", frequencies)
    ).select(
        "shard",
        (get(_compute_shard_offsets(tokenized_df), "shard") + col("offset")).alias(
            "start"
        ),
        array_min("doc_ids").alias("lowest_doc_id"),
        array_max("doc_ids").alias("highest_doc_id"),
        "doc_ids",
        "lengths",
        "payload.*",
    )
    writer = blocks_df.sortWithinPartitions("shard", "start").write.options(
        **LARGE_ROW_OPTIONS
    )
    writer.partitionBy("shard").parquet(f"{path}/blocks", compression="none")

    docs.sparkSession.range(0, 1, numPartitions=1).select(
        lit(vocabulary.name).alias("vocabulary"),
        lit(end_id).alias("end_id"),
        array_literal(frequencies.tolist(), "int").alias("frequencies"),
    ).write.parquet(f"{path}/manifest")


def read_token_store(
    spark: SparkSession, path: str, doc_id_range: tuple[int, int] | None = None
) -> DataFrame:
    """Return one row per stored document with its ``doc_id``, ``start`` offset in the corpus, ``n_tokens`` and ``ids``.

    Blocks are decoded in parallel, and a corrupt block fails the job. If ``doc_id_range`` is given, only documents
    in that inclusive range are returned, and only the segments containing them are decoded.
    """
    frequencies = np.array(
        read_parquet(spark, "frequencies array<int>", f"{path}/manifest")
        .first()
        .frequencies
    )
    blocks_df = read_parquet(spark, BLOCK_SCHEMA, f"{path}/blocks")
    if doc_id_range:
        blocks_df = blocks_df.where(
            (col("highest_doc_id") >= doc_id_range[0])
            & (col("lowest_doc_id") <= doc_id_range[1])
        )

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = RansCodec(frequencies)
        for batch in batches:
            for block in batch.to_struct_array():
                yield from _decode_block_documents(block, codec, doc_id_range)

    return blocks_df.mapInArrow(
        decode, "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    )


def _tokenize_into_blocks(
    sorted_df: DataFrame, vocabulary: Vocabulary, end_id: int, block_text_bytes: int
) -> DataFrame:
    """Tokenize each partition (shard) into blocks, recording each block's token ``offset`` within its shard."""
    shared_encoder = vocabulary.shared_encoder()

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, offset = shared_encoder(), 0
        for batch in batches:
            for start, end in iter_row_ranges(
                byte_view(batch["text"])[1], block_text_bytes
            ):
                rows = batch[start:end]
                ids, offsets = encoder.encode(rows["text"].fill_null(""), end_id)
                counts = np.bincount(ids)
                nonzero_counts = to_struct_array(
                    id=np.flatnonzero(counts), n=counts[counts > 0]
                )
                yield pa.record_batch(
                    {
                        "shard": rows["shard"][:1],
                        "offset": [offset],
                        "doc_ids": pa.ListArray.from_arrays(
                            [0, len(rows)], rows["doc_id"]
                        ),
                        "lengths": [np.diff(offsets)],
                        "n_ids": [len(ids)],
                        "counts": pa.ListArray.from_arrays(
                            [0, len(nonzero_counts)], nonzero_counts
                        ),
                        "ids": to_binary_array(ids, offsets[[0, -1]]),
                    }
                )
                offset += len(ids)

    schema = f"shard int, offset bigint, {_DOCUMENTS_SCHEMA}, n_ids bigint, counts array<struct<id:long,n:long>>, ids binary"
    return sorted_df.withColumn("shard", spark_partition_id()).mapInArrow(
        tokenize, schema
    )


def _compute_shard_offsets(tokenized_df: DataFrame) -> Column:
    """Return an array literal with the starting token offset of each shard."""
    shard_sizes = dict(tokenized_df.groupBy("shard").sum("n_ids").collect())
    offsets = accumulate(
        (shard_sizes.get(shard, 0) for shard in range(max(shard_sizes, default=0))),
        initial=0,
    )
    return array_literal(list(offsets), "bigint")


def _encode_token_ids(ids_col: str, frequencies: np.ndarray) -> Column:
    payload_type = to_arrow_type(DataType.fromDDL(_PAYLOAD_SCHEMA))

    def make_block_encoder():
        codec = RansCodec(frequencies)
        return lambda blocks: pa.array(
            [
                codec.encode(np.frombuffer(block.as_buffer(), ID_TYPE))
                for block in blocks
            ],
            payload_type,
        )

    return sliced_udf(make_block_encoder, _PAYLOAD_SCHEMA)(ids_col)


def _decode_block_documents(
    block: pa.StructScalar, codec: RansCodec, doc_id_range: tuple[int, int] | None
) -> Iterator[pa.RecordBatch]:
    doc_ids, offsets = block["doc_ids"].values, lengths_to_offsets(
        block["lengths"].values.to_numpy()
    )
    if doc_id_range:
        start = pc.less(doc_ids, doc_id_range[0]).true_count
        end = pc.less_equal(doc_ids, doc_id_range[1]).true_count
        doc_ids, offsets = doc_ids[start:end], offsets[start : end + 1]
    if not len(doc_ids):
        return

    selected_checkpoints = [
        checkpoint
        for checkpoint in block["checkpoints"].as_py()
        if offsets[0] - checkpoint["n_ids"] < checkpoint["first_id"] < offsets[-1]
    ]
    ids = np.concatenate(
        [
            codec.decode(block["stream"].as_buffer(), checkpoint)
            for checkpoint in selected_checkpoints
        ]
    )
    yield pa.record_batch(
        {
            "doc_id": doc_ids,
            "start": block["start"].as_py() + offsets[:-1],
            "n_tokens": np.diff(offsets),
            "ids": to_binary_array(ids, offsets - selected_checkpoints[0]["first_id"]),
        }
    )
