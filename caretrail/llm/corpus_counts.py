"""Look up the corpus-wide counts of each document's words or shingles, for a count table of any size.

Joining one row per word to the count table would shuffle many times the corpus size, and frequent words would be hot
keys. Instead, documents are hash-partitioned into chunks of a few megabytes, which send packed keys through a
multi-level aggregation. Each node receives requests from at most ``fan_out`` senders for part of their key range,
merges duplicate keys and forwards them to the next level. Nodes on the last level cover all chunks, and the totals
are returned along the same path.

Each node therefore handles about as many keys as one chunk, and receives even a key present in every document at most
``fan_out`` times. By default, one level handles 2 GB of text, two a terabyte and three 500 TB. Nothing is broadcast.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

from caretrail.llm.documents import checkpoint_to_table
from caretrail.session import ending_silent_workers

CHUNK_BYTES = 4 << 20
STALL_TIMEOUT_SECONDS = (
    512  # Despite the name, this is the default fan-out (maximum senders per node).
)

# Stall timeout. A chunk takes seconds to process, so a worker with no output for this long has stalled.
PATIENCE_SECONDS = 60

_REQUEST_SCHEMA = "receiver long, asker long, keys binary, counts binary"
_RESPONSE_SCHEMA = "asker long, receiver long, totals binary"

CountFn = Callable[[pa.RecordBatch], tuple[np.ndarray, np.ndarray]]
FinalizeFn = Callable[[pa.RecordBatch, np.ndarray], pa.Table]


def with_corpus_counts(
    df: DataFrame,
    n_bytes: int,
    count_fn: CountFn,
    finalize_fn: FinalizeFn,
    schema: str,
    fan_out: int = STALL_TIMEOUT_SECONDS,
) -> DataFrame:
    """Hash-partition ``df``, which holds ``n_bytes`` of text, into chunks by ``doc`` and apply ``finalize_fn`` to each.

    Rows with the same ``doc`` go to the same chunk, so callers must first collapse heavily duplicated documents.
    ``count_fn`` returns a chunk's distinct unsigned 64-bit hashes in ascending order, and their local counts.
    ``finalize_fn`` receives the chunk and those counts summed over all chunks, and returns a table matching ``schema``.
    """
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_chunks = max(min(n_partitions, fan_out), -(-n_bytes // CHUNK_BYTES))
    n_levels = next(levels for levels in count(1) if fan_out**levels >= n_chunks)
    branching_factor = math.ceil(n_chunks ** (1 / n_levels))

    def exchange_counts(
        input_df: DataFrame,
        level: int,
        count_fn: CountFn,
        finalize_fn: FinalizeFn,
        schema: str,
    ) -> DataFrame:
        """Fetch totals for each ``receiver`` group from this level's nodes, numbered by chunk group and key range."""
        n_ranges = branching_factor**level

        def build_requests(group: pa.Table) -> pa.Table:
            keys, counts = count_fn(_to_record_batch(group))
            key_range = ((keys >> 32) * n_ranges >> 32).astype(np.int64)
            sender = group["receiver"][0].as_py()
            starts = np.flatnonzero(np.diff(key_range, prepend=-1))
            deltas = np.diff(keys, prepend=np.uint64(0))
            deltas[starts] = keys[starts]
            routing = {
                "receiver": sender - sender % n_ranges + key_range[starts],
                "asker": np.full(len(starts), sender),
            }
            payload = {
                "keys": np.split(deltas, starts)[1:],
                "counts": np.split(counts, starts)[1:],
            }
            return pa.table(
                routing
                | {name: _pack_byte_planes(arrays) for name, arrays in payload.items()}
            )

        def apply_responses(group: pa.Table, responses: pa.Table) -> pa.Table:
            totals = np.concatenate(
                [
                    np.zeros(0, np.uint64),
                    *_unpack_byte_planes(responses.sort_by("receiver")["totals"]),
                ]
            )
            return finalize_fn(_to_record_batch(group), totals.astype(np.int64))

        # Both uses of the grouped data share one exchange, so the rows are shuffled only once.
        grouped = input_df.groupBy("receiver")
        requests_df = grouped.applyInArrow(build_requests, _REQUEST_SCHEMA)
        if level == n_levels:
            responses_df = requests_df.groupBy("receiver").applyInArrow(
                lambda requests: _build_responses(_to_record_batch(requests)),
                _RESPONSE_SCHEMA,
            )
        else:
            responses_df = exchange_counts(
                requests_df,
                level + 1,
                lambda requests: _merge_requests(requests)[:2],
                _build_responses,
                _RESPONSE_SCHEMA,
            )
        return grouped.cogroup(responses_df.groupBy("asker")).applyInArrow(
            apply_responses, schema
        )

    return exchange_counts(
        df.withColumn("receiver", pmod(xxhash64("doc"), lit(n_chunks))),
        1,
        count_fn,
        finalize_fn,
        schema,
    )


def checkpoint_with_stall_retry(df: DataFrame, max_text_bytes: int) -> DataFrame:
    """Checkpoint a result of :func:`with_corpus_counts`, retrying any task whose worker stalls.

    Texts are never split across chunks, so the timeout scales with ``max_text_bytes``, the size of the longest text.
    """
    with ending_silent_workers(
        df.sparkSession,
        math.ceil(PATIENCE_SECONDS * (1 + max_text_bytes / CHUNK_BYTES)),
    ):
        return checkpoint_to_table(df)


def _merge_requests(
    questions: pa.RecordBatch,
) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Return the distinct keys in a batch of requests, their summed counts, and each request's indices into them."""
    request_keys = [
        deltas.cumsum() for deltas in _unpack_byte_planes(questions["keys"])
    ]
    keys, inverse = np.unique(np.concatenate(request_keys), return_inverse=True)
    counts = np.bincount(
        inverse,
        np.concatenate(_unpack_byte_planes(questions["counts"])).astype(np.float64),
    )
    return keys, counts, np.split(inverse, np.cumsum([*map(len, request_keys)])[:-1])


def _build_responses(
    questions: pa.RecordBatch, totals: np.ndarray | None = None
) -> pa.Table:
    """Build a response with the ``totals`` for each request's keys. The last level uses the requests' summed counts."""
    _, counts, request_indices = _merge_requests(questions)
    global_counts = counts if totals is None else totals
    packed_totals = _pack_byte_planes(
        global_counts[indices] for indices in request_indices
    )
    return pa.table(
        {
            "asker": questions["asker"],
            "receiver": questions["receiver"],
            "totals": packed_totals,
        }
    )


def _pack_byte_planes(arrays: Iterable[np.ndarray]) -> pa.Array:
    """Serialize each array as byte planes, least significant first, so high bytes form compressible runs of zeros."""
    return pa.array(
        [
            array.astype("<u8").view(np.uint8).reshape(-1, 8).T.tobytes()
            for array in arrays
        ],
        pa.binary(),
    )


def _unpack_byte_planes(packed: pa.Array | pa.ChunkedArray) -> list[np.ndarray]:
    return [
        np.frombuffer(buffer, np.uint8).reshape(8, -1).T.copy().view("<u8").ravel()
        for buffer in packed.to_pylist()
    ]


def _to_record_batch(table: pa.Table) -> pa.RecordBatch:
    return table.combine_chunks().to_batches()[0]
