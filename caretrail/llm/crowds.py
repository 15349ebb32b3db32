"""Secondary bucketing for a ``crowd``: an oversized group of similar weighted sets that LSH banding cannot split.

Each node is represented by its *deviations* from the group's centre: the keys where its weight is higher or lower. The
distance between two nodes is the sum of their deviations minus twice their shared deviations. They can therefore match
only if both are near the centre or they share a deviation, so each deviation defines a bucket. This holds for any
centre and any key order; good choices only make the buckets smaller.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, pmod, struct, xxhash64

from caretrail.llm.arrays import mix64
from caretrail.llm.documents import checkpoint_to_table
from caretrail.llm.weighted_minhash import unpack_weighted_set
from caretrail.operators.joins import join_lookup

NODES_PER_CENTRE = 64

# Deviations up to this fraction of a key's weight get no bucket, and reduce the node's required overlap instead.
SMALL_DEVIATION_RATIO = 0.1


def assign_deviation_buckets(
    vectors: DataFrame, membership_df: DataFrame, threshold: float
) -> DataFrame:
    """Assign each ``node`` of a ``crowd`` to buckets, with its relative distance from the centre as ``remoteness``.

    Any two sufficiently similar nodes in a group share a ``bucket`` in which each node's suffix weight (``reach``) is
    at least the sum of their required overlaps (``need``). This is either the bucket of their first shared deviation
    or the group's fallback bucket, where ``reach`` is always 0.
    """

    def generate_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for vector, centre in zip(batch["vector"], batch["centre"]):
                yield _compute_deviations(vector.as_py(), centre.as_py(), threshold)

    nodes_df = join_lookup(vectors, membership_df, "node", "inner")
    sizes_df = checkpoint_to_table(
        membership_df.groupBy("crowd").agg(count("*").alias("size"))
    )
    is_sampled = (pmod(xxhash64("node"), "size") < NODES_PER_CENTRE) | (
        col("node") == col("crowd")
    )
    sample_df = (
        join_lookup(nodes_df, sizes_df, "crowd", "inner")
        .filter(is_sampled)
        .select("crowd", "keys", "weights")
    )
    centres_df = sample_df.groupBy("crowd").applyInArrow(
        _compute_centre, "crowd binary, keys binary, weights binary, ranks binary"
    )

    nodes_df = nodes_df.select(
        "crowd", struct("node", "shared", "private", "keys", "weights").alias("vector")
    )
    nodes_df = join_lookup(nodes_df, checkpoint_to_table(centres_df), "crowd", "inner")
    nodes_df = nodes_df.select("vector", struct(*centres_df.columns).alias("centre"))
    return checkpoint_to_table(
        nodes_df.mapInArrow(
            generate_buckets,
            "node binary, bucket bigint, reach double, need double, remoteness double",
        )
    )


def _compute_centre(drawn: pa.Table) -> pa.Table:
    """Compute the median weight and rank (number of deviating nodes) of each key found in multiple sampled nodes."""
    vectors = [unpack_weighted_set(vector) for vector in drawn.to_pylist()]
    keys, node_counts = np.unique(
        np.concatenate([node_keys for node_keys, _ in vectors]), return_counts=True
    )
    keys = keys[node_counts > 1]
    weights = np.stack([_lookup_values(keys, *vector) for vector in vectors])
    median = np.quantile(weights, 0.5, axis=0, method="lower")
    ranks = (np.abs(weights - median) > SMALL_DEVIATION_RATIO * weights).sum(
        axis=0, dtype=np.int32
    )
    packed = {
        "keys": [keys.tobytes()],
        "weights": [median.tobytes()],
        "ranks": [ranks.tobytes()],
    }
    return pa.table({"crowd": drawn["crowd"][:1], **packed})


def _compute_deviations(vector: dict, centre: dict, threshold: float) -> pa.RecordBatch:
    """Return a node's buckets, rarest deviation first. ``reach`` is the suffix sum of the deviation weights."""
    node_set = unpack_weighted_set(vector)
    centre_set = unpack_weighted_set(centre)
    keys = np.union1d(node_set[0], centre_set[0])
    keys = keys[
        _lookup_values(
            keys, centre_set[0], np.frombuffer(centre["ranks"], np.int32)
        ).argsort(kind="stable")
    ]
    weights = _lookup_values(keys, *node_set)
    deviations = weights - _lookup_values(keys, *centre_set)
    magnitudes = np.abs(deviations)
    is_large = magnitudes > SMALL_DEVIATION_RATIO * weights

    # Two sets match if their distance is at most this fraction of their combined weight.
    tolerance = (1 - threshold) / (1 + threshold)
    total_weight = vector["shared"] + vector["private"]
    distance = magnitudes[is_large].sum() + vector["private"]
    required_overlap = (
        distance - magnitudes[~is_large].sum() - tolerance * total_weight
    ) / 2
    suffix_weights = np.append(magnitudes[is_large][::-1].cumsum()[::-1], 0)
    buckets = np.append(
        mix64(keys[is_large]) + (deviations[is_large] > 0), np.uint64(0)
    )
    buckets += np.frombuffer(centre["crowd"], np.uint64, 1)

    # A matching set weighs at most total_weight / threshold, which bounds how much required overlap its tolerance offsets.
    can_match = (
        threshold * (2 * required_overlap - suffix_weights)
        <= (tolerance + SMALL_DEVIATION_RATIO) * total_weight
    )
    node, required_overlap, relative_distance = (
        pa.repeat(value, can_match.sum())
        for value in (vector["node"], required_overlap, distance / total_weight)
    )
    columns = [
        node,
        buckets[can_match].view(np.int64),
        suffix_weights[can_match],
        required_overlap,
        relative_distance,
    ]
    return pa.record_batch(
        columns, names=["node", "bucket", "reach", "need", "remoteness"]
    )


def _lookup_values(
    query_keys: np.ndarray, keys: np.ndarray, values: np.ndarray
) -> np.ndarray:
    """Return the value for each of ``query_keys``, or 0 if it is missing. ``keys`` must be sorted ascending."""
    indices = keys.searchsorted(query_keys)
    return np.append(values, 0)[indices] * (
        np.append(keys, np.uint64(0))[indices] == query_keys
    )
