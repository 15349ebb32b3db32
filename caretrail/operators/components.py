"""Distributed connected components for graphs of any size and topology."""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    min_by,
    xxhash64,
)

from caretrail.operators.joins import join_lookup
from caretrail.sources.scratch import keeps_only_result, materialize

cloudpickle.register_pickle_by_value(sys.modules[__name__])

EDGES_PER_CHUNK = 1_000_000


def build_star_edges(
    memberships: DataFrame, group_col: str, member_col: str
) -> DataFrame:
    """Build edges ``(a, b)`` linking each member to its group's minimum: the connectivity of all pairs at linear size."""
    groups = memberships.groupBy(group_col).agg(
        F.min(member_col).alias("a"), count("*").alias("size")
    )
    hubs = materialize(groups.filter(col("size") > 1).drop("size"))
    return join_lookup(memberships, hubs, group_col, "inner").select(
        "a", col(member_col).alias("b")
    )


@keeps_only_result
def connected_components(
    edges: DataFrame, edges_per_chunk: int = EDGES_PER_CHUNK
) -> DataFrame:
    """Label each ``node`` in the edge list ``(a, b)`` with its ``component``, ignoring self-loops.

    Uses randomised contraction (Boegeholz, Brand and Todor, "In-database connected component analysis",
    2020). Each iteration rehashes the nodes and merges each into a connected node with the lowest hash, shrinking
    the graph by a constant factor on average. The iteration count is therefore logarithmic even for long chains,
    and fully contracted components need no further work. Tasks look beyond direct neighbours by running union-find
    on chunks of at most ``edges_per_chunk`` edges, which saves most iterations. Once the graph fits in a single
    chunk, one final pass completes it.
    """
    contractions = []
    remaining = materialize(edges.filter(col("a") != col("b")).select("a", "b"))
    while remaining.count() > edges_per_chunk:
        candidates = _propose_labels(remaining, len(contractions), edges_per_chunk)
        contractions.append(
            materialize(
                candidates.groupBy("node").agg(min_by("target", "rank").alias("target"))
            )
        )
        remaining = _normalize_edges(
            _relabel(_relabel(remaining, contractions[-1], "a"), contractions[-1], "b")
        )

    labels = materialize(
        _propose_labels(remaining.coalesce(1), len(contractions), edges_per_chunk).drop(
            "rank"
        )
    )
    while contractions:
        labels = materialize(_relabel(contractions.pop(), labels, "target"))
    return labels.select("node", col("target").alias("component"))


def _normalize_edges(edges: DataFrame) -> DataFrame:
    non_loop_edges = edges.filter(col("a") != col("b"))
    return materialize(
        non_loop_edges.select(
            least("a", "b").alias("a"), greatest("a", "b").alias("b")
        ).distinct()
    )


def _relabel(df: DataFrame, mapping: DataFrame, column: str) -> DataFrame:
    """Replace each node in ``column`` with its target in ``mapping``, leaving unmapped nodes unchanged."""
    lookup = mapping.select(col("node").alias(column), col("target").alias("_target"))
    joined = join_lookup(df, lookup, column, "left")
    return joined.withColumn(column, coalesce("_target", column)).drop("_target")


def _propose_labels(edges: DataFrame, seed: int, edges_per_chunk: int) -> DataFrame:
    """Within each chunk of edges, map every node to the connected ``target`` with the lowest ``rank``."""

    def label_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _chunk_batches(batches, edges_per_chunk):
            yield from _find_local_components(chunk).to_batches(max_chunksize=50_000)

    ranked = edges.withColumns(
        {f"rank_{endpoint}": xxhash64(lit(seed), endpoint) for endpoint in "ab"}
    )
    node_type = edges.schema["a"].dataType.simpleString()
    return ranked.mapInArrow(
        label_partition, f"node {node_type}, target {node_type}, rank bigint"
    )


def _chunk_batches(
    batches: Iterator[pa.RecordBatch], chunk_size: int
) -> Iterator[pa.Table]:
    buffer = None
    for batch in batches:
        buffer = (
            pa.table(batch)
            if buffer is None
            else pa.concat_tables([buffer, pa.table(batch)])
        )
        while len(buffer) >= chunk_size:
            yield buffer[:chunk_size]
            buffer = buffer[chunk_size:]
    if buffer:
        yield buffer


def _find_local_components(edges: pa.Table) -> pa.Table:
    """Run union-find on one chunk. Nodes are indexed in rank order, so each set's root is its lowest-ranked node."""
    endpoints = (
        pa.chunked_array(edges["a"].chunks + edges["b"].chunks)
        .combine_chunks()
        .dictionary_encode()
    )
    codes = endpoints.indices.to_numpy()
    ranks = np.empty(len(endpoints.dictionary), np.int64)
    ranks[codes] = np.concatenate(
        [edges["rank_a"].to_numpy(), edges["rank_b"].to_numpy()]
    )
    rank_order = ranks.argsort()
    a, b = rank_order.argsort()[codes].reshape(2, -1)

    root = np.arange(len(ranks))
    while (root[a] != root[b]).any():
        np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
        while (root[root] != root).any():
            root = root[root]

    nodes = endpoints.dictionary.take(rank_order)
    return pa.table(
        {"node": nodes, "target": nodes.take(root), "rank": ranks[rank_order][root]}
    )
