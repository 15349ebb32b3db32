"""Group near-duplicate documents by the weighted Jaccard similarity of their TF-IDF word shingles.

Weighting prevents common boilerplate from inflating similarity. On its own, it would also miss heavily copied
texts, because their shared shingles get a low IDF while each edit keeps a high one. The IDF of a text's rarest
shingles is therefore capped by that of its next rarest. The steps are:

1. Deduplicate identical texts into a single *node*.
2. Compute each shingle's exact document frequency across nodes. Shingles unique to a node make up its
   *private* weight, and the rest its *shared* weight. Private weight never matches, so nodes with too
   much of it cannot have a near duplicate and are pruned.
3. Split the weighted MinHash signatures of the remaining nodes into LSH bands; nodes with an equal band share a bucket.
   Oversized buckets are replaced by those from :mod:`caretrail.llm.crowds`, which keep every matching pair together.
4. Verify each node against the *hub* of each of its buckets. The connected components of the matches form the classes.
5. Verify each node outside its hub's class against the other bucket members whose weight bounds allow a
   match. The resulting classes are the same as if all pairs in all buckets had been verified.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    floor,
    isnotnull,
    isnull,
    lit,
    md5,
    nullif,
    octet_length,
    pmod,
    sequence,
    split,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
)

from caretrail.llm.arrays import (
    EncodedWords,
    to_binary_array,
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
    row_sums,
)
from caretrail.llm.corpus_counts import checkpoint_with_stall_retry, with_corpus_counts
from caretrail.llm.crowds import assign_deviation_buckets
from caretrail.llm.documents import (
    MAX_DOC_ID,
    document_key,
    checkpoint_to_table,
    unwrap_row,
    join_doc_results,
)
from caretrail.llm.weighted_minhash import (
    compute_band_hashes,
    weighted_intersection,
    compute_signature,
    unpack_weighted_set,
)
from caretrail.operators.components import connected_components
from caretrail.operators.joins import join_lookup, join_split, bloom_prefilter
from caretrail.sources.scratch import keeps_only_result

# Floating-point rounding differs between weight sums; this tolerance avoids losing pairs right at the threshold.
ROUNDING_TOLERANCE = 1e-9

# LSH buckets with more nodes than this are replaced by finer-grained buckets.
NODES_PER_BUCKET = 32

# Each bucket is binned into cells by remoteness, and each cell is hash-partitioned into tiles.
CELLS_PER_UNIT = 200
NODES_PER_TILE = 500


@dataclass(frozen=True)
class SimilarityConfig:
    """Near-duplicate detection settings. With the defaults, LSH banding misses 1 in 14,000 pairs at the threshold."""

    shingle_words: int = 5
    threshold: float = 0.8
    n_bands: int = 24
    samples_per_band: int = 5


def find_near_duplicate_classes(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``class_id``, ``class_size`` and ``is_duplicate`` for each row of ``docs``.

    A class is a connected component of near duplicates. Its id is its lowest ``doc_id`` (null if all ids are
    null), and every other document in it is a duplicate. Rows with the same id and text count as one
    document. Text is lowercased and split on whitespace. A text shorter than the shingle size becomes a single
    shingle, so null, empty and blank texts form one class. A shingle's weight is its term frequency times the IDF
    ``1 + ln((1 + N) / (1 + n))``, where N is the number of distinct texts and n of them contain the shingle.
    The IDF is capped per text: if the threshold allows k distinct shingles to differ, the cap is the mean IDF
    of the k + 1 shingles after the k rarest. This detects a copy regardless of how many other copies exist.
    Texts are never truncated, and empty input returns no rows.
    """
    class_id = nullif(col("keeper.id"), lit(MAX_DOC_ID)).alias("class_id")
    is_duplicate = (col("doc") != col("keeper")).alias("is_duplicate")
    return _assign_duplicate_classes(docs, similarity).select(
        "doc_id", class_id, "class_size", is_duplicate
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one unchanged row with the lowest ``doc_id`` per class from :func:`find_near_duplicate_classes`."""
    clustered = _assign_duplicate_classes(docs, similarity).filter(
        col("class_size") > 1
    )
    keep_flags = checkpoint_to_table(
        clustered.groupBy("doc", (col("doc") == col("keeper")).alias("kept")).count()
    )
    flagged = join_doc_results(docs, keep_flags)
    deduplicated = flagged.filter(isnull("kept") | (col("kept") & (col("count") == 1)))
    needs_exact_dedup = col("kept") & (col("count") > 1)
    if not keep_flags.filter(needs_exact_dedup).isEmpty():
        deduplicated = deduplicated.unionByName(
            flagged.filter(needs_exact_dedup).dropDuplicates(["doc"])
        )
    return unwrap_row(deduplicated)


def drop_shortened_copies(
    docs: DataFrame,
    originals: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
) -> DataFrame:
    """Drop rows of ``docs`` that were near duplicates in ``originals``, before lines were removed from them.

    Line-level deduplication strips exactly what a near duplicate shared with its source, leaving a fragment that
    no longer matches. Each document therefore inherits the class of the original with the same id, provided that
    original contains all its lines, and the document with the lowest id in each class is kept. Rows with a null id
    or text, or with no matching original, are also kept. Duplicate rows are all kept or all dropped.
    """
    return unwrap_row(
        join_doc_results(
            docs, _find_shortened_copies(docs, originals, similarity), "anti"
        )
    )


@keeps_only_result
def _find_shortened_copies(
    docs: DataFrame, originals: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    def hash_lines(text: str) -> Column:
        return transform(split(text, "\n"), lambda line: xxhash64(line))

    clustered = _assign_duplicate_classes(originals, similarity).filter(
        col("class_size") > 1
    )
    clustered = checkpoint_to_table(
        clustered.select("doc_id", "doc", "keeper").distinct()
    )
    sources = join_doc_results(originals.select("doc_id", "text"), clustered, "inner")
    sources = checkpoint_to_table(
        sources.select(
            "doc_id", "keeper", hash_lines("row.text").alias("all_lines")
        ).distinct()
    )
    candidates = join_lookup(
        docs.select("doc_id", "text"), clustered.select("doc_id"), "doc_id", "semi"
    )
    candidates = candidates.select(
        "doc_id", document_key(), hash_lines("text").alias("lines")
    )

    matched = join_split(candidates, sources, ["doc_id"], "inner").filter(
        F.size(array_except("lines", "all_lines")) == 0
    )
    members = checkpoint_to_table(matched.select("doc", "keeper"))
    canonical = checkpoint_to_table(
        members.groupBy("keeper").agg(F.min("doc").alias("first"))
    )
    return checkpoint_to_table(
        join_lookup(members, canonical, "keeper", "inner")
        .filter(col("doc") != col("first"))
        .select("doc")
    )


def _assign_duplicate_classes(
    docs: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return each row's ``doc_id`` and ``doc`` with its class's canonical document (``keeper``) and ``class_size``."""
    texts = docs.select("doc_id", "text")
    rows = checkpoint_to_table(
        texts.select(
            "doc_id",
            document_key(),
            _node_id("text"),
            octet_length("text").alias("n_bytes"),
        )
    )
    nodes = rows.groupBy("node").agg(F.min("doc").alias("first"), count("*").alias("n"))
    rows = join_lookup(
        rows, checkpoint_to_table(nodes.filter(col("n") > 1)), "node", "left"
    ).fillna({"n": 1, "n_bytes": 0})

    exact_duplicates = rows.filter(col("doc") != col("first")).select("doc")
    unique_texts = join_doc_results(texts, exact_duplicates, "anti").select(
        "doc", _node_id("row.text"), "row.text"
    )
    n_texts, n_bytes, max_text_bytes, n_rows = map(
        round, rows.agg(*_text_size_aggregates()).fillna(0).first()
    )
    if n_rows > n_texts:
        unique_texts = unique_texts.distinct()
    vectors = checkpoint_with_stall_retry(
        _build_weighted_vectors(unique_texts, n_texts, n_bytes, similarity),
        max_text_bytes,
    )
    components = _find_duplicate_components(
        vectors, similarity.threshold - ROUNDING_TOLERANCE
    )

    rows = join_lookup(rows, components, "node", "left")
    rows = rows.withColumn(
        "component", coalesce("component", when(col("n") > 1, col("node")))
    )
    classes = rows.filter(isnotnull("component")).groupBy("component")
    classes = checkpoint_to_table(
        classes.agg(F.min("doc").alias("keeper"), count("*").alias("class_size"))
    )
    singleton_defaults = {
        "keeper": coalesce("keeper", "doc"),
        "class_size": coalesce("class_size", lit(1)),
    }
    return join_lookup(rows, classes, "component", "left").withColumns(
        singleton_defaults
    )


def _text_size_aggregates() -> list[Column]:
    """Return aggregates for the distinct texts: count, total bytes, max bytes and row count of their first documents."""
    is_first = col("doc") == coalesce("first", "doc")
    return [
        F.sum(1 / col("n")),
        F.sum(col("n_bytes") / col("n")),
        F.max("n_bytes"),
        count_if(is_first),
    ]


def _node_id(text: str) -> Column:
    return unhex(md5(coalesce(text, lit("")))).alias("node")


def _build_weighted_vectors(
    texts: DataFrame, n_texts: int, n_bytes: int, similarity: SimilarityConfig
) -> DataFrame:
    """Return the weights, shared shingles and LSH ``bands`` of nodes that could have a near duplicate."""

    def count_shingles(chunk: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        return np.unique(
            _Shingles(chunk, similarity.shingle_words).keys, return_counts=True
        )

    def vectorize(chunk: pa.RecordBatch, corpus_counts: np.ndarray) -> pa.Table:
        shingles = _Shingles(chunk, similarity.shingle_words)
        doc_freq = corpus_counts[np.unique(shingles.keys, return_inverse=True)[1]]
        idf_caps = _compute_idf_caps(
            doc_freq, shingles.offsets, n_texts, similarity.threshold
        )
        weights = shingles.counts * np.minimum(
            _rarity(doc_freq, n_texts),
            idf_caps[offsets_to_row_indices(shingles.offsets)],
        )
        shared, private = (
            row_sums(weights * mask, shingles.offsets)
            for mask in (doc_freq > 1, doc_freq == 1)
        )

        is_candidate = shared >= (similarity.threshold - ROUNDING_TOLERANCE) * (
            shared + private
        )
        shingle_mask = np.repeat(is_candidate, np.diff(shingles.offsets)) & (
            doc_freq > 1
        )
        offsets = lengths_to_offsets(
            row_sums(shingle_mask, shingles.offsets)[is_candidate]
        )
        vectors = pa.table(
            {"node": chunk["node"], "shared": shared, "private": private}
        ).filter(is_candidate)
        vectors = vectors.append_column(
            "keys", to_binary_array(shingles.keys[shingle_mask], offsets)
        )
        vectors = vectors.append_column(
            "weights", to_binary_array(weights[shingle_mask], offsets)
        )
        bands = [_bands(vector, similarity) for vector in vectors.to_pylist()]
        return vectors.append_column("bands", pa.array(bands, pa.list_(pa.int64())))

    schema = "node binary, shared double, private double, keys binary, weights binary, bands array<bigint>"
    return with_corpus_counts(texts, n_bytes, count_shingles, vectorize, schema)


def _rarity(doc_freq: np.ndarray, n_texts: int) -> np.ndarray:
    return 1 + np.log((1 + n_texts) / (1 + doc_freq))


def _compute_idf_caps(
    doc_freq: np.ndarray, offsets: np.ndarray, n_texts: int, threshold: float
) -> np.ndarray:
    """Return the IDF cap for each text. The cap is a mean so that similar texts get similar caps."""
    sizes = np.diff(offsets)
    stride = doc_freq.max() + 1
    sorted_freq = np.sort(offsets_to_row_indices(offsets) * stride + doc_freq) % stride
    max_edits = np.minimum(
        (sizes * (1 - threshold) + ROUNDING_TOLERANCE).astype(np.int64), sizes - 1
    )
    window_sizes = np.minimum(max_edits + 1, sizes - max_edits)
    idf = _rarity(
        sorted_freq[concat_ranges(offsets[:-1] + max_edits, window_sizes)], n_texts
    )
    return row_sums(idf, lengths_to_offsets(window_sizes)) / window_sizes


class _Shingles:
    """Sorted distinct shingle hashes and their counts for each node in a chunk."""

    def __init__(self, chunk: pa.RecordBatch, size: int):
        words = EncodedWords(pc.utf8_lower(chunk["text"].fill_null("")))
        hashes, row_indices, _ = words.padded(size).windows(size)
        hashes_per_text = np.split(hashes, np.flatnonzero(np.diff(row_indices)) + 1)
        keys, counts = zip(
            *(np.unique(shingles, return_counts=True) for shingles in hashes_per_text)
        )
        self.keys = np.concatenate(keys)
        self.counts = np.concatenate(counts)
        self.offsets = lengths_to_offsets([*map(len, keys)])


def _bands(vector: dict, similarity: SimilarityConfig) -> np.ndarray:
    """Compute LSH band hashes. Private shingles become one key with their total weight, which preserves similarity."""
    keys, weights = unpack_weighted_set(vector)
    if vector["private"]:
        keys = np.append(keys, np.frombuffer(vector["node"], np.uint64, 1))
        weights = np.append(weights, vector["private"])
    return compute_band_hashes(
        compute_signature(
            keys, weights, similarity.n_bands * similarity.samples_per_band
        ),
        similarity.n_bands,
    )


def _find_duplicate_components(vectors: DataFrame, threshold: float) -> DataFrame:
    """Return the connected ``component`` of every ``node`` that has a verified near duplicate."""
    members = _build_bucket_members(vectors, threshold)
    candidates = members.filter(
        (col("node") != col("hub")) & _may_match("hub_spare", "hub_need")
    )
    components = connected_components(
        _verified(_build_hub_pairs(candidates), vectors, threshold)
    )

    members = join_lookup(members, components, "node", "left").withColumn(
        "component", coalesce("component", "node")
    )
    hub_components = components.select(
        col("node").alias("hub"), col("component").alias("hub_component")
    )
    is_unmatched = (col("component") != coalesce("hub_component", "hub")).alias("stray")
    cell = floor(col("remoteness") * CELLS_PER_UNIT).alias("cell")
    members = join_lookup(members, hub_components, "hub", "left")
    members = checkpoint_to_table(
        members.select(
            "bucket", cell, "node", "component", "spare", "need", is_unmatched
        )
    )

    edges = _verified(_build_cross_class_pairs(members), vectors, threshold)
    return (
        components if edges.isEmpty() else connected_components(edges.union(components))
    )


def _build_bucket_members(vectors: DataFrame, threshold: float) -> DataFrame:
    """Return each ``node`` of every multi-node ``bucket`` with its ``hub``, the node with the lowest ``remoteness``.

    Two nodes match only if their weighted intersection is at least the sum of their ``need`` values. ``reach`` is
    an upper bound on a node's intersection with any other node, and ``spare`` is ``reach - need``.
    """
    total_weight = col("shared") + col("private")
    banded = vectors.select(
        "node",
        explode("bands").alias("bucket"),
        col("shared").alias("reach"),
        (total_weight * threshold / (1 + threshold)).alias("need"),
        (col("private") / total_weight).alias("remoteness"),
    )
    members = _with_hubs(banded)
    is_oversized = col("n") > NODES_PER_BUCKET
    if members.filter(is_oversized).isEmpty():
        return members
    clusters = connected_components(
        _build_hub_pairs(members.filter(is_oversized))
    ).withColumnRenamed("component", "crowd")
    return members.filter(~is_oversized).unionByName(
        _with_hubs(assign_deviation_buckets(vectors, clusters, threshold))
    )


def _with_hubs(members: DataFrame) -> DataFrame:
    members = members.withColumn("spare", col("reach") - col("need"))
    hub = F.min(struct("remoteness", "node", "spare", "need")).alias("hub")
    hubs = (
        members.groupBy("bucket").agg(hub, count("*").alias("n")).filter(col("n") > 1)
    )
    hubs = hubs.select("bucket", "n", "hub.node", "hub.spare", "hub.need")
    return join_lookup(
        members,
        checkpoint_to_table(hubs.toDF("bucket", "n", "hub", "hub_spare", "hub_need")),
        "bucket",
        "inner",
    )


def _build_hub_pairs(members: DataFrame) -> DataFrame:
    return members.select(col("node").alias("a"), col("hub").alias("b"))


def _build_cross_class_pairs(members: DataFrame) -> DataFrame:
    """Pair each node outside its hub's class with same-bucket nodes of other classes whose weights allow a match.

    Cells are pruned on their summary statistics first, so a node is replicated only to the tiles of cells that pass.
    """
    unmatched = members.filter("stray").drop("cell")
    cell_stats = (
        bloom_prefilter(members, unmatched.select("bucket"))
        .groupBy("bucket", "cell")
        .agg(
            F.max("spare").alias("most_spare"),
            F.min("need").alias("least_need"),
            when(F.min("component") == F.max("component"), F.min("component")).alias(
                "only_component"
            ),
            ceil(count("*") / NODES_PER_TILE).alias("n_tiles"),
        )
    )
    cell_stats = checkpoint_to_table(cell_stats)
    probes = join_lookup(unmatched, cell_stats, "bucket", "inner").filter(
        ~col("component").eqNullSafe(col("only_component"))
        & _may_match("most_spare", "least_need")
    )
    tiles = explode(sequence(lit(0), col("n_tiles") - 1)).alias("tile")
    probes = probes.select(
        "bucket", "cell", tiles, "node", "component", "spare", "need"
    )

    targets = join_lookup(
        members,
        cell_stats.select("bucket", "cell", "n_tiles"),
        ["bucket", "cell"],
        "inner",
    )
    target = struct("node", "component", "spare", "need", "stray").alias("host")
    targets = targets.select(
        "bucket", "cell", pmod(xxhash64("node"), "n_tiles").alias("tile"), target
    )

    pairs = join_split(probes, targets, ["bucket", "cell", "tile"], "inner").filter(
        (col("component") != col("host.component"))
        & (~col("host.stray") | (col("node") < col("host.node")))
        & _may_match("host.spare", "host.need")
    )
    return pairs.select(col("node").alias("a"), col("host.node").alias("b"))


def _may_match(other_spare_col: str, other_need_col: str) -> Column:
    """Check whether two nodes could meet the threshold, using the smaller ``reach`` to bound their intersection."""
    return (col("spare") >= col(other_need_col)) & (col(other_spare_col) >= col("need"))


def _verified(pairs: DataFrame, vectors: DataFrame, threshold: float) -> DataFrame:
    """Return the distinct node pairs (``a``, ``b``) whose exact similarity meets the threshold."""

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [
                _weighted_jaccard(a.as_py(), b.as_py())
                for a, b in zip(batch["vector_a"], batch["vector_b"])
            ]
            yield batch.select(["a", "b"]).filter(np.array(scores) >= threshold)

    pairs = pairs.distinct()
    for side in "ab":
        vector = struct(
            "keys", "weights", (col("shared") + col("private")).alias("total")
        ).alias(f"vector_{side}")
        pairs = join_split(
            pairs, vectors.select(col("node").alias(side), vector), [side], "inner"
        )
    return checkpoint_to_table(pairs.mapInArrow(verify, "a binary, b binary"))


def _weighted_jaccard(a: dict, b: dict) -> float:
    intersection = weighted_intersection(
        *unpack_weighted_set(a), *unpack_weighted_set(b)
    )
    return intersection / (a["total"] + b["total"] - intersection)
