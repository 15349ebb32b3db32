"""Tests that near-duplicate classes match those derived from exact all-pairs similarity."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict
from itertools import combinations
from statistics import fmean

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from caretrail.llm import crowds, jobs, near_dedup
from caretrail.llm.near_dedup import drop_near_duplicates, find_near_duplicate_classes
from caretrail.llm.weighted_minhash import compute_signature
from tests.llm.corpus import (
    create_partitioned_df,
    make_edge_case_documents,
    generate_text,
    replace_words,
    with_conflicting_columns,
)
from tests.support import assert_rows


def compute_shingle_weights(rows):
    def count_shingles(text):
        words = text.lower().split()
        return Counter(tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1)))

    counts_by_text = {text: count_shingles(text) for _, text in rows}
    doc_frequency = Counter(
        shingle for counts in counts_by_text.values() for shingle in counts
    )
    idf = {
        shingle: 1 + math.log((1 + len(counts_by_text)) / (1 + n))
        for shingle, n in doc_frequency.items()
    }

    def compute_capped_tf_idf(counts):
        n_edited = len(counts) // 5
        idf_cap = fmean(
            sorted((idf[key] for key in counts), reverse=True)[
                n_edited : 2 * n_edited + 1
            ]
        )
        return Counter({key: n * min(idf[key], idf_cap) for key, n in counts.items()})

    return {
        doc_id: compute_capped_tf_idf(counts_by_text[text]) for doc_id, text in rows
    }


def find_similar_pairs(rows):
    """Yield all ID pairs with weighted Jaccard similarity >= 0.8. Only pairs with no shared shingle are skipped."""
    inverted_index, totals = defaultdict(list), {}
    for doc_id, weights in compute_shingle_weights(rows).items():
        totals[doc_id], overlaps = weights.total(), defaultdict(float)
        for shingle, weight in weights.items():
            for other_id, other_weight in inverted_index[shingle]:
                overlaps[other_id] += min(weight, other_weight)
            inverted_index[shingle].append((doc_id, weight))
        for other_id, overlap in overlaps.items():
            if overlap >= 0.8 * (totals[doc_id] + totals[other_id] - overlap):
                yield other_id, doc_id


def cluster_by_brute_force(rows):
    weights = compute_shingle_weights(rows)
    classes = {doc_id: {doc_id} for doc_id in weights}
    for (a, weights_a), (b, weights_b) in combinations(weights.items(), 2):
        if b not in classes[a] and not weights_a.keys().isdisjoint(weights_b):
            if (weights_a & weights_b).total() >= 0.8 * (weights_a | weights_b).total():
                classes |= dict.fromkeys(
                    classes[a] | classes[b], classes[a] | classes[b]
                )
    return [
        (doc_id, min(members), len(members), doc_id != min(members))
        for doc_id, members in classes.items()
    ]


@pytest.mark.parametrize("n_keys", [2, 40, 700])
def test_signature_agreement_approximates_weighted_jaccard(n_keys):
    rng = np.random.default_rng(n_keys)
    keys = np.arange(n_keys, dtype=np.uint64)
    a, b = rng.lognormal(0, 1, (2, n_keys))
    agreement = (
        compute_signature(keys, a, 4000) == compute_signature(keys, b, 4000)
    ).mean()
    assert agreement == pytest.approx(
        np.minimum(a, b).sum() / np.maximum(a, b).sum(), abs=0.025
    )


def test_duplicates_chains_and_large_buckets_match_brute_force(
    shuffling_spark, monkeypatch
):
    monkeypatch.setattr(near_dedup, "NODES_PER_TILE", 4)
    rng = random.Random(1)
    template = generate_text(500, 300)
    texts = (
        [generate_text(seed) for seed in range(20)]
        + [generate_text(0)] * 30
        + [generate_text(1).upper(), generate_text(2).replace(" ", "\n")]
    )
    texts += [
        replace_words(generate_text(100, 300), rng.sample(range(300), n % 12), f"v{n}")
        for n in range(40)
    ]
    texts += [
        replace_words(generate_text(200, 300), range(0, 30 * step, 10))
        for step in range(10)
    ]
    texts += [
        f"{generate_text(300, 100)} {generate_text(301 + n, 60)}" for n in range(20)
    ]
    # Near-duplicate pairs similar to each other but below the threshold: they share buckets without matching the hub.
    for n in range(15):
        variant = replace_words(template, rng.sample(range(300), 4), f"t{n}")
        texts += [variant, replace_words(variant, rng.sample(range(300), 2), f"u{n}")]
    rng.shuffle(texts)
    rows = list(enumerate(texts))
    assert_rows(
        find_near_duplicate_classes(create_partitioned_df(shuffling_spark, rows)),
        cluster_by_brute_force(rows),
    )


def test_finds_all_near_duplicates_in_large_class(spark):
    source = generate_text(7, 200)
    near_duplicates = [
        replace_words(source, [10 + n % 50, 70 + n % 50, 130 + n % 50], f"c{n}x")
        for n in range(150)
    ]
    rows = list(enumerate([source, *near_duplicates, generate_text(8, 200)]))
    classes_df = find_near_duplicate_classes(create_partitioned_df(spark, rows)).select(
        "doc_id", "class_id"
    )
    assert_rows(classes_df, [(doc_id, 0) for doc_id in range(151)] + [(151, 151)])


def generate_near_duplicates(n_copies, edits):
    """Generate variants of a synthetic text, with edit counts drawn from ``edits``. Variants may share replacement words."""
    rng = random.Random(3)
    source = generate_text(9, 150)
    edit_positions = [
        rng.sample(range(150), rng.choice(edits)) for _ in range(n_copies)
    ]
    return [
        (n, replace_words(source, positions, f"e{n % 5}x"))
        for n, positions in enumerate(edit_positions)
    ]


def cluster_similar_pairs(rows):
    classes = {doc_id: {doc_id} for doc_id, _ in rows}
    for a, b in find_similar_pairs(rows):
        if b not in classes[a]:
            classes |= dict.fromkeys(classes[a] | classes[b], classes[a] | classes[b])
    return [
        (doc_id, min(members), len(members), doc_id != min(members))
        for doc_id, members in classes.items()
    ]


def test_avoids_all_pairs_comparison_for_documents_just_below_threshold(
    spark, monkeypatch
):
    pair_counts = []
    original_verified = near_dedup._verified

    def count_and_verify(pairs_df, *args):
        pair_counts.append(pairs_df.count())
        return original_verified(pairs_df, *args)

    monkeypatch.setattr(near_dedup, "_verified", count_and_verify)
    rows = generate_near_duplicates(400, edits=[3, 4])
    assert_rows(
        find_near_duplicate_classes(create_partitioned_df(spark, rows)),
        cluster_similar_pairs(rows),
    )
    assert sum(pair_counts) < 75 * len(rows)


@pytest.mark.parametrize("threshold", [0.5, 0.8, 0.9])
@pytest.mark.parametrize("n_drawn", [1, 3, 60])
def test_matching_nodes_share_a_bucket_regardless_of_centre(threshold, n_drawn):
    rng = np.random.default_rng(n_drawn)
    keys = np.arange(1, 81, dtype=np.uint64)
    flip_mask = rng.random((120, 80)) < rng.uniform(0, 0.6 * (1 - threshold), (120, 1))
    weights = (
        ((keys <= 60) ^ flip_mask)
        * rng.uniform(1, 4, 80)
        * rng.uniform(0.88, 1.12, (120, 1))
    )
    vectors = [
        {
            "keys": keys[row > 0].tobytes(),
            "weights": row[row > 0].tobytes(),
            "shared": row.sum(),
            "private": n % 3.0,
        }
        for n, row in enumerate(weights)
    ]
    [centre] = crowds._compute_centre(
        pa.Table.from_pylist([{"crowd": bytes(16), **v} for v in vectors[:n_drawn]])
    ).to_pylist()
    deviations = [
        crowds._compute_deviations(
            {"node": b"n", **vector}, centre, threshold
        ).to_pylist()
        for vector in vectors
    ]
    buckets = [{row["bucket"]: row for row in rows} for rows in deviations]

    def meets_threshold(a, b):
        union = (
            weights[[a, b]].max(axis=0).sum()
            + vectors[a]["private"]
            + vectors[b]["private"]
        )
        return weights[[a, b]].min(axis=0).sum() >= threshold * union

    pairs = [
        (buckets[a], buckets[b])
        for a, b in combinations(range(120), 2)
        if meets_threshold(a, b)
    ]
    assert len(pairs) > 100
    for left, right in pairs:
        collisions = [
            (left[bucket], right[bucket]) for bucket in left.keys() & right.keys()
        ]
        assert any(
            min(a["reach"], b["reach"]) >= a["need"] + b["need"] for a, b in collisions
        )


def test_finds_all_matches_in_oversized_buckets_without_broadcast(
    shuffling_spark, monkeypatch
):
    monkeypatch.setattr(near_dedup, "NODES_PER_BUCKET", 1)
    rows = generate_near_duplicates(150, edits=[1, 2, 3, 4, 5])
    assert_rows(
        find_near_duplicate_classes(create_partitioned_df(shuffling_spark, rows)),
        cluster_similar_pairs(rows),
    )


def test_boilerplate_causes_no_false_positives_or_negatives(spark):
    footers = [generate_text(1000 + n, 30) for n in range(2)]
    texts = [f"{generate_text(n, 150)} {footers[n % 2]}" for n in range(100)] + [
        f"{generate_text(0, 150)} {footers[1]}"
    ]
    classes_df = find_near_duplicate_classes(
        create_partitioned_df(spark, list(enumerate(texts)))
    )
    assert_rows(
        classes_df.filter("is_duplicate").select("doc_id", "class_id"), [(100, 0)]
    )


def test_finds_all_matches_when_all_documents_share_one_bucket(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "NODES_PER_TILE", 3)
    monkeypatch.setattr(near_dedup, "_bands", lambda vector, similarity: [0])
    texts = [
        replace_words(generate_text(seed, 200), range(0, 20 * step, 10))
        for seed in range(6)
        for step in range(seed + 1)
    ]
    rows = list(enumerate(texts))
    expected = cluster_by_brute_force(rows)
    assert len({class_id for _, class_id, *_ in expected}) == 6
    assert_rows(
        find_near_duplicate_classes(create_partitioned_df(spark, rows)), expected
    )


def test_job_matches_exact_similarity_on_sample_corpus(spark, sample_dir):
    rows = [
        (row["doc_id"], row["text"])
        for row in pq.read_table(f"{sample_dir}/documents.parquet").to_pylist()
    ]
    classes = {doc_id: {doc_id} for doc_id, _ in rows}
    for a, b in find_similar_pairs(rows):
        classes |= dict.fromkeys(classes[a] | classes[b], classes[a] | classes[b])
    assert len({*map(min, classes.values())}) < len({text for _, text in rows})
    classes_df = jobs.near_duplicates(spark, sample_dir).select(
        "doc_id", "class_id", "class_size"
    )
    assert_rows(
        classes_df,
        [(doc_id, min(members), len(members)) for doc_id, members in classes.items()],
    )


def test_deduplication_keeps_one_row_per_class_on_edge_cases(spark):
    long_text = make_edge_case_documents()[9][1]
    duplicates = [
        (2**62 + 1, replace_words(long_text, range(0, 3000, 50))),
        (None, "Z" * 5000),
        (None, generate_text(-1, 40)),
    ]
    deduplicated_df = drop_near_duplicates(
        with_conflicting_columns(
            create_partitioned_df(spark, [*make_edge_case_documents(), *duplicates]),
            "kept",
        )
    )
    expected = [make_edge_case_documents()[i] for i in (0, 4, 5, 7, 8, 9, 10)]
    assert_rows(
        deduplicated_df,
        with_conflicting_columns(create_partitioned_df(spark, expected), "kept"),
    )


def test_empty_input_returns_no_classes(spark):
    assert find_near_duplicate_classes(create_partitioned_df(spark, [])).count() == 0
