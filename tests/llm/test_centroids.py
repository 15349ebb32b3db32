"""Tests that neighbour-list search finds the same nearest centroid as brute force."""

from __future__ import annotations

import hashlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

from caretrail.llm import jobs
from caretrail.llm.centroids import (
    NeighbourLists,
    assign_clusters,
    describe_clusters,
    fit_centroids,
)
from caretrail.llm.vectors import QuantizationGrid
from tests.llm.corpus import create_partitioned_df, with_conflicting_columns
from tests.llm.embeddings import (
    EMBEDDINGS_SCHEMA,
    find_nearest_centroid_brute_force,
    make_edge_case_embeddings,
    quantize_valid_rows,
    fit_reference_k_means,
    generate_random_vectors,
)
from tests.support import assert_rows, physical_plan


def sha256_hex(text):
    return hashlib.sha256(text.encode()).hexdigest()


def compute_expected_report(rows):
    valid_rows = sorted(
        quantize_valid_rows(rows, 64),
        key=lambda row: (row[0] is None, sha256_hex(f"1:{row[0]}"), row[1]),
    )
    centroids = fit_reference_k_means([point for _, point, _ in valid_rows], 16, 3)
    assignments = [
        find_nearest_centroid_brute_force(point, centroids)
        for _, point, _ in valid_rows
    ]
    inertia = Counter()
    for distance, cluster in assignments:
        inertia[cluster] += distance
    return [
        (
            row[0],
            cluster,
            distance,
            inertia[cluster],
            inertia.total(),
            sha256_hex(",".join(map(str, centroids[cluster]))),
        )
        for row, (distance, cluster) in zip(valid_rows, assignments)
    ]


@pytest.mark.parametrize("spread", [1, 3, 100, 10**7])
@pytest.mark.parametrize(
    ("k", "dimensions"), [(1, 3), (5, 1), (16, 2), (16, 64), (200, 3)]
)
def test_nearest_matches_brute_force_with_ties_from_any_start(k, dimensions, spread):
    rng = np.random.default_rng(spread)
    centroids = rng.integers(-spread, spread + 1, (k, dimensions))
    points = rng.integers(-2 * spread, 2 * spread + 1, (150, dimensions))
    expected = [
        find_nearest_centroid_brute_force(point, centroids.tolist())
        for point in points.tolist()
    ]
    for start in (None, rng.integers(k, size=len(points))):
        cluster_ids, distances, _ = NeighbourLists(centroids).nearest(points, start)
        assert [*zip(distances, cluster_ids)] == expected


def test_nearest_prunes_only_centroids_beyond_twice_the_distance():
    result = NeighbourLists(np.array([[0], [10], [21]])).nearest(
        np.array([[5]]), start=np.array([1])
    )
    assert np.concatenate(result).tolist() == [0, 25, 2]


@pytest.mark.parametrize(
    "rows",
    [make_edge_case_embeddings(), make_edge_case_embeddings()[:9], [(1, None, 1)], []],
    ids=len,
)
def test_cluster_vectors_matches_brute_force_on_edge_cases(spark, rows, tmp_path):
    with_conflicting_columns(
        create_partitioned_df(spark, rows, EMBEDDINGS_SCHEMA), "cluster"
    ).write.parquet(f"{tmp_path}/embeddings.parquet")
    assert_rows(
        jobs.cluster_vectors(spark, str(tmp_path)).drop("n_measured"),
        compute_expected_report(rows),
    )


def test_cluster_vectors_matches_brute_force_on_sample_data(spark, sample_dir):
    rows = [
        tuple(row.values())
        for row in pq.read_table(f"{sample_dir}/embeddings.parquet").to_pylist()
    ]
    clustered_df = jobs.cluster_vectors(spark, sample_dir).drop("n_measured")
    assert [data_type for _, data_type in clustered_df.dtypes] == [
        "bigint",
        "int",
        *["bigint"] * 3,
        "string",
    ]
    assert_rows(clustered_df, compute_expected_report(rows))


def test_clustering_is_partition_invariant_and_prunes_most_distances_on_separated_data(
    spark,
):
    rows = [
        (vec_id, vector, None)
        for vec_id, vector in enumerate(generate_random_vectors(400))
    ]
    vectors_df = with_conflicting_columns(
        create_partitioned_df(spark, rows, EMBEDDINGS_SCHEMA), "distance"
    )
    clustering, repartitioned_clustering = (
        fit_centroids(df, QuantizationGrid(64, 64), k=30)
        for df in (vectors_df, vectors_df.repartition(7))
    )
    np.testing.assert_array_equal(
        repartitioned_clustering.centroids, clustering.centroids
    )
    assigned_df = assign_clusters(vectors_df, clustering)
    assert "Exchange" not in physical_plan(assigned_df)
    assert np.mean([row.n_measured for row in assigned_df.collect()]) < 30 / 2
    assert (
        sum(row.size for row in describe_clusters(assigned_df, clustering).collect())
        == 400
    )
