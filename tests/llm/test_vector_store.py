"""Tests that codes and clusters for incremental embedding batches match brute force using the first batch's model."""

from __future__ import annotations

import numpy as np
import pytest

from caretrail.llm import jobs
from caretrail.llm.centroids import Clustering
from caretrail.llm.vector_store import VectorStore
from tests.llm.corpus import create_partitioned_df, with_conflicting_columns
from tests.llm.embeddings import (
    EMBEDDINGS_SCHEMA,
    find_nearest_centroid_brute_force,
    make_edge_case_embeddings,
    quantize_valid_rows,
    fit_reference_k_means,
    generate_random_vectors,
)
from tests.support import assert_rows, stop_at

INCREMENTAL_ROWS = [
    (1000 + i, vector, None)
    for i, vector in enumerate(generate_random_vectors(70, seed=9))
]


def write_batch(spark, batch_dir, rows):
    batch_df = with_conflicting_columns(
        create_partitioned_df(spark, rows, EMBEDDINGS_SCHEMA), "digest", "version"
    )
    batch_df.write.parquet(f"{batch_dir}/embeddings.parquet")
    return str(batch_dir)


def test_centroids_are_fixed_until_refit_and_existing_rows_are_skipped(spark, tmp_path):
    initial_dir = write_batch(spark, tmp_path / "a", make_edge_case_embeddings())
    combined_dir = write_batch(
        spark, tmp_path / "b", make_edge_case_embeddings() + INCREMENTAL_ROWS
    )
    store = VectorStore(spark, str(tmp_path), "clusters", Clustering)
    n_initial = len(quantize_valid_rows(make_edge_case_embeddings(), 64))
    jobs.store_clusters(spark, initial_dir, str(tmp_path))
    centroids = store.model().centroids.tolist()
    with stop_at(version=2):
        jobs.store_clusters(spark, combined_dir, str(tmp_path), refit=True)

    drift = sorted(jobs.store_clusters(spark, combined_dir, str(tmp_path)).collect())
    assert [row[:2] for row in drift] == [(1, n_initial), (3, len(INCREMENTAL_ROWS))]
    expected = [
        (i, *find_nearest_centroid_brute_force(point, centroids))
        for i, point, _ in quantize_valid_rows(
            make_edge_case_embeddings() + INCREMENTAL_ROWS, 64
        )
    ]
    assert_rows(store.rows().select("vec_id", "distance", "cluster"), expected)
    assert drift[1].mean_loss == pytest.approx(
        np.mean([distance for _, distance, _ in expected[n_initial:]])
    )

    refitted_df = jobs.store_clusters(spark, combined_dir, str(tmp_path), refit=True)
    assert_rows(refitted_df.select("version", "n_vectors"), [(4, len(expected))])
    assert store.model().centroids.tolist() != centroids


def test_restores_vectors_using_codebooks_from_first_non_empty_batch(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        jobs.restore_vectors(spark, str(tmp_path))
    assert jobs.store_vector_codes(
        spark, write_batch(spark, tmp_path / "a", []), str(tmp_path)
    ).isEmpty()
    assert jobs.restore_vectors(spark, str(tmp_path)).isEmpty()
    for name, rows in {"b": INCREMENTAL_ROWS, "c": make_edge_case_embeddings()}.items():
        jobs.store_vector_codes(
            spark, write_batch(spark, tmp_path / name, rows), str(tmp_path)
        )

    def reconstruct(point):
        entries = [
            codebook[
                find_nearest_centroid_brute_force(point[start : start + 4], codebook)[1]
            ]
            for start, codebook in codebooks.items()
        ]
        return [(value + 0.5) / 256 for entry in entries for value in entry]

    points = [point for _, point, _ in quantize_valid_rows(INCREMENTAL_ROWS, 256)]
    codebooks = {
        start: fit_reference_k_means(
            [point[start : start + 4] for point in points], 64, 2
        )
        for start in range(0, 64, 4)
    }
    expected = [
        (vec_id, reconstruct(point))
        for vec_id, point, _ in quantize_valid_rows(
            INCREMENTAL_ROWS + make_edge_case_embeddings(), 256
        )
    ]
    assert_rows(jobs.restore_vectors(spark, str(tmp_path)).drop("version"), expected)
