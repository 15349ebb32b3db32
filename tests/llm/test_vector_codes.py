"""Tests that sliced codebook search matches brute force and that product quantization codes approximate their vectors."""

from __future__ import annotations

import hashlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

from caretrail.llm import jobs
from caretrail.llm.vector_codes import (
    SlicedCodebook,
    decode_vector,
    encode_vectors,
    fit_quantizer,
)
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


def compute_expected_report(rows):
    valid_rows = sorted(
        quantize_valid_rows(rows, 256), key=lambda row: (row[0] is None, row[0], row[1])
    )
    subspaces = [
        [point[start : start + 4] for _, point, _ in valid_rows]
        for start in range(0, 64, 4)
    ]
    codebooks = [fit_reference_k_means(subvectors, 64, 2) for subvectors in subspaces]
    assignments = list(
        zip(
            *[
                [
                    find_nearest_centroid_brute_force(subvector, codebook)
                    for subvector in subvectors
                ]
                for subvectors, codebook in zip(subspaces, codebooks)
            ]
        )
    )
    errors = [sum(error for error, _ in assignment) for assignment in assignments]
    error_by_label = Counter()
    for (_, _, label), error in zip(valid_rows, errors):
        error_by_label[label] += error
    digest = hashlib.sha256(
        ",".join(map(str, np.ravel(codebooks))).encode()
    ).hexdigest()
    codes = [
        bytes(entry for _, entry in assignment).hex() for assignment in assignments
    ]
    return [
        (row[0], code, error, error_by_label[row[2]], digest)
        for row, code, error in zip(valid_rows, codes, errors)
    ]


@pytest.mark.parametrize("spread", [1, 3, 100, 10**7])
@pytest.mark.parametrize(
    ("n_entries", "width"), [(1, 4), (2, 1), (63, 2), (64, 4), (64, 9)]
)
def test_sliced_search_matches_brute_force_with_ties_and_outliers(
    n_entries, width, spread
):
    rng = np.random.default_rng(spread)
    entries = rng.integers(-spread, spread + 1, (n_entries, width))
    points = np.concatenate(
        [
            rng.integers(-bound, bound + 1, (100, width))
            for bound in (spread, 9 * spread)
        ]
    )
    nearest_indices, distances, _ = SlicedCodebook(entries).nearest(points)
    assert [*zip(distances, nearest_indices)] == [
        find_nearest_centroid_brute_force(point, entries.tolist())
        for point in points.tolist()
    ]


def test_candidate_bitmask_matches_entries_within_hypercube():
    rng = np.random.default_rng(0)
    entries = rng.integers(-9, 9, (64, 3))
    points = rng.integers(-12, 12, (200, 3))
    radii = rng.integers(0, 12, 200)
    in_hypercube = np.abs(points[:, None] - entries).max(axis=2) <= radii[:, None]
    expected = [
        sum(1 << int(entry) for entry in np.flatnonzero(row)) for row in in_hypercube
    ]
    assert SlicedCodebook(entries).candidates(points, radii).tolist() == expected


@pytest.mark.parametrize(
    "rows",
    [make_edge_case_embeddings(), make_edge_case_embeddings()[:9], [(1, None, 1)], []],
    ids=len,
)
@pytest.mark.parametrize("session", ["spark", "shuffling_spark"])
def test_job_matches_brute_force_on_edge_cases(request, session, rows, tmp_path):
    spark = request.getfixturevalue(session)
    with_conflicting_columns(
        create_partitioned_df(spark, rows, EMBEDDINGS_SCHEMA), "code"
    ).write.parquet(f"{tmp_path}/embeddings.parquet")
    assert_rows(
        jobs.compress_vectors(spark, str(tmp_path)).drop("n_measured"),
        compute_expected_report(rows),
    )


def test_sample_encoding_matches_brute_force_with_few_distance_computations(
    spark, sample_dir
):
    rows = [
        tuple(row.values())
        for row in pq.read_table(f"{sample_dir}/embeddings.parquet").to_pylist()
    ]
    encoded_rows = jobs.compress_vectors(spark, sample_dir).collect()
    assert_rows([row[:-1] for row in encoded_rows], compute_expected_report(rows))
    assert np.mean([row.n_measured for row in encoded_rows]) < 16 * 64 / 8


def test_round_trip_matches_reported_error_without_shuffle(spark):
    rows = [
        (vec_id, vector, None)
        for vec_id, vector in enumerate(generate_random_vectors(200, dimensions=24))
    ]
    vectors_df = with_conflicting_columns(
        create_partitioned_df(spark, rows, EMBEDDINGS_SCHEMA), "error"
    )
    quantizer = fit_quantizer(vectors_df, n_parts=8, n_entries=20)
    encoded_df = encode_vectors(vectors_df, quantizer).withColumn(
        "restored", decode_vector("code", quantizer)
    )
    assert "Exchange" not in physical_plan(encoded_df)
    for row in encoded_df.collect():
        grid_residual = np.floor(256 * np.array(row.embedding)) - np.floor(
            256 * np.array(row.restored)
        )
        assert (len(row.code), (grid_residual**2).sum(), row.result) == (
            8,
            row.error,
            "mine",
        )


def test_huge_components_saturate_instead_of_overflowing(spark):
    vectors_df = create_partitioned_df(
        spark, [(1, [3e38] * 16, 0), (2, [-3e38] * 16, 0)], EMBEDDINGS_SCHEMA
    )
    quantizer = fit_quantizer(vectors_df, n_entries=1)
    assert_rows(
        encode_vectors(vectors_df, quantizer).select("error"),
        [(16 * quantizer.grid.limit**2,)] * 2,
    )


@pytest.mark.parametrize("options", [{"n_entries": 65}, {"dimensions": 20}])
def test_rejects_invalid_quantizer_shapes(spark, options):
    with pytest.raises(ValueError):
        fit_quantizer(create_partitioned_df(spark, [], EMBEDDINGS_SCHEMA), **options)
