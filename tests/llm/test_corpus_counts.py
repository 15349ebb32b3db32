"""Tests that each chunk receives exact corpus-wide counts for its keys, for any number of exchange levels."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from caretrail.llm.arrays import mix64
from caretrail.llm.corpus_counts import CHUNK_BYTES, with_corpus_counts
from tests.llm.corpus import create_partitioned_df
from tests.support import assert_rows, physical_plan


@pytest.mark.parametrize(("fan_out", "n_levels"), [(512, 1), (5, 2), (3, 3)])
def test_counts_are_exact_for_rare_and_hot_keys(spark, fan_out, n_levels):
    def hash_keys(chunk):
        return mix64(chunk["key"].to_numpy().astype(np.uint64))

    def attach_totals(chunk, totals):
        return pa.table(
            {
                "key": chunk["key"],
                "total": totals[np.unique(hash_keys(chunk), return_inverse=True)[1]],
            }
        )

    def count_keys(chunk):
        return np.unique(hash_keys(chunk), return_counts=True)

    rows = [
        (doc_id, key)
        for doc_id in range(600)
        for key in (0, 0, doc_id % 7, doc_id // 2, 1000 + doc_id)
    ]
    df = create_partitioned_df(spark, rows, "doc long, key long")
    expected_counts = Counter(key for _, key in rows)
    counts_df = with_corpus_counts(
        df, 22 * CHUNK_BYTES, count_keys, attach_totals, "key long, total long", fan_out
    )
    assert physical_plan(counts_df).count("FlatMapCoGroupsInArrow") == n_levels
    assert_rows(counts_df, [(key, expected_counts[key]) for _, key in rows])
