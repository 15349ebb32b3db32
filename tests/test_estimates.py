"""Tests that compare sketches, samples and summary statistics with exact results."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, floor, rand, when

from caretrail.operators import profiling
from caretrail.plans.reach import approx_firm_reach
from caretrail.plans.roster import sample_target_lists
from caretrail.plans.sql import prepend_ctes
from tests.support import assert_rows, run_sql


@pytest.fixture(params=["sample_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def assert_frequent_items(actual, counts, min_support):
    total = sum(counts.values())
    assert {
        value for value, count in counts.items() if count >= min_support * total
    } <= {row[0] for row in actual}
    for value, estimate, reported_total in actual:
        assert reported_total == total
        assert counts[value] >= min_support / 2 * total
        assert abs(estimate - counts[value]) <= min_support / 4 * total


def test_reach_estimates_are_within_five_percent(spark, data_dir):
    query = prepend_ctes("""
        SELECT pharma_firm, primary_specialty_group, month(event_ts), count(DISTINCT npi_number) FROM pharma_rows
        WHERE pharma_firm IS NOT NULL AND primary_specialty_group IS NOT NULL AND npi_number IS NOT NULL
        GROUP BY pharma_firm, CUBE (primary_specialty_group, month(event_ts))""")
    exact = {row[:3]: row[3] for row in run_sql(data_dir, query)}
    estimates = approx_firm_reach(spark, data_dir).collect()
    assert Counter(row[:3] for row in estimates) == Counter(list(exact))
    for row in estimates:
        assert abs(row.approx_npis - exact[row[:3]]) <= max(2, 0.05 * exact[row[:3]])


def test_frequent_values_are_detected_in_long_tailed_data(spark):
    skewed_value = floor(1 / rand(seed=1))
    value = when(col("id") < 60_000, skewed_value).otherwise(-col("id")).cast("string")
    df = spark.range(200_000, numPartitions=13).select(value.alias("value"))
    counts = dict(df.groupBy("value").count().collect())
    assert_frequent_items(
        profiling.frequent_values(df, "value", 0.005).collect(), counts, 0.005
    )


def test_target_list_samples_have_expected_size_and_only_eligible_visitors(
    spark, data_dir
):
    sample_specs = {
        "any_npi": ("true", 30),
        "oncology": ("contains(primary_specialty, 'Onc')", 30),
        "physicians": ("professional_designation = 'Physician' AND v.exclude = 0", 500),
    }
    sampled_rows = sample_target_lists(
        spark, data_dir, size=30, physicians_size=500
    ).collect()
    for name, (condition, size) in sample_specs.items():
        query = f"SELECT dg_id, npi_number FROM flag_excluded_visitors v WHERE npi_number IS NOT NULL AND {condition}"
        population = set(run_sql(data_dir, prepend_ctes(query)))
        sample = [row[1:] for row in sampled_rows if row.sample_name == name]
        assert (
            len(sample) == len(set(sample) & population) == min(size, len(population))
        )


def test_continuous_column_statistics_match_numpy(shuffling_spark):
    rng = random.Random(5)
    values = [1e9 + rng.expovariate(1) for _ in range(500)] + [1e9] * 250
    df = shuffling_spark.createDataFrame(
        [(value,) for value in [*values, None]], "x double"
    )
    stats = profiling.describe_column(df, "x").first()
    assert stats.row_count == 750
    assert (stats.mean, stats.std) == pytest.approx(
        (np.mean(values), np.std(values, ddof=1)), abs=1e-5
    )
    assert stats[3:] == pytest.approx(
        np.percentile(values, [0, 25, 50, 75, 100]), abs=1e-6
    )


def test_histogram_includes_upper_bound_and_pads_range_of_constant_series(spark):
    rows = [
        ("spread", 0.0, 2),
        ("spread", 1.0, 2),
        ("spread", 2.0, 2),
        ("flat", 7.0, 2),
        ("none", None, 2),
    ]
    counts = profiling.histogram(
        spark.createDataFrame(rows, "series string, value double, bins int")
    )
    expected_flat = [("flat", 0, 6.5, 7.0, 0), ("flat", 1, 7.0, 7.5, 1)]
    assert_rows(
        counts, [("spread", 0, 0.0, 1.0, 1), ("spread", 1, 1.0, 2.0, 2), *expected_flat]
    )
