"""Tests for physical plan properties that keep jobs efficient on large tables."""

from __future__ import annotations

import re

import pytest

from caretrail.registry import JOBS
from tests.support import physical_plan, recorded_actions


def get_plan_operators(df):
    """Return each physical plan node's description and the names of its ancestors, nearest first."""

    def walk(node, ancestors):
        yield node.verboseStringWithOperatorId(), ancestors
        children = node.children()
        for index in range(children.size()):
            yield from walk(children.apply(index), [node.nodeName(), *ancestors])

    return list(walk(df._jdf.queryExecution().executedPlan().executedPlan(), []))


def find_page_view_scans(spark, data_dir, job_name):
    return [
        (description, ancestors)
        for description, ancestors in get_plan_operators(
            JOBS[job_name](spark, data_dir)
        )
        if "web_events.parquet" in description
    ]


@pytest.mark.parametrize(
    ("name", "columns"),
    [
        ("category_match_rate", {"dg_id", "event_ts", "url"}),
        ("platform_breakdown", {"dg_id", "event_ts", "machine_fingerprint"}),
        (
            "personas_by_specialty",
            {"event_id", "dg_id", "session_id", "event_ts", "url"},
        ),
        ("identification_rate", {"event_id", "dg_id", "session_id", "event_ts", "url"}),
    ],
)
def test_page_views_are_scanned_once_pruned_and_aggregated_before_shuffle(
    spark, sample_dir, name, columns
):
    [(scan, ancestors)] = find_page_view_scans(spark, sample_dir, name)
    assert set(re.findall(r"(\w+):", scan.split("ReadSchema: ")[1])) == columns
    assert "IsNotNull(event_ts)" in scan
    assert ancestors[ancestors.index("Exchange") - 1].endswith("Aggregate")


@pytest.mark.parametrize(
    ("name", "scans"),
    [
        ("build_sessions", 1),
        ("authorized_share_monthly", 1),
        ("npi_summary_target_lists", 1),
        ("device_trend", 1),
        ("target_list_usage_profile", 1),
        ("visitor_firm_mix", 1),
        ("site_audience_overlap", 1),
    ],
)
def test_total_page_view_scans_per_job_without_broadcasts(
    shuffling_spark, awkward_dir, name, scans
):
    with recorded_actions(shuffling_spark) as executed_dfs:
        JOBS[name](shuffling_spark, awkward_dir).collect()
    assert (
        sum(
            physical_plan(df.select("*")).count("web_events.parquet")
            for df in executed_dfs
        )
        == scans
    )


@pytest.mark.parametrize(
    "name", ["label_events", "categorize_events_single", "categorize_exact"]
)
def test_catalog_matching_does_not_shuffle_page_views(spark, sample_dir, name):
    [(_, ancestors)] = find_page_view_scans(spark, sample_dir, name)
    assert "Exchange" not in ancestors
    assert "BroadcastExchange" not in ancestors
