"""Tests for shuffle volume and partition skew when lookups are not broadcast. All data is synthetic."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    input_file_name,
    lit,
    nullif,
    spark_partition_id,
)

from caretrail.operators import engagement, joins, roster, sessions, usage
from caretrail.operators.restatement import ReferenceData
from caretrail.plans import page_views
from caretrail.plans.dataset import Dataset
from caretrail.plans.restatement import SessionHistory
from caretrail.sources.partitioned import PartitionedTable
from caretrail.sources.scratch import materialize
from caretrail.sources.versions import VersionedOutput
from tests.support import assert_rows, write_dataset
from tests.test_query_plans import get_plan_operators

N_VISITORS = 4000


@pytest.fixture(scope="module")
def cluster(spark):
    """Create a session that can broadcast a few hundred keys, but not the roster or thousands of sessions."""
    session = spark.newSession()
    session.conf.set(joins.BROADCAST_LIMIT_SETTING, "20000")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session


@pytest.fixture(scope="module")
def visitors(cluster):
    return materialize(
        cluster.range(N_VISITORS).selectExpr(
            "string(id) AS dg_id", "'Surgery' AS primary_specialty"
        )
    )


@pytest.fixture(scope="module")
def views(cluster):
    """Create single-page-view sessions with visitor 0 as the hot key.

    There is one session per visitor, ten with unknown IDs and one with a null ID; the rest belong to visitor 0.
    """
    dg_id_expr = f"string(CASE WHEN id < {N_VISITORS + 10} THEN id WHEN id > {N_VISITORS + 10} THEN 0 END)"
    columns = [
        "id AS event_id",
        "string(id) AS session_id",
        "timestamp_ntz'2017-03-01 08:00:00' AS event_ts",
    ]
    df = cluster.range(200_000, numPartitions=8)
    return materialize(
        df.selectExpr(
            *columns, f"{dg_id_expr} AS dg_id", f"{dg_id_expr} AS machine_fingerprint"
        )
    )


@pytest.fixture
def shuffled(monkeypatch):
    """Capture the result of each shuffle join on ``dg_id`` during a test."""
    results, original_join = [], joins.join_split

    def record_join(facts, lookup, keys, how):
        joined = original_join(facts, lookup, keys, how)
        if "dg_id" in keys:
            results.append(joined)
        return joined

    monkeypatch.setattr(joins, "join_split", record_join)
    return results


def largest_share(rows):
    """Return the fraction of rows in the largest partition."""
    sizes = [size for _, size in rows.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def with_two_list_names(visitors):
    return visitors.withColumn("list_name", explode(lit(["one", "two"])))


def test_large_upsert_keeps_unchanged_partition_rows_in_one_file(cluster, tmp_path):
    versions = VersionedOutput(cluster, str(tmp_path), "numbers")
    table = PartitionedTable(
        versions, "rows", "id bigint, age string", ["id"], col("id") % 1
    )
    with versions.publish() as folder:
        table.create(cluster.range(8000).withColumn("age", lit("old")), folder)
    with versions.publish() as folder:
        table.apply(cluster.range(2000).withColumn("age", lit("new")), folder)
    assert_rows(table.read(), [(n, "new" if n < 2000 else "old") for n in range(8000)])
    assert (
        table.read().filter("age = 'old'").select(input_file_name()).distinct().count()
        == 1
    )


@pytest.mark.parametrize("null_is_unwanted", [False, True])
def test_anti_join_is_exact_with_saturated_key_filter(
    cluster, monkeypatch, null_is_unwanted
):
    monkeypatch.setattr(joins, "FILTER_BLOCKS", 64)
    facts = materialize(cluster.range(3000).select(nullif("id", lit(0)).alias("key")))
    excluded_keys = facts.filter(coalesce(col("key") >= 1000, lit(null_is_unwanted)))
    assert_rows(
        joins.anti_join_keys(facts, excluded_keys),
        [(n or None,) for n in range(null_is_unwanted, 1000)],
    )


def test_split_by_large_roster_does_not_shuffle_sessions(views, visitors):
    splits = ReferenceData(visitors, None).by_standing(views)
    assert [df.count() for df in splits] == [199_989, 11]
    for df in splits:
        [ancestors] = [
            path
            for text, path in get_plan_operators(df)
            if "ReadSchema" in text and "session_id" in text
        ]
        assert "Exchange" not in ancestors


def test_prefilter_keeps_same_sessions_across_tables_without_shuffle(
    views, monkeypatch
):
    monkeypatch.setattr(joins, "FILTER_BLOCKS", 256)
    session_ids = materialize(views.filter("event_id < 2000").select("session_id"))
    wide_df, narrow_df = (
        joins.prefilter_by_keys(df, session_ids)
        for df in (views, views.select("session_id"))
    )
    [ancestors] = [
        path
        for text, path in get_plan_operators(wide_df)
        if "ReadSchema" in text and "event_ts" in text
    ]
    assert "Exchange" not in ancestors
    assert session_ids.subtract(narrow_df).isEmpty()
    assert 2000 < narrow_df.count() < 20_000
    assert_rows(wide_df.select("session_id"), narrow_df)


def test_list_personas_spread_hot_key_across_partitions(
    cluster, views, visitors, empty_dir, shuffled
):
    categorized_views = views.withColumn("url_category_id", lit(0))
    catalog = Dataset(cluster, empty_dir).catalog
    engagement.audience_personas(
        categorized_views, with_two_list_names(visitors), catalog, ["list_name"]
    )
    assert max(map(largest_share, shuffled)) < 0.5


@pytest.mark.parametrize("attributes", [[], ["primary_specialty"]])
def test_visitor_join_spreads_hot_key_across_partitions(views, visitors, attributes):
    joined = sessions.join_listed_visitors(views, visitors, attributes)
    assert joined.count() == 199_989
    assert largest_share(joined) < 0.5


def test_usage_profile_spreads_hot_key_across_partitions(
    cluster, views, visitors, shuffled
):
    devices = cluster.sql(
        "SELECT '0' AS machine_fingerprint, 'iOS' AS platform, 'Y' AS mobile"
    )
    profile = usage.usage_profile(views, with_two_list_names(visitors), devices)
    session_counts = profile.filter(
        "list_name = 'one' AND sessions IS NOT NULL"
    ).select("breakdown", "sessions")
    assert_rows(
        session_counts, [("hour", 199_989), ("dow", 199_989), ("specialty", 195_990)]
    )
    assert max(map(largest_share, shuffled)) < 0.5


def test_page_view_extract_spreads_hot_key_across_partitions(
    shuffling_spark, tmp_path, monkeypatch, shuffled
):
    monkeypatch.setattr(joins, "FACTS_PER_SLICE", 10)
    events = [
        {"event_id": n, "dg_id": "busy", "event_ts": datetime(2017, 3, 1)}
        for n in range(400)
    ]
    data_dir = write_dataset(
        tmp_path, web_events=events, visitors=[{"visitor_id": 1, "dg_id": "busy"}]
    )
    assert_rows(
        page_views.event_extract(shuffling_spark, data_dir).select("event_id"),
        [(n,) for n in range(400)],
    )
    assert largest_share(shuffled[-1]) < 0.5


def test_initial_history_write_does_not_reshuffle_sessions(
    spark, awkward_dir, tmp_path, monkeypatch
):
    history = SessionHistory(Dataset(spark, awkward_dir), str(tmp_path))
    operators = []
    monkeypatch.setattr(
        history.table,
        "_write",
        lambda rows, folder: operators.extend(get_plan_operators(rows)),
    )
    history.begin()
    [ancestors] = [
        path
        for text, path in operators
        if "ReadSchema" in text and "session_id" in text
    ]
    assert "Exchange" not in ancestors


def test_large_roster_merge_does_not_shuffle_unchanged_rows(cluster):
    def make_roster(start, end, file_name):
        overrides = {"dg_id": nullif("id", lit(0)), "file_name": lit(file_name)}
        columns = (
            dict.fromkeys([*roster.DELIVERY_ORDER, *roster.ATTRIBUTES], lit(None))
            | overrides
        )
        df = cluster.range(start, end, numPartitions=1)
        return materialize(
            df.select(
                [value.cast("string").alias(name) for name, value in columns.items()]
            )
        )

    merged = roster.merge_roster(
        make_roster(0, 8000, "a"), make_roster(6000, 9000, "b")
    )
    expected = [(str(n) if n else None, "a" if n < 6000 else "b") for n in range(9000)]
    assert_rows(merged.select("dg_id", "file_name"), expected)
    assert (
        materialize(merged)
        .filter("file_name = 'a'")
        .select(input_file_name())
        .distinct()
        .count()
        == 1
    )
