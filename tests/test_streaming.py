"""Tests that streaming jobs match their batch equivalents despite out-of-order page views and a restart."""

from __future__ import annotations

from collections import Counter
from datetime import date, datetime

import pytest
from pyspark.errors import StreamingQueryException

from caretrail.plans.dataset import Dataset
from caretrail.plans.sql import build_statement, prepend_ctes
from caretrail.sources.versions import VersionedOutput
from caretrail.streaming import jobs
from caretrail.streaming.authorized_share import AuthorizedShareStream
from caretrail.streaming.categorization import CategorizedEventStream
from caretrail.streaming.feeds import await_all, read_feed
from caretrail.streaming.firsts import compute_first_row_changes
from caretrail.streaming.personas import PersonaStream
from tests.awkward import generate_edge_case_tables
from tests.support import (
    assert_matches_sql,
    assert_rows,
    run_sql,
    create_skew_sensitive_session,
    stop_at,
    write_dataset,
    write_rows,
)

PERSONA_COLUMNS = "dg_id, total_sessions, pharma, publications, social, persona"
TABLES = generate_edge_case_tables()
EVENTS_LATEST_FIRST = sorted(TABLES["web_events"], key=lambda event: -event["event_id"])
EVENT_BATCHES = [EVENTS_LATEST_FIRST[:700], EVENTS_LATEST_FIRST[700:]]


@pytest.fixture
def arrive(tmp_path):
    """Provide a function that writes a new Parquet file to a feed's directory and returns the directory path."""

    def write_batch(feed, rows):
        feed_dir = tmp_path / feed
        write_rows(feed_dir / f"{len(list(feed_dir.glob('*')))}.parquet", feed, rows)
        return str(feed_dir)

    return write_batch


def test_categorized_page_views_are_appended_exactly_once(
    spark, awkward_dir, arrive, tmp_path
):
    for batch in [*EVENT_BATCHES, []]:
        result_df = jobs.stream_categorize_events(
            spark, awkward_dir, arrive("web_events", batch), str(tmp_path)
        )
    assert_matches_sql(result_df, awkward_dir, build_statement("categorize_events"))
    null_timestamp_query = """
        SELECT e.* FROM web_events e LEFT JOIN visitors USING (dg_id)
        WHERE event_ts IS NULL AND suspected_bot IS DISTINCT FROM 'Y'"""
    assert_rows(
        spark.read.parquet(f"{tmp_path}/categorized_event_stream/quarantine"),
        run_sql(awkward_dir, null_timestamp_query),
    )


def test_stream_uses_skew_join_for_hot_visitor_when_roster_is_not_broadcast(
    spark, awkward_dir, arrive, tmp_path
):
    for start_id in range(0, 24_000, 3000):
        events = [
            {"event_id": n, "dg_id": f"{n if n % 3 else 'hot'}"}
            for n in range(start_id, start_id + 3000)
        ]
        events_dir = arrive(
            "web_events",
            [event | {"event_ts": datetime(2017, 3, 1)} for event in events],
        )
    dataset = Dataset(create_skew_sensitive_session(spark), awkward_dir)
    stream = CategorizedEventStream(dataset.visitors, dataset.catalog, str(tmp_path))
    queries = stream.start(read_feed(dataset.spark, events_dir, "web_events"))
    await_all(queries)
    assert "Join(skew=true) [dg_id" in queries[0]._jsq.explainInternal(False)
    assert stream.read().count() == 24_000


def test_authorized_share_stream_matches_batch_with_interleaved_feeds(
    spark, awkward_dir, arrive, tmp_path
):
    def run_stream(events, unknown_traffic):
        feed_dirs = arrive("web_events", events), arrive(
            "unknown_traffic", unknown_traffic
        )
        return jobs.stream_authorized_share_daily(
            spark, awkward_dir, *feed_dirs, str(tmp_path)
        )

    run_stream(EVENT_BATCHES[0], TABLES["unknown_traffic"][:300])
    with stop_at(version=2, error=StreamingQueryException):
        run_stream(EVENT_BATCHES[1], [])
    query = prepend_ctes(
        "SELECT * EXCLUDE (url, pharma_firm) FROM authorized_share_daily"
    )
    assert_matches_sql(
        run_stream([], TABLES["unknown_traffic"][300:]), awkward_dir, query
    )


def test_late_first_page_view_retracts_persona_and_updates_visit_date(
    spark, arrive, tmp_path
):
    data_dir = write_dataset(
        tmp_path / "data",
        visitors=[{"dg_id": "A"}],
        url_categories=[
            {"url_category_id": 0, "url": "a.example", "site_category": "Pharma"}
        ],
    )

    def run_streams(*events):
        columns = ["event_id", "dg_id", "event_ts"]
        events_dir = arrive(
            "web_events",
            [
                dict(zip(columns, event), session_id="s", url="a.example")
                for event in events
            ],
        )
        daily_df = jobs.stream_authorized_share_daily(
            spark, data_dir, events_dir, arrive("unknown_traffic", []), str(tmp_path)
        )
        personas_df = jobs.stream_visitor_personas(
            spark, data_dir, events_dir, str(tmp_path)
        )
        return [row.dt for row in daily_df.collect()], [
            row.persona for row in personas_df.collect()
        ]

    assert run_streams((9, "A", datetime(2017, 3, 2))) == (
        [date(2017, 3, 2)],
        ["unicorn"],
    )
    assert run_streams(
        (5, "A", datetime(2017, 3, 1)), (1, "stranger", datetime(2017, 3, 3))
    ) == ([date(2017, 3, 1)], [])


def test_change_weights_net_to_first_row_per_key_with_null_keys_and_duplicates(
    spark, tmp_path
):
    versions = VersionedOutput(spark, str(tmp_path), "leaders")
    net_weights = Counter()
    for rows in (
        [("a", 5), ("a", 6), (None, 9)],
        [("a", 7), (None, 2), ("b", 3)],
        [("a", 1), (None, 4), ("b", 3)],
    ):
        with versions.publish() as version_dir:
            batch_df = spark.createDataFrame(rows, "key string, place long")
            for key, position, weight in compute_first_row_changes(
                batch_df, ["key"], "place", versions, version_dir
            ).collect():
                net_weights[key, position] += weight
    assert net_weights == Counter([("a", 1), (None, 2), ("b", 3)])


def test_missing_first_row_state_raises_error(spark, tmp_path):
    versions = VersionedOutput(spark, str(tmp_path), "leaders")
    with versions.publish():
        pass
    with pytest.raises(
        FileNotFoundError, match="lacks its firsts"
    ), versions.publish() as version_dir:
        compute_first_row_changes(spark.range(1), [], "id", versions, version_dir)


def test_persona_stream_uses_no_state_operators_or_pandas_udfs(
    spark, awkward_dir, arrive, tmp_path
):
    dataset = Dataset(spark, awkward_dir)
    events_df = read_feed(spark, arrive("web_events", EVENT_BATCHES[0]), "web_events")
    queries = PersonaStream(dataset.visitors, dataset.catalog, str(tmp_path)).start(
        events_df
    )
    await_all(queries)
    assert queries[0].lastProgress.stateOperators == []
    assert "Pandas" not in queries[0]._jsq.explainInternal(False)


def test_authorized_share_stream_uses_no_state_operators_or_pandas_udfs(
    spark, awkward_dir, arrive, tmp_path
):
    dataset = Dataset(spark, awkward_dir)
    feed_dfs = [
        read_feed(spark, arrive(name, TABLES[name]), name)
        for name in ("web_events", "unknown_traffic")
    ]
    queries = AuthorizedShareStream(
        dataset.visitors, dataset.catalog, str(tmp_path)
    ).start(*feed_dfs)
    await_all(queries)
    assert queries[0].lastProgress.stateOperators == []
    assert "Pandas" not in queries[0]._jsq.explainInternal(False)
