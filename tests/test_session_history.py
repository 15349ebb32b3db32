"""Tests for session history across incremental loads, restatements and rollbacks. All test data is synthetic."""

from __future__ import annotations

import csv
import io
import random
from datetime import datetime
from types import SimpleNamespace

import pytest

from caretrail.plans.dataset import Dataset
from caretrail.plans.restatement import (
    SessionHistory,
    extend_session_history,
    restate_stored_sessions,
    revert_session_history,
    session_history_movements,
)
from caretrail.plans.sql import build_statement, prepend_ctes
from caretrail.sources.schemas import URL_CATEGORIES
from tests.awkward import generate_edge_case_tables
from tests.files import build_zip_archive, deliver
from tests.support import assert_rows, recorded_actions, run_sql, stop_at, write_dataset
from tests.test_worked_example import PHARMA, PUBLICATIONS, SOCIAL, TABLES

CSV_HEADER = "dg_id,session_id,timestamp,url\n"

# A adds page views to s1 and to s8 (started by X, who is not in the roster). D and the bot Z start new sessions.
DELIVERY_CSV = CSV_HEADER + (
    "A,s1,2017-09-01 08:00:00,news.example\n"
    "A,s8,2017-09-01 08:00:00,news.example\n"
    "D,s10,2017-09-02 08:00:00,talk.example\n"
    "Z,s11,2017-09-02 08:00:00,a.example\n"
    "A,s12,not a time,a.example\n"
)


def format_page_views_csv(page_views):
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="\n").writerows(page_views)
    return CSV_HEADER + buffer.getvalue()


def collect_session_changes(result_df):
    changes_df = result_df.filter("change_type != 'unchanged'")
    return changes_df.select(
        "session_id", "dg_id", "page_views", "change_type"
    ).collect()


@pytest.fixture(scope="module")
def worked(spark, tmp_path_factory):
    """Build five versions: 1 initial load, 2 interrupted incremental load, 3 retry, 4 roster update, 5 rollback."""
    base_dir = tmp_path_factory.mktemp("history")
    data_dir = write_dataset(base_dir / "data", **TABLES)
    output_dir = str(base_dir)
    events_dir = deliver(base_dir / "events", {"a.csv": DELIVERY_CSV})
    rosters_dir = deliver(
        base_dir / "rosters",
        {"a.zip": build_zip_archive({"v.csv": "dg_id,suspected_bot\nX,Y\nZ,N\n"})},
    )
    with stop_at(version=2):
        extend_session_history(spark, data_dir, events_dir, output_dir)
    with recorded_actions(spark) as executed_dfs:
        incremental_changes = collect_session_changes(
            extend_session_history(spark, data_dir, events_dir, output_dir)
        )
    return SimpleNamespace(
        delivered=incremental_changes,
        read_by_delivery=[file for df in executed_dfs for file in df.inputFiles()],
        adopted=collect_session_changes(
            restate_stored_sessions(
                spark, data_dir, rosters_dir, output_dir, adopt_catalog=False
            )
        ),
        reverted=collect_session_changes(
            revert_session_history(spark, data_dir, output_dir, version=1)
        ),
        delivered_again=collect_session_changes(
            extend_session_history(spark, data_dir, events_dir, output_dir)
        ),
        history=SessionHistory(Dataset(spark, data_dir), output_dir),
        movements=session_history_movements(spark, output_dir),
    )


def test_interrupted_load_is_applied_once_and_does_not_reassign_withheld_session(
    worked,
):
    assert_rows(
        worked.delivered, [("s1", "A", 4, "updated"), ("s10", "D", 1, "inserted")]
    )
    assert_rows(
        worked.history.withheld.read().select("session_id", "dg_id", "page_views"),
        [("s8", "X", 2)],
    )
    assert_rows(
        worked.history.log.quarantine().select("file_name", "record_no"), [("a.csv", 4)]
    )
    assert worked.delivered_again == []


def test_incremental_load_does_not_scan_historical_page_views(worked):
    assert any("/sessions/" in file for file in worked.read_by_delivery)
    assert not any("web_events" in file for file in worked.read_by_delivery)


def test_roster_update_restates_ingested_page_views_and_rollback_preserves_them(worked):
    restated_sessions = [("s7", "Z", 1), ("s8", "A", 1), ("s11", "Z", 1)]
    assert_rows(worked.adopted, [(*row, "inserted") for row in restated_sessions])
    assert_rows(worked.reverted, [(*row, "deleted") for row in restated_sessions])
    assert worked.history.changes_since(3).isEmpty()


def test_earlier_versions_stay_readable_and_diff_scans_only_rewritten_partitions(
    worked,
):
    assert [worked.history.table.read(version).count() for version in (1, 3, 4, 5)] == [
        6,
        7,
        10,
        7,
    ]
    changes_df = worked.history.changes_since(1)
    assert_rows(
        changes_df.select("session_id", "change_type"),
        [("s1", "updated"), ("s10", "inserted")],
    )
    assert {file.split("/")[-2] for file in changes_df.inputFiles()} == {
        "part=201703",
        "part=201709",
    }


@pytest.mark.parametrize("version", [1, 3, 4])
def test_recorded_changes_match_version_diff(worked, version):
    assert_rows(
        worked.history.recorded_changes_since(version),
        worked.history.changes_since(version),
    )


@pytest.mark.parametrize("version", [0, 2, 6])
def test_revert_rejects_missing_or_incomplete_version(worked, version):
    with pytest.raises(FileNotFoundError, match=f"no complete version {version}"):
        worked.history.revert(version)


def test_movements_report_deltas_and_totals_per_version(worked):
    assert_rows(
        worked.movements,
        [
            (1, "first", "2017-03", PHARMA, 3, 0, 0, 6, 3, 6),
            (1, "first", "2017-06", PUBLICATIONS, 1, 0, 0, 1, 1, 1),
            (1, "first", "2017-06", SOCIAL, 1, 0, 0, 1, 1, 1),
            (1, "first", "2017-06", "other", 1, 0, 0, 1, 1, 1),
            (3, "delivery", "2017-03", PHARMA, 0, 0, 1, 1, 3, 7),
            (3, "delivery", "2017-09", SOCIAL, 1, 0, 0, 1, 1, 1),
            (4, "adoption", "2017-03", PHARMA, 1, 0, 0, 1, 4, 8),
            (4, "adoption", "2017-09", PHARMA, 1, 0, 0, 1, 1, 1),
            (4, "adoption", "2017-09", PUBLICATIONS, 1, 0, 0, 1, 1, 1),
            (5, "reversal", "2017-03", PHARMA, 0, 1, 0, -1, 3, 7),
            (5, "reversal", "2017-09", PHARMA, 0, 1, 0, -1, 0, 0),
            (5, "reversal", "2017-09", PUBLICATIONS, 0, 1, 0, -1, 0, 0),
        ],
    )


def test_incremental_loads_with_new_catalog_match_full_rebuild_before_and_after_rollback(
    spark, awkward_dir, tmp_path
):
    tables = generate_edge_case_tables()
    rng = random.Random(5)
    output_dir = str(tmp_path)
    events = tables["web_events"]
    complete_events = [
        event
        for event in events
        if all(event.get(name) for name in ("dg_id", "session_id", "url"))
    ]
    urls = [event["url"] for event in complete_events]
    next_event_id = max(event["event_id"] for event in events) + 1
    event_ts = datetime(2017, 9, 3)
    new_events = [
        (
            rng.choice(complete_events)["dg_id"],
            rng.choice(complete_events)["session_id"] + "x" * (n % 2),
            event_ts,
            rng.choice(urls),
        )
        for n in range(300)
    ]
    landing_dir = deliver(
        tmp_path / "inbox",
        {
            "a.csv": format_page_views_csv(new_events[:150]),
            "b.csv": format_page_views_csv(new_events[150:]),
        },
    )
    columns = ["event_id", "dg_id", "session_id", "event_ts", "url"]
    tables["web_events"] = events + [
        dict(zip(columns, (event_id, *event)))
        for event_id, event in enumerate(new_events, next_event_id)
    ]
    new_catalog_query = prepend_ctes(
        f"SELECT {', '.join(URL_CATEGORIES.names)} FROM merge_catalog_versions"
    )
    new_catalog_rows = [
        dict(zip(URL_CATEGORIES.names, row))
        for row in run_sql(awkward_dir, new_catalog_query)
    ]

    restate_stored_sessions(spark, awkward_dir, output_dir=output_dir)
    extend_session_history(
        spark, awkward_dir, landing_dir, output_dir, files_per_batch=1
    )
    revert_session_history(spark, awkward_dir, output_dir, version=1)
    history_table = SessionHistory(Dataset(spark, awkward_dir), output_dir).table
    for version, inputs in {
        4: tables | {"url_categories": new_catalog_rows},
        5: tables,
    }.items():
        full_data_dir = write_dataset(tmp_path / f"whole{version}", **inputs)
        assert_rows(
            history_table.read(version),
            run_sql(full_data_dir, build_statement("build_sessions")),
        )


def test_history_can_start_empty(spark, empty_dir, tmp_path):
    landing_dir = deliver(tmp_path / "inbox", {"a.csv": DELIVERY_CSV})
    assert extend_session_history(
        spark, empty_dir, landing_dir, str(tmp_path)
    ).isEmpty()
    withheld_df = SessionHistory(
        Dataset(spark, empty_dir), str(tmp_path)
    ).withheld.read()
    assert_rows(
        withheld_df.select("session_id", "event_id"),
        [("s1", 0), ("s8", 1), ("s10", 2), ("s11", 3)],
    )
    assert session_history_movements(spark, str(tmp_path)).isEmpty()
