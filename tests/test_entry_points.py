"""End-to-end tests for jobs that turn delivered files into extract sets. All people and files are synthetic."""

from __future__ import annotations

from collections import Counter
from datetime import datetime
from pathlib import Path

import pytest

from caretrail.operators.ordering import sample_by_weight
from caretrail.plans import client_reports
from caretrail.plans.sql import prepend_ctes
from caretrail.sources.extract_sets import VersionedExtractStore
from tests.files import deliver, build_workbook
from tests.support import (
    assert_rows,
    read_csv_rows,
    read_latest_part,
    recorded_actions,
    run_sql,
    get_scanned_columns,
    stop_at,
    write_dataset,
)
from tests.test_worked_example import TABLES

OCCASIONAL_FREQUENCY_BAND = "1-10 times per month"


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    return write_dataset(tmp_path_factory.mktemp("worked"), **TABLES)


def read_csv_header(folder):
    return (
        next(Path(folder).glob("*.csv"))
        .read_text(encoding="utf-8")
        .split("\n")[0]
        .split(",")
    )


def build_headcount_workbook(*rows):
    def row_to_xml(row):
        return (
            "<row>"
            + "".join(f'<c t="str"><v>{value}</v></c>' for value in row)
            + "</row>"
        )

    return build_workbook(
        "".join(
            map(
                row_to_xml,
                [
                    ["Title"],
                    ["Practitioner Type", "Type", "Total Universe"],
                    ["All"],
                    *rows,
                ],
            )
        )
    )


def test_each_list_gets_eight_reports_and_is_versioned_independently(spark, tmp_path):
    data_dir = write_dataset(tmp_path / "data", **TABLES | {"target_lists": []})
    name = ' "L",\né '
    reports = list(client_reports.LIST_REPORT_MEASURES)
    list_csv = "list_name,npi_number\n" + "".join(
        f'" ""L"",\né ",{npi}\n' for npi in ("1.0", "2.0", "2", "", "77")
    )
    inbox = deliver(
        tmp_path / "both",
        {"a.csv": list_csv, "b.csv": "npi_number,list_name\n,nobody\n"},
    )
    totals = [(3, 3), (2, 2), (1, 3), (5, 11), (0, 0), (5, 10), (3, 7), (0, 0)]
    expected_a = [(name, report, *total) for report, total in zip(reports, totals)]
    expected_b = [
        ("nobody", report, int(report == "target_list_overview"), 0)
        for report in reports
    ]
    assert_rows(
        client_reports.submitted_list_reports(spark, data_dir, inbox, str(tmp_path)),
        expected_a + expected_b,
    )
    assert_rows(
        client_reports.submitted_list_reports(
            spark, data_dir, f"{inbox}/a.csv", str(tmp_path)
        ),
        expected_a,
    )

    store = VersionedExtractStore(spark, str(tmp_path), "list_reports", "list_name")
    folders = {
        owner: Path(store.latest(owner).removeprefix("file:"))
        for owner in (name, "nobody")
    }
    assert [folder.name for folder in folders.values()] == ["v00000002", "v00000001"]
    for owner, report, n_rows, _ in expected_a + expected_b:
        assert read_csv_header(folders[owner] / report)[0] == "list_name"
        assert [row["list_name"] for row in read_csv_rows(folders[owner] / report)] == [
            owner
        ] * n_rows


def test_list_reports_reuse_intermediate_results_and_keep_duplicate_and_null_ids(
    spark, tmp_path
):
    oncologist = {
        "professional_designation": "Physician",
        "primary_specialty": "Oncology",
    }
    npis = [("A", 1), ("A", 1), ("idle", 2), (None, 3), ("untimed", 4), ("bot", 5)]
    visitors = [oncologist | {"dg_id": dg_id, "npi_number": npi} for dg_id, npi in npis]
    visitors[-1]["suspected_bot"] = "Y"
    views = [
        {"dg_id": dg_id, "event_ts": datetime(2017, 3, 1)}
        for dg_id in ("A", "A", None, "bot")
    ]
    data_dir = write_dataset(
        tmp_path / "data", visitors=visitors, web_events=[*views, {"dg_id": "untimed"}]
    )
    lists_dir = deliver(
        tmp_path / "lists",
        {"a.csv": "list_name,npi_number\nL,1\nL,1\nL,2\nL,3\nL,4\nL,5\nL,\nM,1\n"},
    )
    with recorded_actions(spark) as dfs:
        client_reports.submitted_list_reports(spark, data_dir, lists_dir, str(tmp_path))

    folder = Path(
        VersionedExtractStore(spark, str(tmp_path), "list_reports", "list_name")
        .latest("L")
        .removeprefix("file:")
    )
    cohort = [
        (row["dg_id"], row["exclude"], row["has_event"])
        for row in read_csv_rows(folder / "select_cohort")
    ]
    inactive = [
        ("idle", "0", "0"),
        ("", "0", "0"),
        ("untimed", "0", "0"),
        ("bot", "1", "0"),
    ]
    assert_rows(cohort, [("A", "1", "1")] * 2 + inactive)

    scanned_columns = get_scanned_columns(df for df in dfs if "exclude" in df.columns)
    assert {"dg_id"} not in scanned_columns
    summary_dfs = [df for df in dfs if {"is_baseline", "persona"} <= set(df.columns)]
    assert summary_dfs and not any(
        "visitors.parquet" in file for df in summary_dfs for file in df.inputFiles()
    )


def test_interrupted_publish_is_atomic_per_owner(spark, tmp_path):
    store = VersionedExtractStore(spark, str(tmp_path), "sets", "owner")

    def publish(owners, value):
        df = spark.sql(
            f"SELECT explode(split('{owners}', '')) AS owner, '{value}' AS value"
        )
        with store.publish(df, {"one": df, "other": df}):
            pass

    publish("bc", "old")
    with stop_at(version=2):
        publish("ab", "new")
    folders = [Path(store.latest(owner).removeprefix("file:")) for owner in "abc"]
    values = [
        [read_csv_rows(folder / extract)[0]["value"] for extract in ("one", "other")]
        for folder in folders
    ]
    assert values == [["new", "new"], ["old", "old"], ["old", "old"]]
    assert len(list((tmp_path / "sets").iterdir())) == 3


def test_sampling_probability_scales_with_weight(shuffling_spark):
    df = shuffling_spark.range(30_000).selectExpr(
        "id", "array(0, 1, 4)[id % 3] AS weight"
    )
    sample_counts = Counter(
        row.weight
        for row in sample_by_weight(df, 5000, "weight", "id", seed=1).collect()
    )
    # 10% of all weight units are sampled, so a row with weight 4 is missed with probability 0.9 ** 4.
    assert sample_counts == {
        1: pytest.approx(1000, abs=120),
        4: pytest.approx(10_000 * (1 - 0.9**4), abs=120),
    }
    assert_rows(
        sample_by_weight(df.filter("id < 3"), 9, "weight", "id"), [(1, 1), (2, 4)]
    )


def test_pharma_reach_uses_latest_nonempty_workbook_or_is_empty(
    spark, data_dir, tmp_path
):
    query = "SELECT '{0}', month, count(*), sum(authorized_visits), sum(total_visits), NULL FROM {0} GROUP BY month"
    names = [
        "authorized_share_monthly",
        "authorized_share_by_disease",
        "peer_benchmark_monthly",
    ]
    shares = [
        row
        for name in names
        for row in run_sql(data_dir, prepend_ctes(query.format(name)))
    ]
    assert ("authorized_share_monthly", 3, 2, 3, 10, None) in shares
    reach = [
        (name, month, 2, 3, 80, "b.xlsx")
        for name in ("site_reach", "firm_reach")
        for month in (3, None)
    ]

    inbox = deliver(
        tmp_path / "inbox", {"c.xlsx": build_headcount_workbook(), "d.xlsx": "cut"}
    )
    assert_rows(
        client_reports.publish_pharma_reports(spark, data_dir, inbox, str(tmp_path)),
        shares,
    )
    assert (
        read_csv_header(tmp_path / "pharma_reports/v00000001/firm_reach")[0]
        == "pharma_firm"
    )

    older = build_headcount_workbook(["Physician", "Onc", 7])
    newer = build_headcount_workbook(["Physician", "Onc", 30], ["Physician", "Onc", 10])
    deliver(tmp_path / "inbox", {"a.xlsx": older, "b.xlsx": newer})
    assert_rows(
        client_reports.publish_pharma_reports(spark, data_dir, inbox, str(tmp_path)),
        shares + reach,
    )
    assert (
        read_latest_part(spark, tmp_path, "universe_reports", "quarantine")
        .first()
        .file_name
        == "d.xlsx"
    )
    quarantined = read_latest_part(
        spark, tmp_path, "pharma_reports", "quarantine"
    ).select("reason", "sessions")
    assert_rows(quarantined, [("invalid date", 4), ("invalid domain", 3)])
