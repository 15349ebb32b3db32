"""Tests for job output files and the CLI."""

from __future__ import annotations

from datetime import date
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from caretrail.cli import build_parser, main
from caretrail.plans.personas import persona_coordinates_extract
from caretrail.plans.reach import firm_reach
from caretrail.plans.roster import sample_active_visitors
from caretrail.plans.target_lists import npi_summary_target_lists
from caretrail.registry import JOBS
from tests.files import deliver
from tests.support import read_csv_rows, read_latest_part


def test_writes_one_extract_per_target_list(spark, awkward_dir, tmp_path):
    lists_dir = deliver(
        tmp_path / "lists",
        {"a.csv": "list_name,npi_number\né/1,9999999999\nè/1,9999999999.0\nnone,5\n"},
    )
    npi_summary_target_lists(spark, awkward_dir, str(tmp_path), lists_csv=lists_dir)
    extract_dirs = sorted(tmp_path.glob("npi_summary_target_lists/*/rows/extract=*"))
    list_names = sorted(
        list({row["list_name"] for row in read_csv_rows(extract_dir)})
        for extract_dir in extract_dirs
    )
    assert list_names == [[], ["è/1"], ["é/1"]]
    assert (
        len(
            {
                next(extract_dir.glob("*.csv"))
                .read_text(encoding="utf-8")
                .split("\n")[0]
                for extract_dir in extract_dirs
            }
        )
        == 1
    )


def test_empty_report_writes_one_extract_per_grain(spark, empty_dir, tmp_path):
    assert firm_reach(spark, empty_dir, str(tmp_path)).count() == 0
    assert [
        read_csv_rows(extract_dir)
        for extract_dir in tmp_path.glob("firm_reach/*/rows/extract=*")
    ] == [[], []]


def test_all_time_firm_reach_is_sorted_by_pct_of_universe(spark, sample_dir, tmp_path):
    firm_reach(spark, sample_dir, str(tmp_path))
    all_time, monthly = (
        read_csv_rows(extract_dir)
        for extract_dir in sorted(tmp_path.glob("firm_reach/*/rows/extract=*"))
    )
    shares = [float(row["pct_of_universe"] or "-inf") for row in all_time]
    assert shares == sorted(shares, reverse=True)
    assert {row["month"] for row in all_time} == {""}
    assert all(row["month"] for row in monthly)


def test_all_jobs_are_listed_in_cli_help_and_readme():
    usage = build_parser().format_help()
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    assert [
        name for name in JOBS if name not in usage or f"`{name}`" not in readme
    ] == []


def test_cli_writes_report(spark, awkward_dir, tmp_path, capsys):
    main(
        [
            "top_specialties",
            "--data-dir",
            awkward_dir,
            "--k",
            "1",
            "--output-dir",
            str(tmp_path),
        ]
    )
    assert "professional_designation" in capsys.readouterr().out
    assert {
        row.place
        for row in read_latest_part(spark, tmp_path, "top_specialties").collect()
    } == {1}
