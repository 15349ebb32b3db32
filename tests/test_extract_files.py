"""Tests that extracts limit CSV file size, since each file is read by a single task."""

from __future__ import annotations

import csv

import pytest
from pyspark.sql.functions import lit

from caretrail.registry import JOBS
from caretrail.sources import extracts
from tests.files import deliver

N_CELLS = 200


@pytest.fixture
def assert_small_files(spark, awkward_dir, tmp_path, monkeypatch):
    """Return a helper that runs a job with a low cells-per-file limit and checks its output.

    The largest CSV file must use more than half of the limit without exceeding it.
    """
    monkeypatch.setattr(extracts, "CELLS_PER_FILE", N_CELLS)

    def count_cells(path):
        with path.open(newline="", encoding="utf-8") as file:
            return sum(map(len, list(csv.reader(file))[1:]))

    def run_and_check(job_name, *inboxes):
        JOBS[job_name](
            spark, awkward_dir, *inboxes, output_dir=str(tmp_path / "output")
        )
        assert (
            N_CELLS / 2
            < max(map(count_cells, (tmp_path / "output").rglob("*.csv")))
            <= N_CELLS
        )

    return run_and_check


def test_single_partition_of_wide_rows_is_split_across_files(spark, tmp_path):
    wide_df = spark.range(110_000, numPartitions=1).select(
        [lit(1).alias(f"c{n}") for n in range(40)]
    )
    stored_df = extracts.store_extract(wide_df, str(tmp_path / "wide"))
    assert len(stored_df.inputFiles()) == 2
    assert stored_df.count() == 110_000


def test_persona_coordinates_extract_limits_file_size(assert_small_files):
    assert_small_files("persona_coordinates_extract")


def test_session_extract_limits_file_size(assert_small_files):
    assert_small_files("session_extract")


def test_four_way_session_extract_limits_file_size(assert_small_files):
    assert_small_files("session_extract_four_way")


def test_page_view_extract_limits_file_size(assert_small_files):
    assert_small_files("event_extract")
