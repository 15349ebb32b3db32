"""Tests for ingestion jobs, including reruns and recovery after interruption. All test data is synthetic."""

from __future__ import annotations

import csv
import gzip
import io

import pytest
from caretrail.plans.page_views import load_clean_events
from caretrail.sources.tables import read_table
from tests.files import deliver
from tests.support import (
    assert_rows,
    read_latest_part,
    run_sql,
)


def test_clean_dropped_and_quarantined_page_views_reconcile_with_source(
    spark, awkward_dir, tmp_path
):
    clean_rows = load_clean_events(spark, awkward_dir, str(tmp_path)).collect()
    quarantined_rows = read_latest_part(
        spark, tmp_path, "clean_events", "quarantine"
    ).collect()
    dropped_rows = run_sql(
        awkward_dir,
        "SELECT e.* FROM web_events e JOIN visitors USING (dg_id) WHERE suspected_bot = 'Y'",
    )
    assert quarantined_rows and dropped_rows
    assert_rows(
        clean_rows + quarantined_rows + dropped_rows,
        run_sql(awkward_dir, "SELECT * FROM web_events"),
    )
