"""Tests that config overrides on a shared SparkSession neither undo each other nor leak."""

from __future__ import annotations

import time
from contextlib import ExitStack

import pytest

from caretrail.session import IDLE_TIMEOUT_SETTING, ending_silent_workers, setting

SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"


def test_overlapping_config_overrides_can_exit_in_fifo_order(spark):
    session = spark.newSession()
    first_stack = ExitStack()
    second_stack = ExitStack()
    session.conf.set(SHUFFLE_PARTITIONS_KEY, "5")
    first_stack.enter_context(setting(session, SHUFFLE_PARTITIONS_KEY, 6))
    second_stack.enter_context(setting(session, SHUFFLE_PARTITIONS_KEY, 7))
    first_stack.close()
    assert session.conf.get(SHUFFLE_PARTITIONS_KEY) == "7"
    second_stack.close()
    assert session.conf.get(SHUFFLE_PARTITIONS_KEY) == "5"


def test_nested_config_override_restores_outer_value_on_error(spark):
    session = spark.newSession()
    for original_value in ("4", "5"):
        session.conf.set(SHUFFLE_PARTITIONS_KEY, original_value)
        with setting(session, SHUFFLE_PARTITIONS_KEY, 6):
            with pytest.raises(RuntimeError), setting(
                session, SHUFFLE_PARTITIONS_KEY, 7
            ):
                raise RuntimeError
            assert session.conf.get(SHUFFLE_PARTITIONS_KEY) == "6"
        assert session.conf.get(SHUFFLE_PARTITIONS_KEY) == original_value


def test_task_fails_on_worker_idle_timeout(spark):
    def stall(arrow_table):
        time.sleep(60)
        return arrow_table

    session = spark.newSession()
    start = time.monotonic()
    with ending_silent_workers(session, 2), pytest.raises(
        Exception, match="idle timeout"
    ):
        session.range(1).groupBy("id").applyInArrow(stall, "id long").collect()
    assert time.monotonic() - start < 60


def test_existing_worker_idle_timeout_is_not_overridden(spark):
    session = spark.newSession()
    session.conf.set(IDLE_TIMEOUT_SETTING, "900s")
    with ending_silent_workers(session, 2):
        assert session.conf.get(IDLE_TIMEOUT_SETTING) == "900s"
