"""Sessionization of page views into visits by inactivity timeout, independent of the source session ids."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    floor,
    hour,
    isnull,
    lag,
    lit,
    minute,
    to_date,
    unix_date,
    when,
)

from caretrail.functions.columns import all_not_null, sum_columns
from caretrail.operators.joins import join_lookup, join_split
from caretrail.sources.scratch import materialize

INACTIVITY_TIMEOUT_MINUTES = 30
MINUTES_PER_DAY = 24 * 60


def visits_by_inactivity(
    events: DataFrame, pause_minutes: int = INACTIVITY_TIMEOUT_MINUTES
) -> DataFrame:
    """Return one row per visit, numbered per visitor in time order. Only a gap over ``pause_minutes`` ends a visit.

    ``source_sessions`` counts the distinct session ids in a visit, and ``session_runs_on`` flags whether any of them
    also occurs in another visit by any visitor. Timestamps are used as recorded.

    Page views in the same ``pause_minutes``-wide time bucket always belong to one visit, so they are pre-aggregated
    before the shuffle. The window then sorts only buckets, whose count per visitor is bounded by the date range.
    """
    if pause_minutes < 1:
        raise ValueError("pause_minutes must be at least 1")
    epoch_day = unix_date(to_date("event_ts")).cast("bigint")
    epoch_minute = (
        epoch_day * MINUTES_PER_DAY + hour("event_ts") * 60 + minute("event_ts")
    )
    views = events.filter(all_not_null("dg_id", "event_ts")).select(
        "dg_id",
        "session_id",
        floor(epoch_minute / pause_minutes).alias("slot"),
        *[col("event_ts").alias(name) for name in ("start_ts", "end_ts")],
        lit(1).alias("page_views"),
    )
    agg_exprs = [
        F.min("start_ts").alias("start_ts"),
        F.max("end_ts").alias("end_ts"),
        *sum_columns("page_views"),
    ]
    slot_sessions = materialize(
        views.groupBy("dg_id", "slot", "session_id").agg(*agg_exprs)
    )

    window = Window.partitionBy("dg_id").orderBy("slot")
    exceeds_timeout = col("start_ts") - lag("end_ts").over(window) > lit(
        timedelta(minutes=pause_minutes)
    )
    slots = (
        slot_sessions.groupBy("dg_id", "slot")
        .agg(*agg_exprs)
        .withColumn("after_pause", exceeds_timeout)
    )
    visit_numbers = slots.select(
        "dg_id", "slot", (count_if("after_pause").over(window) + 1).alias("visit_no")
    )
    numbered = join_split(slot_sessions, visit_numbers, ["dg_id", "slot"], "inner")
    visit_sessions = materialize(
        numbered.groupBy("dg_id", "visit_no", "session_id").agg(*agg_exprs)
    )

    visit_counts = (
        visit_sessions.filter(all_not_null("session_id"))
        .groupBy("session_id")
        .agg(count("*").alias("n_visits"))
    )
    flagged = join_lookup(
        visit_sessions,
        materialize(visit_counts.filter(col("n_visits") > 1)),
        "session_id",
        "left",
    )
    return flagged.groupBy("dg_id", "visit_no").agg(
        *agg_exprs,
        F.sum(when(isnull("session_id"), col("page_views")).otherwise(0)).alias(
            "views_without_session"
        ),
        count("session_id").alias("source_sessions"),
        (count("n_visits") > 0).alias("session_runs_on"),
    )
