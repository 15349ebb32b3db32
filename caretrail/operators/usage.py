"""Usage breakdowns by time and device for the members of each audience."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bit_or,
    col,
    count,
    countDistinct,
    lit,
    try_divide,
)

from caretrail.functions.columns import null_to_empty, all_not_null
from caretrail.functions.dates import calendar_parts
from caretrail.functions.numbers import bitmask_agg
from caretrail.operators.devices import attach_devices
from caretrail.operators.joins import join_skewed, prefilter_by_keys
from caretrail.operators.reshape import count_bits, union_batches
from caretrail.sources.scratch import materialize

CLOCK_UNITS = ("hour", "dow")
CALENDAR_UNITS = ("month", "week")
PROFILE_COLUMNS = [
    "list_name",
    "breakdown",
    "label",
    "bucket",
    "page_views",
    "visitors",
    "sessions",
    "mean_sessions",
]


def usage_profile(
    events: DataFrame, members: DataFrame, devices: DataFrame
) -> DataFrame:
    """Build six breakdowns per list from the ``members``' page views that have a session id. Unused measures are null.

    ``hour`` and ``dow`` count sessions on any device. ``platform``, ``month``, ``week`` and ``specialty`` count a page
    view once per matching ``devices`` row, so unmatched views are dropped. A session counts in every group it spans.
    Page views are scanned once and pre-aggregated by visitor, session and device before the list and device joins.
    """
    time_parts = calendar_parts("event_ts")
    member_events = prefilter_by_keys(
        events.filter(all_not_null("session_id")), members.select("dg_id")
    )
    time_masks = [
        bitmask_agg(time_parts[unit]).alias(unit)
        for unit in (*CLOCK_UNITS, *CALENDAR_UNITS)
    ]
    device_sessions = member_events.groupBy(
        "dg_id", "session_id", "machine_fingerprint"
    ).agg(count("*").alias("views"), *time_masks)
    device_sessions = materialize(device_sessions)

    device_counts = devices.groupBy(
        "machine_fingerprint", "platform", null_to_empty("mobile").alias("mobile")
    ).count()
    enriched = materialize(
        attach_devices(device_sessions, device_counts).withColumn(
            "views", col("views") * col("count")
        )
    )
    memberships = members.select("list_name", "dg_id").distinct()
    specialties = members.select(
        "list_name", "dg_id", null_to_empty("primary_specialty").alias("label")
    ).distinct()
    enriched_by_list = join_skewed(enriched, memberships, "dg_id", salt="session_id")
    return union_batches(
        _hour_and_weekday_breakdown(
            join_skewed(device_sessions, memberships, "dg_id", salt="session_id")
        ),
        *[
            breakdown(enriched_by_list)
            for breakdown in (_platform_breakdown, _calendar_breakdown)
        ],
        _specialty_breakdown(
            join_skewed(enriched, specialties, "dg_id", salt="session_id")
        ),
    ).select(PROFILE_COLUMNS)


def _count_sessions_by_time_bucket(
    stays: DataFrame, units: Sequence[str], *by: str
) -> DataFrame:
    sessions = stays.groupBy(*by, "session_id").agg(
        *[bit_or(unit).alias(unit) for unit in units]
    )
    return count_bits(sessions, units, by).toDF(*by, "breakdown", "bucket", "sessions")


def _hour_and_weekday_breakdown(stays: DataFrame) -> DataFrame:
    return _count_sessions_by_time_bucket(stays, CLOCK_UNITS, "list_name")


def _calendar_breakdown(stays: DataFrame) -> DataFrame:
    per_visitor = _count_sessions_by_time_bucket(
        stays, CALENDAR_UNITS, "list_name", "mobile", "dg_id"
    )
    grouped = per_visitor.groupBy(
        "list_name", "breakdown", col("mobile").alias("label"), "bucket"
    )
    return grouped.agg(
        count("*").alias("visitors"), avg("sessions").alias("mean_sessions")
    )


def _platform_breakdown(stays: DataFrame) -> DataFrame:
    grouped = stays.filter(all_not_null("platform")).groupBy(
        "list_name", col("platform").alias("label")
    )
    totals = grouped.agg(
        F.sum("views").alias("page_views"), countDistinct("dg_id").alias("visitors")
    )
    return totals.withColumn("breakdown", lit("platform"))


def _specialty_breakdown(stays: DataFrame) -> DataFrame:
    agg_exprs = [
        countDistinct("dg_id").alias("visitors"),
        countDistinct("session_id").alias("sessions"),
    ]
    totals = stays.groupBy("list_name", "label").agg(*agg_exprs)
    return totals.withColumns(
        {
            "breakdown": lit("specialty"),
            "mean_sessions": try_divide("sessions", "visitors"),
        }
    )
