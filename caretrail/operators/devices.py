"""Page view metrics by device. A fingerprint with multiple device records is counted under each of them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, countDistinct

from caretrail.functions.columns import null_to_empty, all_not_null
from caretrail.functions.dates import calendar_parts
from caretrail.functions.numbers import bitmask_agg
from caretrail.operators.joins import join_lookup
from caretrail.operators.reshape import count_bits


def attach_devices(events: DataFrame, devices: DataFrame) -> DataFrame:
    """Return one row per page view and matching device record. Page views from unknown devices are dropped."""
    return join_lookup(events, devices, "machine_fingerprint", "inner")


def platform_breakdown(
    events: DataFrame, devices: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Count page views and distinct visitors per platform. Duplicate device records become weights to avoid join fan-out."""
    device_counts = (
        devices.filter(all_not_null("platform"))
        .groupBy("machine_fingerprint", "platform")
        .count()
    )
    return (
        attach_devices(events, device_counts)
        .groupBy(*by, "platform")
        .agg(
            F.sum("count").alias("page_views"), countDistinct("dg_id").alias("visitors")
        )
    )


def device_trend(
    events: DataFrame,
    devices: DataFrame,
    grains: Sequence[str] = ("month", "week"),
    by_year: bool = False,
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute active visitors and their mean sessions per mobile flag and period, combining years unless ``by_year``.

    Each session's active periods are encoded as bitmasks, so all grains share one shuffle with one row per session.
    """
    date_parts = calendar_parts("event_ts")
    mobile_flags = devices.select(
        "machine_fingerprint", null_to_empty("mobile").alias("mobile")
    ).distinct()
    views = attach_devices(
        events.filter(all_not_null("dg_id", "session_id")), mobile_flags
    ).withColumn("year", date_parts["year"])
    group_keys = ["mobile", "year"] if by_year else ["mobile"]
    visitor_keys = [*by, *group_keys, "dg_id"]
    sessions = views.groupBy(*visitor_keys, "session_id").agg(
        *[bitmask_agg(date_parts[grain]).alias(grain) for grain in grains]
    )
    return (
        count_bits(sessions, grains, visitor_keys)
        .groupBy(
            *by,
            col("mask").alias("grain"),
            *group_keys,
            col("position").alias("period_no"),
        )
        .agg(count("*").alias("visitors"), avg("count").alias("mean_sessions"))
    )
