"""Jobs that report on professionals' device usage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from caretrail.operators import devices
from caretrail.plans.dataset import Dataset


def attach_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the device's platform and mobile flag to every clean page view with a match in the devices table."""
    data = Dataset(spark, data_dir)
    enriched = devices.attach_devices(data.events, data.table("devices"))
    return enriched.select(
        "event_id",
        "dg_id",
        "session_id",
        "event_ts",
        "machine_fingerprint",
        "platform",
        "mobile",
    )


def platform_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count page views and visitors per device platform."""
    data = Dataset(spark, data_dir)
    return devices.platform_breakdown(data.events, data.table("devices"))


def device_trend(
    spark: SparkSession, data_dir: str, by_year: bool = False
) -> DataFrame:
    """Compute mean sessions per visitor on mobile and other devices, by month and by week."""
    data = Dataset(spark, data_dir)
    return devices.device_trend(data.events, data.table("devices"), by_year=by_year)
