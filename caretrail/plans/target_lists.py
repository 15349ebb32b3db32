"""Jobs that report on client-submitted NPI target lists. All lists are processed in a single pass.

Lists are read from the data directory by default. Set ``lists_csv`` to read a CSV file or directory instead. Files
need a header row, an ``npi_number`` column and, for multiple lists, a ``list_name`` column.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from caretrail.functions.columns import all_not_null
from caretrail.functions.dates import REPORTING_MONTHS, REPORTING_PERIODS, Periods
from caretrail.functions.text import safe_directory_name
from caretrail.operators import audiences, devices, engagement, roster, sessions, usage
from caretrail.operators.ordering import top_k
from caretrail.plans.dataset import Dataset
from caretrail.sources.extracts import publish_extract

BENCHMARK_DIMENSIONS = (
    "has_event",
    "frequency_category",
    "persona",
    "primary_specialty_group",
)


def npi_summary_target_lists(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    periods: Periods = REPORTING_PERIODS,
    months: Sequence[date] = REPORTING_MONTHS,
    lists_csv: str | None = None,
) -> DataFrame:
    """Write one engagement extract per target list.

    Lists are read from ``lists_csv`` (``list_name``, ``npi_number``) if given, otherwise from the data directory.
    """
    data = Dataset(spark, data_dir, lists_csv)
    members = data.members(*engagement.PROFILE_COLUMNS)
    summary = engagement.npi_summary(
        data.events, members, data.catalog, ["list_name"], periods, months
    )
    dir_name = safe_directory_name("list_name")
    expected_dirs = [
        name
        for (name,) in data.target_lists.select("list_name")
        .distinct()
        .select(dir_name)
        .collect()
    ]
    return publish_extract(
        summary,
        output_dir,
        "npi_summary_target_lists",
        split_by=dir_name,
        expected=expected_dirs,
    )


def target_list_overview(
    spark: SparkSession, data_dir: str, lists_csv: str | None = None
) -> DataFrame:
    """Report each list's active member count, visit frequency and engagement depth."""
    data = Dataset(spark, data_dir, lists_csv)
    return audiences.audience_overview(
        _member_activity(data), data.target_lists.select("list_name").distinct()
    )


def target_list_benchmark(
    spark: SparkSession,
    data_dir: str,
    dimensions: Sequence[str] = BENCHMARK_DIMENSIONS,
    lists_csv: str | None = None,
) -> DataFrame:
    """Compare each list's activity, frequency, persona and specialty distributions with the cohort baseline."""
    data = Dataset(spark, data_dir, lists_csv)
    attributes = [name for name in dimensions if name in engagement.PROFILE_COLUMNS]
    all_members = audiences.with_baseline(data.members(*attributes), data.cohort)
    summary = engagement.npi_summary(
        data.events,
        all_members,
        data.catalog,
        audiences.AUDIENCE,
        periods=None,
        months=(),
    )
    return audiences.compare_with_baseline(summary, dimensions)


def specialty_frequency(
    spark: SparkSession,
    data_dir: str,
    min_visitors: int = 10,
    lists_csv: str | None = None,
) -> DataFrame:
    """Find the most and the least active specialty on each list."""
    activity = _member_activity(
        Dataset(spark, data_dir, lists_csv), "primary_specialty"
    )
    return audiences.specialty_frequency(activity, ["list_name"], min_visitors)


def top_active_specialties(
    spark: SparkSession, data_dir: str, k: int = 10, lists_csv: str | None = None
) -> DataFrame:
    """List the specialties with the most active members on each target list."""
    data = Dataset(spark, data_dir, lists_csv)
    active = roster.flag_has_event(
        data.members("primary_specialty"), data.events
    ).filter(col("has_event") == 1)
    specialties = active.filter(all_not_null("primary_specialty")).groupBy(
        "list_name", "primary_specialty"
    )
    counts = specialties.agg(count("*").alias("active_visitors"))
    return top_k(
        counts, "active_visitors", "primary_specialty", k, within=["list_name"]
    )


def sessions_by_site_category(
    spark: SparkSession, data_dir: str, lists_csv: str | None = None
) -> DataFrame:
    """Break down each list's sessions by site category and by sub-category or disease category."""
    data = Dataset(spark, data_dir, lists_csv)
    return audiences.sessions_by_site_category(
        audiences.member_events(data.events, data.members()), data.catalog
    )


def pharma_sessions_by_disease(
    spark: SparkSession, data_dir: str, lists_csv: str | None = None
) -> DataFrame:
    """Break down each list's pharma site sessions by disease area, overall and by specialty."""
    data = Dataset(spark, data_dir, lists_csv)
    page_views = audiences.member_events(data.events, data.members("primary_specialty"))
    return audiences.pharma_sessions_by_disease(page_views, data.catalog)


def top_hosts(
    spark: SparkSession, data_dir: str, k: int = 10, lists_csv: str | None = None
) -> DataFrame:
    """List the hosts with the most sessions for each target list."""
    data = Dataset(spark, data_dir, lists_csv)
    return audiences.top_hosts(audiences.member_events(data.events, data.members()), k)


def target_list_platforms(
    spark: SparkSession, data_dir: str, lists_csv: str | None = None
) -> DataFrame:
    """Count each list's page views and visitors per device platform."""
    data = Dataset(spark, data_dir, lists_csv)
    page_views = audiences.member_events(data.events, data.members())
    return devices.platform_breakdown(
        page_views, data.table("devices"), by=["list_name"]
    )


def target_list_device_trend(
    spark: SparkSession,
    data_dir: str,
    by_year: bool = False,
    lists_csv: str | None = None,
) -> DataFrame:
    """Compute each list's mean sessions per member on mobile and other devices, by month and by week."""
    data = Dataset(spark, data_dir, lists_csv)
    page_views = audiences.member_events(data.events, data.members())
    return devices.device_trend(
        page_views, data.table("devices"), by_year=by_year, by=["list_name"]
    )


def target_list_activity_by_time(
    spark: SparkSession, data_dir: str, lists_csv: str | None = None
) -> DataFrame:
    """Break down each list's sessions by hour of day and day of week."""
    data = Dataset(spark, data_dir, lists_csv)
    return sessions.activity_by_time(
        audiences.member_events(data.events, data.members()), by=["list_name"]
    )


def target_list_sessions_per_doctor(
    spark: SparkSession, data_dir: str, lists_csv: str | None = None
) -> DataFrame:
    """Compare the specialties on each list by sessions per active member."""
    data = Dataset(spark, data_dir, lists_csv)
    return engagement.sessions_per_doctor(
        data.events, data.members("primary_specialty"), by=["list_name"]
    )


def target_list_usage_profile(
    spark: SparkSession, data_dir: str, lists_csv: str | None = None
) -> DataFrame:
    """Report each list's activity by time and device, and sessions per member by specialty."""
    data = Dataset(spark, data_dir, lists_csv)
    return usage.usage_profile(
        data.events, data.members("primary_specialty"), data.table("devices")
    )


def _member_activity(data: Dataset, *attributes: str) -> DataFrame:
    return engagement.npi_summary(
        data.events,
        data.members(*attributes),
        by=["list_name"],
        periods=None,
        months=(),
    )
