"""Jobs that build sessions and report on them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from caretrail.functions.labels import FOUR_WAY_USE_CASE_GROUPS
from caretrail.operators import profiling, sessions, visits
from caretrail.plans.dataset import Dataset
from caretrail.sources.extracts import publish_extract
from caretrail.sources.scratch import materialize
from caretrail.sources.versions import publish_table

DASHBOARD_FILTERS = ("site_category", "disease_category", "use_case", "persona")


def build_sessions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write one row per session for listed visitors, with its first site, use case and reporting period."""
    data = Dataset(spark, data_dir)
    sessions_df = sessions.join_listed_visitors(
        sessions.aggregate_sessions(data.events, data.catalog), data.visitors
    )
    return publish_table(sessions_df, output_dir, "sessions")


def session_extract(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the session extract, with visitor attributes, use case and persona."""
    return publish_extract(
        _build_session_extract(Dataset(spark, data_dir)), output_dir, "session_extract"
    )


def session_extract_four_way(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the session extract with publications and educational tools as separate use cases, without personas."""
    data = Dataset(spark, data_dir)
    sessions_df = sessions.aggregate_sessions(
        data.events, data.catalog, scheme=FOUR_WAY_USE_CASE_GROUPS
    )
    extract = sessions.session_extract(sessions_df, data.visitors, personas=False)
    return publish_extract(extract, output_dir, "session_extract_four_way")


def session_profile(
    spark: SparkSession, data_dir: str, columns: Sequence[str] = DASHBOARD_FILTERS
) -> DataFrame:
    """Compute value counts for the dashboard filter columns of the session extract."""
    extract = _build_session_extract(Dataset(spark, data_dir))
    return profiling.value_counts(extract, {name: name for name in columns})


def sessions_by_use_case(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count page views and sessions per use case, at each of the three levels of detail."""
    data = Dataset(spark, data_dir)
    return sessions.sessions_by_use_case(data.events, data.catalog)


def mixed_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the combinations of use cases that co-occur within a session."""
    data = Dataset(spark, data_dir)
    return sessions.mixed_sessions(data.events, data.catalog)


def activity_by_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down sessions by hour of day and day of week, including bot sessions."""
    return sessions.activity_by_time(Dataset(spark, data_dir).raw_events)


def multi_event_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all sessions with multiple page views by size to detect outliers."""
    return sessions.multi_event_sessions(Dataset(spark, data_dir).raw_events)


def sessions_per_visitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sessions per visitor and bucket by volume to detect unflagged bots."""
    return sessions.sessions_per_visitor(Dataset(spark, data_dir).raw_events)


def heavy_visitor_timelines(
    spark: SparkSession, data_dir: str, more_than: int = 200
) -> DataFrame:
    """Return the full event timelines of visitors with unusually high session counts."""
    event_columns = ["event_id", "session_id", "event_ts", "url"]
    page_views = Dataset(spark, data_dir).raw_events.select("dg_id", *event_columns)
    return sessions.heavy_visitor_timelines(page_views, more_than).select(
        "dg_id", "step_no", *event_columns
    )


def sessionize_by_inactivity(
    spark: SparkSession,
    data_dir: str,
    pause_minutes: int = visits.INACTIVITY_TIMEOUT_MINUTES,
) -> DataFrame:
    """Sessionize each visitor's events by inactivity timeout to detect overlong, fragmented or missing session IDs."""
    return visits.visits_by_inactivity(Dataset(spark, data_dir).events, pause_minutes)


def _build_session_extract(data: Dataset) -> DataFrame:
    return sessions.session_extract(
        materialize(sessions.aggregate_sessions(data.events, data.catalog)),
        data.visitors,
    )
