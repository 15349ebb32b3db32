"""Jobs that measure the audience reach of pharma sites and firms, and firm traffic over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, when

from caretrail.functions.dates import REPORTING_PERIODS, Periods
from caretrail.operators import affinity, reach
from caretrail.plans.dataset import Dataset
from caretrail.sources.extracts import publish_extract
from caretrail.sources.versions import publish_table


def universe_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the tagged and overall head counts per practitioner type and specialty group."""
    return reach.universe_coverage(Dataset(spark, data_dir).table("specialty_universe"))


def site_reach(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each pharma site's monthly and all-time reach as a share of each specialty group."""
    data = Dataset(spark, data_dir)
    reach_df = reach.site_reach(
        data.events, data.visitors, data.catalog, universe_coverage(spark, data_dir)
    )
    return publish_extract(
        reach_df, output_dir, "site_reach", **_time_grain_split_options()
    )


def firm_reach(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each firm's monthly and all-time reach as a share of each specialty group, in descending order."""
    data = Dataset(spark, data_dir)
    reach_df = reach.firm_reach(
        data.events, data.visitors, data.catalog, universe_coverage(spark, data_dir)
    )
    return publish_extract(
        reach_df,
        output_dir,
        "firm_reach",
        order_by=[desc("pct_of_universe")],
        **_time_grain_split_options(),
    )


def approx_firm_reach(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write NPI cardinality sketches per firm, specialty group and month, then estimate reach at four grains."""
    data = Dataset(spark, data_dir)
    sketches = reach.firm_reach_sketches(data.events, data.visitors, data.catalog)
    return reach.estimate_reach(
        publish_table(sketches, output_dir, "firm_reach_sketches")
    )


def firm_sessions_daily(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write daily session counts per firm."""
    data = Dataset(spark, data_dir)
    return publish_extract(
        reach.firm_sessions_daily(data.events, data.catalog),
        output_dir,
        "firm_sessions_daily",
    )


def firm_sessions_by_period(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    periods: Periods = REPORTING_PERIODS,
) -> DataFrame:
    """Write session counts per firm, pivoted by reporting period."""
    data = Dataset(spark, data_dir)
    session_counts = reach.firm_sessions_by_period(
        reach.firm_sessions_daily(data.events, data.catalog), periods
    )
    return publish_extract(session_counts, output_dir, "firm_sessions_by_period")


def visitor_firm_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each professional's sessions by firm and by branded versus unbranded site."""
    data = Dataset(spark, data_dir)
    return affinity.visitor_firm_mix(data.events, data.visitors, data.catalog)


def site_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each pharma site's audience overlap with other sites, and the lift relative to all professionals."""
    data = Dataset(spark, data_dir)
    return affinity.site_audience_overlap(data.events, data.visitors, data.catalog)


def _time_grain_split_options() -> dict[str, object]:
    grain = when(col("month").isNull(), "all_time").otherwise("monthly")
    return {"split_by": grain, "expected": ["all_time", "monthly"]}
