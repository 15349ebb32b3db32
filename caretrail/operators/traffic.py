"""The share of a pharma site's traffic that comes from authenticated professionals.

Identified visits come from the page-view log; anonymous sessions come as daily totals per domain. A day with no
anonymous session count has a null total, so a monthly share can exceed 1: see :func:`reconcile_traffic`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    countDistinct,
    count_if,
    lit,
    min_by,
    to_date,
    try_divide,
    when,
    year,
    zeroifnull,
)

from caretrail.functions.columns import null_to_empty, all_not_null, sum_columns
from caretrail.functions.text import parse_strict_date
from caretrail.functions.urls import HCP_BRANDS
from caretrail.operators.catalog import SiteCatalog, with_url_keys
from caretrail.operators.reshape import stack, union_batches, with_column_once
from caretrail.operators.roster import visitor_events

MEASURES = ["authorized_visits", "identified_visits", "unk_sessions", "total_visits"]


def validate_unknown_traffic(
    unknown_traffic: DataFrame, hcp_brands: Sequence[str] = HCP_BRANDS
) -> DataFrame:
    """Aggregate anonymous traffic by raw domain and date, and add ``root`` and ``dt``, which are null if invalid.

    Aggregating first means each distinct pair of raw values is parsed only once.
    """
    totals = unknown_traffic.groupBy("site_domain", "traffic_date").agg(
        count("*").alias("row_count"), F.sum("sessions").alias("sessions")
    )
    return with_column_once(
        with_url_keys(totals, "site_domain", hcp_brands),
        "dt",
        parse_strict_date("traffic_date"),
    )


def unknown_sessions_daily(
    unknown_traffic: DataFrame, hcp_brands: Sequence[str] = HCP_BRANDS
) -> DataFrame:
    """Anonymous sessions per site root and day, leaving out rows with an invalid domain or date."""
    valid = validate_unknown_traffic(unknown_traffic, hcp_brands).filter(
        all_not_null("root", "dt")
    )
    return valid.groupBy("root", "dt").agg(F.sum("sessions").alias("unk_sessions"))


def rejected_unknown_traffic(unknown_traffic: DataFrame) -> DataFrame:
    """Return the traffic that :func:`unknown_sessions_daily` rejects, per raw domain and date, with the ``reason``."""
    reason = when(col("root").isNull(), "invalid domain").when(
        col("dt").isNull(), "invalid date"
    )
    validated = validate_unknown_traffic(unknown_traffic).withColumn("reason", reason)
    return validated.filter(all_not_null("reason")).select(
        "site_domain", "traffic_date", "reason", "row_count", "sessions"
    )


def unknown_totals_by_site(
    unknown_traffic: DataFrame, catalog: SiteCatalog
) -> DataFrame:
    """Return every catalog row with the all-time anonymous totals of its root. Dates are not validated."""
    metrics = ["sessions", "unique_urls", "pageviews"]
    per_domain = unknown_traffic.groupBy("site_domain").agg(*sum_columns(*metrics))
    per_root = (
        with_url_keys(per_domain, "site_domain", catalog.hcp_brands)
        .groupBy("root")
        .agg(*sum_columns(*metrics))
    )
    total_cols = [col(name).alias(f"unk_{name}") for name in metrics]
    return catalog.keyed.join(per_root, "root", "left").select(
        "url_category_id", "url", "root", *total_cols
    )


def pharma_visits(
    events: DataFrame, visitors: DataFrame, catalog: SiteCatalog
) -> DataFrame:
    """Return one row per roster visitor, session and pharma entry, dated by its first page view by ``event_id``."""
    visits = (
        catalog.match_pharma(events)
        .groupBy("dg_id", "session_id", "entry_id")
        .agg(
            F.min("event_id").alias("event_id"),
            to_date(min_by("event_ts", "event_id")).alias("dt"),
        )
    )
    return visitor_events(visits, visitors)


def pharma_page_views(
    events: DataFrame, visitors: DataFrame, catalog: SiteCatalog
) -> DataFrame:
    """Return one row per roster visitor's page view and matching pharma entry, with the event date as ``dt``."""
    return visitor_events(catalog.match_pharma(events), visitors).withColumn(
        "dt", to_date("event_ts")
    )


def count_visits(
    visits: DataFrame, catalog: SiteCatalog, *by: str, weight: Column | int = 1
) -> DataFrame:
    """Count identified and authorized visits per catalog listing of each entry. A ``weight`` of -1 retracts a visit."""
    totals = visits.groupBy("entry_id", *by).agg(
        F.sum(col("authorized") * weight).alias("authorized_visits"),
        F.sum(lit(weight)).alias("identified_visits"),
    )
    return catalog.per_listing(totals)


def pharma_activity_daily(
    events: DataFrame,
    visitors: DataFrame,
    catalog: SiteCatalog,
    count_page_views: bool = False,
) -> DataFrame:
    """Count identified and authorized visits per pharma site and day, or page views if ``count_page_views`` is set."""
    visits = (pharma_page_views if count_page_views else pharma_visits)(
        events, visitors, catalog
    )
    firm = null_to_empty("pharma_firm").alias("pharma_firm")
    daily = count_visits(visits, catalog, "dt")
    return daily.select(
        "url_category_id",
        "url",
        "root",
        firm,
        "dt",
        "authorized_visits",
        "identified_visits",
    )


def with_total_visits(site_days: DataFrame, missing_as_zero: bool = False) -> DataFrame:
    """Add ``total_visits`` and ``pct_authorized``, both null if ``unk_sessions`` is null unless ``missing_as_zero``."""
    unk_sessions = (
        zeroifnull("unk_sessions") if missing_as_zero else col("unk_sessions")
    )
    return with_authorized_share(
        site_days.withColumn("total_visits", col("identified_visits") + unk_sessions)
    )


def with_authorized_share(traffic: DataFrame) -> DataFrame:
    """Add ``pct_authorized``, a fraction that is null when the total is null or zero."""
    return traffic.withColumn(
        "pct_authorized", try_divide("authorized_visits", "total_visits")
    )


def authorized_share_daily(
    activity: DataFrame, unknown_daily: DataFrame, missing_as_zero: bool = False
) -> DataFrame:
    """Compute the authorized share per site and day. Sites that share a root each get all its anonymous sessions."""
    daily = activity.join(unknown_daily, ["root", "dt"], "left").select(
        *activity.drop("root").columns, "unk_sessions"
    )
    return with_total_visits(daily, missing_as_zero)


def authorized_share_by(traffic: DataFrame, *by: Column | str) -> DataFrame:
    """Sum each measure independently per group, ignoring nulls, and compute the authorized share from the sums."""
    return with_authorized_share(traffic.groupBy(*by).agg(*sum_columns(*MEASURES)))


def authorized_share_monthly(
    daily: DataFrame, catalog: SiteCatalog, by_year: bool = False
) -> DataFrame:
    """Aggregate measures per site and month number and join the catalog. Years are pooled unless ``by_year`` is set."""
    year_cols = [year("dt").alias("year")] if by_year else []
    monthly = authorized_share_by(
        daily, "url_category_id", *year_cols, F.month("dt").alias("month")
    )
    return catalog.rows.join(monthly, "url_category_id")


def authorized_share_by_firm(daily: DataFrame) -> DataFrame:
    """Compute all-time authorized shares at two levels: per ``firm``, and per ``site`` within a firm."""
    stacked = daily.select(
        "pharma_firm",
        *MEASURES,
        stack("level", "url", {"firm": lit(None), "site": "url"}),
    )
    return authorized_share_by(stacked, "level", "pharma_firm", "url").drop(
        "identified_visits", "unk_sessions"
    )


def authorized_share_by_disease(monthly: DataFrame, bridge: DataFrame) -> DataFrame:
    """Compute monthly shares per name in a disease bridge table. A site counts in full each time it lists the name."""
    joined = monthly.select("url_category_id", "month", *MEASURES).join(
        bridge, "url_category_id"
    )
    site_counts = joined.groupBy("level", "name").agg(
        countDistinct("url_category_id").alias("num_sites")
    )
    return authorized_share_by(joined, "level", "name", "month").join(
        site_counts, ["level", "name"]
    )


def authorized_share_baselines(
    monthly: DataFrame, levels: Sequence[str] = ("pharma_firm", "disease_category")
) -> DataFrame:
    """Compute pooled shares per non-null raw value of each level, plus an ``overall`` row even for empty input."""
    groups = stack(
        "level", "name", {**{level: level for level in levels}, "overall": lit(None)}
    )
    site_months = monthly.select(groups, "month", "authorized_visits", "total_visits")
    overall = monthly.sparkSession.range(1, numPartitions=1).select(
        lit("overall").alias("level")
    )
    totals = (
        union_batches(site_months, overall)
        .filter(all_not_null("name") | (col("level") == "overall"))
        .groupBy("level", "name")
        .agg(
            count("month").alias("site_months"),
            count("total_visits").alias("site_months_with_total"),
            *sum_columns("authorized_visits", "total_visits"),
        )
    )
    return with_authorized_share(totals)


def site_authorized_totals(
    events: DataFrame, visitors: DataFrame, catalog: SiteCatalog
) -> DataFrame:
    """Return each pharma site's all-time identified page views and their authorized share."""
    totals = count_visits(pharma_page_views(events, visitors, catalog), catalog).select(
        "url_category_id",
        *[
            null_to_empty(name).alias(name)
            for name in ("url", "disease_category", "disease")
        ],
        "authorized_visits",
        col("identified_visits").alias("total_visits"),
    )
    return with_authorized_share(totals)


def identification_rate(monthly: DataFrame) -> DataFrame:
    """Return one row with the mean and pooled identified share across site-months with a non-null total."""
    return monthly.filter(all_not_null("total_visits")).agg(
        count("*").alias("site_months"),
        avg(try_divide("identified_visits", "total_visits")).alias(
            "mean_pct_identified"
        ),
        try_divide(F.sum("identified_visits"), F.sum("total_visits")).alias(
            "pooled_pct_identified"
        ),
    )


def reconcile_traffic(
    daily: DataFrame, unknown_daily: DataFrame, catalog: SiteCatalog
) -> DataFrame:
    """Show how gaps between the two feeds distort each monthly share, and correct for them.

    ``pct_zero_filled`` treats a missing anonymous session count as zero. ``pct_all_traffic`` also includes the
    anonymous sessions of days on which the site had no identified visit, which the daily join drops.
    """
    month = F.month("dt").alias("month")
    site_months = daily.groupBy("url_category_id", month).agg(
        *sum_columns(*MEASURES),
        count("*").alias("days_identified"),
        count_if(col("unk_sessions").isNull()).alias("days_without_unknown"),
    )
    root_months = unknown_daily.groupBy("root", month).agg(
        F.sum("unk_sessions").alias("all_unk_sessions")
    )
    matched_unk = zeroifnull("unk_sessions")
    all_unk = zeroifnull("all_unk_sessions")
    return (
        with_authorized_share(site_months)
        .join(catalog.keyed.select("url_category_id", "root"), "url_category_id")
        .join(root_months, ["root", "month"], "left")
        .select(
            "url_category_id",
            "month",
            "pct_authorized",
            "days_identified",
            "days_without_unknown",
            (all_unk - matched_unk).alias("lost_unk_sessions"),
            try_divide(
                "authorized_visits", col("identified_visits") + matched_unk
            ).alias("pct_zero_filled"),
            try_divide("authorized_visits", col("identified_visits") + all_unk).alias(
                "pct_all_traffic"
            ),
        )
    )
