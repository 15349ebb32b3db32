"""Jobs that clean, categorise and label individual page views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from caretrail.functions.columns import all_not_null
from caretrail.functions.dates import calendar_parts, reporting_period
from caretrail.functions.labels import (
    FOUR_WAY_USE_CASE_GROUPS,
    use_case,
    use_case_detailed,
)
from caretrail.operators import catalog, roster
from caretrail.plans.dataset import Dataset
from caretrail.sources.extracts import publish_extract
from caretrail.sources.versions import publish_table

SITE_TOPIC_COLUMNS = [
    "site_category",
    "site_sub_category",
    "disease_category",
    "disease",
]


def load_clean_events(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store non-bot page views, quarantining those with a null timestamp."""
    data = Dataset(spark, data_dir)
    rejected = roster.untimed_events(data.raw_events, data.visitors)
    return publish_table(data.events, output_dir, "clean_events", quarantine=rejected)


def url_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the normalised URL, site root and page-view count of every visited URL."""
    data = Dataset(spark, data_dir)
    url_counts = (
        data.raw_events.filter(all_not_null("url"))
        .groupBy("url")
        .agg(count("*").alias("page_views"))
    )
    return catalog.with_url_keys(url_counts, "url", data.hcp_brands).select(
        "url", "clean_url", "root", "page_views"
    )


def categorize_events(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store every clean page view with the category, disease and firm of each matching catalog entry."""
    data = Dataset(spark, data_dir)
    categorized = catalog.categorize_events(
        data.events.select(catalog.VIEW_COLUMNS), data.catalog
    )
    return publish_table(categorized, output_dir, "categorized_events")


def categorize_events_single(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match every clean page view to at most one catalog entry, so that shared site roots don't inflate counts."""
    data = Dataset(spark, data_dir)
    return catalog.categorize_events_single(
        data.events.select("event_id", "url"), data.catalog
    ).drop("url")


def categorize_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join clean page views to the catalog on an exact match of the full raw URL."""
    data = Dataset(spark, data_dir)
    return catalog.categorize_exact(data.events, data.catalog).select(
        "event_id", "url_category_id", "url", *SITE_TOPIC_COLUMNS
    )


def label_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label every categorised page view with its use cases, reporting period and calendar parts."""
    data = Dataset(spark, data_dir)
    return catalog.categorize_events(data.events, data.catalog).select(
        "event_id",
        "url_category_id",
        use_case("site_category").alias("use_case"),
        use_case("site_category", FOUR_WAY_USE_CASE_GROUPS).alias("use_case_four"),
        use_case_detailed("site_category", "site_sub_category").alias(
            "use_case_detailed"
        ),
        reporting_period("event_ts").alias("quarter"),
        *[part.alias(name) for name, part in calendar_parts("event_ts").items()],
    )


def event_extract(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the page-view extract: categorised page views with visitor attributes and the authorized flag."""
    data = Dataset(spark, data_dir)
    attributes = ["identity_type", "npi_number", "primary_specialty"]
    views = roster.visitor_events(
        data.events, data.visitors, attributes, salt="event_id"
    )
    categorized = catalog.categorize_events(views, data.catalog)
    extract = categorized.select(
        "event_id",
        "url_category_id",
        "dg_id",
        "authorized",
        *attributes,
        "event_ts",
        *SITE_TOPIC_COLUMNS,
    )
    return publish_extract(extract, output_dir, "event_extract")
