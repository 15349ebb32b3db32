"""Jobs that compute the authenticated share of pharma site traffic and benchmark it against peer sites."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lower

from caretrail.operators import peers, traffic
from caretrail.operators.catalog import with_url_keys
from caretrail.operators.curation import explode_diseases
from caretrail.operators.ordering import with_row_id
from caretrail.operators.reshape import drill_down
from caretrail.plans.dataset import Dataset
from caretrail.sources.extracts import publish_extract
from caretrail.sources.scratch import materialize


def unknown_sessions_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the anonymous feed and sum its sessions per site root and day."""
    return Dataset(spark, data_dir).unknown_daily


def unknown_traffic_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the domains and dates in the anonymous feed that fail validation, with rejected session counts."""
    return traffic.rejected_unknown_traffic(
        Dataset(spark, data_dir).table("unknown_traffic")
    )


def hcp_domain_traffic(
    spark: SparkSession, data_dir: str, domain_contains: str = "hcp"
) -> DataFrame:
    """List anonymous traffic rows for domains that appear to target professionals, with their site root."""
    data = Dataset(spark, data_dir)
    keyed_traffic = with_url_keys(
        data.table("unknown_traffic"), "site_domain", data.hcp_brands
    )
    output_columns = [
        "site_domain",
        "root",
        "traffic_date",
        "unqualified",
        "sessions",
        "unique_urls",
        "pageviews",
    ]
    return drill_down(
        keyed_traffic,
        lower("site_domain").contains(domain_contains.lower()),
        output_columns,
    )


def unknown_totals_by_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join all-time anonymous session, URL and page-view totals to every catalog row."""
    data = Dataset(spark, data_dir)
    return traffic.unknown_totals_by_site(data.table("unknown_traffic"), data.catalog)


def pharma_activity_daily(
    spark: SparkSession, data_dir: str, count_page_views: bool = False
) -> DataFrame:
    """Count identified and authenticated visits per pharma site and day."""
    data = Dataset(spark, data_dir)
    return traffic.pharma_activity_daily(
        data.events, data.visitors, data.catalog, count_page_views
    )


def authorized_share_daily(
    spark: SparkSession, data_dir: str, missing_as_zero: bool = False
) -> DataFrame:
    """Compute each pharma site's daily authenticated share from identified visits and anonymous sessions."""
    return Dataset(spark, data_dir).site_days(missing_as_zero=missing_as_zero)


def authorized_share_monthly(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    missing_as_zero: bool = False,
    by_year: bool = False,
) -> DataFrame:
    """Write each pharma site's monthly authenticated visits as a share of its total traffic."""
    monthly = Dataset(spark, data_dir).site_months(missing_as_zero, by_year)
    return publish_extract(monthly, output_dir, "authorized_share_monthly")


def authorized_share_by_disease(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the monthly authenticated share as two extracts: by cleaned disease category and by disease."""
    data = Dataset(spark, data_dir)
    shares = traffic.authorized_share_by_disease(
        materialize(data.site_months()), explode_diseases(data.catalog.rows)
    )
    split_options = {
        "split_by": col("level"),
        "expected": ["disease_category", "disease"],
    }
    return publish_extract(
        shares, output_dir, "authorized_share_by_disease", **split_options
    )


def authorized_share_by_firm(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all-time authenticated page views versus total traffic as two extracts: by firm and by site."""
    shares = traffic.authorized_share_by_firm(
        Dataset(spark, data_dir).site_days(count_page_views=True)
    )
    split_options = {"split_by": col("level"), "expected": ["firm", "site"]}
    return publish_extract(
        shares, output_dir, "authorized_share_by_firm", **split_options
    )


def authorized_share_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute baseline authenticated shares per firm, per raw disease category and overall."""
    return traffic.authorized_share_baselines(Dataset(spark, data_dir).site_months())


def identification_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of pharma site traffic that comes from identified professionals."""
    return traffic.identification_rate(Dataset(spark, data_dir).site_months())


def reconcile_unknown_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the identified and anonymous feeds, reporting and correcting monthly shares distorted by gaps."""
    data = Dataset(spark, data_dir)
    return traffic.reconcile_traffic(data.site_days(), data.unknown_daily, data.catalog)


def site_authorized_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each pharma site's total identified page views and their authenticated share."""
    totals = _site_totals(Dataset(spark, data_dir))
    return with_row_id(totals, "pharma_id", ["url_category_id"]).select(
        "pharma_id", *totals.columns
    )


def leave_one_out_peers(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each pharma site, sum the traffic of the other sites in its disease category."""
    return peers.leave_one_out_peers(
        materialize(_site_totals(Dataset(spark, data_dir)))
    )


def peer_benchmark(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    min_sites: int = 3,
    within_category: bool = False,
) -> DataFrame:
    """Write each pharma site's authenticated share alongside the pooled shares of its category and diseases."""
    sites = site_authorized_totals(spark, data_dir)
    return publish_extract(
        peers.peer_benchmark(sites, min_sites, within_category),
        output_dir,
        "peer_benchmark",
    )


def peer_benchmark_within_category(
    spark: SparkSession, data_dir: str, min_sites: int = 3
) -> DataFrame:
    """Benchmark each pharma site against its peers, restricting disease peers to the site's own category."""
    return peers.peer_benchmark(
        site_authorized_totals(spark, data_dir), min_sites, within_category=True
    )


def peer_benchmark_monthly(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    min_sites: int = 4,
) -> DataFrame:
    """Write each pharma site's monthly authenticated share alongside its category and disease benchmarks."""
    data = Dataset(spark, data_dir)
    benchmarks = peers.peer_benchmark_monthly(
        materialize(data.site_months()), explode_diseases(data.catalog.rows), min_sites
    )
    return publish_extract(benchmarks, output_dir, "peer_benchmark_monthly")


def _site_totals(data: Dataset) -> DataFrame:
    return traffic.site_authorized_totals(data.events, data.visitors, data.catalog)
