"""The input tables of a data directory, and the derived tables shared by most jobs."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from caretrail.functions.urls import HCP_BRANDS
from caretrail.operators import (
    curation,
    engagement,
    personas,
    roster,
    sessions,
    traffic,
)
from caretrail.operators.catalog import SiteCatalog
from caretrail.sources.csv_tables import read_csv_table
from caretrail.sources.schemas import TARGET_LISTS
from caretrail.sources.scratch import materialize
from caretrail.sources.tables import read_table

HCP_BRANDS_SETTING = "spark.caretrail.hcpBrands"


class Dataset:
    """Lazy views of one data directory. ``replacements`` overrides tables by name, and unused tables need not exist."""

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        lists_csv: str | None = None,
        **replacements: DataFrame,
    ):
        self.spark = spark
        self.data_dir = data_dir
        self.lists_csv = lists_csv
        self.replacements = replacements

    def table(self, name: str) -> DataFrame:
        """Read an input table, or return its replacement if one was given."""
        return (
            self.replacements[name]
            if name in self.replacements
            else read_table(self.spark, self.data_dir, name)
        )

    @cached_property
    def hcp_brands(self) -> list[str]:
        """Brands special-cased in URL matching, from the comma-separated setting ``spark.caretrail.hcpBrands``."""
        conf_value = self.spark.conf.get(HCP_BRANDS_SETTING, ",".join(HCP_BRANDS))
        return [
            brand.strip().lower() for brand in conf_value.split(",") if brand.strip()
        ]

    @cached_property
    def raw_events(self) -> DataFrame:
        """All page views, including bot traffic."""
        return self.table("web_events")

    @cached_property
    def visitors(self) -> DataFrame:
        """The unfiltered visitor roster."""
        return self.table("visitors")

    @cached_property
    def target_lists(self) -> DataFrame:
        """Client-submitted NPIs, from ``lists_csv`` if given, otherwise from the stored table."""
        if self.lists_csv:
            return materialize(
                read_csv_table(self.spark, self.lists_csv, TARGET_LISTS).fillna(
                    {"list_name": ""}
                )
            )
        return self.table("target_lists")

    @cached_property
    def catalog(self) -> SiteCatalog:
        """The current site catalog."""
        return SiteCatalog(self.table("url_categories"), self.hcp_brands)

    @cached_property
    def next_catalog_rows(self) -> DataFrame:
        """The delivered catalog, with ids assigned and each site's firm carried over from the current catalog."""
        delivered = curation.clean_catalog(self.table("catalog_delivery"))
        return curation.merge_catalog_versions(delivered, self.catalog.rows)

    @cached_property
    def events(self) -> DataFrame:
        """Clean page views, excluding null timestamps and bot traffic."""
        return roster.clean_events(self.raw_events, self.visitors)

    @cached_property
    def cohort(self) -> DataFrame:
        """Visitors, excluding bots and those who share an NPI."""
        return roster.select_cohort(self.visitors)

    @cached_property
    def session_starts(self) -> DataFrame:
        """The first page view and the use case of every session, whether or not its visitor is in the roster."""
        return sessions.session_starts(self.events, self.catalog)

    @cached_property
    def use_case_mix(self) -> DataFrame:
        """Session counts by use case for each roster visitor."""
        return personas.use_case_mix(self.session_starts, self.visitors)

    @cached_property
    def personas(self) -> DataFrame:
        """The persona of each roster visitor."""
        return personas.personas(self.session_starts, self.visitors)

    @cached_property
    def frequency(self) -> DataFrame:
        """The visit frequency of each visitor with a clean page view."""
        return engagement.visit_frequency(self.events)

    @cached_property
    def unknown_daily(self) -> DataFrame:
        """Valid anonymous sessions per site root and day."""
        return traffic.unknown_sessions_daily(
            self.table("unknown_traffic"), self.hcp_brands
        )

    def members(self, *attributes: str) -> DataFrame:
        """Return one row per list and member with roster ``attributes``, materialized for size estimates and joins."""
        members = roster.select_cohort(self.visitors, self.target_lists)
        return materialize(members.select("list_name", "dg_id", *attributes))

    def site_days(
        self, count_page_views: bool = False, missing_as_zero: bool = False
    ) -> DataFrame:
        """Return identified and anonymous traffic per pharma site and day."""
        activity = traffic.pharma_activity_daily(
            self.events, self.visitors, self.catalog, count_page_views
        )
        return traffic.authorized_share_daily(
            activity, self.unknown_daily, missing_as_zero
        )

    def site_months(
        self, missing_as_zero: bool = False, by_year: bool = False
    ) -> DataFrame:
        """Return identified and anonymous traffic per pharma site and month."""
        return traffic.authorized_share_monthly(
            self.site_days(missing_as_zero=missing_as_zero), self.catalog, by_year
        )

    def in_cohort(self, per_visitor: DataFrame, *attributes: str) -> DataFrame:
        """Filter to the cohort and add roster ``attributes``. Intended for tables with few rows per visitor."""
        return per_visitor.join(self.cohort.select("dg_id", *attributes), "dg_id")
