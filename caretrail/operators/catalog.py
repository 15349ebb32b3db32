"""Match page views to the site catalog.

A page view matches the entries with the same site root and section, falling back to all entries of the root
if no section matches. That set of entries is its *route*. Routes are precomputed on the catalog, so matching
needs only equi-joins, and reports that need just a route-level aggregate (first entry, entry count)
avoid fanning out page views.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cache, cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    lit,
    min_by,
    replace,
    when,
)

from caretrail.functions.columns import all_not_null
from caretrail.functions.labels import PHARMA_CATEGORY
from caretrail.functions.urls import (
    HCP_BRANDS,
    strip_url_prefixes,
    extract_site_root,
    extract_site_section,
    trim_url,
)
from caretrail.operators.joins import join_lookup
from caretrail.operators.reshape import with_column_once

VIEW_COLUMNS = ["event_id", "dg_id", "session_id", "event_ts", "url"]
SITE_ATTRIBUTES = [
    "site_category",
    "site_sub_category",
    "disease_category",
    "disease",
    "pharma_firm",
]
ENTRY_COLUMNS = ["url_category_id", "category_url", *SITE_ATTRIBUTES]

MATCH_KEYS = ["root", "section"]
ROOT_SECTION = ""


def with_url_keys(
    df: DataFrame, url: str = "url", hcp_brands: Sequence[str] = HCP_BRANDS
) -> DataFrame:
    """Add ``clean_url`` and site ``root`` columns derived from a raw URL column."""
    stripped_url, clean_url, root = _build_url_key_exprs(url, tuple(hcp_brands))
    normalized = with_column_once(
        df.withColumn("clean_url", stripped_url), "clean_url", clean_url
    )
    return with_column_once(normalized, "root", root)


class SiteCatalog:
    """The manually curated list of sites and site sections, prepared for matching."""

    def __init__(self, rows: DataFrame, hcp_brands: Sequence[str] = HCP_BRANDS):
        self.rows = rows
        self.hcp_brands = hcp_brands

    @cached_property
    def keyed(self) -> DataFrame:
        """All catalog rows, including duplicates, with ``clean_url`` and ``root`` added."""
        return with_url_keys(self.rows, "url", self.hcp_brands)

    @cached_property
    def entries(self) -> DataFrame:
        """The rows used for matching, deduplicated by ``clean_url`` to keep the lowest id.

        They are partitioned by root, so downstream aggregations need no further shuffle.
        """
        valid_rows = (
            self.keyed.filter(all_not_null("clean_url"))
            .withColumnRenamed("url", "category_url")
            .repartition("root")
        )
        first_entry_aggs = [
            min_by(name, "url_category_id").alias(name) for name in ENTRY_COLUMNS
        ]
        return (
            valid_rows.groupBy("root", "clean_url")
            .agg(*first_entry_aggs)
            .withColumn("section", extract_site_section("clean_url"))
        )

    @cached_property
    def routes(self) -> DataFrame:
        """Two rows per entry: one for its ``section`` route, and one with an empty section for the root fallback."""
        return self.entries.withColumn(
            "section", explode(array("section", lit(ROOT_SECTION)))
        )

    @cached_property
    def pharma_routes(self) -> DataFrame:
        """Routes filtered to pharma entries, with ``url_category_id`` renamed to ``entry_id``."""
        pharma = self.routes.filter(col("site_category") == PHARMA_CATEGORY)
        return pharma.withColumnRenamed("url_category_id", "entry_id")

    def first_entries(
        self, columns: Sequence[str] = (), where: Column | None = None
    ) -> DataFrame:
        """Filter entries by ``where``, then return each route's ``entry_count`` and ``columns`` of its lowest-id entry."""
        routes = self.routes if where is None else self.routes.filter(where)
        first_entry_aggs = [
            min_by(name, "url_category_id").alias(name)
            for name in ("url_category_id", *columns)
        ]
        return routes.groupBy(MATCH_KEYS).agg(
            *first_entry_aggs, count("*").alias("entry_count")
        )

    def match(
        self, events: DataFrame, route_lookup: DataFrame, how: str = "left"
    ) -> DataFrame:
        """Join page views to a table keyed by route, adding ``clean_url`` and ``root`` if missing.

        Sections are extracted only for page views on the few roots that have multiple sections.
        """
        has_url_keys = {"clean_url", "root"} <= set(events.columns)
        views = (
            events if has_url_keys else with_url_keys(events, "url", self.hcp_brands)
        )
        views = join_lookup(views, self._divided_roots, "root", "left")
        views = views.withColumn(
            "section", when(col("_divided"), extract_site_section("clean_url"))
        )
        views = join_lookup(views, self._sections, MATCH_KEYS, "left")
        views = views.withColumn(
            "section", when(col("_listed"), col("section")).otherwise(ROOT_SECTION)
        )
        return join_lookup(views, route_lookup, MATCH_KEYS, how).drop(
            "section", "_divided", "_listed"
        )

    def match_pharma(self, events: DataFrame, *columns: Column | str) -> DataFrame:
        """Return one row per page view and matching pharma entry, with ``entry_id`` and ``columns``."""
        return self.match(
            events,
            self.pharma_routes.select(*MATCH_KEYS, "entry_id", *columns),
            "inner",
        )

    def per_listing(self, entry_metrics: DataFrame) -> DataFrame:
        """Join the metrics of each ``entry_id`` to every catalog row with that entry's raw URL."""
        urls = self.rows.select(col("url_category_id").alias("entry_id"), "url")
        return (
            entry_metrics.join(urls, "entry_id")
            .join(self.keyed, "url")
            .drop("entry_id")
        )

    @cached_property
    def _sections(self) -> DataFrame:
        return self.entries.groupBy(MATCH_KEYS).agg(lit(True).alias("_listed"))

    @cached_property
    def _divided_roots(self) -> DataFrame:
        return (
            self._sections.groupBy("root")
            .agg((count("*") > 1).alias("_divided"))
            .filter("_divided")
        )


def categorize_events(events: DataFrame, catalog: SiteCatalog) -> DataFrame:
    """Return one row per page view and matching entry. Unmatched page views are kept with null catalog columns."""
    return catalog.match(
        events, catalog.routes.select(*MATCH_KEYS, *ENTRY_COLUMNS)
    ).select(*events.columns, *ENTRY_COLUMNS)


def categorize_events_single(
    events: DataFrame,
    catalog: SiteCatalog,
    columns: Sequence[str] = tuple(ENTRY_COLUMNS[1:]),
) -> DataFrame:
    """Return exactly one row per page view, preferring an exact ``clean_url`` match, then the lowest entry id.

    ``entry_count`` is the number of candidate entries.
    """
    route_matches = catalog.match(events, catalog.first_entries())
    url_lookup = catalog.entries.select(
        "clean_url", col("url_category_id").alias("_same_url")
    )
    best_matches = join_lookup(route_matches, url_lookup, "clean_url", "left").select(
        *events.columns,
        coalesce("_same_url", "url_category_id").alias("url_category_id"),
        coalesce("entry_count", lit(0)).cast("int").alias("entry_count"),
    )
    attributes = catalog.rows.withColumnRenamed("url", "category_url").select(
        "url_category_id", *columns
    )
    enriched = join_lookup(best_matches, attributes, "url_category_id", "left")
    return enriched.select(*events.columns, *attributes.columns, "entry_count")


def categorize_exact(events: DataFrame, catalog: SiteCatalog) -> DataFrame:
    """Inner join page views to the catalog on raw URL, removing only ``http://`` from the catalog URLs."""
    url_lookup = catalog.rows.select(
        replace("url", lit("http://")).alias("url"), "url_category_id", *SITE_ATTRIBUTES
    )
    return join_lookup(events, url_lookup, "url", "inner")


@cache
def _build_url_key_exprs(
    url: str, hcp_brands: tuple[str, ...]
) -> tuple[Column, Column, Column]:
    """Build the URL key expressions. Cached because this takes hundreds of JVM calls and most jobs reuse them."""
    return (
        strip_url_prefixes(url),
        trim_url("clean_url"),
        extract_site_root("clean_url", hcp_brands),
    )
