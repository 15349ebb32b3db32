"""Site catalog maintenance: version merges, disease lists and traffic coverage audits."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    countDistinct,
    count_if,
    lit,
    lower,
    posexplode,
    replace,
    try_divide,
    when,
    zeroifnull,
)

from caretrail.functions.columns import null_to_empty, all_not_null
from caretrail.functions.text import split_list, title_case
from caretrail.operators.catalog import (
    MATCH_KEYS,
    ROOT_SECTION,
    SiteCatalog,
    categorize_events_single,
    with_url_keys,
)
from caretrail.operators.ordering import with_row_id
from caretrail.operators.reshape import stack
from caretrail.sources.schemas import URL_CATEGORIES

DESCRIPTIVE_COLUMNS = [
    name
    for name in URL_CATEGORIES.names
    if name not in ("url_category_id", "pharma_firm")
]
DISEASE_LEVELS = ("disease_category", "disease")


def clean_catalog(
    raw_catalog: DataFrame,
    column_names: Sequence[str] = ("line_no", *DESCRIPTIVE_COLUMNS),
) -> DataFrame:
    """Rename a raw catalog's leading columns by position, and drop extra columns and rows without a URL."""
    return (
        raw_catalog.select(raw_catalog.columns[: len(column_names)])
        .toDF(*column_names)
        .filter(col("url") != "")
    )


def merge_catalog_versions(new: DataFrame, old: DataFrame) -> DataFrame:
    """Assign ids to a cleaned new catalog version, carrying over ``pharma_firm`` from old rows with the same raw URL."""
    firms = old.select(
        "url", col("url_category_id").alias("old_url_category_id"), "pharma_firm"
    )
    merged = with_row_id(
        new.join(firms, "url", "left"),
        "url_category_id",
        ["line_no", "old_url_category_id"],
    )
    return merged.select(
        "url_category_id",
        "line_no",
        "old_url_category_id",
        *DESCRIPTIVE_COLUMNS,
        "pharma_firm",
    )


def explode_diseases(
    catalog_rows: DataFrame, levels: Sequence[str] = DISEASE_LEVELS, title: bool = True
) -> DataFrame:
    """Explode the free-text lists in ``levels`` to one row per name, in title or lower case, keeping duplicates."""
    unpivoted = catalog_rows.select(
        "url_category_id", stack("level", "cell", {level: level for level in levels})
    )
    explode_expr = posexplode(split_list(replace("cell", lit("\n")))).alias(
        "piece_no", "name"
    )
    exploded = unpivoted.select("url_category_id", "level", explode_expr)
    return exploded.withColumn("name", title_case("name") if title else lower("name"))


def category_match_rate(events: DataFrame, catalog: SiteCatalog) -> DataFrame:
    """Return a one-row summary of the row count after categorization and the fraction with a site category."""
    route_counts = catalog.routes.groupBy(MATCH_KEYS).agg(
        count("*").alias("rows"), count("site_category").alias("matched")
    )
    totals = catalog.match(events, route_counts).agg(
        count("*").alias("clean_events"),
        zeroifnull(F.sum(coalesce("rows", lit(1)))).alias("categorised_rows"),
        zeroifnull(F.sum("matched")).alias("matched_rows"),
    )
    return totals.withColumn(
        "match_rate", try_divide("matched_rows", "categorised_rows")
    )


def audit_roots(events: DataFrame, catalog: SiteCatalog) -> DataFrame:
    """Report each visited site root's catalog status and the extra rows produced by ambiguous matches."""
    route_counts = catalog.routes.groupBy(MATCH_KEYS).count()
    extra_rows = coalesce(col("count") - 1, lit(0))
    root_stats = (
        catalog.match(events, route_counts)
        .filter(all_not_null("root"))
        .groupBy("root")
        .agg(
            count("*").alias("page_views"),
            countDistinct("dg_id").alias("visitors"),
            count_if(extra_rows > 0).alias("ambiguous_views"),
            F.sum(extra_rows).alias("extra_rows"),
        )
    )
    entry_count = zeroifnull("count")
    status = (
        when(entry_count == 0, "unlisted")
        .when(entry_count == 1, "single")
        .otherwise("shared")
    )
    return root_stats.join(
        route_counts.filter(col("section") == ROOT_SECTION), "root", "left"
    ).select(
        "root",
        entry_count.alias("entries"),
        status.alias("status"),
        *root_stats.columns[1:],
    )


def compare_catalogs(
    events: DataFrame, old: SiteCatalog, new: SiteCatalog
) -> DataFrame:
    """Count page views by old and new site category, including how many have their firm changed or removed."""
    compare_cols = ["site_category", "pharma_firm"]
    views = with_url_keys(events.select("event_id", "url"), "url", old.hcp_brands)
    for version, catalog in (("old", old), ("new", new)):
        prefixed_cols = [col(name).alias(f"{version}_{name}") for name in compare_cols]
        views = categorize_events_single(views, catalog, compare_cols).select(
            *views.columns, *prefixed_cols
        )
    old_firm = col("old_pharma_firm")
    new_firm = col("new_pharma_firm")
    return views.groupBy(
        [
            null_to_empty(name).alias(name)
            for name in ("old_site_category", "new_site_category")
        ]
    ).agg(
        count("*").alias("page_views"),
        count_if(~old_firm.eqNullSafe(new_firm)).alias("firm_changed"),
        count_if(old_firm.isNotNull() & new_firm.isNull()).alias("firm_lost"),
    )
