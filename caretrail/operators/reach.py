"""Reach of pharma sites and firms by specialty, and firm traffic over time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    min_by,
    month,
    to_date,
    try_divide,
    when,
)

from caretrail.functions.columns import all_not_null
from caretrail.functions.dates import REPORTING_PERIODS, Periods, reporting_period
from caretrail.functions.numbers import bitmask_agg, has_bit
from caretrail.operators.catalog import SiteCatalog
from caretrail.operators.joins import join_lookup
from caretrail.sources.scratch import materialize

GROUP = "primary_specialty_group"

# 2^14 registers give a standard error of about 0.8%.
SKETCH_PRECISION = 14


def universe_coverage(universe: DataFrame) -> DataFrame:
    """Sum head counts per practitioner type and specialty group, with the tagged fraction at group and type level."""
    counts = [F.sum(name).alias(name) for name in ("total_tagged", "total_universe")]
    pct_tagged = try_divide(F.sum("total_tagged"), F.sum("total_universe"))
    groups = (
        universe.filter(all_not_null(GROUP))
        .groupBy("practitioner_type", GROUP)
        .agg(*counts, pct_tagged.alias("pct_tagged"))
    )
    return groups.join(
        universe.groupBy("practitioner_type").agg(pct_tagged.alias("type_pct_tagged")),
        "practitioner_type",
    )


def site_reach(
    events: DataFrame, visitors: DataFrame, catalog: SiteCatalog, coverage: DataFrame
) -> DataFrame:
    """Return distinct NPI counts and head count shares per pharma site and specialty group, monthly and all-time."""
    return _site_reach(
        _aggregate_visit_months(catalog.match_pharma(events), visitors, "entry_id"),
        catalog,
        coverage,
    )


def firm_reach(
    events: DataFrame, visitors: DataFrame, catalog: SiteCatalog, coverage: DataFrame
) -> DataFrame:
    """Compute the :func:`site_reach` metrics per firm, deduplicating NPIs across the firm's sites."""
    npi_counts = _count_npis(_firm_visitors(events, visitors, catalog), "pharma_firm")
    return _join_universe_coverage(npi_counts, coverage, "pharma_firm")


def site_and_firm_reach(
    events: DataFrame, visitors: DataFrame, catalog: SiteCatalog, coverage: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Compute :func:`site_reach` and :func:`firm_reach` in one pass over the page views."""
    visit_months = materialize(
        _aggregate_visit_months(catalog.match_pharma(events), visitors, "entry_id")
    )
    firms = catalog.rows.filter(all_not_null("pharma_firm")).select(
        col("url_category_id").alias("entry_id"), "pharma_firm"
    )
    firm_counts = _count_npis(
        join_lookup(visit_months, firms, "entry_id", "inner"), "pharma_firm"
    )
    return _site_reach(visit_months, catalog, coverage), _join_universe_coverage(
        firm_counts, coverage, "pharma_firm"
    )


def firm_reach_sketches(
    events: DataFrame,
    visitors: DataFrame,
    catalog: SiteCatalog,
    precision: int = SKETCH_PRECISION,
) -> DataFrame:
    """Build a mergeable HyperLogLog ``sketch`` of the NPIs reached per firm, specialty group and month."""
    monthly_visitors = _explode_months(
        _firm_visitors(events, visitors, catalog).filter(all_not_null("npi_number")),
        all_time=False,
    )
    return monthly_visitors.groupBy("pharma_firm", GROUP, "month").agg(
        hll_sketch_agg("npi_number", precision).alias("sketch")
    )


def estimate_reach(sketches: DataFrame) -> DataFrame:
    """Estimate distinct NPIs per firm from the sketches: by specialty group, by month, by both and overall."""
    grouping_sets = [
        ["pharma_firm", GROUP, "month"],
        ["pharma_firm", GROUP],
        ["pharma_firm", "month"],
        ["pharma_firm"],
    ]
    estimate = hll_sketch_estimate(hll_union_agg("sketch")).alias("approx_npis")
    return sketches.groupingSets(grouping_sets, *grouping_sets[0]).agg(estimate)


def firm_sessions_daily(events: DataFrame, catalog: SiteCatalog) -> DataFrame:
    """Count sessions per firm and day, attributing each session to its first page view on any firm's site."""
    firm_entries = catalog.first_entries(where=all_not_null("pharma_firm"))
    attributed_sessions = (
        catalog.match(events.filter(all_not_null("session_id")), firm_entries, "inner")
        .groupBy("session_id")
        .agg(
            *[
                min_by(name, "event_id").alias(name)
                for name in ("url_category_id", "event_ts")
            ]
        )
    )
    per_site = attributed_sessions.groupBy(
        "url_category_id", to_date("event_ts").alias("dt")
    ).count()
    per_firm = per_site.join(catalog.rows, "url_category_id").groupBy(
        "pharma_firm", "dt"
    )
    return per_firm.agg(F.sum("count").alias("session_count"))


def firm_sessions_by_period(
    daily_counts: DataFrame, periods: Periods = REPORTING_PERIODS
) -> DataFrame:
    """Pivot daily counts to one ``<period>_session_count`` column per period, for firms with a session in any period."""
    counts = [
        F.sum(when(col("period") == name, col("session_count")).otherwise(0)).alias(
            f"{name}_session_count"
        )
        for name in periods
    ]
    in_range = daily_counts.filter(col("dt") < max(periods.values()))
    return (
        in_range.withColumn("period", reporting_period("dt", periods))
        .groupBy("pharma_firm")
        .agg(*counts)
    )


def _site_reach(
    visit_months: DataFrame, catalog: SiteCatalog, coverage: DataFrame
) -> DataFrame:
    site_cols = [name for name in catalog.rows.columns if name != "dt_first_view"]
    return _join_universe_coverage(
        catalog.per_listing(_count_npis(visit_months, "entry_id")), coverage, *site_cols
    )


def _firm_visitors(
    events: DataFrame, visitors: DataFrame, catalog: SiteCatalog
) -> DataFrame:
    views = catalog.match_pharma(events, "pharma_firm").filter(
        all_not_null("pharma_firm")
    )
    return _aggregate_visit_months(views, visitors, "pharma_firm")


def _aggregate_visit_months(
    views: DataFrame, visitors: DataFrame, entity_col: str
) -> DataFrame:
    """Aggregate to one row per ``entity_col`` value and roster visitor, with visit ``months`` as a bitmask."""
    months = views.groupBy(entity_col, "dg_id").agg(
        bitmask_agg(month(to_date("event_ts"))).alias("months")
    )
    return months.join(
        visitors.select("dg_id", "npi_number", GROUP).filter(all_not_null(GROUP)),
        "dg_id",
    )


def _explode_months(df: DataFrame, all_time: bool) -> DataFrame:
    """Explode the ``months`` bitmask to one row per ``month``. ``all_time`` adds a row with a null month."""
    candidates = explode(lit([*range(1, 13), *([None] if all_time else [])]))
    return df.withColumn("month", candidates).filter(
        col("month").isNull() | has_bit("months", col("month"))
    )


def _count_npis(visit_months: DataFrame, entity_col: str) -> DataFrame:
    per_npi = visit_months.groupBy(entity_col, GROUP, "npi_number").agg(
        bit_or("months").alias("months")
    )
    per_month = _explode_months(per_npi, all_time=True).groupBy(
        entity_col, GROUP, "month"
    )
    return per_month.agg(count("npi_number").alias("npi_numbers"))


def _join_universe_coverage(
    npi_counts: DataFrame, coverage: DataFrame, *entity_cols: str
) -> DataFrame:
    """Join NPI counts to head counts. The roster has no practitioner type, so each count repeats for every type."""
    return npi_counts.join(coverage, GROUP).select(
        *entity_cols,
        GROUP,
        "practitioner_type",
        "month",
        "npi_numbers",
        "total_tagged",
        "total_universe",
        try_divide("npi_numbers", "total_tagged").alias("pct_of_tagged"),
        try_divide("npi_numbers", "total_universe").alias("pct_of_universe"),
    )
