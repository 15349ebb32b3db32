"""Visit frequency and session depth metrics for professionals.

Page views are aggregated to one row per visitor before the roster join, so high-traffic visitors do not
cause join skew.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bit_count,
    broadcast,
    col,
    count,
    countDistinct,
    datediff,
    dayofmonth,
    explode,
    greatest,
    lit,
    min_by,
    struct,
    to_date,
    trunc,
    try_divide,
    when,
)

from caretrail.functions.columns import null_to_empty, all_not_null, sum_columns
from caretrail.functions.dates import (
    REPORTING_MONTHS,
    REPORTING_PERIODS,
    Periods,
    get_month_labels,
    reporting_period,
)
from caretrail.functions.labels import frequency_band, use_case
from caretrail.functions.numbers import bitmask_agg, share_of_group_total
from caretrail.operators.catalog import MATCH_KEYS, SiteCatalog
from caretrail.operators.joins import can_broadcast, join_lookup, join_skewed
from caretrail.operators.ordering import first_per_key
from caretrail.operators.personas import count_use_cases, with_persona
from caretrail.operators.reshape import stack
from caretrail.operators.sessions import partial_session_aggs, session_breakdown
from caretrail.sources.scratch import materialize

DAYS_PER_MONTH = 30

# Roster attributes included in the engagement extract.
PROFILE_COLUMNS = [
    "identity_type",
    "professional_designation",
    "npi_number",
    "primary_specialty",
    "primary_specialty_group",
    "birth_year",
    "grad_year",
    "gender",
]


def visitor_activity(
    events: DataFrame, periods: Periods | None = None, months: Sequence[date] = ()
) -> DataFrame:
    """Return each visitor's ``first_date``, ``last_date`` and ``active_days``.

    Each of ``periods`` adds ``first_<period>`` and ``days_<period>``, and each of ``months`` adds
    ``days_<month>``. Days are aggregated as bitmasks, so each task shuffles at most one row per visitor and month.
    """
    month_keys = _month_keys(periods)
    return _aggregate_monthly_activity(
        events.withColumns(month_keys)
        .groupBy("dg_id", *month_keys)
        .agg(*_active_day_aggs()),
        periods,
        months,
    )


def activity_rates(
    activity: DataFrame,
    periods: Periods | None = None,
    months: Sequence[date] = (),
    until: Column | None = None,
) -> DataFrame:
    """Compute rates and frequency bands from :func:`visitor_activity` output, read twice unless ``until`` is given.

    ``sessions_per_month`` is active days per 30 days, from the visitor's first date to the latest date across all
    visitors. A period's rate runs from the first date in the period to the same end date, and is null if the period
    has no activity. Monthly bands use the raw count of active days.
    """
    rates = {
        "frequency_category": _monthly_rate("active_days", "first_date"),
        **{
            f"frequency_category_{name}": _monthly_rate(f"days_{name}", f"first_{name}")
            for name in periods or ()
        },
        **{
            f"frequency_category_{name}": col(f"days_{name}")
            for name in get_month_labels(months)
        },
    }
    return activity.withColumn(
        "until", activity.agg(F.max("last_date")).scalar() if until is None else until
    ).select(
        "dg_id",
        "first_date",
        "last_date",
        "active_days",
        rates["frequency_category"].alias("sessions_per_month"),
        *[frequency_band(rate).alias(name) for name, rate in rates.items()],
    )


def visit_frequency(
    events: DataFrame, periods: Periods | None = None, months: Sequence[date] = ()
) -> DataFrame:
    """Compute :func:`activity_rates` for every visitor with a page view, in a single pass over ``events``."""
    return activity_rates(
        materialize(visitor_activity(events, periods, months)), periods, months
    )


def urls_per_session(events: DataFrame) -> DataFrame:
    """Return each visitor's number of ``sessions`` and mean number of distinct raw URLs per session."""
    url_counts = (
        events.filter(all_not_null("session_id"))
        .groupBy("dg_id", "session_id")
        .agg(countDistinct("url").alias("urls"))
    )
    return url_counts.groupBy("dg_id").agg(
        count("*").alias("sessions"), avg("urls").alias("urls_per_session")
    )


def build_activity_aggregates(
    events: DataFrame,
    catalog: SiteCatalog | None,
    periods: Periods | None,
    audience: DataFrame | None = None,
) -> DataFrame:
    """Materialize the aggregates needed for a summary in a single pass over the page views.

    The result has one row per visitor and month (and period) with active days, and one row per visitor and session
    with its distinct ``urls`` and, given a ``catalog``, its :func:`partial_session_aggs`. If ``audience`` can be
    broadcast, non-members are grouped under a null id, since only their last date is needed.
    """
    if audience is not None and can_broadcast(audience.select("dg_id")):
        members = broadcast(audience.groupBy("dg_id").agg(lit(True).alias("is_member")))
        masked_ids = {
            name: when(col("is_member"), col(name)) for name in ("dg_id", "session_id")
        }
        events = events.join(members, "dg_id", "left").withColumns(masked_ids)

    by_session = col("by_session")
    keys = {name: when(by_session, col(name)) for name in ("session_id", "url")}
    keys |= {name: when(~by_session, key) for name, key in _month_keys(periods).items()}
    exploded = events.withColumn("by_session", explode(lit([True, False]))).filter(
        ~by_session | all_not_null("session_id")
    )
    first_view_aggs = [
        min_by(name, "event_id").alias(name) for name in ("event_id", "event_ts")
    ]
    pages = (
        exploded.withColumns(keys)
        .groupBy("dg_id", *keys)
        .agg(*first_view_aggs, count("*").alias("views"), *_active_day_aggs())
    )

    aggs = [
        count("url").alias("urls"),
        *[F.max(name).alias(name) for name in ("first", "last", "days")],
    ]
    if catalog:
        pages = catalog.match(pages, catalog.first_entries())
        aggs = aggs + partial_session_aggs(col("views"))
    return materialize(
        pages.groupBy("dg_id", "session_id", "month", "period").agg(*aggs)
    )


def audience_personas(
    partial_sessions: DataFrame,
    audience: DataFrame,
    catalog: SiteCatalog,
    by: Sequence[str] = (),
) -> DataFrame:
    """Assign personas within each audience, attributing a shared session to the first member who appears in it."""
    member_sessions = join_skewed(
        partial_sessions, audience.select(*by, "dg_id"), "dg_id", salt="session_id"
    )
    member_sessions = member_sessions.select(
        *by, "session_id", "event_id", "dg_id", "url_category_id"
    )
    categories = catalog.rows.select("url_category_id", "site_category")
    session_starts = join_lookup(
        first_per_key(member_sessions, [*by, "session_id"], ["event_id"]),
        categories,
        "url_category_id",
        "left",
    )
    counts = count_use_cases(
        session_starts.withColumn("use_case", use_case("site_category")), [*by, "dg_id"]
    )
    return with_persona(counts).select(*by, "dg_id", "persona")


def npi_summary(
    events: DataFrame,
    audience: DataFrame,
    catalog: SiteCatalog | None = None,
    by: Sequence[str] = (),
    periods: Periods | None = REPORTING_PERIODS,
    months: Sequence[date] = REPORTING_MONTHS,
    carried: Sequence[str] = (),
) -> DataFrame:
    """Return one row of activity metrics per ``audience`` member; metrics are null for inactive members.

    ``events`` must hold all clean page views, as its latest date is the end date for every rate. ``by`` lists the
    columns that identify each audience, and ``carried`` lists passthrough columns. A ``catalog`` adds ``persona``.
    """
    aggregates = build_activity_aggregates(events, catalog, periods, audience)
    return summarize_activity_aggregates(
        aggregates, audience, catalog, by, periods, months, carried
    )


def summarize_activity_aggregates(
    aggregates: DataFrame,
    audience: DataFrame,
    catalog: SiteCatalog | None,
    by: Sequence[str],
    periods: Periods | None,
    months: Sequence[date],
    carried: Sequence[str] = (),
) -> DataFrame:
    """Build the :func:`npi_summary` from :func:`build_activity_aggregates` output with the same catalog and periods."""
    partial_sessions = aggregates.filter(all_not_null("session_id"))
    activity = _aggregate_monthly_activity(
        aggregates.filter(all_not_null("month")), periods, months
    )
    frequency = activity_rates(
        activity, periods, months, until=aggregates.agg(F.max("last")).scalar()
    )
    session_depth = partial_sessions.groupBy("dg_id").agg(
        avg("urls").alias("urls_per_session")
    )
    summary = (
        audience.join(frequency, "dg_id", "left")
        .join(session_depth, "dg_id", "left")
        .select(
            *by,
            *carried,
            "dg_id",
            *[name for name in PROFILE_COLUMNS if name in audience.columns],
            all_not_null("active_days").cast("int").alias("has_event"),
            "sessions_per_month",
            "urls_per_session",
            *[
                name
                for name in frequency.columns
                if name.startswith("frequency_category")
            ],
        )
    )
    if catalog is None:
        return summary
    personas = audience_personas(partial_sessions, audience, catalog, by)
    return summary.join(personas, [*by, "dg_id"], "left").select(
        summary["*"], "persona"
    )


def get_active_months(aggregates: DataFrame, audience: DataFrame) -> list[date]:
    """Return the months, across all years, with ``audience`` activity in :func:`build_activity_aggregates` output."""
    active = aggregates.filter(all_not_null("month")).join(audience, "dg_id", "semi")
    return sorted(month for (month,) in active.select("month").distinct().collect())


def get_band_columns(periods: Periods | None, months: Sequence[date]) -> dict[str, str]:
    """Map each period name and month (e.g. ``2017-03``) to its frequency band column in a summary."""
    suffixes = {name: name for name in periods or ()}
    suffixes |= {
        start.isoformat()[:7]: label
        for label, start in get_month_labels(months).items()
    }
    return {name: f"frequency_category_{suffix}" for name, suffix in suffixes.items()}


def select_months(
    summary: DataFrame, months: Sequence[date], selected_months: Sequence[date]
) -> DataFrame:
    """Drop and rename the band columns for ``months`` to match a summary built for ``selected_months`` only."""
    old_columns = get_band_columns(None, months)
    new_columns = get_band_columns(None, selected_months)
    pruned = summary.drop(
        *[column for month, column in old_columns.items() if month not in new_columns]
    )
    return pruned.withColumnsRenamed(
        {old_columns[month]: column for month, column in new_columns.items()}
    )


def top_interests(
    events: DataFrame,
    catalog: SiteCatalog,
    attributes: Sequence[str] = ("disease_category", "site_category"),
) -> DataFrame:
    """Return the value seen in the most sessions per visitor and catalog attribute; ties go to the lowest value."""
    topics = catalog.routes.select(
        *MATCH_KEYS, stack("attribute", "value", {name: name for name in attributes})
    )
    views = catalog.match(
        events, topics.filter(all_not_null("value")).distinct(), "inner"
    )
    sort_key = struct(-col("sessions"), "value")
    top_value_aggs = [
        F.min(when(col("attribute") == name, sort_key))["value"].alias(name)
        for name in attributes
    ]
    return (
        session_breakdown(views, "dg_id", "attribute", "value")
        .groupBy("dg_id")
        .agg(*top_value_aggs)
    )


def sessions_per_doctor(
    events: DataFrame, visitors: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Count active professionals and distinct sessions per specialty, with their ratio; a null specialty is ``''``."""
    specialties = visitors.select(
        *by, "dg_id", null_to_empty("primary_specialty").alias("primary_specialty")
    )
    return (
        join_lookup(
            events.filter(all_not_null("session_id")), specialties, "dg_id", "inner"
        )
        .groupBy(*by, "primary_specialty")
        .agg(
            countDistinct("dg_id").alias("doctors"),
            countDistinct("session_id").alias("sessions"),
        )
        .withColumn("sessions_per_doc", try_divide("sessions", "doctors"))
    )


def content_by_frequency_band(sessions: DataFrame, frequency: DataFrame) -> DataFrame:
    """Count sessions, visitors and page views per frequency band and site category, with session share per band."""
    per_visitor = sessions.groupBy(
        "dg_id", null_to_empty("site_category").alias("site_category")
    ).agg(count("*").alias("sessions"), F.sum("page_views").alias("page_views"))
    return (
        per_visitor.join(frequency, "dg_id")
        .groupBy("frequency_category", "site_category")
        .agg(
            *sum_columns("sessions"),
            count("*").alias("visitors"),
            *sum_columns("page_views"),
        )
        .withColumn("share", share_of_group_total("sessions", "frequency_category"))
    )


def _month_keys(periods: Periods | None) -> dict[str, Column]:
    period = reporting_period("event_ts", periods or {}, later=None)
    return {"month": trunc(to_date("event_ts"), "month"), "period": period}


def _active_day_aggs() -> list[Column]:
    day = to_date("event_ts")
    return [
        F.min(day).alias("first"),
        F.max(day).alias("last"),
        bit_count(bitmask_agg(dayofmonth(day))).alias("days"),
    ]


def _aggregate_monthly_activity(
    monthly_activity: DataFrame, periods: Periods | None, months: Sequence[date]
) -> DataFrame:
    aggs = {
        "first_date": F.min("first"),
        "last_date": F.max("last"),
        "active_days": F.sum("days"),
    }
    for name in periods or ():
        aggs[f"first_{name}"] = F.min(when(col("period") == name, col("first")))
        aggs[f"days_{name}"] = F.sum(when(col("period") == name, col("days")))
    for name, start in get_month_labels(months).items():
        aggs[f"days_{name}"] = F.sum(
            when(col("month") == start, col("days")).otherwise(0)
        )
    return monthly_activity.groupBy("dg_id").agg(
        *[agg.alias(name) for name, agg in aggs.items()]
    )


def _monthly_rate(days_col: str, first_date_col: str) -> Column:
    """Return active days per 30 days. Dividing two integers once keeps rates at the band boundaries (1, 10) exact."""
    return (
        col(days_col)
        * DAYS_PER_MONTH
        / greatest(datediff("until", first_date_col), lit(1))
    )
