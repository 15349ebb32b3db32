"""Sessions. A session is described by its first page view in log order, which is not always the earliest."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    asc_nulls_last,
    bit_count,
    bit_or,
    coalesce,
    col,
    concat_ws,
    count,
    countDistinct,
    desc,
    lit,
    min_by,
    when,
)

from caretrail.functions.columns import all_not_null, sum_columns
from caretrail.functions.dates import (
    REPORTING_PERIODS,
    Periods,
    calendar_parts,
    reporting_period,
)
from caretrail.functions.labels import (
    FOUR_WAY_USE_CASE_GROUPS,
    OTHER_USE_CASE,
    THREE_WAY_USE_CASE_GROUPS,
    USE_CASES,
    Grouping,
    use_case,
    use_case_detailed,
    volume_band,
)
from caretrail.functions.numbers import bitmask_agg, has_bit, share_of_group_total
from caretrail.operators.catalog import (
    MATCH_KEYS,
    SITE_ATTRIBUTES,
    VIEW_COLUMNS,
    SiteCatalog,
)
from caretrail.operators.joins import (
    can_broadcast,
    split_by_match,
    join_lookup,
    join_skewed,
)
from caretrail.operators.ordering import first_per_key, with_row_id
from caretrail.operators.personas import count_use_cases, with_persona
from caretrail.operators.reshape import count_bits, stack
from caretrail.sources.schemas import SESSION_EXTRACT
from caretrail.sources.scratch import materialize


def build_partial_sessions(events: DataFrame, catalog: SiteCatalog) -> DataFrame:
    """Each visitor's part of each session, as :func:`piece_totals` describes it."""
    matched = catalog.match(
        events.filter(all_not_null("session_id")), catalog.first_entries()
    )
    return matched.groupBy("session_id", "dg_id").agg(*partial_session_aggs())


def partial_session_aggs(views: Column | int = 1) -> list[Column]:
    """Of matched rows that each stand for some ``views``: the first one's id, time and lowest catalog entry.

    ``page_views`` counts a view once per entry. All are of fixed width, so page views are hashed, not sorted.
    """
    firsts = [
        min_by(name, "event_id").alias(name)
        for name in ("event_id", "event_ts", "url_category_id")
    ]
    return [*firsts, F.sum(coalesce("entry_count", lit(1)) * views).alias("page_views")]


def finalize_sessions(
    pieces: DataFrame, catalog: SiteCatalog, attributes: Sequence[str] = SITE_ATTRIBUTES
) -> DataFrame:
    """Merge :func:`session_pieces`, and only then add the ``attributes`` of each session's first entry."""
    first_view = ["session_id", "event_id", "dg_id", "event_ts"]
    merged = merge_sessions(
        pieces.filter(all_not_null("session_id")).select(
            *first_view, "url_category_id", "page_views"
        )
    )
    described = join_lookup(
        merged,
        catalog.rows.select("url_category_id", *attributes),
        "url_category_id",
        "left",
    )
    return described.select(*first_view, *attributes, "page_views")


def merge_sessions(pieces: DataFrame) -> DataFrame:
    """Merge the pieces of each session: the first describes it, and their page views add up.

    The result is again a piece, so stored sessions can be merged with newly delivered page views.
    """
    return first_per_key(
        pieces, ["session_id"], ["event_id"], {"page_views": F.sum("page_views")}
    )


def label_sessions(
    sessions: DataFrame,
    scheme: Grouping = THREE_WAY_USE_CASE_GROUPS,
    periods: Periods = REPORTING_PERIODS,
) -> DataFrame:
    """Add each session's ``use_case`` and its reporting period, ``quarter``."""
    return sessions.select(
        *sessions.drop("page_views").columns,
        use_case("site_category", scheme).alias("use_case"),
        reporting_period("event_ts", periods).alias("quarter"),
        "page_views",
    )


def join_listed_visitors(
    sessions: DataFrame, visitors: DataFrame, attributes: Sequence[str] = ()
) -> DataFrame:
    """Keep the sessions that one of ``visitors`` started, and add that visitor's ``attributes``.

    A roster too large to broadcast takes two passes over the sessions, so they are then stored first.
    """
    people = visitors.select("dg_id", *attributes)
    if can_broadcast(people):
        known = join_lookup(
            sessions, people, "dg_id", "inner" if attributes else "semi"
        )
    elif attributes:
        known = join_skewed(materialize(sessions), people, "dg_id", salt="session_id")
    else:
        known, _ = split_by_match(materialize(sessions), people, "dg_id")
    return known.select(*sessions.columns, *attributes)


def aggregate_sessions(
    events: DataFrame,
    catalog: SiteCatalog,
    attributes: Sequence[str] = SITE_ATTRIBUTES,
    scheme: Grouping = THREE_WAY_USE_CASE_GROUPS,
    periods: Periods = REPORTING_PERIODS,
) -> DataFrame:
    """One labelled row per session, whoever started it. ``attributes`` must include ``site_category``."""
    return label_sessions(
        finalize_sessions(build_partial_sessions(events, catalog), catalog, attributes),
        scheme,
        periods,
    )


def session_starts(
    events: DataFrame, catalog: SiteCatalog, within: Sequence[str] = ()
) -> DataFrame:
    """The first page view of each session, separately ``within`` each group, with its three-way ``use_case``.

    This is cheaper than :func:`aggregate_sessions`, because only first page views are matched to the catalog.
    """
    views = events.filter(all_not_null("session_id")).select(*within, *VIEW_COLUMNS)
    starts = with_use_case(
        first_per_key(views, [*within, "session_id"], ["event_id"]), catalog
    )
    return starts.select(
        *within, "session_id", "event_id", "dg_id", "event_ts", "use_case"
    )


def with_use_case(views: DataFrame, catalog: SiteCatalog) -> DataFrame:
    """Add the three-way ``use_case`` that a session has if it starts with this page view."""
    use_cases = catalog.first_entries(["site_category"]).select(
        *MATCH_KEYS, use_case("site_category").alias("use_case")
    )
    label = coalesce("use_case", lit(OTHER_USE_CASE)).alias("use_case")
    return catalog.match(views, use_cases).select(*views.columns, label)


def session_extract(
    sessions: DataFrame, visitors: DataFrame, personas: bool = True
) -> DataFrame:
    """Sessions as the dashboard shows them, with their visitor's attributes.

    With ``personas``, which need three-way labels and read the sessions twice, the sessions of visitors
    without a persona are left out.
    """
    people = visitors.select(
        "dg_id", "npi_number", "primary_specialty", "primary_specialty_group"
    )
    if personas:
        people = materialize(
            people.join(
                with_persona(count_use_cases(sessions)).select("dg_id", "persona"),
                "dg_id",
            )
        )
    described = join_listed_visitors(sessions, people, people.columns[1:])
    return described.select(
        [name for name in SESSION_EXTRACT.names if personas or name != "persona"]
    )


def mixed_sessions(events: DataFrame, catalog: SiteCatalog) -> DataFrame:
    """Count sessions and their page views by the combination of use cases that they touch, of which there are 15."""
    position = (
        array_position(lit(list(USE_CASES)), use_case("site_category")) - 1
    ).cast("int")
    per_route = catalog.routes.groupBy(MATCH_KEYS).agg(
        bitmask_agg(position).alias("uses"), count("*").alias("page_views")
    )
    combinations = (
        catalog.match(events.filter(all_not_null("session_id")), per_route)
        .fillna({"uses": 1 << USE_CASES.index(OTHER_USE_CASE), "page_views": 1})
        .groupBy("session_id")
        .agg(bit_or("uses").alias("uses"), F.sum("page_views").alias("page_views"))
        .groupBy("uses")
        .agg(count("*").alias("sessions"), F.sum("page_views").alias("page_views"))
    )
    names = [
        when(has_bit("uses", position), name) for position, name in enumerate(USE_CASES)
    ]
    return combinations.select(
        concat_ws("+", *names).alias("combination"),
        bit_count("uses").alias("number_use_cases"),
        "sessions",
        "page_views",
        share_of_group_total("sessions").alias("share"),
    )


def sessions_by_use_case(events: DataFrame, catalog: SiteCatalog) -> DataFrame:
    """Categorised page views, and the sessions that touch them, for each use case of each labelling ``scheme``."""
    schemes = {
        "three_way": use_case("site_category"),
        "four_way": use_case("site_category", FOUR_WAY_USE_CASE_GROUPS),
        "detailed": use_case_detailed("site_category", "site_sub_category"),
    }
    kind = ["site_category", "site_sub_category"]
    per_route = catalog.routes.groupBy(*MATCH_KEYS, *kind).count()
    return (
        catalog.match(events, per_route)
        .select(
            "session_id",
            coalesce("count", lit(1)).alias("page_views"),
            stack("scheme", "use_case", schemes),
        )
        .filter(all_not_null("use_case"))
        .groupBy("scheme", "use_case")
        .agg(*sum_columns("page_views"), countDistinct("session_id").alias("sessions"))
    )


def session_breakdown(events: DataFrame, *by: Column | str) -> DataFrame:
    """Distinct ``sessions`` for each group. A session counts once in every group that it touches."""
    return events.groupBy(*by).agg(countDistinct("session_id").alias("sessions"))


def activity_by_time(
    events: DataFrame, units: Sequence[str] = ("hour", "dow"), by: Sequence[str] = ()
) -> DataFrame:
    """Each group's sessions that touch each hour of the day and each weekday (Monday is 0), from one shuffle."""
    parts = calendar_parts("event_ts")
    sessions = events.filter(all_not_null("event_ts", "session_id")).groupBy(
        *by, "session_id"
    )
    touched = sessions.agg(*[bitmask_agg(parts[unit]).alias(unit) for unit in units])
    return count_bits(touched, units, by).toDF(*by, "time_unit", "bucket", "sessions")


def multi_event_sessions(events: DataFrame) -> DataFrame:
    """Every session with more than one page view, with its ``place`` by size, largest first."""
    sizes = (
        events.filter(all_not_null("session_id"))
        .groupBy("session_id")
        .agg(count("*").alias("page_views"))
    )
    return with_row_id(
        sizes.filter(col("page_views") > 1),
        "place",
        [desc("page_views"), "session_id"],
        start=1,
    )


def sessions_per_visitor(events: DataFrame) -> DataFrame:
    """Each visitor's number of distinct sessions and its volume ``band``."""
    return session_breakdown(events.filter(all_not_null("dg_id")), "dg_id").withColumn(
        "band", volume_band("sessions")
    )


def heavy_visitor_timelines(events: DataFrame, more_than: int = 200) -> DataFrame:
    """All page views of the visitors with ``more_than`` so many sessions, numbered in time order as ``step_no``."""
    heavy = materialize(
        sessions_per_visitor(events).filter(col("sessions") > more_than).select("dg_id")
    )
    views = join_lookup(events, heavy, "dg_id", "semi")
    return with_row_id(
        views,
        "step_no",
        [asc_nulls_last("event_ts"), "event_id"],
        within=["dg_id"],
        start=1,
    )
