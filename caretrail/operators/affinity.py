"""Which firms each professional turns to, and which sites share their professionals."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_if,
    explode,
    min_by,
    sort_array,
    struct,
    try_divide,
    when,
)

from caretrail.functions.columns import all_not_null
from caretrail.functions.labels import (
    BRANDED,
    PHARMA_CATEGORY,
    UNBRANDED,
    use_case,
    use_case_detailed,
)
from caretrail.functions.numbers import share_of_group_total
from caretrail.operators.catalog import (
    MATCH_KEYS,
    SiteCatalog,
    categorize_events_single,
)
from caretrail.operators.joins import join_lookup
from caretrail.operators.personas import count_use_cases, with_persona
from caretrail.sources.scratch import materialize


def visitor_firm_mix(
    events: DataFrame, visitors: DataFrame, catalog: SiteCatalog
) -> DataFrame:
    """Each listed visitor's sessions per firm, branded and unbranded, with their ``share`` and the visitor's persona.

    A session is credited once: to the firm and the visitor of its first page view on any firm's site, whoever opened
    it. Personas follow from how sessions are opened, and one pass over the page views finds both kinds of first.
    """
    firsts = materialize(_first_session_and_firm_views(events, catalog))

    def described(view: str, *attributes: str) -> DataFrame:
        rows = firsts.filter(all_not_null(view)).select(f"{view}.*")
        return join_lookup(
            rows,
            catalog.rows.select("url_category_id", *attributes),
            "url_category_id",
            "left",
        )

    openings = described("opening", "site_category").withColumn(
        "use_case", use_case("site_category")
    )
    personas = with_persona(count_use_cases(openings)).select("dg_id", "persona")
    credited = described("at_firm", "site_category", "site_sub_category", "pharma_firm")
    branding = use_case_detailed("site_category", "site_sub_category")
    mix = credited.groupBy("dg_id", "pharma_firm").agg(
        count("*").alias("sessions"),
        count_if(branding == BRANDED).alias("branded_sessions"),
        count_if(branding == UNBRANDED).alias("unbranded_sessions"),
    )
    listed = mix.join(visitors, "dg_id", "semi")
    return listed.withColumn("share", share_of_group_total("sessions", "dg_id")).join(
        personas, "dg_id", "left"
    )


def site_audience_overlap(
    events: DataFrame, visitors: DataFrame, catalog: SiteCatalog
) -> DataFrame:
    """For each pharma site and every other site that shares an NPI with it: both audiences, and how far they overlap.

    ``lift`` is how much likelier the pharma site's NPIs are to visit the other site than all NPIs seen on any site.
    There is no self-join: each NPI becomes one set of sites, which the catalog bounds, and equal sets are counted once.
    Tasks add up their own co-occurrences, so at most one row per task and pair of sites is shuffled.
    """
    site = "url_category_id"
    placed = categorize_events_single(
        events.select("dg_id", "url"), catalog, columns=()
    ).filter(all_not_null("dg_id", site))
    seen = (
        placed.select("dg_id", site)
        .distinct()
        .join(visitors.filter(all_not_null("npi_number")), "dg_id")
    )
    kinds = catalog.rows.select(
        site, when(col("site_category") == PHARMA_CATEGORY, col(site)).alias("pharma")
    )
    as_sets = [
        sort_array(collect_set(site)).alias("sites"),
        sort_array(collect_set("pharma")).alias("pharma"),
    ]
    per_npi = (
        join_lookup(seen, kinds, site, "inner").groupBy("npi_number").agg(*as_sets)
    )
    habits = materialize(
        per_npi.groupBy("sites", "pharma").agg(count("*").alias("npis"))
    )

    audiences = (
        habits.withColumn(site, explode("sites"))
        .groupBy(site)
        .agg(F.sum("npis").alias("audience"))
    )
    sites = materialize(
        catalog.rows.select(site, "url", "site_category", "pharma_firm").join(
            audiences, site
        )
    )
    others = sites.toDF(*[f"other_{name}" for name in sites.columns])
    together = habits.withColumn(site, explode("pharma")).withColumn(
        f"other_{site}", explode("sites")
    )
    pairs = together.filter(col(site) != col(f"other_{site}")).groupBy(
        site, f"other_{site}"
    )
    shared = join_lookup(
        pairs.agg(F.sum("npis").alias("shared_npis")), sites, site, "inner"
    )

    lift = (
        col("pct_shared") * habits.agg(F.sum("npis")).scalar() / col("other_audience")
    )
    counts = ["audience", "other_audience", "shared_npis"]
    described = join_lookup(shared, others, f"other_{site}", "inner")
    shown = described.select(site, "url", *others.columns[:-1], *counts)
    return shown.withColumn(
        "pct_shared", try_divide("shared_npis", "audience")
    ).withColumn("lift", lift)


def _first_session_and_firm_views(events: DataFrame, catalog: SiteCatalog) -> DataFrame:
    """Each session's ``opening`` page view and its first one ``at_firm``, with their visitors and lowest entries.

    Each visitor's part of a session is reduced first, to values of fixed width, so page views are hashed, not sorted.
    """
    entry = col("url_category_id")
    entries = {"opening": entry, "at_firm": when(all_not_null("pharma_firm"), entry)}
    per_route = catalog.routes.groupBy(MATCH_KEYS).agg(
        *[F.min(own).alias(view) for view, own in entries.items()]
    )
    places = {
        "opening": col("event_id"),
        "at_firm": when(all_not_null("at_firm"), col("event_id")),
    }
    pieces = (
        catalog.match(events.filter(all_not_null("session_id")), per_route)
        .groupBy("session_id", "dg_id")
        .agg(
            *[F.min(place).alias(f"{view}_id") for view, place in places.items()],
            *[min_by(view, place).alias(view) for view, place in places.items()],
        )
    )
    firsts = [
        min_by(struct("dg_id", col(view).alias("url_category_id")), f"{view}_id").alias(
            view
        )
        for view in places
    ]
    return pieces.groupBy("session_id").agg(*firsts).drop("session_id")
