"""Tests for business rules, using examples small enough to verify by hand. All names and sites are synthetic."""

from __future__ import annotations

from datetime import date, datetime, timedelta

import pytest
from pyspark.sql.functions import col

from caretrail.functions.labels import HIGH_FREQUENCY, LOW_FREQUENCY, MID_FREQUENCY
from caretrail.operators import curation, engagement, peers, roster, sessions, traffic
from caretrail.operators.catalog import (
    SiteCatalog,
    categorize_events,
    categorize_events_single,
)
from tests.support import assert_rows, table

NOON = datetime(2017, 3, 1, 12)


@pytest.fixture(scope="module")
def catalog(spark):
    entries = [
        ("www.a.example", "Pharma"),
        ("www.a.example/patients", "Publisher"),
        ("www.b.example", "Pharma"),
        ("http://b.example/", "Recruiter"),
        ("www.b.example", "Government"),
        ("a.example/patients/faq", "Recruiter"),
    ]
    rows = [
        {"url_category_id": entry_id, "url": url, "site_category": category}
        for entry_id, (url, category) in enumerate(entries)
    ]
    return SiteCatalog(table(spark, "url_categories", rows))


def page_views(spark, *rows):
    """Build page views with sequential event IDs from ``(dg_id, session_id, event_ts, url)`` tuples."""
    columns = ["event_id", "dg_id", "session_id", "event_ts", "url"]
    return table(
        spark,
        "web_events",
        [dict(zip(columns, (event_id, *row))) for event_id, row in enumerate(rows)],
    )


def test_page_view_matches_on_section_and_falls_back_to_url_root(spark, catalog):
    entry_ids_by_url = {
        "https://a.example/": [0],
        "a.example/patients/faq": [1, 5],
        "a.example/other": [0, 1, 5],
        "a.example/patients?x=1": [0, 1, 5],
        "b.test/x": [2],
        "c.example": [None],
        None: [None],
    }
    events_df = page_views(spark, *[("A", "s", NOON, url) for url in entry_ids_by_url])
    expected = [
        (url, entry_id)
        for url, entry_ids in entry_ids_by_url.items()
        for entry_id in entry_ids
    ]
    assert_rows(
        categorize_events(events_df, catalog).select("url", "url_category_id"), expected
    )
    single_match_df = (
        categorize_events_single(events_df, catalog)
        .orderBy("event_id")
        .select("url_category_id", "entry_count")
    )
    assert single_match_df.collect() == [
        (0, 1),
        (5, 2),
        (0, 3),
        (0, 3),
        (2, 1),
        (None, 0),
        (None, 0),
    ]


def test_session_starts_at_lowest_event_id_and_counts_each_catalog_match(
    spark, catalog
):
    events_df = page_views(
        spark,
        ("A", "s", datetime(2017, 5, 1), "a.example/patients"),
        ("B", "s", datetime(2017, 4, 1), "b.example"),
        ("A", None, NOON, "b.example"),
    )
    sessions_df = sessions.aggregate_sessions(events_df, catalog).select(
        "dg_id", "use_case", "quarter", "page_views"
    )
    assert_rows(sessions_df, [("A", "publications_ed_tools", "q2", 3)])


def test_visit_frequency_counts_days_up_to_global_max_date(spark):
    activity_by_visitor = {
        "rare": (date(2017, 5, 1), 1),
        "one": (date(2017, 5, 31), 2),
        "ten": (date(2017, 6, 30), 10),
    }
    rows = [
        (
            dg_id,
            "s",
            datetime(start.year, start.month, start.day, hour) + timedelta(days=day),
            None,
        )
        for dg_id, (start, active_days) in {
            **activity_by_visitor,
            "new": (date(2017, 7, 30), 1),
        }.items()
        for day in range(active_days)
        for hour in (0, 23)
    ]
    frequency_df = engagement.visit_frequency(page_views(spark, *rows))
    assert_rows(
        frequency_df.select("dg_id", "sessions_per_month", "frequency_category"),
        [
            ("rare", 1 / 3, LOW_FREQUENCY),
            ("one", 1.0, MID_FREQUENCY),
            ("ten", 10.0, MID_FREQUENCY),
            ("new", 30.0, HIGH_FREQUENCY),
        ],
    )


def test_npi_summary_supports_mid_month_cutoffs_and_months_across_years(spark):
    events_df = page_views(
        spark,
        *[("A", "s", datetime(2017, 3, day), None) for day in (1, *range(20, 31))],
    )
    summary_df = engagement.npi_summary(
        events_df,
        table(spark, "visitors", [{"dg_id": "A"}, {"dg_id": "idle"}]),
        periods={
            "before": date(2017, 3, 15),
            "after": date(2017, 4, 1),
            "later": date(2018, 1, 1),
        },
        months=[date(2016, 3, 1), date(2017, 3, 1)],
    )
    band_columns = [
        f"frequency_category_{name}"
        for name in ("before", "after", "later", "march_2016", "march_2017")
    ]
    expected = [
        (1, MID_FREQUENCY, HIGH_FREQUENCY, None, LOW_FREQUENCY, HIGH_FREQUENCY),
        (0, *[None] * 5),
    ]
    assert_rows(summary_df.select("has_event", *band_columns), expected)


def test_target_lists_bypass_exclusion_and_personas_are_computed_per_list(
    spark, catalog
):
    npi_by_visitor = {"A": 1, "B": 2, "B2": 2}
    visitors_df = table(
        spark,
        "visitors",
        [{"dg_id": dg_id, "npi_number": npi} for dg_id, npi in npi_by_visitor.items()],
    )
    target_lists_df = spark.createDataFrame(
        [("both", 1), ("both", 2), ("second", 2), ("second", 2)],
        ["list_name", "npi_number"],
    )
    events_df = page_views(
        spark, ("A", "s", NOON, "a.example/patients"), ("B", "s", NOON, "b.example")
    )
    summary_df = engagement.npi_summary(
        events_df,
        roster.select_cohort(visitors_df, target_lists_df),
        catalog,
        by=["list_name"],
    )
    assert_rows(roster.select_cohort(visitors_df).select("dg_id"), [("A",)])
    assert_rows(
        summary_df.filter("has_event = 1").select("list_name", "dg_id", "persona"),
        [("both", "A", "bookworm"), ("both", "B", None), ("second", "B", "unicorn")],
    )


def test_visit_is_counted_once_per_catalog_entry_for_its_url(spark, catalog):
    visitors_df = table(
        spark, "visitors", [{"dg_id": "A", "identity_type": "AUT"}, {"dg_id": "B"}]
    )
    events_df = page_views(
        spark,
        ("A", "s", NOON, "b.example"),
        ("A", "s", NOON - timedelta(days=1), "b.example/more"),
        ("B", None, NOON, "b.example"),
        ("stranger", "t", NOON, "b.example"),
    )
    daily_df = traffic.pharma_activity_daily(events_df, visitors_df, catalog)
    visit_counts_df = daily_df.select(
        "url_category_id", "dt", "authorized_visits", "identified_visits"
    )
    assert_rows(visit_counts_df, [(2, NOON.date(), 1, 2), (4, NOON.date(), 1, 2)])


@pytest.mark.parametrize(
    ("missing_as_zero", "by_year", "expected"),
    [
        (False, False, [(8, 9, 1, 5, 1.6)]),
        (True, False, [(8, 9, 1, 10, 0.8)]),
        (False, True, [(3, 4, 1, 5, 0.6), (5, 5, None, None, None)]),
    ],
)
def test_missing_anonymous_traffic_gives_null_daily_total_unless_zero_filled(
    spark, catalog, missing_as_zero, by_year, expected
):
    activity_df = spark.createDataFrame(
        [(0, "a", date(2017, 3, 1), 3, 4), (0, "a", date(2016, 3, 2), 5, 5)],
        ["url_category_id", "root", "dt", "authorized_visits", "identified_visits"],
    )
    unknown_rows = [("a", date(2017, 3, 1), 1), ("a", date(2017, 3, 3), 50)]
    unknown_df = spark.createDataFrame(unknown_rows, ["root", "dt", "unk_sessions"])
    daily_df = traffic.authorized_share_daily(activity_df, unknown_df, missing_as_zero)
    monthly_df = traffic.authorized_share_monthly(daily_df, catalog, by_year)
    assert_rows(monthly_df.select(*traffic.MEASURES, "pct_authorized"), expected)


@pytest.fixture(scope="module")
def sites(spark):
    rows = [
        (0, "A", "Respiratory", "Asthma", 1, 2),
        (1, "B", "Respiratory", "Severe Asthma", 1, 4),
        (2, "C", "Respiratory", "Asthma, COPD", 2, 4),
        (3, "D", "Allergy", "Asthma or asthma", 0, 10),
    ]
    columns = [
        "pharma_id",
        "url",
        "disease_category",
        "disease",
        "authorized_visits",
        "total_visits",
    ]
    return spark.createDataFrame(rows, columns).withColumn(
        "url_category_id", col("pharma_id")
    )


@pytest.mark.parametrize(
    ("within_category", "asthma"), [(False, (20.0, 4)), (True, (40.0, 3))]
)
def test_small_peer_groups_are_suppressed(sites, within_category, asthma):
    benchmark_df = peers.peer_benchmark(sites, within_category=within_category)
    site_rows = [
        (0, "A", 50.0, None),
        (1, "B", 25.0, None),
        (2, "C", 50.0, None),
        (3, "D", 0.0, None),
    ]
    peer_group_rows = [(site_id, "Respiratory", 40.0, 3) for site_id in (0, 1, 2)] + [
        (site_id, "asthma", *asthma) for site_id in (0, 2)
    ]
    assert_rows(
        benchmark_df.select("pharma_id", "name", "pct_authorized", "number_of_sites"),
        site_rows + peer_group_rows,
    )


def test_site_is_excluded_from_its_own_peer_totals(sites):
    peer_totals_df = peers.leave_one_out_peers(sites).select(
        "url", "peer_authorized_visits", "peer_total_visits"
    )
    assert_rows(peer_totals_df, [("A", 3, 8), ("B", 3, 6), ("C", 2, 6)])


def test_disease_names_are_lowercase_when_title_case_is_disabled(spark):
    categories_df = table(
        spark,
        "url_categories",
        [{"url_category_id": 1, "disease": "Hepatitis\nC, ,\r\nHIV"}],
    )
    expected = [(1, "disease", 0, "hepatitisc"), (1, "disease", 1, "hiv")]
    assert_rows(curation.explode_diseases(categories_df, title=False), expected)
