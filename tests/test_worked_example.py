"""Test reports on twelve synthetic page views against manually calculated results."""

from __future__ import annotations
from datetime import date, datetime, time, timedelta

import pytest

from caretrail.registry import JOBS
from tests.files import deliver
from tests.support import assert_rows, write_dataset

# Two Mondays (ISO weeks 10 and 23, 91 days apart) and one Tuesday.
MARCH_6 = date(2017, 3, 6)
MARCH_7 = date(2017, 3, 7)
JUNE_5 = date(2017, 6, 5)
PHARMA = "pharma_device"
PUBLICATIONS = "publications_ed_tools"
SOCIAL = "professional_social_media"
RARELY = "Less than 1 visit a month"
OFTEN = "More than 10x per month"
A_SITE, B_SITE = "a.example", "http://b.example"


def rows(columns, *values):
    return [dict(zip(columns.split(), row)) for row in values]


def make_timestamp(day, hour):
    return datetime.combine(day, time(hour))


# B and C share an NPI and a session, E is inactive, Z is a bot and X is not in the visitors table.
TABLES = {
    "visitors": rows(
        "dg_id identity_type professional_designation npi_number primary_specialty primary_specialty_group "
        "grad_year suspected_bot",
        ("A", "AUT", "Physician", 1, "Oncology", "Onc", 1990, "N"),
        ("B", "EML", "Physician", 2, "Oncology", "Onc", 1990),
        ("C", "AUT", "NP", 2, "Cardiology", "Card", 1900),
        ("D", None, "NP", 3, "Cardiology", "Card"),
        ("E", None, "Physician", None, None, None, 2000),
        ("Z", None, "Physician", 4, "Oncology", "Onc", None, "Y"),
    ),
    "url_categories": rows(
        "url_category_id url site_category site_sub_category disease_category disease pharma_firm",
        (0, A_SITE, "Pharma", "Branded HCP", "Oncology", "lung, skin", "Acme"),
        (1, B_SITE, "Pharma", "Unbranded HCP", "Oncology", "lung", "Bolt"),
        (2, "c.example", "Pharma", None, "Oncology", "lung", "Acme"),
        (3, "news.example", "Publisher", None, "Oncology"),
        (4, "talk.example", "Professional Social"),
    ),
    "web_events": rows(
        "event_id dg_id session_id event_ts url machine_fingerprint",
        (1, "A", "s1", make_timestamp(MARCH_6, 9), "a.example", "f1"),
        (2, "A", "s1", make_timestamp(MARCH_6, 9), "a.example", "f1"),
        (3, "A", "s1", make_timestamp(MARCH_6, 10), "news.example/x", "f1"),
        (4, "A", "s2", make_timestamp(MARCH_7, 9), "b.example", "f2"),
        (5, "A", "s3", make_timestamp(JUNE_5, 9), "news.example", "f2"),
        (6, "B", "s4", make_timestamp(MARCH_6, 9), "a.example/p", "f1"),
        (7, "C", "s4", make_timestamp(MARCH_6, 9), "a.example", "unlisted"),
        (8, "D", "s5", make_timestamp(JUNE_5, 10), "talk.example", "f2"),
        (9, "D", "s6", make_timestamp(JUNE_5, 10), "other.example", "f2"),
        (10, "Z", "s7", make_timestamp(MARCH_6, 23), "a.example", "f1"),
        (11, "X", "s8", make_timestamp(JUNE_5, 9), "b.example", "f1"),
        (12, "A", "s9", None, "a.example", "f1"),
    ),
    "devices": rows(
        "machine_fingerprint platform mobile",
        ("f1", "Windows", "N"),
        ("f2", "iOS", "Y"),
    ),
    "unknown_traffic": rows(
        "traffic_date site_domain sessions unique_urls pageviews",
        ("2017-03-06", "www.a.example", 5, 1, 10),
        ("2017-03-06", "A.example", 2, 1, 4),
        ("2017-03-20", "a.example", 10, 1, 10),
        ("03/07/2017", "b.example", 4, 2, 8),
        ("2017-03-06", "WWW.HCP.ZUVRELIX.EXAMPLE", 1, 1, 1),
        ("2017-03-06", None, 3),
    ),
    "target_lists": rows(
        "list_name npi_number", ("L", 1), ("L", 2), ("L", 2), ("nobody", 99)
    ),
    "specialty_universe": rows(
        "practitioner_type primary_specialty_group total_tagged total_universe",
        ("Physician", "Onc", 4, 10),
        ("Physician", "Onc", 1, 10),
        ("Physician", None, 5, 5),
    ),
    "catalog_delivery": rows(
        "line_no site category",
        (1, A_SITE, "Pharma"),
        (2, "b.example", "Med Device"),
        (3, ""),
        (4, "other.example", "Publisher"),
    ),
}


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    return write_dataset(tmp_path_factory.mktemp("worked"), **TABLES)


def test_npi_only_csv_overrides_stored_target_lists(spark, data_dir, tmp_path):
    csv_path = deliver(tmp_path, {"npis.csv": "npi_number\n3\n"}) + "/npis.csv"
    assert_rows(
        JOBS["target_list_platforms"](spark, data_dir, lists_csv=csv_path),
        [("", "iOS", 2, 1)],
    )


def test_sessions_split_only_on_gaps_exceeding_timeout_in_any_time_zone(
    spark, tmp_path
):
    # DST starts overnight in the Spark session time zone; this must not shorten any inactivity gap.
    start = datetime(2017, 3, 11, 23, 50)
    times = [
        start + timedelta(minutes=minutes)
        for minutes in (0, 30, 60, 90, 120, 200, 200, 230.001)
    ]
    events = rows(
        "event_id dg_id event_ts",
        *[(-n, "A", event_ts) for n, event_ts in enumerate(times)],
    )
    new_york_spark = spark.newSession()
    new_york_spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    sessions_df = JOBS["sessionize_by_inactivity"](
        new_york_spark, write_dataset(tmp_path, web_events=events)
    )
    expected_sessions = [
        (1, times[0], times[4], 5),
        (2, times[5], times[6], 2),
        (3, times[7], times[7], 1),
    ]
    assert_rows(
        sessions_df,
        [("A", *session, session[-1], 0, False) for session in expected_sessions],
    )


def test_url_keys_returns_normalized_keys_and_view_count_per_raw_url(spark, tmp_path):
    expected = [
        ("HTTPS://WWW.Brand.example/", "brand.example", "brand", 2),
        (" brand.example/ ", "brand.example/", "brand", 1),
        ("m.brand.example/hcp/dosing", "m.brand.example/hcp/dosing", "m/hcp", 1),
        ("brandhcp.example", "brandhcp.example", "brandhcp", 1),
        ("hcp.zuvrelix.example", "hcp.zuvrelix.example", "zuvrelix/hcp", 3),
        ("http://", None, None, 1),
    ]
    urls = [None, *[url for url, *_, view_count in expected for _ in range(view_count)]]
    data_dir = write_dataset(
        tmp_path, web_events=rows("event_id url", *enumerate(urls))
    )
    assert_rows(JOBS["url_keys"](spark, data_dir), expected)


def test_timeline_requires_over_200_sessions_and_sorts_null_timestamps_last(
    spark, tmp_path
):
    heavy_visitor_events = [
        (n, "A", f"a{n}", make_timestamp(JUNE_5, 9) - timedelta(minutes=n))
        for n in range(201)
    ]
    heavy_visitor_events += [
        (201, "A", None, make_timestamp(JUNE_5, 9)),
        (-1, "A", None, None),
    ]
    at_threshold_events = [
        (1000 + n, "B", f"b{n}" if n else None, make_timestamp(JUNE_5, 9))
        for n in range(201)
    ]
    data_dir = write_dataset(
        tmp_path,
        web_events=rows(
            "event_id dg_id session_id event_ts",
            *heavy_visitor_events,
            *at_threshold_events,
        ),
    )
    steps_df = JOBS["heavy_visitor_timelines"](spark, data_dir).select(
        "step_no", "event_id"
    )
    assert_rows(steps_df, enumerate([*range(200, -1, -1), 201, -1], 1))


def test_specialty_group_mapping_requires_exact_match(spark, tmp_path):
    specialties = [
        ("A", "Medical Oncology (ON)"),
        ("B", "family medicine"),
        ("D", "Family Medicine"),
    ]
    data_dir = write_dataset(
        tmp_path, **TABLES | {"visitors": rows("dg_id primary_specialty", *specialties)}
    )
    expected = [("A", "oncology", 2 / 3, 1 / 3, 0.0), ("D", "pcp", 0.0, 0.0, 1.0)]
    assert_rows(JOBS["specialty_group_shares"](spark, data_dir), expected)


def test_top_hosts_counts_list_member_sessions_and_breaks_ties_alphabetically(
    spark, tmp_path
):
    visits = [("A", "s1", host) for host in "abcdefghijkk"] + [
        ("B", "s2", "k"),
        ("C", "s2", "k"),
    ]
    visits += [("D", "s3", "j"), ("A", None, "j"), ("A", "s4", None)]
    events = rows(
        "event_id dg_id session_id host event_ts",
        *[(n, *v, make_timestamp(JUNE_5, 9)) for n, v in enumerate(visits)],
    )
    expected = [
        ("L", 1, "k", 2),
        *[("L", rank, host, 1) for rank, host in enumerate("abcdefghi", 2)],
    ]
    assert_rows(
        JOBS["top_hosts"](
            spark, write_dataset(tmp_path, **TABLES | {"web_events": events})
        ),
        expected,
    )
