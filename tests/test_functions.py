"""Tests for column expressions, using known examples and plain Python reference implementations."""

from __future__ import annotations

import math
import re
from datetime import date, datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, struct

from caretrail.functions import dates, labels, numbers, simplex, text, urls
from tests.support import evaluate_expression

URL_KEY_CASES = {
    "HTTPS://www.Brand.example/": ("brand.example", "brand"),
    "brand.example/hcp/dosing": ("brand.example/hcp/dosing", "brand/hcp"),
    "brand.example/x?aud=hcp": ("brand.example/x?aud=hcp", "brand/hcp"),
    "brandhcp.example": ("brandhcp.example", "brandhcp"),
    "brand-hcp.example": ("brand-hcp.example", "brand-hcp/hcp"),
    "hcp.brand.example": ("hcp.brand.example", "hcp/hcp"),
    "www.hcp.zuvrelix.example": ("hcp.zuvrelix.example", "zuvrelix/hcp"),
    "qorvantyl.example/hcp/zuvrelix": (
        "qorvantyl.example/hcp/zuvrelix",
        "zuvrelix/hcp",
    ),
    "m.brand.example": ("m.brand.example", "m"),
    "brand.example//": ("brand.example/", "brand"),
    "brand.example/ ": ("brand.example/", "brand"),
    "a.example/?r=http://www.b.example": ("a.example/?r=b.example", "a"),
    "http://": (None, None),
    " \t": (None, None),
    None: (None, None),
}
URL_PIECES = [
    "http://",
    "HTTPS://",
    "www.",
    "ww",
    "w.",
    "/",
    ".",
    " ",
    "\t",
    "\n",
    "\x01",
    "hcp",
    "a",
    "É",
    "資",
    "1",
]


def assert_string_expression(spark, expression, cases):
    """Check an expression on the string column ``s`` against a mapping of inputs to expected results."""
    assert (
        dict(
            zip(cases, evaluate_expression(spark, expression, "s string", list(cases)))
        )
        == cases
    )


def test_url_keys(spark):
    assert_string_expression(
        spark,
        struct(urls.normalize_url("s"), urls.extract_url_root("s")),
        URL_KEY_CASES,
    )


def test_brand_exceptions_are_configurable(spark):
    assert_string_expression(
        spark,
        urls.extract_url_root("s", ["acme"]),
        {"hcp.acme.example": "acme/hcp", "hcp.zuvrelix.example": "hcp/hcp"},
    )


def test_url_root_detects_hcp_at_end_of_long_url(spark):
    assert_string_expression(
        spark,
        urls.extract_url_root("s"),
        {"a.example/" + "x" * 50_000 + "/hcp": "a/hcp"},
    )


@settings(max_examples=5, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.lists(st.sampled_from(URL_PIECES), max_size=7).map("".join),
        min_size=150,
        max_size=200,
    )
)
def test_url_keys_match_python_reference(spark, raw_urls):
    def compute_expected_keys(url):
        stripped = re.sub(
            r"www\.", "", re.sub("https://", "", re.sub("http://", "", url.lower()))
        )
        normalized = stripped.removesuffix("/").strip(text.WHITE_SPACE)
        suffix = "/hcp" if "hcp" in re.findall("[a-z]+", normalized) else ""
        return (
            (normalized, normalized.partition(".")[0].strip(text.WHITE_SPACE) + suffix)
            if normalized
            else (None, None)
        )

    assert_string_expression(
        spark,
        struct(urls.normalize_url("s"), urls.extract_url_root("s")),
        {url: compute_expected_keys(url) for url in raw_urls},
    )


def test_urls_match_on_first_path_segment(spark):
    cases = {
        ("a.example", "a.example"): True,
        ("a.example/p/x", "b.example/p"): True,
        ("a.example/", "b.example//x"): True,
        ("a.example/p?x=1", "a.example/p"): False,
        ("a.example", "a.example/a.example"): False,
        ("a.example", "a.test"): False,
    }
    assert evaluate_expression(
        spark, urls.urls_match("a", "b"), "a string, b string", list(cases)
    ) == list(cases.values())


def test_title_case(spark):
    cases = {
        "non-small": "Non-Small",
        "HIV/AIDS": "Hiv/Aids",
        "h1n1": "H1N1",
        "farmer's": "Farmer'S",
    }
    assert_string_expression(
        spark,
        text.title_case("s"),
        {**cases, "CAFÉ-éclair  x": "Café-Éclair  X", "": "", None: None},
    )


def test_split_list(spark):
    assert_string_expression(
        spark,
        text.split_list("s"),
        {" a ,\tb\r\n,, a": ["a", "b", "a"], " , ": [], None: None},
    )


def test_parse_strict_date_requires_valid_date_and_exact_format(spark):
    invalid = [
        "2017-02-29",
        "2017-2-1",
        " 2017-02-01",
        "2017-02-01\n",
        "0000-01-01",
        "2017-02-01 00:00:00",
        "",
        None,
    ]
    assert_string_expression(
        spark,
        text.parse_strict_date("s"),
        {"2016-02-29": date(2016, 2, 29), **dict.fromkeys(invalid)},
    )
    assert evaluate_expression(
        spark, text.parse_strict_date("d"), "d date", [date(2017, 3, 4)]
    ) == [date(2017, 3, 4)]


def test_parse_strict_timestamp_requires_valid_time_and_exact_format(spark):
    invalid = [
        "2017-03-12 24:00:00",
        "2017-03-12 23:59:60",
        "2017-03-12T02:30:00",
        "2017-03-12 02:30:00.5",
        "soon",
    ]
    cases = {
        "2017-03-12 02:30:00": datetime(2017, 3, 12, 2, 30),
        **dict.fromkeys(invalid),
    }
    assert_string_expression(spark, text.parse_strict_timestamp("s"), cases)


def test_integer_parsing(spark):
    invalid_cases = dict.fromkeys(["19xx", "", "1.5", "9" * 25, None])
    assert_string_expression(
        spark,
        text.parse_strict_integer("s"),
        {"-7": -7, "007": 7, "7.0": None, " 7": None, **invalid_cases},
    )
    assert_string_expression(
        spark,
        text.parse_exported_integer("s", "int"),
        {"75.0": 75, "-7": None, "7.00": None, "3" * 10: None, **invalid_cases},
    )
    assert_string_expression(
        spark,
        text.parse_whole_number("s"),
        {"12": 12, "12.0": 12, "1.2E1": 12, "-3": -3, "<10": None, **invalid_cases},
    )


def test_directory_names_are_safe_and_distinct(spark):
    names = evaluate_expression(
        spark, text.safe_directory_name("s"), "s string", ["a/b", "a?b", "", "é" * 500]
    )
    assert len(set(names)) == 4
    assert all(re.fullmatch(r"[\w-]{1,100}", name, re.ASCII) for name in names)


def test_percentages_round_half_up(spark):
    pairs = [(1, 800), (201, 20_000), (1, 3), (2, 3), (5, 5), (0, 0)]
    percent = numbers.rounded_percentage("part", "whole")
    assert evaluate_expression(spark, percent, "part long, whole long", pairs) == [
        0.13,
        1.01,
        33.33,
        66.67,
        100.0,
        None,
    ]


def test_bitmask_supports_all_64_positions(spark):
    positions_df = spark.createDataFrame(
        [(0,), (5,), (5,), (63,), (None,)], "position int"
    )
    bitmask_df = positions_df.agg(numbers.bitmask_agg("position").alias("mask"))
    assert bitmask_df.select(numbers.bitmask_to_positions("mask")).first()[0] == [
        0,
        5,
        63,
    ]


def test_reporting_period_cutoffs_are_exclusive(spark):
    timestamps = [
        datetime(2016, 9, 1),
        datetime(2017, 4, 30, 23, 59, 59),
        datetime(2017, 5, 1),
        datetime(2017, 8, 1),
        None,
    ]
    assert evaluate_expression(
        spark, dates.reporting_period("t"), "t timestamp_ntz", timestamps
    ) == ["q1", "q1", "q2", "q3", None]


def test_calendar_parts_ignore_session_time_zone(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", "America/New_York")
    timestamps = [datetime(2017, 1, 1, 23), datetime(2017, 3, 12, 2, 30)]
    assert evaluate_expression(
        session,
        struct(*dates.calendar_parts("t").values()),
        "t timestamp_ntz",
        timestamps,
    ) == [
        (date(2017, 1, 1), 23, 6, 52, 1, "January", 2017),
        (date(2017, 3, 12), 2, 6, 10, 3, "March", 2017),
    ]


def test_duplicate_month_labels_include_year():
    months = [date(2016, 3, 9), date(2016, 4, 1), date(2017, 3, 1)]
    assert list(dates.get_month_labels(months)) == ["march_2016", "april", "march_2017"]


def test_use_case_labels(spark):
    cases = {
        ("Publisher", None): (
            "publications_ed_tools",
            "publication_research",
            "Publication Research",
        ),
        ("Medical Education", None): (
            "publications_ed_tools",
            "education_tools",
            "Education/Tools",
        ),
        ("Pharma", " Branded HCP\t"): ("pharma_device", "pharma", "Branded Pharma"),
        ("Med Device", "Unbranded Consumer"): (
            "pharma_device",
            "pharma",
            "Unbranded Pharma",
        ),
        ("Pharma", "branded hcp"): ("pharma_device", "pharma", None),
        ("Recruiter", None): (
            "professional_social_media",
            "social_professional",
            "Professional/Social Media",
        ),
        ("pharma", "Branded HCP"): ("other", "other", "Other"),
        (None, None): ("other", "other", "Other"),
    }
    use_case_labels = struct(
        labels.use_case("c"),
        labels.use_case("c", labels.FOUR_WAY_USE_CASE_GROUPS),
        labels.use_case_detailed("c", "s"),
    )
    assert evaluate_expression(
        spark, use_case_labels, "c string, s string", list(cases)
    ) == list(cases.values())


def test_frequency_and_volume_band_boundaries(spark):
    expected_bands = [
        labels.LOW_FREQUENCY,
        labels.MID_FREQUENCY,
        labels.MID_FREQUENCY,
        labels.HIGH_FREQUENCY,
        None,
    ]
    assert (
        evaluate_expression(
            spark,
            labels.frequency_band("n"),
            "n double",
            [0.99, 1.0, 10.0, 10.01, None],
        )
        == expected_bands
    )
    volume_bands = evaluate_expression(
        spark, labels.volume_band("n"), "n long", [20, 21, 200, 201]
    )
    assert volume_bands == ["up_to_20", "21_to_200", "21_to_200", "over_200"]


def test_specialty_groups(spark):
    cases = {
        "Family Medicine": "pcp",
        "Neurology (N)": "specialist",
        "Medical Oncology (ON)": "oncology",
    }
    assert_string_expression(
        spark, labels.specialty_group("s"), {**cases, "family medicine": "", None: ""}
    )


def test_persona_labels_and_coordinates_including_ties(spark):
    height = math.sqrt(3) / 2
    cases = {
        (1, 0, 0): ("unicorn", 0, 0),
        (0, 1, 0): ("bookworm", 1, 0),
        (0, 0, 1): ("butterfly", 0.5, height),
        (1, 1, 1): ("cat?", 0.5, height / 3),
        (1, 1, 0): ("unicorn", 0.5, 0),
        (1, 0, 1): ("unicorn", 0.25, height / 2),
        (0, 1, 1): ("bookworm", 0.75, height / 2),
        (1, 1, 2): ("cat?", 0.5, height / 2),
        (0, 0, 0): (None, None, None),
    }
    counts = [col(name) for name in "abc"]
    point = struct(
        simplex.persona_label(*counts), *simplex.ternary_xy(*counts).values()
    )
    for actual, expected in zip(
        evaluate_expression(spark, point, "a long, b long, c long", list(cases)),
        cases.values(),
    ):
        assert tuple(actual) == pytest.approx(expected)


def test_rotation_preserves_distances_and_maps_simplex_to_xy_plane(spark):
    shares = [(1.0, 0.0, 0.0), (0.0, 1.0, 0.0), (0.0, 0.0, 1.0), (0.2, 0.3, 0.5)]
    rotation = struct(*simplex.rotate_shares(*[col(name) for name in "abc"]).values())
    points = evaluate_expression(
        spark, rotation, "a double, b double, c double", shares
    )
    assert [point[2] for point in points] == pytest.approx([0] * 4, abs=1e-6)
    assert [math.dist(points[3], point) for point in points] == pytest.approx(
        [math.dist(shares[3], s) for s in shares]
    )
