"""Business labels: site use cases, frequency and volume bands, and specialty groups."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, when

from caretrail.functions.columns import as_column
from caretrail.functions.text import trim_white_space

Grouping = Mapping[str, Sequence[str]]

PHARMA_CATEGORY = "Pharma"
OTHER_USE_CASE = "other"

# Site catalog categories, grouped by use case.
_PUBLISHERS = ("Publisher",)
_TOOLS = ("Reference Tool", "Medical Education", "Multi-Channel Marketing")
_INDUSTRY = ("Pharma", "Med Device")
_COMMUNITY = ("Professional Social", "Medical Association", "Recruiter")

# Use-case labels at three levels of granularity. Personas are derived from the three-way labels.
THREE_WAY_USE_CASE_GROUPS: Grouping = {
    "publications_ed_tools": _PUBLISHERS + _TOOLS,
    "pharma_device": _INDUSTRY,
    "professional_social_media": _COMMUNITY,
}
FOUR_WAY_USE_CASE_GROUPS: Grouping = {
    "publication_research": _PUBLISHERS,
    "education_tools": _TOOLS,
    "pharma": _INDUSTRY,
    "social_professional": _COMMUNITY,
}
DETAILED_USE_CASE_GROUPS: Grouping = {
    "Publication Research": _PUBLISHERS,
    "Education/Tools": _TOOLS,
    "Professional/Social Media": _COMMUNITY,
}

# Subcategories that distinguish product sites from disease-awareness sites.
BRANDED = "Branded Pharma"
UNBRANDED = "Unbranded Pharma"
BRANDING_GROUPS: Grouping = {
    BRANDED: ("Branded HCP", "Branded Consumer"),
    UNBRANDED: ("Unbranded HCP", "Unbranded Consumer"),
}

# Primary-care, specialist and oncology specialties, as named in the roster.
SPECIALTY_GROUPS: Grouping = {
    "pcp": (
        "Internal Medicine (IM)",
        "Family Medicine (FM)",
        "Family Medicine",
        "Pediatrics (PD)",
        "Obstetrics & Gynecology (OBG)",
        "Emergency Medicine (EM)",
        "General Practice (GP)",
    ),
    "specialist": (
        "Psychiatry (P)",
        "Cardiovascular Disease (CD)",
        "Dermatology (D)",
        "Endocrinology, Diabetes, Metabolism (END)",
        "Neurology (N)",
        "Anesthesiology (AN)",
        "General Surgery (GS)",
    ),
    "oncology": ("Hematology/Oncology (HO)", "Medical Oncology (ON)"),
}

# Frequency band labels as displayed on the dashboard.
LOW_FREQUENCY = "Less than 1 visit a month"
MID_FREQUENCY = "1-10 times per month"
HIGH_FREQUENCY = "More than 10x per month"

USE_CASES = tuple(sorted([*THREE_WAY_USE_CASE_GROUPS, OTHER_USE_CASE]))


def group_label(
    value: Column | str, grouping: Grouping, default: str | None = None
) -> Column:
    """Map a value to its group label by exact match, falling back to ``default``."""
    value = as_column(value)
    labels = [when(value.isin(*members), label) for label, members in grouping.items()]
    return coalesce(*labels, lit(default))


def use_case(
    site_category: Column | str, grouping: Grouping = THREE_WAY_USE_CASE_GROUPS
) -> Column:
    """Map a site category to its use case. Missing and unknown categories map to ``other``."""
    return group_label(site_category, grouping, OTHER_USE_CASE)


def use_case_detailed(
    site_category: Column | str, site_sub_category: Column | str
) -> Column:
    """Return the detailed use case, labelling industry sites as branded or unbranded (null if neither)."""
    branding = group_label(trim_white_space(site_sub_category), BRANDING_GROUPS)
    is_industry = as_column(site_category).isin(*_INDUSTRY)
    return when(is_industry, branding).otherwise(
        group_label(site_category, DETAILED_USE_CASE_GROUPS, "Other")
    )


def specialty_group(
    primary_specialty: Column | str, grouping: Grouping = SPECIALTY_GROUPS
) -> Column:
    """Map a specialty to its group, or to ``''`` if there is no match."""
    return group_label(primary_specialty, grouping, "")


def frequency_band(monthly_rate: Column | str) -> Column:
    """Bucket a monthly rate into below 1, 1 to 10 inclusive, or above 10. Nulls are preserved."""
    rate = as_column(monthly_rate)
    return (
        when(rate < 1, LOW_FREQUENCY)
        .when(rate <= 10, MID_FREQUENCY)
        .when(rate > 10, HIGH_FREQUENCY)
    )


def volume_band(session_count: Column | str) -> Column:
    """Bucket a visitor's session count. Unflagged bots tend to fall in the highest band."""
    count = as_column(session_count)
    return (
        when(count <= 20, "up_to_20")
        .when(count <= 200, "21_to_200")
        .when(count > 200, "over_200")
    )


def is_bot(suspected_bot: Column | str = "suspected_bot") -> Column:
    """Check whether the roster's bot flag is exactly ``Y``. Never returns null."""
    return as_column(suspected_bot).eqNullSafe("Y")


def authorized_flag(identity_type: Column | str = "identity_type") -> Column:
    """Return 1 for an authenticated visitor (roster identity type is exactly ``AUT``), otherwise 0."""
    return as_column(identity_type).eqNullSafe("AUT").cast("int")


def clean_grad_year(
    grad_year: Column | str = "grad_year", cutoff_year: int = 1950
) -> Column:
    """Replace placeholder graduation years (``cutoff_year`` or earlier) with null."""
    return when(as_column(grad_year) > cutoff_year, as_column(grad_year))
