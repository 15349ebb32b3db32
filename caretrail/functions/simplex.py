"""Persona labels and ternary plot coordinates from a visitor's pharma, publication and social sessions."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql.functions import lit, try_divide, when

# Offsets that translate the rotated simplex so that its base lies on the x-axis and its plane at z = 0.
BASE_SHIFT = 0.408248
PLANE_SHIFT = 0.57735


def persona_label(pharma: Column, publications: Column, social: Column) -> Column:
    """Assign a persona from three session counts, or return null if all are zero.

    In order of precedence: ``butterfly`` is more than half social, ``unicorn`` at least half pharma,
    ``bookworm`` at least half publications, and ``cat?`` has no dominant category. Comparing counts
    rather than shares avoids floating-point errors at the 50% threshold.
    """
    return (
        when(pharma + publications + social == 0, lit(None).cast("string"))
        .when(social > pharma + publications, "butterfly")
        .when(pharma >= publications + social, "unicorn")
        .when(publications >= pharma + social, "bookworm")
        .otherwise("cat?")
    )


def ternary_xy(
    pharma: Column, publications: Column, social: Column
) -> dict[str, Column]:
    """Compute coordinates in a unit ternary plot with vertices pharma (left), publications (right) and social (top)."""
    total = pharma + publications + social
    height = try_divide(social, total)
    return {
        "ternary_x": try_divide(publications, total) + height / 2,
        "ternary_y": height * (math.sqrt(3) / 2),
    }


def rotate_shares(
    pharma: Column, publications: Column, social: Column
) -> dict[str, Column]:
    """Rotate and translate three shares that sum to 1 onto the xy-plane. The last coordinate is approximately 0."""
    sqrt2 = math.sqrt(2)
    angle = math.atan(sqrt2)
    non_social_share = pharma + publications
    return {
        "pharma_pct_rot": (publications - pharma) / sqrt2,
        "pubs_pct_rot": social * math.sin(angle)
        - non_social_share * math.cos(angle) / sqrt2
        + BASE_SHIFT,
        "social_pct_rot": non_social_share * math.sin(angle) / sqrt2
        + social * math.cos(angle)
        - PLANE_SHIFT,
    }
