"""Use-case metrics per healthcare professional and the personas derived from them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count_if,
    lit,
    size,
    try_divide,
    when,
)

from caretrail.functions.columns import all_not_null
from caretrail.functions.labels import (
    SPECIALTY_GROUPS,
    USE_CASES,
    Grouping,
    specialty_group,
)
from caretrail.functions.numbers import share_of_group_total
from caretrail.functions.simplex import persona_label, ternary_xy
from caretrail.operators.reshape import stack

# Maps each use case to its session count column.
COUNT_COLUMNS = {
    "pharma_device": "pharma",
    "publications_ed_tools": "publications",
    "professional_social_media": "social",
    "other": "other",
}

# Maps the three count columns that determine a persona to their share columns.
SHARE_COLUMNS = {
    "pharma": "pharma_pct",
    "publications": "pubs_pct",
    "social": "social_pct",
}

REGULAR_SESSION_THRESHOLD = 5
LIGHT_SESSION_THRESHOLD = 3


def count_use_cases(
    sessions: DataFrame, by: Sequence[str] = ("dg_id",), weight: Column | int = 1
) -> DataFrame:
    """Count sessions per group, in total and by use case. A ``weight`` of -1 retracts a session."""
    counts = [
        F.sum(when(col("use_case") == label, weight).otherwise(0)).alias(name)
        for label, name in COUNT_COLUMNS.items()
    ]
    return sessions.groupBy(*by).agg(
        F.sum(lit(weight)).alias("total_sessions"), *counts
    )


def with_persona(counts: DataFrame) -> DataFrame:
    """Add ``persona`` to use-case counts, dropping rows that have only ``other`` sessions."""
    count_cols = [col(name) for name in SHARE_COLUMNS]
    return counts.filter(sum(count_cols) > 0).withColumn(
        "persona", persona_label(*count_cols)
    )


def use_case_mix(sessions: DataFrame, visitors: DataFrame) -> DataFrame:
    """Return each roster visitor's session counts by use case and the list of use cases observed."""
    observed_use_cases = array_compact(
        array(*[when(col(COUNT_COLUMNS[label]) > 0, label) for label in USE_CASES])
    )
    counts = count_use_cases(sessions).join(visitors.select("dg_id"), "dg_id")
    return counts.withColumn("use_cases", observed_use_cases).withColumn(
        "number_use_cases", size("use_cases")
    )


def personas(sessions: DataFrame, visitors: DataFrame) -> DataFrame:
    """Return each roster visitor's use-case shares, persona and ternary plot coordinates."""
    count_cols = [col(name) for name in SHARE_COLUMNS]
    total = sum(count_cols)
    counts = with_persona(count_use_cases(sessions)).join(
        visitors.select("dg_id", "primary_specialty"), "dg_id"
    )
    return counts.select(
        "dg_id",
        "primary_specialty",
        "total_sessions",
        *count_cols,
        total.alias("total_3d"),
        *[
            try_divide(count, total).alias(share)
            for count, share in SHARE_COLUMNS.items()
        ],
        "persona",
    ).withColumns(ternary_xy(*count_cols))


def persona_profile(visitor_personas: DataFrame) -> DataFrame:
    """Return the visitor count and the minimum of each use-case share per persona."""
    min_shares = [
        F.min(share).alias(f"min_{share}") for share in SHARE_COLUMNS.values()
    ]
    return visitor_personas.groupBy("persona").agg(
        F.count("*").alias("visitors"), *min_shares
    )


def personas_by(visitor_personas: DataFrame, attribute: str) -> DataFrame:
    """Count visitors and sessions per non-null ``attribute`` value and persona, with visitor shares per value."""
    return (
        visitor_personas.filter(all_not_null(attribute))
        .groupBy(attribute, "persona")
        .agg(F.count("*").alias("visitors"), F.sum("total_sessions").alias("sessions"))
        .withColumn("share", share_of_group_total("visitors", attribute))
    )


def specialty_group_shares(
    visitor_personas: DataFrame, grouping: Grouping = SPECIALTY_GROUPS
) -> DataFrame:
    """Return the use-case shares of visitors whose specialty maps to a group in ``grouping``."""
    group = specialty_group("primary_specialty", grouping).alias("specialty_group")
    return visitor_personas.select("dg_id", group, *SHARE_COLUMNS.values()).filter(
        col("specialty_group") != ""
    )


def persona_shifts(
    sessions: DataFrame,
    visitors: DataFrame,
    from_period: str = "q1",
    to_period: str = "q2",
) -> DataFrame:
    """Count roster visitors by persona transition between two periods, using ``none`` for a missing persona."""
    periods = {f"persona_{period}": period for period in (from_period, to_period)}
    counts = count_use_cases(
        sessions.filter(col("quarter").isin(from_period, to_period)),
        ["dg_id", "quarter"],
    )
    persona_aggs = [
        coalesce(
            F.max(when(col("quarter") == period, col("persona"))), lit("none")
        ).alias(name)
        for name, period in periods.items()
    ]
    return (
        with_persona(counts)
        .groupBy("dg_id")
        .agg(*persona_aggs)
        .join(visitors.select("dg_id"), "dg_id")
        .groupBy(*periods)
        .agg(F.count("*").alias("visitors"))
        .withColumn("share", share_of_group_total("visitors", f"persona_{from_period}"))
    )


def engagement_segments(
    mix: DataFrame,
    regular_threshold: int = REGULAR_SESSION_THRESHOLD,
    light_threshold: int = LIGHT_SESSION_THRESHOLD,
) -> DataFrame:
    """Return the size and share of each :func:`use_case_mix` segment, including empty ones. Segments can overlap."""
    total = col("total_sessions")
    num_use_cases = col("number_use_cases")
    segments = {
        "single_use_case": num_use_cases == 1,
        "multi_use_case": num_use_cases > 1,
        f"at_least_{regular_threshold}_sessions": total >= regular_threshold,
        f"at_most_{light_threshold}_sessions": total <= light_threshold,
        **{
            f"only_{label}": col(name) == total for label, name in COUNT_COLUMNS.items()
        },
    }
    sizes = mix.agg(
        F.count("*").alias("everyone"),
        *[count_if(predicate).alias(name) for name, predicate in segments.items()],
    )
    unpivoted = sizes.select(
        "everyone", stack("segment", "visitors", {name: name for name in segments})
    )
    return unpivoted.select(
        "segment", "visitors", try_divide("visitors", "everyone").alias("share")
    )


def use_case_vectors(
    mix: DataFrame,
    min_sessions: int = REGULAR_SESSION_THRESHOLD,
    max_sessions: int | None = None,
) -> DataFrame:
    """Build a ``features`` array of raw session counts per regular visitor, ordered alphabetically by use case."""
    regular_visitors = mix.filter(col("total_sessions") >= min_sessions)
    if max_sessions is not None:
        regular_visitors = regular_visitors.filter(
            col("total_sessions") <= max_sessions
        )
    features = array(*[col(COUNT_COLUMNS[label]).cast("double") for label in USE_CASES])
    return regular_visitors.select(
        "dg_id", "total_sessions", features.alias("features")
    )
