"""Visitor roster operations: bot filtering, cohort selection, target lists and upserts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    lit,
    struct,
    try_divide,
    when,
)

from caretrail.functions.columns import all_not_null
from caretrail.functions.labels import authorized_flag, is_bot
from caretrail.operators.joins import (
    can_broadcast,
    anti_join_keys,
    join_lookup,
    join_skewed,
    bloom_prefilter,
)
from caretrail.operators.ordering import first_per_key
from caretrail.operators.reshape import stack, union_batches
from caretrail.sources.schemas import VISITORS
from caretrail.sources.scratch import materialize

ATTRIBUTES = [name for name in VISITORS.names if name not in ("visitor_id", "dg_id")]
DELIVERY_ORDER = ["file_name", "member_name", "record_no"]


def drop_bot_events(events: DataFrame, visitors: DataFrame) -> DataFrame:
    """Remove page views from suspected bots. Rows whose visitor is null or not in the roster are kept."""
    return join_lookup(events, _bot_ids(visitors), "dg_id", "anti").select(
        events.columns
    )


def clean_events(events: DataFrame, visitors: DataFrame) -> DataFrame:
    """Return the page views used for reporting, excluding null timestamps and bot traffic."""
    return drop_bot_events(events.filter(all_not_null("event_ts")), visitors)


def untimed_events(events: DataFrame, visitors: DataFrame) -> DataFrame:
    """Return non-bot page views with a null timestamp, for quarantine."""
    return drop_bot_events(events.filter(col("event_ts").isNull()), visitors)


def rejected_events(events: DataFrame, visitors: DataFrame) -> DataFrame:
    """Return all page views dropped by :func:`clean_events`, with the rejection ``reason``."""
    bots = _bot_ids(visitors).withColumn("reason", lit("suspected bot"))
    reason = coalesce("reason", when(col("event_ts").isNull(), "no time")).alias(
        "reason"
    )
    flagged = join_lookup(events, bots, "dg_id", "left")
    return flagged.select(*events.columns, reason).filter(all_not_null("reason"))


def flag_excluded_visitors(visitors: DataFrame) -> DataFrame:
    """Add ``exclude``: 1 for bots and for visitors whose NPI is duplicated in the roster, else 0."""
    duplicate_npis = _duplicate_npis(visitors).withColumn("_shared", lit(True))
    exclude = is_bot() | all_not_null("_shared")
    flagged = join_lookup(visitors, duplicate_npis, "npi_number", "left")
    return flagged.select(
        *visitors.drop("exclude").columns, exclude.cast("int").alias("exclude")
    )


def filter_visitors(
    visitors: DataFrame,
    designation: str | None = None,
    specialty_contains: str | None = None,
    require_npi: bool = False,
) -> DataFrame:
    """Filter visitors by any combination of exact designation, case-sensitive specialty substring and non-null NPI."""
    if designation is not None:
        visitors = visitors.filter(col("professional_designation") == designation)
    if specialty_contains is not None:
        visitors = visitors.filter(
            col("primary_specialty").contains(specialty_contains)
        )
    return visitors.filter(all_not_null("npi_number")) if require_npi else visitors


def select_cohort(visitors: DataFrame, npis: DataFrame | None = None) -> DataFrame:
    """Select a cohort, defaulting to the full roster without bots and visitors with duplicate NPIs.

    With ``npis``, select every visitor with a matching ``npi_number``. Exclusions do not apply, because the
    client requested these NPIs explicitly. Other columns of ``npis``, such as ``list_name``, are kept, so a
    visitor has one row per target list they are on.
    """
    if npis is None:
        cohort = join_lookup(
            visitors.filter(~is_bot()), _duplicate_npis(visitors), "npi_number", "anti"
        )
        return cohort.select(visitors.columns)
    members = join_lookup(visitors, npis.distinct(), "npi_number", "inner")
    return members.select(*npis.drop("npi_number").columns, *visitors.columns)


def flag_has_event(visitors: DataFrame, events: DataFrame) -> DataFrame:
    """Add ``has_event``: 1 for visitors with at least one page view in ``events``, else 0."""
    active_ids = events.select("dg_id").distinct().withColumn("_active", lit(1))
    has_event = coalesce("_active", lit(0)).alias("has_event")
    return visitors.join(active_ids, "dg_id", "left").select(
        *visitors.columns, has_event
    )


def visitor_events(
    events: DataFrame,
    visitors: DataFrame,
    attributes: Sequence[str] = (),
    salt: str | None = None,
) -> DataFrame:
    """Inner join page views or visits to the roster, adding the ``authorized`` flag and the given ``attributes``.

    With ``salt``, skewed visitor keys are salted by that column to spread them across tasks, which may take a second pass.
    """
    visitor_lookup = visitors.select(
        "dg_id", authorized_flag().alias("authorized"), *attributes
    )
    return (
        join_skewed(events, visitor_lookup, "dg_id", salt)
        if salt
        else join_lookup(events, visitor_lookup, "dg_id", "inner")
    )


def activation_rate(
    visitors: DataFrame, events: DataFrame, **dimensions: Column
) -> DataFrame:
    """Compute the fraction of visitors with at least one page view, per non-null value of each dimension."""
    values = {name: value.cast("string") for name, value in dimensions.items()}
    return (
        flag_has_event(visitors, events)
        .select(stack("dimension", "group_value", values), "has_event")
        .filter(all_not_null("group_value"))
        .groupBy("dimension", "group_value")
        .agg(count("*").alias("visitors"), F.sum("has_event").alias("active_visitors"))
        .withColumn("pct_active", try_divide("active_visitors", "visitors"))
    )


def specialty_share(visitors: DataFrame) -> DataFrame:
    """Count roster rows with an NPI per specialty, with each specialty's share of the total."""
    with_specialty = visitors.filter(all_not_null("primary_specialty"))
    counts = with_specialty.groupBy("primary_specialty").agg(
        count("npi_number").alias("npi_count")
    )
    return counts.withColumn(
        "pct", try_divide("npi_count", with_specialty.agg(count("npi_number")).scalar())
    )


def merge_roster(roster: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert delivered records into the roster. Each visitor's latest record overwrites all their attributes.

    Each row retains its source record's delivery order, so replaying old deliveries is idempotent
    and cannot overwrite newer data.
    """
    matched, unmatched = _split_by_keys(
        roster, updates.filter(all_not_null("dg_id")).select("dg_id").distinct()
    )
    candidates = union_batches(matched, updates).select(
        "dg_id", *DELIVERY_ORDER, *ATTRIBUTES
    )
    latest_records = first_per_key(candidates, ["dg_id"], DELIVERY_ORDER, reverse=True)
    merged = union_batches(unmatched, latest_records)
    return flag_excluded_visitors(merged.select(latest_records.columns))


def with_change_type(roster: DataFrame, original: DataFrame) -> DataFrame:
    """Add ``change_type``: whether a visitor is ``inserted``, ``updated`` or ``unchanged`` since ``original``."""
    before = original.select("dg_id", struct(*ATTRIBUTES).alias("_before"))
    change_type = (
        when(col("_before").isNull(), "inserted")
        .when(col("_before") == struct(*ATTRIBUTES), "unchanged")
        .otherwise("updated")
    )
    return roster.join(before, "dg_id", "left").select(
        *roster.columns, change_type.alias("change_type")
    )


def _split_by_keys(roster: DataFrame, keys: DataFrame) -> list[DataFrame]:
    """Split the roster into rows matching the non-null ``keys`` and unmatched rows, avoiding a full roster shuffle."""
    if can_broadcast(keys):
        return [roster.join(broadcast(keys), "dg_id", how) for how in ("semi", "anti")]
    keys = materialize(keys)
    return [
        bloom_prefilter(roster, keys).join(keys, "dg_id", "semi"),
        anti_join_keys(roster, keys),
    ]


def _bot_ids(visitors: DataFrame) -> DataFrame:
    return visitors.filter(is_bot()).select("dg_id")


def _duplicate_npis(visitors: DataFrame) -> DataFrame:
    npi_counts = (
        visitors.filter(all_not_null("npi_number")).groupBy("npi_number").count()
    )
    return npi_counts.filter(col("count") > 1).select("npi_number")
