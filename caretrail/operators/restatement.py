"""Identify the sessions affected by a roster or catalog update and compute the resulting changes.

A session depends on the roster only through its visitors' membership and bot status, and on the catalog only
through the routes of the site roots it visits. If none of these change, the session is unchanged.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    col,
    count_if,
    date_format,
    inline,
    isnull,
    lit,
    struct,
    when,
)

from caretrail.functions.columns import all_not_null
from caretrail.functions.labels import is_bot
from caretrail.operators import roster, sessions
from caretrail.operators.catalog import SITE_ATTRIBUTES, SiteCatalog, with_url_keys
from caretrail.operators.joins import split_by_match, join_lookup
from caretrail.sources.scratch import materialize

INSERTED = "inserted"
UPDATED = "updated"
DELETED = "deleted"
UNCHANGED = "unchanged"
_SIGN_BY_SIDE = {"before": -1, "after": 1}


class ReferenceData(NamedTuple):
    """The roster and catalog used to build sessions."""

    visitors: DataFrame
    catalog: SiteCatalog

    def sessions(self, raw_events: DataFrame) -> DataFrame:
        """Build one labelled row per session regardless of roster membership, excluding bot page views."""
        return sessions.aggregate_sessions(
            roster.clean_events(raw_events, self.visitors), self.catalog
        )

    def by_standing(self, stored_sessions: DataFrame) -> list[DataFrame]:
        """Split stored sessions into those started by a roster visitor and the rest."""
        return split_by_match(stored_sessions, self.visitors, "dg_id")


def find_changed_visitors(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return each ``dg_id`` whose membership or bot status differs between two rosters."""
    statuses = [
        visitors.select("dg_id", is_bot().alias("is_bot")) for visitors in (old, new)
    ]
    return _symmetric_difference(*statuses).select("dg_id").distinct()


def find_changed_roots(old: SiteCatalog, new: SiteCatalog) -> DataFrame:
    """Return each site ``root`` whose attributes or entry counts differ between two catalogs, ignoring entry IDs."""
    entries = [
        catalog.first_entries(SITE_ATTRIBUTES).drop("url_category_id")
        for catalog in (old, new)
    ]
    return _symmetric_difference(*entries).select("root").distinct()


def find_affected_sessions(
    raw_events: DataFrame, old: ReferenceData, new: ReferenceData
) -> DataFrame:
    """Return each ``session_id`` with a page view matching :func:`find_changed_visitors` or a changed root."""
    views = with_url_keys(
        raw_events.filter(all_not_null("event_ts", "session_id")),
        "url",
        new.catalog.hcp_brands,
    )
    changed_keys = {
        "dg_id": find_changed_visitors(old.visitors, new.visitors),
        "root": find_changed_roots(old.catalog, new.catalog),
    }
    for key, values in changed_keys.items():
        views = join_lookup(
            views,
            materialize(values).withColumn(f"changed_{key}", lit(True)),
            key,
            "left",
        )
    return (
        views.filter(col("changed_dg_id") | col("changed_root"))
        .select("session_id")
        .distinct()
    )


def diff_rows(before: DataFrame, after: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the changed keys with their ``change_type`` and ``before`` and ``after`` row structs (null if absent).

    Both inputs must have the same columns and unique, non-null keys. The comparison is null-safe.
    """
    old = before.select(*keys, struct(*before.columns).alias("before"))
    new = after.select(*keys, struct(*before.columns).alias("after"))
    change_type = (
        when(isnull("before"), INSERTED)
        .when(isnull("after"), DELETED)
        .otherwise(UPDATED)
    )
    changed_rows = old.join(new, list(keys), "full").filter(
        ~col("before").eqNullSafe(col("after"))
    )
    return changed_rows.select(
        *keys, change_type.alias("change_type"), "before", "after"
    )


def movements(changes: DataFrame) -> DataFrame:
    """Aggregate session changes from :func:`diff_rows` into deltas per ``month`` and ``use_case``.

    A session whose month or use case changes counts as removed from the old group and added to the new one.
    Any other update counts as a revision.
    """
    key_changed = ~_aggregation_key("before").eqNullSafe(_aggregation_key("after"))
    row_images = [
        struct(col(side).alias("row"), lit(sign).alias("sign"))
        for side, sign in _SIGN_BY_SIDE.items()
    ]
    signed_rows = changes.select(
        key_changed.alias("moves"), inline(array(*row_images))
    ).filter(all_not_null("row"))
    is_after = col("sign") > 0
    key_changed = col("moves")
    return (
        signed_rows.withColumn("figure", _aggregation_key("row"))
        .groupBy("figure.month", "figure.use_case")
        .agg(
            count_if(is_after & key_changed).alias("sessions_added"),
            count_if(~is_after & key_changed).alias("sessions_removed"),
            count_if(is_after & ~key_changed).alias("sessions_revised"),
            F.sum(col("sign") * col("row.page_views")).alias("page_views_change"),
        )
    )


def with_running_balances(deltas: DataFrame) -> DataFrame:
    """Add running ``sessions`` and ``page_views`` totals to :func:`movements` output, as of each ``version``."""
    window = Window.partitionBy("month", "use_case").orderBy("version")
    net_changes = {
        "sessions": col("sessions_added") - col("sessions_removed"),
        "page_views": col("page_views_change"),
    }
    return deltas.withColumns(
        {name: F.sum(change).over(window) for name, change in net_changes.items()}
    )


def _aggregation_key(struct_col: str) -> Column:
    """Build a session's (month, use case) key. Every session has a timestamp, so a null row's key matches none."""
    return struct(
        date_format(f"{struct_col}.event_ts", "yyyy-MM").alias("month"),
        col(struct_col).use_case.alias("use_case"),
    )


def _symmetric_difference(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return the distinct rows that appear in exactly one of the two DataFrames."""
    unioned = left.withColumn("_side", lit(1)).unionByName(
        right.withColumn("_side", lit(2))
    )
    return (
        unioned.groupBy(left.columns)
        .agg(bit_or("_side").alias("_side"))
        .filter(col("_side") != 3)
        .drop("_side")
    )
