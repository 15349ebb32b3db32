"""Categorised page views bucketed by visitor, for drill-downs and roster joins without shuffling the page views.

Page views are bucketed and sorted by ``slice``, a salted key made of the visitor id and a slice number. Most visitors
have one slice; high-traffic visitors are split into enough slices to avoid bucket skew. Each roster row stores its
slice count, so a join on the visitor can be expressed as a join on ``slice``.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    ceil,
    col,
    concat_ws,
    explode,
    lit,
    pmod,
    sequence,
    transform,
    xxhash64,
    zeroifnull,
)

from caretrail.functions.columns import all_not_null
from caretrail.functions.labels import authorized_flag
from caretrail.operators.joins import broadcast_if_small, join_lookup
from caretrail.operators.ordering import with_row_id
from caretrail.operators.reshape import drill_down, union_batches
from caretrail.session import run_concurrently
from caretrail.sources.buckets import read_bucketed, write_bucketed
from caretrail.sources.schemas import HISTORY_PAGE_VIEWS, HISTORY_ROSTER
from caretrail.sources.scratch import materialize
from caretrail.sources.tables import read_parquet

VIEWS_PER_SLICE = 1_000_000

# Point lookups read whole row groups, so use much smaller row groups than a scan-only table would.
ROW_GROUP_BYTES = 8 << 20

# Maximum number of keys to push down as a scan filter. Larger key sets are filtered by the join alone.
MAX_PUSHDOWN_KEYS = 200

HISTORY_COLUMNS = [
    "event_id",
    "session_id",
    "event_ts",
    "url",
    "site_category",
    "disease_category",
    "pharma_firm",
]


class HistoryStore:
    """Parquet store for the ``roster``, sorted by NPI, and the bucketed ``page_views``. Both have Bloom filters."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder

    def write(
        self,
        views: DataFrame,
        visitors: DataFrame,
        view_counts: DataFrame,
        n_buckets: int,
        views_per_slice: int = VIEWS_PER_SLICE,
        row_group_bytes: int = ROW_GROUP_BYTES,
    ) -> None:
        """Write all ``visitors`` and ``views``. ``view_counts`` has the ``count`` per ``dg_id``, including null ids."""
        n_slices = ceil(col("count") / views_per_slice).alias("n_slices")
        slice_counts = materialize(
            view_counts.select("dg_id", col("count").alias("page_views"), n_slices)
        )
        roster = visitors.join(slice_counts, "dg_id", "left").fillna(
            0, ["page_views", "n_slices"]
        )
        sorted_roster = roster.repartitionByRange(
            "npi_number", "dg_id"
        ).sortWithinPartitions("npi_number", "dg_id")

        first_slice = _slice_key(lit(0)).alias("slice")
        hot_keys = slice_counts.filter(col("n_slices") > 1).select(
            first_slice, "n_slices"
        )
        salted_key = _slice_key(zeroifnull(pmod(xxhash64("event_id"), "n_slices")))
        salted_views = join_lookup(
            views.select(first_slice, "*"), hot_keys, "slice", "left"
        ).withColumn("slice", salted_key)

        def write_views() -> None:
            path = f"{self.folder}/page_views"
            sort_columns = ["event_ts", "event_id"]
            options = _parquet_lookup_options(row_group_bytes, "slice", "dg_id")
            write_bucketed(
                salted_views.drop("n_slices"),
                path,
                "slice",
                n_buckets,
                sort_columns,
                options,
            )

        def write_roster() -> None:
            options = _parquet_lookup_options(row_group_bytes, "npi_number", "dg_id")
            sorted_roster.write.options(**options).parquet(f"{self.folder}/roster")

        run_concurrently(self.spark, write_views, write_roster)

    @cached_property
    def roster(self) -> DataFrame:
        """All visitors, with the number of their stored ``page_views``."""
        return read_parquet(self.spark, HISTORY_ROSTER, f"{self.folder}/roster")

    @cached_property
    def page_views(self) -> DataFrame:
        """All page views, including those of visitors not in the roster. Filtering on ``dg_id`` prunes row groups."""
        return read_bucketed(
            self.spark, f"{self.folder}/page_views", HISTORY_PAGE_VIEWS, "slice"
        )

    def visitor_events(
        self, visitors: DataFrame, attributes: Sequence[str] = ()
    ) -> DataFrame:
        """Return the page views for the given :attr:`roster` rows, with their ``authorized`` flag and ``attributes``.

        For a small set of visitors, buckets and row groups are pruned. A large set is broadcast or shuffled to the buckets.
        """
        slices = _explode_slices(visitors).select(
            "slice", authorized_flag().alias("authorized"), *attributes
        )
        return (
            _prune_by_keys(self.page_views, slices, "slice")
            .join(broadcast_if_small(slices), "slice")
            .drop("slice")
        )

    def flag_has_event(self, visitors: DataFrame, condition: Column) -> DataFrame:
        """Add ``has_event`` to the given :attr:`roster` rows: 1 if any page view matches ``condition``, else 0."""
        active = _explode_slices(visitors).join(
            self.page_views.filter(condition).select("slice").distinct(),
            "slice",
            "semi",
        )
        flags = active.groupBy("dg_id").agg(lit(1).alias("has_event"))
        return visitors.join(flags, "dg_id", "left").select(
            *visitors.columns, zeroifnull("has_event").alias("has_event")
        )

    def npi_histories(self, requested_npis: DataFrame) -> DataFrame:
        """Return each distinct ``npi_number`` with its ``status`` and its roster rows' page views as numbered steps.

        Visitors who share an NPI form one history. A visitor without page views yields one ``inactive`` row, and an
        NPI missing from the roster yields one ``unknown`` row.
        """
        npis = materialize(
            requested_npis.filter(all_not_null("npi_number"))
            .select("npi_number")
            .distinct()
        )
        visitors = materialize(
            join_lookup(
                _prune_by_keys(self.roster, npis, "npi_number"),
                npis,
                "npi_number",
                "semi",
            )
        )
        visitor_columns = ["npi_number", "visitor_id", "dg_id", "authorized"]
        views = self.visitor_events(visitors, ["npi_number", "visitor_id"]).select(
            *visitor_columns, *HISTORY_COLUMNS
        )
        by_status = {
            "active": with_row_id(
                views,
                "step_no",
                ["event_ts", "event_id", "visitor_id"],
                ["npi_number"],
                start=1,
            ),
            "inactive": visitors.filter(col("page_views") == 0).withColumn(
                "authorized", authorized_flag()
            ),
            "unknown": join_lookup(
                npis, visitors.select("npi_number").distinct(), "npi_number", "anti"
            ),
        }
        histories = union_batches(
            *[df.withColumn("status", lit(status)) for status, df in by_status.items()]
        )
        return histories.select(
            "npi_number", "status", *visitor_columns[1:], "step_no", *HISTORY_COLUMNS
        )


def _parquet_lookup_options(row_group_bytes: int, *keys: str) -> dict[str, str]:
    """Build Parquet write options for point lookups on ``keys``.

    Dictionary encoding is disabled for the keys because Parquet omits the Bloom filter of a dictionary-encoded
    column, and the dictionary is more expensive to read.
    """
    options = {
        "parquet.block.size": str(row_group_bytes),
        "parquet.bloom.filter.adaptive.enabled": "true",
    }
    for key in keys:
        options |= {
            f"parquet.bloom.filter.enabled#{key}": "true",
            f"parquet.enable.dictionary#{key}": "false",
        }
    return options


def _slice_key(number: Column) -> Column:
    """Build a key that is unique per visitor and slice number. Only keys for a null id have no ``#``."""
    return concat_ws("#", "dg_id", number)


def _explode_slices(visitors: DataFrame) -> DataFrame:
    slice_numbers = sequence(lit(0), col("n_slices") - 1)
    return visitors.filter(col("n_slices") > 0).withColumn(
        "slice", explode(transform(slice_numbers, _slice_key))
    )


def _prune_by_keys(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Push down a small key set as a filter to prune buckets and row groups; otherwise return ``df`` unfiltered."""
    key_rows = keys_df.select(key).take(MAX_PUSHDOWN_KEYS + 1)
    return (
        drill_down(df, col(key).isin([value for (value,) in key_rows]))
        if len(key_rows) <= MAX_PUSHDOWN_KEYS
        else df
    )
