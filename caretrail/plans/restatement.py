"""Jobs that maintain the session history across incremental loads, roster and catalog updates, and rollbacks.

The jobs can run in any order. The stored sessions always match a full rebuild from all page views to date, using the
current roster and catalog. The base page views in the data directory must not change between runs.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, max_by, min_by, zeroifnull

from caretrail.functions.columns import all_not_null
from caretrail.operators import roster
from caretrail.operators.catalog import SiteCatalog
from caretrail.operators.joins import anti_join_keys, prefilter_by_keys
from caretrail.operators.reshape import union_batches
from caretrail.operators.restatement import (
    UNCHANGED,
    ReferenceData,
    find_affected_sessions,
    movements,
    diff_rows,
    with_running_balances,
)
from caretrail.operators.sessions import merge_sessions
from caretrail.plans.dataset import Dataset
from caretrail.session import run_concurrently
from caretrail.sources import deliveries
from caretrail.sources.event_log import EventLog
from caretrail.sources.inbox import Inbox
from caretrail.sources.partitioned import PartitionedTable, partition_by_month
from caretrail.sources.schemas import URL_CATEGORIES, WEB_EVENTS
from caretrail.sources.scratch import materialize, short_lived_scratch
from caretrail.sources.tables import read_parquet, store_parquet
from caretrail.sources.versions import VersionedOutput, version_number

KEY_COLUMNS = ["session_id"]
SESSIONS_SCHEMA = """session_id string, event_id bigint, dg_id string, event_ts timestamp_ntz, site_category string,
    site_sub_category string, disease_category string, disease string, pharma_firm string, use_case string,
    quarter string, page_views bigint"""
MOVEMENTS_SCHEMA = """version int, cause string, month string, use_case string, sessions_added bigint,
    sessions_removed bigint, sessions_revised bigint, page_views_change bigint"""

FIRST = "first"
DELIVERY = "delivery"
ADOPTION = "adoption"
REVERSAL = "reversal"


class SessionHistory:
    """Versioned sessions built from base and incrementally loaded page views, stored with their roster and catalog.

    Each reference data update, rollback or batch of delivered files creates one version. Its new inputs, ``changes``
    for auditing and affected monthly partitions are committed atomically, so an interruption leaves no partial version.

    Sessions started by unlisted visitors are kept in a separate ``withheld`` table, so that a later page view cannot
    recreate one under a different visitor.
    """

    def __init__(self, data: Dataset, output_dir: str | None):
        self.data, self.spark = data, data.spark
        self.versions = VersionedOutput(data.spark, output_dir, "session_history")
        self.log = EventLog(self.versions)
        self.table, self.withheld = self._tables = [
            PartitionedTable(
                self.versions,
                name,
                SESSIONS_SCHEMA,
                KEY_COLUMNS,
                partition_by_month("event_ts"),
            )
            for name in ("sessions", "withheld")
        ]

    def begin(self) -> None:
        """Run the initial load with the data directory's roster and catalog, unless a version is already published."""
        if self.versions.published():
            return
        reference = ReferenceData(self.data.visitors, self.data.catalog)
        next_id_df = self.data.raw_events.agg(
            zeroifnull(F.max("event_id") + 1).alias("next_event_id")
        )
        with self.versions.publish(FIRST) as folder, short_lived_scratch(self.spark):
            listed, withheld = reference.by_standing(
                materialize(reference.sessions(self.data.raw_events))
            )
            run_concurrently(
                self.spark,
                partial(self.table.create, listed, folder, rebalance=False),
                partial(self.withheld.create, withheld, folder),
                partial(
                    _write_movements,
                    diff_rows(listed.limit(0), listed, KEY_COLUMNS),
                    FIRST,
                    folder,
                ),
                partial(store_parquet, reference.visitors, f"{folder}/roster"),
                partial(store_parquet, reference.catalog.rows, f"{folder}/catalog"),
                partial(store_parquet, next_id_df, f"{folder}/history_end"),
            )

    def basis(self, as_of: int | None = None) -> ReferenceData:
        """Return the roster and catalog in effect at version ``as_of``, defaulting to the latest."""
        visitors = self.spark.read.parquet(self.versions.published("roster", as_of)[-1])
        sites = read_parquet(
            self.spark, URL_CATEGORIES, self.versions.published("catalog", as_of)[-1]
        )
        return ReferenceData(visitors, SiteCatalog(sites, self.data.hcp_brands))

    def page_views(self) -> DataFrame:
        """Union the base page views with the delivered ones, whose event IDs continue after the base IDs."""
        return self.data.raw_events.unionByName(self._numbered(self.log.events()))

    def changes_since(self, version: int) -> DataFrame:
        """Diff the current sessions against ``version``, reading only the monthly partitions rewritten since."""
        return diff_rows(*self.table.rewritten_since(version), KEY_COLUMNS)

    def recorded_changes_since(self, version: int) -> DataFrame:
        """Compute :meth:`changes_since` from the ``changes`` of later versions, without reading table partitions."""
        paths = [
            path
            for path in self.versions.published("changes")
            if version_number(path) > version
        ]
        if not paths:
            return self.changes_since(version)
        changesets = [
            self.spark.read.parquet(path).withColumn("step", lit(step))
            for step, path in enumerate(paths)
        ]
        agg_exprs = [
            min_by("before", "step").alias("before"),
            max_by("after", "step").alias("after"),
        ]
        net_changes = materialize(
            union_batches(*changesets).groupBy(KEY_COLUMNS).agg(*agg_exprs)
        )
        return diff_rows(*_split_before_after(net_changes), KEY_COLUMNS)

    def deliver(
        self,
        inbox_dir: str,
        files_per_batch: int | None = None,
        multi_line: bool = True,
    ) -> None:
        """Ingest new page-view files and merge them into the sessions without rereading earlier page views.

        Each batch scans the stored sessions and rewrites the affected partitions, so the default is a single batch.
        """
        reference = self.basis()

        def merge_batch(delivered: DataFrame, folder: str) -> None:
            with short_lived_scratch(self.spark):
                partial_sessions = materialize(
                    reference.sessions(self._numbered(delivered))
                )
                existing = [
                    materialize(df)
                    for df in self._stored(partial_sessions.select(KEY_COLUMNS))
                ]
                self._replace(
                    existing,
                    merge_sessions(union_batches(partial_sessions, *existing)),
                    reference,
                    DELIVERY,
                    folder,
                )

        self.log.load(inbox_dir, files_per_batch, multi_line, then=merge_batch)

    def adopt(
        self,
        roster_updates: DataFrame | None = None,
        catalog_rows: DataFrame | None = None,
    ) -> DataFrame:
        """Merge updates into the roster, replace the catalog, or both, and return the session changes."""
        visitors = None
        with self.versions.publish() as folder:
            if roster_updates is not None:
                deliveries.rejected(roster_updates).write.parquet(
                    f"{folder}/roster_quarantine"
                )
                visitors = roster.merge_roster(
                    self.basis().visitors, deliveries.accepted(roster_updates)
                )
            return self._restate(visitors, catalog_rows, ADOPTION, folder)

    def revert(self, version: int) -> DataFrame:
        """Roll back the roster and catalog to ``version`` and return the session changes."""
        reference = self.basis(version)
        with self.versions.publish(REVERSAL) as folder:
            return self._restate(
                reference.visitors, reference.catalog.rows, REVERSAL, folder
            )

    @cached_property
    def _next_event_id(self) -> int:
        return (
            self.versions.read_all("history_end", "next_event_id bigint")
            .first()
            .next_event_id
        )

    def _numbered(self, delivered: DataFrame) -> DataFrame:
        return delivered.withColumn(
            "event_id", col("row_id") + self._next_event_id
        ).select(WEB_EVENTS.names)

    def _stored(self, keys: DataFrame) -> list[DataFrame]:
        """Prefilter both session tables by ``keys``. Any false positives are found unchanged by the later diff."""
        return [prefilter_by_keys(table.read(), keys) for table in self._tables]

    def _restate(
        self,
        visitors: DataFrame | None,
        sites: DataFrame | None,
        cause: str,
        folder: str,
    ) -> DataFrame:
        """Rebuild affected sessions, applying the same prefilter to page views and stored sessions before shuffling."""
        old_reference = new_reference = self.basis()
        if visitors is not None:
            new_reference = new_reference._replace(
                visitors=store_parquet(visitors, f"{folder}/roster")
            )
        if sites is not None:
            sites = store_parquet(
                sites.select(URL_CATEGORIES.names), f"{folder}/catalog"
            )
            new_reference = new_reference._replace(
                catalog=SiteCatalog(sites, self.data.hcp_brands)
            )
        with short_lived_scratch(self.spark):
            page_views = self.page_views()
            affected_keys = materialize(
                find_affected_sessions(page_views, old_reference, new_reference)
            )
            rebuilt = new_reference.sessions(
                prefilter_by_keys(page_views, affected_keys)
            )
            return self._replace(
                self._stored(affected_keys), rebuilt, new_reference, cause, folder
            )

    def _replace(
        self,
        existing: Sequence[DataFrame],
        new: DataFrame,
        reference: ReferenceData,
        cause: str,
        folder: str,
    ) -> DataFrame:
        """Replace ``existing`` rows in both tables with ``new`` sessions and return the changes for listed visitors."""
        listed_changes, withheld_changes = (
            diff_rows(*pair, KEY_COLUMNS)
            for pair in zip(existing, reference.by_standing(materialize(new)))
        )
        listed_changes = store_parquet(listed_changes, f"{folder}/changes")
        withheld_changes = materialize(withheld_changes)
        run_concurrently(
            self.spark,
            partial(_apply_changes, listed_changes, self.table, folder),
            partial(_apply_changes, withheld_changes, self.withheld, folder),
            partial(_write_movements, listed_changes, cause, folder),
        )
        return listed_changes


def restate_stored_sessions(
    spark: SparkSession,
    data_dir: str,
    roster_inbox: str | None = None,
    output_dir: str | None = None,
    adopt_catalog: bool = True,
) -> DataFrame:
    """Restate the stored sessions for a new roster and catalog, and report inserts, deletes and updates.

    Archives in ``roster_inbox``, if given, are merged into the roster, and ``adopt_catalog`` applies the data
    directory's catalog delivery. Updates from earlier runs persist, so applying the two together, in either order or
    repeatedly gives the same result. Incrementally loaded page views are restated along with the base page views.

    Returns one row per session stored before or after this run, with its new values (or its last values if it was
    deleted), ``old_use_case`` and ``change_type``.
    """
    data = Dataset(spark, data_dir)
    history = SessionHistory(data, output_dir)
    _, updates, catalog_rows = run_concurrently(
        spark,
        history.begin,
        lambda: (
            deliveries.roster_updates(Inbox(spark, roster_inbox, skip_damaged=True))
            if roster_inbox
            else None
        ),
        lambda: data.next_catalog_rows if adopt_catalog else None,
    )
    return _build_change_report(history, history.adopt(updates, catalog_rows))


def extend_session_history(
    spark: SparkSession,
    data_dir: str,
    events_inbox: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    multi_line: bool = True,
) -> DataFrame:
    """Merge newly delivered page-view files into the stored sessions, using the current roster and catalog.

    Each file is ingested exactly once, and invalid records are quarantined. Bot page views are retained so they can be
    restored if a later roster clears the bot flag. The output schema matches ``restate_stored_sessions``.
    """
    history = SessionHistory(Dataset(spark, data_dir), output_dir)
    history.begin()
    start_version = version_number(history.versions.latest())
    history.deliver(events_inbox, files_per_batch, multi_line)
    return _build_change_report(
        history, materialize(history.recorded_changes_since(start_version))
    )


def revert_session_history(
    spark: SparkSession, data_dir: str, output_dir: str, version: int
) -> DataFrame:
    """Roll back all roster and catalog updates after a version, keeping the page views delivered since.

    The rollback creates a new version, so it can also be reverted. Remove any faulty archive from its inbox, or the
    next roster update will reapply it. The output schema matches ``restate_stored_sessions``.
    """
    history = SessionHistory(Dataset(spark, data_dir), output_dir)
    return _build_change_report(history, history.revert(version))


def session_history_movements(spark: SparkSession, history_dir: str) -> DataFrame:
    """Return an audit trail of session and page-view counts by month and use case.

    ``history_dir`` is the ``output_dir`` of the other jobs. There is one row per ``version`` and affected month and
    use case, with its ``cause``, the sessions added, removed and revised, and the running totals. Each version
    records its own movements, so the sessions table is not read.
    """
    return with_running_balances(
        VersionedOutput(spark, history_dir, "session_history").read_all(
            "movements", MOVEMENTS_SCHEMA
        )
    )


def _split_before_after(changes: DataFrame) -> list[DataFrame]:
    return [
        changes.filter(all_not_null(side)).select(f"{side}.*")
        for side in ("before", "after")
    ]


def _apply_changes(changes: DataFrame, table: PartitionedTable, folder: str) -> None:
    before, after = _split_before_after(changes)
    table.apply(after, folder, removed=before)


def _write_movements(changes: DataFrame, cause: str, folder: str) -> None:
    audit_columns = {"version": lit(version_number(folder)), "cause": lit(cause)}
    movements(changes).withColumns(audit_columns).write.parquet(f"{folder}/movements")


def _build_change_report(history: SessionHistory, changes: DataFrame) -> DataFrame:
    latest = changes.withColumn("latest", coalesce("after", "before"))
    changed = latest.select(
        "latest.*", col("before.use_case").alias("old_use_case"), "change_type"
    )
    unchanged = anti_join_keys(history.table.read(), changes.select(KEY_COLUMNS))
    return changed.unionByName(
        unchanged.withColumns(
            {"old_use_case": col("use_case"), "change_type": lit(UNCHANGED)}
        )
    )
