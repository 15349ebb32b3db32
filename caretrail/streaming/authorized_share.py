"""Incrementally update each pharma site's daily authenticated share from the identified and anonymous feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, to_date
from pyspark.sql.streaming import StreamingQuery

from caretrail.functions.columns import all_not_null, sum_columns
from caretrail.operators import roster, traffic
from caretrail.operators.catalog import SiteCatalog
from caretrail.operators.reshape import union_batches
from caretrail.sources.partitioned import PartitionedTable, partition_by_month
from caretrail.sources.scratch import materialize, short_lived_scratch
from caretrail.sources.versions import VersionedOutput
from caretrail.streaming.feeds import publish_batches
from caretrail.streaming.firsts import compute_first_row_changes

VISIT_KEYS = ["dg_id", "session_id", "entry_id"]
ANONYMOUS_TRAFFIC_COLUMNS = ["traffic_date", "site_domain", "sessions"]
SITE_DAY_SCHEMA = """url_category_id bigint, dt date, authorized_visits bigint, identified_visits bigint,
    unk_sessions bigint, total_visits bigint, pct_authorized double"""
SITE_DAY_KEYS = ["url_category_id", "dt"]
COUNT_COLUMNS = ["authorized_visits", "identified_visits", "unk_sessions"]


class AuthorizedShareStream:
    """Maintains each visit's first page view and each site-day's counts in tables that are committed atomically.

    Both feeds run in one query, so they share a checkpoint and never write concurrently. A late-arriving page
    view can move a visit to another day. Anonymous counts are stored on arrival but filtered out on read
    until their site-day has an identified visit.
    """

    def __init__(self, visitors: DataFrame, catalog: SiteCatalog, output_dir: str):
        self.visitors = visitors
        self.catalog = catalog
        self.versions = VersionedOutput(
            visitors.sparkSession, output_dir, "authorized_share_stream"
        )
        self._site_days = PartitionedTable(
            self.versions,
            "site_days",
            SITE_DAY_SCHEMA,
            SITE_DAY_KEYS,
            partition_by_month("dt"),
        )

    def start(
        self,
        events: DataFrame,
        anonymous: DataFrame,
        every: str | None = None,
        state_partitions: int | None = None,
    ) -> list[StreamingQuery]:
        """Start or resume the query."""
        views = self.catalog.match_pharma(
            events.filter(all_not_null("event_ts", "dg_id"))
        )
        dated_views = views.select(
            *VISIT_KEYS, "event_id", to_date("event_ts").alias("dt")
        )
        feeds = union_batches(dated_views, anonymous.select(ANONYMOUS_TRAFFIC_COLUMNS))
        return [
            publish_batches(
                feeds,
                self.versions,
                self._update,
                every,
                state_partitions,
                has_state=False,
            )
        ]

    def read(self) -> DataFrame:
        """Return the current metrics for site-days with at least one identified visit."""
        return self._site_days.read().filter(col("identified_visits") > 0)

    def _update(self, batch: DataFrame, version_dir: str) -> None:
        """Merge a micro-batch, materializing it to read the feeds once and pre-aggregating to avoid visitor skew."""
        with short_lived_scratch(batch.sparkSession):
            feeds = materialize(batch)
            views = feeds.filter(all_not_null("entry_id")).drop(
                *ANONYMOUS_TRAFFIC_COLUMNS
            )
            anonymous = feeds.filter(isnull("entry_id"))
            visit_deltas = compute_first_row_changes(
                views, VISIT_KEYS, "event_id", self.versions, version_dir
            )
            grouped = union_batches(visit_deltas, anonymous).groupBy(
                "dg_id", "entry_id", "dt", "traffic_date", "site_domain"
            )
            totals = materialize(grouped.agg(*sum_columns("weight", "sessions")))
            counts = union_batches(self._identified(totals), self._anonymous(totals))
            self._site_days.merge(
                counts.select(*SITE_DAY_KEYS, *COUNT_COLUMNS),
                _aggregate_site_day_counts,
                version_dir,
            )

    def _identified(self, totals: DataFrame) -> DataFrame:
        visit_deltas = roster.drop_bot_events(
            totals.filter(all_not_null("entry_id")), self.visitors
        )
        roster_deltas = roster.visitor_events(visit_deltas, self.visitors)
        return traffic.count_visits(
            roster_deltas, self.catalog, "dt", weight=col("weight")
        )

    def _anonymous(self, totals: DataFrame) -> DataFrame:
        sites = self.catalog.per_listing(
            self.catalog.pharma_routes.select("entry_id").distinct()
        )
        anonymous = traffic.unknown_sessions_daily(
            totals.filter(all_not_null("site_domain")), self.catalog.hcp_brands
        )
        return anonymous.join(sites.select("url_category_id", "root"), "root")


def _aggregate_site_day_counts(counts: DataFrame) -> DataFrame:
    return traffic.with_total_visits(
        counts.groupBy(SITE_DAY_KEYS).agg(*sum_columns(*COUNT_COLUMNS))
    )
