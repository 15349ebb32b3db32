"""Incrementally update each professional's active days and frequency band."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_max, array_min, collect_set, size, to_date
from pyspark.sql.streaming import StreamingQuery

from caretrail.functions.columns import all_not_null
from caretrail.functions.labels import is_bot
from caretrail.operators import engagement, roster
from caretrail.sources.partitioned import PartitionedTable, partition_by_hash
from caretrail.sources.versions import VersionedOutput
from caretrail.streaming.feeds import publish_batches

ACTIVITY_SCHEMA = "dg_id string, first_date date, last_date date, active_days bigint"


class VisitFrequencyStream:
    """Tracks each visitor's active dates in Spark's state store and upserts the visitors that changed.

    State is bounded by one date per visitor per calendar day. Every rate depends on the latest date in the whole
    stream, so rates are computed on read to avoid rewriting all visitors after each micro-batch.
    """

    def __init__(self, visitors: DataFrame, output_dir: str):
        self.visitors = visitors
        self.versions = VersionedOutput(
            visitors.sparkSession, output_dir, "visit_frequency_stream"
        )
        self._activity = PartitionedTable(
            self.versions,
            "activity",
            ACTIVITY_SCHEMA,
            ["dg_id"],
            partition_by_hash("dg_id"),
        )

    def start(
        self,
        events: DataFrame,
        every: str | None = None,
        state_partitions: int | None = None,
    ) -> list[StreamingQuery]:
        """Start or resume the query."""
        timestamped_events = events.filter(all_not_null("event_ts"))
        dates = timestamped_events.groupBy("dg_id").agg(
            collect_set(to_date("event_ts")).alias("dates")
        )
        return [
            publish_batches(
                dates,
                self.versions,
                self._update,
                every,
                state_partitions,
                output_mode="update",
            )
        ]

    def read(self) -> DataFrame:
        """Return the current visit frequency of the cohort's active members."""
        cohort = roster.select_cohort(self.visitors).select("dg_id")
        return engagement.activity_rates(self._activity.read()).join(cohort, "dg_id")

    def _update(self, updates: DataFrame, version_dir: str) -> None:
        activity = updates.select(
            "dg_id",
            array_min("dates").alias("first_date"),
            array_max("dates").alias("last_date"),
            size("dates").cast("bigint").alias("active_days"),
        )
        self._activity.upsert(
            activity.join(self.visitors.filter(is_bot()), "dg_id", "anti"), version_dir
        )
