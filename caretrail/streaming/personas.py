"""Incrementally update each professional's persona."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from caretrail.functions.columns import all_not_null, sum_columns
from caretrail.functions.labels import is_bot
from caretrail.functions.simplex import persona_label
from caretrail.operators.catalog import SiteCatalog
from caretrail.operators.joins import join_salted
from caretrail.operators.personas import SHARE_COLUMNS, count_use_cases
from caretrail.operators.sessions import with_use_case
from caretrail.sources.partitioned import PartitionedTable, partition_by_hash
from caretrail.sources.scratch import short_lived_scratch
from caretrail.sources.versions import VersionedOutput
from caretrail.streaming.feeds import publish_batches
from caretrail.streaming.firsts import compute_first_row_changes

PERSONA_SCHEMA = "dg_id string, total_sessions bigint, pharma bigint, publications bigint, social bigint, persona string"
COUNT_COLUMNS = ["total_sessions", *SHARE_COLUMNS]


class PersonaStream:
    """Maintains each session's first page view and per-visitor session counts in tables that are committed atomically.

    A late-arriving page view can become the first of its session. The session is then retracted from its previous
    visitor and use case and attributed to the new ones, so a micro-batch never recounts unaffected sessions.
    """

    def __init__(self, visitors: DataFrame, catalog: SiteCatalog, output_dir: str):
        self.visitors = visitors
        self.catalog = catalog
        self.versions = VersionedOutput(
            visitors.sparkSession, output_dir, "persona_stream"
        )
        self._personas = PartitionedTable(
            self.versions,
            "personas",
            PERSONA_SCHEMA,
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
        bots = self.visitors.filter(is_bot()).select("dg_id")
        views = join_salted(
            events.filter(all_not_null("event_ts", "session_id")),
            bots,
            "dg_id",
            "anti",
            salt="event_id",
        )
        labelled_views = with_use_case(views, self.catalog).select(
            "session_id", "event_id", "dg_id", "use_case"
        )
        return [
            publish_batches(
                labelled_views,
                self.versions,
                self._update,
                every,
                state_partitions,
                has_state=False,
            )
        ]

    def read(self) -> DataFrame:
        """Return the current session counts and persona for visitors with a non-null persona."""
        return self._personas.read().filter(all_not_null("persona"))

    def _update(self, views: DataFrame, version_dir: str) -> None:
        with short_lived_scratch(views.sparkSession):
            session_deltas = compute_first_row_changes(
                views, ["session_id"], "event_id", self.versions, version_dir
            )
            count_deltas = count_use_cases(session_deltas, weight=col("weight")).select(
                "dg_id", *COUNT_COLUMNS
            )
            self._personas.merge(
                count_deltas.join(self.visitors, "dg_id", "semi"),
                _aggregate_personas,
                version_dir,
            )


def _aggregate_personas(counts: DataFrame) -> DataFrame:
    totals = counts.groupBy("dg_id").agg(*sum_columns(*COUNT_COLUMNS))
    return totals.withColumn(
        "persona", persona_label(*[col(name) for name in SHARE_COLUMNS])
    )
