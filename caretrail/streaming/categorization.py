"""Clean and categorise page views as they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from caretrail.operators import roster
from caretrail.operators.catalog import VIEW_COLUMNS, SiteCatalog, categorize_events
from caretrail.sources.schemas import WEB_EVENTS
from caretrail.sources.tables import read_parquet
from caretrail.streaming.feeds import trigger

CATEGORIZED_EVENTS_SCHEMA = """event_id bigint, dg_id string, session_id string, event_ts timestamp_ntz, url string,
    url_category_id bigint, category_url string, site_category string, site_sub_category string,
    disease_category string, disease string, pharma_firm string"""


class CategorizedEventStream:
    """Appends to a table of categorised page views. Spark's file sink commits each micro-batch exactly once."""

    def __init__(self, visitors: DataFrame, catalog: SiteCatalog, output_dir: str):
        self.visitors = visitors
        self.catalog = catalog
        self.path = f"{output_dir}/categorized_event_stream"

    def start(
        self, events: DataFrame, every: str | None = None
    ) -> list[StreamingQuery]:
        """Start or resume two queries: one writes the table, and one quarantines rows without a timestamp."""
        return [
            stream.writeStream.format("parquet")
            .option("checkpointLocation", f"{self.path}/checkpoint/{name}")
            .trigger(**trigger(every))
            .start(f"{self.path}/{name}")
            for name, stream in self._outputs(events).items()
        ]

    def read(self) -> DataFrame:
        """Return the page views categorised so far."""
        return read_parquet(
            self.visitors.sparkSession, CATEGORIZED_EVENTS_SCHEMA, f"{self.path}/rows"
        )

    def quarantine(self) -> DataFrame:
        """Return the page views quarantined for a missing timestamp."""
        return read_parquet(
            self.visitors.sparkSession, WEB_EVENTS, f"{self.path}/quarantine"
        )

    def _outputs(self, events: DataFrame) -> dict[str, DataFrame]:
        return {
            "rows": categorize_events(
                roster.clean_events(events.select(VIEW_COLUMNS), self.visitors),
                self.catalog,
            ),
            "quarantine": roster.untimed_events(events, self.visitors),
        }
