"""Streaming job entry points. The roster and catalog come from ``data_dir``; feeds are directories of Parquet files.

By default a job processes the files that have arrived since its last run and returns its table, which suits
scheduled runs. If ``every`` sets a trigger interval, such as ``"5 minutes"``, the job keeps running.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from caretrail.plans.dataset import Dataset
from caretrail.streaming.authorized_share import AuthorizedShareStream
from caretrail.streaming.categorization import CategorizedEventStream
from caretrail.streaming.feeds import await_all, read_feed
from caretrail.streaming.frequency import VisitFrequencyStream
from caretrail.streaming.personas import PersonaStream


def stream_categorize_events(
    spark: SparkSession,
    data_dir: str,
    events_dir: str,
    output_dir: str,
    every: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Clean and categorise page views as they arrive, quarantining those without a timestamp."""
    dataset = Dataset(spark, data_dir)
    stream = CategorizedEventStream(dataset.visitors, dataset.catalog, output_dir)
    await_all(
        stream.start(read_feed(spark, events_dir, "web_events", files_per_batch), every)
    )
    return stream.read()


def stream_visitor_personas(
    spark: SparkSession,
    data_dir: str,
    events_dir: str,
    output_dir: str,
    every: str | None = None,
    files_per_batch: int | None = None,
    state_partitions: int | None = None,
) -> DataFrame:
    """Update each professional's persona as page views arrive."""
    dataset = Dataset(spark, data_dir)
    stream = PersonaStream(dataset.visitors, dataset.catalog, output_dir)
    await_all(
        stream.start(
            read_feed(spark, events_dir, "web_events", files_per_batch),
            every,
            state_partitions,
        )
    )
    return stream.read()


def stream_visit_frequency(
    spark: SparkSession,
    data_dir: str,
    events_dir: str,
    output_dir: str,
    every: str | None = None,
    files_per_batch: int | None = None,
    state_partitions: int | None = None,
) -> DataFrame:
    """Update each professional's active days and frequency band as page views arrive."""
    stream = VisitFrequencyStream(Dataset(spark, data_dir).visitors, output_dir)
    await_all(
        stream.start(
            read_feed(spark, events_dir, "web_events", files_per_batch),
            every,
            state_partitions,
        )
    )
    return stream.read()


def stream_authorized_share_daily(
    spark: SparkSession,
    data_dir: str,
    events_dir: str,
    unknown_dir: str,
    output_dir: str,
    every: str | None = None,
    files_per_batch: int | None = None,
    state_partitions: int | None = None,
) -> DataFrame:
    """Incrementally update each pharma site's daily authenticated share from the identified and anonymous feeds."""
    dataset = Dataset(spark, data_dir)
    stream = AuthorizedShareStream(dataset.visitors, dataset.catalog, output_dir)
    events = read_feed(spark, events_dir, "web_events", files_per_batch)
    anonymous = read_feed(spark, unknown_dir, "unknown_traffic", files_per_batch)
    await_all(stream.start(events, anonymous, every, state_partitions))
    return stream.read()
