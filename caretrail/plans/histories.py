"""Jobs that build and query the history store, which holds the roster and the categorised page views.

If ``store_dir`` has no store, a job builds one from the data directory. Otherwise it reads only the store, and the
raw tables need not exist. Run ``store_visitor_histories`` to refresh the store.
"""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from caretrail.functions.columns import null_to_empty
from caretrail.functions.labels import PHARMA_CATEGORY
from caretrail.operators.catalog import categorize_events_single
from caretrail.operators.histories import VIEWS_PER_SLICE, HistoryStore
from caretrail.plans.dataset import Dataset
from caretrail.sources.scratch import create_scratch_dir
from caretrail.sources.versions import VersionedOutput

STORE_NAME = "histories"


def store_visitor_histories(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    n_buckets: int | None = None,
    views_per_slice: int = VIEWS_PER_SLICE,
) -> DataFrame:
    """Store the roster and all clean, categorised page views for drill-down, and count each visitor's page views.

    Page views are written to ``n_buckets`` files, by default one per shuffle partition.
    """
    data = Dataset(spark, data_dir)
    views = categorize_events_single(data.events, data.catalog).drop("entry_count")
    n_buckets = n_buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    with VersionedOutput(spark, store_dir, STORE_NAME).publish() as version_dir:
        store = HistoryStore(spark, version_dir)
        store.write(
            views,
            data.visitors,
            data.events.groupBy("dg_id").count(),
            n_buckets,
            views_per_slice,
        )
    return store.roster.select("visitor_id", "dg_id", "npi_number", "page_views")


def lookup_npi_histories(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    npis: Sequence[int] | None = None,
    lists_csv: str | None = None,
) -> DataFrame:
    """Return the time-ordered browsing history of each NPI in ``npis``, defaulting to all NPIs on a target list."""
    if npis is None:
        requested_npis = Dataset(spark, data_dir, lists_csv).target_lists
    else:
        requested_npis = spark.createDataFrame(
            pa.table({"npi_number": pa.array(npis, pa.int64())})
        )
    return _open_history_store(spark, data_dir, store_dir).npi_histories(requested_npis)


def category_audience(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    site_category: str = PHARMA_CATEGORY,
) -> DataFrame:
    """Count the professionals who visit one site category and their page views in it, per specialty."""
    store = _open_history_store(spark, data_dir, store_dir)
    in_category = col("site_category") == site_category
    visitors = store.roster.withColumn(
        "primary_specialty", null_to_empty("primary_specialty")
    )
    grouped_visitors = store.flag_has_event(visitors, in_category).groupBy(
        "primary_specialty"
    )
    visitor_counts = grouped_visitors.agg(
        count("*").alias("visitors"), F.sum("has_event").alias("active_visitors")
    )
    grouped_views = (
        store.visitor_events(visitors, ["primary_specialty"])
        .filter(in_category)
        .groupBy("primary_specialty")
    )
    view_counts = grouped_views.agg(
        count("*").alias("page_views"),
        F.sum("authorized").alias("authorized_page_views"),
    )
    return visitor_counts.join(view_counts, "primary_specialty", "left").fillna(0)


def _open_history_store(
    spark: SparkSession, data_dir: str, store_dir: str | None
) -> HistoryStore:
    store_dir = store_dir or create_scratch_dir(spark)
    versions = VersionedOutput(spark, store_dir, STORE_NAME)
    if not versions.published():
        store_visitor_histories(spark, data_dir, store_dir)
    return HistoryStore(spark, versions.latest())
