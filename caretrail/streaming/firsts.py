"""Track the first row per key in a stream with late and out-of-order data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit

from caretrail.operators.joins import bloom_prefilter
from caretrail.operators.ordering import first_per_key
from caretrail.sources.scratch import materialize
from caretrail.sources.tables import read_parquet, store_parquet
from caretrail.sources.versions import VersionedOutput

FIRST_ROWS_TABLE = "firsts"


def compute_first_row_changes(
    batch: DataFrame,
    keys: Sequence[str],
    order_by: str,
    versions: VersionedOutput,
    version_dir: str,
) -> DataFrame:
    """Return a micro-batch's changes to the first row (lowest ``order_by``) per key. Null is a regular key value.

    The batch's first rows are emitted with ``weight`` 1. If a key already has a first row, the later of the two is
    retracted with -1, so totals can be maintained by summing weights. The batch's first rows are written to
    ``version_dir``, the version being published, so they are committed atomically with the totals. First rows from
    earlier ``versions`` are Bloom-filtered during the scan, so few are shuffled unless their key is in the batch.
    """
    history_paths = versions.published(FIRST_ROWS_TABLE)
    if len(history_paths) < len(versions.published()):
        raise FileNotFoundError(
            f"A version of {versions.path} lacks its {FIRST_ROWS_TABLE}; replay the feed into a new folder."
        )
    incoming = store_parquet(
        first_per_key(batch, keys, [order_by]), f"{version_dir}/{FIRST_ROWS_TABLE}"
    )
    inserts = incoming.withColumn("weight", lit(1))
    if not history_paths:
        return inserts

    history = bloom_prefilter(
        read_parquet(batch.sparkSession, incoming.schema, *history_paths),
        incoming.select(*keys),
    )
    existing = materialize(first_per_key(history, keys, [order_by]))
    candidates = existing.unionByName(bloom_prefilter(incoming, existing.select(*keys)))
    last_rows = first_per_key(
        candidates, keys, [order_by], {"weight": 1 - count("*")}, reverse=True
    )
    return inserts.unionByName(last_rows.filter(col("weight") < 0))
