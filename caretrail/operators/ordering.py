"""First row per key, top-k, sampling, row numbering and running totals, without moving a whole group to one task."""

from __future__ import annotations

import json
import random
from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    call_function,
    col,
    desc,
    explode,
    from_json,
    get,
    lit,
    monotonically_increasing_id,
    sequence,
    shiftrightunsigned,
    spark_partition_id,
    struct,
    xxhash64,
    zeroifnull,
)

from caretrail.operators.joins import can_broadcast, join_lookup
from caretrail.sources.scratch import materialize


def first_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    aggs: Mapping[str, Column] | None = None,
    reverse: bool = False,
) -> DataFrame:
    """Return the first row for each key by ``order_by``, or the last row if ``reverse`` is set.

    ``aggs`` adds or replaces columns with aggregates over all rows of the key. Uses an aggregation rather
    than a window, so each task reduces a hot key to one row before the shuffle.
    """
    aggs = aggs or {}
    struct_fields = [
        *order_by,
        *(name for name in df.columns if name not in (*keys, *order_by, *aggs)),
    ]
    first_row = (F.max if reverse else F.min)(struct(*struct_fields))
    aggregated = df.groupBy(*keys).agg(
        first_row.alias("_first"), *[agg.alias(name) for name, agg in aggs.items()]
    )
    output_columns = dict.fromkeys([*df.columns, *aggs])
    return aggregated.select(
        [
            col("_first")[name].alias(name) if name in struct_fields else name
            for name in output_columns
        ]
    )


def top_k(
    df: DataFrame, measure: str, by: str, k: int = 10, within: Sequence[str] = ()
) -> DataFrame:
    """Return each group's top ``k`` rows by ``measure``, with their rank as ``place``; ties go to the lowest ``by``."""
    return _first_k_per_group(df, k, [desc(measure)], by, within).select(
        *within, col("_place").alias("place"), by, measure
    )


def sample_rows(
    df: DataFrame, n: int, key: str, seed: int | str = 0, within: Sequence[str] = ()
) -> DataFrame:
    """Sample exactly ``n`` rows per group without replacement, or all rows if there are fewer.

    Rows are ranked by a hash of the seed and their unique ``key``, so the sample is deterministic
    regardless of row order, partitioning or task retries.
    """
    row_hash = shiftrightunsigned(xxhash64(lit(seed), key), 1)
    if within:
        return _first_k_per_group(df, n, [row_hash], key, within).drop("_place")
    return _prefilter_lowest_hashes(df, row_hash, n).orderBy(row_hash, key).limit(n)


def sample_by_weight(
    df: DataFrame, n: int, weight: str, key: str, seed: int | str = 0
) -> DataFrame:
    """Sample ``n`` units (all if there are fewer) and return their rows, where each row represents ``weight`` units.

    Units are sampled uniformly without replacement, so higher weights are more likely and several units may map to
    one row. Rows are never exploded into units: each covers an interval of the cumulative weight, ordered by its
    unique ``key``, and positions are sampled from the total. The result depends only on the seed and the weights.
    """
    intervals = with_running_total(df.filter(col(weight) > 0), "_start", weight, [key])
    total_weight = intervals.agg(F.sum(weight)).first()[0] or 0
    positions = pa.array(
        random.Random(seed).sample(range(total_weight), min(n, total_weight)),
        pa.int64(),
    )

    def to_bin(position: Column) -> Column:
        return call_function("div", position, lit(1 + total_weight // max(n, 1)))

    interval_start = col("_start")
    interval_end = col("_start") + col(weight) - 1
    binned = intervals.withColumn(
        "_stretch", explode(sequence(to_bin(interval_start), to_bin(interval_end)))
    )
    sampled_units = df.sparkSession.createDataFrame(pa.table({"_unit": positions}))
    candidates = join_lookup(
        binned,
        sampled_units.withColumn("_stretch", to_bin(col("_unit"))),
        "_stretch",
        "inner",
    )
    return (
        candidates.filter(col("_unit").between(interval_start, interval_end))
        .select(df.columns)
        .distinct()
    )


def with_row_id(
    df: DataFrame,
    output_col: str,
    order_by: Sequence[Column | str],
    within: Sequence[str] = (),
    start: Column | int = 0,
) -> DataFrame:
    """Add consecutive row numbers within each group, in the given order.

    Rows are range-partitioned, so a group may span partitions, and numbers are offset by the row counts of
    preceding partitions. The partitions are materialized first, so counting and numbering see the same
    boundaries even if an executor is lost in between.
    """
    sort_columns = [*within, *order_by]
    partitioned = df.repartitionByRange(*sort_columns).sortWithinPartitions(
        *sort_columns
    )
    partitioned = materialize(
        partitioned.withColumns(
            {"_range": spark_partition_id(), "_at": monotonically_increasing_id()}
        )
    )
    sizes = partitioned.groupBy("_range", *within).agg(
        F.count("*").alias("_size"), F.min("_at").alias("_from")
    )
    row_number = col("_at") + col("_shift") + start
    return _with_range_offset(partitioned, sizes, within).select(
        *df.columns, row_number.alias(output_col)
    )


def with_running_total(
    df: DataFrame,
    output_col: str,
    value_col: str,
    order_by: Sequence[Column | str],
    within: Sequence[str] = (),
) -> DataFrame:
    """Add each group's exclusive running total of integer ``value_col``, range-partitioned like :func:`with_row_id`."""
    partitioned = materialize(
        df.repartitionByRange(*within, *order_by).withColumn(
            "_range", spark_partition_id()
        )
    )
    sizes = partitioned.groupBy("_range", *within).agg(
        zeroifnull(F.sum(value_col)).alias("_size"), lit(0).alias("_from")
    )
    running_window = (
        Window.partitionBy("_range", *within)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_total = (
        col("_shift") + F.sum(value_col).over(running_window) - col(value_col)
    )
    return _with_range_offset(partitioned, sizes, within).select(
        *df.columns, running_total.alias(output_col)
    )


def _first_k_per_group(
    df: DataFrame, k: int, order_by: Sequence[Column], key: str, within: Sequence[str]
) -> DataFrame:
    """Return the first ``k`` rows of each group, with their rank as ``_place``.

    For a small ``k``, Spark applies a window group limit in each task before ranking. Above that threshold it
    would shuffle each whole group to one task, so :func:`with_row_id` is used instead.
    """
    if k <= int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        ranked = df.withColumn(
            "_place",
            F.row_number().over(Window.partitionBy(*within).orderBy(*order_by, key)),
        )
    else:
        ranked = with_row_id(df, "_place", [*order_by, key], within, start=1)
    return ranked.filter(col("_place") <= k).withColumn(
        "_place", col("_place").cast("int")
    )


def _prefilter_lowest_hashes(df: DataFrame, row_hash: Column, n: int) -> DataFrame:
    """Keep at least the ``n`` rows with the lowest hashes, and at most about twice that many.

    The cutoff comes from a histogram of hash bit lengths, which has at most 63 bins.
    """
    bit_length = F.length(F.bin(row_hash))
    cumulative_count = 0
    for length, count in sorted(df.groupBy(bit_length).count().collect()):
        cumulative_count += count
        if cumulative_count >= n:
            return df.filter(row_hash <= 2**length - 1)
    return df


def _with_range_offset(
    partitioned: DataFrame, sizes: DataFrame, within: Sequence[str]
) -> DataFrame:
    """Add ``_shift``, the offset from a partition-local position (starting at ``_from``) to a group-wide position.

    ``sizes`` has one row per partition and group, so without groups it is small enough to collect on the driver.
    """
    if not within:
        size_rows = sorted(sizes.collect())
        offsets = [0] * (size_rows[-1]._range + 1 if size_rows else 0)
        preceding_total = 0
        for partition_id, size, first_position in size_rows:
            offsets[partition_id] = preceding_total - first_position
            preceding_total += size
        return partitioned.withColumn(
            "_shift",
            get(from_json(lit(json.dumps(offsets)), "array<bigint>"), "_range"),
        )

    preceding_total = F.sum("_size").over(
        Window.partitionBy(*within).orderBy("_range")
    ) - col("_size")
    join_key = struct("_range", *within).alias("_piece")
    offsets = sizes.select(join_key, (preceding_total - col("_from")).alias("_shift"))
    return partitioned.select("*", join_key).join(
        broadcast(offsets) if can_broadcast(sizes) else offsets, "_piece"
    )
