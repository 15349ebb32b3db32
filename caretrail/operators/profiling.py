"""Generic data profiling: value counts, completeness, histograms, quantiles and frequent items."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    call_function,
    ceil,
    col,
    date_add,
    explode,
    floor,
    inline,
    least,
    lit,
    percentile_approx,
    pmod,
    sequence,
    spark_partition_id,
    sqrt,
    struct,
    to_date,
    try_divide,
    when,
)

from caretrail.functions.columns import all_not_null
from caretrail.operators.ordering import with_running_total
from caretrail.operators.reshape import stack
from caretrail.sources.scratch import materialize

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}
SKETCH_MERGE_BUCKETS = 512


def value_counts(df: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Count each non-null value of several columns in one pass. ``columns`` maps labels to column names."""
    values = {label: col(name).cast("string") for label, name in columns.items()}
    unpivoted = df.select(stack("source_column", "cell_value", values)).filter(
        all_not_null("cell_value")
    )
    return unpivoted.groupBy("source_column", "cell_value").agg(
        F.count("*").alias("row_count")
    )


def completeness(df: DataFrame, by: str, columns: Sequence[str]) -> DataFrame:
    """Return the ``row_count`` and each column's non-null count and fill rate per non-null value of ``by``."""
    count_aliases = {name: f"filled_{name}" for name in columns}
    counts = (
        df.filter(all_not_null(by))
        .groupBy(by)
        .agg(
            F.count("*").alias("row_count"),
            *[F.count(name).alias(alias) for name, alias in count_aliases.items()],
        )
        .select(by, "row_count", stack("column_name", "filled", count_aliases))
    )
    fill_rate = try_divide("filled", "row_count").alias("pct_filled")
    return counts.select(by, "column_name", "row_count", "filled", fill_rate)


def histogram(df: DataFrame) -> DataFrame:
    """Compute a histogram of ``value`` per ``series``, with ``bins`` equal-width bins from minimum to maximum.

    The last bin includes its upper edge and empty bins are kept. A constant series is centred in a range of width 1.
    """
    value = col("value")
    low = col("low")
    high = col("high")
    bins = col("bins")
    frequencies = (
        df.filter(all_not_null("value"))
        .groupBy("series", "bins", value.cast("double").alias("value"))
        .count()
    )
    frequencies = materialize(frequencies)
    padding = when(F.min(value) == F.max(value), 0.5).otherwise(0.0)
    ranges = frequencies.groupBy("series", "bins").agg(
        (F.min(value) - padding).alias("low"), (F.max(value) + padding).alias("high")
    )
    bin_no = least(floor((value - low) * bins / (high - low)), bins - 1).cast("int")
    binned = (
        frequencies.join(ranges, ["series", "bins"])
        .withColumn("bin_no", bin_no)
        .drop("value")
    )
    empty_bins = ranges.withColumn(
        "bin_no", explode(sequence(lit(0), bins - 1))
    ).withColumn("count", lit(0))
    counts = (
        binned.unionByName(empty_bins)
        .groupBy(*ranges.columns, "bin_no")
        .agg(F.sum("count").alias("row_count"))
    )
    width = (high - low) / bins
    bin_low = low + col("bin_no") * width
    return counts.select(
        "series",
        "bin_no",
        bin_low.alias("bin_low"),
        (bin_low + width).alias("bin_high"),
        "row_count",
    )


def describe_column(df: DataFrame, column: str, by: Sequence[str] = ()) -> DataFrame:
    """Compute count, mean, sample standard deviation, min, max and exact interpolated quartiles per group.

    Quartiles come from the cumulative counts of distinct values, so no task has to hold an entire group.
    """
    value = col(column)
    count = col("count")
    preceding_count = col("before")
    frequencies = (
        df.filter(all_not_null(column))
        .groupBy(struct(lit(0), *by).alias("group"), column)
        .count()
    )
    frequencies = with_running_total(
        frequencies, "before", "count", [column], within=["group"]
    )
    totals = frequencies.groupBy("group").agg(
        F.sum(count).alias("row_count"),
        try_divide(F.sum(value * count), F.sum(count)).alias("mean"),
    )

    def value_at(position: Column) -> Column:
        return F.max(when(preceding_count <= position, value))

    def quantile(fraction: float) -> Column:
        position = (col("row_count") - 1) * fraction
        lower = value_at(floor(position))
        upper = value_at(ceil(position))
        return lower + (upper - lower) * (position - floor(position))

    sum_squared_deviations = F.sum(count * (value - col("mean")) ** 2)
    stats = (
        frequencies.join(totals, "group")
        .groupBy(totals.columns)
        .agg(
            sqrt(try_divide(sum_squared_deviations, col("row_count") - 1)).alias("std"),
            F.min(value).alias("minimum"),
            *[quantile(fraction).alias(name) for name, fraction in QUARTILES.items()],
            F.max(value).alias("maximum"),
        )
    )
    return stats.select(
        *[col("group")[name].alias(name) for name in by], *stats.columns[1:]
    )


def approx_quantiles(
    df: DataFrame,
    column: str,
    by: Sequence[str],
    percentiles: Sequence[int],
    rank_error: float = 0.001,
) -> DataFrame:
    """Estimate percentiles per group. Each ``estimate`` is an observed value whose rank is within ``rank_error``."""
    fractions = [percentile / 100 for percentile in percentiles]
    aggregated = (
        df.filter(all_not_null(column))
        .groupBy(*by)
        .agg(
            F.count("*").alias("row_count"),
            percentile_approx(column, fractions, math.ceil(1 / rank_error)).alias(
                "estimate"
            ),
        )
        .withColumn("percentile", lit(list(percentiles)))
    )
    estimates = aggregated.select(
        *by, "row_count", inline(arrays_zip("percentile", "estimate"))
    )
    return estimates.select(*by, "percentile", "row_count", "estimate")


def frequent_values(df: DataFrame, column: str, min_share: float = 0.001) -> DataFrame:
    """Find values that occur in at least ``min_share`` of non-null rows, in one pass that shuffles only sketches.

    There are no false negatives, no value below ``min_share / 2`` is returned, and the error in ``approx_count``
    is at most ``total_count * min_share / 4``. A frequent-items sketch with ``m`` counters has an error bound of
    ``3.5 / m`` times the row count. Sketches are merged in two stages so that no single task receives them all.
    """
    num_counters = math.ceil(3.5 / (min_share / 4))
    merge_bucket = pmod(spark_partition_id(), lit(SKETCH_MERGE_BUCKETS))
    partial_sketches = (
        df.filter(all_not_null(column))
        .select(column, merge_bucket.alias("merger"))
        .groupBy("merger")
        .agg(
            call_function(
                "approx_top_k_accumulate", col(column), lit(num_counters)
            ).alias("sketch"),
            F.count("*").alias("total_count"),
        )
    )
    merged = partial_sketches.groupBy(lit(True)).agg(
        call_function("approx_top_k_combine", col("sketch"), lit(num_counters)).alias(
            "sketch"
        ),
        F.sum("total_count").alias("total_count"),
    )
    top_k = call_function(
        "approx_top_k_estimate", col("sketch"), lit(math.ceil(2 / min_share))
    )
    estimates = merged.select(
        inline(top_k).alias(column, "approx_count"), "total_count"
    )
    return estimates.filter(
        col("approx_count") >= col("total_count") * (0.75 * min_share)
    )


def observation_window(events: DataFrame, days: int = 90) -> DataFrame:
    """Return one row with the first and last page view dates and the date ``days`` after the first."""
    first_date = to_date(F.min("event_ts"))
    last_date = to_date(F.max("event_ts"))
    return events.agg(
        first_date.alias("first_date"),
        last_date.alias("last_date"),
        date_add(first_date, days).alias(f"day_{days}"),
    )
