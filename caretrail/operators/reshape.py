"""DataFrame reshaping helpers shared across reports."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode, inline, lit, struct

from caretrail.functions.columns import as_column, sum_columns
from caretrail.functions.numbers import bitmask_to_positions


def union_batches(*batches: DataFrame) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(
        lambda acc, batch: acc.unionByName(batch, allowMissingColumns=True), batches
    )


def drill_down(
    df: DataFrame, predicate: Column | str, columns: Sequence[Column | str] = ("*",)
) -> DataFrame:
    """Select ``columns`` from rows matching ``predicate``. The filter and projection are pushed down to the scan."""
    return df.filter(predicate).select(*columns)


def stack(
    label_col: str, value_col: str, values: Mapping[str | int, Column | str]
) -> Column:
    """Unpivot ``values`` to one row per entry in a ``select``, so several breakdowns can be computed in one pass."""
    structs = [
        struct(lit(name).alias(label_col), as_column(column).alias(value_col))
        for name, column in values.items()
    ]
    return inline(array(*structs))


def count_bits(
    df: DataFrame, mask_cols: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Count the rows with each bit set, per group, bitmask column (``mask``) and bit ``position``."""
    unpivoted = df.select(
        *by, stack("mask", "bits", {name: name for name in mask_cols})
    )
    positions = (
        unpivoted.groupBy(*by, "mask", "bits")
        .count()
        .withColumn("position", explode(bitmask_to_positions("bits")))
    )
    return positions.groupBy(*by, "mask", "position").agg(*sum_columns("count"))


def with_column_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column like ``withColumn``, but prevent an expensive expression from being re-evaluated.

    Spark inlines a regular column's expression into every pushed-down filter, including filters
    inferred from joins. It never inlines the output of a generator.
    """
    return df.withColumn(name, expr).withColumn(name, explode(array(name)))
