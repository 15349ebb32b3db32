"""Column expressions for ratios and ``bigint`` bitmasks."""

from __future__ import annotations

from pyspark.sql import Column, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    call_function,
    getbit,
    lit,
    nullifzero,
    sequence,
    try_divide,
    when,
)

from caretrail.functions.columns import as_column


def share_of_group_total(measure: str, *group_keys: str) -> Column:
    """Compute each row's fraction of its group's ``measure`` total. Intended for pre-aggregated tables."""
    return try_divide(measure, F.sum(measure).over(Window.partitionBy(*group_keys)))


def rounded_percentage(part: Column | str, total: Column | str) -> Column:
    """Round ``100 * part / total`` half up to two decimals, using integer arithmetic so that ties are exact."""
    part, total = as_column(part), as_column(total)
    return call_function("div", part * 20_000 + total, nullifzero(total * 2)) / 100


def bitmask_agg(position: Column | str) -> Column:
    """Aggregate the distinct values of ``position`` (0 to 63) into a bitmask.

    Unlike ``collect_set``, this uses a fixed-width buffer, so Spark can still use its fast hash aggregation.
    """
    return bit_or(single_bit(position))


def single_bit(position: Column | str) -> Column:
    """Return a bitmask with only the bit at ``position`` set."""
    return call_function("shiftleft", lit(1).cast("bigint"), as_column(position))


def has_bit(mask: Column | str, position: Column | int) -> Column:
    """Check whether the bit at ``position`` is set in a :func:`bitmask_agg` mask."""
    return getbit(mask, lit(position)) == 1


def bitmask_to_positions(mask: Column | str) -> Column:
    """Return an array of the set bit positions in a :func:`bitmask_agg` mask.

    Most masks have a single bit set and take a fast path that avoids scanning all 64 positions.
    """
    mask = as_column(mask)
    set_positions = F.filter(
        sequence(lit(0), lit(63)), lambda position: has_bit(mask, position)
    )
    return when(
        (bit_count(mask) == 1) & (mask > 0), array(bit_count(mask - 1))
    ).otherwise(set_positions)
