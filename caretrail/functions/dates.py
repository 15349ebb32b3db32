"""Reporting periods and date parts. Timestamps are used as is, without time zone conversion."""

from __future__ import annotations

from collections import Counter
from collections.abc import Mapping, Sequence
from datetime import date
from types import MappingProxyType

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    element_at,
    hour,
    lit,
    to_date,
    weekday,
    weekofyear,
    when,
    year,
)

Periods = Mapping[str, date]

# Exclusive end date of each reporting period. These are not calendar quarters.
REPORTING_PERIODS: Periods = MappingProxyType(
    {"q1": date(2017, 5, 1), "q2": date(2017, 8, 1)}
)
OPEN_PERIOD = "q3"
ALL_PERIODS: Periods = MappingProxyType({**REPORTING_PERIODS, OPEN_PERIOD: date.max})

# Months that have a dedicated column in the engagement extracts.
REPORTING_MONTHS = tuple(date(2017, month, 1) for month in range(2, 9))

MONTH_NAMES = "January February March April May June July August September October November December".split()


def reporting_period(
    timestamp: Column | str,
    periods: Periods = REPORTING_PERIODS,
    later: str | None = OPEN_PERIOD,
) -> Column:
    """Return the label of the earliest period that ends after ``timestamp``, or ``later`` if there is none."""
    day = to_date(timestamp)
    label = when(day.isNull(), lit(None).cast("string"))
    for name in sorted(periods, key=periods.get):
        label = label.when(day < lit(periods[name]), name)
    return label.otherwise(later)


def calendar_parts(timestamp: Column | str) -> dict[str, Column]:
    """Extract date, hour, weekday (Monday is 0), ISO week, month, English month name and year, keyed by column name."""
    day = to_date(timestamp)
    return {
        "dt": day,
        "hour": hour(timestamp),
        "dow": weekday(day),
        "week": weekofyear(day),
        "month": F.month(day),
        "month_name": element_at(lit(MONTH_NAMES), F.month(day)),
        "year": year(day),
    }


def get_month_labels(months: Sequence[date]) -> dict[str, date]:
    """Map column suffixes such as ``march`` to month start dates, appending the year if a month name repeats."""
    month_starts = list(dict.fromkeys(month.replace(day=1) for month in months))
    month_counts = Counter(start.month for start in month_starts)
    return {
        MONTH_NAMES[start.month - 1].lower()
        + (f"_{start.year}" if month_counts[start.month] > 1 else ""): start
        for start in month_starts
    }
