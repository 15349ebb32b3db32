"""General-purpose helpers for column expressions."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, lit


def as_column(column: Column | str) -> Column:
    """Convert a column name to a ``Column``, or return an existing ``Column`` unchanged."""
    return col(column) if isinstance(column, str) else column


def all_not_null(*columns: Column | str) -> Column:
    """Check that all columns are non-null. Unlike ``dropna``, this predicate is pushed down to Parquet scans."""
    return reduce(and_, map(isnotnull, columns))


def null_to_empty(text: Column | str) -> Column:
    """Replace null with ``''`` so that missing values form a visible group."""
    return coalesce(text, lit(""))


def sum_columns(*column_names: str) -> list[Column]:
    """Sum each column, aliased to its original name. Nulls are ignored, and an all-null column sums to null."""
    return [F.sum(name).alias(name) for name in column_names]
