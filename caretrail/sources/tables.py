"""Parquet table I/O. Input tables are stored at ``<data_dir>/<name>.parquet`` (a single file or a directory)."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from caretrail.sources.schemas import TABLES


class SchemaMismatchError(ValueError):
    """Raised when a declared column is missing from an input table or has a different type."""


def table_path(data_dir: str, name: str) -> str:
    """Return the path of table ``name`` in ``data_dir``."""
    return f"{data_dir}/{name}.parquet"


def read_parquet(
    spark: SparkSession, schema: StructType | str, *paths: str
) -> DataFrame:
    """Read Parquet with an explicit schema to skip the inference job. Return an empty DataFrame if given no paths."""
    return (
        spark.read.schema(schema).parquet(*paths)
        if paths
        else spark.createDataFrame([], schema).limit(0)
    )


def store_parquet(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet to a new directory and read it back."""
    df.write.parquet(path)
    return read_parquet(df.sparkSession, df.schema, path)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return read_parquet(spark, TABLES[name], table_path(data_dir, name))


def check_schemas(
    spark: SparkSession, data_dir: str, table_names: Iterable[str]
) -> None:
    """Validate stored tables against their declared schemas, raising a single error that lists all mismatches."""
    mismatches = []
    for name in table_names:
        actual_types = dict(spark.read.parquet(table_path(data_dir, name)).dtypes)
        for field in TABLES[name]:
            expected = field.dataType.simpleString()
            actual = actual_types.get(field.name, "missing")
            if actual != expected:
                mismatches.append(
                    f"{name}.{field.name} should be {expected} but is {actual}"
                )
    if mismatches:
        raise SchemaMismatchError("; ".join(mismatches))
