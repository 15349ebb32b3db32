"""CSV extracts with headers for dashboards. Values round-trip losslessly, and ``''`` stays distinct from null."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from caretrail.session import run_concurrently
from caretrail.sources.folders import Folder
from caretrail.sources.versions import VersionedOutput

# Cells may contain line breaks, so the files aren't splittable. This limits each file to tens of megabytes.
CELLS_PER_FILE = 4_000_000

# A null marker that never occurs in the data lets the reader distinguish an empty cell (null) from "" (empty string).
_UNUSED_NULL_MARKER = "\x00null\x00"


def records_per_file(n_columns: int) -> int:
    """Return the maximum number of records per CSV file for ``n_columns`` columns, regardless of partition size."""
    return max(1, CELLS_PER_FILE // n_columns)


def write_extract(
    df: DataFrame,
    path: str,
    columns: Sequence[str] | None = None,
    order_by: Sequence[Column | str] = (),
    split_by: Column | None = None,
    expected: Sequence[str] = (),
) -> None:
    """Write ``columns`` of ``df`` to a new directory of CSV files with headers.

    With ``order_by``, reading the files in name order returns sorted rows. With ``split_by``, the output is
    partitioned into one ``extract=<value>`` subdirectory per value, and each ``expected`` value
    with no rows gets a header-only file.
    """
    partition_columns = [] if split_by is None else ["extract"]
    output_df = df if split_by is None else df.withColumn("extract", split_by)
    if order_by:
        output_df = output_df.orderBy(*partition_columns, *order_by)
    timestamp_casts = {
        name: col(name).cast("string")
        for name, dtype in df.dtypes
        if dtype == "timestamp_ntz"
    }
    (
        output_df.withColumns(timestamp_casts)
        .select(*(columns or df.columns), *partition_columns)
        .write.partitionBy(*partition_columns)
        .option("maxRecordsPerFile", records_per_file(len(columns or df.columns)))
        .csv(
            path,
            header=True,
            escape='"',
            lineSep="\n",
            ignoreLeadingWhiteSpace=False,
            ignoreTrailingWhiteSpace=False,
        )
    )
    if expected:
        folder = Folder(df.sparkSession, path)
        for missing_partition in {f"extract={value}" for value in expected} - set(
            folder.glob("extract=*")
        ):
            folder.write(
                f"{missing_partition}/part-00000.csv",
                f"{','.join(columns or df.columns)}\n".encode(),
            )


def read_extract(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read the output of :func:`write_extract`, failing if a header or record doesn't match ``schema``."""
    return spark.read.csv(
        path,
        schema=schema,
        header=True,
        escape='"',
        multiLine=True,
        nullValue=_UNUSED_NULL_MARKER,
        enforceSchema=False,
        mode="FAILFAST",
        recursiveFileLookup=True,
    )


def store_extract(df: DataFrame, path: str, **layout: object) -> DataFrame:
    """Write ``df`` with :func:`write_extract` and return a DataFrame that reads the written files."""
    write_extract(df, path, **layout)
    return read_extract(df.sparkSession, path, df.schema)


def store_extracts(
    extracts: Mapping[str, DataFrame], folder: str, **layout: object
) -> dict[str, DataFrame]:
    """Run :func:`store_extract` concurrently for all extracts, writing each to ``<folder>/<name>``."""
    writes = [
        partial(store_extract, df, f"{folder}/{name}", **layout)
        for name, df in extracts.items()
    ]
    return dict(
        zip(
            extracts,
            run_concurrently(next(iter(extracts.values())).sparkSession, *writes),
        )
    )


def publish_extract(
    df: DataFrame,
    output_dir: str | None,
    name: str,
    order_by: Sequence[Column | str] = (),
    split_by: Column | None = None,
    expected: Sequence[str] = (),
) -> DataFrame:
    """Publish ``df`` as the next version of the extract ``name`` and return a DataFrame that reads it."""
    with VersionedOutput(df.sparkSession, output_dir, name).publish() as version_dir:
        return store_extract(
            df,
            f"{version_dir}/rows",
            order_by=order_by,
            split_by=split_by,
            expected=expected,
        )
