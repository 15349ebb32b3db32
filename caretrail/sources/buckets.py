"""Read and write bucketed Parquet tables as plain directories, without a persistent metastore.

Spark tracks bucketing only in its catalog, so a directory is registered as an external table just long enough to
write or resolve it. The bucket count is encoded in the directory name.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from caretrail.sources.folders import Folder


def write_bucketed(
    df: DataFrame,
    path: str,
    key: str,
    n_buckets: int,
    sort_columns: Sequence[str],
    options: Mapping[str, str],
) -> None:
    """Write one file per bucket of ``key``, sorted by ``key`` and ``sort_columns``, using the Parquet ``options``."""
    writer = (
        df.repartition(n_buckets, key)
        .write.bucketBy(n_buckets, key)
        .sortBy(key, *sort_columns)
    )
    location = Folder(df.sparkSession, f"{path}/{n_buckets}-buckets").path
    with _external_table(df.sparkSession) as name:
        writer.options(**options).saveAsTable(name, "parquet", path=location)


def read_bucketed(
    spark: SparkSession, path: str, schema: StructType, key: str
) -> DataFrame:
    """Read a bucketed table. Joins and aggregations on ``key`` avoid a shuffle, and filters on it prune buckets."""
    folder = Folder(spark, path)
    [bucket_dir] = folder.glob("*-buckets")
    location = f"{folder.path}/{bucket_dir}".replace("\\", "\\\\").replace("'", "\\'")
    bucket_spec = f"CLUSTERED BY ({key}) SORTED BY ({key}) INTO {int(bucket_dir.partition('-')[0])} BUCKETS"
    with _external_table(spark) as name:
        spark.sql(
            f"CREATE TABLE {name} ({schema.toDDL()}) USING parquet {bucket_spec} LOCATION '{location}'"
        )
        return spark.table(name)


@contextmanager
def _external_table(spark: SparkSession) -> Iterator[str]:
    """Yield a unique name for an external table and drop the table on exit. Its data files are not deleted."""
    name = f"caretrail_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
