"""A partitioned Parquet table with atomic inserts, updates and deletes."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    lit,
    month,
    pmod,
    struct,
    to_date,
    xxhash64,
    year,
    zeroifnull,
)

from caretrail.operators.joins import (
    can_broadcast,
    anti_join_keys,
    join_lookup,
    bloom_prefilter,
)
from caretrail.operators.reshape import union_batches
from caretrail.sources.folders import Folder
from caretrail.sources.scratch import materialize, short_lived_scratch
from caretrail.sources.tables import read_parquet
from caretrail.sources.versions import VersionedOutput

HASH_PARTITIONS = 16


def partition_by_month(time_column: str) -> Column:
    """Return a monthly partition value such as ``201703``, for tables where mostly recent rows change."""
    day = to_date(time_column)
    return zeroifnull(year(day) * 100 + month(day))


def partition_by_hash(key: str) -> Column:
    """Hash ``key`` into a fixed number of evenly sized partitions, for tables without a time column."""
    return pmod(xxhash64(key), lit(HASH_PARTITIONS))


class PartitionedTable:
    """A table with one row per key, partitioned by the integer expression ``partition``. Null is a valid key.

    Updates are copy-on-write: the affected partitions are merged with the new rows and rewritten in full to the
    ``folder`` of the version being published. The table consists of the latest published copy of each partition,
    so readers scan plain Parquet and see each change atomically.
    """

    def __init__(
        self,
        versions: VersionedOutput,
        name: str,
        schema: str,
        keys: Sequence[str],
        partition: Column,
    ):
        self.versions = versions
        self.name = name
        self.schema = schema
        self.keys = list(keys)
        self.partition = partition

    def read(self, as_of: int | None = None) -> DataFrame:
        """Read the current snapshot, or the snapshot at version ``as_of``."""
        return read_parquet(
            self.versions.spark, self.schema, *self.folders(as_of).values()
        )

    def folders(self, as_of: int | None = None) -> dict[int, str]:
        """Return the path of each partition. Older copies are needed only for time travel and can be expired."""
        return {
            int(path.rsplit("=", 1)[1]): path
            for path in self.versions.published(f"{self.name}/part=*", as_of)
        }

    def rewritten_since(self, version: int) -> tuple[DataFrame, DataFrame]:
        """Return the old and current rows of partitions written after ``version``. All other rows are unchanged."""
        old = set(self.folders(version).values())
        new = set(self.folders().values())
        return tuple(
            read_parquet(self.versions.spark, self.schema, *sorted(paths))
            for paths in (old - new, new - old)
        )

    def create(self, df: DataFrame, folder: str, rebalance: bool = True) -> None:
        """Write the initial rows. Disable ``rebalance`` if the input partitions are already large and evenly sized."""
        self._write(
            self._laid_out(df) if rebalance else df.withColumn("part", self.partition),
            folder,
        )

    def apply(
        self, df: DataFrame, folder: str, removed: DataFrame | None = None
    ) -> None:
        """Delete the rows in ``removed``, then upsert ``df``. Both inputs are evaluated several times.

        If an update moves a row to another partition, ``removed`` must also contain the row with its old values.
        """
        changes_df = df if removed is None else union_batches(df, removed)
        affected_partitions = {
            part for (part,) in changes_df.select(self.partition).distinct().collect()
        }
        affected_paths = [
            path for part, path in self.folders().items() if part in affected_partitions
        ]
        with short_lived_scratch(df.sparkSession):
            unchanged_df = read_parquet(df.sparkSession, self.schema, *affected_paths)
            if affected_paths:
                unchanged_df = anti_join_keys(
                    unchanged_df, changes_df.select(self.keys)
                )
            self._write(
                unchanged_df.withColumn("part", self.partition).unionByName(
                    self._laid_out(df)
                ),
                folder,
            )
        # A partition with no rows left needs an empty directory, or readers would still see its previous copy.
        for part in affected_partitions:
            Folder(df.sparkSession, f"{folder}/{self.name}").make(f"part={part}")

    def upsert(self, df: DataFrame, folder: str) -> None:
        """Upsert ``df``, evaluating it only once. Keys must be unique and must determine each row's partition."""
        with short_lived_scratch(df.sparkSession):
            self.apply(materialize(df), folder)

    def merge(
        self, df: DataFrame, combine: Callable[[DataFrame], DataFrame], folder: str
    ) -> None:
        """Union ``df`` with the existing rows that match its keys, apply ``combine`` and replace them with the result.

        ``combine`` receives only the columns of ``df``. Existing rows with other keys are filtered out during the scan,
        so only the affected partitions can be shuffled.
        """
        with short_lived_scratch(df.sparkSession):
            source_df, target_df = materialize(df), self.read()
            if not can_broadcast(source_df.select(self.keys)):
                target_df = bloom_prefilter(target_df, source_df.select(self.keys))
            matched_df = materialize(self._join_keys(target_df, source_df, "semi"))
            self.apply(
                combine(source_df.unionByName(matched_df.select(source_df.columns))),
                folder,
                removed=matched_df,
            )

    def _laid_out(self, df: DataFrame) -> DataFrame:
        return df.withColumn("part", self.partition).hint("rebalance", "part")

    def _write(self, df: DataFrame, folder: str) -> None:
        df.write.partitionBy("part").parquet(f"{folder}/{self.name}")

    def _join_keys(
        self, target_df: DataFrame, source_df: DataFrame, how: str
    ) -> DataFrame:
        """Join on the key columns, wrapped in a struct to make the comparison null-safe."""
        join_key = struct(*self.keys).alias("_key")
        return join_lookup(
            target_df.select("*", join_key), source_df.select(join_key), "_key", how
        ).drop("_key")
