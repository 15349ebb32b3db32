"""Helpers for building small tables and comparing results."""

from __future__ import annotations

import csv
import math
import re
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from caretrail.operators.joins import BROADCAST_LIMIT_SETTING
from caretrail.session import get_spark_session
from caretrail.sources.folders import Folder
from caretrail.sources.schemas import TABLES
from caretrail.sources.versions import VersionedOutput, version_number

SQL_TYPES = {
    "string": "VARCHAR",
    "bigint": "BIGINT",
    "int": "INTEGER",
    "double": "DOUBLE",
    "boolean": "BOOLEAN",
    "date": "DATE",
    "timestamp_ntz": "TIMESTAMP",
    "array<string>": "VARCHAR[]",
    "array<double>": "DOUBLE[]",
}


def create_local_session(checkpoint_dir: Path) -> SparkSession:
    """Create a small local session with limited UI history, since the tests run thousands of queries."""
    settings = {
        "spark.checkpoint.dir": str(checkpoint_dir),
        "spark.sql.warehouse.dir": str(checkpoint_dir.with_name("warehouse")),
        "spark.driver.memory": "6g",
        # On tiny tables the optimising JIT compiler costs more time than it saves.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.ui.explainMode": "simple",
        "spark.sql.ui.retainedExecutions": "20",
        "spark.ui.retainedJobs": "50",
        "spark.ui.retainedStages": "50",
    }
    session = get_spark_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


def create_skew_sensitive_session(spark: SparkSession) -> SparkSession:
    """Create a session that disables broadcast joins and treats a few thousand rows on one key as skew."""
    session = spark.newSession()
    settings = {
        BROADCAST_LIMIT_SETTING: "0",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    }
    for key, value in settings.items():
        session.conf.set(key, value)
    return session


def create_small_split_session(spark: SparkSession, split_bytes: int) -> SparkSession:
    """Create a session that splits input files into partitions of at most ``split_bytes`` bytes."""
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", str(split_bytes))
    return session


@contextmanager
def recorded_actions(spark: SparkSession) -> Iterator[list[DataFrame]]:
    """Record every DataFrame that is written, collected or counted inside the block."""
    dfs, probe_df = [], spark.range(0)
    actions = {
        type(probe_df): ("collect", "count", "isEmpty"),
        type(probe_df.write): ("parquet", "csv"),
    }

    def wrap_action(action):
        def wrapper(target, *args, **kwargs):
            dfs.append(target if isinstance(target, DataFrame) else target._df)
            return action(target, *args, **kwargs)

        return wrapper

    with pytest.MonkeyPatch.context() as patch:
        for cls, names in actions.items():
            for name in names:
                patch.setattr(cls, name, wrap_action(getattr(cls, name)))
        yield dfs


def physical_plan(df: DataFrame) -> str:
    """Return the physical plan of ``df`` as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def get_scanned_columns(dfs: Iterable[DataFrame]) -> list[set[str]]:
    """Return the columns read by each Parquet scan in the physical plans of ``dfs``."""
    plans = "\n".join(physical_plan(df.select("*")) for df in dfs)
    return [
        set(re.findall(r"(\w+)#", columns))
        for columns in re.findall(r"FileScan parquet \[(.*?)\]", plans)
    ]


def table(spark: SparkSession, name: str, rows: Iterable[dict]) -> DataFrame:
    """Create a DataFrame with the schema of the table ``name``; omitted columns are null."""
    return spark.createDataFrame(_to_arrow_table(name, rows), TABLES[name])


def write_dataset(folder: Path, **tables: Iterable[dict]) -> str:
    """Write all input tables to ``folder`` as Parquet; omitted tables are empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in TABLES:
        write_rows(folder / f"{name}.parquet", name, tables.get(name, []))
    return str(folder)


def write_rows(path: Path, name: str, rows: Iterable[dict]) -> None:
    """Write one Parquet file with the schema of the table ``name``."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(name, rows), path)


def read_csv_rows(folder: Path) -> list[dict]:
    """Read an extract's CSV records in file order, independently of Spark."""
    rows = []
    for path in sorted(folder.glob("*.csv")):
        with path.open(newline="", encoding="utf-8") as stream:
            rows += csv.DictReader(stream)
    return rows


def read_latest_part(
    spark: SparkSession, output_dir: Path, name: str, part: str = "rows"
) -> DataFrame:
    """Read a Parquet part from the latest published version of an output."""
    return spark.read.parquet(
        f"{VersionedOutput(spark, str(output_dir), name).latest()}/{part}"
    )


@contextmanager
def stop_at(
    version: int,
    error: type[Exception] = InterruptedError,
    after: bool = False,
    output: str = "",
) -> Iterator[None]:
    """Inject a failure once ``version`` is fully written, and expect the block to raise ``error``.

    The failure occurs just before the version is published, or just after if ``after`` is true.
    """
    original_touch = Folder.touch

    def failing_touch(folder: Folder, name: str) -> None:
        should_fail = version_number(name) == version and folder.path.endswith(output)
        if after or not should_fail:
            original_touch(folder, name)
        if should_fail:
            raise InterruptedError("stopped by the test")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        error, match="stopped by the test"
    ):
        patch.setattr(Folder, "touch", failing_touch)
        yield


def evaluate_expression(
    spark: SparkSession, expression: Column, schema: str, rows: Sequence
) -> list:
    """Evaluate an expression for each row and return the values in input order."""
    tuples = [row if isinstance(row, tuple) else (row,) for row in rows]
    return [
        row[0]
        for row in spark.createDataFrame(tuples, schema)
        .coalesce(1)
        .select(expression)
        .collect()
    ]


def run_sql(data_dir: str, query: str) -> list[tuple]:
    """Run a query in DuckDB over the tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in TABLES:
            path = Path(data_dir, f"{name}.parquet")
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        return connection.sql(query).fetchall()


def assert_matches_sql(actual: DataFrame, data_dir: str, query: str) -> None:
    """Assert that ``actual`` has the same columns, types and rows as the DuckDB query result."""
    expected_schema = [row[:2] for row in run_sql(data_dir, f"DESCRIBE {query}")]
    assert [
        (name, SQL_TYPES[data_type]) for name, data_type in actual.dtypes
    ] == expected_schema
    assert_rows(actual, run_sql(data_dir, query))


def assert_rows(
    actual: DataFrame | Iterable[Sequence], expected: DataFrame | Iterable[Sequence]
) -> None:
    """Assert that the rows match in any order, including duplicates, with a small tolerance for doubles."""
    actual_rows = _collect_sorted_rows(actual)
    expected_rows = _collect_sorted_rows(expected)
    for left, right in zip(actual_rows, expected_rows):
        assert left == right or (
            len(left) == len(right) and all(map(_close, left, right))
        ), f"{left} != {right}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def _to_arrow_table(name: str, rows: Iterable[dict]) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(TABLES[name]))


def _collect_sorted_rows(rows: DataFrame | Iterable[Sequence]) -> list[tuple]:
    def sort_key(row: tuple) -> str:
        return repr(
            [
                f"{value + 0.0:.6g}" if isinstance(value, float) else value
                for value in row
            ]
        )

    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
        key=sort_key,
    )


def _close(one: object, other: object) -> bool:
    if isinstance(one, float) and isinstance(other, float | int):
        return math.isclose(one, other, rel_tol=1e-11, abs_tol=1e-13)
    return one == other
