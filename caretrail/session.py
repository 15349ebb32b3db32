"""Spark session setup with tuned defaults, and helpers for sharing a session between steps."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Lock
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Result = TypeVar("Result")

RECOMMENDED_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Beyond 2,000 partitions Spark reports average block sizes, which would hide a hot key from skew handling.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    # One job generates more classes than the default codegen cache holds, so every batch would recompile them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Using the JVM's case mappings saves each executor several seconds of building ICU tables.
    "spark.sql.icu.caseMappings.enabled": "false",
    # Streaming state has one row per visitor, so keep it off-heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.session.timeZone": "UTC",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

IDLE_TIMEOUT_SETTING = "spark.sql.execution.pyspark.udf.idleTimeoutSeconds"
KILL_IDLE_SETTING = "spark.sql.execution.pyspark.udf.killOnIdleTimeout"

# Maps (session, config key) to the original value, followed by each active override in the order it was applied.
_active_overrides: dict[tuple[SparkSession, str], dict[object, str]] = {}
_overrides_lock = Lock()


def get_spark_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. ``master`` defaults to the one passed to ``spark-submit``."""
    builder = SparkSession.builder.appName("caretrail").config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()


def run_concurrently(spark: SparkSession, *steps: Callable[[], Result]) -> list[Result]:
    """Run independent steps concurrently, so that a small step doesn't leave the cluster idle.

    Waits for all steps to finish before returning their results or raising the first error.
    """
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache ``df`` for reuse within the context. Lineage is preserved, so lost partitions are recomputed."""
    try:
        yield df.persist()
    finally:
        df.unpersist()


@contextmanager
def setting(spark: SparkSession, key: str, value: object) -> Iterator[None]:
    """Temporarily override a session setting. A streaming query started in the context keeps the override.

    Overrides from different threads may overlap and exit in any order. The most recent active override takes
    precedence, and the original value is restored when the last one exits.
    """
    token = object()
    with _overrides_lock:
        previous_value = spark.conf.get(key)
        spark.conf.set(key, str(value))
        values = _active_overrides.setdefault((spark, key), {None: previous_value})
        values[token] = str(value)
    try:
        yield
    finally:
        with _overrides_lock:
            del values[token]
            if len(values) == 1:
                del _active_overrides[spark, key]
            spark.conf.set(key, next(reversed(values.values())))


@contextmanager
def ending_silent_workers(spark: SparkSession, seconds: int) -> Iterator[None]:
    """Within the context, kill Python workers that are idle for ``seconds``, so their tasks fail and are retried.

    Spark would otherwise wait forever on a stalled connection. A timeout already set on the session takes precedence.
    """
    timeout = spark.conf.get(IDLE_TIMEOUT_SETTING)
    with (
        setting(
            spark,
            IDLE_TIMEOUT_SETTING,
            f"{seconds}s" if timeout.startswith("0") else timeout,
        ),
        setting(spark, KILL_IDLE_SETTING, "true"),
    ):
        yield
