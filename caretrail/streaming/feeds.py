"""Helpers for reading a feed as a stream and writing a stream to a versioned output."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from caretrail.session import setting
from caretrail.sources.schemas import TABLES
from caretrail.sources.versions import VersionedOutput


def read_feed(
    spark: SparkSession, input_dir: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the Parquet files that arrive in ``input_dir``, using the declared schema of ``table``."""
    options = {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
    return spark.readStream.schema(TABLES[table]).options(**options).parquet(input_dir)


def trigger(every: str | None) -> dict[str, object]:
    """Return trigger options: ``processingTime`` if ``every`` is set (e.g. ``"5 minutes"``), else ``availableNow``."""
    return {"processingTime": every} if every else {"availableNow": True}


def publish_batches(
    stream: DataFrame,
    versions: VersionedOutput,
    write_batch: Callable[[DataFrame, str], None],
    every: str | None = None,
    state_partitions: int | None = None,
    output_mode: str = "append",
    has_state: bool = True,
) -> StreamingQuery:
    """Start a query that uses ``write_batch`` to write each micro-batch to its own version, exactly once.

    After a restart Spark replays the last batch. If its version is already committed, the rows go to a no-op sink.
    They must still be computed, because Spark commits streaming state only once the batch has been consumed.

    ``state_partitions`` is fixed on the first start. Each partition is committed after every batch, so the
    default is one per core rather than the much larger number that suits batch shuffles. Pass ``has_state=False``
    for a stream that doesn't use Spark's state store; it then defaults to the session's shuffle partition count.
    """

    def publish_batch(batch: DataFrame, batch_id: int) -> None:
        label = f"batch-{batch_id}"
        if versions.has(label):
            batch.write.format("noop").mode("append").save()
            return
        with versions.publish(label) as version_dir:
            write_batch(batch, version_dir)

    spark = stream.sparkSession
    default_partitions = (
        spark.sparkContext.defaultParallelism
        if has_state
        else spark.conf.get("spark.sql.shuffle.partitions")
    )
    with setting(
        spark, "spark.sql.shuffle.partitions", state_partitions or default_partitions
    ):
        return (
            stream.writeStream.outputMode(output_mode)
            .foreachBatch(publish_batch)
            .option("checkpointLocation", f"{versions.path}/checkpoint")
            .trigger(**trigger(every))
            .start()
        )


def await_all(queries: Sequence[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    try:
        running = list(queries)
        while running:
            running = [
                query for query in running if not query.awaitTermination(timeout=5)
            ]
    finally:
        for query in queries:
            query.stop()
