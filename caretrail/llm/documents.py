"""Spark helpers shared by all operators: document keys and checkpointing of intermediate results."""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    from_json,
    lit,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from caretrail.operators.joins import with_join_hint
from caretrail.session import setting
from caretrail.sources.scratch import create_scratch_dir
from caretrail.sources.tables import read_parquet

MAX_DOC_ID = 2**63 - 1
ARROW_BATCH_BYTES = 8 << 20

# Rows can hold whole documents, so row groups are kept small and their size is checked from the first row on.
LARGE_ROW_OPTIONS = {
    "parquet.block.size": str(16 << 20),
    "parquet.page.size.row.check.min": "1",
}


def document_key() -> Column:
    """Build the ``doc`` key, which identifies documents and sorts them by id (nulls last), then by text hash.

    Rows with the same id and text are the same document, and every operator treats them identically.
    """
    return struct(
        coalesce("doc_id", lit(MAX_DOC_ID)).alias("id"),
        xxhash64("text").alias("digest"),
    ).alias("doc")


def hash_to_unit_interval(*columns: str) -> Column:
    """Hash the columns to a pseudorandom number in [0, 1) that is deterministic across task retries."""
    return shiftrightunsigned(xxhash64(*columns), 11) / 2**53


def join_doc_results(
    docs: DataFrame, results_df: DataFrame, how: str = "left"
) -> DataFrame:
    """Wrap each row of ``docs`` in a ``row`` struct and join it to the materialized ``results_df`` on ``doc``.

    The struct prevents name collisions between the caller's columns and the operator's. Texts are not shuffled if the
    results can be broadcast; otherwise they are shuffled once, and sorted only if the results are too large for a
    hash join. With the default left join, unmatched documents get null results.
    """
    wrapped_df = docs.select(struct("*").alias("row"), document_key())
    return wrapped_df.join(with_join_hint(results_df), "doc", how)


def unwrap_row(wrapped_df: DataFrame, **result_cols: Column) -> DataFrame:
    """Expand the ``row`` struct into columns and add ``result_cols``, replacing any columns of the same name."""
    columns = {
        name: col("row")[name] for name in wrapped_df.schema["row"].dataType.names
    } | result_cols
    return wrapped_df.select([column.alias(name) for name, column in columns.items()])


def with_struct_fields(docs: DataFrame, struct_col: Column) -> DataFrame:
    """Add each field of ``struct_col`` to ``docs`` as a top-level column."""
    wrapped_df = docs.select(struct("*").alias("row"), struct_col.alias("result"))
    return unwrap_row(
        wrapped_df,
        **{
            name: col("result")[name]
            for name in wrapped_df.schema["result"].dataType.names
        },
    )


def checkpoint_to_table(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as a compressed Parquet table in the shared checkpoint directory and read it back.

    The table survives executor loss, so the upstream shuffle files are released as soon as it is written.
    """
    spark = df.sparkSession
    path = create_scratch_dir(spark, "step") + "/rows"
    with (
        setting(
            spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true"
        ),
        setting(spark, "spark.sql.execution.arrow.maxBytesPerBatch", ARROW_BATCH_BYTES),
    ):
        writer = df.write.options(**LARGE_ROW_OPTIONS).option(
            "parquet.compression.codec.zstd.level", 1
        )
        writer.parquet(path, compression="zstd")
    return read_parquet(spark, df.schema, path)


def array_literal(values: Sequence[float], element_type: str) -> Column:
    """Build an array literal that is sent to the JVM as a single JSON string, regardless of its length."""
    return from_json(lit(json.dumps(list(values))), f"array<{element_type}>")
