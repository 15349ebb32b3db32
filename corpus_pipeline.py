"""Pipeline that turns raw documents into a layout of packed training sequences.

Each stage processes the full output of the previous one. Its result is written as Parquet to the shared checkpoint
directory before the next stage reads it, so executor loss never recomputes an earlier stage. All stages except the
last preserve their input columns and return an empty result for empty input.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct

from caretrail.llm import decontamination, jobs, language_id, line_dedup, near_dedup
from caretrail.llm.documents import checkpoint_to_table, unwrap_row
from caretrail.llm.tokens import Vocabulary
from caretrail.sources.scratch import keeps_only_result


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters, or matches none of the languages labelled in ``lang``.

    A document needs no label of its own to be kept. If none is labelled, no model can be fitted and all rows are kept.
    """
    models = language_id.fit_language_models(
        docs, Vocabulary(jobs.MULTILINGUAL_VOCABULARY)
    )
    return (
        language_id.filter_by_language_score(docs, models) if models.languages else docs
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove lines that differ from an earlier line by at most one word or character, and drop documents left blank.

    Null or blank texts and duplicate rows pass through.
    """
    deduplicated = line_dedup.dedup_lines(
        docs.select("doc_id", "text", struct("*").alias("row"))
    )
    filtered = deduplicated.filter(
        (col("n_removed_lines") == 0) | col("text").rlike(r"\S")
    )
    length_override = (
        {"n_chars": length("text").cast("long")} if "n_chars" in docs.columns else {}
    )
    return unwrap_row(filtered, text=col("text"), **length_override)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row, with the lowest id, per cluster of duplicate rows, exact text duplicates and near duplicates.

    Documents are compared on both their current text and their original text in ``sf_dir``, because line
    deduplication masks most near duplicates. Null, empty and blank texts form a single cluster.
    """
    return near_dedup.drop_near_duplicates(
        near_dedup.drop_shortened_copies(docs, jobs.read(spark, sf_dir))
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that overlap an item of the ``benchmark`` table in ``sf_dir``. Null texts never match."""
    return decontamination.drop_contaminated(
        docs, jobs.read(spark, sf_dir, "benchmark")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every chunk of every row to a training sequence. Null text is treated as empty."""
    return jobs.build_packing_layout(docs)


STAGES = [
    ("language_id", keep_identified_languages),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


@keeps_only_result
def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the final stage's result."""
    docs = jobs.read(spark, sf_dir)
    for _, stage in STAGES:
        docs = _run_stage(stage, spark, docs, sf_dir)
    return docs


@keeps_only_result
def _run_stage(
    stage: Callable[..., DataFrame], spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    return checkpoint_to_table(stage(spark, docs, sf_dir))
