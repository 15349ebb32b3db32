"""Jobs that segment professionals into personas by their web use cases."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from caretrail.functions.dates import reporting_period
from caretrail.functions.simplex import rotate_shares
from caretrail.operators import personas, profiling
from caretrail.plans.dataset import Dataset
from caretrail.plans.sessions import session_extract
from caretrail.sources.extracts import publish_extract, read_extract
from caretrail.sources.schemas import SESSION_EXTRACT
from caretrail.sources.scratch import create_scratch_dir
from caretrail.sources.versions import VersionedOutput


def visitor_personas(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each professional's persona and ternary plot coordinates."""
    return publish_extract(
        Dataset(spark, data_dir).personas, output_dir, "visitor_personas"
    )


def persona_coordinates_extract(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    session_extract_dir: str | None = None,
) -> DataFrame:
    """Write ternary and rotated plot coordinates using only the session extract files and the roster.

    If ``session_extract_dir`` is not set, the session extract is written first.
    """
    output_dir = output_dir or create_scratch_dir(spark)
    if not session_extract_dir:
        session_extract(spark, data_dir, output_dir)
        session_extract_dir = (
            VersionedOutput(spark, output_dir, "session_extract").latest() + "/rows"
        )
    sessions = read_extract(spark, session_extract_dir, SESSION_EXTRACT)
    rotated = rotate_shares(*[col(share) for share in personas.SHARE_COLUMNS.values()])
    coordinates = (
        personas.personas(sessions, Dataset(spark, data_dir).visitors)
        .withColumns(rotated)
        .select(
            "dg_id",
            "primary_specialty",
            *personas.SHARE_COLUMNS,
            "persona",
            "ternary_x",
            "ternary_y",
            *rotated,
        )
    )
    return publish_extract(coordinates, output_dir, "persona_coordinates")


def personas_by_specialty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count professionals by specialty and persona."""
    return personas.personas_by(Dataset(spark, data_dir).personas, "primary_specialty")


def persona_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each persona's size, with its members' minimum use-case shares as a sanity check."""
    return personas.persona_profile(Dataset(spark, data_dir).personas)


def persona_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report persona transitions from the first reporting period to the second."""
    data = Dataset(spark, data_dir)
    sessions = data.session_starts.withColumn("quarter", reporting_period("event_ts"))
    return personas.persona_shifts(sessions, data.visitors)


def specialty_group_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the use-case shares of primary-care, specialist and oncology professionals."""
    return personas.specialty_group_shares(Dataset(spark, data_dir).personas)


def use_case_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each professional's sessions by use case."""
    return Dataset(spark, data_dir).use_case_mix


def engagement_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count visitors in the single-purpose, multi-purpose, light and regular segments."""
    return personas.engagement_segments(Dataset(spark, data_dir).use_case_mix)


def describe_session_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics of session counts for single-use-case and multi-use-case visitors."""
    segment = when(col("number_use_cases") == 1, "single_use_case").otherwise(
        "multi_use_case"
    )
    mix = Dataset(spark, data_dir).use_case_mix.withColumn("segment", segment)
    return profiling.describe_column(
        mix, "total_sessions", ["segment"]
    ).withColumnRenamed("row_count", "visitors")
