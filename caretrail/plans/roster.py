"""Jobs that profile the roster and select audiences from it."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, desc, lit

from caretrail.functions.columns import all_not_null
from caretrail.functions.labels import clean_grad_year
from caretrail.operators import audiences, identities, profiling, roster, samples
from caretrail.operators.ordering import sample_rows, top_k
from caretrail.operators.reshape import union_batches
from caretrail.plans.dataset import Dataset
from caretrail.sources.extracts import publish_extract
from caretrail.sources.scratch import materialize

OPTIONAL_ATTRIBUTES = (
    "npi_number",
    "primary_specialty",
    "primary_specialty_group",
    "birth_year",
    "grad_year",
    "gender",
    "suspected_bot",
)


def flag_excluded_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag visitors who are bots or share an NPI. Unflagged visitors form the default cohort."""
    return roster.flag_excluded_visitors(Dataset(spark, data_dir).visitors)


def select_cohort(
    spark: SparkSession,
    data_dir: str,
    designation: str | None = "Physician",
    specialty_contains: str | None = "Onc",
    require_npi: bool = True,
    lists_csv: str | None = None,
) -> DataFrame:
    """Select eligible visitors from each target list and the cohort (null list name), and flag the active ones."""
    data = Dataset(spark, data_dir, lists_csv)
    flagged = roster.flag_excluded_visitors(data.visitors)
    eligible = roster.filter_visitors(
        flagged, designation, specialty_contains, require_npi
    )
    list_members = roster.select_cohort(eligible, data.target_lists)
    audience = roster.flag_has_event(
        union_batches(list_members, eligible.filter(col("exclude") == 0)), data.events
    )
    return audience.select(audiences.SELECTION)


def sample_target_lists(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    seed: int = 0,
    size: int = 1000,
    physicians_size: int = 10000,
) -> DataFrame:
    """Draw three reproducible random samples of NPI holders: all visitors, oncologists and cohort physicians.

    The samples are written as an extract that the target list reports accept as ``lists_csv``.
    """
    sampled = samples.roster_samples(
        Dataset(spark, data_dir).visitors, size, physicians_size, seed
    )
    extract = publish_extract(
        sampled.drop("visitor_id"), output_dir, "sample_target_lists"
    )
    return extract.withColumnRenamed("list_name", "sample_name")


def sample_active_visitors(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    seed: int = 0,
    size: int = 1000,
) -> DataFrame:
    """Write a reproducible random sample of NPI holders with a clean page view, for use as ``lists_csv``."""
    data = Dataset(spark, data_dir)
    npi_holders = roster.flag_has_event(
        roster.filter_visitors(data.visitors, require_npi=True), data.events
    )
    active = npi_holders.filter(col("has_event") == 1).select(
        lit("active").alias("list_name"), "dg_id", "npi_number"
    )
    return publish_extract(
        sample_rows(materialize(active), size, "dg_id", seed),
        output_dir,
        "sample_active_visitors",
    )


def specialty_share(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the distribution of the roster's NPI holders by specialty, sorted by descending count."""
    shares = roster.specialty_share(Dataset(spark, data_dir).visitors)
    return publish_extract(
        shares,
        output_dir,
        "specialty_share",
        order_by=[desc("npi_count"), "primary_specialty"],
    )


def top_specialties(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """List the most common specialties within each professional designation."""
    keys = ["professional_designation", "primary_specialty"]
    counts = (
        Dataset(spark, data_dir)
        .visitors.filter(all_not_null(*keys))
        .groupBy(keys)
        .agg(count("*").alias("visitors"))
    )
    return top_k(
        counts, "visitors", "primary_specialty", k, within=["professional_designation"]
    )


def roster_completeness(
    spark: SparkSession, data_dir: str, columns: Sequence[str] = OPTIONAL_ATTRIBUTES
) -> DataFrame:
    """Measure the completeness of each roster attribute by professional designation."""
    completeness = profiling.completeness(
        Dataset(spark, data_dir).visitors, "professional_designation", columns
    )
    return completeness.withColumnRenamed("row_count", "visitors")


def activation_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of the roster with any web activity, by designation and by graduation year."""
    data = Dataset(spark, data_dir)
    return roster.activation_rate(
        data.visitors,
        data.raw_events,
        professional_designation=col("professional_designation"),
        grad_year=clean_grad_year(),
    )


def link_visitor_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group visitor IDs connected by shared NPIs or devices into merge candidates."""
    data = Dataset(spark, data_dir)
    return identities.link_identities(data.visitors, data.events)
