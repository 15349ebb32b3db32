"""Jobs for maintaining the site catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from caretrail.operators import curation
from caretrail.operators.catalog import SiteCatalog
from caretrail.plans.dataset import Dataset
from caretrail.sources.extracts import read_extract, write_extract
from caretrail.sources.scratch import materialize
from caretrail.sources.versions import VersionedOutput


def merge_catalog_versions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the next catalog from a raw delivery, carrying over each site's firm from the current one.

    The new version is published only if the rows read back exactly match the rows written.
    """
    merged = Dataset(spark, data_dir).next_catalog_rows
    with VersionedOutput(spark, output_dir, "url_categories").publish() as version_dir:
        write_extract(merged, f"{version_dir}/rows", order_by=["url_category_id"])
        stored = read_extract(spark, f"{version_dir}/rows", merged.schema)
        signed_rows = merged.withColumn("side", lit(1)).unionByName(
            stored.withColumn("side", lit(-1))
        )
        if (
            not signed_rows.groupBy(merged.columns)
            .agg(F.sum("side").alias("side"))
            .filter(col("side") != 0)
            .isEmpty()
        ):
            raise OSError(
                f"The catalog in {version_dir} doesn't read back as it was written"
            )
    return stored


def catalog_update_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show how the category and firm of page views would change if the next catalog were adopted."""
    data = Dataset(spark, data_dir)
    next_catalog = SiteCatalog(materialize(data.next_catalog_rows), data.hcp_brands)
    return curation.compare_catalogs(data.events, data.catalog, next_catalog)


def catalog_root_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show which visited site roots are missing from the catalog, and which are ambiguous and inflate counts."""
    data = Dataset(spark, data_dir)
    return curation.audit_roots(data.events, data.catalog)


def category_match_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much of the traffic the catalog categorises."""
    data = Dataset(spark, data_dir)
    return curation.category_match_rate(data.events, data.catalog)


def disease_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the catalog's free-text disease lists into a bridge table from sites to normalised disease names."""
    return curation.explode_diseases(Dataset(spark, data_dir).catalog.rows)
