"""Jobs that cluster visitors by behaviour to validate the rule-based personas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, avg, count

from caretrail.functions.labels import USE_CASES
from caretrail.functions.numbers import share_of_group_total
from caretrail.operators import clustering, personas
from caretrail.operators.joins import join_lookup
from caretrail.operators.ordering import sample_rows
from caretrail.plans.dataset import Dataset
from caretrail.sources.scratch import materialize
from caretrail.sources.versions import publish_table


def use_case_vectors(
    spark: SparkSession,
    data_dir: str,
    min_sessions: int = personas.REGULAR_SESSION_THRESHOLD,
    max_sessions: int | None = None,
) -> DataFrame:
    """Build behavioural feature vectors for regular visitors."""
    return personas.use_case_vectors(
        Dataset(spark, data_dir).use_case_mix, min_sessions, max_sessions
    )


def cluster_visitors(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    k: int = 3,
    seed: int = 0,
    examples: int = 10,
) -> DataFrame:
    """Cluster regular visitors by their session counts, and store a random sample of each cluster for inspection."""
    clustered = clustering.cluster(
        materialize(use_case_vectors(spark, data_dir)), "features", k, seed=seed
    )
    publish_table(
        sample_rows(clustered, examples, "dg_id", seed, ["cluster_no"]),
        output_dir,
        "cluster_examples",
    )
    cluster_stats = clustered.groupBy("cluster_no").agg(
        count("*").alias("cluster_size"),
        avg("total_sessions").alias("cluster_mean_sessions"),
    )
    enriched = join_lookup(clustered, cluster_stats, "cluster_no", "inner")
    return enriched.select(
        "dg_id",
        "features",
        "cluster_no",
        "centre",
        "cluster_size",
        "cluster_mean_sessions",
    )


def cluster_persona_shares(
    spark: SparkSession, data_dir: str, k: int = 3, seed: int = 0
) -> DataFrame:
    """Cluster visitors by their use-case shares, and measure the agreement between clusters and personas."""
    shares = array(*personas.SHARE_COLUMNS.values()).alias("shares")
    vectors = materialize(
        Dataset(spark, data_dir).personas.select("dg_id", shares, "persona")
    )
    clustered = clustering.cluster(vectors, "shares", k, seed=seed)
    counts = clustered.groupBy("cluster_no", "persona").count()
    agreement = counts.select(
        "cluster_no",
        "persona",
        share_of_group_total("count", "cluster_no").alias("persona_agreement"),
    )
    enriched = join_lookup(clustered, agreement, ["cluster_no", "persona"], "inner")
    return enriched.select(*clustered.columns, "persona_agreement")


def project_pca(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project regular visitors' feature vectors onto the first two principal components."""
    vectors = materialize(use_case_vectors(spark, data_dir))
    return clustering.project_pca(vectors, "features", len(USE_CASES)).select(
        "dg_id", "pc1", "pc2"
    )
