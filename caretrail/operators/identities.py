"""Identity resolution: group visitor ids that may be the same person because they share an NPI or a device."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, count, countDistinct, lit

from caretrail.functions.columns import all_not_null
from caretrail.operators.components import connected_components, build_star_edges
from caretrail.operators.joins import join_lookup
from caretrail.sources.scratch import materialize


def link_identities(visitors: DataFrame, events: DataFrame) -> DataFrame:
    """Return each visitor's group id (the group's lowest ``dg_id``), group size and distinct NPI count."""
    npi_identifiers = visitors.select(
        "dg_id", concat(lit("npi:"), col("npi_number").cast("string")).alias("trait")
    )
    event_devices = (
        events.filter(all_not_null("machine_fingerprint"))
        .select("dg_id", "machine_fingerprint")
        .distinct()
    )
    visitor_devices = join_lookup(
        event_devices, visitors.select("dg_id"), "dg_id", "inner"
    )
    device_identifiers = visitor_devices.select(
        "dg_id", concat(lit("device:"), "machine_fingerprint").alias("trait")
    )
    identifiers = materialize(
        npi_identifiers.unionByName(device_identifiers).filter(all_not_null("trait"))
    )

    components = connected_components(
        build_star_edges(identifiers, "trait", "dg_id")
    ).withColumnRenamed("node", "dg_id")
    linked = materialize(
        components.join(visitors.select("dg_id", "npi_number"), "dg_id")
    )
    groups = linked.groupBy("component").agg(
        F.min("dg_id").alias("group_id"),
        count("*").alias("group_size"),
        countDistinct("npi_number").alias("group_npis"),
    )
    visitor_groups = join_lookup(
        linked.drop("npi_number"), groups, "component", "inner"
    )
    return visitors.join(visitor_groups, "dg_id", "left").select(
        "dg_id",
        coalesce("group_id", "dg_id").alias("group_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
        coalesce("group_npis", all_not_null("npi_number").cast("bigint")).alias(
            "group_npis"
        ),
    )
