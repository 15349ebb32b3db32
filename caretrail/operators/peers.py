"""Peer benchmarks for pharma sites. Each peer group is aggregated once, avoiding a pairwise self-join of sites."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count,
    explode,
    greatest,
    length,
    lit,
    lower,
    position,
    sequence,
    substr,
    substring,
    try_divide,
    when,
)

from caretrail.functions.columns import sum_columns
from caretrail.functions.numbers import rounded_percentage
from caretrail.functions.text import split_list
from caretrail.operators.curation import DISEASE_LEVELS
from caretrail.operators.reshape import union_batches
from caretrail.operators.traffic import authorized_share_by

NGRAM_LENGTH = 6


def leave_one_out_peers(sites: DataFrame) -> DataFrame:
    """Return the total traffic of the other sites in each site's raw disease category, omitting sites without peers."""
    category_totals = _aggregate_peer_traffic(
        sites.withColumn("sites", lit(1)), "disease_category"
    )
    category_totals = category_totals.toDF(
        "disease_category", "all_sites", "all_authorized", "all_visits"
    )
    peers = sites.join(
        category_totals.filter(col("all_sites") > 1), "disease_category"
    ).select(
        "url_category_id",
        "url",
        "disease_category",
        (col("all_sites") - 1).alias("peer_sites"),
        (col("all_authorized") - col("authorized_visits")).alias(
            "peer_authorized_visits"
        ),
        (col("all_visits") - col("total_visits")).alias("peer_total_visits"),
    )
    return peers.withColumn(
        "peer_pct_authorized", try_divide("peer_authorized_visits", "peer_total_visits")
    )


def peer_benchmark(
    sites: DataFrame, min_sites: int = 3, within_category: bool = False
) -> DataFrame:
    """Return the authorized percentage for each site, its disease category and each of its diseases.

    Peer groups smaller than ``min_sites`` are suppressed to avoid disclosing a competitor's figure. If a site's
    category is suppressed, so are its diseases. A disease's peer group is every site whose disease text
    contains it, limited to the same category if ``within_category`` is set.
    """
    id_columns = ["pharma_id", "url_category_id"]
    scope_keys = ["disease_category"] if within_category else []
    site_traffic = sites.withColumns({"sites": lit(1), "disease": lower("disease")})
    has_min_sites = col("sites") >= min_sites

    category_totals = _aggregate_peer_traffic(site_traffic, "disease_category").filter(
        has_min_sites
    )
    category_benchmarks = site_traffic.select(
        *id_columns, "disease_category", "disease"
    ).join(category_totals, "disease_category")
    site_diseases = category_benchmarks.select(
        *id_columns, *scope_keys, explode(split_list("disease")).alias("name")
    )
    matches = _join_on_substring(
        site_diseases.select(*scope_keys, "name").distinct(),
        _aggregate_peer_traffic(site_traffic, *scope_keys, "disease"),
        scope_keys,
    )
    disease_benchmarks = site_diseases.join(
        _aggregate_peer_traffic(matches, *scope_keys, "name").filter(has_min_sites),
        [*scope_keys, "name"],
    )

    def format_benchmark(
        df: DataFrame, level: str, name_col: str, site_count: Column
    ) -> DataFrame:
        return df.select(
            *id_columns,
            lit(level).alias("level"),
            col(name_col).alias("name"),
            rounded_percentage("authorized_visits", "total_visits").alias(
                "pct_authorized"
            ),
            site_count.cast("bigint").alias("number_of_sites"),
        )

    return union_batches(
        format_benchmark(sites, "main pharma site", "url", lit(None)),
        format_benchmark(
            category_benchmarks, "disease category", "disease_category", col("sites")
        ),
        format_benchmark(disease_benchmarks, "disease", "name", col("sites")),
    )


def peer_benchmark_monthly(
    monthly: DataFrame, bridge: DataFrame, min_sites: int = 4
) -> DataFrame:
    """Return monthly authorized shares for each site and its peer groups with at least ``min_sites`` bridge rows."""
    metric_columns = ["authorized_visits", "total_visits", "pct_authorized"]
    site_columns = ["url_category_id", "pharma_site", "pharma_firm"]
    site_shares = monthly.withColumnRenamed("url", "pharma_site").select(
        *site_columns, "month", *metric_columns
    )

    group_sizes = (
        bridge.groupBy("level", "name")
        .agg(count("*").alias("num_sites"))
        .filter(col("num_sites") >= min_sites)
    )
    group_shares = authorized_share_by(
        monthly.join(bridge, "url_category_id"), "level", "name", "month"
    )
    level_columns = [
        when(col("level") == level, col("name")).alias(level)
        for level in DISEASE_LEVELS
    ]
    peers = (
        site_shares.select(site_columns)
        .distinct()
        .join(bridge, "url_category_id")
        .join(group_sizes, ["level", "name"])
        .join(group_shares, ["level", "name"])
        .select(*site_columns, "month", *level_columns, "num_sites", *metric_columns)
    )
    return union_batches(peers, site_shares)


def _aggregate_peer_traffic(sites: DataFrame, *by: str) -> DataFrame:
    return sites.groupBy(*by).agg(
        *sum_columns("sites", "authorized_visits", "total_visits")
    )


def _join_on_substring(
    names: DataFrame, texts: DataFrame, scope_keys: Sequence[str]
) -> DataFrame:
    """Join each ``name`` to every ``disease`` text that contains it.

    A text that contains a name also contains the name's first n-gram. Indexing all n-grams of the texts
    turns the search into an equi-join, and each candidate is then verified with a full substring match.
    """
    ngrams = (
        texts.withColumn(
            "start", explode(sequence(lit(1), greatest(length("disease"), lit(1))))
        )
        .withColumn("size", explode(sequence(lit(1), lit(NGRAM_LENGTH))))
        .withColumn("gram", substr("disease", "start", "size"))
        .filter(length("gram") == col("size"))
    )
    candidates = ngrams.join(
        names.withColumn("gram", substring("name", 1, NGRAM_LENGTH)),
        [*scope_keys, "gram"],
    )
    return candidates.filter(position("name", "disease") == col("start"))
