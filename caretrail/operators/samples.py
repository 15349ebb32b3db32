"""Reproducible random target lists with columns ``list_name``, ``visitor_id``, ``dg_id`` and ``npi_number``."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, struct

from caretrail.operators import roster
from caretrail.operators.ordering import sample_by_weight, sample_rows
from caretrail.operators.reshape import union_batches
from caretrail.sources.scratch import materialize

ANY_NPI, ONCOLOGY, PHYSICIANS, ACTIVE = LIST_NAMES = (
    "any_npi",
    "oncology",
    "physicians",
    "active",
)


def roster_samples(
    visitors: DataFrame, size: int, physicians_size: int, seed: int
) -> DataFrame:
    """Draw three independent uniform samples of NPI holders: all holders, oncologists and cohort physicians."""
    npi_holders = roster.filter_visitors(visitors, require_npi=True)
    sample_specs = {
        ANY_NPI: (npi_holders, size),
        ONCOLOGY: (roster.filter_visitors(npi_holders, specialty_contains="Onc"), size),
        PHYSICIANS: (
            roster.filter_visitors(roster.select_cohort(npi_holders), "Physician"),
            physicians_size,
        ),
    }
    sample_key = struct("dg_id", "visitor_id")
    samples = [
        sample_rows(
            _to_target_list(population, name).withColumn("row", sample_key),
            n,
            "row",
            f"{seed}/{name}",
        ).drop("row")
        for name, (population, n) in sample_specs.items()
    ]
    return union_batches(*samples)


def visitors_behind_views(
    events: DataFrame, visitors: DataFrame, n_views: int, seed: int
) -> DataFrame:
    """Sample NPI holders weighted by activity: draw ``n_views`` of their page views uniformly and return the visitors.

    Only per-visitor counts are needed, which avoids sorting the page views or joining them to the roster.
    """
    npi_holders = roster.filter_visitors(visitors, require_npi=True)
    view_counts = materialize(
        events.groupBy("dg_id").count().join(npi_holders, "dg_id", "semi")
    )
    sampled = sample_by_weight(
        view_counts, n_views, "count", "dg_id", f"{seed}/{ACTIVE}"
    )
    return _to_target_list(npi_holders.join(sampled, "dg_id", "semi"), ACTIVE)


def _to_target_list(visitors: DataFrame, name: str) -> DataFrame:
    return visitors.select(
        lit(name).alias("list_name"), "visitor_id", "dg_id", "npi_number"
    )
