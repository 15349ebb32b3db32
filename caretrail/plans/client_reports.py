"""Jobs that produce all of a client's deliverables in one run. Each is safe to interrupt and rerun."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, lit, struct

from caretrail.functions.dates import REPORTING_MONTHS, REPORTING_PERIODS, Periods
from caretrail.operators import (
    audiences,
    engagement,
    peers,
    reach,
    roster,
    samples,
    traffic,
)
from caretrail.operators.catalog import with_url_keys
from caretrail.operators.curation import explode_diseases
from caretrail.operators.joins import join_lookup, prefilter_by_keys
from caretrail.operators.reshape import union_batches
from caretrail.plans import ingestion
from caretrail.plans.dataset import Dataset
from caretrail.plans.target_lists import BENCHMARK_DIMENSIONS
from caretrail.session import run_concurrently
from caretrail.sources.extract_sets import VersionedExtractStore
from caretrail.sources.extracts import store_extract, store_extracts
from caretrail.sources.scratch import materialize
from caretrail.sources.tables import check_schemas, store_parquet
from caretrail.sources.versions import VersionedOutput

# Reports generated for every submitted list, mapped to the column summed as a control total.
LIST_REPORT_MEASURES = {
    "npi_summary_target_lists": "has_event",
    "select_cohort": "has_event",
    "target_list_overview": "members",
    "target_list_benchmark": "members",
    "specialty_frequency": "active_visitors",
    "sessions_by_site_category": "sessions",
    "pharma_sessions_by_disease": "sessions",
    "top_hosts": "sessions",
}


def submitted_list_reports(
    spark: SparkSession,
    data_dir: str,
    lists_csv: str,
    output_dir: str | None = None,
    periods: Periods = REPORTING_PERIODS,
    months: Sequence[date] = REPORTING_MONTHS,
    designation: str | None = "Physician",
    specialty_contains: str | None = "Onc",
) -> DataFrame:
    """Write eight reports per list in a directory of submitted files, and return control totals of the stored output.

    Each report holds the list's rows from the job of the same name; ``designation`` and ``specialty_contains`` filter
    the audience of ``select_cohort``. All lists share two scans of the page views, but each is published independently
    under ``list_reports``: resubmitting a list replaces only that list's reports.
    """
    check_schemas(spark, data_dir, ["web_events", "visitors", "url_categories"])
    data = Dataset(spark, data_dir, lists_csv)
    lists = data.target_lists.select("list_name").distinct()
    members = data.members(*engagement.PROFILE_COLUMNS)
    flagged = roster.flag_excluded_visitors(data.visitors)
    lists = materialize(lists)
    engagement_reports, content_reports = run_concurrently(
        spark,
        partial(_build_engagement_reports, data, lists, members, periods, months),
        partial(_build_content_reports, data, members),
    )
    selected = roster.select_cohort(
        roster.filter_visitors(flagged, designation, specialty_contains),
        data.target_lists,
    )
    # Every selected visitor is a list member, so the summary already has their has_event flag.
    active = engagement_reports["npi_summary_target_lists"].filter(
        col("has_event") == 1
    )
    engagement_reports["select_cohort"] = roster.flag_has_event(
        selected, active
    ).select(audiences.SELECTION)

    with VersionedExtractStore(spark, output_dir, "list_reports", "list_name").publish(
        lists, engagement_reports | content_reports
    ) as stored:
        measure_dfs = [
            stored[name].select(
                "list_name", lit(name), lit(1), col(measure).cast("bigint")
            )
            for name, measure in LIST_REPORT_MEASURES.items()
        ]
        zero_totals = lists.select(
            "list_name", explode(lit(list(LIST_REPORT_MEASURES))), lit(0), lit(0)
        )
        aligned_dfs = [
            df.toDF("list_name", "report_name", "n", "measure")
            for df in (zero_totals, *measure_dfs)
        ]
        agg_exprs = [
            F.sum("n").alias("row_count"),
            F.sum("measure").alias("measure_total"),
        ]
        return materialize(
            union_batches(*aligned_dfs)
            .groupBy("list_name", "report_name")
            .agg(*agg_exprs)
        )


def summarize_sampled_lists(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    seed: int = 0,
    size: int = 1000,
    physicians_size: int = 10000,
    active_views: int = 5,
) -> DataFrame:
    """Sample four random target lists, save them in the submission format, and write their engagement extracts.

    Three match ``sample_target_lists``. The fourth, ``active``, holds the visitors from ``active_views`` randomly
    sampled page views. The lists are read back from their files before being summarised, so they also include visitors
    who share an NPI with a sampled visitor. The ``drawn`` column flags the sampled visitors.
    """
    data = Dataset(spark, data_dir)
    sample_dfs = run_concurrently(
        spark,
        partial(samples.roster_samples, data.visitors, size, physicians_size, seed),
        partial(
            samples.visitors_behind_views,
            data.events,
            data.visitors,
            active_views,
            seed,
        ),
    )
    write_options = {"split_by": col("list_name"), "expected": samples.LIST_NAMES}
    with VersionedOutput(spark, output_dir, "sampled_lists").publish() as version_dir:
        stored = store_extract(
            union_batches(*sample_dfs), f"{version_dir}/lists", **write_options
        )
        members = Dataset(spark, data_dir, f"{version_dir}/lists").members(
            "visitor_id", *engagement.PROFILE_COLUMNS
        )
        join_key = struct("list_name", "dg_id", "visitor_id").alias("entry")
        flagged = join_lookup(
            members.select("*", join_key),
            stored.select(join_key, lit(1).alias("drawn")),
            "entry",
            "left",
        )
        flagged, passthrough_cols = materialize(
            flagged.fillna({"drawn": 0}).drop("entry")
        ), ["visitor_id", "drawn"]
        summary = engagement.npi_summary(
            data.events, flagged, data.catalog, ["list_name"], carried=passthrough_cols
        )
        return store_extract(summary, f"{version_dir}/rows", **write_options)


def publish_pharma_reports(
    spark: SparkSession,
    data_dir: str,
    workbook_inbox: str,
    output_dir: str | None = None,
    min_sites: int = 4,
) -> DataFrame:
    """Publish the pharma share, peer and reach extracts as one version, and return monthly totals of the stored output.

    Reach uses the headcounts of the last workbook by file name that has any; if there is none, its extracts are empty.
    Workbooks are stored and quarantined by ``read_universe_reports``, and the version's ``quarantine`` holds
    the anonymous traffic with an invalid date or domain. Page views are scanned once for share and once for reach.
    """
    check_schemas(
        spark, data_dir, ["web_events", "visitors", "url_categories", "unknown_traffic"]
    )
    data = Dataset(spark, data_dir)

    def write_share_extracts(version_dir: str) -> DataFrame:
        traffic.rejected_unknown_traffic(data.table("unknown_traffic")).write.parquet(
            f"{version_dir}/quarantine"
        )
        monthly = materialize(data.site_months())
        bridge = explode_diseases(data.catalog.rows)
        extracts = {
            "authorized_share_monthly": monthly,
            "authorized_share_by_disease": traffic.authorized_share_by_disease(
                monthly, bridge
            ),
            "peer_benchmark_monthly": peers.peer_benchmark_monthly(
                monthly, bridge, min_sites
            ),
        }
        return _monthly_totals(
            store_extracts(extracts, version_dir), "authorized_visits", "total_visits"
        )

    def write_reach_extracts(version_dir: str) -> DataFrame:
        headcounts = ingestion.read_universe_reports(spark, workbook_inbox, output_dir)
        [latest_file] = headcounts.agg(F.max("file_name")).first()
        coverage = reach.universe_coverage(
            headcounts.filter(col("file_name").eqNullSafe(latest_file))
        )
        reach_dfs = reach.site_and_firm_reach(
            data.events, data.visitors, data.catalog, coverage
        )
        extracts = dict(zip(["site_reach", "firm_reach"], reach_dfs))
        return _monthly_totals(
            store_extracts(extracts, version_dir),
            "npi_numbers",
            "total_universe",
            latest_file,
        )

    with VersionedOutput(spark, output_dir, "pharma_reports").publish() as version_dir:
        totals = run_concurrently(
            spark,
            partial(write_share_extracts, version_dir),
            partial(write_reach_extracts, version_dir),
        )
        return store_parquet(union_batches(*totals), f"{version_dir}/report")


def _build_engagement_reports(
    data: Dataset,
    lists: DataFrame,
    members: DataFrame,
    periods: Periods,
    months: Sequence[date],
) -> dict[str, DataFrame]:
    """Build the reports derived from a single NPI summary of the lists and the baseline cohort."""
    all_members = materialize(audiences.with_baseline(members, data.cohort))
    combined_summary = materialize(
        engagement.npi_summary(
            data.events, all_members, data.catalog, audiences.AUDIENCE, periods, months
        )
    )
    list_summary = combined_summary.filter("not is_baseline").drop("is_baseline")
    return {
        "npi_summary_target_lists": list_summary,
        "target_list_overview": audiences.audience_overview(list_summary, lists),
        "target_list_benchmark": audiences.compare_with_baseline(
            combined_summary, BENCHMARK_DIMENSIONS
        ),
        "specialty_frequency": audiences.specialty_frequency(
            list_summary, ["list_name"]
        ),
    }


def _build_content_reports(data: Dataset, members: DataFrame) -> dict[str, DataFrame]:
    """Build the reports derived from the members' page views, which are filtered and materialized once."""
    filtered_events = prefilter_by_keys(data.events, members.select("dg_id"))
    keyed = with_url_keys(filtered_events, "url", data.hcp_brands)
    filtered_events = materialize(
        keyed.select("dg_id", "session_id", "host", "clean_url", "root")
    )
    views = audiences.member_events(
        filtered_events, members.select("list_name", "dg_id", "primary_specialty")
    )
    return {
        "sessions_by_site_category": audiences.sessions_by_site_category(
            views, data.catalog
        ),
        "pharma_sessions_by_disease": audiences.pharma_sessions_by_disease(
            views, data.catalog
        ),
        "top_hosts": audiences.top_hosts(views),
    }


def _monthly_totals(
    extracts: dict[str, DataFrame],
    numerator: str,
    denominator: str,
    universe_file: str | None = None,
) -> DataFrame:
    columns = ["month", numerator, denominator]
    measure_dfs = [
        df.select(lit(name).alias("extract_name"), *columns)
        for name, df in extracts.items()
    ]
    return (
        union_batches(*measure_dfs)
        .groupBy("extract_name", "month")
        .agg(
            count("*").alias("row_count"),
            F.sum(numerator).alias("numerator_total"),
            F.sum(denominator).alias("denominator_total"),
            lit(universe_file).cast("string").alias("universe_file"),
        )
    )
