"""Tests that lookup joins broadcast only small tables and otherwise handle skew without changing the result."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    lit,
    repeat,
    spark_partition_id,
    when,
)

from caretrail.operators import joins
from caretrail.operators.joins import (
    BROADCAST_LIMIT_SETTING,
    can_broadcast,
    join_lookup,
    bloom_prefilter,
    with_join_hint,
)
from tests.support import (
    assert_rows,
    physical_plan,
    recorded_actions,
    create_skew_sensitive_session,
)


def make_skewed_facts(session, rows=6000):
    """Build a fact table where a third of the rows share a hot key and another third have a null key."""
    key = when(col("id") < rows / 3, "hot").when(
        col("id") < rows * 2 / 3, col("id").cast("string")
    )
    return session.range(rows).withColumn("key", key)


def make_lookup_df(session):
    rows = [("hot", 1), ("hot", 2), ("2500", 3), ("absent", 4), (None, 5)]
    return session.createDataFrame(rows, "key string, value int")


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_shuffled_lookup_join_matches_plain_join(shuffling_spark, how):
    facts_df = make_skewed_facts(shuffling_spark)
    lookup_df = make_lookup_df(shuffling_spark)
    joined_df = join_lookup(facts_df, lookup_df, "key", how)
    assert "Broadcast" not in physical_plan(joined_df)
    assert_rows(joined_df, facts_df.join(lookup_df, "key", how))


def test_hot_and_null_keys_are_split_across_partitions(spark):
    session = create_skew_sensitive_session(spark)
    facts_df = make_skewed_facts(session, rows=60_000).repartition(16)
    joined_df = join_lookup(
        facts_df, make_lookup_df(session).filter("value != 2"), "key", "left"
    )
    partition_stats_df = (
        joined_df.withColumn("task", spark_partition_id())
        .groupBy("task")
        .agg(count("*"), F.max("id"))
    )
    partition_sizes = [size for _, size, _ in partition_stats_df.collect()]
    assert sum(partition_sizes) == 60_000
    assert max(partition_sizes) < 6_000


def test_skew_join_applies_between_aggregations_on_join_key(spark):
    session = create_skew_sensitive_session(spark)
    facts_df = make_skewed_facts(session, rows=60_000).repartition(16)
    totals_df = (
        make_lookup_df(session).groupBy("key").agg(F.sum("value").alias("value"))
    )
    result_df = (
        join_lookup(facts_df, totals_df, "key", "inner")
        .groupBy("key")
        .agg(F.max("id"), F.sum("value"))
    )
    assert_rows(result_df, [("hot", 19_999, 60_000)])
    assert "skew=true" in physical_plan(result_df)


def test_small_lookup_is_broadcast(spark):
    plan = physical_plan(
        join_lookup(make_skewed_facts(spark), make_lookup_df(spark), "key", "left")
    )
    assert "BroadcastHashJoin" in plan
    assert "Exchange hashpartitioning" not in plan


@pytest.mark.parametrize(
    ("session", "rows", "strategy"),
    [
        ("spark", 10, "BroadcastHashJoin"),
        ("shuffling_spark", 500, "ShuffledHashJoin"),
        ("shuffling_spark", 501, "SortMergeJoin"),
    ],
)
def test_hash_join_requires_small_build_side_partitions(
    request, monkeypatch, session, rows, strategy
):
    monkeypatch.setattr(joins, "HASH_TABLE_BYTES", 1000)
    session = request.getfixturevalue(session)
    assert strategy in physical_plan(
        session.range(10**9).join(with_join_hint(session.range(rows)), "id", "left")
    )


def test_can_broadcast_measures_size_when_estimate_exceeds_limit(spark):
    session = spark.newSession()
    session.conf.set(BROADCAST_LIMIT_SETTING, "10000")
    lookup_df = session.range(100_000).withColumn("text", repeat(lit("x"), 100))
    assert can_broadcast(lookup_df.filter("id < 50"))
    assert not can_broadcast(lookup_df.filter("id < 100"))


def test_can_broadcast_caches_size_and_checks_current_limit(spark):
    session = spark.newSession()
    session.conf.set(BROADCAST_LIMIT_SETTING, "10000")
    lookup_df = session.range(100_000).filter("id < 50")
    with recorded_actions(session) as executed_dfs:
        assert can_broadcast(lookup_df) and can_broadcast(lookup_df)
        session.conf.set(BROADCAST_LIMIT_SETTING, "100")
        assert not can_broadcast(lookup_df)
    assert len(executed_dfs) == 1


def test_bloom_prefilter_keeps_all_matches_with_few_false_positives_regardless_of_broadcast_limit(
    shuffling_spark,
):
    assert (
        bloom_prefilter(
            make_skewed_facts(shuffling_spark),
            make_lookup_df(shuffling_spark).select("key"),
        ).count()
        == 4001
    )
    filtered_df = bloom_prefilter(
        shuffling_spark.range(300_000), shuffling_spark.range(100_000)
    )
    match_count, total_count = filtered_df.agg(
        count_if(col("id") < 100_000), count("*")
    ).first()
    assert match_count == 100_000 and total_count < 100_020
