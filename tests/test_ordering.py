"""Tests comparing ordering operators with the single-task window functions they replace."""

from __future__ import annotations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    desc_nulls_last,
    lit,
    nullifzero,
    pmod,
    row_number,
    when,
)

from caretrail.operators.ordering import (
    first_per_key,
    sample_rows,
    top_k,
    with_row_id,
    with_running_total,
)
from caretrail.operators.reshape import drill_down, union_batches
from tests.support import assert_rows, physical_plan


@pytest.fixture(scope="module")
def rows(shuffling_spark):
    """Return a skewed DataFrame with half its rows in one group, a null group, and tied and null scores."""
    group = when(col("id") < 1500, "hot").when(
        col("id") < 2700, pmod("id", lit(40)).cast("string")
    )
    score = nullifzero(pmod(F.hash("id"), lit(17)))
    return shuffling_spark.range(3000).withColumns({"group": group, "score": score})


@pytest.mark.parametrize("within", [[], ["group"]])
def test_row_ids_have_no_gaps_across_partitions(rows, within):
    order_by = [desc_nulls_last("score"), "id"]
    expected_df = rows.withColumn(
        "number", row_number().over(Window.partitionBy(*within).orderBy(*order_by))
    )
    assert_rows(with_row_id(rows, "number", order_by, within, start=1), expected_df)


@pytest.mark.parametrize("within", [[], ["group"]])
def test_running_totals_accumulate_across_partitions(rows, within):
    expected_df = rows.withColumn(
        "before",
        F.sum("id").over(Window.partitionBy(*within).orderBy("id")) - col("id"),
    )
    assert_rows(with_running_total(rows, "before", "id", ["id"], within), expected_df)


@pytest.mark.parametrize("reverse", [False, True])
def test_first_per_key_returns_complete_rows(rows, reverse):
    window = Window.partitionBy("group")
    order_by = [desc(name) if reverse else name for name in ("score", "id")]
    ranked_df = rows.withColumns(
        {
            "size": count("*").over(window),
            "rank": row_number().over(window.orderBy(*order_by)),
        }
    )
    first_rows_df = first_per_key(
        rows, ["group"], ["score", "id"], {"size": count("*")}, reverse
    )
    assert "Window" not in physical_plan(first_rows_df)
    assert_rows(first_rows_df, ranked_df.filter("rank = 1").drop("rank"))


@pytest.mark.parametrize("k", [3, 1200])
def test_top_k_breaks_ties_by_name_ascending(rows, k):
    rank = row_number().over(Window.partitionBy("group").orderBy(desc("score"), "id"))
    expected_df = rows.select("group", rank.alias("place"), "id", "score").filter(
        col("place") <= k
    )
    assert_rows(top_k(rows, "score", "id", k, ["group"]), expected_df)


def test_top_k_is_applied_before_shuffle(rows):
    assert "Partial" in physical_plan(top_k(rows, "score", "id", 3, ["group"]))


def test_sample_has_exact_size_and_is_deterministic_and_uniform(rows):
    sample = sample_rows(rows, 400, "id", seed=7).collect()
    assert len(set(sample)) == 400
    assert abs(sum(row.group == "hot" for row in sample) - 200) <= 50
    assert_rows(sample_rows(rows.repartition(7), 400, "id", seed=7), sample)
    assert len(set(sample) & set(sample_rows(rows, 400, "id", seed=8).collect())) < 100


def test_group_smaller_than_sample_size_keeps_all_rows(rows):
    sizes = dict(
        sample_rows(rows, 50, "id", within=["group"]).groupBy("group").count().collect()
    )
    assert (sizes["hot"], sizes[None], sizes["7"]) == (50, 50, 30)


def test_batches_are_unioned_by_column_name(spark):
    first_df = spark.createDataFrame([(1, "x"), (1, "x")], "id int, a string")
    second_df = spark.createDataFrame([(True, 2)], "b boolean, id int")
    union_df = union_batches(first_df, second_df)
    assert_rows(union_df, [(1, "x", None), (1, "x", None), (2, None, True)])
    assert_rows(drill_down(union_df, "id = 2", ["b"]), [(True,)])
