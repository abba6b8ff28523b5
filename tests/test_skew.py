"""Test that hot keys and large groups are distributed across tasks without changing results."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, spark_partition_id, when

from shelfloom.operators.joins import find_hot_keys, skew_lookup_join, skew_inner_join
from shelfloom.operators.ordering import preceding, with_running_totals, top_k_per_group
from shelfloom.sources.scratch import materialize
from shelfloom.sources.tables import create_small_df
from tests.support.tables import assert_same_rows, records, settings

# Disable auto-broadcast and partition coalescing so a small input behaves like a large table.
LARGE_TABLE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.coalescePartitions.enabled": False,
    "spark.sql.shuffle.partitions": 48,
}
N_ROWS = 30_000


def make_skewed_df(spark, hot_key):
    key = when(col("id") % 3 == 0, lit(hot_key)).otherwise(col("id") % 5000)
    ids_df = spark.range(N_ROWS, numPartitions=16)
    return ids_df.select(key.alias("key"), F.hash("id").alias("load"))


@pytest.mark.parametrize("adaptive", [True, False])
@pytest.mark.parametrize(
    ("how", "hot_key"),
    [("left", 7), ("left", None), ("inner", 7), ("left_semi", 7), ("left_anti", None)],
)
def test_hot_key_is_split_when_joined_to_aggregate(spark, adaptive, how, hot_key):
    df = make_skewed_df(spark, hot_key)
    lookup_df = spark.range(8000).groupBy((col("id") % 4000).alias("key")).count()
    with settings(
        spark, {**LARGE_TABLE_SETTINGS, "spark.sql.adaptive.enabled": adaptive}
    ):
        baseline_df = df.join(lookup_df, "key", how)
        balanced_df = skew_lookup_join(df, lookup_df, "key", how)
        balanced = balanced_df.withColumn("task", spark_partition_id()).toArrow()
        baseline = baseline_df.withColumn("task", spark_partition_id()).toArrow()
    assert np.bincount(baseline["task"]).max() >= N_ROWS / 3
    assert np.bincount(balanced["task"]).max() < N_ROWS / 12
    sort_keys = [("key", "ascending"), ("load", "ascending")]
    assert balanced.drop("task").sort_by(sort_keys) == baseline.drop("task").sort_by(
        sort_keys
    )


def test_inner_join_balances_partitions_with_skew_on_either_side(spark):
    left = make_skewed_df(spark, 7)
    right = make_skewed_df(spark, 8).withColumnRenamed("load", "other")
    with settings(spark, LARGE_TABLE_SETTINGS):
        joined = (
            skew_inner_join(left, right, "key")
            .withColumn("task", spark_partition_id())
            .toArrow()
        )
    assert np.bincount(joined["task"]).max() < joined.num_rows / 8
    sort_keys = [(name, "ascending") for name in ("key", "load", "other")]
    assert joined.drop("task").sort_by(sort_keys) == left.join(
        right, "key"
    ).toArrow().sort_by(sort_keys)


@pytest.mark.parametrize("group", [[], ["group"]])
def test_sliced_running_totals_match_brute_force(spark, group):
    rng = random.Random(3)
    rows = [
        {
            "group": rng.choice(["big"] * 5 + ["small", None]),
            "at": ts,
            "n": rng.randint(0, 9),
        }
        for ts in range(300)
    ]
    table = materialize(create_small_df(spark, rows, "group string, at int, n int"))
    result = with_running_totals(
        table, [desc("at")], {"n": col("n")}, group, rows_per_slice=20
    )

    def build_expected_row(row):
        group_rows = [
            other for other in rows if all(other[name] == row[name] for name in group)
        ]
        running_total = sum(
            other["n"] for other in group_rows if other["at"] >= row["at"]
        )
        return {
            **row,
            "running_n": running_total,
            "total_n": sum(other["n"] for other in group_rows),
        }

    assert_same_rows(records(result), map(build_expected_row, rows))


def test_sliced_preceding_sums_and_maxima_match_brute_force(spark):
    rng = random.Random(4)
    groups = ["big"] * 5 + ["small", None]
    rows = [(rng.choice(groups), ts, rng.randint(0, 99)) for ts in range(300)]
    df = spark.createDataFrame(rows, ["group", "at", "n"])
    table = materialize(df.withColumn("top", col("n")))
    result = preceding(table, ["at"], ["group"], ["n"], ["top"], rows_per_slice=20)

    def build_expected_row(group, ts, _):
        prior_values = [
            n for row_group, row_ts, n in rows if row_group == group and row_ts < ts
        ]
        return (
            group,
            ts,
            sum(prior_values) if prior_values else None,
            max(prior_values, default=None),
        )

    assert_same_rows(result.collect(), [build_expected_row(*row) for row in rows])


def test_finds_hot_keys_in_scalar_and_array_columns(spark):
    df = make_skewed_df(spark, 7).selectExpr("key", "array_repeat(8L, 300) AS ids")
    with settings(spark, LARGE_TABLE_SETTINGS):
        assert sorted(find_hot_keys(df, "key", "ids")) == [7, 8]


def test_top_k_limit_is_applied_before_shuffle(spark, capsys):
    top_k_per_group(make_skewed_df(spark, 7), ["key"], ["load"], 10).explain()
    pre_shuffle_plan = capsys.readouterr().out.split("Exchange")[-1]
    assert "WindowGroupLimit" in pre_shuffle_plan
