"""Test point-in-time review features: scan counts, edge-case rows and long histories."""

from datetime import datetime
from functools import partial
from unittest.mock import patch

import pytest

from shelfloom.operators import history, joins
from shelfloom.operators.ordering import preceding
from shelfloom.plans.models.reviews import rating_examples_build
from shelfloom.sources.scratch import materialize
from shelfloom.sources.tables import read_tables
from tests.support.tables import (
    assert_matches_sql,
    assert_same_rows,
    settings,
    write_tables,
)

NO_BROADCASTS = {"spark.sql.autoBroadcastJoinThreshold": -1}


def test_features_materialize_once_and_scan_for_hot_keys_once(spark, awkward_dir):
    tables = read_tables(spark, awkward_dir, "reviews", "products", "product_updates")
    with (
        settings(spark, NO_BROADCASTS),
        patch.object(history, "materialize", wraps=materialize) as materialize_spy,
        patch.object(joins, "_heaviest", wraps=joins._heaviest) as hot_key_scan_spy,
    ):
        history.build_point_in_time_features(*tables)
    assert (materialize_spy.call_count, hot_key_scan_spy.call_count) == (1, 1)


@pytest.mark.parametrize("long_group", ["long", None])
def test_only_large_groups_are_materialized_in_slices(spark, long_group):
    rows = [(long_group, ts, 1) for ts in range(50)]
    rows += [(f"short {i}", ts, 1) for i in range(30) for ts in range(3)]
    table = materialize(spark.createDataFrame(rows, "group string, at int, n int"))
    counts_df = preceding(table, ["at"], ["group"], ["n"], rows_per_slice=20)

    slice_files = set(counts_df.inputFiles()) - set(table.rows.inputFiles())
    assert spark.read.parquet(*slice_files).count() == 50
    assert_same_rows(
        counts_df.collect(), [(group, ts, ts or None) for group, ts, _ in rows]
    )


def test_ungrouped_table_is_sliced_as_one_group(spark):
    table = materialize(spark.range(50).selectExpr("id", "1 AS n"))
    counts_df = preceding(table, ["id"], [], ["n"], rows_per_slice=20)
    assert_same_rows(counts_df.collect(), [(i, i or None) for i in range(50)])


def test_examples_match_sql_when_long_histories_are_sliced(
    spark, awkward_dir, monkeypatch
):
    monkeypatch.setattr(history, "preceding", partial(preceding, rows_per_slice=2))
    with settings(spark, NO_BROADCASTS):
        examples_df = rating_examples_build(spark, awkward_dir)
        assert_matches_sql(examples_df, rating_examples_build, awkward_dir)


def test_history_does_not_leak_across_null_keys_null_times_ties_or_duplicates(
    spark, tmp_path
):
    earlier = datetime(2024, 1, 1)
    later = datetime(2024, 8, 1)
    # Synthetic data. One reviewer has the same ID as the product.
    reviews = [
        (1, "A", "A", 5.0, earlier),
        (1, "A", "A", 5.0, earlier),
        (2, "", "A", 1.0, earlier),
        (3, "A", "A", 2.0, later),
        (4, None, None, 4.0, earlier),
        (5, None, None, 4.0, later),
        (6, "", "A", 3.0, None),
    ]
    columns = "review_id", "reviewer_id", "asin", "overall", "received_at"
    data_dir = write_tables(
        tmp_path,
        reviews=[dict(zip(columns, review)) for review in reviews],
        products=[("A", "a", 10.0), ("A", "a", 20.0), (None, "b", 1.0)],
        product_updates=[(1, "upsert", earlier, earlier, "A", "a", 7.0)],
    )
    with settings(spark, NO_BROADCASTS):
        examples = rating_examples_build(spark, data_dir).collect()
    expected = [
        (1, "train", 5.0, 15.0, None, 3.0, 1, None, 0),
        (2, "train", 1.0, 15.0, None, 3.0, 1, 3.0, 1),
        (3, "test", 2.0, 7.0, None, 3.0, 3, 5.0, 1),
        (4, "train", 4.0, None, None, None, 0, None, 0),
        (5, "test", 4.0, None, None, None, 0, None, 0),
        (6, "test", 3.0, 15.0, None, None, 0, None, 0),
    ]
    assert_same_rows(examples, expected)
