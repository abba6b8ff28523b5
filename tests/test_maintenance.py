"""Test incremental table maintenance with replays, interrupted writes and late-arriving data."""

from datetime import datetime

import pytest

from shelfloom.plans.maintenance.catalog import (
    StoredCatalog,
    catalog_upsert,
    read_catalog_version,
)
from shelfloom.plans.maintenance.neighbors import (
    neighbor_features_refresh,
    recompute_affected_rows,
)
from shelfloom.plans.maintenance.ratings import (
    StoredRatings,
    rating_features_incremental,
)
from shelfloom.sources.batch_tables import INITIAL_VERSION, KeyedTable
from shelfloom.sources.schemas import PRODUCT_UPDATES_SCHEMA
from shelfloom.sources.tables import read_table, create_small_df
from tests.support import awkward
from tests.support.failures import stop_while_writing
from tests.support.tables import (
    assert_matches_sql,
    assert_same_rows,
    get_file_mtimes,
    write_tables,
)

JOBS = [catalog_upsert, rating_features_incremental, neighbor_features_refresh]


@pytest.mark.parametrize("snapshot_every", [1, 2, 10])
def test_keyed_table_merges_each_batch_exactly_once(spark, tmp_path, snapshot_every):
    schema = "key string, value int"

    def make_df(*pairs):
        return create_small_df(
            spark, [{"key": key, "value": value} for key, value in pairs], schema
        )

    table = KeyedTable(spark, str(tmp_path), schema, "key", snapshot_every)
    initial_rows = [("a", 1), ("a", 2), ("b", 3), ("c", 4), ("c", 4), (None, 5)]
    table.initialize(make_df(*initial_rows))
    table.merge(0, make_df(("a", 6), ("d", 7)), deletes=make_df(("b", None)))
    table.merge(4, make_df(("b", 8)), deletes=make_df(("d", None)))
    table.merge(4, make_df(("b", -1)))
    table.merge(5, make_df(("a", 9)))
    table.initialize(make_df())

    assert table.version() == 5
    assert_same_rows(table.read().collect(), [("a", 9), ("b", 8), *initial_rows[3:]])
    assert_same_rows(table.read(0).collect(), [("a", 6), ("d", 7), *initial_rows[3:]])
    assert_same_rows(table.read(INITIAL_VERSION).collect(), initial_rows)


@pytest.mark.parametrize("job", JOBS)
def test_new_rows_are_merged_and_rerun_is_idempotent(spark, awkward_dir, tmp_path, job):
    mid_quarter = datetime(2024, 2, 15), datetime(2024, 8, 2)
    initial_tables = {
        "products": awkward.PRODUCTS,
        "product_updates": [
            row for row in awkward.PRODUCT_UPDATES if row[3] < mid_quarter[0]
        ],
        "reviews": [row for row in awkward.REVIEWS if row[-1] < mid_quarter[1]],
    }
    out = tmp_path / "out"
    job(spark, write_tables(tmp_path / "earlier", **initial_tables), str(out))
    job(spark, awkward_dir, str(out))
    mtimes_before = get_file_mtimes(out)
    assert_matches_sql(job(spark, awkward_dir, str(out)), job, awkward_dir)
    assert get_file_mtimes(out) == mtimes_before


@pytest.mark.parametrize("job", JOBS)
def test_merges_same_timestamp_out_of_order_and_redelivered_rows(spark, tmp_path, job):
    def make_update(update_id, changed_month, received_month, asin, price):
        timestamps = datetime(2023, changed_month, 1), datetime(2023, received_month, 1)
        return update_id, "upsert", *timestamps, asin, "", price

    def make_review(review_id, month, overall):
        return (
            review_id,
            "U1",
            awkward.A1,
            overall,
            None,
            None,
            None,
            datetime(2023, month, 1),
        )

    updates = [make_update(1, 2, 8, awkward.A2, 2.0)]
    reviews = [make_review(1, 8, 5.0), make_review(2, 5, 1.0)]
    batches = {
        "equal": ([make_update(2, 3, 8, awkward.A2, 20.0)], [make_review(3, 8, 2.0)]),
        "earlier": ([make_update(3, 1, 1, awkward.A3, 30.0)], [make_review(4, 1, 4.0)]),
        "redelivered": (updates[:1], reviews[1:]),
    }
    for name, (batch_updates, batch_reviews) in {"first": ([], []), **batches}.items():
        updates = updates + batch_updates
        reviews = reviews + batch_reviews
        tables = {
            "products": awkward.PRODUCTS,
            "product_updates": updates,
            "reviews": reviews,
        }
        data_dir = write_tables(tmp_path / name, **tables)
        assert_matches_sql(job(spark, data_dir, str(tmp_path / "out")), job, data_dir)


def test_rejects_review_table_missing_previously_merged_rows(
    spark, empty_dir, tmp_path
):
    data_dir = write_tables(tmp_path, reviews=awkward.REVIEWS[:1])
    out = str(tmp_path / "out")
    rating_features_incremental(spark, data_dir, out)
    with pytest.raises(ValueError, match="2023-01-01"):
        rating_features_incremental(spark, empty_dir, out)


def test_interrupted_merge_preserves_last_committed_catalog(
    spark, awkward_dir, tmp_path
):
    out = str(tmp_path / "out")
    with stop_while_writing("catalog/changes", nth=2):
        catalog_upsert(spark, awkward_dir, out)
    catalog = StoredCatalog(spark, out)
    assert {row.update_id for row in catalog.products().collect()} == {None, 1}
    assert read_catalog_version(spark, out, 0).count() == len(awkward.PRODUCTS)
    with pytest.raises(ValueError, match="no complete version 2"):
        read_catalog_version(spark, out, 2)

    assert_matches_sql(
        catalog_upsert(spark, awkward_dir, out), catalog_upsert, awkward_dir
    )
    assert sorted(row.update_id for row in catalog.quarantine.read().collect()) == [
        8,
        9,
        10,
        11,
    ]


@pytest.mark.parametrize(("table_name", "nth"), [("changes/", 4), ("snapshots/", 1)])
def test_interrupted_rating_merge_resumes(
    spark, awkward_dir, tmp_path, table_name, nth
):
    job = rating_features_incremental
    with stop_while_writing(table_name, nth=nth):
        job(spark, awkward_dir, str(tmp_path))
    assert_matches_sql(job(spark, awkward_dir, str(tmp_path)), job, awkward_dir)
    ratings_df = (
        StoredRatings(spark, str(tmp_path)).table.read().where(f"asin = '{awkward.A1}'")
    )
    assert ratings_df.select("countRating", "meanRating").collect() == [(4, 3.5)]


def test_refresh_recomputes_only_changed_and_referencing_products(spark, awkward_dir):
    changes_df = create_small_df(
        spark, [{"asin": awkward.A4, "change_type": "upsert"}], PRODUCT_UPDATES_SCHEMA
    )
    refreshed_df = recompute_affected_rows(
        read_table(spark, awkward_dir, "products"), changes_df
    )
    assert sorted(row.asin for row in refreshed_df.collect()) == [
        awkward.A1,
        awkward.A4,
        awkward.A5,
    ]


def test_second_refresh_skips_already_processed_updates(spark, tmp_path):
    out = str(tmp_path / "out")
    ts = datetime(2023, 1, 1)
    updates = [(1, "upsert", ts, ts, awkward.A4), (2, "upsert", ts, ts, awkward.A7)]
    for n in (1, 2):
        tables = {"products": awkward.PRODUCTS, "product_updates": updates[:n]}
        neighbor_features_refresh(spark, write_tables(tmp_path / str(n), **tables), out)
    second_batch_df = spark.read.parquet(f"{out}/neighbor_prices/changes/batch=1")
    assert sorted(row.asin for row in second_batch_df.collect()) == [
        awkward.A6,
        awkward.A7,
    ]
