"""Incremental refresh of stored neighbor prices for products affected by catalog updates."""

from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shelfloom.operators import changes
from shelfloom.operators.joins import skew_lookup_join
from shelfloom.operators.links import (
    find_hot_ids,
    explode_links,
    get_catalog_ids,
    neighbor_prices,
)
from shelfloom.plans.maintenance.update_log import UpdateLog
from shelfloom.session import run_concurrently
from shelfloom.sources.batch_tables import INITIAL_VERSION, KeyedTable
from shelfloom.sources.outputs import OutputFolder
from shelfloom.sources.scratch import materialize
from shelfloom.sources.tables import read_tables

_NEIGHBOR_PRICES_SCHEMA = "asin string, meanPriceAlsoViewed double"


def _compute_price_rows(
    products: DataFrame, catalog: DataFrame, hot: list[Any] | None
) -> DataFrame:
    return get_catalog_ids(products).join(
        neighbor_prices(products, catalog, hot), "asin", "left"
    )


def recompute_affected_rows(
    catalog: DataFrame, changed: DataFrame, hot: list[Any] | None = None
) -> DataFrame:
    """Recompute neighbor prices for catalog products that changed or link to a changed product."""
    changed_ids = changed.selectExpr("asin AS dst")
    inbound_links = skew_lookup_join(
        explode_links(catalog), changed_ids, "dst", "left_semi", hot=hot
    )
    affected_ids = (
        inbound_links.selectExpr("src AS asin").union(changed.select("asin")).distinct()
    )
    affected_products = materialize(
        skew_lookup_join(catalog, affected_ids, "asin", "left_semi", hot=hot)
    ).rows
    return _compute_price_rows(affected_products, catalog, hot)


def neighbor_features_refresh(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Incrementally refresh the stored neighbor prices from catalog updates.

    Recomputes only products changed by new updates and products that link to them, and deletes
    removed products. New updates are identified by id, regardless of arrival time.
    Returns each product's mean neighbor price in the initial and current catalogs.
    """
    products, updates = read_tables(spark, data_dir, "products", "product_updates")
    products = products.select("asin", "price", "related")
    output_path = OutputFolder(spark, out_dir).path
    table = KeyedTable(
        spark, f"{output_path}/neighbor_prices", _NEIGHBOR_PRICES_SCHEMA, "asin"
    )
    update_log = UpdateLog(
        spark, f"{output_path}/neighbor_updates", ["title", "categories", "salesrank"]
    )
    hot_keys = find_hot_ids(products)
    run_concurrently(
        spark,
        lambda: update_log.record(updates),
        lambda: table.initialize(_compute_price_rows(products, products, hot_keys)),
    )
    if pending := update_log.batches(after=table.version()):
        latest_updates = materialize(
            changes.get_latest_updates(update_log.read_batches(update_log.batches()))
        )
        changed = latest_updates.rows.where(col("batch") >= pending[0])
        catalog = changes.apply_updates(products, latest_updates.rows, hot_keys)
        deletes = changed.where(col("change_type") == changes.DELETE)
        table.merge(
            pending[-1], recompute_affected_rows(catalog, changed, hot_keys), deletes
        )
        latest_updates.discard()
    before = table.read(INITIAL_VERSION)
    after = table.read()
    return changes.compare_snapshots(
        before.toDF("asin", "mean_before"), after.toDF("asin", "mean_after")
    )
