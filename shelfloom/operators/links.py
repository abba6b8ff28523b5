"""One-hop inbound and outbound features of the related-product graph.

Links are skewed towards popular products, so joins on the link target use `skew_lookup_join`.
"""

from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_size,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    create_map,
    explode,
    isnotnull,
    lit,
    monotonically_increasing_id,
    posexplode,
    try_divide,
)

from shelfloom.functions.catalog import (
    ALSO_VIEWED,
    related_count,
    related_ids,
    top_category,
)
from shelfloom.functions.numeric import finite_or_null
from shelfloom.operators.joins import find_hot_keys, skew_lookup_join
from shelfloom.operators.ratings import product_ratings
from shelfloom.sources.scratch import materialize


def get_catalog_ids(products: DataFrame, output_col: str = "asin") -> DataFrame:
    """Return the distinct non-null asins of a catalog as `output_col`."""
    return (
        products.where(isnotnull("asin"))
        .select(col("asin").alias(output_col))
        .distinct()
    )


def mark_listed(rows: DataFrame, products: DataFrame, key: str = "asin") -> DataFrame:
    """Add a `listed` flag to rows aggregated by `key`, true if that id is in the catalog.

    Uses an outer join because Spark would push a semi or anti join below the aggregation and
    shuffle the raw rows, including hot keys.
    """
    catalog_ids = get_catalog_ids(products, key).withColumn("listed", lit(True))
    return rows.join(catalog_ids, key, "left").withColumn("listed", isnotnull("listed"))


def explode_links(products: DataFrame, relation: str = ALSO_VIEWED) -> DataFrame:
    """Explode one relation into (src, dst) rows, dropping nulls and keeping duplicates."""
    sources = products.where(isnotnull("asin"))
    targets = explode(related_ids(relation)).alias("dst")
    return sources.select(col("asin").alias("src"), targets).where(isnotnull("dst"))


def explode_all_links(products: DataFrame, *extra_cols: str) -> DataFrame:
    """Explode all relations into (src, relation, position, dst) rows, dropping null ids."""
    return (
        products.where(isnotnull("asin"))
        .select(
            col("asin").alias("src"),
            explode("related").alias("relation", "ids"),
            *extra_cols
        )
        .select(
            "src", "relation", posexplode("ids").alias("position", "dst"), *extra_cols
        )
        .where(isnotnull("dst"))
    )


def flag_listed_targets(products: DataFrame) -> DataFrame:
    """Return `explode_all_links` with a `dst_listed` flag, true if the target is in the catalog."""
    catalog_ids = get_catalog_ids(products, "dst").withColumn("listed", lit(True))
    return skew_lookup_join(explode_all_links(products), catalog_ids, "dst").select(
        "src", "relation", "position", "dst", isnotnull("listed").alias("dst_listed")
    )


def find_hot_ids(products: DataFrame) -> list[Any]:
    """Find the hot keys among both asins and also-viewed targets in one scan."""
    return find_hot_keys(
        products.select("asin", related_ids().alias("targets")), "asin", "targets"
    )


def neighbor_prices(
    products: DataFrame, catalog: DataFrame | None = None, hot: list[Any] | None = None
) -> DataFrame:
    """Return (asin, meanPriceAlsoViewed) for each product with a priced also-viewed neighbour.

    The mean covers every pair of a link and a matching `catalog` row with a finite price;
    `catalog` defaults to `products`. Prices are pre-aggregated into a sum and a count per target,
    so duplicate asins cause no join fan-out.
    """
    catalog = products if catalog is None else catalog
    priced_products = catalog.where(
        isnotnull("asin") & finite_or_null(col("price")).isNotNull()
    )
    price_totals = priced_products.groupBy(col("asin").alias("dst")).agg(
        F.sum("price").alias("price_sum"), count("*").alias("n_prices")
    )
    return (
        skew_lookup_join(explode_links(products), price_totals, "dst", "inner", hot=hot)
        .groupBy(col("src").alias("asin"))
        .agg((F.sum("price_sum") / F.sum("n_prices")).alias("meanPriceAlsoViewed"))
    )


def build_neighbor_features(products: DataFrame) -> DataFrame:
    """Return each row's also-viewed count and the mean neighbour price of its asin."""
    link_counts = products.select("asin", related_count().alias("countAlsoViewed"))
    hot_keys = find_hot_ids(products)
    return skew_lookup_join(
        link_counts, neighbor_prices(products, hot=hot_keys), "asin", hot=hot_keys
    ).select("asin", "meanPriceAlsoViewed", "countAlsoViewed")


def compute_neighbor_ratings(products: DataFrame, reviews: DataFrame) -> DataFrame:
    """Compute the mean neighbour rating per product and relation, alongside the product's rating.

    Each list element counts once. Ids not in the catalog are treated as unrated, even if reviewed.
    Links are joined to target ratings and aggregated by the surrogate key `list_id`, so the source
    and relation are shuffled per list rather than per link.
    """
    ratings = product_ratings(reviews).select("asin", "meanRating")
    target_ratings = mark_listed(ratings, products).where("listed")
    target_ratings = target_ratings.select(col("asin").alias("dst"), "meanRating")
    link_lists = _index_link_lists(products)
    rating_totals = (
        skew_lookup_join(
            explode_all_links(link_lists, "list_id").select("list_id", "dst"),
            target_ratings,
            "dst",
            "inner",
        )
        .groupBy("list_id")
        .agg(count("meanRating").alias("n_rated"), F.sum("meanRating").alias("total"))
    )
    per_list = link_lists.join(rating_totals, "list_id", "left").select(
        "n_links", "n_rated", "total", "relation", "asin"
    )
    # Share one shuffle between the groupBy and the join, unless a hot asin needs partial aggregation.
    if not find_hot_keys(link_lists, "asin"):
        per_list = per_list.repartition("asin")
    return (
        per_list.groupBy("asin", "relation")
        .agg(
            F.sum("n_links").alias("n_links"),
            coalesce(F.sum("n_rated"), lit(0)).alias("n_rated"),
            try_divide(F.sum("total"), F.sum("n_rated")).alias("meanNeighborRating"),
        )
        .join(ratings, "asin", "left")
    )


def _index_link_lists(products: DataFrame) -> DataFrame:
    """Explode the catalog to one row per non-empty link list, with list_id, relation and n_links."""
    link_lists = (
        products.where(isnotnull("asin"))
        .select("asin", explode("related").alias("relation", "ids"))
        .withColumn("n_links", array_size(array_compact("ids")))
        .withColumn("list_id", monotonically_increasing_id())
    )
    # The generated ids depend on input partitioning, so materialize them before they are reused.
    materialized = materialize(link_lists).rows.where(col("n_links") > 0)
    return materialized.withColumn("related", create_map("relation", "ids")).drop("ids")


def build_inbound_features(products: DataFrame) -> DataFrame:
    """Count the distinct other products, and their categories, that link to each catalog product.

    Links are deduplicated by (target, source) and (target, category) before counting per target,
    so the sources of a popular product are distributed across all tasks.
    """
    links = explode_all_links(
        products.withColumn("category", top_category()), "category"
    )
    inbound_counts = (
        links.where(col("src") != col("dst"))
        .groupingSets([["dst", "src"], ["dst", "category"]], "dst", "src", "category")
        .agg(bool_or(col("relation") == ALSO_VIEWED).alias("is_viewed"))
        .groupBy(col("dst").alias("asin"))
        .agg(
            count("src").alias("n_referrers"),
            count_if(col("is_viewed") & isnotnull("src")).alias("n_also_viewed_by"),
            count("category").alias("n_referrer_categories"),
        )
    )
    return get_catalog_ids(products).join(inbound_counts, "asin", "left").fillna(0)
