"""Jobs that derive features from the catalog and its reviews."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull

from shelfloom.functions.numeric import DEFAULT_SEED
from shelfloom.ml.examples import is_held_out
from shelfloom.operators import features, imputation, links, ratings
from shelfloom.sources.outputs import OutputFolder
from shelfloom.sources.scratch import materialize
from shelfloom.sources.tables import read_table, read_tables


def product_rating_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean rating and rating count for each catalog row."""
    products, reviews = read_tables(spark, data_dir, "products", "reviews")
    return ratings.with_ratings(products.select("asin"), reviews)


def product_flatten_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the top-level category and first sales rank of each catalog row."""
    return features.flatten_products(read_table(spark, data_dir, "products"))


def product_neighbor_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean price and count of also-viewed products for each catalog row."""
    return links.build_neighbor_features(read_table(spark, data_dir, "products"))


def product_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing catalog prices with both the mean and the median, and fill missing titles."""
    return imputation.impute_products(read_table(spark, data_dir, "products"))


def rating_category_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing product ratings with the mean of their top-level category."""
    products, reviews = read_tables(spark, data_dir, "products", "reviews")
    return imputation.impute_ratings_by_category(products, reviews)


def price_category_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing catalog prices with the mean and median of their top-level category."""
    return imputation.impute_prices_by_category(read_table(spark, data_dir, "products"))


def price_fill_errors(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Compute the error of each price imputation strategy on a 25% holdout set of products."""
    products = read_table(spark, data_dir, "products")
    return imputation.evaluate_price_imputation(
        products, is_held_out("asin", seed=seed)
    )


def neighbor_rating_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's rating and the mean rating of its related products, per relation."""
    return links.compute_neighbor_ratings(
        *read_tables(spark, data_dir, "products", "reviews")
    )


def inbound_reference_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the products that link to each product, and their distinct categories."""
    return links.build_inbound_features(read_table(spark, data_dir, "products"))


def product_feature_table(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the rating, flattened, neighbor and imputed features to a single table.

    Raises RuntimeError and leaves the existing table intact if the row count differs from the catalog's.
    """
    products, reviews = read_tables(spark, data_dir, "products", "reviews")
    staging_table = materialize(features.all_features(products, reviews))
    if staging_table.n_rows != (n_products := products.count()):
        raise RuntimeError(
            f"The feature table has {staging_table.n_rows} rows for {n_products} products"
        )
    saved_table = OutputFolder(spark, out_dir).save_table(
        "product_features", staging_table.rows
    )
    staging_table.discard()
    return saved_table.rows


def processed_products_build(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write `products_processed`, the input to the title and category models.

    Fills missing titles. Drops rows without a top-level category and reports their count.
    """
    output = OutputFolder(spark, out_dir)
    products = read_table(spark, data_dir, "products")
    processed_df = features.extract_titles_and_categories(products).where(
        isnotnull("category")
    )
    saved_table = output.save_table("products_processed", processed_df)
    output.save_result(
        "products_processed",
        {
            "n_rows": saved_table.n_rows,
            "n_without_category": products.count() - saved_table.n_rows,
        },
    )
    return saved_table.rows


def priced_reviews(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write all reviews, enriched with the product's price and top-level category."""
    enriched_df = features.enrich_reviews_with_prices(
        *read_tables(spark, data_dir, "reviews", "products")
    )
    return OutputFolder(spark, out_dir).save_table("priced_reviews", enriched_df).rows


def related_edges(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the related-product lists as an edge table, flagging targets missing from the catalog."""
    edges_df = links.flag_listed_targets(read_table(spark, data_dir, "products"))
    return OutputFolder(spark, out_dir).save_table("related_edges", edges_df).rows
