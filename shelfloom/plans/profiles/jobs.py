"""Jobs that profile the typed tables and check key uniqueness and referential integrity."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_append, col

from shelfloom.functions.catalog import first_sales_rank, top_category
from shelfloom.functions.cells import missing_to_null
from shelfloom.functions.numeric import finite_or_null
from shelfloom.ml.examples import N_FEATURES
from shelfloom.operators import categories, integrity, profiling, ratings
from shelfloom.operators.ingest import cast_cells
from shelfloom.operators.reshaping import reindex_by_keys, union_with_label
from shelfloom.session import run_concurrently
from shelfloom.sources.schemas import PRODUCTS_SCHEMA
from shelfloom.sources.tables import read_table, read_tables


def numeric_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact count, mean, stddev, range and quartiles for price, sales rank and rating."""
    products, reviews = read_tables(spark, data_dir, "products", "reviews")
    measures = {
        "price": products.select(col("price").alias("value")),
        "bestSalesRank": products.select(
            first_sales_rank().cast("double").alias("value")
        ),
        "overall": reviews.select(col("overall").alias("value")),
    }
    values = union_with_label("measure", measures)
    stats = profiling.describe_exact(values, col("value"), ["measure"])
    return reindex_by_keys(stats, "measure", list(measures)).fillna(0, "n")


def column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the null, empty-string and distinct counts and the mode of each string column."""
    table_names = ("products", "reviews")
    tables = read_tables(spark, data_dir, *table_names)
    profiles = run_concurrently(
        spark, *(partial(profiling.text_cardinality, df) for df in tables)
    )
    return union_with_label("table_name", dict(zip(table_names, profiles)))


def duplicate_product_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate asins in the catalog and measure their fan-out when joined to reviews."""
    return integrity.find_duplicate_keys(
        *read_tables(spark, data_dir, "products", "reviews")
    )


def relation_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate, dangling, self-referencing and reciprocal links per relation type."""
    return integrity.check_link_integrity(read_table(spark, data_dir, "products"))


def dangling_review_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify orphaned reviews by cause and resolve malformed ids to their catalog asin."""
    return integrity.classify_orphans(
        *read_tables(spark, data_dir, "reviews", "products")
    )


def catalog_crawl_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff the typed catalog ("first") against the raw export ("second") for each product."""
    products, raw_export = read_tables(spark, data_dir, "products", "products_csv")
    # The export cannot distinguish missing-value markers from nulls; normalize the catalog to match.
    cleaned = {name: missing_to_null(col(name)) for name in ("asin", "title")}
    products = products.withColumns({**cleaned, "price": finite_or_null(col("price"))})
    return integrity.compare_catalogs(
        products, cast_cells(raw_export, PRODUCTS_SCHEMA), PRODUCTS_SCHEMA.names[1:]
    )


def feature_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation matrix of the model features (by position) followed by the rating."""
    variables = array_append("features", col("overall"))
    examples = read_table(spark, data_dir, "rating_train")
    return profiling.compute_correlation_matrix(examples, variables, N_FEATURES + 1)


def category_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute size, mean price, mean rating and price-rating correlation per top-level category."""
    return categories.build_category_scorecard(
        *read_tables(spark, data_dir, "products", "reviews")
    )


def category_tree_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up product count and mean price to every node of the category tree."""
    return categories.aggregate_category_tree(read_table(spark, data_dir, "products"))


def approx_category_price_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the price range and approximate quartiles per top-level category in a single pass."""
    prices = read_table(spark, data_dir, "products").withColumn(
        "category", top_category()
    )
    stats = profiling.describe_approx(prices, col("price"), ["category"])
    return stats.where(col("n") > 0).select(
        "category",
        col("n").alias("n_prices"),
        col("minimum").alias("min_price"),
        *profiling.QUARTILES,
        col("maximum").alias("max_price"),
    )


def approx_category_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct review authors and reviewed products per top-level category and overall."""
    return categories.estimate_distinct_counts(
        *read_tables(spark, data_dir, "products", "reviews")
    )


def sales_rank_leaders(spark: SparkSession, data_dir: str, top: int = 10) -> DataFrame:
    """Return the top-ranked products in each sales category, with their ratings."""
    return ratings.get_best_sellers(
        *read_tables(spark, data_dir, "products", "reviews"), top
    )
