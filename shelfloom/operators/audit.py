"""Data quality checks and statistics for the audit of raw reviews and products.

Both tables are first reduced to the few facts that the checks need, so that a full audit reads
and parses its wide text inputs only once.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnull, lit
from pyspark.sql.types import StringType

from shelfloom.functions.catalog import first_category, extract_product_ids
from shelfloom.functions.cells import is_missing, number, missing_to_null
from shelfloom.functions.literals import parse_literal
from shelfloom.functions.numeric import finite_or_null, round_half_even
from shelfloom.operators.integrity import find_orphans, find_unreconciled_ids
from shelfloom.operators.moments import (
    correlation,
    aggregate_moments,
    build_pair_summary,
    merge_pair_summaries,
)
from shelfloom.operators.profiling import describe_approx
from shelfloom.sources.schemas import PRODUCTS_SCHEMA


def extract_product_facts(raw_products: DataFrame, **extra_cols: Column) -> DataFrame:
    """Extract asin, price, category, malformed, linked_ids and `extra_cols` from raw product rows.

    `malformed` flags a `categories` value that cannot be parsed. Linked ids are extracted from the
    raw text of `related`, so they are recovered even if that value is corrupt.
    """
    category_paths = parse_literal(
        col("categories"), PRODUCTS_SCHEMA["categories"].dataType
    )
    return raw_products.withColumn("_paths", category_paths).select(
        missing_to_null(col("asin")).alias("asin"),
        number(col("price")).alias("price"),
        first_category("_paths").alias("category"),
        (isnull("_paths") & ~is_missing(col("categories"))).alias("malformed"),
        extract_product_ids("related").alias("linked_ids"),
        *(column.alias(name) for name, column in extra_cols.items()),
    )


def aggregate_review_facts(reviews: DataFrame, **extra_aggs: Column) -> DataFrame:
    """Aggregate reviews by asin into n_reviews, rating moments and `extra_aggs`.

    All missing asins are grouped under a single null key. The rating may be a string or numeric.
    """
    is_string = isinstance(reviews.schema["overall"].dataType, StringType)
    rating = number(col("overall")) if is_string else finite_or_null(col("overall"))
    return reviews.groupBy(missing_to_null(col("asin")).alias("asin")).agg(
        count("*").alias("n_reviews"),
        aggregate_moments(rating).alias("rating"),
        *(aggregate.alias(name) for name, aggregate in extra_aggs.items()),
    )


def compute_price_rating_correlation(
    reviews: DataFrame, products: DataFrame
) -> DataFrame:
    """Return one (n_pairs, correlation) row over product-review pairs with a price and a rating."""
    prices = products.groupBy("asin").agg(
        aggregate_moments(col("price")).alias("price")
    )
    pair_stats = merge_pair_summaries(
        prices.join(reviews, "asin").select(*build_pair_summary("price", "rating"))
    )
    return pair_stats.select("n_pairs", correlation().alias("correlation"))


def compute_price_statistics(products: DataFrame) -> DataFrame:
    """Return one row with the price count and summary statistics, rounded to two decimals.

    The median is approximate; all other statistics are exact.
    """
    stat_cols = {
        "mean": "mean",
        "std": "std",
        "median": "q50",
        "min": "minimum",
        "max": "maximum",
    }
    return describe_approx(products, col("price")).select(
        col("n").alias("n_prices"),
        *(
            round_half_even(col(source)).alias(f"price_{name}")
            for name, source in stat_cols.items()
        ),
    )


def count_products_by_category(products: DataFrame) -> DataFrame:
    """Return n_products and n_malformed per first category, including null and empty categories."""
    return products.groupBy("category").agg(
        count("asin").alias("n_products"), count_if("malformed").alias("n_malformed")
    )


def is_reported_category(
    category_counts: DataFrame, drop_first: bool = False
) -> Column:
    """Build a report filter for `count_products_by_category` that drops null and empty categories.

    With `drop_first`, the first category in name order is excluded whether or not it is empty.
    """
    excluded_category = (
        category_counts.agg(F.min("category")).scalar() if drop_first else lit("")
    )
    return col("category") != excluded_category


def dangling_reviews(reviews: DataFrame, products: DataFrame) -> DataFrame:
    """Return (asin, n_reviews) for reviewed asins with no matching product."""
    return find_orphans(reviews.select("asin", "n_reviews"), products)


def dangling_related(products: DataFrame) -> DataFrame:
    """Return (asin, problem, n_occurrences) for ids found in `linked_ids` or `asin`, not both."""
    return find_unreconciled_ids(products, col("asin"), col("linked_ids"))
