"""Flat feature tables with one row per catalog row."""

from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, coalesce, col

from shelfloom.functions.catalog import (
    first_sales_category,
    first_sales_rank,
    related_count,
    round_to_float32,
    title_or_unknown,
    top_category,
)
from shelfloom.functions.numeric import finite_or_null
from shelfloom.operators.joins import skew_lookup_join, skew_inner_join
from shelfloom.operators.links import find_hot_ids, neighbor_prices
from shelfloom.operators.ratings import product_ratings


def _flattened_columns() -> list[Column]:
    return [
        top_category().alias("category"),
        first_sales_category().alias("bestSalesCategory"),
        first_sales_rank().alias("bestSalesRank"),
    ]


def flatten_products(products: DataFrame) -> DataFrame:
    """Extract the top category and first sales rank entry of each row."""
    return products.select("asin", *_flattened_columns())


def build_asin_features(
    products: DataFrame, reviews: DataFrame, hot: list[Any] | None = None
) -> DataFrame:
    """Build the asin-level features: rating statistics and mean neighbour price.

    Both aggregates are already partitioned by asin, so the join needs no extra shuffle.
    """
    ratings = product_ratings(reviews).select("asin", "meanRating", "countRating")
    return ratings.join(neighbor_prices(products, hot=hot), "asin", "full")


def all_features(products: DataFrame, reviews: DataFrame) -> DataFrame:
    """Build rating, flattened, neighbour and imputed features, joining the catalog rows once."""
    price = round_to_float32(col("price"))
    row_features = products.select(
        "asin",
        *_flattened_columns(),
        related_count().alias("countAlsoViewed"),
        coalesce(price, products.agg(avg(price)).scalar()).alias("meanImputedPrice"),
        title_or_unknown(col("title")).alias("unknownImputedTitle"),
    )
    hot_keys = find_hot_ids(products)
    return skew_lookup_join(
        row_features,
        build_asin_features(products, reviews, hot_keys),
        "asin",
        hot=hot_keys,
    ).select(
        "asin",
        "meanRating",
        "countRating",
        "category",
        "bestSalesCategory",
        "bestSalesRank",
        "countAlsoViewed",
        "meanPriceAlsoViewed",
        "meanImputedPrice",
        "unknownImputedTitle",
    )


def extract_titles_and_categories(products: DataFrame) -> DataFrame:
    """Return the imputed title and top category of each row."""
    title = title_or_unknown(col("title")).alias("title")
    return products.select("asin", title, top_category().alias("category"))


def enrich_reviews_with_prices(reviews: DataFrame, products: DataFrame) -> DataFrame:
    """Join each review to the price and top category of every catalog row with the same asin."""
    ratings = reviews.select(
        "review_id", "asin", finite_or_null(col("overall")).alias("overall")
    )
    prices = products.select(
        "asin",
        finite_or_null(col("price")).alias("price"),
        top_category().alias("category"),
    )
    return skew_inner_join(ratings, prices, "asin").select(
        *ratings.columns, "price", "category"
    )
