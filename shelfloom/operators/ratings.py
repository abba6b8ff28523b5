"""Product features and statistics derived from reviews.

Reviews are always aggregated to one row per product before joining to the catalog, so each task
shuffles only one row for a heavily reviewed product. Non-finite ratings are treated as missing.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    inline,
    isnotnull,
    lit,
    sqrt,
    struct,
    try_divide,
    var_pop,
    when,
)

from shelfloom.functions.catalog import first_sales_category, first_sales_rank
from shelfloom.functions.numeric import finite_or_null
from shelfloom.operators.joins import skew_lookup_join
from shelfloom.operators.ordering import top_k_per_group
from shelfloom.operators.reshaping import reindex_by_keys
from shelfloom.sources.scratch import materialize


def rating() -> Column:
    """Return the review's rating, or null if it is missing or non-finite."""
    return finite_or_null(col("overall"))


def product_ratings(reviews: DataFrame) -> DataFrame:
    """Compute n_reviews, countRating and meanRating per reviewed asin. Supports streaming input."""
    return (
        reviews.where(isnotnull("asin"))
        .groupBy("asin")
        .agg(
            count("*").alias("n_reviews"),
            count(rating()).alias("countRating"),
            avg(rating()).alias("meanRating"),
        )
    )


def with_ratings(products: DataFrame, reviews: DataFrame) -> DataFrame:
    """Add meanRating and countRating to every row; both are null for a product without reviews."""
    ratings_df = product_ratings(reviews).select("asin", "meanRating", "countRating")
    return skew_lookup_join(products, ratings_df, "asin")


def get_best_sellers(products: DataFrame, reviews: DataFrame, k: int) -> DataFrame:
    """Return the top `k` products per sales category by ascending rank, with their rating features.

    Only the first sales rank entry of each row is used, and products are deduplicated per category.
    """
    ranks_df = products.select(
        first_sales_category().alias("bestSalesCategory"),
        "asin",
        first_sales_rank().alias("rank"),
    ).dropna()
    best_ranks_df = ranks_df.groupBy("bestSalesCategory", "asin").agg(
        F.min("rank").alias("bestSalesRank")
    )
    best_sellers = materialize(
        top_k_per_group(
            best_ranks_df, ["bestSalesCategory"], ["bestSalesRank", "asin"], k
        )
    )
    # Once materialized, the table is known to be small, so other reviews are filtered out at the scan.
    matched_reviews = skew_lookup_join(
        reviews.select("asin", "overall"), best_sellers.rows, "asin", "left_semi"
    )
    return best_sellers.rows.join(
        product_ratings(matched_reviews), "asin", "left"
    ).select(
        "bestSalesCategory",
        "position",
        "asin",
        "bestSalesRank",
        "meanRating",
        "countRating",
    )


def evaluate_baselines(reviews: DataFrame, cutoff: datetime) -> DataFrame:
    """Compute the RMSE of mean-rating baselines fitted before `cutoff` and scored from then on.

    The predictors are the historical global, product and reviewer means. A key that is null or has
    no history falls back to the global mean. Both periods are summarized in one aggregation per
    key, so the squared error can be derived without joining the means back to the reviews.
    """
    predictor_keys = {
        "global": lit(""),
        "product": col("asin"),
        "reviewer": col("reviewer_id"),
    }
    key_structs = [
        struct(lit(name).alias("predictor"), key.alias("key"))
        for name, key in predictor_keys.items()
    ]
    is_train = col("received_at") < lit(cutoff.isoformat()).cast("timestamp_ntz")
    test_rating = when(~is_train, col("rating"))
    train_rating = when(is_train, col("rating"))
    key_stats_df = (
        reviews.where(rating().isNotNull())
        .select(
            col("overall").alias("rating"), "received_at", inline(array(*key_structs))
        )
        .groupBy("predictor", "key")
        .agg(
            count(train_rating).alias("n_history"),
            F.sum(train_rating).alias("sum_history"),
            count(test_rating).alias("n"),
            avg(test_rating).alias("mean"),
            var_pop(test_rating).alias("variance"),
        )
    )

    n, mean = col("n"), col("mean")
    key_mean = when(isnotnull("key"), try_divide("sum_history", "n_history"))
    uses_fallback = key_mean.isNull()
    global_mean = try_divide(F.sum("sum_history"), F.sum("n_history"))

    def sum_over_fallbacks(measure: Column) -> Column:
        return F.sum(when(uses_fallback & (n > 0), measure).otherwise(0))

    # The global mean is only available after aggregation, so expand the square for fallback keys.
    squared_error = (
        F.sum(n * (col("variance") + F.pow(mean - coalesce(key_mean, lit(0.0)), 2)))
        - 2 * global_mean * sum_over_fallbacks(n * mean)
        + global_mean * global_mean * sum_over_fallbacks(n)
    )
    errors_df = key_stats_df.groupBy("predictor").agg(
        F.sum(n).alias("n_scored"),
        when(col("predictor") != "global", sum_over_fallbacks(n)).alias("n_fallback"),
        sqrt(F.abs(try_divide(squared_error, F.sum(n)))).alias("rmse"),
    )
    return reindex_by_keys(errors_df, "predictor", list(predictor_keys)).fillna(
        0, ["n_scored", "n_fallback"]
    )
