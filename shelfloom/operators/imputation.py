"""Imputation of missing prices, titles and ratings."""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    explode,
    inline,
    isnull,
    lit,
    percentile_approx,
    struct,
    when,
)

from shelfloom.functions.catalog import round_to_float32, title_or_unknown, top_category
from shelfloom.functions.numeric import QUANTILE_ACCURACY, finite_or_null, rmse
from shelfloom.operators.joins import skew_lookup_join
from shelfloom.operators.links import neighbor_prices
from shelfloom.operators.quantiles import lower_quantile, compute_cumulative_counts
from shelfloom.operators.ratings import with_ratings
from shelfloom.operators.reshaping import coalesce_for_sketching
from shelfloom.sources.scratch import materialize


@dataclass(frozen=True)
class PriceImputationStats:
    """The mean and approximate median of a catalog's prices after rounding them to float32.

    The median is an observed price, not interpolated. Both are None if all prices are missing.
    """

    mean: float | None
    median: float | None

    @classmethod
    def fit(cls, products: DataFrame) -> Self:
        """Compute both statistics eagerly in one pass, so every later use sees the same median."""
        price = round_to_float32(col("price"))
        median = percentile_approx(price, 0.5, QUANTILE_ACCURACY)
        return cls(*coalesce_for_sketching(products).agg(avg(price), median).first())


def impute_products(
    products: DataFrame, stats: PriceImputationStats | None = None
) -> DataFrame:
    """Impute missing prices with both the mean and the median, and titles with a placeholder."""
    stats = stats or PriceImputationStats.fit(products)
    price = round_to_float32(col("price"))
    return products.select(
        "asin",
        coalesce(price, lit(stats.mean)).alias("meanImputedPrice"),
        coalesce(price, lit(stats.median)).alias("medianImputedPrice"),
        title_or_unknown(col("title")).alias("unknownImputedTitle"),
    )


def _source(
    observed_value: Column, category_value: Column, catalog_value: Column
) -> Column:
    return (
        when(observed_value.isNotNull(), "own")
        .when(category_value.isNotNull(), "category")
        .when(catalog_value.isNotNull(), "catalog")
        .alias("source")
    )


def impute_ratings_by_category(products: DataFrame, reviews: DataFrame) -> DataFrame:
    """Impute missing mean ratings with the top category's mean, falling back to the catalog's.

    Both means weight each rated row equally, regardless of its review count.
    """
    mean_rating = col("meanRating")
    product_categories = products.select("asin", top_category().alias("category"))
    ratings = materialize(
        with_ratings(product_categories, reviews).drop("countRating"),
        mean=avg(mean_rating),
    )
    category_means = materialize(
        ratings.rows.groupBy("category").agg(avg(mean_rating).alias("category_mean"))
    )
    candidates = mean_rating, col("category_mean"), lit(ratings.metrics["mean"])
    return skew_lookup_join(ratings.rows, category_means.rows, "category").select(
        "asin",
        "category",
        coalesce(*candidates).alias("imputedRating"),
        _source(*candidates),
    )


def _with_category_price_stats(df: DataFrame, prices: DataFrame) -> DataFrame:
    """Add the mean and exact lower median of `prices`, both per category and catalog-wide."""
    # A top category is never empty, so the empty string is a safe sentinel for the whole catalog.
    scoped_prices = prices.select(
        "price", explode(array("category", lit(""))).alias("category")
    )
    is_catalog = col("category") == ""
    mean = F.max("group_mean")
    median = lower_quantile(0.5)
    stats = materialize(
        compute_cumulative_counts(scoped_prices.dropna(), col("price"), ["category"])
        .groupBy("category")
        .agg(mean.alias("category_mean"), median.alias("category_median")),
        catalog_mean=F.max(when(is_catalog, col("category_mean"))),
        catalog_median=F.max(when(is_catalog, col("category_median"))),
    )
    catalog_stats = {
        name: lit(value).cast("double") for name, value in stats.metrics.items()
    }
    return skew_lookup_join(df, stats.rows, "category").withColumns(catalog_stats)


def _select_prices(products: DataFrame) -> DataFrame:
    price = finite_or_null(col("price")).alias("price")
    return products.select("asin", top_category().alias("category"), price)


def impute_prices_by_category(products: DataFrame) -> DataFrame:
    """Impute missing prices with the mean and exact median of the row's top category.

    Rows with no category, or whose category has no prices, fall back to catalog-wide statistics.
    For an even number of prices, the median is the lower of the two middle values.
    """
    prices = _select_prices(products)
    mean_candidates = [col(name) for name in ("price", "category_mean", "catalog_mean")]
    return _with_category_price_stats(prices, prices).select(
        "asin",
        "category",
        coalesce(*mean_candidates).alias("meanImputedPrice"),
        coalesce("price", "category_median", "catalog_median").alias(
            "medianImputedPrice"
        ),
        _source(*mean_candidates),
    )


def evaluate_price_imputation(products: DataFrame, is_holdout: Column) -> DataFrame:
    """Return (method, n_tested, n_fallback, rmse, mean_abs_error) per price imputation method.

    Prices of the `is_holdout` rows are imputed from the remaining rows only and compared with the
    actual prices. A method that yields null falls back to the catalog-wide statistic.
    """
    holdout = products.where(is_holdout)
    train = products.where(~is_holdout)
    holdout_prices = _select_prices(holdout).dropna(subset="price")
    holdout_prices = skew_lookup_join(
        holdout_prices, neighbor_prices(holdout, train), "asin"
    )
    methods = {
        "catalog_mean": ("catalog_mean", "catalog_mean"),
        "catalog_median": ("catalog_median", "catalog_median"),
        "category_mean": ("category_mean", "catalog_mean"),
        "category_median": ("category_median", "catalog_median"),
        "neighbor_mean": ("meanPriceAlsoViewed", "catalog_mean"),
    }
    error_metrics = [
        struct(
            lit(method).alias("method"),
            count("*").alias("n_tested"),
            count_if(isnull(estimate)).alias("n_fallback"),
            rmse(col("price"), coalesce(estimate, fallback)).alias("rmse"),
            avg(F.abs(col("price") - coalesce(estimate, fallback))).alias(
                "mean_abs_error"
            ),
        )
        for method, (estimate, fallback) in methods.items()
    ]
    return _with_category_price_stats(holdout_prices, _select_prices(train)).select(
        inline(array(*error_metrics))
    )
