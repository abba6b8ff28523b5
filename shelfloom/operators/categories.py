"""Statistics per product category."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    lit,
    spark_partition_id,
    try_divide,
    when,
    xxhash64,
)

from shelfloom.functions.catalog import category_ancestors, top_category
from shelfloom.functions.numeric import finite_or_null
from shelfloom.operators.joins import skew_lookup_join
from shelfloom.operators.moments import (
    correlation,
    aggregate_moments,
    build_pair_summary,
    merge_pair_summaries,
)
from shelfloom.operators.ratings import rating
from shelfloom.operators.reshaping import union_with_label
from shelfloom.sources.scratch import materialize

# 2^14 HyperLogLog registers give a distinct count with a relative standard error of 0.8%.
SKETCH_PRECISION = 14

# Partial sketches are first merged in this many groups, so no task merges an entire category.
SKETCH_GROUPS = 1024


def build_category_scorecard(products: DataFrame, reviews: DataFrame) -> DataFrame:
    """Compute counts, mean price, mean rating and price-rating correlation per top category.

    Rating metrics cover all (catalog row, review) pairs with the same asin. Both sides are
    pre-aggregated by asin and weighted by count, which avoids a many-to-many join.
    """
    prices = products.groupBy(top_category().alias("category"), "asin").agg(
        count("*").alias("n_products"),
        aggregate_moments(finite_or_null(col("price"))).alias("price"),
    )
    ratings = reviews.groupBy("asin").agg(aggregate_moments(rating()).alias("rating"))
    n_ratings = col("n_products") * coalesce("rating.n", lit(0))
    totals = {
        "n_products": col("n_products"),
        "n_priced": col("price.n"),
        "price_sum": col("price.n") * col("price.mean"),
        "n_ratings": n_ratings,
        "rating_sum": n_ratings * col("rating.mean"),
    }
    partial_stats = prices.join(ratings, "asin", "left").select(
        "category",
        *build_pair_summary("price", "rating"),
        *(c.alias(name) for name, c in totals.items()),
    )
    return merge_pair_summaries(partial_stats, ["category"], list(totals)).select(
        "category",
        "n_products",
        "n_priced",
        try_divide("price_sum", "n_priced").alias("mean_price"),
        "n_ratings",
        try_divide("rating_sum", "n_ratings").alias("mean_rating"),
        correlation().alias("price_rating_corr"),
    )


def aggregate_category_tree(products: DataFrame) -> DataFrame:
    """Compute the row count and mean price under each node of the category tree.

    Ancestor nodes are deduplicated within each row, which avoids an extra shuffle.
    """
    return (
        products.select(
            inline(category_ancestors()), finite_or_null(col("price")).alias("price")
        )
        .groupBy("path", "depth")
        .agg(count("*").alias("n_products"), avg("price").alias("mean_price"))
    )


def _build_hll_sketch(col_name: str) -> Column:
    # Hash the values first: the sketch ignores empty strings, which must be counted here.
    return hll_sketch_agg(
        when(isnotnull(col_name), xxhash64(col_name)), SKETCH_PRECISION
    )


def estimate_distinct_counts(products: DataFrame, reviews: DataFrame) -> DataFrame:
    """Count reviews and estimate distinct reviewers and products, per top category and overall.

    A review counts once in each of its product's categories, and once overall. The overall
    estimates are unions of the category sketches, so the reviews are scanned only once.
    """
    product_categories = (
        products.select("asin", top_category().alias("category")).dropna().distinct()
    )
    main_categories = product_categories.groupBy("asin").agg(
        F.min("category").alias("main_category")
    )
    product_categories = product_categories.join(main_categories, "asin").select(
        "asin", "category", (col("category") == col("main_category")).alias("is_main")
    )
    sketches = materialize(
        skew_lookup_join(
            reviews.select("asin", "reviewer_id"), product_categories, "asin", "inner"
        )
        .groupBy("category", spark_partition_id() % SKETCH_GROUPS)
        .agg(
            count("*").alias("n_reviews"),
            count_if("is_main").alias("n_main"),
            _build_hll_sketch("reviewer_id").alias("authors"),
            _build_hll_sketch("asin").alias("products"),
        )
        .groupBy("category")
        .agg(
            *(F.sum(name).alias(name) for name in ("n_reviews", "n_main")),
            *(hll_union_agg(name).alias(name) for name in ("authors", "products")),
        )
    ).rows
    overall = sketches.agg(
        lit(None).cast("string").alias("category"),
        F.sum("n_main").alias("n_reviews"),
        hll_union_agg("authors").alias("authors"),
        hll_union_agg("products").alias("products"),
    )
    return union_with_label(
        "level", {"category": sketches.drop("n_main"), "all": overall}
    ).select(
        "level",
        "category",
        coalesce("n_reviews", lit(0)).alias("n_reviews"),
        hll_sketch_estimate("authors").alias("n_reviewers"),
        hll_sketch_estimate("products").alias("n_products"),
    )
