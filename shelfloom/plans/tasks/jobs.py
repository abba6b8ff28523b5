"""Job entry points for the eight tasks. See `summaries` for the DataFrame-level implementations."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from shelfloom.ml.examples import N_FEATURES
from shelfloom.ml.word_vectors import N_PARTITIONS
from shelfloom.plans.tasks import summaries
from shelfloom.sources.tables import read_table, read_tables

QUERY_WORDS = ("black", "steel", "classic")


def rating_features_summary(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Task 1: save summary statistics for per-product mean rating and rating count."""
    products, reviews = read_tables(spark, data_dir, "products", "reviews")
    return summaries.summarize_ratings(products, reviews, out_dir)


def flatten_features_summary(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Task 2: save summary statistics for per-product top-level category and first sales rank."""
    return summaries.summarize_flattening(
        read_table(spark, data_dir, "products"), out_dir
    )


def neighbor_features_summary(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Task 3: save summary statistics for the count and mean price of also-viewed products."""
    return summaries.summarize_neighbors(
        read_table(spark, data_dir, "products"), out_dir
    )


def imputation_summary(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Task 4: save summary statistics for the imputed prices and titles."""
    return summaries.summarize_imputation(
        read_table(spark, data_dir, "products"), out_dir
    )


def title_embeddings(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    words: Sequence[str] = QUERY_WORDS,
    n_partitions: int = N_PARTITIONS,
) -> DataFrame:
    """Task 5: train word embeddings on titles and save the ten nearest words to each query word."""
    titles = read_table(spark, data_dir, "products_processed")
    return summaries.summarize_title_words(
        titles, words, out_dir, n_partitions=n_partitions
    )


def category_encoding(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Task 6: save the means of the one-hot category vectors and their PCA projections."""
    products = read_table(spark, data_dir, "products_processed")
    return summaries.summarize_category_encoding(products, out_dir)


def rating_regression(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    n_features: int = N_FEATURES,
) -> DataFrame:
    """Task 7: fit a rating tree of depth 5 and save its test error."""
    train, test = read_tables(spark, data_dir, "rating_train", "rating_test")
    return summaries.summarize_regression(train, test, out_dir, n_features)


def rating_depth_report(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    n_features: int = N_FEATURES,
) -> DataFrame:
    """Task 8: save the training errors for four tree depths, along with a test error."""
    train, test = read_tables(spark, data_dir, "rating_train", "rating_test")
    return summaries.summarize_depths(train, test, out_dir, n_features)
