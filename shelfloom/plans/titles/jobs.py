"""Jobs that use the titles in `products_processed` and the stored `word_vectors` table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, collect_list, sort_array, struct

from shelfloom.functions.catalog import tokenize_title, top_category
from shelfloom.ml.similarity import (
    approximate_neighbors,
    exact_neighbors,
    with_nearest_neighbor,
)
from shelfloom.ml.title_vectors import title_centroids, with_title_vectors
from shelfloom.ml.word_vectors import (
    MIN_COUNT,
    N_PARTITIONS,
    train_word_vectors,
    vocabulary,
    build_vocabulary_with_title_counts,
)
from shelfloom.sources.outputs import OutputFolder
from shelfloom.sources.tables import read_table, read_tables


def title_vocabulary(
    spark: SparkSession, data_dir: str, min_count: int = MIN_COUNT
) -> DataFrame:
    """Return the title words that are frequent enough to get a vector, with their counts."""
    return build_vocabulary_with_title_counts(
        read_table(spark, data_dir, "products_processed"), min_count
    )


def word_vectors_fit(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    min_count: int = MIN_COUNT,
    n_partitions: int = N_PARTITIONS,
) -> DataFrame:
    """Train word vectors on all titles, then save the model and the `word_vectors` table.

    Training runs on `n_partitions` partitions; use 1 for deterministic results.
    """
    output = OutputFolder(spark, out_dir)
    titles = read_table(spark, data_dir, "products_processed")
    model_path = f"{output.path}/word_model"
    vectors = train_word_vectors(
        titles, model_path, min_count, n_partitions=n_partitions
    )
    return output.save_table("word_vectors", vectors).rows


def word_synonyms(
    spark: SparkSession, data_dir: str, top: int = 10, min_count: int = MIN_COUNT
) -> DataFrame:
    """Find the nearest words by cosine similarity for each frequent title word with a stored vector."""
    titles, vectors = read_tables(spark, data_dir, "products_processed", "word_vectors")
    frequent_words = vocabulary(titles, min_count).withColumnRenamed("word", "id")
    neighbors = exact_neighbors(
        vectors.withColumnRenamed("word", "id"), frequent_words, top
    )
    return neighbors.withColumnsRenamed({"id": "word", "neighbor": "synonym"})


def title_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each title's tokens and the mean of their stored word vectors."""
    titles, vectors = read_tables(spark, data_dir, "products_processed", "word_vectors")
    embedded = with_title_vectors(titles, vectors)
    return embedded.select("asin", tokenize_title().alias("titleArray"), "titleVector")


def category_title_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean title vector of each category, one row per dimension."""
    return title_centroids(
        *read_tables(spark, data_dir, "products_processed", "word_vectors")
    )


def category_from_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each catalog row's category from its title and use it to impute missing categories.

    Picks the category whose title centroid in `products_processed` has the highest cosine similarity.
    """
    products, titles, vectors = read_tables(
        spark, data_dir, "products", "products_processed", "word_vectors"
    )
    centroid = sort_array(collect_list(struct("dimension", "mean_value")))["mean_value"]
    centroids = title_centroids(titles, vectors).groupBy("category").agg(centroid)
    catalog = products.select("asin", "title", top_category().alias("category"))
    embedded = with_title_vectors(catalog, vectors)
    return with_nearest_neighbor(
        embedded, "titleVector", centroids.toDF("id", "vector")
    ).select(
        "asin",
        "category",
        col("neighbor").alias("title_category"),
        "similarity",
        coalesce("category", "neighbor").alias("imputedCategory"),
    )


def approx_similar_products(
    spark: SparkSession, data_dir: str, top: int = 10
) -> DataFrame:
    """Find similar products by approximate nearest neighbor search over title vectors.

    If a product has multiple titles, the first in code point order is used.
    """
    titles, vectors = read_tables(spark, data_dir, "products_processed", "word_vectors")
    products = (
        titles.dropna(subset="asin").groupBy("asin").agg(F.min("title").alias("title"))
    )
    embedded = with_title_vectors(products, vectors)
    neighbors = approximate_neighbors(
        embedded.selectExpr("asin AS id", "titleVector AS vector"), top
    )
    return neighbors.withColumnsRenamed({"id": "asin", "neighbor": "similar_asin"})
