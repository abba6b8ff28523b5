"""Title embeddings computed from a table of word vectors.

A title's vector is the sum of its token vectors divided by its token count. Out-of-vocabulary
tokens add nothing to the sum but are included in the count.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    arrow_udf,
    coalesce,
    col,
    count_if,
    expr,
    isnotnull,
    posexplode,
    posexplode_outer,
    sha2,
    unhex,
)

from shelfloom.functions.catalog import tokenize_title
from shelfloom.functions.vectors import vector_sum, zeros
from shelfloom.operators.arrow_batches import to_list_array, to_matrix
from shelfloom.operators.joins import skew_lookup_join

VECTOR_SIZE = 16

# Vocabularies up to this size (about 40 MB) are broadcast instead of joined.
MAX_BROADCAST_WORDS = 250_000


def with_title_vectors(
    df: DataFrame,
    word_vectors: DataFrame,
    vector_size: int = VECTOR_SIZE,
    max_broadcast_words: int = MAX_BROADCAST_WORDS,
) -> DataFrame:
    """Add `titleVector`, the embedding of `title`, using (word, vector) rows with unique words.

    A small vocabulary is broadcast to avoid shuffling `df`. A large one is joined to the tokens.
    """
    vectors = word_vectors.select("word", col("vector").cast("array<double>"))
    n_words = vectors.count()
    if n_words > max_broadcast_words:
        return _embed_by_join(df, vectors, vector_size)
    if not n_words:
        return df.withColumn("titleVector", zeros(vector_size))
    return _embed_by_broadcast(df, vectors.toArrow())


def _embed_by_broadcast(df: DataFrame, vectors: pa.Table) -> DataFrame:
    word_to_index = {
        word: index for index, word in enumerate(vectors["word"].to_pylist())
    }
    # One row per dimension, with a trailing column of zeros for out-of-vocabulary tokens.
    matrix = np.pad(to_matrix(vectors["vector"]).T, [(0, 0), (0, 1)])
    broadcast_vocab = df.sparkSession.sparkContext.broadcast(
        (word_to_index, np.ascontiguousarray(matrix))
    )

    @arrow_udf("array<double>")
    def embed(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for titles in batches:
            yield _mean_vectors(titles, *broadcast_vocab.value)

    return df.withColumn("titleVector", embed(tokenize_title()))


def _mean_vectors(
    titles: pa.Array, word_to_index: dict[str, int], matrix: np.ndarray
) -> pa.Array:
    tokens = pc.list_flatten(titles).dictionary_encode()
    vocab_indices = np.array(
        [word_to_index.get(word, -1) for word in tokens.dictionary.to_pylist()],
        dtype=int,
    )
    columns = vocab_indices[tokens.indices.to_numpy()]
    lengths = pc.list_value_length(titles).fill_null(0).to_numpy()
    title_indices = np.repeat(np.arange(len(titles)), lengths)
    sums = np.column_stack(
        [np.bincount(title_indices, row[columns], len(titles)) for row in matrix]
    )
    return to_list_array(sums / np.maximum(lengths, 1)[:, None], len(matrix))


def _weighted_tokens(df: DataFrame, key: str) -> DataFrame:
    """Explode titles into (key, weight, position, word) rows. Each title's weights sum to 1."""
    tokenized_df = df.where(isnotnull("title")).select(
        key, tokenize_title().alias("tokens")
    )
    weighted_df = tokenized_df.withColumn("weight", 1 / array_size("tokens"))
    # Every title has a token. With a non-outer explode, Spark would tokenise twice more to check.
    return weighted_df.select(
        key, "weight", posexplode_outer("tokens").alias("position", "word")
    )


def _embed_by_join(df: DataFrame, vectors: DataFrame, vector_size: int) -> DataFrame:
    # Embed each distinct title once, keying its tokens by a hash instead of the full text.
    keyed_df = df.withColumn("_digest", unhex(sha2("title", 256)))
    tokens = _weighted_tokens(keyed_df.select("_digest", "title").distinct(), "_digest")
    embeddings = (
        skew_lookup_join(
            tokens, vectors, "word", "inner", like=_weighted_tokens(keyed_df, "_digest")
        )
        .groupBy("_digest")
        .agg(vector_sum(col("vector"), vector_size, col("weight")).alias("titleVector"))
    )
    return skew_lookup_join(keyed_df, embeddings, "_digest").select(
        *df.columns, coalesce("titleVector", zeros(vector_size)).alias("titleVector")
    )


def title_centroids(
    df: DataFrame,
    word_vectors: DataFrame,
    group_col: str = "category",
    vector_size: int = VECTOR_SIZE,
) -> DataFrame:
    """Return each group's mean title vector as (group_col, dimension, n_titles, mean_value) rows.

    The mean is linear in the word vectors, so token weights are pre-aggregated by group and word,
    and individual title vectors are never computed.
    """
    weights = (
        _weighted_tokens(df, group_col)
        .groupBy(group_col, "word")
        .agg(
            F.sum("weight").alias("weight"),
            count_if(col("position") == 0).alias("n_titles"),
        )
    )
    weighted_sum = vector_sum(col("vector"), vector_size, col("weight"))
    return (
        weights.join(word_vectors.select("word", "vector"), "word", "left")
        .groupBy(group_col)
        .agg(F.sum("n_titles").alias("n_titles"), weighted_sum.alias("total"))
        .select(group_col, "n_titles", posexplode("total").alias("dimension", "total"))
        .select(
            group_col, "dimension", "n_titles", expr("total / n_titles AS mean_value")
        )
    )
