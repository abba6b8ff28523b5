"""Train Word2Vec embeddings on product titles."""

from pyspark.ml.feature import Word2Vec, Word2VecModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_size,
    col,
    concat,
    count,
    count_if,
    explode,
    posexplode,
)

from shelfloom.functions.catalog import tokenize_title
from shelfloom.functions.numeric import DEFAULT_SEED
from shelfloom.ml.title_vectors import VECTOR_SIZE
from shelfloom.sources.outputs import write_model
from shelfloom.sources.scratch import materialize

# Minimum frequency for a word to get a vector, and the context window in tokens on each side.
MIN_COUNT = 100
WINDOW = 5
N_PARTITIONS = 4

# Spark's Word2Vec stores all vectors in a single Java array.
MAX_WORDS = (2**31 - 2) // VECTOR_SIZE


def vocabulary(titles: DataFrame, min_count: int = MIN_COUNT) -> DataFrame:
    """Return (word, n_occurrences) for title tokens that occur at least `min_count` times."""
    return (
        titles.select(explode(tokenize_title()).alias("word"))
        .groupBy("word")
        .agg(count("*").alias("n_occurrences"))
        .where(col("n_occurrences") >= min_count)
    )


def build_vocabulary_with_title_counts(
    titles: DataFrame, min_count: int = MIN_COUNT
) -> DataFrame:
    """Build the `vocabulary` with each word's document frequency as `n_titles`.

    Each title's distinct tokens are appended to its tokens, so that both counts are simple sums.
    """
    combined_tokens = concat("tokens", array_distinct("tokens"))
    return (
        titles.select(tokenize_title().alias("tokens"))
        .withColumn("n_tokens", array_size("tokens"))
        .select("n_tokens", posexplode(combined_tokens).alias("position", "word"))
        .groupBy("word")
        .agg(
            count_if(col("position") < col("n_tokens")).alias("n_occurrences"),
            count_if(col("position") >= col("n_tokens")).alias("n_titles"),
        )
        .where(col("n_occurrences") >= min_count)
    )


def train_word_vectors(
    titles: DataFrame,
    model_path: str | None = None,
    min_count: int = MIN_COUNT,
    seed: int = DEFAULT_SEED,
    n_partitions: int = N_PARTITIONS,
) -> DataFrame:
    """Train one skip-gram epoch and return (word, n_occurrences, vector) for the full vocabulary.

    If `model_path` is set, the model is saved and the vectors come from the reloaded model.
    Each of `n_partitions` tasks trains a copy on its partition of the titles, and the copies are
    averaged. More partitions train faster, but results are deterministic only with one.

    Spark's Word2Vec collects the vocabulary and broadcasts it to every executor, at about 500
    bytes per word. A vocabulary larger than `MAX_WORDS` raises ValueError; it is never truncated.
    """
    vocab = materialize(vocabulary(titles, min_count))
    if not vocab.n_rows:
        return vocab.rows.withColumn("vector", array().cast("array<double>"))
    if vocab.n_rows > MAX_WORDS:
        raise ValueError(
            f"{vocab.n_rows} words occur {min_count} times, but Spark can train only {MAX_WORDS}; "
            "raise min_count"
        )

    estimator = Word2Vec(
        inputCol="tokens",
        vectorSize=VECTOR_SIZE,
        windowSize=WINDOW,
        maxIter=1,
        minCount=min_count,
        numPartitions=n_partitions,
        seed=seed,
    )
    model = estimator.fit(
        titles.dropna(subset="title").select(tokenize_title().alias("tokens"))
    )
    if model_path:
        write_model(titles.sparkSession, model_path, model)
        model = Word2VecModel.load(model_path)
    vectors = model.getVectors().select(
        "word", vector_to_array("vector").alias("vector")
    )
    return vocab.rows.join(vectors, "word")
