"""The eight DataFrame tasks. Each saves a one-row summary as `task_<n>` in `out_dir` and returns it.

Tasks 1 to 4 aggregate a feature table into summary statistics used to validate a run and compare
it with the previous one. Their `count_total` is the number of catalog rows with a non-null asin.

Tasks 7 and 8 require only `features`, of any dimension, and `overall`. They report counts of
excluded examples in a separate result, `examples_of_task_<n>`.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    expr,
    isnull,
    lit,
    sort_array,
    var_samp,
    when,
)

from shelfloom.functions.catalog import UNKNOWN_TITLE
from shelfloom.functions.numeric import DEFAULT_SEED, rmse
from shelfloom.ml.encoding import N_COMPONENTS, CategoryEncoder
from shelfloom.ml.examples import (
    ValidatedExamples,
    is_held_out,
    validate_examples,
    with_example_ids,
)
from shelfloom.ml.similarity import exact_neighbors_for_ids
from shelfloom.ml.trees import DEFAULT_DEPTH, fit_tree, predict
from shelfloom.ml.tuning import DEPTHS, evaluate_depths
from shelfloom.ml.word_vectors import N_PARTITIONS, train_word_vectors
from shelfloom.operators.features import flatten_products
from shelfloom.operators.imputation import impute_products
from shelfloom.operators.links import build_neighbor_features
from shelfloom.operators.profiling import feature_summary_aggs
from shelfloom.operators.ratings import with_ratings
from shelfloom.sources.outputs import OutputFolder
from shelfloom.sources.tables import create_small_df

N_SYNONYMS = 10


def _save_summary(name: str, summary: DataFrame, out_dir: str | None) -> DataFrame:
    return OutputFolder(summary.sparkSession, out_dir).save_row(name, summary)


def _count_total() -> Column:
    return count("asin").alias("count_total")


def summarize_ratings(
    products: DataFrame, reviews: DataFrame, out_dir: str | None
) -> DataFrame:
    """Task 1: summarize the mean rating and rating count per product."""
    features = with_ratings(products.select("asin"), reviews)
    summary = features.agg(
        _count_total(), *feature_summary_aggs("meanRating", "countRating")
    )
    return _save_summary("task_1", summary, out_dir)


def summarize_flattening(products: DataFrame, out_dir: str | None) -> DataFrame:
    """Task 2: summarize the top-level category and first sales rank per product.

    A sales category without a rank is unusable, so it counts as null.
    """
    summary = flatten_products(products).agg(
        _count_total(),
        avg("bestSalesRank").alias("mean_bestSalesRank"),
        var_samp("bestSalesRank").alias("variance_bestSalesRank"),
        count_if(isnull("category")).alias("numNulls_category"),
        count_distinct("category").alias("countDistinct_category"),
        count_if(isnull("bestSalesRank")).alias("numNulls_bestSalesCategory"),
        count_distinct("bestSalesCategory").alias("countDistinct_bestSalesCategory"),
    )
    return _save_summary("task_2", summary, out_dir)


def summarize_neighbors(products: DataFrame, out_dir: str | None) -> DataFrame:
    """Task 3: summarize the mean price and count of each product's also-viewed products."""
    aggs = feature_summary_aggs("meanPriceAlsoViewed", "countAlsoViewed")
    return _save_summary(
        "task_3", build_neighbor_features(products).agg(_count_total(), *aggs), out_dir
    )


def summarize_imputation(products: DataFrame, out_dir: str | None) -> DataFrame:
    """Task 4: summarize mean- and median-imputed prices, and titles imputed with a placeholder."""
    is_unknown = col("unknownImputedTitle") == UNKNOWN_TITLE
    summary = impute_products(products).agg(
        _count_total(),
        *feature_summary_aggs("meanImputedPrice", "medianImputedPrice"),
        count_if(is_unknown).alias("numUnknowns_unknownImputedTitle"),
    )
    return _save_summary("task_4", summary, out_dir)


def summarize_title_words(
    titles: DataFrame,
    words: Sequence[str],
    out_dir: str | None,
    seed: int = DEFAULT_SEED,
    n_partitions: int = N_PARTITIONS,
) -> DataFrame:
    """Task 5: train word vectors on the titles and list the nearest neighbors of each query word.

    An out-of-vocabulary query word gets an empty list. `count_total` counts all rows.
    Training runs on `n_partitions` partitions; use 1 for deterministic results.
    """
    word_vectors = train_word_vectors(titles, seed=seed, n_partitions=n_partitions)
    vectors = word_vectors.withColumnRenamed("word", "id")
    ranked_neighbor = expr(
        "struct(position, struct(neighbor AS word, similarity) AS found)"
    )

    def collect_synonyms(word: str) -> Column:
        return sort_array(collect_list(when(col("id") == word, ranked_neighbor)))[
            "found"
        ]

    synonym_lists = exact_neighbors_for_ids(vectors, words, N_SYNONYMS).agg(
        *(
            collect_synonyms(word).alias(f"word_{i}_synonyms")
            for i, word in enumerate(words)
        )
    )
    summary = synonym_lists.select(
        titles.agg(count("*")).scalar().alias("count_total"),
        vectors.agg(count("*")).scalar().alias("size_vocabulary"),
        "*",
    )
    return _save_summary("task_5", summary, out_dir)


def summarize_category_encoding(
    df: DataFrame, out_dir: str | None, n_components: int = N_COMPONENTS
) -> DataFrame:
    """Task 6: compute the mean one-hot category vector and the mean PCA vector."""
    means = CategoryEncoder.fit(df, n_components).mean_vectors()
    summary = means.select(df.agg(_count_total()).scalar().alias("count_total"), "*")
    return _save_summary("task_6", summary, out_dir)


def _validate_examples(
    task: str,
    train: DataFrame,
    test: DataFrame,
    n_features: int | None,
    out_dir: str | None,
) -> ValidatedExamples:
    validated = validate_examples(train, test, n_features)
    OutputFolder(train.sparkSession, out_dir).save_result(
        f"examples_of_{task}", validated.report
    )
    return validated


def summarize_regression(
    train: DataFrame,
    test: DataFrame,
    out_dir: str | None,
    n_features: int | None = None,
    depth: int = DEFAULT_DEPTH,
) -> DataFrame:
    """Task 7: compare a decision tree's test RMSE with a baseline that predicts the training mean."""
    validated = _validate_examples("task_7", train, test, n_features, out_dir)
    train = validated.train
    test = validated.test
    label = col("overall")
    n_train, train_mean = train.agg(count("*"), avg(label)).first()
    summary = predict(fit_tree(train, depth) if n_train else None, test).agg(
        rmse(label, col("prediction")).alias("test_rmse"),
        rmse(label, lit(train_mean)).alias("baseline_rmse"),
        lit(n_train).cast("bigint").alias("n_train"),
        count("*").alias("n_test"),
    )
    return _save_summary("task_7", summary, out_dir)


def summarize_depths(
    train: DataFrame,
    test: DataFrame,
    out_dir: str | None,
    n_features: int | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Task 8: compute the RMSE at each tree depth on a 25% sample of the training set.

    The sample is not held out, so its RMSE decreases with depth and is unsuitable for model
    selection. The test RMSE uses the default depth. To tune the depth, run `rating_regression_tuning`.
    """
    spark = train.sparkSession
    validated = _validate_examples("task_8", train, test, n_features, out_dir)
    train_sample = with_example_ids(validated.train).where(is_held_out(seed=seed))
    errors = evaluate_depths(
        validated.train, {"valid": train_sample, "test": validated.test}, DEPTHS, seed
    )
    test_rmse = errors["test"].rmse(DEFAULT_DEPTH)
    rmses = {"test_rmse": test_rmse, **errors["valid"].named("valid", DEPTHS)}
    schema = ", ".join(
        [*(f"{name} double" for name in rmses), "n_train bigint", "n_test bigint"]
    )
    summary = create_small_df(spark, [{**rmses, **validated.report}], schema)
    return _save_summary("task_8", summary, out_dir)
