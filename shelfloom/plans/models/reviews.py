"""Jobs that predict each review's rating from point-in-time review and catalog features."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, avg, coalesce, col, lit, when

from shelfloom.functions.numeric import DEFAULT_SEED
from shelfloom.ml import trees
from shelfloom.ml.examples import is_held_out, validate_examples, with_example_ids
from shelfloom.ml.tuning import DEPTHS, evaluate_depths
from shelfloom.operators.history import (
    POINT_IN_TIME_FEATURES,
    build_point_in_time_features,
)
from shelfloom.session import run_concurrently
from shelfloom.sources.outputs import OutputFolder
from shelfloom.sources.scratch import materialize
from shelfloom.sources.tables import read_tables

CUTOFF = "2024-07-01"


def rating_examples_build(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, cutoff: str = CUTOFF
) -> DataFrame:
    """Build and save one example per rated review, using only data available before it arrived.

    Features are the product's point-in-time price and sales rank, and the prior ratings of the
    product and the author. Reviews received before `cutoff` are written to `review_train`, and the
    rest to `review_test`. Redelivered reviews are deduplicated.
    """
    output = OutputFolder(spark, out_dir)
    tables = read_tables(spark, data_dir, "reviews", "products", "product_updates")
    cutoff_ts = lit(datetime.fromisoformat(cutoff).isoformat()).cast("timestamp_ntz")
    split = (
        when(col("received_at") < cutoff_ts, "train").otherwise("test").alias("split")
    )
    examples = materialize(
        build_point_in_time_features(*tables).select(
            "review_id", split, "overall", *POINT_IN_TIME_FEATURES
        )
    )
    train, test = run_concurrently(
        spark,
        lambda: output.save_table(
            "review_train", examples.rows.where("split = 'train'")
        ),
        lambda: output.save_table("review_test", examples.rows.where("split = 'test'")),
    )
    examples.discard()
    return train.rows.union(test.rows)


def review_rating_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Predict each review's rating with a tree whose depth is tuned on a 25% validation split.

    Uses the examples from `rating_examples_build`, with ids dropped and nulls imputed with the
    training means. Saves the validation RMSEs and the best tree's test RMSE. If the training set
    is empty, the depth and predictions are null.
    """
    output = OutputFolder(spark, out_dir)
    raw_examples = rating_examples_build(spark, data_dir, output.path)
    means = (
        raw_examples.where("split = 'train'")
        .agg(*map(avg, POINT_IN_TIME_FEATURES))
        .first()
    )
    imputed = (
        coalesce(name, lit(mean or 0.0))
        for name, mean in zip(POINT_IN_TIME_FEATURES, means)
    )
    examples = raw_examples.select(
        array(*imputed).alias("features"), "overall", "split"
    )
    datasets = examples.where("split = 'train'"), examples.where("split = 'test'")
    validated = validate_examples(*datasets, n_features=len(POINT_IN_TIME_FEATURES))

    split = when(is_held_out(seed=seed), "valid").otherwise("fit")
    train = materialize(
        with_example_ids(validated.train).withColumn("split", split)
    ).rows
    fit_df = train.where("split = 'fit'")
    validation_df = train.where("split = 'valid'")
    errors = evaluate_depths(
        fit_df, {"valid": validation_df, "test": validated.test}, DEPTHS, seed
    )
    depth = None if fit_df.isEmpty() else errors["valid"].best_depth() or min(DEPTHS)
    metrics = {
        "best_depth": depth,
        "test_rmse": errors["test"].rmse(depth),
        **validated.report,
    }
    output.save_result(
        "review_rating_model", {**errors["valid"].named("valid", DEPTHS), **metrics}
    )

    tree = None if depth is None else trees.fit_tree(fit_df, depth, seed)
    scored = trees.predict(tree, train.drop("example_id").unionByName(validated.test))
    best_depth = lit(depth).cast("int").alias("best_depth")
    return scored.select(*examples.columns, best_depth, "prediction")
