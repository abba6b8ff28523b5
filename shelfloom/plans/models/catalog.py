"""Jobs that train and apply a model to predict each product's mean rating."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count_if, lit, when

from shelfloom.functions.numeric import DEFAULT_SEED, rmse
from shelfloom.ml import trees
from shelfloom.ml.catalog_model import CatalogFeaturizer, model_inputs
from shelfloom.ml.examples import is_held_out
from shelfloom.operators.changes import (
    apply_updates,
    compare_snapshots,
    get_latest_updates,
)
from shelfloom.operators.ratings import product_ratings
from shelfloom.session import run_concurrently
from shelfloom.sources.outputs import OutputFolder
from shelfloom.sources.scratch import materialize
from shelfloom.sources.tables import read_table, read_tables


def catalog_rating_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Train a decision tree on rated products and predict a mean rating for all products.

    Features are price, sales rank, also-viewed features, category components and a title
    embedding; none is derived from reviews. 25% of rated products are held out for testing.
    Saves the examples, the predictions and, under `catalog_model`, all model artifacts.
    Reports test RMSE for the model and for a baseline that predicts the training mean. If the
    training set is empty, no tree is fitted and all predictions are null.
    """
    output = OutputFolder(spark, out_dir)
    model_dir = f"{output.path}/catalog_model"
    products, reviews = read_tables(spark, data_dir, "products", "reviews")
    label = col("overall")

    inputs = materialize(model_inputs(products))
    features = CatalogFeaturizer.fit(inputs.rows, model_dir, seed).transform(
        inputs.rows
    )
    labels = product_ratings(reviews).selectExpr("asin", "meanRating AS overall")
    split = when(label.isNull(), "unrated").when(is_held_out("asin", seed=seed), "test")
    examples = output.save_table(
        "catalog_examples",
        features.join(labels, "asin", "left").withColumn(
            "split", split.otherwise("train")
        ),
        train_mean=avg(when(col("split") == "train", label)),
        n_train=count_if(col("split") == "train"),
    )
    inputs.discard()

    train = examples.rows.where(col("split") == "train")
    has_tree = examples.metrics["n_train"] > 0
    tree = (
        trees.fit_and_save_tree(train, f"{model_dir}/tree", seed=seed)
        if has_tree
        else None
    )
    OutputFolder(spark, model_dir).save_result("training", examples.metrics)
    scored = trees.predict(tree, examples.rows)
    test_label = when(col("split") == "test", col("meanRating"))
    predictions = output.save_table(
        "catalog_predictions",
        scored.select("asin", label.alias("meanRating"), "split", "prediction"),
        test_rmse=rmse(test_label, col("prediction")),
        baseline_rmse=rmse(test_label, lit(examples.metrics["train_mean"])),
    )
    output.save_result("catalog_predictions", predictions.metrics)
    return predictions.rows


def predict_catalog(
    spark: SparkSession, data_dir: str, model_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Predict a mean rating for every product with a saved `catalog_model`, without refitting.

    Reads only `products` and the model, and saves the predictions as `scored_catalog`.
    """
    inputs = model_inputs(read_table(spark, data_dir, "products"))
    features = CatalogFeaturizer.load(spark, model_dir).transform(inputs)
    has_tree = OutputFolder(spark, model_dir).load_result("training")["n_train"] > 0
    scored = trees.predict(
        trees.load_tree(f"{model_dir}/tree") if has_tree else None, features
    )
    output = OutputFolder(spark, out_dir)
    return output.save_table("scored_catalog", scored.select("asin", "prediction")).rows


def score_catalog(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit the model on the initial catalog, then score the updated catalog.

    Each product in either catalog is marked `added`, `removed` or `kept`, with its predictions
    before and after the updates. The updates are not used for training.
    """
    output = OutputFolder(spark, out_dir)
    staging = OutputFolder(spark)
    products, updates = read_tables(spark, data_dir, "products", "product_updates")
    before, _ = run_concurrently(
        spark,
        lambda: catalog_rating_model(spark, data_dir, output.path),
        lambda: staging.save_table(
            "products", apply_updates(products, get_latest_updates(updates))
        ),
    )
    after = predict_catalog(
        spark, staging.path, f"{output.path}/catalog_model", output.path
    )
    return compare_snapshots(
        before.withColumnRenamed("prediction", "prediction_before"), after
    )
