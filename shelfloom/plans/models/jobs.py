"""Jobs that train, tune and evaluate the rating decision tree on prepared examples."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_if, when

from shelfloom.functions.numeric import DEFAULT_SEED
from shelfloom.ml import trees
from shelfloom.ml.examples import N_FEATURES, is_held_out, label, usable
from shelfloom.ml.tuning import DEPTHS, cross_validate_depths, evaluate_depths
from shelfloom.operators.ratings import evaluate_baselines
from shelfloom.session import run_concurrently
from shelfloom.sources.outputs import OutputFolder
from shelfloom.sources.tables import read_table, read_tables, create_small_df


def train_valid_split(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Assign examples to a reproducible random split of 75% training and 25% validation."""
    split = when(is_held_out(seed=seed), "valid").otherwise("train")
    examples = read_table(spark, data_dir, "rating_train")
    return examples.select("example_id", label().alias("overall"), split.alias("split"))


def rating_best_splits(
    spark: SparkSession, data_dir: str, n_features: int = N_FEATURES
) -> DataFrame:
    """Find the best single split for each feature as an indicator of feature importance."""
    examples = usable(read_table(spark, data_dir, "rating_train"), n_features)
    return trees.find_best_splits(examples, n_features)


def rating_tree_fit(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    depth: int = trees.DEFAULT_DEPTH,
    n_features: int = N_FEATURES,
) -> DataFrame:
    """Fit and save the rating tree, and return the saved tree's nodes as readable rules."""
    model_path = f"{OutputFolder(spark, out_dir).path}/rating_tree"
    examples = usable(read_table(spark, data_dir, "rating_train"), n_features)
    try:
        trees.fit_and_save_tree(examples, model_path, depth)
    except trees.NoExamplesError:
        return trees.build_node_table(spark, [])
    return trees.build_node_table(spark, trees.read_nodes(spark, model_path))


def rating_predictions(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    depth: int = trees.DEFAULT_DEPTH,
    n_features: int = N_FEATURES,
) -> DataFrame:
    """Fit and save the rating tree, then save its prediction for every test example.

    If there are no usable training examples, no tree is fitted and no examples are scored.
    """
    output = OutputFolder(spark, out_dir)
    model_path = f"{output.path}/rating_tree"
    train, test = read_tables(spark, data_dir, "rating_train", "rating_test")
    try:
        trees.fit_and_save_tree(usable(train, n_features), model_path, depth)
        tree = trees.load_tree(model_path)
    except trees.NoExamplesError:
        tree = None
    return output.save_table(
        "rating_predictions", trees.score_examples(tree, test)
    ).rows


def rating_regression_tuning(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    depths: Sequence[int] = DEPTHS,
    seed: int = DEFAULT_SEED,
    n_features: int = N_FEATURES,
) -> DataFrame:
    """Tune tree depth on a 25% validation split, then evaluate the best tree on the test set."""
    tables = read_tables(spark, data_dir, "rating_train", "rating_test")
    examples, test = (usable(table, n_features) for table in tables)
    is_validation = is_held_out(seed=seed)
    eval_sets = {"valid": examples.where(is_validation), "test": test}
    errors, (n_train, n_valid), n_test = run_concurrently(
        spark,
        lambda: evaluate_depths(
            examples.where(~is_validation), eval_sets, depths, seed
        ),
        examples.agg(count("*"), count_if(is_validation)).first,
        test.count,
    )
    best_depth = errors["valid"].best_depth()
    rmses = {
        "test_rmse": errors["test"].rmse(best_depth),
        **errors["valid"].named("valid", depths),
    }
    counts = {"n_train": n_train, "n_valid": n_valid, "n_test": n_test}
    result = {**rmses, "best_depth": best_depth, **counts}
    OutputFolder(spark, out_dir).save_result("rating_regression_tuning", result)
    fields = [
        *(f"{c} double" for c in rmses),
        "best_depth int",
        *(f"{c} bigint" for c in counts),
    ]
    return create_small_df(spark, [result], ", ".join(fields))


def rating_depth_cross_validation(
    spark: SparkSession,
    data_dir: str,
    depths: Sequence[int] = DEPTHS,
    seed: int = DEFAULT_SEED,
    n_features: int = N_FEATURES,
) -> DataFrame:
    """Compare tree depths using four-fold cross-validation, holding out each example once."""
    examples = usable(read_table(spark, data_dir, "rating_train"), n_features)
    errors = cross_validate_depths(examples, depths, seed=seed)
    best_depth = errors.best_depth() or min(depths)
    rows = [
        {
            "depth": d,
            "n_scored": errors.n_rows,
            "cv_rmse": errors.rmse(d),
            "is_best": d == best_depth,
        }
        for d in depths
    ]
    return create_small_df(
        spark, rows, "depth int, n_scored bigint, cv_rmse double, is_best boolean"
    )


def rating_baseline_rmse(
    spark: SparkSession, data_dir: str, cutoff: str = "2024-07-01"
) -> DataFrame:
    """Compute baseline RMSE by predicting later ratings from the means before `cutoff`."""
    return evaluate_baselines(
        read_table(spark, data_dir, "reviews"), datetime.fromisoformat(cutoff)
    )
