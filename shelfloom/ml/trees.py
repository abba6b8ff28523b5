"""Regression trees over examples with `features` (array<double>) and the label `overall`."""

from dataclasses import asdict, dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import DecisionTreeRegressionModel, DecisionTreeRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    expr,
    get,
    lit,
    posexplode,
    struct,
    when,
)

from shelfloom.functions.numeric import DEFAULT_SEED
from shelfloom.ml.examples import has_valid_features, label
from shelfloom.operators.ordering import with_running_totals
from shelfloom.operators.reshaping import reindex_by_keys
from shelfloom.sources.outputs import write_model
from shelfloom.sources.scratch import materialize
from shelfloom.sources.tables import create_small_df

DEFAULT_DEPTH = 5

# Number of quantile bins whose boundaries are a feature's candidate split thresholds.
MAX_BINS = 32

# Splits whose gains are within this relative tolerance are treated as tied.
GAIN_TOLERANCE = 1e-9

_NODES_SCHEMA = (
    "node_id int, feature int, threshold double, n_rows bigint, prediction double"
)


class NoExamplesError(ValueError):
    """Raised when fitting a tree on an empty training set."""


@dataclass(frozen=True)
class Node:
    """A decision tree node. The root has id 1, and node i has children 2i and 2i + 1.

    A row goes left if its value of `feature` is at most `threshold`. Both are None for a leaf.
    """

    node_id: int
    feature: int | None
    threshold: float | None
    n_rows: int
    prediction: float


def fit_tree(
    examples: DataFrame, max_depth: int = DEFAULT_DEPTH, seed: int = DEFAULT_SEED
) -> DecisionTreeRegressionModel:
    """Fit a regression tree with squared-error loss. `examples` must be valid and non-empty."""
    estimator = DecisionTreeRegressor(
        featuresCol="_vector",
        labelCol="overall",
        leafCol="leaf",
        maxDepth=max_depth,
        maxBins=MAX_BINS,
        seed=seed,
    )
    # Persist because the estimator scans its input three times before it is binned and cached.
    train_df = examples.select(
        array_to_vector("features").alias("_vector"), "overall"
    ).persist()
    try:
        if train_df.isEmpty():
            raise NoExamplesError("There is no usable example to fit a tree to")
        return estimator.fit(train_df)
    finally:
        train_df.unpersist()


def predict(tree: DecisionTreeRegressionModel | None, examples: DataFrame) -> DataFrame:
    """Add `prediction` and the left-to-right `leaf` index to rows with valid features.

    Both columns are null if `tree` is None.
    """
    if tree is None:
        null_double = lit(None).cast("double")
        return examples.withColumns({"prediction": null_double, "leaf": null_double})
    vectorized_df = examples.withColumn("_vector", array_to_vector("features"))
    return tree.transform(vectorized_df).drop("_vector")


def score_examples(
    tree: DecisionTreeRegressionModel | None, examples: DataFrame
) -> DataFrame:
    """Return each example's prediction and squared error; `scored` is false if it has none."""
    n_features = 1 if tree is None else tree.numFeatures
    is_scorable = has_valid_features(n_features) & lit(tree is not None)
    # Placeholder features let all rows pass through the model in a single scan.
    features = when(is_scorable, col("features")).otherwise(lit([0.0] * n_features))
    prepared_df = examples.select(
        "example_id",
        label().alias("overall"),
        is_scorable.alias("scored"),
        features.alias("features"),
    )
    prediction = when(col("scored"), col("prediction"))
    return predict(tree, prepared_df).select(
        "example_id",
        "overall",
        "scored",
        prediction.alias("prediction"),
        F.pow(col("overall") - prediction, 2).alias("squared_error"),
    )


def fit_and_save_tree(
    examples: DataFrame,
    path: str,
    max_depth: int = DEFAULT_DEPTH,
    seed: int = DEFAULT_SEED,
) -> DecisionTreeRegressionModel:
    """Fit a tree with `fit_tree` and save it to `path`, overwriting any existing model."""
    tree = fit_tree(examples, max_depth, seed)
    write_model(examples.sparkSession, path, tree)
    return tree


def load_tree(path: str) -> DecisionTreeRegressionModel:
    """Load the tree saved at `path`."""
    return DecisionTreeRegressionModel.load(path)


def read_nodes(spark: SparkSession, path: str) -> list[Node]:
    """Read the nodes of a saved tree in pre-order."""
    nodes, node_ids = [], {0: 1}
    for row in sorted(
        spark.read.parquet(f"{path}/data").collect(), key=lambda row: row.id
    ):
        node_id = node_ids[row.id]
        feature = None
        threshold = None
        if row.leftChild >= 0:
            node_ids |= {row.leftChild: 2 * node_id, row.rightChild: 2 * node_id + 1}
            feature, (threshold,) = (
                row.split.featureIndex,
                row.split.leftCategoriesOrThreshold,
            )
        nodes.append(Node(node_id, feature, threshold, row.rawCount, row.prediction))
    return nodes


def build_node_table(spark: SparkSession, nodes: list[Node]) -> DataFrame:
    """Build a DataFrame with one row per node."""
    return create_small_df(spark, [asdict(node) for node in nodes], _NODES_SCHEMA)


def find_best_splits(examples: DataFrame, n_features: int) -> DataFrame:
    """Search all thresholds of each feature for the split that most reduces mean squared error.

    Ties go to the smallest threshold, and constant features get nulls. Labels are summed per
    distinct value, and running totals then give the statistics on both sides of every threshold.
    """
    totals = materialize(
        examples.select(posexplode("features").alias("feature", "threshold"), "overall")
        .groupBy("feature", "threshold")
        .agg(count("*").alias("n"), F.sum("overall").alias("sum"))
    )
    measures = {"n": col("n"), "sum": col("sum")}
    running_totals = with_running_totals(totals, ["threshold"], measures, ["feature"])
    candidates = running_totals.where("running_n < total_n").selectExpr(
        "feature",
        "threshold",
        "running_n AS n_left",
        "total_n - running_n AS n_right",
        "running_sum / running_n AS mean_left",
        "(total_sum - running_sum) / (total_n - running_n) AS mean_right",
        "running_n / total_n AS left_share",
    )
    gain = expr("left_share * (1 - left_share) * pow(mean_left - mean_right, 2)")
    max_gains = [
        F.max(when(col("feature") == i, col("gain"))) for i in range(n_features)
    ]
    scored_splits = materialize(
        candidates.withColumn("gain", gain), highest=array(*max_gains)
    )

    max_gain = get(
        lit(list(scored_splits.metrics["highest"])).cast("array<double>"), "feature"
    )
    split = struct("threshold", "gain", "n_left", "n_right", "mean_left", "mean_right")
    best_splits = (
        scored_splits.rows.where(col("gain") >= max_gain * (1 - GAIN_TOLERANCE))
        .groupBy("feature")
        .agg(F.min(split).alias("split"))
    )
    return reindex_by_keys(best_splits, "feature", range(n_features)).select(
        "feature", "split.*"
    )
