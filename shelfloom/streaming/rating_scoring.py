"""Score a stream of examples with a saved decision tree."""

from pyspark.sql import DataFrame, SparkSession

from shelfloom.ml import trees
from shelfloom.ml.examples import has_valid_features, label, usable
from shelfloom.session import run_concurrently
from shelfloom.sources.batch_tables import AppendTable
from shelfloom.sources.outputs import has_model
from shelfloom.sources.schemas import EXAMPLES_SCHEMA
from shelfloom.sources.tables import read_table
from shelfloom.streaming.runner import FILES_PER_BATCH, read_landing_stream, run_stream

_PREDICTIONS_SCHEMA = "example_id bigint, overall double, prediction double"


def get_scoring_tables(
    spark: SparkSession, out_dir: str
) -> tuple[AppendTable, AppendTable]:
    """Return the predictions table and the quarantine table for examples with invalid features."""
    return (
        AppendTable(spark, f"{out_dir}/predictions", _PREDICTIONS_SCHEMA),
        AppendTable(spark, f"{out_dir}/unsound_examples", EXAMPLES_SCHEMA),
    )


def score_arriving_examples(
    spark: SparkSession,
    data_dir: str,
    landing_dir: str,
    out_dir: str,
    files_per_batch: int = FILES_PER_BATCH,
    interval: str | None = None,
) -> DataFrame:
    """Predict a rating for each incoming example exactly once, and quarantine invalid examples.

    The model is loaded from `<out_dir>/rating_tree`. A new one is fitted on the training table in
    `data_dir` only if none is saved there, so restarts reuse the same model.
    """
    tree_path = f"{out_dir}/rating_tree"
    if not has_model(spark, tree_path):
        train = usable(read_table(spark, data_dir, "rating_train"))
        trees.fit_and_save_tree(train, tree_path)
    tree = trees.load_tree(tree_path)
    predictions, quarantine = get_scoring_tables(spark, out_dir)

    def write_batch(examples: DataFrame, batch_id: int) -> None:
        is_valid = has_valid_features(tree.numFeatures)
        scored = trees.predict(tree, examples.where(is_valid)).withColumn(
            "overall", label()
        )
        run_concurrently(
            examples.sparkSession,
            lambda: predictions.append(batch_id, scored),
            lambda: quarantine.append(batch_id, examples.where(~is_valid)),
        )

    example_stream = read_landing_stream(
        spark, landing_dir, EXAMPLES_SCHEMA, files_per_batch
    )
    run_stream(example_stream, write_batch, out_dir, interval)
    return predictions.read()
