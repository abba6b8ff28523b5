"""Incrementally update per-product rating features."""

from pyspark.sql import DataFrame, SparkSession

from shelfloom.operators.ratings import product_ratings
from shelfloom.sources.batch_tables import KeyedTable
from shelfloom.sources.schemas import REVIEWS_SCHEMA
from shelfloom.streaming.runner import (
    FILES_PER_BATCH,
    advance_state,
    read_landing_stream,
    run_stream,
)


def track_product_ratings(
    spark: SparkSession,
    landing_dir: str,
    out_dir: str,
    files_per_batch: int = FILES_PER_BATCH,
    interval: str | None = None,
    state_partitions: int | None = None,
) -> DataFrame:
    """Maintain a table of each reviewed product's review count, rating count and mean rating.

    Runs the batch aggregation on a stream, with one small state row per product. There is no
    watermark, so late reviews are never dropped. Each micro-batch upserts only the changed products.
    """
    ratings = product_ratings(
        read_landing_stream(spark, landing_dir, REVIEWS_SCHEMA, files_per_batch)
    )
    table = KeyedTable(spark, f"{out_dir}/product_ratings", ratings.schema, "asin")

    def write_batch(updates: DataFrame, batch_id: int) -> None:
        if batch_id <= table.version():
            advance_state(updates)
        table.merge(batch_id, updates)

    run_stream(ratings, write_batch, out_dir, interval, "update", state_partitions)
    return table.read()
