"""Streaming data quality metrics for reviews, aggregated by review date."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, expr, isnull, lit, when

from shelfloom.functions.cells import is_missing
from shelfloom.operators.ratings import rating
from shelfloom.session import run_concurrently
from shelfloom.sources.batch_tables import AppendTable
from shelfloom.sources.schemas import REVIEWS_SCHEMA
from shelfloom.sources.scratch import materialize
from shelfloom.streaming.runner import FILES_PER_BATCH, read_landing_stream, run_stream

# Maximum difference between a review's event time and arrival time, in either direction.
ARRIVAL_TOLERANCE = "24 hours"

_DAILY_METRICS_SCHEMA = (
    "review_date date, n_reviews bigint, n_missing_asin bigint, n_missing_overall bigint, "
    "sum_overall double, mean_overall double"
)


def get_quality_tables(
    spark: SparkSession, out_dir: str
) -> tuple[AppendTable, AppendTable]:
    """Return the tables of daily metrics (a full snapshot per batch) and untimely reviews."""
    return (
        AppendTable(spark, f"{out_dir}/daily_figures", _DAILY_METRICS_SCHEMA),
        AppendTable(spark, f"{out_dir}/untimely_reviews", REVIEWS_SCHEMA),
    )


class _ReviewDeduplicator:
    """Deduplicates reviews across batches. IDs never expire, so there is no late-data cutoff.

    A redelivered review keeps its original arrival time, so each batch is only checked against
    IDs with the same arrival dates, and only earlier batches containing those dates are read.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._ids = AppendTable(spark, path, "review_id bigint, arrival_day date")
        stored_ids = self._ids.read_batches(self._ids.batches())
        days_by_batch = (
            stored_ids.groupBy("batch").agg(collect_set("arrival_day")).collect()
        )
        self._days: dict[int, set[date]] = {
            batch_id: set(days) for batch_id, days in days_by_batch
        }

    def first_deliveries(self, reviews: DataFrame, batch_id: int) -> DataFrame:
        """Return deduplicated reviews not seen in earlier batches, with `arrival_day` added."""
        dated_reviews = reviews.withColumn(
            "arrival_day", col("received_at").cast("date")
        )
        days = self._days[batch_id] = set(
            dated_reviews.agg(collect_set("arrival_day")).first()[0]
        )
        overlapping_batches = [
            other_id
            for other_id, other_days in self._days.items()
            if other_id < batch_id and other_days & days
        ]
        overlapping_days = {
            day
            for other_id in overlapping_batches
            for day in self._days[other_id] & days
        }
        seen_ids = self._ids.read_batches(overlapping_batches).where(
            col("arrival_day").isin(sorted(overlapping_days))
        )
        return (
            dated_reviews.dropDuplicates(["review_id"])
            .join(seen_ids.select("review_id", "batch"), "review_id", "left")
            .where(isnull("batch"))
            .drop("batch")
        )

    def remember(self, batch_id: int, reviews: DataFrame) -> None:
        """Store the IDs of the reviews first seen in this batch."""
        self._ids.append(batch_id, reviews.sortWithinPartitions("arrival_day"))


def _is_on_time() -> Column:
    return expr(
        f"coalesce(abs(received_at - review_time) <= INTERVAL {ARRIVAL_TOLERANCE}, false)"
    )


def _merge_daily_metrics(days: DataFrame, reviews: DataFrame) -> DataFrame:
    metric_exprs = {
        "n_reviews": lit(1),
        "n_missing_asin": is_missing(col("asin")).cast("int"),
        "n_missing_overall": rating().isNull().cast("int"),
        "sum_overall": rating(),
    }
    increments = reviews.select(col("review_time").cast("date"), *metric_exprs.values())
    return (
        increments.toDF("review_date", *metric_exprs)
        .union(days.select("review_date", *metric_exprs))
        .groupBy("review_date")
        .agg(*(F.sum(name).alias(name) for name in metric_exprs))
        .selectExpr(
            "*",
            "try_divide(sum_overall, n_reviews - n_missing_overall) AS mean_overall",
        )
    )


def monitor_review_quality(
    spark: SparkSession,
    landing_dir: str,
    out_dir: str,
    files_per_batch: int = FILES_PER_BATCH,
    interval: str | None = None,
) -> DataFrame:
    """Maintain daily review counts, missing-value counts and mean ratings, ignoring duplicates.

    Reviews whose event time is null or more than `ARRIVAL_TOLERANCE` from their arrival time are
    quarantined instead. Every batch updates the stored metrics, so recent days are available
    before their windows close. Results are independent of file order and batch size.
    """
    metrics_table, quarantine_table = get_quality_tables(spark, out_dir)
    deduplicator = _ReviewDeduplicator(spark, f"{out_dir}/seen_reviews")

    def process_batch(reviews: DataFrame, batch_id: int) -> None:
        new_reviews = materialize(deduplicator.first_deliveries(reviews, batch_id))
        previous_metrics = metrics_table.read_batches(
            [batch_id - 1] if batch_id else []
        )
        run_concurrently(
            reviews.sparkSession,
            lambda: deduplicator.remember(batch_id, new_reviews.rows),
            lambda: quarantine_table.append(
                batch_id, new_reviews.rows.where(~_is_on_time())
            ),
            lambda: metrics_table.append(
                batch_id,
                _merge_daily_metrics(
                    previous_metrics, new_reviews.rows.where(_is_on_time())
                ),
            ),
        )
        new_reviews.discard()

    review_stream = read_landing_stream(
        spark, landing_dir, REVIEWS_SCHEMA, files_per_batch
    )
    # Only quarantined reviews need their text, so null it out for the rest to reduce shuffle size.
    text_columns = {
        name: when(~_is_on_time(), col(name)) for name in ("summary", "review_text")
    }
    run_stream(
        review_stream.withColumns(text_columns), process_batch, out_dir, interval
    )
    return metrics_table.read_batches(metrics_table.batches()[-1:]).drop(
        "batch", "sum_overall"
    )
