"""Streaming audit of incoming reviews against the product catalog."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, isnull, struct, to_json, when

from shelfloom.functions.numeric import finite_or_null
from shelfloom.operators.changes import period_start
from shelfloom.operators.joins import skew_lookup_join
from shelfloom.operators.moments import (
    PAIR_SCHEMA,
    correlation,
    aggregate_moments,
    build_pair_summary,
    merge_pair_summaries,
)
from shelfloom.operators.ratings import rating
from shelfloom.session import run_concurrently
from shelfloom.sources.batch_tables import AppendTable
from shelfloom.sources.schemas import REVIEWS_SCHEMA
from shelfloom.sources.scratch import materialize
from shelfloom.sources.tables import read_table
from shelfloom.streaming.runner import FILES_PER_BATCH, read_landing_stream, run_stream

_COUNT_COLUMNS = ("n_reviews", "n_dangling")
_MONTHLY_METRICS_SCHEMA = f"month_start date, n_reviews bigint, n_dangling bigint, correlation double, {PAIR_SCHEMA}"


def get_audit_tables(
    spark: SparkSession, out_dir: str
) -> tuple[AppendTable, AppendTable]:
    """Return the tables of monthly metrics (a full snapshot per batch) and orphan reviews."""
    return (
        AppendTable(spark, f"{out_dir}/monthly_figures", _MONTHLY_METRICS_SCHEMA),
        AppendTable(spark, f"{out_dir}/dangling_reviews", REVIEWS_SCHEMA),
    )


def _summarize_by_month_and_product(reviews: DataFrame, prices: DataFrame) -> DataFrame:
    """Compute review counts and the price-rating pair summary per month and product."""
    ratings = reviews.groupBy(period_start(months=1).alias("month_start"), "asin").agg(
        count("*").alias("n_reviews"), aggregate_moments(rating()).alias("rating")
    )
    n_dangling = (
        when(isnull("price"), col("n_reviews")).otherwise(0).alias("n_dangling")
    )
    return ratings.join(prices, "asin", "left").select(
        "month_start",
        "asin",
        "n_reviews",
        n_dangling,
        *build_pair_summary("price", "rating"),
    )


def _quarantine_orphan_reviews(
    reviews: DataFrame, summaries: DataFrame, table: AppendTable, batch_id: int
) -> None:
    """Append reviews that `summaries` marks as having no matching product to the quarantine table.

    Joining to the few unmatched IDs instead of the full catalog usually avoids shuffling wide rows.
    """
    join_key = to_json(struct("asin")).alias("asin_or_null")
    orphan_keys = materialize(summaries.where("n_dangling > 0").select(join_key))
    table.append(
        batch_id,
        skew_lookup_join(
            reviews.select("*", join_key), orphan_keys.rows, "asin_or_null", "left_semi"
        ),
    )
    orphan_keys.discard()


def audit_arriving_reviews(
    spark: SparkSession,
    data_dir: str,
    landing_dir: str,
    out_dir: str,
    files_per_batch: int = FILES_PER_BATCH,
    interval: str | None = None,
) -> DataFrame:
    """Quarantine reviews of unknown products and maintain the monthly price-rating correlation.

    The catalog in `data_dir` is aggregated once at startup. Each batch is then merged into the
    stored metrics (one row per month), so earlier reviews are never reread.
    """
    metrics_table, quarantine_table = get_audit_tables(spark, out_dir)
    price_moments = aggregate_moments(finite_or_null(col("price"))).alias("price")
    prices = materialize(
        read_table(spark, data_dir, "products").groupBy("asin").agg(price_moments)
    )

    def process_batch(reviews: DataFrame, batch_id: int) -> None:
        batch_summaries = materialize(
            _summarize_by_month_and_product(reviews, prices.rows)
        )
        previous_metrics = metrics_table.read_batches(
            [batch_id - 1] if batch_id else []
        )
        combined = batch_summaries.rows.unionByName(
            previous_metrics, allowMissingColumns=True
        )
        monthly_metrics = merge_pair_summaries(
            combined, ["month_start"], _COUNT_COLUMNS
        ).withColumn("correlation", correlation())
        run_concurrently(
            reviews.sparkSession,
            lambda: metrics_table.append(batch_id, monthly_metrics),
            lambda: _quarantine_orphan_reviews(
                reviews, batch_summaries.rows, quarantine_table, batch_id
            ),
        )
        batch_summaries.discard()

    review_stream = read_landing_stream(
        spark, landing_dir, REVIEWS_SCHEMA, files_per_batch
    )
    run_stream(review_stream, process_batch, out_dir, interval)
    prices.discard()
    latest_metrics = metrics_table.read_batches(metrics_table.batches()[-1:])
    return latest_metrics.select(
        "month_start", *_COUNT_COLUMNS, "n_pairs", "correlation"
    )
