"""Incrementally aggregated rating features and their change history."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    lit,
    row_number,
    try_divide,
    when,
)

from shelfloom.operators.changes import MONTHS_PER_QUARTER, period_start
from shelfloom.operators.ratings import rating
from shelfloom.sources.batch_tables import INITIAL_VERSION, KeyedTable
from shelfloom.sources.outputs import OutputFolder
from shelfloom.sources.scratch import materialize
from shelfloom.sources.tables import read_table

_INCREMENT_COLUMNS = ("n_reviews_added", "n_ratings_added", "sum_added")
_FEATURES_SCHEMA = (
    "asin string, countRating bigint, sumRating double, meanRating double, quarter_start date, "
    "n_reviews_added bigint, n_ratings_added bigint, sum_added double"
)


class StoredRatings:
    """Rating aggregates with one row per asin. Storing sum and count avoids rereading old ratings.

    Each merged row also records its increments, which give the exact number of reviews already
    merged per quarter and product.
    """

    def __init__(self, spark: SparkSession, path: str):
        table_path = f"{path}/rating_features"
        # Each quarterly batch updates many products, so write a full snapshot once a year.
        self.table = KeyedTable(
            spark, table_path, _FEATURES_SCHEMA, "asin", snapshot_every=4
        )

    def unmerged(self, reviews: DataFrame) -> DataFrame:
        """Return the unmerged increments in `reviews` per arrival quarter and asin.

        Compares row counts per quarter and reads ratings only for quarters whose count increased.
        This detects redeliveries and backfills even when their arrival timestamps are old.
        """
        increments = (
            lit(1),
            rating().isNotNull().cast("int"),
            coalesce(rating(), lit(0.0)),
        )
        incoming = reviews.dropna(subset="asin").select(
            period_start(MONTHS_PER_QUARTER).alias("quarter_start"),
            "asin",
            *(
                increment.alias(name)
                for increment, name in zip(increments, _INCREMENT_COLUMNS)
            ),
            "received_at",
        )
        negated_increments = [(-col(name)).alias(name) for name in _INCREMENT_COLUMNS]
        negated_history = self.table.history().select(
            "quarter_start",
            "asin",
            *negated_increments,
            col("quarter_start").cast("timestamp_ntz"),
        )
        deltas = incoming.union(negated_history)
        if self.table.version() != INITIAL_VERSION:
            count_deltas = dict(
                deltas.groupBy("quarter_start").sum("n_reviews_added").collect()
            )
            if incomplete_quarters := sorted(
                str(quarter) for quarter, n in count_deltas.items() if n < 0
            ):
                raise ValueError(
                    f"Reviews that were merged are gone from the quarters {incomplete_quarters}"
                )
            changed_quarters = [quarter for quarter, n in count_deltas.items() if n]
            lower_bound = lit(min(changed_quarters, default=None)).cast("timestamp_ntz")
            # The timestamp filter allows predicate pushdown; the derived quarter filter does not.
            deltas = deltas.where(col("received_at") >= lower_bound)
            deltas = deltas.where(col("quarter_start").isin(changed_quarters))
        totals = deltas.groupBy("quarter_start", "asin").agg(
            *(F.sum(c).alias(c) for c in _INCREMENT_COLUMNS)
        )
        return totals.where("n_reviews_added != 0")

    def merge(self, increments: DataFrame) -> None:
        """Upsert one quarter's updated totals and append them to the history in a single step."""
        current = self.table.read().select("asin", "countRating", "sumRating")
        merged = increments.join(current, "asin", "left").selectExpr(
            *increments.columns,
            "n_ratings_added + coalesce(countRating, 0) AS countRating",
            "sum_added + coalesce(sumRating, 0) AS sumRating",
        )
        mean = try_divide("sumRating", "countRating")
        self.table.merge(
            self.table.version() + 1, merged.withColumn("meanRating", mean)
        )

    def history(self) -> DataFrame:
        """Return each asin's features as of the end of every quarter in which they changed.

        A quarter loaded in multiple batches appears as a single merge, and the running totals of
        later quarters include all of its batches.
        """
        cumulative_window = Window.partitionBy("asin").orderBy("quarter_start")
        running_count = F.sum(F.sum("n_ratings_added")).over(cumulative_window)
        running_sum = F.sum(F.sum("sum_added")).over(cumulative_window)
        action = when(row_number().over(cumulative_window) == 1, "insert").otherwise(
            "update"
        )
        return (
            self.table.history()
            .repartition("asin")
            .groupBy("asin", "quarter_start")
            .agg(
                running_count.alias("countRating"),
                try_divide(running_sum, running_count).alias("meanRating"),
                action.alias("merge_action"),
            )
        )


def rating_features_incremental(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge reviews into the stored rating features in quarterly batches and return the history.

    Rerunning with the same output directory merges only rows added to `reviews` since the last
    run, regardless of arrival time. Raises ValueError if a quarter's row count has decreased.
    """
    stored_ratings = StoredRatings(spark, OutputFolder(spark, out_dir).path)
    increments = materialize(
        stored_ratings.unmerged(read_table(spark, data_dir, "reviews")),
        partition_by=["quarter_start"],
        quarters=collect_set("quarter_start"),
    )
    for quarter in sorted(increments.metrics["quarters"]):
        stored_ratings.merge(increments.rows.where(col("quarter_start") == quarter))
    increments.discard()
    return stored_ratings.history()
