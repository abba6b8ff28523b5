"""One job for each of the six audit questions on the `reviews` and `products_csv` tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, desc, lit

from shelfloom.functions.numeric import round_half_even
from shelfloom.operators import audit
from shelfloom.operators.integrity import DANGLING, UNREFERENCED
from shelfloom.operators.ordering import with_row_numbers
from shelfloom.operators.profiling import profile_missing_values
from shelfloom.operators.reshaping import union_with_label
from shelfloom.sources.outputs import OutputFolder
from shelfloom.sources.scratch import materialize
from shelfloom.sources.tables import read_table


def _read_product_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.extract_product_facts(read_table(spark, data_dir, "products_csv"))


def _read_review_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.aggregate_review_facts(read_table(spark, data_dir, "reviews"))


def audit_missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentage of missing values in each column of the raw reviews and products."""
    table_names = ("reviews", "products_csv")
    profiles = {
        name: profile_missing_values(read_table(spark, data_dir, name))
        for name in table_names
    }
    return union_with_label("table_name", profiles)


def audit_price_rating_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Pearson correlation of price and rating, with one observation per review."""
    correlation_df = audit.compute_price_rating_correlation(
        _read_review_facts(spark, data_dir), _read_product_facts(spark, data_dir)
    )
    return correlation_df.withColumn("q2", round_half_even(col("correlation")))


def audit_price_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, standard deviation, median, min and max of the parseable raw prices."""
    return audit.compute_price_statistics(_read_product_facts(spark, data_dir))


def audit_category_counts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    drop_first: bool = False,
) -> DataFrame:
    """Count raw products per top-level category and rank the categories by descending count.

    Reports the number of malformed category values. `drop_first` excludes the first category in
    name order instead of the empty one.
    """
    category_counts = materialize(
        audit.count_products_by_category(_read_product_facts(spark, data_dir)),
        n_malformed=coalesce(F.sum("n_malformed"), lit(0)),
    )
    OutputFolder(spark, out_dir).save_result("category_counts", category_counts.metrics)
    reported_counts = category_counts.where(
        audit.is_reported_category(category_counts.rows, drop_first)
    )
    ranked_df = with_row_numbers(
        reported_counts, [desc("n_products"), "category"], "position"
    )
    return ranked_df.select("category", "n_products", "position")


def audit_dangling_reviews(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Find reviewed asins missing from the catalog, with their review counts. Reports a 0/1 flag."""
    output = OutputFolder(spark, out_dir)
    dangling_df = audit.dangling_reviews(
        _read_review_facts(spark, data_dir), _read_product_facts(spark, data_dir)
    )
    saved_table = output.save_table("dangling_reviews", dangling_df)
    output.save_result(
        "dangling_reviews",
        {"flag": int(saved_table.n_rows > 0), "n_ids": saved_table.n_rows},
    )
    return saved_table.rows


def audit_dangling_related(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Find related-product IDs missing from the catalog, and catalog IDs that are never referenced.

    Reports a 0/1 flag and the number of IDs of each kind.
    """
    output = OutputFolder(spark, out_dir)
    saved_table = output.save_table(
        "dangling_related",
        audit.dangling_related(_read_product_facts(spark, data_dir)),
        n_dangling=count_if(col("problem") == DANGLING),
        n_unreferenced=count_if(col("problem") == UNREFERENCED),
    )
    output.save_result(
        "dangling_related", {"flag": int(saved_table.n_rows > 0), **saved_table.metrics}
    )
    return saved_table.rows
