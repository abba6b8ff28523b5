"""End-to-end audit that reads the two CSV exports and writes a JSON report."""

import logging
from functools import partial
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    get,
    isnotnull,
    lit,
    struct,
)

from shelfloom.functions.numeric import percent, round_half_even
from shelfloom.operators import audit
from shelfloom.operators.profiling import missing_flags
from shelfloom.operators.reshaping import union_with_label
from shelfloom.session import run_concurrently
from shelfloom.sources import schemas
from shelfloom.sources.csv_files import CORRUPT_RECORD_COLUMN, read_csv_cells
from shelfloom.sources.outputs import OutputFolder, write_json
from shelfloom.sources.scratch import ScratchTable, materialize
from shelfloom.sources.tables import create_small_df

log = logging.getLogger(__name__)

# Maps each price statistic to its key in the JSON report.
_STATISTIC_LABELS = {
    "mean": "mean",
    "std": "std",
    "median": "50%",
    "min": "min",
    "max": "max",
}

_REPORT_SCHEMA = """
    q1_reviews array<struct<name:string,pct:double>>,
    q1_products array<struct<name:string,pct:double>>,
    q2 double, q3_mean double, q3_std double, q3_median double, q3_min double, q3_max double,
    q4 array<struct<category:string,n:bigint>>, q5 int, q6 int
"""


def audit_csv_files(
    spark: SparkSession,
    reviews_csv: str,
    products_csv: str,
    report_path: str,
    multi_line: bool = True,
    any_columns: bool = False,
    drop_first: bool = False,
    match_missing_ids: bool = False,
) -> DataFrame:
    """Audit the raw review and product CSV files, and write or overwrite the JSON report.

    q1: the percentage of missing values in each column of both tables.
    q2: the correlation of price and rating.
    q3: the mean, standard deviation, median, min and max of the prices.
    q4: the product count per top-level category, in descending order. Malformed category values
        are excluded.
    q5: 1 if any review has no matching product.
    q6: 1 if any related-product ID is missing from the catalog, or any product is never linked to.

    The headers must match the declared schemas unless `any_columns` is set, which profiles all
    columns present in the files. `drop_first` excludes the first category in name order from q4
    instead of the empty one. With `match_missing_ids`, null asins in reviews and products match
    in q2 and q5, as they do in pandas. Returns the report as a single-row DataFrame.

    Corrupt records (too few or too many fields) are audited using the fields that fit the schema.
    Their raw text is written to the `<report_path>.problems` directory, along with `counts.json`,
    which holds the counts of corrupt records and malformed category values.
    """
    raw_reviews, raw_products = (
        read_csv_cells(spark, path, None if any_columns else schema, multi_line)
        for path, schema in [
            (reviews_csv, schemas.REVIEWS_SCHEMA),
            (products_csv, schemas.PRODUCT_EXPORT_SCHEMA),
        ]
    )
    reviews, products = run_concurrently(
        spark,
        partial(_materialize_review_facts, raw_reviews),
        partial(_materialize_product_facts, raw_products),
    )
    problems_output = OutputFolder(spark, f"{report_path}.problems")
    problem_counts = {
        "n_malformed_categories": products.metrics["n_malformed"],
        "n_misshapen_reviews": reviews.metrics["n_misshapen"] or 0,
        "n_misshapen_products": products.metrics["n_misshapen"],
    }
    if any(problem_counts.values()):
        log.warning("Some input could not be read as it should be: %s", problem_counts)
    problems_output.save_result("counts", problem_counts)
    corrupt_records = {
        "reviews": _get_corrupt_records(
            raw_reviews, problem_counts["n_misshapen_reviews"]
        ),
        "products": _get_corrupt_records(
            raw_products, problem_counts["n_misshapen_products"]
        ),
    }
    problems_output.save_table(
        "misshapen_records", union_with_label("table_name", corrupt_records)
    )

    report = {
        "q1": {
            "reviews": _get_missing_percentages(reviews),
            "products": _get_missing_percentages(products),
        },
        **_compute_report_metrics(
            reviews.rows, products.rows, drop_first, match_missing_ids
        ),
    }
    reviews.discard()
    products.discard()
    write_json(spark, report_path, report)
    return create_small_df(spark, [_flatten_report(report)], _REPORT_SCHEMA)


def _get_corrupt_records(records: DataFrame, n_known: int) -> DataFrame:
    """Return the corrupt records, skipping the file scan if their count `n_known` is zero."""
    is_corrupt = isnotnull(CORRUPT_RECORD_COLUMN) & lit(n_known > 0)
    return records.where(is_corrupt).select("asin", CORRUPT_RECORD_COLUMN)


def _materialize_review_facts(records: DataFrame) -> ScratchTable:
    parsed_df = records.drop(CORRUPT_RECORD_COLUMN)
    facts_df = audit.aggregate_review_facts(
        records,
        n_missing=array(*map(count_if, missing_flags(parsed_df).values())),
        n_rows=count("*"),
        n_misshapen=count(CORRUPT_RECORD_COLUMN),
    )
    return materialize(
        facts_df,
        missing=_missing_percentages_agg(parsed_df),
        n_misshapen=F.sum("n_misshapen"),
    )


def _materialize_product_facts(records: DataFrame) -> ScratchTable:
    parsed_df = records.drop(CORRUPT_RECORD_COLUMN)
    facts_df = audit.extract_product_facts(
        records,
        n_missing=array(*missing_flags(parsed_df).values()).cast("array<int>"),
        n_rows=lit(1),
        misshapen=isnotnull(CORRUPT_RECORD_COLUMN),
    )
    return materialize(
        facts_df,
        missing=_missing_percentages_agg(parsed_df),
        n_malformed=count_if("malformed"),
        n_misshapen=count_if("misshapen"),
    )


def _missing_percentages_agg(parsed_df: DataFrame) -> Column:
    """Return an aggregate over a facts table: (name, percentage missing) per column of `parsed_df`."""
    return array(
        *(
            struct(lit(name), percent(F.sum(get("n_missing", index)), F.sum("n_rows")))
            for index, name in enumerate(parsed_df.columns)
        )
    )


def _get_missing_percentages(facts_table: ScratchTable) -> dict[str, float | None]:
    return {name: percentage for name, percentage in facts_table.metrics["missing"]}


def _compute_report_metrics(
    reviews: DataFrame, products: DataFrame, drop_first: bool, match_missing_ids: bool
) -> dict[str, Any]:
    """Compute q2 to q6, collecting only the reported values to the driver."""
    join_inputs = [
        df.fillna("", "asin") if match_missing_ids else df for df in (reviews, products)
    ]
    correlation_df = audit.compute_price_rating_correlation(*join_inputs)
    counts_df = audit.count_products_by_category(products)
    reported_counts_df = counts_df.where(
        audit.is_reported_category(counts_df, drop_first)
    )
    (q2,), price_stats, category_counts, all_reviews_match, all_links_match = (
        run_concurrently(
            products.sparkSession,
            correlation_df.select(round_half_even(col("correlation"))).first,
            audit.compute_price_statistics(products).first,
            reported_counts_df.collect,
            audit.dangling_reviews(*join_inputs).isEmpty,
            audit.dangling_related(products).isEmpty,
        )
    )
    category_counts.sort(key=lambda row: (-row.n_products, row.category))
    return {
        "q2": q2,
        "q3": {
            label: price_stats[f"price_{name}"]
            for name, label in _STATISTIC_LABELS.items()
        },
        "q4": {row.category: row.n_products for row in category_counts},
        "q5": int(not all_reviews_match),
        "q6": int(not all_links_match),
    }


def _flatten_report(report: dict[str, Any]) -> dict[str, Any]:
    return {
        **report,
        **{
            f"q1_{table}": list(percentages.items())
            for table, percentages in report["q1"].items()
        },
        **{
            f"q3_{name}": report["q3"][label]
            for name, label in _STATISTIC_LABELS.items()
        },
        "q4": list(report["q4"].items()),
    }
