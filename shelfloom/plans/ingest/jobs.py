"""Jobs for CSV ingestion and column type inference."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    inline,
    isnull,
    map_entries,
    when,
)

from shelfloom.functions.cells import quoted_column
from shelfloom.operators import ingest
from shelfloom.operators.reshaping import union_with_label
from shelfloom.session import run_concurrently
from shelfloom.sources.csv_files import (
    CORRUPT_RECORD_COLUMN,
    read_csv_cells,
    read_lines,
)
from shelfloom.sources.outputs import OutputFolder
from shelfloom.sources.schemas import (
    DELIVERED_REVIEWS_SCHEMA,
    PRODUCT_EXPORT_SCHEMA,
    STRING,
    with_column,
)
from shelfloom.sources.scratch import materialize
from shelfloom.sources.tables import read_table

log = logging.getLogger(__name__)


def scan_csv(
    spark: SparkSession,
    csv_path: str,
    columns: Sequence[str] = (),
    multi_line: bool = True,
    text_columns: Sequence[str] = ("asin",),
    keep_misshapen: bool = False,
) -> DataFrame:
    """Read CSV files with headers, optionally selecting `columns`, and infer types from all values.

    Unlike Spark's schema inference, missing-value markers become null so numeric columns stay
    numeric, and `text_columns` keep their leading zeros. The files are parsed once.

    Records with the wrong number of fields raise a ValueError. With `keep_misshapen`, each becomes
    a row of nulls with its raw text in a trailing `misshapen_record` column, and is excluded from
    type inference.
    """
    raw_df = read_csv_cells(spark, csv_path, multi_line=multi_line)
    column_names = list(columns or raw_df.columns[:-1])
    is_valid = isnull(CORRUPT_RECORD_COLUMN)
    masked_columns = (
        when(is_valid, quoted_column(name)).alias(name) for name in column_names
    )
    parsed = materialize(
        raw_df.select(*masked_columns, CORRUPT_RECORD_COLUMN),
        n_misshapen=count(CORRUPT_RECORD_COLUMN),
        example=F.min(CORRUPT_RECORD_COLUMN),
    )
    if n_malformed := parsed.metrics["n_misshapen"]:
        message = (
            f"{csv_path} has {n_malformed} records with the wrong number of fields"
        )
        if not keep_misshapen:
            raise ValueError(f"{message}, such as {parsed.metrics['example'][:200]!r}")
        log.warning(message)
    df = parsed.rows if keep_misshapen else parsed.rows.drop(CORRUPT_RECORD_COLUMN)
    return ingest.with_inferred_types(
        df, text_columns, verbatim=[CORRUPT_RECORD_COLUMN]
    )


def load_review_files(
    spark: SparkSession,
    csv_path: str,
    out_dir: str | None = None,
    columns: Sequence[str] = (),
) -> DataFrame:
    """Load delivered review CSV files into a typed table and quarantine malformed lines.

    `columns` selects the columns to keep; the others are never cast. Invalid numeric values become
    null without dropping the row. The files are read as text lines, so even a single large file is
    split across tasks. Saves the counts of accepted, rejected and skipped lines.
    """
    output = OutputFolder(spark, out_dir)
    lines = ingest.classify_lines(
        read_lines(spark.read, csv_path), DELIVERED_REVIEWS_SCHEMA
    )
    observation = Observation()
    observed = lines.observe(
        observation, count_if(col("status") == ingest.SKIPPED).alias("n_skipped")
    )
    parsed = ingest.parse_accepted_rows(observed, DELIVERED_REVIEWS_SCHEMA).select(
        *(columns or ["*"])
    )
    accepted, rejected = run_concurrently(
        spark,
        lambda: output.save_table("delivered_reviews", parsed),
        lambda: output.save_table("rejected_lines", ingest.rejected_lines(lines)),
    )
    output.save_result(
        "delivered_reviews",
        {
            "n_accepted": accepted.n_rows,
            "n_rejected": rejected.n_rows,
            **observation.get,
        },
    )
    return accepted.rows


def load_product_export(
    spark: SparkSession,
    csv_path: str,
    out_dir: str | None = None,
    multi_line: bool = True,
) -> DataFrame:
    """Load the product CSV export as a typed `products` table with array and map columns.

    No rows are dropped. Unparseable values become null, and are counted and quarantined with their
    asin and raw text. Records with the wrong number of fields are also counted, and their raw text
    is kept in the table. The returned DataFrame represents maps as entry arrays in source order,
    and lists the columns that failed to parse in `bad_columns`.
    """
    output = OutputFolder(spark, out_dir)
    schema = with_column(PRODUCT_EXPORT_SCHEMA, CORRUPT_RECORD_COLUMN, STRING)
    typed = ingest.cast_cells(
        read_csv_cells(spark, csv_path, PRODUCT_EXPORT_SCHEMA, multi_line), schema
    )
    products = output.save_table(
        "products", typed, n_misshapen=count(CORRUPT_RECORD_COLUMN)
    )
    parse_errors = output.save_table(
        "unreadable_cells", products.rows.select("asin", inline("unreadable"))
    )
    counts = {"n_rows": products.n_rows, "n_unreadable_cells": parse_errors.n_rows}
    output.save_result("products", {**counts, **products.metrics})
    return (
        products.rows.withColumns(
            {name: map_entries(name) for name in ("salesrank", "related")}
        )
        .withColumn("bad_columns", col("unreadable.column_name"))
        .drop("unreadable", CORRUPT_RECORD_COLUMN)
    )


def csv_type_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer column types for the delivered reviews and product export, with supporting evidence."""
    lines = ingest.classify_lines(
        read_table(spark, data_dir, "review_lines"), DELIVERED_REVIEWS_SCHEMA
    )
    raw_tables = {
        "review_lines": ingest.select_accepted_cells(lines, DELIVERED_REVIEWS_SCHEMA),
        "products_csv": read_table(spark, data_dir, "products_csv"),
    }
    return union_with_label(
        "table_name", {name: ingest.infer_types(df) for name, df in raw_tables.items()}
    )
