"""Streaming ingestion of review CSV files from a landing directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, count, count_if, isnull, lit

from shelfloom.operators import ingest
from shelfloom.session import run_concurrently
from shelfloom.sources.batch_tables import AppendTable
from shelfloom.sources.csv_files import read_lines
from shelfloom.sources.schemas import DELIVERED_REVIEWS_SCHEMA
from shelfloom.streaming.runner import (
    FILES_PER_BATCH,
    create_landing_reader,
    run_stream,
)


def get_ingest_tables(
    spark: SparkSession, out_dir: str
) -> tuple[AppendTable, AppendTable]:
    """Return the tables of parsed reviews and rejected lines. Both include the source file name."""
    return (
        AppendTable(
            spark,
            f"{out_dir}/reviews",
            f"file_name string, {DELIVERED_REVIEWS_SCHEMA.toDDL()}",
        ),
        AppendTable(
            spark, f"{out_dir}/rejected_lines", "file_name string, raw_line string"
        ),
    )


def ingest_review_files(
    spark: SparkSession,
    landing_dir: str,
    out_dir: str,
    files_per_batch: int = FILES_PER_BATCH,
    interval: str | None = None,
) -> DataFrame:
    """Ingest each review CSV file exactly once into a typed table, quarantining rejected lines.

    Returns per-file output statistics: accepted, rejected and rated line counts, and mean rating.
    """
    reviews_table, quarantine_table = get_ingest_tables(spark, out_dir)

    def process_batch(lines: DataFrame, batch_id: int) -> None:
        classified = ingest.classify_lines(lines, DELIVERED_REVIEWS_SCHEMA)
        accepted = ingest.parse_accepted_rows(
            classified, DELIVERED_REVIEWS_SCHEMA, keep=["file_name"]
        )
        run_concurrently(
            lines.sparkSession,
            lambda: reviews_table.append(batch_id, accepted),
            lambda: quarantine_table.append(
                batch_id, ingest.rejected_lines(classified)
            ),
        )

    reader = create_landing_reader(spark, files_per_batch)
    run_stream(read_lines(reader, landing_dir), process_batch, out_dir, interval)

    accepted = reviews_table.read().select(
        "file_name", "overall", lit(True).alias("accepted")
    )
    return (
        accepted.unionByName(
            quarantine_table.read().select("file_name"), allowMissingColumns=True
        )
        .groupBy("file_name")
        .agg(
            count("accepted").alias("n_accepted"),
            count_if(isnull("accepted")).alias("n_rejected"),
            count("overall").alias("n_rated"),
            avg("overall").alias("mean_overall"),
        )
    )
