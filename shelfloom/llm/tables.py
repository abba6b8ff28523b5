"""Schemas and readers for the corpus tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shelfloom.sources.sizes import estimate_input_bytes

COLUMNS = {
    "documents": {
        "doc_id": "bigint",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "bigint",
    },
    "benchmark": {"item_id": "bigint", "text": "string"},
    "labels": {"doc_id": "bigint", "quality": "int", "toxic": "int"},
    "pages": {"page_id": "bigint", "url": "string", "html": "string"},
}

_MIN_BYTES_PER_TASK = 1 << 20
_MAX_BYTES_PER_TASK = 16 << 20


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<data_dir>/<name>.parquet` cast to its declared schema. Fails on a missing column."""
    df = spark.read.parquet(f"{data_dir}/{name}.parquet")
    return df.select(
        *(col(column).cast(dtype) for column, dtype in COLUMNS[name].items())
    )


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the `documents` table, repartitioning it for text processing if needed."""
    return repartition_if_small(read_corpus_table(spark, data_dir, "documents"))


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a table of a few small files, which would otherwise be processed on one core.

    Larger tables already have enough input splits and are not shuffled.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    input_bytes = estimate_input_bytes(df)
    if input_bytes is None or input_bytes > parallelism * _MAX_BYTES_PER_TASK:
        return df
    n_partitions = min(parallelism, input_bytes // _MIN_BYTES_PER_TASK)
    return (
        df.repartition(n_partitions)
        if 0 < 2 * len(df.inputFiles()) <= n_partitions
        else df
    )
