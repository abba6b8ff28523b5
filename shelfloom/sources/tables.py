"""Read and write Parquet tables."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from shelfloom.session import run_concurrently
from shelfloom.sources import files
from shelfloom.sources.schemas import TABLE_SCHEMAS, to_struct_type


@dataclass(frozen=True)
class StoredTable:
    """A newly written table and the metrics observed during the write."""

    rows: DataFrame
    n_rows: int
    metrics: Mapping[str, Any]

    def where(self, condition: Column) -> "StoredTable":
        """Return a filtered view of the table, for which `n_rows` is an upper bound."""
        return StoredTable(self.rows.where(condition), self.n_rows, {})


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<data_dir>/<name>.parquet` and cast it to its declared schema. Raise on missing columns.

    Passing the schema to the reader would silently fill missing columns with nulls.
    """
    schema = TABLE_SCHEMAS[name]
    path = f"{data_dir}/{name}.parquet"
    df = spark.read.parquet(path)
    actual_columns = {column.lower() for column in df.columns}
    missing_columns = [
        column for column in schema.names if column not in actual_columns
    ]
    if missing_columns:
        raise ValueError(f"{path} lacks the columns: {', '.join(missing_columns)}")
    return conform_to_schema(df, schema)


def conform_to_schema(rows: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast the schema's columns in order, filling missing columns with nulls.

    `DataFrame.to` does the same, but rebuilds every array and map even if its type already matches.
    """
    actual_columns = {column.lower() for column in rows.columns}
    return rows.selectExpr(
        *(
            f"CAST({field.name if field.name in actual_columns else 'NULL'} "
            f"AS {field.dataType.simpleString()}) AS {field.name}"
            for field in schema
        )
    )


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Call `read_table` for multiple tables, listing their files concurrently."""
    return run_concurrently(
        spark, *(partial(read_table, spark, data_dir, name) for name in names)
    )


def write_table(
    rows: DataFrame, path: str, *, partition_by: Sequence[str] = (), **metrics: Column
) -> StoredTable:
    """Write or overwrite a table and compute the given aggregate metrics in the same pass.

    The metrics are exact because they are collected in the write tasks, each of which Spark
    counts only once regardless of retries.
    """
    partition_patterns = [f"{column}=*" for column in partition_by]
    files.require_replaceable(
        rows.sparkSession, path, ["part-*.parquet", *partition_patterns]
    )
    observation = Observation()
    metric_exprs = [metric.alias(name) for name, metric in metrics.items()]
    observed_df = rows.observe(observation, count("*").alias("_n_rows"), *metric_exprs)
    observed_df.write.mode("overwrite").partitionBy(*partition_by).parquet(path)
    metric_values = dict(observation.get)
    stored_df = rows.sparkSession.read.schema(rows.schema).parquet(path)
    return StoredTable(stored_df, metric_values.pop("_n_rows"), metric_values)


def create_small_df(
    spark: SparkSession, records: Sequence[Mapping[str, Any]], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from a few records, such as model parameters, without using Python workers."""
    schema = to_struct_type(schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
