"""Shared helpers for the Structured Streaming jobs."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery

FILES_PER_BATCH = 1000

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
# By default, Spark silently skips files over a week older than the newest, such as a backfill moved
# into the directory. The trade-off of raising the limit is that the stream tracks every file name.
_MAX_FILE_AGE = "365000d"


def create_landing_reader(
    spark: SparkSession, files_per_batch: int
) -> DataStreamReader:
    """Create a stream reader that reads each file once, oldest first, regardless of its age."""
    return spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge=_MAX_FILE_AGE
    )


def read_landing_stream(
    spark: SparkSession, landing_dir: str, schema: StructType, files_per_batch: int
) -> DataFrame:
    """Read Parquet files from a landing directory as a stream."""
    return (
        create_landing_reader(spark, files_per_batch)
        .schema(schema)
        .parquet(landing_dir)
    )


def run_stream(
    stream: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    out_dir: str,
    interval: str | None = None,
    output_mode: str = "append",
    state_partitions: int | None = None,
) -> None:
    """Pass each batch and its ID to `process_batch`. Without `interval`, stop once caught up."""
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = (
        stream.writeStream.foreachBatch(process_batch)
        .outputMode(output_mode)
        .option("checkpointLocation", f"{out_dir}/checkpoint")
        .trigger(**trigger)
    )
    query = _start_query(stream.sparkSession, writer, state_partitions)
    try:
        query.awaitTermination()
    finally:
        query.stop()


def _start_query(
    spark: SparkSession, writer: DataStreamWriter, shuffle_partitions: int | None
) -> StreamingQuery:
    if shuffle_partitions is None:
        return writer.start()
    # A query copies the session config at startup, so the override can be reverted right after.
    original_partitions = spark.conf.get(_SHUFFLE_PARTITIONS_KEY)
    spark.conf.set(_SHUFFLE_PARTITIONS_KEY, shuffle_partitions)
    try:
        return writer.start()
    finally:
        spark.conf.set(_SHUFFLE_PARTITIONS_KEY, original_partitions)


def advance_state(batch_df: DataFrame) -> None:
    """Replay an already written batch into the noop sink so Spark still updates its state."""
    batch_df.write.format("noop").mode("append").save()
