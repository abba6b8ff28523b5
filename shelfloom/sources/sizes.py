"""Estimate a DataFrame's input size from Spark's file statistics, without running a job."""

from pyspark.sql import DataFrame

# Spark reports Long.MaxValue for a source of unknown size, and scales that down for projections.
_UNKNOWN_SIZE_THRESHOLD = 1 << 56


def estimate_input_bytes(df: DataFrame) -> int | None:
    """Return the on-disk size of the DataFrame's largest input table, or None if it is unknown."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    size = max(int(leaves.apply(i).stats().sizeInBytes()) for i in range(leaves.size()))
    return size if size < _UNKNOWN_SIZE_THRESHOLD else None


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether every input table of the DataFrame is within the session's broadcast threshold."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    size = estimate_input_bytes(df)
    return size is not None and size <= threshold
