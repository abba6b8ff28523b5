"""Exact order statistics for groups of any size.

Spark's `percentile` collects all distinct values of a group in one task. This module counts each
value first and accumulates the counts across range partitions, so no task has to hold a whole group.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, floor, when

from shelfloom.functions.numeric import finite_or_null
from shelfloom.operators.ordering import with_running_totals
from shelfloom.sources.scratch import materialize


def compute_cumulative_counts(
    df: DataFrame, value: Column, group: Sequence[str] = ()
) -> DataFrame:
    """Return one row per group and distinct finite `value`, as input to the quantile aggregates.

    `n` is the value's frequency and `running_n` its cumulative frequency. `total_n` and
    `group_mean` are the count and mean of all finite values in the group.
    """
    values_df = df.select(*group, finite_or_null(value).alias("value")).dropna(
        subset="value"
    )
    value_counts = materialize(
        values_df.groupBy(*group, "value").agg(count("*").alias("n"))
    )
    measures = {"n": col("n"), "sum": col("value") * col("n")}
    return with_running_totals(value_counts, ["value"], measures, group).select(
        *group,
        "value",
        "n",
        "running_n",
        "total_n",
        (col("total_sum") / col("total_n")).alias("group_mean"),
    )


def _value_at(position: Column) -> Column:
    return F.min(when(col("running_n") > position, col("value")))


def lower_quantile(p: float) -> Column:
    """Return an aggregate for the value at zero-based sorted position floor(p * (n - 1))."""
    return _value_at(floor((col("total_n") - 1) * p))


def interpolated_quantile(p: float) -> Column:
    """Return an aggregate for the linearly interpolated value at sorted position p * (n - 1)."""
    position = (col("total_n") - 1) * p
    lower = _value_at(floor(position))
    upper = _value_at(ceil(position))
    return lower + (upper - lower) * F.max(position - floor(position))
