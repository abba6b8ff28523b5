"""Helpers for reshaping and partitioning DataFrames."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, lit

# Maximum number of partial sketches merged by a single task.
MAX_SKETCHES = 4096


def union_with_label(
    label_col: str, dfs_by_label: Mapping[str, DataFrame]
) -> DataFrame:
    """Union DataFrames with the same columns, prepending `label_col` to identify each row's source."""
    labeled_dfs = [
        df.select(lit(label).alias(label_col), "*")
        for label, df in dfs_by_label.items()
    ]
    return reduce(DataFrame.unionByName, labeled_dfs)


def reindex_by_keys(
    df: DataFrame, key_col: str, keys: Sequence[str | int]
) -> DataFrame:
    """Return the row for each of `keys`, with nulls in the other columns for unmatched keys."""
    single_row_df = df.sparkSession.range(1, numPartitions=1)
    return single_row_df.select(explode(lit(list(keys))).alias(key_col)).join(
        df, key_col, "left"
    )


def coalesce_for_sketching(df: DataFrame) -> DataFrame:
    """Coalesce to at most `MAX_SKETCHES` partitions without a shuffle.

    Each partition builds one sketch per group, and a single task merges a group's sketches. With
    one partition for each of a million file splits, that merge would take longer than the scan.
    """
    return df.coalesce(MAX_SKETCHES)
