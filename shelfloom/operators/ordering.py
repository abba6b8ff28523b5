"""Running totals, row numbers and top-k lists that never sort a large group in one task."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc,
    lit,
    spark_partition_id,
    struct,
)

from shelfloom.sources.scratch import materialize
from shelfloom.sources.tables import StoredTable, create_small_df

# Target maximum row count for a slice, a range partition that is sorted by a single task.
ROWS_PER_SLICE = 500_000

# Cap on the number of shuffle partitions. Beyond it, slices grow in size instead of in number.
MAX_SLICES = 50_000

# Expected number of rows sampled per full slice when detecting large groups.
_SAMPLE_ROWS_PER_SLICE = 1000


def with_running_totals(
    table: StoredTable,
    order: Sequence[Column | str],
    measures: Mapping[str, Column],
    group: Sequence[str] = (),
    rows_per_slice: int = ROWS_PER_SLICE,
) -> DataFrame:
    """Add `running_<name>` and `total_<name>` for each measure, within each group.

    The running total includes the current row, and `order` must be unique within a group. A table
    with more than `rows_per_slice` rows is range-partitioned into slices of about that size. Each
    slice is summed independently and then offset by the totals of the preceding slices.
    """
    if table.n_rows <= rows_per_slice:
        return _with_window_sums(table.rows, group, order, measures)

    sliced_df = _assign_slices(table, [*group, *order], rows_per_slice)
    # A struct join key makes the join null-safe on the group columns.
    partition_key = struct("_slice", *group).alias("_part")
    subtotals_df = sliced_df.groupBy(*group, "_slice").agg(
        *(F.sum(measure).alias(name) for name, measure in measures.items())
    )
    offsets_df = _with_window_sums(
        subtotals_df, group, ["_slice"], {name: col(name) for name in measures}
    ).select(
        partition_key,
        *(
            (col(f"running_{name}") - col(name)).alias(f"running_{name}")
            for name in measures
        ),
        *(f"total_{name}" for name in measures),
    )
    running_window = _cumulative_window(["_part"], order)
    running_cols = {
        f"running_{name}": col(f"running_{name}") + F.sum(measure).over(running_window)
        for name, measure in measures.items()
    }
    joined_df = sliced_df.select("*", partition_key).join(offsets_df, "_part")
    return joined_df.withColumns(running_cols).drop("_part", "_slice")


def preceding(
    table: StoredTable | DataFrame,
    order: Sequence[str],
    group: Sequence[str],
    sums: Sequence[str] = (),
    maxima: Sequence[str] = (),
    rows_per_slice: int = ROWS_PER_SLICE,
    like: DataFrame | None = None,
) -> DataFrame:
    """Replace columns with their sum or maximum over the group's preceding rows; null if none.

    `order` must be unique within a group. Only groups larger than about `rows_per_slice` rows are
    materialized and range-partitioned, as in `with_running_totals`. Detecting them requires a scan
    of the group columns, so if `table` is expensive to compute, pass a cheaper DataFrame as `like`.
    Its groups must be at least as large as those in `table`.
    """
    agg_funcs = {**dict.fromkeys(sums, F.sum), **dict.fromkeys(maxima, F.max)}

    def build_preceding_aggs(
        partition_cols: Sequence[str], order_cols: Sequence[str]
    ) -> dict[str, Column]:
        window = _cumulative_window(partition_cols, order_cols).rowsBetween(
            Window.unboundedPreceding, -1
        )
        return {
            name: agg_func(name).over(window) for name, agg_func in agg_funcs.items()
        }

    df = table.rows if isinstance(table, StoredTable) else table
    small_groups_df, large_groups_df = _split_by_group_size(
        df, df if like is None else like, group, rows_per_slice
    )
    small_result_df = small_groups_df.withColumns(build_preceding_aggs(group, order))
    if large_groups_df is None:
        return small_result_df

    large_groups_table = materialize(large_groups_df)
    sliced_df = _assign_slices(large_groups_table, [*group, *order], rows_per_slice)
    large_groups_table.discard()
    subtotals_df = sliced_df.groupBy(*group, "_slice").agg(
        *(agg_func(name).alias(name) for name, agg_func in agg_funcs.items())
    )
    # Prepend a seed row to each slice that carries the aggregates of the preceding slices.
    seed_rows_df = subtotals_df.withColumns(build_preceding_aggs(group, ["_slice"]))
    return (
        seed_rows_df.unionByName(
            sliced_df.withColumn("_is_row", lit(True)), allowMissingColumns=True
        )
        .withColumns(build_preceding_aggs([*group, "_slice"], ["_is_row", *order]))
        .where("_is_row")
        .select(*df.columns)
        .unionByName(small_result_df)
    )


def _split_by_group_size(
    df: DataFrame, like: DataFrame, group: Sequence[str], rows_per_slice: int
) -> tuple[DataFrame, DataFrame | None]:
    """Split `df` into groups that fit in a slice and larger ones (or None), based on a sample of `like`."""
    fraction = min(1.0, _SAMPLE_ROWS_PER_SLICE / rows_per_slice)
    sample_df = like.select(*group).sample(fraction, seed=0)
    sizes_df = sample_df.groupBy(*group).agg(count("*").alias("_n"))
    large_sizes_df = sizes_df.where(col("_n") > fraction * rows_per_slice).orderBy(
        desc("_n")
    )
    # Any group past this limit is smaller than one slice of a table split into `MAX_SLICES` slices.
    large_groups = [row.asDict() for row in large_sizes_df.take(MAX_SLICES)]
    if not large_groups:
        return df, None
    keys_df = broadcast(create_small_df(df.sparkSession, large_groups, sizes_df.schema))
    # A struct join key makes the join null-safe on the group columns.
    join_condition = struct(*(df[name] for name in group)) == struct(
        *(keys_df[name] for name in group)
    )
    return df.join(keys_df, join_condition, "left_anti"), df.join(
        keys_df, join_condition, "left_semi"
    )


def _assign_slices(
    table: StoredTable, order: Sequence[Column | str], rows_per_slice: int
) -> DataFrame:
    """Range-partition the table and add a `_slice` ID that increases with the sort order."""
    n_slices = min(math.ceil(table.n_rows / rows_per_slice), MAX_SLICES)
    partitioned_df = table.rows.repartitionByRange(n_slices, *order)
    # Range boundaries are sampled, so materialize the slices to keep them consistent when reused.
    return materialize(partitioned_df.withColumn("_slice", spark_partition_id())).rows


def _cumulative_window(
    group: Sequence[str], order: Sequence[Column | str]
) -> WindowSpec:
    window = Window.partitionBy(*group).orderBy(*order)
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _with_window_sums(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column | str],
    measures: Mapping[str, Column],
) -> DataFrame:
    running_window = _cumulative_window(group, order)
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return df.select(
        "*",
        *(
            F.sum(measure).over(running_window).alias(f"running_{name}")
            for name, measure in measures.items()
        ),
        *(
            F.sum(measure).over(full_window).alias(f"total_{name}")
            for name, measure in measures.items()
        ),
    )


def with_row_numbers(
    table: StoredTable, order: Sequence[Column | str], output_col: str, start: int = 1
) -> DataFrame:
    """Add an int column of consecutive row numbers in the given order."""
    counted_df = with_running_totals(table, order, {"rows": lit(1)})
    row_number = (col("running_rows") + (start - 1)).cast("int")
    return counted_df.withColumn(output_col, row_number).drop(
        "running_rows", "total_rows"
    )


def top_k_per_group(
    df: DataFrame, group: Sequence[str], order: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the first `k` rows of each group, with a 1-based `position` column.

    Spark also applies the limit before the shuffle, so a group receives at most `k` rows from each
    input partition regardless of its size.
    """
    position = F.row_number().over(Window.partitionBy(*group).orderBy(*order))
    return df.withColumn("position", position).where(col("position") <= k)
