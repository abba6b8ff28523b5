"""Pearson correlation computed from mergeable summary statistics.

Price and rating can be correlated over all product-review pairs without materializing the pairs:
each side is aggregated by key, then the summaries are joined and merged. Sums of squares are always
centered on a mean to avoid losing precision on large values with a small variance.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    expr,
    lit,
    signum,
    sqrt,
    struct,
    try_divide,
    var_pop,
    when,
)

from shelfloom.operators.arrow_batches import to_matrix

# Summary statistics for a set of (x, y) pairs. sxx, syy and sxy are centered sums of products.
PAIR_SCHEMA = (
    "n_pairs bigint, mean_x double, mean_y double, sxx double, syy double, sxy double, "
    "min_x double, max_x double, min_y double, max_y double"
)
_CROSS_PRODUCTS = ("xx", "yy", "xy")


def aggregate_moments(value: Column) -> Column:
    """Aggregate the non-null values into a struct of (n, mean, variance, min, max)."""
    return struct(
        F.count(value).alias("n"),
        avg(value).alias("mean"),
        var_pop(value).alias("variance"),
        F.min(value).alias("min"),
        F.max(value).alias("max"),
    )


def build_pair_summary(x_col: str, y_col: str) -> list[Column]:
    """Build the pair summary for the cross join of two value sets from their `aggregate_moments` columns."""
    n_pairs = coalesce(col(f"{x_col}.n") * col(f"{y_col}.n"), lit(0))
    columns = [n_pairs.alias("n_pairs"), lit(0.0).alias("sxy")]
    for axis, moments_col in (("x", x_col), ("y", y_col)):
        columns.append(
            (n_pairs * col(f"{moments_col}.variance")).alias(f"s{axis}{axis}")
        )
        columns += [
            when(n_pairs > 0, col(f"{moments_col}.{field}")).alias(f"{field}_{axis}")
            for field in ("mean", "min", "max")
        ]
    return columns


def merge_pair_summaries(
    summaries_df: DataFrame, group: Sequence[str] = (), sum_cols: Sequence[str] = ()
) -> DataFrame:
    """Merge partial pair summaries into one per group, also summing `sum_cols`.

    Spark's numerically stable covariance does not support weights, so summaries with the same pair
    count are merged first. A group of N pairs has fewer than sqrt(2N) + 1 distinct counts, which
    leaves only a short list to merge in the second stage.
    """
    shared_aggs = [f"sum({name}) AS {name}" for name in sum_cols] + [
        f"{bound}({bound}_{axis}) AS {bound}_{axis}"
        for axis in "xy"
        for bound in ("min", "max")
    ]
    per_size_aggs = [
        "sum(n_pairs) AS n",
        *(f"avg(mean_{axis}) AS {axis}" for axis in "xy"),
        *(
            f"sum(s{a}{b}) + sum(n_pairs) * covar_pop(mean_{a}, mean_{b}) AS s{a}{b}"
            for a, b in _CROSS_PRODUCTS
        ),
    ]
    per_group_aggs = [
        "coalesce(sum(n), 0) AS n_pairs",
        "collect_list(struct(n, x, y)) FILTER (WHERE n > 0) AS sizes",
        *(f"try_divide(sum(n * {axis}), sum(n)) AS mean_{axis}" for axis in "xy"),
        *(f"sum(s{a}{b}) AS s{a}{b}" for a, b in _CROSS_PRODUCTS),
    ]
    # Rounding error in the means must not give a constant variable a nonzero variance.
    recentered_sums = {
        f"s{a}{b}": expr(
            f"""if(min_{a} = max_{a} OR min_{b} = max_{b}, 0, aggregate(
                sizes, s{a}{b}, (s, p) -> s + p.n * (p.{a} - mean_{a}) * (p.{b} - mean_{b})))"""
        )
        for a, b in _CROSS_PRODUCTS
    }
    return (
        summaries_df.groupBy(*group, "n_pairs")
        .agg(*map(expr, per_size_aggs + shared_aggs))
        .groupBy(*group)
        .agg(*map(expr, per_group_aggs + shared_aggs))
        .withColumns(recentered_sums)
        .drop("sizes")
    )


def correlation() -> Column:
    """Return Pearson's r for a merged summary; null for fewer than two pairs or a constant variable."""
    r = try_divide("sxy", sqrt("sxx") * sqrt("syy"))
    return when(F.abs(r) > 1, signum(r)).otherwise(r)


def compute_pairwise_moments(df: DataFrame, vector: Column) -> DataFrame:
    """Compute a pair summary for each index pair `var_a` <= `var_b` of equal-length vectors.

    Each pair uses the rows in which both of its values are finite. Every Arrow batch is reduced
    by a few matrix products, so one pass covers all pairs and only summaries are shuffled.
    """
    summaries_df = df.select(vector).mapInArrow(
        _summarize_batches, f"var_a int, var_b int, {PAIR_SCHEMA}"
    )
    return merge_pair_summaries(summaries_df, ["var_a", "var_b"])


def _summarize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.num_rows:
            yield _summarize_matrix(np.ascontiguousarray(to_matrix(batch.column(0)).T))


def _summarize_matrix(values: np.ndarray) -> pa.RecordBatch:
    """Compute pair summaries for a matrix with one row per variable.

    Element [a, b] of each square matrix describes variable a over observations where b is also finite.
    """
    is_finite = np.isfinite(values)
    values = np.where(is_finite, values, np.nan)
    # Centering on the median is numerically stable even if an outlier is excluded from some pairs.
    medians = np.array(
        [
            [np.median(row[valid]) if valid.any() else 0.0]
            for row, valid in zip(values, is_finite)
        ]
    )
    centered = np.where(is_finite, values - medians, 0.0)
    mask = is_finite.astype(np.float64)
    count, total = mask @ mask.T, centered @ mask.T
    offset = total / np.maximum(count, 1)
    sum_squares = np.maximum((centered * centered) @ mask.T - total * offset, 0.0)
    cross_products = centered @ centered.T - total * offset.T
    mean = medians + offset
    minima = np.column_stack(
        [
            np.fmin.reduce(values[:, valid], axis=1, initial=np.inf)
            for valid in is_finite
        ]
    )
    maxima = np.column_stack(
        [
            np.fmax.reduce(values[:, valid], axis=1, initial=-np.inf)
            for valid in is_finite
        ]
    )

    a, b = np.triu_indices(len(values))
    summary = {
        "mean_x": mean[a, b],
        "mean_y": mean[b, a],
        "sxx": sum_squares[a, b],
        "syy": sum_squares[b, a],
        "sxy": cross_products[a, b],
        "min_x": minima[a, b],
        "max_x": maxima[a, b],
        "min_y": minima[b, a],
        "max_y": maxima[b, a],
    }
    return pa.record_batch(
        {
            "var_a": a.astype(np.int32),
            "var_b": b.astype(np.int32),
            "n_pairs": count[a, b].astype(np.int64),
            **{
                name: pa.array(column, mask=count[a, b] == 0)
                for name, column in summary.items()
            },
        }
    )
