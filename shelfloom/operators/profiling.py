"""Column profiling: missing values, cardinality and distributions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    inline,
    isnull,
    length,
    lit,
    percentile_approx,
    sha2,
    sqrt,
    stddev_samp,
    struct,
    substring,
    try_divide,
    unhex,
    var_samp,
    when,
)
from pyspark.sql.types import StringType

from shelfloom.functions.cells import quoted_column, is_missing
from shelfloom.functions.numeric import QUANTILE_ACCURACY, finite_or_null, percent
from shelfloom.operators.moments import correlation, compute_pairwise_moments
from shelfloom.operators.quantiles import (
    interpolated_quantile,
    compute_cumulative_counts,
)
from shelfloom.operators.reshaping import coalesce_for_sketching, reindex_by_keys
from shelfloom.sources.scratch import materialize
from shelfloom.sources.tables import create_small_df

QUARTILES = {"q25": 0.25, "q50": 0.5, "q75": 0.75}

# Longer strings are grouped by prefix and SHA-256 digest to avoid shuffling the full value.
_SHORT_TEXT_LENGTH = 48


def missing_flags(table: DataFrame) -> dict[str, Column]:
    """Map each column, in schema order, to a flag for null, NaN or a missing-value marker."""
    return {
        field.name: is_missing(quoted_column(field.name), field.dataType)
        for field in table.schema
    }


def profile_missing_values(table: DataFrame) -> DataFrame:
    """Compute the count and percentage of missing values per column in a single pass."""
    column_counts = [
        struct(
            lit(name).alias("column_name"),
            count("*").alias("n_rows"),
            count_if(flag).alias("n_missing"),
        )
        for name, flag in missing_flags(table).items()
    ]
    return table.select(inline(array(*column_counts))).withColumn(
        "pct_missing", percent(col("n_missing"), col("n_rows"))
    )


def text_cardinality(table: DataFrame) -> DataFrame:
    """Compute the null, empty and exact distinct counts and the mode of each string column.

    Values are pre-aggregated, so each task shuffles only one row for a frequent value. Ties for
    the mode are broken by ascending code point order. Long strings are identified by a digest of
    the full value and are re-read only if they are candidates for the mode.
    """
    string_cols = [
        field.name for field in table.schema if isinstance(field.dataType, StringType)
    ]
    unpivoted_df = table.unpivot(
        [], [quoted_column(name) for name in string_cols], "column_name", "value"
    )
    sort_key = substring("value", 1, _SHORT_TEXT_LENGTH).alias("sort_key")
    digest = when(
        length("value") > _SHORT_TEXT_LENGTH, unhex(sha2("value", 256))
    ).alias("digest")
    counts_df = unpivoted_df.groupBy("column_name", sort_key, digest).count()

    key, n = col("sort_key"), col("count")
    mode = F.min(when(key.isNotNull(), struct((-n).alias("rarity"), key, "digest")))
    profile = materialize(
        counts_df.groupBy("column_name").agg(
            F.sum(when(key.isNull(), n)).alias("n_null"),
            F.sum(when(key == "", n)).alias("n_empty"),
            count(key).alias("n_distinct"),
            mode["sort_key"].alias("top_value"),
            (-mode["rarity"]).alias("top_count"),
            mode["digest"].isNotNull().alias("is_long"),
        ),
        long_tops=collect_list(
            when(col("is_long"), struct("column_name", "top_value"))
        ),
    )
    top_value = col("top_value")
    for name, prefix in profile.metrics["long_tops"]:
        values_df = table.select(quoted_column(name).alias("value"))
        candidates_df = (
            values_df.where(col("value").startswith(prefix)).groupBy("value").count()
        )
        mode_df = candidates_df.orderBy(desc("count"), "value").limit(1).select("value")
        top_value = when(col("column_name") == name, mode_df.scalar()).otherwise(
            top_value
        )
    resolved_df = profile.rows.withColumn("top_value", top_value).drop("is_long")
    return reindex_by_keys(resolved_df, "column_name", string_cols).fillna(0)


def describe_exact(
    df: DataFrame, value: Column, group: Sequence[str] = ()
) -> DataFrame:
    """Compute count, mean, sample stddev, min, max and exact quartiles of the finite values per group."""
    n = F.sum("n")
    sum_squares = F.sum(col("n") * F.pow(col("value") - col("group_mean"), 2))
    return (
        compute_cumulative_counts(df, value, group)
        .groupBy(*group)
        .agg(
            coalesce(n, lit(0)).alias("n"),
            F.max("group_mean").alias("mean"),
            sqrt(try_divide(sum_squares, n - 1)).alias("std"),
            F.min("value").alias("minimum"),
            *(interpolated_quantile(p).alias(name) for name, p in QUARTILES.items()),
            F.max("value").alias("maximum"),
        )
    )


def describe_approx(
    df: DataFrame, value: Column, group: Sequence[str] = ()
) -> DataFrame:
    """Compute the `describe_exact` statistics in one pass, with quartiles from a mergeable sketch.

    Each quartile is an observed value with a rank error of at most n / `QUANTILE_ACCURACY`.
    """
    values_df = coalesce_for_sketching(
        df.select(*group, finite_or_null(value).alias("value"))
    )
    quartiles = percentile_approx("value", list(QUARTILES.values()), QUANTILE_ACCURACY)
    return values_df.groupBy(*group).agg(
        count("value").alias("n"),
        avg("value").alias("mean"),
        stddev_samp("value").alias("std"),
        F.min("value").alias("minimum"),
        *(quartiles[i].alias(name) for i, name in enumerate(QUARTILES)),
        F.max("value").alias("maximum"),
    )


def compute_correlation_matrix(
    df: DataFrame, vector: Column, vector_size: int
) -> DataFrame:
    """Compute Pearson's r for each index pair, using only vectors with `vector_size` elements.

    Each pair uses the `n_rows` rows in which both of its values are finite.
    """
    moments_df = compute_pairwise_moments(
        df.where(array_size(vector) == vector_size), vector
    )
    index_pairs = [
        {"var_a": a, "var_b": b}
        for a in range(vector_size)
        for b in range(a + 1, vector_size)
    ]
    return (
        create_small_df(df.sparkSession, index_pairs, "var_a int, var_b int")
        .join(moments_df, ["var_a", "var_b"], "left")
        .select(
            "var_a",
            "var_b",
            coalesce("n_pairs", lit(0)).alias("n_rows"),
            correlation().alias("correlation"),
        )
    )


def feature_summary_aggs(*feature_cols: str) -> list[Column]:
    """Return aggregate expressions for the mean, sample variance and null count of each column."""
    return [
        agg_expr
        for name in feature_cols
        for agg_expr in (
            avg(name).alias(f"mean_{name}"),
            var_samp(name).alias(f"variance_{name}"),
            count_if(isnull(name)).alias(f"numNulls_{name}"),
        )
    ]
