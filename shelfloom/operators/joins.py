"""Equi-joins that handle data skew by salting hot keys."""

from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    desc,
    explode,
    grouping,
    isnull,
    lit,
    pmod,
    posexplode,
    sequence,
    spark_partition_id,
    when,
)

from shelfloom.sources.sizes import estimate_input_bytes, is_broadcastable

# Maximum number of keys to salt. Any further key accounts for under 0.1% of the rows and is
# joined without salting.
MAX_HOT_KEYS = 1000

# Sample size for hot key detection, in bytes of stored input per shuffle partition.
_SAMPLE_BYTES_PER_TASK = 512 << 10


def skew_lookup_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    key: str,
    how: str = "left",
    like: DataFrame | None = None,
    hot: list[Any] | None = None,
) -> DataFrame:
    """Join `lookup_df` to `rows` on `key`, distributing the hot keys of `rows` across all tasks.

    `how` is "left", "inner", "left_semi" or "left_anti". Rows with a hot or null key are salted,
    and a hot key's lookup rows are replicated for every salt. The result never depends on which
    keys are treated as hot. Detecting them scans the key column, so if `rows` is expensive to
    compute, pass a cheaper DataFrame with a similar key distribution as `like`. If several joins
    use the same keys, detect them once with `find_hot_keys` and pass them as `hot`.

    Adaptive query execution (AQE) alone is not enough here. It cannot split a join against an
    aggregate on the same key, and it detects skew by compressed size, which misses keys with
    near-identical rows. No broadcast is forced: Spark uses one only if a side is small enough.
    """
    if is_broadcastable(lookup_df):
        hot = []
    elif hot is None:
        hot = find_hot_keys(rows if like is None else like, key)
    rows, lookup_df, salt_cols = _salt(
        rows, lookup_df, key, hot, make_unique_column_name("_salt", rows, lookup_df)
    )
    return rows.join(lookup_df, [key, *salt_cols], how).drop(*salt_cols)


def skew_inner_join(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Inner join on `key`, salting as `skew_lookup_join` does but for hot keys on either side."""
    hot_left, hot_right = [], []
    if not (is_broadcastable(left) or is_broadcastable(right)):
        hot_left = find_hot_keys(left, key)
        hot_right = [
            value for value in find_hot_keys(right, key) if value not in hot_left
        ]
    left, right, left_salt = _salt(left, right, key, hot_left, "_left_salt")
    right, left, right_salt = _salt(right, left, key, hot_right, "_right_salt")
    return left.join(right, [key, *left_salt, *right_salt]).drop(
        *left_salt, *right_salt
    )


def make_unique_column_name(candidate: str, *dfs: DataFrame) -> str:
    """Return a temporary column name that does not collide with any column in `dfs`."""
    existing_names = {column.lower() for df in dfs for column in df.columns}
    while candidate in existing_names:
        candidate += "_"
    return candidate


def _get_shuffle_partitions(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _salt(
    skewed_df: DataFrame, lookup_df: DataFrame, key: str, hot: list[Any], name: str
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Salt both sides and return them with the salt column names. A no-op without hot keys."""
    if not hot:
        return skewed_df, lookup_df, []
    n_salts = _get_shuffle_partitions(skewed_df)
    is_hot = col(key).isin([value for value in hot if value is not None])
    salt = when(
        is_hot | isnull(key), pmod(_deterministic_salt(skewed_df, key), n_salts)
    ).otherwise(0)
    exploded_salts = explode(sequence(lit(0), when(is_hot, n_salts - 1).otherwise(0)))
    return (
        skewed_df.withColumn(name, salt),
        lookup_df.withColumn(name, exploded_salts),
        [name],
    )


def _deterministic_salt(rows: DataFrame, key: str) -> Column:
    """Return a hash that varies within a key but, unlike a random salt, is stable across retries.

    A second id column distinguishes rows within an input partition, and the partition id
    distinguishes identical rows in different partitions.
    """
    id_cols = [
        name
        for name, dtype in rows.dtypes
        if name != key and dtype in ("string", "bigint")
    ]
    return F.hash(
        spark_partition_id(), *[name for name in id_cols if name.isidentifier()][:1]
    )


def find_hot_keys(rows: DataFrame, *key_cols: str) -> list[Any]:
    """Sample `rows` to find keys, including null, that would fill over half a shuffle partition.

    Given several key columns or array-of-key columns with the same key type, one scan finds the
    keys that are hot in any of them. A table small enough to broadcast has no hot keys.
    """
    if is_broadcastable(rows):
        return []
    input_bytes = estimate_input_bytes(rows)
    fraction = (
        min(1.0, _get_shuffle_partitions(rows) * _SAMPLE_BYTES_PER_TASK / input_bytes)
        if input_bytes
        else 1.0
    )
    sample = rows.select(*key_cols).sample(fraction, seed=0)
    key_arrays = [
        key if dtype.startswith("array") else array(key) for key, dtype in sample.dtypes
    ]
    weighted_keys = sample.select(
        posexplode(array(*key_arrays)).alias("side", "keys")
    ).select("side", explode("keys").alias("key"), lit(1).alias("weight"))
    return _heaviest(weighted_keys)


def find_hot_keys_from_counts(counts: DataFrame, key: str, weight: str) -> list[Any]:
    """Find hot keys as `find_hot_keys` does, but from precomputed row counts per key."""
    return _heaviest(counts.select(lit(0), key, weight).toDF("side", "key", "weight"))


def _heaviest(values: DataFrame) -> list[Any]:
    """Return the keys whose total weight exceeds half an average shuffle partition of their side."""
    totals = values.groupingSets([["side", "key"], ["side"]], "side", "key").agg(
        grouping("key").alias("is_whole_side"), F.sum("weight").alias("total")
    )
    top_rows = totals.orderBy(desc("is_whole_side"), desc("total"), "key").take(
        MAX_HOT_KEYS
    )
    thresholds = {
        row.side: row.total / (2 * _get_shuffle_partitions(values))
        for row in top_rows
        if row.is_whole_side
    }
    hot_keys = (
        row.key
        for row in top_rows
        if not row.is_whole_side and row.total > thresholds[row.side]
    )
    return list(dict.fromkeys(hot_keys))
