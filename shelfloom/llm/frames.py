"""DataFrame helpers shared by the corpus operators. All of them run in the JVM."""

import json
from collections.abc import Callable
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    from_json,
    lit,
    make_valid_utf8,
    sha2,
    shiftrightunsigned,
    struct,
    substring,
    transform,
    unhex,
    xxhash64,
)

from shelfloom.operators.joins import skew_lookup_join, make_unique_column_name
from shelfloom.sources.sizes import estimate_input_bytes
from shelfloom.sources.tables import StoredTable

# Stored tables within both limits are broadcast; all others use a salted shuffle join.
MAX_BROADCAST_ROWS = 500_000
MAX_BROADCAST_BYTES = 16 << 20


def sanitize_text(column: str | Column) -> Column:
    """Coerce a text column to valid UTF-8, replacing null with an empty string."""
    return make_valid_utf8(coalesce(column, lit("")))


def text_digest(column: str | Column) -> Column:
    """Return a 128-bit hash of the text for use as a join or grouping key."""
    return substring(unhex(sha2(coalesce(column, lit("")), 256)), 1, 16)


def uniform(salt: str, *columns: str | Column) -> Column:
    """Hash the columns to a pseudorandom number in [0, 1) that is deterministic across retries."""
    return shiftrightunsigned(xxhash64(lit(salt), *columns), 11) / float(1 << 53)


def bounded_sample(df: DataFrame, n_rows: int) -> DataFrame:
    """Sample up to about `n_rows` rows by content hash. Duplicate rows appear at most once."""
    return df.where(uniform("sample", *df.columns) * df.count() < n_rows).distinct()


def nested_literal(value: Any, data_type: str) -> Column:
    """Build a nested literal from JSON, since `lit` would make one JVM call per element."""
    return from_json(lit(json.dumps(value)), data_type)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once.

    Catalyst does not eliminate common subexpressions inside lambdas.
    """
    return transform(array(value), lambda bound: body(bound))[0]


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add a struct's fields as top-level columns, replacing any columns with the same names."""
    temp_col = make_unique_column_name("_record", df)
    df = df.withColumn(temp_col, struct_col)
    field_names = df.schema[temp_col].dataType.names
    return df.withColumns({name: col(temp_col)[name] for name in field_names}).drop(
        temp_col
    )


def pack_rows(df: DataFrame, *columns: str) -> DataFrame:
    """Select `columns` plus a `_row` struct that keeps operators from overwriting the input row."""
    return df.select(*columns, struct("*").alias("_row"))


def unpack_rows(df: DataFrame, **overrides: Column) -> DataFrame:
    """Restore the rows packed by `pack_rows`, adding or replacing the columns in `overrides`."""
    row = col("_row")
    for name, value in overrides.items():
        row = row.withField(name, value)
    return df.select(row.alias("_row")).select("_row.*")


def join_scratch_table(
    df: DataFrame, table: StoredTable, key: str, how: str, like: DataFrame | None = None
) -> DataFrame:
    """Join `df` to `table`, broadcasting the table to avoid a shuffle if it is small enough.

    Falls back to `skew_lookup_join` if the table is too large or its size is unknown.
    """
    size = estimate_input_bytes(table.rows)
    if (
        table.n_rows <= MAX_BROADCAST_ROWS
        and size is not None
        and size <= MAX_BROADCAST_BYTES
    ):
        return df.join(broadcast(table.rows), key, how)
    return skew_lookup_join(df, table.rows, key, how, like)


def with_lookup_value(
    df: DataFrame,
    key: Column,
    table: StoredTable,
    output_col: str,
    keys: DataFrame | None = None,
) -> DataFrame:
    """Add `output_col` by looking up `key` in a stored (key, value) table; null if unmatched.

    If the join keys are already materialized, pass that column as `keys` to avoid scanning `df`
    for hot keys.
    """
    key_col = make_unique_column_name("_key", df)
    lookup_table = StoredTable(table.rows.toDF(key_col, output_col), table.n_rows, {})
    keyed_df = df.withColumn(key_col, key)
    keys_df = None if keys is None else keys.toDF(key_col)
    return join_scratch_table(keyed_df, lookup_table, key_col, "left", keys_df).drop(
        key_col
    )
