"""Parsing of CSV text into typed rows, with tracking of malformed lines and cast failures."""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_size,
    col,
    count_if,
    get,
    inline,
    lit,
    struct,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    IntegralType,
    MapType,
    StringType,
    StructType,
)

from shelfloom.functions.cells import (
    quoted_column,
    is_missing,
    number,
    missing_to_null,
    whole_number,
)
from shelfloom.functions.csv_lines import split_raw_fields, unquote
from shelfloom.functions.literals import parse_literal

ACCEPTED = "accepted"
REJECTED = "rejected"
SKIPPED = "skipped"


def cast_cell(cell: Column, data_type: DataType) -> Column:
    """Cast a string cell to `data_type`, returning null if it is missing or cannot be parsed."""
    if isinstance(data_type, StringType):
        return missing_to_null(cell)
    if isinstance(data_type, DoubleType):
        return number(cell)
    if isinstance(data_type, IntegralType):
        return whole_number(cell).try_cast(data_type)
    if isinstance(data_type, ArrayType | MapType):
        return parse_literal(cell, data_type)
    return missing_to_null(cell).try_cast(data_type)


def cast_cells(df: DataFrame, schema: StructType) -> DataFrame:
    """Cast string columns to `schema`. Unparseable cells become null and no rows are dropped.

    The added `unreadable` column lists those cells as (column_name, text), in schema order.
    """
    non_string_cols = [
        field.name for field in schema if not isinstance(field.dataType, StringType)
    ]
    typed_df = df.select(
        *(
            cast_cell(col(field.name), field.dataType).alias(field.name)
            for field in schema
        ),
        *(
            missing_to_null(col(name)).alias(f"_text_{name}")
            for name in non_string_cols
        ),
    )
    cast_failures = [
        when(
            col(name).isNull() & col(f"_text_{name}").isNotNull(),
            struct(lit(name), f"_text_{name}").cast(
                "struct<column_name:string,text:string>"
            ),
        )
        for name in non_string_cols
    ]
    return typed_df.select(
        *schema.names, array_compact(array(*cast_failures)).alias("unreadable")
    )


def classify_lines(lines: DataFrame, schema: StructType) -> DataFrame:
    """Add `fields` and `status` to a batch or streaming DataFrame with a `raw_line` column.

    Null, empty and header lines are skipped. Lines with malformed quoting or the wrong number
    of fields are rejected. All others are accepted.
    """
    line = col("raw_line")
    status = (
        when(line.isNull() | line.isin("", ",".join(schema.names)), SKIPPED)
        .when(array_size("fields") == len(schema), ACCEPTED)
        .otherwise(REJECTED)
    )
    return lines.withColumn("fields", split_raw_fields(line)).withColumn(
        "status", status
    )


def select_accepted_cells(
    classified_lines: DataFrame, schema: StructType, keep: Sequence[str] = ()
) -> DataFrame:
    """Return the `keep` columns of accepted lines, followed by their unquoted string fields."""
    cells = [
        unquote(get("fields", i)).alias(name) for i, name in enumerate(schema.names)
    ]
    return classified_lines.where(col("status") == ACCEPTED).select(*keep, *cells)


def parse_accepted_rows(
    classified_lines: DataFrame, schema: StructType, keep: Sequence[str] = ()
) -> DataFrame:
    """Return the `keep` columns of accepted lines, followed by their fields cast to `schema`."""
    typed_cols = [
        cast_cell(col(field.name), field.dataType).alias(field.name) for field in schema
    ]
    return select_accepted_cells(classified_lines, schema, keep).select(
        *keep, *typed_cols
    )


def rejected_lines(classified_lines: DataFrame) -> DataFrame:
    """Return the file name and raw text of each rejected line."""
    return classified_lines.where(col("status") == REJECTED).select(
        "file_name", "raw_line"
    )


def infer_types(df: DataFrame, string_cols: Collection[str] = ("asin",)) -> DataFrame:
    """Infer each string column's type from all its values, and return it with per-type counts.

    A column with any non-numeric value, or with only missing values, is inferred as string. The
    `string_cols` always stay strings: they are ids that would lose leading zeros as numbers.
    """
    col_names = df.columns
    cell_types = df.select(
        *(
            _infer_cell_type(quoted_column(n)).alias(f"kind_{i}")
            for i, n in enumerate(col_names)
        )
    )
    type_counts = [
        struct(
            lit(name).alias("column_name"),
            *(
                count_if(col(type_col) == cell_type).alias(f"n_{cell_type}")
                for cell_type in ("missing", "whole", "decimal", "text")
            ),
        )
        for name, type_col in zip(col_names, cell_types.columns)
    ]
    has_numbers = col("n_whole") + col("n_decimal") > 0
    is_string = (
        col("column_name").isin(list(string_cols)) | (col("n_text") > 0) | ~has_numbers
    )
    inferred_type = (
        when(is_string, "string")
        .when(col("n_decimal") > 0, "double")
        .otherwise("bigint")
    )
    return cell_types.select(inline(array(*type_counts))).withColumn(
        "inferred_type", inferred_type
    )


def with_inferred_types(
    df: DataFrame,
    string_cols: Collection[str] = ("asin",),
    verbatim: Collection[str] = (),
) -> DataFrame:
    """Cast string columns to the types from `infer_types`, which are valid for every value.

    The `verbatim` columns pass through unchanged, including their missing-value markers.
    """
    inferred = infer_types(df.drop(*verbatim), string_cols).collect()
    types = {row.column_name: DataType.fromDDL(row.inferred_type) for row in inferred}
    return df.withColumns(
        {n: cast_cell(quoted_column(n), dtype) for n, dtype in types.items()}
    )


def _infer_cell_type(cell: Column) -> Column:
    return (
        when(is_missing(cell), "missing")
        .when(whole_number(cell).isNotNull(), "whole")
        .when(number(cell).isNotNull(), "decimal")
        .otherwise("text")
    )
