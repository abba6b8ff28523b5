"""Helpers for writing input tables and comparing results against DuckDB."""

import inspect
import math
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from pathlib import Path
from typing import Any

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from shelfloom.sources.schemas import TABLE_SCHEMAS


def arrow_table(table_name: str, rows: Iterable[Mapping | tuple]) -> pa.Table:
    """Convert mappings or tuples to Arrow using the table's schema. Omitted columns are null."""
    schema = to_arrow_schema(TABLE_SCHEMAS[table_name])
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def write_tables(output_dir: Path, **rows: Iterable[Mapping | tuple]) -> str:
    """Write every declared table to `output_dir` as Parquet. Tables not in `rows` are empty."""
    output_dir.mkdir(parents=True, exist_ok=True)
    for table_name in TABLE_SCHEMAS:
        pq.write_table(
            arrow_table(table_name, rows.get(table_name, [])),
            output_dir / f"{table_name}.parquet",
        )
    return str(output_dir)


def read_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def records(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as conn:
        for table_name in TABLE_SCHEMAS:
            path = Path(data_dir, f"{table_name}.parquet")
            conn.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).to_view(table_name)
        return conn.sql(sql).to_arrow_table()


def sql_path(job: Callable) -> Path:
    return Path(inspect.getfile(job)).with_name(f"{job.__name__}.sql")


def _normalize_value(value: Any, keep_floats: bool) -> Any:
    if isinstance(value, dict):
        value = list(value.values())
    if isinstance(value, list | tuple):
        return [_normalize_value(item, keep_floats) for item in value]
    if isinstance(value, float):
        return f"{value + 0.0:.5e}" if keep_floats else 0
    return value


def _is_close(actual: Any, expected: Any) -> bool:
    if isinstance(actual, dict) and isinstance(expected, dict):
        return _is_close(list(actual.items()), list(expected.items()))
    if isinstance(actual, list | tuple) and isinstance(expected, list | tuple):
        return len(actual) == len(expected) and all(map(_is_close, actual, expected))
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12)
    return actual == expected


def assert_same_rows(actual: Iterable, expected: Iterable) -> None:
    """Assert that rows match in any order, comparing floats with a relative tolerance of 1e-9."""

    def sort_rows(rows: Iterable) -> list:
        return sorted(
            rows,
            key=lambda row: (
                repr(_normalize_value(row, False)),
                repr(_normalize_value(row, True)),
            ),
        )

    actual = sort_rows(actual)
    expected = sort_rows(expected)
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert _is_close(actual_row, expected_row), f"{actual_row} != {expected_row}"


def assert_matches_sql(result_df: DataFrame, job: Callable, data_dir: str) -> None:
    """Assert that columns and rows match the output of the SQL file next to the job's module."""
    expected = run_sql(sql_path(job).read_text(encoding="utf-8"), data_dir)
    assert result_df.columns == expected.column_names
    assert_same_rows(records(result_df), expected.to_pylist())


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, Any]) -> Iterator[None]:
    """Temporarily override Spark session config, restoring the original values on exit."""
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def get_file_mtimes(directory: Path) -> dict[Path, int]:
    """Return the modification time in nanoseconds of each file under `directory`."""
    return {
        path: path.stat().st_mtime_ns for path in directory.rglob("*") if path.is_file()
    }
