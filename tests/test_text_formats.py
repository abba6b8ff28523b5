"""Tests for number, literal and CSV parsing. The malformed inputs are synthetic test data."""

import csv
import io

import pytest
from hypothesis import Phase, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, transform

from shelfloom.functions.cells import NULL_MARKERS, is_missing, number, whole_number
from shelfloom.functions.csv_lines import split_raw_fields, unquote
from shelfloom.functions.literals import parse_literal
from shelfloom.sources.csv_files import CORRUPT_RECORD_COLUMN, read_csv_cells, write_csv
from shelfloom.sources.schemas import PRODUCTS_SCHEMA
from shelfloom.sources.tables import create_small_df
from tests.support.tables import assert_same_rows, records

# Each example runs a Spark job over many cells, so limit the example count and disable shrinking.
few_examples = settings(
    max_examples=12, deadline=None, derandomize=True, phases=[Phase.generate]
)

SPECIAL_CHARS = "'\"\\,[]{}: xu0n#\té文\x00\x7f\ufeff "
texts = st.text(SPECIAL_CHARS + "\n\r", max_size=8)


def evaluate_on_cells(spark, column_fn, cells):
    df = create_small_df(spark, [{"cell": cell} for cell in cells], "cell string")
    return df.select(column_fn(col("cell"))).toArrow().column(0).to_pylist()


def parse_literals(spark, column, cells):
    return evaluate_on_cells(
        spark, lambda cell: parse_literal(cell, PRODUCTS_SCHEMA[column].dataType), cells
    )


def test_is_missing_requires_exact_null_marker_match(spark):
    assert all(evaluate_on_cells(spark, is_missing, [None, *NULL_MARKERS]))
    assert not any(
        evaluate_on_cells(spark, is_missing, [" ", "none", "Na", "NA ", "0"])
    )


def test_parses_numbers(spark):
    valid = {
        "4.99": 4.99,
        " -1e2  ": -100.0,
        "+.5": 0.5,
        "7.": 7.0,
        "007": 7.0,
        "1E-400": 0.0,
    }
    invalid = ["$4.99", "4,99", "1d", "0x1p3", "Infinity", "NaN", "1e999", ".", "1e"]
    invalid += ["1\n", "\t1", "٣"]
    assert evaluate_on_cells(spark, number, valid) == list(valid.values())
    assert evaluate_on_cells(spark, number, invalid) == [None] * len(invalid)


def test_parses_integers(spark):
    cells = [" +12 ", str(-(2**63)), str(2**63), "1.0", "1e3", "", "1 2"]
    assert evaluate_on_cells(spark, whole_number, cells) == [12, -(2**63), *[None] * 5]


@few_examples
@given(
    st.lists(
        st.lists(st.lists(texts, max_size=3), max_size=3), min_size=20, max_size=40
    )
)
def test_list_literals_round_trip(spark, values):
    cells = [serialize(value) for serialize in (repr, ascii) for value in values]
    assert parse_literals(spark, "categories", cells) == values * 2


@few_examples
@given(
    st.lists(
        st.dictionaries(texts, st.integers(-(2**31), 2**31 - 1), max_size=4),
        min_size=20,
    )
)
def test_map_literal_round_trip_preserves_key_order(spark, values):
    expected = [list(value.items()) for value in values]
    assert parse_literals(spark, "salesrank", map(ascii, values)) == expected


@pytest.mark.parametrize(
    ("column", "cells"),
    [
        ("categories", ["[[u'a']]", "[[None]]", "[['a',]]", "[['a'],]", "['a']"]),
        ("categories", ["[['a']", "[[1]]"]),
        (
            "categories",
            ["[['a']] x", "[['a' 'b']]", r"[['\x4']]", r"[['\/']]", "[null]", "[]\n"],
        ),
        ("categories", ["__import__('os').getcwd()", "[['a']] + [['b']]"]),
        (
            "salesrank",
            ["{'a': 1, 'a': 1}", "{'a': 01}", "{'a': +1}", "{'a': '1'}", "{1: 1}"],
        ),
        ("salesrank", ["{'a': 1, 'b': 2147483648}", "{'a': 1.5}", "{a: 1}"]),
        ("related", ["{'a': None}", "{'a': [['b']]}", r"{'a': [], 'a': []}", "[]"]),
    ],
)
def test_malformed_literals_are_null(spark, column, cells):
    assert parse_literals(spark, column, cells) == [None] * len(cells)


def test_long_literals_and_lines_are_parsed_without_truncation(spark):
    value = {"also_viewed": ["A'\\é" * 20_000, *map(str, range(50_000))]}
    assert parse_literals(spark, "related", [ascii(value)]) == [list(value.items())]
    line = 'a,"' + 'x""' * 100_000 + '"'
    assert evaluate_on_cells(spark, split_line, [line]) == [["a", 'x"' * 100_000]]


def split_line(line):
    return transform(split_raw_fields(line), unquote)


def parse_csv_strict(line):
    try:
        return next(csv.reader(io.StringIO(line), strict=True))
    except csv.Error:
        return None


@few_examples
@given(
    st.lists(st.text('",a \\ ', min_size=1, max_size=10), min_size=100, max_size=200)
)
def test_field_splitting_matches_strict_csv_reader(spark, lines):
    assert evaluate_on_cells(spark, split_line, lines) == [
        parse_csv_strict(line) for line in lines
    ]


@few_examples
@given(
    st.lists(st.fixed_dictionaries({"a": texts, "b": texts}), min_size=20, max_size=60)
)
def test_csv_files_round_trip(spark, tmp_path_factory, rows):
    path = f"{tmp_path_factory.mktemp('csv')}/cells"
    df = create_small_df(spark, rows, "a string, b string")
    write_csv(df.coalesce(2), path)
    expected = [{name: row[name] or None for name in df.columns} for row in rows]
    actual = records(read_csv_cells(spark, path, df.schema))
    assert_same_rows(actual, [{**row, CORRUPT_RECORD_COLUMN: None} for row in expected])
