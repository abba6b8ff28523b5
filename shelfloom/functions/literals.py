"""Parsing of list and map literals exported as strings, such as `[['Books', 'Fiction']]`.

The input is never executed. It is validated against a regex built from the column's data type,
then decoded by Spark's JSON parser, which accepts single quotes.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_size,
    from_json,
    get,
    lit,
    map_keys,
    replace,
    size,
    when,
)
from pyspark.sql.types import ArrayType, DataType, IntegralType, MapType, StringType

_ESCAPE_PATTERN = r"""\\(?:[\\'"nrt]|x[0-9a-fA-F]{2}|u[0-9a-fA-F]{4})"""
# Possessive quantifiers keep matching linear and avoid stack overflows on cells of any length.
_STRING_PATTERN = (
    rf"""(?:'(?:[^'\\]++|{_ESCAPE_PATTERN})*+'|"(?:[^"\\]++|{_ESCAPE_PATTERN})*+")"""
)
_INTEGER_PATTERN = r"-?(?:0|[1-9][0-9]*+)"


def _collection_pattern(opening: str, item: str, closing: str) -> str:
    return rf"{opening} *+(?:{item}(?: *+, *+{item})*+ *+)?+{closing}"


def _pattern_for_type(data_type: DataType) -> str:
    if isinstance(data_type, StringType):
        return _STRING_PATTERN
    if isinstance(data_type, IntegralType):
        return _INTEGER_PATTERN
    if isinstance(data_type, ArrayType):
        return _collection_pattern(
            r"\[", _pattern_for_type(data_type.elementType), r"\]"
        )
    if isinstance(data_type, MapType):
        return _collection_pattern(
            r"\{",
            f"{_STRING_PATTERN} *+: *+{_pattern_for_type(data_type.valueType)}",
            r"\}",
        )
    raise TypeError(f"A literal cannot hold {data_type.simpleString()}")


def _has_unique_keys(entries: Column) -> Column:
    return array_size(array_distinct(map_keys(entries))) == size(entries)


def parse_literal(cell: Column, data_type: ArrayType | MapType) -> Column:
    r"""Parse a list or map literal, preserving the order of map entries.

    Strings may be single- or double-quoted and may use the escapes \\, \', \", \n, \r, \t, \xNN
    and \uNNNN. Invalid input returns null: a type mismatch, a prefixed string, a nested None,
    a trailing comma, a duplicate key, an out-of-range integer or truncated text.
    """
    # JSON has no \xNN escape. Rewrite escaped backslashes first so that \\x stays literal text.
    json_text = replace(cell, lit("\\\\"), lit("\\u005c"))
    json_text = replace(json_text, lit("\\x"), lit("\\u00"))
    is_well_formed = cell.rlike(rf"\A *+{_pattern_for_type(data_type)} *+\z")
    value = from_json(
        when(is_well_formed, json_text),
        data_type,
        {"allowUnquotedControlChars": "true"},
    )
    if isinstance(data_type, MapType):
        # A one-element array binds the map to a lambda variable, so the text is parsed only once.
        return get(F.filter(array(value), _has_unique_keys), 0)
    return value
