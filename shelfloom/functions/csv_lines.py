"""Strict parsing of single-line CSV records.

Spark's CSV reader repairs malformed quoting heuristically. These expressions detect it instead,
so that the entire malformed line can be quarantined.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    substring,
    when,
)

# Matches a quoted field (quotes escaped by doubling) or a field that does not start with a quote.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|(?!")[^,]*+)'


def split_raw_fields(line: Column) -> Column:
    """Split a line into fields, preserving quotes. Return null if the quoting is malformed."""
    is_well_formed = line.rlike(rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z")
    fields = regexp_extract_all(concat(line, lit(",")), lit(rf"\G({_FIELD_PATTERN}),"))
    return when(~line.contains('"'), split(line, ",")).when(is_well_formed, fields)


def unquote(field: Column) -> Column:
    """Strip enclosing quotes and unescape doubled quotes in a field from `split_raw_fields`."""
    inner = substring(field, 2, length(field) - 2)
    return when(field.startswith('"'), replace(inner, lit('""'), lit('"'))).otherwise(
        field
    )
