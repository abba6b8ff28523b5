"""Expressions for parsing null markers and numbers in CSV cells."""

from pyspark.sql import Column
from pyspark.sql.functions import col, isnan, when
from pyspark.sql.types import DataType, DoubleType, FloatType, StringType

from shelfloom.functions.numeric import finite_or_null

# Strings that spreadsheets and DataFrame libraries write for missing values. Matching is exact.
NULL_MARKERS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "NULL",
    "null",
    "None",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# A cast alone would also accept "1d", "0x1p3", "Infinity" and surrounding control characters.
_NUMBER_PATTERN = r"\A *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"
_INTEGER_PATTERN = r"\A *+[+-]?[0-9]++ *+\z"


def quoted_column(name: str) -> Column:
    """Reference a column by its literal name, since CSV headers may contain dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def missing_to_null(cell: Column) -> Column:
    """Convert null markers to null, leaving other strings unchanged."""
    return when(~cell.isin(*NULL_MARKERS), cell)


def is_missing(cell: Column, data_type: DataType = StringType()) -> Column:
    """Check whether a cell of the given type is null, NaN or a null marker. Never returns null."""
    if isinstance(data_type, StringType):
        return cell.isNull() | cell.isin(*NULL_MARKERS)
    if isinstance(data_type, FloatType | DoubleType):
        return cell.isNull() | isnan(cell)
    return cell.isNull()


def number(cell: Column) -> Column:
    """Parse decimal or scientific notation as a finite double, or return null if invalid."""
    return when(cell.rlike(_NUMBER_PATTERN), finite_or_null(cell.try_cast("double")))


def whole_number(cell: Column) -> Column:
    """Parse a 64-bit integer with no decimal point or exponent, or return null if invalid."""
    return when(cell.rlike(_INTEGER_PATTERN), cell.try_cast("bigint"))
