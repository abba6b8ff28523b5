"""Column expressions for vectors represented as arrays of doubles."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_min,
    array_repeat,
    coalesce,
    concat,
    lit,
    zip_with,
)


def zeros(length: Column | int) -> Column:
    """Return a zero vector of the given length."""
    return array_repeat(lit(0.0), length)


def one_hot(index: Column, length: int) -> Column:
    """Return a vector with 1 at `index` and 0 elsewhere, or null if `index` is null."""
    return concat(zeros(index), array(lit(1.0)), zeros(length - 1 - index))


def is_nonzero(vector: Column | str) -> Column:
    """Check whether a vector has at least one nonzero element."""
    return (array_max(vector) != 0) | (array_min(vector) != 0)


def vector_sum(vector: Column, length: int, weight: Column | float = 1.0) -> Column:
    """Aggregate function: compute the element-wise weighted sum, with 0 for empty sums.

    Using one built-in sum per element preserves codegen and allows a map-side combine.
    """
    return array(
        *(coalesce(F.sum(vector[i] * weight), lit(0.0)) for i in range(length))
    )


def dot(left: Column | str, right: Column | str) -> Column:
    """Return the dot product of two vectors."""
    return aggregate(
        zip_with(left, right, lambda a, b: a * b), lit(0.0), lambda acc, x: acc + x
    )
