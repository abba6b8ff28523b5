"""Numeric expressions that behave the same whether or not ANSI mode is on."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_max,
    array_min,
    array_size,
    avg,
    coalesce,
    lit,
    rint,
    shiftrightunsigned,
    sqrt,
    try_divide,
    when,
    xxhash64,
)

DEFAULT_SEED = 42

# Approximate quantiles have a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 20_000


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    # Spark orders NaN above infinity, so one comparison excludes NaN and both infinities.
    return when(F.abs(value) < math.inf, value)


def all_finite(values: Column, length: Column | int) -> Column:
    """Check whether an array has exactly `length` elements, all finite. Never returns null."""
    # array_contains returns null if there is no match and the array has a null element. Unlike
    # forall, these functions support codegen.
    has_no_nulls = ~array_contains(values, math.inf)
    is_bounded = (array_min(values) > -math.inf) & (array_max(values) < math.inf)
    return coalesce(
        (array_size(values) == length) & has_no_nulls & is_bounded, lit(False)
    )


def round_half_even(value: Column, digits: int = 2) -> Column:
    """Round as NumPy does: scale, round to the nearest integer with ties to even, and unscale."""
    scale = 10.0**digits
    # Adding zero turns -0.0 into 0.0. A value too large to scale has no fractional part anyway.
    return coalesce(finite_or_null(rint(value * scale)) / scale + 0.0, value)


def percent(part: Column, total: Column) -> Column:
    """Return `part` as a percentage of `total` (two decimals, half-even); null if `total` is 0."""
    return rint(try_divide(part * 10_000.0, total)) / 100


def deterministic_uniform(key: Column, seed: int = DEFAULT_SEED) -> Column:
    """Return a uniform value in [0, 1) determined only by the key and seed.

    Unlike `rand` and `randomSplit`, the result is unaffected by row order, file layout, added
    rows or task retries.
    """
    bits = shiftrightunsigned(xxhash64(lit(seed).cast("bigint"), key), 11)
    return bits / float(1 << 53)


def rmse(actual: Column, predicted: Column) -> Column:
    """Aggregate function: compute the root mean squared error where both values are non-null."""
    error = actual - predicted
    return sqrt(avg(error * error))
