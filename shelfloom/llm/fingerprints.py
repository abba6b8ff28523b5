"""Homomorphic fingerprints of texts as multisets of paragraphs.

Each paragraph is hashed to a wide vector, and a text's fingerprint is the sum of these vectors
modulo 2^32 in every lane (Bellare and Micciancio, "A new paradigm for collision-free hashing",
1997). Fingerprints are therefore independent of paragraph order, can be updated incrementally when
paragraphs are inserted or deleted, and can be summed across documents to fingerprint a table.

A paragraph's lanes are signed 16-bit integers, so the sum is also a random projection that can be
used to estimate the fraction of shared paragraphs. Fingerprints detect accidental changes but are
not cryptographically secure. Everything runs in the JVM, and only partial sums are shuffled.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_remove,
    array_repeat,
    coalesce,
    col,
    greatest,
    lit,
    lower,
    shiftleft,
    shiftright,
    split,
    transform,
    xxhash64,
    zip_with,
)

from shelfloom.llm.frames import text_digest

N_LANES = 64

_PARAGRAPH_BITS, _LANE_BITS = 16, 32


def fingerprint(text: str | Column) -> Column:
    """Fingerprint a text's paragraphs (non-empty lines). Null or empty text yields all zeros."""
    paragraphs = array_remove(split(coalesce(text, lit("")), "\n"), "")

    def add_paragraph(acc: Column, digest: Column) -> Column:
        def hash_lane(lane: Column) -> Column:
            return shiftright(xxhash64(lane, digest), 64 - _PARAGRAPH_BITS)

        return transform(acc, lambda total, lane: total + hash_lane(lane))

    zeros = array_repeat(lit(0).cast("bigint"), N_LANES)
    return transform(
        aggregate(transform(paragraphs, text_digest), zeros, add_paragraph),
        _wrap_to_int32,
    )


def with_fingerprints(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add a `fingerprint` column computed from the `text` column."""
    return docs.withColumn("fingerprint", fingerprint(text))


def insert_paragraphs(lanes: str | Column, text: str | Column) -> Column:
    """Return the fingerprint after inserting the paragraphs of `text` at any position."""
    return zip_with(
        lanes, fingerprint(text), lambda a, b: _wrap_to_int32(a.cast("bigint") + b)
    )


def delete_paragraphs(lanes: str | Column, text: str | Column) -> Column:
    """Return the fingerprint after deleting the paragraphs of `text`."""
    return zip_with(
        lanes, fingerprint(text), lambda a, b: _wrap_to_int32(a.cast("bigint") - b)
    )


def aggregate_fingerprints(
    df: DataFrame, *keys: str, lanes: str = "fingerprint"
) -> DataFrame:
    """Return the combined fingerprint of each group's paragraphs, or zeros for an empty table.

    The result does not depend on how the corpus's rows are ordered, split or partitioned.
    """
    sums = (coalesce(F.sum(col(lanes)[lane]), lit(0)) for lane in range(N_LANES))
    return df.groupBy(*keys).agg(transform(array(*sums), _wrap_to_int32).alias(lanes))


def fingerprint_similarity(left: str | Column, right: str | Column) -> Column:
    """Estimate the fraction of paragraphs that two texts share from their fingerprints.

    Equal fingerprints score exactly 1. Unrelated texts score 0 or slightly above, with a standard
    error of 1 / sqrt(`N_LANES`).
    """

    def array_sum(values: Column) -> Column:
        return aggregate(values, lit(0.0), lambda acc, x: acc + x)

    squared_distance = array_sum(
        zip_with(left, right, lambda a, b: (a.cast("double") - b) ** 2)
    )
    squared_norms = array_sum(zip_with(left, right, lambda a, b: a**2 + b**2))
    return greatest(1 - squared_distance / greatest(squared_norms, lit(1.0)), lit(0.0))


def fingerprint_to_hex(lanes: str | Column) -> Column:
    """Format a fingerprint as a hex string with eight digits per lane."""
    leading_one = 1 << (_LANE_BITS + 1)
    n_digits = lit(_LANE_BITS // 4)
    digits = transform(lanes, lambda lane: F.right(F.hex(lane + leading_one), n_digits))
    return lower(array_join(digits, ""))


def _wrap_to_int32(total: Column) -> Column:
    """Reduce a 64-bit integer modulo 2^32 to a signed 32-bit integer."""
    return shiftright(shiftleft(total, 64 - _LANE_BITS), 64 - _LANE_BITS).cast("int")
