"""A battery of statistical tests for whether a token was drawn at random, as JVM expressions.

The tests are the frequency, runs and serial-correlation tests of Knuth, "The Art of Computer
Programming", volume 2, section 3.3.2, over the alphabet that the token seems to be written in.
"""

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    btrim,
    cbrt,
    contains,
    exp,
    get,
    instr,
    length,
    lit,
    octet_length,
    replace,
    signum,
    size,
    split,
    sqrt,
    transform,
    zip_with,
)

from shelfloom.llm.frames import nested_literal, let

# The encodings of keys and tokens, narrowest first, each as its classes of symbols.
ENCODINGS = {
    "hex": (digits, "abcdef"),
    "upper_hex": (digits, "ABCDEF"),
    "base32": (ascii_uppercase, "234567"),
    "base36": (digits, ascii_lowercase),
    "upper_base36": (digits, ascii_uppercase),
    "base62": (digits, ascii_uppercase, ascii_lowercase),
    "base64": (ascii_uppercase, ascii_lowercase, digits + "+/"),
    "base64url": (ascii_uppercase, ascii_lowercase, digits + "-_"),
}


def detect_encoding(token: Column) -> Column:
    """(name, alphabet, classes) of the narrowest encoding that can spell the token, or null."""
    encodings = nested_literal(
        [
            {"name": name, "alphabet": "".join(classes), "classes": classes}
            for name, classes in ENCODINGS.items()
        ],
        "array<struct<name: string, alphabet: string, classes: array<string>>>",
    )
    return get(
        F.filter(encodings, lambda known: btrim(token, known["alphabet"]) == ""), 0
    )


def randomness_p_value(token: Column, encoding: Column) -> Column:
    """How often a random token of this length and encoding would look less random than this one.

    It is about uniform for random tokens, and near 0 for words, paths, counters and fillers. The
    four normal scores of the tests are pooled into a chi-squared with four degrees of freedom.
    """

    def pooled(symbols: Column) -> Column:
        n_symbols = length(encoding["alphabet"])
        centred = transform(
            symbols,
            lambda symbol: instr(encoding["alphabet"], symbol) - (n_symbols + 1) / 2,
        )
        return (
            _symbol_uniformity(token, encoding["alphabet"]) ** 2
            + _class_uniformity(symbols, encoding) ** 2
            + let(
                centred,
                lambda values: _runs_z_score(values) ** 2
                + _serial_correlation_z_score(values, n_symbols) ** 2,
            )
        )

    return let(let(split(token, ""), pooled) / 2, lambda half: exp(-half) * (1 + half))


def _symbol_uniformity(token: Column, alphabet: Column) -> Column:
    """Pearson's chi-squared over single symbols, made normal by Wilson and Hilferty's cube root."""
    n = octet_length(token)
    n_symbols = octet_length(alphabet)
    chi_squared = _array_sum(
        transform(
            split(alphabet, ""),
            lambda symbol: _chi_squared_term(
                n - octet_length(replace(token, symbol)), n / n_symbols
            ),
        )
    )
    variance = 2 / (9 * (n_symbols - 1))
    return (cbrt(chi_squared / (n_symbols - 1)) - 1 + variance) / sqrt(variance)


def _class_uniformity(symbols: Column, encoding: Column) -> Column:
    """The same over digits, capitals and small letters, which has power even on short tokens."""
    per_symbol = size(symbols) / length(encoding["alphabet"])
    chi_squared = _array_sum(
        transform(
            encoding["classes"],
            lambda members: _chi_squared_term(
                size(F.filter(symbols, lambda symbol: contains(members, symbol))),
                per_symbol * length(members),
            ),
        )
    )
    return sqrt(chi_squared / (size(encoding["classes"]) - 1))


def _runs_z_score(centred: Column) -> Column:
    """The number of runs above and below the middle of the alphabet, as a normal score."""
    agreements = _sum_adjacent_pairs(centred, lambda a, b: signum(a * b))
    return agreements / sqrt(size(centred) - 1)


def _serial_correlation_z_score(centred: Column, n_symbols: Column) -> Column:
    """The correlation of each symbol with the next, as a normal score."""
    variance = (n_symbols**2 - 1) / 12
    return (
        _sum_adjacent_pairs(centred, lambda a, b: a * b)
        / variance
        / sqrt(size(centred) - 1)
    )


def _sum_adjacent_pairs(
    values: Column, term: Callable[[Column, Column], Column]
) -> Column:
    n_pairs = size(values) - 1
    return _array_sum(
        zip_with(F.slice(values, 1, n_pairs), F.slice(values, 2, n_pairs), term)
    )


def _chi_squared_term(observed: Column, expected: Column) -> Column:
    return (observed - expected) ** 2 / expected


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda total, value: total + value)
