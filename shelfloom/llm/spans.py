"""Finding, listing and replacing stretches of a text with JVM expressions.

A span is a struct with `start` and `end`, in code points from 0 and with the end excluded, and a
`kind`. No step is quadratic in the length of a text or in its number of spans.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_position,
    array_prepend,
    array_sort,
    call_function,
    concat,
    concat_ws,
    decode,
    encode,
    get,
    greatest,
    length,
    lit,
    log2,
    make_valid_utf8,
    regexp_extract_all,
    sequence,
    signum,
    size,
    split,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

from shelfloom.llm.frames import let

# In this encoding a position is found without reading the text before it.
_FIXED_WIDTH = "UTF-32"
_WIDTH = 4
_BYTE_ORDER_MARK = b"\x00\x00\xfe\xff"


def regex_matches(text: Column, pattern: str) -> Column:
    """(start, end, match) of the leftmost non-overlapping matches. None may be empty."""

    def located(matches: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(matches))
        advances = zip_with(
            gaps, matches, lambda gap, match: length(gap) + length(match)
        )
        ends = when(size(matches) > 0, prefix_scan(advances, lambda a, b: a + b))
        return zip_with(
            matches,
            ends.otherwise(array()),
            lambda match, end: struct(
                (end - length(match)).alias("start"),
                end.alias("end"),
                match.alias("match"),
            ),
        )

    return let(regexp_extract_all(text, lit(pattern), 0), located)


def as_spans(matches: Column, kind: str) -> Column:
    """Anything with a start and an end as spans of one kind."""
    return transform(
        matches,
        lambda found: struct(
            found["start"].alias("start"),
            found["end"].alias("end"),
            lit(kind).alias("kind"),
        ),
    )


def sort_spans(spans: Column, kinds: Sequence[str]) -> Column:
    """The spans by start, and then by the order of `kinds`."""

    def rank(span: Column) -> Column:
        place = array_position(lit(list(kinds)), span["kind"])
        return span["start"].cast("bigint") * len(kinds) + place

    return array_sort(spans, lambda a, b: signum(rank(a) - rank(b)).cast("int"))


def listing(spans: Column) -> Column:
    """The spans as `kind:start:end`, joined by commas."""
    return array_join(
        transform(
            spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
        ),
        ",",
    )


def replace_spans(
    text: Column, spans: Column, replacement: Callable[[Column], Column]
) -> Column:
    """The text with each of its ordered spans replaced. Overlapping spans go as one, the first."""

    def spliced(wide: Column, reached: Column) -> Column:
        def between(start: Column, end: Column) -> Column:
            piece = substring(wide, _WIDTH * start + 1, _WIDTH * (end - start))
            return decode(concat(lit(_BYTE_ORDER_MARK), piece), _FIXED_WIDTH)

        pieces = transform(
            spans,
            lambda span, place: when(
                span["start"] >= reached[place],
                concat(between(reached[place], span["start"]), replacement(span)),
            ),
        )
        return concat(
            array_join(pieces, ""), between(reached[size(spans)], length(text))
        )

    reaches = array_prepend(prefix_scan(spans["end"], greatest), 0)
    replaced = let(
        encode(make_valid_utf8(text), _FIXED_WIDTH),
        lambda wide: let(reaches, lambda reached: spliced(wide, reached)),
    )
    return when(size(spans) > 0, replaced).otherwise(text)


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Each element combined with all before it, by doubling the distance in every sweep."""

    def sweep(so_far: Column, power: Column) -> Column:
        distance = call_function("shiftleft", lit(1), power)
        return transform(
            so_far,
            lambda value, place: when(place < distance, value).otherwise(
                combine(get(so_far, place - distance), value)
            ),
        )

    def swept(bound: Column) -> Column:
        powers = sequence(lit(0), log2(size(bound) + 1).cast("int"))
        return aggregate(powers, bound, sweep)

    return let(values, swept)
