"""Column expressions for product records. All handle null and empty collections safely."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_compact,
    array_distinct,
    array_join,
    array_position,
    array_size,
    coalesce,
    flatten,
    get,
    lit,
    lower,
    map_keys,
    map_values,
    regexp_extract_all,
    split,
    struct,
    transform,
    try_element_at,
    when,
)

from shelfloom.functions.numeric import finite_or_null

ALSO_VIEWED = "also_viewed"
UNKNOWN_TITLE = "unknown"
PATH_SEPARATOR = " > "

# Matches a product id in free text.
PRODUCT_ID_PATTERN = "[A-Z0-9]{10}"
ID_LENGTH = 10


def empty_to_null(text: Column) -> Column:
    """Convert empty strings to null. Whitespace-only strings are preserved."""
    return when(text != "", text)


def first_category(categories: Column | str = "categories") -> Column:
    """Return the first element of the first category path, even if it is an empty string."""
    return get(get(categories, 0), 0)


def top_category(categories: Column | str = "categories") -> Column:
    """Return the first element of the first category path, or null if it is missing or empty."""
    return empty_to_null(first_category(categories))


def category_ancestors(categories: Column | str = "categories") -> Column:
    """Return a product's distinct ancestors in the category tree as an array of (path, depth).

    Each path is truncated before its first null or empty element, and every prefix of the
    truncated path is a node.
    """

    def get_path_prefixes(path: Column) -> Column:
        names = array_append(transform(path, lambda name: coalesce(name, lit(""))), "")
        return transform(
            F.slice(path, 1, (array_position(names, "") - 1).cast("int")),
            lambda _, index: struct(
                array_join(F.slice(path, 1, index + 1), PATH_SEPARATOR).alias("path"),
                (index + 1).alias("depth"),
            ),
        )

    return array_distinct(
        flatten(transform(array_compact(categories), get_path_prefixes))
    )


def first_sales_category(salesrank: Column | str = "salesrank") -> Column:
    """Return the key of the first stored sales rank entry, which may not have the lowest rank."""
    return get(map_keys(salesrank), 0)


def first_sales_rank(salesrank: Column | str = "salesrank") -> Column:
    """Return the value of the first stored sales rank entry."""
    return get(map_values(salesrank), 0)


def related_ids(
    relation: str = ALSO_VIEWED, related: Column | str = "related"
) -> Column:
    """Return the array of ids for a relation, or null if the relation is missing."""
    return try_element_at(related, lit(relation))


def related_count(
    relation: str = ALSO_VIEWED, related: Column | str = "related"
) -> Column:
    """Count a relation's ids, including duplicates and nulls. Return null instead of 0."""
    length = array_size(related_ids(relation, related))
    return when(length > 0, length)


def extract_product_ids(text: Column | str) -> Column:
    """Extract all non-overlapping substrings that match the product id pattern."""
    return regexp_extract_all(text, lit(PRODUCT_ID_PATTERN), 0)


def round_to_float32(price: Column) -> Column:
    """Cast the price to float and back to double. Return null if the result is not finite."""
    return finite_or_null(price.cast("float").cast("double"))


def title_or_unknown(title: Column) -> Column:
    """Return the title, or a placeholder if it is null or empty."""
    return coalesce(empty_to_null(title), lit(UNKNOWN_TITLE))


def tokenize_title(title: Column | str = "title") -> Column:
    """Lowercase the title and split it on spaces, preserving punctuation and empty tokens."""
    return split(lower(title), " ")
