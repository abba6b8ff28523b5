"""Key uniqueness and referential integrity checks."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_or,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    get,
    greatest,
    isnotnull,
    least,
    length,
    lit,
    lpad,
    posexplode,
    sha2,
    struct,
    to_json,
    trim,
    unhex,
    when,
)

from shelfloom.functions.catalog import ID_LENGTH
from shelfloom.functions.cells import is_missing, missing_to_null
from shelfloom.functions.numeric import finite_or_null
from shelfloom.operators.joins import skew_lookup_join
from shelfloom.operators.links import explode_all_links, mark_listed
from shelfloom.operators.ratings import product_ratings
from shelfloom.operators.reshaping import union_with_label

DANGLING = "dangling"
UNREFERENCED = "unreferenced"


def find_orphans(counts: DataFrame, products: DataFrame) -> DataFrame:
    """Return the rows of a per-asin aggregate whose asin is null or not in the catalog."""
    return mark_listed(counts, products).where("NOT listed").drop("listed")


def find_unreconciled_ids(
    rows: DataFrame, id_col: Column, linked_ids: Column
) -> DataFrame:
    """Find ids that are referenced but not listed, or listed but never referenced.

    `n_occurrences` counts the links or the rows, respectively. Rows without an id yield a single
    unreferenced null. Both sides are counted in one scan and aggregation, which avoids a full
    outer join.
    """
    ids = concat(array(id_col), coalesce(linked_ids, array()))
    counts = (
        rows.select(posexplode(ids).alias("position", "asin"))
        .groupBy("asin")
        .agg(count("*").alias("n"), count_if(col("position") == 0).alias("n_listed"))
    )
    n_listed = col("n_listed")
    return counts.where((n_listed == 0) | (n_listed == col("n"))).select(
        "asin",
        when(n_listed == 0, DANGLING).otherwise(UNREFERENCED).alias("problem"),
        col("n").alias("n_occurrences"),
    )


def find_duplicate_keys(products: DataFrame, reviews: DataFrame) -> DataFrame:
    """Report duplicate asins, their distinct price and title counts, and review join fan-out."""
    duplicate_keys = (
        products.where(isnotnull("asin"))
        .groupBy("asin")
        .agg(count("*").alias("n_rows"))
        .where(col("n_rows") > 1)
    )
    # Multiple distinct counts expand their input, so compute them only for duplicate keys.
    conflicts = (
        skew_lookup_join(products, duplicate_keys, "asin", "inner")
        .groupBy("asin")
        .agg(
            F.max("n_rows").alias("n_rows"),
            count_distinct(finite_or_null(col("price"))).alias("n_prices"),
            count_distinct("title").alias("n_titles"),
        )
    )
    return (
        conflicts.join(
            product_ratings(reviews).select("asin", "n_reviews"), "asin", "left"
        )
        .fillna(0, "n_reviews")
        .withColumn("extra_pairs", (col("n_rows") - 1) * col("n_reviews"))
    )


def check_link_integrity(products: DataFrame) -> DataFrame:
    """Count all links per relation, and the distinct, dangling, self and mutual links among them.

    Only the total includes duplicates. A link and its reverse share a grouping key, which finds
    mutual links without a self-join. Sources are always in the catalog, so only a one-way link
    can have a dangling target. Only those links are shuffled by target; partial aggregation
    reduces the others to one row per relation in each task.
    """
    src, dst, low, high, n, n_forward = map(
        col, ("src", "dst", "low", "high", "n", "n_rising")
    )
    pairs = (
        explode_all_links(products)
        .groupBy(
            "relation", least(src, dst).alias("low"), greatest(src, dst).alias("high")
        )
        .agg(count("*").alias("n"), count_if(src < dst).alias("n_rising"))
    )
    is_mutual = (n_forward > 0) & (n_forward < n)
    n_directions = when(is_mutual, 2).otherwise(1)
    one_way_target = when(n_forward == n, high).when(
        (n_forward == 0) & (low != high), low
    )
    # Shuffle duplicate counts rather than link counts: they are mostly zero and compress well.
    per_target = pairs.groupBy("relation", one_way_target.alias("dst")).agg(
        F.sum(n - n_directions).alias("n_repeats"),
        count_if(low == high).alias("n_self"),
        (2 * count_if(is_mutual)).alias("n_mutual"),
        F.sum(n_directions).alias("n_distinct"),
    )
    is_dangling = dst.isNotNull() & ~col("listed")
    count_cols = ("n_links", "n_distinct", "n_dangling", "n_self", "n_mutual")
    return (
        mark_listed(per_target, products, "dst")
        .withColumn("n_links", col("n_distinct") + col("n_repeats"))
        .withColumn("n_dangling", when(is_dangling, col("n_distinct")).otherwise(0))
        .groupBy("relation")
        .agg(*(F.sum(name).alias(name) for name in count_cols))
    )


def classify_orphans(reviews: DataFrame, products: DataFrame) -> DataFrame:
    """Return (asin, n_reviews, cause, listed_as) for each reviewed asin not in the catalog.

    The id is normalised in cumulative steps: trimming ("padded"), uppercasing ("lower_case"), then
    left-padding with zeros ("lost_zeros"). The first step that matches a product gives the cause.
    Otherwise it is "missing" for a null or a missing-value marker, and "unlisted" for the rest.
    """
    counts = reviews.groupBy("asin").agg(count("*").alias("n_reviews"))
    trimmed = trim(missing_to_null(col("asin")))
    upper = F.upper(trimmed)
    zero_padded = when(length(upper).between(1, ID_LENGTH), lpad(upper, ID_LENGTH, "0"))
    normalised_ids = {
        "padded": trimmed,
        "lower_case": upper,
        "lost_zeros": zero_padded.otherwise(upper),
    }
    candidates = find_orphans(counts, products).select(
        "*", posexplode(array(*normalised_ids.values())).alias("attempt", "listed_as")
    )
    first_match = F.min(when(col("listed"), struct("attempt", "listed_as")))
    fallback_cause = when(is_missing(col("asin")), "missing").otherwise("unlisted")
    return (
        mark_listed(candidates, products, "listed_as")
        .groupBy("asin", "n_reviews")
        .agg(
            coalesce(
                get(lit(list(normalised_ids)), first_match["attempt"]), fallback_cause
            ).alias("cause"),
            first_match["listed_as"].alias("listed_as"),
        )
    )


def compare_catalogs(
    first: DataFrame, second: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Compare two crawls of a catalog, returning (asin, listed_in, differing) for each asin.

    `listed_in` is "first", "second" or "both". For an asin in both, `differing` lists the columns
    whose sets of values differ between the crawls. Values are compared by SHA-256 digest to avoid
    shuffling long strings and arrays.
    """
    digests = array(*(unhex(sha2(to_json(struct(name)), 256)) for name in columns))
    crawls = {"first": first, "second": second}
    combined = union_with_label(
        "crawl", {name: df.select("asin", *columns) for name, df in crawls.items()}
    )
    digest_presence = (
        combined.where(isnotnull("asin"))
        .select("asin", "crawl", posexplode(digests).alias("place", "digest"))
        .groupBy("asin", "place", "digest")
        .agg(*(bool_or(col("crawl") == name).alias(name) for name in crawls))
    )
    in_first, in_second = map(bool_or, crawls)
    is_mismatch = col("first") != col("second")
    differing_cols = [
        when(in_first & in_second & bool_or(is_mismatch & (col("place") == i)), name)
        for i, name in enumerate(columns)
    ]
    return digest_presence.groupBy("asin").agg(
        when(~in_second, "first")
        .when(~in_first, "second")
        .otherwise("both")
        .alias("listed_in"),
        array_compact(array(*differing_cols)).alias("differing"),
    )
