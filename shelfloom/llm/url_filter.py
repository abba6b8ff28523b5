"""URL allowlists and blocklists, matched by equi-joins on hashed URL expressions.

Each URL is expanded into the host suffixes and path prefixes that a rule could match, as in the
Safe Browsing protocol. These expressions are joined to the rules on a short prefix of their SHA-256
digest, the full digest confirms the match, and the most specific rule applies. Rules are never
pattern-matched against URLs, so the cost does not grow with the number of rules. Everything runs in
the JVM.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    collect_set,
    concat,
    conv,
    explode,
    inline,
    length,
    lit,
    regexp_extract,
    replace,
    sha2,
    struct,
    substring,
    transform,
    translate,
    unhex,
)

from shelfloom.llm.frames import with_lookup_value, nested_literal, join_scratch_table
from shelfloom.operators.joins import make_unique_column_name
from shelfloom.sources.scratch import materialize

ALLOW, BLOCK = "allow", "block"
HASH_PREFIX_BYTES = 4

_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"
_UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def build_rule_table(
    spark: SparkSession, rules: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Build the rules table for `with_url_verdicts` from a short list of (verdict, host, path)."""
    records = [dict(zip(("verdict", "host", "path"), rule)) for rule in rules]
    literal = nested_literal(
        records, "array<struct<verdict: string, host: string, path: string>>"
    )
    return spark.range(1, numPartitions=1).select(inline(literal))


def url_host(url: str | Column) -> Column:
    """Extract the host, from the first `://` up to `/`, `?` or `#`, lowercasing ASCII letters."""
    return _ascii_lower(coalesce(regexp_extract(url, _HOST_AND_PATH, 1), lit("")))


def url_path(url: str | Column) -> Column:
    """Extract the path, from the end of the host up to `?` or `#`."""
    return coalesce(regexp_extract(url, _HOST_AND_PATH, 2), lit(""))


def with_url_verdicts(
    pages: DataFrame,
    rules: DataFrame,
    url_col: str = "url",
    *,
    default: str = ALLOW,
    hash_prefix_bytes: int = HASH_PREFIX_BYTES,
) -> DataFrame:
    """Match URLs against `rules` (verdict, host, path) and add `host`, `path`, `rule`, `verdict`.

    A rule matches its host and all subdomains if its path is a prefix of the URL's path. The
    longest matching rule (host plus path) takes precedence, with ties broken by the longer host
    and then in favour of `block`. If no rule matches, `rule` is null and the verdict is `default`.

    A null URL, or one without `://`, has an empty host and path and matches no rule. A rule without
    a host or a known verdict is ignored, and one with a null path covers the whole host.
    `hash_prefix_bytes` (1 to 7) only affects how many false positives the full digest filters out.
    """
    shape = struct(
        _n_labels(col("host")).alias("n_labels"), length("path").alias("n_chars")
    )
    rule_table = materialize(
        _hashed_rules(rules, hash_prefix_bytes), shapes=collect_set(shape)
    )
    shapes = [shape.asDict() for shape in rule_table.metrics["shapes"]]

    pages = pages.withColumns({"host": url_host(url_col), "path": url_path(url_col)})
    # No rule path is longer than this, so URLs with the same host and path prefix share a verdict.
    max_path_length = max((shape["n_chars"] for shape in shapes), default=0)
    url_key = concat("host", substring("path", 1, max_path_length))
    probes = pages.select(
        url_key.alias("address"), explode(_url_digests(shapes)).alias("digest")
    )
    probes = probes.withColumn(
        "hash_prefix", _hash_prefix(col("digest"), hash_prefix_bytes)
    )
    matches = join_scratch_table(probes, rule_table, "hash_prefix", "inner").where(
        "digest = rule_digest"
    )

    rule = concat("host", "path")
    precedence = struct(
        length(rule).alias("length"),
        length("host").alias("host_length"),
        (col("verdict") == BLOCK).alias("blocks"),
        rule.alias("rule"),
        "verdict",
    )
    best_matches = materialize(
        matches.groupBy("address").agg(F.max(precedence).alias("winner"))
    )
    rule_table.discard()
    tmp_col = make_unique_column_name("_winner", pages)
    verdict = coalesce(col(tmp_col)["verdict"], lit(default))
    joined = with_lookup_value(pages, url_key, best_matches, tmp_col)
    return joined.withColumns({"rule": col(tmp_col)["rule"], "verdict": verdict}).drop(
        tmp_col
    )


def _hashed_rules(rules: DataFrame, hash_prefix_bytes: int) -> DataFrame:
    valid_rules = rules.where((col("host") != "") & col("verdict").isin(ALLOW, BLOCK))
    return (
        valid_rules.select(
            "verdict",
            _ascii_lower(col("host")).alias("host"),
            coalesce("path", lit("")).alias("path"),
        )
        .distinct()
        .withColumn("rule_digest", _digest(col("host"), col("path")))
        .withColumn("hash_prefix", _hash_prefix(col("rule_digest"), hash_prefix_bytes))
    )


def _url_digests(shapes: list[dict[str, int]]) -> Column:
    """Return a digest per rule shape (host labels, path length) that the URL is long enough for."""
    host, path = col("host"), col("path")
    candidate_shapes = F.filter(
        nested_literal(shapes, "array<struct<n_labels: int, n_chars: int>>"),
        lambda shape: (shape["n_labels"] <= _n_labels(host))
        & (shape["n_chars"] <= length(path)),
    )
    return transform(
        candidate_shapes,
        lambda shape: _digest(
            call_function("substring_index", host, lit("."), -shape["n_labels"]),
            substring(path, 1, shape["n_chars"]),
        ),
    )


def _digest(host: Column, path: Column) -> Column:
    # "?" is a safe delimiter because it cannot appear in a URL's host or path.
    return unhex(sha2(concat(host, lit("?"), path), 256))


def _hash_prefix(digest: Column, n_bytes: int) -> Column:
    return conv(F.hex(substring(digest, 1, n_bytes)), 16, 10).cast("bigint")


def _n_labels(host: Column) -> Column:
    return length(host) - length(replace(host, lit("."))) + 1


def _ascii_lower(text: Column) -> Column:
    return translate(text, _UPPER_CASE, _UPPER_CASE.lower())
