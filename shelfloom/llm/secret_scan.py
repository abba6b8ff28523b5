"""Detect and redact credentials using regex patterns and randomness tests.

Three patterns match well-known credential formats. In addition, every long token is tested for
randomness. The p-value threshold for flagging a secret is calibrated on the whole corpus for each
stratum (encoding and length bucket) to control the false discovery rate, the expected fraction of
detections that are ordinary text (after Storey, "A direct approach to false discovery rates",
2002). Short tokens pass the tests by chance more often, so they get a stricter threshold.

Everything runs in the JVM, and only the hashes of distinct long tokens are shuffled.
"""

from collections import defaultdict
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    col,
    concat,
    concat_ws,
    explode,
    floor,
    inline,
    length,
    lit,
    log2,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    struct,
    when,
    xxhash64,
)

from shelfloom.llm.frames import nested_literal, let, sanitize_text
from shelfloom.llm.randomness import detect_encoding, randomness_p_value
from shelfloom.llm.spans import as_spans, sort_spans, regex_matches, replace_spans

PATTERN_KINDS = ("assign", "access", "hex")
RANDOM_KIND = "random"
FALSE_DISCOVERY_RATE = 0.1
REDACTION = "[REDACTED]"

_ASSIGNMENT = r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([a-z0-9+/_.=-]+)"""
_MIN_ASSIGNED_CHARS = 6
_ACCESS_KEY = "AKIA[A-Z0-9]{16,}"
_HEX_RUN = "[0-9a-f]{24,}"
_LONG_TOKEN = r"(?<![\w+/-])[\w+/-]{20,}"
# Tokens never treated as random: numbers, and uppercase, lowercase or capitalised words.
_PLAIN_TOKEN = "^(?:[0-9]+|[A-Z]+|[A-Z]?[a-z]+)$"

# Candidate p-value thresholds, strictest first. Ordinary text rarely reaches the strictest.
_P_VALUE_LEVELS = (0.1, 0.05, 0.02, 0.01, 0.005, 0.002, 0.001, 0.0001)


def with_secrets(
    docs: DataFrame,
    text: str = "text",
    *,
    false_discovery_rate: float = FALSE_DISCOVERY_RATE
) -> DataFrame:
    """Add `secrets` (the detected spans, sorted) and `redacted` (the text with those spans masked).

    The kinds are `assign` (six or more characters assigned to a name such as `password`), `access`
    (a cloud access key), `hex` (24 or more lower-case hexadecimal digits) and `random` (any token
    of 20 or more characters that passes the randomness tests). Spans of different kinds may
    overlap. Null text has no spans and stays null.
    """
    content = sanitize_text(text)
    thresholds_by_stratum = randomness_thresholds(docs, text, false_discovery_rate)
    thresholds = nested_literal(thresholds_by_stratum, "map<string, double>")

    def is_random(match: Column) -> Column:
        token_score = _score_token(match["match"])
        return let(
            token_score, lambda score: score["p_value"] >= thresholds[score["stratum"]]
        )

    def has_min_value_length(match: Column) -> Column:
        return (
            length(regexp_extract(match["match"], _ASSIGNMENT, 2))
            >= _MIN_ASSIGNED_CHARS
        )

    spans = concat(
        as_spans(
            F.filter(regex_matches(content, _ASSIGNMENT), has_min_value_length),
            "assign",
        ),
        as_spans(regex_matches(content, _ACCESS_KEY), "access"),
        as_spans(regex_matches(content, _HEX_RUN), "hex"),
        as_spans(F.filter(regex_matches(content, _LONG_TOKEN), is_random), RANDOM_KIND),
    )
    annotated = docs.withColumn(
        "secrets", sort_spans(spans, (*PATTERN_KINDS, RANDOM_KIND))
    )
    redacted = replace_spans(col(text), col("secrets"), lambda _: lit(REDACTION))
    return annotated.withColumn("redacted", redacted)


def randomness_thresholds(
    docs: DataFrame,
    text: str = "text",
    false_discovery_rate: float = FALSE_DISCOVERY_RATE,
) -> dict[str, float]:
    """Return the minimum p-value for a secret, per encoding and length bucket in the corpus.

    Tokens are deduplicated before counting. Only a fixed-size histogram is collected to the driver.
    """
    tokens = docs.select(explode(regexp_extract_all(text, lit(_LONG_TOKEN), 0))).toDF(
        "token"
    )
    scored = tokens.select(xxhash64("token"), inline(array(_score_token(col("token")))))
    level = array_max(
        F.filter(lit([*_P_VALUE_LEVELS, 0.0]), lambda level: level <= col("p_value"))
    )
    counts = (
        scored.where("p_value IS NOT NULL").distinct().groupBy("stratum", level).count()
    )
    histograms = defaultdict(dict)
    for stratum, lower_bound, n_tokens in counts.collect():
        histograms[stratum][lower_bound] = n_tokens
    return {
        name: _fdr_threshold(counts, false_discovery_rate)
        for name, counts in histograms.items()
    }


def _fdr_threshold(
    histogram: Mapping[float, int], false_discovery_rate: float
) -> float:
    """Return the lowest p-value level whose estimated false discovery rate is within the target.

    Random tokens have uniform p-values, so the count above the strictest level estimates their
    total, and hence their expected count above any other level. The excess are false positives.
    """

    def count_at_least(level: float) -> int:
        return sum(n for lower_bound, n in histogram.items() if lower_bound >= level)

    n_random = (count_at_least(_P_VALUE_LEVELS[0]) + 1) / (1 - _P_VALUE_LEVELS[0])
    return min(
        level
        for level in _P_VALUE_LEVELS
        if n_random * (1 - level) >= (1 - false_discovery_rate) * count_at_least(level)
    )


def _score_token(token: Column) -> Column:
    """Return (stratum, p_value), or null for a plain word, a number or an unknown encoding."""

    def score_with_encoding(encoding: Column) -> Column:
        length_bucket = floor(2 * log2(octet_length(token)))
        return when(
            encoding.isNotNull(),
            struct(
                concat_ws("/", encoding["name"], length_bucket).alias("stratum"),
                randomness_p_value(token, encoding).alias("p_value"),
            ),
        )

    return when(
        ~token.rlike(_PLAIN_TOKEN), let(detect_encoding(token), score_with_encoding)
    )
