"""A naive Bayes classifier over hashed words, trained and applied using only JVM expressions."""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_max,
    array_remove,
    array_repeat,
    coalesce,
    col,
    collect_list,
    exp,
    explode,
    greatest,
    lit,
    map_from_entries,
    pmod,
    replace,
    size,
    split,
    sqrt,
    struct,
    transform,
    zip_with,
)

from shelfloom.llm.frames import bounded_sample, nested_literal, let

MAX_EXAMPLES = 10_000
MAX_DOMAINS = 100
N_BUCKETS = 2048


def tokens(text: str | Column) -> Column:
    """Split text into tokens on spaces, tabs and line breaks. Null yields an empty array."""
    normalized = coalesce(text, lit(""))
    # Splitting on a single literal character avoids a regex and is several times faster.
    for whitespace in "\t\n\r":
        normalized = replace(normalized, lit(whitespace), lit(" "))
    return array_remove(split(normalized, " "), "")


@dataclass(frozen=True)
class DomainClassifier:
    """A fitted model: log priors by domain, and log likelihoods by hash bucket and domain."""

    domains: list[str]
    log_priors: list[float]
    log_likelihoods: list[list[float]]

    def posteriors(self, words: Column) -> Column:
        """Return each domain's probability, in `domains` order. Empty input yields the priors.

        Words are not independent, so the summed log likelihood is divided by the square root of
        the word count. This avoids overconfident posteriors for short and mixed-domain texts.
        """
        likelihood_table = nested_literal(self.log_likelihoods, "array<array<double>>")
        priors = nested_literal(self.log_priors, "array<double>")

        def add_word(acc: Column, word: Column) -> Column:
            likelihoods = likelihood_table[
                _hash_bucket(word, len(self.log_likelihoods))
            ]
            return zip_with(acc, likelihoods, lambda a, b: a + b)

        totals = aggregate(words, array_repeat(lit(0.0), len(self.domains)), add_word)
        scale = sqrt(greatest(size(words), lit(1)))
        logits = zip_with(priors, totals, lambda prior, total: prior + total / scale)
        return let(logits, _softmax)


def fit_domain_classifier(
    labeled_df: DataFrame,
    label: str,
    text: str = "text",
    *,
    max_examples: int = MAX_EXAMPLES,
    n_buckets: int = N_BUCKETS,
) -> DomainClassifier:
    """Fit a classifier on a sample of about `max_examples` distinct rows with a non-null label.

    If there are no such rows, the classifier has no domains. Raises ValueError if the sample has
    more than `MAX_DOMAINS` distinct labels.
    """
    examples = labeled_df.select(col(label).cast("string"), text).toDF("domain", "text")
    sample = bounded_sample(examples.where("domain IS NOT NULL"), max_examples)
    # Append a sentinel bucket to count documents in the same aggregation.
    buckets = transform(tokens("text"), lambda word: _hash_bucket(word, n_buckets))
    buckets = array_append(buckets, n_buckets)
    counts_df = (
        sample.select("domain", explode(buckets).alias("bucket"))
        .groupBy("domain", "bucket")
        .count()
        .groupBy("domain")
        .agg(map_from_entries(collect_list(struct("bucket", "count"))))
    )
    counts_by_domain = dict(sorted(counts_df.limit(MAX_DOMAINS + 1).collect()))
    if len(counts_by_domain) > MAX_DOMAINS:
        raise ValueError(f"{label} has more than {MAX_DOMAINS} values")

    doc_counts = [counts.pop(n_buckets) for counts in counts_by_domain.values()]
    log_priors = [math.log(n / sum(doc_counts)) for n in doc_counts]
    columns = [
        _log_likelihoods(counts, n_buckets) for counts in counts_by_domain.values()
    ]
    log_likelihoods = [
        [column[bucket] for column in columns] for bucket in range(n_buckets)
    ]
    return DomainClassifier(list(counts_by_domain), log_priors, log_likelihoods)


def _log_likelihoods(counts: dict[int, int], n_buckets: int) -> list[float]:
    total = sum(counts.values()) + n_buckets
    return [
        round(math.log((counts.get(bucket, 0) + 1) / total), 3)
        for bucket in range(n_buckets)
    ]


def _hash_bucket(word: Column, n_buckets: int) -> Column:
    return pmod(F.hash(word), n_buckets)


def _softmax(logits: Column) -> Column:
    def normalize(exp_logits: Column) -> Column:
        total = aggregate(exp_logits, lit(0.0), lambda acc, x: acc + x)
        return transform(exp_logits, lambda value: value / total)

    return let(
        transform(logits, lambda logit: exp(logit - array_max(logits))), normalize
    )
