"""Jobs that each apply one corpus operator to a full table in a data directory."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    crc32,
    lit,
    map_from_arrays,
    sha2,
    size,
    sort_array,
)

from shelfloom.llm.decontamination import with_contamination
from shelfloom.llm.domains import DomainClassifier, fit_domain_classifier
from shelfloom.llm.fingerprints import fingerprint_to_hex, with_fingerprints
from shelfloom.llm.jaccard_join import find_duplicates
from shelfloom.llm.language_id import fit_language_models, with_language
from shelfloom.llm.language_model import fit_language_model, score_documents
from shelfloom.llm.mixing import (
    Mixture,
    fit_mixture,
    tempered_targets,
    with_copy_counts,
    with_memberships,
)
from shelfloom.llm.personal_data import IDENTIFIER_KINDS, with_sanitised_text
from shelfloom.llm.quality import fit_quality_model, with_quality
from shelfloom.llm.secret_scan import PATTERN_KINDS, with_secrets
from shelfloom.llm.spans import listing
from shelfloom.llm.tables import read_corpus_table, read_documents
from shelfloom.llm.url_filter import ALLOW, BLOCK, build_rule_table, with_url_verdicts
from shelfloom.sources.scratch import ScratchTable, materialize

# URL filter rules for the crawl, as (verdict, host, path).
URL_RULES = (
    (ALLOW, "org", "/"),
    (BLOCK, "example.org", "/es/"),
    (BLOCK, "example.org", "/en/1"),
    (ALLOW, "com", "/fr/"),
    (BLOCK, "com", "/de/"),
)
GOOD_QUALITY_SCORE = 0.7
# A balanced mix weights each source or language by its size raised to this power.
BALANCE_EXPONENT = 0.5


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's word overlap with benchmark passages and the items it matches."""
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    item_ids_csv = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return with_contamination(read_documents(spark, data_dir), benchmark).select(
        "doc_id",
        "n_words",
        size("hit_words").cast("bigint").alias("n_hit"),
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's allow/block verdict and matching rule. Unmatched pages are allowed."""
    pages = read_corpus_table(spark, data_dir, "pages")
    verdicts = with_url_verdicts(pages, build_rule_table(spark, URL_RULES))
    return verdicts.select("page_id", "host", "path", "rule", "verdict")


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the spans of personal identifiers and disclosing terms in each document."""
    annotated = with_sanitised_text(read_documents(spark, data_dir))
    return annotated.select(
        "doc_id", *_span_report(col("personal_data"), IDENTIFIER_KINDS)
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    docs = read_documents(spark, data_dir).withColumn("held_out", _in_fold(2, of=4))
    models = fit_language_models(docs.where("NOT held_out"))
    return with_language(docs, models).select(
        "doc_id", "held_out", "lang_pred", "score", "cross_entropy", "rejected"
    )


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a fingerprint for each document that is independent of paragraph order."""
    fingerprinted = with_fingerprints(read_documents(spark, data_dir))
    return fingerprinted.select(
        "doc_id", fingerprint_to_hex("fingerprint").alias("fingerprint")
    )


def mixing_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-document sampling rates that balance sources and languages."""
    classifier, memberships, mixture = fit_balanced_mix(read_documents(spark, data_dir))
    domains = lit(classifier.domains).cast("array<string>")
    rates = with_copy_counts(memberships.rows, mixture)
    return rates.withColumn("posteriors", map_from_arrays(domains, "posteriors"))


def fit_balanced_mix(docs: DataFrame) -> tuple[DomainClassifier, ScratchTable, Mixture]:
    """Return a classifier fitted on `lang`, the document memberships and the balanced mixture."""
    classifier = fit_domain_classifier(docs, "lang")
    memberships = materialize(
        with_memberships(docs, classifier).select(
            "doc_id", "source", "n_tokens", "posteriors"
        )
    )
    targets = tempered_targets(
        memberships.rows, len(classifier.domains), BALANCE_EXPONENT
    )
    return classifier, memberships, fit_mixture(memberships.rows, targets)


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents by linking those with word-trigram Jaccard similarity of at least 90%."""
    docs = read_documents(spark, data_dir)
    return find_duplicates(docs, shingle_words=3, min_percent=90).membership()


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute document log10 probabilities, holding out a tenth of the documents from training."""
    docs = read_documents(spark, data_dir)
    held_out = _in_fold(0, of=10)
    model = fit_language_model(docs.where(~held_out))
    return score_documents(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.lexicon.n_tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the spans of credentials and random-looking tokens in each document."""
    annotated = with_secrets(read_documents(spark, data_dir))
    return annotated.select("doc_id", *_span_report(col("secrets"), PATTERN_KINDS))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of high quality, holding out a quarter of the labels."""
    docs = read_documents(spark, data_dir)
    held_out = _in_fold(2, of=4)
    model = fit_quality_model(
        docs, read_corpus_table(spark, data_dir, "labels").where(~held_out)
    )
    return with_quality(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (col("score") >= GOOD_QUALITY_SCORE).cast("int").alias("predicted"),
    )


def _span_report(spans: Column, pattern_kinds: Sequence[str]) -> list[Column]:
    """Return per-kind counts and a digest of pattern-matched spans, plus a listing of all spans."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter(spans, lambda span: span["kind"].isin(*kinds))

    return [
        *(
            size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in pattern_kinds
        ),
        sha2(listing(filter_by_kind(*pattern_kinds)), 256).alias("base_sha256"),
        listing(spans).alias("spans"),
    ]


def _in_fold(fold: int, of: int) -> Column:
    """Test if the CRC-32 of the id string modulo `of` equals `fold`. A null id is in no fold."""
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold)
