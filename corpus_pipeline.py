"""Builds a training mix from raw documents in five stages, materializing each stage's output.

Each stage takes (spark, docs, sf_dir), where `docs` is the full output of the previous stage and
`sf_dir` contains any other tables it needs. All stages except the last preserve their input
columns. See the operators' docstrings for edge case handling.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, when

from shelfloom.llm.decontamination import with_contamination
from shelfloom.llm.frames import pack_rows, unpack_rows
from shelfloom.llm.jaccard_join import find_duplicates
from shelfloom.llm.language_id import fit_language_models, with_language
from shelfloom.llm.mixing import resample, with_copy_counts, with_memberships
from shelfloom.llm.queries import fit_balanced_mix
from shelfloom.llm.secret_scan import with_secrets
from shelfloom.llm.tables import read_corpus_table, read_documents
from shelfloom.sources.scratch import materialize


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain no letters or match none of the languages labelled in `lang`."""
    identified = with_language(pack_rows(docs, "text"), fit_language_models(docs))
    return unpack_rows(identified.where("NOT rejected"))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document per near-duplicate cluster (80% Jaccard on five-word shingles)."""
    return find_duplicates(docs).representatives(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap with benchmark passages."""
    benchmark = read_corpus_table(spark, sf_dir, "benchmark")
    return unpack_rows(
        with_contamination(pack_rows(docs, "text"), benchmark).where("NOT contaminated")
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials and recompute `n_chars` for affected documents. No rows are dropped."""
    scanned = with_secrets(pack_rows(docs, "text", "n_chars"))
    redacted = col("redacted")
    n_chars = when(size("secrets") > 0, length(redacted)).otherwise(col("n_chars"))
    return unpack_rows(scanned, text=redacted, n_chars=n_chars)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to balance sources and languages. `copy` indexes repeated documents."""
    classifier, members, mixture = fit_balanced_mix(docs)
    members.discard()
    return resample(with_copy_counts(with_memberships(docs, classifier), mixture))


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("secret_scan", redact_secrets),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents` in `sf_dir`, staging results as Parquet on shared storage."""
    docs = read_documents(spark, sf_dir)
    current_table = None
    for _, stage in STAGES:
        previous_table = current_table
        current_table = materialize(stage(spark, docs, sf_dir))
        docs = current_table.rows
        if previous_table:
            previous_table.discard()
    return docs
