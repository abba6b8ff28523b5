"""Operator contract tests: row preservation, passthrough columns and JVM-only execution."""

import re

import pytest
from pyspark.sql.functions import lit

from shelfloom.llm import queries
from shelfloom.llm.decontamination import with_contamination
from shelfloom.llm.fingerprints import with_fingerprints
from shelfloom.llm.jaccard_join import find_duplicates
from shelfloom.llm.language_id import fit_language_models, with_language
from shelfloom.llm.language_model import fit_language_model, score_documents
from shelfloom.llm.mixing import with_copy_counts, with_memberships
from shelfloom.llm.personal_data import with_sanitised_text
from shelfloom.llm.quality import fit_quality_model, with_quality
from shelfloom.llm.secret_scan import with_secrets
from shelfloom.llm.url_filter import build_rule_table, with_url_verdicts
from shelfloom.sources.scratch import materialize
from tests.llm.support import EDGE_CASE_TEXTS, make_df

INTERNAL_COLUMN_NAMES = """
    _record _key _salt _found _terms _winner _class _row a.b id key digest term word label row
    count bands address place domain token
""".split()
OUTPUT_COLUMN_NAMES = (
    "score host verdict n_words secrets personal_data rate fingerprint".split()
)


def judged(docs):
    return with_url_verdicts(
        docs, build_rule_table(docs.sparkSession, queries.URL_RULES), "text"
    )


def mixed(docs):
    classifier, _, mixture = queries.fit_balanced_mix(docs)
    return with_copy_counts(with_memberships(docs, classifier), mixture)


JVM_ONLY_OPERATORS = {
    "urls": judged,
    "fingerprints": with_fingerprints,
    "mixing": mixed,
    "secrets": with_secrets,
}
COLUMN_ADDING_OPERATORS = {
    **JVM_ONLY_OPERATORS,
    "contamination": lambda docs: with_contamination(
        docs, docs.withColumn("item_id", lit(1))
    ),
    "personal data": with_sanitised_text,
    "language": lambda docs: with_language(docs, fit_language_models(docs)),
    "quality": lambda docs: with_quality(
        docs, fit_quality_model(docs, docs, label="n_chars")
    ),
}
ID_RETURNING_OPERATORS = {
    "duplicates": lambda docs: find_duplicates(docs).membership(),
    "language model": lambda docs: score_documents(docs, fit_language_model(docs)),
}


@pytest.fixture(scope="module")
def crowded(spark):
    """Build documents with duplicates, nulls, invalid UTF-8 and column names that may collide."""
    docs = make_df(
        spark,
        "documents",
        [(1, EDGE_CASE_TEXTS[-1], "north", "a", 1), (None, "ka"), ()] * 2,
    )
    invalid_utf8 = docs.limit(1).withColumn("text", lit(b"ka \xff\xc3").cast("string"))
    extra_columns = dict.fromkeys(
        [*INTERNAL_COLUMN_NAMES, *OUTPUT_COLUMN_NAMES], lit("mine")
    )
    return materialize(
        docs.union(invalid_utf8).withColumns(extra_columns).coalesce(1)
    ).rows


@pytest.mark.parametrize("name", COLUMN_ADDING_OPERATORS)
def test_preserves_rows_and_passthrough_columns(crowded, as_if_large, name):
    result = COLUMN_ADDING_OPERATORS[name](crowded)
    rows = result.collect()
    assert len(rows) == 7 and len(set(result.columns)) == len(result.columns)
    assert result.columns[: len(crowded.columns)] == crowded.columns
    assert {row[column] for row in rows for column in INTERNAL_COLUMN_NAMES} == {"mine"}


@pytest.mark.parametrize("name", ID_RETURNING_OPERATORS)
def test_returns_one_result_per_input_row(crowded, name):
    ids = [row.doc_id for row in ID_RETURNING_OPERATORS[name](crowded).collect()]
    assert (ids.count(1), ids.count(None)) == (3, 4)


@pytest.mark.parametrize("name", JVM_ONLY_OPERATORS)
def test_physical_plan_is_jvm_only(crowded, capsys, name):
    JVM_ONLY_OPERATORS[name](crowded).explain()
    assert not re.search(
        "Python|Pandas|Arrow|RDD|Cartesian|NestedLoop", capsys.readouterr().out
    )
