"""Test the algebraic properties of multiset fingerprints."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import lit

from shelfloom.llm import fingerprints as fp
from shelfloom.llm.queries import document_fingerprints
from tests.llm.support import collect_ordered_by_id, documents, generate_text
from tests.support.tables import read_rows


def evaluate_columns(spark, *columns):
    return (
        spark.range(1)
        .select(*(c.alias(f"c{i}") for i, c in enumerate(columns)))
        .first()
    )


def of(text):
    return fp.fingerprint(lit(text))


def test_fingerprints_match_iff_paragraph_multisets_match(spark):
    groups = [
        ["a\nb", "b\na", "\nb\n\na\n"],
        ["a\na\nb"],
        ["ab"],
        ["A\nb"],
        [None, "", "\n"],
    ]
    docs = documents(spark, [text for group in groups for text in group])
    hex_values = iter(
        collect_ordered_by_id(
            docs.withColumn("hex", fp.fingerprint_to_hex(fp.fingerprint("text"))), "hex"
        )
    )
    hex_by_group = [{next(hex_values) for _ in group} for group in groups]
    assert all(len(values) == 1 for values in hex_by_group) and len(
        set.union(*hex_by_group)
    ) == len(groups)
    assert hex_by_group[-1] == {"0" * 8 * fp.N_LANES}


def test_grouping_by_fingerprint_matches_grouping_by_sorted_paragraphs(spark, corpus):
    paragraphs_by_id = {
        row["doc_id"]: tuple(sorted(filter(None, (row["text"] or "").split("\n"))))
        for row in read_rows(corpus, "documents")
    }
    fingerprints_by_id = dict(document_fingerprints(spark, corpus).collect())
    assert fingerprints_by_id.keys() == paragraphs_by_id.keys()
    pairs = {
        (fingerprints_by_id[doc_id], paragraphs)
        for doc_id, paragraphs in paragraphs_by_id.items()
    }
    assert (
        len(pairs)
        == len(set(fingerprints_by_id.values()))
        == len(set(paragraphs_by_id.values()))
    )


def test_incremental_insert_and_delete_match_full_recompute(spark):
    edited = fp.delete_paragraphs(
        fp.insert_paragraphs(of("a\nb\nb"), lit("c\né")), lit("b")
    )
    incremental, recomputed = evaluate_columns(spark, edited, of("é\nb\na\nc"))
    assert incremental == recomputed


def test_lanes_wrap_on_overflow(spark):
    boundary_values = lit([2**31 - 1, -(2**31)] * (fp.N_LANES // 2))
    round_trip = fp.delete_paragraphs(
        fp.insert_paragraphs(boundary_values, lit("a")), lit("a")
    )
    assert evaluate_columns(spark, fp.fingerprint_to_hex(round_trip)) == (
        "7fffffff80000000" * (fp.N_LANES // 2),
    )


def test_aggregate_matches_fingerprint_of_all_paragraphs(spark):
    docs = fp.with_fingerprints(documents(spark, ["a\nb", None, "c", "c"]))
    combined_fingerprint, empty_fingerprint = evaluate_columns(
        spark, of("c\nb\nc\na"), of("")
    )
    assert fp.aggregate_fingerprints(docs).first() == (combined_fingerprint,)
    assert fp.aggregate_fingerprints(docs.limit(0)).first() == (empty_fingerprint,)


@pytest.mark.parametrize("n_shared", [0, 5, 9, 10])
def test_similarity_estimates_fraction_of_shared_paragraphs(spark, n_shared):
    rng = random.Random(n_shared)
    paragraph_lists = [
        [generate_text(rng, 6) for _ in range(20 - n_shared)] for _ in range(100)
    ]
    pairs = spark.createDataFrame(
        [
            ("\n".join(paragraphs[:10]), "\n".join(paragraphs[-10:]))
            for paragraphs in paragraph_lists
        ]
    )
    similarities = pairs.select(
        fp.fingerprint_similarity(*map(fp.fingerprint, pairs.columns))
    ).collect()
    assert np.mean(similarities) == pytest.approx(n_shared / 10, abs=0.07)
    assert 0 <= np.min(similarities) and (np.max(similarities) == 1) == (n_shared == 10)
