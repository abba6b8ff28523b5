"""Test detection of PII and disclosing terms. All names, addresses and numbers are synthetic."""

import hashlib
import random
import re

import pytest

from shelfloom.llm.personal_data import find_disclosing_terms, with_sanitised_text
from shelfloom.llm.queries import personal_data_spans
from tests.llm.support import (
    collect_ordered_by_id,
    documents,
    generate_text,
    write_corpus,
)
from tests.support.tables import read_rows

MENTION = "Zoë Quill at ZQ@mail.example"


def digits(text):
    return [int(digit) for digit in re.findall("[0-9]", text)]


def is_card(text):
    doubled = "".join(str(2 * digit) for digit in digits(text)[-2::-2])
    return (
        14 <= len(digits(text)) <= 19
        and sum(digits(text)[::-2] + digits(doubled)) % 10 == 0
    )


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda text: max(map(int, text.split("."))) <= 255),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda text: 10 <= len(digits(text)) <= 15),
}


def assert_matches_reference_rules(spark, data_dir):
    texts = {
        row["doc_id"]: row["text"] or "" for row in read_rows(data_dir, "documents")
    }
    rows = personal_data_spans(spark, data_dir).collect()
    assert sorted(row.doc_id for row in rows) == sorted(texts)
    for row in rows:
        text = texts[row.doc_id]
        spans = [
            (match.start(), rule_index, f"{kind}:{match.start()}:{match.end()}")
            for rule_index, (kind, (pattern, is_valid)) in enumerate(
                REFERENCE_RULES.items()
            )
            if kind not in ("email", "ip") or "." in text
            for match in re.finditer(pattern, text)
            if is_valid(match[0])
        ]
        expected_spans = [label for *_, label in sorted(spans)]
        assert list(row[1:5]) == [
            sum(span[1] == rule_index for span in spans) for rule_index in range(4)
        ]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(expected_spans).encode()).hexdigest()
        )
        assert [
            span for span in row.spans.split(",") if span and "term" not in span
        ] == expected_spans


def test_pii_spans_match_reference_rules(spark, corpus):
    assert_matches_reference_rules(spark, corpus)


def test_pii_spans_match_reference_rules_on_fuzzed_text(spark, tmp_path):
    rng = random.Random(3)
    fragments = [
        "a",
        "_",
        "@",
        "@b.c",
        ".",
        ".25",
        "256",
        "0",
        " ",
        "-",
        "+1",
        "(",
        "é😀",
        "4111 1111",
    ]
    fragments += ["1111", "1.2.3", "4111111111111111"]
    texts = ["".join(rng.choices(fragments, k=30)) for _ in range(1500)]
    assert_matches_reference_rules(
        spark, write_corpus(tmp_path, documents=enumerate(texts))
    )


def make_single_person_corpus():
    rng = random.Random(4)
    mentions = [
        f"{generate_text(rng, 5)} dear {MENTION} {generate_text(rng, 5)}"
        for _ in range(9)
    ]
    duplicates = ["Xerxes has the number +1 555 010 0199"] * 9
    clean_texts = [f"dear {generate_text(rng, 200)} at" for _ in range(200)]
    return ["😀 é: ask Quill, dear", *mentions, *duplicates, *clean_texts]


def test_disclosing_terms_are_sanitised_in_all_documents(spark, as_if_large):
    texts = make_single_person_corpus()
    broader_terms_df = spark.createDataFrame(
        [("quill", "zoë"), ("zoë", "someone")], ["term", "broader"]
    )
    result_df = with_sanitised_text(
        documents(spark, texts), broader_terms=broader_terms_df
    )
    sanitised = collect_ordered_by_id(result_df, "sanitised")
    assert sanitised[0] == "😀 é: ask [term], dear"
    assert sanitised[1] == texts[1].replace(MENTION, "someone [term] at [email]")
    assert sanitised[10] == "Xerxes has the number [phone]"
    assert sanitised[19:] == texts[19:]


def test_disclosure_evidence_counts_distinct_passages_within_a_document(spark):
    rng = random.Random(5)
    distinct_passages = " ".join(
        f"{generate_text(rng, 15)} Quill zq@mail.example {generate_text(rng, 15)}"
        for _ in "abc"
    )
    duplicate_passages = (
        f"{generate_text(rng, 15)} Xerxes x@mail.example {generate_text(rng, 15)} " * 9
    )
    texts = [
        distinct_passages,
        duplicate_passages,
        *(generate_text(rng, 200) for _ in range(50)),
    ]
    (term_row,) = find_disclosing_terms(documents(spark, texts)).rows.collect()
    assert term_row.term == "quill" and 2**term_row.bits == pytest.approx(len(texts))


def test_minimum_strictness_flags_only_terms_that_always_cooccur_with_pii(spark):
    texts = make_single_person_corpus()
    (term_row,) = find_disclosing_terms(
        documents(spark, texts), strictness=1
    ).rows.collect()
    assert term_row.term == "zoë" and 2**term_row.bits == pytest.approx(len(texts) / 9)
