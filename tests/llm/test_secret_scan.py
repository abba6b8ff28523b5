"""Test pattern- and randomness-based secret detection. All keys and passwords are synthetic."""

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql.functions import col

from shelfloom.llm.queries import secret_spans
from shelfloom.llm.randomness import ENCODINGS, detect_encoding, randomness_p_value
from shelfloom.llm.secret_scan import randomness_thresholds, with_secrets
from tests.llm.support import collect_ordered_by_id, documents, write_corpus
from tests.support.tables import read_rows

ASSIGNMENT_PATTERN = (
    r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)"""
)
# Secret kind -> (regex, capture group to check, minimum length of that group).
REFERENCE_RULES = {
    "assign": (ASSIGNMENT_PATTERN, 2, 6),
    "access": ("AKIA[A-Z0-9]+", 0, 20),
    "hex": ("[0-9a-f]+", 0, 24),
}
NON_SECRETS = [
    "Donaudampfschifffahrtsgesellschaft",
    "AbstractSingletonProxyFactoryBean",
    "/usr/local/lib/python3/site-packages",
    "MAX_CONNECTIONS_PER_REMOTE_HOST_2",
    "how-to-bake-bread-in-10-easy-steps",
    "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
    "x1x1x1x1x1x1x1x1x1x1x1x1x1x1",
    "----------------------------",
]


def random_token(rng, encoding, length):
    return "".join(rng.choices("".join(ENCODINGS[encoding]), k=length))


def assert_matches_reference_rules(spark, data_dir):
    texts = {
        row["doc_id"]: row["text"] or "" for row in read_rows(data_dir, "documents")
    }
    rows = secret_spans(spark, data_dir).collect()
    assert sorted(row.doc_id for row in rows) == sorted(texts)
    for row in rows:
        spans = [
            (match.start(), rule_index, f"{kind}:{match.start()}:{match.end()}")
            for rule_index, (kind, (pattern, group, min_length)) in enumerate(
                REFERENCE_RULES.items()
            )
            for match in re.finditer(pattern, texts[row.doc_id])
            if len(match[group]) >= min_length
        ]
        expected_spans = [label for *_, label in sorted(spans)]
        assert list(row[1:4]) == [
            sum(span[1] == rule_index for span in spans) for rule_index in range(3)
        ]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(expected_spans).encode()).hexdigest()
        )
        assert [
            span for span in row.spans.split(",") if span and "random" not in span
        ] == expected_spans


def test_secret_spans_match_reference_rules(spark, corpus):
    assert_matches_reference_rules(spark, corpus)


def test_secret_spans_match_reference_rules_on_fuzzed_text(spark, tmp_path):
    rng = random.Random(10)
    fragments = [
        "token",
        "API_Key",
        "to\u212aen",
        "=",
        ":",
        " ",
        "'",
        '"',
        "abc",
        "é😀",
        "AKIA",
        "\n",
    ]
    fragments += ["0123456789ab", "QWERTY78"]
    texts = ["".join(rng.choices(fragments, k=40)) for _ in range(1000)]
    texts.append("é token=abcdef " * 20_000)
    assert_matches_reference_rules(
        spark, write_corpus(tmp_path, documents=enumerate(texts))
    )


@pytest.mark.parametrize("length", [24, 200])
def test_random_tokens_have_approximately_uniform_p_values(spark, length):
    rng = random.Random(length)
    tokens_df = documents(
        spark, [random_token(rng, encoding, length) for encoding in [*ENCODINGS] * 150]
    )
    with_encoding_df = tokens_df.withColumn("encoding", detect_encoding(col("text")))
    p_values = with_encoding_df.select(
        randomness_p_value(col("text"), col("encoding"))
    ).collect()
    assert np.quantile(p_values, [0.1, 0.5, 0.9]) == pytest.approx(
        [0.1, 0.5, 0.9], abs=0.07
    )


def test_flags_random_tokens_and_ignores_non_secrets(spark):
    rng = random.Random(11)
    keys = [
        random_token(rng, encoding, rng.randint(20, 64))
        for encoding in [*ENCODINGS] * 40
    ]
    docs_df = documents(spark, [f"see {token} here" for token in NON_SECRETS + keys])
    spans = collect_ordered_by_id(with_secrets(docs_df), "secrets")
    flagged = [any(span.kind == "random" for span in doc_spans) for doc_spans in spans]
    assert (
        not any(flagged[: len(NON_SECRETS)])
        and np.mean(flagged[len(NON_SECRETS) :]) > 0.95
    )


def test_threshold_is_stricter_for_lengths_with_many_near_random_tokens(spark):
    rng = random.Random(12)
    biased_tokens = [random_token(rng, "hex", 20) + "00000" for _ in range(600)]
    keys = [random_token(rng, "hex", length) for length in [25, 64] * 60]
    thresholds = randomness_thresholds(documents(spark, biased_tokens + keys))
    assert thresholds["hex/9"] >= 0.05 and thresholds["hex/12"] <= 0.001


def test_overlapping_secrets_are_redacted_as_one_span(spark):
    text = f"\ufeffé😀 token='{'0f' * 12}' \ufeffand AKIA{'Q' * 16}"
    redacted = collect_ordered_by_id(
        with_secrets(documents(spark, [text, "clean", None])), "redacted"
    )
    assert redacted == ["\ufeffé😀 [REDACTED]' \ufeffand [REDACTED]", "clean", None]
