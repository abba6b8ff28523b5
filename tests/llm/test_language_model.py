"""Test the GRU's numerical correctness and compare its scores with a unigram baseline."""

import math
import zlib
from collections import Counter
from itertools import product

import numpy as np
import pytest

from shelfloom.llm import gru
from shelfloom.llm.gru import END, Network
from shelfloom.llm.language_model import (
    TrainingConfig,
    fit_language_model,
    score_documents,
)
from shelfloom.llm.queries import language_model_scores
from tests.llm.support import EDGE_CASE_TEXTS, documents
from tests.support.tables import assert_same_rows, read_rows

COUNTS = np.array([9.0, 3, 40, 20, 9, 5, 3, 2, 1, 1])


@pytest.fixture
def network():
    return Network(COUNTS, n_hidden=3, n_classes=5)


@pytest.fixture
def parameters(network):
    return np.random.default_rng(0).normal(0, 0.7, len(network.initial_parameters()))


def test_backpropagation_matches_numerical_gradient(network, parameters):
    rng = np.random.default_rng(1)
    window = *rng.integers(0, len(COUNTS), (2, 6, 4)), rng.normal(size=(3, 4))
    loss, gradient, _ = network.loss_gradient(parameters, *window)
    steps = 1e-7 * np.eye(len(parameters))
    perturbed_losses = [
        network.loss_gradient(parameters + step, *window)[0] for step in steps
    ]
    assert gradient == pytest.approx(
        (np.array(perturbed_losses) - loss) / 1e-7, abs=1e-4
    )


def test_factored_softmax_sums_to_one(network, parameters):
    def compute_probability(targets):
        inputs = np.array([[END], [targets[0]]])
        state = np.zeros((3, 1))
        return math.exp(
            -network.loss_gradient(parameters, inputs, np.c_[[*targets]], state)[0]
        )

    assert sum(
        map(compute_probability, product(range(len(COUNTS)), repeat=2))
    ) == pytest.approx(1)


def test_scores_are_independent_of_windowing_and_batching(
    network, parameters, monkeypatch
):
    rng = np.random.default_rng(2)
    sequences = [
        np.append(rng.choice([0, 2, 3, 5, 9], n), END) for n in (0, 700, 3, 40, 40, 1)
    ]
    single_window_scores = [
        -network.loss_gradient(
            parameters, np.c_[np.roll(ids, 1)], np.c_[ids], np.zeros((3, 1))
        )[0]
        for ids in sequences
    ]
    monkeypatch.setattr(gru, "_TOKENS_PER_WINDOW", 16)
    monkeypatch.setattr(gru, "_MAX_LANES", 4)
    batched_scores = network.log_likelihoods(parameters, np.concatenate(sequences))
    assert batched_scores == pytest.approx(single_window_scores)


def test_unigram_baseline_is_exact_and_gru_outperforms_it_on_held_out_text(
    spark, corpus, sample_dir
):
    tokens = {
        row["doc_id"]: [*(row["text"] or "").encode().lower().split(), "end"]
        for row in read_rows(corpus, "documents")
    }
    held_out_ids = {
        doc_id for doc_id in tokens if zlib.crc32(str(doc_id).encode()) % 10 == 0
    }
    counts = Counter(
        token for doc_id in tokens.keys() - held_out_ids for token in tokens[doc_id]
    )
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)

    def compute_baseline_row(doc_id):
        train_counts = [counts[token] for token in tokens[doc_id]]
        score = sum(math.log10((n + 0.1) / smoothed_total) for n in train_counts)
        return (
            doc_id,
            doc_id in held_out_ids,
            len(train_counts),
            sum(map(bool, train_counts)),
            counts.total(),
            score,
        )

    rows = language_model_scores(spark, corpus).collect()
    assert_same_rows([row[:-1] for row in rows], map(compute_baseline_row, tokens))
    assert all(-math.inf < row.score < 0 for row in rows)
    if corpus == sample_dir:
        assert (
            np.mean([row.score > row.base_score for row in rows if row.held_out]) > 0.9
        )


def test_joined_and_broadcast_counts_produce_same_scores(spark, as_if_large):
    docs = documents(spark, EDGE_CASE_TEXTS)
    zero_lr_config = TrainingConfig(n_words=1, learning_rate=0)
    eval_docs = docs.union(documents(spark, ["never seen ka", "never seen ka"]))
    join_scores, broadcast_scores = (
        score_documents(
            eval_docs,
            fit_language_model(docs, training=zero_lr_config, max_common_words=n),
        )
        for n in (0, 10**6)
    )
    assert_same_rows(join_scores.collect(), broadcast_scores.collect())
    assert all(
        row.score == pytest.approx(row.base_score, rel=1e-5)
        for row in broadcast_scores.collect()
    )


def test_scores_documents_with_empty_training_set(spark):
    model = fit_language_model(documents(spark, []))
    (row,) = score_documents(documents(spark, ["ka ro"]), model).collect()
    assert row[1:4] == (3, 0, 0.0) and row.score < 0
