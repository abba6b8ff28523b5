"""Test text statistics, the additive quality model and its accuracy on held-out labels."""

import zlib

import numpy as np
import pyarrow as pa
import pytest

from shelfloom.llm.quality import BoostingConfig, fit_additive_model
from shelfloom.llm.queries import quality_scores
from shelfloom.llm.text_statistics import STATISTICS, text_statistics
from tests.llm.support import EDGE_CASE_TABLES, collect_ordered_by_id, write_corpus
from tests.support.tables import read_rows


def test_text_statistics_are_independent_of_adjacent_rows():
    rows = text_statistics(pa.array(["go", "Go go 7!\n\ngo go 7!\nend #", "", "#"]))
    actual = dict(zip(STATISTICS, rows[1]))
    expected = {
        "n_words": 8,
        "mean_word_length": 2,
        "words_per_line": 8 / 3,
        "ended_line_share": 2 / 3,
        "repeated_line_share": 1 / 3,
        "stutter_share": 2 / 8,
        "top_word_share": 4 / 8,
        "repeated_word_share": 4 / 8,
        "repeated_pair_share": 2 / 8,
        "repeated_phrase_share": 0,
        "digit_share": 2 / 24,
        "space_share": 8 / 24,
        "symbol_share": 1 / 24,
    }
    assert {name: actual[name] for name in expected} == pytest.approx(expected)
    assert not rows[2].any() and not text_statistics(pa.array([""])).any()


def test_pairwise_term_learns_feature_interaction():
    features = np.random.default_rng(0).uniform(-1, 1, (4000, 5))
    labels = (features[:, 1] * features[:, 3] > 0).astype(float)

    def evaluate_accuracy(n_pairs):
        model = fit_additive_model(
            features[:3000], labels[:3000], BoostingConfig(n_pairs=n_pairs)
        )
        assert [term for term in model.tables if len(term) == 2] == [(1, 3)][:n_pairs]
        return np.mean((model.probabilities(features[3000:]) > 0.5) == labels[3000:])

    assert evaluate_accuracy(0) < 0.6 and evaluate_accuracy(1) > 0.93


def test_predicts_held_out_labels_accurately(spark, sample_dir):
    true_labels = {
        row["doc_id"]: row["quality"] for row in read_rows(sample_dir, "labels")
    }
    rows = quality_scores(spark, sample_dir).where("held_out").collect()
    is_correct = [
        row.predicted == true_labels[row.doc_id]
        for row in rows
        if row.doc_id in true_labels
    ]
    assert np.mean(is_correct) > 0.95


def test_held_out_labels_are_excluded_from_training(spark, tmp_path):
    labels = [
        (doc_id, 1)
        for doc_id in range(200)
        if zlib.crc32(str(doc_id).encode()) % 4 == 2
    ]
    data_dir = write_corpus(
        tmp_path, documents=EDGE_CASE_TABLES["documents"], labels=labels
    )
    assert set(collect_ordered_by_id(quality_scores(spark, data_dir), "score")) == {0.5}


def test_quality_scores_handle_edge_case_and_empty_corpora(
    spark, odd_corpus, empty_corpus
):
    scores = collect_ordered_by_id(quality_scores(spark, odd_corpus), "score")
    assert len(scores) == len(EDGE_CASE_TABLES["documents"]) and all(
        0 < score < 1 for score in scores
    )
    assert scores[0] == scores[2] and scores[11] == scores[12]
    assert quality_scores(spark, empty_corpus).collect() == []
