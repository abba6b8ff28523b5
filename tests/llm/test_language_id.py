"""Test character n-gram models against the Kneser-Ney formula and for held-out accuracy."""

import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from shelfloom.llm.language_id import fit_language_models, with_language
from shelfloom.llm.queries import document_languages
from tests.llm.support import documents, make_df, generate_text, write_corpus
from tests.support.tables import read_rows


def kneser_ney(counts, ngram, base_prob):
    if not ngram:
        return base_prob
    lower_order_prob = kneser_ney(
        Counter(gram[1:] for gram in counts), ngram[1:], base_prob
    )
    context_counts = [n for gram, n in counts.items() if gram[:-1] == ngram[:-1]]
    if not context_counts:
        return lower_order_prob
    n_singletons, n_doubletons = (list(counts.values()).count(n) for n in (1, 2))
    discount = (n_singletons + 1) / (n_singletons + 2 * n_doubletons + 2)
    return (
        max(counts[ngram] - discount, 0)
        + discount * len(context_counts) * lower_order_prob
    ) / sum(context_counts)


def trigrams(text):
    padded = f"  {text} "
    return [padded[start : start + 3] for start in range(len(text) + 1)]


def test_cross_entropy_matches_interpolated_kneser_ney(spark):
    train_text = generate_text(random.Random(5), 80)
    eval_text = "karo xyz sen"
    models = fit_language_models(
        make_df(spark, "documents", [(1, train_text, "north")]), order=3
    )
    counts = Counter(trigrams(train_text))
    base_prob = 1 / (len(set(train_text)) + 1)
    expected = -np.mean(
        np.log2([kneser_ney(counts, gram, base_prob) for gram in trigrams(eval_text)])
    )
    entropies, lengths = models.cross_entropies(pa.array(["?", " KARO, xyz 7 sen!"]))
    assert entropies[1, 0] == pytest.approx(expected) and list(lengths) == [
        0,
        len(eval_text) + 1,
    ]

    continuations = np.array(
        [[*map(ord, f"ka{letter}")] for letter in {*train_text, "?"}], np.uint32
    )
    assert models.probabilities(continuations).sum() == pytest.approx(1)


def test_keeps_rare_ngrams_of_low_resource_language_in_imbalanced_corpus(spark):
    rng = random.Random(9)
    train_text = generate_text(rng, 80)
    eval_text = "karo xyz sen"
    # Random ideographs simulate a language with a large alphabet.
    large_text = "".join(map(chr, rng.choices(range(0x4E00, 0x4F00), k=1_100_000)))
    docs = make_df(
        spark, "documents", [(1, large_text, "large"), (2, train_text, "north")]
    )
    models = fit_language_models(docs, order=3)
    assert (
        len(models.by_language["large"].levels[-1].ngrams)
        == len(set(trigrams(large_text)))
        > 10**6
    )

    counts = Counter(trigrams(train_text))
    base_prob = 1 / (len(set(train_text + large_text)) + 1)
    expected = -np.mean(
        np.log2([kneser_ney(counts, gram, base_prob) for gram in trigrams(eval_text)])
    )
    assert models.cross_entropies(pa.array([eval_text]))[0][0, 1] == pytest.approx(
        expected
    )


def test_predicts_language_of_held_out_documents(spark, sample_dir):
    true_labels = {
        row["doc_id"]: row["lang"] for row in read_rows(sample_dir, "documents")
    }
    rows = document_languages(spark, sample_dir).where("held_out").collect()
    assert np.mean([row.lang_pred == true_labels[row.doc_id] for row in rows]) > 0.98
    assert np.mean([row.rejected for row in rows]) < 0.01


def test_rejects_unknown_languages_and_accepts_known_at_any_text_length(spark):
    rng = random.Random(6)
    train_rows = [
        (1, generate_text(rng, 100, language), language)
        for language in ["north", "south"] * 120
    ]
    models = fit_language_models(make_df(spark, "documents", train_rows))
    texts = [
        generate_text(rng, 2),
        generate_text(rng, 300_000, "south"),
        generate_text(rng, 50, "east"),
    ]
    texts += ["the quick brown fox jumps over the lazy dog", "1 + 2", None]
    rows = sorted(with_language(documents(spark, texts), models).drop("text").collect())
    assert [row.rejected for row in rows] == [False, False, True, True, True, True]
    assert [row.score > 0.5 for row in rows] == [True, True, False, False, False, False]
    assert [rows[i].lang_pred for i in (0, 1, 4, 5)] == ["north", "south", "und", "und"]


def test_excludes_held_out_labels_from_training_and_breaks_ties_alphabetically(
    spark, tmp_path
):
    id_by_held_out = {
        zlib.crc32(str(doc_id).encode()) % 4 == 2: doc_id for doc_id in range(20)
    }
    rows = [
        (id_by_held_out[True], "ka ro", "a"),
        (id_by_held_out[False], "ti mu", "c"),
        (id_by_held_out[False], "ti mu", "b"),
    ]
    result = document_languages(spark, write_corpus(tmp_path, documents=rows))
    assert result.select("lang_pred", "score").collect() == [("b", 0.5)] * 3


def test_handles_edge_case_empty_and_unlabelled_corpora(
    spark, odd_corpus, empty_corpus
):
    rows = sorted(document_languages(spark, odd_corpus).collect())
    assert [row.doc_id for row in rows if row.lang_pred == "und"] == [0, 1, 2, 3, 4, 9]
    assert all(0 <= row.score <= 1 for row in rows)
    assert document_languages(spark, empty_corpus).collect() == []

    unlabelled = documents(spark, ["ka ro"])
    (row,) = with_language(unlabelled, fit_language_models(unlabelled)).collect()
    assert (row.lang_pred, row.score, row.rejected) == ("und", 0.0, False)
