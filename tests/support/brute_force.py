"""Brute-force reference implementations for verifying the library's results."""

import math
from collections import Counter

import numpy as np

from tests.support.tables import read_rows


def is_finite(value) -> bool:
    return value is not None and math.isfinite(value)


def is_sound(features) -> bool:
    return (
        features is not None and len(features) == 20 and all(map(is_finite, features))
    )


def top_category(product: dict) -> str | None:
    return ((product["categories"] or [None])[0] or [None])[0] or None


def tokens(title: str) -> list[str]:
    return title.lower().split(" ")


def load_valid_examples(
    data_dir: str, table_name: str
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the features, labels and IDs of the valid rows in an examples table."""
    rows = read_rows(data_dir, table_name)
    rows = [
        row for row in rows if is_sound(row["features"]) and is_finite(row["overall"])
    ]
    return tuple(
        np.array([row[c] for row in rows])
        for c in ("features", "overall", "example_id")
    )


def rmse(actual, predicted) -> float:
    return math.sqrt(np.mean((np.asarray(actual) - predicted) ** 2))


def predict_with_greedy_tree(
    x: np.ndarray, y: np.ndarray, depth: int, x_test: np.ndarray
) -> np.ndarray:
    """Fit a regression tree by trying every threshold at each node, and predict on `x_test`."""
    predictions = np.full(len(x_test), y.mean())
    if depth == 0 or y.min() == y.max():
        return predictions
    order = np.argsort(x, axis=0)
    sorted_values = np.take_along_axis(x, order, axis=0)
    n_left = np.arange(1, len(y))[:, None]
    left_sums = np.cumsum((y - y.mean())[order], axis=0)[:-1]
    gains = np.where(
        sorted_values[:-1] < sorted_values[1:],
        left_sums**2 / (n_left * (len(y) - n_left)),
        0,
    )
    if gains.max() > 0:
        split_index, feature = np.unravel_index(gains.argmax(), gains.shape)
        threshold = sorted_values[split_index : split_index + 2, feature].mean()
        for compare in (np.less_equal, np.greater):
            train_mask = compare(x[:, feature], threshold)
            test_mask = compare(x_test[:, feature], threshold)
            predictions[test_mask] = predict_with_greedy_tree(
                x[train_mask], y[train_mask], depth - 1, x_test[test_mask]
            )
    return predictions


def cosine_similarity_matrix(vectors) -> np.ndarray:
    """Return pairwise cosine similarities, with 0 for pairs that include a zero vector."""
    unit_vectors = np.asarray(vectors, dtype=float)
    unit_vectors = unit_vectors / np.linalg.norm(
        unit_vectors, axis=1, keepdims=True
    ).clip(min=1e-300)
    return unit_vectors @ unit_vectors.T


def cooccurrence_similarity(
    titles: list[str], min_count: int = 100
) -> tuple[Counter, np.ndarray]:
    """Return vocabulary counts and cosine similarities of co-occurrence vectors (window size 5)."""
    sentences = [tokens(title) for title in titles]
    counts = Counter(word for sentence in sentences for word in sentence)
    counts = Counter({word: n for word, n in sorted(counts.items()) if n >= min_count})
    word_index = {word: i for i, word in enumerate(counts)}
    cooccurrences = np.zeros((len(word_index), len(word_index)))
    for sentence in sentences:
        for i, word in enumerate(sentence):
            for context_word in sentence[i + 1 : i + 6]:
                if word in word_index and context_word in word_index:
                    cooccurrences[word_index[word], word_index[context_word]] += 1
    return counts, cosine_similarity_matrix(cooccurrences + cooccurrences.T)


def rank_error(value: float, values: list[float], p: float) -> float:
    """Return the rank distance between quantile `p` and the nearest occurrence of `value`."""
    ranks = [i for i, candidate in enumerate(sorted(values), 1) if candidate == value]
    return min(abs(rank - p * len(values)) for rank in ranks)
