"""Text quality classifier based on a generalised additive model with pairwise interactions.

The log-odds that a text is high quality are a sum of lookup tables, one per text statistic and one
per selected pair of statistics (Lou, Caruana, Gehrke and Hooker, "Accurate intelligible models with
pairwise interactions", 2013). Cyclic boosting fits shallow trees per term and accumulates them into
the tables, so scoring needs no tree traversal and each table shows the effect of its features.
"""

from dataclasses import dataclass
from functools import partial
from itertools import combinations, product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import approx_count_distinct, avg, broadcast, col, xxhash64

from shelfloom.llm.frames import uniform, with_struct_fields
from shelfloom.llm.text_batches import apply_text_udf
from shelfloom.llm.text_statistics import STATISTICS, text_statistics
from shelfloom.operators.arrow_batches import serialize_matrix, deserialize_matrix

MAX_EXAMPLES = 50_000

Term = tuple[int, ...]


@dataclass(frozen=True)
class BoostingConfig:
    """Boosting hyperparameters. `penalty` is an L2 term that shrinks leaves with little support."""

    n_bins: int = 32
    n_pairs: int = 8
    n_cycles: int = 40
    tree_depth: int = 2
    learning_rate: float = 0.05
    penalty: float = 3.0


@dataclass(frozen=True)
class AdditiveModel:
    """Bin edges per feature, and a table of log-odds per term, indexed by its features' bins."""

    edges: list[np.ndarray]
    intercept: float
    tables: dict[Term, np.ndarray]

    def bins(self, features: np.ndarray) -> np.ndarray:
        """Return the bin index of each value, with one row per feature."""
        return np.array(
            [np.searchsorted(*pair) for pair in zip(self.edges, features.T)]
        )

    def log_odds(self, bins: np.ndarray) -> np.ndarray:
        """Sum the intercept and all term contributions for each column of `bins`."""
        total = np.full(bins.shape[1], self.intercept)
        for term, table in self.tables.items():
            total += table[tuple(bins[list(term)])]
        return total

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Predict the probability of label 1 for each row of features."""
        return _sigmoid(self.log_odds(self.bins(features)))


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    text: str = "text",
    key: str = "doc_id",
    label: str = "quality",
    *,
    max_examples: int = MAX_EXAMPLES,
    boosting: BoostingConfig = BoostingConfig(),
) -> AdditiveModel:
    """Fit a model for `label` (0 or 1) on a sample of at most `max_examples` labelled documents.

    Features are computed in Spark, and only those of the sample are collected to the driver. Labels
    with a null key or a non-binary value are ignored, the rest are averaged per key, and documents
    are deduplicated. With no training examples, the model scores every text 0.5.
    """
    valid_labels = labels.select(key, col(label).cast("double")).toDF("key", "label")
    valid_labels = valid_labels.where("key IS NOT NULL AND label IN (0, 1)")
    (n_keys,) = valid_labels.agg(approx_count_distinct("key")).first()
    sampled_labels = (
        valid_labels.where(uniform("sample", "key") * n_keys < max_examples)
        .groupBy("key")
        .agg(avg("label").alias("label"))
        .orderBy(xxhash64("key"), "key")
        .limit(max_examples)
    )
    labelled = (
        docs.select(key, text)
        .toDF("key", "text")
        .join(broadcast(sampled_labels), "key")
    )
    stats = apply_text_udf(
        lambda texts: {"row": serialize_matrix(text_statistics(texts))},
        "row binary",
        "text",
    )
    examples = (
        labelled.select("key", "label", stats["row"].alias("row"))
        .distinct()
        .orderBy(xxhash64("key", "row"), "key")
        .limit(max_examples)
        .toArrow()
    )
    rows = examples["row"].combine_chunks()
    features = (
        deserialize_matrix(rows, np.float64)
        if len(rows)
        else np.empty((0, len(STATISTICS)))
    )
    return fit_additive_model(features, examples["label"].to_numpy(), boosting)


def with_quality(
    docs: DataFrame, model: AdditiveModel, text: str = "text"
) -> DataFrame:
    """Add `score`, the probability of label 1. Null text is scored as an empty string."""
    return with_struct_fields(
        docs, apply_text_udf(partial(_score, model), "score double", text)
    )


def _score(model: AdditiveModel, texts: pa.Array) -> dict[str, np.ndarray]:
    return {"score": model.probabilities(text_statistics(texts))}


def fit_additive_model(
    features: np.ndarray,
    labels: np.ndarray,
    boosting: BoostingConfig = BoostingConfig(),
) -> AdditiveModel:
    """Fit the main effects, then the pairwise interactions that best explain the residuals."""
    edges = [_bin_edges(values, boosting.n_bins) for values in features.T]
    intercept = np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))
    model = AdditiveModel(edges, float(intercept), {})
    bins = model.bins(features)
    _boost(model, [(feature,) for feature in range(len(edges))], bins, labels, boosting)

    predicted = _sigmoid(model.log_odds(bins))

    def interaction_gain(pair: Term) -> float:
        cells, shape = _cell_indices(model, pair, bins)
        return _fit_tree(_build_histograms(cells, shape, labels, predicted), boosting)[
            1
        ]

    pairs = sorted(
        combinations(range(len(edges)), 2), key=interaction_gain, reverse=True
    )
    _boost(model, pairs[: boosting.n_pairs], bins, labels, boosting)
    return model


def _bin_edges(values: np.ndarray, n_bins: int) -> np.ndarray:
    """Return bin edges at the quantiles and widest gaps, midway between observed values."""
    unique_values = np.unique(values)
    if len(unique_values) < 2:
        return unique_values[:0]
    levels = np.linspace(0, 1, n_bins - n_bins // 4, endpoint=False)[1:]
    quantiles = np.quantile(values, levels, method="lower")
    gaps = np.argsort(-np.diff(unique_values), kind="stable")[: n_bins // 4]
    lower_indices = np.union1d(
        np.minimum(np.searchsorted(unique_values, quantiles), len(unique_values) - 2),
        gaps,
    )
    return (unique_values[lower_indices] + unique_values[lower_indices + 1]) / 2


def _boost(
    model: AdditiveModel,
    terms: list[Term],
    bins: np.ndarray,
    labels: np.ndarray,
    boosting: BoostingConfig,
) -> None:
    """Run cyclic boosting, updating each term's table with a tree fitted on only its features."""
    log_odds = model.log_odds(bins)
    layouts = {term: _cell_indices(model, term, bins) for term in terms}
    for _ in range(boosting.n_cycles):
        for term, (cells, shape) in layouts.items():
            tree, _ = _fit_tree(
                _build_histograms(cells, shape, labels, _sigmoid(log_odds)), boosting
            )
            step = boosting.learning_rate * tree
            model.tables[term] = model.tables.get(term, 0) + step
            log_odds += step.ravel()[cells]


def _cell_indices(
    model: AdditiveModel, term: Term, bins: np.ndarray
) -> tuple[np.ndarray, Term]:
    """Return each example's index into the term's flattened table, and the table's shape."""
    shape = tuple(len(model.edges[feature]) + 1 for feature in term)
    return np.ravel_multi_index(tuple(bins[list(term)]), shape), shape


def _build_histograms(
    cells: np.ndarray, shape: Term, labels: np.ndarray, predicted: np.ndarray
) -> np.ndarray:
    """Sum the residuals and log-loss Hessians per cell, stacked along the last axis."""
    stats = labels - predicted, predicted * (1 - predicted)
    return np.stack(
        [np.bincount(cells, stat, np.prod(shape)).reshape(shape) for stat in stats], -1
    )


def _fit_tree(
    histograms: np.ndarray, boosting: BoostingConfig
) -> tuple[np.ndarray, float]:
    """Fit a shallow tree and return its Newton step per cell and its gain (loss reduction)."""
    if histograms.ndim == 3:
        leaves = _best_pairwise_split(histograms, boosting.penalty)
    else:
        leaves = [slice(0, len(histograms))]
        for _ in range(boosting.tree_depth):
            leaves = [
                child
                for leaf in leaves
                for child in _cut(histograms, leaf, boosting.penalty)
            ]
    steps, gain = np.zeros(histograms.shape[:-1]), 0.0
    for leaf in leaves:
        sums = histograms[leaf].reshape(-1, 2).sum(axis=0)
        steps[leaf] = sums[0] / (sums[1] + boosting.penalty)
        gain += _leaf_gain(sums, boosting.penalty)
    return steps, gain


def _cut(histograms: np.ndarray, leaf: slice, penalty: float) -> list[slice]:
    """Split a leaf's bin range at the highest gain, or keep it whole if no split improves on it."""
    left_sums = np.cumsum(histograms[leaf], axis=0)
    gains = _leaf_gain(left_sums, penalty) + _leaf_gain(
        left_sums[-1] - left_sums, penalty
    )
    split = leaf.start + int(gains.argmax()) + 1
    return (
        [slice(leaf.start, split), slice(split, leaf.stop)]
        if split < leaf.stop
        else [leaf]
    )


def _best_pairwise_split(
    histograms: np.ndarray, penalty: float
) -> list[tuple[slice, slice]]:
    """Return the four quadrants formed by the best pair of splits, one per feature.

    The splits are chosen jointly because, for a pure interaction, neither has any gain on its own.
    """
    joint = histograms.cumsum(axis=0).cumsum(axis=1)
    marginal_x, marginal_y = joint[:, -1:], joint[-1:]
    quadrants = (
        joint,
        marginal_x - joint,
        marginal_y - joint,
        joint[-1, -1] - marginal_x - marginal_y + joint,
    )
    gains = sum(_leaf_gain(sums, penalty) for sums in quadrants)
    splits = np.unravel_index(gains.argmax(), gains.shape)
    return list(
        product(*((slice(split + 1), slice(split + 1, None)) for split in splits))
    )


def _leaf_gain(sums: np.ndarray, penalty: float) -> np.ndarray:
    return sums[..., 0] ** 2 / (sums[..., 1] + penalty)


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)
