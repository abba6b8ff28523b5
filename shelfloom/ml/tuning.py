"""Evaluate regression trees at multiple depths.

Trees are grown greedily, so the tree of depth d is the top d levels of any deeper tree fitted to
the same rows. A single fit at the maximum depth therefore covers all depths, and a single pass
that aggregates label statistics per leaf evaluates them all.
"""

import math
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, count, var_pop

from shelfloom.functions.numeric import DEFAULT_SEED
from shelfloom.ml.examples import fold, with_example_ids
from shelfloom.ml.trees import NoExamplesError, fit_and_save_tree, predict, read_nodes
from shelfloom.operators.reshaping import union_with_label
from shelfloom.session import run_concurrently
from shelfloom.sources.scratch import create_scratch_folder

# Candidate tree depths to compare.
DEPTHS = (5, 7, 9, 12)
N_FOLDS = 4


@dataclass(frozen=True)
class DepthErrors:
    """Sum of squared errors per depth over `n_rows` rows; empty if nothing was scored."""

    n_rows: int
    squared_errors: Mapping[int, float]

    def rmse(self, depth: int | None) -> float | None:
        """Return the root mean squared error at `depth`, or None if it was not evaluated."""
        if depth not in self.squared_errors:
            return None
        return math.sqrt(self.squared_errors[depth] / self.n_rows)

    def named(self, prefix: str, depths: Sequence[int]) -> dict[str, float | None]:
        """Return the RMSE at each depth, keyed by `<prefix>_rmse_depth_<depth>`."""
        return {f"{prefix}_rmse_depth_{depth}": self.rmse(depth) for depth in depths}

    def best_depth(self) -> int | None:
        """Return the depth with the lowest RMSE. Ties go to the smaller depth."""
        return min(sorted(self.squared_errors), key=self.rmse, default=None)


def evaluate_depths(
    train_df: DataFrame,
    eval_sets: Mapping[str, DataFrame],
    depths: Sequence[int] = DEPTHS,
    seed: int = DEFAULT_SEED,
) -> dict[str, DepthErrors]:
    """Fit a tree on `train_df` and evaluate it at each depth on each named evaluation set."""
    # Spark ML exposes internal node predictions only in the saved model.
    folder = create_scratch_folder(train_df.sparkSession)
    try:
        tree = fit_and_save_tree(train_df, f"{folder.path}/tree", max(depths), seed)
        nodes = read_nodes(train_df.sparkSession, f"{folder.path}/tree")
    except NoExamplesError:
        return dict.fromkeys(eval_sets, DepthErrors(0, {}))
    finally:
        folder.remove()
    predictions = {node.node_id: node.prediction for node in nodes}
    leaf_ids = [node.node_id for node in nodes if node.feature is None]

    eval_dfs = {
        name: df.select("features", "overall") for name, df in eval_sets.items()
    }
    leaf_stats = (
        predict(tree, union_with_label("set", eval_dfs))
        .groupBy("set", "leaf")
        .agg(count("*"), avg("overall"), var_pop("overall"))
    )
    n_rows = defaultdict(int)
    errors = {name: defaultdict(float) for name in eval_sets}
    for name, leaf, n, mean, variance in sorted(leaf_stats.collect()):
        n_rows[name] += n
        for depth in depths:
            prediction = predictions[_get_ancestor_at_depth(leaf_ids[int(leaf)], depth)]
            errors[name][depth] += n * (variance + (mean - prediction) ** 2)
    return {name: DepthErrors(n_rows[name], dict(errors[name])) for name in eval_sets}


def _get_ancestor_at_depth(node_id: int, depth: int) -> int:
    """Return the id of the node's ancestor at `depth`, or `node_id` if the node is no deeper."""
    return node_id >> max(0, node_id.bit_length() - 1 - depth)


def cross_validate_depths(
    examples: DataFrame,
    depths: Sequence[int] = DEPTHS,
    n_folds: int = N_FOLDS,
    seed: int = DEFAULT_SEED,
) -> DepthErrors:
    """Compute the k-fold cross-validation error at each depth, running the folds concurrently."""
    examples = with_example_ids(examples)

    def evaluate_fold(fold_index: int) -> DepthErrors:
        in_fold = fold(n_folds, seed=seed) == fold_index
        eval_sets = {"fold": examples.where(in_fold)}
        return evaluate_depths(examples.where(~in_fold), eval_sets, depths, seed)[
            "fold"
        ]

    fold_results = run_concurrently(
        examples.sparkSession, *(partial(evaluate_fold, i) for i in range(n_folds))
    )
    totals = defaultdict(float)
    for result in fold_results:
        for depth, squared_error in result.squared_errors.items():
            totals[depth] += squared_error
    return DepthErrors(sum(result.n_rows for result in fold_results), dict(totals))
