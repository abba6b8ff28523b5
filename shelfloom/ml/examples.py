"""Validate and split labelled examples: (features, overall) rows with an optional `example_id`."""

import logging
from collections import Counter
from dataclasses import dataclass

from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_size,
    col,
    count,
    explode,
    floor,
    isnotnull,
    least,
    lit,
    sequence,
    when,
    xxhash64,
)

from shelfloom.functions.numeric import (
    DEFAULT_SEED,
    all_finite,
    finite_or_null,
    deterministic_uniform,
)
from shelfloom.operators.reshaping import union_with_label

log = logging.getLogger(__name__)

N_FEATURES = 20
VALIDATION_SHARE = 0.25

_COPIES_PER_TASK = 100_000


def has_valid_features(n_features: int = N_FEATURES) -> Column:
    """Return whether an example has exactly `n_features` features, all finite. Never null."""
    return all_finite(col("features"), n_features)


def label() -> Column:
    """Return the example's label, or null if it is not finite."""
    return finite_or_null(col("overall"))


def usable(examples: DataFrame, n_features: int = N_FEATURES) -> DataFrame:
    """Filter to examples with valid features and a finite label, for training and testing.

    Features stored as Spark ML vectors are converted to arrays.
    """
    return _with_array_features(examples).where(
        has_valid_features(n_features) & label().isNotNull()
    )


def _with_array_features(examples: DataFrame) -> DataFrame:
    if isinstance(examples.schema["features"].dataType, VectorUDT):
        features = when(isnotnull("features"), vector_to_array("features"))
        return examples.withColumn("features", features)
    return examples


@dataclass(frozen=True)
class ValidatedExamples:
    """Valid train and test examples, with a report of valid and dropped row counts."""

    train: DataFrame
    test: DataFrame
    report: dict[str, int]


def validate_examples(
    train: DataFrame, test: DataFrame, n_features: int | None = None
) -> ValidatedExamples:
    """Filter both splits to `usable` examples and report the row counts.

    `n_features` defaults to the most common feature count in the training set. The report has
    `n_features`, the valid row counts `n_train` and `n_test`, and the number of rows dropped for a
    different feature count (`n_other_width`) or a missing or non-finite value (`n_incomplete`).
    """
    splits = {"train": _with_array_features(train), "test": _with_array_features(test)}
    size = array_size("features")
    is_complete = all_finite(col("features"), size) & label().isNotNull()
    groups = (
        union_with_label(
            "part",
            {name: df.select("features", "overall") for name, df in splits.items()},
        )
        .groupBy("part", size.alias("width"), is_complete.alias("is_complete"))
        .agg(count("*").alias("n"))
        .collect()
    )
    if n_features is None:
        trainable = [
            group for group in groups if group.part == "train" and group.is_complete
        ]
        _, n_features = max(
            ((g.n, g.width) for g in trainable if g.width), default=(0, N_FEATURES)
        )
    counts = Counter(n_train=0, n_test=0, n_other_width=0, n_incomplete=0)
    for group in groups:
        metric = f"n_{group.part}" if group.is_complete else "n_incomplete"
        counts[
            metric if group.width in (None, n_features) else "n_other_width"
        ] += group.n
    if n_dropped := counts["n_other_width"]:
        level = logging.INFO if counts["n_train"] else logging.WARNING
        log.log(
            level,
            "Left out %d examples that do not have %d features",
            n_dropped,
            n_features,
        )
    report = {"n_features": n_features, **counts}
    return ValidatedExamples(
        usable(train, n_features), usable(test, n_features), report
    )


def with_example_ids(examples: DataFrame) -> DataFrame:
    """Add an `example_id` split key by hashing each row, unless the column already exists.

    Duplicate rows are numbered, so each is sampled independently without depending on row order.
    """
    if "example_id" in examples.columns:
        return examples
    last_index = col("_n_copies") - 1
    chunk_starts = sequence(lit(0), last_index, lit(_COPIES_PER_TASK))
    copy_indices = sequence(
        "_first", least(col("_first") + _COPIES_PER_TASK - 1, last_index)
    )
    return (
        examples.groupBy(*examples.columns)
        .agg(count("*").alias("_n_copies"))
        .withColumn("_first", explode(chunk_starts))
        .hint("rebalance")
        .withColumn("_copy", explode(copy_indices))
        .select(
            *examples.columns, xxhash64(*examples.columns, "_copy").alias("example_id")
        )
    )


def is_held_out(
    key: str = "example_id",
    fraction: float = VALIDATION_SHARE,
    seed: int = DEFAULT_SEED,
) -> Column:
    """Return true for a random `fraction` of the keys, deterministically for a given seed."""
    return deterministic_uniform(col(key), seed) < fraction


def fold(n_folds: int, key: str = "example_id", seed: int = DEFAULT_SEED) -> Column:
    """Return a uniformly distributed fold index in [0, `n_folds`), determined by key and seed."""
    return floor(deterministic_uniform(col(key), seed) * n_folds)
