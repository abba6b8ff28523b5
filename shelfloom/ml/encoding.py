"""Category indexing, one-hot encoding and dimensionality reduction with PCA.

The covariance of one-hot vectors depends only on the category frequencies: it is proportional to
diag(c) - c c' / N for counts c with sum N. Fitting therefore takes a single aggregation, and the
eigenvectors have a closed form (Golub, "Some modified matrix eigenvalue problems", 1973) that
avoids building the full covariance matrix.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import islice
from typing import Self

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    desc,
    lit,
    sort_array,
    struct,
    when,
)

from shelfloom.functions.vectors import one_hot, vector_sum
from shelfloom.operators.joins import skew_lookup_join
from shelfloom.operators.ordering import with_row_numbers
from shelfloom.sources.scratch import materialize
from shelfloom.sources.tables import write_table

N_COMPONENTS = 15


@dataclass(frozen=True)
class CategoryEncoder:
    """A fitted category encoder backed by a lookup table.

    `dictionary` has `size` rows of (category, categoryIndex, n_products, share, categoryPCA).
    """

    dictionary: DataFrame
    size: int
    n_components: int

    @classmethod
    def fit(cls, df: DataFrame, n_components: int = 0) -> Self:
        """Index non-null `category` values from 0 by descending frequency, breaking ties by name.

        `categoryPCA` is the category's uncentred one-hot vector projected onto the top
        `n_components` principal components, capped at the number of categories.
        """
        groups = df.dropna(subset="category").groupBy("category")
        counts = materialize(
            groups.agg(count("*").alias("n_products")), n=F.sum("n_products")
        )
        components = list(
            islice(_principal_component_columns(counts.rows), n_components)
        )
        indexed = with_row_numbers(
            counts, [desc("n_products"), "category"], "categoryIndex", start=0
        )
        dictionary = indexed.select(
            "category",
            "categoryIndex",
            "n_products",
            (col("n_products") / lit(counts.metrics["n"] or 1)).alias("share"),
            array(*components).cast("array<double>").alias("categoryPCA"),
        )
        return cls(dictionary, counts.n_rows, len(components))

    def save(self, path: str) -> Self:
        """Write the dictionary to `path` and return an encoder backed by the saved table."""
        return replace(self, dictionary=write_table(self.dictionary, path).rows)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load the encoder saved at `path`."""
        dictionary = spark.read.parquet(path)
        size, n_components = dictionary.agg(
            count("*"), F.max(F.size("categoryPCA"))
        ).first()
        return cls(dictionary, size, n_components or 0)

    def transform(self, df: DataFrame) -> DataFrame:
        """Add categoryIndex, categoryOneHot and categoryPCA; null for a null or unseen category."""
        lookup = self.dictionary.select("category", "categoryIndex", "categoryPCA")
        one_hot_vector = one_hot(col("categoryIndex"), self.size).alias(
            "categoryOneHot"
        )
        return skew_lookup_join(df, lookup, "category").select(
            *df.columns, "categoryIndex", one_hot_vector, "categoryPCA"
        )

    def mean_vectors(self) -> DataFrame:
        """Return a single row with the mean one-hot and PCA vectors over the training data."""
        shares = sort_array(collect_list(struct("categoryIndex", "share")))["share"]
        mean_pca = vector_sum(col("categoryPCA"), self.n_components, col("share"))
        return self.dictionary.agg(
            shares.alias("meanVector_categoryOneHot"),
            mean_pca.cast("array<double>").alias("meanVector_categoryPCA"),
        )


def _principal_component_columns(counts: DataFrame) -> Iterator[Column]:
    """Yield a column of category loadings for each principal component, by descending variance.

    The m categories that share a count c give m - 1 Helmert contrasts with eigenvalue c. Between
    each pair of adjacent counts lies one more eigenvalue e, with eigenvector proportional to
    c / (c - e). The last component is constant and has zero variance.
    """
    # Safe to collect: N rows have fewer than sqrt(2N) distinct counts, regardless of cardinality.
    histogram = sorted(counts.groupBy("n_products").count().collect(), reverse=True)
    freqs, multiplicities = np.array(histogram, dtype=np.float64).reshape(-1, 2).T
    first_index = 0
    for i, (freq, n_tied) in enumerate(histogram):
        offset = col("categoryIndex") - first_index
        for j in range(1, n_tied):
            contrast = (
                when(offset.between(0, j - 1), 1.0).when(offset == j, -j).otherwise(0.0)
            )
            yield contrast / math.sqrt(j * (j + 1))
        first_index += n_tied

        low_freq, root = 0.0, 0.0
        if i + 1 < len(histogram):
            low_freq = float(freqs[i + 1])
            root = _solve_secular_equation(
                freqs * multiplicities, freqs - low_freq, freq - low_freq
            )
        norm = math.sqrt(multiplicities @ (freqs / (freqs - low_freq - root)) ** 2)
        yield col("n_products") / (col("n_products") - low_freq - root) / norm


def _solve_secular_equation(
    weights: np.ndarray, poles: np.ndarray, gap: float
) -> float:
    """Find the root of sum(weights / (poles - x)) between 0 and `gap` by bisection."""
    low, high = 0.0, gap
    while low < (mid := (low + high) / 2) < high:
        if np.sum(weights / (poles - mid)) < 0:
            low = mid
        else:
            high = mid
    return mid
