"""Principal component analysis (PCA) for dense vectors."""

import numpy as np
from pyspark.sql import Column, DataFrame

from shelfloom.functions.numeric import all_finite
from shelfloom.operators.moments import compute_pairwise_moments
from shelfloom.sources.tables import create_small_df

_COMPONENTS_SCHEMA = (
    "component int, eigenvalue double, explained_share double, loadings array<double>, "
    "mean_projection double"
)


def principal_components(df: DataFrame, vector: Column, dim: int, k: int) -> DataFrame:
    """Compute the top `k` principal components of the unscaled vectors with `dim` finite values.

    A single pass computes the means and the sample covariance matrix, whose size is independent of
    the row count. Each component's sign is chosen so that its largest-magnitude loading is
    positive, and `mean_projection` is the mean projection of the uncentred vectors onto it. The
    result is empty if there are fewer than two valid vectors.
    """
    means = np.zeros(dim)
    covariance = np.zeros((dim, dim))
    n = 0
    for pair in compute_pairwise_moments(
        df.where(all_finite(vector, dim)), vector
    ).collect():
        n, means[pair.var_a] = pair.n_pairs, pair.mean_x
        covariance[pair.var_b, pair.var_a] = pair.sxy / max(n - 1, 1)

    eigenvalues, eigenvectors = np.linalg.eigh(covariance, UPLO="L")
    eigenvalues = np.maximum(eigenvalues[::-1], 0.0)
    total_variance = eigenvalues.sum()
    records = []
    for component, (eigenvalue, axis) in enumerate(
        zip(eigenvalues[:k], eigenvectors.T[::-1]), 1
    ):
        loadings = axis * np.sign(axis[np.abs(axis).argmax()])
        records.append(
            {
                "component": component,
                "eigenvalue": eigenvalue,
                "explained_share": (
                    eigenvalue / total_variance if total_variance else None
                ),
                "loadings": loadings,
                "mean_projection": loadings @ means,
            }
        )
    return create_small_df(
        df.sparkSession, records if n > 1 else [], _COMPONENTS_SCHEMA
    )
