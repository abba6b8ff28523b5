"""Partition unit vectors into overlapping, size-bounded regions that co-locate similar vectors.

Each vector is assigned to the clusters of its few nearest k-means centroids, so its primary
(nearest) cluster also contains its neighbours from across the cluster boundary. An oversized
cluster, such as one with many duplicate vectors, is split into several regions. Centroids and
region boundaries are fitted on a bounded sample and then used to assign every vector.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod, xxhash64

from shelfloom.operators.arrow_batches import serialize_matrix, to_normalized_matrix

# Number of regions each vector is replicated to, regardless of input size.
REGIONS_PER_VECTOR = 4

# Approximate sample size per region. The total sample is capped at about 30 MB.
SAMPLE_PER_REGION = 256
MAX_SAMPLE = 200_000

_MIN_SAMPLE_PER_CENTROID = 64
_KMEANS_STEPS = 10
_ROWS_PER_BATCH = 512


@dataclass(frozen=True)
class _RegionLayout:
    """Range partitioning by cluster, then by projection onto `axis`, with boundaries at `cuts`."""

    centres: np.ndarray
    axis: np.ndarray
    cuts: np.ndarray


def partition_by_region(
    vectors: DataFrame, n_vectors: int, n_regions: int, min_size: int, seed: int
) -> DataFrame:
    """Map non-zero (id, vector) rows to (region, id, at_home, unit), one partition per region.

    `at_home` marks each vector's single primary region out of about `n_regions`. `unit` is the
    normalised vector, serialised as doubles. Each region has at least `min_size` vectors, or all
    of them if there are fewer.
    """
    hashed_df = vectors.withColumn("scatter", F.hash("id") / 2**32)
    sample_size = min(MAX_SAMPLE, n_regions * max(SAMPLE_PER_REGION, 2 * min_size))
    is_sampled = pmod(xxhash64(lit(seed), "id"), max(1, n_vectors)) < sample_size
    sample = hashed_df.where(is_sampled).toArrow().sort_by("id")
    layout = _fit_layout(sample, n_regions, min_size, seed) if sample.num_rows else None

    def assign_regions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            unit_vectors = to_normalized_matrix(batch["vector"])
            sort_keys = _project_to_line(
                unit_vectors, batch["scatter"].to_numpy(), layout.centres, layout.axis
            )
            for rank, regions in enumerate(
                np.searchsorted(layout.cuts, sort_keys.T, side="right")
            ):
                yield pa.record_batch(
                    {
                        "region": regions.astype(np.int32),
                        "id": batch["id"],
                        "at_home": np.full(len(unit_vectors), rank == 0),
                        "unit": serialize_matrix(unit_vectors),
                    }
                )

    id_type = vectors.schema["id"].dataType.simpleString()
    assigned_df = hashed_df.mapInArrow(
        assign_regions, f"region int, id {id_type}, at_home boolean, unit binary"
    )
    return assigned_df.repartitionById(len(layout.cuts) + 1 if layout else 1, "region")


def _fit_layout(
    sample: pa.Table, n_regions: int, min_size: int, seed: int
) -> _RegionLayout:
    """Fit a layout in which no region exceeds twice its target share of the sample."""
    unit_vectors = to_normalized_matrix(sample["vector"])
    rng = np.random.default_rng(seed)
    n_centroids = min(
        n_regions, math.ceil(len(unit_vectors) / _MIN_SAMPLE_PER_CENTROID)
    )
    centroids = _kmeans(
        unit_vectors, rng.choice(unit_vectors, n_centroids, replace=False)
    )
    # Dropping a centroid can only grow the remaining clusters.
    sizes = np.bincount(
        _nearest_centroids(unit_vectors, centroids, REGIONS_PER_VECTOR).ravel()
    )
    centroids = centroids[np.flatnonzero(sizes >= min(min_size, sizes.max()))]

    axis = rng.normal(size=unit_vectors.shape[1])
    axis /= np.linalg.norm(axis)
    sort_keys = np.sort(
        _project_to_line(unit_vectors, sample["scatter"].to_numpy(), centroids, axis),
        axis=None,
    )
    max_size = 2 * max(min_size, len(sort_keys) / n_regions)
    bounds = list(range(1, len(centroids)))
    for cluster in np.split(sort_keys, np.searchsorted(sort_keys, bounds)):
        bounds += [
            part[0]
            for part in np.array_split(cluster, math.ceil(len(cluster) / max_size))[1:]
        ]
    return _RegionLayout(centroids, axis, np.unique(bounds))


def _kmeans(unit_vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Run k-means from the given centroids, dropping duplicate centroids and empty clusters."""
    for _ in range(_KMEANS_STEPS):
        _, labels = np.unique(
            _nearest_centroids(unit_vectors, centroids, 1)[:, 0], return_inverse=True
        )
        sums = np.column_stack(
            [np.bincount(labels, values) for values in unit_vectors.T]
        )
        centroids = sums / np.bincount(labels)[:, None]
    return centroids


def _nearest_centroids(
    unit_vectors: np.ndarray, centroids: np.ndarray, n: int
) -> np.ndarray:
    """Return the indices of each vector's `n` nearest centroids, nearest first."""
    nearest = np.empty((len(unit_vectors), min(n, len(centroids))), dtype=int)
    offsets = np.square(centroids).sum(axis=1) / 2
    for start in range(0, len(unit_vectors), _ROWS_PER_BATCH):
        # Round so that ties break the same way in the sample and in every task.
        distances = (
            offsets - unit_vectors[start : start + _ROWS_PER_BATCH] @ centroids.T
        ).round(12)
        for column in nearest[start : start + _ROWS_PER_BATCH].T:
            column[:] = distances.argmin(axis=1)
            distances[np.arange(len(column)), column] = np.inf
    return nearest


def _project_to_line(
    unit_vectors: np.ndarray,
    jitter: np.ndarray,
    centroids: np.ndarray,
    axis: np.ndarray,
) -> np.ndarray:
    """Return a sort key per vector and assigned cluster: the cluster index plus a fraction.

    The fraction comes from the projection onto `axis`. `jitter` separates duplicate vectors.
    """
    fraction = 0.5 + unit_vectors @ axis / 4 + jitter / 10_000
    return (
        _nearest_centroids(unit_vectors, centroids, REGIONS_PER_VECTOR)
        + fraction[:, None]
    )
