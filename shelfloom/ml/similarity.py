"""Exact and approximate nearest-neighbour search by cosine similarity.

The searches take (id, vector) rows with unique ids, skip zero vectors, and return
(id, position, neighbor, similarity). Similarities are computed as matrix products on blocks of
bounded size, and each task emits only the top `k` matches per query for its block.
"""

import json
import math
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    array_repeat,
    col,
    count,
    count_if,
    desc,
    explode,
    from_json,
    greatest,
    inline,
    least,
    lit,
    pmod,
    sequence,
    sha2,
    sqrt,
    struct,
    to_json,
    transform,
    when,
    zip_with,
)

from shelfloom.functions.numeric import DEFAULT_SEED
from shelfloom.functions.vectors import dot, is_nonzero
from shelfloom.ml.regions import partition_by_region
from shelfloom.operators.arrow_batches import to_normalized_matrix, deserialize_matrix
from shelfloom.operators.joins import skew_lookup_join
from shelfloom.operators.ordering import top_k_per_group
from shelfloom.sources.scratch import materialize
from shelfloom.sources.tables import StoredTable

# Exact search: a task compares about this many queries with about this many candidates.
BLOCK_SIZE = 20_000
MAX_VECTORS_IN_PLAN = 200

# Approximate search: the number of consecutive sorted vectors that are searched exhaustively.
SEARCH_WINDOW_SIZE = 4096
_SIGNATURE_BITS = 128

# Target number of query vectors per task. Small inputs are still split across a few tasks.
REGION_SIZE = 50_000
_FEW_REGIONS = 12
_RESULTS_PER_BATCH = 1024

# Score this many queries at a time so that the scores fit in the CPU cache.
_QUERIES_PER_BATCH = 48


def _filter_nonzero_vectors(vectors: DataFrame) -> DataFrame:
    return vectors.select("id", col("vector").cast("array<double>")).where(
        is_nonzero("vector")
    )


def _pop_top_k(scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the column indices and values of each row's top `k` scores, mutating `scores`.

    Ties go to the lower index. For a small `k`, repeated `argmax` is several times faster than
    `argpartition`.
    """
    rows = np.arange(len(scores))
    columns = np.empty((len(scores), k), dtype=int)
    values = np.empty((len(scores), k))
    for rank in range(k):
        max_indices = columns[:, rank] = scores.argmax(axis=1)
        values[:, rank] = scores[rows, max_indices]
        scores[rows, max_indices] = -np.inf
    return columns, values


def exact_neighbors(
    vectors: DataFrame, query_ids: DataFrame, k: int, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Return the `k` nearest neighbours of each vector in `query_ids`, excluding self-matches.

    Ties go to the lower id. Queries and candidates are hash-partitioned into blocks, each task
    searches one candidate block for one query block, and the per-block results are merged. The
    cost is O(queries * candidates), which suits a vocabulary; for a catalog, use
    `approximate_neighbors`.
    """
    query_flags = query_ids.select("id", lit(True).alias("asked")).distinct()
    candidates = materialize(
        _filter_nonzero_vectors(vectors).join(query_flags, "id", "left"),
        n_asked=count("asked"),
    )
    queries = StoredTable(
        candidates.rows.where("asked"), candidates.metrics["n_asked"], {}
    )
    matches = _top_k_per_block(queries, candidates, k + 1, block_size)
    return _rank_neighbors(matches.where("id != neighbor"), k)


def exact_neighbors_for_ids(
    vectors: DataFrame, ids: Sequence[str], k: int
) -> DataFrame:
    """Compute `exact_neighbors` for a small list of ids, scoring in a single JVM-only scan."""
    candidates = _filter_nonzero_vectors(vectors)
    cosines = _cosine_similarities(
        candidates.where(col("id").isin(list(ids))).collect(), "vector"
    )
    matches = candidates.select(col("id").alias("neighbor"), inline(cosines))
    return _rank_neighbors(matches.where("id != neighbor"), k)


def with_nearest_neighbor(
    df: DataFrame,
    vector_col: str,
    candidates: DataFrame,
    max_in_plan: int = MAX_VECTORS_IN_PLAN,
) -> DataFrame:
    """Add the nearest `neighbor` among the (id, vector) candidates, and its `similarity`.

    Ties go to the lower id. Both columns are null for a zero vector or if there are no candidates.
    Up to `max_in_plan` candidates are inlined in the query plan, which avoids shuffling `df`.
    Larger candidate sets are searched in blocks, once per distinct vector.
    """
    candidate_table = materialize(_filter_nonzero_vectors(candidates))
    if candidate_table.n_rows <= max_in_plan:
        cosines = when(
            is_nonzero(vector_col),
            _cosine_similarities(candidate_table.rows.collect(), vector_col),
        )
        candidate_table.discard()
        nearest = array_min(
            transform(cosines, lambda c: struct(-c["similarity"], c.alias("c")))
        )
        matched_df = df.withColumn("_best", nearest["c"])
        return matched_df.selectExpr(
            "*", "_best.id AS neighbor", "_best.similarity"
        ).drop("_best")

    keyed_df = materialize(df.withColumn("_id", sha2(to_json(vector_col), 256))).rows
    queries = materialize(
        _filter_nonzero_vectors(
            keyed_df.select("_id", vector_col).toDF("id", "vector")
        ).distinct()
    )
    nearest = _rank_neighbors(
        _top_k_per_block(queries, candidate_table, 1, BLOCK_SIZE), 1
    )
    return skew_lookup_join(
        keyed_df, nearest.selectExpr("id AS _id", "neighbor", "similarity"), "_id"
    ).drop("_id")


def _cosine_similarities(reference_rows: Sequence[Row], vector_col: str) -> Column:
    """Build an array of (id, similarity) between a non-zero vector and a few reference vectors."""
    unit_vectors = [
        {"id": ref_id, "unit": (vector / np.linalg.norm(vector)).tolist()}
        for ref_id, vector in reference_rows
    ]
    references = from_json(
        lit(json.dumps(unit_vectors)), "array<struct<id:string,unit:array<double>>>"
    )
    norms = array_repeat(sqrt(dot(vector_col, vector_col)), len(unit_vectors))

    def compute_similarity(ref: Column, norm: Column) -> Column:
        cosine = greatest(
            least(dot(ref["unit"], vector_col) / norm, lit(1.0)), lit(-1.0)
        )
        return struct(ref["id"].alias("id"), cosine.alias("similarity"))

    return zip_with(references, norms, compute_similarity)


def _rank_neighbors(matches: DataFrame, k: int) -> DataFrame:
    ranked_df = top_k_per_group(matches, ["id"], [desc("similarity"), "neighbor"], k)
    return ranked_df.select("id", "position", "neighbor", "similarity")


def _top_k_per_block(
    query_table: StoredTable, candidate_table: StoredTable, k: int, block_size: int
) -> DataFrame:
    """Return (id, neighbor, similarity) for each query's top `k` matches per candidate block."""
    n_blocks = {
        "query_block": max(1, math.ceil(query_table.n_rows / block_size)),
        "candidate_block": max(1, math.ceil(candidate_table.n_rows / block_size)),
    }

    def partition_into_blocks(
        df: DataFrame, block_col: str, replica_col: str
    ) -> DataFrame:
        return df.select(
            "id",
            "vector",
            pmod(F.hash("id"), n_blocks[block_col]).alias(block_col),
            explode(sequence(lit(0), lit(n_blocks[replica_col] - 1))).alias(
                replica_col
            ),
        ).repartition(math.prod(n_blocks.values()), *n_blocks)

    queries = partition_into_blocks(query_table.rows, "query_block", "candidate_block")
    candidates = partition_into_blocks(
        candidate_table.rows, "candidate_block", "query_block"
    )
    id_type = candidate_table.rows.schema["id"].dataType.simpleString()
    return (
        queries.groupBy(*n_blocks)
        .cogroup(candidates.withColumnRenamed("id", "neighbor").groupBy(*n_blocks))
        .applyInArrow(
            partial(_search_block, k),
            f"id {id_type}, neighbor {id_type}, similarity double",
        )
    )


def _search_block(k: int, queries: pa.Table, candidates: pa.Table) -> pa.Table:
    """Return the top `k` candidates for each query."""
    candidates = candidates.sort_by("neighbor")
    shape = queries.num_rows, min(k, candidates.num_rows)
    top_indices = np.empty(shape, dtype=int)
    cosines = np.empty(shape)
    if top_indices.size:
        query_matrix = to_normalized_matrix(queries["vector"])
        candidate_matrix = to_normalized_matrix(candidates["vector"])
        # Deduplicate before scoring so that identical vectors tie exactly and are ranked by id.
        unique_vectors, inverse_indices = np.unique(
            candidate_matrix, axis=0, return_inverse=True
        )
        for start in range(0, len(query_matrix), _QUERIES_PER_BATCH):
            batch = slice(start, start + _QUERIES_PER_BATCH)
            scores = (query_matrix[batch] @ unique_vectors.T).take(
                inverse_indices, axis=1
            )
            top_indices[batch], cosines[batch] = _pop_top_k(scores, shape[1])
    return pa.table(
        {
            "id": queries["id"].take(np.arange(shape[0]).repeat(shape[1])),
            "neighbor": candidates["neighbor"].take(top_indices.ravel()),
            "similarity": cosines.ravel().clip(-1.0, 1.0),
        }
    )


def approximate_neighbors(
    vectors: DataFrame,
    k: int,
    n_orders: int | None = None,
    stretch_length: int = SEARCH_WINDOW_SIZE,
    seed: int = DEFAULT_SEED,
    region_size: int = REGION_SIZE,
) -> DataFrame:
    """Return `k` approximate nearest neighbours per vector, with exact cosine similarities.

    One shuffle partitions the vectors into overlapping regions, each the primary region for about
    `region_size` of them. Every vector is replicated a small, fixed number of times, and all its
    neighbours come from its primary region.

    Each region is sorted by random-hyperplane LSH signature, which puts similar vectors near each
    other (Charikar, "Similarity estimation techniques from rounding algorithms", 2002). Each window
    of about `stretch_length` rows is searched exhaustively, and the candidates from `n_orders`
    independent sort orders are merged. Unlike hash buckets, windows are equally sized, so dense
    clusters and duplicate vectors add no work. More sort orders improve recall without extra
    shuffling; by default their number grows logarithmically with the region size.
    """
    vector_table = materialize(
        vectors.select("id", "vector"), n=count_if(is_nonzero("vector"))
    )
    n_vectors, stretch_length = vector_table.metrics["n"], max(stretch_length, 8 * k)
    n_regions = max(
        1,
        math.ceil(n_vectors / region_size),
        min(_FEW_REGIONS, n_vectors // stretch_length),
    )
    partitioned_df = partition_by_region(
        _filter_nonzero_vectors(vector_table.rows), n_vectors, n_regions, 8 * k, seed
    )

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _search_region(k, n_orders, stretch_length, seed, batches)

    id_type = vectors.schema["id"].dataType.simpleString()
    return partitioned_df.groupBy("region").applyInArrow(
        search, f"id {id_type}, position int, neighbor {id_type}, similarity double"
    )


def _search_region(
    k: int,
    n_orders: int | None,
    stretch_length: int,
    seed: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield the top `k` distinct matches for each vector that has this as its primary region."""
    ids, is_primary, unit_vectors = _read_region(batches)
    query_indices = np.flatnonzero(is_primary)
    k = min(k, len(ids) - 1)
    if not (k and len(query_indices)):
        return
    # float32 is enough to select candidates, which are then rescored in float64.
    candidates = _search_orders(
        unit_vectors.astype(np.float32), is_primary, k, n_orders, stretch_length, seed
    )
    for start in range(0, len(query_indices), _RESULTS_PER_BATCH):
        batch = slice(start, start + _RESULTS_PER_BATCH)
        batch_candidates = np.sort(candidates[batch], axis=1)
        cosines = np.einsum(
            "id,ikd->ik",
            unit_vectors[query_indices[batch]],
            unit_vectors[batch_candidates],
        ).clip(-1.0, 1.0)
        cosines[:, 1:][batch_candidates[:, 1:] == batch_candidates[:, :-1]] = -np.inf
        columns, similarities = _pop_top_k(cosines, k)
        yield pa.record_batch(
            {
                "id": ids.take(query_indices[batch].repeat(k)),
                "position": np.tile(
                    np.arange(1, k + 1, dtype=np.int32), len(batch_candidates)
                ),
                "neighbor": ids.take(
                    np.take_along_axis(batch_candidates, columns, axis=1).ravel()
                ),
                "similarity": similarities.ravel(),
            }
        )


def _read_region(
    batches: Iterator[pa.RecordBatch],
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return a region's ids, primary-region flags and unit vectors, sorted by id."""
    ids, is_primary, unit_vectors = zip(
        *(
            (
                b["id"],
                b["at_home"].to_numpy(False),
                deserialize_matrix(b["unit"], np.float64),
            )
            for b in batches
        )
    )
    ids = pa.concat_arrays(ids)
    unit_vectors = np.concatenate(unit_vectors)
    sort_order = pc.sort_indices(ids).to_numpy()
    return (
        ids.take(sort_order),
        np.concatenate(is_primary)[sort_order],
        unit_vectors[sort_order],
    )


def _search_orders(
    unit_vectors: np.ndarray,
    is_primary: np.ndarray,
    k: int,
    n_orders: int | None,
    stretch_length: int,
    seed: int,
) -> np.ndarray:
    """Return the indices of each primary row's `k` nearest in-window neighbours per sort order."""
    n_windows = max(1, round(len(unit_vectors) / stretch_length))
    n_orders = n_orders or 1 + math.ceil(math.log2(n_windows))
    output_indices = np.cumsum(is_primary) - 1
    candidates = np.empty((is_primary.sum(), n_orders, k), dtype=np.int32)
    centroid = unit_vectors[is_primary].mean(axis=0)
    for order in range(n_orders):
        for window in np.array_split(
            _argsort_by_signature(unit_vectors, centroid, [seed, order]), n_windows
        ):
            query_indices = np.flatnonzero(is_primary[window])
            candidates[output_indices[window[query_indices]], order] = window[
                _nearest_neighbor_indices(unit_vectors[window], query_indices, k)
            ]
    return candidates.reshape(len(candidates), -1)


def _argsort_by_signature(
    unit_vectors: np.ndarray, centroid: np.ndarray, seed: list[int]
) -> np.ndarray:
    """Return row indices sorted by LSH signature, using random hyperplanes through `centroid`."""
    planes = _random_planes(unit_vectors.shape[1], seed).astype(unit_vectors.dtype)
    signatures = []
    for batch in np.array_split(
        unit_vectors, math.ceil(len(unit_vectors) / SEARCH_WINDOW_SIZE)
    ):
        sign_bits = (batch - centroid) @ planes > 0
        # Decode as a Gray code so that consecutive signatures differ in only one hyperplane.
        signatures.append(
            np.packbits(np.logical_xor.accumulate(sign_bits, axis=1), axis=1)
        )
    return np.lexsort(np.vstack(signatures).view(">u8").T[::-1])


def _random_planes(dim: int, seed: list[int]) -> np.ndarray:
    """Generate random hyperplane normals as matrix columns, in orthogonal sets."""
    matrices = np.random.default_rng(seed).normal(
        size=(math.ceil(_SIGNATURE_BITS / dim), dim, dim)
    )
    return np.hstack(np.linalg.qr(matrices).Q)[:, :_SIGNATURE_BITS]


def _nearest_neighbor_indices(
    unit_vectors: np.ndarray, query_indices: np.ndarray, k: int
) -> np.ndarray:
    transposed = np.ascontiguousarray(unit_vectors.T)
    top_indices = np.empty((len(query_indices), k), dtype=int)
    for start in range(0, len(query_indices), _QUERIES_PER_BATCH):
        batch_indices = query_indices[start : start + _QUERIES_PER_BATCH]
        scores = unit_vectors[batch_indices] @ transposed
        scores[np.arange(len(batch_indices)), batch_indices] = -np.inf
        top_indices[start : start + len(batch_indices)] = _pop_top_k(scores, k)[0]
    return top_indices
