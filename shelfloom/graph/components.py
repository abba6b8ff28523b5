"""Connected components by iterative graph contraction.

Each pass merges every node into a randomly ranked representative from its component and rewrites
the edges, until none remain (Boegeholz, Brand and Todor, "In-database connected component
analysis", 2020). The graph shrinks by a constant factor per pass, so the number of passes is
logarithmic in its size, regardless of its diameter. Each task merges all nodes connected by its
local edges, not just direct neighbours, which makes the final passes very short.
"""

from collections.abc import Iterator
from functools import partial
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from shelfloom.graph.catalog_graph import Graph
from shelfloom.operators.arrow_batches import rechunk
from shelfloom.operators.joins import find_hot_keys, skew_lookup_join
from shelfloom.sources.scratch import ScratchTable, materialize

# Limits on the edges a task holds at once, by count and by bytes, since ids can be of any length.
# Merging uses about ten times the chunk size in memory. Neither limit affects the result.
EDGES_PER_CHUNK = 1_000_000
BYTES_PER_CHUNK = 8 << 20


def connected_components(
    graph: Graph, edges_per_chunk: int = EDGES_PER_CHUNK
) -> DataFrame:
    """Return weakly connected components as (id, component, component_size), labelled by min id."""
    representatives = find_component_representatives(graph.edges, edges_per_chunk).rows
    components = representatives.groupBy("leader").agg(
        F.min("id").alias("component"), count("*").alias("component_size")
    )
    return graph.nodes.join(
        skew_lookup_join(representatives, components, "leader"), "id", "left"
    ).select(
        "id",
        coalesce("component", "id").alias("component"),
        coalesce("component_size", lit(1)).alias("component_size"),
    )


def find_component_representatives(
    edges: DataFrame, edges_per_chunk: int = EDGES_PER_CHUNK
) -> ScratchTable:
    """Return (id, leader) for each endpoint of the materialized (src, dst) edges.

    `leader` is the representative shared by all nodes in a connected component.
    """
    mappings = []
    edges = edges.select("src", "dst")
    contracted = None
    while contracted is None or contracted.n_rows:
        mappings.append(
            materialize(_choose_representatives(edges, len(mappings), edges_per_chunk))
        )
        previous_edges = contracted
        contracted = materialize(_contract_edges(edges, mappings[-1].rows))
        edges = contracted.rows
        if previous_edges:
            previous_edges.discard()
    contracted.discard()

    # Compose the mappings from the last (smallest) pass to the first to keep total work linear.
    representatives = mappings.pop()
    for earlier in reversed(mappings):
        later = representatives
        representatives = materialize(
            _map_to_representatives(earlier.rows, "leader", representatives.rows)
        )
        earlier.discard()
        later.discard()
    return representatives


def _map_to_representatives(
    df: DataFrame,
    column: str,
    representatives: DataFrame,
    hot_keys: list[Any] | None = None,
) -> DataFrame:
    """Replace the ids in a column with their representatives. Unmatched ids are unchanged."""
    return (
        skew_lookup_join(
            df, representatives.toDF(column, "_leader"), column, hot=hot_keys
        )
        .withColumn(column, coalesce("_leader", column))
        .select(*df.columns)
    )


def _contract_edges(edges: DataFrame, representatives: DataFrame) -> DataFrame:
    hot_keys = find_hot_keys(edges, "src", "dst")
    merged = _map_to_representatives(
        _map_to_representatives(edges, "src", representatives, hot_keys),
        "dst",
        representatives,
        hot_keys,
    )
    endpoints = least("src", "dst").alias("src"), greatest("src", "dst").alias("dst")
    return merged.where("src != dst").select(*endpoints).distinct()


def _choose_representatives(
    edges: DataFrame, seed: int, edges_per_chunk: int
) -> DataFrame:
    """Choose a representative for every node with an edge, returning (id, leader)."""
    symmetric_edges = edges.union(edges.select("dst", "src"))
    # Rebalancing co-locates a node's edges in one partition, but splits skewed nodes.
    # Sorting groups them into one chunk, so even a small chunk merges whole neighbourhoods.
    partitioned = symmetric_edges.hint("rebalance", "src").sortWithinPartitions("src")
    ranked = partitioned.select(
        "src", "dst", xxhash64(lit(seed), "src"), xxhash64(lit(seed), "dst")
    )
    id_type = edges.schema["src"].dataType.simpleString()
    candidates = ranked.toDF("src", "dst", "src_rank", "dst_rank").mapInArrow(
        partial(_find_local_representatives, edges_per_chunk=edges_per_chunk),
        f"id {id_type}, leader {id_type}, rank bigint",
    )
    lowest_ranked = F.min(struct("rank", "leader"))
    return candidates.groupBy("id").agg(lowest_ranked["leader"].alias("leader"))


def _find_local_representatives(
    batches: Iterator[pa.RecordBatch], edges_per_chunk: int
) -> Iterator[pa.RecordBatch]:
    """Map each node to the lowest-ranked node in its component within each chunk of edges."""
    for chunk in rechunk(batches, edges_per_chunk, BYTES_PER_CHUNK):
        endpoints = pa.concat_arrays([chunk["src"], chunk["dst"]]).dictionary_encode()
        codes = endpoints.indices.to_numpy()
        ranks = np.empty(len(endpoints.dictionary), dtype=np.int64)
        ranks[codes] = np.concatenate([chunk["src_rank"], chunk["dst_rank"]])
        rank_order = np.argsort(ranks)
        src, dst = np.split(np.argsort(rank_order)[codes], 2)
        representatives = rank_order[label_components(src, dst, len(ranks))]
        yield pa.record_batch(
            {
                "id": endpoints.dictionary.take(rank_order),
                "leader": endpoints.dictionary.take(representatives),
                "rank": ranks[representatives],
            }
        )


def label_components(src: np.ndarray, dst: np.ndarray, n_nodes: int) -> np.ndarray:
    """Label each zero-indexed node with the lowest index in its connected component."""
    parent = np.arange(n_nodes)
    while len(src):
        np.minimum.at(parent, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        src, dst = parent[src], parent[dst]
        is_unmerged = src != dst
        src, dst = src[is_unmerged], dst[is_unmerged]
    return parent
