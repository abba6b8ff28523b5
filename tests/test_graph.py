"""Test the graph algorithms on difficult topologies: hubs, long chains and cycles."""

import random
from statistics import fmean

import numpy as np
import pyarrow as pa
import pytest

from shelfloom.graph.catalog_graph import Graph
from shelfloom.graph.components import (
    EDGES_PER_CHUNK,
    _find_local_representatives,
    connected_components,
)
from shelfloom.graph.pagerank import pagerank
from shelfloom.graph.propagation import propagate_values
from shelfloom.graph.reach import find_hubs, enumerate_non_hub_paths, two_hop_reach
from shelfloom.operators.arrow_batches import rechunk
from shelfloom.sources.tables import create_small_df
from tests.support.tables import assert_same_rows, settings


def make_graph(spark, values, edges):
    nodes = [{"id": node, "value": value} for node, value in values.items()]
    return Graph.build(
        create_small_df(spark, nodes, "id string, value double"),
        create_small_df(
            spark, [{"src": s, "dst": d} for s, d in edges], "src string, dst string"
        ),
    )


@pytest.fixture(scope="module")
def web():
    """A random graph with two overlapping hubs, and some nodes without edges or values."""
    rng = random.Random(7)
    nodes = [f"n{i:03}" for i in range(120)]
    values = {
        node: rng.choice([None, rng.uniform(0, 9), rng.uniform(0, 9)]) for node in nodes
    }
    edges = {tuple(rng.sample(nodes[:110], 2)) for _ in range(250)}
    for hub in nodes[:2]:
        edges |= {(hub, dst) for dst in rng.sample(nodes[2:110], 40)}
        edges |= {(src, hub) for src in rng.sample(nodes[2:110], 40)}
    return values, sorted(edges | {(nodes[0], nodes[1])})


def reachability_by_brute_force(values, edges):
    adjacency = {node: {dst for src, dst in edges if src == node} for node in values}
    expected = []
    for node, neighbors in adjacency.items():
        reachable = neighbors.union(
            *(adjacency[neighbor] for neighbor in neighbors)
        ) - {node}
        non_null = [
            values[target] for target in reachable if values[target] is not None
        ]
        expected.append(
            (
                node,
                len(neighbors),
                len(reachable),
                fmean(non_null) if non_null else None,
            )
        )
    return expected


@pytest.mark.parametrize(
    "hub_paths", [0, 500, 10**9], ids=["nearly all", "two", "none"]
)
def test_reach_is_exact_with_any_number_of_hubs(spark, web, hub_paths):
    reach_df = two_hop_reach(make_graph(spark, *web), hub_paths)
    assert_same_rows(reach_df.collect(), reachability_by_brute_force(*web))


def test_paths_through_many_hubs_are_counted_without_enumeration(spark):
    rng = random.Random(11)
    hubs, sources, targets = ([f"{prefix}{i}" for i in range(200)] for prefix in "hst")
    edges = [(source, hub) for hub in hubs for source in rng.sample(sources, 12)]
    edges += [(hub, target) for hub in hubs for target in rng.sample(targets, 12)]
    values = {node: rng.uniform(0, 9) for node in [*hubs, *sources, *targets]}
    graph = make_graph(spark, values, edges)

    hubs_df = find_hubs(graph.edges, hub_paths=100)
    assert hubs_df.count() == 200
    assert enumerate_non_hub_paths(graph.edges, hubs_df).count() == len(edges)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        reach = two_hop_reach(graph, hub_paths=100).collect()
    assert_same_rows(reach, reachability_by_brute_force(values, edges))


@pytest.mark.parametrize(("steps", "targets_per_row"), [(0, 100), (7, 3)])
def test_pagerank_matches_power_iteration(spark, web, steps, targets_per_row):
    nodes, edges = list(web[0]), web[1]
    adjacency = np.zeros((len(nodes), len(nodes)), dtype=int)
    for src, dst in edges:
        adjacency[nodes.index(src), nodes.index(dst)] = 1
    weights = np.where(adjacency.any(axis=1, keepdims=True), adjacency, 1)
    scores = np.full(len(nodes), 1 / len(nodes))
    for _ in range(steps):
        scores = 0.15 / len(nodes) + 0.85 * scores @ (
            weights / weights.sum(axis=1, keepdims=True)
        )
    expected = zip(
        nodes,
        scores.tolist(),
        adjacency.sum(axis=0).tolist(),
        adjacency.sum(axis=1).tolist(),
    )
    result = pagerank(make_graph(spark, *web), steps, targets_per_row=targets_per_row)
    assert_same_rows(result.collect(), expected)


def test_finds_connected_components_spanning_many_chunks(spark):
    rng = random.Random(2)
    nodes = [f"n{i:03}" for i in range(300)] + ["～", "😀"]
    shuffled = rng.sample(nodes[:300], 300)
    chain = shuffled[:200]
    star = shuffled[200:280]
    cycle = shuffled[280:299]
    isolated = shuffled[299:]
    edges = [
        *zip(chain, chain[1:]),
        *((leaf, star[0]) for leaf in star[1:]),
        nodes[-2:],
    ]
    edges += zip(cycle, cycle[1:] + cycle[:1])
    components = [chain, star, cycle, isolated, nodes[-2:]]
    graph = make_graph(spark, dict.fromkeys(nodes), edges)
    result = connected_components(graph, edges_per_chunk=16)
    assert_same_rows(
        result.collect(), [(n, min(c), len(c)) for c in components for n in c]
    )


@pytest.mark.parametrize(("n_edges", "id_length"), [(1_000_000, 10), (50_000, 1000)])
def test_local_merge_memory_is_bounded_for_many_or_long_ids(n_edges, id_length):
    def generate_disjoint_edges():
        for ranks in np.split(np.arange(2 * n_edges), 100):
            ids = pa.array([str(rank).zfill(id_length) for rank in ranks.tolist()])
            yield pa.record_batch(
                {
                    "src": ids[::2],
                    "dst": ids[1::2],
                    "src_rank": ranks[::2],
                    "dst_rank": ranks[1::2],
                }
            )

    baseline_bytes = pa.total_allocated_bytes()
    representative_ranks = []
    for batch in _find_local_representatives(
        generate_disjoint_edges(), EDGES_PER_CHUNK
    ):
        assert pa.total_allocated_bytes() - baseline_bytes < 80 << 20
        representative_ranks += batch["rank"].to_numpy().tolist()
    assert np.array_equal(representative_ranks, np.arange(0, 2 * n_edges, 2).repeat(2))


@pytest.mark.parametrize(
    ("max_rows", "max_bytes", "sizes"),
    [(4, 999, [4, 4, 2]), (99, 40, [5, 5]), (99, 1, [1] * 10)],
)
def test_rechunk_splits_at_row_or_byte_limit_and_preserves_rows(
    max_rows, max_bytes, sizes
):
    batch = pa.record_batch({"n": np.arange(10)})
    chunks = list(rechunk(iter([batch[:3], batch[:0], batch[3:]]), max_rows, max_bytes))
    assert list(map(len, chunks)) == sizes and pa.concat_batches(chunks) == batch


def test_propagation_advances_one_hop_per_iteration_without_overwriting(spark):
    values = {"a": 2.0, "b": 6.0, **dict.fromkeys("cdefgxyz")}
    edges = [
        "ab",
        "ca",
        "cb",
        "da",
        "dc",
        "ec",
        "ed",
        "ef",
        "fe",
        "gf",
        "gx",
        "xy",
        "yx",
        "az",
    ]
    result = propagate_values(make_graph(spark, values, edges))
    filled = zip("abcdefg", [2.0, 6.0, 4.0, 2.0, 3.0, 3.0, 3.0], [0, 0, 1, 1, 2, 3, 4])
    assert_same_rows(
        result.collect(), [*filled, *((node, None, None) for node in "xyz")]
    )


def test_propagation_along_thirty_edge_chain_takes_thirty_iterations(spark):
    nodes = [f"n{i}" for i in range(31)]
    graph = make_graph(
        spark, {**dict.fromkeys(nodes), "n0": 4.0}, zip(nodes[1:], nodes)
    )
    expected = [(node, 4.0, iteration) for iteration, node in enumerate(nodes)]
    assert_same_rows(propagate_values(graph).collect(), expected)
