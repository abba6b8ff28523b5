"""Exact aggregates over the distinct nodes within two hops of each node.

Enumerating all two-hop paths costs in-degree times out-degree per intermediate node, which is
quadratic at a hub. Paths through hubs are therefore never enumerated, regardless of the number of
hubs. Each node is keyed by its outgoing hub set (`enters`, the hubs it links to) and its incoming
hub set (`behind`, the hubs that link to it), and the hubs' targets are aggregated once per
distinct set. All other paths are enumerated and deduplicated.
"""

from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    lit,
    posexplode,
    sha2,
    sort_array,
    to_json,
    try_divide,
    unhex,
    when,
)

from shelfloom.graph.catalog_graph import Graph
from shelfloom.operators.joins import find_hot_keys, skew_lookup_join, skew_inner_join
from shelfloom.sources.scratch import materialize

# A node with more two-hop paths through it than this threshold is treated as a hub.
HUB_PATHS = 100_000


def two_hop_reach(graph: Graph, hub_paths: int = HUB_PATHS) -> DataFrame:
    """Return (id, n_one_step, n_reached, mean_value) for every node.

    `n_reached` counts the other nodes within two hops, and `mean_value` averages their non-null
    values, counting each node once.
    """
    nodes, edges = graph.nodes, graph.edges
    hubs = materialize(find_hubs(edges, hub_paths))
    contributions = (
        _reach_contributions(nodes, edges, hubs.rows)
        if hubs.n_rows
        else enumerate_non_hub_paths(edges, hubs.rows)
    )
    totals = contributions.groupBy(col("src").alias("id")).agg(
        F.sum("n_one_step").alias("n_one_step"),
        F.sum("n_reached").alias("n_reached"),
        try_divide(F.sum("value_sum"), F.sum("n_values")).alias("mean_value"),
    )
    return (
        nodes.select("id")
        .join(totals, "id", "left")
        .fillna(0, ["n_one_step", "n_reached"])
    )


def find_hubs(edges: DataFrame, hub_paths: int = HUB_PATHS) -> DataFrame:
    """Return the `id` of every node with more than `hub_paths` two-hop paths through it."""
    endpoints = edges.select(posexplode(array("src", "dst")).alias("is_target", "id"))
    n_paths = F.sum("is_target") * F.sum(1.0 - col("is_target"))
    hubs = (
        endpoints.groupBy("id")
        .agg(n_paths.alias("paths"))
        .where(col("paths") > hub_paths)
    )
    return hubs.select("id")


def enumerate_non_hub_paths(
    edges: DataFrame, hubs: DataFrame, hot_keys: list[Any] | None = None
) -> DataFrame:
    """Return one row per source and other node within two hops, excluding paths through `hubs`."""
    target_columns = [name for name in edges.columns if name != "src"]
    hops = edges.selectExpr("src", "dst AS middle"), edges.withColumnRenamed(
        "src", "middle"
    )
    non_hub_hops = (
        skew_lookup_join(hop, hubs.toDF("middle"), "middle", "left_anti", hot=hot_keys)
        for hop in hops
    )
    two_hop_paths = skew_inner_join(*non_hub_hops, "middle")
    return (
        edges.select("src", *target_columns, lit(1).alias("n_one_step"))
        .union(two_hop_paths.where("src != dst").select("src", *target_columns, lit(0)))
        .groupBy("src", *target_columns)
        .agg(F.max("n_one_step").alias("n_one_step"))
        .withColumns(_node_contributions(lit(True)))
    )


def _node_contributions(is_included: Column) -> dict[str, Column]:
    """Return a reached node's contributions to the totals, or zeros if `is_included` is false."""
    value = when(is_included, col("value"))
    return {
        "n_reached": is_included.cast("bigint"),
        "n_values": value.isNotNull().cast("bigint"),
        "value_sum": coalesce(value, lit(0.0)),
    }


def _reach_contributions(
    nodes: DataFrame, edges: DataFrame, hubs: DataFrame
) -> DataFrame:
    """Compute the contributions of all paths without enumerating those that pass through a hub."""
    hot_keys = find_hot_keys(edges, "src", "dst")

    def build_hub_sets(hub_column: str, node_column: str, key_column: str) -> DataFrame:
        hub_edges = skew_lookup_join(
            edges, hubs.toDF(hub_column), hub_column, "left_semi", hot=hot_keys
        )
        hub_ids = sort_array(collect_list(hub_column))
        return hub_edges.groupBy(col(node_column).alias("id")).agg(
            unhex(sha2(to_json(hub_ids), 256)).alias(key_column),
            hub_ids.alias(f"{key_column}_hubs"),
        )

    outgoing_sets = build_hub_sets("dst", "src", "enters")
    incoming_sets = build_hub_sets("src", "dst", "behind")
    keyed_nodes = materialize(
        nodes.join(outgoing_sets, "id", "left").join(incoming_sets, "id", "left")
    ).rows
    overlaps = materialize(_overlapping_hub_sets(keyed_nodes)).rows
    set_pair_key = concat("enters", "behind")

    def with_is_covered(df: DataFrame) -> DataFrame:
        covered_keys = overlaps.select(
            set_pair_key.alias("sets"), lit(True).alias("is_covered")
        )
        materialized = materialize(df.withColumn("sets", set_pair_key)).rows
        return skew_lookup_join(materialized, covered_keys, "sets").fillna(
            False, "is_covered"
        )

    sources = keyed_nodes.selectExpr("id AS src", "enters")
    targets = keyed_nodes.selectExpr("id AS dst", "behind")
    keyed_edges = materialize(
        skew_lookup_join(edges, targets, "dst", hot=hot_keys)
    ).rows
    non_hub_paths = skew_lookup_join(
        enumerate_non_hub_paths(keyed_edges, hubs, hot_keys),
        sources,
        "src",
        hot=hot_keys,
    )
    non_hub_contributions = with_is_covered(non_hub_paths).withColumns(
        _node_contributions(~col("is_covered"))
    )
    # A node that is reachable from itself through a hub must not count itself.
    hub_sources = with_is_covered(
        keyed_nodes.where("enters IS NOT NULL").drop("enters_hubs", "behind_hubs")
    )
    hub_contributions = skew_lookup_join(
        hub_sources, _aggregate_hub_targets(keyed_nodes, overlaps), "enters", "inner"
    ).select(
        col("id").alias("src"),
        lit(0).alias("n_one_step"),
        *(
            (col(name) - self_contribution).alias(name)
            for name, self_contribution in _node_contributions(
                col("is_covered")
            ).items()
        ),
    )
    return hub_contributions.union(
        non_hub_contributions.select(*hub_contributions.columns)
    )


def _overlapping_hub_sets(keyed_nodes: DataFrame) -> DataFrame:
    """Return the distinct (enters, behind) pairs of hub sets that share at least one hub."""

    def explode_hub_sets(key_column: str) -> DataFrame:
        hub_sets = (
            keyed_nodes.select(key_column, f"{key_column}_hubs")
            .dropna()
            .dropDuplicates([key_column])
        )
        return hub_sets.select(key_column, explode(f"{key_column}_hubs").alias("hub"))

    return (
        skew_inner_join(explode_hub_sets("enters"), explode_hub_sets("behind"), "hub")
        .select("enters", "behind")
        .distinct()
    )


def _aggregate_hub_targets(keyed_nodes: DataFrame, overlaps: DataFrame) -> DataFrame:
    """For each distinct `enters` set, sum the contributions of the nodes that its hubs link to."""
    contributions = _node_contributions(lit(True))
    incoming_set_totals = keyed_nodes.groupBy("behind").agg(
        *(F.sum(c).alias(name) for name, c in contributions.items())
    )
    return (
        skew_lookup_join(overlaps, incoming_set_totals, "behind", "inner")
        .groupBy("enters")
        .agg(*(F.sum(name).alias(name) for name in contributions))
    )
