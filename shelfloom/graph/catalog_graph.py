"""The graph of catalog products linked by a single relation."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, isnotnull

from shelfloom.functions.catalog import ALSO_VIEWED
from shelfloom.functions.numeric import finite_or_null
from shelfloom.operators.joins import skew_lookup_join
from shelfloom.operators.links import explode_links
from shelfloom.sources.scratch import materialize


@dataclass(frozen=True)
class Graph:
    """A graph of unique `nodes` (id, value) and distinct `edges` (src, dst, value).

    Each edge has its target node's value, and there are no self-loops. The algorithms read both
    DataFrames several times, so they should be materialized.
    """

    nodes: DataFrame
    edges: DataFrame

    @classmethod
    def build(cls, nodes: DataFrame, pairs: DataFrame) -> "Graph":
        """Materialize a graph, dropping duplicate edges, self-loops and unknown targets."""
        nodes = materialize(nodes).rows
        targets = nodes.withColumnRenamed("id", "dst")
        edges = skew_lookup_join(
            pairs.where(col("src") != col("dst")), targets, "dst", "inner"
        )
        return cls(
            nodes, materialize(edges.select("src", "dst", "value").distinct()).rows
        )


def build_price_graph(products: DataFrame, relation: str = ALSO_VIEWED) -> Graph:
    """Build a product graph from the links in all rows, with mean finite prices as node values."""
    nodes = (
        products.where(isnotnull("asin"))
        .groupBy(col("asin").alias("id"))
        .agg(avg(finite_or_null(col("price"))).alias("value"))
    )
    return Graph.build(nodes, explode_links(products, relation))
