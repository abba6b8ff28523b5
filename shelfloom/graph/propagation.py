"""Imputation of missing node values by breadth-first propagation from neighbours."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, isnull, lit

from shelfloom.graph.catalog_graph import Graph
from shelfloom.operators.joins import find_hot_keys, skew_lookup_join
from shelfloom.sources.scratch import materialize, create_scratch_folder
from shelfloom.sources.tables import write_table


def propagate_values(graph: Graph) -> DataFrame:
    """Impute missing values and return (id, value, wave) for every node.

    `wave` is the iteration that set the value, or 0 for known values. Both `value` and `wave` are
    null for unreached nodes. In each iteration, a node without a value takes the mean of its
    targets' existing values. Values never change once set, and the loop stops when an iteration
    imputes nothing.

    The outgoing edges of nodes with missing values are materialized once. Those nodes can only
    receive values from the frontier (the nodes set in the previous iteration), so each iteration
    joins just the frontier to the edges and appends one partition to a table. As the frontier
    shrinks, Spark broadcasts it and avoids shuffling the edges.
    """
    value = col("value")
    hot_keys = find_hot_keys(graph.edges, "src", "dst")
    unfilled = graph.nodes.where(value.isNull()).select(col("id").alias("src"))
    candidate_edges = materialize(
        skew_lookup_join(graph.edges, unfilled, "src", "left_semi", hot=hot_keys)
    )
    pending_edges = candidate_edges.rows.where(value.isNull()).drop("value")
    known = graph.nodes.where(value.isNotNull()).withColumn("wave", lit(0))
    scratch_path = create_scratch_folder(known.sparkSession).path

    new_values = _average_neighbor_values(candidate_edges.rows.where(value.isNotNull()))
    for iteration in count(1):
        frontier = write_table(new_values, f"{scratch_path}/wave={iteration}")
        imputed = known.sparkSession.read.schema(known.schema).parquet(scratch_path)
        if not frontier.n_rows:
            break
        messages = skew_lookup_join(
            pending_edges,
            frontier.rows.toDF("dst", "value"),
            "dst",
            "inner",
            hot=hot_keys,
        )
        candidate_values = _average_neighbor_values(messages).join(
            imputed.select("id", "wave"), "id", "left"
        )
        new_values = candidate_values.where(isnull("wave")).drop("wave")
    candidate_edges.discard()
    return graph.nodes.select("id").join(known.unionByName(imputed), "id", "left")


def _average_neighbor_values(messages: DataFrame) -> DataFrame:
    return messages.groupBy(col("src").alias("id")).agg(avg("value").alias("value"))
