"""PageRank with a fixed number of iterations.

The standard algorithm needs the total score of the dangling nodes at every step, which forces a
job and a materialized table per step. However, each step is linear: it propagates scores along
the edges and then adds the same amount to every node. The final scores are therefore a weighted
sum of walks of length 0, 1, 2, ... that start with mass 1 at every node, with weights derived from
the walks' total masses. The walks need no global aggregate, so several steps run as one job.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    lit,
    pmod,
)

from shelfloom.graph.catalog_graph import Graph
from shelfloom.operators.joins import skew_lookup_join
from shelfloom.sources.scratch import materialize
from shelfloom.sources.sizes import is_broadcastable

# Steps between materializations. Longer lineage saves writes but is slower to plan and recompute.
STEPS_PER_JOB = 5

# A node with a higher out-degree has its adjacency list split across multiple rows.
TARGETS_PER_ROW = 10_000


def pagerank(
    graph: Graph,
    steps: int = 20,
    damping: float = 0.85,
    targets_per_row: int = TARGETS_PER_ROW,
) -> DataFrame:
    """Return (id, score, in_degree, out_degree). Scores start uniform and always sum to 1.

    In each step, a node distributes its score equally among its targets, or among all nodes if it
    has none. Its new score is `damping` times its incoming score, plus a uniform teleport term.
    """
    adjacency = _AdjacencyTable(graph.edges, targets_per_row)
    walks = graph.nodes.select("id", lit(1.0).alias(_mass_column_name(0)))
    materialized_walks, totals = [walks], [float(graph.nodes.count())]
    for start_step in range(0, steps, STEPS_PER_JOB):
        # A node with no mass at this walk length cannot be reached by any longer walk.
        walks = walks.select("id", _mass_column_name(start_step)).where(
            col(_mass_column_name(start_step)) > 0
        )
        for length in range(start_step, min(start_step + STEPS_PER_JOB, steps)):
            walks = adjacency.extend(
                walks, _mass_column_name(length + 1), damping
            ).drop(_mass_column_name(start_step))
        materialized = materialize(
            walks, **{name: F.sum(name) for name in walks.columns[1:]}
        )
        walks = materialized.rows
        totals += [materialized.metrics[name] or 0.0 for name in walks.columns[1:]]
        materialized_walks.append(walks)
    adjacency.release()

    weights = {
        _mass_column_name(length): weight
        for length, weight in enumerate(_walk_weights(totals))
    }

    def apply_weights(df: DataFrame) -> DataFrame:
        score = sum(col(name) * weights[name] for name in df.columns[1:])
        return df.select("id", score, lit(0), lit(0))

    contributions = [
        *map(apply_weights, materialized_walks),
        adjacency.rows.selectExpr("explode(targets)", "0D", "1", "0"),
        adjacency.rows.selectExpr("id", "0D", "0", "size(targets)"),
    ]
    sum_columns = ("score", "in_degree", "out_degree")
    combined = reduce(DataFrame.union, contributions).toDF("id", *sum_columns)
    return combined.groupBy("id").agg(
        *(F.sum(name).alias(name) for name in sum_columns)
    )


def _mass_column_name(length: int) -> str:
    """Return the column name for each node's mass after a walk of the given length."""
    return f"mass_{length}"


class _AdjacencyTable:
    """Adjacency lists materialized as (id, piece, out_degree, targets) rows.

    Each step joins one mass value to each row and sums the contributions map-side before the
    shuffle, so high in-degree nodes add no extra cost. High out-degree nodes are spread across
    tasks in shards (`piece`) of about `targets_per_row` targets. The rows are partitioned and
    sorted by the join key once, then cached; lost partitions are recomputed from storage.
    """

    def __init__(self, edges: DataFrame, targets_per_row: int):
        edges = edges.select(col("src").alias("id"), "dst")
        self._split = materialize(
            edges.groupBy("id")
            .agg(count("*").alias("degree"))
            .withColumn("n_pieces", ceil(col("degree") / targets_per_row))
            .where("n_pieces > 1")
        )
        shard_id = pmod(F.hash("dst"), coalesce("n_pieces", lit(1))).alias("piece")
        self.rows = materialize(
            skew_lookup_join(edges, self._split.rows, "id")
            .groupBy("id", shard_id, "degree")
            .agg(collect_list("dst").alias("targets"))
            .selectExpr(
                "id",
                "piece",
                "coalesce(degree, size(targets)) AS out_degree",
                "targets",
            )
        ).rows
        join_keys = ["id", "piece"] if self._split.n_rows else ["id"]
        partitioned = self.rows.repartition(*join_keys).sortWithinPartitions(*join_keys)
        # Skip repartitioning and caching if the table is small enough to broadcast.
        self._joinable = (
            self.rows if is_broadcastable(self.rows) else partitioned.persist()
        )

    def release(self) -> None:
        """Unpersist the cached DataFrame. `rows` remains readable."""
        self._joinable.unpersist()

    def extend(self, walks: DataFrame, output_column: str, damping: float) -> DataFrame:
        """Add `output_column` by propagating the last column of `walks` one more step.

        Each node also sends its existing mass columns to itself, so `walks` is read only once.
        """
        mass_columns = walks.columns[1:]
        if self._split.n_rows:
            shard_ids = expr("explode(sequence(0, coalesce(n_pieces, 1) - 1))")
            replicated = walks.join(self._split.rows, "id", "left").withColumn(
                "piece", shard_ids
            )
            joined = replicated.join(self._joinable, ["id", "piece"], "left")
        else:
            joined = walks.join(self._joinable, "id", "left")
        messages = joined.selectExpr(
            "posexplode(concat(array(id), coalesce(targets, array()))) AS (place, id)",
            "coalesce(piece, 0) = 0 AS is_first_piece",
            f"{mass_columns[-1]} * {damping}D / out_degree AS share",
            *mass_columns,
        )
        agg_exprs = [
            f"sum(if(place = 0 AND is_first_piece, {c}, 0)) AS {c}"
            for c in mass_columns
        ]
        agg_exprs.append(f"sum(if(place = 0, 0, share)) AS {output_column}")
        return messages.groupBy("id").agg(*map(expr, agg_exprs))


def _walk_weights(totals: list[float]) -> list[float]:
    """Compute the weight for each walk length from the walks' total masses.

    Each step adds a uniform teleport term that restores the sum of the scores to 1. The term
    added k steps before the end propagates k steps, so it is the weight for walk length k.
    """
    teleport_terms = []
    for _ in totals:
        propagated_mass = sum(
            term * total for term, total in zip(reversed(teleport_terms), totals[1:])
        )
        teleport_terms.append((1.0 - propagated_mass) / max(totals[0], 1.0))
    return teleport_terms[::-1]
