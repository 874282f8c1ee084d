"""PageRank as joins and aggregations over edges that are partitioned once per pass.

The unnormalized scores solve ``score = 1 + damping * inflow(score)``. Iterating from zero increases
them monotonically, and each iteration adds at most ``damping`` times the previous increase. The change
in the total over one pass therefore bounds the remaining error, and only that total is collected.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, monotonically_increasing_id

from dwellmark.sources.scratch import IterationCheckpointer, materialize

_ITERATIONS_PER_PASS = 10


def pagerank(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-10
) -> DataFrame:
    """Add the PageRank ``score`` to ``nodes``, which must have one row per ``node``.

    ``edges`` has ``source``, ``target`` and a positive ``weight``. With probability ``damping`` the
    random walk follows an edge chosen in proportion to its weight. Otherwise, and always from a dangling
    node, it teleports to a random node. The total (L1) error is at most about ``tolerance``. Raises
    ``RuntimeError`` if the scores do not converge within the iterations that valid weights require.
    """
    if not 0 <= damping < 1 or not 0 < tolerance < 1:
        raise ValueError(
            f"damping and tolerance must lie between 0 and 1, got {damping} and {tolerance}"
        )
    # Generated ids can change when a task is retried; materialize them to keep them stable.
    indexed_nodes = materialize(
        nodes.withColumn("id", monotonically_increasing_id()), "nodes"
    )
    transitions = materialize(
        _build_transition_edges(indexed_nodes, edges, damping), "links"
    )
    contraction_factor = max(damping, 0.1) ** _ITERATIONS_PER_PASS

    scores = indexed_nodes.select("id", lit(0.0).alias("score"))
    total = 0.0
    checkpointer = IterationCheckpointer("scores")
    for _ in range(
        math.ceil(math.log(tolerance * (1 - contraction_factor), contraction_factor))
        + 1
    ):
        scores = checkpointer.store(run_iterations(scores, transitions))
        previous_total = total
        total = scores.agg(F.sum("score")).first()[0] or 0.0
        if (total - previous_total) * contraction_factor <= tolerance * (
            1 - contraction_factor
        ) * total:
            return indexed_nodes.join(scores, "id").select(
                *nodes.columns, (col("score") / (total or 1)).alias("score")
            )
    raise RuntimeError(
        f"PageRank did not converge: the last pass took the total from {previous_total} to {total}"
    )


def run_iterations(scores: DataFrame, transitions: DataFrame) -> DataFrame:
    """Run one pass of iterations. Each shuffles pre-aggregated inflow once, and all reuse one shuffle of the edges."""
    for _ in range(_ITERATIONS_PER_PASS):
        contributions = transitions.join(
            scores.toDF("source", "score").hint("shuffle_hash"), "source"
        )
        scores = contributions.groupBy(col("target").alias("id")).agg(
            expr("1 + sum(share * score) AS score")
        )
    return scores


def _build_transition_edges(
    indexed_nodes: DataFrame, edges: DataFrame, damping: float
) -> DataFrame:
    """Return edges between node ids, with ``share`` as the damped transition probability.

    Every node also gets a self-loop with a share of 0, so that it has a row after each iteration.
    """
    out_weights = edges.groupBy("source").agg(F.sum("weight").alias("outgoing"))
    sources = (
        indexed_nodes.select("node", "id")
        .toDF("source", "source_id")
        .join(out_weights, "source")
    )
    return (
        edges.join(sources, "source")
        .join(indexed_nodes.select("node", "id").toDF("target", "target_id"), "target")
        .select("source_id", "target_id", damping * col("weight") / col("outgoing"))
        .union(indexed_nodes.select("id", "id", lit(0.0)))
        .toDF("source", "target", "share")
    )
