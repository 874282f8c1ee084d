"""Connected components via iterative joins and aggregations. A high-degree node's edges are spread across tasks."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    stack,
    when,
    xxhash64,
)

from dwellmark.sources.scratch import IterationCheckpointer


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to the ``root`` of its component, given undirected edges between ``source`` and ``target``.

    The root is the smallest node and has no row of its own. Nodes may be of any orderable type.
    Large-star and small-star steps alternate (Kiveris et al., "Connected Components in MapReduce
    and Beyond"), so a long chain converges in a logarithmic number of iterations.
    """
    directed_edges = edges.select(
        greatest("source", "target").alias("node"),
        least("source", "target").alias("root"),
    )
    checkpointer = IterationCheckpointer("links")
    directed_edges = checkpointer.store(
        directed_edges.filter(col("node") != col("root")).distinct()
    )
    while not _is_star_forest(directed_edges):
        directed_edges = checkpointer.store(
            _small_star(checkpointer.store(_large_star(directed_edges)))
        )
    return directed_edges


def _with_min_neighbour(edges: DataFrame, endpoint_col: str) -> DataFrame:
    """Add ``lowest``, the minimum neighbour of each edge's ``endpoint_col``; null if it has no smaller neighbour.

    Edges are salted to avoid skew, and a node's minimum is replicated once per salt value its edges use.
    """
    num_salts = int(edges.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted = edges.withColumn("salt", pmod(xxhash64("node", "root"), lit(num_salts)))
    lookup_cols = (col(endpoint_col), col("salt"), lit(None))
    neighbour_cols = (col("node"), lit(0).cast("long"), col("root"))
    stacked = salted.select(
        stack(lit(2), *lookup_cols, *neighbour_cols).alias(
            endpoint_col, "salt", "lowest"
        )
    )
    partial_mins = stacked.groupBy(endpoint_col, "salt").agg(
        F.min("lowest").alias("lowest")
    )
    return salted.join(
        partial_mins.withColumn(
            "lowest", F.min("lowest").over(Window.partitionBy(endpoint_col))
        ),
        [endpoint_col, "salt"],
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's minimum neighbour, if it has a smaller one."""
    return (
        _with_min_neighbour(edges, "root")
        .select("node", coalesce("lowest", "root").alias("root"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node, and all its other smaller neighbours, to its minimum neighbour."""
    node = when(col("root") == col("lowest"), col("node")).otherwise(col("root"))
    return (
        _with_min_neighbour(edges, "node")
        .select(node.alias("node"), col("lowest").alias("root"))
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    endpoints = edges.select(posexplode(array("node", "root")).alias("is_root", "end"))
    degrees = endpoints.groupBy("end").agg(
        count("*").alias("links"), F.min("is_root").alias("is_root")
    )
    return degrees.filter((col("is_root") == 0) & (col("links") > 1)).isEmpty()
