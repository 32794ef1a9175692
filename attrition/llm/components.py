"""Connected components of a graph given as an edge table.

Each round every node joins the neighbour that comes first in that round's
random order, and edges are redrawn between the joined groups (randomised
contraction).  A constant share of the groups disappears per round, so the
rounds grow with the logarithm of the graph, whatever its shape.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from attrition.llm.scratch import saved


def components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node with an edge in ``edges`` (a, b).

    Repeated edges, loops and edges given in both directions are allowed.
    """
    both = edges.select("a", "b").unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    graph = saved(both.where("a <> b").distinct(), "edges")
    labels = None
    turn = 0
    while not graph.isEmpty():
        turn += 1
        order = lambda node: F.xxhash64(F.lit(turn), node)
        first = F.min(F.struct(order(F.col("b")), F.col("b").alias("b")))["b"]
        joined = saved(graph.groupBy("a").agg(first.alias("b"))
                       .select(F.col("a").alias("node"),
                               F.when(order(F.col("b")) < order(F.col("a")), F.col("b")).otherwise(F.col("a")).alias("into")),
                       "joined")
        if labels is None:
            labels = joined.withColumnRenamed("into", "component")
        else:
            labels = saved(labels.join(joined, labels["component"] == joined["node"], "left")
                           .select(labels["node"], F.coalesce(joined["into"], labels["component"]).alias("component")), "labels")
        to = joined.select(F.col("node").alias("b"), F.col("into").alias("b_into"))
        graph = saved(graph.join(joined, graph["a"] == joined["node"]).select("into", "b")
                      .join(to, "b").where("into <> b_into")
                      .select(F.col("into").alias("a"), F.col("b_into").alias("b")).distinct(), "edges")
    if labels is None:
        return edges.select(F.col("a").alias("node"), F.col("a").alias("component")).where("false")
    return labels
