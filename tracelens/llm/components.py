"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracelens.session import checkpoint_table


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node (``root``) that each ``node`` of ``edges`` (a, b) is connected to.

    Every round joins each node to its smallest neighbour and contracts the
    graph.  Nodes should be hashes: then a round removes a constant share of
    them whatever the graph's shape.  Nodes without an edge do not appear.
    """
    spark = edges.sparkSession
    left = checkpoint_table(spark, edges.where("a <> b").distinct(), "edges")
    rounds = []
    while not left.isEmpty():
        both = left.unionByName(left.select(F.col("b").alias("a"), F.col("a").alias("b")))
        parent = checkpoint_table(spark, both.groupBy(F.col("a").alias("node")).agg(F.least(F.first("a"), F.min("b")).alias("root")), "parents")
        rounds.append(parent)
        a, b = (parent.select(F.col("node").alias(f"{c}_node"), F.col("root").alias(f"{c}_root")) for c in "ab")
        left = left.join(a, F.col("a") == F.col("a_node")).join(b, F.col("b") == F.col("b_node"))
        left = left.select(F.col("a_root").alias("a"), F.col("b_root").alias("b")).where("a <> b").distinct()
        left = checkpoint_table(spark, left, "edges")
    if not rounds:
        return left.select(F.col("a").alias("node"), F.col("b").alias("root"))
    out = rounds[0]
    for parent in rounds[1:]:
        after = parent.select(F.col("node").alias("root"), F.col("root").alias("next"))
        out = out.join(after, "root", "left").select("node", F.coalesce("next", "root").alias("root"))
    return out
