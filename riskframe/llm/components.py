"""Group the nodes of a large graph that hang together."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.workspace import materialize


def connected_groups(edges: DataFrame) -> DataFrame:
    """``node`` and ``group``, the smallest node it is connected to, for edges (a, b) of longs.

    In each round every node moves to the neighbour that a hash ranks first, or
    stays if it ranks first itself; edges then join what is left.  The hash changes
    from round to round, so that long chains shrink by a share each time.  Every
    round is written, and no node or edge passes through the driver.
    """
    edges = materialize(edges.select("a", "b").filter("a <> b").distinct(), "edges")
    labels = edges.select(F.col("a").alias("node")).union(edges.select("b")).distinct().withColumn("label", F.col("node"))
    turn = 0
    while not edges.isEmpty():
        turn += 1

        def rank(node: str, turn: int = turn) -> Column:
            return F.struct(F.xxhash64(node, F.lit(turn)).alias("rank"), F.col(node).alias("to"))

        both = edges.union(edges.select("b", "a"))
        moves = materialize(
            both.groupBy("a").agg(F.min(rank("b")).alias("first"))
            .select(F.col("a").alias("label"), F.least(rank("a"), F.col("first"))["to"].alias("to")),
            "moves",
        )
        labels = materialize(
            labels.join(moves, "label", "left").select("node", F.coalesce("to", "label").alias("label")), "labels")
        edges = materialize(
            edges.join(moves.select(F.col("label").alias("a"), F.col("to").alias("to_a")), "a")
            .join(moves.select(F.col("label").alias("b"), F.col("to").alias("to_b")), "b")
            .select(F.col("to_a").alias("a"), F.col("to_b").alias("b")).filter("a <> b").distinct(),
            "edges",
        )
    smallest = materialize(labels.groupBy("label").agg(F.min("node").alias("group")), "groups")
    return labels.join(smallest, "label").select("node", "group")
