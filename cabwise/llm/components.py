"""Connected components of an edge table, by contracting the graph until no edge is left."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabwise.llm.common import staged


def components(edges: DataFrame) -> DataFrame:
    """Component of each node of ``edges`` (a, b): node and component, the name of one of its nodes.

    In every round each node joins its smallest neighbour, and edges between joined nodes
    go. Names should be in random order, as hashes are; the number of rounds is then
    about the logarithm of the longest path. Each round is written once.
    """
    edges = edges.where("a <> b").select("a", "b")
    labels = None
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        joins = staged(both.groupBy("a").agg(F.min("b").alias("b")).select(F.col("a").alias("node"), F.least("a", "b").alias("component")), "graph-round")
        if labels is None:
            labels = joins
        elif joins.isEmpty():
            return labels
        else:
            step = joins.select(F.col("node").alias("component"), F.col("component").alias("next"))
            labels = labels.join(step, "component", "left").select("node", F.coalesce("next", "component").alias("component"))
            labels = staged(labels, "graph-labels")
        ends = [joins.select(F.col("node").alias(c), F.col("component").alias(f"{c}_to")) for c in ("a", "b")]
        edges = edges.join(ends[0], "a").join(ends[1], "b").where("a_to <> b_to").select(F.col("a_to").alias("a"), F.col("b_to").alias("b")).distinct()
