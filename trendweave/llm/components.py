"""Connected components of large graphs."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from trendweave.llm.batches import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (a, b: long); ``component`` is one of its nodes.

    Every round merges each node into the neighbour that a hash of the round ranks first, so the
    graph shrinks by a constant share on average, whatever its shape. A node with very many
    neighbours only takes part in grouped minima.
    """
    edges = stored(edges.where("a <> b").distinct(), "edges")
    labels = edges.select(F.explode(F.array("a", "b")).alias("node")).distinct().withColumn("component", F.col("node"))
    turn = 0
    while not edges.isEmpty():
        rank = lambda name: F.struct(F.xxhash64(F.lit(turn), name), F.col(name).alias("node"))
        both = edges.select("a", "b").union(edges.select("b", "a"))
        merged = both.groupBy("a").agg(F.min(rank("b")).alias("best")).select(
            F.col("a").alias("old"), F.least(rank("a"), F.col("best"))["node"].alias("new"))
        merged = stored(merged, "merged-nodes")
        new = lambda side: merged.select(F.col("old").alias(side), F.col("new").alias(f"new_{side}"))
        edges = stored(edges.join(new("a"), "a").join(new("b"), "b").where("new_a <> new_b").select(
            F.least("new_a", "new_b").alias("a"), F.greatest("new_a", "new_b").alias("b")).distinct(), "edges")
        labels = stored(labels.join(merged, F.col("component") == F.col("old"), "left").select(
            "node", F.coalesce("new", "component").alias("component")), "labels")
        turn += 1
    return labels
