"""Connected components of a graph of links, as joins and aggregations.

Every round gives each node a random rank and merges it into the lowest-ranked node of
its neighbourhood. That leaves a constant share of the nodes, so the number of rounds
grows with the logarithm of the largest component, for long chains as for stars.
Minimums combine before they are shuffled: a node with many links is no hot spot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from refinery.sources.tables import stored


def linked_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """Links between nodes `a` and `b` -> (node, component), component being its smallest node.

    Nodes without a link to another node are not in the result. Null ends link nothing.
    """
    ends = links.select(F.col(a).alias("a"), F.col(b).alias("b")).filter(F.col("a") != F.col("b"))
    edges = stored(ends.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "edges")
    members = edges.select(F.explode(F.array("a", "b")).alias("node")).distinct().withColumn("label", F.col("node"))
    turn = 0
    while edges.take(1):
        ranked = lambda c: F.struct(F.xxhash64(F.col(c), F.lit(turn)).alias("rank"), F.col(c).alias("into"))
        both = edges.union(edges.select("b", "a"))
        lowest = both.groupBy("a").agg(F.min(ranked("b")).alias("other"))
        merged = stored(lowest.select(F.col("a").alias("label"), F.least(ranked("a"), "other")["into"].alias("into")), "merged")
        members = members.join(merged, "label", "left").select("node", F.coalesce("into", "label").alias("label"))
        for end in ("a", "b"):
            edges = edges.join(merged.withColumnRenamed("label", end), end).drop(end).withColumnRenamed("into", end)
        edges = edges.filter(F.col("a") != F.col("b")).select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
        edges = stored(edges, "edges")
        turn += 1
    members = stored(members, "members")
    lowest = members.groupBy("label").agg(F.min("node").alias("component"))
    return members.join(lowest, "label").select("node", "component")
