"""Connected components of nodes that share keys, such as names that share order ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from refinery.operators.components import linked_components
from refinery.sources.tables import stored


def connected_components(edges: DataFrame, node: str = "node", key: str = "key") -> DataFrame:
    """(node, key) pairs -> (node, component) with component the smallest node in it.

    All nodes of a key are linked to its smallest one. Keys with a single node link nothing.
    """
    pairs = stored(edges.select(F.col(node).alias("node"), F.col(key).alias("key")).distinct(), "pairs")
    shared = pairs.groupBy("key").agg(F.min("node").alias("first"), F.max("node").alias("last")).filter("first < last")
    groups = linked_components(pairs.join(shared, "key").select("node", "first"), "node", "first")
    nodes = pairs.select("node").distinct().join(groups, "node", "left")
    return nodes.select(F.col("node").alias(node), F.coalesce("component", "node").alias("component"))
