"""Near-duplicate vectors by comparing tiles of rows along principal components.

All vectors are turned so that their leading dimensions hold most of their length, and
sorted by the first of them into tiles. Tiles too far apart in it can hold no link. For the
others, products are summed over the leading dimensions first. What the rest can still add
is at most the product of the lengths left, so nearly all pairs drop out early. The turn is
learned from a sample, which affects the speed only: no link is lost.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from refinery.llm.vectors import sampled, unit_rows, usable_vectors
from refinery.operators.components import linked_components
from refinery.sources.tables import stored

SAMPLE_ROWS = 10_000
TILE_ROWS = 4096
#: Dimensions that are summed before each check, as shares of all.
STEPS = (0.25, 0.5, 1.0)
#: More than any rounding error of a product in single precision.
SLACK = 1e-4


def _joined(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Each row's group after links a-b, where root holds it before. Groups are named by their first row."""
    while len(open_ := np.flatnonzero(root[a] != root[b])):
        a, b = a[open_], b[open_]
        np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
        while (root != root[root]).any():
            root = root[root]
    return root


def tile_links(x: np.ndarray, y: np.ndarray, least: float, block: int = 512):
    """Blocks of index pairs (i, j) with a cosine of at least `least` between x[i] and y[j]."""
    cuts = [0, *(max(1, round(x.shape[1] * s)) for s in STEPS)]
    left = [(np.linalg.norm(x[:, c:], axis=1), np.linalg.norm(y[:, c:], axis=1)) for c in cuts[1:]]
    xs, ys = x[:, : cuts[1]].astype(np.float32), y[:, : cuts[1]].astype(np.float32)
    rx, ry = left[0][0].astype(np.float32), left[0][1].astype(np.float32)
    for at in range(0, len(x), block):
        reach = xs[at : at + block] @ ys.T
        reach += rx[at : at + block, None] * ry
        i, j = np.nonzero(reach >= least - SLACK)
        i += at
        for (lo, hi), (lx, ly) in zip(zip(cuts[1:], cuts[2:]), left[1:]):
            known = np.einsum("ij,ij->i", x[i, :hi], y[j, :hi])
            near = known + lx[i] * ly[j] >= (least if hi == x.shape[1] else least - SLACK)
            i, j = i[near], j[near]
        yield i, j


def linked_vectors(df: DataFrame, key: str = "vec_id", vector: str = "embedding", least: float = 0.95) -> DataFrame:
    """One row per vector: key, n_links, component_id and kept.

    Vectors are linked when their cosine is `least` or more. component_id is the smallest
    key that links lead to, and kept marks that vector. Vectors without a direction have no
    link. Rows with a null key have no link and a null component_id, and are kept.
    """
    rows = stored(usable_vectors(df, key, vector), "vectors")
    classes = stored(rows.groupBy("vector").agg(F.min("key").alias("key"), F.count("*").alias("copies")), "vector-classes")
    sample = sampled(classes, SAMPLE_ROWS)
    turn = np.linalg.eigh(sample.T @ sample)[1][:, ::-1]
    tiles = max(1, -(-classes.count() // TILE_ROWS))
    edges = np.quantile(sample @ turn[:, 0], np.arange(1, tiles) / tiles) if len(sample) else np.zeros(0)
    # Two unit vectors with this cosine are at most so far apart, in any direction.
    apart = np.sqrt(2 - 2 * least) + SLACK
    lows, highs = np.concatenate([[-np.inf], edges]), np.concatenate([edges, [np.inf]])
    reach = [(int(np.searchsorted(highs, lo - apart)), int(np.searchsorted(lows, hi + apart, side="right")) - 1) for lo, hi in zip(lows, highs)]

    def placed(batches):
        for batch in filter(len, batches):
            own = np.searchsorted(edges, unit_rows(batch.column(1)) @ turn[:, 0], side="right")
            near = [range(reach[t][0], reach[t][1] + 1) for t in own]
            rows = pa.array(np.repeat(np.arange(batch.num_rows), [len(n) for n in near]), pa.int64())
            other = np.array([u for n in near for u in n], dtype=np.int32)
            tile = np.repeat(np.array(own, dtype=np.int32), [len(n) for n in near])
            out = batch.take(rows)
            yield pa.record_batch([pa.array(np.minimum(tile, other)), pa.array(np.maximum(tile, other)), pa.array(tile), *out.columns], names=["low", "high", "tile", "key", "vector", "copies"])

    def compared(group: pa.Table) -> pa.Table:
        x, tile = unit_rows(group["vector"]) @ turn, group["tile"].to_numpy()
        keys, copies = group["key"].to_numpy(), group["copies"].to_numpy()
        low, high = group["low"][0].as_py(), group["high"][0].as_py()
        a, b = np.flatnonzero(tile == low), np.flatnonzero(tile == high)
        links, root = np.zeros(len(x), dtype=np.int64), np.arange(len(x))
        for i, j in tile_links(x[a], x[b], least):
            i, j = a[i], b[j]
            i, j = (i[i != j], j[i != j]) if low == high else (i, j)
            links += np.bincount(i, copies[j], len(x)).astype(np.int64)
            if low != high:
                links += np.bincount(j, copies[i], len(x)).astype(np.int64)
            root = _joined(root, i, j)
        some = links > 0
        return pa.table({"key": keys[some], "links": links[some], "root": keys[root[some]]})

    kind = classes.schema["vector"].dataType.simpleString()
    pairs = classes.select("key", "vector", "copies").mapInArrow(placed, f"low int, high int, tile int, key long, vector {kind}, copies long")
    found = stored(pairs.groupBy("low", "high").applyInArrow(compared, "key long, links long, root long"), "vector-links")
    groups = linked_components(found, "key", "root").withColumnRenamed("node", "class")
    links = found.groupBy(F.col("key").alias("class")).agg(F.sum("links").alias("links"))
    members = rows.join(classes.withColumnRenamed("key", "class"), "vector").join(links, "class", "left").join(groups, "class", "left")
    members = members.select("key", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "class").alias("component"))
    every = df.select(F.col(key).cast("long").alias("id")).join(members.withColumnRenamed("key", "id"), "id", "left")
    out = every.select(F.col("id").alias(key), F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component", "id").alias("component_id"))
    return out.withColumn("kept", F.coalesce(F.col("component_id") == F.col(key), F.lit(True)))
