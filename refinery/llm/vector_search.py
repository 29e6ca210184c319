"""Nearest neighbours with an inverted multi-index.

The first and the second half of all vectors are quantised on their own, so that two small
sets of centroids divide the space into a fine grid of cells. For each query a heap yields
cells in the order of their summed distances, until they hold a set share of all rows.
Those rows are then ranked by their exact cosine.
"""

from __future__ import annotations

import heapq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from refinery.llm.vectors import sampled, unit_rows, usable_vectors
from refinery.sources.tables import stored

#: Centroids are learned on at most so many vectors.
SAMPLE_ROWS = 20_000
#: A cell holds about so many rows, until there are as many centroids as bits in a long.
CELL_ROWS, MOST_CENTROIDS = 50, 63
#: The share of all rows that a query's cells hold. Near neighbours are found with far less;
#: where the nearest rows are hardly nearer than others, this finds nine in ten.
SHARE = 0.85
#: Rows and queries that are compared in one piece, at most about.
BLOCK_ROWS = 4096


def centroids(x: np.ndarray, count: int, turns: int = 12) -> np.ndarray:
    """k-means centres of the rows of x, starting from rows spread over the sample."""
    centre = x[np.linspace(0, len(x) - 1, min(count, len(x))).astype(int)].copy() if len(x) else np.zeros((1, x.shape[1]))
    for _ in range(turns if len(x) else 0):
        near = nearest_centroid(x, centre)
        size = np.bincount(near, minlength=len(centre))
        sums = np.zeros_like(centre)
        np.add.at(sums, near, x)
        centre[size > 0] = sums[size > 0] / size[size > 0, None]
    return centre


def _distances(x: np.ndarray, centre: np.ndarray) -> np.ndarray:
    return (x**2).sum(axis=1)[:, None] - 2 * x @ centre.T + (centre**2).sum(axis=1)


def nearest_centroid(x: np.ndarray, centre: np.ndarray) -> np.ndarray:
    return _distances(x, centre).argmin(axis=1)


def nearest_cells(first: np.ndarray, second: np.ndarray, rows: np.ndarray, wanted: float) -> np.ndarray:
    """Cells by rising first[i] + second[j] until they hold `wanted` rows: per i, the set of j as bits."""
    a, b = np.argsort(first, kind="stable"), np.argsort(second, kind="stable")
    cells, seen, heap = np.zeros(len(first), dtype=np.int64), 0, [(first[a[0]] + second[b[0]], 0, 0)]
    while heap and seen < wanted:
        _, i, j = heapq.heappop(heap)
        cells[a[i]] |= 1 << int(b[j])
        seen += rows[a[i], b[j]]
        if j + 1 < len(b):
            heapq.heappush(heap, (first[a[i]] + second[b[j + 1]], i, j + 1))
        if j == 0 and i + 1 < len(a):
            heapq.heappush(heap, (first[a[i + 1]] + second[b[0]], i + 1, 0))
    return cells


def nearest_vectors(df: DataFrame, is_query: str, key: str = "vec_id", vector: str = "embedding", count: int = 5, share: float = SHARE) -> DataFrame:
    """(query_id, rank, key, score): the `count` rows of largest cosine for each row that meets `is_query`.

    A row is no candidate for itself. Equal scores are ranked by the smaller key. Vectors
    without a direction are neither queries nor candidates. `is_query` is a condition on the
    column `key`.
    """
    rows = stored(usable_vectors(df, key, vector), "vectors")
    total, kind = rows.count(), rows.schema["vector"].dataType.simpleString()
    sample, half = sampled(rows, SAMPLE_ROWS), len((rows.first() or [0, []])[1]) // 2
    k = int(np.clip(np.sqrt(total / CELL_ROWS), 1, MOST_CENTROIDS))
    left, right = centroids(sample[:, :half], k), centroids(sample[:, half:], k)

    def indexed(batches):
        for batch in filter(len, batches):
            x = unit_rows(batch.column(1))
            cells = [nearest_centroid(x[:, :half], left), nearest_centroid(x[:, half:], right)]
            yield pa.record_batch([*(pa.array(c.astype(np.int32)) for c in cells), *batch.columns], names=["i", "j", "key", "vector"])

    index = stored(rows.mapInArrow(indexed, f"i int, j int, key long, vector {kind}"), "vector-index")
    sizes = np.zeros((len(left), len(right)), dtype=np.int64)
    for r in index.groupBy("i", "j").count().collect():  # one row per cell, 3969 at most
        sizes[r.i, r.j] = r["count"]
    # A list of rows with one first-half centroid is cut into blocks; so are the queries.
    blocks = np.maximum(1, -(-sizes.sum(axis=1) // BLOCK_ROWS)).tolist()
    queries = rows.filter(is_query)
    groups = max(1, -(-queries.count() // BLOCK_ROWS))

    def probing(batches):
        for batch in filter(len, batches):
            x = unit_rows(batch.column(1))
            first, second = _distances(x[:, :half], left), _distances(x[:, half:], right)
            cells = np.array([nearest_cells(a, b, sizes, share * total) for a, b in zip(first, second)]).reshape(-1, len(left))
            q, i = np.nonzero(cells)
            times = np.array(blocks)[i]
            q, i = np.repeat(q, times), np.repeat(i, times)
            block = np.concatenate([np.zeros(0, int), *(np.arange(t) for t in times)])
            out = batch.take(pa.array(q))
            yield pa.record_batch([pa.array(i.astype(np.int32)), pa.array(block.astype(np.int32)), pa.array(cells[q, i]), *out.columns], names=["i", "block", "cells", "key", "vector"])

    def ranked(query: pa.Table, row: pa.Table) -> pa.Table:
        q, qid, ids, cells = unit_rows(query["vector"]), query["key"].to_numpy(), row["key"].to_numpy(), query["cells"].to_numpy()
        out = [np.zeros((3, 0))]
        if len(q) and len(ids):
            x, j = unit_rows(row["vector"]), row["j"].to_numpy()
            for at in range(0, len(q), 256):
                part = slice(at, at + 256)
                near = q[part] @ x.T
                near[((cells[part, None] >> j) & 1 == 0) | (qid[part, None] == ids)] = -np.inf
                last = np.partition(near, -min(count, len(ids)), axis=1)[:, -min(count, len(ids))]
                a, b = np.nonzero((near >= last[:, None] - 1e-12) & (near > -np.inf))
                score = np.einsum("ij,ij->i", q[part][a], x[b])  # alike for equal vectors, wherever they stand
                order = np.lexsort((ids[b], -score, a))
                a, b, score = a[order], b[order], score[order]
                best = np.arange(len(a)) - np.searchsorted(a, a) < count
                out.append(np.stack([a[best] + at, b[best], score[best]]))
        a, b, score = np.concatenate(out, axis=1)
        return pa.table({"query_id": qid[a.astype(int)], key: ids[b.astype(int)], "score": score})

    on = ["i", "block", "part"]
    spread = F.array([F.lit(b) for b in blocks])
    part = F.pmod(F.xxhash64("key"), F.lit(groups)).cast("int")
    asked = queries.mapInArrow(probing, f"i int, block int, cells long, key long, vector {kind}").withColumn("part", part)
    block = F.pmod(F.xxhash64("key"), F.element_at(spread, F.col("i") + 1)).cast("int")
    held = index.withColumn("block", block).withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(groups - 1))))
    found = asked.groupBy(*on).cogroup(held.groupBy(*on)).applyInArrow(ranked, f"query_id long, `{key}` long, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), key)
    return found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= count).select("query_id", "rank", key, "score")
