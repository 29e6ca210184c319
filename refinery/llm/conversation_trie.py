"""A prefix trie of conversations: which openings they share, and what sharing them saves.

Every distinct sequence of first turns is a node, known by a digest of those turns.
Counts per node are plain aggregations. Sums over subtrees need the tree itself: each
node is given to its smallest conversation, conversations are dealt out to shards, and
a shard holds the nodes on its conversations' paths in flat arrays. A minimal perfect
hash gives every digest its slot there. Values are added up from the deepest nodes to
their parents' slots, and the shards' sums are added up per node. So a subtree that
holds most conversations is still spread over all shards.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from refinery.sources.tables import stored

#: About so many nodes of conversations lie in a shard. Longer conversations are cut in stretches.
SHARD_ROWS = 1 << 20
STRETCH = 1 << 16
NODE = ["a", "b"]


class SlotTable:
    """A minimal perfect hash: n distinct digests, each two numbers, get the slots 0 to n - 1.

    Digests are thrown on a table twice their number. Those that are alone at their place
    keep it, the others go on to the next, smaller table. A digest's slot is the number of
    kept places before its own.
    """

    def __init__(self, a: np.ndarray, b: np.ndarray) -> None:
        self.a, self.b = np.empty_like(a), np.empty_like(b)
        self._levels: list[tuple[np.ndarray, np.ndarray]] = []
        rest, used = np.arange(len(a)), 0
        while len(rest):
            place = self._places(a[rest], b[rest], len(self._levels), 2 * len(rest))
            alone = np.bincount(place, minlength=2 * len(rest)) == 1
            slot = used + np.cumsum(alone) - 1
            self._levels.append((alone, slot))
            kept = alone[place]
            self.a[slot[place[kept]]], self.b[slot[place[kept]]] = a[rest[kept]], b[rest[kept]]
            rest, used = rest[~kept], used + int(alone.sum())

    @staticmethod
    def _places(a: np.ndarray, b: np.ndarray, level: int, size: int) -> np.ndarray:
        x = (a.view(np.uint64) ^ np.uint64(level * 0x9E3779B97F4A7C15 % 2**64)) * np.uint64(0xBF58476D1CE4E5B9) + b.view(np.uint64)
        x = (x ^ (x >> np.uint64(31))) * np.uint64(0x94D049BB133111EB)
        return ((x ^ (x >> np.uint64(29))) % np.uint64(size)).astype(np.int64)

    def slots(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """The digests' slots; -1 for digests that the table does not hold."""
        found, rest = np.full(len(a), -1), np.arange(len(a))
        for level, (alone, slot) in enumerate(self._levels):
            place = self._places(a[rest], b[rest], level, len(alone))
            kept = alone[place]
            found[rest[kept]] = slot[place[kept]]
            rest = rest[~kept]
        if len(self.a):
            found[(self.a[found] != a) | (self.b[found] != b)] = -1
        return found


def _subtree_sums(rows: pa.Table) -> pa.Table:
    """A shard's path nodes (a, b, parent_a, parent_b, depth, leaves, saved) -> sums over their subtrees."""
    a, b, parent_a, parent_b, depth = (rows[c].to_numpy() for c in ("a", "b", "parent_a", "parent_b", "depth"))
    order = np.lexsort((b, a))
    first = order[np.r_[True, (np.diff(a[order]) != 0) | (np.diff(b[order]) != 0)][: len(order)]]
    table = SlotTable(a[first], b[first])
    slot = table.slots(a, b)
    parent, level = np.full(len(first), -1), np.zeros(len(first), dtype=np.int64)
    parent[slot[first]] = np.where(depth[first] > 0, table.slots(parent_a[first], parent_b[first]), -1)
    level[slot[first]] = depth[first]
    sums = np.zeros((2, len(first)), dtype=np.int64)
    for total, name in zip(sums, ("leaves", "saved")):
        np.add.at(total, slot, rows[name].to_numpy())
    by_depth = np.argsort(-level, kind="stable")
    for nodes in np.split(by_depth, np.flatnonzero(np.diff(level[by_depth])) + 1):
        nodes = nodes[parent[nodes] >= 0]
        for total in sums:
            np.add.at(total, parent[nodes], total[nodes])
    held = np.flatnonzero(sums.any(axis=0))
    return pa.table({"a": table.a[held], "b": table.b[held], "n_leaves": sums[0][held], "saved": sums[1][held]})


def _join_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sorted (a, b, key) -> (a, b, first, keys): keys of a node next to each other as one text."""
    for batch in batches:
        a, b, key = (c.to_numpy() for c in batch.columns)
        starts = np.flatnonzero(np.r_[True, (a[1:] != a[:-1]) | (b[1:] != b[:-1])][: len(a)])
        texts = [",".join(map(str, run.tolist())) for run in np.split(key, starts[1:])] if len(key) else []
        yield pa.record_batch({"a": a[starts], "b": b[starts], "first": key[starts], "keys": pa.array(texts, pa.string())})


def _hash_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sorted (a, b, first, keys) -> (a, b, ends_sha256), holding one node's running hash at a time."""
    node, running = None, None
    for batch in batches:
        done = []
        for a, b, keys in zip(batch["a"].to_pylist(), batch["b"].to_pylist(), batch["keys"]):
            if (a, b) == node:
                running.update(b"," + keys.as_py().encode())
                continue
            if node:
                done.append((*node, running.hexdigest()))
            node, running = (a, b), hashlib.sha256(keys.as_py().encode())
        yield _hashes(done)
    yield _hashes([(*node, running.hexdigest())] if node else [])


def _hashes(rows: list[tuple[int, int, str]]) -> pa.RecordBatch:
    kinds = {"a": pa.int64(), "b": pa.int64(), "ends_sha256": pa.string()}
    return pa.record_batch({name: pa.array([r[i] for r in rows], kind) for i, (name, kind) in enumerate(kinds.items())})


def _ends(paths: DataFrame) -> DataFrame:
    """(a, b, ends_sha256) of nodes at which conversations end.

    The keys are sorted and joined over all tasks; what is left per node is a few long texts.
    """
    ends = paths.filter("last").select("a", "b", "key").repartitionByRange("a", "b", "key").sortWithinPartitions("a", "b", "key")
    texts = ends.mapInArrow(_join_keys, "a long, b long, first long, keys string")
    return texts.repartition("a", "b").sortWithinPartitions("a", "b", "first").mapInArrow(_hash_keys, "a long, b long, ends_sha256 string")


def _paths(turns: DataFrame, keys: DataFrame) -> DataFrame:
    """One row per conversation and node on its path, the root (depth 0) included.

    A digest combines hashes of the turns with their places, so that it can be computed
    along the conversation. `last` marks the node at which the conversation ends.
    """
    rows = keys.select("key", F.lit(True).alias("root"), F.lit(None).cast("string").alias("role"), F.lit(None).cast("string").alias("text"), F.lit(None).alias("turn"))
    rows = rows.unionByName(turns.withColumn("root", F.lit(False)))
    order = Window.partitionBy("key").orderBy(F.desc("root"), F.col("turn").asc_nulls_first(), "role", "text")
    placed = rows.withColumns({"depth": F.row_number().over(order) - 1, "last": F.lead("key").over(order).isNull()})
    own = lambda seed: F.when(F.col("root"), F.lit(0)).otherwise(F.xxhash64(F.lit(seed), "depth", "role", "text"))
    placed = placed.withColumns({"own_a": own(1), "own_b": own(2), "bytes": F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")})
    placed = placed.select("key", "depth", "last", "bytes", "own_a", "own_b")
    along = Window.partitionBy("key").orderBy("depth").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = placed.withColumns({"a": F.bit_xor("own_a").over(along), "b": F.bit_xor("own_b").over(along)})
    return placed.select("key", "depth", "last", "bytes", "a", "b", F.col("a").bitwiseXOR(F.col("own_a")).alias("parent_a"), F.col("b").bitwiseXOR(F.col("own_b")).alias("parent_b"))


def prefix_trie(turns: DataFrame, key: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text", keys: DataFrame | None = None) -> DataFrame:
    """One row per distinct sequence of first turns: conv_id, depth, parent_conv_id, n_convs,
    n_children, n_leaves, saved_tokens and ends_sha256.

    Turns are ordered by `turn`, null first, equal ones by role and text; null roles and
    texts are empty. Rows without a key take no part. `keys` may name further
    conversations, which have no turns. conv_id is the smallest conversation that starts
    so, and n_convs counts them all. n_leaves and saved_tokens are sums over the node and
    all below it: of nodes without children, and of the bytes of each node's last text
    that storing it once saves. ends_sha256 is the hash of the conversations that end
    there, ascending and separated by commas. Without any conversation there is no node.
    """
    turns = turns.select(F.col(key).cast("long").alias("key"), F.col(turn).alias("turn"), *(F.coalesce(F.col(c), F.lit("")).alias(n) for c, n in ((role, "role"), (text, "text"))))
    turns = turns.filter("key is not null")
    every = turns.select("key")
    if keys is not None:
        every = every.union(keys.select(F.col(key).cast("long"))).filter("key is not null")
    paths = stored(_paths(turns, every.distinct()), "paths")

    per_node = [F.min("key").alias("key"), F.count("*").alias("n_convs"), F.max("depth").alias("depth"), F.max("bytes").alias("bytes"), F.max("parent_a").alias("parent_a"), F.max("parent_b").alias("parent_b")]
    clash = (F.min("parent_a") != F.max("parent_a")) | (F.min("parent_b") != F.max("parent_b")) | (F.min("bytes") != F.max("bytes")) | (F.min("depth") != F.max("depth"))
    nodes = paths.groupBy(*NODE).agg(*per_node, clash.alias("clash"))
    nodes = nodes.filter(F.when(F.col("clash"), F.raise_error(F.lit("two openings have the same digest"))).otherwise(F.lit(True)))
    children = nodes.filter("depth > 0").groupBy(F.col("parent_a").alias("a"), F.col("parent_b").alias("b")).agg(F.count("*").alias("n_children"))
    nodes = stored(nodes.join(children, NODE, "left").withColumn("n_children", F.coalesce("n_children", F.lit(0))).drop("clash"), "nodes")

    # What a conversation adds: the values of those nodes on its path that are given to it.
    given = nodes.select(*NODE, F.col("key").alias("owner"), (F.col("n_children") == 0).cast("long").alias("leaves"), ((F.col("n_convs") - 1) * F.col("bytes")).alias("saved"))
    mine = lambda c: F.when(F.col("owner") == F.col("key"), F.col(c)).otherwise(F.lit(0)).alias(c)
    valued = paths.drop("bytes").join(given, NODE).select("key", "depth", "last", *NODE, "parent_a", "parent_b", mine("leaves"), mine("saved"))
    # At the end of a stretch stands what lies beyond it.
    beyond = Window.partitionBy("key").orderBy("depth").rowsBetween(Window.currentRow, Window.unboundedFollowing)
    cut = F.col("depth") % STRETCH == STRETCH - 1
    valued = valued.withColumns({c: F.when(cut, F.sum(c).over(beyond)).otherwise(F.col(c)) for c in ("leaves", "saved")})
    shards = F.pmod(F.xxhash64("key"), F.lit(paths.count() // SHARD_ROWS + 1)).alias("shard")
    valued = valued.select("*", shards, F.floor(F.col("depth") / STRETCH).alias("stretch"))
    sums = valued.groupBy("shard", "stretch").applyInArrow(_subtree_sums, "a long, b long, n_leaves long, saved long")
    sums = sums.groupBy(*NODE).agg(F.sum("n_leaves").alias("n_leaves"), F.sum("saved").alias("saved_tokens"))

    parents = nodes.select(F.col("a").alias("parent_a"), F.col("b").alias("parent_b"), F.col("key").alias("parent"))
    found = nodes.join(sums, NODE, "left").join(_ends(paths), NODE, "left").join(parents, ["parent_a", "parent_b"], "left")
    return found.select(
        F.col("key").alias(key),
        F.col("depth").cast("long").alias("depth"),
        F.when(F.col("depth") > 0, F.col("parent")).alias(f"parent_{key}"),
        "n_convs",
        "n_children",
        F.coalesce("n_leaves", F.lit(0)).alias("n_leaves"),
        F.coalesce("saved_tokens", F.lit(0)).alias("saved_tokens"),
        F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256"),
    )
