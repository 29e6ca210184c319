"""Near-duplicate documents by word shingles, with a forest of sorted MinHash signatures.

Each document gets several signatures, one per tree. A tree is all documents in the order
of one signature; those that begin alike lie next to each other, and the longer their
common prefix, the more similar they probably are. Documents with a common prefix are a
region. All of a region's documents are compared on their full shingle sets, in one task
that returns only as many links as join them into groups.

The depth adapts to the region. First, documents that agree in a whole signature are
compared: these regions are small, and they join most copies. Shorter prefixes follow,
only where a region still holds documents of different groups, and the largest group is
not compared with itself. Regions too large for a task are compared block by block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from refinery.llm.common import broadcast_if_small
from refinery.operators.components import linked_components
from refinery.sources.tables import stored

SHINGLE_WORDS = 5
#: Two documents are linked when they share at least so many hundredths of their joint shingles.
SIMILAR_PERCENT = 75

#: Trees, and 16-bit minima per signature: the shortest prefix that makes a region, and the rest.
TREES, HEAD, TAIL = 24, 3, 4
#: A task compares regions, or two blocks of a region, with about so many shingles in each.
BLOCK_SHINGLES = 1 << 20
#: So many documents whose shingles are the most common in a region are compared first.
CENTRES = 64
#: Up to so many keys of documents to drop are sent to every task.
KEYS_SENT = 2_000_000
_rng = np.random.default_rng(5)
_FACTOR = _rng.integers(1, 1 << 32, TREES * (HEAD + TAIL), dtype=np.uint32) | np.uint32(1)
_OFFSET = _rng.integers(0, 1 << 32, TREES * (HEAD + TAIL), dtype=np.uint32)
_PLACE = _rng.integers(1, 1 << 63, SHINGLE_WORDS, dtype=np.uint64) | np.uint64(1)
#: Signatures are computed for about so many shingles at a time.
_BLOCK = 1 << 16


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    return x ^ (x >> np.uint64(29))


def shingles(text: str | None) -> np.ndarray:
    """64-bit hashes of a text's distinct shingles, sorted. Fewer than five words make one shingle, none make none."""
    words = (text or "").encode("utf-8", "replace").lower().split()  # as bytes, both concern ASCII only
    if not words:
        return np.zeros(0, dtype=np.uint64)
    h = np.fromiter(map(xxhash.xxh3_64_intdigest, words), dtype=np.uint64, count=len(words))
    k = min(len(words), SHINGLE_WORDS)
    joined = np.full(len(words) - k + 1, k, dtype=np.uint64)
    for i in range(k):
        joined += _mixed(h[i : len(words) - k + 1 + i]) * _PLACE[i]
    return np.unique(_mixed(joined))


def signatures(sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Per non-empty set and tree, the signature's head and tail as one number each."""
    x = np.concatenate(sets).astype(np.uint32)
    starts = np.cumsum([0, *map(len, sets[:-1])])
    minima = np.stack([np.minimum.reduceat(x * a + b, starts) for a, b in zip(_FACTOR, _OFFSET)], axis=1)
    parts = (minima & np.uint32(0xFFFF)).astype(np.int64).reshape(len(sets), TREES, HEAD + TAIL)
    pack = lambda p: np.bitwise_or.reduce(p << (16 * np.arange(p.shape[2])[::-1]), axis=2)
    return pack(parts[:, :, :HEAD]), pack(parts[:, :, HEAD:])


_SIGNED = "key long, n_shingles long, print_a long, print_b long, heads array<long>, tails array<long>"


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(key, text) -> _SIGNED. The two prints are equal only for equal sets; they are null for empty ones."""

    def rows(keys: list, sets: list[np.ndarray]) -> pa.RecordBatch:
        full = [s for s in sets if len(s)]
        heads, tails = signatures(full) if full else (np.zeros((0, TREES)), np.zeros((0, TREES)))
        some = np.array([len(s) > 0 for s in sets])

        def spread(values: list | np.ndarray, kind: pa.DataType) -> pa.Array:
            found = iter(values)
            return pa.array([next(found) if s else None for s in some], kind)

        prints = [(s.sum().astype(np.int64), np.bitwise_xor.reduce(_mixed(s)).astype(np.int64)) for s in full]
        columns = [pa.array(keys, pa.int64()), pa.array([len(s) for s in sets], pa.int64()), spread([p[0] for p in prints], pa.int64()), spread([p[1] for p in prints], pa.int64())]
        return pa.record_batch([*columns, spread(heads, pa.list_(pa.int64())), spread(tails, pa.list_(pa.int64()))], names=["key", "n_shingles", "print_a", "print_b", "heads", "tails"])

    for batch in batches:
        keys, sets, held = [], [], 0
        for key, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            keys.append(key)
            sets.append(shingles(text.as_py()))
            held += len(sets[-1])
            if held >= _BLOCK:
                yield rows(keys, sets)
                keys, sets, held = [], [], 0
        if keys:
            yield rows(keys, sets)


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(key, text) -> (key, shingles), the hashes as bytes."""
    for batch in batches:
        for at in range(0, batch.num_rows, 256):
            part = batch.slice(at, 256)
            yield pa.record_batch({"key": part.column(0), "shingles": pa.array([shingles(t.as_py()).tobytes() for t in part.column(1)], pa.binary())})


def joining_links(sets: list[np.ndarray], group: np.ndarray, block: np.ndarray | None = None) -> list[tuple[int, int]]:
    """Pairs of groups that have similar sets, as many as join them all.

    Each set in turn is compared with all others that are in different groups by then and,
    if blocks are given, in another block. It then needs no more comparison. Sets with the
    most common shingles come first, since an original links its copies at once.
    """
    size = np.array([len(s) for s in sets])
    starts = np.cumsum(size) - size
    ids = np.unique(np.concatenate(sets), return_inverse=True)[1]
    common = np.add.reduceat(np.bincount(ids)[ids], starts) / size
    names, label = np.unique(group, return_inverse=True)
    held, waiting, links = np.zeros(ids.max() + 1, dtype=np.int32), np.ones(len(sets), dtype=bool), []
    for turn in range(len(sets)):
        left = np.bincount(label[waiting], minlength=1)
        if (left > 0).sum() < 2:
            break
        among = np.flatnonzero(waiting if turn < CENTRES else waiting & (label != left.argmax()))
        one = among[common[among].argmax()]
        own = ids[starts[one] : starts[one] + size[one]]
        held[own] = 1
        shared = np.add.reduceat(held[ids], starts)
        held[own] = 0
        similar = waiting & (label != label[one]) & (100 * shared >= SIMILAR_PERCENT * (size + size[one] - shared))
        if block is not None:
            similar &= block != block[one]
        found, first = np.unique(label[similar], return_index=True)
        links += [(int(group[one]), int(group[other])) for other in np.flatnonzero(similar)[first]]
        label[np.isin(label, found)] = label[one]
        waiting[one] = False
    return links


def _region_links(rows: pa.Table) -> pa.Table:
    """The documents of a region, or of its blocks i and j -> (a, b): groups that links join."""
    sets = [np.frombuffer(s.as_buffer(), dtype=np.uint64) for s in rows["shingles"]]
    group, block = rows["component"].to_numpy(), rows["block"].to_numpy()
    links = joining_links(sets, group, block if rows["i"][0] != rows["j"][0] else None)
    return pa.table({side: pa.array([link[at] for link in links], pa.int64()) for at, side in enumerate("ab")})


def _mixed_regions(leaders: DataFrame, groups: DataFrame, prefix: list[str]) -> DataFrame:
    """(region, main, own, others) for regions with documents of several groups: the largest
    group, and the shingles inside and outside it. Of regions with the same documents, one is left."""
    rows = leaders.join(groups, "key").select("key", "n_shingles", "component", F.posexplode(F.arrays_zip("heads", "tails")).alias("tree", "s"))
    region = F.struct("tree", *(F.col(f"s.{c}") for c in prefix)).alias("region")
    parts = rows.select(region, "key", "n_shingles", "component").groupBy("region", "component")
    parts = parts.agg(F.count("*").alias("n"), F.sum("n_shingles").alias("m"), F.bit_xor(F.xxhash64("key")).alias("who"))
    found = parts.groupBy("region").agg(F.max(F.struct("m", "component")).alias("main"), F.sum("m").alias("all"), F.sum("n").alias("n"), F.bit_xor("who").alias("who"), F.count("*").alias("groups"))
    found = found.filter("groups > 1").groupBy("n", "all", "who").agg(F.min(F.struct("region", "main")).alias("r"))
    return found.select("r.region", F.col("r.main.component").alias("main"), F.col("r.main.m").alias("own"), (F.col("all") - F.col("r.main.m")).alias("others"))


def _members(leaders: DataFrame, groups: DataFrame, regions: DataFrame, prefix: list[str]) -> DataFrame:
    """(region, i, j, block, key, component): the documents of regions, dealt out to blocks that meet.

    A region that fits a task is one block. Else the blocks outside the largest group meet
    all blocks, and those inside it meet the others only.
    """
    rows = leaders.join(groups, "key").select("key", "component", F.posexplode(F.arrays_zip("heads", "tails")).alias("tree", "s"))
    rows = rows.select(F.struct("tree", *(F.col(f"s.{c}") for c in prefix)).alias("region"), "key", "component").join(regions, "region")
    blocks = lambda c: F.ceil(F.col(c) / BLOCK_SHINGLES)
    inside, small = F.col("component") == F.col("main"), F.col("own") + F.col("others") <= BLOCK_SHINGLES
    part = lambda c: F.pmod(F.xxhash64("key"), blocks(c))
    block = F.when(small, F.lit(0)).when(inside, blocks("others") + part("own")).otherwise(part("others")).cast("long")
    last = F.when(small, F.lit(0)).when(inside, blocks("others") - 1).otherwise(blocks("others") + blocks("own") - 1).cast("long")
    dealt = rows.select("region", "key", "component", block.alias("block"), F.explode(F.sequence(F.lit(0).cast("long"), last)).alias("partner"))
    return dealt.select("region", F.least("block", "partner").alias("i"), F.greatest("block", "partner").alias("j"), "block", "key", "component")


def _grouped(leaders: DataFrame, source: DataFrame) -> DataFrame:
    """(key, component) for one document of each distinct set."""
    groups = leaders.select("key", F.col("key").alias("component"))
    shallow = _mixed_regions(leaders, groups, ["heads"])
    wanted = stored(_members(leaders, groups, shallow, ["heads"]).select("key").distinct(), "wanted")
    sets = stored(source.join(broadcast_if_small(wanted), "key", "left_semi").mapInArrow(_sets, "key long, shingles binary").dropDuplicates(["key"]), "shingles")
    leaders = stored(leaders.join(wanted, "key", "left_semi").select("key", "n_shingles", "heads", "tails"), "signed")
    grouped = leaders.select("key", F.col("key").alias("component"))
    for prefix in (["heads", "tails"], ["heads"]):
        regions = stored(_mixed_regions(leaders, grouped, prefix), "regions")
        members = _members(leaders, grouped, regions, prefix).join(sets, "key")
        links = stored(members.groupBy("region", "i", "j").applyInArrow(_region_links, "a long, b long"), "links")
        joined = linked_components(links).select(F.col("node").alias("component"), F.col("component").alias("new"))
        grouped = stored(grouped.join(joined, "component", "left").select("key", F.coalesce("new", "component").alias("component")), "groups")
    return grouped


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: key, n_shingles, component_id and kept.

    Documents are linked when their sets of five-word shingles overlap by 75 % or more.
    component_id is the smallest key that links lead to, and kept marks that document.
    A text without words has no shingle and is linked with nothing. A row with a null
    key is linked with nothing, has a null component_id and is kept. Rows that repeat a
    key count as one document.
    """
    source = docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
    signed = stored(source.mapInArrow(_sign, _SIGNED), "signatures")
    # Documents with equal sets are one class, for which its smallest key stands.
    classes = stored(signed.filter("key is not null and print_a is not null").groupBy("print_a", "print_b").agg(F.min("key").alias("class")), "classes")
    leaders = signed.join(classes.select(F.col("class").alias("key")), "key", "left_semi").filter("print_a is not null")
    groups = _grouped(leaders.dropDuplicates(["key"]), source).withColumnRenamed("key", "class")
    rows = signed.select("key", "n_shingles", "print_a", "print_b").join(classes, ["print_a", "print_b"], "left")
    rows = rows.join(groups, "class", "left")
    component = F.when(F.col("key").isNotNull(), F.coalesce("component", "class", "key"))
    return rows.select(F.col("key").alias(key), "n_shingles", component.alias("component_id")).withColumn("kept", F.coalesce(F.col("component_id") == F.col(key), F.lit(True)))


def one_of_each(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents that near_duplicates keeps, with all their columns, each key once.

    Rows with a null key all stay.
    """
    found = stored(near_duplicates(docs, key, text).filter(F.col(key).isNotNull()), "near-duplicates")
    per_key = found.groupBy(F.col(key).alias("k")).agg(F.max("kept").alias("kept"), F.count("*").alias("times"))
    rows = docs.select(F.struct("*").alias("doc"), F.col(key).cast("long").alias("k"))
    # Whole documents are shuffled only where a list of keys is too long to send to every task.
    keys = lambda which: broadcast_if_small(stored(per_key.filter(which).select("k"), "keys"), KEYS_SENT)
    single = rows.join(keys("times > 1 or not kept"), "k", "left_anti")
    repeated = rows.join(keys("times > 1 and kept"), "k", "left_semi").dropDuplicates(["k"])
    return single.union(repeated).select("doc.*")
