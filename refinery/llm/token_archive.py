"""Token files compressed by a grammar of repeated id pairs, with random access.

Documents are written in key order as blocks of token ids. In each block, pairs of ids
that occur often are replaced by new symbols, again and again, until that saves little.
A block stores the rules, how many ids each new symbol stands for, and the shortened
sequence. Running sums of those lengths find any position in the block, so a stretch of
ids is read by expanding only the symbols that cover it.
"""

from __future__ import annotations

import re
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, islice

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from refinery.llm.common import byte_characters

#: A block is closed once it holds so many ids; a longer document gets a longer block.
BLOCK_IDS = 1 << 17
#: A pair is replaced when it occurs at least so often in a block.
LEAST_COUNT = 8
#: Replacing stops when a turn shortens the block by less than this share.
LEAST_GAIN = 0.05

#: One row per block. Blocks of a part follow each other; `before` counts the ids in the
#: part's earlier blocks, `ends` is where each document ends in the block, and `base` is
#: the first symbol that stands for a pair.
BLOCKS = "part int, before long, size long, keys array<long>, ends array<long>, base long, rules binary, lengths binary, symbols binary"

_BUCKETS = 17


def compress(ids: np.ndarray) -> tuple[int, np.ndarray, np.ndarray, np.ndarray]:
    """Ids -> (base, rules, lengths, symbols): symbol base + i stands for the pair rules[i], which expands to lengths[i] ids."""
    symbols = ids.astype(np.uint32)
    base = int(symbols.max(initial=0)) + 1
    rules, lengths = np.zeros((0, 2), dtype=np.uint32), np.ones(base, dtype=np.uint32)
    owner = np.zeros(1 << _BUCKETS, dtype=np.uint32)
    while len(symbols) > 1:
        # Count pairs in hash buckets. In each frequent bucket, the last pair that fell into it may be replaced.
        bucket = (symbols[:-1] * np.uint32(2654435761) ^ symbols[1:] * np.uint32(2246822519)) >> np.uint32(32 - _BUCKETS)
        count = np.bincount(bucket, minlength=1 << _BUCKETS).astype(np.uint32)[bucket]
        at = np.flatnonzero(count >= LEAST_COUNT)
        owner[bucket[at]] = at
        first = owner[bucket[at]]
        at = at[(symbols[at] == symbols[first]) & (symbols[at + 1] == symbols[first + 1])]
        # Of overlapping pairs, the more frequent one is replaced; in a run of one symbol, every other one.
        rank = np.zeros(len(symbols) + 1, dtype=np.int64)
        rank[at + 1] = (count[at].astype(np.int64) << _BUCKETS | bucket[at]) << 1 | (at & 1)
        at = at[(rank[at + 1] > rank[at]) & (rank[at + 1] > rank[at + 2])]
        many = np.bincount(bucket[at], minlength=1 << _BUCKETS)
        at = at[many[bucket[at]] >= LEAST_COUNT // 2]
        used, number = np.unique(bucket[at], return_inverse=True)
        if len(at) - 2 * len(used) < LEAST_GAIN * len(symbols):
            break
        new = np.stack([symbols[owner[used]], symbols[owner[used] + 1]], axis=1)
        number = (number + base + len(rules)).astype(np.uint32)
        rules, lengths = np.concatenate([rules, new]), np.concatenate([lengths, lengths[new].sum(axis=1, dtype=np.uint32)])
        keep = np.ones(len(symbols), dtype=bool)
        keep[at + 1] = False
        symbols[at] = number
        symbols = symbols[keep]
    return base, rules, lengths[base:], symbols


def expand(base: int, rules: np.ndarray, symbols: np.ndarray) -> np.ndarray:
    """The ids that a sequence of symbols stands for."""
    while len(pairs := np.flatnonzero(symbols >= base)):
        width = np.ones(len(symbols), dtype=np.int64)
        width[pairs] = 2
        start = np.cumsum(width)[pairs] - 2
        found = rules[symbols[pairs] - base]
        symbols = np.repeat(symbols, width)
        symbols[start], symbols[start + 1] = found[:, 0], found[:, 1]
    return symbols


def read_ids(base: int, rules: np.ndarray, lengths: np.ndarray, symbols: np.ndarray, start: int, stop: int) -> np.ndarray:
    """Ids `start` to `stop` of a block, from the symbols that cover them only."""
    width = np.ones(len(symbols), dtype=np.int64)
    long = symbols >= base
    width[long] = lengths[symbols[long] - base]
    ends = np.cumsum(width)
    i, j = np.searchsorted(ends, start, side="right"), np.searchsorted(ends, stop, side="left") + 1
    skipped = start - (ends[i - 1] if i else 0)
    return expand(base, rules, symbols[i:j])[skipped : skipped + max(0, stop - start)]


#: Stretches of text that a byte-level tokenizer treats alike wherever they stand: letters
#: or other visible ASCII characters with a space before them, or a single line feed. What
#: fits neither runs on to the next space that follows a visible character.
_L, _O = r"A-Za-z\u00C0-\u00D6\u00D8-\u00F6\u00F8-\u024F", r"!-&(-@\[-`{-~"
_STRETCH = re.compile(rf" ?[{_L}]++(?=[{_O}' \n]|$)| ?[{_O}]++(?=[{_L} \n]|$)|\n(?=[{_L}{_O}])|[\s\S]*?[!-~{_L}](?=[ \n]|$)|[\s\S]+")
_LETTERS = re.compile(rf" ?[{_L}]+")


class BatchEncoder:
    """Encodes many texts at once with a byte-level tokenizer, each distinct stretch once."""

    #: So many stretches are remembered between batches, about 100 MB.
    KNOWN = 1 << 19

    def __init__(self, tokenizer: bytes):
        self.lib = Tokenizer.from_str(tokenizer.decode())
        self.added = [t.content for t in self.lib.get_added_tokens_decoder().values()]
        self.known: dict[str, bytes] = {}
        self.written = byte_characters()

    def _ids(self, text: str) -> bytes:
        if _LETTERS.fullmatch(text):
            written = text.replace(" ", self.written[32]) if text.isascii() else "".join([self.written[b] for b in text.encode()])
            found = [t.id for t in self.lib.model.tokenize(written)]
        else:
            found = self.lib.encode(text, add_special_tokens=False).ids
        return array("I", found).tobytes()

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """The ids of each text; null and empty texts have none."""
        parts = [[] if not t else [t] if any(a in t for a in self.added) else _STRETCH.findall(t) for t in texts]
        each = pa.array(chain.from_iterable(parts), pa.string()).dictionary_encode()
        distinct = each.dictionary.to_pylist()
        known = self.known
        found = [known.get(w) or known.setdefault(w, self._ids(w)) for w in distinct]
        if len(known) > self.KNOWN:
            self.known = dict(islice(known.items(), len(known) - self.KNOWN * 3 // 4, None))
        ends = np.cumsum([0, *map(len, found)], dtype=np.int64) // 4
        which = each.indices.to_numpy()
        ids = pa.LargeListArray.from_arrays(ends, np.frombuffer(b"".join(found), dtype=np.uint32)).take(each.indices).flatten().to_numpy()
        size = np.concatenate([[0], np.cumsum(np.diff(ends)[which])])
        return np.split(ids, size[np.cumsum([len(p) for p in parts])[:-1]])


@lru_cache(2)
def _encoder(tokenizer: bytes) -> BatchEncoder:
    return BatchEncoder(tokenizer)


def write_tokens(docs: DataFrame, path: str, tokenizer: bytes, end_id: int, key: str = "doc_id", text: str = "text") -> None:
    """Writes every whole text's ids, each followed by `end_id`, in ascending key order.

    Null keys come first, and null texts count as empty. Rows with equal keys are all
    written, ordered by their texts.
    """

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, before, keys, held, size = TaskContext.get().partitionId(), 0, [], [], 0

        def block() -> pa.RecordBatch:
            base, rules, lengths, symbols = compress(np.concatenate(held))
            ends = np.cumsum([len(x) for x in held])
            values = (part, before, size, keys, ends, base, rules.tobytes(), lengths.tobytes(), symbols.tobytes())
            return pa.record_batch([pa.array([v], f.type) for v, f in zip(values, schema)], schema=schema)

        for batch in batches:
            for start in range(0, batch.num_rows, 2048):
                rows = batch.slice(start, 2048)
                for k, ids in zip(rows.column(0).to_pylist(), _encoder(tokenizer).encode(rows.column(1).to_pylist())):
                    keys.append(k)
                    held.append(np.append(ids, np.uint32(end_id)))
                    size += len(held[-1])
                    if size >= BLOCK_IDS:
                        yield block()
                        before, keys, held, size = before + size, [], [], 0
        if keys:
            yield block()

    big = pa.list_(pa.int64())
    schema = pa.schema([("part", pa.int32()), ("before", pa.int64()), ("size", pa.int64()), ("keys", big), ("ends", big), ("base", pa.int64()), ("rules", pa.binary()), ("lengths", pa.binary()), ("symbols", pa.binary())])
    rows = docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
    rows.repartitionByRange("key").sortWithinPartitions("key", "text").mapInArrow(blocks, BLOCKS).write.parquet(path)


def _block_parts(row: dict) -> tuple[int, np.ndarray, np.ndarray, np.ndarray]:
    rules, lengths, symbols = (np.frombuffer(row[c], dtype=np.uint32) for c in ("rules", "lengths", "symbols"))
    return row["base"], rules.reshape(-1, 2), lengths, symbols


def _part_starts(blocks: DataFrame) -> DataFrame:
    """(part, part_start): how many ids lie before each part, one row per written file."""
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = blocks.groupBy("part").agg(F.sum("size").alias("part_size"))
    return parts.select("part", F.coalesce(F.sum("part_size").over(earlier), F.lit(0)).alias("part_start"))


def read_stretches(spark: SparkSession, path: str, stretches: DataFrame) -> DataFrame:
    """The ids from `start` up to, but not including, `stop` among all ids of the token files.

    Returns start, stop, at and ids: a row for each block that holds a part of the stretch,
    which begins at position `at`. Only the symbols that cover it are expanded. token_index
    tells where each document lies. Positions outside the files, and stretches that are
    empty or have a null bound, give no row; repeated stretches count once.
    """
    blocks = spark.read.schema(BLOCKS).parquet(path)
    placed = blocks.join(F.broadcast(_part_starts(blocks)), "part").select("part", "before", (F.col("part_start") + F.col("before")).alias("first"), "size")
    # Blocks and stretches meet in cells of equal width; a pair counts in the cell where its overlap begins.
    cell = lambda c: F.floor(c / BLOCK_IDS)
    cells = lambda first, last: F.explode(F.sequence(cell(first), cell(last))).alias("cell")
    held = placed.select("*", cells(F.col("first"), F.col("first") + F.col("size") - 1))
    asked = stretches.select(F.col("start").cast("long"), F.col("stop").cast("long")).distinct()
    total = F.lit(blocks.agg(F.sum("size")).first()[0] or 0)
    asked = asked.filter("start < stop").withColumn("from", F.greatest("start", F.lit(0))).filter(F.col("from") < F.least("stop", total))
    asked = asked.select("from", "start", "stop", cells(F.col("from"), F.least("stop", total) - 1))
    met = asked.join(held, "cell").filter((F.col("from") < F.col("first") + F.col("size")) & (F.col("stop") > F.col("first")))
    met = met.filter(F.col("cell") == cell(F.greatest("from", "first")))
    met = met.select("part", "before", "start", "stop", "first", F.greatest("from", "first").alias("at"), F.least(F.col("stop"), F.col("first") + F.col("size")).alias("end"))

    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                ids = read_ids(*_block_parts(row), row["at"] - row["first"], row["end"] - row["first"])
                yield pa.record_batch([pa.array([v], kind) for v, kind in ((row["start"], pa.int64()), (row["stop"], pa.int64()), (row["at"], pa.int64()), (ids.astype(np.int64), pa.list_(pa.int64())))], names=["start", "stop", "at", "ids"])

    found = met.join(blocks.select("part", "before", "base", "rules", "lengths", "symbols"), ["part", "before"])
    return found.mapInArrow(parts, "start long, stop long, at long, ids array<long>")


def token_index(spark: SparkSession, path: str) -> DataFrame:
    """Reads token files back: one row per document with its key, its start among all ids,
    its number of ids, and the checksum of those ids as little-endian 32-bit numbers."""
    blocks = spark.read.schema(BLOCKS).parquet(path)
    parts = _part_starts(blocks)

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                base, rules, _, symbols = _block_parts(row)
                ids = expand(base, rules, symbols).astype("<u4")
                ends = np.array(row["ends"], dtype=np.int64)
                starts = np.concatenate([[0], ends[:-1]])
                sums = [zlib.crc32(ids[a:b]) for a, b in zip(starts, ends)]
                place = starts + row["before"] + row["part_start"]
                yield pa.record_batch({"key": pa.array(row["keys"], pa.int64()), "start": place, "n_tokens": ends - starts, "ids_crc32": pa.array(sums, pa.int64())})

    return blocks.join(F.broadcast(parts), "part").mapInArrow(documents, "key long, start long, n_tokens long, ids_crc32 long")
