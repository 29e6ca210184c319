"""Ranked lexical search: the best documents for each query item, by dense matrix products.

Every item is matched with every document. Documents are first reduced to how often
they hold the items' terms. Each task then lays a few hundred of them out as a dense
tile (documents x terms), multiplies it with the items' term weights, and keeps each
item's best documents so far. Weights and impacts are whole numbers and every product
is kept below 2^53, so the sums are exact and equal scores are really equal.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from refinery.sources.tables import stored

#: Items are searched in turns that hold about so many bytes of item text.
TURN_BYTES = 1 << 18
#: A table of item weights has at most so many cells, if it holds more than one item.
TABLE_CELLS = 1 << 22
#: Documents in a tile.
TILE_ROWS = 512
#: No document reaches this impact with one term.
IMPACT = 10**6
#: Terms are runs of ASCII letters, digits and all characters beyond ASCII; only A-Z change their case.
_FOLDED = bytes(b if b > 127 else ord(chr(b).lower()) if chr(b).isalnum() else 32 for b in range(256))


def terms(text: bytes | None) -> list[bytes]:
    """The terms of a UTF-8 text, in order and with repeats."""
    return (text or b"").translate(_FOLDED).split()


def _counted(vocabulary: dict[bytes, int]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """(key, text) -> key, number of terms, and which terms of the vocabulary the text holds how often."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, held, times = [], [], []
            for text in batch.column(1):
                words = terms(text.as_py())
                found = Counter(map(vocabulary.get, words))
                found.pop(None, None)
                sizes.append(len(words))
                held.append(list(found))
                times.append(list(found.values()))
            lists = pa.list_(pa.int32())
            yield pa.record_batch([batch.column(0), pa.array(sizes, pa.int64()), pa.array(held, lists), pa.array(times, lists)], names=["key", "n", "terms", "times"])

    return count


@dataclass(frozen=True)
class WeightTable:
    """Some items, the vocabulary numbers of their terms in ascending order, and weights (terms x items)."""

    items: np.ndarray
    terms: np.ndarray
    weights: np.ndarray


def weight_tables(items: list[np.ndarray], weight: np.ndarray) -> list[WeightTable]:
    """Tables for items given as arrays of distinct terms, each table of bounded size."""
    groups: list[list[int]] = []
    width = 0
    for i, own in enumerate(items):
        width += len(own)
        if not groups or (len(groups[-1]) + 1) * width > TABLE_CELLS:
            groups.append([])
            width = len(own)
        groups[-1].append(i)
    tables = []
    for group in groups:
        held = np.unique(np.concatenate([items[i] for i in group]))
        weights = np.zeros((len(held), len(group)))
        for column, i in enumerate(group):
            weights[np.searchsorted(held, items[i]), column] = weight[items[i]]
        tables.append(WeightTable(np.array(group), held, weights))
    return tables


def _best(item: np.ndarray, key: np.ndarray, score: np.ndarray, most: int) -> tuple[np.ndarray, ...]:
    """The `most` highest scores of each item, equal scores by ascending key."""
    order = np.lexsort((key, -score, item))
    item, key, score = item[order], key[order], score[order]
    near = np.arange(len(item)) - np.searchsorted(item, item) < most
    return item[near], key[near], score[near]


def _scored(tables: list[WeightTable], n_docs: int, n_terms: int, n_items: int, most: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Counted documents -> (item, key, score): the partition's best documents for each item."""

    def products(tile: np.ndarray, weights: np.ndarray) -> np.ndarray:
        block = max(1, 2**53 // (IMPACT * int(weights.max(initial=1))) - 1)
        parts = (tile[:, at : at + block] @ weights[at : at + block] for at in range(0, len(weights), block))
        return sum((part.astype(np.int64) for part in parts), np.zeros((len(tile), weights.shape[1]), dtype=np.int64))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = tuple(np.zeros(0, dtype=np.int64) for _ in range(3))
        least = np.ones(n_items, dtype=np.int64)  # what a document must reach to be among the best so far
        for batch in batches:
            for at in range(0, batch.num_rows, TILE_ROWS):
                key, n, held, times = batch.slice(at, TILE_ROWS).columns
                key, row = key.to_numpy(), np.repeat(np.arange(len(key)), pc.list_value_length(held).to_numpy())
                term, tf = held.flatten().to_numpy(), times.flatten().to_numpy().astype(np.int64)
                length = 50 + 50 * n.to_numpy() * n_docs // n_terms
                impact = 1_000_000_000 * tf // (1000 * tf + 20 * length[row])
                for table in tables:
                    place = np.minimum(np.searchsorted(table.terms, term), len(table.terms) - 1)
                    known = table.terms[place] == term
                    tile = np.zeros((len(key), len(table.terms)))
                    tile[row[known], place[known]] = impact[known]
                    total = products(tile, table.weights)
                    doc, item = np.nonzero(total >= least[table.items])
                    found = table.items[item], key[doc], total[doc, item]
                    best = _best(*map(np.concatenate, zip(best, found)), most)
                ends = np.searchsorted(best[0], np.arange(n_items), side="right")
                full = np.bincount(best[0], minlength=n_items) == most
                least[full] = best[2][ends[full] - 1]
        yield pa.record_batch(list(best), names=["item", "key", "score"])

    return score


def _search(docs: DataFrame, items: DataFrame, most: int) -> DataFrame:
    """best_documents for few enough items to be held by every task."""
    ids: dict[object, set[bytes]] = {}
    for row in items.collect():
        ids.setdefault(row.item, set()).update(terms(row.text))
    ids = {i: held for i, held in ids.items() if held}
    vocabulary = {term: i for i, term in enumerate(sorted(set().union(*ids.values())))}
    counted = stored(docs.mapInArrow(_counted(vocabulary), "key long, n long, terms array<int>, times array<int>"), "term-counts")
    n_docs, n_terms = counted.filter("n > 0").agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    df = np.zeros(len(vocabulary))
    for row in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        df[row.term] = row["count"]
    weight = np.floor(1000 * np.log((2 * n_docs + 2) / (2 * df + 1)))
    tables = weight_tables([np.array(sorted(map(vocabulary.get, held))) for held in ids.values()], weight)
    found = counted.filter("size(terms) > 0").mapInArrow(_scored(tables, n_docs, n_terms, len(ids), most), "item long, key long, score long")
    names = items.sparkSession.createDataFrame(list(enumerate(ids)), f"item long, item_id {items.schema['item'].dataType.simpleString()}")
    return found.join(F.broadcast(names), "item").select("item_id", "key", "score")


def best_documents(docs: DataFrame, items: DataFrame, key: str = "doc_id", item: str = "item_id", text: str = "text", most: int = 50) -> DataFrame:
    """(item, rank, key, score): each item's `most` highest-scoring documents with a score above 0.

    A score grows with how often a document holds the item's terms, with how rare they
    are, and falls with the document's length. Ranks count from 1, the highest score
    first, equal ones by ascending key. Null texts have no terms, and an item without
    terms has no result. Rows that repeat an item's id are one item with the terms of
    all of them; rows with a null id or key take no part. Every document row counts.
    """
    docs = docs.select(F.col(key).cast("long").alias("key"), F.col(text).cast("binary").alias("text")).filter("key is not null")
    items = items.select(F.col(item).alias("item"), F.col(text).cast("binary").alias("text")).filter("item is not null")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    turns = size // TURN_BYTES + 1
    found = None
    for turn in range(turns):
        part = _search(docs, items.filter(F.pmod(F.xxhash64("item"), F.lit(turns)) == turn), most)
        found = part if found is None else found.union(part)
    rank = F.row_number().over(Window.partitionBy("item_id").orderBy(F.desc("score"), "key"))
    ranked = found.withColumn("rank", rank).filter(F.col("rank") <= most)
    return ranked.select(F.col("item_id").alias(item), "rank", F.col("key").alias(key), "score")
