"""Toxicity of texts, by comparing two Kneser-Ney models of words: toxic and ordinary ones.

Words are read letter by letter from their start. Each class has its own counts of which
letter follows which beginning. Rare beginnings are smoothed by counts that both classes
share: in how many different beginnings a letter follows the one or two before it. So an
insult is known by its stem, also in a form that no training text holds.

A word's evidence is the logarithm of how much likelier toxic texts hold it. Topics and
languages differ in small ways between the classes; only what exceeds a margin counts.
A text's evidence is the mean over its words, which is turned into a probability on
labelled texts that the counts leave out.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from refinery.llm.common import broadcast_if_small
from refinery.sources.tables import stored

#: Letters of a word's beginning that are modelled; the mark after a shorter word is one of them.
STEM = 6
END = "$"
#: What each class discounts from its counts, and how many shared counts each beginning gets.
DISCOUNT, STRENGTH = 1.5, 5.0
SHARED_DISCOUNT = 0.75
#: Evidence of a word up to here is put down to its topic or language.
MARGIN = 2.0
#: Up to so many beginnings with evidence are sent to every task; a larger table is joined
#: with the words of the texts instead.
MOST_STEMS = 1 << 20
#: One labelled text in so many isn't counted and serves to turn evidence into probabilities.
SET_APART = 5
#: Counts and known words held by a task at a time.
_HELD = 1 << 19
_WORD = re.compile(r"\w+")


def stems(text: str | None) -> list[str]:
    """The beginnings of a text's words, in order and with repeats."""
    return [(word + END)[:STEM] for word in _WORD.findall((text or "").lower())]


def _count_stems(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(toxic, text) -> (stem, toxic, plain), summed over much of the partition."""
    counts: tuple[Counter, Counter] = Counter(), Counter()

    def rows() -> pa.RecordBatch:
        found = list(counts[0].keys() | counts[1].keys())
        plain, toxic = ([own[stem] for stem in found] for own in counts)
        return pa.record_batch([pa.array(found, pa.string()), pa.array(toxic, pa.int64()), pa.array(plain, pa.int64())], names=["stem", "toxic", "plain"])

    for batch in batches:
        for toxic, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            counts[toxic].update(stems(text.as_py()))
            if len(counts[0]) + len(counts[1]) > _HELD:
                yield rows()
                counts = Counter(), Counter()
    yield rows()


@dataclass(frozen=True)
class ToxicityModel:
    """Evidence of beginnings, as last known one (`more`) and as the whole stem (`whole`),
    and the line from a text's mean evidence to the logit of its score. Evidence that is too
    large to be sent to tasks stays in `table`, with the same columns."""

    whole: dict[str, float]
    more: dict[str, float]
    slope: float = 1.0
    intercept: float = 0.0
    table: DataFrame | None = None

    def word_evidence(self, stem: str) -> float:
        for size in range(len(stem), 0, -1):
            if (value := (self.whole if size == len(stem) else self.more).get(stem[:size])) is not None:
                return max(value - MARGIN, 0.0)
        return 0.0


#: Added to a text's mean evidence, so that texts without any have a logarithm too.
_FLOOR = 0.001


def _evidence(model: ToxicityModel, text: Column) -> Column:
    """The logarithm of the texts' mean word evidence."""
    if model.table is not None:
        raise ValueError("this model's evidence is a table: use with_toxicity")

    class Known(dict):
        def __missing__(self, stem: str) -> float:
            if len(self) > _HELD:
                self.clear()
            self[stem] = model.word_evidence(stem)
            return self[stem]

    @F.pandas_udf("double")
    def evidence(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        known = Known()
        for texts in batches:
            found = map(stems, texts)  # one text's words at a time
            yield pd.Series([math.log(sum(map(known.__getitem__, f)) / max(len(f), 1) + _FLOOR) for f in found], dtype=float)

    return evidence(text)


def _stems_of_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(row, text) -> (row, stem, n), a few texts at a time."""
    for batch in batches:
        for at in range(0, batch.num_rows, 100):
            some = batch.slice(at, 100)
            found = [(row, stem, n) for row, text in zip(*(c.to_pylist() for c in some.columns)) for stem, n in Counter(stems(text)).items()]
            if found:
                rows, words, counts = zip(*found)
                yield pa.record_batch([pa.array(rows, pa.int64()), pa.array(words, pa.string()), pa.array(counts, pa.int64())], names=["row", "stem", "n"])


def _with_evidence(docs: DataFrame, model: ToxicityModel, text: str, name: str) -> DataFrame:
    """The rows with the logarithm of their text's mean word evidence as a further column."""
    if model.table is None:
        return docs.withColumn(name, _evidence(model, F.col(text)))
    rows = stored(docs.select(F.struct("*").alias("doc"), F.monotonically_increasing_id().alias("row")), "texts")
    words = stored(rows.select("row", f"doc.{text}").mapInArrow(_stems_of_rows, "row long, stem string, n long"), "words")
    parts = words.select("stem").distinct().select("stem", F.explode(F.sequence(F.lit(1), F.length("stem"))).alias("size"))
    parts = parts.withColumn("start", F.substring("stem", F.lit(1), F.col("size"))).join(model.table, "start")
    value = F.when(F.col("size") == F.length("stem"), F.col("whole")).otherwise(F.col("more"))
    worth = parts.groupBy("stem").agg((F.max_by(value, "size") - MARGIN).alias("worth")).filter("worth > 0")
    sums = words.join(worth, "stem", "left").groupBy("row").agg((F.sum(F.col("n") * F.coalesce("worth", F.lit(0.0))) / F.sum("n")).alias("mean"))
    return rows.join(sums, "row", "left").select("doc.*", F.log(F.coalesce("mean", F.lit(0.0)) + _FLOOR).alias(name))


def _beginnings(counts: DataFrame) -> DataFrame:
    """Stem counts -> counts of all beginnings, with the beginning one letter shorter."""
    sizes = F.explode(F.sequence(F.lit(1), F.length("stem"))).alias("size")
    each = counts.select("stem", "toxic", "plain", sizes).select(F.substring("stem", F.lit(1), F.col("size")).alias("start"), "toxic", "plain")
    sums = each.groupBy("start").agg(F.sum("toxic").alias("toxic"), F.sum("plain").alias("plain"))
    return sums.withColumns({"before": F.expr("left(start, length(start) - 1)"), "ending": F.expr("right(start, 3)")})


def _shared(starts: DataFrame) -> DataFrame:
    """(ending, shared): Kneser-Ney probability of a letter after the two before it, from how
    many beginnings of either class hold them."""
    found = starts.groupBy("ending").agg(F.count("*").alias("n")).withColumns({"after": F.expr("left(ending, length(ending) - 1)"), "letter": F.expr("right(ending, 1)")})
    after = found.groupBy("after").agg(F.sum("n").alias("total"), F.count("*").alias("kinds"))
    letters = found.groupBy("letter").agg(F.sum("n").alias("letter_n"))
    own = F.greatest(F.col("n") - SHARED_DISCOUNT, F.lit(0.0))
    spared = SHARED_DISCOUNT * F.col("kinds") * F.col("letter_n") / F.lit(max(starts.count(), 1))
    return found.join(after, "after").join(letters, "letter").select("ending", ((own + spared) / F.col("total")).alias("shared"))


def _stem_evidence(counts: DataFrame) -> DataFrame:
    """(start, toxic, whole, more) for each beginning that has evidence above the margin, and
    those one letter longer, so that the longest one known is always found."""
    starts = stored(_beginnings(counts), "beginnings")
    spared = lambda c: F.sum(F.least(F.col(c), F.lit(DISCOUNT))).alias(f"{c}_spared")
    contexts = starts.groupBy("before").agg(F.sum("toxic").alias("toxic_n"), F.sum("plain").alias("plain_n"), spared("toxic"), spared("plain"))
    left = lambda c: (STRENGTH + F.col(f"{c}_spared")) / (STRENGTH + F.col(f"{c}_n"))
    chance = lambda c: F.greatest(F.col(c) - DISCOUNT, F.lit(0.0)) / (STRENGTH + F.col(f"{c}_n")) + left(c) * F.col("shared")
    steps = starts.join(contexts, "before").join(_shared(starts), "ending").select("start", F.log(chance("toxic") / chance("plain")).alias("step"))
    parts = starts.select(F.col("start").alias("longer"), F.explode(F.sequence(F.lit(1), F.length("start"))).alias("size"))
    parts = parts.select("longer", F.substring("longer", F.lit(1), F.col("size")).alias("start"))
    whole = parts.join(steps, "start").groupBy(F.col("longer").alias("start")).agg(F.sum("step").alias("whole"))
    unseen = contexts.select(F.col("before").alias("start"), F.log(left("toxic") / left("plain")).alias("unseen"))
    found = starts.select("start", "before", "toxic").join(whole, "start").join(unseen, "start", "left")
    found = stored(found.withColumn("more", F.col("whole") + F.coalesce("unseen", F.lit(0.0))), "evidence")
    strong = found.filter(F.greatest("whole", "more") > MARGIN)
    longer = found.join(strong.select(F.col("start").alias("before")), "before", "left_semi")
    return strong.select("start", "toxic", "whole", "more").union(longer.select("start", "toxic", "whole", "more")).distinct()


def _logistic_line(x: np.ndarray, n: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """Slope and intercept of the logit of a label's probability, given n texts at each x."""
    line, design = np.zeros(2), np.stack([x, np.ones(len(x))], axis=1)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ line, -30, 30)))
        slope = design.T @ (toxic - n * p) - 0.01 * line
        line = line + np.linalg.solve(design.T @ (design * (n * p * (1 - p))[:, None]) + 0.01 * np.eye(2), slope)
    return float(line[0]), float(line[1])


def fit_toxicity(docs: DataFrame, labels: DataFrame, label: str = "toxic", key: str = "doc_id", text: str = "text") -> ToxicityModel:
    """Learns from all documents with a label of 0 or 1. Labels without a document, and
    documents without a label, take no part. Without a toxic one, every text is ordinary.
    """
    known = labels.select(F.col(key).alias("key"), F.col(label).cast("int").alias("toxic")).filter(F.col("toxic").isin(0, 1) & F.col("key").isNotNull())
    texts = docs.select(F.col(key).alias("key"), F.col(text).alias("text")).join(broadcast_if_small(known), "key")
    apart = F.pmod(F.xxhash64("key"), F.lit(SET_APART)) == 0
    counts = texts.filter(~apart).select("toxic", "text").mapInArrow(_count_stems, "stem string, toxic long, plain long")
    found = _stem_evidence(counts.groupBy("stem").agg(F.sum("toxic").alias("toxic"), F.sum("plain").alias("plain")))
    found = stored(found.select("start", "whole", "more"), "known-beginnings")
    if found.count() > MOST_STEMS:
        model = ToxicityModel({}, {}, table=found)
    else:
        rows = found.toPandas()
        model = ToxicityModel(dict(zip(rows["start"], rows["whole"])), dict(zip(rows["start"], rows["more"])))
    measured = _with_evidence(texts.filter(apart).select("toxic", "text"), model, "text", "x").select("toxic", F.round("x", 2).alias("x"))
    bins = measured.groupBy("x").agg(F.count("*").alias("n"), F.sum("toxic").alias("toxic")).orderBy("x").toPandas()
    slope, intercept = _logistic_line(*(bins[c].to_numpy(dtype=float) for c in ("x", "n", "toxic")))
    if not bins["toxic"].sum():
        slope, intercept = 1.0, 3.0  # evidence of 0.05 a word is even odds
    return replace(model, slope=slope, intercept=intercept)


def _probability(evidence: Column, model: ToxicityModel) -> Column:
    return 1 / (1 + F.exp(-(model.slope * evidence + model.intercept)))


def toxicity_of(text: Column, model: ToxicityModel) -> Column:
    """The probability, from 0 to 1, that a text is toxic. Null counts as empty. For models
    whose evidence can be sent to tasks; with_toxicity takes any."""
    return _probability(_evidence(model, text), model)


def with_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text", name: str = "toxicity") -> DataFrame:
    """The rows with the probability that their text is toxic as a further column."""
    return _with_evidence(docs, model, text, name).withColumn(name, _probability(F.col(name), model))
