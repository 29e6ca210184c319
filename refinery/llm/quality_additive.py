"""Quality classifier: an additive model of text features with pairwise interactions.

Each feature is cut into bins and gets a lookup table of contributions. The tables are
learned by boosting shallow trees on one feature after the other, in cycles; the pairs
of features that explain most of what is left then get small two-way tables in the same
way. Scoring a text only adds up table entries, and each entry can be read and checked.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Most labelled rows that are brought to the driver to fit the model.
TRAINING_ROWS = 20_000

FEATURES = (
    "log_words", "word_length", "upper_share", "digit_share", "mark_share", "symbol_share", "exclamation_share",
    "space_share", "distinct_words", "distinct_triples", "distinct_lines", "words_per_line",
)
_MARKS = [ord(c) for c in ".,;:?'\"()-"]


def text_features(text: str | None) -> list[float]:
    """The features of one whole text, in the order of FEATURES; null counts as empty."""
    text = text or ""
    n = np.bincount(np.frombuffer(text.encode("utf-8", "replace"), dtype=np.uint8), minlength=256)
    size, words, lines = max(1, len(text)), text.split(), [x for x in text.split("\n") if x]
    letters, marks, exclamations = n[65:91].sum() + n[97:123].sum(), n[_MARKS].sum(), n[33]
    symbols = n[33:127].sum() - letters - n[48:58].sum() - marks - exclamations
    count = max(1, len(words))
    return [
        np.log1p(len(words)), len(text) / count, n[65:91].sum() / max(1, letters), n[48:58].sum() / size, marks / size, symbols / size, exclamations / size,
        (n[32] + n[9:14].sum()) / size, len(set(words)) / count, (len(set(zip(words, words[1:], words[2:]))) + 2) / count if count > 2 else 1.0,
        len(set(lines)) / max(1, len(lines)), np.log1p(count / max(1, len(lines))),
    ]


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _stump(g: np.ndarray, h: np.ndarray) -> np.ndarray:
    """The best tree of up to three leaves over ordered bins with gradient and curvature sums g and h."""

    def cut(lo: int, hi: int) -> tuple[float, int]:
        gl, hl = np.cumsum(g[lo:hi])[:-1], np.cumsum(h[lo:hi])[:-1]
        if not len(gl):
            return 0.0, lo
        gt, ht = g[lo:hi].sum(), h[lo:hi].sum()
        gain = gl**2 / (hl + 1) + (gt - gl) ** 2 / (ht - hl + 1) - gt**2 / (ht + 1)
        k = int(np.argmax(gain))
        return float(gain[k]), lo + k + 1

    _, first = cut(0, len(g))
    second = max(cut(0, first), cut(first, len(g)))[1]
    edges = sorted({0, first, second, len(g)})
    out = np.zeros(len(g))
    for lo, hi in zip(edges, edges[1:]):
        out[lo:hi] = g[lo:hi].sum() / (h[lo:hi].sum() + 1)
    return out


def _quadrants(g: np.ndarray, h: np.ndarray) -> tuple[float, np.ndarray]:
    """The best tree that cuts a two-way table once along either side, and its gain."""
    best, out = 0.0, np.zeros(g.shape)
    for i in range(1, g.shape[0]):
        for j in range(1, g.shape[1]):
            parts = [(s, t) for s in (slice(0, i), slice(i, None)) for t in (slice(0, j), slice(j, None))]
            sums = [(g[p].sum(), h[p].sum()) for p in parts]
            if (gain := sum(a * a / (b + 1) for a, b in sums)) > best:
                best, out = gain, np.zeros(g.shape)
                for p, (a, b) in zip(parts, sums):
                    out[p] = a / (b + 1)
    return best, out


@dataclass
class AdditiveModel:
    """Bin edges per feature, contributions per bin, and two-way tables per pair of features."""

    intercept: float
    edges: list[np.ndarray]
    tables: list[np.ndarray]
    pairs: dict[tuple[int, int], np.ndarray] = field(default_factory=dict)

    def bins(self, x: np.ndarray) -> list[np.ndarray]:
        return [np.searchsorted(e, x[:, j], side="right") for j, e in enumerate(self.edges)]

    def coarse(self, bins: list[np.ndarray], j: int) -> np.ndarray:
        """The feature's bins merged into at most six, for two-way tables."""
        return bins[j] * 6 // len(self.tables[j])

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for rows of features."""
        b = self.bins(x)
        total = self.intercept + sum(t[k] for t, k in zip(self.tables, b))
        for (i, j), t in self.pairs.items():
            total = total + t[self.coarse(b, i), self.coarse(b, j)]
        return _logistic(total)


def fit_additive(x: np.ndarray, y: np.ndarray, bins: int = 32, cycles: int = 120, pairs: int = 5, rate: float = 0.2) -> AdditiveModel:
    """Boosts one lookup table per feature, then two-way tables for the best pairs."""
    mean = (y.sum() + 0.5) / (len(y) + 1)
    edges = [np.unique(np.quantile(x[:, j], np.linspace(0, 1, bins + 1)[1:-1])) if len(x) else np.zeros(0) for j in range(x.shape[1])]
    model = AdditiveModel(float(np.log(mean / (1 - mean))), edges, [np.zeros(len(e) + 1) for e in edges])
    if not len(x) or y.min() == y.max():
        return model
    b, total = model.bins(x), np.full(len(y), model.intercept)
    for _ in range(cycles):
        for t, k in zip(model.tables, b):
            p = _logistic(total)
            step = rate * _stump(np.bincount(k, y - p, len(t)), np.bincount(k, p * (1 - p), len(t)))
            t += step
            total += step[k]

    def table(i: int, j: int) -> tuple[np.ndarray, float, np.ndarray]:
        cell, p = model.coarse(b, i) * 6 + model.coarse(b, j), _logistic(total)
        return cell, *_quadrants(np.bincount(cell, y - p, 36).reshape(6, 6), np.bincount(cell, p * (1 - p), 36).reshape(6, 6))

    gains = {(i, j): table(i, j)[1] for i, j in combinations(range(x.shape[1]), 2)}
    model.pairs = {ij: np.zeros((6, 6)) for ij in sorted(gains, key=gains.get, reverse=True)[:pairs]}
    for _ in range(cycles // 4):
        for (i, j), t in model.pairs.items():
            cell, _, step = table(i, j)
            t += rate * step
            total += rate * step.ravel()[cell]
    return model


def fit_quality(docs: DataFrame, labels: DataFrame, label: str = "quality", key: str = "doc_id", text: str = "text", rows: int = TRAINING_ROWS) -> AdditiveModel:
    """Fits the model to labels of 0 or 1, on at most `rows` of them, picked by a hash of the key.

    Labels without a document, and documents without a label, take no part.
    """
    usable = labels.select(F.col(key).alias("key"), F.col(label).alias("label")).filter(F.col("label").isin(0, 1) & F.col("key").isNotNull())
    sample = usable.distinct().orderBy(F.xxhash64("key"), "key", "label").limit(rows)
    features = F.pandas_udf(lambda texts: pd.Series([text_features(t) for t in texts]), "array<double>")
    found = docs.select(F.col(key).alias("key"), F.col(text).alias("text")).join(F.broadcast(sample), "key")
    data = found.select("key", "label", features("text").alias("x")).toPandas().sort_values(["key", "label"])
    x = np.array(data["x"].tolist(), dtype=float).reshape(-1, len(FEATURES))
    return fit_additive(x, data["label"].to_numpy(dtype=float))


def quality_of(text: Column, model: AdditiveModel) -> Column:
    """The probability, from 0 to 1, that a text has label 1; null counts as empty."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(model.score(np.array([text_features(t) for t in texts]).reshape(-1, len(FEATURES))))

    return score(text)
