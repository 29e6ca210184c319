"""Language identification by inferring each document's mixture of languages.

Training counts letter n-grams per language over every labelled document. A text is
then seen as drawn from a mixture of those n-gram distributions. Expectation
maximisation estimates the mixture's proportions, and a penalised likelihood decides
how many languages the text really holds, so that borrowed words don't add one.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNDETERMINED = "und"
BUCKET_BITS = 15
EM_STEPS = 12
#: What each further language must gain, in units of log(number of n-grams). Neighbouring
#: n-grams overlap, so the gain is larger than for independent draws.
PENALTY = 8.0

_LETTER = re.compile(r"[^\W\d_]")
_BLANK = np.uint32(0x20202020)
#: Bytes as n-grams see them: ASCII characters other than lower-case letters are blanks.
_FOLDED = np.array([b if b >= 128 or 97 <= b <= 122 else 32 for b in range(256)], dtype=np.uint32)


@dataclass(frozen=True)
class LanguageModel:
    """Learned languages in code-point order, and n-gram probabilities (bucket x language)."""

    languages: tuple[str, ...]
    probability: np.ndarray


def gram_buckets(text: str) -> np.ndarray:
    """Hash buckets of the text's four-byte n-grams that hold at least one letter."""
    raw = f" {text.lower()}   ".encode("utf-8", "replace")
    b = _FOLDED[np.frombuffer(raw, dtype=np.uint8)]
    grams = (b[:-3] << 24) | (b[1:-2] << 16) | (b[2:-1] << 8) | b[3:]
    return (grams[grams != _BLANK] * np.uint32(2654435761)) >> np.uint32(32 - BUCKET_BITS)


def _count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(lang, text) rows -> (lang, bucket, n), summed over the partition."""
    counts: dict[str, np.ndarray] = {}
    for batch in batches:
        for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            own = counts.setdefault(lang, np.zeros(1 << BUCKET_BITS, dtype=np.int64))
            own += np.bincount(gram_buckets(text.as_py()), minlength=len(own))
    for lang, own in counts.items():
        found = np.flatnonzero(own)
        yield pa.record_batch({"lang": pa.array([lang] * len(found), pa.string()), "bucket": found.astype(np.int32), "n": own[found]})


def fit_languages(docs: DataFrame, text: str = "text", lang: str = "lang") -> LanguageModel:
    """Learns n-gram probabilities from all rows whose text and language are not null.

    What comes to the driver is one number per language and n-gram bucket, however
    many documents there are. Without a labelled row the model knows no language.
    """
    labelled = docs.select(F.col(lang).alias("lang"), F.col(text).alias("text")).dropna()
    counts = labelled.mapInArrow(_count_grams, "lang string, bucket int, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas()
    languages = tuple(sorted(counts["lang"].unique()))
    table = np.zeros((1 << BUCKET_BITS, len(languages)))
    table[counts["bucket"].to_numpy(dtype=int), np.searchsorted(languages, counts["lang"].to_numpy(dtype=str)) if languages else []] = counts["n"]
    table += 0.5
    return LanguageModel(languages, (table / table.sum(axis=0)).astype(np.float32))


def _mixture(p: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, float]:
    """Proportions that make n-grams with likelihoods p and counts n likeliest, and that log-likelihood."""
    share = np.full(p.shape[1], 1 / p.shape[1], dtype=np.float32)
    weight = n / n.sum()
    for _ in range(EM_STEPS if len(share) > 1 else 0):
        share *= (weight / (p @ share)) @ p
    return share, float(n @ np.log(p @ share))


def infer_language(text: str | None, model: LanguageModel) -> tuple[str, float]:
    """The text's main language and its share of the text, from 0 to 1.

    A text that is null or has no letter is undetermined, with share 0. Of languages
    with equal shares, the first in code-point order is taken.
    """
    if text is None or not model.languages or not _LETTER.search(text):
        return UNDETERMINED, 0.0
    counts = np.bincount(gram_buckets(text), minlength=1 << BUCKET_BITS)
    found = np.flatnonzero(counts)
    if not len(found):
        return UNDETERMINED, 0.0
    p, n = model.probability[found], counts[found].astype(np.float32)
    order = np.argsort(-_mixture(p, n)[0], kind="stable")
    best, gain = None, PENALTY * np.log(n.sum() + 1)
    for size in range(1, len(order) + 1):
        share, fit = _mixture(p[:, order[:size]], n)
        if best and fit - best[1] < gain:
            break
        best = share, fit
    top = int(np.argmax(best[0]))
    return model.languages[order[top]], min(1.0, float(best[0][top]))


def language_of(text: Column, model: LanguageModel) -> Column:
    """struct(lang_pred, score): each text's main language and its share of the text."""

    @F.pandas_udf("lang_pred string, score double")
    def infer(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([infer_language(t, model) for t in texts], columns=["lang_pred", "score"])

    return infer(text)
