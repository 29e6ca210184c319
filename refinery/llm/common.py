"""Helpers shared by the corpus operators."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: What separates words: the ASCII space and the control characters tab to carriage return.
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Number of words in a text; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def fold(key: Column, parts: int) -> Column:
    """A fixed remainder per key, for held-out splits: crc32 of the key as text."""
    return F.crc32(key.cast("string").cast("binary")) % parts


def broadcast_if_small(df: DataFrame, rows: int = 1_000_000) -> DataFrame:
    """The table, sent whole to every task of a join if it has at most so many (narrow) rows."""
    return F.broadcast(df) if df.limit(rows + 1).count() <= rows else df


def tokenizer_bytes(name: str, folder: str | None = None) -> bytes:
    """A tokenizer's file, read where the job starts and sent along with its tasks, so
    that executors need no copy. `folder` defaults to the environment's TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


def byte_characters() -> list[str]:
    """How byte-level vocabularies write each byte: visible Latin-1 characters as themselves,
    all others as characters from U+0100 on."""
    visible = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = iter(range(256, 512))
    return [chr(b if b in visible else next(hidden)) for b in range(256)]
