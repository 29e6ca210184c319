"""Counting tokens with finite-state transducers compiled from a tokenizer.

A first transducer reads characters and marks where words start. Texts are cut into
chunks of equal length, all read at once; as a chunk's first state is not known yet, each
chunk yields a map from any state before it to the state after it. A parallel prefix scan
composes these maps, which gives every chunk its true first state.

A second transducer reads a word's bytes. Its transitions say how many tokens they add, or
take back, when a byte makes earlier tokens merge. States and transitions are made when
texts first need them. No token is ever built: only counts are carried along.
"""

from __future__ import annotations

import json
from collections.abc import Iterable
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from refinery.llm.common import byte_characters

END = "</w>"  # how the vocabulary marks a word's last piece

#: Character classes of the word transducer, and its states: between words, in letters, in
#: other visible characters, after an apostrophe that starts a word, and after 'r or 'v and
#: after 'l, which an e or an l completes.
SPACE, LETTER, NUMBER, OTHER, APOSTROPHE, STMD, RV, LL, EE = range(9)
BETWEEN, IN_LETTERS, IN_OTHERS, QUOTE, WANTS_E, WANTS_L = range(6)
#: A transition may mark a word start at its own character, and one at the character before.
STARTS, STARTED = 8, 16


def _word_table() -> np.ndarray:
    """(state, class) -> next state plus marks."""

    def plain(state: int, kind: int) -> int:
        if kind == SPACE:
            return BETWEEN
        if kind == NUMBER:
            return BETWEEN | STARTS
        if kind in (OTHER, APOSTROPHE):
            return IN_OTHERS if state == IN_OTHERS else (QUOTE if kind == APOSTROPHE else IN_OTHERS) | STARTS
        return IN_LETTERS if state == IN_LETTERS else IN_LETTERS | STARTS

    def step(state: int, kind: int) -> int:
        if state == QUOTE:
            return {STMD: BETWEEN, RV: WANTS_E, LL: WANTS_L, OTHER: IN_OTHERS, APOSTROPHE: IN_OTHERS}.get(kind, plain(BETWEEN, kind))
        if state in (WANTS_E, WANTS_L):
            return BETWEEN if kind == (EE if state == WANTS_E else LL) else plain(IN_LETTERS, kind) | STARTED
        return plain(state, kind)

    return np.array([[step(s, k) for k in range(9)] for s in range(6)], dtype=np.uint8)


_TABLE = _word_table().ravel()


@lru_cache(1)
def _classes() -> np.ndarray:
    """The class of every code point."""
    every = "".join(map(chr, [*range(0xD800), *[32] * 0x800, *range(0xE000, 0x110000)]))
    out = np.full(0x110000, OTHER, dtype=np.uint8)
    for pattern, kind in ((r"\s+", SPACE), (r"\p{L}+", LETTER), (r"\p{N}+", NUMBER)):
        for m in regex.finditer(pattern, every):
            out[m.start() : m.end()] = kind
    for chars, kind in (("'", APOSTROPHE), ("stmd", STMD), ("rv", RV), ("l", LL), ("e", EE)):
        out[[ord(c) for c in chars]] = kind
    return out


def word_starts(text: str, chunk: int = 256) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every word of the text."""
    kinds = _classes()[np.frombuffer((text + " ").encode("utf-32-le", "surrogatepass"), dtype=np.uint32)]
    n = len(kinds)
    kinds = np.concatenate([kinds, np.full(-n % chunk, SPACE, dtype=np.uint8)]).reshape(-1, chunk).T.copy()
    maps = np.tile(np.arange(6, dtype=np.uint8), (kinds.shape[1], 1))
    for kind in kinds:
        maps = _TABLE[maps * 9 + kind[:, None]] & 7
    gap = 1
    while gap < len(maps):  # afterwards maps[i] leads from before the first chunk to after chunk i
        maps[gap:] = np.take_along_axis(maps[gap:], maps[:-gap].copy(), axis=1)
        gap *= 2
    state = np.concatenate([[BETWEEN], maps[:-1, BETWEEN]]).astype(np.uint8)
    marks = np.empty_like(kinds)
    for i, kind in enumerate(kinds):
        marks[i] = _TABLE[state * 9 + kind]
        state = marks[i] & 7
    marks, space = marks.T.ravel()[:n], kinds.T.ravel()[:n] == SPACE
    start = (marks & STARTS) > 0
    start[:-1] |= (marks[1:] & STARTED) > 0
    edges = np.flatnonzero(start | space)
    words = np.flatnonzero(start[edges])
    return edges[words], edges[words + 1]


def _cut(text: str, start: np.ndarray, end: np.ndarray) -> pa.Array:
    """The stretches of a text from each start to its end, which are in order and don't overlap."""
    raw, edges = text.encode(), np.stack([start, end], axis=1).ravel()
    if len(raw) > len(text):  # places of characters become places of bytes
        codes = np.frombuffer(text.encode("utf-32-le"), dtype=np.uint32)
        width = 1 + (codes >= 0x80).astype(np.int32) + (codes >= 0x800) + (codes >= 0x10000)
        edges = np.concatenate([[0], np.cumsum(width)])[edges]
    offsets = pa.py_buffer(edges.astype(np.int32))
    between = pa.StringArray.from_buffers(max(0, len(edges) - 1), offsets, pa.py_buffer(raw))
    return between.take(pa.array(np.arange(0, len(edges), 2)))


class CountingTransducer:
    """Token counts of words under a merge-based vocabulary that marks the ends of words."""

    #: States are forgotten when there are so many, which is about 100 MB.
    MOST_STATES = 200_000

    def __init__(self, model: dict):
        pairs = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        self.rank = {(a, b): i for i, (a, b) in enumerate(pairs)}
        self.pieces = set(model["vocab"])
        self.open = {p[:i] for p in (p.removesuffix(END) for p in self.pieces) for i in range(1, len(p))} | {p for p in self.pieces if p + END in self.pieces}
        self.written, self.kept_apart = byte_characters(), {}
        self.forget()

    def forget(self) -> None:
        """Back to the first state alone. A state lists where the next tokens may start: what was read
        since, the token that ends there, and how many tokens fewer there were."""
        self.states = [(("", "", 0),)]
        self.number = {self.states[0]: 0}
        self.steps: dict[int, tuple[int, int]] = {}

    def _apart(self, left: str, right: str) -> bool:
        """Whether merging the bytes of both tokens ends in just these two tokens."""
        if (left, right) not in self.kept_apart:
            parts = [*left, *right.removesuffix(END)]
            parts[-1] += END if right.endswith(END) else ""
            while ranks := [(self.rank[p], i) for i, p in enumerate(zip(parts, parts[1:])) if p in self.rank]:
                i = min(ranks)[1]
                parts[i : i + 2] = [parts[i] + parts[i + 1]]
            if len(self.kept_apart) >= self.MOST_STATES:
                self.kept_apart.clear()
            self.kept_apart[left, right] = parts == [left, right]
        return self.kept_apart[left, right]

    def _step(self, key: int) -> tuple[int, int]:
        """(next state, tokens added) for a state, a byte and whether the word ends with it."""
        before, last, byte = self.states[key >> 9], key >> 8 & 1, self.written[key & 255]
        for read, token, fewer in before:
            piece = read + byte + END * last
            if piece in self.pieces and (not token or self._apart(token, piece)):
                added = 1 - fewer
                break
        if last:
            self.steps[key] = 0, added
        else:
            after = (*((r + byte, t, f + added) for r, t, f in before if r + byte in self.open), ("", piece, 0))
            number = self.number.setdefault(after, len(self.states))
            if number == len(self.states):
                self.states.append(after)
            self.steps[key] = number, added
        return self.steps[key]

    def count(self, words: list[str]) -> np.ndarray:
        """The number of tokens of each word. All words advance by one byte at a time."""
        if len(self.states) > self.MOST_STATES:
            self.forget()
        raw = [w.encode("utf-8", "replace") for w in words]
        size = np.fromiter(map(len, raw), dtype=np.int64, count=len(raw))
        order = np.argsort(-size, kind="stable")
        data, start = np.frombuffer(b"".join(raw), dtype=np.uint8), (np.cumsum(size) - size)[order]
        left, state, total = size[order], np.zeros(len(raw), dtype=np.int64), np.zeros(len(raw), dtype=np.int64)
        for i in range(int(size.max(initial=0))):
            n = np.searchsorted(-left, -i, side="left")  # words longer than i bytes
            keys, which = np.unique(state[:n] << 9 | (left[:n] == i + 1).astype(np.int64) << 8 | data[start[:n] + i], return_inverse=True)
            found = np.array([self.steps.get(k) or self._step(k) for k in keys.tolist()])
            state[:n], total[:n] = found[which, 0], total[:n] + found[which, 1]
        out = np.empty_like(total)
        out[order] = total
        return out


class TokenCounter:
    """Counts the tokens of whole texts as the tokenizers library would return them."""

    #: Texts are read in slices of about so many characters, and so many words are remembered.
    SLICE, KNOWN = 1 << 21, 1 << 18

    def __init__(self, tokenizer: bytes):
        self.lib = Tokenizer.from_str(tokenizer.decode())
        self.added = regex.compile("|".join(regex.escape(t.content) for t in self.lib.get_added_tokens_decoder().values()))
        self.words = CountingTransducer(json.loads(tokenizer)["model"])
        self.known: dict[str, int] = {}

    def _normal(self, text: str) -> str:
        """The text as the library splits it. Texts in Latin-1 are composed already and only need lower case."""
        try:
            text.encode("latin-1")
            return text.lower()
        except UnicodeEncodeError:
            return self.lib.normalizer.normalize_str(text)

    def _slice(self, texts: list[str]) -> np.ndarray:
        added = [len(self.added.findall(t)) if "<|" in t else 0 for t in texts]
        normal = [" ".join(map(self._normal, self.added.split(t))) if n else self._normal(t) for t, n in zip(texts, added)]
        joined = " ".join(normal)
        start, end = word_starts(joined)
        each = _cut(joined, start, end).dictionary_encode()
        distinct = each.dictionary.to_pylist()
        new = [w for w in distinct if w not in self.known]
        if len(self.known) + len(new) > self.KNOWN:
            self.known, new = {}, distinct
        self.known.update(zip(new, self.words.count(new).tolist()))
        counts = np.array([self.known[w] for w in distinct], dtype=np.int64)
        so_far = np.concatenate([[0], np.cumsum(counts[each.indices.to_numpy()])]) if len(distinct) else np.zeros(1, dtype=np.int64)
        ends = np.searchsorted(start, np.cumsum([len(t) + 1 for t in normal]))
        return np.diff(so_far[ends], prepend=0) + added

    def count(self, texts: Iterable[str | None]) -> np.ndarray:
        """The number of tokens of each text; null and empty texts have none."""
        out, held, size = [np.zeros(0, dtype=np.int64)], [], 0
        for text in texts:
            held.append(text or "")
            size += len(held[-1])
            if size >= self.SLICE:
                out.append(self._slice(held))
                held, size = [], 0
        return np.concatenate([*out, self._slice(held)] if held else out)


@lru_cache(2)
def _counter(tokenizer: bytes) -> TokenCounter:
    return TokenCounter(tokenizer)


def token_count(text: Column, tokenizer: bytes) -> Column:
    """The number of tokens of each whole text, without added start or end tokens."""

    @F.pandas_udf("long")
    def count(texts: pd.Series) -> pd.Series:
        return pd.Series(_counter(tokenizer).count(texts))

    return count(text)
