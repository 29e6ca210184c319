"""SentencePiece encoding and decoding with an automaton over all pieces.

One pass over a text finds, at each position, every piece that ends there. The best
segmentation up to that position is relaxed over them: it extends the best segmentation
up to the piece's start. For the merge-based models that this module reads, a piece can
follow another only if merging would leave the two apart, which singles out one piece
at each position. Results equal those of the sentencepiece library.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column
from pyspark.sql import functions as F

SPACE = "▁"  # how pieces write a space
#: Texts are cut before spaces, and where letters and other ASCII characters meet: no piece
#: of the models in use reaches across such a place. Anything else stays in one stretch.
_LETTER, _OTHER = r"[A-Za-z\u00C0-\u00D6\u00D8-\u00F6\u00F8-\u024F\u0370-\u052F]", r"[\x00-\x40\x5B-\x60\x7B-\x7F]"
_STRETCH = re.compile(f"{SPACE}*(?:{_LETTER}++(?={_OTHER}|{SPACE}|$)|{_OTHER}++(?={_LETTER}|{SPACE}|$)|[^{SPACE}]+|$)")
_ACROSS = re.compile(f"{_LETTER}{_OTHER}|{_OTHER}{_LETTER}|[^{SPACE}]{SPACE}")
#: So many segmentations of short stretches are remembered, and so many pairs of pieces. They
#: take 35 and 25 MB at most, in each of the workers that an executor runs side by side.
_KNOWN, _KNOWN_CHARS, _PAIRS = 1 << 17, 32, 1 << 18
#: From so many ids on, a worker hands them back to Spark before it encodes the next text.
_PORTION = 1 << 19


class _Apart(dict):
    """Pairs of piece ids -> whether merging the characters of both ends in just these two
    pieces. A pair is one number, its first id times the number of pieces plus its second.
    Filled as pairs come up; emptied when there are too many."""

    def __init__(self, names: list[str], score: dict[str, float]):
        self.names, self.score = names, score

    def __missing__(self, pair: int) -> bool:
        ends = [self.names[i] for i in divmod(pair, len(self.names))]
        parts = list("".join(ends))
        while pairs := [(-self.score[m], i) for i in range(len(parts) - 1) if (m := parts[i] + parts[i + 1]) in self.score]:
            i = min(pairs)[1]
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        if len(self) >= _PAIRS:
            self.clear()
        self[pair] = parts == ends
        return self[pair]


def _special(lib: sentencepiece.SentencePieceProcessor) -> list[bool]:
    return [lib.is_control(i) or lib.is_unknown(i) or lib.is_byte(i) or lib.is_unused(i) for i in range(lib.vocab_size())]


def _byte_ids(lib: sentencepiece.SentencePieceProcessor) -> list[int]:
    return [lib.piece_to_id(f"<0x{b:02X}>") for b in range(256)]


class PieceEncoder:
    """Encodes texts with one merge-based model without text normalisation."""

    def __init__(self, model: bytes):
        lib = sentencepiece.SentencePieceProcessor(model_proto=model)
        special = _special(lib)
        self.names = [lib.id_to_piece(i) for i in range(lib.vocab_size())]
        self.byte_ids = _byte_ids(lib)
        self.pieces = ahocorasick.Automaton()
        for i, name in enumerate(self.names):
            if not special[i]:
                self.pieces.add_word(name, (len(name), i))
                if _ACROSS.search(name):
                    raise ValueError(f"pieces of this model cross the places where texts are cut: {name!r}")
        self.pieces.make_automaton()
        self.apart = _Apart(self.names, {name: lib.get_score(i) for i, name in enumerate(self.names) if not special[i]})
        self.known = lru_cache(_KNOWN)(self._segment)

    def _segment(self, text: str) -> bytes:
        last = [0] * (len(text) + 1)  # the last piece of the best segmentation up to here; 0: none
        apart, n = self.apart, len(self.names)
        for end, (size, piece) in self.pieces.iter(text):
            if not last[end + 1]:
                before = last[end + 1 - size]
                if not before or apart[before * n + piece]:
                    last[end + 1] = piece
        out, at = [], len(text)
        while at:
            if piece := last[at]:
                out.append(piece)
                at -= len(self.names[piece])
            else:  # no piece holds this character: it is written as its bytes
                out += [self.byte_ids[b] for b in reversed(text[at - 1].encode("utf-8", "replace"))]
                at -= 1
        out.reverse()
        return array("i", out).tobytes()

    def encode(self, text: str | None) -> np.ndarray:
        """Piece ids of a whole text; none for null and empty texts."""
        parts = _STRETCH.findall(SPACE + text.replace(" ", SPACE)) if text else []
        if max(map(len, parts), default=0) <= _KNOWN_CHARS:
            found = map(self.known, parts)
        else:
            found = (self.known(p) if len(p) <= _KNOWN_CHARS else self._segment(p) for p in parts)
        return np.frombuffer(b"".join(found), dtype=np.int32)


class PieceDecoder:
    """Gives back the texts of piece ids. It needs only each piece's bytes."""

    def __init__(self, model: bytes):
        lib = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.raw = [b"" if special else lib.id_to_piece(i).replace(SPACE, " ").encode() for i, special in enumerate(_special(lib))]
        for b, i in enumerate(_byte_ids(lib)):
            self.raw[i] = bytes([b])

    def decode(self, ids: Iterable[int]) -> str:
        """The text of piece ids; bytes that form no character become U+FFFD."""
        return b"".join(map(self.raw.__getitem__, ids)).decode("utf-8", "replace").removeprefix(" ")


@lru_cache(2)
def encoder(model: bytes) -> PieceEncoder:
    """The encoder of a model file's content, built once in each worker."""
    return PieceEncoder(model)


@lru_cache(2)
def decoder(model: bytes) -> PieceDecoder:
    """The same for the decoder."""
    return PieceDecoder(model)


def encode_batches(batches: Iterable[pa.Array], model: bytes) -> Iterator[pa.Array]:
    """Piece ids of each text, in order. Ids take more room than their texts, so those of a
    batch are handed on in portions: each ends with the text that brings it to _PORTION ids."""
    for texts in batches:
        ids, ends = array("i"), array("i", [0])
        for i, text in enumerate(texts, 1):
            ids.frombytes(encoder(model).encode(text.as_py()).tobytes())
            ends.append(len(ids))
            if len(ids) >= _PORTION or i == len(texts):
                yield pa.ListArray.from_arrays(np.frombuffer(ends, np.int32), np.frombuffer(ids, np.int32))
                ids, ends = array("i"), array("i", [0])


def encoded(text: Column, model: bytes) -> Column:
    """Each whole text as an array of piece ids; null counts as empty."""

    @F.arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return encode_batches(batches, model)

    # Otherwise Spark would encode a text again for each use of its ids.
    return encode.asNondeterministic()(text)


def decoded(ids: Column, model: bytes) -> Column:
    """The text of each array of piece ids; null counts as no ids."""

    @F.arrow_udf("string")
    def decode(rows: pa.Array) -> pa.Array:
        return pa.array((decoder(model).decode(row.values.to_numpy(zero_copy_only=False).tolist() if row.is_valid else ()) for row in rows), pa.string())

    return decode(ids)
