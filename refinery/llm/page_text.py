"""Main text of web pages, by a graphical model over the tree of their blocks.

A page is a tree of block elements, each of which is part of the content or not. What a
block looks like (tag, length, links, the named part of the page it lies in) speaks for one
or the other, and so does its parent: content lies within content. Messages passed from the
leaves to the root and back combine both into each block's probability of being content.

All potentials are counts over pages whose own markup labels their parts. Each such page is
also counted with its labels hidden, so that pages without them can be judged by the rest.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Elements that form a block of their own. All others are part of the text around them.
BLOCKS = (
    "address article aside blockquote body button center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 head header hr html li main menu nav ol option p pre section select table td th title tr ul"
).split()
_NUMBER = {tag: i for i, tag in enumerate(BLOCKS)}
#: Elements whose content is no text of the page, and elements that have no content.
HIDDEN = frozenset("script style noscript template textarea iframe svg object audio video".split())
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements that end when the next one of their kind starts, unless a list or table lies between.
_SIBLINGS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
_HOLDERS = frozenset("ul ol menu dl table select".split())

#: Parts of a page: not known, outside the article, inside it, and named as something else.
UNKNOWN, OUTSIDE, INSIDE, ASIDE = range(4)
_ASIDE_TAGS = frozenset("aside button dialog fieldset footer form head menu nav select title".split())
_ASIDE_NAMES = re.compile(
    r"(?<![a-z])(ads?|adverts?|advertisement|banner|breadcrumbs?|comments?|cookies?|consent|footer|login|menu|modal|nav|navbar|navigation|"
    r"newsletter|notices?|popup|promo|related|replies|respond|share|sharing|sidebar|signup|social|sponsored|subscribe|toolbar|widget)(?![a-z])"
)

#: A quote opens a value only right after the equals sign, and only if it is closed somewhere.
#: Nothing is read twice, so that the time stays in proportion to the page.
_TAG = re.compile(r"<!--.*?(?:-->|$)|<[!?][^>]*(?:>|$)|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:\"[^\"]*+\"|'[^']*+'|[^\s>]*+))*+)(?:>|$)", re.S)
_NAMES = re.compile(r"(?:class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s\"']+)", re.I)
#: What a block shows: its tag, its part of the page, how long its text is, and how much of it is links.
SHOWN = (len(BLOCKS), 4, 6, 4)
#: Counts that every shown value starts with. What markup says outright is doubted least,
#: and what it names as something else is never content.
_PSEUDO = np.array([20.0, 0.5, 20.0, 20.0])[:, None, None] * np.ones((len(SHOWN), max(SHOWN), 2))
_PSEUDO[1, ASIDE, 1] = 1e-20
#: Without any page that marks its article, blocks from this size on (the third step, 40
#: characters) without links count as content, with their parents and the blocks beside them.
_LONG = 3


@dataclass
class Page:
    """A page's blocks in order, each after its parent, and its stretches of text with their block."""

    parent: list[int]
    shown: np.ndarray
    texts: list[tuple[int, str]]


def parse_page(source: str | None) -> Page:
    """The tree of a page. Missing and surplus end tags are tolerated, as browsers do."""
    source = source or ""
    tags, parent, part, links, length, texts, held = [_NUMBER["html"]], [-1], [OUTSIDE], [0], [0], [], []
    stack, opened, at, in_link = [("html", 0)], Counter(), 0, False

    def close(depth: int) -> None:
        opened.subtract(tag for tag, _ in stack[depth:])
        del stack[depth:]

    def flush() -> None:
        if text := " ".join(html.unescape("".join(held)).split()):
            texts.append((stack[-1][1], text))
            length[stack[-1][1]] += len(text)
        held.clear()

    while m := _TAG.search(source, at):
        if m.start() > at:
            held.append(source[at : m.start()])
            links[stack[-1][1]] += (m.start() - at) * in_link
        at, tag = m.end(), (m[2] or "").lower()
        if m[1]:
            if tag == "a":
                in_link = False
            elif tag in _NUMBER and opened[tag] > 0:
                flush()
                depth = len(stack) - 1
                while stack[depth][0] != tag:
                    depth -= 1
                close(depth)
        elif tag in HIDDEN:
            end = re.compile(rf"</{re.escape(tag)}\s*>", re.I).search(source, at)
            at = end.end() if end else len(source)
        elif tag == "a":
            in_link = True
        elif tag == "br":
            held.append(" ")
        elif tag in _NUMBER and tag not in ("html", "hr"):
            flush()
            if stack[-1][0] == "p":
                close(len(stack) - 1)
            ends = _SIBLINGS.get(tag, ())
            for depth in range(len(stack) - 1, 0, -1) if any(opened[t] > 0 for t in ends) else ():
                if stack[depth][0] in ends:
                    close(depth)
                elif stack[depth][0] in _HOLDERS:
                    break
            above = part[stack[-1][1]]
            names = " ".join(_NAMES.findall(m[3])).lower() if m[3] and tag not in ("body", "main") else ""
            if above == ASIDE or tag in _ASIDE_TAGS or _ASIDE_NAMES.search(names) or (tag == "header" and above != INSIDE):
                own = ASIDE
            else:
                own = INSIDE if above == INSIDE or tag in ("article", "main") else OUTSIDE
            tags.append(_NUMBER[tag])
            parent.append(stack[-1][1])
            part.append(own)
            links.append(0)
            length.append(0)
            stack.append((tag, len(tags) - 1))
            opened[tag] += 1
        elif tag == "hr":
            flush()
    held.append(source[at:])
    flush()
    size, part = np.array(length), np.array(part)
    share = np.minimum(3, np.array(links) * 4 // np.maximum(1, size))
    return Page(parent, np.stack([tags, part if (part == INSIDE).any() else np.where(part == ASIDE, ASIDE, UNKNOWN), np.searchsorted([1, 15, 40, 100, 300], size, side="right"), share], axis=1), texts)


def _likely_content(page: Page) -> np.ndarray:
    """A guess at the content of a page that doesn't mark its article."""
    parent, plain = np.array(page.parent), (page.shown[:, 1] != ASIDE) & (page.shown[:, 3] == 0)
    long = np.flatnonzero(plain & (page.shown[:, 2] >= _LONG))
    around = np.zeros(len(parent), dtype=bool)
    around[parent[long[long > 0]]] = True
    top = np.isin(page.shown[:, 0], [_NUMBER["html"], _NUMBER["body"]])
    beside = plain & around[parent] & (parent >= 0)
    beside[long] = True
    return (beside | around) & plain & ~top


def _count_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pages -> counts per (what, value, label); `what` is a kind of SHOWN, or the last for a parent's
    label. Labels 0 and 1 come from pages that mark their article, 2 and 3 are guesses on the others."""
    counts = np.zeros((len(SHOWN) + 1, max(SHOWN), 4), dtype=np.int64)
    for batch in batches:
        for source in batch.column(0):
            page = parse_page(source.as_py())
            label = (page.shown[:, 1] == INSIDE).astype(int)
            if not label.any():
                label = _likely_content(page).astype(int)
                for what in range(len(SHOWN)):
                    np.add.at(counts[what], (page.shown[:, what], label + 2), 1)
                np.add.at(counts[-1], (label[page.parent[1:]], label[1:] + 2), 1)
                continue
            hidden = page.shown.copy()
            hidden[hidden[:, 1] != ASIDE, 1] = UNKNOWN
            for shown in (page.shown, hidden):
                for what in range(len(SHOWN)):
                    np.add.at(counts[what], (shown[:, what], label), 1)
            np.add.at(counts[-1], (label[page.parent[1:]], label[1:]), 1)
    what, value, label = np.nonzero(counts)
    yield pa.record_batch({"what": what, "value": value, "label": label, "n": counts[what, value, label]})


@dataclass(frozen=True)
class PageModel:
    """Log potentials: of each shown value for both labels, and of a parent's label with a child's."""

    shown: np.ndarray
    pair: np.ndarray


def fit_pages(pages: DataFrame, source: str = "html") -> PageModel:
    """Learns from every page whose markup says where its article is; without any, from blocks
    of long text. What comes to the driver is a small table."""
    counts = np.zeros((len(SHOWN) + 1, max(SHOWN), 4))
    rows = pages.select(F.col(source)).mapInArrow(_count_parts, "what long, value long, label long, n long")
    for r in rows.groupBy("what", "value", "label").agg(F.sum("n").alias("n")).collect():
        counts[r.what, r.value, r.label] = r.n
    counts = counts[..., :2] if counts[..., 1].any() else counts[..., 2:]
    shown = counts[:-1] + _PSEUDO
    pair = counts[-1, :2] + np.array([[1.0, 0.5], [0.5, 1.0]])
    return PageModel(np.log(shown / shown.sum(axis=1, keepdims=True)), np.log(pair / pair.sum(axis=1, keepdims=True)))


def content_share(pages: list[Page], model: PageModel) -> list[np.ndarray]:
    """Each block's probability of being content. All pages pass their messages together, level by level."""
    first = np.cumsum([0, *(len(p.parent) for p in pages)])
    parent = np.concatenate([np.where(np.array(p.parent) < 0, -1, np.array(p.parent) + at) for p, at in zip(pages, first)])
    shown = np.concatenate([p.shown for p in pages])
    belief = sum(model.shown[i][shown[:, i]] for i in range(len(SHOWN)))
    depth = np.zeros(len(parent), dtype=int)
    for i in np.flatnonzero(parent >= 0).tolist():  # parents come before their children
        depth[i] = depth[parent[i]] + 1
    order = np.argsort(depth, kind="stable")
    levels = np.split(order, np.cumsum(np.bincount(depth))[:-1])
    up = np.zeros_like(belief)
    for level in levels[:0:-1]:
        up[level] = np.logaddexp.reduce(model.pair[None] + belief[level][:, None, :], axis=2)
        np.add.at(belief, parent[level], up[level])
    for level in levels[1:]:
        above = belief[parent[level]] - up[level]
        above -= np.logaddexp.reduce(above, axis=1)[:, None]
        belief[level] += np.logaddexp.reduce(model.pair[None] + above[:, :, None], axis=1)
    return np.split(1 / (1 + np.exp(np.clip(belief[:, 0] - belief[:, 1], -500, 500))), first[1:-1])


def main_text(source: Column, model: PageModel) -> Column:
    """The text of each page's content, one line per block; empty if there is none, or for null."""

    @F.pandas_udf("string")
    def extract(sources: pd.Series) -> pd.Series:
        out = []
        for at in range(0, len(sources), 512):
            pages = [parse_page(s) for s in sources[at : at + 512]]
            for page, share in zip(pages, content_share(pages, model)):
                out.append("\n".join(text for block, text in page.texts if share[block] > 0.5))
        return pd.Series(out)

    return extract(source)
