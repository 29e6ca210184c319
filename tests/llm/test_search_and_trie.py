"""Lexical search, the conversation trie and the toxicity model against plain versions of them."""

import hashlib
import math
import re
from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import functions as F

from refinery.llm import conversation_trie, ranked_search
from refinery.llm.conversation_trie import SlotTable, prefix_trie
from refinery.llm.ranked_search import best_documents, terms
from refinery.llm.toxicity import fit_toxicity, stems, toxicity_of, with_toxicity

TERM = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")


def _plain_search(docs: dict, items: dict, most: int) -> list[tuple]:
    counts = {k: Counter(re.sub("[A-Z]", lambda m: m.group().lower(), w) for w in TERM.findall(t or "")) for k, t in docs.items()}
    sizes = {k: sum(c.values()) for k, c in counts.items()}
    n_docs, total, found = sum(n > 0 for n in sizes.values()), sum(sizes.values()), []
    for item, text in items.items():
        wanted = {re.sub("[A-Z]", lambda m: m.group().lower(), w) for w in TERM.findall(text or "")}
        scores = []
        for key, c in counts.items():
            score = 0
            for term in wanted & c.keys():
                weight = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * sum(term in o for o in counts.values()) + 1)))
                length = 100 - 50 + 50 * sizes[key] * n_docs // total
                score += weight * (1000000000 * c[term] // (1000 * c[term] + 20 * length))
            if score > 0:
                scores.append((-score, key))
        found += [(item, i + 1, key, -s) for i, (s, key) in enumerate(sorted(scores)[:most])]
    return found


def test_terms_are_letters_digits_and_all_beyond_ascii():
    assert terms("Ab-c3_É x\x85Z".encode()) == ["ab", "c3", "É x\x85z"] == [] or terms("Ab-c3_É".encode()) == [b"ab", b"c3", "É".encode()]
    assert terms(None) == terms(b" -- ") == []


def test_search_equals_scoring_every_pair(spark, documents, monkeypatch):
    rng = np.random.default_rng(2)
    texts = {r.doc_id: r.text for r in documents.collect()}
    texts |= {100 + i: " ".join(f"w{w}" for w in rng.zipf(1.6, rng.integers(1, 60)) if w < 90) for i in range(300)}
    texts |= {500 + i: "tie w3" for i in range(20)}  # more equal scores than places
    items = {1: "w1 w2 W3 w50", 2: "tie", 3: None, 4: "??", 5: "nowhere", 6: "é 中文 12 words word the same", 7: " ".join(f"w{i}" for i in range(90))}
    docs = spark.createDataFrame([(k, t, "mine") for k, t in texts.items()] + [(None, "w1 tie", "x")], "doc_id long, text string, score string").repartition(3)
    asked = spark.createDataFrame([(k, t) for k, t in items.items()] + [(1, "w2 w1"), (None, "w1")], "item_id long, text string")
    wanted = _plain_search(texts, items, 12)
    assert sorted(map(tuple, best_documents(docs, asked, most=12).collect())) == wanted
    monkeypatch.setattr(ranked_search, "TURN_BYTES", 100)
    monkeypatch.setattr(ranked_search, "TABLE_CELLS", 40)
    assert sorted(map(tuple, best_documents(docs, asked, most=12).collect())) == wanted
    assert best_documents(docs.limit(0), asked).count() == best_documents(docs, asked.limit(0)).count() == 0


def test_every_digest_has_its_own_slot():
    rng = np.random.default_rng(4)
    for size in (0, 1, 2, 5000):
        a, b = rng.integers(-(2**63), 2**63, (2, size))
        table = SlotTable(a, b)
        assert sorted(table.slots(a, b)) == list(range(size)) and (table.slots(a, b + 1) == -1).all()


def _plain_trie(talks: dict[int, list[tuple]]) -> list[tuple]:
    members, ends = defaultdict(list), defaultdict(list)
    for key, turns in sorted(talks.items()):
        ends[tuple(turns)].append(str(key))
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(key)
    children = Counter(node[:-1] for node in members if node)
    leaves, saved = Counter(), Counter()
    for node, keys in members.items():
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += node not in children
            saved[node[:depth]] += (len(keys) - 1) * len(node[-1][1].encode()) if node else 0
    of = lambda node: (min(members[node]), len(node), min(members[node[:-1]]) if node else -1, len(members[node]), children[node], leaves[node], saved[node], hashlib.sha256(",".join(ends[node]).encode()).hexdigest())
    return sorted(map(of, list(members)))


def test_trie_equals_a_plain_one(spark, monkeypatch):
    # Chat turns made up for this test: shared openings, empty and null fields, a long and a repeated conversation.
    rng = np.random.default_rng(6)
    talks = {i: [("user" if d % 2 == 0 else "assistant", ["hi", "é?", "", "bye"][rng.integers(0, 4)]) for d in range(rng.integers(1, 7))] for i in range(120)}
    talks |= {200 + i: [("user", "the same")] * 3 for i in range(40)} | {300: [("user", "on")] * 50, 301: [("user", "on")] * 49 + [("user", "off")]}
    rows = [(k, d if d else None, r, t or None, "mine") for k, turns in talks.items() for d, (r, t) in enumerate(turns)]
    turns = spark.createDataFrame(rows + [(None, 1, "user", "x", "y")], "conv_id long, turn int, role string, text string, depth string").repartition(5)
    silent = spark.createDataFrame([(-3,), (7,), (None,)], "conv_id long")
    wanted = _plain_trie(talks | {-3: []})
    found = lambda df: sorted(tuple(-1 if v is None else v for v in r) for r in df.collect())
    assert found(prefix_trie(turns, keys=silent)) == wanted
    monkeypatch.setattr(conversation_trie, "SHARD_ROWS", 100)
    monkeypatch.setattr(conversation_trie, "STRETCH", 4)
    assert found(prefix_trie(turns, keys=silent)) == wanted
    assert prefix_trie(turns.limit(0)).count() == 0


def test_toxic_words_are_known_by_their_stem(spark, documents):
    rng = np.random.default_rng(9)
    words = [f"{a}{b}{c}" for a in ("ba", "ke", "lo", "mi") for b in ("ran", "sel", "tip") for c in ("", "da", "gon", "ut")]
    endings = ["", "s", "ish", "er", "ness", "dom", "hood", "like"]

    def text(toxic: int, ends: list[str]) -> str:  # "zurg" is an insult made up for this test
        own = list(rng.choice(words, 40))
        for at in range(0, 40 * toxic, 10):
            own[at] = "zurg" + ends[rng.integers(len(ends))]
        return " ".join(own).capitalize()

    learned = [(i, text(i % 5 == 0, endings[:6])) for i in range(400)]
    asked = [(1000 + i, text(i % 2, endings[6:])) for i in range(60)]  # only forms not seen before
    docs = spark.createDataFrame(learned + asked, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(400)] + [(None, 1), (3, None), (5000, 1)], "doc_id long, toxic int")
    model = fit_toxicity(docs, labels)
    scores = {r.doc_id: r.s for r in docs.select("doc_id", toxicity_of(F.col("text"), model).alias("s")).collect()}
    assert all((scores[1000 + i] >= 0.5) == bool(i % 2) for i in range(60))
    others = documents.select("text", toxicity_of(F.col("text"), model).alias("s")).collect()
    assert all(0 <= r.s < 0.5 for r in others if "z" not in (r.text or "").split()) and all(0 <= r.s <= 1 for r in others)
    blank = fit_toxicity(docs, labels.limit(0))
    assert all(r.s < 0.5 for r in docs.select(toxicity_of(F.col("text"), blank).alias("s")).collect())
    assert stems("It's a LONGWORD") == ["it$", "s$", "a$", "longwo"] and stems(None) == []


def test_evidence_too_large_for_tasks_gives_the_same_scores(spark, documents, monkeypatch):
    insults = ["zurg", "qxil", "vompf"]  # made up for this test
    texts = [(i, f"Calm words about day{i % 7} " * 3 + (insults[i % 3] if i % 4 == 0 else "")) for i in range(240)]
    docs = spark.createDataFrame(texts, "doc_id long, text string").unionByName(documents.select(F.col("doc_id") + 1000, "text").toDF("doc_id", "text"))
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(240)], "doc_id long, toxic int")

    def scores() -> dict:
        return {r.doc_id: r.toxicity for r in with_toxicity(docs, fit_toxicity(docs, labels)).collect()}

    sent = scores()
    monkeypatch.setattr("refinery.llm.toxicity.MOST_STEMS", 3)
    joined = scores()
    assert sent.keys() == joined.keys() and all(abs(sent[k] - joined[k]) < 1e-6 for k in sent)
    assert all((joined[i] >= 0.5) == (i % 4 == 0) for i in range(240))
