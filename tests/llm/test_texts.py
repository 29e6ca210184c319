"""Tokenizers against their libraries, near-duplicates against all pairs, and the classifiers."""

import random
import tracemalloc
import zlib

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import refinery.llm.near_duplicates as near_duplicates_module
from refinery.llm.common import tokenizer_bytes
from refinery.llm.language_mixture import fit_languages, infer_language, language_of
from refinery.llm.near_duplicates import near_duplicates, one_of_each, shingles
from refinery.llm.page_text import fit_pages, main_text
from refinery.llm.quality_additive import fit_quality, quality_of
from refinery.llm.sentence_pieces import decoded, encode_batches, encoded, encoder
from refinery.llm.source_mixing import mixed
from refinery.llm.token_archive import compress, expand, read_ids, read_stretches, token_index, write_tokens
from refinery.llm.token_counts import token_count


def test_pieces_equal_the_library_and_decode_to_the_text(documents, tokenizers):
    model = tokenizer_bytes("piece_bpe_32k.model", tokenizers)
    lib = sentencepiece.SentencePieceProcessor(model_proto=model)
    rows = documents.select("text", encoded(F.col("text"), model).alias("ids")).select("*", decoded(F.col("ids"), model).alias("back")).collect()
    assert all(r.ids == lib.encode(r.text or "") and r.back == (r.text or "") for r in rows)


def test_what_an_encoder_remembers_of_many_words_stays_small(tokenizers):
    found = encoder.__wrapped__(tokenizer_bytes("piece_bpe_32k.model", tokenizers))
    tracemalloc.start()
    for i in range(250):  # made-up words, all different
        found.encode(" ".join(f"word{chr(97 + j % 26)}{i * 1000 + j}" for j in range(1000)))
    held = tracemalloc.get_traced_memory()[0]
    tracemalloc.stop()
    assert held < 35 << 20


def test_ids_of_many_long_texts_are_handed_on_in_portions(tokenizers):
    model = tokenizer_bytes("piece_bpe_32k.model", tokenizers)
    texts = ["one two" + " one two" * 99_999] * 7 + [None, ""]
    portions = list(encode_batches([pa.array(texts), pa.array([], pa.string())], model))
    assert [len(p) for p in portions] == [3, 3, 3]
    want = encoder(model).encode("one two").tolist() * 100_000
    assert [ids for p in portions for ids in p.to_pylist()] == [want] * 7 + [[], []]


def test_token_counts_equal_the_library(documents, tokenizers):
    raw = tokenizer_bytes("word_bpe_49k.json", tokenizers)
    lib = Tokenizer.from_str(raw.decode())
    for r in documents.select("text", token_count(F.col("text"), raw).alias("n")).collect():
        assert r.n == len(lib.encode(r.text or "", add_special_tokens=False).ids), r.text


def test_token_files_give_back_every_id(spark, documents, tokenizers, tmp_path):
    raw, at = tokenizer_bytes("byte_bpe_50k.json", tokenizers), 0
    lib = Tokenizer.from_str(raw.decode())
    write_tokens(documents, str(tmp_path / "tokens"), raw, end_id=2)
    found = token_index(spark, str(tmp_path / "tokens")).orderBy("key").collect()
    for r, d in zip(found, documents.orderBy("doc_id").collect(), strict=True):
        ids = np.array([*lib.encode(d.text or "", add_special_tokens=False).ids, 2], dtype="<u4")
        assert (r.key, r.start, r.n_tokens, r.ids_crc32) == (d.doc_id, at, len(ids), zlib.crc32(ids))
        at += len(ids)


def test_stretches_are_read_from_token_files(spark, documents, tokenizers, tmp_path, monkeypatch):
    monkeypatch.setattr("refinery.llm.token_archive.BLOCK_IDS", 1000)
    raw, path = tokenizer_bytes("byte_bpe_50k.json", tokenizers), str(tmp_path / "tokens")
    lib = Tokenizer.from_str(raw.decode())
    write_tokens(documents, path, raw, end_id=2)
    ids = [i for d in documents.orderBy("doc_id").collect() for i in [*lib.encode(d.text or "", add_special_tokens=False).ids, 2]]
    asked = [(0, len(ids)), (0, 1), (7, 1500), (7, 1500), (999, 1001), (len(ids) - 3, len(ids) + 50), (-5, 4), (3, 3), (len(ids), len(ids) + 1), (None, 5), (5, None)]
    found = {}
    for r in read_stretches(spark, path, spark.createDataFrame(asked, "start long, stop long")).orderBy("at").collect():
        part = found.setdefault((r.start, r.stop), [])
        assert r.at == max(r.start, 0) + len(part)
        part += r.ids
    assert found == {(a, b): ids[max(a, 0) : b] for a, b in asked if a is not None and b is not None and ids[max(a, 0) : b]}


def test_any_stretch_of_a_compressed_block_can_be_read():
    rng = np.random.default_rng(1)
    for size, kinds in ((0, 1), (1, 1), (5000, 1), (5000, 3), (5000, 400)):
        ids = rng.integers(0, kinds, size).astype(np.uint32)
        base, rules, lengths, symbols = compress(ids)
        assert (expand(base, rules, symbols) == ids).all()
        for a, b in np.sort(rng.integers(0, size + 1, (20, 2)), axis=1):
            assert (read_ids(base, rules, lengths, symbols, a, b) == ids[a:b]).all()
    assert len(symbols) <= size and len(compress(np.zeros(5000, dtype=np.uint32))[3]) < 50


def test_near_duplicates_equal_a_comparison_of_all_pairs(spark):
    rng, words = random.Random(3), [f"w{i}" for i in range(500)]
    texts = [" ".join(rng.choices(words, k=80)) for _ in range(30)]
    for t in texts[:15]:
        for changes in (0, 1, 2, 3, 6):
            copy = t.split()
            for i in rng.sample(range(80), changes):
                copy[i] = rng.choice(words)
            texts.append(" ".join(copy))
    texts += [None, "", " ", "A b", "a B", "b a"]
    sets, root = [set(shingles(t).tolist()) for t in texts], list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if sets[i] and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j]):
                a, b = root[i], root[j]
                root = [min(a, b) if r in (a, b) else r for r in root]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = near_duplicates(docs).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in found} == {i: (len(sets[i]), r, r == i) for i, r in enumerate(root)}
    kept = one_of_each(docs.withColumn("kept", F.lit("mine")).unionByName(spark.createDataFrame([(None, "x", "mine"), (0, texts[0], "mine")], "doc_id long, text string, kept string")))
    assert sorted(r.doc_id for r in kept.collect() if r.doc_id is not None) == sorted(set(root)) and kept.columns == ["doc_id", "text", "kept"]


@pytest.mark.parametrize("sent", [0, near_duplicates_module.KEYS_SENT])
def test_whole_documents_are_shuffled_only_for_long_lists_of_keys(spark, monkeypatch, sent):
    monkeypatch.setattr(near_duplicates_module, "KEYS_SENT", sent)
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        kept = one_of_each(spark.createDataFrame([(3, "a b c"), (1, "a b c"), (2, "d"), (2, "d"), (None, "d")], "doc_id long, text string"))
        assert sorted((r.doc_id or 0, r.text) for r in kept.collect()) == [(0, "d"), (1, "a b c"), (2, "d")]
        assert ("SortMergeJoin" in kept._jdf.queryExecution().executedPlan().toString()) == (sent == 0)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)


def test_an_original_is_linked_with_all_its_copies(spark):
    rng, words = random.Random(8), [f"w{i}" for i in range(5000)]
    texts = [rng.choices(words, k=200)]
    for _ in range(1000):  # similar to the original, but not to each other
        copy = list(texts[0])
        for i in rng.sample(range(200), 5):
            copy[i] = rng.choice(words)
        texts.append(copy)
    sets = [set(shingles(" ".join(t)).tolist()) for t in texts]
    linked = {i for i, s in enumerate(sets) if 100 * len(s & sets[0]) >= 75 * len(s | sets[0])}
    found = near_duplicates(spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")).collect()
    assert len(linked) > 900 and linked <= {r.doc_id for r in found if r.component_id == 0}


def test_languages_of_mixed_and_empty_texts(spark, documents):
    one, two = "the house and the garden with a green door ", "la maison et le jardin avec une porte verte "
    model = fit_languages(spark.createDataFrame([(one * 20, "en"), (two * 20, "fr"), (None, "fr"), (one, None)], "text string, lang string"))
    assert infer_language(two * 3, model) == ("fr", 1.0) and infer_language("12 !!", model) == infer_language(None, model) == ("und", 0.0)
    lang, share = infer_language(one * 30 + two * 10, model)
    assert lang == "en" and 0.6 < share < 0.9
    assert fit_languages(documents.limit(0)).languages == ()
    assert documents.select(language_of(F.col("text"), model)).count() == documents.count()


def test_quality_learns_from_labels(spark, documents):
    texts = [(i, "plain words in a calm sentence. " * (i % 7 + 1) if i % 2 else "BUY!!! NOW%%% ### " * (i % 5 + 1)) for i in range(200)]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(100)] + [(None, 1), (5, None), (999, 1)], "doc_id long, quality int")
    scored = docs.select("doc_id", quality_of(F.col("text"), fit_quality(docs, labels)).alias("s")).collect()
    assert all((r.s >= 0.5) == bool(r.doc_id % 2) for r in scored)
    prior = fit_quality(docs, labels.limit(0))
    assert all(0 <= r[0] <= 1 for r in documents.select(quality_of(F.col("text"), prior)).collect())


def test_mix_reaches_targets_with_a_large_and_a_missing_source(spark, documents):
    docs = spark.range(6000).select(F.col("id").alias("doc_id"), F.repeat(F.lit("w "), (F.col("id") % 9).cast("int")).alias("text"), F.when(F.col("id") % 3 > 0, F.lit("big")).when(F.col("id") % 2 == 0, F.lit("a")).alias("source"))
    found = mixed(docs).groupBy("doc.source").agg(F.sum(F.col("size") * F.col("copies")).alias("taken"), F.max("target").alias("target"), F.max("copies").alias("most"), F.sum("size").alias("size"), F.max("source_size").alias("source_size")).collect()
    assert len(found) == 3 and all(abs(r.taken - r.target) < 40 and r.most <= 2 and r["size"] == r.source_size for r in found)
    assert abs(sum(r.target for r in found) - 1.5 * sum(r.source_size for r in found)) < 1
    assert mixed(documents).count() == documents.count() and mixed(documents.limit(0)).count() == 0


def test_page_text_keeps_the_article_only(spark):
    text = "A sentence of the article, made up for this test, with some more words in it."
    page = f"<html><head><title>T</title><script>var a='<p>';</script></head><body><nav><ul><li><a href=x>Home</a></ul></nav><article><h1>Head &amp; line</h1><p>{text}<br>more<p>  B\n b </p><div class='comments'><p>{text}</p></div></article><footer>end"
    pages = spark.createDataFrame([(i, page) for i in range(50)] + [(50, None), (51, ""), (52, "<p")], "page_id long, html string")
    found = {r.page_id: r.t for r in pages.select("page_id", main_text(F.col("html"), fit_pages(pages)).alias("t")).collect()}
    assert found[0] == f"Head & line\n{text} more\nB b" and found[50] == found[51] == found[52] == ""
