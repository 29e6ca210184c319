"""The corpus pipeline over small made-up documents."""

import random

import corpus_pipeline
from pyspark.sql import functions as F

WORDS = {
    "en": "the house and garden with green door where they often sit after long days reading old letters from their friends".split(),
    "fr": "la maison et le jardin avec une porte verte où ils lisent souvent les vieilles lettres que leurs amis ont écrites".split(),
}
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_stages_drop_repeats_and_poor_texts_and_encode_the_rest(spark, tokenizers, tmp_path):
    rng, rows, labels = random.Random(4), [], []
    for i in range(240):
        lang = "en" if i % 2 else "fr"
        text = " ".join(rng.choices(WORDS[lang], k=60)) + "."
        poor = i % 6 == 0
        rows.append((i, "BUY!!! NOW%%% ### " + text.upper().replace(" ", " $$ ") if poor else text, lang, f"s{i % 3}"))
        labels.append((i, int(not poor), 0))
    good = rows[1]
    rows += [(1000 + i, good[1], "en", "s1") for i in range(20)] + [(2000, None, None, None), (2001, "", "en", "s1"), (2002, "12 34 !!", None, None)]
    docs = spark.createDataFrame([(*r, len(r[1] or "")) for r in rows], SCHEMA)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")

    kept = docs
    for name, stage in corpus_pipeline.STAGES[:3]:
        kept = stage(spark, kept, str(tmp_path))
        assert kept.columns == docs.columns, name
    assert sorted(r.doc_id for r in kept.select("doc_id").collect()) == [i for i in range(240) if i % 6]

    found = corpus_pipeline.run(spark, str(tmp_path))
    assert found.filter((F.col("n_pieces") > 0) & (F.col("doc_id") < 240) & (F.col("doc_id") % 6 > 0)).count() == found.count() > 200


def test_no_documents_give_no_result(spark, tokenizers, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
