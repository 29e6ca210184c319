"""Corpus jobs over a folder of tables, each returning one row per document, vector or page.

Models learn from a fixed part of the documents only; `held_out` marks the others, on
which their accuracy can be measured.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from refinery.llm.common import fold, tokenizer_bytes
from refinery.llm.language_mixture import fit_languages, language_of
from refinery.llm.near_duplicates import near_duplicates
from refinery.llm.page_text import fit_pages, main_text
from refinery.llm.quality_additive import fit_quality, quality_of
from refinery.llm.ranked_search import best_documents
from refinery.llm.sentence_pieces import decoded, encoded
from refinery.llm.source_mixing import mixed
from refinery.llm.token_archive import token_index, write_tokens
from refinery.llm.token_counts import token_count
from refinery.llm.toxicity import fit_toxicity, with_toxicity
from refinery.llm.vector_duplicates import linked_vectors
from refinery.llm.vector_search import nearest_vectors
from refinery.sources.tables import read_table, scratch_dir


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The main language of every document, learned from three quarters of them."""
    docs = read_table(spark, folder, "documents").withColumn("held_out", fold(F.col("doc_id"), 4) == 2)
    model = fit_languages(docs.filter(~F.col("held_out")))
    return docs.select("doc_id", "held_out", language_of(F.col("text"), model).alias("found")).select("doc_id", "held_out", "found.*")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality score of every document, learned from two thirds of the labels."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    model = fit_quality(docs, labels.filter(fold(F.col("doc_id"), 3) != 1))
    scored = docs.select("doc_id", (fold(F.col("doc_id"), 3) == 1).alias("held_out"), quality_of(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-duplicate documents, and which document of each group to keep."""
    return near_duplicates(read_table(spark, folder, "documents"))


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of all sources takes."""
    rows = mixed(read_table(spark, folder, "documents"))
    return rows.select("doc.doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Every document as SentencePiece ids, and whether they decode to the same text."""
    model = tokenizer_bytes("piece_bpe_32k.model")
    docs = read_table(spark, folder, "documents").select("doc_id", "text", encoded(F.col("text"), model).alias("piece_ids"))
    same = decoded(F.col("piece_ids"), model) == F.coalesce("text", F.lit(""))
    return docs.select("doc_id", F.size("piece_ids").cast("long").alias("n_pieces"), "piece_ids", same.alias("round_trip"))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Writes every document to compressed token files and reads their index back."""
    path = scratch_dir(spark, "tokens")
    write_tokens(read_table(spark, folder, "documents"), path, tokenizer_bytes("byte_bpe_50k.json"), end_id=2)
    return token_index(spark, path).withColumnRenamed("key", "doc_id")


def document_token_counts(spark: SparkSession, folder: str, limit: int = 2048) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of `limit` tokens."""
    count = token_count(F.col("text"), tokenizer_bytes("word_bpe_49k.json"))
    docs = read_table(spark, folder, "documents").select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), count.alias("n_tokens"))
    return docs.withColumn("over_limit", F.col("n_tokens") > limit)


def vector_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of embeddings that point in nearly the same direction."""
    return linked_vectors(read_table(spark, folder, "embeddings"))


def vector_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one."""
    return nearest_vectors(read_table(spark, folder, "embeddings"), "key % 50 = 0")


def page_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page, without menus, notices and the like."""
    pages = read_table(spark, folder, "pages")
    found = pages.select("page_id", "url", main_text(F.col("html"), fit_pages(pages)).alias("text"))
    return found.withColumn("n_chars", F.length("text").cast("long"))


def documents_for_items(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 best-matching documents of every benchmark item."""
    return best_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity score of every document, learned from four fifths of the labels."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    model = fit_toxicity(docs, labels.filter(fold(F.col("doc_id"), 5) != 0))
    scored = with_toxicity(docs.select("doc_id", "text", (fold(F.col("doc_id"), 5) == 0).alias("held_out")), model, name="score").drop("text")
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
