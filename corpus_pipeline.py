"""From raw documents to encoded training text, in five stages.

Each stage takes the documents that the one before it kept and returns them as a table
with the same columns; the last one adds their piece ids. `run` writes every stage's
result and reads it again, so a failed stage starts over from finished files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from refinery.llm.common import tokenizer_bytes
from refinery.llm.language_mixture import UNDETERMINED, fit_languages, language_of
from refinery.llm.near_duplicates import one_of_each
from refinery.llm.quality_additive import fit_quality, quality_of
from refinery.llm.sentence_pieces import encoded
from refinery.llm.source_mixing import mixed
from refinery.sources.tables import read_table, stored


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps documents of which one learned language makes up at least half."""
    found = docs.select(F.struct("*").alias("doc"), language_of(F.col("text"), fit_languages(docs)).alias("found"))
    return found.filter((F.col("found.lang_pred") != UNDETERMINED) & (F.col("found.score") >= 0.5)).select("doc.*")


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps documents that are likelier good than bad, judged by the labelled ones."""
    model = fit_quality(docs, read_table(spark, sf_dir, "labels"))
    return docs.select(F.struct("*").alias("doc"), quality_of(F.col("text"), model).alias("score")).filter("score >= 0.5").select("doc.*")


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of near-duplicates."""
    return one_of_each(docs)


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Brings sources to their target weights: documents left out have no row, repeated ones have several."""
    return mixed(docs).filter("copies > 0").select("doc", F.explode(F.sequence(F.lit(1), "copies"))).select("doc.*")


def as_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with their SentencePiece ids instead of their texts."""
    ids = encoded(F.col("text"), tokenizer_bytes("piece_bpe_32k.model"))
    return docs.select("doc_id", "lang", "source", ids.alias("piece_ids")).withColumn("n_pieces", F.size("piece_ids"))


STAGES = [
    ("language ID", known_language),
    ("quality classifier", good_quality),
    ("near-duplicates", without_near_duplicates),
    ("source mixing", mixed_sources),
    ("SentencePiece encoding", as_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the folder's documents."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), "stage")
    return docs
