"""The nearest known name of each misspelt one, by edit distance."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from refinery.functions.text import name_normal_form


def _segment(length: Column, i: Column, parts: int) -> tuple[Column, Column]:
    """Start (from 0) and size of part i of a text that is cut into equal parts."""
    cut = lambda at: F.floor(at * length / parts).cast("int")
    return cut(i), cut(i + 1) - cut(i)


def nearest_names(names: DataFrame, known: DataFrame, max_distance: int = 3) -> DataFrame:
    """(name, suggestion, distance): the known name that the fewest edits lead to, for names
    with one at most max_distance edits away; ties go to the smallest.

    Both inputs have a column `name`, compared by normal form. If d edits turn one text into
    another that is cut into d + 1 parts, one part is untouched, and has moved by at most d
    places. So only names that share such a part are compared, and none is missed.
    """
    d, parts = max_distance, max_distance + 1
    formed = lambda df: df.select("name").filter("name is not null").distinct().withColumn("form", name_normal_form("name")).withColumn("length", F.char_length("form"))
    start, size = _segment(F.col("known_length"), F.col("part"), parts)
    numbered = F.explode(F.sequence(F.lit(0), F.lit(d))).alias("part")

    index = formed(known).groupBy("form", F.col("length").alias("known_length")).agg(F.min("name").alias("suggestion"))
    index = index.select(F.col("form").alias("known_form"), "known_length", "suggestion", numbered)
    index = index.withColumn("piece", F.substring("known_form", start + 1, size))

    lengths = F.explode(F.sequence(F.greatest(F.lit(0), F.col("length") - d), F.col("length") + d)).alias("known_length")
    # Few names make many pieces, so they are dealt out to all tasks before that.
    spread = formed(names).repartition(int(names.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    probes = spread.select("name", "form", "length", lengths).select("*", numbered)
    first, last = F.greatest(F.lit(0), start - d), F.least(start + d, F.col("length") - size)
    pieces = F.transform(F.when(first <= last, F.sequence(first, last)), lambda at: F.substring("form", at + 1, size))
    probes = probes.select("name", "form", "known_length", "part", F.explode(F.array_distinct(pieces)).alias("piece"))

    # Pieces are many more than their names let Spark expect: too many to broadcast.
    pairs = probes.join(index.hint("merge"), ["known_length", "part", "piece"])
    pairs = pairs.select("name", "suggestion", F.levenshtein("form", "known_form", d).alias("distance")).filter("distance >= 0")
    best = pairs.groupBy("name").agg(F.min(F.struct("distance", "suggestion")).alias("best"))
    return best.select("name", "best.suggestion", "best.distance")
