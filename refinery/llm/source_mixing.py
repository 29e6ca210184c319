"""Mixing sources to target weights by weighted fair queueing.

Every source sends its documents in a fixed shuffled order, once and then again. A
copy's virtual finish time is the number of words its source has sent by then, divided
by the source's target. Taking copies in the order of their finish times keeps all
sources level, whatever their sizes, and the mix ends where the total budget is used up.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from refinery.llm.common import word_count
from refinery.sources.tables import stored

#: Rows that share one sort, about. More rows make more groups, not larger ones.
GROUP_ROWS = 20_000


@dataclass(frozen=True)
class MixPlan:
    """What to mix: the weights repeat over the sources in code-point order, null last."""

    weights: tuple[int, ...] = (3, 1, 2)
    budget_share: float = 1.5
    most_passes: int = 2
    seed: int = 17


def source_targets(sources: DataFrame, plan: MixPlan = MixPlan()) -> DataFrame:
    """(source, source_size) -> the same with each source's target.

    The budget is shared by weight. No target exceeds `most_passes` times the source's
    size; what a full source leaves over is shared among the others again. Ordered by
    cap / weight, full sources come first, so one running sum finds the common level.
    """
    weights = F.array(*[F.lit(float(w)) for w in plan.weights])
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    s = sources.withColumn("weight", F.element_at(weights, (F.row_number().over(by_name) - 1) % len(plan.weights) + 1))
    s = s.withColumn("cap", F.col("source_size") * float(plan.most_passes))
    every, filled = Window.partitionBy(), Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before = filled.rowsBetween(Window.unboundedPreceding, -1)
    budget = F.sum("source_size").over(every) * plan.budget_share
    left = budget - F.coalesce(F.sum("cap").over(before), F.lit(0.0))
    weight_left = F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    s = s.withColumn("level", F.greatest(left / weight_left, F.lit(0.0)))
    s = s.withColumn("open_level", F.max(F.when(F.col("level") * F.col("weight") < F.col("cap"), F.col("level"))).over(every))
    level = F.coalesce(F.col("open_level") * F.col("weight"), F.col("cap"))
    return s.select("source", "source_size", F.least(level, "cap").alias("target"))


def _place(key: Column, plan: MixPlan) -> Column:
    """A document's place in its source's shuffled order."""
    return F.xxhash64(key, F.lit(plan.seed))


def mix_cuts(sized: DataFrame, plan: MixPlan = MixPlan()) -> DataFrame:
    """(source, key, size) -> per source its size, target, whole passes and last place in the pass after them."""
    rows = stored(sized.select("source", "size", _place(F.col("key"), plan).alias("place")), "mix-sizes")
    total = rows.agg(F.count("*").alias("n"), F.sum("size").alias("size")).first()
    groups = max(1, total.n // GROUP_ROWS)
    targets = stored(source_targets(rows.groupBy("source").agg(F.sum("size").alias("source_size")), plan), "mix-targets")

    # Words that a source has sent up to and including each document, in one pass.
    rows = rows.withColumn("part", F.floor((F.col("place") / 2.0**64 + 0.5) * groups))
    parts = rows.groupBy("source", "part").agg(F.sum("size").alias("part_size"))
    earlier = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select(F.col("source").alias("s"), F.col("part").alias("p"), F.coalesce(F.sum("part_size").over(earlier), F.lit(0)).alias("before"))
    sums = rows.withColumn("sent", F.sum("size").over(Window.partitionBy("source", "part").orderBy("place")))
    sums = sums.join(parts, F.col("source").eqNullSafe(F.col("s")) & (F.col("part") == F.col("p"))).select("source", "place", "size", (F.col("sent") + F.col("before")).alias("sent"))

    # Finish times of all copies. Copies beyond a time of 2 are never reached: by 1 all targets are met.
    copies = (
        sums.join(targets.withColumnRenamed("source", "s"), F.col("source").eqNullSafe(F.col("s")))
        .filter("target > 0")
        .withColumn("copy", F.explode(F.sequence(F.lit(0), F.lit(plan.most_passes - 1))))
        .withColumn("finish", (F.col("copy") * F.col("source_size") + F.col("sent")) / F.col("target"))
        .select("source", "place", "copy", "size", "finish")
    )
    copies = stored(copies, "mix-copies")

    # Ranges of finish times: only the range in which the budget ends has to be sorted.
    budget = (total.size or 0) * plan.budget_share
    ranges = copies.groupBy(F.floor(F.col("finish") * groups).alias("range")).agg(F.sum("size").alias("size"))
    so_far = ranges.withColumn("end", F.sum("size").over(Window.orderBy("range")))
    last = so_far.filter(F.col("end") > budget).orderBy("range").first()
    if last:
        inside = copies.filter(F.floor(F.col("finish") * groups) == last.range)
        running = inside.withColumn("end", F.sum("size").over(Window.orderBy("finish")) + (last.end - last.size))
        over = running.filter(F.col("end") > budget).agg(F.min("finish")).first()[0]
        copies = copies.filter(F.col("finish") < over)
    cuts = copies.groupBy("source").agg(F.max(F.struct("copy", "place")).alias("last"))
    return targets.join(cuts.withColumnRenamed("source", "s"), F.col("source").eqNullSafe(F.col("s")), "left").select("source", "source_size", "target", "last")


def mixed(docs: DataFrame, plan: MixPlan = MixPlan(), key: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """One row per document: struct `doc` with its own columns, size, source_size, target and copies.

    `copies` says how often the mix takes the document. Null and empty texts have size 0.
    Rows with equal keys in one source share a place, so all of them are taken or none.
    Reruns give the same mix, in whatever order the rows come.
    """
    sized = docs.select(F.struct("*").alias("doc"), F.col(source).alias("source"), F.col(key).alias("key"), word_count(F.col(text)).alias("size"))
    cuts = stored(mix_cuts(sized, plan), "mix-cuts").withColumnRenamed("source", "s")
    in_last = F.when(_place(F.col("key"), plan) <= F.col("last.place"), 1).otherwise(0)
    copies = F.coalesce(F.col("last.copy") + in_last, F.lit(0))
    return sized.join(cuts, F.col("source").eqNullSafe(F.col("s"))).select("doc", "size", "source_size", "target", copies.alias("copies"))
