"""What the vector operators share: which vectors count, and how a sample of them is taken."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def usable_vectors(df: DataFrame, key: str, vector: str) -> DataFrame:
    """(key, vector) of rows that have a direction: no null, nothing infinite or NaN, not all zero.

    Shorter vectors are filled up with zeros to the length of the longest.
    """
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = df.select(F.col(key).cast("long").alias("key"), F.col(vector).alias("vector"))
    rows = rows.filter(F.col("key").isNotNull() & F.col("vector").isNotNull() & finite & F.exists("vector", lambda x: x != 0))
    size = rows.agg(F.max(F.size("vector"))).first()[0] or 0
    filled = F.concat("vector", F.array_repeat(F.lit(0).cast(rows.schema["vector"].dataType.elementType), size - F.size("vector")))
    return rows.select("key", filled.alias("vector"))


def unit_rows(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """A column of equally long vectors as rows of length 1, in double precision."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if not len(column):
        return np.zeros((0, 0))
    x = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
    x = x / np.abs(x).max(axis=1, initial=0, keepdims=True)  # so that no square over- or underflows
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def sampled(rows: DataFrame, most: int) -> np.ndarray:
    """At most so many of the vectors as rows of length 1, picked by a hash of their keys."""
    found = rows.orderBy(F.xxhash64("key"), "key").limit(most).select("vector").toArrow()
    return unit_rows(found["vector"])
