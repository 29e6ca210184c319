"""Products that the same customers buy."""

from __future__ import annotations

import math
from collections.abc import Iterator
from decimal import Decimal

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from refinery.sources.tables import stored


def bought_together(purchases: DataFrame, share: float | str = 0.01) -> DataFrame:
    """Pairs of products that at least this share of all customers have both bought.

    `purchases` has customer_name and product, without nulls; repeats change nothing. A pair
    can't have more customers than either product, so rarer products are left out first.
    Tasks multiply blocks of the customer-by-product matrix, and only their sums are
    shuffled, not each customer's pairs. lift compares with chance: 1 is what independent
    purchases would give.
    """
    bought = stored(purchases.select("customer_name", "product").distinct(), "purchases")
    n = bought.select("customer_name").distinct().count()
    least = max(1, math.ceil(Decimal(str(share)) * n))
    products = stored(bought.groupBy("product").agg(F.count("*").alias("customers")).filter(F.col("customers") >= least), "products")
    baskets = bought.join(products, "product", "left_semi").groupBy("customer_name").agg(F.collect_list("product").alias("products"))

    def count_pairs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        cells, tile = 1 << 24, 256
        for pdf in batches:
            names, code = np.unique(np.concatenate(pdf["products"].to_list()), return_inverse=True)
            size = pdf["products"].map(len).to_numpy()
            customer, height = np.repeat(np.arange(len(size)), size), max(1, cells // len(names))
            for top in range(0, len(size), height):
                own = (customer >= top) & (customer < top + height)
                block = np.zeros((min(height, len(size) - top), len(names)), dtype=np.float32)
                block[customer[own] - top, code[own]] = 1
                for left in range(0, len(names), tile):
                    both = np.triu(block[:, left : left + tile].T @ block[:, left:], 1)
                    a, b = np.nonzero(both)
                    yield pd.DataFrame({"product_a": names[left + a], "product_b": names[left + b], "n": both[a, b].astype(np.int64)})

    pairs = baskets.select("products").mapInPandas(count_pairs, "product_a string, product_b string, n long")
    pairs = pairs.groupBy("product_a", "product_b").agg(F.sum("n").alias("customers")).filter(F.col("customers") >= least)
    for side in "ab":
        pairs = pairs.join(products.select(F.col("product").alias(f"product_{side}"), F.col("customers").alias(f"customers_{side}")), f"product_{side}")
    lift = F.col("customers") * F.lit(float(n)) / (F.col("customers_a").cast("double") * F.col("customers_b"))
    return pairs.select("product_a", "product_b", "customers", "customers_a", "customers_b", lift.alias("lift"))
