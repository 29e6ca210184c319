"""refinery: order-file ETL on Spark.

Raw order exports (CSV, JSON Lines, Parquet) are cleaned, enriched from a product
catalog into a status-partitioned detail table (silver) and summarised per customer
(gold). File-arrival events are validated and can gate or drive refreshes, in batch
or with Structured Streaming. Every step is a DataFrame function built from Spark's
own expressions.
"""

__version__ = "0.1.0"
