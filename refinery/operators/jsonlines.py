"""JSON Lines order exports held as text: parse each line, keep corrupt ones visible."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from refinery.functions.numbers import parse_number, parse_whole
from refinery.functions.text import is_blank

# Top-level order fields read from each line; every value is read as text first, so
# numbers and numeric strings parse alike. Nested and other keys are dropped.
LINE_SCHEMA = (
    "id string, customer_name string, customer_id string, product string, "
    "amount string, quantity string, status string"
)
TEXT_FIELDS = ("id", "customer_name", "customer_id", "product", "amount", "quantity", "status")


def json_object(text: Column, schema: str) -> Column:
    """The fields of a text that is one JSON object and nothing else; NULL for any other text.

    Of a repeated key the last value counts. The text is read as a list's only element:
    what follows the object, or a second one, then makes the list invalid or longer.
    """
    found = F.from_json(F.concat(F.lit("["), text, F.lit("]")), f"array<struct<{schema}>>", {"allowSingleQuotes": "false"})
    return F.when(F.size(found) == 1, found[0])


def parse_lines(df: DataFrame, line: str = "line", keep: tuple[str, ...] = ("source_file",)) -> DataFrame:
    """One row per non-blank line: the order fields as text, and `corrupt_record`
    holding the line as written when it is not a JSON object (all fields NULL then)."""
    rows = df.filter(~is_blank(line)).withColumn("_j", json_object(F.col(line), LINE_SCHEMA))
    bad = F.col("_j").isNull()
    return rows.select(
        *keep,
        *[F.when(~bad, F.col(f"_j.{f}")).alias(f) for f in TEXT_FIELDS],
        F.when(bad, F.col(line)).alias("corrupt_record"),
    )


def json_orders(df: DataFrame, line: str = "line", keep: tuple[str, ...] = ("source_file",)) -> DataFrame:
    """Parsed lines with amount as double and quantity truncated to int."""
    text = parse_lines(df, line, keep)
    return text.select(
        *keep,
        "id",
        "customer_name",
        "customer_id",
        "product",
        parse_number("amount").alias("amount"),
        parse_whole("quantity").alias("quantity"),
        "status",
        "corrupt_record",
    )


def key_sets(df: DataFrame, line: str = "line") -> DataFrame:
    """Adds key_set: the distinct top-level keys of a JSON-object line sorted by code
    point and joined with ','; NULL for empty lines and lines that are not objects."""
    keys = F.when(json_object(F.col(line), "id string").isNotNull(), F.json_object_keys(F.col(line)))
    return df.withColumn("key_set", F.array_join(F.array_sort(F.array_distinct(keys)), ","))
