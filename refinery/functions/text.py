"""Text column helpers: blanks, trimming and normal forms of names."""

from __future__ import annotations

import sys
import unicodedata

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def blank_to_null(c: Column | str) -> Column:
    """Empty text reads as NULL, as a CSV reader would give it."""
    c = col_of(c)
    return F.nullif(c, F.lit(""))


def trim_spaces(c: Column | str) -> Column:
    """Strip outer U+0020 spaces only; tabs, no-break spaces and inner text stay."""
    return F.trim(col_of(c))


def clean_text(c: Column | str) -> Column:
    """Cast to text, empty as NULL, outer spaces removed."""
    return trim_spaces(blank_to_null(col_of(c).cast("string")))


# Characters counted as white space when a value is judged blank.
BLANK_PATTERN = r"^[ \t\r\n]*$"


def is_blank(c: Column | str) -> Column:
    """Non-NULL text that is empty or holds only spaces, tabs, CR or LF."""
    return col_of(c).rlike(BLANK_PATTERN)


# Python workers unpickle UDFs; shipping this module by value means they need no
# installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _normal_form(s: str | None) -> str | None:
    if s is None:
        return None
    return " ".join(unicodedata.normalize("NFKC", s).lower().split())


@F.pandas_udf(StringType())
def _normal_form_batch(names: pd.Series) -> pd.Series:
    return names.map(_normal_form)


def name_normal_form(c: Column | str) -> Column:
    """NFKC, lower-cased, outer white space removed, inner white-space runs made one space.

    Spark has no built-in for Unicode compatibility normalisation, so this one step
    runs as an Arrow-batched pandas function over whole column batches.
    """
    return _normal_form_batch(col_of(c))
