import os

import pytest
from pyspark.sql import Row


@pytest.fixture(scope="session")
def tokenizers():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return folder


#: Texts made up for the tests: null, empty, blank, odd characters, repeats, and a very long one.
TEXTS = [
    None, "", "   ", "one two", "It's 'tis, we'll go -- 12,5 times!\n\n  Next\tline ", "a  b   c \n d", "été ÀÉ ß Ünï İ Σας", "中文 字 한국어 a中b", "é x y z \x00 \x1c",
    "x <|endoftext|> y<|startoftext|>", "12345 !!! ??? ###", "same words in both texts of this pair", "same words in both texts of this pair", "loong" * 3000 + " word" * 5000,
]


@pytest.fixture(scope="session")
def documents(spark):
    """The texts with a column named like a result, and nulls in every other column."""
    rows = [Row(doc_id=i, text=t, lang=None if i % 3 else "en", source=None if i % 4 == 0 else f"s{i % 3}", score="mine") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, score string")
