"""Main text of pages with odd markup; all pages are made up for these tests."""

import time

import pytest
from pyspark.sql import functions as F

from refinery.llm.page_text import fit_pages, main_text, parse_page

LINES = [f"Sentence {i} of the article, with enough words in it to be one." for i in range(4)]


def _page(article: str, body: str = "") -> str:
    inside = "".join(f"<p>{line}</p>" for line in LINES)
    return f"<html><body {body}><nav><ul><li><a href=/>Home</a><li><a href=/b>News</a></ul></nav><{article}><h1>Head</h1>{inside}<p class='comment'>I disagree with every sentence of this article!</p></{article}><footer><p>All rights reserved by the owner of this page.</p></footer>"


@pytest.mark.parametrize("article", ["article", "div"])
def test_comments_and_frames_stay_out_with_and_without_article_tags(spark, article):
    pages = spark.createDataFrame([(_page(article, "class='has-sidebar'"),)] * 40, "html string")
    found = {r.t for r in pages.select(main_text(F.col("html"), fit_pages(pages)).alias("t")).collect()}
    assert found == {"\n".join(["Head", *LINES])}


def test_apostrophes_open_no_value():
    page = parse_page("<p title=it's>First text here</p><p>Second doesn't end</p><p title=\"never closed>Third</p>")
    assert [text for _, text in page.texts] == ["First text here", "Second doesn't end", "Third"]


@pytest.mark.parametrize("piece", ["<p title=\"a 'b>text ", "<div>", "<b x='", "<li><div>", "</p>"])
def test_time_grows_with_the_length_of_the_page(piece):
    def seconds(times: int) -> float:
        start = time.process_time()
        parse_page(piece * times)
        return time.process_time() - start

    seconds(1000)
    assert seconds(40000) < 25 * seconds(4000) + 0.5
