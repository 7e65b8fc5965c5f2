"""Text of web pages. The small pages are made up, some of them broken on purpose."""

from __future__ import annotations

import html
import os
import re
import time

import pytest

from tessera.functions.html import read_page
from tessera.plans.pages import extract_pages, page_text_extraction_job

CASES = [
    (None, (None, None, "", False)),
    ("", (None, None, "", False)),
    ("plain text", (None, None, "plain text", False)),
    ("<html lang=en><head><title> A &amp;\u00a0 B </title></head><body>x</body></html>", ("A & B", "en", "x", True)),
    ("<HTML LANG='pt-BR'><HEAD><TITLE>a</TITLE><TITLE>b</TITLE></HEAD>one<BR>two</HTML >", ("a", "pt-BR", "one two", True)),
    ("<p>a<!-- <p>b</p> -->c<!DOCTYPE x>d<!-->e<!--->f<!-- g --!>h</p>", (None, None, "a c d e f h", False)),
    ("a<script>if (x < 1) { t = '</p>' + \"<style>\" }</script>b<style>p > a {}</style>c", (None, None, "a b c", False)),
    ("&lt;b&gt; &eacute;&#233;&#xE9; &copy 2 &unknown; &amp;lt;", (None, None, "<b> ééé © 2 &unknown; &lt;", False)),
    ("1 < 2 <3 a<b>c <", (None, None, "1 < 2 <3 a c <", False)),
    ("<a title='x > y' href=\"a>b\" data-x=1>link</a><a b'c>d'>e", (None, None, "link d'>e", False)),
    ("<html lang=\"de\"><head><title>cut &auml; o", ("cut ä o", "de", "", False)),
    ("<head><meta><body>open head</body></html>", (None, None, "open head", True)),
    ("text <a href=\"never closed>more</a></html>", (None, None, "text", False)),
    ("text <!-- never closed </html>", (None, None, "text", False)),
    ("a<script>var x = '</html>'", (None, None, "a", False)),
    ("<html><body>outer <html lang=fr><head><title>inner</title></head>inside</html> after", ("inner", "fr", "outer inside after", True)),
    ("<html lang><title></title>\u2003 \x0b\n</html>", ("", "", "", True)),
]


@pytest.mark.parametrize("page, want", CASES)
def test_pages_with_known_text(page, want):
    assert tuple(read_page(page)) == want


@pytest.mark.parametrize("part", ["<", "<a ", "<a b='", "<!--", "</", "<script>", "<title>", "&amp;", "<p>x</p>", "<a =", "<html lang='"])
def test_long_pages_take_no_more_than_their_length(part):
    start = time.monotonic()
    read_page(part * 100_000)
    assert time.monotonic() - start < 5


def simple_text(page: str) -> str:
    """Enough for tidy pages."""
    page = re.sub(r"(?is)<!--.*?-->|<(head|script|style)\b.*?</\1>|<[^>]*>", " ", page)
    return " ".join(html.unescape(page).split())


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_pages_of_a_table(spark, data_dir, folder):
    path = os.path.join(data_dir, folder)
    pages = {r.page_id: r for r in spark.read.parquet(f"{path}/pages.parquet").collect()}
    rows = page_text_extraction_job(spark, path).collect()
    assert len(rows) == len(pages)
    for r in rows:
        page = pages[r.page_id].html
        assert r.location == pages[r.page_id].url
        assert r.complete == ("</html>" in (page or "")) == (r.error is None)
        if r.complete:
            assert r.content == simple_text(page)
            assert r.title == html.unescape(re.search("<title>(.*?)</title>", page)[1]).strip() and r.lang == re.search('<html lang="(.*?)"', page)[1]


def test_no_pages(spark):
    assert extract_pages(spark.createDataFrame([], "page_id long, url string, html string")).collect() == []
