"""The tag scanner against the standard library's parser, on stored pages and on made-up markup."""

import os
import tracemalloc

import pandas as pd
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from corpuskit.functions.html import ALL_PARTS, SLICE_CHARS, _PageParser, page_parser, page_slices, parse_batches, parse_page, scan_tags
from corpuskit.operators.articles import parse_article_pages


def settled(html):
    return scan_tags(_PageParser("main", "MonthPage", "title", ALL_PARTS), html)


@pytest.mark.parametrize("table", ["article_pages", "index_pages", "pages"])
def test_stored_pages_are_scanned_and_equal_the_full_parse(sf0001, table):
    pages = pd.read_parquet(os.path.join(sf0001, f"{table}.parquet"), columns=["html"])["html"].dropna()
    assert all(parse_page(h) == parse_page(h, scan=False) for h in pages)
    assert sum(map(settled, pages)) > 0.9 * len(pages)


PIECES = [
    "<p>", "</p>", "<P ID='MainContent'>", "<p id=x>", "<p id=x/>", "<div>", "</div>", "<div/>", "<b>", "</b >", "<br/>", "<br>", "</br>",
    '<main class="wide MonthPage">', "</main>", '<a href="/x?a=1&amp;b=2">', '<a href="/x?a=1&copy=2">', "<a href=/x/y>", "<a\nhref='>'>",
    "<a href=x href=y>", '<a href="x"class="y">', "<a href = x>", "</a>", "<a", "<meta name=author content='A &lt; B'>", "<meta name>",
    "<title>", "</title>", "<title>A &amp; B</title>", "<title>a<b>c</b></title>", "<textarea><p></textarea>", "<script>", "</script>",
    '<script>var s = "</p>";</script>', "<script><!-- <script> --></script>", "<script/>", "<style>p{}</STYLE>", "</ script>",
    '<script type="application/ld+json">{"a": "&amp;<\\/p>"}</script>', "<template>", "</template>", "<noscript>", "</noscript>", "<iframe>",
    "<!-- a - b -->", "<!---->", "<!-->", "<!-- a -- b -->", "<!-- <p> -->", "<!--", "<!DOCTYPE html>", "<!doctype x 'y'>", "<![CDATA[x]]>",
    "<?php ?>", "</>", "< ", "<", "<3", "<é>", "&", "&amp;", "&amp", "&#233;", "&notit;", " ", "\n", "text", " café ", " ", "\x00", ">", '"',
]


@settings(max_examples=3000, deadline=None)
@given(st.lists(st.sampled_from(PIECES), max_size=12).map("".join))
def test_any_markup_gives_the_same_page(html):
    assert parse_page(html) == parse_page(html, scan=False)


@pytest.mark.parametrize("doubtful", ['<a href="?a&copy=1">', "<p id = x>", "<!-- a -- b -->", "<iframe>", "<script>", "<title><b></title>", "<p"])
def test_doubtful_markup_is_left_to_the_full_parser(doubtful):
    assert settled("<p>a</p>") and not settled(f"<p>a</p>{doubtful}")


def test_very_long_texts():
    for long in ("<p>" + "a < b & c " * 20_000, "<p " + "x " * 20_000, "<!--" + "-a" * 20_000, "<p>" * 20_000):
        assert parse_page(long) == parse_page(long, scan=False)


def test_pages_are_parsed_in_short_runs(spark):
    made_up = [f"<title>{i}</title>" + "<p>x</p>" * n for i, n in enumerate([0, 70_000, 70_000, 200_000, 1, 1])]
    runs = list(page_slices(pd.Series([*made_up, None])))
    assert [len(r) for r in runs] == [2, 1, 1, 3] and [h for r in runs for h in r] == [*made_up, None]
    assert all(len(r) == 1 or r.str.len().sum() <= SLICE_CHARS for r in runs)
    table = spark.createDataFrame(list(enumerate([*made_up, None])), "id int, html string").coalesce(1)
    parsed = table.select("id", page_parser()("html").alias("page")).selectExpr("id", "page.first_text", "size(page.paragraphs) AS n")
    assert [tuple(r) for r in parsed.orderBy("id").collect()] == [
        (0, "0", 0), (1, "1", 70_000), (2, "2", 70_000), (3, "3", 200_000), (4, "4", 1), (5, "5", 1), (6, None, None)]


def test_memory_of_the_parse_does_not_grow_with_the_batch():
    made_up = pa.array(["<p>" + "\u0436" * 500_000] * 60)
    tracemalloc.start()
    parsed = sum(len(pages) for pages in parse_batches(iter([made_up])))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert parsed == 60 and peak < made_up.nbytes / 4


@pytest.mark.parametrize("part", ["linked_data", "paragraphs", "metas", "anchors"])
def test_article_pages_are_parsed_for_the_wanted_part_only(spark, part):
    html = """<meta name="a" content="b"><a href="/x">x</a><p>made up</p><script type="application/ld+json">{"url": "u"}</script>"""
    pages = parse_article_pages(spark.createDataFrame([(html,)], "html string"), parts=frozenset({part}))
    page = pages.select("page.*").first().asDict()
    assert [name for name in ("anchors", "metas", "paragraphs", "linked_data") if page[name]] == [part]
