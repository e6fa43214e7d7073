"""Hand-written pages (made up for the tests) through the parse and both profiles."""

import json

import pytest
from pyspark.sql import functions as F

from corpuskit.functions.html import parse_page
from corpuskit.operators import articles as A

INDEX = """<a href="/outside">x</a>
<main class="wide MonthPage">
  <a href="https://news.example/a">A</a>
  <div><a class="SiteMapArticleList-link" href="https://news.example/b">B</a></div>
  <a href="https://news.example/a">A again</a><a>no href</a>
</main>
<main class="MonthPage"><a class="x SiteMapArticleList-link" href="https://news.example/c">C</a></main>"""


def test_index_links():
    page = parse_page(INDEX)
    inside = [a["href"] for a in page["anchors"] if a["in_container"] and a["href"]]
    by_class = [a["href"] for a in page["anchors"] if "SiteMapArticleList-link" in a["classes"] and a["href"]]
    assert inside == ["https://news.example/a", "https://news.example/b", "https://news.example/a"]
    assert by_class == ["https://news.example/b", "https://news.example/c"]
    assert not [a for a in parse_page("<main><a href='x'>x</a></main>")["anchors"] if a["in_container"]]


def test_unclosed_paragraphs_and_script_markup():
    page = parse_page('<script>var s="</p>";</script><p id=MainContent>x<p>a <b>b</b> c<div>d</div><p>e')
    assert [(p["id"], p["text"]) for p in page["paragraphs"]] == [("MainContent", "x"), (None, "abc"), (None, "e")]


@pytest.mark.parametrize("odd", ["<![foo[ x ]]>", "<![foo x>", "<![ >", "<![if x>", "<!DOCTYPE [>", "<!x>", "<?x>", "</ >"])
def test_text_after_odd_declarations_is_kept(odd):
    page = parse_page(f"<p>a</p>{odd}<p>b</p>")
    assert [p["text"] for p in page["paragraphs"]][::len(page["paragraphs"]) - 1] == ["a", "b"]


def jsonld_page(obj=None, raw=None, second=None):
    body = raw if raw is not None else json.dumps(obj).replace("</", "<\\/")
    extra = f'<script type="application/ld+json">{json.dumps(second)}</script>' if second else ""
    return f'<html><head><script type="application/ld+json">{body}</script>{extra}</head><body></body>'


BASE = {"articleSection": "politics", "headline": "Vote\ntoday", "url": "https://news.example/canonical",
        "datePublished": "2024-01-05T01:02:03.456Z", "author": [{"name": " Ada Lee "}, {"name": "Bo"}],
        "articleBody": "Polls open. Editors' Recommendations More"}


def variant(**changes):
    obj = dict(BASE)
    for k, v in changes.items():
        if v is KeyError:
            obj.pop(k, None)
        else:
            obj[k] = v
    return obj


JSONLD_CASES = [
    (jsonld_page(BASE), "article", ("2024/01/05", "Ada Lee", "Votetoday", "politics", "https://news.example/canonical", "Polls open. ")),
    (jsonld_page(variant(articleSection="News")), "dropped", None),
    (jsonld_page(variant(articleSection=["news"])), "dropped", None),
    (jsonld_page(variant(articleSection=KeyError)), "dropped", None),
    ("<html><p>no script</p></html>", "dropped", None),
    (jsonld_page(variant(articleBody="")), "dropped", None),
    (jsonld_page(variant(articleBody=None)), "dropped", None),
    (jsonld_page(variant(articleBody=" ")), "article", ("2024/01/05", "Ada Lee", "Votetoday", "politics", "https://news.example/canonical", " ")),
    (jsonld_page(variant(author=[])), "article", ("2024/01/05", "No author found", "Votetoday", "politics", "https://news.example/canonical", "Polls open. ")),
    (jsonld_page(variant(author=None)), "article", ("2024/01/05", "No author found", "Votetoday", "politics", "https://news.example/canonical", "Polls open. ")),
    (jsonld_page(variant(author=[{}])), "article", ("2024/01/05", "", "Votetoday", "politics", "https://news.example/canonical", "Polls open. ")),
    (jsonld_page(variant(headline=KeyError, url=None)), "article", ("2024/01/05", "Ada Lee", "", "politics", "", "Polls open. ")),
    (jsonld_page(BASE, second=variant(articleSection="sports")), "article", ("2024/01/05", "Ada Lee", "Votetoday", "politics", "https://news.example/canonical", "Polls open. ")),
    (jsonld_page(variant(author={"name": "x"})), "bad_author", None),
    (jsonld_page(variant(author="Ada")), "bad_author", None),
    (jsonld_page(raw='{"articleSection": "news", '), "bad_json", None),
    (jsonld_page(raw="[1, 2]"), "bad_json", None),
    (jsonld_page(variant(datePublished=KeyError)), "bad_date", None),
    (jsonld_page(variant(datePublished="20240105")), "bad_date", None),
    (jsonld_page(variant(headline=["a"])), "bad_headline", None),
]


def outcomes(spark, rows, profile, collection="C"):
    df = spark.createDataFrame([(i, f"https://news.example/{i}", h) for i, h in enumerate(rows)],
                               "page_id long, url string, html string")
    df = df.withColumn("profile", F.lit(profile)).withColumn("collection", F.lit(collection))
    return sorted(A.page_outcomes(A.parse_article_pages(df)).collect(), key=lambda r: r["page_id"])


def flat(r):
    rec = r["record"]
    if rec is None:
        return None
    m = rec["metaData"]
    return (rec["date"], m["author"], m["title"], m["type"], m["URL"], rec["txt"])


def test_jsonld_profile(spark):
    rows = outcomes(spark, [c[0] for c in JSONLD_CASES], "jsonld")
    assert [(r["outcome"], flat(r)) for r in rows] == [(c[1], c[2]) for c in JSONLD_CASES]


META = """<meta property="og:title" content="Rates &amp; bonds">
<meta name="author" content=" Sam Roe">
<meta itemprop="dateCreated" content="{date}">
{extra}<p>Menu</p><{marker} id="MainContent">skip</{marker}>
<p> First. </p><p> </p><p id="MainContent">skip</p><p>Hello <b>big</b> world</p>"""


def meta_page(date="2023-12-10T23:30:00-0500", extra="", marker="p"):
    return META.format(date=date, extra=extra, marker=marker)


META_CASES = [
    (meta_page(), "article", ("2023/12/10", " Sam Roe", "Rates & bonds", "C Business Article", "First.\nHellobigworld")),
    ("<meta name='author' content='x'><div>no paragraphs</div>", "dropped", None),
    (meta_page(extra='<a class="ProPill-proPillLink" data-type="pro-button">Pro</a>'), "dropped", None),
    (meta_page(extra='<a class="ProPill-proPillLink">Pro</a><a data-type="pro-button">x</a>'), "article",
     ("2023/12/10", " Sam Roe", "Rates & bonds", "C Business Article", "First.\nHellobigworld")),
    (meta_page(marker="div"), "article", ("2023/12/10", " Sam Roe", "Rates & bonds", "C Business Article", "Hellobigworld")),
    ("<meta property='og:title'><p>x</p>", "article", ("No date found", "No author found", "No title found", "C Business Article", "")),
    (meta_page(date="2023-12-10T23:30:00.123-0500"), "bad_date", None),
    (meta_page(date="2023-12-10T23:30:00"), "bad_date", None),
]


def test_meta_profile(spark):
    rows = outcomes(spark, [c[0] for c in META_CASES], "meta")
    got = [(r["outcome"], None if flat(r) is None else flat(r)[:4] + flat(r)[5:]) for r in rows]
    assert got == [(c[1], c[2]) for c in META_CASES]
    assert all(flat(r)[4] == r["url"] for r in rows if r["record"] is not None)


def test_div_marker_gives_empty_text(spark):
    rows = outcomes(spark, [meta_page(marker="div").replace('<p id="MainContent">skip</p>', "")], "meta")
    assert rows[0]["outcome"] == "article" and rows[0]["record"]["txt"] == ""


@pytest.mark.parametrize("html, expected", [("<title>A &amp; B </title><title>x</title>", "A & B "), ("<p>none</p>", None)])
def test_first_element_text(html, expected):
    assert parse_page(html, first_tag="title")["first_text"] == expected


EDGE_JSON = [
    '{"articleSection":"news","author":[{"name":"a","name":"b"}],"articleBody":"x","datePublished":"2024-01-01"}',
    '{"articleSection":"news","articleSection":"politics","articleBody":"x","datePublished":"2024-01-01"}',
    '{"articleSection":"news"} trailing',
    '{"articleSection":"news","x":NaN,"articleBody":"x","datePublished":"2024-01-01"}',
    '{"articleSection":"news","headline":"caf\\u00e9 \\ud83d\\ude00","articleBody":"b","datePublished":"2024-01-01"}',
    '  {"articleSection":"news","articleBody":"x","datePublished":"2024-01-01"}  ',
    '{"articleSection":"news","author":[{"name":" \\u2003Ann\\n"}],"headline":5,"articleBody":"x"}',
    "",
    '{"articleSection":"news","articleBody":"x","datePublished":"2024-01-01"} {"b":1}',
    '{"articleSection":"news","articleBody":"x","datePublished":"2024-01-01"} }',
    '{"articleSection":"news","articleBody":"x","datePublished":"2024-01-01"}] [',
    '{"articleSection":"news","author":[{"name":7,"name":8}],"articleBody":"x","datePublished":"2024-01-01"}',
    '{"articleSection":"news","author":[{"a":{"b":1,"b":2},"name":"Ann"}],"headline":"[Video] x","articleBody":"x","datePublished":"2024-01-01"}',
    '{"articleSection":"news","author":[{"a":1,"a":2}],"headline":7,"articleBody":"x","datePublished":"2024-01-01"}',
    '{"articleSection":"news","author":[{"name":{"b":1,"b":2}}],"articleBody":"x","datePublished":"2024-01-01"}',
    '{"articleSection":"news","headline":{"b":1,"b":2},"articleBody":"x","datePublished":"2024-01-01"}',
    '{"articleSection":"news","author":"[{1}]","articleBody":"x","datePublished":"2024-01-01"}',
    '{"a": {"b": 1, "b": 2}, "articleSection":"politics","articleBody":" ","datePublished":"2024-02-29T10:00:00Z"}',
    '{"articleSection":"news","author":[5],"articleBody":"x","datePublished":"2024-01-01"}',
    '{"articleSection":"news","author":true,"articleBody":"x","datePublished":"2024-01-01"}',
    '{"articleSection":"news","author":0,"articleBody":"x","datePublished":"2024-01-01"}',
    '{"articleSection":"news","author":[{"name":7}],"articleBody":"x","datePublished":"2024-01-01"}',
]


def test_json_edge_cases_follow_python_json(spark):
    from . import brute

    html = [f'<script type="application/ld+json">{c}</script>' for c in EDGE_JSON]
    rows = outcomes(spark, html, "jsonld")
    for h, r in zip(html, rows):
        o, rec = brute.jsonld_outcome(h)
        assert r["outcome"] == o, h
        if rec is not None:
            assert flat(r) == (rec[0], *rec[1], rec[2]), h
