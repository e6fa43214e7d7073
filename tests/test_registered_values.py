"""Values of page jobs on a few hand-written pages. All sites, pages and people here are made up."""

import datetime as dt
import json

import pytest

from corpuskit.plans import articles, pages
from corpuskit.sources.tables import SCHEMAS

DAY = dt.datetime(2024, 3, 5, 12)


def script(**fields):
    return f'<html><head><title>T</title><script type="application/ld+json">{json.dumps(fields)}</script></head><body></body></html>'


def meta(title, author, date, body):
    tags = [f'<meta property="og:title" content="{title}">' if title else "", f'<meta name="author" content="{author}">' if author else "",
            f'<meta itemprop="dateCreated" content="{date}">' if date else ""]
    return f"<html><head>{''.join(tags)}</head><body>{body}</body></html>"


BODY = '<p>Before</p><p id="MainContent">Marker</p><p> One <b>bold</b> word </p><p> </p><p>Two &amp; three</p>'
PAGES = [
    (1, 1, "https://a.example/1", script(articleSection="news", headline="H", datePublished="2024-03-05T23:30:00-0500", articleBody=" x")),
    (2, 1, "https://a.example/2", script(articleSection="News", datePublished="20240305", articleBody="")),
    (3, 1, "https://a.example/3", "<html><title> A  B </title><title>C</title></html>"),
    (4, 2, "https://b.example/4", meta("Title", " Ann Example ", "2024-03-05T23:30:00-0500", BODY)),
    (5, 2, "https://b.example/5", meta(None, None, None, "<div id=MainContent>no</div>")),
    (6, 2, "https://b.example/6", meta("P", "Q", "2024-03-05", '<p>x</p><a class="ProPill-proPillLink b" data-type="pro-button">Pro</a>')),
    (7, 2, "https://b.example/7", None),
]


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("pages"))
    write = lambda name, rows: spark.createDataFrame(rows, SCHEMAS[name]).write.parquet(f"{folder}/{name}.parquet")
    sites = [{"site_id": 1, "host": "a.example", "profile": "jsonld", "collection": "A", "archive_template": "https://a.example/{y}/{month}", "added_at": DAY},
             {"site_id": 2, "host": "b.example", "profile": "meta", "collection": "B", "archive_template": "https://b.example/{y}/{Month}/{d}", "added_at": DAY}]
    write("sites", [tuple(s[f.name] for f in SCHEMAS["sites"].fields) for s in sites])
    row = lambda i, site, url, html: {"page_id": i, "site_id": site, "url": url, "fetched_at": DAY, "status": 200 if html else None,
                                      "attempts": 1, "error": None if html else "timeout", "html": html}
    fetched = [row(*p) for p in PAGES] + [row(*PAGES[0])]  # one fetch is stored twice
    write("article_pages", [tuple(r[f.name] for f in SCHEMAS["article_pages"].fields) for r in fetched])
    links = '<main class="x MonthPage">' + '<a href="https://a.example/1">1</a>' * 300 + '<a>none</a><a href="/gone">g</a></main>'
    index = [{"index_id": 1, "site_id": 1, "period": DAY.date(), "url": "https://a.example/2024/march", "fetched_at": DAY, "status": 200, "html": links},
             {"index_id": 2, "site_id": 2, "period": DAY.date(), "url": "https://b.example/2024/March/5", "fetched_at": DAY, "status": 200,
              "html": '<a class="SiteMapArticleList-link" href="https://b.example/4">4</a><a href="https://b.example/5">5</a>'}]
    write("index_pages", [tuple(r[f.name] for f in SCHEMAS["index_pages"].fields) for r in index])
    return folder


def values(frame, *columns):
    return sorted((tuple(r[c] for c in columns) for r in frame.collect()), key=str)


def test_meta_fields(spark, root):
    assert values(articles.meta_title(spark, root), "page_id", "title") == [(4, "Title"), (5, "No title found"), (6, "P")]
    assert values(articles.meta_author(spark, root), "page_id", "author") == [(4, " Ann Example "), (5, "No author found"), (6, "Q")]
    assert values(articles.meta_date(spark, root), "page_id", "date") == [(4, "2024/03/05"), (5, "No date found"), (6, None)]


def test_body_and_filters(spark, root):
    body = {r[0]: r[1] for r in articles.body_after_marker(spark, root).collect()}
    assert body == {4: "Oneboldword\nTwo & three", 5: "", 6: ""}
    ids = lambda frame: sorted(r["page_id"] for r in frame.select("page_id").collect())
    assert ids(articles.filter_has_paragraphs(spark, root)) == [4, 6]
    assert ids(articles.filter_paywalled(spark, root)) == [4, 5]
    assert ids(articles.filter_sections(spark, root)) == [1]
    assert ids(articles.filter_nonempty_body(spark, root)) == [1]


def test_dates_keep_their_own_day(spark, root):
    got = {r["page_id"]: r[-1] for r in articles.normalize_date(spark, root).collect()}
    assert got[1] == "2024/03/05" and got.get(2) is None


def test_first_element_text(spark, root):
    got = dict(values(pages.first_element_text(spark, root), "page_id", "text"))
    assert got == {1: "T", 2: "T", 3: " A  B ", 4: "", 5: "", 6: ""}


def test_links_and_their_pages(spark, root, monkeypatch):
    expected = [(1, pos, "https://a.example/1", 1, 200) for pos in range(300)] + [(1, 300, "/gone", None, None), (2, 0, "https://b.example/4", 4, 200)]
    for rows in (2_000_000, 0):  # a lookup that is sent to all tasks, and one that is shuffled with its popular page spread
        monkeypatch.setattr("corpuskit.operators.joins.broadcast_if_small", lambda df, *a, rows=rows, **k: df if not rows else df.hint("broadcast"))
        got = pages.join_links_to_pages(spark, root).collect()
        assert sorted(map(tuple, got), key=str) == sorted(expected, key=str)


def test_frontier(spark, root):
    assert values(pages.crawl_frontier(spark, root), "site_id", "href", "links") == [(1, "/gone", 1)]


def test_parsed_pages(spark, root):
    got = {(r["kind"], r["id"]): r for r in pages.parse_pages(spark, root).collect()}
    assert set(got) == {("index", 1), ("index", 2), *(("article", i) for i in range(1, 7))}
    assert [p["text"] for p in got["article", 4]["paragraphs"]] == ["Before", "Marker", "Oneboldword", "", "Two & three"]
    assert got["article", 3]["first_text"] == " A  B " and json.loads(got["article", 1]["jsonld"])["headline"] == "H"
