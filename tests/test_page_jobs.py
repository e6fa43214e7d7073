"""Page, article and ingest jobs against the plain-Python rules of ``brute``."""

import datetime as dt

from corpuskit.plans import articles, pages

import os

import pytest

from . import brute


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_dir):
    return os.path.join(data_dir, request.param)


def _meta(m):
    return (m["author"], m["title"], m["type"], m["URL"])


def test_articles_jsonld(spark, tables):
    got = {r["page_id"]: (r["date"], _meta(r["metaData"]), r["txt"]) for r in articles.articles_jsonld(spark, tables).collect()}
    brute.check_records(got, brute.articles(tables, "jsonld"))


def test_articles_meta(spark, tables):
    got = {r["page_id"]: (r["date"], _meta(r["metaData"]), r["txt"]) for r in articles.articles_meta(spark, tables).collect()}
    brute.check_records(got, brute.articles(tables, "meta"))


def test_reject_articles(spark, tables):
    sites = brute.table(tables, "sites").set_index("site_id")
    expected = {}
    for r in brute.distinct_pages(tables).itertuples():
        if r.html is None:
            continue
        profile = sites.loc[r.site_id, "profile"]
        o, _ = brute.outcome(profile, r.html, sites.loc[r.site_id, "collection"], r.url)
        if o.startswith("bad_"):
            expected[r.page_id] = (profile, o)
    got = {r["page_id"]: (r["profile"], r["reason"]) for r in articles.reject_articles(spark, tables).collect()}
    assert got == expected and expected


def test_jsonld_fields(spark, tables):
    expected = {}
    for r in brute.distinct_pages(tables).itertuples():
        if r.html is not None:
            f = brute.jsonld(r.html)
            expected[r.page_id] = (f["ok"],) + tuple(f.get(k) for k in ("section", "headline", "url", "date_published", "body"))
    got = {r["page_id"]: tuple(r)[1:] for r in articles.jsonld_fields(spark, tables).collect()}
    assert got == expected


def test_jsonld_author(spark, tables):
    expected = {}
    for r in brute.distinct_pages(tables).itertuples():
        if r.html is not None:
            f = brute.jsonld(r.html)
            if f["ok"]:
                expected[r.page_id] = f["author"]
    got = {r["page_id"]: r["author"] for r in articles.jsonld_author(spark, tables).collect()}
    assert got == expected


def test_links_in_container_and_by_class(spark, tables):
    index = brute.table(tables, "index_pages")
    exp_c, exp_k = set(), set()
    for r in index.itertuples():
        if r.html is None:
            continue
        page = brute.parse_page(r.html)
        exp_c |= {(r.index_id, i, h) for i, h in enumerate(brute.links(page, "jsonld"))}
        exp_k |= {(r.index_id, i, h) for i, h in enumerate(brute.links(page, "meta"))}
    assert {tuple(x) for x in pages.links_in_container(spark, tables).collect()} == exp_c
    assert {tuple(x) for x in pages.links_by_class(spark, tables).collect()} == exp_k
    assert {tuple(x) for x in pages.first_n_links(spark, tables, n=2).collect()} == {x for x in exp_c if x[1] < 2}


def snapshot_transport(root):
    """A transport that answers from the snapshot tables: each URL's latest fetch with a body."""
    bodies = {}
    for name in ("index_pages", "article_pages"):
        t = brute.table(root, name)
        t = t[t.html.notna()].sort_values(["fetched_at", t.columns[0]]).groupby("url").tail(1)
        bodies.update({r.url: (int(r.status), r.html) for r in t.itertuples()})

    def transport(url, timeout):
        if url not in bodies:
            raise ConnectionError("no route to host")
        status, html = bodies[url]
        return status, html.encode("utf-8"), "utf-8"

    return transport


def test_live_crawl_matches_ingest_of_the_snapshot(spark, sf0001):
    from corpuskit.plans import crawl

    got = {(r["index_url"], r["pos"]): (r["collection"], r["site_id"], r["date"], _meta(r["metaData"]), r["txt"])
           for r in crawl.crawl_live_archive(spark, sf0001, transport=snapshot_transport(sf0001)).collect()}
    expected = {k: v[:2] + v[3:] for k, v in brute.ingest(sf0001, dt.date(2023, 7, 1), dt.date(2024, 12, 31)).items()}
    assert expected
    brute.check_records(got, expected)
