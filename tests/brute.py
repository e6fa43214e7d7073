"""Plain-Python versions of the page rules, used as oracles for the Spark jobs.

They read the Parquet tables with pandas and apply the rules row by row with the standard
library's ``json`` and ``datetime``; only the HTML tokenising is shared with the library.
"""

import datetime as dt
import json
import os
import re

import pandas as pd

from corpuskit.functions.html import parse_page

NO_AUTHOR, NO_TITLE, NO_DATE = "No author found", "No title found", "No date found"
MONTHS = ["January", "February", "March", "April", "May", "June", "July", "August", "September", "October",
          "November", "December"]
ER = "Editors' Recommendations"


def table(root, name):
    return pd.read_parquet(os.path.join(root, f"{name}.parquet"))


def distinct_pages(root):
    return table(root, "article_pages").drop_duplicates("page_id")


def jsonld(html):
    page = parse_page(html)
    has = page["jsonld_scripts"] > 0
    obj = None
    if page["jsonld"] is not None:
        try:
            obj = json.loads(page["jsonld"])
        except ValueError:
            obj = None
    if not isinstance(obj, dict):
        return {"has": has, "ok": False}

    def text(k):
        v = obj.get(k)
        if v is None:
            return ""
        return v if isinstance(v, str) else json.dumps(v, separators=(",", ":"), ensure_ascii=False)

    a = obj.get("author")
    if not a:
        author = NO_AUTHOR
    elif isinstance(a, list) and isinstance(a[0], dict):
        n = a[0].get("name")
        author = "" if n is None else (n.strip() if isinstance(n, str) else None)
    else:
        author = None
    h = obj.get("headline")
    return {"has": has, "ok": True, "section": text("articleSection"), "headline": text("headline"),
            "url": text("url"), "date_published": text("datePublished"), "body": text("articleBody"),
            "author": author, "headline_bad": h is not None and not isinstance(h, str)}


def norm_date(s):
    head = s[:10]
    if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", head):
        return None
    try:
        return dt.date.fromisoformat(head).strftime("%Y/%m/%d")
    except ValueError:
        return None


def meta_date(content):
    if content is None:
        return NO_DATE
    m = re.fullmatch(r"([0-9]{4})-([0-9]{2})-([0-9]{2})T([0-9]{2}):([0-9]{2}):([0-9]{2})(Z|[+-]([01][0-9]|2[0-3]):?[0-5][0-9])", content)
    if not m:
        return None
    try:
        dt.datetime(*map(int, m.groups()[:6]))
    except ValueError:
        return None
    return f"{m.group(1)}/{m.group(2)}/{m.group(3)}"


def check_records(got, expected):
    """Equal records whose last item, the text, is one stretch of the expected untrimmed text."""
    assert got.keys() == expected.keys()
    for key, record in expected.items():
        *fields, text = got[key]
        assert tuple(fields) == record[:-1] and text in record[-1]
        assert text == record[-1] or "});" in record[-1] or ER in record[-1]


def first_meta(page, attr, value):
    for m in page["metas"]:
        if m.get(attr) == value:
            return m.get("content")
    return None


def jsonld_outcome(html):
    f = jsonld(html)
    if f["has"] and not f["ok"]:
        return "bad_json", None
    if not f["ok"] or f["section"] not in ("news", "politics") or len(f["body"]) < 1:
        return "dropped", None
    if f["author"] is None:
        return "bad_author", None
    if f["headline_bad"]:
        return "bad_headline", None
    date = norm_date(f["date_published"])
    if date is None:
        return "bad_date", None
    meta = (f["author"].replace("\n", ""), f["headline"].replace("\n", ""), f["section"].replace("\n", ""), f["url"])
    return "article", (date, meta, f["body"])


def meta_body(page):
    ps = page["paragraphs"]
    idx = next((i for i, p in enumerate(ps) if p["id"] == "MainContent"), None)
    if idx is None:
        return ""
    return "\n".join(p["text"] for p in ps[idx + 1:] if p["id"] != "MainContent" and p["text"])


def meta_outcome(html, collection, url):
    page = parse_page(html)
    if not page["paragraphs"]:
        return "dropped", None
    if any("ProPill-proPillLink" in a["classes"] and a["attrs"].get("data-type") == "pro-button" for a in page["anchors"]):
        return "dropped", None
    date = meta_date(first_meta(page, "itemprop", "dateCreated"))
    if date is None:
        return "bad_date", None
    title = first_meta(page, "property", "og:title")
    author = first_meta(page, "name", "author")
    meta = ((NO_AUTHOR if author is None else author).replace("\n", ""),
            (NO_TITLE if title is None else title).replace("\n", ""),
            f"{collection} Business Article", url)
    return "article", (date, meta, meta_body(page))


def outcome(profile, html, collection, url):
    return jsonld_outcome(html) if profile == "jsonld" else meta_outcome(html, collection, url)


def articles(root, profile):
    sites = table(root, "sites").set_index("site_id")
    out = {}
    for r in distinct_pages(root).itertuples():
        if r.html is None or sites.loc[r.site_id, "profile"] != profile:
            continue
        o, rec = outcome(profile, r.html, sites.loc[r.site_id, "collection"], r.url)
        if o == "article":
            out[r.page_id] = rec
    return out


def links(page, profile):
    if profile == "jsonld":
        return [a["href"] for a in page["anchors"] if a["in_container"] and a["href"] is not None]
    return [a["href"] for a in page["anchors"] if "SiteMapArticleList-link" in a["classes"] and a["href"] is not None]


def calendar(root, first, last):
    rows = []
    for s in table(root, "sites").itertuples():
        d = first
        while d <= last:
            if s.profile == "jsonld" and d.day == 1 or s.profile == "jsonld" and d == first:
                p = d.replace(day=1)
                url = s.archive_template.replace("{y}", str(p.year)).replace("{month}", MONTHS[p.month - 1].lower())
                rows.append((s.site_id, p, url))
            elif s.profile == "meta":
                url = (s.archive_template.replace("{y}", str(d.year)).replace("{Month}", MONTHS[d.month - 1])
                       .replace("{d}", str(d.day)))
                rows.append((s.site_id, d, url))
            d += dt.timedelta(days=1)
    return rows


def ingest(root, first, last):
    """(index_url, pos) -> (collection, site_id, page_id, date, metaData, txt) for a span of days."""
    sites = table(root, "sites").set_index("site_id")
    index = table(root, "index_pages")
    index = index[index.html.notna()].sort_values(["fetched_at", "index_id"]).groupby("url").tail(1).set_index("url")
    pages = distinct_pages(root)
    pages = pages[pages.html.notna()].sort_values(["fetched_at", "page_id"]).groupby("url").tail(1).set_index("url")
    out = {}
    for site_id, _, url in calendar(root, first, last):
        if url not in index.index:
            continue
        profile, collection = sites.loc[site_id, "profile"], sites.loc[site_id, "collection"]
        hrefs = links(parse_page(index.loc[url, "html"]), profile)
        if profile == "jsonld":
            hrefs = hrefs[:50]
        for pos, href in enumerate(hrefs):
            if href not in pages.index:
                continue
            p = pages.loc[href]
            o, rec = outcome(profile, p.html, collection, href)
            if o == "article":
                out[(url, pos)] = (collection, site_id, int(p.page_id)) + rec
    return out


def coverage(root, first, last):
    """site_id -> (periods, index_pages, links, linked_pages, articles, rejected)."""
    sites = table(root, "sites").set_index("site_id")
    index = table(root, "index_pages")
    with_body = set(index[index.html.notna()].url)
    index = index[index.html.notna()].sort_values(["fetched_at", "index_id"]).groupby("url").tail(1).set_index("url")
    pages = distinct_pages(root)
    pages = pages[pages.html.notna()].sort_values(["fetched_at", "page_id"]).groupby("url").tail(1).set_index("url")
    out = {s: [0, 0, 0, 0, 0, set()] for s in sites.index}
    for site_id, _, url in calendar(root, first, last):
        c = out[site_id]
        c[0] += 1
        if url not in with_body:
            continue
        c[1] += 1
        profile, collection = sites.loc[site_id, "profile"], sites.loc[site_id, "collection"]
        hrefs = links(parse_page(index.loc[url, "html"]), profile)
        hrefs = hrefs[:50] if profile == "jsonld" else hrefs
        for href in hrefs:
            c[2] += 1
            if href not in pages.index:
                continue
            c[3] += 1
            p = pages.loc[href]
            o, _ = outcome(profile, p.html, collection, href)
            c[4] += o == "article"
            if o.startswith("bad_"):
                c[5].add(int(p.page_id))
    return {s: tuple(c[:5]) + (len(c[5]),) for s, c in out.items()}
