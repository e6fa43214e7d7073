"""Crawl and store reports checked against plain-Python versions on small tables built here."""

import datetime as dt
import os
import random
import tempfile

import regex
from pyspark.sql import functions as F
from corpuskit.operators import store as S
from corpuskit.plans import pages as PP
from corpuskit.plans import store as SP
from corpuskit.sources.tables import SCHEMAS

from .compare import duck, same_rows

STORE_TYPE = (
    "record_id string, collection string, date string, "
    "metaData struct<author:string,title:string,type:string,URL:string>, txt string, inserted_at timestamp"
)
T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def store_rows(rows):
    # Made-up stored records: (record_id, collection, author, url, txt).
    return [(rid, coll, "2024/01/01", (author, "t", "news", url), txt, T0) for rid, coll, author, url, txt in rows]


def test_author_name_variants_match_python(spark):
    rows = store_rows([
        ("r1", "C1", "Ana Ruiz", "u1", "x"),
        ("r2", "C1", " ana ruiz\n", "u2", "x"),
        ("r3", "C1", "ANA RUIZ", "u3", "x"),
        ("r4", "C1", "ANA RUIZ", "u3", "x"),
        ("r5", "C1", "ANA RUIZ", "u4", "x"),
        ("r6", "C1", "Bo Li", "u5", "x"),
        ("r7", "C2", "bo li", "u6", "x"),
        ("r8", "C1", "No author found", "u7", "x"),
        ("r9", "C1", "No author found ", "u8", "x"),
        ("r10", "C1", "", "u9", "x"),
        ("r11", "C1", "　\t", "u10", "x"),
        ("r12", "C1", "Ana  Ruiz", "u11", "x"),
        ("r13", "C2", None, "u12", "x"),
    ])
    store = spark.createDataFrame(rows, STORE_TYPE)
    got = S.author_name_variants(store).collect()

    forms = {}
    for _, coll, _, (author, _title, _type, url), _, _ in rows:
        if author is None or author == "No author found":
            continue
        forms.setdefault((coll, author), set()).add(url)
    keys = {}
    for coll, author in forms:
        keys.setdefault((coll, author.strip().lower()), []).append(author)
    want = [
        (coll, key, author, len(forms[(coll, author)]), len(spellings))
        for (coll, key), spellings in keys.items() if len(spellings) > 1 for author in spellings
    ]
    assert same_rows(got, want)
    assert {r["author_key"] for r in got} == {"ana ruiz", ""}


def test_language_mix_matches_python(spark):
    texts = ["hello world", "Привет мир hello", "", "日本語", "café bar baz", "naïve café", "123 _ ½"]
    rows = store_rows([(f"r{i}", "C1" if i % 2 else "C2", "a", f"u{i}", t) for i, t in enumerate(texts)])
    got = S.language_mix(spark.createDataFrame(rows, STORE_TYPE)).collect()

    word = regex.compile(r"[\p{L}\p{N}_]+")
    per = {}
    for _, coll, _, _, txt, _ in rows:
        ws = word.findall(txt)
        na = sum(any(ord(c) > 127 for c in w) for w in ws)
        acc = per.setdefault(coll, [0, 0, 0, 0])
        acc[0] += 1
        acc[1] += 2 * na > len(ws)
        acc[2] += len(ws)
        acc[3] += na
    want = [(c, n, m, m / n, w, na) for c, (n, m, w, na) in per.items()]
    assert same_rows(got, want)


def test_language_mix_sql_on_odd_tables(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    got = SP.page_language_mix(spark, root).collect()
    assert same_rows(got, duck(root).execute(SP.PAGE_LANGUAGE_MIX_SQL).fetchall())


def index_html(links):
    anchors = "".join(f'<a href="{h}">x</a>' for h in links)
    return f'<html><body><a href="/nav">n</a><main class="MonthPage">{anchors}</main></body></html>'


def sitemap_html(links):
    anchors = "".join(f'<li><a class="SiteMapArticleList-link big" href="{h}">x</a></li>' for h in links)
    return f"<html><body><ul>{anchors}</ul><a href='/other'>o</a></body></html>"


def test_index_link_growth_matches_python(spark):
    at = [T0 + dt.timedelta(days=d) for d in range(6)]
    # Made-up sites and index fetches: (index_id, site_id, url, fetched_at, links, None for a failed fetch).
    fetches = [
        (1, 1, "https://a.example/archive/2024/may", at[0], ["/a", "/b", "/a", "/c"]),
        (2, 1, "https://a.example/archive/2024/may", at[2], ["/b", "/c", "/d", "/e"]),
        (3, 1, "https://a.example/archive/2024/may", at[3], None),
        (4, 1, "https://a.example/archive/2024/may", at[4], []),
        (5, 1, "https://a.example/archive/2024/may", at[4], ["/b"]),
        (6, 1, "https://a.example/archive/2024/june", at[1], ["/x"]),
        (7, 2, "https://b.example/site-map/2024/May/1/", at[0], ["/m1", "/m2"]),
        (8, 2, "https://b.example/site-map/2024/May/1/", at[5], ["/m2", "/m3", "/m3"]),
    ]
    profiles = {1: "jsonld", 2: "meta"}
    html = {1: index_html, 2: sitemap_html}
    index_rows = [
        (iid, sid, dt.date(2024, 5, 1), url, ts, 200 if ls is not None else None,
         html[sid](ls) if ls is not None else None)
        for iid, sid, url, ts, ls in fetches
    ]
    site_rows = [(sid, f"h{sid}", p, f"C{sid}", "t", T0) for sid, p in profiles.items()]
    root = tempfile.mkdtemp(prefix="link-growth-")
    spark.createDataFrame(site_rows, SCHEMAS["sites"]).write.parquet(f"{root}/sites.parquet")
    spark.createDataFrame(index_rows, SCHEMAS["index_pages"]).write.parquet(f"{root}/index_pages.parquet")
    got = PP.index_link_growth(spark, root).collect()

    by_url = {}
    for iid, sid, url, ts, ls in fetches:
        if ls is not None:
            by_url.setdefault(url, []).append((ts, iid, sid, set(ls)))
    want = []
    for url, fs in by_url.items():
        fs.sort(key=lambda f: (f[0], f[1]))
        for (_, pid, _, before), (ts, iid, sid, now) in zip(fs, fs[1:]):
            want.append((url, sid, iid, ts, pid, len(now), len(now - before), len(before - now)))
    assert same_rows(got, want)
    assert len(got) == 4


def test_index_link_growth_runs_on_odd_tables(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    got = PP.index_link_growth(spark, root)
    rows = got.collect()
    assert all(r["links_added"] <= r["links"] for r in rows)
    assert got.filter(F.col("previous_index_id").isNull()).count() == 0


def test_text_length_stats_match_python(spark):
    rng = random.Random(9)
    texts = ["", "", None, "a", "ab", "x" * 50] + ["y" * rng.randrange(0, 400) for _ in range(300)]
    rows = store_rows([(f"r{i}", "C1" if i % 3 else "C2", "a", f"u{i}", t) for i, t in enumerate(texts)])
    got = {r["collection"]: r for r in S.text_length_stats(spark.createDataFrame(rows, STORE_TYPE)).collect()}

    for coll in ("C1", "C2"):
        mine = [r[4] for r in rows if r[1] == coll]
        lengths = sorted(len(t) for t in mine if t is not None)
        r = got[coll]
        assert r["records"] == len(mine)
        assert r["empty"] == sum(1 for t in mine if t == "")
        assert abs(r["mean_length"] - sum(lengths) / len(lengths)) < 1e-9
        assert r["max_length"] == lengths[-1]
        n = len(lengths)
        for p, v in ((0.5, r["median_length"]), (0.9, r["p90_length"]), (0.99, r["p99_length"])):
            # The returned length is a real value whose rank is within the sketch's error of p.
            below = sum(1 for x in lengths if x < v)
            upto = sum(1 for x in lengths if x <= v)
            assert v in lengths
            assert below <= p * n + n / 10_000 and upto >= p * n - n / 10_000


def test_text_length_stats_on_odd_tables(spark, data_dir):
    rows = SP.article_length_stats(spark, os.path.join(data_dir, "odd")).collect()
    assert rows and all(r["median_length"] <= r["p90_length"] <= r["p99_length"] <= r["max_length"] for r in rows)
