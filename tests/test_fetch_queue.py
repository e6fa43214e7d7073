"""Queued fetches and live crawls that are stopped or lose a task; hosts and pages are made up for the tests."""

import collections
import os
import subprocess
import sys
import textwrap

import pytest
from pyspark.sql import functions as F

from corpuskit.plans import crawl, resume
from corpuskit.plans.fetch_queue import fetch_queued, rounds_of

URLS = [f"https://big.example/{n}" for n in range(40)] + [f"https://small{n}.example/x" for n in range(5)]


def recorder(folder, stop_at=None):
    """A transport that notes every request; asked for ``stop_at``, it fails as a broken client would, once."""
    log, stopped = os.path.join(folder, "requests"), os.path.join(folder, "stopped")

    def transport(url, timeout):
        if url == stop_at and not os.path.exists(stopped):
            open(stopped, "w").close()
            raise RuntimeError("stopped")
        with open(log, "a") as f:
            f.write(url + "\n")
        return 200, url.encode(), None

    return transport, lambda: collections.Counter(open(log).read().split())


def test_a_large_host_is_spread_over_rounds(spark):
    urls = spark.createDataFrame([(u,) for u in [*URLS, URLS[0], None]], "url string")
    rows = rounds_of(urls, 10).collect()
    assert sorted(r["url"] for r in rows) == sorted(URLS)
    assert {r["round"] for r in rows if "big" in r["url"]} == {0, 1, 2, 3}
    assert {r["round"] for r in rows if "small" in r["url"]} == {0}


def test_a_stopped_fetch_repeats_only_its_open_round(spark, tmp_path):
    urls = spark.createDataFrame([(u,) for u in URLS], "url string")
    rounds = {r["url"]: r["round"] for r in rounds_of(urls, 10).collect()}
    last = max(rounds, key=lambda u: (rounds[u], u))
    transport, requests = recorder(str(tmp_path), stop_at=last)
    options = {"batch_urls": 5, "per_host_parallelism": 2}
    with pytest.raises(Exception, match="stopped"):
        fetch_queued(urls, str(tmp_path / "queue"), transport, **options)
    got = fetch_queued(urls, str(tmp_path / "queue"), transport, **options)
    assert {r["url"]: r["html"] for r in got.collect()} == {u: u for u in URLS} and got.count() == len(URLS)
    assert all(rounds[u] == rounds[last] for u, n in requests().items() if n > 1)
    before = requests()
    assert fetch_queued(urls, str(tmp_path / "queue"), transport, **options).count() == len(URLS) and requests() == before


def test_an_empty_list_gives_an_empty_table(spark, tmp_path):
    got = fetch_queued(spark.createDataFrame([], "url string"), str(tmp_path / "queue"))
    assert got.count() == 0 and "html" in got.columns


LOST_TASK = """
import os, sys
from pyspark.sql import SparkSession
from corpuskit.plans.fetch_queue import fetch_queued

folder = sys.argv[1]

def transport(url, timeout):
    with open(folder + "/requests", "a") as f:
        f.write(url + "\\n")
    if url.endswith("/7") and not os.path.exists(folder + "/lost"):
        open(folder + "/lost", "w").close()
        os._exit(1)
    return 200, url.encode(), None

spark = (SparkSession.builder.master("local[2,3]").config("spark.ui.enabled", "false")
         .config("spark.checkpoint.dir", folder + "/shared").config("spark.sql.shuffle.partitions", "2").getOrCreate())
urls = spark.range(60).selectExpr("concat('https://h', id, '.example/', id) AS url")
print("rows", fetch_queued(urls, folder + "/queue", transport, batch_urls=4).count())
"""


def test_a_lost_task_repeats_only_its_own_batch(tmp_path):
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    run = subprocess.run([sys.executable, "-c", textwrap.dedent(LOST_TASK), str(tmp_path)], capture_output=True, text=True,
                         env={**os.environ, "PYTHONPATH": root}, timeout=200)
    assert "rows 60" in run.stdout, run.stderr[-2000:]
    requests = collections.Counter((tmp_path / "requests").read_text().split())
    again = [u for u, n in requests.items() if n > 1]
    assert len(requests) == 60 and "https://h7.example/7" in again and len(again) <= 12


def test_a_stopped_crawl_keeps_its_finished_spans(spark, sf0001, tmp_path, monkeypatch):
    from .test_page_jobs import snapshot_transport

    span, real, calls = ("2024-01-01", "2024-02-29"), crawl.ingest_frames, []

    def stopping(*args, **more):
        calls.append(args)
        if len(calls) == 2:
            raise RuntimeError("stopped")
        return real(*args, **more)

    monkeypatch.setattr(crawl, "ingest_frames", stopping)
    folder, transport = str(tmp_path / "crawl"), snapshot_transport(sf0001)
    with pytest.raises(RuntimeError):
        crawl.crawl(spark, sf0001, folder, *span, transport=transport)
    first = resume.stored(spark, folder).count()
    assert first > 0
    folders = crawl.crawl(spark, sf0001, folder, *span, transport=transport)
    assert len(folders) == 2 and len(calls) == 3
    articles = resume.ingested_articles(spark, folders)
    assert resume.stored(spark, folder).count() == articles.count() > first
    assert articles.groupBy("index_url", "pos").count().where(F.col("count") > 1).isEmpty()
