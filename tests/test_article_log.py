"""Rows kept by address, and the article store that is published batch by batch."""

import random
import re

import pytest
from corpuskit.operators.article_log import ArticleLog
from corpuskit.plans import resume

ARTICLES = "collection string, record_id string, txt string"


def fetches(count):
    rng = random.Random(5)
    rows = [(i, f"u{rng.randrange(count // 3)}", i % 50, rng.choice([None, f"<p>{i}</p>"])) for i in range(count)]
    return rows + rng.sample(rows, count // 5)


def batch(spark, tmp_path, log, name, rows):
    path = str(tmp_path / name)
    if rows:
        spark.createDataFrame(rows, ARTICLES).repartition(2).write.partitionBy("collection").parquet(f"{path}/store")
    return path, len(rows)


def test_only_published_batches_are_read_and_merged(spark, tmp_path):
    log, want = ArticleLog(spark, str(tmp_path / "log")), []
    assert log.read(ARTICLES).collect() == []
    for number in range(5):
        rows = [(f"c{k % 2}", f"{number}-{k}", "text") for k in range(number * 3)]
        path, count = batch(spark, tmp_path, log, f"b{number}", rows)
        assert log.read(ARTICLES).count() == len(want)  # written, not published yet
        log.publish(path, count, f"b{number}")
        log.publish(path, count, f"b{number}")
        want += rows
        assert sorted(log.read(ARTICLES).collect()) == sorted(want)
    assert list(log.batches()) == [f"b{n}" for n in range(5)]
    before = log.read(ARTICLES)
    assert not log.merge_small(ARTICLES, batches=5) and log.merge_small(ARTICLES, batches=4)
    assert sorted(log.read(ARTICLES).collect()) == sorted(before.collect()) == sorted(want)
    assert len(log.read(ARTICLES).inputFiles()) <= 3 < len(before.inputFiles())
    assert list(log.batches()) == [f"b{n}" for n in range(5)]


def test_a_stop_after_any_period_loses_and_repeats_nothing(spark, sf0001, tmp_path, monkeypatch):
    span, real, calls = ("2024-01-01", "2024-03-31"), resume.ingest, []

    def stopping(*args):
        if len(calls) % 2:
            calls.append(None)
            raise RuntimeError("stopped")
        calls.append(args)
        return real(*args)

    monkeypatch.setattr(resume, "ingest", stopping)
    folder, stored = str(tmp_path / "state"), []
    while True:
        try:
            folders = resume.resume_ingest(spark, sf0001, folder, *span)
            break
        except RuntimeError:
            stored.append(resume.stored(spark, folder).count())
    assert len(folders) == 3 == sum(c is not None for c in calls)  # each period was ingested once
    assert stored == sorted(stored) and stored[0] > 0
    key = lambda r: (r["collection"], r["date"], r["metaData"], r["txt"])
    want = sorted(map(key, resume.ingested_articles(spark, folders).collect()))
    assert sorted(map(key, resume.stored(spark, folder).collect())) == want and len(want) >= stored[-1]
