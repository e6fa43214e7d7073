"""The next crawl's work list, the resumable ingest, singular values and topics on small made-up tables."""

import datetime as dt
import os
import tempfile

import numpy as np

from corpuskit.operators import matrix as M
from corpuskit.operators import store as S
from corpuskit.operators.topics import topic_mix

T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
STORE = ("record_id string, collection string, date string, "
         "metaData struct<author:string,title:string,type:string,URL:string>, txt string, inserted_at timestamp")


def test_revisions_skip_repeats_and_treat_nulls_as_equal(spark):
    def record(n, url, title, txt, collection="C"):
        return (f"r{n}", collection, "2024/01/01", (None, title, "news", url), txt, T0 + dt.timedelta(hours=n // 2))
    rows = [record(0, "u", "A", "x"), record(1, "u", "A", "x"), record(2, "u", "B", None), record(3, "u", "B", None),
            record(4, "u", "A", "x"), record(5, "u", "A", "x", "D"), record(6, "", "A", "x"), record(7, "", "B", "x"),
            record(8, None, "A", "x"), record(9, "v", "A", "x")]
    got = S.article_revision_changes(spark.createDataFrame(rows, STORE)).collect()
    assert sorted(map(tuple, got)) == [
        ("r2", "u", "r1", True, False, False, True, 1, None),
        ("r4", "u", "r3", True, False, False, True, None, 1),
        ("r5", "u", "r4", False, False, False, False, 1, 1),
    ]


def test_singular_vectors_match_a_dense_decomposition(spark):
    rng = np.random.default_rng(3)
    cells = [(int(i), int(j), int(v)) for i, j, v in zip(rng.integers(0, 60, 400), rng.integers(0, 8, 400), rng.integers(0, 10, 400))]
    dense = np.zeros((60, 8))
    for i, j, v in cells:
        dense[i, j] += v
    for rows, matrix in ((cells, dense), ([], np.zeros((1, 8)))):
        got = M.singular_vectors(spark.createDataFrame(rows, "i long, j long, v long"), 8, 3).collect()
        want = np.append(np.linalg.svd(matrix, compute_uv=False), np.zeros(8))
        for rank in (1, 2, 3):
            part = sorted((r["j"], r["x"], r["singular_value"]) for r in got if r["rank"] == rank)
            x, value = np.array([p[1] for p in part]), part[0][2]
            assert abs(value - want[rank - 1]) <= 1e-6 * want[0]
            assert abs(x @ x - 1) < 1e-9 and np.allclose(matrix.T @ matrix @ x, value**2 * x, atol=1e-6 * want[0] ** 2)


def test_topics_separate_two_kinds_of_text(spark):
    # Made-up texts from two vocabularies that share no word, and one empty text.
    kinds = ["goal match team coach league", "bank stock market rate bond"]
    rows = [(n, " ".join(np.random.default_rng(n).choice(kinds[n % 2].split(), 30))) for n in range(60)] + [(60, "")]
    got = {r["id"]: r for r in topic_mix(spark.createDataFrame(rows, "id int, txt string"), topics=2, common=0.6).collect()}
    assert len(got) == 61 and got[60]["topic"] is None and got[60]["mix"] is None
    assert len({got[n]["topic"] for n in range(0, 60, 2)}) == 1
    assert {got[0]["topic"], got[1]["topic"]} == {0, 1}
    assert set(got[0]["top_words"][:5]) == set(kinds[0].split())
