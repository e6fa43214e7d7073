"""The threshold search against scoring every pair."""

import math
import random

from pyspark.sql import functions as F

from corpuskit.llm.topk import exact_top_k

SCHEMA = "vec_id bigint, embedding array<float>, score int"


def plain(rows, k):
    usable = {i: [math.floor(64 * x) for x in v] for i, v, _ in rows if v is not None and all(x is not None and math.isfinite(x) for x in v)}
    out = {}
    for q in usable:
        if q % 4 == 0:
            scored = sorted((-sum(a * b for a, b in zip(usable[q], v)), i) for i, v in usable.items() if i != q)
            out[q] = [(i, -s) for s, i in scored[:k]]
    return out


def check(spark, rows, k, **blocks):
    got = exact_top_k(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 4 == 0, k, **blocks).orderBy("query_id", "rank").collect()
    found = {}
    for r in got:
        found.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
        assert r["rank"] == len(found[r["query_id"]])
    assert found == {q: v for q, v in plain(rows, k).items() if v}


def test_equals_scoring_all_pairs(spark):
    rng = random.Random(4)
    value = lambda: rng.choice([0.0, 0.5, rng.gauss(0, 0.4)]) + 0.0
    rows = [(i, [float(round(value() * 256)) / 256 for _ in range(6)], 1) for i in range(500)]
    rows += [(1000 + i, rows[8][1], 1) for i in range(40)]
    rows += [(2000, None, 1), (2004, [1.0, None, 0.0, 0.0, 0.0, 0.0], 1), (2008, [float("nan")] * 6, 1), (2012, [float("inf")] * 6, 1),
             (2016, [0.0] * 6, 1), (2020, [], 1), (2024, [1.0], 1)]
    check(spark, rows, 5)
    check(spark, rows, 7, block_rows=60, query_rows=30)


def test_few_large_and_no_vectors(spark):
    check(spark, [(0, [1e7, -1e7], 1), (1, [1e7, 1e7], 1), (4, [-1e7, 3.0], 1)], 20)
    check(spark, [(4, [1.0], 1)], 20)
    check(spark, [], 20)
