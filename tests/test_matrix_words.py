"""Matrices against NumPy, word statistics against Counter, naive Bayes against a direct model."""

import hashlib
import math
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from corpuskit.operators import matrix as M
from corpuskit.operators import sentiment, words
from corpuskit.plans import matrix as MP
from corpuskit.plans import words as WP
from corpuskit.sources.random_matrix import random_matrix

WORD = re.compile(r"[^\W]+", re.UNICODE)


def entries(spark, rows):
    return spark.createDataFrame(rows, "i long, j long, v long")


def test_small_product_keeps_zero_cells(spark):
    a = entries(spark, [(0, 0, 1), (0, 1, 2), (1, 1, 3), (1, 2, 4)])
    b = entries(spark, [(0, 0, 5), (1, 0, 6), (2, 0, 7), (2, 1, 8)])
    got = {(r["i"], r["j"]): r["v"] for r in M.matrix_multiply(a, b).collect()}
    assert got == {(0, 0): 17, (1, 0): 46, (1, 1): 32}
    dense = {r["i"]: r["row"] for r in M.matrix_to_rows(M.matrix_multiply(a, b), 2).collect()}
    assert dense == {0: [17, 0], 1: [46, 32]}


def test_repeated_entries_add(spark):
    a = entries(spark, [(0, 0, 1), (0, 0, 1), (0, 1, 0)])
    b = entries(spark, [(0, 0, 3), (1, 1, 4)])
    got = {(r["i"], r["j"]): r["v"] for r in M.matrix_multiply(a, b).collect()}
    assert got == {(0, 0): 6, (0, 1): 0}
    assert sorted(tuple(r) for r in M.matrix_products(a, b).collect()) == [(0, 0, 3), (0, 0, 3), (0, 1, 0)]


def test_blocked_product_equals_the_join(spark, monkeypatch):
    rng = np.random.default_rng(5)
    some = lambda n, rows, cols: entries(spark, [(int(rng.integers(rows)), int(rng.integers(cols)), int(rng.integers(-3, 4))) for _ in range(n)])
    a, b = some(900, 40, 25), some(700, 25, 30)  # repeats, zeros and sums of zero among them
    cells = lambda m: sorted(tuple(r) for r in m.collect())
    expected = cells(M.matrix_multiply(a, b))
    assert cells(M.blocked_multiply(a, b, side=8)) == cells(M.blocked_multiply(a, b)) == expected
    calls, real = [], M.blocked_multiply
    monkeypatch.setattr(M, "blocked_multiply", lambda *args: calls.append(1) or real(*args))
    monkeypatch.setattr(M.well_filled, "__defaults__", (8, 0.25))
    assert cells(M.matrix_multiply(a, b, max_broadcast_rows=0)) == expected and calls
    assert cells(M.blocked_multiply(a.limit(0), b)) == []


def test_blocked_product_at_the_limits_of_64_bits(spark):
    times = lambda a, b: [r["v"] for r in M.blocked_multiply(entries(spark, a), entries(spark, b)).collect()]
    assert times([(0, 0, 2**61), (0, 1, 1)], [(0, 0, 2), (1, 0, -5)]) == [2**62 - 5]
    assert times([(0, 0, 2**53 + 1)], [(0, 0, 3)]) == [3 * (2**53 + 1)]
    with pytest.raises(Exception, match="overflows"):
        times([(0, 0, 2**62)], [(0, 0, 4)])


def test_entries_with_nulls_are_not_multiplied_by_tiles(spark):
    full = entries(spark, [(i, j, 1) for i in range(4) for j in range(4)])
    assert M.well_filled(full, side=4) and not M.well_filled(full.unionByName(entries(spark, [(0, None, 1)])), side=4)
    assert not M.well_filled(entries(spark, [(0, 0, 1)]), side=8)


def test_dense_rows_both_routes_match_numpy(spark):
    rng = np.random.default_rng(3)
    d = rng.integers(0, 10, size=(6, 5))
    b = rng.integers(0, 10, size=(5, 4)) * (rng.random((5, 4)) < 0.5)
    rows = spark.createDataFrame([(i, [int(x) for x in d[i]]) for i in range(6)], "i long, row array<long>")
    b_df = entries(spark, [(i, j, int(b[i, j])) for i in range(5) for j in range(4) if b[i, j]])
    for cells in (M.DEFAULT_DENSE_CELLS, 0):
        got = {r["i"]: r["row"] for r in M.dense_rows_times(rows, b_df, 5, 4, max_dense_cells=cells).collect()}
        assert got == {i: [int(x) for x in (d @ b)[i]] for i in range(6)}


@pytest.mark.parametrize("cells", [M.DEFAULT_DENSE_CELLS, 0])
def test_dense_rows_at_the_limits_of_64_bits(spark, cells):
    rows = spark.createDataFrame([(0, [2**61, 0]), (1, [-(2**62), 1])], "i long, row array<long>")
    times = lambda b, inner=2: {r["i"]: r["row"] for r in M.dense_rows_times(rows, entries(spark, b), inner, 1, max_dense_cells=cells).collect()}
    assert times([(0, 0, 2)]) == {0: [2**62], 1: [-(2**63)]}
    for b, inner in (([(0, 0, 4)], 2), ([(0, 5, 1)], 2), ([(2, 0, 1)], 2), ([(0, 0, 1)], 3)):
        with pytest.raises(Exception):
            times(b, inner)


def test_power_iteration_raises_without_convergence(spark):
    ring = entries(spark, [(i, (i + 1) % 12, 1 + i % 2) for i in range(12)])
    with pytest.raises(ArithmeticError):
        M.power_iteration(ring, 12, max_iter=8)


def test_matrix_to_rows_rejects_wide_entries(spark):
    with pytest.raises(Exception):
        M.matrix_to_rows(entries(spark, [(0, 3, 1)]), 3).collect()


def test_overflow_raises(spark):
    big = 2**62
    with pytest.raises(Exception):
        M.matrix_multiply(entries(spark, [(0, 0, big)]), entries(spark, [(0, 0, 4)])).collect()


def test_matrix_power_matches_numpy(spark):
    b = entries(spark, [(0, 1, 2), (1, 2, 3), (2, 0, 1), (2, 2, 0)])
    dense = np.array([[0, 2, 0], [0, 0, 3], [1, 0, 0]])
    for p in (1, 2, 3, 5):
        got = {(r["i"], r["j"]): r["v"] for r in M.matrix_power(b, p).collect()}
        expect = np.linalg.matrix_power(dense, p)
        assert all(got[k] == expect[k] for k in got) and all(expect[k] == 0 or k in got for k in np.ndindex(3, 3))


def test_power_iteration_matches_numpy(spark, sf001):
    got = {r["i"]: (r["x"], r["lambda"]) for r in MP.power_iteration(spark, sf001).collect()}
    b = np.zeros((256, 256))
    for r in spark.read.parquet(f"{sf001}/matrix_b.parquet").collect():
        b[r["i"], r["j"]] += r["v"]
    w, v = np.linalg.eig(b)
    k = int(np.argmax(w.real))
    x = np.abs(v[:, k].real)
    x /= np.linalg.norm(x)
    assert all(abs(got[i][0] - x[i]) <= max(1e-9, 1e-6 * abs(x[i])) for i in range(256))
    assert abs(got[0][1] - w[k].real) <= 1e-6 * w[k].real


def test_random_matrix_is_md5_of_seed_and_cell(spark):
    rows = random_matrix(spark, 3, 4, seed=9).collect()
    assert len(rows) == 12
    for r in rows:
        expect = int(hashlib.md5(f"9:{r['i']}:{r['j']}".encode()).hexdigest()[:8], 16) % 10
        assert r["v"] == expect


ODD_TEXTS = ["The cat, the hat.<br /><br />The end", "don't stop_2 café x²", "?!", "", None, "   ", "The end"]


def test_word_count_matches_counter(spark):
    df = spark.createDataFrame([(t,) for t in ODD_TEXTS], "text string")
    got = {r["word"]: r["count"] for r in words.word_count(df).collect()}
    expect = Counter(w for t in ODD_TEXTS if t for w in WORD.findall(t))
    assert got == dict(expect)
    top = [(r["rank"], r["word"], r["count"]) for r in words.top_words(words.word_count(df), 3).collect()]
    assert top == [(1, "The", 3), (2, "br", 2), (3, "end", 2)]


def test_vocabulary_and_approximations(spark, sf001):
    exact = WP.vocabulary_size(spark, sf001).first()
    approx = WP.approx_vocabulary_size(spark, sf001).first()
    assert approx["tokens"] == exact["tokens"]
    assert abs(approx["distinct_words"] - exact["distinct_words"]) <= 0.05 * exact["distinct_words"]
    counts = {r["word"]: r["count"] for r in WP.word_count(spark, sf001).collect()}
    n = sum(counts.values())
    tenth = sorted(counts.values(), reverse=True)[9]
    top = WP.approx_top_words(spark, sf001).collect()
    assert [r["rank"] for r in top] == list(range(1, len(top) + 1)) and len({r["word"] for r in top}) == len(top)
    assert all(abs(r["count"] - counts.get(r["word"], 0)) <= 0.001 * n for r in top)
    assert {w for w, c in counts.items() if c > tenth + 0.002 * n} <= {r["word"] for r in top}


def test_naive_bayes_matches_direct_model(spark):
    train = [(1, "good great fun"), (1, "great film"), (0, "bad boring"), (0, "bad bad plot"), (1, None)]
    test = [(10, "great plot"), (11, "bad film"), (12, "unknown words"), (13, "")]
    tr = spark.createDataFrame(train, "label int, text string").filter(F.col("text").isNotNull())
    te = spark.createDataFrame(test, "review_id long, text string")
    got = {r["review_id"]: r["predicted"] for r in sentiment.predict_naive_bayes(sentiment.train_naive_bayes(tr), te).collect()}
    rows = [(c, t) for c, t in train if t is not None]
    vocab = {w for _, t in rows for w in WORD.findall(t)}
    expect = {}
    for rid, t in test:
        score = {}
        for c in (0, 1):
            toks = [w for cc, tt in rows if cc == c for w in WORD.findall(tt)]
            cnt = Counter(toks)
            prior = math.log(sum(1 for cc, _ in rows if cc == c) / len(rows))
            score[c] = prior + sum(math.log((cnt[w] + 1) / (len(toks) + len(vocab))) for w in WORD.findall(t) if w in vocab)
        expect[rid] = 1 if score[1] >= score[0] else 0
    assert got == expect


def test_shuffle_routes_with_salted_hot_keys_match_broadcast(spark):
    rng = np.random.default_rng(11)
    # Column 3 of A is hot: most entries use it, so the shuffle route must salt it.
    a_rows = [(int(i), 3 if rng.random() < 0.6 else int(rng.integers(0, 6)), int(rng.integers(0, 10))) for i in rng.integers(0, 40, 400)]
    b_rows = [(int(j), int(k), int(rng.integers(0, 10))) for j in range(6) for k in range(5) if rng.random() < 0.7]
    a, b = entries(spark, a_rows), entries(spark, b_rows)
    fast = sorted(tuple(r) for r in M.matrix_multiply(a, b).collect())
    salted = sorted(tuple(r) for r in M.matrix_multiply(a, b, max_broadcast_rows=0).collect())
    assert fast == salted
    assert sorted(tuple(r) for r in M.matrix_products(a, b).collect()) == sorted(
        tuple(r) for r in M.matrix_products(a, b, max_broadcast_rows=0).collect()
    )


def test_naive_bayes_shuffle_route(spark, sf001):
    from corpuskit.sources.tables import read_table

    reviews = read_table(spark, sf001, "reviews")
    train = reviews.filter((F.col("split") == "train") & F.col("text").isNotNull() & F.col("label").isNotNull())
    test = reviews.filter((F.col("split") == "test") & F.col("text").isNotNull()).select("review_id", "text")
    model = sentiment.train_naive_bayes(train.select("label", "text"))
    fast = sorted(tuple(r) for r in sentiment.predict_naive_bayes(model, test).collect())
    slow = sorted(tuple(r) for r in sentiment.predict_naive_bayes(model, test, max_broadcast_rows=0).collect())
    assert fast == slow
