"""Whitening against an eigendecomposition of the whole covariance."""

import random

import numpy as np
from pyspark.sql import functions as F

from corpuskit.llm.whitening import fit_whitening, fixed_point, whiten

SCHEMA = "vec_id bigint, embedding array<float>, label int, whitened int"


def fitted(spark, rows, components=32):
    table = spark.createDataFrame(rows, SCHEMA).repartition(3)
    table = table.withColumn("vector", fixed_point(F.col("embedding"))).where("vector IS NOT NULL")
    model = fit_whitening(table, "vector", components)
    return model, whiten(table, "vec_id", "vector", model).collect()


def check(spark, rows, vectors, components=32):
    """``vectors`` are the usable ones by vec_id; repeated rows repeat there too."""
    model, got = fitted(spark, rows, components)
    exact = [[int(np.floor(np.float64(np.float32(c)) * 64)) + 1_000_000 for c in v] for _, v in vectors]
    n, sums = len(exact), [sum(c) for c in zip(*exact, strict=True)]
    centred = np.array([[n * c - s for c, s in zip(v, sums, strict=True)] for v in exact], float) / n
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    values, axes = values[::-1], axes[:, ::-1]
    kept = min(components, int((values > 1e-10 * values[0]).sum()))
    assert model.count == n == len(got) and len(model.variances) == kept
    assert np.allclose(model.variances, values[:kept], rtol=1e-9)
    assert np.allclose(model.explained, values[:kept] / values.sum(), rtol=1e-9)
    assert model.identity_error < 1e-8
    deviations = {i: sum((n * c - s) ** 2 for c, s in zip(v, sums, strict=True)) for (i, _), v in zip(vectors, exact, strict=True)}
    scores = {i: centred[k] @ axes[:, :kept] / np.sqrt(values[:kept]) for k, (i, _) in enumerate(vectors)}
    signs = np.sign((axes[:, :kept] * model.components).sum(axis=0))
    for row in got:
        assert int(row["deviation"]) == deviations[row["vec_id"]]
        assert np.allclose(np.array(row["whitened"]) * signs, scores[row["vec_id"]], atol=1e-6)


def test_equals_an_eigendecomposition(spark):
    rng = random.Random(11)
    vectors = [(i, [rng.gauss(0, 1 + 3 * k) for k in range(9)]) for i in range(400)]
    odd = [(900, None, 1, 1), (901, [1.0] * 8 + [None], 1, 1), (902, [float("nan")] * 9, 1, 1),
           (903, [float("-inf")] * 9, 1, 1), (904, [1.0], 1, 1), (905, [], 1, 1)]
    vectors = [v for v in vectors if v[0] != 7] + [(7, [100.0] * 9)] * 5
    check(spark, [(i, v, 1, 1) for i, v in vectors] + odd, vectors)
    check(spark, [(i, v, 1, 1) for i, v in vectors] + odd, vectors, components=4)


def test_dependent_and_constant_dimensions(spark):
    rng = random.Random(12)
    vectors = []
    for i in range(200):
        a, b = rng.randrange(-50, 50), rng.randrange(-3, 3)
        vectors.append((i, [float(a), float(b), float(a + b), 5.0, float(a)]))
    check(spark, [(i, v, None, None) for i, v in vectors], vectors)


def test_large_values_keep_exact_deviations(spark):
    vectors = [(i, [float(2**31 * (i % 5)), float(i)]) for i in range(40)]
    check(spark, [(i, v, 1, 1) for i, v in vectors], vectors)


def test_one_equal_and_no_vectors(spark):
    for rows in ([], [(1, [1.0, 2.0], 1, 1)], [(i, [1.0, 2.0], 1, 1) for i in range(9)], [(1, None, 1, 1)]):
        assert fitted(spark, rows) == (None, [])
