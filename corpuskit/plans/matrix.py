"""Matrix jobs over ``matrix_a`` (sparse, coordinate entries), ``matrix_b`` (sparse square) and
``dense_rows``, plus seeded random stand-ins shaped like ``matrix_b``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import matrix as M
from ..session import run_dir
from ..sources.random_matrix import random_dense_rows, random_matrix
from ..sources.tables import read_table

DENSE_COLUMNS = 256


def matrix_multiply(spark: SparkSession, root: str) -> DataFrame:
    """``C = A × B``, written as a coordinate table and read back."""
    product = M.matrix_multiply(read_table(spark, root, "matrix_a"), read_table(spark, root, "matrix_b"))
    out = f"{run_dir(spark, 'matrix_multiply')}/product"
    product.write.parquet(out)
    return spark.read.parquet(out)


def matrix_products(spark: SparkSession, root: str) -> DataFrame:
    """Every partial product of ``A × B``, one row per matching pair of entries."""
    return M.matrix_products(read_table(spark, root, "matrix_a"), read_table(spark, root, "matrix_b"))


def matrix_to_entries(spark: SparkSession, root: str) -> DataFrame:
    """``dense_rows`` as coordinate entries, zeros included."""
    return M.matrix_to_entries(read_table(spark, root, "dense_rows"))


def matrix_to_rows(spark: SparkSession, root: str, cols: int = DENSE_COLUMNS) -> DataFrame:
    """``matrix_a`` as zero-filled dense rows of ``cols`` values."""
    return M.matrix_to_rows(read_table(spark, root, "matrix_a"), cols)


def dense_matrix_multiply(spark: SparkSession, root: str, cols: int = DENSE_COLUMNS) -> DataFrame:
    """``dense_rows × matrix_b`` as dense rows."""
    return M.dense_rows_times(read_table(spark, root, "dense_rows"), read_table(spark, root, "matrix_b"), cols, cols)


def matrix_power(spark: SparkSession, root: str, p: int = 4) -> DataFrame:
    """``matrix_b`` to the power ``p``."""
    return M.matrix_power(read_table(spark, root, "matrix_b"), p)


def _shape(b: DataFrame) -> tuple[int, int]:
    r = b.agg(F.max("i"), F.max("j")).first()
    return int(r[0]) + 1, int(r[1]) + 1


def power_iteration(spark: SparkSession, root: str) -> DataFrame:
    """Dominant eigenvector and eigenvalue of ``matrix_b``."""
    b = read_table(spark, root, "matrix_b")
    rows, cols = _shape(b)
    return M.power_iteration(b, max(rows, cols))


def random_matrix_job(spark: SparkSession, root: str, rows: int | None = None, cols: int | None = None,
                      seed: int = 1) -> DataFrame:
    """A seeded random matrix in the shape of ``matrix_b`` (or ``rows × cols``)."""
    r, c = _shape(read_table(spark, root, "matrix_b"))
    return random_matrix(spark, rows or r, cols or c, seed)


def random_matrix_product(spark: SparkSession, root: str, n: int | None = None, s1: int = 1, s2: int = 2) -> DataFrame:
    """The full product of two seeded random ``n × n`` matrices, ``n`` from ``matrix_b``'s size."""
    if n is None:
        r, c = _shape(read_table(spark, root, "matrix_b"))
        n = max(r, c)
    left = random_dense_rows(spark, n, n, s1)
    right = random_matrix(spark, n, n, s2)
    return M.matrix_to_entries(M.dense_rows_times(left, right, n, n))


def matrix_svd(spark: SparkSession, root: str, cols: int = 256, k: int = 10) -> DataFrame:
    """The ``k`` largest singular values of matrix A with their directions."""
    return M.singular_vectors(read_table(spark, root, "matrix_a"), cols, k)


MATRIX_MULTIPLY_SQL = """
SELECT a.i, b.j, CAST(sum(a.v * b.v) AS BIGINT) AS v
FROM matrix_a a JOIN matrix_b b ON a.j = b.i
GROUP BY a.i, b.j
"""

MATRIX_PRODUCTS_SQL = """
SELECT a.i, b.j AS k, CAST(a.v * b.v AS BIGINT) AS product
FROM matrix_a a JOIN matrix_b b ON a.j = b.i
"""

MATRIX_TO_ENTRIES_SQL = """
SELECT i, CAST(generate_subscripts(row, 1) - 1 AS BIGINT) AS j, unnest(row) AS v FROM dense_rows
"""

MATRIX_TO_ROWS_SQL = """
WITH cells AS (SELECT i, j, sum(v) AS v FROM matrix_a GROUP BY i, j),
     grid AS (SELECT r.i, k.k FROM (SELECT DISTINCT i FROM matrix_a) r, range(256) k(k))
SELECT g.i, list(CAST(coalesce(c.v, 0) AS BIGINT) ORDER BY g.k) AS row
FROM grid g LEFT JOIN cells c ON c.i = g.i AND c.j = g.k
GROUP BY g.i
"""

DENSE_MATRIX_MULTIPLY_SQL = """
WITH d AS (SELECT i, generate_subscripts(row, 1) - 1 AS j, unnest(row) AS v FROM dense_rows),
     b AS (SELECT i, j, sum(v) AS v FROM matrix_b GROUP BY i, j),
     p AS (SELECT d.i, b.j AS k, sum(d.v * b.v) AS v FROM d JOIN b ON d.j = b.i GROUP BY d.i, b.j),
     grid AS (SELECT r.i, k.k FROM (SELECT i FROM dense_rows) r, range(256) k(k))
SELECT g.i, list(CAST(coalesce(p.v, 0) AS BIGINT) ORDER BY g.k) AS row
FROM grid g LEFT JOIN p ON p.i = g.i AND p.k = g.k
GROUP BY g.i
"""

MATRIX_POWER_SQL = """
WITH b1 AS (SELECT i, j, sum(v) AS v FROM matrix_b GROUP BY i, j),
     b2 AS (SELECT x.i, y.j, sum(x.v * y.v) AS v FROM b1 x JOIN b1 y ON x.j = y.i GROUP BY x.i, y.j),
     b4 AS (SELECT x.i, y.j, sum(x.v * y.v) AS v FROM b2 x JOIN b2 y ON x.j = y.i GROUP BY x.i, y.j)
SELECT i, j, CAST(v AS BIGINT) AS v FROM b4
"""

_CELL = "CAST(('0x' || substr(md5(concat_ws(':', {seed}, {i}, {j})), 1, 8))::BIGINT % 10 AS BIGINT)"

RANDOM_MATRIX_SQL = f"""
WITH shape AS (SELECT max(i) + 1 AS r, max(j) + 1 AS c FROM matrix_b)
SELECT CAST(x.i AS BIGINT) AS i, CAST(y.j AS BIGINT) AS j, {_CELL.format(seed=1, i='x.i', j='y.j')} AS v
FROM shape, range((SELECT r FROM shape)) x(i), range((SELECT c FROM shape)) y(j)
"""

RANDOM_MATRIX_PRODUCT_SQL = f"""
WITH n AS (SELECT greatest(max(i), max(j)) + 1 AS n FROM matrix_b),
     idx AS (SELECT range AS k FROM range((SELECT n FROM n))),
     a AS (SELECT x.k AS i, y.k AS j, {_CELL.format(seed=1, i='x.k', j='y.k')} AS v FROM idx x, idx y),
     b AS (SELECT x.k AS i, y.k AS j, {_CELL.format(seed=2, i='x.k', j='y.k')} AS v FROM idx x, idx y)
SELECT CAST(a.i AS BIGINT) AS i, CAST(b.j AS BIGINT) AS j, CAST(sum(a.v * b.v) AS BIGINT) AS v
FROM a JOIN b ON a.j = b.i
GROUP BY a.i, b.j
"""
