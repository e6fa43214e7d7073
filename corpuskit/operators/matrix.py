"""Matrices stored as tables: coordinate entries ``(i, j, v)`` or dense rows ``(i, row)``.

Products are joins on the shared index followed by a sum per output cell. The right-hand
operand is broadcast when its entry count is measured under a bound (so a hot column of the
left operand costs nothing extra); otherwise well filled matrices are multiplied tile by tile, and
others by a shuffle join that spreads hot keys. Integer arithmetic runs in ANSI mode, so overflow raises.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark import cloudpickle
from pyspark.sql.functions import pandas_udf

from ..session import reliable_checkpoint
from .joins import DEFAULT_BROADCAST_ROWS, broadcast_if_small, join_lookup
from .partitions import spread_small_input

# Python workers need not have this package installed: its UDFs travel by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Largest dense right-hand matrix (in cells) shipped to every task for dense-row products.
DEFAULT_DENSE_CELLS = 4_194_304
# Rows and columns of a tile of the blocked product.
TILE = 128
# Share of filled cells from which multiplying whole tiles takes less time than joining their entries.
TILE_FILL = 1 / 16


def combine_entries(m: DataFrame) -> DataFrame:
    """Coordinate entries with repeated ``(i, j)`` added; explicit zeros stay present."""
    return m.groupBy("i", "j").agg(F.sum("v").alias("v"))


def matrix_products(a: DataFrame, b: DataFrame, max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Every partial product ``A[i,j]·B[j,k]``: one row per matching pair of entries, ``(i, k, product)``."""
    right = b.select(F.col("i").alias("_bi"), F.col("j").alias("k"), F.col("v").alias("_bv"))
    left = spread_small_input(a.select(F.col("i").alias("i"), F.col("j").alias("_aj"), F.col("v").alias("_av")))
    return join_lookup(left, right, "_aj", "_bi", max_broadcast_rows=max_broadcast_rows).select(
        "i", "k", (F.col("_av") * F.col("_bv")).alias("product")
    )


def matrix_multiply(a: DataFrame, b: DataFrame, max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Sparse product ``C = A × B`` as entries ``(i, j, v)``.

    Only cells reached by at least one pair of entries are present; zero sums are kept. B's
    repeated coordinates are added before the join, which changes no sum and shrinks the pairs.
    A is not pre-aggregated: that would cost a full shuffle of A, while the partial aggregate
    after the join already merges its repeats per task.

    When B is too large to broadcast and both matrices are well filled, :func:`blocked_multiply`
    gives the same cells from far fewer rows.
    """
    b = reliable_checkpoint(combine_entries(b))
    if b.limit(max_broadcast_rows + 1).count() > max_broadcast_rows and well_filled(b) and well_filled(a):
        return blocked_multiply(a, b)
    right = b.select(
        F.col("i").alias("_bi"), F.col("j").alias("_bj"), F.col("v").alias("_bv")
    )
    left = spread_small_input(a.select(F.col("i").alias("i"), F.col("j").alias("_aj"), F.col("v").alias("_av")))
    pairs = join_lookup(left, right, "_aj", "_bi", max_broadcast_rows=max_broadcast_rows).select(
        "i", F.col("_bj").alias("j"), (F.col("_av") * F.col("_bv")).alias("p")
    )
    return pairs.groupBy("i", "j").agg(F.sum("p").alias("v"))


def _tile(index: str, side: int) -> Column:
    return F.expr(f"({index} - pmod({index}, {side})) div {side}")


def well_filled(m: DataFrame, side: int = TILE, fill: float = TILE_FILL) -> bool:
    """Whether the tiles that hold entries are filled to ``fill`` on average, and no entry has a null."""
    tiles = m.groupBy(_tile("i", side).alias("r"), _tile("j", side).alias("c")).agg(
        F.count("*").alias("n"), F.count(F.when(F.col("i").isNull() | F.col("j").isNull() | F.col("v").isNull(), 1)).alias("nulls"))
    seen = tiles.agg(F.avg("n").alias("n"), F.sum("nulls").alias("nulls")).first()
    return seen["nulls"] == 0 and seen["n"] >= fill * side * side


def _tiles(m: DataFrame, side: int, row: str, column: str, at: str, values: str) -> DataFrame:
    """One row a tile: its place in the grid, and position and value of its at most ``side * side`` cells."""
    cell = F.struct((F.pmod("i", F.lit(side)) * side + F.pmod("j", F.lit(side))).cast("int").alias("at"), "v")
    tiles = combine_entries(m).groupBy(_tile("i", side).alias(row), _tile("j", side).alias(column)).agg(
        F.collect_list(cell).alias("_cells"))
    return tiles.select(row, column, F.col("_cells.at").alias(at), F.col("_cells.v").alias(values))


def _tile_product(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The exact product of two tiles; raises beyond 64 bits."""
    bound = (np.abs(left.astype(np.float64)) @ np.abs(right.astype(np.float64))).max(initial=0)
    if bound < 2.0**52:  # every sum is a whole number that a double holds
        return (left.astype(np.float64) @ right.astype(np.float64)).astype(np.int64)
    if bound < 2.0**62:
        return left @ right
    exact = left.astype(object) @ right.astype(object)
    if exact.max() >= 2**63 or exact.min() < -(2**63):
        raise OverflowError("matrix product overflows 64-bit integers")
    return exact.astype(np.int64)


def blocked_multiply(a: DataFrame, b: DataFrame, side: int = TILE) -> DataFrame:
    """``C = A × B`` as :func:`matrix_multiply` gives it, from square tiles multiplied as arrays.

    A pair of tiles yields at most ``side * side`` rows to add up, where joined entries yield up to ``side``
    times as many. Indexes and values must not be null.
    """

    def multiply(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for pair in batch.itertuples(index=False):
                tiles, present = np.zeros((2, side * side), np.int64), np.zeros((2, side * side), np.float32)
                for k, (at, values) in enumerate(((pair.a_at, pair.a_v), (pair.b_at, pair.b_v))):
                    tiles[k, at], present[k, at] = values, 1
                (left, right), (has_left, has_right) = tiles.reshape(2, side, side), present.reshape(2, side, side)
                i, j = np.nonzero(has_left @ has_right)
                yield pd.DataFrame({"i": pair.r * side + i, "j": pair.c * side + j, "v": _tile_product(left, right)[i, j]})

    left = reliable_checkpoint(_tiles(a, side, "r", "_ak", "a_at", "a_v"))
    right = reliable_checkpoint(_tiles(b, side, "_bk", "c", "b_at", "b_v"))
    pairs = join_lookup(spread_small_input(left), right, "_ak", "_bk").select("r", "c", "a_at", "a_v", "b_at", "b_v")
    return pairs.mapInPandas(multiply, "i long, j long, v long").groupBy("i", "j").agg(F.sum("v").alias("v"))


def matrix_to_entries(rows: DataFrame) -> DataFrame:
    """Dense rows to coordinate entries, zeros included: position ``k`` of row ``i`` is ``(i, k, v)``."""
    return rows.select("i", F.posexplode("row").alias("j", "v")).select(
        "i", F.col("j").cast("long").alias("j"), "v"
    )


def matrix_to_rows(entries: DataFrame, cols: int = 256) -> DataFrame:
    """Coordinate entries to zero-filled dense rows of ``cols`` values, one per row index present.

    Cells are summed first (a partial aggregate absorbs repeats and hot rows map-side), so the
    per-row collect holds at most ``cols`` cells. An entry outside ``0 <= j < cols`` raises.
    """
    checked = entries.select(
        "i",
        F.when((F.col("j") >= 0) & (F.col("j") < cols), F.col("j"))
        .otherwise(F.raise_error(F.concat(F.lit("column index out of range: "), F.col("j").cast("string"))))
        .alias("j"),
        "v",
    )
    cells = combine_entries(checked)
    per_row = cells.groupBy("i").agg(F.map_from_entries(F.collect_list(F.struct("j", "v"))).alias("_m"))
    return per_row.select(
        "i",
        F.transform(F.sequence(F.lit(0).cast("long"), F.lit(cols - 1).cast("long")),
                    lambda k: F.coalesce(F.try_element_at("_m", k), F.lit(0).cast("long"))).alias("row"),
    )


def _dense_product_udf(matrix_bc):
    @pandas_udf("array<bigint>")
    def times_matrix(rows: pd.Series) -> pd.Series:
        m = matrix_bc.value
        if len(rows) == 0:
            return pd.Series([], dtype=object)
        left = np.stack(rows.to_numpy()).astype(np.int64)
        if left.shape[1] != m.shape[0]:
            raise ValueError(f"row length {left.shape[1]} does not match {m.shape[0]} matrix rows")
        bound = np.abs(left.astype(np.float64)) @ np.abs(m.astype(np.float64))
        product = left @ m
        # Rows that may pass 64 bits are multiplied again with whole numbers of any size.
        for row in np.flatnonzero((bound >= 2.0**62).any(axis=1)):
            exact = left[row].astype(object) @ m.astype(object)
            if any(not -(2**63) <= v < 2**63 for v in exact):
                raise OverflowError("dense row product overflows 64-bit integers")
            product[row] = exact.astype(np.int64)
        return pd.Series(list(product))

    return times_matrix


def dense_rows_times(rows: DataFrame, b: DataFrame, inner: int, cols: int,
                     max_dense_cells: int = DEFAULT_DENSE_CELLS) -> DataFrame:
    """Dense rows ``(i, row)`` of length ``inner`` times the sparse ``inner × cols`` matrix B.

    When B fits the dense bound it is built once, broadcast, and every task multiplies its rows
    with NumPy: no shuffle at all. Otherwise the rows go through entries, the sparse product and
    densification again, which is all joins and aggregates. Both ways raise for an entry of B
    outside its shape, a row of another length and a result beyond 64 bits.
    """
    inside = F.col("i").between(0, inner - 1) & F.col("j").between(0, cols - 1)
    place = F.format_string(f"entry (%d, %d) outside a {inner} x {cols} matrix", "i", "j")
    b = b.select(F.when(inside, F.col("i")).otherwise(F.raise_error(place)).alias("i"), "j", "v")
    cells = combine_entries(b)
    if inner * cols <= max_dense_cells and cells.limit(max_dense_cells + 1).count() <= max_dense_cells:
        dense = np.zeros((inner, cols), dtype=np.int64)
        for r in cells.toLocalIterator():
            dense[r["i"], r["j"]] = r["v"]
        matrix_bc = rows.sparkSession.sparkContext.broadcast(dense)
        return spread_small_input(rows.select("i", "row")).select("i", _dense_product_udf(matrix_bc)("row").alias("row"))
    length = F.format_string(f"row length %d does not match {inner} matrix rows", F.size("row"))
    rows = rows.select("i", F.when(F.size("row") == inner, F.col("row")).otherwise(F.raise_error(length)).alias("row"))
    product = matrix_multiply(matrix_to_entries(rows), b)
    present = rows.select("i")
    dense_rows = matrix_to_rows(product, cols)
    return present.join(dense_rows, "i", "left").select(
        "i",
        F.coalesce("row", F.array_repeat(F.lit(0).cast("long"), cols)).alias("row"),
    )


def matrix_power(b: DataFrame, p: int, max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """``B^p`` for ``p >= 1`` by repeated squaring; each intermediate is checkpointed.

    A cell is present when some chain of ``p`` present steps joins its ends, as with ``p``
    successive sparse products.
    """
    if p < 1:
        raise ValueError("p must be at least 1")
    base = reliable_checkpoint(combine_entries(b))
    result = None
    e = p
    while True:
        if e & 1:
            result = base if result is None else reliable_checkpoint(matrix_multiply(result, base, max_broadcast_rows))
        e >>= 1
        if not e:
            break
        base = reliable_checkpoint(matrix_multiply(base, base, max_broadcast_rows))
    return result


def power_iteration(b: DataFrame, n: int, tol: float = 1e-13, max_iter: int = 1000, steps_per_check: int = 8) -> DataFrame:
    """Dominant eigenvector ``x`` (unit length, nonnegative) and eigenvalue of a nonnegative ``n × n`` B.

    Iterates with ``M = B + I``; the shift keeps the iteration convergent for a periodic matrix
    and leaves the eigenvector unchanged. Each step is a join with M and a sum per row.
    ``steps_per_check`` steps run in one plan (scaled by the last eigenvalue estimate so values
    stay near 1), then the vector is checkpointed, normalised and compared with the vector before
    those steps; only two scalars per check reach the driver. Stops when no entry moves by more
    than ``tol`` and raises if that takes more than ``max_iter`` steps, as it can for a matrix whose
    second eigenvalue is close to the first. The eigenvalue is the Rayleigh quotient of the final vector.
    """
    spark = b.sparkSession
    identity = spark.range(n).select(F.col("id").alias("i"), F.col("id").alias("j"), F.lit(1).cast("long").alias("v"))
    shifted = reliable_checkpoint(combine_entries(b.select("i", "j", "v").unionByName(identity))).select(
        F.col("i").alias("_mi"), F.col("j").alias("_mj"), F.col("v").alias("_mv")
    )

    def times(vec: DataFrame, col: str, scale: float) -> DataFrame:
        # The vector has n rows, a known bound: broadcast it and stream the matrix when n fits,
        # else join it as a lookup (hot matrix columns are salted).
        right = vec.select(F.col("i").alias("_j"), F.col(col).alias("_xj"))
        if n <= DEFAULT_BROADCAST_ROWS:
            pairs = shifted.join(F.broadcast(right), F.col("_mj") == F.col("_j"))
        else:
            pairs = join_lookup(shifted, right, "_mj", "_j", max_broadcast_rows=0)
        return pairs.groupBy(F.col("_mi").alias("i")).agg((F.sum(F.col("_mv") * F.col("_xj")) / F.lit(scale)).alias("z"))

    x = reliable_checkpoint(spark.range(n).select(F.col("id").alias("i"), F.lit(1.0 / np.sqrt(n)).alias("x")))
    scale = 1.0
    for _ in range(max(1, max_iter // steps_per_check)):
        z = x.select("i", F.col("x").alias("z"))
        for _ in range(steps_per_check):
            z = times(z, "z", scale)
        z = reliable_checkpoint(z)
        norm = float(np.sqrt(z.agg(F.sum(F.col("z") * F.col("z"))).first()[0]))
        scale = norm ** (1.0 / steps_per_check) * scale
        # z is materialised, so the normalised vector is a projection of it with a short lineage.
        x_new = z.select("i", (F.col("z") / F.lit(norm)).alias("x"))
        moved = x_new.join(x.select("i", F.col("x").alias("_old")), "i", "full_outer").agg(
            F.max(F.abs(F.coalesce(F.col("x"), F.lit(0.0)) - F.coalesce(F.col("_old"), F.lit(0.0))))
        ).first()[0]
        x = x_new
        if moved <= tol:
            break
    else:
        raise ArithmeticError(f"no convergence within {max_iter} steps: entries still move by {moved:.1e}")
    mx = times(x, "x", 1.0)
    rayleigh = mx.join(x, "i").agg(F.sum(F.col("z") * F.col("x"))).first()[0]
    return x.select("i", "x", F.lit(float(rayleigh) - 1.0).alias("lambda"))


def singular_vectors(a: DataFrame, cols: int, k: int, max_dense_cells: int = DEFAULT_DENSE_CELLS) -> DataFrame:
    """The ``k`` largest singular values of a tall matrix A and their right directions.

    Returns ``(rank, j, singular_value, x)``, one row per rank and column. Tasks add up A'A from
    their own rows; only that ``cols x cols`` table, whatever the number of A's rows, is brought
    together and decomposed. More than ``max_dense_cells`` cells raise, as does an entry of A outside
    the columns.
    """
    if cols * cols > max_dense_cells:
        raise ValueError(f"{cols} columns need more than {max_dense_cells} cells")

    def gram(batches):
        total = np.zeros((cols, cols))
        for batch in batches:
            if len(batch):
                rows = np.stack(batch["row"].to_numpy()).astype(np.float64)
                total += rows.T @ rows
        yield pd.DataFrame({"j": np.arange(cols), "row": list(total)})

    parts = matrix_to_rows(a, cols).select("row").mapInPandas(gram, "j long, row array<double>")
    cells = parts.select("j", F.posexplode("row").alias("c", "v")).groupBy("j", "c").agg(F.sum("v").alias("v"))
    found = cells.toPandas()
    square = np.zeros((cols, cols))
    square[found["j"], found["c"]] = found["v"]
    values, directions = np.linalg.eigh(square)
    rows = [
        (rank, j, float(np.sqrt(max(values[-rank], 0.0))), float(directions[j, -rank]))
        for rank in range(1, min(k, cols) + 1) for j in range(cols)
    ]
    return a.sparkSession.createDataFrame(rows, "rank long, j long, singular_value double, x double")
