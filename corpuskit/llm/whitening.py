"""Whitening of embeddings: uncorrelated components of unit variance, by shifted CholeskyQR.

The centred rows are never gathered. Each pass sums their Gram matrix over all tasks, takes its
Cholesky factor on Spark's driver and lets the next pass orthogonalise the rows by a triangular
solve against the factors so far. A shift on the diagonal keeps the first factor stable when
dimensions nearly depend on each other. The product of the factors is the R of a QR decomposition;
its singular vectors are the components. Only matrices of the vectors' width leave the tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PASSES = 5
ORTHOGONAL = 1e-13
# Components with a smaller share of the largest variance are rounding noise: they are left out.
LEAST_VARIANCE = 1e-11
_EXACT = 1 << 62


@dataclass(frozen=True)
class Whitening:
    """What is needed to whiten a vector, and how well it works on the vectors it was fitted to."""

    count: int
    sums: np.ndarray  # whole numbers, one a dimension
    components: np.ndarray  # unit columns, by falling variance
    variances: np.ndarray
    total_variance: float
    identity_error: float  # largest entry of (covariance of the whitened vectors - identity)

    @property
    def explained(self) -> list[float]:
        return (self.variances / self.total_variance).tolist()


def fixed_point(vector: Column, steps: int = 64, offset: int = 1_000_000) -> Column:
    """A vector's entries as whole numbers, ``steps`` to the unit, so that sums over rows are exact.

    Null where the vector is null or holds a null or a value that isn't finite.
    """
    usable = F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    scaled = F.transform(vector, lambda x: F.floor(x.cast("double") * steps).cast("bigint") + offset)
    return F.when(usable, scaled)


def same_width(vectors: DataFrame, column: str) -> tuple[DataFrame, int]:
    """The rows whose vector has the most common length (of equally common ones the longest)."""
    sizes = vectors.where(F.col(column).isNotNull()).groupBy(F.size(column).alias("width")).count()
    top = sizes.orderBy(F.desc("count"), F.desc("width")).first()
    width = top["width"] if top else 0
    return vectors.where(F.size(column) == width), width


def _rows(batch: pa.RecordBatch, width: int) -> np.ndarray:
    return batch.column(0).flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def sum_over_rows(vectors: DataFrame, column: str, width: int, size: int, kind: str, part: Callable) -> np.ndarray:
    """The sum over all rows of ``part``, an array of ``size`` numbers for a block of vectors."""

    def tasks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(part(_rows(b, width)) for b in batches if b.num_rows)
        if isinstance(total, np.ndarray):
            yield pa.RecordBatch.from_arrays([pa.array([total.ravel()])], ["part"])

    parts = vectors.select(column).mapInArrow(tasks, f"part array<{kind}>")
    sums = parts.select(F.posexplode("part").alias("at", "value")).groupBy("at").agg(F.sum("value").alias("value"))
    out = np.zeros(size, np.int64 if kind == "bigint" else np.float64)
    for row in sums.collect():
        out[row["at"]] = row["value"]
    return out


def _apart(block: np.ndarray, count: int, sums: np.ndarray) -> np.ndarray:
    """``count`` times the distance from the mean, in whole numbers of 64 bits or more."""
    if len(block) and int(np.abs(block).max()) * count >= _EXACT:
        block = block.astype(object)
    return block * count - sums


def _centred(block: np.ndarray, count: int, sums: np.ndarray) -> np.ndarray:
    """Rows minus the mean, rounded once."""
    return (_apart(block, count, sums) / count).astype(float)


def _solve(rows: np.ndarray, upper: np.ndarray) -> np.ndarray:
    """``rows @ inverse(upper)`` by substitution."""
    out = np.empty_like(rows)
    for k in range(upper.shape[0]):
        out[:, k] = (rows[:, k] - out[:, :k] @ upper[:k, k]) / upper[k, k]
    return out


def _factor(gram: np.ndarray, count: int, shifted: bool) -> np.ndarray:
    """Upper Cholesky factor, of the shifted matrix where asked or where the plain one has none."""
    width, scale = len(gram), float(np.trace(gram)) or 1.0
    shift = 11 * (count + width + 1) * width * np.finfo(float).eps * scale if shifted else 0.0
    while True:
        try:
            return np.linalg.cholesky(gram + shift * np.eye(width)).T
        except np.linalg.LinAlgError:
            shift = max(10 * shift, width * np.finfo(float).eps * scale)


def fit_whitening(vectors: DataFrame, column: str, components: int = 32) -> Whitening | None:
    """Fit on all rows of ``vectors``, whose ``column`` holds whole numbers (see :func:`fixed_point`).

    Null vectors and those of an unusual length take no part. None if no vector is left or all are
    equal. There are fewer components than asked for if the vectors span fewer dimensions.
    """
    vectors, width = same_width(vectors, column)
    if not width:
        return None
    totals = sum_over_rows(vectors, column, width, width + 1, "bigint", lambda b: np.append(b.sum(axis=0), len(b)))
    sums, count = totals[:-1], int(totals[-1])
    upper, factors = np.eye(width), []
    for number in range(PASSES):
        done = list(factors)

        def gram(block: np.ndarray, done: list[np.ndarray] = done) -> np.ndarray:
            rows = _centred(block, count, sums)
            for factor in done:
                rows = _solve(rows, factor)
            return rows.T @ rows

        found = sum_over_rows(vectors, column, width, width * width, "double", gram).reshape(width, width)
        if not number:
            total_variance = float(np.trace(found)) / count
            if not total_variance:
                return None
        factors.append(_factor(found, count, shifted=not number))
        upper = factors[-1] @ upper
        if np.abs(found - np.eye(width)).max() < ORTHOGONAL * width:
            break
    _, sizes, turned = np.linalg.svd(upper)
    variances = sizes**2 / count
    kept = int((variances[:components] > LEAST_VARIANCE * variances[0]).sum())
    axes, variances = turned[:kept].T, variances[:kept]

    def check(block: np.ndarray) -> np.ndarray:
        rows = np.column_stack([_centred(block, count, sums) @ axes / np.sqrt(variances), np.ones(len(block))])
        return rows.T @ rows

    gram = sum_over_rows(vectors, column, width, (kept + 1) ** 2, "double", check).reshape(kept + 1, kept + 1) / count
    covariance = gram[:-1, :-1] - np.outer(gram[-1, :-1], gram[-1, :-1])
    return Whitening(count, sums, axes, variances, total_variance, float(np.abs(covariance - np.eye(kept)).max()))


def whiten(vectors: DataFrame, key: str, column: str, model: Whitening | None) -> DataFrame:
    """``key``, ``whitened`` (one number a component) and ``deviation`` of every vector of the model's length.

    ``deviation`` is the exact sum over dimensions of ``(count * entry - sum of all entries) ** 2``,
    the squared distance from the mean in whole numbers. Repeated rows stay repeated, null keys stay
    null; other columns are not returned. Without a model the result is empty.
    """
    kind = vectors.schema[key].dataType.simpleString()
    schema = f"key {kind}, whitened array<double>, deviation decimal(38,0)"
    names = [F.col("key").alias(key), "whitened", "deviation"]
    if model is None:
        return vectors.sparkSession.createDataFrame([], schema).select(*names)
    width, axes = len(model.sums), model.components / np.sqrt(model.variances)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            block = _rows(batch, width)
            apart = _apart(block, model.count, model.sums)
            if int(np.abs(apart).max()) ** 2 * width >= _EXACT:
                apart = apart.astype(object)
            squares = pa.array([Decimal(int(v)) for v in (apart**2).sum(axis=1)], pa.decimal128(38, 0))
            scores = _centred(block, model.count, model.sums) @ axes
            lists = pa.ListArray.from_arrays(np.arange(0, scores.size + 1, scores.shape[1], dtype=np.int32), scores.ravel())
            yield pa.RecordBatch.from_arrays([batch.column(1), lists, squares], ["key", "whitened", "deviation"])

    rows = vectors.where(F.size(column) == width).select(F.col(column).alias("vector"), F.col(key).alias("key"))
    return rows.mapInArrow(apply, schema).select(*names)
