"""Exact top-k search by inner product with the threshold algorithm.

Each block of vectors keeps one sorted list per dimension. A query reads all lists from their best
end, scores every vector it meets, and stops when the sum of the values reached so far cannot beat
its k-th best score: no vector further down can do better.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK_ROWS = 8192
QUERY_ROWS = 8192
_EXACT = 1 << 53


class SortedLists:
    """One block of integer vectors with the order of its rows in every dimension."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        rank = np.argsort(ids, kind="stable")
        self.ids, self.vectors = ids[rank], vectors[rank]
        self.order = np.argsort(self.vectors, axis=0, kind="stable").T
        self.values = np.take_along_axis(self.vectors, self.order.T, axis=0).T

    def best(self, query: np.ndarray, own: int, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the ``k`` best vectors but ``own``; ties go to the smaller id."""
        used, count = np.flatnonzero(query), len(self.ids)
        up = query[used] > 0
        scores, open_ = np.zeros(count, self.vectors.dtype), self.ids != own
        top = np.empty(0, np.int64)
        before, depth = 0, max(1, min(count, k))
        while True:
            if depth * len(used) >= 2 * count or not len(used):
                depth = count  # the lists have met nearly every vector: take the rest in one step
                met = np.flatnonzero(open_)
            else:
                rows = np.concatenate([self.order[used[up], count - depth : count - before].ravel(),
                                       self.order[used[~up], before:depth].ravel()])
                met = np.unique(rows)
                met = met[open_[met]]
            open_[met] = False
            scores[met] = self.vectors[met] @ query
            top = np.concatenate([top, met])
            top = top[np.lexsort((top, -scores[top]))[:k]]
            if depth == count:
                break
            edge = np.where(up, self.values[used, count - depth], self.values[used, depth - 1])
            if len(top) == k and edge @ query[used] < scores[top[-1]]:
                break
            before, depth = depth, min(count, 4 * depth)
        return self.ids[top], scores[top]


def _matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    """Vectors as rows; shorter ones end in zeros. Values are exact integers."""
    column = column.combine_chunks()
    sizes = column.value_lengths().to_numpy(zero_copy_only=False)
    out = np.zeros((len(column), width))
    out[np.arange(width) < sizes[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    return out


def exact_top_k(vectors: DataFrame, is_query: Column, k: int = 20, key: str = "vec_id", vector: str = "embedding",
                scale: float = 64.0, block_rows: int = BLOCK_ROWS, query_rows: int = QUERY_ROWS) -> DataFrame:
    """The ``k`` best other vectors of every query: ``query_id``, ``rank`` from 1, ``key``, ``score``.

    Components become floor(``scale`` * x) and the score is their inner product, so it is exact.
    Queries are the rows for which ``is_query`` holds; candidates are all rows with another
    ``key``. Vectors that are null, or hold a null or non-finite component, take no part; a
    shorter vector counts as ending in zeros. A repeated key is one vector per row as a candidate
    and one query. Scores beyond 64 bits are cut to the largest value. Queries and candidates meet
    in blocks, so no task holds more than one block of each.
    """
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    usable = vectors.where(F.col(key).isNotNull() & F.col(vector).isNotNull() & F.forall(vector, finite))
    whole = F.col(vector).cast("array<double>")
    rows = usable.select(F.col(key).cast("bigint").alias("id"), whole.alias("v"), is_query.alias("asks"))
    size = rows.agg(F.count("*").alias("n"), F.sum(F.col("asks").cast("int")).alias("q"), F.max(F.size("v")).alias("width")).first()
    blocks, asks, width = -(-size["n"] // block_rows) or 1, -(-(size["q"] or 0) // query_rows) or 1, size["width"] or 0
    every = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
    own = lambda count: F.pmod(F.xxhash64("id"), F.lit(count)).cast("int")
    candidates = rows.select("id", "v", own(blocks).alias("block"), F.lit(False).alias("asks"), every(asks).alias("part"))
    queries = rows.where("asks").dropDuplicates(["id"]).select("id", "v", every(blocks).alias("block"), F.lit(True).alias("asks"), own(asks).alias("part"))

    def search(group: pa.Table) -> pa.Table:
        ids, ask = group["id"].to_numpy(), group["asks"].to_numpy()
        values = np.floor(_matrix(group["v"], width) * scale)
        high = np.abs(values).max(initial=0)
        if high * high * max(1, width) >= _EXACT:
            values = np.array([[int(x) for x in row] for row in values.tolist()], object).reshape(values.shape)
        lists, out = SortedLists(ids[~ask], values[~ask]), []
        for own_id, query in zip(ids[ask].tolist(), values[ask], strict=True):
            found, scores = lists.best(query, own_id, k)
            limit = (1 << 63) - 1
            out.append(pd.DataFrame({"query_id": own_id, "id": found,
                                     "score": np.array([max(-limit - 1, min(limit, int(s))) for s in scores], np.int64)}))
        if not out:
            return pa.table({n: pa.array([], pa.int64()) for n in ("query_id", "id", "score")})
        return pa.Table.from_pandas(pd.concat(out), preserve_index=False)

    found = candidates.unionByName(queries).groupBy("block", "part").applyInArrow(search, "query_id bigint, id bigint, score bigint")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", F.col("id").alias(key), "score")
