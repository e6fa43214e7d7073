"""SimHash near-duplicates: fingerprints of whole texts and every link within a bit distance.

Fingerprints are compared exactly, tile against tile, with exclusive-or and bit counts. Two
values whose population counts differ by more than the radius differ in more bits than that, so
such tiles never meet.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import reliable_checkpoint
from .components import connected_components

TILE_ROWS = 200_000
_SEED = 42


def fingerprint(text: str | None, shingle: int = 4) -> int:
    """The SimHash of one text: a bit is set if it is set in over half of the shingle hashes.

    A-Z become lower case, words are runs of non-white-space, and shingles are ``shingle`` words
    joined by one space, repeats included. Fewer words make one shingle; none give zero.
    """
    words = (text or "").encode("utf-8").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    width = min(shingle, len(words))
    spans = zip(starts[: len(words) - width + 1].tolist(), ends[width - 1 :].tolist(), strict=True)
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b], _SEED) for a, b in spans), np.uint64)
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 65_536):
        part = hashes[at : at + 65_536].astype("<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int = 4, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key`` and the signed 64-bit ``fp`` of every row; null and empty texts have zero."""

    def tasks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.array([fingerprint(t.as_py(), shingle) for t in batch.column(1)], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(values.view(np.int64))], ["id", "fp"])

    kind = docs.schema[key].dataType.simpleString()
    rows = docs.select(F.col(key).alias("id"), F.col(text).alias("text"))
    return rows.mapInArrow(tasks, f"id {kind}, fp bigint").withColumnRenamed("id", key)


def _forest(size: int, a: np.ndarray, b: np.ndarray, root: np.ndarray | None = None) -> np.ndarray:
    """The smallest index reachable from each of ``size`` nodes over the links ``a``-``b``."""
    root = np.arange(size) if root is None else root
    while True:
        ra, rb = root[a], root[b]
        apart = ra != rb
        if not apart.any():
            return root
        a, b, ra, rb = a[apart], b[apart], ra[apart], rb[apart]
        np.minimum.at(root, np.maximum(ra, rb), np.minimum(ra, rb))
        while not np.array_equal(up := root[root], root):
            root = up


def close_links(left: np.ndarray, right: np.ndarray, radius: int, cells: int = 1 << 18) -> np.ndarray:
    """Roots that connect the values of both arrays exactly as all pairs within ``radius`` do.

    ``right`` follows ``left`` in the numbering. Values are dealt into tiles by the bit count of
    their lower half; only tiles near enough in both halves are compared, value by value.
    """
    size = len(left) + len(right)
    low = [np.bitwise_count(x.astype(np.uint32)).astype(np.int64) for x in (left, right)]
    high = [np.bitwise_count(x >> np.uint64(32)).astype(np.int64) for x in (left, right)]
    order = [np.lexsort((h, w)) for h, w in zip(high, low, strict=True)]
    tiles = []
    for which in (0, 1):
        code = (low[which] * 64 + high[which])[order[which]]
        kinds, first = np.unique(code, return_index=True)
        tiles.append((kinds // 64, kinds % 64, np.append(first, len(code))))
    (low_a, high_a, at_a), (low_b, high_b, at_b) = tiles
    a_sorted, b_sorted = left[order[0]], right[order[1]]
    root, found, held = np.arange(size), [], 0
    for tile in range(len(low_a)):
        near = np.flatnonzero(np.abs(low_b - low_a[tile]) + np.abs(high_b - high_a[tile]) <= radius)
        if not len(near):
            continue
        others = np.concatenate([np.arange(at_b[k], at_b[k + 1]) for k in near])
        values = b_sorted[others]
        rows = max(1, cells // max(1, min(len(values), cells)))
        for begin in range(at_a[tile], at_a[tile + 1], rows):
            mine = a_sorted[begin : min(begin + rows, at_a[tile + 1])]
            for part in range(0, len(values), cells):
                close = np.bitwise_count(mine[:, None] ^ values[None, part : part + cells]) <= radius
                if close.any():
                    x, y = np.nonzero(close)
                    found.append((order[0][begin + x], len(left) + order[1][others[part + y]]))
                    held += len(x)
                    if held > 2_000_000:
                        root = _forest(size, *map(np.concatenate, zip(*found, strict=True)), root)
                        found, held = [], 0
    return _forest(size, *map(np.concatenate, zip(*found, strict=True)), root) if found else root


def near_links(values: DataFrame, radius: int = 4, tile_rows: int = TILE_ROWS) -> DataFrame:
    """Links (``a``, ``b``) that join the ``id`` of all distinct ``fp`` within ``radius`` bits.

    Each pair of tiles is one group of at most about ``2 * tile_rows`` values. It returns a
    spanning forest of its links, so a group of near copies costs a row each, not a row per pair.
    """
    counts = values.groupBy(F.bit_count("fp").alias("ones")).count().collect()
    parts = {int(r["ones"]): -(-int(r["count"]) // tile_rows) for r in counts}
    starts, total = {}, 0
    for ones in sorted(parts):
        starts[ones], total = total, total + parts[ones]
    table = [[starts.get(k, 0), parts.get(k, 0)] for k in range(65)]
    lookup = F.from_json(F.lit(str(table)), "array<array<int>>")
    tile = F.col("start") + F.pmod(F.xxhash64("fp"), F.col("parts")).cast("int")
    owner = F.element_at(lookup, F.bit_count("fp") + 1)
    dealt = values.select("id", "fp", owner[0].alias("start"), owner[1].alias("parts")).select("id", "fp", tile.alias("tile"))
    # A tile meets every tile of population counts within the radius; the smaller tile comes first.
    reach = []
    for ones in sorted(parts):
        near = [k for k in parts if abs(k - ones) <= radius]
        reach += [[starts[min(near)], starts[max(near)] + parts[max(near)] - 1]] * parts[ones]
    span = F.element_at(F.from_json(F.lit(str(reach)), "array<array<int>>"), F.col("tile") + 1)
    met = dealt.select("id", "fp", "tile", F.explode(F.sequence(span[0], span[1])).alias("other"))
    pairs = met.select("id", "fp", F.least("tile", "other").alias("p"), F.greatest("tile", "other").alias("q"),
                       (F.col("tile") <= F.col("other")).alias("first"))

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("id", kind="stable")
        bits, first = group["fp"].to_numpy().view(np.uint64), group["first"].to_numpy()
        ids = group["id"].to_numpy()
        if first.all():
            ids, root = np.concatenate([ids, ids]), close_links(bits, bits, radius)
            root = _forest(len(ids), np.arange(len(bits)), np.arange(len(bits)) + len(bits), root)
        else:
            ids, root = np.concatenate([ids[first], ids[~first]]), close_links(bits[first], bits[~first], radius)
        linked = ids != ids[root]
        return pd.DataFrame({"a": ids[linked], "b": ids[root[linked]]}).drop_duplicates()

    return pairs.groupBy("p", "q").applyInPandas(compare, "a bigint, b bigint")


def simhash_components(docs: DataFrame, shingle: int = 4, radius: int = 4, key: str = "doc_id",
                       text: str = "text") -> DataFrame:
    """``key``, ``fingerprint`` (16 hex digits) and ``component_id`` of every row.

    Documents whose fingerprints differ in at most ``radius`` bits are linked; the component is
    the smallest ``key`` reachable over links. Equal fingerprints are grouped before they are
    compared. Null texts count as empty, and empty texts (fingerprint zero) link like any others.
    Rows that repeat stay, a null ``key`` links to nothing, and an empty table gives no rows.
    """
    prints = reliable_checkpoint(fingerprints(docs, shingle, key, text).withColumnRenamed(key, "id"))
    values = reliable_checkpoint(prints.where("id IS NOT NULL").groupBy("fp").agg(F.min("id").alias("id")))
    found = connected_components(near_links(values, radius))
    roots = values.join(found, values["id"] == found["node"], "left").select(
        F.col("fp").alias("value"), F.coalesce("component_id", "id").alias("component_id")
    )
    roots = reliable_checkpoint(roots)
    return prints.join(roots, prints["fp"] == roots["value"], "left").select(
        F.col("id").alias(key),
        F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"),
        F.when(F.col("id").isNotNull(), F.col("component_id")).alias("component_id"),
    )


def drop_near_duplicates(docs: DataFrame, shingle: int = 4, radius: int = 4, key: str = "doc_id",
                         text: str = "text") -> DataFrame:
    """One document of each SimHash component, the one with the smallest ``key``; columns stay.

    Rows with a null ``key`` stay as they are. Of rows that repeat a kept key and its text, one stays; a
    different text under the same key stays too. An empty table stays empty.
    """
    keep = simhash_components(docs, shingle, radius, key, text).where(
        F.col(key) == F.col("component_id")).select(F.col(key).alias("_kept")).distinct()
    kept = docs.join(keep, docs[key] == F.col("_kept"), "left_semi").dropDuplicates([key, text])
    return kept.unionByName(docs.where(F.col(key).isNull()))
