"""Even shards from sampled splitters: range-partition records by key, balanced by size.

Size-weighted samples of the keys give quantile boundaries; the ranges between them hold about
equal bytes. Ranges are dealt to shards largest first, so shard sizes differ by less than one
range. Everything that touches rows is a built-in expression.
"""

from __future__ import annotations

import heapq
import json

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import reliable_checkpoint

RANGES_PER_SHARD = 64
SAMPLES_PER_RANGE = 12
_PREFIX_BITS = 12


def _splitters(rows: DataFrame, ranges: int) -> list[int]:
    """Keys that cut the bytes of ``rows`` into about ``ranges`` equal parts.

    A row is drawn with a chance in proportion to its size; one larger than the step between
    samples is always drawn and counts with its size. About ``SAMPLES_PER_RANGE`` keys per range
    reach the driver, whatever the number of rows.
    """
    total = rows.agg(F.sum("size")).first()[0] or 0
    step = total / (ranges * SAMPLES_PER_RANGE)
    draw = F.pmod(F.xxhash64("id", "key", "pid", "at"), F.lit(1 << 30)) / float(1 << 30)
    drawn = rows.where(draw * step < F.col("size")).select("key", F.greatest("size", F.lit(step)).alias("weight"))
    sample = sorted((r["key"], r["weight"]) for r in drawn.collect())
    share = sum(w for _, w in sample) / ranges if sample else 1
    cuts, filled = [], 0.0
    for key, weight in sample:
        if filled >= share and (not cuts or key > cuts[-1]):
            cuts.append(key)
            filled = 0.0
        filled += weight
    return cuts


def _constant(value: list, kind: str) -> Column:
    return F.from_json(F.lit(json.dumps(value)), kind)


def _range_of(key: Column, cuts: list[int]) -> Column:
    """How many cuts are at or below ``key``: the leading bits find the few cuts left to compare."""
    shift = 64 - _PREFIX_BITS
    prefixes = [[] for _ in range(1 << _PREFIX_BITS)]
    for cut in cuts:
        prefixes[(cut >> shift) + (1 << (_PREFIX_BITS - 1))].append(cut)
    before, total = [], 0
    for near in prefixes:
        before.append(total)
        total += len(near)
    at = (F.shiftright(key, shift) + F.lit((1 << (_PREFIX_BITS - 1)) + 1)).cast("int")
    near = F.element_at(_constant(prefixes, "array<array<bigint>>"), at)
    return F.element_at(_constant(before, "array<int>"), at) + F.size(F.filter(near, lambda cut: cut <= key))


def _deal(sizes: list[tuple[int, int, int]], shards: int) -> dict[tuple[int, int], int]:
    """A shard for every (range, part): the largest goes first, always to the emptiest shard."""
    heap, home = [(0, s) for s in range(shards)], {}
    for span, part, size in sorted(sizes, key=lambda s: (-s[2], s[0], s[1])):
        filled, shard = heapq.heappop(heap)
        home[span, part] = shard
        heapq.heappush(heap, (filled + size, shard))
    return home


def assign_shards(docs: DataFrame, shards: int = 40, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The shard of every row, with shard sizes near equal in bytes.

    Returns ``key``, ``size`` (UTF-8 bytes of the text plus 16 for the record), ``text_crc32``,
    ``shard`` from 0 and ``slot``, the row's gapless position in its shard. Equal texts share a
    shard, as long as they hold at most half a shard's bytes together; larger groups are subdivided
    by record. Null texts count as empty. Repeated rows each get their own slot, shards stay empty
    if there are fewer records than shards, and an empty table gives no rows.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    rows = reliable_checkpoint(docs.select(
        F.col(key).alias("id"),
        F.xxhash64(body).alias("key"),
        (F.octet_length(body).cast("bigint") + 16).alias("size"),
        F.crc32(body.cast("binary")).alias("crc"),
        F.spark_partition_id().alias("pid"),
        F.monotonically_increasing_id().alias("at"),
    ))
    cuts = _splitters(rows, shards * RANGES_PER_SHARD)
    ranged = rows.withColumn("span", _range_of(F.col("key"), cuts))
    share = (rows.agg(F.sum("size")).first()[0] or 0) / shards
    spans = ranged.groupBy("span").agg(F.sum("size").alias("size")).where(F.col("size") > share / 2)
    wide = [r["span"] for r in spans.collect()]
    pieces = [1] * (len(cuts) + 1)
    if wide:
        # A text too large for one shard gets a range of its own; its neighbours stay whole.
        texts = ranged.where(F.col("span").isin(wide)).groupBy("key").agg(F.sum("size").alias("size"))
        large = texts.where(F.col("size") > share / 2).collect()
        own = F.array_position(_constant([r["key"] for r in large], "array<bigint>"), F.col("key")).cast("int")
        ranged = ranged.withColumn("span", F.when(own > 0, own + len(cuts)).otherwise(F.col("span")))
        pieces += [-(-r["size"] * RANGES_PER_SHARD // max(1, int(share))) for r in large]
    parts = F.element_at(_constant(pieces, "array<int>"), F.col("span") + 1)
    parted = ranged.withColumn("part", F.pmod(F.xxhash64("id", "at"), parts).cast("int"))
    sizes = parted.groupBy("span", "part").agg(F.sum("size").alias("size")).collect()
    home = _deal([tuple(r) for r in sizes], shards)
    table = [[home.get((s, p), 0) for p in range(n)] for s, n in enumerate(pieces)]
    shard = F.element_at(F.element_at(_constant(table, "array<array<int>>"), F.col("span") + 1), F.col("part") + 1)
    placed = parted.withColumn("shard", shard)
    # A slot is the row's place among its task's rows of the shard, after those of earlier tasks.
    before = Window.partitionBy("shard").orderBy("pid").rowsBetween(Window.unboundedPreceding, -1)
    counts = placed.groupBy("shard", "pid").agg(F.count("*").alias("n"))
    starts = counts.select("shard", "pid", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    place = F.row_number().over(Window.partitionBy("shard", "pid").orderBy("at")) - 1
    return placed.withColumn("place", place).join(starts, ["shard", "pid"]).select(
        F.col("id").alias(key), "size", F.col("crc").alias("text_crc32"), "shard",
        (F.col("start") + F.col("place")).cast("bigint").alias("slot"),
    )
