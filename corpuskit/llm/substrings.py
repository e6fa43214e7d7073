"""Substring deduplication: remove passages that occur earlier in the corpus, word for word.

Every run of 20 words is routed to a shard by its smallest phrase hash, so equal runs meet wherever
they stand, and neighbouring runs mostly travel together as one segment. Each shard builds an
FM-index over its segments and streams them through it: backward search finds the runs that occur
more than once, and all but the earliest are reported. Hashes of the runs confirm every match.

Common phrases would draw much of the corpus into one shard. A phrase is common from the point where
its runs would fill a good part of a shard, so the larger the corpus, the rarer it may be; a sample of the
documents that grows with them finds such phrases. They don't route runs: one without any other
phrase is routed by its own hash. Of equal passages in one piece of a task, only the first needs
comparing, so passages that many documents share stay small too. The sample changes where work is
done, never the result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .fmindex import DEPTH, FMIndex
from .textarrays import gram_hashes, mix, span_hashes, text_bytes, text_slices, whole_grams, word_spans

WINDOW = DEPTH
PHRASE = 3
SHARD_BYTES = 5 << 20
COMMON_SHARE = 0.005
# A phrase may route this many runs; in the sample, one at that limit occurs about SEEN times.
ROUTE_RUNS = 150_000
SEEN = 20
_PARTS = ("ids", "prints", "starts", "counts", "known", "symbols", "hashes")
_SEGMENTS = "shard bigint, " + ", ".join(f"{name} binary" for name in _PARTS)
_MARKS = "id bigint, print bigint, marks binary"
_LAST = (1 << 63) - 1


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    step = 1
    while 2 * step <= width:
        values = np.minimum(values[:-step], values[step:])
        step *= 2
    return np.minimum(values[: len(values) - (width - step)], values[width - step :])


def _phrases(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    data, offsets = text_bytes(column)
    starts, ends, bounds = word_spans(data, offsets)
    words = span_hashes(data, starts, ends)
    return words, gram_hashes(words, PHRASE), bounds


def common_phrases(rows: DataFrame) -> np.ndarray:
    """Hashes of phrases held by so many documents that their runs would overload a shard."""

    def tasks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                _, phrases, bounds = _phrases(part.column("text"))
                phrases = phrases[whole_grams(bounds, PHRASE)]
                owner = np.repeat(np.arange(len(part)), np.maximum(0, np.diff(bounds) - PHRASE + 1)).astype(np.uint64)
                first = np.unique(phrases ^ mix(owner + np.uint64(1)), return_index=True)[1]
                yield pa.RecordBatch.from_arrays([pa.array(phrases[first].view(np.int64))], ["phrase"])

    documents = rows.count()
    share = min(COMMON_SHARE, ROUTE_RUNS / (WINDOW * max(1, documents)))
    step = max(1, int(documents * share / SEEN))
    sample = rows.where(F.pmod(F.xxhash64("id", "print"), F.lit(step)) == 0).select("text")
    found = sample.mapInArrow(tasks, "phrase bigint").groupBy("phrase").count().where(F.col("count") >= SEEN)
    return np.sort(np.array([r["phrase"] for r in found.select("phrase").collect()], np.int64).view(np.uint64))


def _segments(part: pa.RecordBatch, shards: int, common: np.ndarray) -> Iterator[pa.RecordBatch]:
    """The segments of some documents, packed into one row per shard."""
    ids, prints = (part.column(c).to_numpy() for c in ("id", "print"))
    order = np.lexsort((prints, ids))
    order = order[np.append(True, (np.diff(ids[order]) != 0) | (np.diff(prints[order]) != 0))] if len(order) else order
    ids, prints = ids[order], prints[order]
    words, phrases, bounds = _phrases(part.column("text").take(pa.array(order)))
    whole = whole_grams(bounds, WINDOW)
    if not whole.any():
        return
    if len(common):
        at = np.minimum(np.searchsorted(common, phrases), len(common) - 1)
        phrases = np.where(common[at] == phrases, phrases | np.uint64(1 << 63), phrases >> np.uint64(1))
    route, runs = _sliding_min(phrases, WINDOW - PHRASE + 1), gram_hashes(words, WINDOW)
    route = np.where(route >> np.uint64(63), runs | np.uint64(1 << 63), route)
    begin = whole.copy()
    begin[1:] &= ~whole[:-1] | (route[1:] != route[:-1])
    first = np.flatnonzero(begin)
    stop = np.append(np.flatnonzero(~whole), len(whole))
    count = np.minimum(np.append(first[1:], len(whole)), stop[np.searchsorted(stop, first)]) - first
    # Of equal segments here, only the earliest travels with its words and has to meet those from elsewhere.
    content = _contents(runs, first, count)
    known = np.ones(len(first), bool)
    known[np.unique(content, return_index=True)[1]] = False
    document = np.searchsorted(bounds, first, "right") - 1
    shard = (mix(np.where(known, ids[document].astype(np.uint64), route[first])) % np.uint64(shards)).astype(np.int64)
    symbols = (np.uint64(1) + (words >> np.uint64(20)) % np.uint64(7)).astype(np.uint8)
    order = np.argsort(shard, kind="stable")
    for own in np.split(order, np.flatnonzero(np.diff(shard[order])) + 1):
        sent = own[~known[own]]
        letters = symbols[_ranges(first[sent], count[sent] + WINDOW - 1)]
        letters = np.append(letters, np.zeros(len(letters) % 2, np.uint8))
        values = (ids[document[own]], prints[document[own]], (first[own] - bounds[document[own]]).astype(np.int32),
                  count[own].astype(np.int32), known[own], letters[::2] | letters[1::2] << 4,
                  (runs[_ranges(first[sent], count[sent])] >> np.uint64(32)).astype(np.uint32))
        yield pa.RecordBatch.from_arrays([pa.array([int(shard[own[0]])]), *(pa.array([v.tobytes()], pa.binary()) for v in values)],
                                         ["shard", *_PARTS])


def _ranges(begin: np.ndarray, size: np.ndarray) -> np.ndarray:
    """All positions of the ranges, one after the other."""
    return np.repeat(begin - np.cumsum(size) + size, size) + np.arange(size.sum())


def _contents(runs: np.ndarray, first: np.ndarray, count: np.ndarray) -> np.ndarray:
    """One hash for the sequence of run hashes in each segment."""
    if not len(first):
        return np.empty(0, np.uint64)
    inside = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
    values = mix(runs[_ranges(first, count)].astype(np.uint64) + mix(inside.astype(np.uint64)))
    return np.add.reduceat(values, np.cumsum(count) - count)


def repeated_runs(symbols: np.ndarray, counts: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which runs of the segments, in corpus order, occur at an earlier place as well.

    ``symbols`` holds each segment's letters, ``hashes`` the hash of each of its ``counts`` runs.
    """
    sizes = counts + WINDOW - 1
    begins = np.cumsum(sizes + 1) - sizes - 1
    text = np.zeros(int(sizes.sum()) + len(sizes), np.uint8)
    text[_ranges(begins, sizes)] = symbols
    index = FMIndex(text)
    # All runs of a segment share its middle; if that occurs once, so do they.
    low, high = index.search(begins + np.minimum(counts - 1, WINDOW), begins + WINDOW)
    open_ = np.flatnonzero(high - low > 1)
    run = _ranges((np.cumsum(counts) - counts)[open_], counts[open_])
    at = _ranges(begins[open_], counts[open_])
    low, high = index.search(at, at + WINDOW)
    many = high - low > 1
    run, low = run[many], low[many]
    order = np.lexsort((run, hashes[run], low))
    same = (np.diff(low[order]) == 0) & (np.diff(hashes[run[order]].astype(np.int64)) == 0)
    out = np.zeros(len(hashes), bool)
    out[run[order[1:][same]]] = True
    return out


def _resolve(shard: pa.Table) -> pa.Table:
    """The repeated runs of one shard: per document, pairs of first run and number of runs."""
    kinds = (np.int64, np.int64, np.int32, np.int32, bool)
    ids, prints, starts, counts, known = (
        np.concatenate([np.frombuffer(v, kind) for v in shard[name].to_pylist()]) for name, kind in zip(_PARTS, kinds, strict=False))
    starts, counts, letters, at = starts.astype(np.int64), counts.astype(np.int64), [], 0
    for row, size in zip(shard["symbols"].to_pylist(), (len(v) // 4 for v in shard["starts"].to_pylist()), strict=True):
        pair, sent = np.frombuffer(row, np.uint8), ~known[at : at + size]
        letters.append(np.column_stack([pair & 15, pair >> 4]).ravel()[: int((counts[at : at + size][sent] + WINDOW - 1).sum())])
        at += size
    letters = np.concatenate(letters)
    hashes = np.concatenate([np.frombuffer(v, np.uint32) for v in shard["hashes"].to_pylist()])
    sent = np.flatnonzero(~known)
    sizes, runs = counts[sent] + WINDOW - 1, counts[sent]
    letter_at, run_at = np.cumsum(sizes) - sizes, np.cumsum(runs) - runs
    order = np.lexsort((starts[sent], prints[sent], ids[sent]))
    # The same place can come from repeated rows: it counts once.
    spot = np.column_stack([ids[sent], prints[sent], starts[sent]])[order]
    order = order[np.append(True, (np.diff(spot, axis=0) != 0).any(axis=1))] if len(order) else order
    # Equal segments of several tasks: all but the earliest are repeats as a whole. The hashes sent are
    # short, so the letters of the first run, at 3 bits each, count as well.
    opening = np.zeros(len(order), np.uint64)
    for step in range(WINDOW):
        opening = opening << np.uint64(3) | letters[letter_at[order] + step]
    unique = np.sort(np.unique(_contents(hashes, run_at[order], runs[order]) + mix(opening), return_index=True)[1])
    later = np.setdiff1d(np.arange(len(order)), unique)
    own = order[unique]
    found = [(sent[order[later]], np.zeros(len(later), np.int64), runs[order[later]]),
             (np.flatnonzero(known), np.zeros(int(known.sum()), np.int64), counts[known])]
    if len(own):
        hit = repeated_runs(letters[_ranges(letter_at[own], sizes[own])], runs[own], hashes[_ranges(run_at[own], runs[own])])
        owner = np.repeat(np.arange(len(own)), runs[own])
        edge = np.flatnonzero(hit & np.append(True, ~hit[:-1] | (np.diff(owner) != 0)))
        ends = np.flatnonzero(hit & np.append(~hit[1:] | (np.diff(owner) != 0), True))
        found.append((sent[own[owner[edge]]], edge - (np.cumsum(runs[own]) - runs[own])[owner[edge]], ends - edge + 1))
    segment, offset, length = (np.concatenate(c) for c in zip(*found, strict=True))
    order = np.lexsort((prints[segment], ids[segment]))
    segment, offset, length = segment[order], offset[order], length[order]
    marks = np.column_stack([starts[segment] + offset, length]).astype(np.int32)
    key = np.column_stack([ids[segment], prints[segment]])
    cuts = np.flatnonzero(np.append(True, (np.diff(key, axis=0) != 0).any(axis=1))) if len(key) else np.empty(0, int)
    ends = np.append(cuts[1:], len(key))
    return pa.table({"id": pa.array(key[cuts, 0] if len(key) else [], pa.int64()), "print": pa.array(key[cuts, 1] if len(key) else [], pa.int64()),
                     "marks": pa.array([marks[a:b].tobytes() for a, b in zip(cuts, ends, strict=True)], pa.binary())})


def drop_repeated_passages(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with repeated passages cut from ``text``, plus ``n_words`` and ``n_removed``.

    A word goes if it lies in a run of 20 words of its document whose words also occur, in the same
    order, at an earlier start: in a document with a smaller ``key``, or earlier in the same one.
    Runs are judged on the input. Words are runs of non-white-space; a kept word keeps the white
    space after it, and a text that loses nothing stays as it is. Null texts stay null with no
    words. Rows with a null ``key`` come last in the order; rows that repeat key and text count as
    one document and get the same result.
    """
    place = [F.coalesce(F.col(key).cast("bigint"), F.lit(_LAST)).alias("id"), F.xxhash64(text).alias("print")]
    rows = docs.select(*place, F.col(text).alias("text")).where("text IS NOT NULL")
    total = rows.agg(F.sum(F.octet_length("text").cast("bigint"))).first()[0] or 0
    shards, common = max(1, -(-total // SHARD_BYTES)), docs.sparkSession.sparkContext.broadcast(common_phrases(rows))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, limit=4 << 20):
                yield from _segments(part, shards, common.value)

    found = rows.mapInArrow(cut, _SEGMENTS).groupBy("shard").applyInArrow(_resolve, _MARKS)
    marks = found.groupBy("id", "print").agg(F.collect_list("marks").alias("_marks"))
    marks = marks.select(F.col("id").alias("_id"), F.col("print").alias("_print"), "_marks")
    keyed = docs.select(F.struct(*docs.columns).alias("row"), F.col(text).alias("text"), *place)
    joined = keyed.join(marks, (keyed["id"] == marks["_id"]) & (keyed["print"] == marks["_print"]), "left").select("row", "text", "_marks")

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                data, offsets = text_bytes(part.column("text"))
                starts, _, bounds = word_spans(data, offsets)
                texts, removed = part.column("text").to_pylist(), np.zeros(len(part), np.int64)
                for row, lists in enumerate(part.column("_marks").to_pylist()):
                    if lists:
                        texts[row], removed[row] = _cut(data[: offsets[row + 1]], offsets[row], starts[bounds[row] : bounds[row + 1]], lists)
                yield pa.RecordBatch.from_arrays([part.column("row"), pa.array(texts, pa.string()), pa.array(np.diff(bounds)), pa.array(removed)],
                                                 ["row", "kept", "n_words", "n_removed"])

    row = joined.schema["row"].dataType.simpleString()
    done = joined.mapInArrow(apply, f"row {row}, kept string, n_words bigint, n_removed bigint")
    return done.select(*(F.col("kept").alias(c) if c == text else F.col("row")[c].alias(c) for c in docs.columns), "n_words", "n_removed")


def _cut(data: np.ndarray, begin: int, starts: np.ndarray, lists: list[bytes]) -> tuple[str, int]:
    """A text without the words of the marked runs, and how many words that are."""
    marks, depth = np.frombuffer(b"".join(lists), np.int32).reshape(-1, 2).astype(np.int64), np.zeros(len(starts) + 1, np.int64)
    np.add.at(depth, marks[:, 0], 1)
    np.add.at(depth, marks.sum(axis=1) + WINDOW - 1, -1)
    gone = np.cumsum(depth[:-1]) > 0
    edges = np.flatnonzero(np.diff(gone.astype(np.int8), prepend=0, append=0))
    at, kept, places = begin, [], np.append(starts, len(data))
    for first, last in zip(places[edges[::2]].tolist(), places[edges[1::2]].tolist(), strict=True):
        kept.append(data[at:first].tobytes())
        at = last
    kept.append(data[at:].tobytes())
    return b"".join(kept).decode("utf-8"), int(gone.sum())
