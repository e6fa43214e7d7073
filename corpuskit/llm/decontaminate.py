"""Benchmark decontamination: find short test items inside long documents.

Items are partitioned by size. For each size class, documents are cut into overlapping windows
just large enough to hold an item whole, so that an item and the window around it are similar
enough for MinHash to meet, however long the document is. Every pair that meets in one of the
hash functions is checked by exact containment of the item's word shingles in the document.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .textarrays import PUNCTUATION, SPACES, byte_set, gram_hashes, mix, span_hashes, text_bytes, text_slices, whole_grams, word_spans

HASHES = 64
BLOCK_BYTES = 8 << 20
_GAPS = byte_set(SPACES + PUNCTUATION)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_MULTIPLIERS = mix(np.arange(1, HASHES + 1, dtype=np.uint64)) | np.uint64(1)
_NONE = np.uint64(0xFFFFFFFFFFFFFFFF)


def shingles(column: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``width`` words and the text that each belongs to.

    Words are runs without white space and ASCII punctuation, with A-Z in lower case.
    """
    data, offsets = text_bytes(column)
    data = _LOWER[data]
    starts, ends, bounds = word_spans(data, offsets, _GAPS)
    whole = whole_grams(bounds, width)
    owner = np.repeat(np.arange(len(column)), np.diff(bounds))[: len(whole)]
    return gram_hashes(span_hashes(data, starts, ends), width)[whole], owner[whole]


class ItemIndex:
    """MinHash values of one block of items by size class and hash function."""

    def __init__(self, ids: list, texts: pa.Array, width: int) -> None:
        hashes, owner = shingles(texts, width)
        self.ids, self.sets = ids, {}
        self.classes: dict[int, list[dict[int, list[int]]]] = {}
        cuts = np.searchsorted(owner, np.arange(len(ids) + 1))
        for item in range(len(ids)):
            own = np.unique(hashes[cuts[item] : cuts[item + 1]])
            if not len(own):
                continue
            self.sets[item] = own
            stride = 2 << (len(own).bit_length() - 1)
            tables = self.classes.setdefault(stride, [defaultdict(list) for _ in range(HASHES)])
            for table, low in zip(tables, (own[:, None] * _MULTIPLIERS).min(axis=0).tolist(), strict=True):
                table[low].append(item)
        # A small table of leading bits tells most windows apart from every item at once.
        self.leading = {}
        for stride, tables in self.classes.items():
            flags = np.zeros((HASHES, 1 << 16), bool)
            for row, table in enumerate(tables):
                flags[row, np.array(list(table), np.uint64) >> np.uint64(48)] = True
            self.leading[stride] = flags

    def candidates(self, hashes: np.ndarray, owner: np.ndarray) -> set[tuple[int, int]]:
        """(text, item) pairs for which a window and an item share a MinHash value."""
        found: set[tuple[int, int]] = set()
        if not len(hashes) or not self.classes:
            return found
        smallest, largest = min(self.classes), max(self.classes)
        padded = np.full(-(-len(hashes) // largest) * largest + largest, _NONE)
        for row in range(HASHES):
            np.multiply(hashes, _MULTIPLIERS[row], out=padded[: len(hashes)])
            stride, lows = smallest, padded.reshape(-1, smallest).min(axis=1)
            while True:
                if stride in self.classes:
                    windows = np.minimum(lows[:-1], lows[1:])
                    table = self.classes[stride][row]
                    for at in np.flatnonzero(self.leading[stride][row][windows >> np.uint64(48)]).tolist():
                        if items := table.get(int(windows[at])):
                            begin = at * stride
                            # Several short texts of one window can hold its smallest value.
                            places = begin + np.flatnonzero(padded[begin : begin + 2 * stride] == windows[at])
                            found.update((text, item) for text in set(owner[places].tolist()) for item in items)
                if stride >= largest:
                    break
                stride, lows = 2 * stride, lows.reshape(-1, 2).min(axis=1)
        return found


def find_leaks(docs: DataFrame, items: DataFrame, width: int = 5, containment: float = 0.8, key: str = "doc_id",
               item_key: str = "item_id", text: str = "text", block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Every document that contains a benchmark item: ``key``, ``item_key`` and how much it holds.

    ``shared`` of the item's ``item_shingles`` distinct shingles of ``width`` words occur in the
    document; ``containment`` is their share, at least the given one. Items are taken in blocks of
    about ``block_bytes`` of text, each sent to all tasks, so any number of items can be searched.
    An item that stands in one piece is missed with a chance of about one in a million at a
    containment of 0.8, and less above. Null or empty texts and items of fewer than ``width`` words
    match nothing; repeated rows of either table give repeated pairs. Null keys are returned as null, and
    an empty table of either kind gives an empty result.
    """
    spark = docs.sparkSession
    kinds = docs.schema[key].dataType.simpleString(), items.schema[item_key].dataType.simpleString()
    schema = f"id {kinds[0]}, item {kinds[1]}, shared bigint, item_shingles bigint, containment double"
    wanted = items.where(F.col(text).isNotNull()).select(F.col(item_key).alias("item"), F.col(text).alias("text"))
    total = wanted.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, -(-total // block_bytes))
    texts, found = docs.select(F.col(key).alias("id"), F.col(text).alias("text")), None
    for block in range(blocks):
        rows = wanted.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block).collect()
        index = spark.sparkContext.broadcast(ItemIndex([r["item"] for r in rows], pa.array([r["text"] for r in rows], pa.string()), width))

        def tasks(batches: Iterator[pa.RecordBatch], index=index) -> Iterator[pa.RecordBatch]:
            items = index.value
            for batch in batches:
                for rows in text_slices(batch):
                    hashes, owner = shingles(rows.column("text"), width)
                    out = []
                    for at, item in sorted(items.candidates(hashes, owner)):
                        own = hashes[np.searchsorted(owner, at) : np.searchsorted(owner, at, "right")]
                        shared, size = int(np.isin(items.sets[item], own).sum()), len(items.sets[item])
                        if shared >= containment * size:
                            out.append({"id": rows.column("id")[at].as_py(), "item": items.ids[item], "shared": shared,
                                        "item_shingles": size, "containment": shared / size})
                    if out:
                        yield pa.RecordBatch.from_pylist(out)

        part = texts.mapInArrow(tasks, schema)
        found = part if found is None else found.union(part)
    return found.withColumnsRenamed({"id": key, "item": item_key})


def drop_leaking(docs: DataFrame, items: DataFrame, width: int = 5, containment: float = 0.8, key: str = "doc_id") -> DataFrame:
    """The documents that contain no benchmark item; columns and all other rows stay.

    Documents with a null key, a null text or no words always stay; of repeated rows all stay or all go.
    """
    leaks = find_leaks(docs, items, width, containment, key).select(F.col(key).alias("_leaks")).distinct()
    return docs.join(leaks, docs[key] == F.col("_leaks"), "left_anti")
