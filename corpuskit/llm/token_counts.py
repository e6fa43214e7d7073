"""Token counts of the sections of documents, from one encoding of each whole document.

Encoding sections on their own would change tokens at their edges. Here a document is encoded once,
every token gets the span of text it covers, and spans are joined to the sections they fall in.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .bpe import codec
from .textarrays import text_bytes, text_slices

_LINE_FEED = 10


def section_token_counts(docs: DataFrame, vocabulary: str, rule: str = "first", key: str = "doc_id",
                         text: str = "text") -> DataFrame:
    """One row per section (line) of every document with the tokens that belong to it.

    Returns ``key``, ``section`` from 0, ``char_start`` and ``char_end`` in characters (a line feed
    ends its section), ``n_tokens``, and ``n_crossing``, how many of these tokens reach beyond the
    section. A token that crosses a boundary belongs to the section of its first byte, or with
    ``rule="last"`` of its last byte; the counts of a document always add up to its tokens. A null
    or empty text is one section without tokens. Repeated rows are counted each.
    """
    if rule not in ("first", "last"):
        raise ValueError(f"unknown rule {rule!r}")
    kind = docs.schema[key].dataType.simpleString()

    def tasks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = codec(vocabulary)
        for batch in batches:
            for rows in text_slices(batch):
                data, offsets = text_bytes(rows.column("text"))
                ids = np.frombuffer(b"".join(words.encode_all(rows.column("text").to_pylist())), "<u4")
                ends = np.cumsum(words.lengths[ids])
                starts = ends - words.lengths[ids]
                inner = np.setdiff1d(np.flatnonzero(data == _LINE_FEED) + 1, offsets)
                begins = np.concatenate([offsets[:-1], inner])
                owner = np.concatenate([np.arange(len(rows)), np.searchsorted(offsets, inner, "right") - 1])
                order = np.lexsort((owner, begins))
                begins, owner = begins[order], owner[order]
                first = np.searchsorted(begins, starts, "right") - 1
                last = np.searchsorted(begins, ends - 1, "right") - 1
                home = first if rule == "first" else last
                size = len(begins)
                counts, crossing = np.bincount(home, minlength=size), np.bincount(home[first != last], minlength=size)
                chars = np.append(0, np.cumsum((data & 0xC0) != 0x80))
                base = np.searchsorted(owner, np.arange(len(rows)))
                stops = np.append(begins[1:], len(data))
                shift = chars[offsets[owner]]
                yield pa.RecordBatch.from_arrays(
                    [rows.column("id").take(pa.array(owner)),
                     *(pa.array(c.astype(np.int64)) for c in (np.arange(size) - base[owner], chars[begins] - shift,
                                                              chars[stops] - shift, counts, crossing))],
                    ["id", "section", "char_start", "char_end", "n_tokens", "n_crossing"])

    schema = f"id {kind}, section bigint, char_start bigint, char_end bigint, n_tokens bigint, n_crossing bigint"
    rows = docs.select(F.col(key).alias("id"), F.col(text).alias("text"))
    return rows.mapInArrow(tasks, schema).withColumnRenamed("id", key)
