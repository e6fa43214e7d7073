"""NumPy views of Arrow text columns: word boundaries, word hashes and shingle hashes.

All functions work on the UTF-8 bytes of many texts at once, so a task spends its time in array
operations instead of a Python loop over words. Hashes are 64 bits wide and the same on every
machine.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACES = b" \t\n\v\f\r"
PUNCTUATION = b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"
SLICE_BYTES = 2 << 20
_ODD = 0x9E3779B97F4A7C15
_INVERSE = pow(_ODD, -1, 1 << 64)
_GRAM = 0xD6E8FEB86659FD93


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit of 64-bit values over all output bits."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x = x ^ (x >> np.uint64(29))
    x = x * np.uint64(0x9FB21C651E98DF25)
    return x ^ (x >> np.uint64(32))


BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_ODD))


def byte_set(values: bytes) -> np.ndarray:
    """A table of 256 flags, true for the given bytes."""
    table = np.zeros(256, bool)
    table[np.frombuffer(values, np.uint8)] = True
    return table


SPACE_TABLE = byte_set(SPACES)


def text_slices(batch: pa.RecordBatch, text: str = "text", limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Runs of rows whose texts hold about ``limit`` bytes; one longer text is a run of its own."""
    sizes = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
    begin, total = 0, 0
    for row, size in enumerate(sizes.tolist()):
        if row > begin and total + size > limit:
            yield batch.slice(begin, row - begin)
            begin, total = row, 0
        total += size
    if begin < len(sizes):
        yield batch.slice(begin)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in one array, and where each text starts (null: empty)."""
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def word_spans(data: np.ndarray, offsets: np.ndarray, gaps: np.ndarray = SPACE_TABLE):
    """Start and end byte of every word, and the index of each text's first word.

    A word is a run of bytes outside ``gaps``; it never reaches into the next text.
    """
    inside = ~gaps[data]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    cuts = offsets[(offsets > 0) & (offsets < len(data))]
    first[cuts] = inside[cuts]
    last[cuts - 1] = inside[cuts - 1]
    starts = np.flatnonzero(first)
    return starts, np.flatnonzero(last) + 1, np.searchsorted(starts, offsets)


@lru_cache(maxsize=2)
def _powers(count: int) -> tuple[np.ndarray, np.ndarray]:
    tables = []
    for base in (_ODD, _INVERSE):
        steps = np.full(count, base, np.uint64)
        steps[0] = 1
        tables.append(np.multiply.accumulate(steps))
    return tables[0], tables[1]


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, chunk: int = 1 << 18) -> np.ndarray:
    """A 64-bit hash of the bytes of every span; spans are sorted and don't nest."""
    out = np.empty(len(starts), np.uint64)
    at = 0
    while at < len(starts):
        low = starts[at]
        to = max(at + 1, int(np.searchsorted(ends, low + chunk, "right")))
        high = ends[to - 1]
        up, down = _powers(1 << max(18, int(high - low).bit_length()))
        sums = np.zeros(high - low + 1, np.uint64)
        np.cumsum(BYTE_CODES[data[low:high]] * up[: high - low], out=sums[1:])
        begin = starts[at:to] - low
        out[at:to] = (sums[ends[at:to] - low] - sums[begin]) * down[begin]
        at = to
    return mix(out)


def gram_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hashes of every run of ``width`` consecutive word hashes (texts are not kept apart)."""
    count = len(hashes) - width + 1
    if count <= 0:
        return np.empty(0, np.uint64)
    done, done_width, block, block_width, left = None, 0, hashes, 1, width
    while left:
        shift = np.uint64(pow(_GRAM, block_width, 1 << 64))
        if left & 1:
            tail = block[done_width:]
            done = block if done is None else done[: len(tail)] * shift + tail
            done_width += block_width
        left >>= 1
        if left:
            block = block[:-block_width] * shift + block[block_width:]
            block_width *= 2
    return mix(done[:count])


def whole_grams(bounds: np.ndarray, width: int) -> np.ndarray:
    """Which runs of ``width`` words lie in one text; ``bounds`` are the texts' first words."""
    count = int(bounds[-1]) - width + 1
    if count <= 0:
        return np.empty(0, bool)
    inside = np.ones(count, bool)
    for back in range(1, width):
        ends = bounds[1:-1] - back
        inside[ends[(ends >= 0) & (ends < count)]] = False
    return inside & True
