"""A compressed full-text index (FM-index) over small symbols, searched for many patterns at once."""

from __future__ import annotations

import numpy as np

BITS = 3
DEPTH = 20
# The intervals of all patterns this long are listed, so a search starts behind its last symbols.
OPENING = 7


class WaveletTree:
    """Counts of each symbol before any position, from one packed bit vector per bit of a symbol."""

    def __init__(self, symbols: np.ndarray) -> None:
        self.levels = []
        row = symbols
        for bit in reversed(range(BITS)):
            ones = (row >> bit & 1).astype(bool)
            packed = np.packbits(ones, bitorder="little")
            words = np.zeros(len(ones) // 64 + 1, np.uint64)
            words.view(np.uint8)[: len(packed)] = packed
            before = np.zeros(len(words), np.int64)
            np.cumsum(np.bitwise_count(words[:-1]), out=before[1:])
            self.levels.append((np.uint8(bit), words, before, int(len(ones) - ones.sum())))
            row = np.concatenate([row[~ones], row[ones]])
        every = np.arange(1 << BITS, dtype=np.uint8)
        self.base = self._follow(every, np.zeros(len(every), np.int64))

    def _follow(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        for bit, words, before, zeros in self.levels:
            word = at >> 6
            below = words[word] & ((np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1))
            ones = before[word] + np.bitwise_count(below)
            at = np.where(symbol >> bit & 1, zeros + ones, at - ones)
        return at

    def count(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        """How often each ``symbol`` occurs before position ``at``."""
        return self._follow(symbol, at) - self.base[symbol]


class FMIndex:
    """Backward search for patterns of up to 20 symbols from 1 to 7; 0 ends each text, also the last.

    Suffixes are sorted by their first 20 symbols only. That is enough, as the interval of a
    pattern depends on no later symbol.
    """

    def __init__(self, text: np.ndarray) -> None:
        self.text = text
        size = len(text)
        keys = np.append(text, np.zeros(DEPTH, np.uint8)).astype(np.uint64)
        for width in (1, 2):
            keys = (keys[:-width] << np.uint64(BITS * width)) | keys[width:]
        short = keys[16 : 16 + size].astype(np.uint16)
        for width in (4, 8):
            keys = (keys[:-width] << np.uint64(BITS * width)) | keys[width:]
        keys = keys[:size] << np.uint64(BITS * 4)
        keys |= short
        order = np.argsort(keys)
        keys >>= np.uint64(BITS * (DEPTH - OPENING))
        self.opening = np.zeros((1 << BITS * OPENING) + 1, np.int32)
        np.cumsum(np.bincount(keys.view(np.int64), minlength=1 << BITS * OPENING), out=self.opening[1:])
        self.codes = keys.astype(np.uint32)
        del keys
        self.tree = WaveletTree(text[order - 1])
        self.first = np.append(0, np.cumsum(np.bincount(text, minlength=1 << BITS)))

    def search(self, begins: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The interval of each pattern ``text[begin:end]``, read from its end.

        A pattern stops early when it has one occurrence left, its own.
        """
        low, high, at = np.zeros(len(ends), np.int64), np.full(len(ends), len(self.text)), ends - 1
        long = np.flatnonzero(ends - begins >= OPENING)
        at[long] -= OPENING
        code = self.codes[at[long] + 1]
        low[long], high[long] = self.opening[code], self.opening[code + np.uint32(1)]
        live = np.arange(len(ends))
        while len(live):
            live = live[(at[live] >= begins[live]) & (high[live] - low[live] > 1)]
            symbol = self.text[at[live]]
            low[live] = self.first[symbol] + self.tree.count(symbol, low[live])
            high[live] = self.first[symbol] + self.tree.count(symbol, high[live])
            at[live] -= 1
        return low, high
