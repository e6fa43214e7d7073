"""Byte-level BPE encoding and decoding of whole text columns by proposing, checking and merging.

Greedy longest match proposes the tokens of a word. A sequence is what the merge rules give
exactly when every two neighbours survive next to each other, so one vectorised check over all
adjacent pairs accepts most words at once; only words with a failing pair are merged step by step.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .textarrays import text_slices

# The split pattern of byte-level BPE vocabularies.
WORDS = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
DOUBLE_SPACE = re.compile(r"\s\s")
CACHE_WORDS = 400_000
LONG_CHUNK = 64
_NEVER = 1 << 40


def _byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in a vocabulary file, by its rule."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in set(shown)]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class WordCodec:
    """Encoder and decoder for one vocabulary file (JSON with ``vocab``, ``merges``, ``added_tokens``)."""

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        letters = _byte_letters()
        raw = lambda token: bytes(letters[c] for c in token)
        vocab, merges = spec["model"]["vocab"], spec["model"]["merges"]
        self.special = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        self.splits = regex.compile("|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) or r"(?!)")
        size = max([*vocab.values(), *self.special.values()]) + 1
        self.bytes_of = [b""] * size
        for token, number in vocab.items():
            if token not in self.special:
                self.bytes_of[number] = raw(token)
        for token, number in self.special.items():
            self.bytes_of[number] = token.encode("utf-8")
        self.lengths = np.array([len(b) for b in self.bytes_of], np.int64)
        # A token's parts and the rank of the merge that forms it; single bytes have none.
        self.left, self.right = np.arange(size), np.arange(size)
        self.formed = np.full(size, -1, np.int64)
        ranks: dict[tuple[int, int], tuple[int, int]] = {}
        for rank, merge in enumerate(merges):
            a, b = merge.split(" ") if isinstance(merge, str) else merge
            one, two, both = vocab[a], vocab[b], vocab[a + b]
            ranks.setdefault((one, two), (rank, both))
            if self.formed[both] < 0:
                self.left[both], self.right[both], self.formed[both] = one, two, rank
        keys = np.array([a * size + b for a, b in ranks], np.int64)
        order = np.argsort(keys)
        self.pair_keys = np.append(keys[order], np.iinfo(np.int64).max)
        self.pair_ranks = np.append(np.array([r for r, _ in ranks.values()], np.int64)[order], _NEVER)
        self.pair_tokens = np.append(np.array([t for _, t in ranks.values()], np.int64)[order], 0)
        merged = np.flatnonzero(self.formed >= 0)
        sound = np.ones(size, bool)
        sound[merged] = self.neighbours_hold(self.left[merged], self.right[merged], self.formed[merged])
        for token in merged[np.argsort(self.formed[merged], kind="stable")]:
            sound[token] &= sound[self.left[token]] and sound[self.right[token]]
        self.tokens = {b: i for i, b in enumerate(self.bytes_of) if b and sound[i] and i not in self.special.values()}
        self.byte_tokens = np.array([self.tokens[bytes([b])] for b in range(256)], np.int64)
        self.reach: dict[bytes, int] = {}
        for token in self.tokens:
            self.reach[token[:3]] = max(self.reach.get(token[:3], 0), len(token))
        self.known = {s: i.to_bytes(4, "little") for s, i in self.special.items()}

    def neighbours_hold(self, a: np.ndarray, b: np.ndarray, until: np.ndarray | None = None) -> np.ndarray:
        """Whether each pair of adjacent tokens stays two tokens when both are built from bytes.

        The merges that built both tokens are undone from the latest to the earliest. At each
        step the pieces that touch must not have had a merge of their own that came first. With
        ``until``, the pair itself merges at that rank and only what precedes it counts.
        """
        a, b = a.copy(), b.copy()
        hold = np.ones(len(a), bool)
        end_a = np.full(len(a), _NEVER) if until is None else until.copy()
        end_b, live = end_a.copy(), np.arange(len(a))
        skip = until is not None
        while len(live):
            x, y = a[live], b[live]
            if not skip:
                rank = self._ranks(x, y)[0]
                # Equal ranks merge from left to right.
                hold[live] &= ~((rank < end_a[live]) & (rank <= end_b[live]) & (rank < _NEVER))
            skip = False
            later = self.formed[x] > self.formed[y]
            undo_a, undo_b = live[later], live[~later]
            end_a[undo_a], a[undo_a] = self.formed[a[undo_a]], self.right[a[undo_a]]
            more = self.formed[b[undo_b]] >= 0
            undo_b = undo_b[more]
            end_b[undo_b], b[undo_b] = self.formed[b[undo_b]], self.left[b[undo_b]]
            live = np.concatenate([undo_a, undo_b])
            live = live[hold[live]]
        return hold

    def _ranks(self, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank of merging each pair and the token it gives."""
        keys = a * len(self.left) + b
        at = np.searchsorted(self.pair_keys, keys)
        known = self.pair_keys[at] == keys
        return np.where(known, self.pair_ranks[at], _NEVER), self.pair_tokens[at]

    def merge(self, words: list[bytes]) -> list[np.ndarray]:
        """The tokens of words by the merge rules: the lowest rank first, from the left.

        All words advance together; each round does every merge of a word's lowest rank.
        """
        if not words:
            return []
        sizes = np.array([len(w) for w in words], np.int64)
        token = self.byte_tokens[np.frombuffer(b"".join(words), np.uint8)]
        owner, out = np.repeat(np.arange(len(words)), sizes), [np.empty(0, np.int64)] * len(words)
        rank, both = self._ranks(token, np.append(token[1:], 0))
        rank[np.append(owner[1:] != owner[:-1], True)] = _NEVER
        while len(token):
            starts = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
            lowest = np.minimum.reduceat(rank, starts)
            spans = np.diff(np.append(starts, len(token)))
            if (lowest == _NEVER).any():
                ready = np.flatnonzero(lowest == _NEVER)
                for word, at, size in zip(owner[starts[ready]].tolist(), starts[ready].tolist(), spans[ready].tolist(), strict=True):
                    out[word] = token[at : at + size]
                left = np.repeat(lowest < _NEVER, spans)
                token, owner, rank, both = token[left], owner[left], rank[left], both[left]
                continue
            hit = np.flatnonzero(rank == np.repeat(lowest, spans))
            # Of overlapping equal pairs (x x x), every other one merges, from the left.
            first = np.append(True, np.diff(hit) != 1)
            hit = hit[(np.arange(len(hit)) - np.flatnonzero(first)[np.cumsum(first) - 1]) % 2 == 0]
            token[hit] = both[hit]
            left = np.ones(len(token), bool)
            left[hit + 1] = False
            token, owner, rank, both = token[left], owner[left], rank[left], both[left]
            hit -= np.arange(len(hit))
            touched = np.unique(np.concatenate([hit, hit[hit > 0] - 1]))
            after = np.minimum(touched + 1, len(token) - 1)
            rank[touched], both[touched] = self._ranks(token[touched], token[after])
            rank[touched[(owner[touched] != owner[after]) | (touched == after)]] = _NEVER
        return out

    def _propose(self, word: bytes) -> list[int]:
        out, at, size, tokens, reach = [], 0, len(word), self.tokens, self.reach
        while at < size:
            width = min(reach.get(word[at : at + 3], 2), size - at)
            while width > 1 and word[at : at + width] not in tokens:
                width -= 1
            out.append(tokens[word[at : at + width]])
            at += width
        return out

    def encode_words(self, words: list[str]) -> list[bytes]:
        """The ids of words that the split pattern leaves whole."""
        raw = [w.encode("utf-8") for w in words]
        proposed = [self._propose(w) for w in raw]
        sizes = np.array([len(p) for p in proposed], np.int64)
        flat = np.fromiter(chain.from_iterable(proposed), np.int64, int(sizes.sum()))
        owner = np.repeat(np.arange(len(words)), sizes)
        pairs = np.flatnonzero(owner[1:] == owner[:-1])
        keys, where = np.unique(flat[pairs] * len(self.left) + flat[pairs + 1], return_inverse=True)
        hold = self.neighbours_hold(keys // len(self.left), keys % len(self.left))[where]
        failing = np.unique(owner[pairs[~hold]]).tolist()
        for word, ids in zip(failing, self.merge([raw[f] for f in failing]), strict=True):
            proposed[word] = ids.tolist()
        every, at = np.fromiter(chain.from_iterable(proposed), "<u4").tobytes(), 0
        return [every[at : (at := at + 4 * len(ids))] for ids in proposed]

    def _chunks(self, text: str) -> list[str]:
        """``text`` in parts that the split pattern treats alike wherever they stand.

        A part starts at a space or line feed between two other characters. Where white space
        meets white space the pattern looks ahead, so such a text stays whole.
        """
        if DOUBLE_SPACE.search(text):
            return [text]
        first, *rest = text.replace("\n", " \n").split(" ")
        # A later part without a line feed in front had a space there.
        return [first, *(r if r[:1] == "\n" else " " + r for r in rest)] if first or rest else []

    def encode_all(self, texts: list[str | None]) -> list[bytes]:
        """The ids of every text as little-endian 32-bit integers; special tokens are recognised."""
        pieces: list[list[str | int]] = []
        for text in texts:
            parts, at, text = [], 0, text or ""
            for found in self.splits.finditer(text):
                parts += [*self._chunks(text[at : found.start()]), found.group()]
                at = found.end()
            pieces.append(parts + self._chunks(text[at:] if at else text))
        fresh = list(set().union(*pieces).difference(self.known))
        if len(self.known) + len(fresh) > CACHE_WORDS:  # forget earlier chunks, never those of these texts
            self.known = {s: i.to_bytes(4, "little") for s, i in self.special.items()}
            fresh = list(set().union(*pieces).difference(self.known))
        split = [WORDS.findall(chunk) for chunk in fresh]
        words = list(set(chain.from_iterable(split)))
        ids = dict(zip(words, self.encode_words(words), strict=True)).__getitem__
        self.known.update((chunk, b"".join(map(ids, parts))) for chunk, parts in zip(fresh, split, strict=True))
        known = self.known.__getitem__
        out = [b"".join(map(known, parts)) for parts in pieces]
        for chunk in fresh:
            if len(chunk) > LONG_CHUNK:
                del self.known[chunk]
        return out

    def decode(self, ids: bytes) -> str:
        """The text of little-endian 32-bit ids; bytes that are not UTF-8 become U+FFFD."""
        numbers = np.frombuffer(ids, "<u4").tolist()
        return b"".join(map(self.bytes_of.__getitem__, numbers)).decode("utf-8", "replace")


@lru_cache(maxsize=2)
def codec(path: str) -> WordCodec:
    """The codec of a vocabulary file, read once per Python worker."""
    return WordCodec(path)


def encode_documents(docs: DataFrame, vocabulary: str, text: str = "text") -> DataFrame:
    """``docs`` with ``ids`` (little-endian 32-bit token ids) and ``decoded`` (the text of those ids).

    ``vocabulary`` is a byte-level BPE file that every executor can read. Whole texts are encoded,
    in runs of about 2 MB, so memory does not grow with a task's rows; a null or empty text has no
    tokens. All other columns and repeated rows stay. ``docs`` must not hold either name already.
    """
    schema = docs.withColumns({"ids": F.lit(b""), "decoded": F.lit("")}).schema

    def tasks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = codec(vocabulary)
        for batch in batches:
            for rows in text_slices(batch, text):
                ids = words.encode_all(rows.column(text).to_pylist())
                decoded = [words.decode(i) for i in ids]
                yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(ids, pa.binary()), pa.array(decoded, pa.string())],
                                                 [*rows.schema.names, "ids", "decoded"])

    return docs.mapInArrow(tasks, schema)
