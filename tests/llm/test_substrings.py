"""Removed passages against a plain search for every run of 20 words."""

import random

import numpy as np
import pyarrow as pa
import pytest

from corpuskit.llm import substrings
from corpuskit.llm.fmindex import FMIndex


def plain(rows):
    seen, out = {}, {}
    split = lambda t: (t or "").encode().split()
    for key, text in sorted(set((k, t) for k, t in rows if t), key=lambda r: (r[0] is None, r[0])):
        words = split(text)
        for i in range(len(words) - 19):
            seen.setdefault(tuple(words[i : i + 20]), (key, i))
    for key, text in rows:
        words, gone = split(text), set()
        for i in range(len(words) - 19):
            if seen[tuple(words[i : i + 20])] != (key, i):
                gone.update(range(i, i + 20))
        out[key] = (len(words), len(gone), b" ".join(w for i, w in enumerate(words) if i not in gone))
    return out


def made_up_rows():
    rng = random.Random(9)
    word = lambda: rng.choice("alpha beta gamma delta éé ß 1 2 3 x".split()) + str(rng.randint(0, 60))
    some = lambda n: [word() for _ in range(n)]
    passages, texts = [some(rng.randint(20, 80)) for _ in range(12)], [None, "", " \n", "short text", "x " * 900, "y " * 700, "x " * 30]
    for _ in range(120):
        words = some(rng.randint(0, 150))
        for _ in range(rng.randint(0, 3)):
            passage = list(rng.choice(passages))
            if rng.random() < 0.4:
                passage[rng.randrange(len(passage))] = word()
            at = rng.randint(0, len(words))
            words[at:at] = passage
        texts.append(rng.choice([" ", "\n", "\t "]).join(words))
    texts += texts[20:30]
    keys = rng.sample(range(1000), len(texts))
    return list(zip(keys, texts))


@pytest.mark.parametrize("shard_bytes", [12 << 20, 9000])
def test_same_words_go(spark, monkeypatch, shard_bytes):
    monkeypatch.setattr(substrings, "SHARD_BYTES", shard_bytes)
    rows = made_up_rows() + [(None, "n " * 25)]
    expected = plain(rows)
    table = spark.createDataFrame([(k, t, 7) for k, t in [*rows, rows[-30]]], "doc_id bigint, text string, id int").repartition(4)
    result = substrings.drop_repeated_passages(table)
    assert result.columns == ["doc_id", "text", "id", "n_words", "n_removed"]
    got = result.collect()
    assert len(got) == len(rows) + 1
    texts = dict(rows)
    for r in got:
        assert (r["n_words"], r["n_removed"], b" ".join((r["text"] or "").encode().split())) == expected[r["doc_id"]], r["doc_id"]
        assert r["n_removed"] or r["text"] == texts[r["doc_id"]]


def test_equal_short_hashes_do_not_make_segments_equal(monkeypatch):
    hashes = substrings.gram_hashes
    # Every run's upper half, the part that is sent, becomes the same.
    monkeypatch.setattr(substrings, "gram_hashes", lambda words, width: hashes(words, width) >> np.uint64(32 * (width == substrings.WINDOW)))
    texts = [" ".join(f"{name}{i}" for i in range(20)) for name in ("a", "b", "c", "a")]
    tasks = [pa.RecordBatch.from_pydict({"id": [i], "print": [i], "text": [text]}) for i, text in enumerate(texts)]
    sent = [part for task in tasks for part in substrings._segments(task, 1, np.empty(0, np.uint64))]
    assert substrings._resolve(pa.Table.from_batches(sent))["id"].to_pylist() == [3]


def test_no_documents(spark):
    assert substrings.drop_repeated_passages(spark.createDataFrame([], "doc_id bigint, text string")).count() == 0


def test_backward_search_counts_occurrences():
    rng = np.random.default_rng(1)
    text = rng.integers(0, 4, 3000).astype(np.uint8)
    text[-1] = 0
    begins = rng.integers(0, 2970, 200)
    ends = begins + rng.integers(1, 21, 200)
    low, high = FMIndex(text).search(begins, ends)
    raw = text.tobytes()
    for a, b, count in zip(begins, ends, high - low):
        pattern = raw[a:b]
        if 0 not in pattern:
            expected = sum(raw.startswith(pattern, i) for i in range(len(raw)))
            assert count == expected


def test_a_search_starts_behind_its_last_symbols(monkeypatch):
    text = np.tile(np.append(np.random.default_rng(2).integers(1, 8, 400), 0).astype(np.uint8), 2)
    index, steps = FMIndex(text), []
    count = index.tree.count
    monkeypatch.setattr(index.tree, "count", lambda symbol, at: steps.append(len(at)) or count(symbol, at))
    begins = np.arange(300)
    low, high = index.search(begins, begins + 20)
    # Every pattern occurs twice, so it is followed to its first symbol: 13 steps for either end of its interval.
    assert (high - low == 2).all() and sum(steps) == 2 * 13 * 300
