"""SimHash groups against a plain comparison of all pairs."""

import random

import numpy as np
import xxhash

from corpuskit.llm.simhash import close_links, drop_near_duplicates, simhash_components


def plain_fingerprint(text, width=4):
    words = "".join(c.lower() if c.isascii() else c for c in text or "")
    for space in "\t\n\v\f\r":
        words = words.replace(space, " ")
    words = [w for w in words.split(" ") if w]
    if not words:
        return 0
    runs = [words] if len(words) < width else [words[i : i + width] for i in range(len(words) - width + 1)]
    hashes = [xxhash.xxh64(" ".join(r).encode(), seed=42).intdigest() for r in runs]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def plain_components(prints, radius):
    root = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for i in prints:
            for j in prints:
                if (prints[i] ^ prints[j]).bit_count() <= radius and root[j] > root[i]:
                    root[j], changed = root[i], True
    return root


def made_up_texts():
    rng = random.Random(5)
    words = [f"w{i}é" if i % 7 == 0 else f"W{i}" for i in range(300)]
    texts = [None, "", " \t\n", "one", "One two", "a b c", "x " * 5000]
    for _ in range(25):
        base = [rng.choice(words) for _ in range(rng.randint(30, 400))]
        texts.append(" ".join(base))
        for _ in range(3):
            near = list(base)
            near[rng.randrange(len(near))] = rng.choice(words)
            texts.append("\n".join(near))
    return texts + texts[-4:]


def test_components_equal_all_pairs(spark):
    rows = [(i * 3, t, i) for i, t in enumerate(made_up_texts())]
    got = simhash_components(spark.createDataFrame(rows, "doc_id bigint, text string, fp int")).collect()
    prints = {i: plain_fingerprint(t) for i, t, _ in rows}
    assert {r["doc_id"]: r["fingerprint"] for r in got} == {i: f"{p:016x}" for i, p in prints.items()}
    assert {r["doc_id"]: r["component_id"] for r in got} == plain_components(prints, 4)


def test_links_between_small_tiles():
    rng = np.random.default_rng(3)
    base = rng.integers(0, 1 << 63, 40, dtype=np.uint64)
    values = np.unique(np.concatenate([base, *(base ^ np.uint64(0b10101 << k) for k in range(4))]))
    whole = close_links(values[:90], values[90:], 4, cells=64)
    pairs = [(i, 90 + j) for i in range(90) for j in range(len(values) - 90)
             if int(values[i] ^ values[90 + j]).bit_count() <= 4]
    root = list(range(len(values)))
    for _ in values:
        for i, j in pairs:
            root[i] = root[j] = min(root[i], root[j])
    assert whole.tolist() == root


def test_one_document_of_each_group_stays(spark):
    rows = [(1, "a b c d e", "x"), (2, "a b c d e", "y"), (2, "a b c d e", "y"), (3, "other words are here now", None),
            (None, "a b c d e", "z"), (None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, component_id string")
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] or 0 for r in kept.collect()) == [0, 0, 1, 3]
    assert drop_near_duplicates(docs.limit(0)).count() == 0


def test_different_texts_under_one_key_both_stay(spark):
    rows = [(5, "one two three four five six"), (5, "seven eight nine ten eleven twelve"), (5, "seven eight nine ten eleven twelve")]
    kept = drop_near_duplicates(spark.createDataFrame(rows, "doc_id bigint, text string"))
    assert sorted(map(tuple, kept.collect())) == sorted(set(rows))
