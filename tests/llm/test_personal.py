"""Personal data: the patterns against a plain search, the tagger on examples it hasn't seen.

All addresses and numbers here are made up.
"""

import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from corpuskit.llm import personal as P
from corpuskit.llm.tagger import Tagger

CONTEXTS = ["The results of the spring meeting were sent to all members, 12 of them abroad, before the end of May. " * 4,
            "Über die Straße fahren täglich 1200 Wagen, und am Abend sind es noch mehr als am Morgen gewesen. " * 4,
            "El informe de 2019 dice que la producción creció un 3,5 por ciento en la región del norte. " * 4]


@pytest.fixture(scope="module")
def tagger():
    return P.train_tagger(CONTEXTS, examples=2500, steps=300)


def plain(text):
    email = [m.span() for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    ips = [m.span() for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text) if all(int(p) <= 255 for p in m.group().split("."))]
    cards = [m.span() for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text) if P._is_card(m.group())]
    phones = [m.span() for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text) if 9 <= sum(c.isdigit() for c in m.group()) <= 15]
    return dict(zip(P.KINDS, (email, ips, cards, phones), strict=True))


@settings(max_examples=600, deadline=None)
@given(st.lists(st.sampled_from(["a", "b.c", "@", ".", "1", "25", "256", "4111 1111", "1111-1111", "0", "+", "(", ")", " ", "-", "é", "x@y.z", "1.2.3.4", "%"]), max_size=14))
def test_patterns_equal_a_plain_search(parts):
    assert P.pattern_spans("".join(parts)) == plain("".join(parts))


def test_long_runs_are_searched_in_linear_time():
    for text in ("a" * 400_000 + " @", "1" * 400_000, "1." * 200_000, "+1" + "(" * 400_000, "a@" * 200_000):
        P.pattern_spans(text)


def test_gradients_equal_differences():
    tagger, rng = Tagger(5, 3, hidden=4, seed=3), np.random.default_rng(0)
    tagger.weights = {k: v.astype(np.float64) for k, v in tagger.weights.items()}
    codes, tags = rng.integers(0, 5, (6, 2)), rng.integers(0, 3, (6, 2))
    _, slopes = tagger.gradients(codes, tags)
    for name, weight in tagger.weights.items():
        for at in [tuple(rng.integers(0, n) for n in weight.shape) for _ in range(6)]:
            kept, both = weight[at], []
            for step in (1e-2, -1e-2):
                weight[at] = kept + step
                both.append(tagger.gradients(codes, tags)[0])
            weight[at] = kept
            assert abs((both[0] - both[1]) / 2e-2 - slopes[name][at]) < 3e-3, (name, at)


def test_decoding_finds_the_best_path():
    import itertools
    tagger, rng = Tagger(5, 3, hidden=4, seed=3), np.random.default_rng(1)
    tagger.weights["moves"] = rng.normal(0, 2, (3, 3)).astype(np.float32)
    codes = rng.integers(0, 5, (5, 4))
    scores, moves = tagger._emissions(codes)[0], tagger.weights["moves"]
    for window, tags in enumerate(tagger.decode(codes).T):
        value = lambda path, w=window: sum(scores[t, k, w] for t, k in enumerate(path)) + sum(moves[a, b] for a, b in itertools.pairwise(path))
        assert abs(value(tags) - max(map(value, itertools.product(range(3), repeat=5)))) < 1e-4


def test_unseen_examples(tagger):
    made = P.labelled_examples(CONTEXTS, 900, seed=99)
    proposed = P.proposals(tagger, [text for text, _ in made])
    hits = wanted = extra = 0
    for k, (text, spans) in enumerate(made):
        base = {(kind, a, b) for kind, found in P.pattern_spans(text).items() for a, b in found}
        added = {s[:3] for s in P.personal_spans(text, proposed.get(k, []))} - base
        spans = {s for s in spans if s[2] <= len(text)} - base
        hits, wanted, extra = hits + len(spans & added), wanted + len(spans), extra + len(added - spans)
    assert wanted > 200 and hits > 0.85 * wanted and extra < 0.05 * wanted


def test_spans_of_a_table(spark, tagger):
    email, long = "ann.lee@mail.example.com", CONTEXTS[0] * 3000
    rows = [(1, f"Write to {email}, or call +1 (202) 555-0143 now.", 5), (2, None, None), (3, "", 1), (4, f"{long} {email}", 1),
            (1, f"Write to {email}, or call +1 (202) 555-0143 now.", 5), (None, "10.0.0.1", 1), (6, "Nothing here.", 1)]
    table = spark.createDataFrame(rows, "doc_id bigint, text string, spans int")
    got = sorted(((r["doc_id"], [tuple(s) for s in r["spans"]]) for r in P.find_personal_data(table, tagger).collect()), key=str)
    first = [("email", 9, 9 + len(email), False), ("phone", 43, 60, False)]
    assert got == sorted([(1, first), (1, first), (2, []), (3, []), (6, []), (None, [("ip", 0, 8, False)]),
                          (4, [("email", len(long) + 1, len(long) + 1 + len(email), False)])], key=str)
    assert P.find_personal_data(table.limit(0), tagger).collect() == []


def test_the_sample_of_an_empty_table_still_trains(spark, monkeypatch):
    monkeypatch.setattr(P, "STEPS", 2)
    seen = []
    monkeypatch.setattr(P, "train_tagger", lambda texts: seen.append(texts))
    P.learn_tagger(spark.createDataFrame([], "doc_id bigint, text string"))
    assert seen == [[]]
    assert isinstance(P.labelled_examples([], 12)[0][0], str)
