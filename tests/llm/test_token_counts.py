"""Section counts add up to the document's tokens and follow the rule at boundaries."""

import os

import pytest

from corpuskit.llm.token_counts import section_token_counts

tokenizers = pytest.importorskip("tokenizers")
PATH = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")
pytestmark = pytest.mark.skipif(not os.path.isfile(PATH), reason="no vocabulary file")
TEXTS = [None, "", "one line", "é one\n\n\ntwo 东京\n", "\n", "a\nb\r\n  c\n   \n\n<|endoftext|>\nd", "w " * 20_000 + "\nend"]


@pytest.mark.parametrize("rule", ["first", "last"])
def test_counts_follow_token_offsets(spark, rule):
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(TEXTS)], "doc_id bigint, text string, section int")
    got = sorted(section_token_counts(docs.coalesce(1), PATH, rule).collect())
    library, expected = tokenizers.Tokenizer.from_file(PATH), []
    for number, text in enumerate(TEXTS):
        lines = [x + "\n" for x in (text or "").split("\n")]
        lines[-1] = lines[-1][:-1]
        lines = lines[:-1] if len(lines) > 1 and not lines[-1] else lines
        spans, at = [], 0
        for line in lines:
            spans.append((at, at + len(line)))
            at += len(line)
        counts, crossing, place = [0] * len(spans), [0] * len(spans), 0
        for token in library.encode(text or "", add_special_tokens=False).ids:
            size = len(library.decode([token], skip_special_tokens=False))
            if "�" in library.decode([token]):  # part of a character: only whole lines are compared there
                break
            edge = [next(i for i, (a, b) in enumerate(spans) if a <= p < b) for p in (place, place + size - 1)]
            home = edge[rule == "last"]
            counts[home] += 1
            crossing[home] += edge[0] != edge[1]
            place += size
        expected.append((number, spans, counts, crossing, place == len(text or "")))
    for number, spans, counts, crossing, comparable in expected:
        mine = [r for r in got if r["doc_id"] == number]
        assert [(r["char_start"], r["char_end"]) for r in mine] == spans
        assert [r["section"] for r in mine] == list(range(len(spans)))
        assert sum(r["n_tokens"] for r in mine) == len(library.encode(TEXTS[number] or "", add_special_tokens=False).ids)
        if comparable:
            assert ([r["n_tokens"] for r in mine], [r["n_crossing"] for r in mine]) == (counts, crossing)


def test_no_documents(spark):
    assert section_token_counts(spark.createDataFrame([], "doc_id bigint, text string"), PATH).count() == 0
