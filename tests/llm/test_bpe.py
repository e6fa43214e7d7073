"""BPE ids and decoded texts against the tokenizers library."""

import os
import random

import numpy as np
import pytest

from corpuskit.llm.bpe import codec, encode_documents

tokenizers = pytest.importorskip("tokenizers")
PATH = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")
pytestmark = pytest.mark.skipif(not os.path.isfile(PATH), reason="no vocabulary file")


def made_up_texts():
    rng = random.Random(2)
    letters = "aeinrst THEing\n\t  '!?09éß东京½²̀​ 　😀\x00\x85\xa0"
    texts = [None, "", " ", "\n\n", "aaaa" * 50, "<|endoftext|>", " <|endoftext|> a<|endof<|endoftext|>", "it's we'll 'S"]
    texts += ["".join(rng.choice(letters) for _ in range(rng.randint(1, 80))) for _ in range(2000)]
    return texts + ["word " * 30_000, "ab" * 20_000]


def test_ids_equal_the_library():
    texts, library = made_up_texts(), tokenizers.Tokenizer.from_file(PATH)
    expected = [e.ids for e in library.encode_batch([t or "" for t in texts], add_special_tokens=False)]
    got = [np.frombuffer(i, "<u4").tolist() for i in codec(PATH).encode_all(texts)]
    assert got == expected
    assert [codec(PATH).decode(np.array(i, "<u4").tobytes()) for i in got] == [t or "" for t in texts]


def test_columns_and_rows_stay(spark):
    docs = spark.createDataFrame([(1, "a b", "x"), (1, "a b", "x"), (None, None, None)], "doc_id bigint, text string, lang string")
    rows = encode_documents(docs, PATH).collect()
    assert sorted(r["decoded"] for r in rows) == ["", "a b", "a b"]
    assert rows[0].asDict().keys() == {"doc_id", "text", "lang", "ids", "decoded"}
    assert encode_documents(docs.limit(0), PATH).count() == 0
