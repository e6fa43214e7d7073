"""The pipeline's stages on a small corpus with one case for each of them."""

import os
import random

import numpy as np
import pytest

import corpus_pipeline
from corpuskit.llm.bpe import codec
from corpuskit.llm.jobs import vocabulary_path

pytestmark = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="no vocabulary file")


def test_each_stage_takes_effect(spark, tmp_path):
    rng = random.Random(12)
    some = lambda n: " ".join(f"word{rng.randint(0, 300)}" for _ in range(n))
    texts = [some(rng.randint(60, 200)) for _ in range(300)]
    marks = [(i, int(i % 5 == 0)) for i in range(250)]
    # "grumble" stands for abuse in this made-up corpus.
    texts = [t + " grumble growl grumble" * (i < 250 and i % 5 == 0) for i, t in enumerate(texts)]
    item, passage = some(30), some(60)
    cases = {300: some(80) + " grumble growl grumble", 301: texts[1], 302: f"{some(50)} {item} {some(50)}",
             303: f"{some(50)} {passage} {some(50)}", 304: f"{some(40)} {passage} {some(70)}", 305: None, 306: passage}
    rows = [(i, t, "en", "s", len(t)) for i, t in enumerate(texts)] + [(i, t, None, None, len(t or "")) for i, t in cases.items()]
    save = lambda data, schema, name: spark.createDataFrame(data, schema).write.parquet(f"{tmp_path}/{name}.parquet")
    save(rows, "doc_id bigint, text string, lang string, source string, n_chars bigint", "documents")
    save(marks, "doc_id bigint, toxic int", "labels")
    save([(1, item), (2, None)], "item_id bigint, text string", "benchmark")
    got = {r["doc_id"]: r for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    clean = {i for i in range(300) if i >= 250 or i % 5}
    assert set(got) == clean | {303, 304, 305}
    assert all(r["round_trip"] and r["n_tokens"] * 4 == len(r["ids"]) for r in got.values())
    decode = lambda i: codec(vocabulary_path()).decode(bytes(got[i]["ids"]))
    assert decode(303) == cases[303] and passage not in decode(304)
    assert decode(304).split() == [w for w in np.array(cases[304].split())[[*range(40), *range(100, 170)]]]
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, str(tmp_path)).schema == docs.schema
        assert stage(spark, docs.limit(0), str(tmp_path)).count() == 0
