"""Shards hold every row once, in gapless slots, with near equal bytes."""

import random
import zlib
from collections import defaultdict

from corpuskit.llm.sharding import assign_shards


def placed(spark, texts, shards, **options):
    rows = [(i, t, 9) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, size int").repartition(5)
    got = assign_shards(docs, shards, **options).collect()
    assert sorted(r["doc_id"] for r in got) == list(range(len(texts)))
    slots, sizes = defaultdict(list), [0] * shards
    for r in got:
        body = (texts[r["doc_id"]] or "").encode()
        assert (r["size"], r["text_crc32"]) == (len(body) + 16, zlib.crc32(body))
        slots[r["shard"]].append(r["slot"])
        sizes[r["shard"]] += r["size"]
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    return {r["doc_id"]: r["shard"] for r in got}, sizes


def test_sizes_are_near_equal_with_hot_and_long_texts(spark):
    rng = random.Random(1)
    texts = ["é" * rng.randint(0, 300) + str(i) for i in range(4000)] + ["hot" * 40] * 2500 + ["pair"] * 2 + [None, ""]
    shard, sizes = placed(spark, texts, 8)
    assert max(sizes) - min(sizes) < 0.03 * sum(sizes) / 8
    assert shard[6500] == shard[6501], "a small group of equal texts stays together"


def test_fewer_rows_than_shards_and_no_rows(spark):
    placed(spark, ["a", "a", None], 8)
    assert assign_shards(spark.createDataFrame([], "doc_id bigint, text string")).count() == 0


def test_texts_beside_a_hot_text_stay_together(spark):
    texts = ["hot text"] * 6000 + [f"pair {i}" for i in range(3000)] * 2
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    homes = defaultdict(set)
    for r in assign_shards(docs, 4).collect():
        homes[texts[r["doc_id"]]].add(r["shard"])
    assert len(homes.pop("hot text")) > 1 and {len(h) for h in homes.values()} == {1}


def test_a_few_empty_texts(spark):
    docs = spark.createDataFrame([(1, ""), (2, None)], "doc_id bigint, text string")
    assert sorted(r["doc_id"] for r in assign_shards(docs).collect()) == [1, 2]


def test_no_python_in_the_plan(spark):
    plan = assign_shards(spark.createDataFrame([(1, "a")], "doc_id bigint, text string"), 4)._jdf.queryExecution().toString()
    assert "Python" not in plan and "Arrow" not in plan
