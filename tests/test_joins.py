"""Skew-safe building blocks: the lookup join equals a plain join, positions equal a sort."""

from collections import Counter

from pyspark.sql import functions as F

from corpuskit.operators.joins import broadcast_if_small, hot_keys, join_lookup
from corpuskit.operators.partitions import sorted_positions


def test_hot_key_with_identical_rows_joins_like_a_plain_join(spark):
    # Key 7 holds over a third of the rows, most of them exact copies, spread over several splits.
    rows = [(7, "same")] * 600 + [(7, f"v{i}") for i in range(50)] + [(k % 40, f"w{k}") for k in range(900)]
    rows += [(None, "no key"), (99, "no partner")]
    big = spark.createDataFrame(rows, "k int, payload string").repartition(6)
    lookup = spark.createDataFrame([(k, f"name{k}") for k in range(40)], "lk int, name string")

    assert 7 in hot_keys(big, "k")
    for how in ("inner", "left"):
        salted = join_lookup(big, lookup, "k", "lk", how=how, max_broadcast_rows=0)
        plain = big.join(lookup, F.col("k") == F.col("lk"), how)
        assert Counter(map(tuple, salted.collect())) == Counter(map(tuple, plain.collect()))


def test_identical_hot_rows_spread_over_salts(spark):
    big = spark.createDataFrame([(1, "x")] * 800 + [(2, "y")] * 10, "k int, payload string").repartition(8)
    lookup = spark.createDataFrame([(1, "one"), (2, "two")], "lk int, name string")
    joined = join_lookup(big, lookup, "k", "lk", max_broadcast_rows=0)
    # Rows per reduce task: the hot key must not arrive in a single task. The shuffle join is
    # forced (tiny tables would otherwise be broadcast) so its reduce tasks can be counted.
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {k: spark.conf.get(k) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        per_task = joined.filter(F.col("k") == 1).groupBy(F.spark_partition_id().alias("p")).count().collect()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert sum(r["count"] for r in per_task) == 800
    assert len(per_task) > 1


def test_every_hot_key_is_found_with_its_share(spark):
    # 100 keys hold two partitions' worth of rows each, one holds a third of all; the rest are rare.
    rows = [(k % 100,) for k in range(4000)] + [(500,)] * 3000 + [(1000 + k,) for k in range(2000)]
    found = hot_keys(spark.createDataFrame(rows, "k int"), "k", partitions=450)
    assert set(found) == set(range(100)) | {500}
    assert found[500] == 150 and {found[k] for k in range(100)} == {2}


def test_wide_lookup_tables_are_not_broadcast(spark):
    wide = spark.createDataFrame([(1, "x" * 1000, ["y" * 500])] * 10, "k int, text string, more array<string>")
    assert broadcast_if_small(wide, max_bytes=14_000) is wide
    assert broadcast_if_small(wide, max_bytes=16_000) is not wide
    assert broadcast_if_small(wide, max_rows=9) is wide


def test_sorted_positions_follow_a_sort_with_a_hot_key(spark):
    # Half of the rows share key "hot"; ties inside it are broken by the second column.
    rows = [("hot", i % 97, i) for i in range(1000)] + [(f"k{i % 30}", i % 7, 1000 + i) for i in range(1000)]
    rows += [(None, 1, 5000), ("hot", 3, 5001)]
    df = spark.createDataFrame(rows, "k string, t int, id int").repartition(5)
    got = sorted((r["position"], r["id"]) for r in sorted_positions(df, "k", "t", "id").collect())
    want = sorted(rows, key=lambda r: (r[0] is not None, r[0] or "", r[1], r[2]))
    assert [i for _, i in got] == [r[2] for r in want]
    assert [p for p, _ in got] == list(range(1, len(rows) + 1))
