import pytest
from pyspark.sql import functions as F

from corpuskit.functions import dates, text

ER = "Editors' Recommendations"


def one(spark, expr, value, schema="s string"):
    return spark.createDataFrame([(value,)], schema).select(expr(F.col("s")).alias("r")).first()["r"]


@pytest.mark.parametrize(
    "value, expected",
    [
        ("The cat, the hat.<br /><br />The end", ["The", "cat", "the", "hat", "br", "br", "The", "end"]),
        ("don't stop_2 café x²", ["don", "t", "stop_2", "café", "x²"]),
        ("?!", []),
        ("", []),
        (None, []),
        ("½ 东京 naïve", ["½", "东京", "naïve"]),
    ],
)
def test_tokens(spark, value, expected):
    assert one(spark, text.tokens, value) == expected


@pytest.mark.parametrize(
    "value, expected",
    [
        ("plain", "plain"),
        ("a});b});c", "});c"),
        ("});a", "});a"),
        (f"a{ER}b{ER}c", f"a{ER}b"),
        (f"{ER}a", f"{ER}a"),
        (f"js}});body{ER}x", "});body"),
        (f"body{ER}x}});y", "});y"),
        ("", ""),
    ],
)
def test_clean_body(spark, value, expected):
    assert one(spark, text.clean_body, value) == expected


def test_py_strip_matches_python(spark):
    values = [" a ", "\t\n a b \x1c", " x ", "\x85y　", "none"]
    got = spark.createDataFrame([(v,) for v in values], "s string").select(text.py_strip("s").alias("r")).collect()
    assert [r["r"] for r in got] == [v.strip() for v in values]


@pytest.mark.parametrize(
    "value, expected",
    [
        ("2023-12-10T23:30:00-0500", "2023/12/10"),
        ("2024-01-01T00:30:00+09:00", "2024/01/01"),
        ("2024-01-05T01:02:03.456Z", "2024/01/05"),
        ("2024-02-30T00:00:00Z", None),
        ("20240105", None),
        ("", None),
        (None, None),
    ],
)
def test_normalize_date(spark, value, expected):
    assert one(spark, dates.normalize_date, value) == expected


@pytest.mark.parametrize(
    "value, expected",
    [
        ("2023-12-10T23:30:00-0500", "2023/12/10"),
        ("2023-12-10T23:30:00+0000", "2023/12/10"),
        ("2023-12-10T23:30:00+05:30", "2023/12/10"),
        ("2023-12-10T23:30:00Z", "2023/12/10"),
        ("2023-12-10T23:30:00.123-0500", None),
        ("2023-12-10T23:30:00", None),
        ("2023-02-30T10:00:00+0000", None),
        ("2023-12-10T24:00:00+0000", None),
        ("2023-12-10T23:30:00Z\n", None),
        ("", None),
        (None, "No date found"),
    ],
)
def test_meta_date(spark, value, expected):
    assert one(spark, dates.meta_date, value) == expected


def test_dates_ignore_session_time_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        assert one(spark, dates.meta_date, "2023-12-10T23:30:00-0500") == "2023/12/10"
        assert one(spark, dates.normalize_date, "2023-12-10T23:30:00-05:00") == "2023/12/10"
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
