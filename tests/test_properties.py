"""Property tests: tokens against Python's regex, what trims keep, dense round trips."""

import re

from hypothesis import given, settings
from hypothesis import strategies as st

from corpuskit.functions import text
from corpuskit.operators import matrix as M

ER = "Editors' Recommendations"
# Letters, digits, marks-free symbols, markup and the trim markers, mixed.
ALPHABET = st.sampled_from(list("aZé9_ -.,'<>/²½东") + ["});", ER, "<br />", "\n"])
TEXTS = st.lists(ALPHABET, max_size=12).map("".join)
PY_TOKEN = re.compile(r"[^\W]+")


@settings(max_examples=25, deadline=None)
@given(st.lists(TEXTS, min_size=1, max_size=20))
def test_tokens_match_python_word_runs(spark, values):
    got = spark.createDataFrame([(v,) for v in values], "s string").select(text.tokens("s").alias("t")).collect()
    assert [r["t"] for r in got] == [PY_TOKEN.findall(v) for v in values]


@settings(max_examples=25, deadline=None)
@given(st.lists(TEXTS, min_size=1, max_size=20))
def test_trims_keep_one_stretch_of_the_text(spark, values):
    frame = spark.createDataFrame([(v,) for v in values], "s string")
    rows = frame.select("s", text.trim_script_prefix("s").alias("head"), text.trim_trailer("s").alias("tail")).collect()
    for r in rows:
        assert r["s"].endswith(r["head"]) and r["s"].startswith(r["tail"])
        assert "});" not in r["head"][1:] and r["head"].startswith("});") == ("});" in r["s"])
        rest = r["s"][len(r["tail"]):]
        assert rest.count(ER) == (rest != "") and (rest.startswith(ER) or not rest)


@settings(max_examples=10, deadline=None)
@given(st.lists(st.lists(st.integers(0, 9), min_size=4, max_size=4), min_size=1, max_size=6))
def test_rows_entries_round_trip(spark, rows):
    df = spark.createDataFrame([(i, r) for i, r in enumerate(rows)], "i long, row array<long>")
    back = {r["i"]: r["row"] for r in M.matrix_to_rows(M.matrix_to_entries(df), 4).collect()}
    assert back == dict(enumerate(rows))
