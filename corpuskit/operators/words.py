"""Word statistics over a text column.

Tokenising is a JVM regex (``regexp_extract_all``) inside whole-stage codegen; counting is a
hash aggregate with a map-side partial step, so a very frequent word costs one row per task
before the shuffle, not one row per occurrence.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import tokens
from ..session import reliable_checkpoint
from .partitions import sorted_positions, spread_small_input


def tokenize(df: DataFrame, text_col: str = "text", id_col: str = "review_id") -> DataFrame:
    """One row per token: ``(id, pos, token)``, positions from 0 in text order."""
    df = spread_small_input(df.select(id_col, text_col))
    return df.select(F.col(id_col), F.posexplode(tokens(text_col)).alias("pos", "token")).select(
        id_col, F.col("pos").cast("int").alias("pos"), "token"
    )


def word_tokens(df: DataFrame, text_col: str = "text", keep: list[str] | None = None) -> DataFrame:
    """One row per token occurrence, as ``word``, with optional carried columns."""
    keep = keep or []
    df = spread_small_input(df.select(*keep, text_col))
    return df.select(*keep, F.explode(tokens(text_col)).alias("word"))


def word_count(df: DataFrame, text_col: str = "text", by: list[str] | None = None) -> DataFrame:
    """Occurrences of each distinct word, optionally per group ``by``: ``(*by, word, count)``."""
    by = by or []
    return word_tokens(df.select(*by, text_col), text_col, by).groupBy(*by, "word").agg(F.count("*").alias("count"))


def top_words(counts: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most frequent words, ties by word: ``(rank, word, count)``, planned as a top-k."""
    top = counts.orderBy(F.desc("count"), F.asc("word")).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(F.desc("count"), F.asc("word"))).cast("long").alias("rank"),
        "word",
        "count",
    )


def top_words_per_group(counts: DataFrame, by: list[str], k: int = 10) -> DataFrame:
    """The ``k`` most frequent words of each group ``by``: ``(*by, rank, word, count)``.

    The window is partitioned by the group keys; Spark's group-limit pushdown keeps only the
    first ``k`` rows of each group per task before the shuffle, so a large group is cut map-side.
    """
    w = Window.partitionBy(*by).orderBy(F.desc("count"), F.asc("word"))
    ranked = counts.withColumn("rank", F.row_number().over(w).cast("long"))
    return ranked.filter(F.col("rank") <= k).select(*by, "rank", "word", "count")


def trending_words(counts: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` words of each month whose share rose most significantly over the month before.

    ``counts`` has ``(month, word, count)`` with months as ``YYYY/MM``. The score is the
    log-likelihood ratio of the word's two counts against equal shares in both months. Returns
    ``(month, rank, word, count, previous_count, score)`` for months that follow a month with words.
    """
    following = F.date_format(F.add_months(F.to_date("month", "yyyy/MM"), 1), "yyyy/MM")
    none = F.lit(0).cast("long")

    def with_month_before(df: DataFrame, value: str, keys: list[str], now: str, before: str) -> DataFrame:
        # Each count goes to its own month and, as the earlier count, to the next one: no self join.
        sides = F.array(F.struct(F.col("month").alias("m"), F.col(value).alias("a"), none.alias("b")),
                        F.struct(following.alias("m"), none.alias("a"), F.col(value).alias("b")))
        return df.select(*keys, F.explode(sides).alias("s")).groupBy(F.col("s.m").alias("month"), *keys).agg(
            F.sum("s.a").alias(now), F.sum("s.b").alias(before))

    counts = reliable_checkpoint(counts)
    months = with_month_before(counts.groupBy("month").agg(F.sum("count").alias("_n")), "_n", [], "_a", "_b")
    words = with_month_before(counts, "count", ["word"], "count", "previous_count").where("count > 0")
    # One row per calendar month, so its size is bounded.
    both = words.join(F.broadcast(months.where("_a > 0 AND _b > 0")), "month")
    a, b, all_a, all_b = (F.col(c) for c in ("count", "previous_count", "_a", "_b"))
    share = (a + b) / (all_a + all_b)
    fell = F.when(b > 0, b * F.log(b / (share * all_b))).otherwise(0.0)
    rose = both.where(a / all_a > b / all_b).withColumn("score", 2 * (a * F.log(a / (share * all_a)) + fell))
    order = Window.partitionBy("month").orderBy(F.desc("score"), "word")
    return rose.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= k).select(
        "month", "rank", "word", "count", "previous_count", "score")


def sort_word_counts(counts: DataFrame) -> DataFrame:
    """The whole vocabulary in rank order, with a unique 1-based ``rank``.

    A global window would move every word into one task; positions come from a range-partitioned
    sort instead (:func:`sorted_positions`).
    """
    ranked = sorted_positions(counts.select("word", "count"), F.desc("count"), F.asc("word"), name="rank")
    ranked = ranked.select("rank", "word", "count")
    return ranked.orderBy("rank")


def vocabulary_size(df: DataFrame, text_col: str = "text") -> DataFrame:
    """One row: token occurrences, distinct words, and rows that gave at least one token.

    One pass: every row's first token also marks the row, so the per-word aggregate carries
    all three totals and no second scan or join is needed.
    """
    toks = spread_small_input(df.select(text_col)).select(F.posexplode(tokens(text_col)).alias("pos", "word"))
    per_word = toks.groupBy("word").agg(
        F.count("*").alias("_n"), F.count(F.when(F.col("pos") == 0, True)).alias("_first")
    )
    return per_word.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("tokens"),
        F.count("*").alias("distinct_words"),
        F.coalesce(F.sum("_first"), F.lit(0)).cast("long").alias("reviews"),
    )


def approx_vocabulary_size(df: DataFrame, text_col: str = "text", rsd: float = 0.01) -> DataFrame:
    """Exact token count and a HyperLogLog++ estimate of the distinct words, without a word shuffle."""
    return word_tokens(df, text_col).agg(
        F.count("*").alias("tokens"),
        F.approx_count_distinct("word", rsd).cast("double").alias("distinct_words"),
    )


def approx_top_words(df: DataFrame, text_col: str = "text", k: int = 10, max_items_tracked: int = 10000) -> DataFrame:
    """The ``k`` most frequent words from a frequent-items sketch, with a bounded count error.

    ``approx_top_k`` keeps a mergeable sketch per task and merges the sketches, so no per-word
    shuffle happens. With ``max_items_tracked`` items tracked the estimate of every count is within
    about 3.5 / (the sketch's map size) of the token total, which is below 0.001 for the default.
    """
    sketch = word_tokens(df, text_col).agg(
        F.expr(f"approx_top_k(word, {int(k)}, {int(max_items_tracked)})").alias("top")
    )
    items = sketch.select(F.posexplode("top").alias("_pos", "item"))
    return items.select(
        (F.col("_pos") + 1).cast("long").alias("rank"),
        F.col("item.item").alias("word"),
        F.col("item.count").cast("double").alias("count"),
    )
