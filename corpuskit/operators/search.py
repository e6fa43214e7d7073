"""A word index over articles, written as tables, and ranked search in it.

The index folder holds two tables. ``postings`` has one row per word and article, sorted by word, so
a search reads only the row groups of its own words; a word found in most articles spans many files.
``articles`` has each article's title and number of words. A search never reads an article's text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .articles import NO_TITLE
from ..functions.text import tokens

# How fast repeats of a word stop adding to the score, and how much long articles are held back.
SATURATION = 1.2
LENGTH_WEIGHT = 0.75


def lower_words(text: Column) -> Column:
    return F.transform(tokens(text), lambda w: F.lower(w))


def build_word_index(articles: DataFrame, folder: str) -> None:
    """Write the index of ``articles`` (``url``, ``title``, ``txt``; one row per url) to ``folder``.

    The words are those of title and text in lower case; a missing title adds none.
    """
    title = F.when(F.col("title") != NO_TITLE, F.col("title"))
    words = articles.select("url", "title", F.concat(lower_words(title), lower_words(F.col("txt"))).alias("_w"))
    words.select("url", "title", F.size("_w").cast("long").alias("words")).write.parquet(f"{folder}/articles")
    postings = words.select("url", F.size("_w").cast("long").alias("words"), F.explode("_w").alias("word")).groupBy(
        "word", "url", "words").agg(F.count("*").alias("count"))
    # The url is a second range key, so a very common word is split over several files.
    postings.repartitionByRange("word", "url").sortWithinPartitions("word", "url").write.parquet(f"{folder}/postings")


def search(spark: SparkSession, folder: str, query: str, k: int = 10) -> DataFrame:
    """The ``k`` articles that match ``query`` best by BM25: ``(rank, url, title, score)``, ties by url."""
    wanted = spark.range(1).select(F.array_distinct(lower_words(F.lit(query)))).first()[0]
    articles = spark.read.parquet(f"{folder}/articles")
    hits = spark.read.parquet(f"{folder}/postings").where(F.col("word").isin(wanted))
    totals = articles.agg(F.count("*").alias("_all"), F.avg("words").alias("_mean"))
    # One row per query word, and one row of totals.
    spread = hits.groupBy("word").agg(F.count("*").alias("_with")).join(F.broadcast(totals))
    rarity = F.log(1 + (F.col("_all") - F.col("_with") + 0.5) / (F.col("_with") + 0.5))
    norm = SATURATION * (1 - LENGTH_WEIGHT + LENGTH_WEIGHT * F.col("words") / F.col("_mean"))
    weight = rarity * (SATURATION + 1) * F.col("count") / (F.col("count") + norm)
    scores = hits.join(F.broadcast(spread), "word").groupBy("url").agg(F.round(F.sum(weight), 6).alias("score"))
    best = scores.orderBy(F.desc("score"), "url").limit(k)
    order = Window.orderBy(F.desc("score"), "url")
    ranked = best.select(F.row_number().over(order).cast("long").alias("rank"), F.col("url").alias("_url"), "score")
    return articles.join(F.broadcast(ranked), F.col("url").eqNullSafe(F.col("_url"))).select(
        "rank", "url", "title", "score").orderBy("rank")
