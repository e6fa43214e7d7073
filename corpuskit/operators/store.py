"""Operators over the article store (records written by ingest runs, reruns included).

Records are keyed by ``metaData.URL`` compared byte for byte. Choosing one record per URL is a
``max_by`` aggregate, which combines map-side, so a URL stored very many times costs one row per
task before the shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .articles import NO_AUTHOR, NO_TITLE
from .joins import keep_chosen
from .partitions import sorted_positions
from ..functions.dates import NO_DATE
from ..functions.text import py_strip, tokens, trim_script_prefix, trim_trailer

FLAT_COLUMNS = ["url", "record_id", "collection", "date", "author", "title", "type", "txt", "inserted_at"]


def flatten(store: DataFrame) -> DataFrame:
    return store.select(
        F.col("metaData.URL").alias("url"), "record_id", "collection", "date",
        F.col("metaData.author").alias("author"), F.col("metaData.title").alias("title"),
        F.col("metaData.type").alias("type"), "txt", "inserted_at",
    )


def dedupe_stored_articles(store: DataFrame) -> DataFrame:
    """One record per URL: the latest inserted (ties: larger ``record_id``), ``metaData`` flattened.

    The records are chosen from narrow columns, then looked up by their unique ``record_id`` in a
    hash join, so no text is sorted and replaced versions are dropped where they are read whenever
    the choice is small enough to broadcast.
    """
    latest = store.groupBy("metaData.URL").agg(F.max(F.struct("inserted_at", "record_id"))["record_id"].alias("record_id"))
    return keep_chosen(flatten(store), latest.select("record_id"), "record_id").select(*FLAT_COLUMNS)


def version_key(store: DataFrame) -> F.Column:
    """A 256-bit digest of a record's content (collection, date, metaData, txt)."""
    return F.sha2(F.to_json(F.struct("collection", "date", "metaData", "txt")), 256)


def duplicate_stored_articles(store: DataFrame) -> DataFrame:
    """URLs stored more than once, with record and distinct-version counts and the insert span.

    Versions are counted on a content digest, so the shuffle carries 32 bytes per record
    instead of the article text.
    """
    keyed = store.select(F.col("metaData.URL").alias("url"), version_key(store).alias("_v"), "inserted_at")
    per_version = keyed.groupBy("url", "_v").agg(
        F.count("*").alias("_n"), F.min("inserted_at").alias("_first"), F.max("inserted_at").alias("_last")
    )
    per_url = per_version.groupBy("url").agg(
        F.sum("_n").cast("long").alias("records"), F.count("*").alias("versions"),
        F.min("_first").alias("first_inserted"), F.max("_last").alias("last_inserted"),
    )
    return per_url.filter(F.col("records") > 1)


def article_revision_changes(store: DataFrame) -> DataFrame:
    """What changed between consecutive stored versions of each article URL.

    Versions are ordered by ``(inserted_at, record_id)``; a record equal to the one before it gives no
    row, and records without a URL take no part. Texts are compared by digest, so none is shuffled.
    Each version finds the one before it by its position in a range-partitioned sort, so a URL stored
    very often is spread over many tasks.
    """
    named = flatten(store).where("url <> ''").select(
        "url", "inserted_at", "record_id", "collection", "date", "author", "title", "type",
        F.sha2(F.col("txt").cast("binary"), 256).alias("txt"), F.length("txt").cast("long").alias("length"),
    )
    placed = sorted_positions(named, "url", "inserted_at", "record_id")
    old, new = placed.withColumn("position", F.col("position") + 1).alias("old"), placed.alias("new")
    pairs = new.join(old, (F.col("new.position") == F.col("old.position")) & (F.col("new.url") == F.col("old.url")))

    def changed(field: str) -> Column:
        return ~F.col(f"new.{field}").eqNullSafe(F.col(f"old.{field}"))

    any_change = reduce(Column.__or__, [changed(f) for f in ("collection", "date", "author", "title", "type", "txt")])
    return pairs.where(any_change).select(
        "new.record_id", "new.url", F.col("old.record_id").alias("previous_record_id"),
        *[changed(f).alias(f"{f}_changed") for f in ("title", "author", "date", "txt")],
        F.col("old.length").alias("old_length"), F.col("new.length").alias("new_length"),
    )


def field_coverage_report(store: DataFrame) -> DataFrame:
    """Per collection: records, and how many carry each missing-field sentinel or an empty text."""
    return store.groupBy("collection").agg(
        F.count("*").alias("records"),
        F.count(F.when(F.col("metaData.author") == NO_AUTHOR, True)).alias("no_author"),
        F.count(F.when(F.col("metaData.title") == NO_TITLE, True)).alias("no_title"),
        F.count(F.when(F.col("date") == NO_DATE, True)).alias("no_date"),
        F.count(F.when(F.col("txt") == "", True)).alias("empty_txt"),
    )


def articles_per_day(store: DataFrame) -> DataFrame:
    """Distinct article URLs per collection and publication date."""
    return store.groupBy("collection", "date").agg(F.countDistinct("metaData.URL").alias("articles"))


def author_article_counts(store: DataFrame) -> DataFrame:
    """Distinct article URLs per collection and author, the author sentinel left out."""
    named = store.filter(F.col("metaData.author") != NO_AUTHOR)
    return named.groupBy("collection", F.col("metaData.author").alias("author")).agg(
        F.countDistinct("metaData.URL").alias("articles")
    )


def author_name_variants(store: DataFrame) -> DataFrame:
    """Author spellings that differ only by surrounding white space or case, per collection.

    One row per spelling: ``(collection, author_key, author, articles, variants)``, where
    ``author_key`` is the name stripped as Python strips and lower-cased, ``articles`` counts the
    spelling's distinct article URLs and ``variants`` the spellings sharing the key (always more
    than one). Spellings are first reduced to one row each, so a prolific author costs one row per
    task before the shuffle, and no group is collected into a list.
    """
    named = store.filter(F.col("metaData.author") != NO_AUTHOR)
    forms = named.groupBy("collection", F.col("metaData.author").alias("author")).agg(
        F.countDistinct("metaData.URL").alias("articles")
    ).withColumn("author_key", F.lower(py_strip(F.col("author"))))
    shared = forms.groupBy("collection", "author_key").agg(F.count("*").alias("variants")).filter(
        F.col("variants") > 1
    )
    return forms.join(shared, ["collection", "author_key"]).select(
        "collection", "author_key", "author", "articles", "variants"
    )


# A word is non-ASCII when it holds any character above U+007F.
NON_ASCII = r"[^\x00-\x7F]"


def language_mix(store: DataFrame) -> DataFrame:
    """Per collection: how many records have mostly (over half) non-ASCII words, and word totals.

    Words are the tokens of the word-count jobs. A record without words counts as not mostly
    non-ASCII. Everything is computed per record inside the scan; only per-collection partial
    sums are shuffled.
    """
    words = tokens(F.col("txt"))
    per_record = store.select(
        "collection", F.size(words).alias("_n"),
        F.size(F.filter(words, lambda w: w.rlike(NON_ASCII))).alias("_na"),
    )
    mostly = F.count(F.when(F.col("_na") * 2 > F.col("_n"), True))
    return per_record.groupBy("collection").agg(
        F.count("*").alias("records"),
        mostly.alias("mostly_non_ascii"),
        (mostly / F.count("*")).alias("share_mostly_non_ascii"),
        F.sum("_n").cast("long").alias("words"),
        F.sum("_na").cast("long").alias("non_ascii_words"),
    )


def text_length_stats(store: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per collection: records, empty texts, mean length and approximate length percentiles.

    Lengths are in characters. The percentiles (median, 90th, 99th) come from a mergeable
    quantile sketch of at most ``accuracy`` entries per group, combined map-side, so a large
    collection is never gathered in one task; the rank error is at most ``1 / accuracy``.
    """
    n = F.length("txt")
    return store.groupBy("collection").agg(
        F.count("*").alias("records"),
        F.count(F.when(n == 0, True)).alias("empty"),
        F.avg(n).alias("mean_length"),
        F.percentile_approx(n, [0.5, 0.9, 0.99], accuracy).alias("_q"),
        F.max(n).alias("max_length"),
    ).select(
        "collection", "records", "empty", "mean_length",
        F.col("_q")[0].alias("median_length"), F.col("_q")[1].alias("p90_length"),
        F.col("_q")[2].alias("p99_length"), "max_length",
    )


def trimmed_texts(store: DataFrame, trailer: bool) -> DataFrame:
    """``(record_id, txt)`` with the script prefix cut, and the trailer too when ``trailer``."""
    t = trim_script_prefix(F.col("txt"))
    return store.select("record_id", (trim_trailer(t) if trailer else t).alias("txt"))


def upsert_articles(old: DataFrame, new: DataFrame) -> DataFrame:
    """Merge ``new`` articles into the deduplicated store ``old`` by URL; new versions replace old.

    ``old`` has the columns of :func:`dedupe_stored_articles`; ``new`` has ``collection``,
    ``date``, ``metaData``, ``txt``, ``fetched_at`` and ``page_id``. Within ``new`` the row from
    the latest page fetch wins (then the larger page_id). The merge is a full outer join on URL,
    so running it again with the same ``new`` yields the same rows.
    """
    fresh = new.groupBy(F.col("metaData.URL").alias("url")).agg(
        F.max_by(F.struct("collection", "date", "metaData", "txt"), F.struct("fetched_at", "page_id")).alias("_n")
    )
    merged = old.select("url", F.struct("collection", "date", "author", "title", "type", "txt").alias("_o")).join(
        fresh, "url", "full_outer"
    )
    is_new = F.col("_n").isNotNull()
    return merged.select(
        "url",
        F.when(is_new, F.col("_n.collection")).otherwise(F.col("_o.collection")).alias("collection"),
        F.when(is_new, F.col("_n.date")).otherwise(F.col("_o.date")).alias("date"),
        F.when(is_new, F.col("_n.metaData.author")).otherwise(F.col("_o.author")).alias("author"),
        F.when(is_new, F.col("_n.metaData.title")).otherwise(F.col("_o.title")).alias("title"),
        F.when(is_new, F.col("_n.metaData.type")).otherwise(F.col("_o.type")).alias("type"),
        F.when(is_new, F.col("_n.txt")).otherwise(F.col("_o.txt")).alias("txt"),
        F.when(is_new, F.lit("new")).otherwise(F.lit("stored")).alias("origin"),
    )
