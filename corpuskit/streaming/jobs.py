"""Streaming jobs: word counts over the reviews, hourly fetch counts and article extraction over
the page snapshot. Each keeps its progress and operator state in a checkpoint folder, so a
stopped job restarts where it left off, and writes through idempotent per-batch folders, so a
replayed batch is not counted twice.

``start_*`` functions return the running query; the ``(spark, root)`` jobs run one stream to
the end of the available input (``availableNow``) and return the resulting table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..functions.text import tokens
from ..operators import articles as A
from ..operators.joins import broadcast_if_small
from ..session import run_dir
from ..sources.tables import read_table, stream_table
from .sinks import current_rows, epoch_writer


def start_word_count(reviews: DataFrame, table: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Running word counts of the train split, kept in ``table`` (one update folder per batch)."""
    counts = reviews.filter(F.col("split") == "train").select(F.explode(tokens("text")).alias("word")).groupBy(
        "word"
    ).agg(F.count("*").alias("count"))
    writer = counts.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(
        epoch_writer(table)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def word_counts_table(spark: SparkSession, table: str) -> DataFrame:
    return current_rows(spark, table, ["word"], ["count"])


def start_fetch_hourly_counts(pages: DataFrame, table: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Fetches and failures per site and UTC hour; repeated fetches count once, late ones still count.

    A backfill can bring fetches of any age, so seen page ids and hourly counts are kept without a
    watermark, in the disk-backed RocksDB state store that ``build_session`` configures.
    """
    distinct = pages.select("page_id", "site_id", "fetched_at", F.col("html").isNull().alias("_failed")).dropDuplicates(
        ["page_id"]
    )
    counts = distinct.groupBy("site_id", F.window("fetched_at", "1 hour").alias("w")).agg(
        F.count("*").alias("fetches"), F.count(F.when(F.col("_failed"), True)).alias("failed")
    ).select("site_id", F.col("w.start").alias("hour"), "fetches", "failed")
    writer = counts.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(
        epoch_writer(table)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def start_ingest_articles(pages: DataFrame, sites: DataFrame, store: str, rejects: str, checkpoint: str,
                          available_now: bool = True) -> StreamingQuery:
    """Extract articles from arriving fetches by each site's profile; each page_id is emitted once.

    Seen page ids live in the deduplication state of the checkpoint, whatever the arrival order.
    Every batch appends its articles to the store by collection, with the article store's columns, and
    its rejects to a side table.
    """
    # Sites are a batch table: broadcast them after a row count, else join them by a shuffle.
    lookup = broadcast_if_small(sites.select("site_id", "profile", "collection"))
    # Rows may arrive in any order, however late, so seen page ids are kept without a watermark;
    # they live in the disk-backed RocksDB state store that build_session configures.
    fresh = pages.filter(F.col("html").isNotNull()).dropDuplicates(["page_id"])
    outcomes = A.page_outcomes(A.parse_article_pages(fresh.join(lookup, "site_id")))
    write_articles = epoch_writer(store, ["collection"])
    write_rejects = epoch_writer(rejects)

    def write(batch: DataFrame, epoch_id: int) -> None:
        batch = batch.persist()
        write_articles(
            batch.filter(F.col("outcome") == "article").select(
                F.substring(F.md5(F.concat_ws(" ", F.lit(store), "page_id")), 1, 24).alias("record_id"),
                "page_id", "site_id", "collection", "record.date", "record.metaData", "record.txt",
                F.current_timestamp().alias("inserted_at"),
            ),
            epoch_id,
        )
        write_rejects(A.rejects_from_outcomes(batch), epoch_id)
        batch.unpersist()

    writer = outcomes.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def stream_word_count(spark: SparkSession, root: str) -> DataFrame:
    """Word counts of the train split, maintained over the review table read as a stream."""
    folder = run_dir(spark, "stream_word_count")
    start_word_count(stream_table(spark, root, "reviews"), f"{folder}/counts", f"{folder}/checkpoint").awaitTermination()
    return word_counts_table(spark, f"{folder}/counts")


def stream_fetch_hourly_counts(spark: SparkSession, root: str) -> DataFrame:
    """Fetches and failures per site and hour over the page snapshot read as a stream."""
    folder = run_dir(spark, "stream_fetch_hourly_counts")
    start_fetch_hourly_counts(stream_table(spark, root, "article_pages"), f"{folder}/counts",
                              f"{folder}/checkpoint").awaitTermination()
    return current_rows(spark, f"{folder}/counts", ["site_id", "hour"], ["fetches", "failed"])


def stream_ingest_articles(spark: SparkSession, root: str) -> DataFrame:
    """Articles extracted continuously from the page snapshot read as a stream."""
    folder = run_dir(spark, "stream_ingest_articles")
    start_ingest_articles(stream_table(spark, root, "article_pages"), read_table(spark, root, "sites"),
                          f"{folder}/store", f"{folder}/rejects", f"{folder}/checkpoint").awaitTermination()
    return spark.read.parquet(f"{folder}/store").select("page_id", "site_id", "date", "metaData", "txt")


STREAM_FETCH_HOURLY_COUNTS_SQL = """
WITH d AS (SELECT DISTINCT ON (page_id) * FROM article_pages)
SELECT site_id, date_trunc('hour', fetched_at) AS hour, CAST(count(*) AS BIGINT) AS fetches,
       CAST(count(*) FILTER (WHERE html IS NULL) AS BIGINT) AS failed
FROM d GROUP BY site_id, date_trunc('hour', fetched_at)
"""
