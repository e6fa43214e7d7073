"""A long archive ingest that stores its work period by period and continues after a stop.

The calendar's links and the pages that they need are gathered once and written by period, so no period
scans the snapshot again. Each period is then ingested into a folder of its own and published in one
shared article store by one row of its log. What a stopped run left half written is neither read nor
deleted, and its period is ingested again: no article is lost or stored twice.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from ..operators.article_log import ArticleLog
from ..operators.joins import broadcast_if_small, join_lookup
from ..session import run_dir, small_batches
from ..sources import calendar as C
from ..sources.tables import SCHEMAS, read_table
from .ingest import ARTICLE_COLUMNS, IngestResult, calendar_links, ingest_links, linked_pages
from .pages import FULL_SPAN

INPUTS = "inputs"
CALENDAR = "site_id bigint, period date, url string, index_id bigint, span int"
PAGES = StructType([*SCHEMAS["article_pages"].fields, StructField("span", IntegerType())])
LINKS = "site_id bigint, collection string, profile string, index_url string, pos int, href string, found bigint, span int"


def spans(first_day: str, last_day: str, months: int) -> list[tuple[str, str]]:
    """The range cut into first and last days of ``months`` calendar months each."""
    start, last, cut = dt.date.fromisoformat(first_day), dt.date.fromisoformat(last_day), []
    while start <= last:
        month = start.month - 1 + months
        following = dt.date(start.year + month // 12, month % 12 + 1, 1)
        cut.append((start.isoformat(), min(last, following - dt.timedelta(days=1)).isoformat()))
        start = following
    return cut


def span_number(period: Column, cut: list[tuple[str, str]]) -> Column:
    """The number of the span that a day lies in."""
    return F.size(F.filter(F.array(*[F.lit(first) for first, _ in cut]), lambda day: day.cast("date") <= period)) - 1


def gather_inputs(spark: SparkSession, root: str, cut: list[tuple[str, str]]) -> str:
    """Write calendar, links and linked pages of all spans, each partitioned by span; returns the folder."""
    sites, index_pages, out = read_table(spark, root, "sites"), read_table(spark, root, "index_pages"), run_dir(spark, "ingest_inputs")
    calendar = C.site_calendar(sites, cut[0][0], cut[-1][1])
    used = index_pages.where(F.col("html").isNotNull()).groupBy(F.col("url").alias("_url")).agg(
        F.max(F.struct("fetched_at", "index_id"))["index_id"].alias("index_id"))
    periods = calendar.join(used, F.col("url") == F.col("_url"), "left").select(
        "site_id", "period", "url", "index_id", span_number(F.col("period"), cut).alias("span"))
    periods.write.partitionBy("span").parquet(f"{out}/calendar")
    periods = spark.read.schema(CALENDAR).parquet(f"{out}/calendar")
    own = broadcast_if_small(periods.select("site_id", F.col("url").alias("index_url"), "span"))
    links = calendar_links(calendar, index_pages, sites).join(own, ["site_id", "index_url"])
    with small_batches(spark):
        links.write.partitionBy("span").parquet(f"{out}/links")
    links = spark.read.schema(LINKS).parquet(f"{out}/links")
    wanted = links.select(F.col("href").alias("_href"), "span").distinct()
    pages = join_lookup(linked_pages(read_table(spark, root, "article_pages"), links), wanted, "url", "_href").drop("_href")
    pages.write.partitionBy("span").parquet(f"{out}/pages")
    return out


def ingest(spark: SparkSession, root: str, inputs: str, span: int, on: tuple[str, str] = ("href", "url")) -> IngestResult:
    """Ingest one span from the gathered inputs into a new folder, with the progress of its calendar.

    ``on`` names the column of the links and that of the pages by which they belong together.
    """
    own, folder = F.col("span") == span, run_dir(spark, "ingest_span")
    links = spark.read.schema(LINKS).parquet(f"{inputs}/links").where(own).drop("span")
    pages = spark.read.schema(PAGES).parquet(f"{inputs}/pages").where(own).drop("span")
    result = ingest_links(spark, read_table(spark, root, "sites"), links, pages, folder, on=on)
    calendar = spark.read.schema(CALENDAR).parquet(f"{inputs}/calendar").where(own)
    span_progress(spark, calendar, links, folder, on).write.parquet(f"{folder}/progress")
    return result


def span_progress(spark: SparkSession, calendar: DataFrame, links: DataFrame, folder: str, on: tuple[str, str]) -> DataFrame:
    """Per site and period: the index fetch used, and its links, pages and articles."""
    found = spark.read.parquet(f"{folder}/page_outcomes").select(F.col(on[1]).alias("_page"))
    key = ["site_id", "index_url"]
    followed = links.join(found, F.col(on[0]) == F.col("_page"), "left").groupBy(*key).agg(
        F.count("*").alias("links"), F.count("_page").alias("pages"))
    articles = spark.read.parquet(f"{folder}/articles").groupBy(*key).agg(F.count("*").alias("articles"))
    periods = calendar.withColumnRenamed("url", "index_url")
    return periods.join(followed, key, "left").join(articles, key, "left").fillna(0, ["links", "pages", "articles"]).select(
        "site_id", "period", "index_url", "index_id", "links", "pages", "articles")


def resume_ingest(spark: SparkSession, root: str, folder: str, first_day: str = FULL_SPAN[0],
                  last_day: str = FULL_SPAN[1], months: int = 1, gather: Callable = gather_inputs,
                  on: tuple[str, str] = ("href", "url")) -> list[str]:
    """Ingest the spans of the range that the store in ``folder`` lacks; returns every span's run folder, in order.

    Call it again with the same ``folder``, range and ``months`` after a stop. :func:`stored` reads the store,
    at any time. ``gather`` decides which pages answer the links, and ``on`` how they are matched.
    """
    log, cut = ArticleLog(spark, folder), spans(first_day, last_day, months)
    done = log.batches()
    if INPUTS not in done:
        done[INPUTS] = gather(spark, root, cut)
        log.publish(done[INPUTS], 0, INPUTS)
    for number, (first, _) in enumerate(cut):
        if first not in done:
            result = ingest(spark, root, done[INPUTS], number, on)
            log.publish(result.folder, result.articles.count(), first)
            done[first] = result.folder
    log.merge_small(SCHEMAS["stored_articles"])
    return [done[first] for first, _ in cut]


def stored(spark: SparkSession, folder: str) -> DataFrame:
    """All articles that the ingest into ``folder`` has stored so far."""
    return ArticleLog(spark, folder).read(SCHEMAS["stored_articles"])


def ingested_articles(spark: SparkSession, folders: list[str]) -> DataFrame:
    """The articles of the given runs, with the link that each came from."""
    return spark.read.parquet(*[f"{f}/articles" for f in folders]).select(*ARTICLE_COLUMNS)


def resume_archive_ingest(spark: SparkSession, root: str) -> DataFrame:
    """The whole archive ingested quarter by quarter; returns the progress of every site's calendar."""
    folders = resume_ingest(spark, root, run_dir(spark, "resume_ingest"), months=3)
    return spark.read.parquet(*[f"{f}/progress" for f in folders])
