"""Live crawl jobs: fetch pages from the sites themselves, then ingest what came back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import links as L
from ..operators.article_log import ArticleLog
from ..operators.articles import with_site
from ..session import run_dir
from ..sources import calendar as C
from ..sources.fetch import Transport
from ..sources.tables import SCHEMAS, read_table
from .fetch_queue import fetch_queued
from .ingest import LINK_CAPS, IngestResult, ingest_frames
from .pages import FULL_SPAN
from .resume import ingested_articles, spans


def fetch_pages(spark: SparkSession, root: str, transport: Transport | None = None) -> DataFrame:
    """Fetch every index and article URL of the snapshot again, written to a page table and read back."""
    urls = read_table(spark, root, "index_pages").select("url").unionByName(
        read_table(spark, root, "article_pages").select("url")
    )
    return fetch_queued(urls, run_dir(spark, "fetch_pages"), transport)


def _snapshot(fetched: DataFrame, id_col: str) -> DataFrame:
    return fetched.select(F.abs(F.xxhash64("url", "fetched_at")).alias(id_col), "url", "fetched_at", "status",
                          "attempts", "error", "html")


def crawl_span(spark: SparkSession, sites: DataFrame, folder: str, first_day: str, last_day: str,
               transport: Transport | None = None) -> IngestResult:
    """Fetch the span's index pages and the pages that they link to, and extract the articles.

    Fetched pages stay in the queues under ``folder``; after a stop, the next call goes on from there.
    """
    calendar = C.site_calendar(sites, first_day, last_day)
    index_fetch = fetch_queued(calendar.select("url"), f"{folder}/index_queue", transport)
    index_pages = _snapshot(index_fetch, "index_id").join(calendar.select("url", "site_id", "period"), "url")

    parsed = with_site(L.parse_index_pages(index_pages), sites)
    hrefs = L.explode_links(parsed, L.profile_hrefs(F.col("page"), F.col("profile"), LINK_CAPS), ["site_id"])
    links = hrefs.groupBy(F.col("href").alias("url")).agg(F.min("site_id").alias("site_id"))
    article_fetch = fetch_queued(links.select("url"), f"{folder}/article_queue", transport)
    article_pages = _snapshot(article_fetch, "page_id").join(links, "url")
    return ingest_frames(spark, sites, index_pages, article_pages, calendar, name="crawl_span")


def crawl(spark: SparkSession, root: str, folder: str, first_day: str = FULL_SPAN[0], last_day: str = FULL_SPAN[1],
          months: int = 1, transport: Transport | None = None) -> list[str]:
    """Crawl the range span by span into the article store in ``folder``; returns every span's run folder, in order.

    Each span's articles are stored before the next span is fetched. Call it again with the same ``folder``,
    range and ``months`` after a stop. :func:`corpuskit.plans.resume.stored` reads the store, at any time.
    """
    sites, log = read_table(spark, root, "sites"), ArticleLog(spark, folder)
    done, cut = log.batches(), spans(first_day, last_day, months)
    for first, last in cut:
        if first not in done:
            result = crawl_span(spark, sites, f"{folder}/{first}", first, last, transport)
            log.publish(result.folder, result.articles.count(), first)
            done[first] = result.folder
    log.merge_small(SCHEMAS["stored_articles"])
    return [done[first] for first, _ in cut]


def crawl_live_archive(spark: SparkSession, root: str, first_day: str = FULL_SPAN[0], last_day: str = FULL_SPAN[1],
                       transport: Transport | None = None, months: int = 6) -> DataFrame:
    """Every site's archive fetched from the sites, extracted and stored; returns the articles with their links."""
    folder = run_dir(spark, "crawl_live_archive")
    return ingested_articles(spark, crawl(spark, root, folder, first_day, last_day, months, transport))
