"""The article store that regular crawls would have left, rebuilt from recorded pages.

Each calendar period is crawled when its index page was first fetched. Every request is answered from the
snapshot with the page as it stood then: its latest fetch up to that moment or, if there was none yet, the
first one after it. Work is stored period by period, so a stopped run requests nothing again that is stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.addresses import FILE, ROW, keep_rows, with_address
from ..operators.joins import broadcast_if_small, join_lookup
from ..session import reliable_checkpoint, run_dir, small_batches
from ..sources import calendar as C
from ..sources.tables import read_table
from .ingest import calendar_links
from .pages import FULL_SPAN
from .resume import LINKS, ingested_articles, resume_ingest, span_number


def first_fetches(index_pages: DataFrame) -> DataFrame:
    """Each index URL's earliest fetch with a body (ties: smaller ``index_id``)."""
    rows = with_address(index_pages.where(F.col("html").isNotNull()))
    first = rows.select("url", F.struct("fetched_at", "index_id", FILE, ROW).alias("o")).groupBy("url").agg(F.min("o").alias("o"))
    return keep_rows(rows, first.select(f"o.{FILE}", f"o.{ROW}"))


def answers(requests: DataFrame, fetches: DataFrame) -> DataFrame:
    """The fetch that answers each distinct request: ``(href, asked_at)`` with its ``found`` page id and address.

    ``fetches`` are narrow rows of the snapshot. The best fetch is a maximum that tasks compute in part, so a
    page fetched very often isn't sorted. Requests without any fetch of their URL have no row.
    """
    met = fetches.join(broadcast_if_small(requests), F.col("url") == F.col("href"))
    time = F.unix_micros("fetched_at")
    known = F.col("fetched_at") <= F.col("asked_at")
    order = F.struct(known.alias("known"), F.when(known, time).otherwise(-time).alias("near"), "page_id", FILE, ROW)
    best = met.select("href", "asked_at", order.alias("o")).groupBy("href", "asked_at").agg(F.max("o").alias("o"))
    return best.select("href", "asked_at", F.col("o.page_id").alias("found"), f"o.{FILE}", f"o.{ROW}")


def gather_replay(spark: SparkSession, root: str, cut: list[tuple[str, str]]) -> str:
    """Write calendar, links with the page that answers each, and those pages, partitioned by span."""
    sites, out = read_table(spark, root, "sites"), run_dir(spark, "replay_inputs")
    calendar = C.site_calendar(sites, cut[0][0], cut[-1][1])
    index = first_fetches(read_table(spark, root, "index_pages"))
    asked = reliable_checkpoint(index.select(F.col("url").alias("_url"), F.col("fetched_at").alias("asked_at"), "index_id"))
    periods = calendar.join(asked, F.col("url") == F.col("_url"), "left").select(
        "site_id", "period", "url", "index_id", span_number(F.col("period"), cut).alias("span"), "asked_at")
    periods = reliable_checkpoint(periods)
    periods.drop("asked_at").write.partitionBy("span").parquet(f"{out}/calendar")
    own = broadcast_if_small(periods.select("site_id", F.col("url").alias("index_url"), "span", "asked_at"))
    with small_batches(spark):
        links = reliable_checkpoint(calendar_links(calendar, index, sites).join(own, ["site_id", "index_url"]))

    pages = with_address(read_table(spark, root, "article_pages").where(F.col("html").isNotNull()))
    requests = reliable_checkpoint(links.select("href", "asked_at").distinct())
    found = reliable_checkpoint(answers(requests, pages.select("url", "fetched_at", "page_id", FILE, ROW)))
    links.join(found.drop(FILE, ROW), ["href", "asked_at"], "left").drop("asked_at").write.partitionBy("span").parquet(f"{out}/links")
    wanted = spark.read.schema(LINKS).parquet(f"{out}/links").where("found IS NOT NULL").select("found", "span").distinct()
    join_lookup(keep_rows(pages, found), wanted, "page_id", "found").drop("found").write.partitionBy("span").parquet(f"{out}/pages")
    return out


def replay(spark: SparkSession, root: str, folder: str, first_day: str = FULL_SPAN[0], last_day: str = FULL_SPAN[1],
           months: int = 1) -> DataFrame:
    """Crawl the range into the store in ``folder`` and return its articles; call it again after a stop."""
    return ingested_articles(spark, resume_ingest(spark, root, folder, first_day, last_day, months, gather_replay, ("found", "page_id")))


def replay_crawl(spark: SparkSession, root: str) -> DataFrame:
    """Every archive crawled month by month from recorded pages."""
    return replay(spark, root, run_dir(spark, "replay_crawl"))
