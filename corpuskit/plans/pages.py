"""Jobs over the crawl snapshot: calendars, index links, page lookups and fetch bookkeeping."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.html import page_parser
from ..operators import articles as A
from ..operators import links as L
from ..operators import pages as P
from ..operators.addresses import first_copies
from ..session import run_dir
from ..sources import calendar as C
from ..sources.tables import SCHEMAS, read_table

FULL_SPAN = ("2023-07-01", "2024-12-31")


def archive_months(spark: SparkSession, root: str, first_month: str = "2024-01", last_month: str = "2024-12") -> DataFrame:
    """One archive index URL per JSON-LD site and month."""
    return C.archive_months(read_table(spark, root, "sites"), first_month, last_month)


def archive_days(spark: SparkSession, root: str, first_day: str = "2023-12-10", last_day: str = "2023-12-10") -> DataFrame:
    """One site-map index URL per meta-tag site and day."""
    return C.archive_days(read_table(spark, root, "sites"), first_day, last_day)


def calendar_gaps(spark: SparkSession, root: str, first_day: str = FULL_SPAN[0], last_day: str = FULL_SPAN[1]) -> DataFrame:
    """Calendar periods whose index page never returned a body."""
    calendar = C.site_calendar(read_table(spark, root, "sites"), first_day, last_day)
    index = read_table(spark, root, "index_pages").select("url", "html")
    return P.calendar_gaps(calendar, index)


def latest_page_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """One current page per URL: its latest fetch with a body."""
    return P.latest_page_snapshot(read_table(spark, root, "article_pages"))


def refetch_failed(spark: SparkSession, root: str) -> DataFrame:
    """URLs whose every fetch failed, with their last error."""
    return P.refetch_failed(read_table(spark, root, "article_pages"))


def fetch_status_summary(spark: SparkSession, root: str) -> DataFrame:
    """Fetch outcomes per site and HTTP status."""
    return P.fetch_status_summary(read_table(spark, root, "article_pages"))


def snapshot_pages(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the distinct fetches as a page table partitioned by ``site_id`` and read it back."""
    out = out or f"{run_dir(spark, 'snapshot_pages')}/pages"
    pages = first_copies(read_table(spark, root, "article_pages"), "page_id")
    pages.write.partitionBy("site_id").parquet(out)
    cols = [f.name for f in SCHEMAS["article_pages"].fields]
    return spark.read.schema(SCHEMAS["article_pages"]).parquet(out).select(*cols)


def parse_pages(spark: SparkSession, root: str) -> DataFrame:
    """Every index fetch and every distinct article fetch with a body, as its parsed elements."""
    parse = page_parser(first_tag="title")
    index = read_table(spark, root, "index_pages").filter(F.col("html").isNotNull()).select(
        F.lit("index").alias("kind"), F.col("index_id").alias("id"), "site_id", "url", "html"
    )
    pages = first_copies(read_table(spark, root, "article_pages").filter(F.col("html").isNotNull()), "page_id").select(
        F.lit("article").alias("kind"), F.col("page_id").alias("id"), "site_id", "url", "html"
    )
    parsed = index.unionByName(pages).select("kind", "id", "site_id", "url", parse(F.col("html")).alias("page"))
    return parsed.select("kind", "id", "site_id", "url", "page.*")


def _parsed_index(spark: SparkSession, root: str) -> DataFrame:
    return L.parse_index_pages(read_table(spark, root, "index_pages"))


def links_in_container(spark: SparkSession, root: str) -> DataFrame:
    """Links inside the first MonthPage container of every index fetch."""
    return L.links_in_container(_parsed_index(spark, root))


def links_by_class(spark: SparkSession, root: str) -> DataFrame:
    """Site-map article links anywhere on every index fetch."""
    return L.links_by_class(_parsed_index(spark, root))


def first_n_links(spark: SparkSession, root: str, n: int = 50) -> DataFrame:
    """The first ``n`` container links of every index fetch."""
    parsed = _parsed_index(spark, root)
    return L.explode_links(parsed, F.slice(L.container_hrefs(F.col("page")), 1, n), ["index_id"])


def first_element_text(spark: SparkSession, root: str, tag: str = "title") -> DataFrame:
    """Text of the first ``tag`` element of every distinct article fetch, or ''."""
    parse = page_parser(first_tag=tag, parts={"first_text"})
    pages = first_copies(read_table(spark, root, "article_pages").filter(F.col("html").isNotNull()), "page_id")
    return pages.select("page_id", F.coalesce(parse(F.col("html"))["first_text"], F.lit("")).alias("text"))


def profile_links(spark: SparkSession, root: str, cap: dict[str, int | None] | None = None) -> DataFrame:
    """Links of every index fetch with a body by its site's profile: ``(index_id, site_id, fetched_at, pos, href)``."""
    sites = read_table(spark, root, "sites")
    parsed = A.with_site(_parsed_index(spark, root), sites)
    return L.explode_links(parsed, L.profile_hrefs(F.col("page"), F.col("profile"), cap),
                           ["index_id", "site_id", "fetched_at"])


def join_links_to_pages(spark: SparkSession, root: str) -> DataFrame:
    """Every profile link with the latest page snapshot of its href (NULL when none)."""
    links = profile_links(spark, root)
    latest = P.latest_with_body(read_table(spark, root, "article_pages"), ["page_id", "status"])
    return L.join_links_to_pages(links, latest, ["page_id", "status"]).select(
        "index_id", "pos", "href", "page_id", "status"
    )


def crawl_frontier(spark: SparkSession, root: str) -> DataFrame:
    """Links that were never fetched at all, per site and href."""
    links = profile_links(spark, root)
    return P.crawl_frontier(links, read_table(spark, root, "article_pages"))


def stale_calendar_periods(spark: SparkSession, root: str, first_day: str = FULL_SPAN[0], last_day: str = FULL_SPAN[1],
                           as_of: dt.datetime | None = None, age: dt.timedelta = dt.timedelta(days=180)) -> DataFrame:
    """Calendar periods whose latest index page is older than ``age``: the refetch schedule."""
    calendar = C.site_calendar(read_table(spark, root, "sites"), first_day, last_day)
    index = read_table(spark, root, "index_pages").select("url", "fetched_at", "html")
    return P.stale_calendar_periods(calendar, index, as_of, age)


def plan_next_crawl(spark: SparkSession, root: str, first_day: str = FULL_SPAN[0], last_day: str = FULL_SPAN[1],
                    as_of: dt.datetime | None = None, age: dt.timedelta = dt.timedelta(days=180)) -> DataFrame:
    """Every URL that the next crawl should fetch, once, with the reason; written as a table and read back."""
    pages = read_table(spark, root, "article_pages")
    links = P.absolute_links(profile_links(spark, root), read_table(spark, root, "sites"))
    work = P.crawl_work_list([
        ("gap", calendar_gaps(spark, root, first_day, last_day)),
        ("stale", stale_calendar_periods(spark, root, first_day, last_day, as_of, age)),
        ("new", links.join(pages.select("url").distinct(), "url", "left_anti")),
        ("failed", P.refetch_failed(pages)),
    ])
    out = f"{run_dir(spark, 'next_crawl')}/work_list"
    work.write.parquet(out)
    return spark.read.parquet(out)


def index_link_growth(spark: SparkSession, root: str) -> DataFrame:
    """Per refetch of an index URL: links, and links added and removed since the previous fetch.

    Links are taken by each site's profile, uncapped, so a cap does not hide growth.
    """
    index_pages = read_table(spark, root, "index_pages")
    fetches = index_pages.filter(F.col("html").isNotNull()).select("index_id", "site_id", "url", "fetched_at")
    sites = read_table(spark, root, "sites")
    parsed = A.with_site(L.parse_index_pages(index_pages), sites)
    links = L.explode_links(parsed, L.profile_hrefs(F.col("page"), F.col("profile")), ["index_id"])
    return P.index_link_growth(fetches, links)


LATEST_PAGE_SNAPSHOT_SQL = """
WITH d AS (SELECT DISTINCT ON (page_id) * FROM article_pages),
     ranked AS (SELECT *, row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, page_id DESC) AS rn
                FROM d WHERE html IS NOT NULL),
     n AS (SELECT url, count(*) AS fetches FROM d GROUP BY url)
SELECT r.url, r.page_id, r.site_id, r.fetched_at, r.status, r.html, CAST(n.fetches AS BIGINT) AS fetches
FROM ranked r JOIN n USING (url) WHERE rn = 1
"""

REFETCH_FAILED_SQL = """
WITH d AS (SELECT DISTINCT ON (page_id) * FROM article_pages)
SELECT url, arg_max(site_id, (fetched_at, page_id)) AS site_id, CAST(count(*) AS BIGINT) AS fetches,
       max(fetched_at) AS last_fetched, arg_max(error, (fetched_at, page_id)) AS last_error
FROM d GROUP BY url HAVING count(html) = 0
"""

FETCH_STATUS_SUMMARY_SQL = """
WITH d AS (SELECT DISTINCT ON (page_id) * FROM article_pages)
SELECT site_id, status, CAST(count(*) AS BIGINT) AS fetches, CAST(count(*) FILTER (WHERE attempts > 1) AS BIGINT) AS retried,
       CAST(count(DISTINCT url) AS BIGINT) AS urls
FROM d GROUP BY site_id, status
"""

SNAPSHOT_PAGES_SQL = """
SELECT DISTINCT ON (page_id) page_id, site_id, url, fetched_at, status, attempts, error, html FROM article_pages
"""

_MONTHS = "['january','february','march','april','may','june','july','august','september','october','november','december']"
_MONTHS_CAP = "['January','February','March','April','May','June','July','August','September','October','November','December']"


def _months_sql(first: str, last: str) -> str:
    return f"""
SELECT s.site_id, CAST(p.period AS DATE) AS period,
       replace(replace(s.archive_template, '{{y}}', CAST(year(p.period) AS VARCHAR)), '{{month}}',
               {_MONTHS}[month(p.period)]) AS url
FROM sites s, (SELECT unnest(generate_series(DATE '{first}', DATE '{last}', INTERVAL 1 MONTH)) AS period) p
WHERE s.profile = 'jsonld'
"""


def _days_sql(first: str, last: str) -> str:
    return f"""
SELECT s.site_id, CAST(p.period AS DATE) AS period,
       replace(replace(replace(s.archive_template, '{{y}}', CAST(year(p.period) AS VARCHAR)), '{{Month}}',
               {_MONTHS_CAP}[month(p.period)]), '{{d}}', CAST(day(p.period) AS VARCHAR)) AS url
FROM sites s, (SELECT unnest(generate_series(DATE '{first}', DATE '{last}', INTERVAL 1 DAY)) AS period) p
WHERE s.profile = 'meta'
"""


ARCHIVE_MONTHS_SQL = _months_sql("2024-01-01", "2024-12-01")
ARCHIVE_DAYS_SQL = _days_sql("2023-12-10", "2023-12-10")

CALENDAR_GAPS_SQL = f"""
WITH cal AS ({_months_sql("2023-07-01", "2024-12-01")} UNION ALL {_days_sql("2023-07-01", "2024-12-31")}),
     st AS (SELECT url, count(*) AS fetches, count(html) AS bodies FROM index_pages GROUP BY url)
SELECT c.site_id, c.period, c.url, CAST(coalesce(st.fetches, 0) AS BIGINT) AS fetches
FROM cal c LEFT JOIN st USING (url)
WHERE coalesce(st.bodies, 0) = 0
"""

STALE_CALENDAR_PERIODS_SQL = f"""
WITH cal AS ({_months_sql("2023-07-01", "2024-12-01")} UNION ALL {_days_sql("2023-07-01", "2024-12-31")}),
     last AS (SELECT url, max(fetched_at) AS last_fetched FROM index_pages WHERE html IS NOT NULL GROUP BY url)
SELECT site_id, period, url, last_fetched FROM cal JOIN last USING (url)
WHERE last_fetched < (SELECT max(fetched_at) FROM index_pages) - INTERVAL 4320 HOUR
"""
