"""Jobs that turn fetched article pages into fields, filtered page sets and article records.

Each job parses only pages with a body and only pages of sites with the matching profile.
Copies of a fetch (the same ``page_id``) are parsed where they stand and collapsed afterwards,
so the raw HTML is never shuffled; only the small extracted rows are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import articles as A
from ..session import run_dir, small_batches
from ..sources.tables import read_table


def profile_pages(spark: SparkSession, root: str, profile: str | None, *parts: str) -> DataFrame:
    """Fetches with a body, with their site's profile and collection, parsed (only ``parts``, if given)."""
    pages = A.with_site(read_table(spark, root, "article_pages").filter(F.col("html").isNotNull()),
                        read_table(spark, root, "sites"))
    if profile:
        pages = pages.filter(F.col("profile") == profile)
    return A.parse_article_pages(pages, parts=frozenset(parts) or A.ARTICLE_PARTS)


def _distinct(df: DataFrame) -> DataFrame:
    return df.dropDuplicates(["page_id"])


def _fields(spark: SparkSession, root: str, profile: str | None, *parts: str) -> DataFrame:
    """The fields of every page; with ``parts``, only those that are read from them are filled."""
    if profile:
        return A.page_fields(profile_pages(spark, root, profile, *parts))
    pages = read_table(spark, root, "article_pages")
    return A.page_fields(A.parse_article_pages(pages, parts=frozenset(parts) or A.ARTICLE_PARTS))


def jsonld_fields(spark: SparkSession, root: str) -> DataFrame:
    """Top-level fields of the first JSON-LD script of every page with a body."""
    f = _fields(spark, root, None, "linked_data")
    return _distinct(f.select("page_id", F.col("j_ok").alias("ok"), F.col("j_section").alias("section"),
                              F.col("j_headline").alias("headline"), F.col("j_url").alias("url"),
                              F.col("j_date_published").alias("date_published"), F.col("j_body").alias("body")))


def jsonld_author(spark: SparkSession, root: str) -> DataFrame:
    """First JSON-LD author of every page with readable JSON-LD (NULL marks a reject)."""
    f = _fields(spark, root, None, "linked_data").filter("j_ok")
    return _distinct(f.select("page_id", F.col("j_author").alias("author")))


def normalize_date(spark: SparkSession, root: str) -> DataFrame:
    """Publication date ``YYYY/MM/DD`` of every page with readable JSON-LD."""
    f = _fields(spark, root, None, "linked_data").filter("j_ok")
    return _distinct(f.select("page_id", F.col("j_date").alias("date")))


def _meta(spark: SparkSession, root: str, field: str, alias: str, part: str = "metas") -> DataFrame:
    f = _fields(spark, root, A.META.name, part)
    return _distinct(f.select("page_id", F.col(f"m_{field}").alias(alias)))


def meta_title(spark: SparkSession, root: str) -> DataFrame:
    """og:title of every meta-tag page, or the sentinel."""
    return _meta(spark, root, "title", "title")


def meta_author(spark: SparkSession, root: str) -> DataFrame:
    """Author meta tag of every meta-tag page, unstripped, or the sentinel."""
    return _meta(spark, root, "author", "author")


def meta_date(spark: SparkSession, root: str) -> DataFrame:
    """Creation date of every meta-tag page, a sentinel, or NULL for a reject."""
    return _meta(spark, root, "date", "date")


def body_after_marker(spark: SparkSession, root: str) -> DataFrame:
    """Paragraph text after the first marker paragraph of every meta-tag page."""
    return _meta(spark, root, "body", "body", "paragraphs")


def filter_has_paragraphs(spark: SparkSession, root: str) -> DataFrame:
    """Meta-tag pages with at least one paragraph, and how many."""
    f = _fields(spark, root, A.META.name, "paragraphs")
    kept = f.select("page_id", F.col("m_paragraphs").cast("int").alias("paragraphs")).filter(F.col("paragraphs") > 0)
    return _distinct(kept)


def filter_paywalled(spark: SparkSession, root: str) -> DataFrame:
    """Meta-tag pages without the subscriber-only anchor."""
    f = _fields(spark, root, A.META.name, "anchors")
    return _distinct(f.filter(~F.col("m_paywalled")).select("page_id"))


def _sections(spark: SparkSession, root: str, sections: tuple[str, ...]) -> DataFrame:
    f = _fields(spark, root, A.JSONLD.name, "linked_data")
    return f.filter(F.col("j_ok") & F.col("j_section").isin(*sections)).select(
        "page_id", F.col("j_section").alias("section"), F.col("j_body").alias("body")
    )


def filter_sections(spark: SparkSession, root: str, sections: tuple[str, ...] = A.JSONLD.sections) -> DataFrame:
    """JSON-LD pages whose section is exactly one of ``sections``."""
    return _distinct(_sections(spark, root, sections).select("page_id", "section"))


def filter_nonempty_body(spark: SparkSession, root: str) -> DataFrame:
    """Pages kept by the section filter whose body is non-empty before any trim."""
    kept = _sections(spark, root, A.JSONLD.sections).select("page_id", F.length("body").cast("int").alias("body_chars"))
    return _distinct(kept.filter(F.col("body_chars") >= 1))


def page_outcomes(spark: SparkSession, root: str, profile: str | None = None) -> DataFrame:
    """Outcome and record of every distinct fetch with a body, by its site's profile."""
    return _distinct(A.page_outcomes(profile_pages(spark, root, profile)))


def _articles_job(spark: SparkSession, root: str, profile: str) -> DataFrame:
    out = run_dir(spark, f"articles_{profile}")
    with small_batches(spark):
        page_outcomes(spark, root, profile).write.parquet(f"{out}/outcomes")
    outcomes = spark.read.parquet(f"{out}/outcomes")
    A.rejects_from_outcomes(outcomes).write.parquet(f"{out}/rejects")
    return A.articles_from_outcomes(outcomes)


def articles_jsonld(spark: SparkSession, root: str) -> DataFrame:
    """Article records of JSON-LD pages; rejected pages go to a side table."""
    return _articles_job(spark, root, A.JSONLD.name)


def articles_meta(spark: SparkSession, root: str) -> DataFrame:
    """Article records of meta-tag pages; rejected pages go to a side table."""
    return _articles_job(spark, root, A.META.name)


def reject_articles(spark: SparkSession, root: str) -> DataFrame:
    """Pages of either profile that cannot be turned into records, with one reason each."""
    return A.rejects_from_outcomes(page_outcomes(spark, root))
