"""Pages to article records, for the two site profiles.

JSON-LD profile: fields come from the first ``application/ld+json`` script. Meta-tag profile:
fields come from ``<meta>`` tags and the paragraphs after the ``MainContent`` marker.

Every page gets one ``outcome``: ``article``, ``dropped`` (filtered out, as the ingest intends)
or a reject reason (``bad_json``, ``bad_author``, ``bad_headline``, ``bad_date``) for a page the
rules cannot turn into a record. Rejects go to a side output instead of ending the run.
All of this is Spark expressions over the parsed page struct of :mod:`corpuskit.functions.html`.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.dates import meta_date, normalize_date
from ..functions.html import page_parser
from ..functions.linked_data import NO_AUTHOR, TEXT_FIELDS
from ..functions.text import clean_body, drop_newlines
from .joins import broadcast_if_small
from .partitions import spread_small_input

NO_TITLE = "No title found"
# What the fields of both profiles are read from.
ARTICLE_PARTS = frozenset({"anchors", "metas", "paragraphs", "linked_data"})
REJECT_REASONS = ("bad_json", "bad_author", "bad_headline", "bad_date")


@dataclass(frozen=True)
class SiteProfile:
    """How one kind of site publishes its archive and its articles."""

    name: str
    link_container_tag: str | None = None  # links inside the first such element ...
    link_container_class: str | None = None  # ... whose class list holds this token
    link_class: str | None = None  # or: anchors anywhere whose class list holds this token
    links_per_index: int | None = None  # cap per index page, before any fetch or filter
    sections: tuple[str, ...] = ()
    body_marker: str = "MainContent"
    paywall_class: str = "ProPill-proPillLink"
    paywall_data_type: str = "pro-button"


# The two profiles of the archive crawl: monthly archive pages with JSON-LD articles, and daily
# site maps with meta-tag articles.
JSONLD = SiteProfile("jsonld", link_container_tag="main", link_container_class="MonthPage", links_per_index=50,
                     sections=("news", "politics"))
META = SiteProfile("meta", link_class="SiteMapArticleList-link")


def with_site(pages: DataFrame, sites: DataFrame) -> DataFrame:
    """Attach ``profile`` and ``collection`` of each page's site (sites are broadcast when small)."""
    lookup = broadcast_if_small(sites.select("site_id", "profile", "collection"))
    return pages.join(lookup, "site_id")


def parse_article_pages(pages: DataFrame, first_tag: str | None = None, parts: frozenset[str] = ARTICLE_PARTS) -> DataFrame:
    """Add the parsed ``page`` struct to rows with a body; NULL bodies (failed fetches) drop first.

    Only the ``parts`` of a page are collected; the fields of all others are NULL.
    """
    parse = page_parser(first_tag=first_tag, parts=parts | ({"first_text"} if first_tag else set()))
    return spread_small_input(pages.filter(F.col("html").isNotNull())).withColumn("page", parse(F.col("html")))


# ---------------------------------------------------------------- meta-tag profile


def first_meta_content(page: Column, attr: str, value: str) -> Column:
    """``content`` of the first ``<meta>`` whose ``attr`` equals ``value``; NULL when absent."""
    match = F.get(F.filter(page["metas"], lambda m: F.try_element_at(m, F.lit(attr)) == F.lit(value)), 0)
    return F.try_element_at(match, F.lit("content"))


def body_after_marker(page: Column, marker: str = META.body_marker) -> Column:
    """Texts of the paragraphs after the first marker paragraph, marker paragraphs left out, joined by newlines."""
    ps = page["paragraphs"]

    def is_marker(p: Column) -> Column:
        return p["id"].eqNullSafe(F.lit(marker))

    k = F.array_position(F.transform(ps, is_marker), True)
    after = F.filter(ps, lambda p, idx: (idx >= k) & ~is_marker(p) & (F.length(p["text"]) > 0))
    return F.when(k > 0, F.array_join(F.transform(after, lambda p: p["text"]), "\n")).otherwise(F.lit(""))


def is_paywalled(page: Column, profile: SiteProfile = META) -> Column:
    """True when one anchor has both the paywall class token and the paywall data-type."""
    return F.coalesce(
        F.exists(
            page["anchors"],
            lambda a: F.array_contains(a["classes"], profile.paywall_class)
            & F.try_element_at(a["attrs"], F.lit("data-type")).eqNullSafe(F.lit(profile.paywall_data_type)),
        ),
        F.lit(False),
    )


# ---------------------------------------------------------------- both profiles

JSONLD_FIELDS = ["has_script", "ok", "section", "headline", "url", "date_published", "body", "author", "headline_bad"]
META_FIELDS = ["paragraphs", "paywalled", "title", "author", "date", "body", "type", "url"]


def page_fields(parsed: DataFrame) -> DataFrame:
    """Flat fields of both profiles for every parsed page, in staged projections.

    Each expensive expression (array scans, dates) is computed once into its own column and only
    referenced afterwards. Adds ``j_<field>`` (JSON-LD profile) and ``m_<field>`` (meta-tag profile)
    columns and drops ``html`` and ``page``.
    """
    keep = [c for c in parsed.columns if c not in ("html", "page")]
    page = F.col("page")
    linked = page["linked_data"]
    staged = parsed.select(
        *keep,
        F.coalesce(page["jsonld_scripts"] > 0, F.lit(False)).alias("j_has_script"),
        linked.isNotNull().alias("j_ok"),
        *[linked[name].alias(f"j_{name}") for name in (*TEXT_FIELDS, "author")],
        F.coalesce(linked["headline_bad"], F.lit(False)).alias("j_headline_bad"),
        F.size(page["paragraphs"]).alias("m_paragraphs"),
        is_paywalled(page).alias("m_paywalled"),
        F.coalesce(first_meta_content(page, "property", "og:title"), F.lit(NO_TITLE)).alias("m_title"),
        F.coalesce(first_meta_content(page, "name", "author"), F.lit(NO_AUTHOR)).alias("m_author"),
        first_meta_content(page, "itemprop", "dateCreated").alias("_date"),
        body_after_marker(page).alias("m_body"),
        F.concat(F.col("collection"), F.lit(" Business Article")).alias("m_type") if "collection" in keep
        else F.lit(None).cast("string").alias("m_type"),
        (F.col("url") if "url" in keep else F.lit(None).cast("string")).alias("m_url"),
    )
    return staged.withColumns({"m_date": meta_date(F.col("_date")), "j_date": normalize_date(F.col("j_date_published"))}).drop("_date")


def _cols(prefix: str, names: list[str]) -> dict[str, Column]:
    return {n: F.col(f"{prefix}{n}") for n in names}


def jsonld_outcome_of(fields: DataFrame, sections: tuple[str, ...] = JSONLD.sections) -> tuple[Column, Column]:
    c = _cols("j_", JSONLD_FIELDS)
    date = F.col("j_date")
    outcome = (
        F.when(c["has_script"] & ~c["ok"], F.lit("bad_json"))
        .when(~c["ok"], F.lit("dropped"))
        .when(~F.coalesce(c["section"].isin(*sections), F.lit(False)), F.lit("dropped"))
        .when(F.length(c["body"]) < 1, F.lit("dropped"))
        .when(c["author"].isNull(), F.lit("bad_author"))
        .when(c["headline_bad"], F.lit("bad_headline"))
        .when(date.isNull(), F.lit("bad_date"))
        .otherwise(F.lit("article"))
    )
    record = F.struct(
        date.alias("date"),
        F.struct(drop_newlines(c["author"]).alias("author"), drop_newlines(c["headline"]).alias("title"),
                 drop_newlines(c["section"]).alias("type"), c["url"].alias("URL")).alias("metaData"),
        clean_body(c["body"]).alias("txt"),
    )
    return outcome, record


def meta_outcome_of(fields: DataFrame) -> tuple[Column, Column]:
    c = _cols("m_", META_FIELDS)
    outcome = (
        F.when(c["paragraphs"] == 0, F.lit("dropped"))
        .when(c["paywalled"], F.lit("dropped"))
        .when(c["date"].isNull(), F.lit("bad_date"))
        .otherwise(F.lit("article"))
    )
    record = F.struct(
        c["date"].alias("date"),
        F.struct(drop_newlines(c["author"]).alias("author"), drop_newlines(c["title"]).alias("title"),
                 drop_newlines(c["type"]).alias("type"), c["url"].alias("URL")).alias("metaData"),
        clean_body(c["body"]).alias("txt"),
    )
    return outcome, record


def _fields_keep(fields: DataFrame) -> list[str]:
    return [c for c in fields.columns if not (c.startswith("j_") or c.startswith("m_"))]


def page_outcomes(parsed: DataFrame, profile_col: str = "profile") -> DataFrame:
    """Per parsed page: ``outcome`` and ``record`` by the profile named in ``profile_col``.

    Keeps every input column except ``html`` and ``page``. ``record`` is NULL unless the
    outcome is ``article``.
    """
    fields = page_fields(parsed)
    keep = _fields_keep(fields)
    jo, jr = jsonld_outcome_of(fields)
    mo, mr = meta_outcome_of(fields)
    is_jsonld = F.col(profile_col) == F.lit(JSONLD.name)
    staged = fields.select(
        *keep,
        F.when(is_jsonld, jo).when(F.col(profile_col) == F.lit(META.name), mo).alias("outcome"),
        F.when(is_jsonld, jr).otherwise(mr).alias("_record"),
    )
    return staged.select(*keep, "outcome", F.when(F.col("outcome") == "article", F.col("_record")).alias("record"))


def both_outcomes(parsed: DataFrame) -> DataFrame:
    """Per parsed page, the outcome and record under each profile (for links followed across sites)."""
    fields = page_fields(parsed)
    keep = _fields_keep(fields)
    jo, jr = jsonld_outcome_of(fields)
    mo, mr = meta_outcome_of(fields)
    staged = fields.select(*keep, jo.alias("_jo"), jr.alias("_jr"), mo.alias("_mo"), mr.alias("_mr"))
    return staged.select(
        *keep,
        F.struct(F.col("_jo").alias("outcome"), F.when(F.col("_jo") == "article", F.col("_jr")).alias("record")).alias("jsonld"),
        F.struct(F.col("_mo").alias("outcome"), F.when(F.col("_mo") == "article", F.col("_mr")).alias("record")).alias("meta"),
    )


def articles_from_outcomes(outcomes: DataFrame, key: str = "page_id") -> DataFrame:
    """Article rows ``(key, date, metaData, txt)`` of the pages whose outcome is ``article``."""
    return outcomes.filter(F.col("outcome") == "article").select(key, "record.date", "record.metaData", "record.txt")


def rejects_from_outcomes(outcomes: DataFrame, key: str = "page_id", profile_col: str = "profile") -> DataFrame:
    """Side output ``(key, profile, reason)`` of the rejected pages."""
    return outcomes.filter(F.col("outcome").isin(*REJECT_REASONS)).select(
        key, F.col(profile_col).alias("profile"), F.col("outcome").alias("reason")
    )
