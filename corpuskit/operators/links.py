"""Links of archive index pages, and their lookup in the page snapshot."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.html import page_parser
from ..session import reliable_checkpoint
from .articles import JSONLD, META
from .joins import join_lookup
from .partitions import spread_small_input


def parse_index_pages(index_pages: DataFrame, container_tag: str = JSONLD.link_container_tag,
                      container_class: str = JSONLD.link_container_class) -> DataFrame:
    """Index fetches with a body, with their anchors parsed (``page.anchors``)."""
    parse = page_parser(container_tag=container_tag, container_class=container_class, first_tag=None,
                        parts={"anchors"})
    return spread_small_input(index_pages.filter(F.col("html").isNotNull())).withColumn("page", parse(F.col("html")))


def container_hrefs(page: Column) -> Column:
    """Array of hrefs of the anchors inside the page's container, in document order."""
    inside = F.filter(page["anchors"], lambda a: a["in_container"] & a["href"].isNotNull())
    return F.transform(inside, lambda a: a["href"])


def class_hrefs(page: Column, cls: str = META.link_class) -> Column:
    """Array of hrefs of the anchors whose class list holds ``cls``, in document order."""
    hit = F.filter(page["anchors"], lambda a: F.array_contains(a["classes"], cls) & a["href"].isNotNull())
    return F.transform(hit, lambda a: a["href"])


def profile_hrefs(page: Column, profile: Column, cap: dict[str, int | None] | None = None) -> Column:
    """Hrefs by the profile named in ``profile``, optionally capped per index page."""
    cap = cap or {}

    def capped(arr: Column, name: str) -> Column:
        n = cap.get(name)
        return F.slice(arr, 1, n) if n else arr

    return (
        F.when(profile == JSONLD.name, capped(container_hrefs(page), JSONLD.name))
        .when(profile == META.name, capped(class_hrefs(page), META.name))
        .otherwise(F.array().cast("array<string>"))
    )


def explode_links(df: DataFrame, hrefs: Column, keep: list[str]) -> DataFrame:
    """One row per link: ``(*keep, pos, href)``; a page with no links yields no rows."""
    return df.select(*keep, F.posexplode(hrefs).alias("pos", "href")).withColumn("pos", F.col("pos").cast("int"))


def links_in_container(parsed_index: DataFrame) -> DataFrame:
    return explode_links(parsed_index, container_hrefs(F.col("page")), ["index_id"])


def links_by_class(parsed_index: DataFrame, cls: str = META.link_class) -> DataFrame:
    return explode_links(parsed_index, class_hrefs(F.col("page"), cls), ["index_id"])


def first_n_links(links: DataFrame, n: int = 50) -> DataFrame:
    """The first ``n`` links of each index page: a filter on position, no shuffle."""
    return links.filter(F.col("pos") < n)


def join_links_to_pages(links: DataFrame, latest_pages: DataFrame, columns: list[str]) -> DataFrame:
    """Each link with its page's ``columns`` (NULL when the href has no page), matched byte for byte.

    Only pages that some link names are looked up. The links of a popular page are spread over several tasks.
    """
    links, pages = reliable_checkpoint(links), latest_pages.select(F.col("url").alias("_url"), *columns)
    wanted = reliable_checkpoint(pages.join(links.select("href").distinct(), F.col("_url") == F.col("href"), "left_semi"))
    return join_lookup(links, wanted, "href", "_url", "left").drop("_url")
