"""Jobs over the article store: deduplication, duplicates, coverage, counts, trims and upserts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..functions.text import PY_SPACE_CLASS
from ..operators import store as S
from ..operators.search import build_word_index, search
from ..operators.topics import topic_mix
from ..session import run_dir
from ..sources.tables import read_table
from .ingest import ingest_all


def _store(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "stored_articles")


def dedupe_stored_articles(spark: SparkSession, root: str) -> DataFrame:
    """One record per article URL: the latest inserted version."""
    return S.dedupe_stored_articles(_store(spark, root))


def duplicate_stored_articles(spark: SparkSession, root: str) -> DataFrame:
    """Article URLs stored more than once."""
    return S.duplicate_stored_articles(_store(spark, root))


def field_coverage_report(spark: SparkSession, root: str) -> DataFrame:
    """Sentinel and empty-text counts per collection."""
    return S.field_coverage_report(_store(spark, root))


def articles_per_day(spark: SparkSession, root: str) -> DataFrame:
    """Distinct articles per collection and publication date."""
    return S.articles_per_day(_store(spark, root))


def author_article_counts(spark: SparkSession, root: str) -> DataFrame:
    """Distinct articles per collection and author."""
    return S.author_article_counts(_store(spark, root))


def author_name_variants(spark: SparkSession, root: str) -> DataFrame:
    """Author spellings per collection that differ only by surrounding white space or case."""
    return S.author_name_variants(_store(spark, root))


def page_language_mix(spark: SparkSession, root: str) -> DataFrame:
    """Per collection, the share of stored records whose text is mostly non-ASCII words."""
    return S.language_mix(_store(spark, root))


def article_length_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per collection, how long stored texts are: counts, empties, mean and percentiles."""
    return S.text_length_stats(_store(spark, root))


def trim_script_prefix(spark: SparkSession, root: str) -> DataFrame:
    """Stored texts cut to start at their last code residue."""
    return S.trimmed_texts(_store(spark, root), trailer=False)


def trim_trailer(spark: SparkSession, root: str) -> DataFrame:
    """Stored texts after both trims."""
    return S.trimmed_texts(_store(spark, root), trailer=True)


def article_revision_changes(spark: SparkSession, root: str) -> DataFrame:
    """What changed between consecutive stored versions of each article."""
    return S.article_revision_changes(_store(spark, root))


def search_articles(spark: SparkSession, root: str, query: str = "new café Zürich", k: int = 10) -> DataFrame:
    """Index the latest version of every stored article, then rank the ``k`` best matches of ``query``."""
    index = run_dir(spark, "word_index")
    build_word_index(S.dedupe_stored_articles(_store(spark, root)), index)
    return search(spark, index, query, k)


def article_topics(spark: SparkSession, root: str, topics: int = 10) -> DataFrame:
    """The topics of the latest version of every stored article: its mix, main topic and that topic's words."""
    articles = S.dedupe_stored_articles(_store(spark, root)).select("url", "title", "txt")
    return topic_mix(articles, topics=topics).select("url", "title", "topic", "top_words", "mix")


def upsert_articles(spark: SparkSession, root: str) -> DataFrame:
    """Merge a fresh ingest of every site into the deduplicated store; write and read it back."""
    new = ingest_all(spark, root).articles
    merged = S.upsert_articles(S.dedupe_stored_articles(_store(spark, root)), new)
    out = f"{run_dir(spark, 'upsert_articles')}/store"
    merged.write.parquet(out)
    return spark.read.parquet(out)


DEDUPE_STORED_ARTICLES_SQL = """
SELECT url, record_id, collection, date, author, title, type, txt, inserted_at FROM (
  SELECT metaData.URL AS url, record_id, collection, date, metaData.author AS author, metaData.title AS title,
         metaData.type AS type, txt, inserted_at,
         row_number() OVER (PARTITION BY metaData.URL ORDER BY inserted_at DESC, record_id DESC) AS rn
  FROM stored_articles) WHERE rn = 1
"""

DUPLICATE_STORED_ARTICLES_SQL = """
SELECT metaData.URL AS url, CAST(count(*) AS BIGINT) AS records,
       CAST(count(DISTINCT (collection, date, metaData, txt)) AS BIGINT) AS versions,
       min(inserted_at) AS first_inserted, max(inserted_at) AS last_inserted
FROM stored_articles GROUP BY metaData.URL HAVING count(*) > 1
"""

FIELD_COVERAGE_REPORT_SQL = """
SELECT collection, CAST(count(*) AS BIGINT) AS records,
       CAST(count(*) FILTER (WHERE metaData.author = 'No author found') AS BIGINT) AS no_author,
       CAST(count(*) FILTER (WHERE metaData.title = 'No title found') AS BIGINT) AS no_title,
       CAST(count(*) FILTER (WHERE date = 'No date found') AS BIGINT) AS no_date,
       CAST(count(*) FILTER (WHERE txt = '') AS BIGINT) AS empty_txt
FROM stored_articles GROUP BY collection
"""

ARTICLES_PER_DAY_SQL = """
SELECT collection, date, CAST(count(DISTINCT metaData.URL) AS BIGINT) AS articles
FROM stored_articles GROUP BY collection, date
"""

AUTHOR_ARTICLE_COUNTS_SQL = """
SELECT collection, metaData.author AS author, CAST(count(DISTINCT metaData.URL) AS BIGINT) AS articles
FROM stored_articles WHERE metaData.author <> 'No author found' GROUP BY collection, metaData.author
"""

AUTHOR_NAME_VARIANTS_SQL = f"""
WITH forms AS (
  SELECT collection, metaData.author AS author,
         lower(regexp_replace(metaData.author, '^{PY_SPACE_CLASS}+|{PY_SPACE_CLASS}+$', '', 'g')) AS author_key,
         CAST(count(DISTINCT metaData.URL) AS BIGINT) AS articles
  FROM stored_articles WHERE metaData.author <> 'No author found' GROUP BY collection, metaData.author)
SELECT f.collection, f.author_key, f.author, f.articles, v.variants
FROM forms f JOIN (SELECT collection, author_key, CAST(count(*) AS BIGINT) AS variants
                   FROM forms GROUP BY collection, author_key HAVING count(*) > 1) v
  ON f.collection = v.collection AND f.author_key = v.author_key
"""

PAGE_LANGUAGE_MIX_SQL = r"""
SELECT collection, CAST(count(*) AS BIGINT) AS records,
       CAST(count(*) FILTER (WHERE 2 * na > n) AS BIGINT) AS mostly_non_ascii,
       count(*) FILTER (WHERE 2 * na > n) / count(*) AS share_mostly_non_ascii,
       CAST(sum(n) AS BIGINT) AS words, CAST(sum(na) AS BIGINT) AS non_ascii_words
FROM (SELECT collection, len(w) AS n, len(list_filter(w, lambda x: regexp_matches(x, '[^\x00-\x7F]'))) AS na
      FROM (SELECT collection, regexp_extract_all(coalesce(txt, ''), '[\p{L}\p{N}_]+') AS w FROM stored_articles))
GROUP BY collection
"""

_PREFIX_CUT = """CASE WHEN strpos(txt, '});') > 0
  THEN '});' || split_part(txt, '});', len(string_split(txt, '});'))) ELSE txt END"""

TRIM_SCRIPT_PREFIX_SQL = f"SELECT record_id, {_PREFIX_CUT} AS txt FROM stored_articles"

TRIM_TRAILER_SQL = f"""
SELECT record_id,
       CASE WHEN strpos(t, 'Editors'' Recommendations') > 0
                 AND length(t) - length(split_part(t, 'Editors'' Recommendations', len(string_split(t, 'Editors'' Recommendations')))) - 24 > 0
            THEN left(t, CAST(length(t) - length(split_part(t, 'Editors'' Recommendations', len(string_split(t, 'Editors'' Recommendations')))) - 24 AS BIGINT))
            ELSE t END AS txt
FROM (SELECT record_id, {_PREFIX_CUT} AS t FROM stored_articles)
"""

ARTICLE_REVISION_CHANGES_SQL = """
WITH v AS (
  SELECT record_id, metaData.URL AS url, collection, date, metaData, txt,
         lag(record_id) OVER w AS p_id, lag(collection) OVER w AS p_collection, lag(date) OVER w AS p_date,
         lag(metaData) OVER w AS p_meta, lag(txt) OVER w AS p_txt
  FROM stored_articles WHERE metaData.URL <> ''
  WINDOW w AS (PARTITION BY metaData.URL ORDER BY inserted_at, record_id))
SELECT record_id, url, p_id AS previous_record_id,
       metaData.title IS DISTINCT FROM p_meta.title AS title_changed,
       metaData.author IS DISTINCT FROM p_meta.author AS author_changed,
       date IS DISTINCT FROM p_date AS date_changed, txt IS DISTINCT FROM p_txt AS txt_changed,
       length(p_txt) AS old_length, length(txt) AS new_length
FROM v WHERE p_id IS NOT NULL AND (collection IS DISTINCT FROM p_collection OR date IS DISTINCT FROM p_date
  OR metaData IS DISTINCT FROM p_meta OR txt IS DISTINCT FROM p_txt)
"""

SEARCH_ARTICLES_SQL = rf"""
WITH a AS (
  SELECT url, title, list_transform(list_concat(
           regexp_extract_all(CASE WHEN title = 'No title found' THEN '' ELSE coalesce(title, '') END, '[\p{{L}}\p{{N}}_]+'),
           regexp_extract_all(coalesce(txt, ''), '[\p{{L}}\p{{N}}_]+')), lambda w: lower(w)) AS words
  FROM ({DEDUPE_STORED_ARTICLES_SQL})),
 t AS (SELECT count(*) AS n, avg(len(words)) AS m FROM a),
 h AS (SELECT url, title, len(words) AS l, q, len(list_filter(words, lambda w: w = q)) AS f
       FROM a, (SELECT unnest(['new', 'café', 'zürich']) AS q)),
 d AS (SELECT q, count(*) AS n FROM h WHERE f > 0 GROUP BY q),
 s AS (SELECT url, any_value(title) AS title,
              round(sum(ln(1 + (t.n - d.n + 0.5) / (d.n + 0.5)) * 2.2 * f / (f + 1.2 * (0.25 + 0.75 * l / t.m))), 6) AS score
       FROM h JOIN d USING (q), t WHERE f > 0 GROUP BY url)
SELECT CAST(row_number() OVER (ORDER BY score DESC, url) AS BIGINT) AS rank, url, title, score
FROM s ORDER BY rank LIMIT 10
"""
