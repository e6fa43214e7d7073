"""Every job that has reference SQL returns the same rows as DuckDB over the same tables."""

import os

import pytest

from corpuskit.plans import matrix, pages, store, words
from corpuskit.streaming import jobs as streams

from .compare import duck, same_rows

CASES = {
    "tokenize": (words.tokenize_reviews, words.TOKENIZE_SQL),
    "word_count": (words.word_count, words.WORD_COUNT_SQL),
    "sort_word_counts": (words.sort_word_counts, words.SORT_WORD_COUNTS_SQL),
    "top_words": (words.top_words, words.TOP_WORDS_SQL),
    "vocabulary_size": (words.vocabulary_size, words.VOCABULARY_SIZE_SQL),
    "word_count_by_label": (words.word_count_by_label, words.WORD_COUNT_BY_LABEL_SQL),
    "document_word_count": (words.document_word_count, words.DOCUMENT_WORD_COUNT_SQL),
    "article_word_count": (words.article_word_count, words.ARTICLE_WORD_COUNT_SQL),
    "top_words_per_collection": (words.top_words_per_collection, words.TOP_WORDS_PER_COLLECTION_SQL),
    "top_words_per_month": (words.top_words_per_month, words.TOP_WORDS_PER_MONTH_SQL),
    "stream_word_count": (streams.stream_word_count, words.WORD_COUNT_SQL),
    "matrix_multiply": (matrix.matrix_multiply, matrix.MATRIX_MULTIPLY_SQL),
    "matrix_products": (matrix.matrix_products, matrix.MATRIX_PRODUCTS_SQL),
    "matrix_to_entries": (matrix.matrix_to_entries, matrix.MATRIX_TO_ENTRIES_SQL),
    "matrix_to_rows": (matrix.matrix_to_rows, matrix.MATRIX_TO_ROWS_SQL),
    "dense_matrix_multiply": (matrix.dense_matrix_multiply, matrix.DENSE_MATRIX_MULTIPLY_SQL),
    "matrix_power": (matrix.matrix_power, matrix.MATRIX_POWER_SQL),
    "random_matrix": (matrix.random_matrix_job, matrix.RANDOM_MATRIX_SQL),
    "random_matrix_product": (matrix.random_matrix_product, matrix.RANDOM_MATRIX_PRODUCT_SQL),
    "archive_months": (pages.archive_months, pages.ARCHIVE_MONTHS_SQL),
    "archive_days": (pages.archive_days, pages.ARCHIVE_DAYS_SQL),
    "calendar_gaps": (pages.calendar_gaps, pages.CALENDAR_GAPS_SQL),
    "latest_page_snapshot": (pages.latest_page_snapshot, pages.LATEST_PAGE_SNAPSHOT_SQL),
    "refetch_failed": (pages.refetch_failed, pages.REFETCH_FAILED_SQL),
    "fetch_status_summary": (pages.fetch_status_summary, pages.FETCH_STATUS_SUMMARY_SQL),
    "snapshot_pages": (pages.snapshot_pages, pages.SNAPSHOT_PAGES_SQL),
    "stream_fetch_hourly_counts": (streams.stream_fetch_hourly_counts, streams.STREAM_FETCH_HOURLY_COUNTS_SQL),
    "dedupe_stored_articles": (store.dedupe_stored_articles, store.DEDUPE_STORED_ARTICLES_SQL),
    "duplicate_stored_articles": (store.duplicate_stored_articles, store.DUPLICATE_STORED_ARTICLES_SQL),
    "field_coverage_report": (store.field_coverage_report, store.FIELD_COVERAGE_REPORT_SQL),
    "articles_per_day": (store.articles_per_day, store.ARTICLES_PER_DAY_SQL),
    "author_article_counts": (store.author_article_counts, store.AUTHOR_ARTICLE_COUNTS_SQL),
    "author_name_variants": (store.author_name_variants, store.AUTHOR_NAME_VARIANTS_SQL),
    "page_language_mix": (store.page_language_mix, store.PAGE_LANGUAGE_MIX_SQL),
    "trim_script_prefix": (store.trim_script_prefix, store.TRIM_SCRIPT_PREFIX_SQL),
    "article_revision_changes": (store.article_revision_changes, store.ARTICLE_REVISION_CHANGES_SQL),
    "search_articles": (store.search_articles, store.SEARCH_ARTICLES_SQL),
    "trending_words": (words.trending_words, words.TRENDING_WORDS_SQL),
    "stale_calendar_periods": (pages.stale_calendar_periods, pages.STALE_CALENDAR_PERIODS_SQL),
    "trim_trailer": (store.trim_trailer, store.TRIM_TRAILER_SQL),
}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_dir):
    return os.path.join(data_dir, request.param)


@pytest.fixture(scope="module")
def con(tables):
    return duck(tables)


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_equals_reference_sql(spark, tables, con, name):
    job, sql = CASES[name]
    got = job(spark, tables).collect()
    assert same_rows(got, con.execute(sql).fetchall())


def test_sort_word_counts_is_in_rank_order(spark, sf001):
    rows = words.sort_word_counts(spark, sf001).collect()
    assert [r["rank"] for r in rows] == list(range(1, len(rows) + 1))
    keys = [(-r["count"], r["word"]) for r in rows]
    assert keys == sorted(keys)
