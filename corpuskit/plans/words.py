"""Word-frequency jobs over the review corpus, the stored articles and the documents table.

Each job takes a session and the folder holding the tables. The ``*_SQL`` constants state the
same results in DuckDB SQL over views named like the tables; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import sentiment, words
from ..operators.store import dedupe_stored_articles
from ..sources.tables import read_table

TOKENS_SQL_PATTERN = r"[\p{L}\p{N}_]+"


def train_texts(spark: SparkSession, root: str) -> DataFrame:
    """The text column of the train split (only ``text`` and ``split`` are read)."""
    return read_table(spark, root, "reviews").filter(F.col("split") == "train").select("text")


def tokenize_reviews(spark: SparkSession, root: str) -> DataFrame:
    """Every review's word tokens with their positions, all splits."""
    return words.tokenize(read_table(spark, root, "reviews"), "text", "review_id")


def word_count(spark: SparkSession, root: str) -> DataFrame:
    """Occurrences of each distinct word in the train split."""
    return words.word_count(train_texts(spark, root))


def sort_word_counts(spark: SparkSession, root: str) -> DataFrame:
    """The whole train vocabulary ranked by count, ties by word."""
    return words.sort_word_counts(word_count(spark, root))


def top_words(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ``k`` most frequent train words and their counts."""
    return words.top_words(word_count(spark, root), k)


def vocabulary_size(spark: SparkSession, root: str) -> DataFrame:
    """Token occurrences, distinct words and contributing reviews of the train split."""
    return words.vocabulary_size(train_texts(spark, root))


def approx_vocabulary_size(spark: SparkSession, root: str) -> DataFrame:
    """Exact token total and an estimated distinct-word count of the train split."""
    return words.approx_vocabulary_size(train_texts(spark, root))


def approx_top_words(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ``k`` most frequent train words from a frequent-items sketch."""
    return words.approx_top_words(train_texts(spark, root), k=k)


def word_count_by_label(spark: SparkSession, root: str) -> DataFrame:
    """Word counts per sentiment label over the labelled train and test reviews."""
    reviews = read_table(spark, root, "reviews").filter(
        F.col("split").isin("train", "test") & F.col("label").isNotNull()
    )
    return words.word_count(reviews.select("label", "text"), by=["label"])


def review_sentiment_nb(spark: SparkSession, root: str) -> DataFrame:
    """Naive Bayes labels for the test reviews, trained on the train split."""
    reviews = read_table(spark, root, "reviews")
    train = reviews.filter((F.col("split") == "train") & F.col("text").isNotNull() & F.col("label").isNotNull())
    test = reviews.filter((F.col("split") == "test") & F.col("text").isNotNull())
    model = sentiment.train_naive_bayes(train.select("label", "text"))
    return sentiment.predict_naive_bayes(model, test.select("review_id", "text"))


def document_word_count(spark: SparkSession, root: str) -> DataFrame:
    """Word frequencies over the documents table."""
    return words.word_count(read_table(spark, root, "documents").select("text"))


def article_word_count(spark: SparkSession, root: str) -> DataFrame:
    """Word frequencies over the text of every stored article, duplicates included."""
    return words.word_count(read_table(spark, root, "stored_articles").select(F.col("txt").alias("text")))


def top_words_per_collection(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ``k`` most frequent words of each collection's stored articles."""
    store = read_table(spark, root, "stored_articles").select("collection", F.col("txt").alias("text"))
    return words.top_words_per_group(words.word_count(store, by=["collection"]), ["collection"], k)


def top_words_per_month(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ``k`` most frequent words of each publication month (``YYYY/MM``) of the store."""
    store = read_table(spark, root, "stored_articles").filter(F.col("date").rlike(r"^\d{4}/\d{2}/\d{2}\z"))
    store = store.select(F.substring("date", 1, 7).alias("month"), F.col("txt").alias("text"))
    return words.top_words_per_group(words.word_count(store, by=["month"]), ["month"], k)


def trending_words(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ``k`` words of each month whose use in published articles rose most over the month before."""
    latest = dedupe_stored_articles(read_table(spark, root, "stored_articles"))
    day = F.try_to_timestamp("date", F.lit("yyyy/MM/dd"))
    dated = latest.where(F.col("date").rlike(r"^\d{4}/\d{2}/\d{2}\z") & day.isNotNull())
    texts = dated.select(F.substring("date", 1, 7).alias("month"), F.col("txt").alias("text"))
    return words.trending_words(words.word_count(texts, by=["month"]), k)


_TOKENS = f"unnest(regexp_extract_all(text, '{TOKENS_SQL_PATTERN}'))"

WORD_COUNT_SQL = f"""
SELECT word, CAST(count(*) AS BIGINT) AS count
FROM (SELECT {_TOKENS} AS word FROM reviews WHERE split = 'train')
GROUP BY word
"""

TOKENIZE_SQL = f"""
SELECT review_id, CAST(pos - 1 AS INTEGER) AS pos, token
FROM (
  SELECT review_id, unnest(t) AS token, unnest(generate_series(1, len(t))) AS pos
  FROM (SELECT review_id, regexp_extract_all(text, '{TOKENS_SQL_PATTERN}') AS t FROM reviews)
  WHERE len(t) > 0
)
"""

SORT_WORD_COUNTS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY count DESC, word) AS BIGINT) AS rank, word, count
FROM ({WORD_COUNT_SQL})
ORDER BY rank
"""

TOP_WORDS_SQL = f"SELECT * FROM ({SORT_WORD_COUNTS_SQL}) WHERE rank <= 10 ORDER BY rank"

VOCABULARY_SIZE_SQL = f"""
SELECT CAST(coalesce(sum(n), 0) AS BIGINT) AS tokens,
       (SELECT CAST(count(DISTINCT w) AS BIGINT) FROM (SELECT {_TOKENS} AS w FROM reviews WHERE split = 'train')) AS distinct_words,
       CAST(count(*) FILTER (WHERE n > 0) AS BIGINT) AS reviews
FROM (SELECT len(regexp_extract_all(coalesce(text, ''), '{TOKENS_SQL_PATTERN}')) AS n FROM reviews WHERE split = 'train')
"""

WORD_COUNT_BY_LABEL_SQL = f"""
SELECT label, word, CAST(count(*) AS BIGINT) AS count
FROM (SELECT label, {_TOKENS} AS word FROM reviews WHERE split IN ('train', 'test') AND label IS NOT NULL)
GROUP BY label, word
"""

DOCUMENT_WORD_COUNT_SQL = f"""
SELECT word, CAST(count(*) AS BIGINT) AS count
FROM (SELECT {_TOKENS} AS word FROM documents)
GROUP BY word
"""

ARTICLE_WORD_COUNT_SQL = f"""
SELECT word, CAST(count(*) AS BIGINT) AS count
FROM (SELECT unnest(regexp_extract_all(txt, '{TOKENS_SQL_PATTERN}')) AS word FROM stored_articles)
GROUP BY word
"""

TOP_WORDS_PER_COLLECTION_SQL = f"""
SELECT collection, rank, word, count FROM (
  SELECT collection, word, count,
         CAST(row_number() OVER (PARTITION BY collection ORDER BY count DESC, word) AS BIGINT) AS rank
  FROM (SELECT collection, word, CAST(count(*) AS BIGINT) AS count
        FROM (SELECT collection, unnest(regexp_extract_all(txt, '{TOKENS_SQL_PATTERN}')) AS word FROM stored_articles)
        GROUP BY collection, word))
WHERE rank <= 10
"""

TOP_WORDS_PER_MONTH_SQL = f"""
SELECT month, rank, word, count FROM (
  SELECT month, word, count,
         CAST(row_number() OVER (PARTITION BY month ORDER BY count DESC, word) AS BIGINT) AS rank
  FROM (SELECT month, word, CAST(count(*) AS BIGINT) AS count
        FROM (SELECT substr(date, 1, 7) AS month, unnest(regexp_extract_all(txt, '{TOKENS_SQL_PATTERN}')) AS word
              FROM stored_articles WHERE regexp_full_match(date, '[0-9]{{4}}/[0-9]{{2}}/[0-9]{{2}}'))
        GROUP BY month, word))
WHERE rank <= 10
"""

TRENDING_WORDS_SQL = f"""
WITH latest AS (SELECT date, txt FROM stored_articles
                QUALIFY row_number() OVER (PARTITION BY metaData.URL ORDER BY inserted_at DESC, record_id DESC) = 1),
 c AS (SELECT month, word, count(*) AS n
       FROM (SELECT date_trunc('month', try_strptime(date, '%Y/%m/%d'))::DATE AS month,
                    unnest(regexp_extract_all(txt, '{TOKENS_SQL_PATTERN}')) AS word
             FROM latest WHERE regexp_full_match(date, '[0-9]{{4}}/[0-9]{{2}}/[0-9]{{2}}')
                           AND try_strptime(date, '%Y/%m/%d') IS NOT NULL)
       GROUP BY month, word),
 m AS (SELECT month, sum(n)::DOUBLE AS n FROM c GROUP BY month),
 p AS (SELECT c.month, c.word, c.n AS a, coalesce(o.n, 0) AS b, m.n AS all_a, before.n AS all_b
       FROM c JOIN m USING (month) JOIN m before ON before.month + INTERVAL 1 MONTH = c.month
       LEFT JOIN c o ON o.word = c.word AND o.month + INTERVAL 1 MONTH = c.month),
 s AS (SELECT *, 2 * (a * ln(a * (all_a + all_b) / ((a + b) * all_a))
                      + CASE WHEN b = 0 THEN 0 ELSE b * ln(b * (all_a + all_b) / ((a + b) * all_b)) END) AS score
       FROM p WHERE a / all_a > b / all_b)
SELECT strftime(month, '%Y/%m') AS month,
       CAST(row_number() OVER (PARTITION BY month ORDER BY round(score, 9) DESC, word) AS BIGINT) AS rank,
       word, a AS count, b AS previous_count, score
FROM s QUALIFY rank <= 10
"""
