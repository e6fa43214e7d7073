"""The corpus operators applied to a folder of tables: each job takes (spark, tables_folder)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import table_path
from . import bpe, decontaminate, personal, quality, sharding, simhash, substrings, token_counts, topk, toxicity, warc, whitening

VOCABULARY = "byte_bpe_50k.json"
TOXIC_FROM = 0.3
GOOD_FROM = 0.5
# Labels of these documents are kept for measuring and never learned from.
HELD_OUT = "crc32(cast(cast(doc_id as string) as binary)) % 4 = 2"


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def vocabulary_path() -> str:
    """The byte-level BPE vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def simhash_groups(spark: SparkSession, root: str) -> DataFrame:
    """Every document's SimHash fingerprint and near-duplicate component."""
    return simhash.simhash_components(_table(spark, root, "documents"))


def token_digests(spark: SparkSession, root: str) -> DataFrame:
    """Token count, digest of the ids and digest of the decoded text of every document."""
    coded = bpe.encode_documents(_table(spark, root, "documents").select("doc_id", "text"), vocabulary_path())
    return coded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Every page written to a seekable WARC archive and read back."""
    pages = warc.archive_pages(_table(spark, root, "pages").select("page_id", "url", "html"))
    return pages.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """All documents in 40 shards of near equal bytes."""
    placed = sharding.assign_shards(_table(spark, root, "documents"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Documents that contain an item of the benchmark, with the share of it that they hold."""
    return decontaminate.find_leaks(_table(spark, root, "documents"), _table(spark, root, "benchmark"))


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The 20 best other vectors of every vector whose id is divisible by 20."""
    found = topk.exact_top_k(_table(spark, root, "embeddings"), F.col("vec_id") % 20 == 0, k=20)
    return found.select("query_id", "rank", "vec_id", "score")


def section_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Token counts of every line of every document."""
    return token_counts.section_token_counts(_table(spark, root, "documents"), vocabulary_path())


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """The toxicity score of every document and the labelled documents that speak for it."""
    docs, labels = _table(spark, root, "documents"), _table(spark, root, "labels")
    index = toxicity.learn_examples(docs, labels.where(f"NOT ({HELD_OUT})"))
    return toxicity.score_toxicity(docs, index).select(
        "doc_id", F.coalesce(F.expr(HELD_OUT), F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"), "evidence",
    )


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """The quality score of every document, combined from its content and its metadata."""
    docs, labels = _table(spark, root, "documents"), _table(spark, root, "labels")
    model = quality.learn_quality(docs, labels.where(f"NOT ({HELD_OUT})"))
    return quality.score_quality(docs, model).select(
        "doc_id", F.coalesce(F.expr(HELD_OUT), F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= GOOD_FROM).cast("int").alias("predicted"), "content_score", "metadata_score",
    )


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Word counts of every document and the digest of what is left without repeated passages."""
    cut = substrings.drop_repeated_passages(_table(spark, root, "documents").select("doc_id", "text"))
    words = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[ \t-\r]+", " "))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2(words.cast("binary"), 256).alias("kept_sha256"))


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Every embedding on the 32 strongest uncorrelated components, a row for each component."""
    rows = _table(spark, root, "embeddings").select("vec_id", whitening.fixed_point(F.col("embedding")).alias("vector"))
    rows = rows.where("vector IS NOT NULL")
    model = whitening.fit_whitening(rows, "vector", components=32)
    explained = model.explained if model else []
    return whitening.whiten(rows, "vec_id", "vector", model).select(
        "vec_id", F.posexplode("whitened").alias("at", "whitened"), "deviation",
    ).select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(model.count if model else 0).cast("long").alias("n"),
        F.col("deviation").cast("long").alias("deviation"), "whitened",
        F.get(F.array(*map(F.lit, explained)).cast("array<double>"), F.col("at")).alias("explained"),
        F.lit(model.identity_error if model else 0.0).alias("identity_error"),
    )


def personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Where every document holds personal data; the counts and the digest cover what the fixed patterns find."""
    docs = _table(spark, root, "documents")
    found = personal.find_personal_data(docs, personal.learn_tagger(docs))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    base = F.filter("spans", lambda s: ~s["added"])
    number = lambda kind: F.size(F.filter(base, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(number, personal.KINDS), F.sha2(listed(base).cast("binary"), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
