"""The corpus pipeline: filter, deduplicate, decontaminate and encode the documents table.

Each stage takes (spark, docs, tables_folder) and returns a DataFrame. ``run`` writes every stage's
result under the shared checkpoint folder and reads it back for the next one, so a lost executor
repeats part of one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpuskit.llm import bpe, decontaminate, jobs, simhash, substrings, toxicity
from corpuskit.session import run_dir
from corpuskit.sources.tables import table_path


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents whose toxicity score is below the threshold; labels come from the tables folder."""
    labels = spark.read.parquet(table_path(root, "labels")).where(f"NOT ({jobs.HELD_OUT})")
    return toxicity.keep_clean(docs, toxicity.learn_examples(docs, labels), jobs.TOXIC_FROM)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of every group of near-duplicates, the one with the smallest doc_id."""
    return simhash.drop_near_duplicates(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without the passages that occur earlier; those with no word left go."""
    cut = substrings.drop_repeated_passages(docs)
    changed = F.col("n_removed") > 0
    kept = cut.where("n_removed = 0 OR n_removed < n_words")
    if "n_chars" in docs.columns:
        size = F.when(changed, F.length("text")).otherwise(F.col("n_chars"))
        kept = kept.withColumn("n_chars", size.cast(docs.schema["n_chars"].dataType))
    return kept.select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that contain no item of the benchmark table."""
    return decontaminate.drop_leaking(docs, spark.read.parquet(table_path(root, "benchmark")))


def encode(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The token ids of every document, as an array and checked against the decoded text."""
    coded = bpe.encode_documents(docs.select("doc_id", "text"), jobs.vocabulary_path())
    return coded.select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), "ids",
        (F.col("decoded") == F.coalesce("text", F.lit(""))).alias("round_trip"),
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("simhash near-dedup", drop_near_duplicates),
    ("substring dedup", cut_repeated_passages),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("bpe encoding and decoding", encode),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the documents table; returns the last stage's rows."""
    docs, folder = spark.read.parquet(table_path(root, "documents")), run_dir(spark, "pipeline")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/stage-{number}"
        stage(spark, docs, root).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
