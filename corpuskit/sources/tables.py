"""Declared schemas of the inputs and readers for a folder of tables.

A table ``name`` lives at ``{root}/{name}.parquet``, which may be a single Parquet file or a
folder of part files. Reading with the declared schema keeps plans stable (no inference) and
lets Catalyst prune columns and push filters into the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

ARTICLE_META = T.StructType(
    [
        T.StructField("author", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("type", T.StringType()),
        T.StructField("URL", T.StringType()),
    ]
)

SCHEMAS: dict[str, T.StructType] = {
    "sites": T.StructType(
        [
            T.StructField("site_id", T.LongType()),
            T.StructField("host", T.StringType()),
            T.StructField("profile", T.StringType()),
            T.StructField("collection", T.StringType()),
            T.StructField("archive_template", T.StringType()),
            T.StructField("added_at", T.TimestampType()),
        ]
    ),
    "index_pages": T.StructType(
        [
            T.StructField("index_id", T.LongType()),
            T.StructField("site_id", T.LongType()),
            T.StructField("period", T.DateType()),
            T.StructField("url", T.StringType()),
            T.StructField("fetched_at", T.TimestampType()),
            T.StructField("status", T.IntegerType()),
            T.StructField("html", T.StringType()),
        ]
    ),
    "article_pages": T.StructType(
        [
            T.StructField("page_id", T.LongType()),
            T.StructField("site_id", T.LongType()),
            T.StructField("url", T.StringType()),
            T.StructField("fetched_at", T.TimestampType()),
            T.StructField("status", T.IntegerType()),
            T.StructField("attempts", T.IntegerType()),
            T.StructField("error", T.StringType()),
            T.StructField("html", T.StringType()),
        ]
    ),
    "stored_articles": T.StructType(
        [
            T.StructField("record_id", T.StringType()),
            T.StructField("collection", T.StringType()),
            T.StructField("date", T.StringType()),
            T.StructField("metaData", ARTICLE_META),
            T.StructField("txt", T.StringType()),
            T.StructField("inserted_at", T.TimestampType()),
        ]
    ),
    "reviews": T.StructType(
        [
            T.StructField("review_id", T.LongType()),
            T.StructField("title_id", T.LongType()),
            T.StructField("text", T.StringType()),
            T.StructField("label", T.IntegerType()),
            T.StructField("split", T.StringType()),
        ]
    ),
    "matrix_a": T.StructType(
        [T.StructField("i", T.LongType()), T.StructField("j", T.LongType()), T.StructField("v", T.LongType())]
    ),
    "matrix_b": T.StructType(
        [T.StructField("i", T.LongType()), T.StructField("j", T.LongType()), T.StructField("v", T.LongType())]
    ),
    "dense_rows": T.StructType(
        [T.StructField("i", T.LongType()), T.StructField("row", T.ArrayType(T.LongType()))]
    ),
    "documents": T.StructType(
        [
            T.StructField("doc_id", T.LongType()),
            T.StructField("text", T.StringType()),
            T.StructField("lang", T.StringType()),
            T.StructField("source", T.StringType()),
            T.StructField("n_chars", T.LongType()),
        ]
    ),
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` from folder ``root`` with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(root, name))


def stream_table(spark: SparkSession, root: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read table ``name`` as a stream of Parquet files with its declared schema.

    A folder table streams its part files as they appear. A table stored as one local file is
    streamed from its parent folder with a file-name filter, since the file source lists folders.
    """
    path = table_path(root, name)
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if "://" not in path and os.path.isfile(path):
        return reader.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path))
    return reader.parquet(path)


def text_scan(spark: SparkSession, path: str, fmt: str = "parquet", text_col: str = "text") -> DataFrame:
    """Load a corpus in any Spark file format and keep only its text column, as ``text``.

    Only that column is read from columnar formats (the projection reaches the scan).
    """
    return spark.read.format(fmt).load(path).select(F.col(text_col).alias("text"))
