"""Seeded stand-in matrices of uniform integers 0 to 9, identical on any cluster.

A cell's value is a hash of ``'seed:i:j'`` (the first 8 hex digits of its MD5, modulo 10), so
it depends only on the parameters, never on partitioning or on the run. ``rand(seed)`` would
change with the partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def cell_value(seed: int, i: Column, j: Column) -> Column:
    digest = F.md5(F.concat_ws(":", F.lit(str(seed)), i.cast("string"), j.cast("string")))
    return F.pmod(F.conv(F.substring(digest, 1, 8), 16, 10).cast("long"), F.lit(10)).cast("long")


def random_matrix(spark: SparkSession, rows: int, cols: int, seed: int, partitions: int | None = None) -> DataFrame:
    """Every cell ``(i, j)`` of a ``rows × cols`` matrix as entries ``(i, j, v)``."""
    ids = spark.range(0, rows * cols, numPartitions=partitions) if partitions else spark.range(0, rows * cols)
    i = (F.col("id") / F.lit(cols)).cast("long")
    j = F.pmod(F.col("id"), F.lit(cols))
    return ids.select(i.alias("i"), j.alias("j")).select("i", "j", cell_value(seed, F.col("i"), F.col("j")).alias("v"))


def random_dense_rows(spark: SparkSession, rows: int, cols: int, seed: int) -> DataFrame:
    """The same matrix as dense rows ``(i, row)``, generated row by row without a shuffle."""
    return spark.range(0, rows).select(
        F.col("id").alias("i"),
        F.transform(F.sequence(F.lit(0).cast("long"), F.lit(cols - 1).cast("long")),
                    lambda j: cell_value(seed, F.col("id"), j)).alias("row"),
    )
