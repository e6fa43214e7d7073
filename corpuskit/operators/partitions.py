"""Input partitioning for CPU-heavy narrow steps, and global positions without a global window."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import reliable_checkpoint


def spread_small_input(df: DataFrame) -> DataFrame:
    """Spread rows over every core when the input has fewer partitions than cores.

    Large inputs arrive in many file splits and pass through untouched (no shuffle). A small
    table stored as one or a few files would otherwise run its tokenising, parsing or joining
    in a few tasks. Streaming inputs are left as they are.
    """
    if df.isStreaming:
        return df
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if df.rdd.getNumPartitions() < cores else df


def sorted_positions(df: DataFrame, *order: Column | str, name: str = "position") -> DataFrame:
    """``df`` with a unique 1-based position ``name`` in the order ``order``.

    A window over the whole table would move every row into one task. Instead the rows are
    range-partitioned and sorted (a key holding many rows is split by the later sort columns),
    materialised with their partition and their place inside it, and a partition's offset is the
    number of rows in the partitions before it. The offsets table has one row per partition, so
    broadcasting it is bounded by the partition count.
    """
    columns = df.columns
    tagged = reliable_checkpoint(
        df.orderBy(*order).select(
            *columns, F.spark_partition_id().alias("_part"), F.monotonically_increasing_id().alias("_id")
        )
    )
    sizes = tagged.groupBy("_part").agg(F.count("*").alias("_n"), F.min("_id").alias("_first"))
    offsets = sizes.select(
        "_part",
        "_first",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_before"),
    ).fillna(0, subset=["_before"])
    return tagged.join(F.broadcast(offsets), "_part").select(
        *columns, (F.col("_before") + (F.col("_id") - F.col("_first")) + 1).cast("long").alias(name)
    )
