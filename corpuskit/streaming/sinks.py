"""An idempotent keyed sink for update-mode streaming aggregates.

Each micro-batch writes the rows it changed into its own ``epoch=<batch id>`` folder, replacing
that folder if the batch is replayed after a restart, so every batch lands exactly once. The
current table is, per key, the row of the highest epoch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_epoch(batch: DataFrame, epoch_id: int, table: str, partition_by: list[str] | None = None) -> None:
    writer = batch.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(f"{table}/epoch={epoch_id}")


def epoch_writer(table: str, partition_by: list[str] | None = None):
    def write(batch: DataFrame, epoch_id: int) -> None:
        write_epoch(batch, epoch_id, table, partition_by)

    return write


def current_rows(spark: SparkSession, table: str, keys: list[str], values: list[str]) -> DataFrame:
    """Per key, the values written by the latest epoch (a ``max_by`` aggregate, combined map-side)."""
    updates = spark.read.parquet(table)
    latest = updates.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("epoch")).alias("_v"))
    return latest.select(*keys, *[F.col(f"_v.{v}").alias(v) for v in values])
