"""Join helpers: broadcast only behind a measured size, salt only measured hot keys."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from ..session import reliable_checkpoint

# Bounds under which a lookup side is shipped to every task instead of shuffled.
DEFAULT_BROADCAST_ROWS = 2_000_000
DEFAULT_BROADCAST_BYTES = 256 * 1024 * 1024


def _row_bytes(df: DataFrame) -> Column:
    """About how many bytes each row's values take."""
    sizes = F.lit(0).cast("long")
    for field in df.schema.fields:
        value, kind = F.col(f"`{field.name}`"), field.dataType
        if isinstance(kind, (ArrayType, MapType, StructType)):
            value = F.to_json(value)
        elif not isinstance(kind, (StringType, BinaryType)):
            value = None
        sizes += F.lit(8) if value is None else F.coalesce(F.octet_length(value), F.lit(0))
    return sizes


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS,
                       max_bytes: int = DEFAULT_BROADCAST_BYTES) -> DataFrame:
    """``broadcast(df)`` when ``df`` has at most ``max_rows`` rows and ``max_bytes`` bytes, else ``df`` unchanged.

    The check looks at no more than ``max_rows + 1`` rows. Pass a materialised (checkpointed or small
    source) DataFrame so the check does not recompute an expensive plan. Above the bounds the join
    stays a shuffle join.
    """
    seen = df.select(_row_bytes(df).alias("b")).limit(max_rows + 1).agg(F.count("*").alias("n"), F.sum("b").alias("b")).first()
    return F.broadcast(df) if seen["n"] <= max_rows and (seen["b"] or 0) <= max_bytes else df


def hot_keys(df: DataFrame, key: str, partitions: int | None = None) -> dict:
    """Keys of ``df[key]`` that hold more rows than one shuffle partition should, each with the
    number of such partitions that its rows would fill.

    One pass with a frequent-items sketch (merged per task, no shuffle by key). At most
    ``partitions`` keys can hold more than their part of the rows, so asking for that many finds
    all of them, and the result on the driver is bounded by the partition count.
    """
    partitions = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    top = F.expr(f"approx_top_k({key}, {partitions}, {max(10_000, 8 * partitions)})")
    row = df.agg(F.count("*").alias("n"), top.alias("top")).first()
    share = row["n"] / partitions
    return {item["item"]: math.ceil(item["count"] / share) for item in row["top"] or []
            if item["item"] is not None and item["count"] > share}


def keep_chosen(wide: DataFrame, chosen: DataFrame, key: str) -> DataFrame:
    """Rows of ``wide`` whose ``key`` is in ``chosen``, without sorting the wide rows.

    ``chosen`` is written to the checkpoint folder first, as its size is measured and then used.
    """
    chosen = reliable_checkpoint(chosen)
    small = broadcast_if_small(chosen)
    return wide.join(chosen.hint("shuffle_hash") if small is chosen else small, key, "left_semi")


def join_lookup(big: DataFrame, lookup: DataFrame, big_key: str, lookup_key: str, how: str = "inner",
                max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Join a large table to a lookup table on ``big_key = lookup_key`` without a hot reducer.

    A lookup side measured under ``max_broadcast_rows`` is broadcast. Otherwise the keys of
    ``big`` that would overload one shuffle partition are found with a sketch; rows of ``big``
    with such a key are spread over as many sub-keys as partitions they would fill, and the lookup
    rows of those keys are copied once per sub-key, so no single task receives a hot key's rows.
    Other keys join as usual. Column names of the two sides must not clash.
    """
    small = broadcast_if_small(lookup, max_broadcast_rows)
    if small is not lookup:
        return big.join(small, big[big_key] == small[lookup_key], how)
    hot = hot_keys(big.select(big_key), big_key)
    if not hot:
        return big.join(lookup, big[big_key] == lookup[lookup_key], how)
    sub_keys = F.create_map(*[F.lit(v) for pair in hot.items() for v in pair])

    def salts(key: str) -> Column:
        return F.coalesce(F.try_element_at(sub_keys, F.col(key)), F.lit(1)).cast("long")

    # The salt hashes the row with its input split's index: stable when a task is retried, and
    # copies of one row from different splits still spread over the salts.
    left = big.withColumn("_salt", F.pmod(F.xxhash64(F.spark_partition_id(), *big.columns), salts(big_key)))
    right = lookup.withColumn("_rsalt", F.explode(F.sequence(F.lit(0).cast("long"), salts(lookup_key) - 1)))
    joined = left.join(right, (left[big_key] == right[lookup_key]) & (left["_salt"] == right["_rsalt"]), how)
    return joined.drop("_salt", "_rsalt")
