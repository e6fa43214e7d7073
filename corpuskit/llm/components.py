"""Connected components of a link table, by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import reliable_checkpoint


def connected_components(links: DataFrame, left: str = "a", right: str = "b") -> DataFrame:
    """The component of every linked node: ``node`` and ``component_id``, its smallest member.

    ``links`` has one row per undirected link between two nodes with integer ids. Links to
    oneself, repeated links and links with a null end change nothing; nodes without a link are
    absent. Every round hangs each node's larger neighbours under its smallest one, then each
    node's smaller neighbours under the smallest; the rounds end when no link changes. Each
    round is checkpointed, so a lost executor repeats one round at most.
    """
    edges = (
        links.select(F.greatest(left, right).alias("a"), F.least(left, right).alias("b"))
        .where(F.col(left).isNotNull() & F.col(right).isNotNull() & (F.col("a") != F.col("b")))
        .distinct()
    )
    edges, before = reliable_checkpoint(edges), None
    while True:
        seen = edges.agg(F.count("*"), F.sum(F.pmod(F.xxhash64("a", "b"), F.lit(1 << 31)))).first()
        if seen == before or not seen[0]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component_id")).union(
                edges.select("b", "b").distinct()
            )
        before = seen
        edges = reliable_checkpoint(_small_star(_large_star(edges)).distinct())


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.union(edges.select("b", "a"))
    lowest = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
    return both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    lowest = edges.groupBy("a").agg(F.min("b").alias("low"))
    moved = edges.join(lowest, "a").where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return moved.union(lowest)
