"""One article store that grows batch by batch and can be read at any time.

A batch is written to a folder of its own. One row in the store's log then publishes it, so readers see
all of it or nothing, and what a stopped run left behind is never read. Merging small batches works the
same way: one row publishes the merged folder and takes the old ones out of use. The store has one
writer at a time. Nothing is deleted; folders out of use can be removed once no reader needs them.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ..session import run_dir

LOG = "number bigint, name string, path string, articles bigint, replaces array<string>"
FILE_BYTES = 128 << 20


@dataclass(frozen=True)
class ArticleLog:
    """The store in ``folder``; articles lie in ``<path>/store`` of each published path, by collection."""

    spark: SparkSession
    folder: str

    def entries(self) -> list:
        """All rows of the log in order; there is one for each batch and merge."""
        try:
            rows = self.spark.read.schema(LOG).parquet(f"{self.folder}/log").collect()
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return []  # nothing is published yet
        return sorted(rows, key=lambda r: r["number"])

    def batches(self) -> dict[str, str]:
        """Name and folder of every published batch, in order of publication."""
        return {r["name"]: r["path"] for r in self.entries() if r["name"] is not None}

    def in_use(self) -> list:
        """Log rows whose articles are read now."""
        entries = self.entries()
        replaced = {path for r in entries for path in r["replaces"]}
        return [r for r in entries if r["path"] not in replaced]

    def publish(self, path: str, articles: int, name: str | None = None, replaces: tuple[str, ...] = ()) -> None:
        """Make a finished folder part of the store, in one step. Publishing a name again changes nothing."""
        entries = self.entries()
        if name is not None and name in {r["name"] for r in entries}:
            return
        row = [(len(entries), name, path, articles, list(replaces))]
        self.spark.createDataFrame(row, LOG).coalesce(1).write.mode("append").parquet(f"{self.folder}/log")

    def read(self, schema: str | StructType) -> DataFrame:
        """The articles of all published batches, each once. ``schema`` includes ``collection``."""
        return self._union([self.spark.createDataFrame([], schema), *self._parts(schema, self.in_use())])

    def _parts(self, schema: str | StructType, rows: list) -> list[DataFrame]:
        """The articles of each log row; every folder has its own partitions, so each is read by itself."""
        return [self.spark.read.schema(schema).parquet(f"{r['path']}/store") for r in rows if r["articles"]]

    @staticmethod
    def _union(parts: list[DataFrame]) -> DataFrame:
        return reduce(DataFrame.unionByName, parts)

    def merge_small(self, schema: str | StructType, file_bytes: int = FILE_BYTES, batches: int = 8) -> bool:
        """Merge batches whose files are small, once there are ``batches`` of them; whether it did.

        A batch is small if its files hold less than half of ``file_bytes`` each on average. Merged files
        are filled to about ``file_bytes``, so the number of files in use stays near the store's size over
        ``file_bytes``, plus those of the last few batches. A large collection is written by several tasks.
        """
        small, total = [], 0
        for row in self.in_use():
            if row["articles"]:
                files = self.spark.read.parquet(f"{row['path']}/store").select("_metadata.file_path", "_metadata.file_size").distinct()
                size = files.agg(F.count("*").alias("files"), F.sum("file_size").alias("bytes")).first()
                if size["bytes"] < size["files"] * file_bytes / 2:
                    small.append(row)
                    total += size["bytes"]
        if len(small) < max(2, batches):
            return False
        rows = self._union(self._parts(schema, small))
        path, tasks = run_dir(self.spark, "merged_articles"), max(1, -(-total // file_bytes))
        # Each collection gets tasks by its share of the rows.
        counts = {r["collection"]: r["count"] for r in rows.groupBy("collection").count().collect()}
        every = sum(counts.values())
        shares = F.create_map(*[F.lit(v) for c, n in counts.items() for v in (c, max(1, round(tasks * n / every)))])
        spread = F.pmod(F.xxhash64(*[c for c in rows.columns if c != "metaData"]), F.try_element_at(shares, F.col("collection")))
        rows.repartition(tasks + len(counts), "collection", spread).write.partitionBy("collection").parquet(f"{path}/store")
        self.publish(path, every, replaces=tuple(r["path"] for r in small))
        return True
