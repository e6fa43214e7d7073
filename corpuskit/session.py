"""Session settings and shared run folders.

The library never owns the SparkSession; callers pass theirs in. ``build_session`` is a
convenience for scripts and tests that need a local one.

Jobs that write tables (snapshots, article stores, streaming checkpoints) put them under the
cluster's shared checkpoint folder, read from the session (``spark.checkpoint.dir``). A fresh
folder under the system temporary directory is used only when that setting is missing and the
session runs in local mode.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "corpuskit") -> SparkSession:
    """A session with the settings the library's plans are tuned for (AQE, skew joins, UTC)."""
    return (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        # Stream state (seen page ids, running counts) lives on local disk, not executor memory.
        .config("spark.sql.streaming.stateStore.providerClass",
                "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
        .config("spark.driver.memory", "16g")
        .getOrCreate()
    )


@contextmanager
def small_batches(spark: SparkSession, size: str = "4m") -> Iterator[None]:
    """Jobs that run inside hand a Python worker about ``size`` of rows at a time; afterwards the session's limit holds again.

    A worker holds the batch that it works on and the next one. With Spark's limit of 64 MB, that is most of its memory
    where rows are whole pages. A lazy result that is read later isn't covered.
    """
    name = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, size)
    try:
        yield
    finally:
        spark.conf.set(name, before)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job outputs.

    Reads ``spark.checkpoint.dir`` (or the directory already set on the SparkContext). When
    neither is set, a local session gets a fresh temporary folder; a cluster session raises,
    because a machine-local folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        current = sc.getCheckpointDir()
        if current:
            root = current.rsplit("/", 1)[0]
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        root = tempfile.mkdtemp(prefix="corpuskit-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def run_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder for one run of job ``name`` under the shared checkpoint root."""
    return f"{checkpoint_root(spark)}/corpuskit/{name}-{uuid.uuid4().hex[:12]}"


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
