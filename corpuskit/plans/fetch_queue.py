"""Fetching a long list of URLs so that neither a stop nor a lost task costs much.

The URLs are written once as a queue of rounds. A round holds about one small batch for each host and slot,
so a host never sees more requests at a time than it should, however long its share of the queue is. Tasks
take about one batch each and keep what they finished; a lost task repeats only its own. A finished round is
published in the queue's log; after a stop, only the open round is fetched again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.article_log import ArticleLog
from ..operators.joins import join_lookup
from ..session import reliable_checkpoint, run_dir
from ..sources.fetch import FETCH_SCHEMA, Transport, fetch_pages

QUEUE = "queue"


def rounds_of(urls: DataFrame, round_urls: int) -> DataFrame:
    """Every distinct URL with its round: ``(url, round)``, at most about ``round_urls`` of one host in a round."""
    host = F.coalesce(F.expr("try_parse_url(url, 'HOST')"), F.lit("")).alias("host")
    queued = reliable_checkpoint(urls.where(F.col("url").isNotNull()).select("url").distinct().select("url", host))
    rounds = queued.groupBy(F.col("host").alias("_host")).agg(F.ceil(F.count("*") / round_urls).alias("_rounds"))
    joined = join_lookup(queued, reliable_checkpoint(rounds), "host", "_host")
    return joined.select("url", F.pmod(F.xxhash64(F.lit(QUEUE), "url"), F.col("_rounds")).cast("int").alias("round"))


def fetch_queued(urls: DataFrame, folder: str, transport: Transport | None = None, batch_urls: int = 200,
                 per_host_parallelism: int = 4, attempts: int = 3, timeout: float = 10.0) -> DataFrame:
    """Fetch every distinct URL once and return the rows of :func:`corpuskit.sources.fetch.fetch_pages`.

    Call it again with the same ``folder`` after a stop; the queue written first then counts, not ``urls``.
    NULL URLs are left out. An empty list gives an empty table.
    """
    spark, log = urls.sparkSession, ArticleLog(urls.sparkSession, folder)
    done = log.batches()
    if QUEUE not in done:
        done[QUEUE] = run_dir(spark, "fetch_queue")
        queue = rounds_of(urls, batch_urls * per_host_parallelism)
        queue.repartitionByRange("round", "url").write.partitionBy("round").parquet(done[QUEUE])
        log.publish(done[QUEUE], 0, QUEUE)
    queue = spark.read.schema("url string, round int").parquet(done[QUEUE])
    rounds = {f"round {r['round']}": r for r in queue.groupBy("round").count().orderBy("round").collect()}
    for name, (number, size) in rounds.items():
        if name not in done:
            tasks = max(spark.sparkContext.defaultParallelism, -(-size // batch_urls))
            done[name] = run_dir(spark, "fetched")
            fetch_pages(queue.where(F.col("round") == number), transport, attempts, timeout, per_host_parallelism,
                        tasks).write.parquet(done[name])
            log.publish(done[name], size, name)
    if not rounds:
        return spark.createDataFrame([], FETCH_SCHEMA)
    return spark.read.schema(FETCH_SCHEMA).parquet(*[done[name] for name in rounds])
