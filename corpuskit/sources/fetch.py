"""Fetching pages over HTTP as a Spark job.

URLs are spread over tasks by host and a hash slot, so each host sees at most
``per_host_parallelism`` concurrent tasks however large the cluster is, and a host with a very
large share of the URLs is still split into that many tasks. Each task fetches its URLs with
its own transport and retries timeouts and connection errors; a URL that never answers, or that is
no valid address, becomes a row with NULL ``status`` and ``html`` and the last error. HTTP error pages (404, 503, ...)
are responses and keep their body.

Fetching is a side effect inside a lazy plan, so write the result (for instance with
``snapshot_pages``) before using it twice.
"""

from __future__ import annotations

import http.client
import sys
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Python workers need not have this package installed: the fetch function travels by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

FETCH_SCHEMA = "url string, status int, html string, attempts int, error string, fetched_at timestamp"

# A transport takes (url, timeout seconds) and returns (status, body bytes, charset or None).
Transport = Callable[[str, float], tuple[int, bytes, str | None]]

RETRYABLE = (TimeoutError, ConnectionError, urllib.error.URLError, OSError, http.client.HTTPException)
# A task returns its rows whenever their bodies reach this many characters.
CHUNK_CHARS = 8 << 20


def urllib_transport(url: str, timeout: float) -> tuple[int, bytes, str | None]:
    """GET ``url`` with the standard library; HTTP error statuses return their body."""
    request = urllib.request.Request(url, headers={"User-Agent": "corpuskit-archive-crawler"})
    try:
        with urllib.request.urlopen(request, timeout=timeout) as response:
            return response.status, response.read(), response.headers.get_content_charset()
    except urllib.error.HTTPError as e:
        return e.code, e.read() or b"", e.headers.get_content_charset() if e.headers else None


def decode_body(body: bytes, charset: str | None) -> str:
    """Decode by the declared charset, else UTF-8, replacing undecodable bytes."""
    for enc in (charset, "utf-8"):
        if enc:
            try:
                return body.decode(enc, errors="replace")
            except LookupError:
                continue
    return body.decode("utf-8", errors="replace")


def fetch_one(url: str, transport: Transport, attempts: int, timeout: float) -> dict:
    last_error, attempt = None, 0
    for attempt in range(1, attempts + 1):
        try:
            status, body, charset = transport(url, timeout)
            return {"url": url, "status": status, "html": decode_body(body, charset), "attempts": attempt, "error": None}
        except ValueError as e:  # relative, malformed or non-ASCII: trying again can't help
            last_error = f"{type(e).__name__}: {e}"
            break
        except RETRYABLE as e:
            last_error = f"{type(e).__name__}: {e}"
    return {"url": url, "status": None, "html": None, "attempts": attempt, "error": last_error}


def _fetcher(transport: Transport, attempts: int, timeout: float):
    def table(rows: list[dict]) -> pd.DataFrame:
        out = pd.DataFrame(rows, columns=["url", "status", "html", "attempts", "error", "fetched_at"])
        out["status"] = pd.array([r["status"] for r in rows], dtype="Int32")
        out["attempts"] = pd.array(out["attempts"], dtype="Int32")
        return out

    def fetch_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows, size = [], 0
            for url in batch["url"]:
                rows.append(fetch_one(url, transport, attempts, timeout) | {"fetched_at": pd.Timestamp.now(tz="UTC")})
                size += len(rows[-1]["html"] or "")
                if size >= CHUNK_CHARS:
                    yield table(rows)
                    rows, size = [], 0
            if rows:
                yield table(rows)

    return fetch_batches


def fetch_pages(urls: DataFrame, transport: Transport | None = None, attempts: int = 3, timeout: float = 10.0,
                per_host_parallelism: int = 4, partitions: int | None = None) -> DataFrame:
    """Fetch every ``url`` of ``urls``: ``(url, status, html, attempts, error, fetched_at)``."""
    transport = transport or urllib_transport
    keyed = urls.select("url").select(
        "url",
        F.coalesce(F.expr("try_parse_url(url, 'HOST')"), F.lit("")).alias("_host"),
        F.pmod(F.xxhash64("url"), F.lit(per_host_parallelism)).alias("_slot"),
    )
    n = partitions or urls.sparkSession.sparkContext.defaultParallelism
    spread = keyed.repartition(n, "_host", "_slot").select("url")
    return spread.mapInPandas(_fetcher(transport, attempts, timeout), FETCH_SCHEMA)


def drop_failed_fetches(fetched: DataFrame) -> DataFrame:
    """Keep fetches that got a response (error pages included)."""
    return fetched.filter(F.col("html").isNotNull())
