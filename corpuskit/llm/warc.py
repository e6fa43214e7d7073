"""Seekable WARC archives of web pages: Zstandard frames with a seek table and a record index.

Records are grouped into frames that decompress on their own. Each archive ends with a seek table
(a skippable frame, so plain Zstandard readers pass over it), and the index says for every record
which archive and frame hold it and where in the frame it starts. One record costs one frame.
"""

from __future__ import annotations

import base64
import hashlib
import struct
import uuid
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import pyarrow.fs as pafs
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import reliable_checkpoint, run_dir

FRAME_BYTES = 1 << 20
ARCHIVE_BYTES = 256 << 20
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# The seekable format's skippable frame and its footer.
_SKIPPABLE, _FOOTER = 0x184D2A5E, 0x8F92EAB1
_INDEX = "page_id bigint, archive string, frame bigint, offset bigint, length bigint"


def record(page_id: int | None, url: str | None, payload: bytes | None, size: int, digest: str, refers_to: int | None) -> bytes:
    """One WARC record; ``payload`` is None for a revisit, which keeps only the payload's size and digest."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    revisit = payload is None
    target = (url or "").replace("\r", "%0D").replace("\n", "%0A")
    lines = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}",
             f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>", f"WARC-Target-URI: {target}",
             f"WARC-Payload-Digest: sha1:{digest}", "Content-Type: application/http; msgtype=response"]
    if revisit:
        lines += [f"WARC-Refers-To: <urn:page:{refers_to}>", f"WARC-Profile: {REVISIT}"]
    lines.append(f"Content-Length: {len(http) + len(payload or b'')}")
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + http + (payload or b"") + b"\r\n\r\n"


def parse_record(data: bytes) -> dict:
    """Headers, type and payload of one record, as :func:`record` wrote them."""
    head, _, rest = data.partition(b"\r\n\r\n")
    headers = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(headers["Content-Length"])].partition(b"\r\n\r\n")
    size = int(http.rpartition(b"Content-Length: ")[2])
    number = lambda name: int(v) if (v := headers.get(name, "").strip("<>").removeprefix("urn:page:")) else None
    return {"page_id": number("WARC-Record-ID"), "url": headers["WARC-Target-URI"], "type": headers["WARC-Type"],
            "refers_to": number("WARC-Refers-To"), "size": size, "payload": payload,
            "digest": headers["WARC-Payload-Digest"].removeprefix("sha1:")}


def seek_table(frames: list[tuple[int, int]]) -> bytes:
    """The footer for frames of (compressed, decompressed) sizes."""
    body = b"".join(struct.pack("<II", *f) for f in frames) + struct.pack("<IBI", len(frames), 0, _FOOTER)
    return struct.pack("<II", _SKIPPABLE, len(body)) + body

TASK_BYTES = 16 << 20


class Archive:
    """Random access to the frames of one archive through its seek table."""

    def __init__(self, path: str) -> None:
        system, name = pafs.FileSystem.from_uri(path)
        self.file = system.open_input_file(name)
        size = self.file.size()
        count, _, magic = struct.unpack("<IBI", self.file.read_at(9, size - 9))
        if magic != _FOOTER:
            raise ValueError(f"{path} has no seek table")
        entries = list(struct.iter_unpack("<II", self.file.read_at(8 * count, size - 9 - 8 * count)))
        self.sizes, self.starts = entries, [0]
        for packed, _ in entries:
            self.starts.append(self.starts[-1] + packed)

    def frame(self, number: int) -> bytes:
        """The decompressed records of one frame."""
        packed, size = self.sizes[number]
        return zstandard.ZstdDecompressor().decompress(self.file.read_at(packed, self.starts[number]), max_output_size=size)


@lru_cache(maxsize=4)
def _opened(path: str) -> Archive:
    return Archive(path)


def plan_records(pages: DataFrame) -> DataFrame:
    """``pages`` with the payload's ``size`` and ``sha1`` and, for repeats, ``refers_to``.

    Of the records with one payload, that with the largest ``page_id`` keeps it; the
    others revisit it and store no payload. If that page's row repeats, each of its rows keeps it.
    """
    body = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    rows = pages.select(
        "page_id", "url", body.alias("payload"), F.octet_length(body).cast("bigint").alias("size"),
        F.sha1(body).alias("sha1"),
    )
    first = reliable_checkpoint(rows.groupBy("sha1").agg(F.max("page_id").alias("kept"), F.count("*").alias("n"))
                                .where("n > 1").select(F.col("sha1").alias("same"), "kept"))
    again = F.col("kept").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("kept"))
    return rows.join(first, rows["sha1"] == first["same"], "left").select(
        "page_id", "url", "size", "sha1", F.when(~again, F.col("payload")).alias("payload"),
        again.alias("revisit"), F.when(again, F.col("kept")).alias("refers_to"),
    )


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write a WARC record per row of ``pages`` (page_id, url, html) and return the record index.

    Archives go to ``folder``, which all executors share, under names that no other attempt of a
    task uses; the index is written with them and names only the archives of finished tasks. A
    null ``html`` is an empty payload, a null ``page_id`` an empty record id.
    """
    system, base = pafs.FileSystem.from_uri(folder)
    system.create_dir(base, recursive=True)

    def tasks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, base = pafs.FileSystem.from_uri(folder)
        packer, task = zstandard.ZstdCompressor(level=3), TaskContext.get().partitionId()
        out, path, frames, written = None, "", [], 0
        held, places, filled = [], [], 0

        def close_frame() -> pa.RecordBatch:
            nonlocal held, places, filled, written, out, path, frames
            if out is None:
                path, frames, written = f"part-{task:05d}-{uuid.uuid4().hex}.warc.zst", [], 0
                out = system.open_output_stream(f"{base}/{path}", compression=None)
            packed = packer.compress(b"".join(held))
            out.write(packed)
            ids, offsets, lengths = zip(*places, strict=True)
            rows = [pa.array(ids, pa.int64()), pa.array([path] * len(ids), pa.string()), pa.array([len(frames)] * len(ids), pa.int64()),
                    pa.array(offsets, pa.int64()), pa.array(lengths, pa.int64())]
            frames.append((len(packed), filled))
            written += len(packed)
            held, places, filled = [], [], 0
            if written >= ARCHIVE_BYTES:
                close_archive()
            return pa.RecordBatch.from_arrays(rows, ["page_id", "archive", "frame", "offset", "length"])

        def close_archive() -> None:
            nonlocal out
            if out is not None:
                out.write(seek_table(frames))
                out.close()
                out = None

        for batch in batches:
            for row in zip(*(column for column in batch.columns), strict=True):
                page_id, url, size, sha1, payload, revisit, refers_to = (v.as_py() for v in row)
                data = record(page_id, url, None if revisit else payload, size,
                              base64.b32encode(bytes.fromhex(sha1)).decode(), refers_to)
                places.append((page_id, filled, len(data)))
                held.append(data)
                filled += len(data)
                if filled >= FRAME_BYTES:
                    yield close_frame()
        if held:
            yield close_frame()
        close_archive()

    planned = plan_records(pages)
    index = f"{folder}/index.parquet"
    planned.mapInArrow(tasks, _INDEX).write.parquet(index)
    return pages.sparkSession.read.schema(_INDEX).parquet(index)


def read_archives(index: DataFrame, folder: str) -> DataFrame:
    """The records that ``index`` lists, read frame by frame from the archives in ``folder``.

    Returns page_id, url, ``payload_bytes``, ``payload_digest`` (base32 SHA-1), ``record_type``,
    ``refers_to`` and ``html`` (null for a revisit). Any part of the index will do.
    """

    def tasks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, frame = None, b""
        for batch in batches:
            ready, filled = [], 0
            for row in batch.to_pylist():
                if at != (row["archive"], row["frame"]):
                    at = row["archive"], row["frame"]
                    frame = _opened(f"{folder}/{at[0]}").frame(at[1])
                found = parse_record(frame[row["offset"] : row["offset"] + row["length"]])
                response = found["type"] == "response"
                digest = base64.b32encode(hashlib.sha1(found["payload"]).digest()).decode() if response else found["digest"]
                if digest != found["digest"]:
                    raise ValueError(f"record {found['page_id']} in {at[0]} does not match its digest")
                ready.append((found["page_id"], found["url"], found["size"], digest, found["type"], found["refers_to"],
                              found["payload"].decode("utf-8") if response else None))
                filled += row["length"]
                if filled > 8 << 20:
                    yield _rows(ready)
                    ready, filled = [], 0
            if ready:
                yield _rows(ready)

    schema = ("page_id bigint, url string, payload_bytes bigint, payload_digest string, record_type string, "
              "refers_to bigint, html string")
    # One task reads all records of a frame, so each frame is decompressed once. The index is small, so the
    # number of tasks has to follow from what the archives hold.
    parts = max(1, -(-int(index.agg(F.sum("length")).first()[0] or 0) // TASK_BYTES))
    together = index.repartition(parts, "archive", "frame").sortWithinPartitions("archive", "frame", "offset")
    return together.mapInArrow(tasks, schema)


def _rows(ready: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string()]
    names = ["page_id", "url", "payload_bytes", "payload_digest", "record_type", "refers_to", "html"]
    columns = [pa.array(c, k) for c, k in zip(zip(*ready, strict=True), kinds, strict=True)]
    return pa.RecordBatch.from_arrays(columns, names)


def archive_pages(pages: DataFrame) -> DataFrame:
    """Archive ``pages`` in a new folder under the shared checkpoint folder and read them back.

    An empty table gives no archives and no rows.
    """
    folder = run_dir(pages.sparkSession, "archives")
    return read_archives(write_archives(pages, folder), folder)
