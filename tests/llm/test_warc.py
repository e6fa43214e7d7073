"""WARC archives give back every page, and each record can be read on its own."""

import base64
import hashlib
import io

import zstandard

from corpuskit.llm import warc
from corpuskit.session import run_dir

SCHEMA = "page_id bigint, url string, html string, size string"


def test_round_trip(spark):
    long = "<p>é</p>" * 200_000
    rows = [(i, f"http://a.example/{i}", f"<p>{i % 7}</p>\r\n\r\n", None) for i in range(60)]
    rows += [(100, None, None, "x"), (101, "u\r\nv", "", "x"), (102, "l", long, "x"), (5, "http://a.example/5", rows[5][2], None)]
    rows += [(None, "no id", "text of its own", None)]
    folder = run_dir(spark, "test-archives")
    index = warc.write_archives(spark.createDataFrame(rows, SCHEMA).repartition(3), folder)
    got = warc.read_archives(index, folder).collect()
    assert len(got) == len(rows)
    kept = {}
    for page_id, _, html, _ in rows:
        kept[html or ""] = max(kept.get(html or "", -1), -1 if page_id is None else page_id)
    pages = {r[0]: r[2] or "" for r in rows}
    for r in got:
        body = pages[r["page_id"]].encode()
        assert r["payload_bytes"] == len(body)
        assert r["payload_digest"] == base64.b32encode(hashlib.sha1(body).digest()).decode()
        if r["record_type"] == "response":
            assert r["refers_to"] is None and r["html"] == pages[r["page_id"]]
            assert kept[r["html"]] == (-1 if r["page_id"] is None else r["page_id"])
        else:
            assert r["refers_to"] == kept[pages[r["page_id"]]]
    assert {r["html"] for r in got if r["record_type"] == "response"} == set(kept)
    one = warc.read_archives(index.where("page_id = 102"), folder).first()
    assert one["html"] == long


def test_plain_readers_pass_over_the_seek_table():
    frames = [zstandard.compress(b"one"), zstandard.compress(b"two!")]
    data = b"".join(frames) + warc.seek_table([(len(frames[0]), 3), (len(frames[1]), 4)])
    assert zstandard.ZstdDecompressor().stream_reader(io.BytesIO(data), read_across_frames=True).read() == b"onetwo!"


def test_no_pages(spark):
    assert warc.archive_pages(spark.createDataFrame([], SCHEMA)).count() == 0
