"""Archives hold every page exactly, once per payload, and are valid Zstandard streams."""

import base64
import glob
import hashlib
import io

import zstandard

from cohortkit.llm.warc import BETWEEN, read_archives, write_archives

SCHEMA = "page_id long, url string, html string, payload string"


def rows():
    separator = BETWEEN.decode()
    made = [(i, f"http://h{i % 3}.example/{i}", f"<html><body><p>page {i % 40} é</p></body></html>", "x")
            for i in range(200)]
    return made + [(900, None, None, None), (901, "u", "", None), (902, "u\r\nX: y", separator * 3 + "a", None),
                   (903, "u", "z" * 300_000, None), (903, "u", "z" * 300_000, None), (None, "u", "alone", None)]


def test_round_trip_and_revisits(spark, tmp_path):
    pages = rows()
    write_archives(spark.createDataFrame(pages, SCHEMA), f"{tmp_path}/out")
    got = read_archives(spark, f"{tmp_path}/out").collect()
    largest = {}
    for page_id, _, html, _ in pages:
        largest[html or ""] = max(largest.get(html or "", -1), -1 if page_id is None else page_id)
    want = []
    for page_id, _, html, _ in pages:
        data = (html or "").encode()
        digest = base64.b32encode(hashlib.sha1(data).digest()).decode()
        first = largest[html or ""]
        own = first in (-1, page_id)
        want.append((page_id, data if own else None, len(data), digest, "response" if own else "revisit",
                     None if own else first))
    assert sorted(map(repr, want)) == sorted(repr((
        r.page_id, None if r.payload is None else bytes(r.payload), r.payload_bytes, r.payload_digest,
        r.record_type, r.refers_to)) for r in got)


def test_files_open_with_plain_zstandard(spark, tmp_path):
    pages = [(i, "u", "".join(chr(97 + (i * k) % 26) for k in range(2000)), None) for i in range(60)]
    write_archives(spark.createDataFrame(pages, SCHEMA).coalesce(1), f"{tmp_path}/out")
    data = open(glob.glob(f"{tmp_path}/out/part-*")[0], "rb").read()
    size = int.from_bytes(data[4:8], "little")
    shared = zstandard.ZstdCompressionDict(data[8:8 + size])
    stream = zstandard.ZstdDecompressor(dict_data=shared).stream_reader(
        io.BytesIO(data[8 + size:]), read_across_frames=True).read()
    assert stream.count(b"WARC-Type: ") == 60


def test_no_pages(spark, tmp_path):
    write_archives(spark.createDataFrame([], SCHEMA), f"{tmp_path}/out")
    assert read_archives(spark, f"{tmp_path}/out").count() == 0
