"""WARC archives of web pages, one Zstandard frame per record under a shared dictionary.

A dictionary is built from records of the archive, stands in a skippable frame at the
start of every file and serves all of its records, which stay readable one by one.
Spark's own text writer stores the frames on whatever storage a path names and
commits them per task; its line separator is an empty skippable frame, so each file is
a valid Zstandard stream and can still be split between records when it is read.
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.llm.store import saved

DICTIONARY_BYTES = 112_640
SAMPLE_RECORDS, SAMPLE_RECORD_BYTES = 300, 65_536
_DICTIONARY_FRAME = struct.pack("<I", 0x184D2A5D)
BETWEEN = struct.pack("<II", 0x184D2A50, 0)  # an empty skippable frame; all ASCII
SCHEMA = ("page_id long, url string, payload binary, payload_bytes long, payload_digest string, "
          "record_type string, refers_to long")


def _digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _name(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str,
           chunked: bool = False) -> bytes:
    """One WARC record: a response, or a revisit of the record with an equal payload."""
    http = [f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}"]
    body = payload if refers_to is None else b""
    if chunked and body:
        http.append("Transfer-Encoding: chunked")
        cuts = [0, *(m.start() + 4 for m in re.finditer(re.escape(BETWEEN), body)), len(body)]
        parts = [body[a:b] for a, b in zip(cuts, cuts[1:])]
        body = b"".join(b"%x\r\n%s\r\n" % (len(x), x) for x in parts) + b"0\r\n\r\n"
    block = "\r\n".join([*http, "", ""]).encode() + body
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
            f"WARC-Record-ID: {_name(page_id)}", f"WARC-Date: {date}",
            f"WARC-Target-URI: {re.sub(r'[\r\n]', ' ', url or '')}",
            f"WARC-Payload-Digest: sha1:{_digest(payload)}"]
    if refers_to is not None:
        head += [f"WARC-Refers-To: {_name(refers_to)}",
                 "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    head += ["Content-Type: application/http;msgtype=response", f"Content-Length: {len(block)}", "", ""]
    return "\r\n".join(head).encode() + block + b"\r\n\r\n"


def parse(data: bytes) -> tuple:
    """Fields of one record, in the order of the result's columns."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode("utf-8", "replace").split("\r\n")[1:])
    http, _, body = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    if b"\r\nTransfer-Encoding: chunked" in http:
        whole, at = [], 0
        while size := int(body[at:body.index(b"\r\n", at)], 16):
            at = body.index(b"\r\n", at) + 2
            whole.append(body[at:at + size])
            at += size + 2
        body = b"".join(whole)
    page, refers = (re.search(r"\d+|-\d+", fields.get(x, "")) for x in ("WARC-Record-ID", "WARC-Refers-To"))
    revisit = fields["WARC-Type"] == "revisit"
    size = int(re.search(rb"Content-Length: (\d+)", http)[1]) if revisit else len(body)
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    if not revisit and _digest(body) != digest:
        raise ValueError(f"record {fields['WARC-Record-ID']} does not match its digest")
    return (int(page[0]) if page else None, fields["WARC-Target-URI"], None if revisit else body, size,
            digest, fields["WARC-Type"], int(refers[0]) if refers else None)


def build_dictionary(pages: DataFrame, date: str) -> bytes:
    """A dictionary from a bounded sample of records, or nothing if they are too few."""
    some = pages.filter(F.octet_length("html").between(1, SAMPLE_RECORD_BYTES)).select("page_id")
    some = some.orderBy(F.xxhash64("page_id")).limit(SAMPLE_RECORDS)
    rows = pages.join(F.broadcast(some), "page_id", "left_semi").limit(SAMPLE_RECORDS).collect()
    records = [record(r.page_id, r.url, bytes(r.html), None, date) for r in rows
               if len(r.html) <= SAMPLE_RECORD_BYTES]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, records).as_bytes() if len(records) > 9 else b""
    except zstandard.ZstdError:
        return b""


def write_archives(pages: DataFrame, path: str, least_bytes: int = 0,
                   date: str = "1970-01-01T00:00:00Z") -> None:
    """Write one record per row of ``pages`` (page_id, url, html) below ``path``.

    Of records with equal payloads of at least ``least_bytes`` bytes, the one with the
    largest page_id holds the payload and the others revisit it. A null html is an empty
    payload; rows that repeat the largest page_id all hold the payload; a null page_id
    never counts as the largest unless all are null. Each task writes one archive; an
    empty table writes none.
    """
    rows = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"),
                        F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary").alias("html"))
    dictionary = build_dictionary(rows, date)
    digest = F.when(F.octet_length("html") >= least_bytes, F.unhex(F.sha1("html")))
    repeated = saved(rows.select(digest.alias("same"), "page_id").filter("same is not null")
                     .groupBy("same").agg(F.max("page_id").alias("first_id"), F.count("*").alias("n"))
                     .filter("n > 1").drop("n"), "repeated-payloads")
    joined = rows.withColumn("same", digest).join(repeated, "same", "left").select(
        "page_id", "url", "html", F.when(~F.col("page_id").eqNullSafe(F.col("first_id")),
                                         F.col("first_id")).alias("refers_to"))

    def frames(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shared = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
        compressor = zstandard.ZstdCompressor(level=3, dict_data=shared)
        lead = [_DICTIONARY_FRAME + struct.pack("<I", len(dictionary)) + dictionary] if dictionary else []
        for batch in batches:
            for low in range(0, batch.num_rows, 200):
                out = lead
                for row in batch.slice(low, 200).to_pylist():
                    frame = compressor.compress(record(*row.values(), date))
                    if BETWEEN in frame:  # the payload holds the separator itself
                        frame = compressor.compress(record(*row.values(), date, chunked=True))
                    out.append(frame)
                yield pa.RecordBatch.from_arrays([pa.array(out, pa.binary())], names=["value"])
                lead = []

    (joined.mapInArrow(frames, "value binary").select(F.col("value").cast("string"))
     .write.option("lineSep", BETWEEN.decode()).option("compression", "none")
     .option("maxRecordsPerFile", 0).text(path))


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Read archives of ``write_archives`` back, one row per record.

    Returns page_id, url, payload (null for a revisit), payload_bytes, payload_digest
    (base32 SHA-1), record_type and refers_to. Payloads are checked against their
    digests. The dictionaries, one per archived table, are read first.
    """
    stored = spark.read.option("lineSep", BETWEEN.decode()).text(path).select(
        F.col("value").cast("binary").alias("value"))
    is_dictionary = F.substring("value", 1, 4) == F.lit(_DICTIONARY_FRAME)
    dictionaries = [bytes(r.value)[8:] for r in stored.filter(is_dictionary).distinct().collect()]

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = {d.dict_id(): zstandard.ZstdDecompressor(dict_data=d)
                 for d in map(zstandard.ZstdCompressionDict, dictionaries)}
        known[0] = zstandard.ZstdDecompressor()
        names = [x.split()[0] for x in SCHEMA.split(", ")]
        kinds = [pa.int64(), pa.string(), pa.binary(), pa.int64(), pa.string(), pa.string(), pa.int64()]
        for batch in batches:
            for low in range(0, batch.num_rows, 200):
                rows = [parse(known[zstandard.get_frame_parameters(x).dict_id].decompress(x))
                        for x in batch.column(0).slice(low, 200).to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([r[i] for r in rows], kind) for i, kind in enumerate(kinds)], names=names)

    return stored.filter(~is_dictionary & (F.octet_length("value") > 0)).mapInArrow(records, SCHEMA)
