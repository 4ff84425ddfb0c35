"""Web archives (WARC): records written from pages, and a reader that salvages damaged files.

The writer stores each payload of at least ``MIN_REVISIT_BYTES`` once; further records
with the same payload are revisits that name it.  Each record is a gzip member of its
own, so damage to one leaves the others readable.  The reader checks every record's
length, end and payload digest.  Where a check fails it looks for the next gzip member
or version line that begins a valid record, goes on from there, and reports the bytes
it skipped as a gap.

A null page counts as empty.  A page without an id gets a random record id, keeps its own
payload, and comes back without an id.  Rows equal in id and payload are written each for itself.
"""

from __future__ import annotations

import gzip
import hashlib
import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelaudit.sources.storage import run_dir, written

MIN_REVISIT_BYTES = 1000
RECORDS_PER_FILE = 5000  # bounds what a reading task holds
DATE = "2024-01-01T00:00:00Z"
_VERSION = re.compile(rb"WARC/1\.[01]\r\n")
_MEMBER = b"\x1f\x8b\x08"
_END = b"\r\n\r\n"
RECORD_SCHEMA = "path string, offset long, length long, gap boolean, headers map<string,string>, http map<string,string>, payload binary"


def plan_records(pages: DataFrame, key: str = "page_id", body: str = "html") -> DataFrame:
    """``key``, ``url``, ``payload``, ``digest``, ``size`` and ``refers_to`` (the key of the stored copy, for revisits)."""
    records = pages.select(F.col(key).alias("id"), "url", F.coalesce(body, F.lit("")).alias("payload"))
    records = records.select("*", F.sha1("payload").alias("digest"), F.octet_length("payload").cast("long").alias("size"))
    copies = (records.filter(F.col("size") >= MIN_REVISIT_BYTES).groupBy("digest")
              .agg(F.max("id").alias("stored"), F.count("*").alias("n")).filter("n > 1").select("digest", "stored"))
    joined = records.join(written(copies, "warc-copies"), "digest", "left")
    return joined.select("id", "url", "payload", "digest", "size", F.when(F.col("id").isNotNull() & (F.col("stored") != F.col("id")), F.col("stored")).alias("refers_to"))


def _open_member(record: bytes) -> bytes:
    """A record as a gzip member without its last byte, which is always zero.

    A member ends in its content's length, lowest byte first, so only contents of
    16 MiB and more can end otherwise; an empty member after them ends in zero again.
    """
    member = gzip.compress(record, 6, mtime=0)
    return (member if member[-1] == 0 else member + gzip.compress(b"", mtime=0))[:-1]


def _compressed(stream: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in stream:
        members, size = [], 0
        for record in batch.column(0):
            members.append(_open_member(record.as_py()))
            size += len(members[-1])
            if size > 4 << 20:
                yield pa.RecordBatch.from_arrays([pa.array(members, pa.binary())], ["value"])
                members, size = [], 0
        if members:
            yield pa.RecordBatch.from_arrays([pa.array(members, pa.binary())], ["value"])


def write_archives(records: DataFrame, path: str) -> None:
    """Write planned records as WARC files, each record a gzip member; Spark names the files ``.txt``."""
    line = F.lit("\r\n")
    revisit = F.col("refers_to").isNotNull()
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), F.col("size").cast("string"), F.lit("\r\n\r\n"))
    record_id = lambda c: F.concat(F.lit("<urn:record:"), c.cast("string"), F.lit(">"))
    head = F.concat(
        F.lit("WARC/1.0\r\nWARC-Type: "), F.when(revisit, "revisit").otherwise("response"), line,
        F.lit("WARC-Record-ID: "), F.coalesce(record_id(F.col("id")), F.expr("concat('<urn:uuid:', uuid(), '>')")), line, F.lit(f"WARC-Date: {DATE}\r\n"),
        F.coalesce(F.concat(F.lit("WARC-Target-URI: "), F.regexp_replace("url", r"\s", ""), line), F.lit("")),
        F.coalesce(F.concat(F.lit("WARC-Refers-To: "), record_id(F.col("refers_to")), F.lit("\r\nWARC-Profile: http://netpreserve.org/warc/1.0/revisit/identical-payload-digest\r\n")), F.lit("")),
        F.lit("WARC-Payload-Digest: sha1:"), F.col("digest"), line, F.lit("Content-Type: application/http; msgtype=response\r\nContent-Length: "),
        (F.octet_length(http) + F.when(revisit, 0).otherwise(F.col("size"))).cast("string"), F.lit("\r\n\r\n"))
    text = F.concat(head, http, F.when(revisit, "").otherwise(F.col("payload")), F.lit("\r\n\r\n"))
    members = records.select(text.cast("binary").alias("value")).mapInArrow(_compressed, "value binary")
    # the separator is the zero byte that each member lacks
    members.select(F.col("value").cast("string")).write.option("lineSep", "\0").option("maxRecordsPerFile", RECORDS_PER_FILE).text(path)


def _fields(head: bytes) -> dict[str, str]:
    lines = head.decode("utf-8", "replace").split("\r\n")[1:]
    return {k.strip().lower(): v.strip() for k, colon, v in (x.partition(":") for x in lines) if colon}


def _record(data: bytes, at: int) -> tuple[int, dict, dict, bytes] | None:
    """The record that begins at ``at``, or None if a check fails: its end, headers, HTTP headers and payload."""
    if not _VERSION.match(data, at):
        return None
    head_end = data.find(_END, at)
    headers = _fields(data[at:head_end]) if head_end >= 0 else {}
    size = headers.get("content-length", "")
    if not (size.isascii() and size.isdigit()):
        return None
    start = head_end + len(_END)
    end = start + int(size)
    if data[end:end + len(_END)] != _END:
        return None
    block, http = data[start:end], {}
    if headers.get("content-type", "").startswith("application/http"):
        top, _, block = block.partition(_END)
        http = _fields(top)
    digest = headers.get("warc-payload-digest", "")
    if headers.get("warc-type") != "revisit" and digest.startswith("sha1:") and len(digest) == 45 and hashlib.sha1(block).hexdigest() != digest[5:].lower():
        return None
    return end + len(_END), headers, http, block


def parse_records(data: bytes) -> Iterator[tuple]:
    """(offset, length, gap, headers, http, payload) for each valid record and each skipped range."""
    at = 0
    while at < len(data):
        found = _record(data, at)
        if found:
            yield at, found[0] - at, False, *found[1:]
            at = found[0]
            continue
        after = at
        while version := _VERSION.search(data, after + 1):
            after = version.start()
            if _record(data, after):
                break
        else:
            after = len(data)
        yield at, after - at, True, {}, {}, None
        at = after


def _inflate(data: bytes, at: int) -> tuple[bytes, int, bool]:
    """What the gzip member at ``at`` holds, where it ends, and whether it is whole; a damaged one gives what comes before the damage."""
    stream, parts, read, step = zlib.decompressobj(31), [], at, 65536
    while not stream.eof and read < len(data):
        before = stream.copy()
        try:
            parts.append(stream.decompress(data[read:read + step]))
            read += step
        except zlib.error:
            if step == 1:
                return b"".join(parts), at, False
            stream, step = before, step // 16  # an error discards what its input held before the damage
    return b"".join(parts), min(read, len(data)) - len(stream.unused_data), stream.eof


def parse_archive(data: bytes) -> Iterator[tuple]:
    """The records and gaps of an archive, compressed or not; offsets in compressed files are those of the member."""
    if not data.startswith(_MEMBER) and _VERSION.match(data):
        yield from parse_records(data)
        return
    at = 0
    while at < len(data):
        content, end, whole = _inflate(data, at) if data.startswith(_MEMBER, at) else (b"", at, False)
        if whole:
            for _, length, gap, *rest in parse_records(content):
                yield at, length, gap, *rest
            at = end
            continue
        for _, length, gap, *rest in parse_records(content):
            if not gap:
                yield at, length, gap, *rest
        after = at
        while (after := data.find(_MEMBER, after + 1)) >= 0:
            if _VERSION.match(_inflate(data[:after + 65536], after)[0]):
                break
        version = None if content else _VERSION.search(data, at)
        if version and (after < 0 or version.start() < after):  # uncompressed records after the damage
            stop = after if after >= 0 else len(data)
            if version.start() > at:
                yield at, version.start() - at, True, {}, {}, None
            for offset, *rest in parse_records(data[version.start():stop]):
                yield version.start() + offset, *rest
        else:
            yield at, (after if after >= 0 else len(data)) - at, True, {}, {}, None
        at = after if after >= 0 else len(data)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """All records of the archives under ``path``, and a row with ``gap`` set for each range that had to be skipped."""
    kinds = [("path", pa.string()), ("offset", pa.int64()), ("length", pa.int64()), ("gap", pa.bool_()),
             ("headers", pa.map_(pa.string(), pa.string())), ("http", pa.map_(pa.string(), pa.string())), ("payload", pa.binary())]

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        columns = [pa.array([list(v.items()) if isinstance(v, dict) else v for v in values], kind) for values, (_, kind) in zip(zip(*rows), kinds)]
        return pa.RecordBatch.from_arrays(columns, [name for name, _ in kinds])

    def read(stream: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in stream:
            for name, content in zip(batch.column(0), batch.column(1)):
                rows, size = [], 0
                for row in parse_archive(content.as_py()):
                    rows.append((name.as_py(), *row))
                    size += len(row[-1] or b"")
                    if size > 4 << 20:
                        yield batch_of(rows)
                        rows, size = [], 0
                if rows:
                    yield batch_of(rows)

    return spark.read.format("binaryFile").load(path).select("path", "content").mapInArrow(read, RECORD_SCHEMA)


def archive_pages(pages: DataFrame, path: str | None = None) -> DataFrame:
    """Write every page to archives, read them back, and list the records by page."""
    path = path or run_dir(pages.sparkSession, "warc")
    write_archives(plan_records(pages), path)
    number = lambda name: F.regexp_extract(F.col("headers")[name], r"<urn:record:(-?\d+)>", 1).try_cast("long")
    records = read_archives(pages.sparkSession, path).filter("not gap")
    stored = F.col("headers")["warc-type"] == "response"
    return records.select(
        number("warc-record-id").alias("page_id"),
        F.when(stored, F.octet_length("payload").cast("long")).otherwise(F.col("http")["content-length"].cast("long")).alias("payload_bytes"),
        F.when(stored, F.sha1("payload")).otherwise(F.substring(F.col("headers")["warc-payload-digest"], 6, 40)).alias("payload_digest"),
        F.col("headers")["warc-type"].alias("record_type"), number("warc-refers-to").alias("refers_to"))
