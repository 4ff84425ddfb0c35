"""Web archives: round trips, revisits, and salvage of files damaged for the test."""

from __future__ import annotations

import gzip
import hashlib
import random

from panelaudit.llm import warc


def record(number, body, digest=None):
    digest = digest or hashlib.sha1(body).hexdigest()
    return (f"WARC/1.0\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:record:{number}>\r\nWARC-Payload-Digest: sha1:{digest}\r\n"
            f"Content-Length: {len(body)}\r\n\r\n").encode() + body + b"\r\n\r\n"


def ids(rows):
    return [r[3]["warc-record-id"] for r in rows if not r[2]]


def test_salvage_after_damage():
    one, two, three = record(1, b"first"), record(2, b"WARC/1.0\r\nnot a record"), record(3, b"third")
    assert ids(warc.parse_archive(one + two + three)) == ["<urn:record:1>", "<urn:record:2>", "<urn:record:3>"]
    broken = record(2, b"changed", digest="0" * 40)
    found = list(warc.parse_archive(one + broken + three))
    assert ids(found) == ["<urn:record:1>", "<urn:record:3>"]
    assert [r[:2] for r in found if r[2]] == [(len(one), len(broken))]
    cut = list(warc.parse_archive(one + two[:40] + three + one[:-6]))  # a torn record, and a torn end
    assert ids(cut) == ["<urn:record:1>", "<urn:record:3>"] and sum(r[1] for r in cut) == len(one) + 40 + len(three) + len(one) - 6
    assert list(warc.parse_archive(b"")) == []


def test_salvage_of_gzip_members():
    parts = [gzip.compress(record(i, bytes([65 + i]) * 3000)) for i in range(4)]
    torn = bytearray(parts[1])
    torn[len(torn) // 2] ^= 0xFF
    found = list(warc.parse_archive(parts[0] + bytes(torn) + parts[2] + parts[3]))
    assert ids(found) == ["<urn:record:0>", "<urn:record:2>", "<urn:record:3>"]
    assert [r[:2] for r in found if r[2]] == [(len(parts[0]), len(parts[1]))]


def test_salvage_before_damage_in_one_member():
    rng = random.Random(4)
    records = [record(i, rng.randbytes(2000)) for i in range(12)]
    data = bytearray(gzip.compress(b"".join(records)))
    data[-8] ^= 0xFF  # the checksum, damaged for the test
    assert len(ids(warc.parse_archive(bytes(data)))) == 12


def test_salvage_of_written_archives(spark, tmp_path):
    rng = random.Random(6)
    pages = [(i, f"http://a/{i}", rng.randbytes(400).hex()) for i in range(40)] + [(40, "http://a/zeros", "0" * (17 << 20))]
    path = str(tmp_path / "archives")
    warc.write_archives(warc.plan_records(spark.createDataFrame(pages, "page_id long, url string, html string").coalesce(1)), path)
    whole = {f: f.read_bytes() for f in (tmp_path / "archives").glob("part-*")}
    assert all(gzip.decompress(data).startswith(b"WARC/1.0") for data in whole.values())
    file, data = max(whole.items(), key=lambda x: len(x[1]))
    before = ids(warc.parse_archive(data))
    damaged = bytearray(data)
    damaged[len(data) // 3:len(data) // 3 + 4] = b"\xff\xff\xff\xff"  # damaged for the test
    after = ids(warc.parse_archive(bytes(damaged)))
    assert len(before) > 3 and len(after) >= len(before) - 2 and after[-1] == before[-1]
    assert sum(len(ids(warc.parse_archive(x))) for x in whole.values()) == len(pages)


def test_pages_round_trip(spark):
    long, longest = "é" * 600, "WARC/1.0\r\n\r\n" * 300
    bodies = [long, None, "", long, "short", "short", longest, long, longest]
    rows = [(i, "http://a/\nb" if i % 2 else None, b, "x") for i, b in enumerate(bodies)]
    got = {r.page_id: r for r in warc.archive_pages(spark.createDataFrame(rows, "page_id long, url string, html string, digest string")).collect()}
    assert len(got) == len(rows)
    for i, _, body, _ in rows:
        data = (body or "").encode()
        last = max(j for j, b in enumerate(bodies) if (b or "") == (body or ""))
        revisit = len(data) >= 1000 and last != i
        assert (got[i].payload_bytes, got[i].payload_digest) == (len(data), hashlib.sha1(data).hexdigest())
        assert (got[i].record_type, got[i].refers_to) == (("revisit", last) if revisit else ("response", None))


def test_pages_without_id(spark):
    rows = [(1, None, "a" * 2000), (None, None, "a" * 2000), (None, None, "b" * 2000), (None, "http://a/", "b" * 2000), (None, None, None)]
    got = warc.archive_pages(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert sorted((r.page_id or 0, r.payload_bytes, r.record_type) for r in got) == [(0, 0, "response")] + [(0, 2000, "response")] * 3 + [(1, 2000, "response")]


def test_no_pages(spark):
    assert warc.archive_pages(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0
