"""Round trips of pages through archives, and archives that were damaged on purpose."""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import zlib

import pytest

from tarifstar.llm.warc import digest_of, read_archives, read_records, record, write_archives

SCHEMA = "page_id bigint, url string, html string, digest string, member string"


def test_round_trip(spark, scratch):
    big = "<p>é</p>" * 40_000
    pages = [(1, "http://a.example/x y", "same"), (9, "http://b.example/é", "same"), (4, None, "same"), (2, "u\r\nX: 1", big), (3, "u", None), (5, "u", ""), (6, "u", "\r\n\r\n")]
    pages += [(9, "again", "same"), (None, "no id", "same"), (None, "no id", "alone")]
    df = spark.createDataFrame([(*p, "", "") for p in pages], SCHEMA).repartition(3)
    archives = write_archives(df, scratch, archive_bytes=300)
    assert archives.agg({"n_records": "sum"}).first()[0] == len(pages)
    rows = read_archives(spark, archives).collect()
    largest = {}
    for i, _, html in pages:
        largest[html or ""] = max(largest.get(html or "", -1), -1 if i is None else i)

    def expected(i, html):
        data = (html or "").encode()
        top = largest[html or ""]
        response = (-1 if i is None else i) == top
        digest = base64.b32encode(hashlib.sha1(data).digest()).decode()
        return (i or 0, len(data), digest, "response" if response else "revisit", 0 if response else top, data if response else b"")

    got = sorted((r.page_id or 0, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to or 0, bytes(r.payload or b"")) for r in rows)
    assert got == sorted(expected(i, h) for i, _, h in pages)
    assert all(r.payload is None for r in read_archives(spark, archives, payloads=False).collect())


def test_no_pages(spark, scratch):
    archives = write_archives(spark.createDataFrame([], SCHEMA), scratch)
    assert read_archives(spark, archives).collect() == []


def test_damaged_archives_are_refused():
    # Deliberately corrupted records.
    payload = b"some payload"
    good = record(1, "u", digest_of(payload), len(payload), payload, None, "2024-01-01T00:00:00Z")
    assert len(list(read_records(io.BytesIO(good * 3)))) == 3
    plain = gzip.decompress(good)
    for bad in (good[:-20], gzip.compress(plain.replace(b"some", b"same")), gzip.compress(plain + b"x"), gzip.compress(plain[:-9]), good + b"no gzip"):
        with pytest.raises((ValueError, zlib.error)):
            list(read_records(io.BytesIO(bad)))
