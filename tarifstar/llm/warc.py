"""WARC archives of web pages: writing one record per page, and reading them back in sequence.

Every record is a gzip member of its own, so an archive can be read from any
record on.  Pages with the same payload are stored once: the one with the
largest page_id as a response, the others as revisits that refer to it.  The
compressed response of each page is made before the pages are brought together
by digest, so payloads move in compressed form only.

Archives are written to and read from a shared folder by the tasks themselves.
Each attempt of a task writes files of its own, and only those in the stored
list of archives count, so a repeated attempt does no harm.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid
import zlib
from collections.abc import Iterable, Iterator
from datetime import datetime, timezone
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarifstar.llm.batches import in_slices
from tarifstar.sources.storage import materialize

#: Size from which a task begins the next archive.
ARCHIVE_BYTES = 256 << 20
_READ_BYTES = 64 << 10
_END = b"\r\n\r\n"


def file_system(location: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a folder or file, given as a path or URI (``file:``, ``hdfs:``, ``s3:``, ...)."""
    if location.startswith("file:"):
        location = "/" + location.removeprefix("file:").lstrip("/")
    return (fs.LocalFileSystem(), location) if location.startswith("/") else fs.FileSystem.from_uri(location)


def digest_of(payload: bytes) -> str:
    """SHA-1 in base32, as WARC headers give it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record_id(page_id: int | None, digest: str) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}:{digest}>"


def record(page_id: int | None, url: str | None, digest: str, size: int, payload: bytes | None, refers_to: int | None, date: str) -> bytes:
    """A WARC record as a gzip member: a response with its payload, or a revisit (``payload`` None)."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    block = http + (payload or b"")
    head = {
        "WARC-Type": "revisit" if payload is None else "response",
        "WARC-Record-ID": record_id(page_id, digest),
        "WARC-Date": date,
        "WARC-Target-URI": quote(url, safe="%/:?#[]@!$&'()*+,;=~") if url else "urn:page:unknown",
        "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Block-Digest": f"sha1:{digest_of(block)}",
    }
    if payload is None:
        head["WARC-Refers-To"] = record_id(refers_to, digest)
        head["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
    head |= {"Content-Type": "application/http; msgtype=response", "Content-Length": str(len(block))}
    lines = "".join(f"{k}: {v}\r\n" for k, v in head.items())
    return gzip.compress(b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + block + _END, 6, mtime=0)


def _headers(lines: bytes) -> dict[str, str]:
    return {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in lines.decode().split("\r\n")[1:])}


class _Members:
    """Reads decompressed bytes of one gzip member after another, a block at a time."""

    def __init__(self, stream: BinaryIO):
        self.stream, self.raw = stream, b""

    def next_member(self) -> bool:
        """Go to the next member; False at the end of the archive."""
        self.raw = self.raw or self.stream.read(_READ_BYTES)
        self.inflate, self.data = zlib.decompressobj(wbits=31), bytearray()
        return bool(self.raw)

    def _more(self) -> bool:
        if self.inflate.eof:
            return False
        self.raw = self.inflate.unconsumed_tail or self.raw or self.stream.read(_READ_BYTES)
        if not self.raw:
            raise ValueError("the archive ends within a record")
        self.data += self.inflate.decompress(self.raw, _READ_BYTES)
        self.raw = self.inflate.unused_data if self.inflate.eof else b""
        return True

    def until(self, mark: bytes) -> bytes:
        """The bytes before ``mark``, which is dropped."""
        seen = 0
        while (at := self.data.find(mark, max(0, seen - len(mark)))) < 0:
            seen = len(self.data)
            if not self._more():
                raise ValueError("a record has no complete header")
        found = bytes(self.data[:at])
        del self.data[: at + len(mark)]
        return found

    def exactly(self, size: int) -> bytes:
        while len(self.data) < size:
            if not self._more():
                raise ValueError("a record is shorter than its Content-Length")
        found = bytes(self.data[:size])
        del self.data[:size]
        return found

    def finish(self) -> None:
        """Check that nothing but the record's end follows."""
        while self._more():
            pass
        if bytes(self.data) != _END:
            raise ValueError("a record is longer than its Content-Length")


def read_records(stream: BinaryIO) -> Iterator[dict]:
    """Records of an archive in sequence; ValueError if framing or a digest is wrong."""
    members = _Members(stream)
    while members.next_member():
        head = _headers(members.until(_END))
        block = members.exactly(int(head["content-length"]))
        members.finish()
        if head["warc-block-digest"] != f"sha1:{digest_of(block)}":
            raise ValueError(f"{head['warc-record-id']}: the block doesn't match its digest")
        http, _, payload = block.partition(_END)
        digest = head["warc-payload-digest"].removeprefix("sha1:")
        response = head["warc-type"] == "response"
        size = int(_headers(http)["content-length"])
        if response and (len(payload) != size or digest_of(payload) != digest):
            raise ValueError(f"{head['warc-record-id']}: the payload doesn't match its digest")
        number = [x.split(":")[2] if x else "" for x in (head["warc-record-id"], head.get("warc-refers-to", ""))]
        yield {
            "page_id": int(number[0]) if number[0] else None,
            "url": head["warc-target-uri"],
            "payload_bytes": size,
            "payload_digest": digest,
            "record_type": head["warc-type"],
            "refers_to": int(number[1]) if number[1] else None,
            "payload": payload if response else None,
        }


def _responses(date: str):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            digests, sizes, members = [], [], []
            for page_id, url, html in zip(*(batch.column(c).to_pylist() for c in ("page_id", "url", "html"))):
                payload = (html or "").encode("utf-8", "surrogatepass")
                digests.append(digest_of(payload)), sizes.append(len(payload))
                members.append(record(page_id, url, digests[-1], sizes[-1], payload, None, date))
            hexadecimal = [base64.b32decode(d).hex() for d in digests]
            columns = [batch.column("page_id"), batch.column("url"), *(pa.array(x, pa.string()) for x in (hexadecimal, digests))]
            yield pa.record_batch([*columns, pa.array(sizes, pa.int64()), pa.array(members, pa.binary())], names=["page_id", "url", "sha1", "digest", "size", "member"])

    return run


def _archived(folder: str, date: str, archive_bytes: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = file_system(folder)
        out, path, count, written = None, "", 0, 0

        def closed() -> pa.RecordBatch:
            out.close()
            return pa.record_batch([pa.array([path]), pa.array([count], pa.int64())], names=["archive", "n_records"])

        for batch in in_slices(batches):
            for r in batch.to_pylist():
                if out is None:
                    path, count, written = f"{folder}/pages-{uuid.uuid4().hex}.warc.gz", 0, 0
                    files.create_dir(root, recursive=True)
                    out = files.open_output_stream(f"{root}/{path.rpartition('/')[2]}", compression=None)
                member = r["member"] or record(r["page_id"], r["url"], r["digest"], r["size"], None, r["keeper"], date)
                out.write(member)
                count, written = count + 1, written + len(member)
                if written >= archive_bytes:
                    yield closed()
                    out = None
        if out is not None:
            yield closed()

    return run


def write_archives(pages: DataFrame, folder: str, archive_bytes: int = ARCHIVE_BYTES) -> DataFrame:
    """Write one record per row of ``pages`` (page_id, url, html) under ``folder``; returns the list of archives.

    ``folder`` must be shared by all executors.  A null html is an empty
    payload.  Rows with the largest page_id of a payload are responses, all of
    them if it is repeated; a missing page_id is smaller than any other.  Other
    columns are ignored.
    """
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    responses = pages.select("page_id", "url", "html").mapInArrow(_responses(date), "page_id bigint, url string, sha1 string, digest string, size bigint, member binary")
    keepers = pages.groupBy(F.sha1(F.coalesce("html", F.lit("")).cast("binary")).alias("sha1")).agg(F.max("page_id").alias("keeper"))
    kept = F.col("page_id").eqNullSafe(F.col("keeper"))
    records = responses.join(keepers, "sha1").select("page_id", "url", "digest", "size", "keeper", F.when(kept, F.col("member")).alias("member"))
    return materialize(records.mapInArrow(_archived(f"{folder}/archives", date, archive_bytes), "archive string, n_records bigint"), f"{folder}/list")


def read_archives(spark: SparkSession, archives: DataFrame, payloads: bool = True) -> DataFrame:
    """Records of the listed ``archives`` (archive): page_id, url, payload_bytes, payload_digest, record_type, refers_to, payload.

    ``payload`` is null for revisits, and for all records without ``payloads``,
    which are then checked and left behind in the tasks.  A damaged archive
    stops the job.
    """
    types = {"page_id": pa.int64(), "url": pa.string(), "payload_bytes": pa.int64(), "payload_digest": pa.string(), "record_type": pa.string(), "refers_to": pa.int64(), "payload": pa.binary()}

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def batch_of(rows: list[dict]) -> pa.RecordBatch:
            return pa.record_batch({c: pa.array([r[c] for r in rows], t) for c, t in types.items()})

        for batch in batches:
            for archive in batch.column("archive").to_pylist():
                files, path = file_system(archive)
                rows: list[dict] = []
                with files.open_input_stream(path, compression=None) as stream:
                    for r in read_records(stream):
                        rows.append(r if payloads else r | {"payload": None})
                        if len(rows) == 256:
                            yield batch_of(rows)
                            rows = []
                yield batch_of(rows)

    schema = "page_id bigint, url string, payload_bytes bigint, payload_digest string, record_type string, refers_to bigint, payload binary"
    # One task per archive, or nearly so.
    return archives.select("archive").repartition(max(1, archives.count())).mapInArrow(run, schema)
