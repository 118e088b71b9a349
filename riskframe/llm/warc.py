"""Write and read web archives (WARC) in parallel.

An archive is a file of gzip members, one record each, so any member can be
read by itself.  Reading tasks take byte ranges of files.  A task looks for the
first bytes of a gzip member in its range, checks each place by decoding the
member and its record header, and from there on follows the members one after
another.  It owns the records that begin in its range, so every record has one
owner, also when it ends in the next range.

A record's content can itself be an archive.  Compression stores such content
in blocks of at most 65,535 bytes, so a run of valid members inside it is never
longer.  A task therefore trusts a first record only if the members that follow
it go on for more than that, or to the end of the file.

Files are read and written through Arrow's file systems (local, HDFS, S3, GCS),
inside the tasks.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.workspace import fresh_dir, materialize

MAGIC = b"\x1f\x8b\x08"
VERSION = b"WARC/"
LONGEST_STORED_BLOCK = 65_535
CHUNK = 1 << 20
RECORD_SCHEMA = (
    "record_id string, record_type string, target_uri string, refers_to string, "
    "payload_digest string, payload_bytes long"
)
_HTTP = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _record(record_id: str, uri: str | None, refers_to: str | None, payload: bytes, date: str) -> bytes:
    """One compressed record; a revisit keeps the headers of its payload, not the payload."""
    http = _HTTP.format(len(payload)).encode()
    block = http if refers_to else http + payload
    headers = [
        "WARC/1.1",
        f"WARC-Type: {'revisit' if refers_to else 'response'}",
        f"WARC-Record-ID: <{record_id}>",
        f"WARC-Date: {date}",
        f"WARC-Payload-Digest: sha1:{payload_digest(payload)}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if uri is not None:
        headers.append(f"WARC-Target-URI: {quote(uri, safe='!#$%&()*+,/:;=?@[]~-._' + chr(39))}")
    if refers_to:
        headers.append(f"WARC-Refers-To: <{refers_to}>")
        headers.append("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")
    pack = zlib.compressobj(6, zlib.DEFLATED, 31)
    return pack.compress("\r\n".join(headers).encode() + b"\r\n\r\n" + block + b"\r\n\r\n") + pack.flush()


def write_archives(records: DataFrame, folder: str, date: str = "2026-01-01T00:00:00Z") -> DataFrame:
    """Write one archive per task into ``folder`` and return the files (path, bytes).

    ``records`` has record_id, uri, refers_to (null: the payload is stored) and
    payload (binary, null: empty).  A task that runs twice writes two files with
    different names, and only one of them is returned.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        name, size, out = f"{uuid.uuid4().hex}.warc.gz", 0, None
        for batch in batches:
            for row in zip(*(batch.column(c) for c in ("record_id", "uri", "refers_to", "payload")), strict=True):
                record_id, uri, refers_to, payload = (v.as_py() for v in row)
                out = out or store.open_output_stream(f"{root}/{name}", compression=None)
                size += out.write(_record(record_id, uri, refers_to, payload or b"", date))
        if out:
            out.close()
            yield pa.RecordBatch.from_pydict({"path": [f"{folder}/{name}"], "bytes": [size]})

    return materialize(records.mapInArrow(write, "path string, bytes long"), "archive-files")


class Source:
    """Bytes of an open file by position; the last chunk read is kept."""

    def __init__(self, file: pa.NativeFile, size: int):
        self.file, self.size, self.start, self.chunk = file, size, 0, memoryview(b"")

    def read(self, at: int, count: int) -> memoryview:
        """Up to ``count`` bytes, at least one unless the file ends ``at``."""
        if not self.start <= at < self.start + len(self.chunk):
            self.file.seek(at)
            self.start, self.chunk = at, memoryview(self.file.read(CHUNK))
        return self.chunk[at - self.start: at - self.start + count]


def decode_record(source: Source, at: int) -> tuple[bytes | None, int | None]:
    """The record in the gzip member that begins ``at``, and where the member ends.

    No record and no end: there is no such member.  No record but an end: the
    file was cut off inside it.
    """
    unpack, parts, position, first = zlib.decompressobj(31), [], at, b""
    while not unpack.eof:
        data = source.read(position, 16_384)
        if not data:
            return None, source.size
        try:
            parts.append(unpack.decompress(data))
        except zlib.error:
            return None, None
        position += len(data) - len(unpack.unused_data)
        if len(first) < len(VERSION):
            first = (first + parts[-1])[: len(VERSION)]
            if not VERSION.startswith(first):
                return None, None
    return b"".join(parts), position


def _is_content(source: Source, at: int, end: int | None) -> bool:
    """Whether the members from ``at`` on, the first up to ``end``, are content of another record."""
    while end is not None and end < source.size and end - at <= LONGEST_STORED_BLOCK:
        _, end = decode_record(source, end)
    return end is None


def _next_magic(source: Source, at: int, stop: int) -> int | None:
    """Where the next gzip member may begin."""
    while at < stop and len(data := source.read(at, CHUNK)) > 0:
        if len(data) < len(MAGIC):  # the magic may lie across two chunks
            source.chunk = memoryview(b"")
            data = source.read(at, CHUNK)
        found = bytes(data).find(MAGIC)
        if found >= 0:
            return at + found if at + found < stop else None
        at += max(1, len(data) - len(MAGIC) + 1)
    return None


def records_in_range(source: Source, start: int, stop: int) -> Iterator[bytes]:
    """The records that begin in the bytes from ``start`` up to ``stop``."""
    at, follows = start, False  # follows: the last record ended here
    while at < stop:
        if not follows:
            at = _next_magic(source, at, stop)
            if at is None:
                return
        record, end = decode_record(source, at)
        if record is not None and (follows or not _is_content(source, at, end)):
            yield record
            at, follows = end, True
        elif follows:
            follows = False  # damaged: look for the next record
        else:
            at += 1


def _header(lines: bytes, name: str) -> str | None:
    found = re.search(rb"(?im)^" + name.encode() + rb":[ \t]*(.*?)\r?$", lines)
    return found[1].decode("utf-8", "replace") if found else None


def parse_record(record: bytes) -> dict[str, object]:
    """The fields of RECORD_SCHEMA; a response's digest and length are of what is stored."""
    head, _, rest = record.partition(b"\r\n\r\n")
    block = rest[: int(_header(head, "Content-Length") or 0)]
    http, _, payload = block.partition(b"\r\n\r\n") if block.startswith(b"HTTP/") else (b"", b"", block)
    kind, referred = _header(head, "WARC-Type"), _header(head, "WARC-Refers-To")
    revisit = kind == "revisit"
    return {
        "record_id": (_header(head, "WARC-Record-ID") or "").strip("<>"),
        "record_type": kind,
        "target_uri": _header(head, "WARC-Target-URI"),
        "refers_to": referred and referred.strip("<>"),
        "payload_digest": (_header(head, "WARC-Payload-Digest") or "").removeprefix("sha1:")
        if revisit else payload_digest(payload),
        "payload_bytes": int(_header(http, "Content-Length") or 0) if revisit else len(payload),
        "payload": None if revisit else payload,
    }


def read_archives(
    files: DataFrame, range_bytes: int = 64 << 20, with_payload: bool = False, max_tasks: int = 50_000
) -> DataFrame:
    """Records of the archives in ``files`` (path, bytes), read in ranges of ``range_bytes``.

    Damaged stretches are skipped, and so may be intact records right before
    them.  With ``with_payload`` there is a column ``payload`` (binary), null
    for revisits.
    """
    ranges = files.select(
        "path", "bytes", F.explode(F.expr(f"sequence(0L, greatest(bytes - 1, 0L), {range_bytes}L)")).alias("start")
    )
    # A row here stands for many bytes to read, so the number of tasks is stated, not left to the rows' size.
    tasks = min(max(1, ranges.count()), max_tasks)
    schema = RECORD_SCHEMA + (", payload binary" if with_payload else "")
    fields = [field.split()[0] for field in schema.split(", ")]
    types = [pa.int64() if f == "payload_bytes" else pa.binary() if f == "payload" else pa.string() for f in fields]

    def batch(rows: list[dict]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array([r[f] for r in rows], t) for f, t in zip(fields, types, strict=True)], fields)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (row for b in batches for row in b.to_pylist()):
            store, path = fs.FileSystem.from_uri(part["path"])
            with store.open_input_file(path) as file:
                rows, held = [], 0
                source = Source(file, part["bytes"])
                for record in records_in_range(source, part["start"], part["start"] + range_bytes):
                    rows.append(parse_record(record))
                    held += len(record) if with_payload else 500
                    if held > 4 << 20:
                        yield batch(rows)
                        rows, held = [], 0
                if rows:
                    yield batch(rows)

    return ranges.repartition(tasks).mapInArrow(read, schema)


def archive_pages(spark: SparkSession, pages: DataFrame, least_revisit_bytes: int = 0) -> DataFrame:
    """Archive ``pages`` (page_id, url, html) and return the files (path, bytes).

    Of pages with the same content, the one with the smallest page_id is stored
    and the others refer to it, if the content has ``least_revisit_bytes`` or
    more.  Null content counts as empty.  Rows that repeat a stored page's id
    and content are stored again.  Pages without an id are stored, or refer to
    one with the same content that has an id.
    """
    content = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    hashed = pages.select("page_id", "url", content.alias("payload")).withColumn("digest", F.sha1("payload"))
    repeated = materialize(
        hashed.filter(F.octet_length("payload") >= least_revisit_bytes)
        .groupBy("digest").agg(F.min("page_id").alias("first_id"), F.count("*").alias("pages"))
        .filter(F.col("pages") > 1).select("digest", "first_id"),
        "repeated-content",
    )
    name = "urn:page:"
    records = hashed.join(repeated, "digest", "left").select(
        F.concat(F.lit(name), F.coalesce(F.col("page_id").cast("string"), F.lit("none"))).alias("record_id"),
        F.col("url").alias("uri"),
        F.when(~F.col("first_id").eqNullSafe(F.col("page_id")), F.concat(F.lit(name), F.col("first_id"))).alias("refers_to"),
        "payload",
    )
    return write_archives(records, fresh_dir(spark, "archives"))


def page_records(records: DataFrame) -> DataFrame:
    """Archived pages' ids, digests and references from records read back."""

    def page(column: str) -> Column:
        return F.regexp_extract(column, "^urn:page:(-?[0-9]+)$", 1).try_cast("long")

    return records.select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        page("refers_to").alias("refers_to"),
    )
