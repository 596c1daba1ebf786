"""Writing web captures to WARC archives and assembling them again.

A capture is three records: the request, the response (or a revisit, if an
equal payload is stored elsewhere) and metadata. Request and metadata name the
response they belong to in ``WARC-Concurrent-To``. Archives are written by
Spark's own text writer, so any file system and its commit protocol work: each
record is a gzip member of its own, as archive readers expect.
"""

from __future__ import annotations

import hashlib
import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import quote, urlsplit

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

VERSION = b"WARC/1.1\r\n"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORDS_DDL = "record_id string, type string, concurrent_to string, headers map<string,string>, payload binary"
READ_AT_ONCE = 8 << 20


def gzip_member(data: bytes, level: int = 4) -> bytes:
    """``data`` as one gzip member; its last byte is 0.

    That byte is the top of the length field, so it is 0 below 16 MiB; larger records
    get an empty member after them, which readers skip.
    """
    packer = zlib.compressobj(level, wbits=31)
    member = packer.compress(data) + packer.flush()
    return member if member[-1:] == b"\0" else member + gzip_member(b"")


def record(kind: str, record_id: str, date: str, body: bytes, content_type: str, **headers: str | None) -> bytes:
    """One WARC record; headers without a value are left out."""
    named = {"WARC-Type": kind, "WARC-Record-ID": f"<{record_id}>", "WARC-Date": date, **{
        "WARC-" + name.replace("_", "-"): value for name, value in headers.items() if value is not None},
        "Content-Type": content_type, "Content-Length": str(len(body))}
    return VERSION + "".join(f"{k}: {v}\r\n" for k, v in named.items()).encode() + b"\r\n" + body + b"\r\n\r\n"


def mark_revisits(pages: DataFrame, least: int = 1000) -> DataFrame:
    """``pages`` with ``refers_to``: for a repeated payload of ``least`` bytes or more, the page that stores it.

    The page with the largest ``page_id`` stores it, for which ``refers_to`` is NULL. A page
    without an id stores its own. Only digests are grouped; texts are not.
    """
    digests = pages.select("page_id", F.sha1(F.encode("html", "utf-8")).alias("digest")) \
        .where(F.octet_length("html") >= least)
    stores = digests.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.count(F.lit(1)).alias("copies")) \
        .where("copies > 1")
    revisits = digests.join(stores, "digest").where("page_id < refers_to").select("page_id", "digest", "refers_to").distinct()
    named = pages.select("page_id", "url", "html").withColumn("digest", F.sha1(F.encode("html", "utf-8")))
    return named.join(revisits, ["page_id", "digest"], "left").drop("digest")


def write_archives(pages: DataFrame, path: str, date: str) -> None:
    """Write a capture of each page (``page_id, url, html, refers_to``) below ``path``.

    The payload is the html in UTF-8, empty for NULL; a page with ``refers_to`` becomes a revisit
    without payload. ``date`` is the capture time (``2024-05-01T00:00:00Z``). Addresses are
    percent-encoded where a header needs it; a page without one gets no target address.
    """
    run = uuid.uuid4()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, count = TaskContext.get().partitionId(), 0
        for batch in batches:
            members, size = [], 0
            for page, url, html, refers_to in zip(*(column.to_pylist() for column in batch.columns)):
                payload = (html or "").encode()
                request, response, metadata = (uuid.uuid5(run, f"{part}/{count}/{kind}").urn for kind in "qrm")
                count += 1
                address = url and quote(url, safe="%/:=&?~#+!$,;'@()*[]")
                same = {"Target_URI": address, "Concurrent_To": f"<{response}>"}
                digest = "sha1:" + hashlib.sha1(payload).hexdigest()
                parts = urlsplit(address) if address and "[" not in address and "]" not in address else urlsplit("")
                asked = f"GET {parts.path or '/'} HTTP/1.1\r\nHost: {parts.netloc}\r\n\r\n"
                members.append(record("request", request, date, asked.encode(), "application/http; msgtype=request", **same))
                answer = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
                members.append(record(
                    "response" if refers_to is None else "revisit", response, date,
                    answer.encode() + (payload if refers_to is None else b""), "application/http; msgtype=response",
                    Target_URI=address, Payload_Digest=digest, Profile=None if refers_to is None else SAME_PAYLOAD))
                facts = {"page": page, "payloadLength": len(payload), "refersToPage": refers_to}
                members.append(record(
                    "metadata", metadata, date, "".join(f"{k}: {v}\r\n" for k, v in facts.items() if v is not None).encode(),
                    "application/warc-fields", **same))
                size += len(payload)
                if size >= READ_AT_ONCE:
                    yield pa.RecordBatch.from_arrays([pa.array([gzip_member(m)[:-1] for m in members], pa.binary())], ["data"])
                    members, size = [], 0
            yield pa.RecordBatch.from_arrays([pa.array([gzip_member(m)[:-1] for m in members], pa.binary())], ["data"])

    packed = pages.select("page_id", "url", "html", "refers_to").mapInArrow(encode, "data binary")
    # The writer ends each row with the separator: the 0 byte that every member lacks here.
    packed.select(F.col("data").cast("string")).write.option("lineSep", "\0").text(path)


def parse_archive(data: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and body of each record of a gzip-compressed archive, in order."""
    view, at = memoryview(data), 0
    while at < len(view):
        unpacker, parts = zlib.decompressobj(wbits=31), []
        while not unpacker.eof:
            step = view[at:at + 65536]
            if not step:
                raise ValueError("archive ends within a record")
            parts.append(unpacker.decompress(step))
            at += len(step) - len(unpacker.unused_data)
        head, _, rest = b"".join(parts).partition(b"\r\n\r\n")
        if head:
            headers = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
            yield headers, rest[:int(headers["Content-Length"])]


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """All records of the archives below ``path``, with the payload freed from its HTTP headers.

    An archive file is read by one task, so files should stay well below its memory.
    """
    names = ["record_id", "type", "concurrent_to", "headers", "payload"]
    kinds = [pa.string(), pa.string(), pa.string(), pa.map_(pa.string(), pa.string()), pa.binary()]

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                rows, size = [], 0
                for headers, body in parse_archive(content.as_buffer()):
                    kind = headers["WARC-Type"]
                    payload = body.partition(b"\r\n\r\n")[2] if kind in ("request", "response", "revisit") else body
                    rows.append((headers["WARC-Record-ID"].strip("<>"), kind,
                                 headers.get("WARC-Concurrent-To", "").strip("<>") or None, list(headers.items()), payload))
                    size += len(body)
                    if size >= READ_AT_ONCE:
                        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)
                        rows, size = [], 0
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path).select("content")
    return files.mapInArrow(parse, RECORDS_DDL)


def assemble(records: DataFrame) -> DataFrame:
    """One row per capture: ``capture_id`` and its ``request``, ``response`` and ``metadata`` as nested columns.

    Records meet by the identifier of the response they are concurrent to. What a
    capture lacks is NULL. The nested columns hold all columns of ``records`` but the
    identifiers, so drop ``payload`` first where it isn't needed.
    """
    inner = F.struct(*[F.col(c) for c in records.columns if c not in ("record_id", "concurrent_to")])
    kinds = {"request": ["request"], "response": ["response", "revisit"], "metadata": ["metadata"]}
    return records.groupBy(F.coalesce("concurrent_to", "record_id").alias("capture_id")).agg(
        *[F.first(F.when(F.col("type").isin(types), inner), ignorenulls=True).alias(name) for name, types in kinds.items()])


def warc_field(body: Column, name: str) -> Column:
    """The value of one field of a metadata record's body; empty if it has none."""
    return F.regexp_extract(body.cast("string"), rf"(?m)^{name}: (.*?)\r?$", 1)
