"""Avro object container files, encoded and decoded inside executor tasks.

Spark's Avro data source is a separate module that is not always on the class
path, so archive files are encoded per task: a header (magic, metadata map
with the schema and codec, sync marker) and blocks of records, each followed
by the sync marker. Codecs ``null`` and ``deflate`` are supported; any other
name falls back to ``null``.
"""

from __future__ import annotations

import hashlib
import json
import struct
import zlib

from logshelf.functions import codecs

MAGIC = b"Obj\x01"
CODECS = ("null", "deflate")
BLOCK_RECORDS = 4096


def _zigzag(n: int) -> bytes:
    v = (n << 1) ^ (n >> 63)
    out = bytearray()
    while True:
        b = v & 0x7F
        v >>= 7
        if v:
            out.append(b | 0x80)
        else:
            out.append(b)
            return bytes(out)


def _encode_value(value, atype) -> bytes:
    if isinstance(atype, list):
        if value is None:
            return _zigzag(atype.index("null")) if "null" in atype else b""
        for i, branch in enumerate(atype):
            if branch != "null":
                return _zigzag(i) + _encode_value(value, branch)
    if isinstance(atype, dict):
        atype = atype.get("type")
    if atype in ("int", "long"):
        return _zigzag(int(value))
    if atype == "string":
        raw = value.encode("utf-8")
        return _zigzag(len(raw)) + raw
    if atype == "bytes":
        return _zigzag(len(value)) + bytes(value)
    if atype == "double":
        return struct.pack("<d", float(value))
    if atype == "boolean":
        return b"\x01" if value else b"\x00"
    if atype == "null":
        return b""
    raise ValueError(f"unsupported Avro type {atype}")


def encode(records: list[dict], schema: dict, codec: str, seed: str) -> bytes:
    """A container file of records (dicts) under a record ``schema``."""
    codec = codec if codec in CODECS else "null"
    sync = hashlib.md5(seed.encode("utf-8")).digest()
    meta = {"avro.schema": json.dumps(schema).encode("utf-8"), "avro.codec": codec.encode("utf-8")}
    out = bytearray(MAGIC)
    out += _zigzag(len(meta))
    for k, v in meta.items():
        out += _encode_value(k, "string") + _encode_value(v, "bytes")
    out += _zigzag(0) + sync
    fields = [(f["name"], f["type"]) for f in schema["fields"]]
    for start in range(0, len(records), BLOCK_RECORDS):
        chunk = records[start:start + BLOCK_RECORDS]
        body = b"".join(b"".join(_encode_value(r.get(n), t) for n, t in fields) for r in chunk)
        if codec == "deflate":
            packer = zlib.compressobj(wbits=-15)
            body = packer.compress(body) + packer.flush()
        out += _zigzag(len(chunk)) + _zigzag(len(body)) + body + sync
    return bytes(out)


def decode(data: bytes) -> tuple[dict, list[dict]]:
    """(schema, records) of a container file."""
    if data[:4] != MAGIC:
        raise codecs.DecodeError("not an Avro container file")
    pos = 4
    meta = {}
    while True:
        count, pos = codecs._zigzag(data, pos)
        if count == 0:
            break
        if count < 0:
            _, pos = codecs._zigzag(data, pos)
            count = -count
        for _ in range(count):
            key, pos = codecs.avro_value_reader("string")(data, pos)
            val, pos = codecs.avro_value_reader("bytes")(data, pos)
            meta[key] = val
    sync = data[pos:pos + 16]
    pos += 16
    schema = json.loads(meta["avro.schema"])
    codec = meta.get("avro.codec", b"null").decode("utf-8")
    readers = [(f["name"], codecs.avro_value_reader(f["type"])) for f in schema["fields"]]
    records = []
    while pos < len(data):
        count, pos = codecs._zigzag(data, pos)
        size, pos = codecs._zigzag(data, pos)
        body = data[pos:pos + size]
        pos += size
        if data[pos:pos + 16] != sync:
            raise codecs.DecodeError("sync marker mismatch")
        pos += 16
        if codec == "deflate":
            body = zlib.decompress(body, wbits=-15)
        bpos = 0
        for _ in range(count):
            rec = {}
            for name, read in readers:
                rec[name], bpos = read(body, bpos)
            records.append(rec)
    return schema, records
