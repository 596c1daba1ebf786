"""Hadoop SequenceFile encoding for archive files written from executor tasks.

Files must carry exact names derived from offsets, which Hadoop's output
formats cannot give, so each task encodes one file in memory. The layout is
Hadoop's version 6: header, class names, compression flags, metadata and a
sync marker, then either plain records or blocks of four compressed buffers
(key lengths, keys, value lengths, values) each behind a sync escape.
Hadoop's own ``SequenceFile.Reader`` (``sc.sequenceFile``) reads the result.
"""

from __future__ import annotations

import hashlib
import struct
import zlib
from collections.abc import Iterable, Iterator

LONG_WRITABLE = "org.apache.hadoop.io.LongWritable"
BYTES_WRITABLE = "org.apache.hadoop.io.BytesWritable"
DEFAULT_CODEC = "org.apache.hadoop.io.compress.DefaultCodec"
BLOCK_BYTES = 1_000_000
SYNC_ESCAPE = -1


def write_vlong(i: int) -> bytes:
    """Hadoop's variable-length integer (``WritableUtils.writeVLong``)."""
    if -112 <= i <= 127:
        return struct.pack(">b", i)
    length = -112
    if i < 0:
        i ^= -1
        length = -120
    tmp = i
    while tmp != 0:
        tmp >>= 8
        length -= 1
    out = bytearray(struct.pack(">b", length))
    n = -(length + 120) if length < -120 else -(length + 112)
    for idx in range(n, 0, -1):
        out.append((i >> ((idx - 1) * 8)) & 0xFF)
    return bytes(out)


def read_vlong(buf: bytes, pos: int) -> tuple[int, int]:
    """Decode a Hadoop variable-length integer at ``pos``; returns (value, new position)."""
    first = struct.unpack_from(">b", buf, pos)[0]
    pos += 1
    if first >= -112:
        return first, pos
    negative = first < -120
    n = (-119 - first) if negative else (-111 - first)
    value = 0
    for _ in range(n - 1):
        value = (value << 8) | buf[pos]
        pos += 1
    return (value ^ -1) if negative else value, pos


def _text(s: str) -> bytes:
    raw = s.encode("utf-8")
    return write_vlong(len(raw)) + raw


def sync_marker(seed: str) -> bytes:
    """A 16-byte sync marker derived from the file name, so rewrites are byte-identical."""
    return hashlib.md5(seed.encode("utf-8")).digest()


def encode_long(v: int) -> bytes:
    return struct.pack(">q", v)


def encode_bytes(v: bytes) -> bytes:
    return struct.pack(">i", len(v)) + v


def encode(records: Iterable[tuple[bytes, bytes]], key_class: str, value_class: str, compress: bool,
           seed: str) -> bytes:
    """A whole SequenceFile of already-serialized (key, value) pairs."""
    sync = sync_marker(seed)
    out = bytearray(b"SEQ\x06")
    out += _text(key_class) + _text(value_class)
    out += bytes([1 if compress else 0, 1 if compress else 0])
    if compress:
        out += _text(DEFAULT_CODEC)
    out += struct.pack(">i", 0)
    out += sync
    if not compress:
        since_sync = 0
        for k, v in records:
            if since_sync >= 2000:
                out += struct.pack(">i", SYNC_ESCAPE) + sync
                since_sync = 0
            out += struct.pack(">i", len(k) + len(v)) + struct.pack(">i", len(k)) + k + v
            since_sync += len(k) + len(v) + 8
        return bytes(out)
    block: list[tuple[bytes, bytes]] = []
    size = 0

    def flush() -> None:
        nonlocal block, size
        if not block:
            return
        key_lens = b"".join(write_vlong(len(k)) for k, _ in block)
        keys = b"".join(k for k, _ in block)
        val_lens = b"".join(write_vlong(len(v)) for _, v in block)
        vals = b"".join(v for _, v in block)
        out.extend(struct.pack(">i", SYNC_ESCAPE) + sync)
        out.extend(write_vlong(len(block)))
        for buf in (key_lens, keys, val_lens, vals):
            packed = zlib.compress(buf)
            out.extend(write_vlong(len(packed)) + packed)
        block, size = [], 0

    for k, v in records:
        block.append((k, v))
        size += len(k) + len(v)
        if size >= BLOCK_BYTES:
            flush()
    flush()
    return bytes(out)


def decode(data: bytes) -> Iterator[tuple[bytes, bytes]]:
    """Serialized (key, value) pairs of a SequenceFile written plain or block-compressed."""
    if data[:3] != b"SEQ":
        raise ValueError("not a SequenceFile")
    pos = 4
    names = []
    for _ in range(2):
        n, pos = read_vlong(data, pos)
        names.append(data[pos:pos + n].decode("utf-8"))
        pos += n
    compressed, block = data[pos] == 1, data[pos + 1] == 1
    pos += 2
    if compressed:
        n, pos = read_vlong(data, pos)
        codec = data[pos:pos + n].decode("utf-8")
        pos += n
        if codec != DEFAULT_CODEC:
            raise ValueError(f"unsupported codec {codec}")
    meta_count = struct.unpack_from(">i", data, pos)[0]
    pos += 4
    for _ in range(meta_count * 2):
        n, pos = read_vlong(data, pos)
        pos += n
    pos += 16
    end = len(data)
    if block:
        while pos < end:
            pos += 4 + 16
            count, pos = read_vlong(data, pos)
            bufs = []
            for _ in range(4):
                n, pos = read_vlong(data, pos)
                bufs.append(zlib.decompress(data[pos:pos + n]))
                pos += n
            key_lens, keys, val_lens, vals = bufs
            kp = vp = kl = vl = 0
            for _ in range(count):
                klen, kl = read_vlong(key_lens, kl)
                vlen, vl = read_vlong(val_lens, vl)
                yield keys[kp:kp + klen], vals[vp:vp + vlen]
                kp += klen
                vp += vlen
        return
    while pos < end:
        rec_len = struct.unpack_from(">i", data, pos)[0]
        pos += 4
        if rec_len == SYNC_ESCAPE:
            pos += 16
            continue
        key_len = struct.unpack_from(">i", data, pos)[0]
        pos += 4
        value = data[pos:pos + rec_len]
        if compressed:
            raise ValueError("record-compressed SequenceFiles are not supported")
        yield value[:key_len], value[key_len:]
        pos += rec_len


def unwrap_bytes(serialized: bytes) -> bytes:
    """The payload of a serialized ``BytesWritable``."""
    n = struct.unpack_from(">i", serialized, 0)[0]
    return serialized[4:4 + n]


def unwrap_long(serialized: bytes) -> int:
    """The value of a serialized ``LongWritable``."""
    return struct.unpack(">q", serialized[:8])[0]
