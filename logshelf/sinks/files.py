"""Exact-named archive files written from executor tasks.

An archive file is named from offsets (``<generation>_<partition>_<base, 20
digits><ext>``) under ``<root>/<topic>/<segments>/``, so a retried task
writes the same bytes to the same name and a file is stored exactly once.
Spark's file writers choose their own names, so rows are grouped by file (a
file holds at most one batch, so a group is bounded by the batch limit) and
each group is encoded and published by one task through ``pyarrow.fs``, which
reaches local disks, HDFS and object stores alike. A file is written under a
temporary name and then moved into place, so readers never see a partial file.
"""

from __future__ import annotations

import gzip
import io
import os
import uuid
from itertools import chain, groupby
from operator import itemgetter

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logshelf.context import qualified
from logshelf.operators.joins import bounded_broadcast
from logshelf.sinks import seqfile

FILE_STATS_DDL = ("topic string, segments string, partition int, batch_offset bigint, file string, path string, "
                  "records bigint, bytes bigint, min_offset bigint, max_offset bigint")

FORMATS = ("text", "sequence", "keyed_sequence", "parquet", "orc")

# Codec each columnar format stores for a requested codec name.
ORC_CODECS = {"gzip": "zlib", "zlib": "zlib", "snappy": "snappy", "lz4": "lz4"}
PARQUET_CODECS = {"gzip": "gzip", "snappy": "snappy", "lz4": "lz4", "zstd": "zstd", "none": "none"}
HADOOP_BLOCK = 64 * 1024
ROW_GROUP_BYTES = 128 << 20


def effective_codec(fmt: str, codec: str) -> str:
    """The codec a file of ``fmt`` really stores when ``codec`` is asked for."""
    if fmt == "orc":
        return ORC_CODECS.get(codec, "none")
    return codec


def _hadoop_block_stream(body: bytes, codec: str) -> bytes:
    """Hadoop's block-compressed stream (``SnappyCodec``, ``Lz4Codec``): per block the raw
    length, then the compressed length and bytes."""
    import struct

    import pyarrow as pa

    raw = pa.Codec("snappy" if codec == "snappy" else "lz4_raw")
    out = bytearray()
    for start in range(0, len(body), HADOOP_BLOCK):
        block = body[start:start + HADOOP_BLOCK]
        packed = raw.compress(block, asbytes=True)
        out += struct.pack(">i", len(block)) + struct.pack(">i", len(packed)) + packed
    return bytes(out)


def _columnar(pdf: pd.DataFrame, fmt: str, codec: str) -> bytes:
    """A Parquet or ORC file of ``offset, key, value, timestamp_ms`` rows."""
    import pyarrow as pa

    table = pa.table({
        "offset": pa.array(pdf["offset"].astype("int64")),
        "key": pa.array([None if k is None else bytes(k) for k in pdf.get("key", [None] * len(pdf))], pa.binary()),
        "value": pa.array([None if v is None else bytes(v) for v in pdf["value"]], pa.binary()),
        "timestamp_ms": pa.array(pdf["timestamp_ms"] if "timestamp_ms" in pdf else [None] * len(pdf), pa.int64()),
    })
    sink = pa.BufferOutputStream()
    if fmt == "parquet":
        import pyarrow.parquet as pq

        group_rows = max(1, len(table) * ROW_GROUP_BYTES // max(1, table.nbytes))
        pq.write_table(table, sink, compression=PARQUET_CODECS.get(codec, "none"), row_group_size=group_rows,
                       data_page_size=1 << 20)
    else:
        import pyarrow.orc as orc

        orc.write_table(table, sink, compression={"none": "uncompressed"}.get(effective_codec("orc", codec),
                                                                              effective_codec("orc", codec)))
    return sink.getvalue().to_pybytes()

# File extension of each codec when none is given.
CODEC_EXTENSIONS = {"gzip": ".gz", "snappy": ".snappy", "lz4": ".lz4", "none": "", "zlib": ".deflate"}


def file_name(generation: int, partition, base_offset) -> str:
    """``<generation>_<partition>_<base offset as 20 digits>``."""
    return f"{int(generation)}_{int(partition)}_{int(base_offset):020d}"


def file_name_col(generation: int, partition: str = "partition", base: str = "batch_offset"):
    """The file name as a Spark expression."""
    return F.format_string("%d_%d_%020d", F.lit(generation), F.col(partition), F.col(base))


def safe_levels(path: str) -> str:
    """``path`` with levels that would lead elsewhere (``.`` and ``..``, as payload text may hold) percent-encoded."""
    return "/".join(level.replace(".", "%2E") if level in (".", "..") else level for level in path.split("/"))


def file_system(root: str):
    from pyarrow import fs

    if root.startswith("file:"):
        return fs.LocalFileSystem(), "/" + root[len("file:"):].lstrip("/")
    if "://" not in root:
        return fs.LocalFileSystem(), root
    uri = root.replace("s3a://", "s3://", 1) if root.startswith("s3a://") else root
    return fs.FileSystem.from_uri(uri)


def _publish(root: str, relative: str, data: bytes) -> None:
    filesystem, base = file_system(root)
    target = f"{base.rstrip('/')}/{relative}"
    parent = target.rsplit("/", 1)[0]
    filesystem.create_dir(parent, recursive=True)
    staging = f"{parent}/.{os.path.basename(target)}.{uuid.uuid4().hex}.tmp"
    with filesystem.open_output_stream(staging) as out:
        out.write(data)
    filesystem.move(staging, target)


def _encode(pdf: pd.DataFrame, fmt: str, codec: str, delimiter: bytes | None, seed: str) -> bytes:
    if fmt in ("parquet", "orc"):
        return _columnar(pdf, fmt, codec)
    values = [bytes(v) if v is not None else b"" for v in pdf["value"]]
    if fmt == "text":
        sep = delimiter or b""
        body = b"".join(v + sep for v in values)
        if codec == "gzip":
            buf = io.BytesIO()
            with gzip.GzipFile(fileobj=buf, mode="wb", mtime=0) as gz:
                gz.write(body)
            return buf.getvalue()
        if codec == "none":
            return body
        if codec in ("snappy", "lz4"):
            return _hadoop_block_stream(body, codec)
        raise ValueError(f"unsupported text codec {codec}")
    if fmt == "sequence":
        records = ((seqfile.encode_long(int(o)), seqfile.encode_bytes(v)) for o, v in zip(pdf["offset"], values))
        return seqfile.encode(records, seqfile.LONG_WRITABLE, seqfile.BYTES_WRITABLE, codec != "none", seed)
    if fmt == "keyed_sequence":
        keys = [bytes(k) for k in pdf["record_key"]]
        records = ((seqfile.encode_bytes(k), seqfile.encode_bytes(v)) for k, v in zip(keys, values))
        return seqfile.encode(records, seqfile.BYTES_WRITABLE, seqfile.BYTES_WRITABLE, codec != "none", seed)
    raise ValueError(f"unknown format {fmt}")


def write_files(rows: DataFrame, root: str, fmt: str = "text", codec: str = "gzip", generation: int = 1,
                extension: str | None = None, delimiter: bytes | None = b"\n", path: str | None = None) -> DataFrame:
    """Write one exact-named file per ``(topic, segments, partition, batch_offset)``.

    ``rows`` holds ``topic, segments, partition, batch_offset, offset, value``
    (and ``record_key`` for keyed sequence files). Rows are written in offset
    order. ``path`` names a column with the file's path below the root, the same
    for all its rows; without it, that is topic, directory and file name. Returns
    one row of file statistics per file written; the files are written when that
    result is computed.
    """
    if fmt not in FORMATS:
        raise ValueError(f"format must be one of {FORMATS}")
    target = root if "://" in root or root.startswith("file:") else qualified(rows.sparkSession, root)
    ext = CODEC_EXTENSIONS.get(codec, "") if extension is None else extension
    if fmt in ("sequence", "keyed_sequence") and extension is None:
        ext = ""
    keys = ["topic", "segments", "partition", "batch_offset"]
    extra = {"keyed_sequence": ["record_key"], "parquet": ["key", "timestamp_ms"], "orc": ["key", "timestamp_ms"]}
    cols = keys + ["offset", "value"] + extra.get(fmt, []) + ([path] if path else [])

    def write_file(key, pdf: pd.DataFrame) -> dict:
        topic, segments, partition, batch_offset = key
        name = file_name(generation, partition, batch_offset) + ext
        relative = safe_levels(pdf[path].iloc[0] if path else f"{topic}/{segments}/{name}" if segments else f"{topic}/{name}")
        data = _encode(pdf, fmt, codec, delimiter, relative)
        _publish(target, relative, data)
        return {"topic": topic, "segments": segments, "partition": int(partition),
                "batch_offset": int(batch_offset), "file": name, "path": f"{root.rstrip('/')}/{relative}",
                "records": len(pdf), "bytes": len(data), "min_offset": int(pdf["offset"].iloc[0]),
                "max_offset": int(pdf["offset"].iloc[-1])}

    def write_partition(batches):
        # Rows arrive sorted by file and offset; a file's rows may span Arrow batches.
        pending, current, out = [], None, []
        for pdf in batches:
            if pdf.empty:
                continue
            keys = list(zip(pdf["topic"], pdf["segments"], pdf["partition"], pdf["batch_offset"]))
            starts = [0] + [i for i in range(1, len(keys)) if keys[i] != keys[i - 1]] + [len(keys)]
            for a, b in zip(starts[:-1], starts[1:]):
                if keys[a] != current and pending:
                    out.append(write_file(current, pd.concat(pending, ignore_index=True)))
                    pending = []
                current = keys[a]
                pending.append(pdf.iloc[a:b])
            if len(out) >= 256:
                yield pd.DataFrame(out)
                out = []
        if pending:
            out.append(write_file(current, pd.concat(pending, ignore_index=True)))
        if out:
            yield pd.DataFrame(out)

    # One shuffle puts each file's rows in one task, sorted by offset; a task
    # then writes its files one after another, holding one file's rows at a time.
    placed = rows.select(*cols).repartition(*keys).sortWithinPartitions(*keys, "offset")
    return placed.mapInPandas(write_partition, FILE_STATS_DDL)


def write_typed_files(rows: DataFrame, root: str, codec: str = "snappy", generation: int = 1,
                      offsets_per_file: int = 1 << 20) -> DataFrame:
    """Write typed rows, nesting kept, as Parquet files below ``<root>/<topic>/<segments>/``.

    A file holds the rows of one directory and topic partition in one or more ranges of ``offsets_per_file`` offsets,
    and is named from the start of the first. A new file begins with each further ``offsets_per_file`` rows, so
    the number of files follows the rows, however thinly they spread over the offsets. Names and rows of files depend
    on neither the number of tasks nor the run, a repeated run replaces its own files, and a hot directory spreads over
    many tasks. Returns ``path, records`` per file; the files are written when that result is computed. ``rows`` are
    read twice, first to count them.
    """
    target = qualified(rows.sparkSession, root)
    directory = ["topic", "segments", "partition"]
    keys = [*directory, "_part"]

    def write_partition(batches):
        import pyarrow as pa
        import pyarrow.parquet as pq

        filesystem, base = file_system(target)

        def runs():
            """Pieces of batches with rows of one file each, under the file's keys."""
            for batch in batches:
                names = list(zip(*(batch.column(key).to_pylist() for key in keys)))
                starts = [i for i, name in enumerate(names) if i == 0 or name != names[i - 1]]
                table = pa.Table.from_batches([batch]).drop_columns(["_part"])
                for start, end in zip(starts, [*starts[1:], len(names)]):
                    yield names[start], table.slice(start, end - start)

        for (topic, segments, partition, _), pieces in groupby(runs(), itemgetter(0)):
            first = next(pieces)
            offset = first[1]["offset"][0].as_py()
            name = file_name(generation, partition, offset - offset % offsets_per_file)
            relative = safe_levels(f"{topic}/{segments}/{name}.parquet")
            path = f"{base.rstrip('/')}/{relative}"
            parent, name = path.rsplit("/", 1)
            staging, records, group = f"{parent}/.{name}.{uuid.uuid4().hex}.tmp", 0, []
            filesystem.create_dir(parent, recursive=True)
            with pq.ParquetWriter(staging, first[1].schema, filesystem=filesystem, compression=codec) as writer:
                for _, piece in chain([first], pieces):
                    group.append(piece)
                    records += len(piece)
                    if sum(part.nbytes for part in group) >= ROW_GROUP_BYTES:
                        writer.write_table(pa.concat_tables(group))
                        group = []
                if group:
                    writer.write_table(pa.concat_tables(group))
            filesystem.move(staging, path)
            yield pa.RecordBatch.from_pydict({"path": [f"{target.rstrip('/')}/{relative}"], "records": [records]})

    ranged = rows.withColumn("_range", F.floor(F.col("offset") / offsets_per_file))
    before = F.sum("count").over(Window.partitionBy(*directory).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1))
    # Only directories with more rows than a file takes have ranges in later files.
    later = (ranged.groupBy(*directory, "_range").count()
             .select(*directory, "_range", F.floor(before / offsets_per_file).alias("_part")).where("_part > 0"))
    placed = (ranged.join(bounded_broadcast(later), [*directory, "_range"], "left").select(*rows.columns, F.coalesce("_part", F.lit(0)).alias("_part"))
              .repartition(*keys).sortWithinPartitions(*keys, "offset"))
    return placed.mapInArrow(write_partition, "path string, records bigint")


def write_hive(rows: DataFrame, root: str, fmt: str = "parquet", codec: str = "snappy",
               levels: tuple[str, ...] = ("dt", "hr"), mode: str = "append") -> None:
    """Write rows with Spark's own writer into ``<root>/<topic>/<level>=<value>/...`` folders.

    The layout for readers that discover partitions: each directory level of
    ``segments`` (``dt=...``, ``hr=...``) becomes a partition column, and file
    names are Spark's. Text files hold the raw payload bytes, one per line.
    Use :func:`write_files` where names must come from offsets.
    """
    parts = F.split(F.col("segments"), "/")
    staged = rows.withColumn("topic_dir", F.col("topic"))
    for i, level in enumerate(levels):
        staged = staged.withColumn(level, F.split(parts.getItem(i), "=").getItem(1))
    writer_cols = ["topic_dir", *levels]
    if fmt == "text":
        staged = staged.select(F.col("value").cast("string").alias("value"), *writer_cols)
    else:
        staged = staged.drop("segments")
    (staged.repartition(*writer_cols).sortWithinPartitions(*writer_cols)
     .write.mode(mode).option("compression", codec).partitionBy(*writer_cols).format(fmt).save(root))
