"""Scans of archive files back into messages.

Files are listed and read by Spark's ``binaryFile`` source (distributed
listing, one row per file with its bytes); each sequence file is decoded by one
task in Arrow batches. Those files hold at most one upload batch, so a file is a
bounded unit of work. Text files may be of any size and are read in splits. Names starting with ``_`` or ``.`` (markers, staging
files) are skipped by the source.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logshelf.context import qualified
from logshelf.functions import codecs
from logshelf.sinks import seqfile
from logshelf.sinks.files import file_system

# A raw-copy file: <topic>/<directories>/<generation>_<partition>_<base offset>[.ext]
FILE_PATTERN = r"/([^/]+)/(?:[^/]+/)*([0-9]+)_([0-9]+)_([0-9]+)(?:_[^/.]*)?(?:\.[^/]*)?$"
CHUNK_BYTES = 4 << 20  # read at a time
MOST_TASKS = 10_000


def _files(spark: SparkSession, root: str) -> DataFrame:
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(root)
             .select("path", "length", "content"))
    rel = F.substring(F.col("path"), F.length(F.lit(root.rstrip("/"))) + 1, 1 << 20)
    return files.select(
        "path", "length", "content",
        F.regexp_extract(rel, FILE_PATTERN, 1).alias("topic"),
        F.regexp_extract(rel, FILE_PATTERN, 3).cast("int").alias("partition"),
        F.regexp_extract(rel, FILE_PATTERN, 4).cast("bigint").alias("base_offset"),
    ).where(F.col("partition").isNotNull())


def _normalize_root(root: str) -> str:
    return root if "://" in root or root.startswith("file:") else qualified(SparkSession.active(), root)


def scan_sequence(spark: SparkSession, root: str, offsets_only: bool = False) -> DataFrame:
    """Offset-keyed sequence files under ``root``: ``topic, partition, offset[, value]``.

    The offset is each record's stored key, never a position.
    """
    files = _files(spark, _normalize_root(root))
    schema = "topic string, partition int, offset bigint" + ("" if offsets_only else ", value binary")

    def decode(batches):
        for pdf in batches:
            rows = []
            for topic, partition, content in zip(pdf["topic"], pdf["partition"], pdf["content"]):
                for k, v in seqfile.decode(bytes(content)):
                    off = seqfile.unwrap_long(k)
                    rows.append((topic, partition, off) if offsets_only else
                                (topic, partition, off, seqfile.unwrap_bytes(v)))
            cols = ["topic", "partition", "offset"] + ([] if offsets_only else ["value"])
            yield pd.DataFrame(rows, columns=cols)

    return files.select("topic", "partition", "content").mapInPandas(decode, schema)


def list_archive(spark: SparkSession, root: str) -> DataFrame:
    """Archive files below ``root`` by name alone: ``path, topic, partition, base_offset``."""
    return _files(spark, _normalize_root(root)).drop("length", "content")


def read_sequence_files(files: DataFrame) -> DataFrame:
    """``topic, partition, offset, value`` of the sequence files in ``files`` (``path, topic, partition``); no other file is opened."""

    def read(batches):
        for pdf in batches:
            for path, topic, partition in zip(pdf["path"], pdf["topic"], pdf["partition"]):
                filesystem, local = file_system(path)
                with filesystem.open_input_stream(local, compression=None) as stream:
                    rows = [(topic, partition, seqfile.unwrap_long(k), seqfile.unwrap_bytes(v)) for k, v in seqfile.decode(stream.read())]
                yield pd.DataFrame(rows, columns=["topic", "partition", "offset", "value"])

    return files.select("path", "topic", "partition").mapInPandas(read, "topic string, partition int, offset bigint, value binary")


def scan_keyed_sequence(spark: SparkSession, root: str) -> DataFrame:
    """Keyed sequence files: offset, message key and broker time restored from each record key.

    Defaults: offset 0, an empty key, and NULL time when the key map lacks them.
    """
    files = _files(spark, _normalize_root(root))
    schema = "topic string, partition int, offset bigint, key binary, timestamp_ms bigint, value binary"

    def decode(batches):
        for pdf in batches:
            rows = []
            for topic, partition, content in zip(pdf["topic"], pdf["partition"], pdf["content"]):
                for k, v in seqfile.decode(bytes(content)):
                    off, ms, key = codecs.keyed_record_fields(seqfile.unwrap_bytes(k))
                    rows.append((topic, partition, off, key, ms, seqfile.unwrap_bytes(v)))
            frame = pd.DataFrame(rows, columns=["topic", "partition", "offset", "key", "timestamp_ms", "value"])
            frame["timestamp_ms"] = pd.array(frame["timestamp_ms"], dtype="Int64")
            yield frame

    out = files.select("topic", "partition", "content").mapInPandas(decode, schema)
    return out.select("topic", "partition", "offset", "key", F.timestamp_millis("timestamp_ms").alias("timestamp"),
                      "value")


def _read_upto(source, start: int, stop: int):
    """The bytes of an open file from ``start`` to before ``stop``, in chunks."""
    source.seek(start)
    while start < stop and (chunk := source.read(min(CHUNK_BYTES, stop - start))):
        start += len(chunk)
        yield chunk


def _rows_of_split(source, start: int, end: int, length: int, delimiter: bytes):
    """Lists of the rows that begin in ``[start, end)``; the last one may end behind it."""
    row, begun = [], start == 0
    for chunk in _read_upto(source, max(start - 1, 0), end - 1):
        first, *others = chunk.split(delimiter)
        row.append(first)
        if others:
            yield ([b"".join(row)] if begun else []) + others[:-1]
            row, begun = [others[-1]], True
    if begun:
        for chunk in _read_upto(source, end - 1, length):
            rest, *others = chunk.split(delimiter, 1)
            row.append(rest)
            if others:
                break
        yield [b"".join(row)]


def scan_delimited(spark: SparkSession, root: str, delimiter: bytes = b"\n", split_bytes: int = 64 << 20) -> DataFrame:
    """Uncompressed text files split on one byte: ``topic, partition, row_index, offset, value``.

    Row ``i`` of a file gets offset ``base + i``, a made-up offset that is wrong after a payload holding the
    delimiter or a gap. A file whose last byte is not the delimiter fails the scan.

    A large file is read by many tasks, ``split_bytes`` each. Every row belongs to the split that it begins in. One
    pass counts the rows of each split, and the counts of the splits before it give the index of its first row.
    """
    if len(delimiter) != 1:
        raise ValueError("the delimiter must be one byte")
    files = _files(spark, _normalize_root(root)).drop("content").where("length > 0")
    splits = files.withColumn("start", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("length") - 1, F.lit(split_bytes).cast("bigint")))) \
        .withColumn("end", F.least(F.col("start") + split_bytes, "length"))
    # A given number of partitions keeps the planner from merging these short rows, each of which stands for much work.
    tasks = min(MOST_TASKS, max(1, splits.count()))

    def count(batches):
        for pdf in batches:
            rows = []
            for path, start, end, length in zip(pdf["path"], pdf["start"], pdf["end"], pdf["length"]):
                filesystem, local = file_system(path)
                with filesystem.open_input_file(local) as source:
                    rows.append(sum(chunk.count(delimiter) for chunk in _read_upto(source, max(start - 1, 0), end - 1)) + (start == 0))
                    if end == length and b"".join(_read_upto(source, length - 1, length)) != delimiter:
                        raise ValueError(f"unterminated last row in {path}")
            yield pdf.assign(rows=rows)

    def read(batches):
        for pdf in batches:
            for split in pdf.itertuples():
                index = split.first_row
                filesystem, local = file_system(split.path)
                with filesystem.open_input_file(local) as source:
                    for values in _rows_of_split(source, split.start, split.end, split.length, delimiter):
                        yield pd.DataFrame({"topic": split.topic, "partition": split.partition, "row_index": range(index, index + len(values)),
                                            "offset": range(split.base_offset + index, split.base_offset + index + len(values)), "value": values})
                        index += len(values)

    columns = "path string, length bigint, topic string, partition int, base_offset bigint, start bigint, end bigint"
    counted = splits.select("path", "length", "topic", "partition", "base_offset", "start", "end").repartition(tasks, "path", "start") \
        .mapInPandas(count, columns + ", rows bigint")
    before = Window.partitionBy("path").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    return counted.withColumn("first_row", F.coalesce(F.sum("rows").over(before), F.lit(0))).repartition(tasks, "path", "start") \
        .mapInPandas(read, "topic string, partition int, row_index bigint, offset bigint, value binary")
