"""Archive layout: which file each stored message goes to, and how files are named.

A batch's files share its base offset (the batch's first offset), one file
per directory the batch touches, named ``<generation>_<partition>_<base, 20
digits><ext>``. Planning is pure DataFrame work, so the manifest can be
computed, audited or compared without writing anything.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logshelf.functions.time import epoch_ms_to_wall, fixed_now_ms
from logshelf.operators.batching import batch_of_rows

TP = ["topic", "partition"]

MANIFEST_DDL = ("path string, topic string, segments string, generation int, partition int, base_offset bigint, "
                "min_offset bigint, max_offset bigint, n_records bigint, n_bytes bigint")


def plan_batches(stored: DataFrame, max_bytes: int, max_span_ms: int | None = None) -> DataFrame:
    """Attach ``batch_offset`` and ``batch_closed`` to stored rows (``n_bytes`` per row).

    Rows must be distinct by identity.
    """
    cols = [*TP, "offset", "n_bytes"] + (["t"] if max_span_ms is not None else [])
    assigned = batch_of_rows(stored.select(*cols), max_bytes, max_span_ms)
    return stored.join(assigned, [*TP, "offset"])


def name_files(batched: DataFrame, generation: int = 1, extension: str = "") -> DataFrame:
    """Attach ``file``: the name shared by a batch's files in every directory."""
    name = F.format_string("%d_%d_%020d", F.lit(generation), F.col("partition"), F.col("batch_offset"))
    return batched.withColumn("file", F.concat(name, F.lit(extension)))


def manifest(files_rows: DataFrame, root: str, generation: int = 1) -> DataFrame:
    """One row per file: path, offsets, record count and payload bytes.

    ``files_rows`` holds stored rows with ``segments, batch_offset, file, n_bytes``.
    """
    path = F.concat_ws("/", F.lit(root.rstrip("/")), F.col("topic"), F.col("segments"), F.col("file"))
    grouped = files_rows.groupBy("topic", "segments", "partition", "batch_offset", "file").agg(
        F.min("offset").alias("min_offset"), F.max("offset").alias("max_offset"),
        F.count(F.lit(1)).alias("n_records"), F.sum("n_bytes").cast("bigint").alias("n_bytes"))
    return grouped.select(path.alias("path"), "topic", "segments", F.lit(generation).alias("generation"),
                          "partition", F.col("batch_offset").alias("base_offset"), "min_offset", "max_offset",
                          "n_records", "n_bytes")


def fill_template(template: str, fields: dict[str, Column]) -> Column:
    """A path template with each ``{placeholder}`` replaced by its field; an unknown one raises an error."""
    pieces = []
    for part in re.split(r"(\{[^{}]*\})", template):
        if not (part.startswith("{") and part.endswith("}")):
            pieces.append(F.lit(part))
        elif part[1:-1] in fields:
            pieces.append(fields[part[1:-1]])
        else:
            raise ValueError(f"unknown placeholder {part} in path template")
    return F.concat(*pieces)


def safe_path(path: Column) -> Column:
    """``path`` with levels that would lead elsewhere (``.`` and ``..``, as payload text may hold) percent-encoded."""
    return F.array_join(F.transform(F.split(path, "/"), lambda level: F.when(
        level.isin(".", ".."), F.replace(level, F.lit("."), F.lit("%2E"))).otherwise(level)), "/")


def name_by_template(files: DataFrame, template: str, root: str, now: str, extension: str = "") -> DataFrame:
    """Path of each manifest file under a template, ``source_path, path``.

    ``{partition}`` is the file's first directory level, ``{kafkaPartition}``
    its partition number, ``{fmOffset}`` its base offset in 20 digits, and the
    clock fields come from the fixed batch time ``now`` so retries give the
    same name; ``{randomHex}`` is a hash of the file key for the same reason.
    Unknown placeholders raise an error; so does any path shared by two files,
    checked by ``assert_unique_paths``.
    """
    now_ms = fixed_now_ms(now)
    now_ts = epoch_ms_to_wall(F.lit(now_ms).cast("bigint"))
    filled = fill_template(template, {
        "topic": F.col("topic"),
        "partition": F.split(F.col("segments"), "/").getItem(0),
        "generation": F.col("generation").cast("string"),
        "kafkaPartition": F.col("partition").cast("string"),
        "fmOffset": F.format_string("%020d", F.col("base_offset")),
        "randomHex": F.substring(F.md5(F.col("path")), 1, 4),
        "currentTimestamp": F.lit(str(now_ms)),
        "currentTime": F.date_format(now_ts, "HH-mm-ss"),
        "currentDate": F.date_format(now_ts, "yyyyMMdd"),
    })
    target = F.concat(F.lit(root.rstrip("/") + "/"), filled, F.lit(extension))
    return files.select(F.col("path").alias("source_path"), target.alias("path"))


def assert_unique_paths(named: DataFrame) -> DataFrame:
    """Fail when two source files map to one path; otherwise return the input unchanged."""
    counts = Window.partitionBy("path")
    checked = named.withColumn("_n", F.count(F.lit(1)).over(counts))
    # A filter is never pruned away, so the check runs whenever rows are produced.
    unique = F.when(F.col("_n") > 1, F.raise_error(F.concat(F.lit("two files map to "), F.col("path"))))
    return checked.where(F.coalesce(unique.cast("boolean"), F.lit(True))).drop("_n")


def spread_by_hash(files: DataFrame, layout_root: str) -> DataFrame:
    """Object key of each file behind four hex digits of the MD5 of ``<topic>/<segments>``.

    Files of one directory share the prefix, so a directory stays listable.
    """
    h = F.substring(F.md5(F.concat_ws("/", F.col("topic"), F.col("segments"))), 1, 4)
    key = F.concat_ws("/", h, F.lit(layout_root.strip("/")), F.col("topic"), F.col("segments"), F.col("file"))
    return files.select("topic", "segments", "file", key.alias("object_key"))
