"""File plans of the archive: manifests, names, batches and per-topic ingest figures.

These jobs compute what the archive jobs write, from the log alone, without
writing anything (except where a job's purpose is to write files).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logshelf.context import new_work_root
from logshelf.operators import layout, routing
from logshelf.operators.batching import deterministic_batches as cut_batches
from logshelf.plans.event_time import EVENT_TOPICS, route_event_time
from logshelf.sinks.files import write_files
from logshelf.sources.log import IDENTITY, distinct_messages, read_log
from logshelf.streaming.archive import ArchiveSpec, archive_batch, stored_index

BATCH_BYTES = 1_000_000
BATCH_SPAN_MS = 3_600_000
BACKUP_ROOT = "s3a://lake-archive-07/raw_logs/backup"
TEMPLATED_ROOT = "s3a://lake-archive-07/raw_logs/templated/"
FILE_TEMPLATE = "{topic}/{partition}/{currentDate}/{generation}_{kafkaPartition}_{fmOffset}"
REPORT_NOW = "2026-06-08T06:00:00Z"
RECORD_SEPARATOR = b"\x1e"


def _with_size(df: DataFrame) -> DataFrame:
    return df.withColumn("n_bytes", F.coalesce(F.length("value"), F.lit(0)).cast("bigint"))


def plan_routed(routed: DataFrame, max_bytes: int = BATCH_BYTES, extension: str = "", generation: int = 1,
                *extra: str) -> DataFrame:
    """Stored rows with their batch and file name, from routed envelopes (any copies)."""
    stored = distinct_messages(_with_size(routed).where(~F.col("rejected")),
                               "event_ms", "segments", "n_bytes", *extra)
    return layout.name_files(layout.plan_batches(stored, max_bytes), generation, extension)


def backup_plan(spark: SparkSession, root: str) -> DataFrame:
    """Every message's raw-copy directory, batch and file."""
    return plan_routed(routing.route_by_offset(read_log(spark, root)))


def event_time_plan(spark: SparkSession, root: str) -> DataFrame:
    """Stored event-time rows of web_events and app_events with batch and ``.gz`` file."""
    return plan_routed(route_event_time(read_log(spark, root, EVENT_TOPICS)), extension=".gz")


def plan_files(spark: SparkSession, root: str) -> DataFrame:
    """The raw-copy archive's manifest: one row per file with offsets, count and bytes."""
    return layout.manifest(backup_plan(spark, root), BACKUP_ROOT)


def plan_files_by_template(spark: SparkSession, root: str) -> DataFrame:
    """Raw-copy files renamed by a path template with a fixed batch clock."""
    named = layout.name_by_template(plan_files(spark, root), FILE_TEMPLATE, TEMPLATED_ROOT, REPORT_NOW)
    return layout.assert_unique_paths(named)


def spread_by_hash(spark: SparkSession, root: str) -> DataFrame:
    """Event-time archive object keys behind a hash of their directory."""
    files = event_time_plan(spark, root).select("topic", "segments", "file").distinct()
    return layout.spread_by_hash(files, "raw_logs/events")


def deterministic_batches(spark: SparkSession, root: str) -> DataFrame:
    """Upload batches per topic partition by payload bytes and broker-time span."""
    log = read_log(spark, root).where(F.col("timestamp").isNotNull())
    rows = distinct_messages(_with_size(log), "n_bytes", F.unix_millis("timestamp").alias("t"))
    return cut_batches(rows, BATCH_BYTES, BATCH_SPAN_MS)


def ingest_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per topic: messages, rejects, bytes written, files, and payload size quantiles."""
    routed = distinct_messages(_with_size(route_event_time(read_log(spark, root, EVENT_TOPICS))),
                               "rejected", "n_bytes")
    sizes = routed.groupBy("topic").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if("rejected").alias("rejects"),
        F.sum(F.when(~F.col("rejected"), F.col("n_bytes")).otherwise(0)).cast("bigint").alias("bytes_written"),
        F.percentile_approx("n_bytes", [0.5, 0.9, 0.99], 100_000).alias("_q"))
    files = (event_time_plan(spark, root).select("topic", "segments", "file").distinct()
             .groupBy("topic").agg(F.count(F.lit(1)).alias("files")))
    return sizes.join(files, "topic", "left").select(
        "topic", "messages", "rejects", "bytes_written", F.coalesce("files", F.lit(0)).alias("files"),
        F.col("_q")[0].cast("bigint").alias("p50_bytes"), F.col("_q")[1].cast("bigint").alias("p90_bytes"),
        F.col("_q")[2].cast("bigint").alias("p99_bytes"))


def write_delimited_custom(spark: SparkSession, root: str) -> DataFrame:
    """access_log payloads written uncompressed, each followed by the byte 0x1E."""
    rows = plan_routed(routing.route_text_regex(read_log(spark, root, ["access_log"])), BATCH_BYTES, "", 1,
                       "value")
    out = new_work_root(spark, "delimited")
    stats = write_files(rows, out, fmt="text", codec="none", extension="", delimiter=RECORD_SEPARATOR)
    folder = new_work_root(spark, "delimited_stats")
    stats.write.parquet(folder)
    return spark.read.parquet(folder).select("topic", "segments", "file", "records", "bytes")


def backfill_time_range(spark: SparkSession, root: str, start: str = "2026-06-03T00:00:00Z",
                        end: str = "2026-06-04T00:00:00Z") -> DataFrame:
    """The event-time archive re-run as a batch over a broker-time range, to its own root."""
    log = read_log(spark, root, EVENT_TOPICS).where(
        (F.col("timestamp") >= F.to_timestamp(F.lit(start))) & (F.col("timestamp") < F.to_timestamp(F.lit(end))))
    work = new_work_root(spark, "backfill")
    spec = ArchiveSpec(route=route_event_time, fmt="text", codec="gzip", max_bytes=BATCH_BYTES)
    archive_batch(spark, log, spec, f"{work}/archive", f"{work}/state")
    return stored_index(spark, f"{work}/state").select(*IDENTITY, "event_ms", "segments", "file")


def split_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Event-time routing split into accepted and rejected tables; returns the rejected one.

    Both tables and the per-topic reject counts are written below the session's
    checkpoint folder.
    """
    routed = distinct_messages(route_event_time(read_log(spark, root, EVENT_TOPICS)), "event_ms", "segments",
                               "rejected", "reason")
    work = new_work_root(spark, "split_rejects")
    routed.write.parquet(f"{work}/routed")
    staged = spark.read.parquet(f"{work}/routed")
    staged.where(~F.col("rejected")).select(*IDENTITY, "event_ms", "segments").write.parquet(f"{work}/accepted")
    staged.where("rejected").select(*IDENTITY, "reason").write.parquet(f"{work}/rejected")
    rejected = spark.read.parquet(f"{work}/rejected")
    rejected.groupBy("topic").agg(F.count(F.lit(1)).alias("rejects")).write.parquet(f"{work}/reject_counts")
    return rejected


def keyed_sequence_rows(spark: SparkSession, root: str) -> DataFrame:
    """Raw-copy rows with the MessagePack record key of each message and its payload (empty for NULL)."""
    from logshelf.sinks.keyed import record_key

    log = read_log(spark, root)
    rows = plan_routed(routing.route_by_offset(log), BATCH_BYTES, "", 1, "key", "value", "timestamp")
    return rows.select(
        *IDENTITY, "segments", "batch_offset",
        record_key(F.col("offset"), F.unix_millis("timestamp"), F.col("key")).alias("record_key"),
        F.coalesce(F.col("value"), F.lit(bytearray())).alias("value"))


def write_keyed_sequence(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Block-compressed sequence files keyed by MessagePack maps of offset, time and key.

    Returns ``topic, partition, offset, record_key, value`` of what was written.
    """
    from logshelf.sinks.files import write_files

    out = out or new_work_root(spark, "keyed_sequence")
    staged = new_work_root(spark, "keyed_rows")
    keyed_sequence_rows(spark, root).write.parquet(staged)
    rows = spark.read.parquet(staged)
    write_files(rows, out, fmt="keyed_sequence", codec="zlib").write.format("noop").mode("overwrite").save()
    return rows.select(*IDENTITY, "record_key", "value")


COMPRESSED_FORMATS = ("text", "orc", "parquet")
COMPRESSED_CODECS = ("gzip", "snappy", "lz4", "none")


def write_compressed(spark: SparkSession, root: str, extension: str | None = None, out: str | None = None) -> DataFrame:
    """The event-time archive written once per format and codec.

    Returns ``format, codec, effective_codec, extension, files, rows`` per
    combination; rows are the messages its files hold. A text payload with line
    breaks is one message on several lines.
    """
    from logshelf.sinks.files import CODEC_EXTENSIONS, effective_codec

    routed = route_event_time(read_log(spark, root, EVENT_TOPICS))
    planned = plan_routed(routed, BATCH_BYTES, "", 1, "key", "value", "timestamp")
    staged = new_work_root(spark, "compressed_rows")
    planned.withColumn("timestamp_ms", F.unix_millis("timestamp")).write.parquet(staged)
    rows = spark.read.parquet(staged)
    work = out or new_work_root(spark, "compressed")
    results = []
    for fmt in COMPRESSED_FORMATS:
        for codec in COMPRESSED_CODECS:
            ext = CODEC_EXTENSIONS[codec] if extension is None else extension
            stats_dir = f"{work}/stats_{fmt}_{codec}"
            write_files(rows, f"{work}/{fmt}_{codec}", fmt=fmt, codec=codec, extension=ext).write.parquet(stats_dir)
            n_files, n_rows = spark.read.parquet(stats_dir).agg(F.count(F.lit(1)), F.coalesce(F.sum("records"), F.lit(0))).first()
            results.append((fmt, codec, effective_codec(fmt, codec), ext, n_files, n_rows))
    return spark.createDataFrame(results, "format string, codec string, effective_codec string, extension string, "
                                          "files bigint, rows bigint")


SPLIT_REJECTS_SQL = """
WITH m AS (SELECT DISTINCT topic, partition, "offset", value FROM log_messages WHERE topic IN ('web_events', 'app_events')),
p AS (SELECT *, try(decode(value)) AS txt, value IS NULL OR octet_length(value) = 0 AS empty FROM m),
v AS (SELECT *, coalesce(json_valid(txt), false) AS valid FROM p),
o AS (SELECT *, CASE WHEN valid THEN json_type(txt) = 'OBJECT' ELSE false END AS obj FROM v),
r AS (SELECT *, CASE WHEN obj THEN json_extract_string(txt, '$."timestamp"') END AS raw FROM o)
SELECT topic, partition, "offset",
       CASE WHEN empty THEN 'empty payload'
            WHEN valid AND NOT obj THEN 'not a JSON object'
            ELSE 'time field is not numeric' END AS reason
FROM r
WHERE empty OR (valid AND NOT obj) OR (obj AND raw IS NOT NULL AND TRY_CAST(TRY_CAST(raw AS DOUBLE) AS BIGINT) IS NULL)
"""
