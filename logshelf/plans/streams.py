"""Archive streams over a message-log folder, run until the input is drained.

Each job reads the log as a file stream (``log_messages*.parquet`` below the
tables folder), archives it exactly once under a fresh folder below the
session's checkpoint folder, and returns the stored-message index it wrote.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logshelf.context import new_work_root
from logshelf.operators import decode, routing
from logshelf.plans.event_time import EVENT_TOPICS, route_event_time
from logshelf.plans.payloads import latest_definition, schema_definitions
from logshelf.sources.log import IDENTITY, distinct_messages, read_log, read_log_stream, read_table
from logshelf.streaming.archive import ArchiveSpec, Guard, open_tail, run_archive_stream, stored_index
from logshelf.streaming.handled import handled_ranges, run_once_stream

LOG_GLOB = "log_messages*.parquet"
BATCH_BYTES = 1_000_000

EVENT_TIME_SPEC = ArchiveSpec(route=route_event_time, fmt="text", codec="gzip", max_bytes=BATCH_BYTES)
TEXT_SPEC = ArchiveSpec(route=routing.route_text_regex, fmt="text", codec="gzip", max_bytes=BATCH_BYTES)
BACKUP_SPEC = ArchiveSpec(route=routing.route_by_offset, fmt="sequence", codec="zlib", max_bytes=BATCH_BYTES)

LATE_OFFSETS = 1000  # how far messages of a partition may come out of order
GUARDED_SPEC = ArchiveSpec(route=lambda df: routing.route_json_epoch(df, "timestamp", required=True, grain="day"),
                           max_bytes=BATCH_BYTES, guard=Guard(decay=0.999, limit=1000.0), lateness=LATE_OFFSETS)
TIMED_SPEC = ArchiveSpec(route=routing.route_by_offset, fmt="sequence", codec="zlib", max_bytes=200_000_000,
                         max_age_ms=3_600_000, lateness=LATE_OFFSETS)
CHANNEL_TEMPLATE = "{topic}/{message_channel_identifier}/{partition}/{generation}_{kafkaPartition}_{fmOffset}"


def run_archive(spark: SparkSession, root: str, name: str, spec: ArchiveSpec, topics=None,
                max_files_per_trigger: int | None = None) -> str:
    """Archive the log below ``root`` with ``spec``; returns the run's work folder.

    The folder holds ``archive/`` (the files), ``state/`` (index, rejects,
    pending tail and progress) and ``checkpoint/``.
    """
    work = new_work_root(spark, name)
    stream = read_log_stream(spark, root, topics, max_files_per_trigger, glob=LOG_GLOB)
    run_archive_stream(stream, spec, f"{work}/archive", f"{work}/state", f"{work}/checkpoint")
    return work


def event_time_archive_stream(spark: SparkSession, root: str) -> DataFrame:
    """web_events and app_events archived by payload event time into hourly gzip files."""
    work = run_archive(spark, root, "event_time_archive", EVENT_TIME_SPEC, EVENT_TOPICS)
    return stored_index(spark, f"{work}/state").select(*IDENTITY, "event_ms", "segments", "file")


def text_archive_stream(spark: SparkSession, root: str) -> DataFrame:
    """access_log lines archived by the epoch in each line into hourly gzip files."""
    work = run_archive(spark, root, "text_archive", TEXT_SPEC, ["access_log"])
    return stored_index(spark, f"{work}/state").select(*IDENTITY, "event_ms", "segments", "file")


def backup_archive_stream(spark: SparkSession, root: str) -> DataFrame:
    """A raw copy of every message in block-compressed sequence files bucketed by offset."""
    work = run_archive(spark, root, "backup_archive", BACKUP_SPEC)
    return stored_index(spark, f"{work}/state").select(*IDENTITY, "segments", "file", "n_bytes")


def handled_offset_ranges(spark: SparkSession, root: str) -> DataFrame:
    """Every message passed on once; returns the ranges of offsets handled, with the repeated rows dropped in each."""
    work = new_work_root(spark, "handled_offsets")
    stream = read_log_stream(spark, root, glob=LOG_GLOB)

    def store(rows: DataFrame, version: str) -> None:
        rows.write.mode("overwrite").parquet(f"{work}/messages/v={version}")

    run_once_stream(stream, store, f"{work}/state", f"{work}/checkpoint")
    return handled_ranges(spark, f"{work}/state")


def guarded_archive_stream(spark: SparkSession, root: str) -> DataFrame:
    """Every topic archived by payload time; a topic partition halts once too many of its messages fail."""
    work = run_archive(spark, root, "guarded_archive", GUARDED_SPEC)
    return stored_index(spark, f"{work}/state").select(*IDENTITY, "event_ms", "segments")


def timed_batches_of(spark: SparkSession, state_root: str, max_bytes: int) -> DataFrame:
    """All batches of a raw copy kept by size and age, and what closed each; open ones are not published yet."""
    figures = [F.min("offset").alias("first_offset"), F.max("offset").alias("last_offset"), F.count(F.lit(1)).alias("messages"),
               F.sum("n_bytes").alias("payload_bytes")]
    done = stored_index(spark, state_root).groupBy("topic", "partition", "file").agg(*figures).withColumn(
        "closed_by", F.when(F.col("payload_bytes") >= max_bytes, "size").otherwise("age"))
    tail = open_tail(spark, state_root).groupBy("topic", "partition", "file").agg(*figures).withColumn("closed_by", F.lit("open"))
    return done.unionByName(tail).drop("file")


def timed_flush_stream(spark: SparkSession, root: str) -> DataFrame:
    """A raw copy that stays fresh: a batch is published once it is large or an hour old, though no message follows it."""
    work = run_archive(spark, root, "timed_archive", TIMED_SPEC)
    return timed_batches_of(spark, f"{work}/state", TIMED_SPEC.max_bytes)


def telemetry_archive_stream(spark: SparkSession, root: str) -> DataFrame:
    """telemetry archived by event prefix, channel and local date, at paths from a template."""
    prefixes = read_table(spark, root, "event_prefixes")
    channel = "context.channel"
    spec = ArchiveSpec(route=lambda df: routing.route_by_channel(df, prefixes, channel_paths=(channel, "dimensions.channel")),
                       max_bytes=BATCH_BYTES, template=CHANNEL_TEMPLATE + ".gz", identifier=channel)
    work = run_archive(spark, root, "telemetry_archive", spec, ["telemetry"])
    return stored_index(spark, f"{work}/state").select(*IDENTITY, "segments", "path")


def without_addresses(df: DataFrame) -> DataFrame:
    """Access log messages without robots' requests, and with the last number of every client address set to 0.

    Payloads are treated as bytes: each byte becomes the character of its number for the pattern, and back.
    """
    text = F.decode("value", "ISO-8859-1")
    shortened = F.regexp_replace(text, r"(\A|\n)([0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\.)[0-9]{1,3}(?= )", "$1$20")
    return df.where(F.coalesce(~F.contains(text, F.lit("probe-bot/")), F.lit(True))).withColumn("value", F.encode(shortened, "ISO-8859-1"))


def anonymized_archive_stream(spark: SparkSession, root: str) -> DataFrame:
    """access_log archived like text_archive_stream, but no full client address and no robot's request is ever stored."""
    spec = replace(TEXT_SPEC, transform=without_addresses)
    work = run_archive(spark, root, "anonymized_archive", spec, ["access_log"])
    stored = stored_index(spark, f"{work}/state").select(*IDENTITY, "event_ms", "segments", "file")
    return stored.join(distinct_messages(without_addresses(read_log(spark, root, ["access_log"])), "value"), IDENTITY)


def topic_routes(spark: SparkSession, root: str) -> dict:
    """How each topic of the log gets its directories, by what its payloads hold."""
    payments = schema_definitions(spark, root, "avro", "payments_avro")
    metrics = latest_definition(spark, root, "protobuf", ["metrics_pb", "*"])
    prefixes = read_table(spark, root, "event_prefixes")
    return dict.fromkeys(EVENT_TOPICS, route_event_time) | {
        "access_log": routing.route_text_regex,
        "audit_log": routing.route_json_iso,
        "order_events": routing.route_json_date,
        "telemetry": lambda df: routing.route_by_channel(df, prefixes),
        "metrics_pb": lambda df: decode.route_protobuf_field(df, metrics, "timestamp"),
        "device_thrift": lambda df: decode.route_thrift_field(df, 1),
        "sensor_msgpack": lambda df: decode.route_msgpack(df, "ts"),
        "payments_avro": lambda df: decode.route_avro_epoch(df, payments, "timestamp"),
    }


def whole_log_spec(spark: SparkSession, root: str) -> ArchiveSpec:
    """Each topic by its own rules, all others by broker time; Parquet gives every payload back byte for byte."""
    return ArchiveSpec(route=routing.route_by_broker_time, routes=topic_routes(spark, root), fmt="parquet", codec="snappy",
                       extension=".parquet", max_bytes=BATCH_BYTES)


def whole_log_archive_stream(spark: SparkSession, root: str) -> DataFrame:
    """The whole log archived by one stream, each topic by its own rules."""
    work = run_archive(spark, root, "whole_log_archive", whole_log_spec(spark, root))
    return stored_index(spark, f"{work}/state").select(*IDENTITY, "segments", F.substring_index("file", ".", 1).alias("file"))
