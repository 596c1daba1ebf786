"""Backfill of damaged event-time output from the raw-copy archive.

The event-time archive's files are planned from the log with the same
routing and batching the live job uses. Messages that no listed file can hold
mark their batch as damaged. Only damaged batches are rebuilt, and only from a
complete raw copy, so no file is ever replaced by a less complete one:
their messages are taken from the raw copy (the offsets read back from the
backup files, with the verbatim payloads), routed again and written with the
same names to a backfill root, replacing just those files.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logshelf.context import new_work_root
from logshelf.operators.audit import asof_floor
from logshelf.operators.joins import bounded_broadcast
from logshelf.operators.progress import group_positions
from logshelf.plans.archive import ARCHIVE_BASE, ARCHIVE_ROOT, _backup_records
from logshelf.plans.event_time import EVENT_TOPICS
from logshelf.plans.files import event_time_plan
from logshelf.plans.streams import EVENT_TIME_SPEC
from logshelf.sinks.files import write_files
from logshelf.sources import listing
from logshelf.sources.archive_files import list_archive, read_sequence_files
from logshelf.sources.log import IDENTITY, read_log, read_table
from logshelf.streaming.archive import ArchiveSpec, archive_batch, stored_index

TP = ["topic", "partition"]


def damaged_batches(spark: SparkSession, root: str) -> DataFrame:
    """Batches of the event-time plan with messages that no listed file can hold.

    All files that the live job cut from one batch carry the batch's first offset, in every directory. So the
    offsets listed for a topic partition tell where its batches began, wherever the live job cut them, and each
    message needs a file of its own batch in its directory. A batch that lost its files in all directories
    leaves no trace in a listing; its messages are then looked for in the files of the batch before.
    """
    planned = event_time_plan(spark, root)
    listed = (listing.archive_manifest(read_table(spark, root, "archive_files"), ARCHIVE_ROOT, ARCHIVE_BASE)
              .where(F.col("layout") == "events").select(*TP, "segments", F.col("base_offset").alias("base")).distinct())
    expected = asof_floor(planned.select(*IDENTITY, "segments", "batch_offset"), listed, TP, "offset", "base", "base")
    files = expected.select(*TP, "segments", "batch_offset", "base").distinct()
    return files.join(listed, [*TP, "segments", "base"], "left_anti").select(*TP, "batch_offset").distinct()


def backfill_from_backup(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild the damaged batches of the event-time archive from the raw copy.

    Returns one row per message of a damaged batch: ``topic, partition,
    offset, segments, file, status`` where status is ``rebuilt`` or
    ``missing_in_backup`` (the raw copy lacks it too) or ``left`` (another
    message of its batch is missing, so the batch isn't touched).
    """
    planned = event_time_plan(spark, root)
    damaged = damaged_batches(spark, root)
    affected = planned.join(damaged, [*TP, "batch_offset"], "left_semi")
    in_backup = _backup_records(spark, root).select(*IDENTITY).distinct()
    lacking = affected.join(in_backup, IDENTITY, "left_anti")
    rebuilt = affected.join(lacking.select(*TP, "batch_offset").distinct(), [*TP, "batch_offset"], "left_anti")
    payloads = read_log(spark, root, EVENT_TOPICS).select(*IDENTITY, "value").dropDuplicates(IDENTITY)
    to_write = rebuilt.join(payloads, IDENTITY)
    out = new_work_root(spark, "backfill_from_backup")
    write_files(to_write, f"{out}/archive", fmt="text", codec="gzip", extension=".gz").write.parquet(
        f"{out}/files")
    fate = lambda rows, status: rows.select(*IDENTITY, F.lit(status).alias("_fate"))
    known = fate(rebuilt, "rebuilt").union(fate(lacking, "missing_in_backup"))
    return affected.join(known, IDENTITY, "left").select(
        *IDENTITY, "segments", "file", F.coalesce("_fate", F.lit("left")).alias("status"))


def missing_ranges(commits: DataFrame, files: DataFrame, behind: str = "events", ahead: str = "backup") -> DataFrame:
    """Offsets that group ``ahead`` has copied and group ``behind`` still lacks: ``topic, partition, first_offset, last_offset``.

    ``files`` lists the raw copy. Where ``behind`` has no position, the range starts at the raw copy's smallest offset.
    """
    start = group_positions(commits, behind).withColumnRenamed("next_offset", "_start")
    end = group_positions(commits, ahead).where("next_offset IS NOT NULL")
    smallest = files.groupBy(*TP).agg(F.min("base_offset").alias("_smallest"))
    found = end.join(start, TP, "left").join(smallest, TP, "left")
    return found.select(*TP, F.coalesce("_start", "_smallest").alias("first_offset"), (F.col("next_offset") - 1).alias("last_offset")) \
        .where("first_offset <= last_offset")


def overlapping_files(files: DataFrame, ranges: DataFrame) -> DataFrame:
    """The files that can hold an offset of a range. A file ends before the next larger base offset of its topic partition."""
    bases = files.select(*TP, "base_offset").distinct().withColumn(
        "_next", F.lead("base_offset").over(Window.partitionBy(*TP).orderBy("base_offset")))
    wanted = bases.join(bounded_broadcast(ranges), TP).where(
        (F.col("base_offset") <= F.col("last_offset")) & (F.col("_next").isNull() | (F.col("_next") > F.col("first_offset"))))
    return files.join(wanted.select(*TP, "base_offset").distinct(), [*TP, "base_offset"], "left_semi")


def backfill_ranges(spark: SparkSession, raw_root: str, ranges: DataFrame, spec: ArchiveSpec, out_root: str, state_root: str) -> DataFrame:
    """Archive ranges of offsets from the raw copy below ``raw_root``; the log itself isn't read.

    ``ranges`` has ``topic, partition, first_offset, last_offset``; ranges of one topic partition must not overlap.
    Batches start afresh in each range and end with it, so a topic partition's ranges are written one after another.
    Returns the messages stored. ``<state_root>/committed`` then holds the position after each topic partition's last range.
    """
    order = Window.partitionBy(*TP).orderBy("first_offset")
    numbered = f"{state_root}/ranges"
    ranges.select(*TP, "first_offset", "last_offset", F.row_number().over(order).alias("turn")).write.parquet(numbered)
    ranges = spark.read.parquet(numbered)
    files, stored = list_archive(spark, raw_root), []
    for turn in range(1, (ranges.agg(F.max("turn")).first()[0] or 0) + 1):
        now = ranges.where(F.col("turn") == turn).drop("turn")
        rows = read_sequence_files(overlapping_files(files, now)).join(bounded_broadcast(now), TP).where(
            F.col("offset").between(F.col("first_offset"), F.col("last_offset")))
        envelopes = rows.select(*IDENTITY, "value").withColumns({name: F.lit(None).cast(kind) for name, kind in (
            ("key", "binary"), ("timestamp", "timestamp"), ("headers", "array<struct<key:string,value:binary>>"))})
        archive_batch(spark, envelopes, spec, out_root, f"{state_root}/turn={turn}")
        stored.append(stored_index(spark, f"{state_root}/turn={turn}"))
    ranges.groupBy(*TP).agg((F.max("last_offset") + 1).alias("next_offset")).write.parquet(f"{state_root}/committed")
    empty = spark.createDataFrame([], "topic string, partition int, offset bigint, event_ms bigint, segments string, file string, n_bytes bigint, path string")
    return reduce(DataFrame.unionByName, stored, empty)


def catch_up(spark: SparkSession, raw_root: str, commits: DataFrame) -> DataFrame:
    """Bring the event-time archive up to the raw copy where its consumer group fell behind."""
    work = new_work_root(spark, "catch_up")
    behind = missing_ranges(commits.where(F.col("topic").isin(*EVENT_TOPICS)), list_archive(spark, raw_root))
    return backfill_ranges(spark, raw_root, behind, EVENT_TIME_SPEC, f"{work}/archive", f"{work}/state").select(
        *IDENTITY, "event_ms", "segments", "file")
