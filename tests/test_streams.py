"""Exactly-once archiving: restarts, re-run micro-batches and replays store each message once."""

import os
import uuid

from pyspark.sql import functions as F

from logshelf.operators.layout import name_files, plan_batches
from logshelf.plans.event_time import EVENT_TOPICS, route_event_time
from logshelf.sources.archive_files import scan_sequence
from logshelf.sources.log import ENVELOPE_DDL, IDENTITY, distinct_messages, read_log, read_log_stream, read_table
from logshelf.streaming.archive import (ArchiveSpec, archive_step, committed_progress, rejected_index,
                                        run_archive_stream, stored_index)
from logshelf.operators import routing


def fresh(tmp_path, name):
    return str(tmp_path / f"{name}-{uuid.uuid4().hex[:8]}")


def split_log(spark, small, folder, parts):
    """Copy the log into ``parts`` files, keeping file order as arrival order."""
    log = read_log(spark, small).withColumn("_i", F.monotonically_increasing_id())
    log.repartitionByRange(parts, "_i").drop("_i").write.parquet(folder)
    files = sorted(os.path.join(folder, f) for f in os.listdir(folder) if f.endswith(".parquet"))
    for i, f in enumerate(files):
        # A file stream reads files in modification-time order, like a broker reads a partition.
        os.utime(f, (1_700_000_000 + 60 * i, 1_700_000_000 + 60 * i))
    return files


def test_restart_stores_each_message_once(spark, small, tmp_path):
    src = fresh(tmp_path, "src")
    files = split_log(spark, small, src, 4)
    inbox = fresh(tmp_path, "inbox")
    os.makedirs(inbox)
    work = fresh(tmp_path, "work")
    spec = ArchiveSpec(route=route_event_time, max_bytes=2_000)
    for i, f in enumerate(files):
        os.link(f, os.path.join(inbox, f"log_messages-{i}.parquet"))
        if i in (1, 3):
            stream = read_log_stream(spark, inbox, EVENT_TOPICS, max_files_per_trigger=1)
            run_archive_stream(stream, spec, f"{work}/archive", f"{work}/state", f"{work}/checkpoint",
                               close_at_end=(i == 3))
    stored = stored_index(spark, f"{work}/state")
    rejected = rejected_index(spark, f"{work}/state")
    expected = distinct_messages(route_event_time(read_log(spark, small, EVENT_TOPICS)), "rejected")
    want_stored = sorted(tuple(r) for r in expected.where(~F.col("rejected")).select(*IDENTITY).collect())
    got_stored = [tuple(r) for r in stored.select(*IDENTITY).collect()]
    assert sorted(got_stored) == want_stored
    assert len(got_stored) == len(set(got_stored))
    want_rejected = sorted(tuple(r) for r in expected.where("rejected").select(*IDENTITY).collect())
    assert sorted(tuple(r) for r in rejected.select(*IDENTITY).collect()) == want_rejected
    progress = {(r.topic, r.partition): r.next_offset for r in committed_progress(spark, f"{work}/state").collect()}
    newest = {(r.topic, r.partition): r.m + 1 for r in
              read_log(spark, small, EVENT_TOPICS).groupBy("topic", "partition").agg(F.max("offset").alias("m"))
              .collect()}
    assert progress == newest


def test_single_run_matches_batch_plan(spark, small, tmp_path):
    src = fresh(tmp_path, "src")
    split_log(spark, small, src, 3)
    work = fresh(tmp_path, "work")
    spec = ArchiveSpec(route=route_event_time, max_bytes=2_000)
    stream = read_log_stream(spark, src, EVENT_TOPICS, max_files_per_trigger=1)
    run_archive_stream(stream, spec, f"{work}/archive", f"{work}/state", f"{work}/checkpoint")
    got = sorted(tuple(r) for r in stored_index(spark, f"{work}/state").select(*IDENTITY, "segments", "file")
                 .collect())
    routed = route_event_time(read_log(spark, small, EVENT_TOPICS)).withColumn(
        "n_bytes", F.coalesce(F.length("value"), F.lit(0)).cast("bigint"))
    stored = distinct_messages(routed.where(~F.col("rejected")), "segments", "n_bytes")
    plan = name_files(plan_batches(stored, 2_000), 1, ".gz")
    want = sorted(tuple(r) for r in plan.select(*IDENTITY, "segments", "file").collect())
    assert got == want
    written = []
    for dirpath, _, names in os.walk(f"{work}/archive"):
        written += [n for n in names if n.endswith(".gz")]
    assert len(written) == len({(r[0], r[3], r[4]) for r in want})


def test_rerun_micro_batch_is_idempotent(spark, small, tmp_path):
    work = fresh(tmp_path, "work")
    spec = ArchiveSpec(route=routing.route_by_offset, fmt="sequence", codec="zlib", max_bytes=5_000)
    batch = read_log(spark, small)
    for _ in range(2):
        archive_step(spark, batch, spec, f"{work}/archive", f"{work}/state", "000000000000", final=True)
    scanned = [tuple(r) for r in scan_sequence(spark, f"{work}/archive", offsets_only=True).collect()]
    assert len(scanned) == len(set(scanned))
    assert sorted(scanned) == sorted(tuple(r) for r in distinct_messages(batch).collect())


def test_replayed_rows_are_not_stored_twice(spark, small, tmp_path):
    work = fresh(tmp_path, "work")
    spec = ArchiveSpec(route=routing.route_by_offset, fmt="sequence", codec="zlib", max_bytes=5_000)
    log = read_log(spark, small)
    first = log.where(F.col("offset") % 2 == 0)
    archive_step(spark, first, spec, f"{work}/archive", f"{work}/state", "000000000000", final=True)
    archive_step(spark, log, spec, f"{work}/archive", f"{work}/state", "000000000001", final=True)
    stored = [tuple(r) for r in stored_index(spark, f"{work}/state").select(*IDENTITY).collect()]
    assert len(stored) == len(set(stored))
    empty = spark.createDataFrame([], ENVELOPE_DDL)
    assert empty.count() == 0
