"""Re-run micro-batches, committed progress, odd file names and nested payloads."""

from __future__ import annotations

import json
import random
import struct
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from logshelf.context import new_work_root
from logshelf.operators.batching import sequential_batches
from logshelf.plans.event_time import route_event_time
from logshelf.sinks.files import safe_levels
from logshelf.sources.listing import parse_keys
from logshelf.streaming.archive import (ENVELOPE_DDL, ArchiveSpec, archive_step, committed_progress, flush,
                                         rejected_index, stored_index)

SCHEMA = json.dumps({"type": "record", "name": "pay", "fields": [{"name": "timestamp", "type": "long"}]})


def messages(spark, topic, values):
    return spark.createDataFrame([(topic, 0, i, None, v, None, None) for i, v in enumerate(values)], ENVELOPE_DDL)


def test_trailing_rejects_advance_committed_progress(spark):
    rows = messages(spark, "web_events", [b'{"timestamp": 1700000000}', b"not json"])
    root = new_work_root(spark, "progress-test")
    spec = ArchiveSpec(route=route_event_time)
    archive_step(spark, rows, spec, f"{root}/out", f"{root}/state", "000000000000", final=False)
    assert [r.next_offset for r in committed_progress(spark, f"{root}/state").collect()] == [0]
    flush(spark, spec, f"{root}/out", f"{root}/state")
    assert [r.next_offset for r in committed_progress(spark, f"{root}/state").collect()] == [2]


def test_long_numbers_in_file_names(spark):
    names = {"2000000000_3_9000000000000000000": True, "1_3_00000000000000000005.gz": True, "1_3_99999999999999999999": False, "1_x_5": False}
    keys = spark.createDataFrame([(f"s3a://lake/raw_logs/backup/t/offset=0/{n}",) for n in names], "path string")
    got = {r.path.rsplit("/", 1)[1]: r.is_data for r in parse_keys(keys, "s3a://lake").collect()}
    assert got == names


def test_payload_text_stays_below_the_archive_root():
    assert safe_levels("t/kind=a/../../x/dt=1") == "t/kind=a/%2E%2E/%2E%2E/x/dt=1"


def test_backfill_touches_damaged_batches_only(spark, small):
    from logshelf.plans.backfill import backfill_from_backup

    by_batch = {}
    for r in backfill_from_backup(spark, small).collect():
        by_batch.setdefault((r.topic, r.partition, r.file), set()).add(r.status)
    assert all(statuses == {"rebuilt"} or "rebuilt" not in statuses for statuses in by_batch.values())


def test_a_lost_later_file_of_a_directory_damages_its_batch(spark, monkeypatch):
    from logshelf.plans import backfill

    hour, other = "dt=2026-06-01/hr=00", "dt=2026-06-01/hr=01"
    planned = spark.createDataFrame([("web_events", 0, o, hour if o % 2 else other, 10 * (o // 10)) for o in range(10, 40)],
                                    "topic string, partition int, offset bigint, segments string, batch_offset bigint")
    path = lambda segments, base: f"{backfill.ARCHIVE_ROOT.rstrip(chr(47))}/{backfill.ARCHIVE_BASE}/events/web_events/{segments}/1_0_{base:020d}.gz"
    listed = [(path(s, b), 9) for s in (hour, other) for b in (10, 20, 30)]
    monkeypatch.setattr(backfill, "event_time_plan", lambda *_: planned)
    for lost, damaged in ((None, []), ((hour, 20), [20]), ((other, 10), [10])):
        files = spark.createDataFrame([row for row in listed if not lost or row[0] != path(*lost)], "path string, length bigint")
        monkeypatch.setattr(backfill, "read_table", lambda *_: files)
        assert [r.batch_offset for r in backfill.damaged_batches(spark, "").collect()] == damaged


def test_span_limit_holds_across_micro_batches(spark):
    rng = random.Random(4)
    times = [60_000 * i + rng.randint(-90_000, 90_000) for i in range(120)]
    start = datetime(2023, 11, 14, tzinfo=timezone.utc)
    rows = spark.createDataFrame(
        [("web_events", 0, i, None, b'{"timestamp": 1700000000}',
          None if i % 50 == 9 else start + timedelta(milliseconds=t), None) for i, t in enumerate(times)], ENVELOPE_DDL)
    root = new_work_root(spark, "span-test")
    spec = ArchiveSpec(route=route_event_time, max_bytes=400, max_span_ms=600_000)
    for n in range(4):
        part = rows.where((F.col("offset") >= 30 * n) & (F.col("offset") < 30 * n + 30))
        archive_step(spark, part, spec, f"{root}/out", f"{root}/state", f"{n:012d}", final=False)
    flush(spark, spec, f"{root}/out", f"{root}/state")
    stored = stored_index(spark, f"{root}/state").groupBy("file").agg(
        F.min("offset").alias("first"), F.max("offset").alias("last")).collect()
    size = len(b'{"timestamp": 1700000000}')
    expected = sequential_batches([(i, size, t) for i, t in enumerate(times) if i % 50 != 9], 400, 600_000)
    assert sorted((r["first"], r["last"]) for r in stored) == [b[:2] for b in expected]
    assert {r.offset for r in rejected_index(spark, f"{root}/state").collect()} == {9, 59, 109}
