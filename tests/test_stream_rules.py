"""Streams that stop, publish by age, rewrite messages or catch up: any split of the input gives what a plain loop gives."""

from __future__ import annotations

import collections
import glob
import gzip
import random
import re
from dataclasses import replace
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from logshelf.context import new_work_root
from logshelf.operators.batching import sequential_batches
from logshelf.plans import backfill, streams
from logshelf.plans.event_time import route_event_time
from logshelf.sources.log import ENVELOPE_DDL
from logshelf.streaming.archive import (ArchiveSpec, archive_batch, archive_step, committed_progress, flush
                                         )

GOOD, BAD = b'{"timestamp": 1700000000}', b"[1, 2]"
START = datetime(2023, 11, 14, tzinfo=timezone.utc)


def archived(spark, rows, spec, parts):
    """Archive rows in ``parts`` micro-batches that cut them in arrival order; returns the work folder."""
    root = new_work_root(spark, "rules-test")
    for n in range(parts):
        part = rows[n * len(rows) // parts:(n + 1) * len(rows) // parts]
        archive_step(spark, spark.createDataFrame(part, ENVELOPE_DDL), spec, f"{root}/out", f"{root}/state", f"{n:012d}", final=False)
    flush(spark, spec, f"{root}/out", f"{root}/state")
    return root


def nearly_in_order(draw, rows, by=5):
    return [row for _, row in sorted((i + draw.random() * by, row) for i, row in enumerate(rows))]


def test_transformed_messages_are_stored_and_dropped_ones_are_done(spark):
    raw = [b"10.7.31.254 - x", b"10.7.31.254", b"1.2.3.4 - a\n5.6.7.89 \xff\xfe", b"see 1.2.3.4 - a", b"1.2.3.4 probe-bot/2", None, b"1234.5.6.7 -", b"9.8.7.6 probe-bot/1"]
    rows = [("t", 0, i, None, v, None, None) for i, v in enumerate(raw)]
    spec = ArchiveSpec(route=streams.routing.route_by_offset, codec="none", transform=streams.without_addresses)
    root = archived(spark, rows, spec, 2)
    (path,) = glob.glob(f"{root.removeprefix('file:')}/out/t/*/*")
    expected = [b"10.7.31.0 - x", b"10.7.31.254", b"1.2.3.0 - a\n5.6.7.0 \xff\xfe", b"see 1.2.3.4 - a", b"", b"1234.5.6.7 -"]
    assert open(path, "rb").read() == b"".join(value + b"\n" for value in expected)
    assert [r.next_offset for r in committed_progress(spark, f"{root}/state").collect()] == [8]


def test_telemetry_files_lie_at_their_templated_paths(spark, small):
    rows = streams.telemetry_archive_stream(spark, small).collect()
    first = {}
    assert all(re.fullmatch(r"telemetry/context\.channel/.+/1_\d+_\d{20}\.gz", r.path) for r in rows)
    for r in rows:
        assert ".." not in r.path.split("/") and r.segments in r.path.replace("%2E", ".")
        first.setdefault((r.partition, r.path.rsplit("_", 1)[1]), []).append(r.offset)
    assert all(min(offsets) == int(name[:20]) for (_, name), offsets in first.items())


def test_templates_that_could_mix_files_fail_at_once():
    for template in ("{topic}/{partition}/{kafkaPartition}", "{topic}/{file}", "{topic}/{partition}/{nothing}_{file}"):
        with pytest.raises(ValueError):
            ArchiveSpec(route=route_event_time, template=template)


def test_ranges_are_archived_from_overlapping_raw_files_only(spark):
    values = [BAD if i % 9 == 4 else b'{"timestamp": %d}' % (1_700_000_000 + 900 * (i % 11)) for i in range(100)]
    rows = spark.createDataFrame([(t, 0, i, None, v, None, None) for t in ("a", "b") for i, v in enumerate(values)], ENVELOPE_DDL)
    root = new_work_root(spark, "catch-up-test")
    archive_batch(spark, rows, replace(streams.BACKUP_SPEC, max_bytes=250), f"{root}/raw", f"{root}/raw-state")
    wanted = [("a", 0, 15, 33), ("a", 0, 60, 61), ("b", 0, 90, 99)]
    ranges = spark.createDataFrame(wanted, "topic string, partition int, first_offset bigint, last_offset bigint")
    raw = spark.read.parquet(f"{root}/raw-state/files").select("path", "topic", "partition", F.col("batch_offset").alias("base_offset"), "min_offset", "max_offset")
    for file in raw.where("NOT (topic = 'a' AND min_offset <= 33 AND max_offset >= 15 OR topic = 'a' AND min_offset <= 61 AND max_offset >= 60 "
                          "OR topic = 'b' AND max_offset >= 90)").collect():
        with open(file.path.removeprefix("file:"), "wb") as damaged:  # a deliberately broken file, to show that it isn't opened
            damaged.write(b"broken")
    spec = replace(streams.EVENT_TIME_SPEC, max_bytes=200)
    got = sorted((r.topic, r.offset, int(r.file[4:24])) for r in backfill.backfill_ranges(spark, f"{root}/raw", ranges, spec, f"{root}/out", f"{root}/state").collect())
    expected = []
    for topic, _, low, high in wanted:
        kept = [(i, len(values[i]), 0) for i in range(low, high + 1) if values[i] != BAD]
        for first, last, *_ in sequential_batches(kept, 200, None):
            expected += [(topic, i, first) for i, _, _ in kept if first <= i <= last]
    assert got == sorted(expected)
    assert {(r.topic, r.next_offset) for r in spark.read.parquet(f"{root}/state/committed").collect()} == {("a", 62), ("b", 100)}
    lines = b"".join(gzip.open(path).read() for path in glob.glob(f"{root.removeprefix('file:')}/out/**/*.gz", recursive=True))
    assert sorted(lines.splitlines()) == sorted(values[i] for _, i, _ in expected)


def test_missing_ranges_follow_both_groups(spark):
    commits = [("events", 0, 5), ("backup", 0, 9), ("backup", 1, 4), ("events", 2, 3), ("events", 3, 8), ("backup", 3, 8), ("backup", 4, -1)]
    table = spark.createDataFrame([(g, "t", p, n, START) for g, p, n in commits],
                                  "group_id string, topic string, partition int, next_offset bigint, committed_at timestamp")
    files = spark.createDataFrame([("t", p, base) for p in range(5) for base in (2, 7)], "topic string, partition int, base_offset bigint")
    assert sorted(tuple(r)[1:] for r in backfill.missing_ranges(table, files).collect()) == [(0, 5, 8), (1, 2, 3)]
