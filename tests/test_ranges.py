"""Offset ranges, and streams that remember handled messages by them, against plain sets."""

from __future__ import annotations

import collections
import itertools
import random

import pytest

from logshelf.context import new_work_root
from logshelf.operators import ranges
from logshelf.plans import archive, streams
from logshelf.sources.log import ENVELOPE_DDL, read_log
from logshelf.streaming.handled import handle_once, handled_ranges


def plain_ranges(counts):
    """``(partition, first, last, repeats)`` of each run of consecutive offsets."""
    out = []
    for _, run in itertools.groupby(enumerate(sorted(counts)), lambda x: (x[1][0], x[1][1] - x[0])):
        run = [key for _, key in run]
        out.append((run[0][0], run[0][1], run[-1][1], sum(counts[key] - 1 for key in run)))
    return sorted(out)


def messages(spark, keys):
    return spark.createDataFrame([("t", p, o, None, None, None, None) for p, o in keys], ENVELOPE_DDL)


@pytest.mark.parametrize("parts", [1, 4])
def test_any_split_passes_each_message_once(spark, parts):
    draw = random.Random(parts)
    keys = [(p, (1 << 20) - 150 + o) for p in (0, 1) for o in range(300) if draw.random() < 0.9]
    keys += draw.sample(keys, 120)
    draw.shuffle(keys)
    root, passed = new_work_root(spark, "ranges-test"), {}

    def deliver(rows, version):
        passed[version] = [(r.partition, r.offset) for r in rows.collect()]

    for n in range(parts):
        rows = messages(spark, keys[n::parts])
        for _ in range(1 + n % 2):  # every second micro-batch runs twice, as after a failure
            handle_once(spark, rows, deliver, root, f"{n:012d}")
    everything = [key for part in passed.values() for key in part]
    assert sorted(everything) == sorted(set(keys))
    got = sorted(tuple(r)[1:] for r in handled_ranges(spark, root).collect())
    assert got == plain_ranges(collections.Counter(keys))


def test_handled_ranges_of_the_log(spark, small):
    counts = collections.Counter((r.topic, r.partition, r.offset) for r in read_log(spark, small).collect())
    got = sorted(tuple(r) for r in streams.handled_offset_ranges(spark, small).collect())
    expected = []
    for topic in {key[0] for key in counts}:
        expected += [(topic, *r) for r in plain_ranges({key[1:]: n for key, n in counts.items() if key[0] == topic})]
    assert got == sorted(expected)


def test_rows_inside_and_outside_of_ranges(spark):
    known = spark.createDataFrame([("t", 0, 5, 10_000, 0), ("t", 0, 10_002, 10_002, 0), ("u", 0, 0, 99, 0)], ranges.RANGES_DDL)
    rows = messages(spark, [(0, o) for o in (4, 5, 4096, 10_000, 10_001, 10_002, 10_003)] + [(1, 7)])
    assert sorted((r.partition, r.offset) for r in ranges.outside(rows, known).collect()) == [(0, 4), (0, 10_001), (0, 10_003), (1, 7)]
    assert sorted(r.offset for r in ranges.outside(rows, known, inside=True).collect()) == [5, 4096, 10_000, 10_002]
    assert ranges.outside(rows, known.limit(0)).count() == rows.count() and ranges.outside(rows.limit(0), known).count() == 0


def test_known_drops_explain_their_gaps_only(spark):
    offsets = lambda *values: messages(spark, [(0, o) for o in values]).select("topic", "partition", "offset")
    log, stored = offsets(*range(10, 20), *range(25, 40)), offsets(12, 13, 13, 18, 30, 31, 50)
    positions = spark.createDataFrame([("t", 0, 35)], "topic string, partition int, next_offset bigint")
    got = lambda drops: sorted(tuple(r)[2:] for r in archive.archive_gaps(stored, log, positions, drops).collect())
    assert got(None) == [(10, 11, 0, 0, 2), (14, 17, 0, 0, 4), (19, 29, 5, 0, 6), (32, 34, 0, 0, 3)]
    assert got(offsets(10, 11, 15, 22, 33, 38)) == [(10, 11, 0, 2, 0), (14, 17, 0, 1, 3), (19, 29, 5, 0, 6), (32, 34, 0, 1, 2)]
