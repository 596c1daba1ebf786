"""Finalizer walk order and watermarks on made-up positions."""

from pyspark.sql import functions as F

from logshelf.operators import finalize


def test_hourly_walk_order(spark):
    wm = spark.createDataFrame([("t", 0, "dt=2014-07-21/hr=01", 1)],
                               "topic string, watermark_ms bigint, bucket string, partitions int")
    steps = [(r.segments, r.is_day) for r in finalize.walk_back(wm, 28).orderBy("step").collect()]
    want = ([("dt=2014-07-21/hr=00", False), ("dt=2014-07-20", True)]
            + [(f"dt=2014-07-20/hr={h:02d}", False) for h in range(23, -1, -1)]
            + [("dt=2014-07-19", True), ("dt=2014-07-19/hr=23", False)])
    assert steps == want


def test_minute_walk_order(spark):
    one_past_midnight = 1_405_900_860_000
    wm = spark.createDataFrame([("t", one_past_midnight + 59_999)], "topic string, watermark_ms bigint")
    walk = finalize.walk_back_minutes(wm).orderBy("step").collect()
    assert [r.segments for r in walk[:4]] == [
        "dt=2014-07-21/hr=00/min=00", "dt=2014-07-20", "dt=2014-07-20/hr=23", "dt=2014-07-20/hr=23/min=59"]
    assert (walk[63].segments, walk[63].grain) == ("dt=2014-07-20/hr=22", "hour")
    assert [r.step for r in walk] == list(range(1, 4396))


def test_walk_stops_at_first_marked(spark):
    wm = spark.createDataFrame([("t", 0, "dt=2014-07-21/hr=03", 1)],
                               "topic string, watermark_ms bigint, bucket string, partitions int")
    walk = finalize.walk_back(wm, 10)
    presence = spark.createDataFrame(
        [("t", "dt=2014-07-21/hr=02", True, False), ("t", "dt=2014-07-21/hr=00", True, True),
         ("t", "dt=2014-07-20", True, False)],
        "topic string, segments string, exists boolean, marked boolean")
    got = [r.segments for r in finalize.finalizable(walk, presence).orderBy("step").collect()]
    assert got == ["dt=2014-07-21/hr=02"]


def test_watermark_idle_partition_uses_now(spark):
    now = 1_800_000_000_000
    routed = spark.createDataFrame(
        [("t", 0, 10, 1_700_000_000_000), ("t", 0, 11, 1_700_000_000_000),
         ("t", 1, 5, 1_750_000_000_000), ("t", 1, 6, 1_760_000_000_000), ("t", 2, 1, None)],
        "topic string, partition int, offset bigint, event_ms bigint")
    positions = spark.createDataFrame([("t", 0, 12), ("t", 1, 6), ("t", 2, 2)],
                                      "topic string, partition int, next_offset bigint")
    row = finalize.watermarks(routed, positions, now, 3600).first()
    assert row.partitions == 2
    assert row.watermark_ms == 1_750_000_000_000 - 3_600_000
    assert row.bucket.startswith("dt=")
    assert F is not None


def test_second_pass_adds_nothing(spark, small, tmp_path):
    from logshelf.plans.finalize import finalize_pass

    work = str(tmp_path / "finalize")
    first = finalize_pass(spark, small, work).collect()
    assert first
    second = finalize_pass(spark, small, work).collect()
    assert second == []
    seqs = {}
    for r in first:
        seqs.setdefault(r.topic, []).append(r.seq)
    assert all(sorted(v) == list(range(1, len(v) + 1)) for v in seqs.values())
