"""Finalization: decide which event-time directories are complete and mark them.

A topic's watermark is the event time up to which every partition's archive
is complete, less a late-arrival delay. It is a minimum over the committed
positions of the partitions and advances when a partition is idle, unlike
Spark's streaming watermark, which follows the largest event time seen.
From the watermark's bucket the finalizer walks back a bounded number of
steps, oldest directories last, and stops at the first directory that is
already marked.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logshelf.functions.time import time_segments
from logshelf.operators.joins import bounded_broadcast

TP = ["topic", "partition"]


def watermarks(routed: DataFrame, positions: DataFrame, now_ms: int, delay_s: int = 3600,
               grain: str = "hour") -> DataFrame:
    """Per topic: ``watermark_ms``, ``bucket`` and the number of partitions used.

    ``routed`` holds distinct ``topic, partition, offset, event_ms`` (NULL for
    rejected messages); ``positions`` holds ``topic, partition, next_offset``.
    Per partition, C is the last committed message and N the newest; a
    partition missing either, or whose C or N has no event time, is skipped.
    Its time is ``now`` when both times are equal and older than the delay
    (the partition is idle), else C's time.
    """
    delay_ms = delay_s * 1000
    newest = routed.groupBy(*TP).agg(F.max_by("event_ms", "offset").alias("_n_ms"),
                                     F.max("offset").alias("_n_off"))
    committed = routed.select(*TP, F.col("offset").alias("_c_off"), F.col("event_ms").alias("_c_ms"))
    pos = bounded_broadcast(positions.where(F.col("next_offset").isNotNull()).select(
        *TP, (F.col("next_offset") - 1).alias("_c_off")))
    joined = pos.join(committed, [*TP, "_c_off"], "inner").join(newest, TP, "inner").where(
        F.col("_c_ms").isNotNull() & F.col("_n_ms").isNotNull())
    idle = (F.col("_c_ms") == F.col("_n_ms")) & (F.lit(now_ms) - F.col("_n_ms") > delay_ms)
    per_tp = joined.withColumn("_t", F.when(idle, F.lit(now_ms)).otherwise(F.col("_c_ms")))
    per_topic = per_tp.groupBy("topic").agg((F.min("_t") - delay_ms).alias("watermark_ms"),
                                            F.count(F.lit(1)).cast("int").alias("partitions"))
    return per_topic.select("topic", "watermark_ms", time_segments(F.col("watermark_ms"), grain).alias("bucket"),
                            "partitions")


def _walk_entry(day: Column, hour: Column, step: Column) -> tuple[Column, Column]:
    """Directory of ``step`` (1-based) when walking back from hour ``hour`` of ``day``.

    Hours ``hour-1`` down to 00 of the day come first, then the previous day
    itself, then its hours 23 down to 00, then the day before, and so on.
    Returns (segments, is_day).
    """
    in_day = step <= hour
    k = step - hour - 1
    back = F.floor(k / 25).cast("int") + 1
    pos = F.pmod(k, F.lit(25))
    other_day = F.date_sub(day, back)
    same_day_hour = hour - step
    seg_day = F.concat(F.lit("dt="), F.date_format(other_day, "yyyy-MM-dd"))
    seg_hour_other = F.concat(seg_day, F.lit("/hr="), F.lpad((24 - pos).cast("string"), 2, "0"))
    seg_hour_same = F.concat(F.lit("dt="), F.date_format(day, "yyyy-MM-dd"), F.lit("/hr="),
                             F.lpad(same_day_hour.cast("string"), 2, "0"))
    segments = F.when(in_day, seg_hour_same).when(pos == 0, seg_day).otherwise(seg_hour_other)
    is_day = ~in_day & (pos == 0)
    return segments, is_day


def walk_back(watermark_rows: DataFrame, lookback: int = 10) -> DataFrame:
    """``topic, segments, step, is_day`` for the steps behind each topic's bucket."""
    day = F.to_date(F.regexp_extract("bucket", r"^dt=(\d{4}-\d{2}-\d{2})", 1))
    hour = F.regexp_extract("bucket", r"/hr=(\d{2})", 1).cast("int")
    steps = watermark_rows.select("topic", day.alias("_day"), hour.alias("_hour"),
                                  F.explode(F.sequence(F.lit(1), F.lit(lookback))).alias("step"))
    segments, is_day = _walk_entry(F.col("_day"), F.col("_hour"), F.col("step"))
    return steps.select("topic", segments.alias("segments"), "step", is_day.alias("is_day"))


def directory_presence(parsed_listing: DataFrame) -> DataFrame:
    """``topic, segments, exists, marked`` of every day and hour directory of a listing.

    ``parsed_listing`` holds ``topic, segments, name`` per object; a directory
    exists when an object other than a marker lies below it and is marked when
    its own ``_SUCCESS`` is listed.
    """
    data = parsed_listing.where(F.col("name") != "_SUCCESS")
    day = F.regexp_extract("segments", r"^(dt=[^/]+)", 1)
    hour = F.regexp_extract("segments", r"^(dt=[^/]+/hr=[^/]+)", 1)
    present = data.select("topic", day.alias("segments")).unionByName(
        data.select("topic", hour.alias("segments"))).where(F.col("segments") != "").distinct() \
        .withColumn("exists", F.lit(True))
    return _with_markers(present, parsed_listing.where(F.col("name") == "_SUCCESS"))


def _with_markers(present: DataFrame, markers: DataFrame) -> DataFrame:
    marked = markers.select("topic", "segments").distinct().withColumn("marked", F.lit(True))
    both = present.join(marked, ["topic", "segments"], "full")
    return both.select("topic", "segments", F.coalesce("exists", F.lit(False)).alias("exists"),
                       F.coalesce("marked", F.lit(False)).alias("marked"))


def finalizable(walk: DataFrame, presence: DataFrame) -> DataFrame:
    """Existing unmarked directories of the walk before its first marked one."""
    joined = walk.join(presence, ["topic", "segments"], "left").fillna(False, ["exists", "marked"])
    first_marked = F.min(F.when(F.col("marked"), F.col("step"))).over(Window.partitionBy("topic"))
    return (joined.withColumn("_stop", first_marked)
            .where((F.col("_stop").isNull() | (F.col("step") < F.col("_stop"))) & F.col("exists") & ~F.col("marked"))
            .select(*walk.columns))


def walk_back_minutes(watermark_rows: DataFrame, lookback: int = 4395) -> DataFrame:
    """``topic, segments, step, grain`` for the steps behind each topic's watermark minute.

    Like ``walk_back`` for directories kept by minute: an hour or a day comes just before what lies in it.
    """
    watermark = F.floor(F.col("watermark_ms") / 60_000)

    def entries(minute: Column) -> Column:
        entry = lambda grain: F.struct(
            time_segments(minute * 60_000, grain, "UTC").alias("segments"), F.lit(grain).alias("grain"))
        return F.array_compact(F.array(F.when(F.pmod(minute, F.lit(1440)) == 1439, entry("day")),
                                       F.when(F.pmod(minute, F.lit(60)) == 59, entry("hour")), entry("minute")))

    behind = F.sequence(watermark - 1, watermark - lookback, F.lit(-1).cast("long"))
    steps = watermark_rows.select("topic", F.posexplode(F.slice(F.flatten(F.transform(behind, entries)), 1, lookback)))
    return steps.select("topic", "col.segments", (F.col("pos") + 1).alias("step"), "col.grain")


def minute_presence(stored: DataFrame, markers: DataFrame) -> DataFrame:
    """``topic, segments, exists, marked`` of the minute, hour and day directories of stored rows.

    ``stored`` holds ``topic, event_ms`` per row, ``markers`` the ``topic, segments`` of each marked directory.
    """
    minutes = stored.select("topic", time_segments(F.col("event_ms"), "minute", "UTC").alias("minute")).distinct()
    levels = F.array("minute", F.substring_index("minute", "/", 2), F.substring_index("minute", "/", 1))
    present = minutes.select("topic", F.explode(levels).alias("segments")).distinct()
    return _with_markers(present.withColumn("exists", F.lit(True)), markers)
