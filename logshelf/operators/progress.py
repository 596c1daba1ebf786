"""Consumer progress: committed positions, resumption, rewinds, lag and pending work.

A committed position is the *next* offset to read, so the last stored offset
plus one. ``-1`` means the group was reset to nothing committed and becomes
NULL here. All jobs are aggregations with map-side partial aggregation or
joins against per-partition tables (one row per topic partition), which the
adaptive planner broadcasts once it sees their real size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logshelf.operators.joins import bounded_broadcast
from logshelf.sources.log import IDENTITY

TP = ["topic", "partition"]


def current_progress(commits: DataFrame) -> DataFrame:
    """Current position per (group_id, topic, partition).

    The latest commit wins; among equal times the larger offset wins. Repeated
    commit rows count once by construction (max is idempotent).
    """
    latest = F.max(F.struct(F.col("committed_at"), F.col("next_offset"))).alias("_latest")
    return (
        commits.groupBy("group_id", "topic", "partition").agg(latest)
        .select(
            "group_id", "topic", "partition",
            F.when(F.col("_latest.next_offset") != -1, F.col("_latest.next_offset")).alias("next_offset"),
            F.col("_latest.committed_at").alias("committed_at"),
        )
    )


def group_positions(commits: DataFrame, group: str) -> DataFrame:
    """``topic, partition, next_offset`` of one consumer group (NULL for a reset)."""
    return current_progress(commits.where(F.col("group_id") == group)).select(*TP, "next_offset")


def resume_from(messages: DataFrame, positions: DataFrame) -> DataFrame:
    """Messages still to read: at or after the position, or all where none is set.

    Editing a position (a rewind) changes the result accordingly.
    """
    pos = bounded_broadcast(positions.select(*TP, F.col("next_offset").alias("_resume_at")))
    joined = messages.join(pos, TP, "left")
    keep = F.col("_resume_at").isNull() | (F.col("offset") >= F.col("_resume_at"))
    return joined.where(keep).drop("_resume_at")


def offset_rewinds(commits: DataFrame) -> DataFrame:
    """Commits that moved a group's position backwards, with how far.

    Resets (``-1``) are neither reported nor used as the previous commit.
    """
    w = Window.partitionBy("group_id", "topic", "partition").orderBy("committed_at", "next_offset")
    ordered = (commits.where(F.col("next_offset") != -1)
               .select("group_id", "topic", "partition", "committed_at", "next_offset").distinct()
               .withColumn("previous_offset", F.lag("next_offset").over(w)))
    return (ordered.where(F.col("next_offset") < F.col("previous_offset"))
            .select("group_id", "topic", "partition", "committed_at", "previous_offset", "next_offset",
                    (F.col("previous_offset") - F.col("next_offset")).alias("rewound_by")))


def consumer_lag(messages: DataFrame, commits: DataFrame, untimed_groups: tuple[str, ...] = ("backup",)) -> DataFrame:
    """Offset lag and broker-time lag per group and topic partition.

    ``offset_lag = newest_offset - (next_offset - 1)``. ``time_lag_s`` is the
    newest message's time minus the last committed message's, in ms divided by
    1000 and truncated toward zero; NULL when that message or a time is
    missing; 0 for groups whose layout has no time extractor. Uncommitted
    partitions are left out.
    """
    positions = current_progress(commits).where(F.col("next_offset").isNotNull()) \
        .select("group_id", *TP, "next_offset")
    newest = messages.groupBy(*TP).agg(
        F.max("offset").alias("newest_offset"),
        F.max_by(F.unix_millis("timestamp"), "offset").alias("_newest_ms"),
    )
    # Look up only the last committed message of each position: the join with
    # one row per partition comes first, so the log itself is never shuffled.
    wanted = bounded_broadcast(
        positions.select(*TP, (F.col("next_offset") - 1).alias("_committed_offset")).distinct())
    committed = (messages.select(*TP, F.col("offset").alias("_committed_offset"),
                                 F.unix_millis("timestamp").alias("_committed_ms"))
                 .join(wanted, [*TP, "_committed_offset"], "left_semi")
                 .dropDuplicates([*TP, "_committed_offset"]))
    lagged = (positions.join(newest, TP, "inner")
              .withColumn("_committed_offset", F.col("next_offset") - 1)
              .join(committed, [*TP, "_committed_offset"], "left"))
    diff = F.col("_newest_ms") - F.col("_committed_ms")
    seconds = F.when(diff >= 0, F.floor(diff / 1000)).otherwise(F.ceil(diff / 1000)).cast("bigint")
    time_lag = F.when(F.col("group_id").isin(list(untimed_groups)), F.lit(0).cast("bigint")).otherwise(seconds)
    return lagged.select(
        "group_id", *TP, "newest_offset", "next_offset",
        (F.col("newest_offset") - (F.col("next_offset") - 1)).alias("offset_lag"),
        time_lag.alias("time_lag_s"),
    )


def trim_replayed(pending: DataFrame, positions: DataFrame) -> DataFrame:
    """Drop pending rows below the committed position and rebase the rest onto it.

    A partition without a position keeps everything, based at its smallest
    offset. Adds ``base_offset``.
    """
    pos = bounded_broadcast(positions.select(*TP, F.col("next_offset").alias("_at")))
    smallest = pending.groupBy(*TP).agg(F.min("offset").alias("_first"))
    joined = pending.join(pos, TP, "left").join(smallest, TP, "inner")
    kept = joined.where(F.col("_at").isNull() | (F.col("offset") >= F.col("_at")))
    return kept.withColumn("base_offset", F.coalesce(F.col("_at"), F.col("_first"))).drop("_at", "_first")


def flush_due(pending: DataFrame, now_ms: int, max_bytes: int = 200_000_000, max_age_s: int = 3600,
              max_open_files: int = 10_000, force: bool = False, youngest: bool = True,
              minute_mark: tuple[str, int] | None = None) -> DataFrame:
    """Which topic partitions must upload their pending files now.

    ``pending`` holds ``topic, partition, file, n_bytes, time_ms`` (one row per
    pending message, ``file`` naming its pending file). A file's age is now
    minus its smallest time in whole seconds; the partition's age is that of
    its youngest file (or oldest, when ``youngest`` is false). Due when forced,
    when its bytes reach the limit, its age reaches the limit, the open files
    over all partitions exceed the limit, or, with ``minute_mark = (pattern,
    minute)``, its topic matches the pattern and ``now`` is at that minute of
    the hour.
    """
    files = pending.groupBy(*TP, "file").agg(
        F.sum("n_bytes").alias("_bytes"), F.min("time_ms").alias("_first_ms"))
    age = F.floor((F.lit(now_ms) - F.col("_first_ms")) / 1000).cast("bigint")
    per_tp = files.groupBy(*TP).agg(
        F.count(F.lit(1)).alias("files"),
        F.sum("_bytes").cast("bigint").alias("pending_bytes"),
        (F.min(age) if youngest else F.max(age)).alias("age_s"),
    )
    total_files = F.sum("files").over(Window.partitionBy())
    due = ((F.col("pending_bytes") >= max_bytes) | (F.col("age_s") >= max_age_s)
           | (total_files > max_open_files) | F.lit(force))
    if minute_mark is not None:
        pattern, minute = minute_mark
        at_mark = (now_ms // 60_000) % 60 == minute
        due = due | (F.col("topic").rlike(f"^(?:{pattern})$") & F.lit(at_mark))
    return per_tp.withColumn("due", due)


def offset_progress(rows: DataFrame, chunk_rows: int = 1 << 20) -> DataFrame:
    """First, last, largest and next offset per topic partition in arrival order.

    ``rows`` carries ``topic, partition, offset`` and an arrival position
    ``(_file, _pos)``. ``backwards`` counts rows whose offset is not above the
    partition's previous arriving row. The scan is split into chunks of
    ``chunk_rows`` arrival positions, so no task holds a whole partition: each
    chunk is summarised on its own and only the chunk summaries are ordered.
    """
    chunked = rows.withColumn("_chunk", F.floor(F.col("_pos") / chunk_rows).cast("bigint"))
    local = Window.partitionBy(*TP, "_file", "_chunk").orderBy("_pos")
    flagged = chunked.withColumn("_back", (F.col("offset") <= F.lag("offset").over(local)).cast("int"))
    order = F.struct("_pos")
    summary = flagged.groupBy(*TP, "_file", "_chunk").agg(
        F.min_by("offset", order).alias("_first"),
        F.max_by("offset", order).alias("_last"),
        F.max("offset").alias("_max"),
        F.count(F.lit(1)).alias("_rows"),
        F.coalesce(F.sum("_back"), F.lit(0)).alias("_back"),
    )
    across = Window.partitionBy(*TP).orderBy("_file", "_chunk")
    seam = (F.col("_first") <= F.lag("_last").over(across)).cast("int")
    summary = summary.withColumn("_back", F.col("_back") + F.coalesce(seam, F.lit(0)))
    chunk_order = F.struct("_file", "_chunk")
    return summary.groupBy(*TP).agg(
        F.min_by("_first", chunk_order).alias("first_offset"),
        F.max_by("_last", chunk_order).alias("last_offset"),
        F.max("_max").alias("max_offset"),
        (F.max("_max") + 1).alias("next_offset"),
        F.sum("_rows").cast("bigint").alias("rows"),
        F.sum("_back").cast("bigint").alias("backwards"),
    )


def transform_messages(df: DataFrame, keep: Column | None = None) -> tuple[DataFrame, DataFrame]:
    """Drop or keep messages before routing; dropped ones still advance progress.

    Returns ``(kept, progress)`` where progress is ``topic, partition,
    next_offset`` over every message seen, dropped ones included. With no
    predicate every message is kept (the identity transform).
    """
    kept = df if keep is None else df.where(F.coalesce(keep, F.lit(True)))
    progress = df.groupBy(*TP).agg((F.max("offset") + 1).alias("next_offset"))
    return kept, progress


def drop_key(key: bytes) -> Column:
    """A keep-predicate that drops messages whose key is exactly ``key``; NULL keys stay."""
    return F.col("key").isNull() | (F.col("key") != F.lit(bytearray(key)))


__all__ = [
    "IDENTITY", "current_progress", "group_positions", "resume_from", "offset_rewinds", "consumer_lag",
    "trim_replayed", "flush_due", "offset_progress", "transform_messages", "drop_key",
]
