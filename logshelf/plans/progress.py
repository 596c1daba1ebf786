"""Progress reports over the message log and the consumer groups' commit log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logshelf.context import new_work_root
from logshelf.functions.time import fixed_now_ms, time_segments
from logshelf.operators import progress as ops
from logshelf.operators.joins import bounded_broadcast
from logshelf.sources.log import IDENTITY, distinct_messages, read_log, read_table

REPORT_NOW = "2026-06-08T06:00:00Z"

# The robot whose messages the example transform drops.
ROBOT_KEY = b"u:1000042"


def current_progress(spark: SparkSession, root: str) -> DataFrame:
    """Current committed position per consumer group and topic partition."""
    return ops.current_progress(read_table(spark, root, "offset_commits"))


def resume_from_progress(spark: SparkSession, root: str, group: str = "events") -> DataFrame:
    """Messages the group still has to read, from its committed positions."""
    positions = ops.group_positions(read_table(spark, root, "offset_commits"), group)
    messages = read_log(spark, root).select(*IDENTITY)
    return ops.resume_from(messages, positions).dropDuplicates(IDENTITY)


def offset_rewinds(spark: SparkSession, root: str) -> DataFrame:
    """Commits that moved a group's position backwards."""
    return ops.offset_rewinds(read_table(spark, root, "offset_commits"))


def latest_by_key(spark: SparkSession, root: str) -> DataFrame:
    """The newest message of each key per topic partition; keys whose newest payload is NULL are deleted."""
    newest = (read_log(spark, root).where("key IS NOT NULL").groupBy("topic", "partition", "key")
              .agg(F.max(F.struct("offset", "value", "timestamp")).alias("newest")))
    return newest.select("topic", "partition", "key", "newest.*").where("value IS NOT NULL")


def consumer_stalls(spark: SparkSession, root: str, limit_s: int = 21_600) -> DataFrame:
    """Groups whose position has stood still while messages kept arriving for more than ``limit_s`` seconds."""
    who, tp = ["group_id", "topic", "partition"], ["topic", "partition"]
    commits = read_table(spark, root, "offset_commits").select(*who, F.struct("committed_at", "next_offset").alias("c"))
    last = commits.groupBy(*who).agg(F.max("c").alias("last")) \
        .select(*who, F.col("last.next_offset").alias("next_offset"))
    known = commits.join(bounded_broadcast(last), who)
    elsewhere = F.when(F.col("c.next_offset") != F.col("next_offset"), F.col("c"))
    moved = known.groupBy(*who, "next_offset").agg(F.max(elsewhere).alias("moved"))
    stood = (known.join(bounded_broadcast(moved), [*who, "next_offset"])
             .where("c.next_offset = next_offset AND next_offset <> -1 AND (moved IS NULL OR c > moved)")
             .groupBy(*who, "next_offset").agg(F.min("c.committed_at").alias("stalled_since")))
    waiting = (distinct_messages(read_log(spark, root), "timestamp").join(bounded_broadcast(stood), tp)
               .where("offset >= next_offset").groupBy(*who, "next_offset", "stalled_since")
               .agg(F.max("timestamp").alias("newest_arrival"), F.count(F.lit(1)).alias("waiting")))
    micros = F.unix_micros("newest_arrival") - F.unix_micros("stalled_since")
    return waiting.where(micros > limit_s * 1_000_000).select(
        *who, "next_offset", "stalled_since", "newest_arrival", "waiting",
        F.floor(micros / 1_000_000).cast("long").alias("stalled_s"))


def lag_monitor(spark: SparkSession, root: str) -> DataFrame:
    """Offset lag and time lag of each group per topic partition."""
    messages = read_log(spark, root).select(*IDENTITY, "timestamp")
    return ops.consumer_lag(messages, read_table(spark, root, "offset_commits"))


def trim_replayed(spark: SparkSession, root: str, group: str = "events") -> DataFrame:
    """Pending rows after a replay: below the position dropped, the rest rebased."""
    pending = distinct_messages(read_log(spark, root))
    positions = ops.group_positions(read_table(spark, root, "offset_commits"), group)
    return ops.trim_replayed(pending, positions).select(*IDENTITY, "base_offset")


def flush_due(spark: SparkSession, root: str, group: str = "events") -> DataFrame:
    """Which topic partitions must upload their pending hourly files now."""
    positions = ops.group_positions(read_table(spark, root, "offset_commits"), group)
    messages = read_log(spark, root).select(*IDENTITY, "value", "timestamp")
    pending = distinct_messages(ops.resume_from(messages, positions),
                                F.coalesce(F.length("value"), F.lit(0)).cast("bigint").alias("n_bytes"),
                                F.coalesce(F.unix_millis("timestamp"), F.lit(0)).alias("time_ms"))
    pending = pending.withColumn("file", time_segments(F.col("time_ms"), "hour"))
    return ops.flush_due(pending, fixed_now_ms(REPORT_NOW)).select(
        "topic", "partition", "files", "pending_bytes", "age_s", "due")


def offset_progress(spark: SparkSession, root: str) -> DataFrame:
    """First, last and next offsets per topic partition in arrival order."""
    rows = read_log(spark, root).select(
        *IDENTITY, F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_pos"))
    return ops.offset_progress(rows)


def transform_messages(spark: SparkSession, root: str) -> DataFrame:
    """Messages kept after dropping a known robot's key; progress counts the dropped too.

    The progress side output is written below the session's checkpoint folder.
    """
    kept, progress = ops.transform_messages(read_log(spark, root), ops.drop_key(ROBOT_KEY))
    progress.write.mode("overwrite").parquet(new_work_root(spark, "transform_progress"))
    return kept.select(*IDENTITY).dropDuplicates(IDENTITY)


def deduplicated_log(spark: SparkSession, root: str) -> DataFrame:
    """Every message once, written as a table partitioned by topic and read back."""
    log = read_log(spark, root)
    columns = log.columns
    out = new_work_root(spark, "deduplicated_log")
    log.dropDuplicates(IDENTITY).write.partitionBy("topic").parquet(out)
    return spark.read.schema(log.schema).parquet(out).select(*columns)


CURRENT_PROGRESS_SQL = """
SELECT group_id, topic, partition,
       CASE WHEN arg_max(next_offset, (committed_at, next_offset)) = -1 THEN NULL
            ELSE arg_max(next_offset, (committed_at, next_offset)) END AS next_offset,
       max(committed_at) AS committed_at
FROM offset_commits GROUP BY ALL
"""

RESUME_FROM_PROGRESS_SQL = """
WITH pos AS (
  SELECT topic, partition, arg_max(next_offset, (committed_at, next_offset)) AS n
  FROM offset_commits WHERE group_id = 'events' GROUP BY ALL
)
SELECT DISTINCT m.topic, m.partition, m."offset"
FROM log_messages m LEFT JOIN pos USING (topic, partition)
WHERE pos.n IS NULL OR pos.n = -1 OR m."offset" >= pos.n
"""

OFFSET_REWINDS_SQL = """
WITH c AS (
  SELECT DISTINCT group_id, topic, partition, committed_at, next_offset FROM offset_commits WHERE next_offset <> -1
), l AS (
  SELECT *, lag(next_offset) OVER (PARTITION BY group_id, topic, partition ORDER BY committed_at, next_offset) AS previous_offset
  FROM c
)
SELECT group_id, topic, partition, committed_at, previous_offset, next_offset, previous_offset - next_offset AS rewound_by
FROM l WHERE next_offset < previous_offset
"""

LAG_MONITOR_SQL = """
WITH pos AS (
  SELECT group_id, topic, partition, arg_max(next_offset, (committed_at, next_offset)) AS next_offset
  FROM offset_commits GROUP BY ALL
), m AS (
  SELECT DISTINCT topic, partition, "offset", epoch_us("timestamp") // 1000 AS ms FROM log_messages
), top AS (
  SELECT topic, partition, max("offset") AS newest_offset FROM m GROUP BY ALL
), newest AS (
  SELECT t.topic, t.partition, t.newest_offset, m.ms AS newest_ms
  FROM top t JOIN m ON m.topic = t.topic AND m.partition = t.partition AND m."offset" = t.newest_offset
)
SELECT p.group_id, p.topic, p.partition, n.newest_offset, p.next_offset,
       n.newest_offset - (p.next_offset - 1) AS offset_lag,
       CASE WHEN p.group_id = 'backup' THEN 0 ELSE trunc((n.newest_ms - c.ms) / 1000)::BIGINT END AS time_lag_s
FROM pos p JOIN newest n USING (topic, partition)
LEFT JOIN m c ON c.topic = p.topic AND c.partition = p.partition AND c."offset" = p.next_offset - 1
WHERE p.next_offset <> -1
"""

LATEST_BY_KEY_SQL = """
SELECT topic, partition, key, "offset", value, "timestamp" FROM (
  SELECT DISTINCT ON (topic, partition, key) * FROM log_messages WHERE key IS NOT NULL
  ORDER BY topic, partition, key, "offset" DESC
) WHERE value IS NOT NULL
"""

CONSUMER_STALLS_SQL = """
WITH c AS (
  SELECT DISTINCT group_id, topic, partition, next_offset, committed_at FROM offset_commits
), r AS (
  SELECT *, last_value(next_offset) OVER (PARTITION BY group_id, topic, partition ORDER BY committed_at, next_offset
           ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS pos,
         row_number() OVER (PARTITION BY group_id, topic, partition ORDER BY committed_at, next_offset) AS n FROM c
), m AS (
  SELECT group_id, topic, partition, pos, coalesce(max(n) FILTER (WHERE next_offset <> pos), 0) AS moved FROM r GROUP BY ALL
), s AS (
  SELECT r.group_id, r.topic, r.partition, r.pos AS next_offset, min(committed_at) AS stalled_since
  FROM r JOIN m USING (group_id, topic, partition) WHERE r.n > m.moved AND r.pos <> -1 GROUP BY ALL
), w AS (
  SELECT s.*, max(l."timestamp") AS newest_arrival, count(*) AS waiting
  FROM s JOIN (SELECT DISTINCT topic, partition, "offset", "timestamp" FROM log_messages) l
    ON l.topic = s.topic AND l.partition = s.partition AND l."offset" >= s.next_offset GROUP BY ALL
)
SELECT *, (epoch_us(newest_arrival) - epoch_us(stalled_since)) // 1000000 AS stalled_s FROM w
WHERE epoch_us(newest_arrival) - epoch_us(stalled_since) > 21600000000
"""

TRIM_REPLAYED_SQL = """
WITH pos AS (
  SELECT topic, partition, arg_max(next_offset, (committed_at, next_offset)) AS n
  FROM offset_commits WHERE group_id = 'events' GROUP BY ALL
), m AS (SELECT DISTINCT topic, partition, "offset" FROM log_messages),
f AS (SELECT topic, partition, min("offset") AS first FROM m GROUP BY ALL)
SELECT m.topic, m.partition, m."offset", CASE WHEN pos.n IS NULL OR pos.n = -1 THEN f.first ELSE pos.n END AS base_offset
FROM m JOIN f USING (topic, partition) LEFT JOIN pos USING (topic, partition)
WHERE pos.n IS NULL OR pos.n = -1 OR m."offset" >= pos.n
"""

OFFSET_PROGRESS_SQL = """
WITH r AS (
  SELECT topic, partition, "offset", row_number() OVER () AS pos FROM log_messages
), l AS (
  SELECT *, lag("offset") OVER (PARTITION BY topic, partition ORDER BY pos) AS prev FROM r
)
SELECT topic, partition, arg_min("offset", pos) AS first_offset, arg_max("offset", pos) AS last_offset,
       max("offset") AS max_offset, max("offset") + 1 AS next_offset, count(*) AS rows,
       count(*) FILTER (WHERE "offset" <= prev) AS backwards
FROM l GROUP BY ALL
"""

TRANSFORM_MESSAGES_SQL = """
SELECT DISTINCT topic, partition, "offset" FROM log_messages
WHERE key IS NULL OR key <> 'u:1000042'::BLOB
"""

DEDUPLICATED_LOG_SQL = """
SELECT DISTINCT ON (topic, partition, "offset") topic, partition, "offset", key, value, "timestamp", headers
FROM log_messages
"""

FLUSH_DUE_SQL = """
WITH pos AS (
  SELECT topic, partition, arg_max(next_offset, (committed_at, next_offset)) AS n
  FROM offset_commits WHERE group_id = 'events' GROUP BY ALL
), m AS (
  SELECT DISTINCT l.topic, l.partition, l."offset", coalesce(octet_length(l.value), 0) AS n_bytes,
         coalesce(epoch_us(l."timestamp") // 1000, 0) AS ms
  FROM log_messages l LEFT JOIN pos USING (topic, partition)
  WHERE pos.n IS NULL OR pos.n = -1 OR l."offset" >= pos.n
), files AS (
  SELECT topic, partition, strftime(make_timestamp(ms * 1000), 'dt=%Y-%m-%d/hr=%H') AS f,
         sum(n_bytes) AS b, min(ms) AS first_ms
  FROM m GROUP BY ALL
), tp AS (
  SELECT topic, partition, count(*) AS files, CAST(sum(b) AS BIGINT) AS pending_bytes,
         min(CAST(floor((1780898400000 - first_ms) / 1000) AS BIGINT)) AS age_s
  FROM files GROUP BY ALL
)
SELECT *, pending_bytes >= 200000000 OR age_s >= 3600 OR sum(files) OVER () > 10000 AS due FROM tp
"""
