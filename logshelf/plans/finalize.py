"""Finalization of the event-time archive: watermarks, ready directories, markers.

The marker writer and the catalog registration are the only driver-side loop
in the library: they act on at most ``lookback`` directories per topic, and
catalog registration is a metadata call the driver makes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logshelf.context import new_work_root
from logshelf.functions.time import fixed_now_ms
from logshelf.operators import finalize as fin
from logshelf.operators.progress import group_positions
from logshelf.plans.archive import ARCHIVE_BASE, ARCHIVE_ROOT
from logshelf.plans.event_time import EVENT_TIME_ROWS_CTE, EVENT_TOPICS, event_time_rows
from logshelf.sources import listing
from logshelf.sources.log import read_table

REPORT_NOW = "2026-06-08T06:00:00Z"
DELAY_S = 3600
LOOKBACK = 10
GROUP = "events"


def finalization_watermarks(spark: SparkSession, root: str) -> DataFrame:
    """Per event topic, the event time up to which every partition's archive is complete."""
    routed = event_time_rows(spark, root).select("topic", "partition", "offset", "event_ms")
    positions = group_positions(read_table(spark, root, "offset_commits"), GROUP)
    positions = positions.where(F.col("topic").isin(list(EVENT_TOPICS)))
    return fin.watermarks(routed, positions, fixed_now_ms(REPORT_NOW), DELAY_S)


def _presence(spark: SparkSession, listing_df: DataFrame) -> DataFrame:
    # A folder key (ending in "/") is an object at its folder: it makes the
    # folders above it exist, not the folder it names.
    objects = listing_df.select(F.regexp_replace("path", "/$", "").alias("path"))
    parsed = listing.parse_keys(objects, ARCHIVE_ROOT, ARCHIVE_BASE).where(
        (F.col("layout") == "events") & F.col("hash").isNull())
    return fin.directory_presence(parsed.select("topic", "segments", "name"))


def finalizable_dirs(spark: SparkSession, root: str, extra_listing: DataFrame | None = None) -> DataFrame:
    """Existing, unmarked hour and day directories behind each topic's watermark."""
    walk = fin.walk_back(finalization_watermarks(spark, root), LOOKBACK)
    objects = read_table(spark, root, "archive_files").select("path")
    if extra_listing is not None:
        objects = objects.unionByName(extra_listing.select("path"))
    return fin.finalizable(walk, _presence(spark, objects))


def finalizable_minutes(spark: SparkSession, root: str) -> DataFrame:
    """Existing, unmarked minute, hour and day directories behind each topic's watermark, up to three days back."""
    stored = event_time_rows(spark, root).where("NOT rejected")
    events = f"{ARCHIVE_ROOT}{ARCHIVE_BASE}/events/"
    below = F.expr(f"substring(path, {len(events) + 1})")
    markers = (read_table(spark, root, "archive_files").where(F.col("path").startswith(events))
               .where(F.col("path").endswith("/_SUCCESS"))
               .select(F.substring_index(below, "/", 1).alias("topic"),
                       F.regexp_extract(below, "^[^/]+/(.+)/_SUCCESS$", 1).alias("segments")))
    return fin.finalizable(fin.walk_back_minutes(finalization_watermarks(spark, root)),
                           fin.minute_presence(stored, markers))


def publish_markers(spark: SparkSession, ready: DataFrame, tables: DataFrame, marker_root: str) -> DataFrame:
    """Register hour directories, then write their markers, oldest first per topic.

    ``ready`` is the output of ``finalizable_dirs``; ``tables`` maps topics to
    catalog tables (``topic, catalog_table``, NULL meaning the topic's name).
    A failed registration stops that topic. Markers are written at
    ``<marker_root>/<topic>/<segments>/_SUCCESS``. Returns one row per marker.
    """
    from logshelf.sinks.files import _publish

    names = tables.select("topic", F.coalesce("catalog_table", "topic").alias("catalog_table"))
    todo = (ready.join(names, "topic", "left")
            .select("topic", "segments", "step", "is_day", "catalog_table").orderBy("topic", F.desc("step")))
    written = []
    for topic_rows in _by_topic(todo.collect()):
        seq = 0
        for row in topic_rows:
            table = None
            if not row.is_day:
                table = row.catalog_table or row.topic
                dt = row.segments.split("/")[0][3:]
                hr = row.segments.split("/")[1][3:]
                try:
                    spark.sql(f"ALTER TABLE {quoted(table)} ADD IF NOT EXISTS PARTITION (dt='{dt}', hr='{hr}')")
                except Exception:
                    break
            _publish(marker_root, f"{row.topic}/{row.segments}/_SUCCESS", b"")
            seq += 1
            written.append((row.topic, row.segments, table, seq))
    return spark.createDataFrame(written, "topic string, segments string, catalog_table string, seq int")


def quoted(table: str) -> str:
    """A table name for SQL text; topics may hold dashes and dots."""
    return "`" + table.replace("`", "``") + "`"


def _by_topic(rows):
    groups: dict[str, list] = {}
    for r in rows:
        groups.setdefault(r.topic, []).append(r)
    return groups.values()


def finalize_pass(spark: SparkSession, root: str, work: str) -> DataFrame:
    """One finalizer pass whose markers and catalog tables live below ``work``.

    Markers written by earlier passes over the same ``work`` folder count as
    listed, so a rerun adds nothing once markers exist. Catalog tables are
    created in the session catalog when missing, each over its own folder.
    """
    from pyarrow import fs

    from logshelf.sinks.files import file_system

    tables = read_table(spark, root, "topics").select("topic", "catalog_table")
    for row in tables.where(F.col("topic").isin(list(EVENT_TOPICS))).collect():
        name = row.catalog_table or row.topic
        spark.sql(f"CREATE TABLE IF NOT EXISTS {quoted(name)} (value BINARY, dt STRING, hr STRING) USING parquet "
                  f"PARTITIONED BY (dt, hr) LOCATION '{work}/tables/{name}'")
    written_log = f"{work}/markers_written"
    filesystem, local = file_system(written_log)
    earlier = None
    if filesystem.get_file_info(local).type == fs.FileType.Directory:
        earlier = spark.read.parquet(written_log).select(
            F.concat(F.lit(f"{ARCHIVE_ROOT}{ARCHIVE_BASE}/events/"), F.col("topic"), F.lit("/"), F.col("segments"),
                     F.lit("/_SUCCESS")).alias("path"))
    ready = finalizable_dirs(spark, root, earlier)
    written = publish_markers(spark, ready, tables, f"{work}/markers")
    written.write.mode("append").parquet(written_log)
    return written


def finalize_partitions(spark: SparkSession, root: str) -> DataFrame:
    """Mark complete event-time directories and register hour partitions, as one finalizer pass."""
    return finalize_pass(spark, root, new_work_root(spark, "finalize"))


FINALIZATION_WATERMARKS_SQL = "WITH " + EVENT_TIME_ROWS_CTE + """,
pos AS (
  SELECT topic, partition, arg_max(next_offset, (committed_at, next_offset)) AS n
  FROM offset_commits WHERE group_id = 'events' GROUP BY ALL
), ev AS (
  SELECT m.topic, m.partition, m."offset", routed.event_ms
  FROM m LEFT JOIN routed USING (topic, partition, "offset")
), newest AS (
  SELECT e.topic, e.partition, e.event_ms AS n_ms FROM ev e
  JOIN (SELECT topic, partition, max("offset") AS mo FROM ev GROUP BY ALL) x
    ON x.topic = e.topic AND x.partition = e.partition AND x.mo = e."offset"
), kept AS (
  SELECT p.topic, CASE WHEN c.event_ms = n.n_ms AND 1780898400000 - n.n_ms > 3600000 THEN 1780898400000
                       ELSE c.event_ms END AS t
  FROM pos p JOIN ev c ON c.topic = p.topic AND c.partition = p.partition AND c."offset" = p.n - 1
  JOIN newest n ON n.topic = p.topic AND n.partition = p.partition
  WHERE p.n <> -1 AND c.event_ms IS NOT NULL AND n.n_ms IS NOT NULL
)
SELECT topic, min(t) - 3600000 AS watermark_ms,
       strftime(make_timestamp((min(t) - 3600000) * 1000), 'dt=%Y-%m-%d/hr=%H') AS bucket,
       CAST(count(*) AS INTEGER) AS partitions
FROM kept GROUP BY topic
"""

FINALIZABLE_MINUTES_SQL = "WITH wm AS (" + FINALIZATION_WATERMARKS_SQL + "), " + EVENT_TIME_ROWS_CTE + """,
back AS (
  SELECT topic, watermark_ms // 60000 - i AS n, make_timestamp((watermark_ms // 60000 - i) * 60000000) AS t
  FROM wm, range(1, 4396) r(i)
), entries AS (
  SELECT topic, n, 1 AS nth, 'day' AS grain, strftime(t, 'dt=%Y-%m-%d') AS segments FROM back WHERE n % 1440 = 1439
  UNION ALL
  SELECT topic, n, 2, 'hour', strftime(t, 'dt=%Y-%m-%d/hr=%H') FROM back WHERE n % 60 = 59
  UNION ALL
  SELECT topic, n, 3, 'minute', strftime(t, 'dt=%Y-%m-%d/hr=%H/min=%M') FROM back
), steps AS (
  SELECT topic, segments, grain,
         CAST(row_number() OVER (PARTITION BY topic ORDER BY n DESC, nth) AS INTEGER) AS step FROM entries
), walk AS (
  SELECT s.*, f.path IS NOT NULL AS marked FROM steps s LEFT JOIN (SELECT DISTINCT path FROM archive_files) f
    ON f.path = 's3a://lake-archive-07/raw_logs/events/' || s.topic || '/' || s.segments || '/_SUCCESS'
  WHERE step <= 4395
), present AS (
  SELECT DISTINCT topic, left(strftime(make_timestamp(event_ms * 1000), 'dt=%Y-%m-%d/hr=%H/min=%M'), n) AS segments
  FROM routed, (VALUES (13), (19), (26)) levels(n)
)
SELECT topic, segments, step, grain FROM walk JOIN present USING (topic, segments)
WHERE step < coalesce((SELECT min(step) FROM walk w WHERE w.marked AND w.topic = walk.topic), 4396)
"""
