"""Audits of the archive's object-store listing and of the records read back from it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logshelf.operators import audit, ranges
from logshelf.operators.joins import bounded_broadcast
from logshelf.operators.progress import drop_key, group_positions
from logshelf.plans.event_time import EVENT_TIME_ROWS_CTE, event_time_rows
from logshelf.plans.progress import ROBOT_KEY
from logshelf.sources import listing
from logshelf.sources.log import IDENTITY, distinct_messages, read_log, read_table

# Where the archive lives: the bucket root and the base folder of both layouts.
ARCHIVE_ROOT = "s3a://lake-archive-07/"
ARCHIVE_BASE = "raw_logs"
CUT_OVER_ROOT = "s3a://lake-archive-08/raw_logs"
CUT_OVER_DATE = "2026-06-05"
BACKUP_WIDTH = 10_000_000
SMALL_FILE_BYTES = 1 << 20


def _listing(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "archive_files")


def archive_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Data files of the archive listing with topic, directory, generation, partition and base."""
    return listing.archive_manifest(_listing(spark, root), ARCHIVE_ROOT, ARCHIVE_BASE)


def cut_over_root(spark: SparkSession, root: str, layout: str = "events", date: str = CUT_OVER_DATE,
                  new_root: str = CUT_OVER_ROOT) -> DataFrame:
    """Target root of each event-layout file: the new root from the cut-over day on.

    A path with no ``dt=`` level is an error row (NULL targets, ``error`` true).
    """
    old_root = ARCHIVE_ROOT + ARCHIVE_BASE
    files = archive_manifest(spark, root).where(F.col("layout") == layout)
    day = F.regexp_extract("path", r"/dt=(\d{4}-\d{2}-\d{2})(/|$)", 1)
    has_day = day != ""
    target_root = F.when(has_day, F.when(day >= F.lit(date), F.lit(new_root)).otherwise(F.lit(old_root)))
    # Only the bucket changes: what lies between it and the base folder stays where it is.
    moved = F.concat(F.lit(new_root.removesuffix(ARCHIVE_BASE)), F.substring("path", len(ARCHIVE_ROOT) + 1, 1 << 30))
    return files.select(
        "path", target_root.alias("target_root"),
        F.when(target_root == new_root, moved).when(has_day, F.col("path")).alias("target_path"),
        (~has_day).alias("error"),
    )


def directory_file_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per archive directory: data files, bytes, small files, and whether it is marked."""
    raw = _listing(spark, root)
    parsed = listing.parse_keys(raw.select("path", "length").dropDuplicates(["path"]), ARCHIVE_ROOT, ARCHIVE_BASE)
    files = parsed.where("is_data")
    marked = listing.markers(raw, ARCHIVE_ROOT, ARCHIVE_BASE).select("directory", F.lit(True).alias("_marked"))
    return (files.join(marked, "directory", "left")
            .groupBy("layout", "topic", "segments").agg(
                F.count(F.lit(1)).alias("files"),
                F.sum("length").alias("bytes"),
                F.count_if(F.col("length") < SMALL_FILE_BYTES).alias("small_files"),
                F.coalesce(F.max("_marked"), F.lit(False)).alias("marked")))


def archive_growth(spark: SparkSession, root: str) -> DataFrame:
    """Files and bytes archived per layout, topic and day, and their running totals."""
    files = read_table(spark, root, "archive_files")
    day = F.date_from_unix_date(F.floor(F.unix_seconds("modification_time") / 86400).cast("int"))
    found = (listing.parse_keys(files, ARCHIVE_ROOT, ARCHIVE_BASE).where("is_data").dropDuplicates(["path"])
             .groupBy("layout", "topic", day.alias("day")).agg(
                 F.count(F.lit(1)).alias("files"), F.sum("length").alias("bytes"),
                 F.count_if(F.col("length") < SMALL_FILE_BYTES).alias("small_files")))
    so_far = Window.partitionBy("layout", "topic").orderBy("day")
    return found.withColumns({"total_files": F.sum("files").over(so_far), "total_bytes": F.sum("bytes").over(so_far)})


def orphan_archive_files(spark: SparkSession, root: str) -> DataFrame:
    """Raw-copy files listed but holding no records, and records from unlisted files."""
    listed = (archive_manifest(spark, root).where(F.col("layout") == "backup")
              .select("path", F.lit(True).alias("_listed")))
    read_back = read_table(spark, root, "archived_offsets").groupBy("path").agg(F.count(F.lit(1)).alias("records"))
    both = listed.join(read_back, "path", "full")
    return both.where(F.col("_listed").isNull() | F.col("records").isNull()).select(
        "path",
        F.when(F.col("_listed").isNull(), F.lit("unlisted")).otherwise(F.lit("unread")).alias("kind"),
        F.coalesce("records", F.lit(0)).cast("bigint").alias("records"))


def marker_holes(spark: SparkSession, root: str) -> DataFrame:
    """Unmarked hours strictly between a topic's first and last marked hour."""
    raw = _listing(spark, root)
    hour = r"^dt=\d{4}-\d{2}-\d{2}/hr=\d{2}$"
    marks = (listing.markers(raw, ARCHIVE_ROOT, ARCHIVE_BASE)
             .where((F.col("layout") == "events") & F.col("hash").isNull() & F.col("segments").rlike(hour))
             .select("topic", "segments").distinct())
    # Wall-clock hours without a zone, so the hourly sequence never meets a clock change.
    hour_ts = F.to_timestamp_ntz(F.regexp_replace("segments", r"^dt=(.*)/hr=(\d\d)$", "$1 $2"),
                                 F.lit("yyyy-MM-dd HH"))
    span = marks.groupBy("topic").agg(F.min(hour_ts).alias("_first"), F.max(hour_ts).alias("_last"))
    candidates = (span.select("topic", F.explode(F.sequence("_first", "_last", F.expr("INTERVAL 1 HOUR"))).alias("_h"),
                              "_first", "_last")
                  .where((F.col("_h") > F.col("_first")) & (F.col("_h") < F.col("_last")))
                  .select("topic", F.date_format("_h", "'dt='yyyy-MM-dd'/hr='HH").alias("segments")))
    holes = candidates.join(marks, ["topic", "segments"], "left_anti")
    data = (archive_manifest(spark, root)
            .where((F.col("layout") == "events") & ~F.col("path").rlike("^" + ARCHIVE_ROOT.replace(".", r"\.")
                                                                         + "[0-9a-fA-F]{4}/"))
            .groupBy("topic", "segments").agg(F.count(F.lit(1)).alias("files")))
    return holes.join(data, ["topic", "segments"], "left").select(
        "topic", "segments", F.coalesce("files", F.lit(0)).cast("bigint").alias("files"))


def _backup_records(spark: SparkSession, root: str) -> DataFrame:
    """Records read back from raw-copy files, with topic, partition and base from the path."""
    recs = read_table(spark, root, "archived_offsets")
    parsed = listing.parse_keys(recs, ARCHIVE_ROOT, ARCHIVE_BASE)
    return parsed.where(F.col("is_data") & (F.col("layout") == "backup")).select(
        "path", "topic", "partition", "base_offset", "offset")


def verify_archive(spark: SparkSession, root: str) -> DataFrame:
    """Findings of the raw-copy audit: batch counts, repeated offsets and gaps."""
    tp = ["topic", "partition"]
    # One pass over the records: every check reads this aggregate, whose
    # shuffle the planner computes once and reuses.
    recs = _backup_records(spark, root).groupBy(*tp, "base_offset", "offset").agg(
        F.count(F.lit(1)).alias("_n"))
    counts = audit.batch_count_mismatches(recs, tp, weight="_n").select(
        F.lit("count").alias("check"), *tp, F.col("base_offset").alias("offset"), "n")
    dups = audit.repeated_values(recs, tp, weight="_n").select(F.lit("duplicate").alias("check"), *tp, "offset", "n")
    gaps = audit.offset_gaps(recs, tp).select(F.lit("gap").alias("check"), *tp, "offset", "n")
    return counts.unionByName(dups).unionByName(gaps)


def archive_gaps(stored: DataFrame, log: DataFrame, positions: DataFrame, drops: DataFrame | None = None) -> DataFrame:
    """Holes of the raw copy, and why each of their offsets isn't stored.

    All tables hold ``topic, partition`` and ``offset``, but ``positions`` holds ``next_offset``. A topic partition is
    checked from the smallest offset of ``log`` up to its position. Offsets that the log lacks are ``never_sent``,
    those in ``drops`` were left out on purpose (``dropped``), all others are ``lost``.
    """
    tp = ["topic", "partition"]
    bounds = log.groupBy(*tp).agg(F.min("offset").alias("low")).join(positions, tp).where("next_offset > low").select(
        *tp, "low", F.col("next_offset").alias("high"))
    found = ranges.holes(ranges.merged(ranges.runs(stored)), bounds)
    found = ranges.counted(found, log, "_sent")
    found = ranges.counted(found, drops.join(log.select(*IDENTITY), IDENTITY, "left_semi"), "dropped") if drops is not None \
        else found.withColumn("dropped", F.lit(0).cast("bigint"))
    return found.select(*tp, "first_offset", "last_offset",
                        (F.col("last_offset") - F.col("first_offset") + 1 - F.col("_sent")).alias("never_sent"),
                        "dropped", (F.col("_sent") - F.col("dropped")).alias("lost"))


def explain_archive_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Holes of the raw copy below the backup group's position; a known robot's messages are dropped on purpose."""
    log = read_log(spark, root)
    positions = group_positions(read_table(spark, root, "offset_commits"), "backup")
    return archive_gaps(_backup_records(spark, root), log, positions, log.where(~drop_key(ROBOT_KEY)))


EXPLAIN_ARCHIVE_GAPS_SQL = r"""
WITH log AS (
  SELECT DISTINCT topic, partition, "offset", key IS NOT NULL AND key = 'u:1000042'::BLOB AS dropped FROM log_messages
), position AS (
  SELECT topic, partition, arg_max(next_offset, (committed_at, next_offset)) AS high
  FROM offset_commits WHERE group_id = 'backup' GROUP BY ALL
), wanted AS (
  SELECT topic, partition, unnest(range(low, high)) AS "offset"
  FROM (SELECT topic, partition, min("offset") AS low FROM log GROUP BY ALL) JOIN position USING (topic, partition)
  WHERE high > low
), stored AS (
  SELECT DISTINCT regexp_extract(path, '/backup/([^/]+)/', 1) AS topic,
         CAST(regexp_extract(path, '/[0-9]+_([0-9]+)_[0-9]+$', 1) AS INTEGER) AS partition, "offset"
  FROM archived_offsets WHERE regexp_matches(path, '/backup/[^/]+/offset=[0-9]+/[0-9]+_[0-9]+_[0-9]+$')
), missing AS (
  SELECT w.*, "offset" - row_number() OVER (PARTITION BY topic, partition ORDER BY "offset") AS run
  FROM wanted w ANTI JOIN stored USING (topic, partition, "offset")
)
SELECT topic, partition, min("offset") AS first_offset, max("offset") AS last_offset,
       count(*) FILTER (dropped IS NULL) AS never_sent, count(*) FILTER (dropped) AS dropped, count(*) FILTER (NOT dropped) AS lost
FROM missing LEFT JOIN log USING (topic, partition, "offset") GROUP BY topic, partition, run
"""


SOURCE_SPAN = 1 << 16  # offsets that share a key when files are matched by their offsets


def raw_sources_of_files(spark: SparkSession, root: str) -> DataFrame:
    """For each event-time file, the raw-copy files that cover its offsets, by their names."""
    tp = ["topic", "partition"]
    files = archive_manifest(spark, root)
    bucket = F.regexp_extract("segments", "^offset=([0-9]+)$", 1).try_cast("bigint")

    def reaching(part: DataFrame) -> DataFrame:
        """Files with the next larger base offset of their topic partition."""
        bases = part.select(*tp, "base_offset").distinct()
        return part.join(bases.withColumn("_next", F.lead("base_offset").over(Window.partitionBy(*tp).orderBy("base_offset"))), [*tp, "base_offset"])

    raw = reaching(files.where(F.col("layout") == "backup").withColumn("_from", bucket).where("_from IS NOT NULL")).select(
        *tp, F.col("path").alias("source"), F.greatest("base_offset", "_from").alias("low"),
        F.least(F.col("_next") - 1, F.col("_from") + BACKUP_WIDTH - 1).alias("high")).where("low <= high")
    events = reaching(files.where(F.col("layout") == "events")).select("path", *tp, "base_offset", "_next")
    ends = bounded_broadcast(raw.groupBy(*tp).agg(F.max("high").alias("_end")))
    wanted = events.join(ends, tp).select("path", *tp, F.col("base_offset").alias("first"), F.coalesce(F.col("_next") - 1, "_end").alias("last")) \
        .where("first <= last")
    spans = lambda low, high: F.explode(F.sequence(F.floor(F.col(low) / SOURCE_SPAN), F.floor(F.col(high) / SOURCE_SPAN)))
    pairs = wanted.withColumn("_span", spans("first", "last")).join(raw.withColumn("_span", spans("low", "high")), [*tp, "_span"])
    # Files that share several spans meet in the first of them only.
    pairs = pairs.where((F.col("first") <= F.col("high")) & (F.col("low") <= F.col("last"))
                        & (F.floor(F.greatest("first", "low") / SOURCE_SPAN) == F.col("_span")))
    found = pairs.groupBy("path").agg(F.sort_array(F.collect_set("source")).alias("sources"))
    return events.join(found, "path", "left").select(
        "path", *tp, "base_offset", F.coalesce("sources", F.array().cast("array<string>")).alias("sources"))


def verify_total(spark: SparkSession, root: str, group: str = "backup") -> DataFrame:
    """Per topic: messages expected below the group's position against those stored."""
    positions = bounded_broadcast(group_positions(read_table(spark, root, "offset_commits"), group).where(
        F.col("next_offset").isNotNull()))
    expected = (read_log(spark, root).select(*IDENTITY).join(positions, ["topic", "partition"])
                .where(F.col("offset") < F.col("next_offset")).select(*IDENTITY).distinct()
                .withColumn("_e", F.lit(1)))
    stored = _backup_records(spark, root).select(*IDENTITY).distinct().withColumn("_s", F.lit(1))
    both = expected.join(stored, IDENTITY, "full")
    totals = both.groupBy("topic").agg(
        F.count("_e").alias("expected"), F.count("_s").alias("stored"),
        F.count_if(F.col("_s").isNull()).alias("missing"), F.count_if(F.col("_e").isNull()).alias("extra"))
    return totals.withColumn("ok", (F.col("missing") == 0) & (F.col("extra") == 0))


def locate_messages(spark: SparkSession, root: str) -> DataFrame:
    """The raw-copy file that should hold each message: greatest base offset not above it."""
    files = (archive_manifest(spark, root).where(F.col("layout") == "backup")
             .select("topic", "partition", "base_offset", "segments", "path"))
    msgs = distinct_messages(read_log(spark, root))
    located = audit.asof_floor(msgs, files, ["topic", "partition"], "offset", "base_offset", "base_offset")
    bucket = F.concat(F.lit("offset="), (F.col("offset") - F.pmod("offset", F.lit(BACKUP_WIDTH))).cast("string"))
    located = located.withColumn("segments", bucket)
    picked = located.join(files, ["topic", "partition", "base_offset", "segments"], "left")
    return picked.select(*IDENTITY, "path", F.when(F.col("path").isNotNull(), F.col("base_offset")).alias("base_offset"))


def late_rows_in_finalized_dirs(spark: SparkSession, root: str) -> DataFrame:
    """Hourly directories that received messages after their completion marker."""
    marks = (listing.markers(_listing(spark, root), ARCHIVE_ROOT, ARCHIVE_BASE)
             .where((F.col("layout") == "events") & F.col("hash").isNull())
             .groupBy("topic", "segments").agg(F.min("marker_time").alias("marker_time")))
    stored = event_time_rows(spark, root, "timestamp").where(~F.col("rejected"))
    late = stored.join(marks, ["topic", "segments"]).where(F.col("timestamp") > F.col("marker_time"))
    return late.groupBy("topic", "segments", "marker_time").agg(
        F.count(F.lit(1)).alias("late_rows"), F.min("offset").alias("first_late_offset"),
        F.max("timestamp").alias("last_arrival"))


def event_lag_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per topic, how far payload event times trail or lead broker times."""
    stored = event_time_rows(spark, root, "timestamp").where(
        ~F.col("rejected") & (F.col("event_ms") != 0) & F.col("timestamp").isNotNull())
    lag = F.unix_millis("timestamp") - F.col("event_ms")
    return stored.withColumn("_lag", lag).groupBy("topic").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(F.col("_lag") < 0).alias("ahead"),
        F.count_if(F.col("_lag") > 3_600_000).alias("late_1h"),
        F.count_if(F.col("_lag") > 86_400_000).alias("late_24h"),
        F.max("_lag").alias("max_lag_ms"), F.min("_lag").alias("min_lag_ms"))


# DuckDB statement of the listing parse shared by the oracles below.
MANIFEST_CTE = r"""
manifest AS (
  SELECT path, layout, topic, segments,
         CAST(split_part(stem, '_', 1) AS INTEGER) AS generation,
         CAST(split_part(stem, '_', 2) AS INTEGER) AS partition,
         CAST(split_part(stem, '_', 3) AS BIGINT) AS base_offset,
         extension, length
  FROM (
    SELECT DISTINCT ON (path) path, length,
           regexp_extract(path, '^s3a://lake-archive-07/(?:[0-9a-fA-F]{4}/)?raw_logs/([^/]+)/([^/]+)/((?:[^/]+/)*)([^/]+)$', 1) AS layout,
           regexp_extract(path, '^s3a://lake-archive-07/(?:[0-9a-fA-F]{4}/)?raw_logs/([^/]+)/([^/]+)/((?:[^/]+/)*)([^/]+)$', 2) AS topic,
           rtrim(regexp_extract(path, '^s3a://lake-archive-07/(?:[0-9a-fA-F]{4}/)?raw_logs/([^/]+)/([^/]+)/((?:[^/]+/)*)([^/]+)$', 3), '/') AS segments,
           regexp_extract(path, '^s3a://lake-archive-07/(?:[0-9a-fA-F]{4}/)?raw_logs/([^/]+)/([^/]+)/((?:[^/]+/)*)([^/]+)$', 4) AS name,
           split_part(regexp_extract(path, '([^/]+)$', 1), '.', 1) AS stem,
           CASE WHEN strpos(regexp_extract(path, '([^/]+)$', 1), '.') > 0
                THEN substr(regexp_extract(path, '([^/]+)$', 1), strpos(regexp_extract(path, '([^/]+)$', 1), '.'))
                ELSE '' END AS extension
    FROM archive_files
  )
  WHERE name <> '' AND name <> '_SUCCESS' AND path NOT LIKE '%/_temporary/%'
    AND regexp_matches(stem, '^[0-9]+_[0-9]+_[0-9]+(_.*)?$')
)
"""

ARCHIVE_MANIFEST_SQL = "WITH " + MANIFEST_CTE + "SELECT * FROM manifest"

ARCHIVE_GROWTH_SQL = "WITH " + MANIFEST_CTE + """,
days AS (
  SELECT m.layout, m.topic, CAST(f.modification_time AS DATE) AS day, count(*) AS files,
         CAST(sum(m.length) AS BIGINT) AS bytes, count(*) FILTER (WHERE m.length < 1048576) AS small_files
  FROM manifest m JOIN (SELECT DISTINCT path, modification_time FROM archive_files) f USING (path) GROUP BY ALL
)
SELECT *, CAST(sum(files) OVER w AS BIGINT) AS total_files, CAST(sum(bytes) OVER w AS BIGINT) AS total_bytes
FROM days WINDOW w AS (PARTITION BY layout, topic ORDER BY day)
"""

ORPHAN_ARCHIVE_FILES_SQL = "WITH " + MANIFEST_CTE + """,
listed AS (SELECT DISTINCT path FROM manifest WHERE layout = 'backup'),
rb AS (SELECT path, count(*) AS records FROM archived_offsets GROUP BY path)
SELECT coalesce(l.path, r.path) AS path, CASE WHEN l.path IS NULL THEN 'unlisted' ELSE 'unread' END AS kind,
       coalesce(r.records, 0) AS records
FROM listed l FULL JOIN rb r ON l.path = r.path WHERE l.path IS NULL OR r.path IS NULL
"""

BACKUP_RECORDS_CTE = r"""
recs AS (
  SELECT path, "offset",
         regexp_extract(path, '^s3a://lake-archive-07/(?:[0-9a-fA-F]{4}/)?raw_logs/backup/([^/]+)/(?:[^/]+/)*([0-9]+)_([0-9]+)_([0-9]+)(?:_[^/.]*)?(?:\.[^/]*)?$', 1) AS topic,
         CAST(regexp_extract(path, '^s3a://lake-archive-07/(?:[0-9a-fA-F]{4}/)?raw_logs/backup/([^/]+)/(?:[^/]+/)*([0-9]+)_([0-9]+)_([0-9]+)(?:_[^/.]*)?(?:\.[^/]*)?$', 3) AS INTEGER) AS partition,
         CAST(regexp_extract(path, '^s3a://lake-archive-07/(?:[0-9a-fA-F]{4}/)?raw_logs/backup/([^/]+)/(?:[^/]+/)*([0-9]+)_([0-9]+)_([0-9]+)(?:_[^/.]*)?(?:\.[^/]*)?$', 4) AS BIGINT) AS base_offset
  FROM archived_offsets
  WHERE regexp_matches(path, '^s3a://lake-archive-07/(?:[0-9a-fA-F]{4}/)?raw_logs/backup/([^/]+)/(?:[^/]+/)*([0-9]+)_([0-9]+)_([0-9]+)(?:_[^/.]*)?(?:\.[^/]*)?$')
)
"""

VERIFY_ARCHIVE_SQL = "WITH " + BACKUP_RECORDS_CTE + """,
counts AS (SELECT topic, partition, base_offset, count(*) AS n FROM recs GROUP BY ALL),
nx AS (SELECT *, lead(base_offset) OVER (PARTITION BY topic, partition ORDER BY base_offset) AS nb FROM counts),
d AS (SELECT DISTINCT topic, partition, "offset" FROM recs),
g AS (SELECT *, lag("offset") OVER (PARTITION BY topic, partition ORDER BY "offset") AS prev FROM d)
SELECT 'count' AS "check", topic, partition, base_offset AS "offset", n FROM nx WHERE nb IS NOT NULL AND n <> nb - base_offset
UNION ALL
SELECT 'duplicate', topic, partition, "offset", count(*) FROM recs GROUP BY ALL HAVING count(*) > 1
UNION ALL
SELECT 'gap', topic, partition, "offset", "offset" - prev - 1 FROM g WHERE "offset" - prev > 1
"""

VERIFY_TOTAL_SQL = "WITH " + BACKUP_RECORDS_CTE + """,
pos AS (
  SELECT topic, partition, arg_max(next_offset, (committed_at, next_offset)) AS n
  FROM offset_commits WHERE group_id = 'backup' GROUP BY ALL
),
e AS (SELECT DISTINCT m.topic, m.partition, m."offset" FROM log_messages m JOIN pos USING (topic, partition)
      WHERE pos.n <> -1 AND m."offset" < pos.n),
s AS (SELECT DISTINCT topic, partition, "offset" FROM recs),
j AS (SELECT coalesce(e.topic, s.topic) AS topic, e."offset" IS NOT NULL AS ise, s."offset" IS NOT NULL AS iss
      FROM e FULL JOIN s ON e.topic = s.topic AND e.partition = s.partition AND e."offset" = s."offset")
SELECT topic, count(*) FILTER (WHERE ise) AS expected, count(*) FILTER (WHERE iss) AS stored,
       count(*) FILTER (WHERE ise AND NOT iss) AS missing, count(*) FILTER (WHERE iss AND NOT ise) AS extra,
       count(*) FILTER (WHERE ise AND NOT iss) = 0 AND count(*) FILTER (WHERE iss AND NOT ise) = 0 AS ok
FROM j GROUP BY topic
"""

LOCATE_MESSAGES_SQL = "WITH " + MANIFEST_CTE + """,
files AS (SELECT topic, partition, base_offset, segments, path FROM manifest WHERE layout = 'backup'),
m AS (SELECT DISTINCT topic, partition, "offset" FROM log_messages),
b AS (SELECT m.topic, m.partition, m."offset", max(f.base_offset) AS base
      FROM m LEFT JOIN files f ON f.topic = m.topic AND f.partition = m.partition AND f.base_offset <= m."offset"
      GROUP BY ALL)
SELECT b.topic, b.partition, b."offset", f.path, CASE WHEN f.path IS NOT NULL THEN b.base END AS base_offset
FROM b LEFT JOIN files f ON f.topic = b.topic AND f.partition = b.partition AND f.base_offset = b.base
   AND f.segments = 'offset=' || CAST(b."offset" - b."offset" % 10000000 AS VARCHAR)
"""

EVENT_LAG_PROFILE_SQL = """
WITH m AS (
  SELECT DISTINCT topic, partition, "offset", value, "timestamp" FROM log_messages WHERE topic IN ('web_events', 'app_events')
), v AS (
  SELECT *, try(decode(value)) AS txt FROM m WHERE value IS NOT NULL AND octet_length(value) > 0
), w AS (
  SELECT *, coalesce(json_valid(txt), false) AS valid FROM v
), r AS (
  SELECT *, CASE WHEN valid THEN json_extract_string(txt, '$."timestamp"') END AS raw,
         TRY_CAST(TRY_CAST(CASE WHEN valid THEN json_extract_string(txt, '$."timestamp"') END AS DOUBLE) AS BIGINT) AS t
  FROM w WHERE NOT valid OR json_type(txt) = 'OBJECT'
), s AS (
  SELECT *, CASE WHEN raw IS NULL THEN 0 WHEN t >= 1000000000000000000 THEN t // 1000000
                 WHEN t >= 1000000000000000 THEN t // 1000 WHEN t >= 1000000000000 THEN t ELSE t * 1000 END AS event_ms
  FROM r WHERE raw IS NULL OR t IS NOT NULL
), l AS (SELECT topic, epoch_us("timestamp") // 1000 - event_ms AS lag FROM s WHERE event_ms <> 0 AND "timestamp" IS NOT NULL)
SELECT topic, count(*) AS messages, count(*) FILTER (WHERE lag < 0) AS ahead, count(*) FILTER (WHERE lag > 3600000) AS late_1h,
       count(*) FILTER (WHERE lag > 86400000) AS late_24h, max(lag) AS max_lag_ms, min(lag) AS min_lag_ms
FROM l GROUP BY topic
"""

# Listing rows with their directory and name, for the directory oracles below.
_LISTED_CTE = r"""
listed AS (
  SELECT path, length, modification_time,
         regexp_extract(path, '^(.*)/[^/]*$', 1) AS directory,
         regexp_extract(path, '([^/]*)$', 1) AS name
  FROM archive_files
)
"""

DIRECTORY_FILE_STATS_SQL = "WITH " + MANIFEST_CTE + ", " + _LISTED_CTE + """,
marked AS (SELECT DISTINCT directory FROM listed WHERE name = '_SUCCESS'
           AND regexp_matches(path, '^s3a://lake-archive-07/(?:[0-9a-fA-F]{4}/)?raw_logs/[^/]+/[^/]+/'))
SELECT m.layout, m.topic, m.segments, count(*) AS files, sum(m.length) AS bytes,
       count(*) FILTER (WHERE m.length < 1048576) AS small_files,
       bool_or(k.directory IS NOT NULL) AS marked
FROM manifest m LEFT JOIN marked k ON k.directory = regexp_extract(m.path, '^(.*)/[^/]*$', 1)
GROUP BY ALL
"""

MARKER_HOLES_SQL = "WITH " + MANIFEST_CTE + r""",
marks AS (
  SELECT DISTINCT regexp_extract(path, '^s3a://lake-archive-07/raw_logs/events/([^/]+)/', 1) AS topic,
         regexp_extract(path, '/(dt=[0-9]{4}-[0-9]{2}-[0-9]{2}/hr=[0-9]{2})/_SUCCESS$', 1) AS segments
  FROM archive_files
  WHERE regexp_matches(path, '^s3a://lake-archive-07/raw_logs/events/[^/]+/dt=[0-9]{4}-[0-9]{2}-[0-9]{2}/hr=[0-9]{2}/_SUCCESS$')
), span AS (
  SELECT topic, min(strptime(segments, 'dt=%Y-%m-%d/hr=%H')) AS lo, max(strptime(segments, 'dt=%Y-%m-%d/hr=%H')) AS hi
  FROM marks GROUP BY topic
), hours AS (
  SELECT topic, strftime(h, 'dt=%Y-%m-%d/hr=%H') AS segments
  FROM span, LATERAL (SELECT unnest(generate_series(lo, hi, INTERVAL 1 HOUR)) AS h)
  WHERE h > lo AND h < hi
), files AS (
  SELECT topic, segments, count(*) AS files FROM manifest
  WHERE layout = 'events' AND NOT regexp_matches(path, '^s3a://lake-archive-07/[0-9a-fA-F]{4}/') GROUP BY ALL
)
SELECT h.topic, h.segments, coalesce(f.files, 0) AS files
FROM hours h LEFT JOIN files f USING (topic, segments)
WHERE NOT EXISTS (SELECT 1 FROM marks m WHERE m.topic = h.topic AND m.segments = h.segments)
"""

RAW_SOURCES_OF_FILES_SQL = "WITH " + MANIFEST_CTE + r""", f AS (
  SELECT *, try_cast(regexp_extract(segments, '^offset=([0-9]+)$', 1) AS BIGINT) AS d FROM manifest
  WHERE layout = 'events' OR regexp_matches(segments, '^offset=[0-9]+$')
), n AS (
  SELECT f.*, (SELECT min(g.base_offset) FROM f g WHERE g.layout = f.layout AND g.topic = f.topic AND g.partition = f.partition
               AND g.base_offset > f.base_offset) AS next FROM f
), raw AS (
  SELECT *, greatest(base_offset, d) AS low, least(coalesce(next, 9000000000000000000), d + 10000000) AS high FROM n WHERE layout = 'backup'
)
SELECT e.path, e.topic, e.partition, e.base_offset, coalesce(list_sort(list(DISTINCT r.path) FILTER (r.path IS NOT NULL)), []) AS sources
FROM n e LEFT JOIN raw r ON r.topic = e.topic AND r.partition = e.partition AND r.low < r.high
     AND r.low < coalesce(e.next, 9000000000000000000) AND e.base_offset < r.high
WHERE e.layout = 'events' GROUP BY ALL
"""

CUT_OVER_ROOT_SQL = "WITH " + MANIFEST_CTE + r"""
SELECT path,
       CASE WHEN d = '' THEN NULL WHEN d >= '2026-06-05' THEN 's3a://lake-archive-08/raw_logs'
            ELSE 's3a://lake-archive-07/raw_logs' END AS target_root,
       CASE WHEN d = '' THEN NULL WHEN d >= '2026-06-05' THEN replace(path, 's3a://lake-archive-07/', 's3a://lake-archive-08/')
            ELSE path END AS target_path,
       d = '' AS error
FROM (
  SELECT path, regexp_extract(path, '/dt=([0-9]{4}-[0-9]{2}-[0-9]{2})(/|$)', 1) AS d
  FROM manifest WHERE layout = 'events'
)
"""

LATE_ROWS_IN_FINALIZED_DIRS_SQL = "WITH " + EVENT_TIME_ROWS_CTE + r""",
marks AS (
  SELECT regexp_extract(path, '^s3a://lake-archive-07/raw_logs/events/([^/]+)/', 1) AS topic,
         regexp_extract(path, '^s3a://lake-archive-07/raw_logs/events/[^/]+/(.*)/_SUCCESS$', 1) AS segments,
         min(modification_time) AS marker_time
  FROM archive_files WHERE regexp_matches(path, '^s3a://lake-archive-07/raw_logs/events/[^/]+/.+/_SUCCESS$')
  GROUP BY ALL
)
SELECT r.topic, r.segments, k.marker_time, count(*) AS late_rows, min(r."offset") AS first_late_offset,
       max(r."timestamp") AS last_arrival
FROM routed r JOIN marks k ON k.topic = r.topic AND k.segments = r.segments
WHERE r."timestamp" > k.marker_time
GROUP BY ALL
"""
