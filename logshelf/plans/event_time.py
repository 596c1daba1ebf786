"""Reports over the event-time archive of the JSON topics web_events and app_events.

The archive routes each message by the numeric ``timestamp`` field of its
payload into hourly UTC directories; rejected messages are kept aside. These
reports compute what that archive holds straight from the log, so they can be
run as a batch audit or on each micro-batch of the stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logshelf.operators.routing import route_json_epoch
from logshelf.sources.log import distinct_messages, read_log

EVENT_TOPICS = ("web_events", "app_events")


def route_event_time(df: DataFrame) -> DataFrame:
    """The event-time archive's routing: ``timestamp`` read as an epoch, hourly UTC."""
    return route_json_epoch(df, "timestamp", required=False, grain="hour", tz="UTC")


def event_time_rows(spark: SparkSession, root: str, *extra: str) -> DataFrame:
    """One row per distinct message of the event topics with its routing.

    ``n_bytes`` is the payload length (NULL as 0).
    """
    df = read_log(spark, root, EVENT_TOPICS)
    routed = route_event_time(df).withColumn("n_bytes", F.coalesce(F.length("value"), F.lit(0)).cast("bigint"))
    return distinct_messages(routed, "event_ms", "segments", "rejected", "reason", "n_bytes", *extra)


def hourly_directory_summary(spark: SparkSession, root: str) -> DataFrame:
    """Messages, payload bytes and offset range per topic, hourly directory and partition.

    Partial aggregation runs before the shuffle, so a hot directory costs one
    row per map task, not one per message.
    """
    stored = event_time_rows(spark, root).where(~F.col("rejected"))
    return stored.groupBy("topic", "segments", "partition").agg(
        F.count(F.lit(1)).alias("messages"),
        F.sum("n_bytes").alias("payload_bytes"),
        F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"),
    )


HOURLY_DIRECTORY_SUMMARY_SQL = """
WITH m AS (
  SELECT DISTINCT topic, partition, "offset", value FROM log_messages
  WHERE topic IN ('web_events', 'app_events')
), p AS (
  SELECT *, try(decode(value)) AS txt FROM m
), v AS (
  SELECT *, coalesce(json_valid(txt), false) AS valid FROM p WHERE value IS NOT NULL AND octet_length(value) > 0
), r AS (
  SELECT *, CASE WHEN valid THEN json_extract_string(txt, '$."timestamp"') END AS raw,
         TRY_CAST(TRY_CAST(CASE WHEN valid THEN json_extract_string(txt, '$."timestamp"') END AS DOUBLE) AS BIGINT) AS t
  FROM v WHERE NOT valid OR json_type(txt) = 'OBJECT'
), s AS (
  SELECT *, CASE WHEN raw IS NULL THEN 0
                 WHEN t >= 1000000000000000000 THEN t // 1000000
                 WHEN t >= 1000000000000000 THEN t // 1000
                 WHEN t >= 1000000000000 THEN t
                 ELSE t * 1000 END AS event_ms
  FROM r WHERE raw IS NULL OR t IS NOT NULL
)
SELECT topic, strftime(make_timestamp(event_ms * 1000), 'dt=%Y-%m-%d/hr=%H') AS segments, partition,
       count(*) AS messages, sum(octet_length(value)) AS payload_bytes,
       min("offset") AS min_offset, max("offset") AS max_offset
FROM s GROUP BY ALL
"""


def error_budget(spark: SparkSession, root: str) -> DataFrame:
    """Decaying reject score of the event-time routing per topic partition, and where it would stop."""
    from logshelf.operators.budget import error_budget as score

    return score(event_time_rows(spark, root).select("topic", "partition", "offset", "rejected"))


# DuckDB statement of the event-time routing: stored rows with their directory.
EVENT_TIME_ROWS_CTE = """
m AS (
  SELECT DISTINCT topic, partition, "offset", value, "timestamp" FROM log_messages
  WHERE topic IN ('web_events', 'app_events')
), p AS (
  SELECT *, try(decode(value)) AS txt FROM m WHERE value IS NOT NULL AND octet_length(value) > 0
), v AS (
  SELECT *, coalesce(json_valid(txt), false) AS valid FROM p
), r AS (
  SELECT *, CASE WHEN valid THEN json_extract_string(txt, '$."timestamp"') END AS raw,
         TRY_CAST(TRY_CAST(CASE WHEN valid THEN json_extract_string(txt, '$."timestamp"') END AS DOUBLE) AS BIGINT) AS t
  FROM v WHERE NOT valid OR json_type(txt) = 'OBJECT'
), stored AS (
  SELECT topic, partition, "offset", "timestamp", octet_length(value) AS n_bytes,
         CASE WHEN raw IS NULL THEN 0
              WHEN t >= 1000000000000000000 THEN t // 1000000
              WHEN t >= 1000000000000000 THEN t // 1000
              WHEN t >= 1000000000000 THEN t
              ELSE t * 1000 END AS event_ms
  FROM r WHERE raw IS NULL OR t IS NOT NULL
), routed AS (
  SELECT *, strftime(make_timestamp(event_ms * 1000), 'dt=%Y-%m-%d/hr=%H') AS segments FROM stored
)
"""
