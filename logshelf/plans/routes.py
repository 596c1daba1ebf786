"""Routing reports over a message-log table: where each message is archived.

Each function takes a session and the folder holding the tables and returns
one row per distinct message of the topics it routes. Routing runs on every
row before de-duplication, so the shuffle that removes replayed copies only
carries the identity and the small routed columns, never the payload.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logshelf.operators import routing
from logshelf.sources.log import distinct_messages, read_log, read_table, select_topics

# The processing clock used by reports that route by arrival time.
REPORT_NOW = "2026-06-08T06:00:00Z"

ROUTED = ["event_ms", "segments", "rejected"]


def _routed(df: DataFrame) -> DataFrame:
    return distinct_messages(df, *ROUTED)


def offset_directories(spark: SparkSession, root: str) -> DataFrame:
    """Raw-copy directory of every message: its offset bucket of width 10,000,000."""
    return _routed(routing.route_by_offset(read_log(spark, root)))


def arrival_directories(spark: SparkSession, root: str) -> DataFrame:
    """Hourly directory of the processing clock, fixed for the batch."""
    return _routed(routing.route_by_arrival(read_log(spark, root), REPORT_NOW, "hour"))


def arrival_offset_directories(spark: SparkSession, root: str) -> DataFrame:
    """Daily processing-time directory followed by the offset bucket."""
    return _routed(routing.route_by_arrival_offset(read_log(spark, root), REPORT_NOW))


def broker_time_directories(spark: SparkSession, root: str) -> DataFrame:
    """Hourly UTC directory of each message's broker timestamp."""
    return _routed(routing.route_by_broker_time(read_log(spark, root), "hour", "UTC"))


def local_minute_directories(spark: SparkSession, root: str) -> DataFrame:
    """Minute directories of the broker time in Asia/Kolkata wall-clock time."""
    return _routed(routing.route_by_broker_time(read_log(spark, root), "minute", "Asia/Kolkata"))


def json_epoch_directories(spark: SparkSession, root: str) -> DataFrame:
    """Daily directories from the required numeric ``timestamp`` of web_events."""
    df = read_log(spark, root, ["web_events"])
    return _routed(routing.route_json_epoch(df, "timestamp", required=True, grain="day"))


def json_iso_directories(spark: SparkSession, root: str) -> DataFrame:
    """Hourly directories from the ISO-8601 ``@timestamp`` of audit_log, 0 when bad."""
    df = read_log(spark, root, ["audit_log"])
    return _routed(routing.route_json_iso(df, "@timestamp", required=False, grain="hour"))


def json_date_directories(spark: SparkSession, root: str) -> DataFrame:
    """Daily directories from the ``created_at`` date text of order_events."""
    df = read_log(spark, root, ["order_events"])
    return distinct_messages(routing.route_json_date(df, "created_at"), "segments")


def split_by_json_field(spark: SparkSession, root: str) -> DataFrame:
    """app_events split by the bare ``type`` value, then the daily directory."""
    df = read_log(spark, root, ["app_events"])
    routed = routing.split_json_by_field(df, "type", "timestamp", grain="day")
    return distinct_messages(routed, "split_value", "event_ms", "date_segment", "rejected")


def event_type_directories(spark: SparkSession, root: str) -> DataFrame:
    """Telemetry by event-type prefix, then the Asia/Kolkata date."""
    df = read_log(spark, root, ["telemetry"])
    prefixes = read_table(spark, root, "event_prefixes")
    return distinct_messages(routing.route_by_event_type(df, prefixes, now=REPORT_NOW), "segments")


def channel_directories(spark: SparkSession, root: str) -> DataFrame:
    """Telemetry by event prefix, cleaned channel, then the Asia/Kolkata date."""
    df = read_log(spark, root, ["telemetry"])
    prefixes = read_table(spark, root, "event_prefixes")
    return distinct_messages(routing.route_by_channel(df, prefixes, now=REPORT_NOW), "segments")


def tenant_directories(spark: SparkSession, root: str) -> DataFrame:
    """Telemetry by tenant, content type, cleaned channel, then the Asia/Kolkata date."""
    df = read_log(spark, root, ["telemetry"])
    prefixes = read_table(spark, root, "event_prefixes")
    return distinct_messages(routing.route_by_tenant(df, prefixes, now=REPORT_NOW), "segments")


def text_directories(spark: SparkSession, root: str) -> DataFrame:
    """access_log lines by the epoch in their third token."""
    df = read_log(spark, root, ["access_log"])
    return _routed(routing.route_text_regex(df))


def selected_topics(spark: SparkSession, root: str) -> DataFrame:
    """Messages of the topics matching ``.*_(events|log)``, each identity once."""
    df = select_topics(read_log(spark, root), allow=r".*_(events|log)")
    return distinct_messages(df)


# DuckDB statements of the same reports, used to check them.
ROUTE_BY_OFFSET_SQL = """
SELECT DISTINCT topic, partition, "offset", CAST(NULL AS BIGINT) AS event_ms,
       'offset=' || CAST("offset" - "offset" % 10000000 AS VARCHAR) AS segments, false AS rejected
FROM log_messages
"""

ROUTE_BY_ARRIVAL_SQL = """
SELECT DISTINCT topic, partition, "offset", 1780898400000 AS event_ms, 'dt=2026-06-08/hr=06' AS segments,
       false AS rejected
FROM log_messages
"""

ROUTE_BY_ARRIVAL_OFFSET_SQL = """
SELECT DISTINCT topic, partition, "offset", 1780898400000 AS event_ms,
       'dt=2026-06-08/offset=' || CAST("offset" - "offset" % 10000000 AS VARCHAR) AS segments, false AS rejected
FROM log_messages
"""

_BROKER_MS = """
WITH m AS (SELECT DISTINCT topic, partition, "offset", coalesce(epoch_us("timestamp") // 1000, -1) AS t FROM log_messages),
s AS (SELECT *, CASE WHEN t >= 1000000000000000000 THEN t // 1000000 WHEN t >= 1000000000000000 THEN t // 1000
                     WHEN t >= 1000000000000 THEN t ELSE t * 1000 END AS event_ms FROM m)
"""

ROUTE_BY_BROKER_TIME_SQL = _BROKER_MS + """
SELECT topic, partition, "offset", event_ms, strftime(make_timestamp(event_ms * 1000), 'dt=%Y-%m-%d/hr=%H') AS segments,
       false AS rejected
FROM s
"""

ROUTE_LOCAL_MINUTE_SQL = _BROKER_MS + """
SELECT topic, partition, "offset", event_ms,
       strftime(timezone('Asia/Kolkata', to_timestamp(event_ms / 1000.0)), 'dt=%Y-%m-%d/hr=%H/min=%M') AS segments,
       false AS rejected
FROM s
"""

SELECT_TOPICS_SQL = """
SELECT DISTINCT topic, partition, "offset" FROM log_messages WHERE regexp_full_match(topic, '.*_(events|log)')
"""

_EPOCH_CASE = """CASE WHEN t >= 1000000000000000000 THEN t // 1000000 WHEN t >= 1000000000000000 THEN t // 1000
                 WHEN t >= 1000000000000 THEN t ELSE t * 1000 END"""

ROUTE_JSON_EPOCH_SQL = """
WITH m AS (SELECT DISTINCT topic, partition, "offset", value FROM log_messages WHERE topic = 'web_events'),
p AS (SELECT *, try(decode(value)) AS txt FROM m),
v AS (SELECT *, coalesce(json_valid(txt), false) AS valid, value IS NULL OR octet_length(value) = 0 AS empty FROM p),
r AS (SELECT *, CASE WHEN valid THEN json_extract_string(txt, '$."timestamp"') END AS raw,
             CASE WHEN valid THEN json_type(txt) = 'OBJECT' ELSE false END AS obj FROM v),
s AS (SELECT *, TRY_CAST(TRY_CAST(raw AS DOUBLE) AS BIGINT) AS t FROM r),
e AS (SELECT *, NOT obj OR empty OR (raw IS NOT NULL AND t IS NULL) AS rejected,
             CASE WHEN raw IS NULL THEN 0 ELSE """ + _EPOCH_CASE + """ END AS ms FROM s)
SELECT topic, partition, "offset", CASE WHEN NOT rejected THEN ms END AS event_ms,
       CASE WHEN NOT rejected THEN strftime(make_timestamp(ms * 1000), 'dt=%Y-%m-%d') END AS segments, rejected
FROM e
"""

SPLIT_JSON_BY_FIELD_SQL = """
WITH m AS (SELECT DISTINCT topic, partition, "offset", value FROM log_messages WHERE topic = 'app_events'),
p AS (SELECT *, try(decode(value)) AS txt FROM m),
r AS (SELECT *, CASE WHEN coalesce(json_valid(txt), false) THEN json_type(txt) = 'OBJECT' ELSE false END AS obj
      FROM p),
f AS (SELECT *, CASE WHEN obj THEN json_extract_string(txt, '$."type"') END AS sv,
             CASE WHEN obj THEN json_extract_string(txt, '$."timestamp"') END AS raw FROM r),
s AS (SELECT *, TRY_CAST(TRY_CAST(raw AS DOUBLE) AS BIGINT) AS t FROM f),
e AS (SELECT *, NOT obj OR sv IS NULL OR raw IS NULL OR t IS NULL AS rejected, """ + _EPOCH_CASE + """ AS ms FROM s)
SELECT topic, partition, "offset", CASE WHEN NOT rejected THEN sv END AS split_value,
       CASE WHEN NOT rejected THEN ms END AS event_ms,
       CASE WHEN NOT rejected THEN strftime(make_timestamp(ms * 1000), 'dt=%Y-%m-%d') END AS date_segment, rejected
FROM e
"""

ROUTE_JSON_DATE_SQL = """
WITH m AS (SELECT DISTINCT topic, partition, "offset", value FROM log_messages WHERE topic = 'order_events'),
p AS (SELECT *, try(decode(value)) AS txt FROM m),
o AS (SELECT *, CASE WHEN coalesce(json_valid(txt), false) THEN json_type(txt) = 'OBJECT' ELSE false END AS obj
      FROM p),
r AS (SELECT *, CASE WHEN obj THEN json_extract_string(txt, '$."created_at"') END AS raw FROM o),
d AS (SELECT *, try_strptime(regexp_extract(raw, '^\\s*([0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2})', 1),
                             '%Y-%m-%d %H:%M:%S') AS ts FROM r)
SELECT topic, partition, "offset", coalesce(strftime(ts, 'dt=%Y-%m-%d'), 'dt=1970-01-01') AS segments FROM d
"""

ROUTE_JSON_ISO_SQL = r"""
WITH m AS (SELECT DISTINCT topic, partition, "offset", value FROM log_messages WHERE topic = 'audit_log'),
p AS (SELECT *, try(decode(value)) AS txt FROM m),
o AS (SELECT *, CASE WHEN coalesce(json_valid(txt), false) THEN json_type(txt) = 'OBJECT' ELSE false END AS obj
      FROM p),
r AS (SELECT *, CASE WHEN obj THEN json_extract_string(txt, '$."@timestamp"') END AS raw FROM o),
n AS (
  SELECT *, CASE
    WHEN regexp_full_match(raw, '-?[0-9]{4,}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})')
      THEN regexp_extract(raw, '^(.*?T[0-9]{2}:[0-9]{2}:[0-9]{2})', 1) || '.'
           || rpad(coalesce(nullif(regexp_extract(raw, '\.([0-9]{1,3})', 1), ''), ''), 3, '0')
           || replace(regexp_extract(raw, '(Z|[+-][0-9]{2}:[0-9]{2})$', 1), 'Z', '+00:00')
    WHEN regexp_full_match(raw, '-?[0-9]{4,}-[0-9]{2}-[0-9]{2}(Z|[+-][0-9]{2}:[0-9]{2})')
      THEN regexp_extract(raw, '^(-?[0-9]{4,}-[0-9]{2}-[0-9]{2})', 1) || 'T00:00:00.000'
           || replace(regexp_extract(raw, '(Z|[+-][0-9]{2}:[0-9]{2})$', 1), 'Z', '+00:00')
  END AS norm FROM r
), e AS (SELECT *, coalesce(epoch_ms(try_strptime(norm, '%Y-%m-%dT%H:%M:%S.%g%z')), 0) AS ms FROM n)
SELECT topic, partition, "offset", ms AS event_ms, strftime(make_timestamp(ms * 1000), 'dt=%Y-%m-%d/hr=%H') AS segments,
       false AS rejected
FROM e
"""

# Telemetry routing in DuckDB: event prefix, first present time field, Asia/Kolkata date, channel.
_TELEMETRY_CTE = r"""
m AS (SELECT DISTINCT topic, partition, "offset", value FROM log_messages WHERE topic = 'telemetry'),
p AS (SELECT *, try(decode(value)) AS txt FROM m),
o AS (SELECT *, CASE WHEN coalesce(json_valid(txt), false) THEN json_type(txt) = 'OBJECT' ELSE false END AS obj
      FROM p),
f AS (
  SELECT *,
    CASE WHEN obj THEN json_extract_string(txt, '$."eid"') END AS eid,
    CASE WHEN obj THEN json_extract_string(txt, '$."ets"') END AS ets,
    CASE WHEN obj THEN json_type(txt, '$."ets"') END AS ets_kind,
    CASE WHEN obj THEN json_extract_string(txt, '$."syncts"') END AS syncts,
    CASE WHEN obj THEN json_type(txt, '$."syncts"') END AS syncts_kind,
    CASE WHEN obj THEN coalesce(json_extract_string(txt, '$.context.channel'),
                                json_extract_string(txt, '$.dimensions.channel')) END AS ch
  FROM o
), t AS (
  SELECT *, CASE WHEN ets IS NOT NULL THEN ets ELSE syncts END AS raw,
            CASE WHEN ets IS NOT NULL THEN ets_kind ELSE syncts_kind END AS kind
  FROM f
), ms AS (
  SELECT *, CASE
      WHEN raw IS NULL THEN 1780898400000
      WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN TRY_CAST(TRY_CAST(raw AS DECIMAL(38, 6)) AS BIGINT)
      WHEN kind = 'VARCHAR' THEN epoch_ms(try_strptime(
          regexp_extract(raw, '^([0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2})', 1), '%Y-%m-%d %H:%M:%S'))
    END AS ev FROM t
), pre AS (
  SELECT ms.*, coalesce(e.prefix, (SELECT prefix FROM event_prefixes WHERE event_id = 'DEFAULT')) AS prefix,
         NOT obj OR eid IS NULL OR ev IS NULL AS failed,
         strftime(timezone('Asia/Kolkata', to_timestamp(ev / 1000.0)), '%Y-%m-%d') AS day,
         regexp_replace(CASE WHEN ch IS NULL OR ch = '' THEN 'others' ELSE ch END, '[^a-zA-Z0-9._$-]', '', 'g') AS channel
  FROM ms LEFT JOIN event_prefixes e ON e.event_id = ms.eid
)
"""

ROUTE_BY_EVENT_TYPE_SQL = "WITH " + _TELEMETRY_CTE + """
SELECT topic, partition, "offset",
       CASE WHEN failed THEN (SELECT prefix FROM event_prefixes WHERE event_id = 'DEFAULT') || '/1970-01-01'
            ELSE prefix || '/' || day END AS segments
FROM pre
"""

ROUTE_BY_CHANNEL_SQL = "WITH " + _TELEMETRY_CTE + """
SELECT topic, partition, "offset",
       CASE WHEN failed THEN '1970-01-01' ELSE prefix || '/' || channel || '/' || day END AS segments
FROM pre
"""

ROUTE_BY_TENANT_SQL = "WITH " + _TELEMETRY_CTE + """,
ten AS (
  SELECT *, CASE WHEN obj THEN json_extract_string(txt, '$.data.id') END AS tenant,
            CASE WHEN obj THEN coalesce(json_extract_string(txt, '$.data.type'),
                                        json_extract_string(txt, '$.data.edata.type')) END AS ctype
  FROM pre
)
SELECT topic, partition, "offset",
       CASE WHEN failed OR tenant IS NULL THEN '1970-01-01'
            WHEN ctype IS NOT NULL THEN tenant || '/' || ctype || '/' || channel || '/' || day
            ELSE prefix || '/' || channel || '/' || day END AS segments
FROM ten
"""
