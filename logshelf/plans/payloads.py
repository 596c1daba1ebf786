"""Routing and schema reports over binary payloads: MessagePack, Protobuf, Thrift, Avro."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logshelf.operators import decode
from logshelf.operators.audit import carried_forward
from logshelf.sources.log import IDENTITY, distinct_messages, read_log, read_table

ROUTED = ["event_ms", "segments", "rejected"]


def schema_definitions(spark: SparkSession, root: str, fmt: str, topic: str) -> dict[int, str]:
    """``schema_id -> definition`` of all versions that a topic's payloads may use in one format.

    Only the topic's own subjects (``<topic>`` and ``<topic>-value``) are read, so another topic's fields never mix in
    and the registry may be of any size.
    """
    rows = (read_table(spark, root, "topic_schemas")
            .where((F.col("format") == fmt) & F.col("subject").isin(topic, f"{topic}-value"))
            .select("schema_id", "definition").collect())
    return {int(r.schema_id): r.definition for r in rows}


def latest_definition(spark: SparkSession, root: str, fmt: str, subjects: list[str]) -> str:
    """The latest definition of the first subject that has one (a named topic before ``*``)."""
    for subject in subjects:
        row = (read_table(spark, root, "topic_schemas")
               .where((F.col("format") == fmt) & (F.col("subject") == subject))
               .orderBy(F.desc("version")).select("definition").limit(1).collect())
        if row:
            return row[0][0]
    raise ValueError(f"no {fmt} schema for {subjects}")


def msgpack_time_directories(spark: SparkSession, root: str) -> DataFrame:
    """sensor_msgpack by the ``ts`` field of its MessagePack maps, hourly UTC."""
    df = read_log(spark, root, ["sensor_msgpack"])
    return distinct_messages(decode.route_msgpack(df, "ts"), *ROUTED)


def protobuf_first_field_directories(spark: SparkSession, root: str) -> DataFrame:
    """metrics_pb by its first Protobuf field read without a schema, hourly UTC."""
    df = read_log(spark, root, ["metrics_pb"])
    return distinct_messages(decode.route_protobuf_first_field(df), *ROUTED)


def avro_iso_directories(spark: SparkSession, root: str) -> DataFrame:
    """payments_avro by the ISO-8601 ``settled_at`` field of its Avro records, hourly UTC."""
    df = read_log(spark, root, ["payments_avro"]).select(*IDENTITY, "value")
    defs = schema_definitions(spark, root, "avro", "payments_avro")
    return distinct_messages(decode.route_avro_iso(df, defs, "settled_at"), *ROUTED)


def avro_epoch_directories(spark: SparkSession, root: str) -> DataFrame:
    """payments_avro by its numeric ``timestamp`` field, hourly UTC; what has no time goes under 1970-01-01."""
    df = read_log(spark, root, ["payments_avro"]).select(*IDENTITY, "value")
    defs = schema_definitions(spark, root, "avro", "payments_avro")
    return distinct_messages(decode.route_avro_epoch(df, defs, "timestamp"), "event_ms", "segments")


def thrift_time_directories(spark: SparkSession, root: str) -> DataFrame:
    """device_thrift by its Thrift field 1, hourly UTC, reading no more of a payload than that field."""
    df = read_log(spark, root, ["device_thrift"])
    return distinct_messages(decode.route_thrift_field(df, 1), *ROUTED)


def split_by_avro_field(spark: SparkSession, root: str) -> DataFrame:
    """payments_avro under ``currency=<value>``, then the daily directory of ``timestamp``."""
    df = read_log(spark, root, ["payments_avro"]).select(*IDENTITY, "value")
    defs = schema_definitions(spark, root, "avro", "payments_avro")
    return distinct_messages(decode.split_avro_by_field(df, defs, "currency", "timestamp"), *ROUTED)


def resolve_schemas(spark: SparkSession, root: str, framed_topics: tuple[str, ...] = ("payments_avro",)) -> DataFrame:
    """Each message's payload schema: by framing id for registry Avro, else by topic, then ``*``.

    Statuses: ``ok``, ``unknown_id``, ``tombstone``, ``unframed`` (framed
    topics) and ``ok``, ``no_schema`` (others). Built-in expressions and joins
    against the small schema and topic tables only.
    """
    schemas = read_table(spark, root, "topic_schemas").select("schema_id", "subject", "version", "format")
    topics = read_table(spark, root, "topics").select("topic", "payload_format")
    msgs = distinct_messages(read_log(spark, root).select(
        *IDENTITY,
        F.when(F.col("value").isNull(), F.lit(None)).otherwise(
            F.when((F.length("value") >= 5) & (F.substring("value", 1, 1) == F.lit(bytearray(b"\x00"))),
                   F.conv(F.hex(F.substring("value", 2, 4)), 16, 10).cast("bigint"))).alias("_frame_id"),
        F.col("value").isNull().alias("_null")), "_frame_id", "_null")
    framed = msgs.where(F.col("topic").isin(list(framed_topics)))
    by_id = framed.join(schemas.select("schema_id", "subject", "version"),
                        framed["_frame_id"] == schemas["schema_id"], "left")
    framed_out = by_id.select(
        *IDENTITY,
        F.when(F.col("_null"), "tombstone").when(F.col("_frame_id").isNull(), "unframed")
        .when(F.col("schema_id").isNull(), "unknown_id").otherwise("ok").alias("status"),
        "schema_id", "subject", "version")
    named = schemas.groupBy("subject").agg(F.max_by(F.struct("schema_id", "version"), "version").alias("_s"))
    default_row = (schemas.where((F.col("subject") == "*") & (F.col("format") == "orc"))
                   .orderBy(F.desc("version")).select("schema_id", "version").limit(1).collect())
    default = (F.struct(F.lit(default_row[0].schema_id).cast("bigint").alias("schema_id"),
                        F.lit(default_row[0].version).cast("int").alias("version")) if default_row else None)
    others = msgs.where(~F.col("topic").isin(list(framed_topics))).join(topics, "topic", "left")
    picked = others.join(named, others["topic"] == named["subject"], "left").drop("subject")
    use_default = F.col("_s").isNull() & (F.col("payload_format") == "json") & F.lit(default is not None)
    chosen = F.when(F.col("_s").isNotNull(), F.col("_s"))
    if default is not None:
        chosen = chosen.when(use_default, default)
    others_out = picked.select(
        *IDENTITY, F.when(chosen.isNull(), "no_schema").otherwise("ok").alias("status"),
        chosen["schema_id"].alias("schema_id"),
        F.when(F.col("_s").isNotNull(), F.col("topic")).when(use_default, F.lit("*")).alias("subject"),
        chosen["version"].alias("version"))
    return framed_out.unionByName(others_out)


def schema_usage(spark: SparkSession, root: str) -> DataFrame:
    """Which schemas and versions each topic uses, over which broker-time range."""
    resolved = resolve_schemas(spark, root)
    times = distinct_messages(read_log(spark, root), "timestamp")
    return (resolved.join(times, IDENTITY)
            .groupBy("topic", "status", "schema_id").agg(
                F.count(F.lit(1)).alias("messages"), F.min("timestamp").alias("first_seen"),
                F.max("timestamp").alias("last_seen"), F.max("version").alias("version"))
            .select("topic", "status", "schema_id", "version", "messages", "first_seen", "last_seen"))


def schemas_in_force(messages: DataFrame, definitions: dict[int, str], versions: dict[int, int]) -> DataFrame:
    """The schema in force at every Avro message: its own, else the one shown last before it, else the newest.

    ``messages`` has ``topic, partition, offset, value``; a message shows a schema if its payload decodes.
    ``definitions`` and ``versions`` name the subject's schemas by id. Repeated messages count once.
    """
    decoded = decode.decode_avro(F.col("value"), definitions)
    own = F.when(decoded["error"].isNull(), decoded["schema_id"])
    shown = distinct_messages(messages, own.alias("own"))
    held = carried_forward(shown, ["topic", "partition"], "offset", F.col("own"), "shown")
    newest = max(versions, key=lambda schema: (versions[schema], schema)) if versions else None
    version = F.create_map(*[F.lit(x) for pair in versions.items() for x in pair]).cast("map<bigint,int>")
    return held.withColumn("schema_id", F.coalesce("shown.value", F.lit(newest).cast("bigint"))).select(
        *IDENTITY, "schema_id", F.try_element_at(version, F.col("schema_id")).alias("version"), F.col("shown.at").alias("seen_at"))


def schema_in_force(spark: SparkSession, root: str) -> DataFrame:
    """The Avro schema in force at every payments message, broken payloads and tombstones included."""
    topic = "payments_avro"
    rows = read_table(spark, root, "topic_schemas").where(F.col("subject") == f"{topic}-value").select("schema_id", "version").limit(10_000).collect()
    return schemas_in_force(read_log(spark, root, [topic]), schema_definitions(spark, root, "avro", topic), dict(map(tuple, rows)))


RESOLVE_SCHEMAS_SQL = """
WITH m AS (SELECT DISTINCT topic, partition, "offset", value FROM log_messages),
framed AS (
  SELECT topic, partition, "offset", value IS NULL AS tomb,
         CASE WHEN octet_length(value) >= 5 AND substr(hex(value), 1, 2) = '00'
              THEN ('0x' || substr(hex(value), 3, 8))::BIGINT END AS fid
  FROM m WHERE topic = 'payments_avro'
), named AS (
  SELECT subject, arg_max(schema_id, version) AS schema_id, max(version) AS version FROM topic_schemas GROUP BY subject
), dflt AS (
  SELECT arg_max(schema_id, version) AS schema_id, max(version) AS version FROM topic_schemas
  WHERE subject = '*' AND format = 'orc'
)
SELECT f.topic, f.partition, f."offset",
       CASE WHEN tomb THEN 'tombstone' WHEN fid IS NULL THEN 'unframed' WHEN s.schema_id IS NULL THEN 'unknown_id'
            ELSE 'ok' END AS status,
       s.schema_id, s.subject, s.version
FROM framed f LEFT JOIN topic_schemas s ON s.schema_id = f.fid
UNION ALL
SELECT m.topic, m.partition, m."offset",
       CASE WHEN n.schema_id IS NOT NULL OR (t.payload_format = 'json' AND d.schema_id IS NOT NULL) THEN 'ok'
            ELSE 'no_schema' END,
       CASE WHEN n.schema_id IS NOT NULL THEN n.schema_id WHEN t.payload_format = 'json' THEN d.schema_id END,
       CASE WHEN n.schema_id IS NOT NULL THEN m.topic WHEN t.payload_format = 'json' AND d.schema_id IS NOT NULL
            THEN '*' END,
       CASE WHEN n.schema_id IS NOT NULL THEN n.version WHEN t.payload_format = 'json' THEN d.version END
FROM m LEFT JOIN topics t USING (topic) LEFT JOIN named n ON n.subject = m.topic CROSS JOIN dflt d
WHERE m.topic <> 'payments_avro'
"""

SCHEMA_USAGE_SQL = "WITH r AS (" + RESOLVE_SCHEMAS_SQL + """),
t AS (SELECT DISTINCT topic, partition, "offset", "timestamp" FROM log_messages)
SELECT r.topic, r.status, r.schema_id, max(r.version) AS version, count(*) AS messages,
       min(t."timestamp") AS first_seen, max(t."timestamp") AS last_seen
FROM r JOIN t USING (topic, partition, "offset")
GROUP BY r.topic, r.status, r.schema_id
"""
