"""Message-log sources: envelope tables, streams and topic selection.

An envelope row follows Spark's Kafka source: ``topic, partition, offset, key,
value, timestamp, headers``. A row's identity is ``(topic, partition, offset)``;
re-reads after a restart repeat identities with equal rows.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

IDENTITY = ["topic", "partition", "offset"]

ENVELOPE_DDL = (
    "topic string, partition int, offset bigint, key binary, value binary, "
    "timestamp timestamp, headers array<struct<key:string,value:binary>>"
)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A Parquet table ``<root>/<name>.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def read_log(spark: SparkSession, root: str, topics: Iterable[str] | None = None) -> DataFrame:
    """Envelopes of the message log, optionally limited to some topics.

    The topic filter is a plain predicate so it reaches the Parquet scan.
    """
    df = read_table(spark, root, "log_messages")
    if topics is not None:
        df = df.where(F.col("topic").isin(list(topics)))
    return df


def read_log_stream(spark: SparkSession, path: str, topics: Iterable[str] | None = None,
                    max_files_per_trigger: int | None = None, glob: str | None = None) -> DataFrame:
    """Envelopes as a stream over a folder of Parquet files (a broker copy).

    ``glob`` limits what is read to entries of the folder with such a name, each
    a file or a folder of part files: ``log_messages*.parquet`` picks the log in a
    folder that holds other tables too. A broker source
    (``readStream.format("kafka")`` with ``includeHeaders``) yields the same
    columns and can be passed to the same jobs.
    """
    reader = spark.readStream.schema(ENVELOPE_DDL)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    df = reader.parquet(f"{path.rstrip('/')}/{glob}" if glob else path)
    if topics is not None:
        df = df.where(F.col("topic").isin(list(topics)))
    return df


def distinct_messages(df: DataFrame, *columns: str | Column) -> DataFrame:
    """One row per identity, keeping the identity and the given columns.

    Copies of an identity are equal rows, so any one of them is the answer.
    Project first so the shuffle carries only the needed columns.
    """
    keep = IDENTITY + [c for c in columns if not (isinstance(c, str) and c in IDENTITY)]
    return df.select(*keep).dropDuplicates(IDENTITY)


def select_topics(df: DataFrame, names: Iterable[str] | None = None, allow: str | None = None,
                  deny: str | None = None) -> DataFrame:
    """Keep the topics a job reads.

    A non-empty list of names wins over the patterns (exact, case-sensitive).
    Otherwise a topic is read when ``allow`` matches its whole name, or when
    ``deny`` does not. Giving both patterns is an error.
    """
    names = [n for n in (names or [])]
    if names:
        return df.where(F.col("topic").isin(names))
    if allow and deny:
        raise ValueError("give an allow pattern or a deny pattern, not both")
    if allow:
        re.compile(allow)
        return df.where(F.col("topic").rlike(f"^(?:{allow})$"))
    if deny:
        re.compile(deny)
        return df.where(~F.col("topic").rlike(f"^(?:{deny})$"))
    return df


def read_kafka(spark: SparkSession, servers: str, topics: Iterable[str] | None = None, pattern: str | None = None,
               max_offsets_per_trigger: int | None = None, starting_offsets: str = "earliest",
               options: dict[str, str] | None = None) -> DataFrame:
    """Envelopes from a broker as a stream (Spark's Kafka source, with headers).

    An explicit topic list wins over a subscription pattern. Security and
    isolation settings go through ``options`` as ``kafka.*`` keys (for example
    ``kafka.security.protocol``, ``kafka.sasl.mechanism``,
    ``kafka.isolation.level``); ``max_offsets_per_trigger`` caps the intake of
    one micro-batch. Needs the Spark Kafka package on the class path.
    """
    reader = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
              .option("includeHeaders", "true").option("startingOffsets", starting_offsets)
              .option("failOnDataLoss", "true"))
    names = list(topics or [])
    if names:
        reader = reader.option("subscribe", ",".join(names))
    elif pattern:
        reader = reader.option("subscribePattern", pattern)
    else:
        raise ValueError("give topics or a pattern")
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    return normalize_envelopes(reader.load())


def normalize_envelopes(df: DataFrame) -> DataFrame:
    """Envelope columns in order; a NULL key or payload becomes empty bytes, NULL headers an empty list.

    Use it where a consumer expects non-NULL fields; the archive jobs accept
    NULLs and keep them.
    """
    empty = F.lit(bytearray())
    headers = F.coalesce(F.col("headers"), F.array().cast("array<struct<key:string,value:binary>>"))
    return df.select("topic", "partition", "offset", F.coalesce("key", empty).alias("key"),
                     F.coalesce("value", empty).alias("value"), "timestamp", headers.alias("headers"))
