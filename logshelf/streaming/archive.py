"""Exactly-once archiving of a message stream with Structured Streaming.

Each micro-batch is handled by ``foreachBatch`` in five steps:

1. drop messages handled before (replays), rewrite or drop new ones if the job
   asks for it, and merge them with the pending tail left by earlier micro-batches;
2. route them (event time, offset bucket, ...) and split off rejects; with an
   error budget, stop a partition at the message that exceeds it;
3. cut stored rows into deterministic batches; closed batches are published
   as exact-named files, the open tail becomes the new pending table;
4. write the stored-row index, the rejects and the observed ingest figures
   (messages, rejects, bytes written, files) of this version;
5. commit progress (next offset per topic partition) last.

Every output of a version is written under its micro-batch id and file names
come from offsets, so a micro-batch that Spark re-runs after a failure
rewrites the same files and tables: each message is stored exactly once. At
the end of the input the open tail is closed and published (``flush``).
State lives in a folder of the caller's choosing, normally below the
cluster's shared checkpoint folder.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from logshelf.context import qualified
from logshelf.operators import ranges
from logshelf.operators.aging import timed_batches
from logshelf.operators.budget import error_budget
from logshelf.operators.joins import bounded_broadcast
from logshelf.operators.layout import fill_template, name_files, plan_batches, safe_path
from logshelf.operators.progress import resume_from
from logshelf.operators.routing import route_topics
from logshelf.sinks.files import CODEC_EXTENSIONS, write_files
from logshelf.sources.log import ENVELOPE_DDL, IDENTITY

TP = ["topic", "partition"]
ENVELOPE = ["topic", "partition", "offset", "key", "value", "timestamp", "headers"]


PLACEHOLDERS = {"topic", "partition", "generation", "kafkaPartition", "fmOffset", "file", "message_channel_identifier"}


@dataclass(frozen=True)
class Guard:
    """Error budget of a topic partition: a reject adds 1 to its score, a stored message multiplies it by ``decay``.

    The partition halts at the first message after which the score exceeds ``limit``.
    """

    decay: float = 0.999
    limit: float = 1000.0


@dataclass(frozen=True)
class ArchiveSpec:
    """How a stream is archived: routing, file format and batch limits.

    ``routes`` gives topics a router of their own; ``route`` is for all others.

    ``transform`` rewrites or drops new messages before anything else; dropped ones count as handled.
    With ``max_span_ms``, the broker-time span of a batch is limited too, and
    messages without a broker time are rejected. With ``max_age_ms``, a batch is published once it is
    full or that old by the newest broker time seen anywhere, and the end of the input closes none.

    ``lateness`` is how many offsets a message may come after later ones of its partition. Messages wait until
    that many have passed, so any split of the input gives the same result. Likewise the clock runs ``slack_ms``
    behind while the stream goes on.

    ``template`` places files below the archive's root; its placeholders are
    ``{topic}``, ``{partition}`` (the whole directory), ``{generation}``, ``{kafkaPartition}``, ``{fmOffset}`` (20 digits), ``{file}`` (the
    usual name) and ``{message_channel_identifier}`` (``identifier``).
    """

    route: Callable[[DataFrame], DataFrame]
    fmt: str = "text"
    codec: str = "gzip"
    extension: str | None = None
    delimiter: bytes | None = b"\n"
    max_bytes: int = 1_000_000
    max_span_ms: int | None = None
    generation: int = 1
    in_order: bool = False
    routes: Mapping[str, Callable[[DataFrame], DataFrame]] | None = None
    transform: Callable[[DataFrame], DataFrame] | None = None
    guard: Guard | None = None
    max_age_ms: int | None = None
    lateness: int = 0
    slack_ms: int = 60_000
    template: str = "{topic}/{partition}/{file}"
    identifier: str = ""

    def __post_init__(self):
        used = set(re.findall(r"\{([^{}]*)\}", self.template))
        if used - PLACEHOLDERS:
            raise ValueError(f"unknown placeholders in path template: {', '.join(sorted(used - PLACEHOLDERS))}")
        if self.guard and self.max_age_ms:
            raise ValueError("a stream keeps an error budget or publishes by age, not both")
        if not {"topic", "partition"} <= used or not ("file" in used or {"kafkaPartition", "fmOffset"} <= used):
            raise ValueError("two files could get the same path: a template needs the topic, the directory, and the file name or its parts")

    def path(self) -> Column:
        """Path below the root of the file that a planned message belongs to."""
        return safe_path(fill_template(self.template, {
            "topic": F.col("topic"), "partition": F.col("segments"), "generation": F.lit(str(self.generation)),
            "kafkaPartition": F.col("partition").cast("string"), "fmOffset": F.format_string("%020d", F.col("batch_offset")),
            "file": F.col("file"), "message_channel_identifier": F.lit(self.identifier)}))

    @property
    def plain(self) -> bool:
        """Whether the open tail can be published as the last micro-batch planned it."""
        return not (self.guard or self.max_age_ms or self.lateness)

    @property
    def file_extension(self) -> str:
        if self.extension is not None:
            return self.extension
        return CODEC_EXTENSIONS.get(self.codec, "") if self.fmt == "text" else ""


def _fs(root: str):
    from logshelf.sinks.files import file_system

    return file_system(root)


def versions(state_root: str, table: str = "progress") -> list[str]:
    """Committed versions of a state table, oldest first."""
    from pyarrow import fs

    filesystem, base = _fs(state_root)
    folder = f"{base.rstrip('/')}/{table}"
    info = filesystem.get_file_info(fs.FileSelector(folder, allow_not_found=True))
    names = [i.base_name for i in info if i.type == fs.FileType.Directory and i.base_name.startswith("v=")]
    done = [n[2:] for n in names if filesystem.get_file_info(f"{folder}/{n}/_SUCCESS").type == fs.FileType.File]
    return sorted(done)


def read_state(spark: SparkSession, state_root: str, table: str, version: str | None, ddl: str) -> DataFrame:
    """A state table as of a version; empty without one."""
    if version is None:
        return spark.createDataFrame([], ddl)
    return spark.read.schema(ddl).parquet(f"{state_root}/{table}/v={version}")


# ``seen_offset`` is past the last message handled, rejected ones included; ``next_offset`` waits for the open tail.
PROGRESS_DDL = "topic string, partition int, next_offset bigint, seen_offset bigint"

# The open tail: envelopes with their routing and batch, so the end of the
# input can publish it as planned.
PENDING_DDL = (ENVELOPE_DDL + ", event_ms bigint, segments string, rejected boolean, reason string, "
               "n_bytes bigint, batch_offset bigint, batch_closed boolean, file string")
PENDING_COLUMNS = ENVELOPE + ["event_ms", "segments", "rejected", "reason", "n_bytes", "batch_offset",
                              "batch_closed", "file"]


BUDGET_DDL = "topic string, partition int, score double, scored_offset bigint, stopped_at bigint"


def unseen_rows(spark: SparkSession, rows: DataFrame, progress: DataFrame, state_root: str,
                prev: str | None, in_order: bool = False) -> DataFrame:
    """Rows not handled before.

    A broker delivers each partition in offset order, so with ``in_order`` rows
    below the committed position are replays. A file source may deliver a
    partition out of order, so otherwise the ranges of handled offsets decide.
    """
    if in_order:
        return resume_from(rows, progress)
    return ranges.outside(rows, read_state(spark, state_root, "handled", prev, ranges.RANGES_DDL)) if prev else rows


def remember(spark: SparkSession, rows: DataFrame, state_root: str, prev: str | None, version: str) -> DataFrame:
    """Add the offsets of ``rows`` to the handled ranges of the version before, and return them all."""
    known = read_state(spark, state_root, "handled", prev, ranges.RANGES_DDL)
    ranges.merged(known.unionByName(ranges.runs(rows))).write.mode("overwrite").parquet(f"{state_root}/handled/v={version}")
    return read_state(spark, state_root, "handled", version, ranges.RANGES_DDL)


def _remove_own(folder: str) -> None:
    """Remove a scratch folder this step wrote itself."""
    filesystem, local = _fs(folder)
    filesystem.delete_dir(local)


def _halt(spark: SparkSession, routed: DataFrame, guard: Guard, state_root: str, prev: str | None, version: str) -> tuple[DataFrame, DataFrame]:
    """Score the messages not scored yet; returns what comes before a halt, and the budget of all partitions."""
    before = read_state(spark, state_root, "budget", prev, BUDGET_DDL)
    known = bounded_broadcast(before.select(*TP, "scored_offset"))
    new = routed.select(*TP, "offset", "rejected").join(known, TP, "left").where(
        F.col("scored_offset").isNull() | (F.col("offset") > F.col("scored_offset")))
    scored = error_budget(new, guard.decay, guard.limit, scores=before).select(
        *TP, F.col("final_score").alias("_score"), F.col("stopped_at").alias("_stop"))
    scored = scored.join(new.groupBy(*TP).agg(F.max("offset").alias("_last")), TP)
    before.join(scored, TP, "full").select(
        *TP, F.coalesce("_score", "score").alias("score"), F.coalesce("_last", "scored_offset").alias("scored_offset"),
        F.coalesce("stopped_at", "_stop").alias("stopped_at")).write.mode("overwrite").parquet(f"{state_root}/budget/v={version}")
    budget = read_state(spark, state_root, "budget", version, BUDGET_DDL)
    return _before_halt(routed, budget), budget


def _before_halt(rows: DataFrame, budget: DataFrame) -> DataFrame:
    stops = bounded_broadcast(budget.where("stopped_at IS NOT NULL").select(*TP, "stopped_at"))
    return rows.join(stops, TP, "left").where("stopped_at IS NULL OR offset < stopped_at").drop("stopped_at")


def _tick(spark: SparkSession, rows: DataFrame, state_root: str, prev: str | None, version: str) -> int | None:
    """The newest broker time seen so far, in ms."""
    newest = rows.agg(F.max(F.unix_millis("timestamp")).alias("clock"))
    read_state(spark, state_root, "clock", prev, "clock bigint").union(newest).agg(F.max("clock").alias("clock")) \
        .write.mode("overwrite").parquet(f"{state_root}/clock/v={version}")
    return read_state(spark, state_root, "clock", version, "clock bigint").first()["clock"]


def archive_step(spark: SparkSession, new_rows: DataFrame, spec: ArchiveSpec, out_root: str, state_root: str,
                 version: str, final: bool) -> None:
    """Process one micro-batch (or the final flush) as described in the module docstring."""
    done = [v for v in versions(state_root) if v < version]
    prev = done[-1] if done else None
    progress = read_state(spark, state_root, "progress", prev, PROGRESS_DDL)
    pending = read_state(spark, state_root, "pending", prev, PENDING_DDL).select(*ENVELOPE)
    arrived = new_rows.select(*ENVELOPE)
    if spec.guard:
        arrived = _before_halt(arrived, read_state(spark, state_root, "budget", prev, BUDGET_DDL))
    fresh = unseen_rows(spark, arrived, progress, state_root, prev, spec.in_order)
    if spec.transform:
        fresh = spec.transform(fresh).select(*ENVELOPE)
    combined = pending.unionByName(fresh).dropDuplicates(IDENTITY)
    sorted_out = f"{state_root}/by_topic/v={version}"
    if spec.routes:
        # Stored by topic first, so that each router reads its own topic's messages only.
        combined.write.mode("overwrite").partitionBy("topic").parquet(sorted_out)
        combined = route_topics(spark.read.schema(ENVELOPE_DDL).parquet(sorted_out).select(*ENVELOPE), spec.routes, spec.route)
    else:
        combined = spec.route(combined)
    routed = combined.withColumn(
        "n_bytes", F.coalesce(F.length("value"), F.lit(0)).cast("bigint"))
    if spec.max_span_ms is not None:
        untimed = ~F.col("rejected") & F.col("timestamp").isNull()
        routed = routed.withColumns({"rejected": F.col("rejected") | untimed,
                                     "reason": F.when(untimed, "no broker time").otherwise(F.col("reason"))})
    observed = Observation(f"ingest_{version}")
    routed = routed.observe(
        observed, F.count(F.lit(1)).alias("messages"), F.count_if("rejected").alias("rejects"),
        F.sum(F.when(~F.col("rejected"), F.col("n_bytes")).otherwise(0)).alias("bytes_written"))
    staged = f"{state_root}/staged/v={version}"
    routed.write.mode("overwrite").parquet(staged)
    metrics = observed.get
    routed = everything = spark.read.parquet(staged)

    waiting, settled = routed.limit(0), None
    if spec.lateness and not final:
        settled = bounded_broadcast(arrived.unionByName(pending).groupBy(*TP).agg((F.max("offset") - spec.lateness).alias("settled")))
    if settled is not None and spec.max_age_ms is None:
        marked = routed.join(settled, TP)
        waiting, routed = marked.where("offset > settled").drop("settled"), marked.where("offset <= settled").drop("settled")
    budget = None
    if spec.guard:
        routed, budget = _halt(spark, routed, spec.guard, state_root, prev, version)
        waiting, arrived = _before_halt(waiting, budget), _before_halt(arrived, budget)

    stored = routed.where(~F.col("rejected")).withColumn("t", F.unix_millis("timestamp"))
    if spec.max_age_ms is None:
        batched = plan_batches(stored, spec.max_bytes, spec.max_span_ms)
    else:
        clock = _tick(spark, everything, state_root, prev, version)
        clock = clock if clock is None or final else clock - spec.slack_ms
        batched = stored.join(timed_batches(stored, clock, spec.max_bytes, spec.max_age_ms, settled), [*TP, "offset"])
    rows = name_files(batched.drop("t"), spec.generation, spec.file_extension)
    planned = f"{state_root}/planned/v={version}"
    rows.write.mode("overwrite").parquet(planned)
    rows = spark.read.parquet(planned)
    closed = F.col("batch_closed") | F.lit(final and spec.max_age_ms is None)
    publish, keep = rows.where(closed), rows.where(~closed)

    _store(spark, publish, spec, out_root, state_root, version, metrics)
    routed.where("rejected").select(*IDENTITY, "reason").write.mode("overwrite").parquet(
        f"{state_root}/rejects/v={version}")
    keep.select(*PENDING_COLUMNS).unionByName(waiting, allowMissingColumns=True).select(*PENDING_COLUMNS) \
        .write.mode("overwrite").parquet(f"{state_root}/pending/v={version}")
    # Dropped messages are missing from the routed rows, but they are handled all the same.
    handled = arrived if spec.transform or spec.guard else everything
    if not spec.in_order:
        remember(spark, handled.select(*IDENTITY), state_root, prev, version)

    kept = spark.read.schema(PENDING_DDL).parquet(f"{state_root}/pending/v={version}")
    seen = handled.groupBy(*TP).agg((F.max("offset") + 1).alias("_seen"))
    open_first = kept.groupBy(*TP).agg(F.min("offset").alias("_open"))
    moved = seen.join(open_first, TP, "full").join(progress, TP, "full")
    # What was seen but isn't open any more is done; positions never move back.
    reached = F.greatest("_seen", "seen_offset")
    merged = moved.select(*TP, F.greatest("next_offset", F.least("_open", reached)).alias("next_offset"), reached.alias("seen_offset"))
    if budget is not None:
        merged = merged.join(bounded_broadcast(budget.select(*TP, "stopped_at")), TP, "full").select(
            *TP, F.coalesce("stopped_at", "next_offset").alias("next_offset"), F.coalesce("stopped_at", "seen_offset").alias("seen_offset"))
    merged.write.mode("overwrite").parquet(f"{state_root}/progress/v={version}")
    # The full routed and planned rows were scratch for this step; the pending
    # tail, the index and the handled ranges keep what later steps need.
    _remove_own(staged)
    _remove_own(planned)
    if spec.routes:
        _remove_own(sorted_out)


def _store(spark: SparkSession, publish: DataFrame, spec: ArchiveSpec, out_root: str, state_root: str, version: str, metrics: dict) -> None:
    """Write the files of closed batches, then the index of their messages and the figures of the version."""
    publish = publish.withColumns({"path": spec.path(), "timestamp_ms": F.unix_millis("timestamp")})
    files = write_files(publish, out_root, spec.fmt, spec.codec, spec.generation, spec.file_extension, spec.delimiter, "path")
    files.write.mode("overwrite").parquet(f"{state_root}/files/v={version}")
    n_files = spark.read.parquet(f"{state_root}/files/v={version}").count()
    spark.createDataFrame([(version, int(metrics.get("messages") or 0), int(metrics.get("rejects") or 0),
                            int(metrics.get("bytes_written") or 0), n_files)],
                          "version string, messages bigint, rejects bigint, bytes_written bigint, files bigint") \
        .write.mode("overwrite").parquet(f"{state_root}/metrics/v={version}")
    publish.select(*IDENTITY, "event_ms", "segments", "file", "n_bytes", "path").write.mode("overwrite").parquet(
        f"{state_root}/index/v={version}")


def flush(spark: SparkSession, spec: ArchiveSpec, out_root: str, state_root: str) -> None:
    """Close and publish the open tail at the end of the input.

    The tail's rows were routed and planned by the last micro-batch, and its
    open batches simply close here, so they are published as planned without
    routing or batching them again.
    """
    done = versions(state_root)
    if not done or done[-1].endswith("f"):
        return
    prev = done[-1]
    version = prev + "f"
    if not spec.plain:
        archive_step(spark, spark.createDataFrame([], ENVELOPE_DDL), spec, out_root, state_root, version, final=True)
        return
    _store(spark, read_state(spark, state_root, "pending", prev, PENDING_DDL), spec, out_root, state_root, version, {})
    spark.createDataFrame([], PENDING_DDL).write.mode("overwrite").parquet(f"{state_root}/pending/v={version}")
    if not spec.in_order:
        read_state(spark, state_root, "handled", prev, ranges.RANGES_DDL).write.mode("overwrite").parquet(f"{state_root}/handled/v={version}")
    progress = read_state(spark, state_root, "progress", prev, PROGRESS_DDL)
    merged = progress.withColumn("next_offset", F.greatest("next_offset", "seen_offset"))
    merged.write.mode("overwrite").parquet(f"{state_root}/progress/v={version}")


def archive_batch(spark: SparkSession, df: DataFrame, spec: ArchiveSpec, out_root: str, state_root: str) -> None:
    """Archive a batch DataFrame in one step, closing every batch at its end.

    Used for backfills: a separate ``state_root`` leaves the live job's
    progress untouched, and rerunning rewrites the same files.
    """
    out_root, state_root = qualified(spark, out_root), qualified(spark, state_root)
    archive_step(spark, df, spec, out_root, state_root, "000000000000f", final=True)


def run_archive_stream(stream: DataFrame, spec: ArchiveSpec, out_root: str, state_root: str,
                       checkpoint: str, close_at_end: bool = True) -> None:
    """Run the archive on a stream until its input is drained (``availableNow``).

    With ``close_at_end`` the open tail is published when the input ends;
    otherwise it stays pending for the next run.
    """
    spark = stream.sparkSession
    out_root, state_root = qualified(spark, out_root), qualified(spark, state_root)

    def process(batch_df: DataFrame, batch_id: int) -> None:
        archive_step(batch_df.sparkSession, batch_df, spec, out_root, state_root, f"{batch_id:012d}", final=False)

    query = (stream.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    if close_at_end:
        flush(spark, spec, out_root, state_root)


def stored_index(spark: SparkSession, state_root: str) -> DataFrame:
    """Every stored message: ``topic, partition, offset, event_ms, segments, file, n_bytes, path``; the path lies below the archive's root."""
    return (spark.read.schema("topic string, partition int, offset bigint, event_ms bigint, segments string, "
                              "file string, n_bytes bigint, path string")
            .option("recursiveFileLookup", "true").parquet(f"{state_root}/index"))


def rejected_index(spark: SparkSession, state_root: str) -> DataFrame:
    """Every rejected message once, with its reason."""
    return (spark.read.schema("topic string, partition int, offset bigint, reason string")
            .option("recursiveFileLookup", "true").parquet(f"{state_root}/rejects").dropDuplicates(IDENTITY))


def committed_progress(spark: SparkSession, state_root: str) -> DataFrame:
    """The latest committed progress: ``topic, partition, next_offset``."""
    done = versions(state_root)
    return read_state(spark, state_root, "progress", done[-1] if done else None, PROGRESS_DDL).drop("seen_offset")


def halted_partitions(spark: SparkSession, state_root: str) -> DataFrame:
    """Topic partitions that exceeded their error budget: ``topic, partition, score, stopped_at`` (the offset where they halted)."""
    done = versions(state_root)
    budget = read_state(spark, state_root, "budget", done[-1] if done else None, BUDGET_DDL)
    return budget.where("stopped_at IS NOT NULL").drop("scored_offset")


def open_tail(spark: SparkSession, state_root: str) -> DataFrame:
    """Messages seen but not published yet, with the batch they wait in."""
    done = versions(state_root)
    return read_state(spark, state_root, "pending", done[-1] if done else None, PENDING_DDL)
