"""Letting every message of a stream through once, over any number of replays.

What was handled is remembered as ranges of offsets, so the memory grows with the
gaps of a partition, not with its messages. State and results of a micro-batch are
written under its id, so a micro-batch that runs again replaces its own results.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logshelf.context import qualified
from logshelf.operators import ranges
from logshelf.sources.log import IDENTITY
from logshelf.streaming.archive import read_state, versions


def handle_once(spark: SparkSession, rows: DataFrame, deliver: Callable[[DataFrame, str], None], state_root: str, version: str) -> None:
    """Pass the messages of one micro-batch that no earlier one held to ``deliver``, then remember them.

    ``deliver`` gets the rows and the version; run again with the same version, it must replace what it did before.
    """
    done = [v for v in versions(state_root, "handled") if v < version]
    known = read_state(spark, state_root, "handled", done[-1] if done else None, ranges.RANGES_DDL)
    deliver(ranges.outside(rows, known).dropDuplicates(IDENTITY), version)
    ranges.merged(known.unionByName(ranges.runs(rows))).write.mode("overwrite").parquet(f"{state_root}/handled/v={version}")


def run_once_stream(stream: DataFrame, deliver: Callable[[DataFrame, str], None], state_root: str, checkpoint: str) -> None:
    """Handle a stream until its input is drained; a later run goes on from the remembered ranges."""
    state_root = qualified(stream.sparkSession, state_root)

    def process(batch: DataFrame, batch_id: int) -> None:
        handle_once(batch.sparkSession, batch, deliver, state_root, f"{batch_id:012d}")

    stream.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint).trigger(availableNow=True).start().awaitTermination()


def handled_ranges(spark: SparkSession, state_root: str) -> DataFrame:
    """``topic, partition, first_offset, last_offset, repeats``; repeats are the rows that were dropped."""
    done = versions(state_root, "handled")
    known = read_state(spark, state_root, "handled", done[-1] if done else None, ranges.RANGES_DDL)
    return known.select(*ranges.TP, "first_offset", "last_offset",
                        (F.col("rows") - (F.col("last_offset") - F.col("first_offset") + 1)).alias("repeats"))
