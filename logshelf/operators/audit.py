"""Archive audits: batch counts, repeated offsets, gaps, reconciliation, as-of lookups.

Audits return a table of findings instead of stopping at the first. Ordered
comparisons (gaps, the file holding an offset) would naively need one task
per topic partition; here they are split into offset-range chunks, each
handled by an ordinary window, and only one summary row per chunk crosses
chunk boundaries. Offsets are unique within a topic partition after
de-duplication, so a chunk never holds more than ``chunk`` rows, however hot
the partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_CHUNK = 1 << 20


def _chunk(col: str, chunk: int):
    return F.floor(F.col(col) / F.lit(chunk)).cast("bigint")


def offset_gaps(offsets: DataFrame, keys: Sequence[str], col: str = "offset", chunk: int = DEFAULT_CHUNK) -> DataFrame:
    """Steps larger than 1 between sorted distinct values per key.

    Returns ``keys, <col>, n``: the first value after each gap and how many are
    missing before it.
    """
    keys = list(keys)
    distinct = offsets.select(*keys, col).distinct().withColumn("_chunk", _chunk(col, chunk))
    local = Window.partitionBy(*keys, "_chunk").orderBy(col)
    inner = distinct.withColumn("_prev", F.lag(col).over(local))
    summary = distinct.groupBy(*keys, "_chunk").agg(F.min(col).alias("_first"), F.max(col).alias("_last"))
    across = Window.partitionBy(*keys).orderBy("_chunk")
    seams = (summary.withColumn("_prev", F.lag("_last").over(across))
             .select(*keys, F.col("_first").alias(col), "_prev"))
    steps = inner.where(F.col("_prev").isNotNull()).select(*keys, col, "_prev").unionByName(
        seams.where(F.col("_prev").isNotNull()))
    return (steps.where(F.col(col) - F.col("_prev") > 1)
            .select(*keys, col, (F.col(col) - F.col("_prev") - 1).alias("n")))


def repeated_values(rows: DataFrame, keys: Sequence[str], col: str = "offset", weight: str | None = None) -> DataFrame:
    """Values stored more than once per key: ``keys, <col>, n`` (times stored).

    With ``weight``, each row stands for that many stored rows.
    """
    n = F.sum(weight).cast("bigint") if weight else F.count(F.lit(1))
    return rows.groupBy(*keys, col).agg(n.alias("n")).where(F.col("n") > 1)


def batch_count_mismatches(records: DataFrame, keys: Sequence[str], base: str = "base_offset",
                           chunk: int = DEFAULT_CHUNK, weight: str | None = None) -> DataFrame:
    """Batches whose row count differs from the next base minus their own.

    ``records`` holds one row per stored record with its file's base offset
    (or, with ``weight``, a row standing for that many records). The largest
    base of each key is not checked. Returns ``keys, <base>, n``.
    The next base is found within base-offset chunks, and across chunks from
    one summary row per chunk, so no task holds all of a partition's batches.
    """
    keys = list(keys)
    n = F.sum(weight).cast("bigint") if weight else F.count(F.lit(1))
    counts = (records.groupBy(*keys, base).agg(n.alias("n"))
              .withColumn("_chunk", _chunk(base, chunk)))
    local = Window.partitionBy(*keys, "_chunk").orderBy(base)
    with_next = counts.withColumn("_next", F.lead(base).over(local))
    firsts = counts.groupBy(*keys, "_chunk").agg(F.min(base).alias("_first"))
    following = Window.partitionBy(*keys).orderBy("_chunk")
    seams = firsts.withColumn("_seam", F.lead("_first").over(following)).select(*keys, "_chunk", "_seam")
    resolved = with_next.join(seams, [*keys, "_chunk"], "left").withColumn(
        "_next", F.coalesce(F.col("_next"), F.col("_seam")))
    return (resolved.where(F.col("_next").isNotNull() & (F.col("n") != F.col("_next") - F.col(base)))
            .select(*keys, base, "n"))


def asof_floor(left: DataFrame, right: DataFrame, keys: Sequence[str], left_col: str, right_col: str,
               out: str, chunk: int = DEFAULT_CHUNK) -> DataFrame:
    """For each left row, the greatest right value not above its value, per key.

    An as-of join without pairs: left and right values are merged into one
    ordered stream per key and offset chunk, the latest right value is carried
    forward with a window, and a chunk with none takes the largest right value
    of earlier chunks from a per-chunk summary. Left rows must be distinct on
    ``keys + left_col``. Adds ``out`` (NULL when there is none).
    """
    keys = list(keys)
    lv = left.select(*keys, F.col(left_col).alias("_v"), F.lit(1).alias("_is_left"))
    rv = right.select(*keys, F.col(right_col).alias("_v"), F.lit(0).alias("_is_left")).distinct()
    merged = lv.unionByName(rv).withColumn("_chunk", _chunk("_v", chunk))
    inside = Window.partitionBy(*keys, "_chunk").orderBy("_v", "_is_left").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    carried = merged.withColumn("_in_chunk", F.max(F.when(F.col("_is_left") == 0, F.col("_v"))).over(inside))
    # Largest right value of earlier chunks: left chunk markers sort before the
    # right summary of the same chunk, so a running max sees only earlier ones.
    left_chunks = (lv.select(*keys, _chunk("_v", chunk).alias("_chunk")).distinct()
                   .withColumns({"_m": F.lit(None).cast(rv.schema["_v"].dataType), "_k": F.lit(0)}))
    right_chunks = (rv.groupBy(*keys, _chunk("_v", chunk).alias("_chunk")).agg(F.max("_v").alias("_m"))
                    .withColumn("_k", F.lit(1)))
    running = Window.partitionBy(*keys).orderBy("_chunk", "_k").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    carry = (left_chunks.unionByName(right_chunks).withColumn("_carry", F.max("_m").over(running))
             .where(F.col("_k") == 0).select(*keys, "_chunk", "_carry"))
    found = (carried.where(F.col("_is_left") == 1).join(carry, keys + ["_chunk"], "left")
             .select(*keys, F.col("_v").alias(left_col), F.coalesce("_in_chunk", "_carry").alias(out)))
    return left.join(found, keys + [left_col], "left")


def carried_forward(rows: DataFrame, keys: Sequence[str], order: str, value: Column, out: str, chunk: int = DEFAULT_CHUNK) -> DataFrame:
    """``rows`` with the latest value up to each row, per key in the order of a whole number, however far back.

    Adds ``out``, a struct of the ``order`` and ``value`` of the row that held it; NULL before the first. The order is
    cut into chunks; only one summary row per chunk crosses to later ones.
    """
    keys = list(keys)
    held = F.when(value.isNotNull(), F.struct(F.col(order).alias("at"), value.alias("value")))
    marked = rows.withColumn("_held", held).withColumn("_chunk", _chunk(order, chunk))
    inside = Window.partitionBy(*keys, "_chunk").orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    earlier = Window.partitionBy(*keys).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    summary = marked.groupBy(*keys, "_chunk").agg(F.max("_held").alias("_last")).withColumn("_before", F.max("_last").over(earlier)).drop("_last")
    return (marked.withColumn("_here", F.max("_held").over(inside)).join(summary, [*keys, "_chunk"])
            .withColumn(out, F.coalesce("_here", "_before")).drop("_held", "_chunk", "_here", "_before"))
