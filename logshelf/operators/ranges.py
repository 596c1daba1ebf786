"""Sets of offsets kept as ranges of consecutive offsets.

What a set takes in store grows with its gaps, not with the messages in it. Ranges
are rows ``topic, partition, first_offset, last_offset, rows``; ``rows`` counts the
rows seen in the range, repeated ones included.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logshelf.operators.joins import bounded_broadcast

TP = ["topic", "partition"]
RANGES_DDL = "topic string, partition int, first_offset bigint, last_offset bigint, rows bigint"
CHUNK = 1 << 20  # offsets that one task puts in order
SPAN = 1 << 12  # offsets that share a lookup key


def runs(rows: DataFrame, chunk: int = CHUNK) -> DataFrame:
    """Ranges of the offsets that ``rows`` (``topic, partition, offset``) holds, cut at multiples of ``chunk``."""
    once = rows.groupBy(*TP, "offset").agg(F.count(F.lit(1)).alias("n")).withColumn("_chunk", F.floor(F.col("offset") / chunk))
    # Offset less row number is the same for all offsets of a run.
    place = F.row_number().over(Window.partitionBy(*TP, "_chunk").orderBy("offset"))
    return (once.withColumn("_run", F.col("offset") - place).groupBy(*TP, "_chunk", "_run")
            .agg(F.min("offset").alias("first_offset"), F.max("offset").alias("last_offset"), F.sum("n").alias("rows"))
            .drop("_chunk", "_run"))


def merged(ranges: DataFrame) -> DataFrame:
    """Ranges that overlap or touch made one; their ``rows`` add up."""
    order = Window.partitionBy(*TP).orderBy("first_offset", "last_offset")
    reached = F.max("last_offset").over(order.rowsBetween(Window.unboundedPreceding, -1))
    opens = (reached.isNull() | (F.col("first_offset") > reached + 1)).cast("int")
    numbered = ranges.withColumn("_opens", opens).withColumn("_range", F.sum("_opens").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy(*TP, "_range").agg(
        F.min("first_offset").alias("first_offset"), F.max("last_offset").alias("last_offset"), F.sum("rows").alias("rows")).drop("_range")


def _lookup(rows: DataFrame, ranges: DataFrame) -> DataFrame:
    """The parts of ``ranges`` between the smallest and largest offset of ``rows``, keyed by stretches of ``SPAN`` offsets."""
    extent = bounded_broadcast(rows.groupBy(*TP).agg(F.min("offset").alias("_low"), F.max("offset").alias("_high")))
    near = ranges.join(extent, TP).where((F.col("last_offset") >= F.col("_low")) & (F.col("first_offset") <= F.col("_high")))
    first, last = F.greatest("first_offset", "_low"), F.least("last_offset", "_high")
    keys = F.explode(F.sequence(F.floor(first / SPAN), F.floor(last / SPAN)))
    return bounded_broadcast(near.select(F.col("topic").alias("_t"), F.col("partition").alias("_p"), keys.alias("_k"), "first_offset", "last_offset"))


def outside(rows: DataFrame, ranges: DataFrame, inside: bool = False) -> DataFrame:
    """The rows whose offset lies in none of the ranges, or with ``inside`` in one. Ranges must not overlap."""
    found = _lookup(rows, ranges)
    within = ((F.col("topic") == F.col("_t")) & (F.col("partition") == F.col("_p")) & (F.floor(F.col("offset") / SPAN) == F.col("_k"))
              & F.col("offset").between(F.col("first_offset"), F.col("last_offset")))
    return rows.join(found, within, "left_semi" if inside else "left_anti")


def holes(ranges: DataFrame, bounds: DataFrame) -> DataFrame:
    """What ``ranges`` (merged) leave free between ``low`` (included) and ``high`` (excluded) of each topic partition in ``bounds``."""
    edge = lambda at: bounds.select(*TP, at.alias("first_offset"), at.alias("last_offset"))
    fenced = ranges.select(*TP, "first_offset", "last_offset").unionByName(edge(F.col("low") - 1)).unionByName(edge(F.col("high")))
    order = Window.partitionBy(*TP).orderBy("first_offset", "last_offset")
    reached = F.max("last_offset").over(order.rowsBetween(Window.unboundedPreceding, -1))
    free = fenced.select(*TP, (reached + 1).alias("first_offset"), (F.col("first_offset") - 1).alias("last_offset")).join(bounded_broadcast(bounds), TP)
    cut = free.select(*TP, F.greatest("first_offset", "low").alias("first_offset"), F.least("last_offset", F.col("high") - 1).alias("last_offset"))
    return cut.where(F.col("first_offset") <= F.col("last_offset"))


def counted(holes_: DataFrame, rows: DataFrame, name: str) -> DataFrame:
    """``holes_`` with the number of distinct offsets of ``rows`` in each, as column ``name``."""
    spread = holes_.withColumn("_k", F.explode(F.sequence(F.floor(F.col("first_offset") / SPAN), F.floor(F.col("last_offset") / SPAN))))
    offsets = rows.select(*TP, "offset").distinct().withColumn("_k", F.floor(F.col("offset") / SPAN))
    inside = offsets.join(spread.select(*TP, "_k", "first_offset", "last_offset"), [*TP, "_k"]).where(
        F.col("offset").between(F.col("first_offset"), F.col("last_offset")))
    counts = inside.groupBy(*TP, "first_offset").agg(F.count(F.lit(1)).alias(name))
    return holes_.join(counts, [*TP, "first_offset"], "left").withColumn(name, F.coalesce(name, F.lit(0)).cast("bigint"))
