"""Shuffling a table into training shards that need no further shuffling.

Two passes, so that no task ever holds more than one bucket:

1. Seeded hashes scatter rows uniformly. The key picks the shard by the highest
   of one random draw per shard, so adding a shard moves rows into the new one
   only. A hash of the whole row picks one of the shard's buckets.
2. Each bucket, small enough for one task, is permuted in memory
   (Fisher-Yates) and written as one file of its shard.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from logshelf.operators.joins import bounded_broadcast


def shard_of(key: Column, shards: int, seed: int = 0) -> Column:
    """The shard a key belongs to among ``shards``: the one with the highest seeded draw.

    NULL keys share one shard. With one more shard, a key either stays or moves to the new one.
    """
    draws = [F.struct(F.xxhash64(F.lit(seed), F.lit(i), key).alias("draw"), F.lit(i).alias("shard"))
             for i in range(shards)]
    return (F.greatest(*draws) if shards > 1 else draws[0])["shard"]


def write_shards(rows: DataFrame, path: str, key: str, shards: int, seed: int = 0, weight: Column | None = None,
                 bucket_bytes: int = 64 << 20) -> None:
    """Write ``rows`` to ``path`` as shuffled shards (Parquet, one folder per shard).

    ``weight`` is a row's size in bytes; ``bucket_bytes`` is what a task holds
    at once, so raise it with executor memory. Files hold ``bucket, position,
    record``, where ``record`` has all columns of ``rows`` under their own
    names, so no column can clash. An empty table gives no shards. Repeated
    rows are kept; NULLs are ordinary values.
    """
    size = F.lit(64) if weight is None else weight + 64
    total = rows.agg(F.sum(size)).first()[0] or 0
    buckets = max(1, math.ceil(total / shards / bucket_bytes))
    record = F.struct(*[F.col(f"`{c}`") for c in rows.columns])
    scattered = (rows.select(record.alias("record"))
                 .withColumn("shard", shard_of(F.col("record")[key], shards, seed))
                 .withColumn("draw", F.xxhash64(F.lit(seed), F.lit(-1), "record"))
                 .withColumn("bucket", F.pmod("draw", F.lit(buckets)).cast("int")))
    placed = (scattered.repartition(shards * buckets, "shard", "bucket")
              .sortWithinPartitions("shard", "bucket", "draw"))
    shuffled = (placed.groupBy("shard", "bucket").agg(F.collect_list("record").alias("records"))
                .select("shard", "bucket", F.posexplode(F.shuffle("records", seed)).alias("position", "record")))
    shuffled.write.partitionBy("shard").parquet(path)


def read_shards(spark: SparkSession, path: str, record: StructType) -> DataFrame:
    """Rows of written shards as ``shard, slot, record``; slots count from 0 without gaps in each shard.

    ``record`` is the schema of the rows that were written.
    """
    layout = StructType().add("bucket", "integer").add("position", "integer").add("record", record).add("shard", "integer")
    stored = spark.read.schema(layout).parquet(path)
    sizes = stored.groupBy("shard", "bucket").agg(F.count(F.lit(1)).alias("size"))
    before = Window.partitionBy("shard").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("shard", "bucket", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("start"))
    return stored.join(bounded_broadcast(starts), ["shard", "bucket"]).select(
        "shard", (F.col("start") + F.col("position")).alias("slot"), "record")
