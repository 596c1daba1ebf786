"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logshelf.llm.storage import settled


def connect(links: DataFrame) -> DataFrame:
    """Each linked node with the smallest node it can reach: ``node, component``.

    ``links`` has ``a`` and ``b`` of one comparable type. Each round ties every node's larger
    neighbours, then its smaller ones, to the smallest, so paths shrink by a factor
    and node degrees need no bound. Rounds are checkpointed. Loops and NULLs are ignored.
    """
    def smallest(edges: DataFrame) -> DataFrame:
        least = edges.groupBy("u").agg(F.min("v").alias("least"))
        return edges.join(least, "u").withColumn("least", F.least("u", "least"))

    edges = settled(links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct())
    state = None
    while True:
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == state:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
                edges.select("v", "v")).distinct()
        state = now
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        larger = smallest(both).where("v > u").select(F.col("v").alias("u"), F.col("least").alias("v")).distinct()
        tied = smallest(larger)
        edges = settled(tied.select(F.col("v").alias("u"), F.col("least").alias("v"))
                        .union(tied.select("u", F.col("least").alias("v"))).where("u <> v").distinct())
