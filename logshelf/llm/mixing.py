"""Mixing sources to target weights by exact token budgets.

Every document gets a random key by hashing. Within a source, documents in
key order are a random order, so the mix takes whole passes over the source
plus the documents of one more pass up to a cut. The cut is found by prefix
sums in two levels: first over key ranges, then over the one range that holds
the budget's end. Only keys and sizes are shuffled, never texts.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logshelf.llm.storage import settled
from logshelf.llm.words import first_words
from logshelf.operators.joins import bounded_broadcast

RANGE_BITS = 12  # key ranges per source: 2^12


def targets(sizes: DataFrame, weights: tuple[float, ...], share: float, max_repeat: float) -> DataFrame:
    """Token target of each source from ``source, source_size``.

    Sources in code point order, NULL last, get ``weights`` in turn and share
    ``share`` times all tokens by weight. No target exceeds ``max_repeat`` times its
    source; what that cuts off is shared again by weight among the others until none
    is above. That fixed point is one water level: sources are capped in order of
    cap per weight, for as long as the level that the rest would get lies above.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(order) - 1) % len(weights)
    weighed = sizes.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn + 1)) \
        .withColumn("cap", F.col("source_size") * F.lit(float(max_repeat)))
    total = Window.partitionBy()
    by_cap = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    earlier, later = by_cap.rowsBetween(Window.unboundedPreceding, -1), by_cap.rowsBetween(0, Window.unboundedFollowing)
    level = (F.sum("source_size").over(total) * F.lit(float(share))
             - F.coalesce(F.sum("cap").over(earlier), F.lit(0.0))) / F.sum("weight").over(later)
    leveled = weighed.withColumn("level", level).withColumn("open", F.col("cap") / F.col("weight") > F.col("level"))
    water = F.min(F.when(F.col("open"), F.struct(F.col("cap") / F.col("weight"), "level"))).over(total)["level"]
    return leveled.select("source", "source_size", F.when(
        F.coalesce(F.col("cap") / F.col("weight") > water, F.lit(False)), F.col("weight") * water)
        .otherwise(F.col("cap")).alias("target"))


def draw(seed: int, *identity: Column) -> Column:
    """A document's random key."""
    return F.xxhash64(F.lit(seed), *identity)


def cuts(keyed: DataFrame, weights: tuple[float, ...], share: float, max_repeat: float) -> DataFrame:
    """Per source: its target, whole passes, and where the last pass ends.

    ``keyed`` has ``source, draw, size``. The result has ``cut`` (the key that the
    budget's end falls on), ``rest`` (tokens to take there) and ``tied`` (all tokens
    under that key, usually one document).
    """
    ranged = keyed.withColumn("range", F.shiftright("draw", 64 - RANGE_BITS))
    sums = ranged.groupBy("source", "range").agg(F.sum("size").alias("size"))
    totals = targets(sums.groupBy("source").agg(F.sum("size").alias("source_size")), weights, share, max_repeat)
    budget = totals.withColumn("tokens", F.round("target").cast("long")) \
        .withColumn("passes", F.when(F.col("source_size") > 0, F.floor(F.col("tokens") / F.col("source_size")))
                    .otherwise(0).cast("long")) \
        .withColumn("last", F.col("tokens") - F.col("passes") * F.col("source_size"))
    upto = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, 0)
    found = (sums.withColumn("end", F.sum("size").over(upto)).alias("s")
             .join(budget.alias("b"), F.expr("s.source <=> b.source"))
             .where("end - size < last AND last <= end")
             .select("b.source", "range", (F.col("last") - F.col("end") + F.col("s.size")).alias("last")))
    inside = (ranged.alias("r").join(found.alias("f"),
                                     F.expr("r.source <=> f.source AND r.range = f.range"))
              .groupBy("r.source", "last", "draw").agg(F.sum("size").alias("tied")))
    by_draw = Window.partitionBy("source").orderBy("draw").rowsBetween(Window.unboundedPreceding, 0)
    cut = (inside.withColumn("end", F.sum("tied").over(by_draw)).where("end - tied < last AND last <= end")
           .select("source", F.col("draw").alias("cut"), (F.col("last") - F.col("end") + F.col("tied")).alias("rest"),
                   "tied"))
    return budget.alias("b").join(cut.alias("c"), F.expr("b.source <=> c.source"), "left").select(
        F.struct("b.source", "source_size", "target", "passes", "cut", "rest", "tied").alias("mix"))


def take(rows: DataFrame, cut: DataFrame, source: Column, key: Column, size: Column) -> DataFrame:
    """``rows`` with a struct column ``mix`` (their source's cut) and ``taken``, the tokens the mix takes.

    The document at the cut is taken in part, so that budgets are met exactly;
    documents that tie there share the part in proportion to their sizes.
    """
    mix = F.col("mix")
    part = F.when(key < mix["cut"], size).when(key == mix["cut"], F.floor(size * mix["rest"] / mix["tied"])).otherwise(0)
    joined = rows.join(bounded_broadcast(cut), source.eqNullSafe(mix["source"]), "left")
    return joined.withColumn("taken", (mix["passes"] * size + F.coalesce(part, F.lit(0))).cast("long"))


def mixed(docs: DataFrame, size: Callable[[Column], Column], weights: tuple[float, ...], share: float, max_repeat: float,
          seed: int = 0) -> DataFrame:
    """The mix itself: documents (``doc_id, text, source, n_chars`` and others) as often as their source's budget asks.

    ``size`` counts a text's words. A document taken in part keeps its first words. Texts without words are
    never taken. Repeated rows are drawn alike; NULL sources are one source.
    """
    record = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("record")
    keyed = docs.select(record).select("record", F.col("record.source").alias("source"), draw(seed, F.col("record.doc_id")).alias("draw"),
                                       size(F.col("record.text")).alias("size"))
    narrow = settled(keyed.select("source", "draw", "size"))
    taken = take(keyed, cuts(narrow, weights, share, max_repeat), F.col("source"), F.col("draw"), F.col("size"))
    text, rest = F.col("record.text"), F.col("taken") % F.col("size")
    texts = F.concat(F.array_repeat(text, F.floor(F.col("taken") / F.col("size")).cast("int")),
                     F.when(rest > 0, F.array(first_words(text, rest))).otherwise(F.array().cast("array<string>")))
    copies = taken.where("taken > 0").select("record", F.explode(texts).alias("copy"))
    return copies.select(*[
        F.col("copy").alias(c) if c == "text" else F.length("copy").cast(docs.schema[c].dataType).alias(c) if c == "n_chars"
        else F.col("record")[c].alias(c) for c in docs.columns])
