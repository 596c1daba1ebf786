"""Choosing documents that resemble a target collection, by importance resampling.

Documents and target texts are described by hashed words and word pairs. A bucket's
gain tells how much commoner it is in the target than in the documents; a document's
weight is its mean gain. Adding Gumbel noise to the weights and taking the largest
sums draws without replacement in proportion to the weights' exponentials.

Features are hashed by CRC-32 for a whole block of texts at once. CRC-32 is linear,
so a feature's value is the XOR of what each byte contributes at its distance from
the end, read from a table, and a constant for the length.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logshelf.llm.storage import settled

BUCKETS = 10_000
REACH = 256  # distances from the end that the table covers
TEXT_BYTES, WORD_BYTES = 4 << 20, 1 << 20  # texts, and words of them, that are worked on at once


@lru_cache(maxsize=1)
def contributions() -> tuple[np.ndarray, np.ndarray]:
    """What byte b adds to the CRC-32 at distance d from the end (at ``d * 256 + b``), and the CRC-32 of n zero bytes."""
    zeros = np.array([zlib.crc32(bytes(n)) for n in range(2 * REACH + 2)], np.uint32)
    table = np.array([[zlib.crc32(bytes([b]) + bytes(d)) for b in range(256)] for d in range(REACH)], np.uint32)
    return (table ^ zeros[1:REACH + 1, None]).ravel(), zeros


def long_crc(data: np.ndarray) -> int:
    """CRC-32 of a span of any length: blocks as long as the table reaches are folded one after another."""
    table, _ = contributions()
    padded = np.concatenate([np.zeros(-len(data) % REACH, np.uint8), data]).reshape(-1, REACH)  # leading zeros add nothing
    blocks = np.bitwise_xor.reduce(table[np.arange(REACH - 1, -1, -1) * 256 + padded], axis=1)
    steps = table.reshape(REACH, 256)[:-5:-1].tolist()  # moving a value on by a whole block
    value = 0
    for block in blocks.tolist():
        value = steps[0][value & 255] ^ steps[1][value >> 8 & 255] ^ steps[2][value >> 16 & 255] ^ steps[3][value >> 24] ^ block
    return value ^ zlib.crc32(bytes(len(data)))


def word_bytes() -> np.ndarray:
    """Per byte its lower-cased form if it belongs to a word (digits, letters, all beyond ASCII), else 0."""
    kept = np.arange(256, dtype=np.uint8)
    kept[65:91] += 32
    kept[:48] = kept[58:65] = kept[91:97] = kept[123:128] = 0
    return kept


def hashed_words(text: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """CRC-32 of all words and word pairs of texts that lie side by side in ``text``, cut at ``bounds``.

    Yields the text of each word, the word's value, whether the same text goes on with another word, and the value
    of both words joined by a space.
    """
    table, zeros = contributions()
    text = word_bytes()[text]
    inside = np.concatenate([[False], text > 0, [False]])
    begins, stops = inside[1:-1] & ~inside[:-2], inside[1:-1] & ~inside[2:]
    edges = bounds[1:-1][(bounds[1:-1] > 0) & (bounds[1:-1] < len(text))]
    begins[edges] |= text[edges] > 0  # a text that ends in a word next to one that starts with a word
    stops[edges - 1] |= text[edges - 1] > 0
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
    if not len(starts):
        return
    home = np.searchsorted(bounds, starts, "right") - 1
    letters, lengths = text[text > 0], ends - starts
    upto = np.concatenate([[0], np.cumsum(lengths)])
    first = 0
    while first < len(starts):
        last = max(first + 1, int(np.searchsorted(upto, upto[first] + WORD_BYTES, "right")) - 1)
        ahead = min(last + 1, len(starts))  # one word more, for the last pair
        size, at = lengths[first:ahead], upto[first:ahead] - upto[first]
        data = letters[upto[first]:upto[ahead]]
        distance = (np.repeat(at + size, size) - np.arange(1, len(data) + 1)).astype(np.int32)
        follower = np.append(size[1:], 0)
        near = lambda away: np.minimum(away, REACH - 1) * 256
        own = np.bitwise_xor.reduceat(table[near(distance) + data], at)
        moved = np.bitwise_xor.reduceat(table[near(distance + np.repeat(follower + 1, size).astype(np.int32)) + data], at)
        pair_size = size + 1 + follower
        single = own ^ zeros[np.minimum(size, len(zeros) - 1)]
        double = moved ^ table[near(follower) + 32] ^ np.append(own[1:], 0).astype(np.uint32) ^ zeros[np.minimum(pair_size, len(zeros) - 1)]
        texts = home[first:ahead]
        linked = np.append(texts[1:] == texts[:-1], False)
        for k in np.flatnonzero(size > REACH):
            single[k] = long_crc(data[at[k]:at[k] + size[k]])
        for k in np.flatnonzero(linked & (pair_size > REACH)):
            middle = at[k] + size[k]
            double[k] = long_crc(np.concatenate([data[at[k]:middle], np.array([32], np.uint8), data[middle:middle + follower[k]]]))
        count = last - first
        yield texts[:count], single[:count], linked[:count], double[:count]
        first = last


def _texts(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Stretches of a text column: the first row, the UTF-8 bytes side by side, and where each text starts and ends."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + TEXT_BYTES, "right")) - 1)
        yield first, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        first = last


def bucket_counts(texts: DataFrame, column: str = "text") -> np.ndarray:
    """How many features of all texts fall into each bucket; at most one row per bucket reaches the driver."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for _, data, bounds in _texts(batch.column(0)):
                for _, single, linked, double in hashed_words(data, bounds):
                    total += np.bincount(single % BUCKETS, minlength=BUCKETS) + np.bincount(double[linked] % BUCKETS, minlength=BUCKETS)
        yield pa.RecordBatch.from_arrays([pa.array(np.flatnonzero(total)), pa.array(total[total > 0])], ["bucket", "features"])

    counts = texts.select(column).mapInArrow(count, "bucket bigint, features bigint").groupBy("bucket").agg(F.sum("features").alias("features"))
    out = np.zeros(BUCKETS, np.int64)
    for row in counts.collect():
        out[row["bucket"]] = row["features"]
    return out


def gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Per bucket 1000 times the log of how much commoner it is in the target than in the source, rounded down."""
    all_source, all_target = int(source.sum()) + BUCKETS, int(target.sum()) + BUCKETS
    return np.array([math.floor(1000 * math.log((t + 1) * all_source / ((s + 1) * all_target)))
                     for s, t in zip(source.tolist(), target.tolist())], np.int64)


def weighed(docs: DataFrame, gain: np.ndarray) -> DataFrame:
    """``doc_id``, number of features and weight (mean gain, rounded down; 0 without features) of each document."""

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            features, total = np.zeros(len(batch), np.int64), np.zeros(len(batch), np.int64)
            for first, data, bounds in _texts(batch.column(1)):
                for home, single, linked, double in hashed_words(data, bounds):
                    rows, starts = np.unique(first + home, return_index=True)  # words come in the order of their texts
                    features[rows] += np.add.reduceat(1 + linked.astype(np.int64), starts)
                    total[rows] += np.add.reduceat(gain[single % BUCKETS] + np.where(linked, gain[double % BUCKETS], 0), starts)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(features), pa.array(total // np.maximum(features, 1))],
                                             ["doc_id", "n_features", "weight"])

    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").mapInArrow(weigh, "doc_id bigint, n_features bigint, weight bigint")


def gumbel(seed: int, doc_id: Column) -> Column:
    """1000 times Gumbel noise drawn from a hash of seed and id, rounded down."""
    drawn = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), doc_id.cast("string")), 256), 1, 8), 16, 10).cast("double")
    return F.floor(-1000 * F.log(-F.log((drawn + 0.5) / 4294967296.0)))


def resample(docs: DataFrame, target: DataFrame, percent: int = 25, min_words: int = 20, seed: int = 7) -> DataFrame:
    """Draw ``percent`` of the documents with at least ``min_words`` words, preferring those that resemble ``target``.

    Both tables have ``text``, ``docs`` also an integer ``doc_id``; other columns are left out. Returns every document
    with its number of features, weight, score (weight plus noise) and, if it is drawn, its rank by falling score, ties to
    the smaller id. A NULL text counts as empty and has weight 0; a NULL id gets no score and isn't drawn. A repeated row
    is a document of its own. Scores are ranked from counts per score, which span a fixed range however many documents there are.
    """
    gain = gains(bucket_counts(docs), bucket_counts(target))
    scored = settled(weighed(docs, gain).withColumn("score", F.col("weight") + gumbel(seed, F.col("doc_id"))))
    eligible = scored.where((F.col("n_features") >= 2 * min_words - 1) & F.col("score").isNotNull())
    levels = eligible.groupBy("score").count().select(
        "score", "count", (F.sum("count").over(Window.orderBy(F.desc("score"))) - F.col("count")).alias("above"))
    levels = settled(levels)
    size = levels.agg(F.sum("count")).first()[0] or 0
    drawn = percent * size // 100
    reached = levels.where(F.col("above") < drawn)
    lowest = reached.agg(F.min("score")).first()[0]
    may = (F.col("n_features") >= 2 * min_words - 1) & (F.col("score") >= F.lit(lowest).cast("bigint"))
    may = F.coalesce(may, F.lit(False))
    place = F.col("above") + F.row_number().over(Window.partitionBy("score").orderBy("doc_id"))
    ranked = scored.where(may).join(F.broadcast(reached.select("score", "above")), "score").withColumn("rank", place).withColumn(
        "rank", F.when(F.col("rank") <= drawn, F.col("rank")))
    columns = ["doc_id", "n_features", "weight", "score", "rank"]
    return ranked.select(*columns).unionByName(scored.where(~may).withColumn("rank", F.lit(None).cast("bigint")).select(*columns))
