"""Near-duplicate documents by b-bit MinHash.

A document is its set of distinct five-word shingles. Documents with equal sets
are one class, and only one of each class goes on. The least values of hash
functions over a set are cut into bands; sets that agree on a band are candidates.
Candidates get more hash functions, of which only four bits of each least value are
kept: packed side by side they estimate the similarity of two sets by counting bits,
corrected for chance agreement. Links are confirmed on the full sets.

Groups of copies are connected, never expanded into all pairs: each bucket of
candidates first yields only the likeliest links that hold it together. Only sets
that these leave apart are then compared in full.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logshelf.context import new_work_root
from logshelf.llm.links import connect
from logshelf.operators.joins import bounded_broadcast

SHINGLE_WORDS = 5
BANDS, BAND_ROWS = 32, 5  # sets of similarity 0.75 share a band in all but 2 of 10,000 cases
HASHES = 512  # for comparing candidates; the bands use the first of them
BITS = 4
BUCKET_BLOCK = 4096
PAIRS_AT_ONCE = 1 << 17
PAIRS_HELD = 1 << 21  # alike pairs that a task gathers before it thins them out
FORESTS = 3

# Odd constants of the hash functions.
_RNG = np.random.default_rng(7)
_FACTORS = _RNG.integers(0, 1 << 63, HASHES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_TERMS = _RNG.integers(0, 1 << 63, HASHES, dtype=np.uint64)
_BYTE_BASE, _WORD_BASE = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD1342543DE82EF95)

BLANK = np.isin(np.arange(256), list(b" \t\n\x0b\x0c\r"))
FOLD = np.arange(256, dtype=np.uint64)
FOLD[65:91] += 32  # A-Z


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every bit depends on all others."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingles(text: str | None) -> np.ndarray:
    """Sorted distinct 64-bit hashes of a text's shingles, A-Z taken as a-z; empty without words.

    A text of fewer than five words has one shingle, its whole sequence.
    """
    data = np.frombuffer((text or "").encode(), np.uint8)
    if not len(data):
        return np.empty(0, np.uint64)
    blank = BLANK[data]
    starts = np.flatnonzero(~blank & np.concatenate(([True], blank[:-1])))
    if not len(starts):
        return np.empty(0, np.uint64)
    # A word's hash is a polynomial in its bytes: sums over powers counted from the text's start, scaled back per word.
    filled = np.where(blank, np.uint64(0), FOLD[data] + np.uint64(1))
    place = np.arange(len(data)) - np.repeat(starts, np.diff([*starts, len(data)])) if starts[0] == 0 else (
        np.arange(len(data)) - np.concatenate((np.zeros(starts[0], int), np.repeat(starts, np.diff([*starts, len(data)])))))
    powers = np.cumprod(np.full(int(place.max()) + 1, _BYTE_BASE))
    words = mix(np.add.reduceat(filled * powers[place], starts))
    size = min(SHINGLE_WORDS, len(words))
    total = np.full(len(words) - size + 1, np.uint64(size))
    for i in range(size):
        total = total * _WORD_BASE + words[i:len(words) - size + 1 + i]
    return np.unique(mix(total))


def minima(sets: np.ndarray, starts: np.ndarray, hashes: int) -> np.ndarray:
    """Least value of each hash function over each set; ``sets`` holds all sets one after another."""
    out = np.empty((len(starts), hashes), np.uint64)
    for k in range(hashes):
        out[:, k] = np.minimum.reduceat(sets * _FACTORS[k] + _TERMS[k], starts)
    return out


def packed(least: np.ndarray) -> np.ndarray:
    """The low bits of mixed minima, 16 to a 64-bit word."""
    low = (mix(least) & np.uint64((1 << BITS) - 1)).reshape(len(least), -1, 64 // BITS)
    return np.bitwise_or.reduce(low << (np.arange(64 // BITS, dtype=np.uint64) * np.uint64(BITS)), axis=2)


def estimate(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Similarity of packed signatures along the last axis, corrected for equal bits by chance."""
    differ = a ^ b
    differ |= differ >> np.uint64(2)
    differ |= differ >> np.uint64(1)
    unequal = np.bitwise_count(differ & np.uint64(0x1111111111111111)).sum(axis=-1, dtype=np.int32)
    return (1 - unequal / HASHES - 2.0 ** -BITS) / (1 - 2.0 ** -BITS)


def sketch(docs: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, set_id, bands`` of every document; the last two are NULL without shingles."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 500):
                part = batch.slice(start, 500)
                sets = [shingles(t.as_py()) for t in part.column(1)]
                sizes = np.array([len(s) for s in sets])
                full = np.flatnonzero(sizes)
                ids, bands = [None] * len(sets), [None] * len(sets)
                if len(full):
                    joined = np.concatenate([sets[i] for i in full])
                    starts = np.cumsum(sizes[full]) - sizes[full]
                    band = minima(joined, starts, BANDS * BAND_ROWS).reshape(len(full), BANDS, BAND_ROWS)
                    keys = np.zeros((len(full), BANDS), np.uint64) + np.arange(1, BANDS + 1, dtype=np.uint64)
                    for r in range(BAND_ROWS):
                        keys = mix(keys * _WORD_BASE + band[:, :, r])
                    sums = np.stack([np.add.reduceat(joined, starts), np.add.reduceat(mix(joined ^ _BYTE_BASE), starts)], axis=1)
                    for row, i in enumerate(full):
                        ids[i], bands[i] = sums[row].tobytes(), keys[row].view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(sizes, pa.int64()), pa.array(ids, pa.binary()),
                     pa.array(bands, pa.list_(pa.int64()))],
                    ["doc_id", "n_shingles", "set_id", "bands"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        run, "doc_id bigint, n_shingles bigint, set_id binary, bands array<bigint>")


def shared_bands(bands: DataFrame) -> DataFrame:
    """Rows of ``band, doc_id`` whose band others share, with their ``place`` in the band's bucket."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, place, held = None, 0, None  # the open bucket: its band, its size so far, its first row if alone
        for batch in batches:
            if not len(batch):
                continue
            band, doc = (batch.column(i).to_numpy() for i in range(2))
            starts = np.flatnonzero(np.concatenate(([True], band[1:] != band[:-1])))
            places = np.arange(len(band)) - np.repeat(starts, np.diff([*starts, len(band)]))
            if band[0] == last:
                places[:starts[1] if len(starts) > 1 else len(band)] += place
            else:
                held = None
            alone = (places == 0) & np.concatenate((band[1:] != band[:-1], [True]))
            keep = ~alone
            if held is not None:
                band, doc, places, keep = (np.concatenate(pair) for pair in (
                    ([held[0]], band), ([held[1]], doc), ([0], places), ([True], keep)))
            held = (band[-1], doc[-1]) if not keep[-1] else None
            last, place = band[-1], int(places[-1]) + 1
            yield pa.RecordBatch.from_arrays([pa.array(band[keep]), pa.array(doc[keep]), pa.array(places[keep])],
                                             ["band", "doc_id", "place"])

    return bands.repartition("band").sortWithinPartitions("band", "doc_id").mapInArrow(
        run, "band bigint, doc_id bigint, place bigint")


def spanning_links(a: np.ndarray, b: np.ndarray, likeness: np.ndarray, nodes: int) -> np.ndarray:
    """Positions of the links that connect all that is connected, likeliest first (a maximum spanning forest)."""
    parent, root, picked = list(range(nodes)), np.arange(nodes), []

    def find(x: int) -> int:
        while parent[x] != x:
            parent[x] = x = parent[parent[x]]
        return x

    order, at, step = np.argsort(-likeness, kind="stable"), 0, 2 * nodes
    while at < len(order):
        chunk = order[at:at + step]
        for k in chunk[root[a[chunk]] != root[b[chunk]]].tolist():
            x, y = find(int(a[k])), find(int(b[k]))
            if x != y:
                parent[max(x, y)] = min(x, y)
                picked.append(k)
        root = np.array([find(x) for x in range(nodes)])
        at, step = at + step, step * 2
    return np.array(picked, np.int64)


def candidate_links(members: DataFrame, least: float, spanning: bool) -> DataFrame:
    """Pairs ``a, b`` of one bucket with an estimated similarity of ``least`` or more.

    ``members`` has the bucket as ``band, cell``, and ``doc_id, component, signature, bands``. Pairs of one component are
    left out. With ``spanning``, a task returns only links that hold its candidates together, ``FORESTS`` times over;
    else each pair comes from the first band it shares.
    """

    def pairs_of(keys: np.ndarray):
        """Pairs of positions within runs of equal keys, in bounded portions."""
        starts = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))
        ends = np.append(starts[1:], len(keys))
        end = np.repeat(ends, ends - starts)
        small = np.repeat(ends - starts <= 64, ends - starts)
        at = np.flatnonzero(small)
        for shift in range(1, 64):
            at = at[at + shift < end[at]]
            if not len(at):
                break
            i, j = at, at + shift
            for k in range(0, len(i), PAIRS_AT_ONCE):
                yield i[k:k + PAIRS_AT_ONCE], j[k:k + PAIRS_AT_ONCE]
        for first, last in zip(starts, ends):
            if last - first > 64:
                rows = max(1, PAIRS_AT_ONCE // (last - first))
                for row in range(first, last, rows):
                    i, j = np.meshgrid(np.arange(row, min(row + rows, last)), np.arange(row, last), indexing="ij")
                    yield i[i < j], j[i < j]

    def thinned(found: list[tuple], nodes: int) -> tuple[np.ndarray, ...]:
        """The links that hold together, ``FORESTS`` times over, what all links found so far connect."""
        a, b, like = (np.concatenate(column) for column in zip(*found)) if found else (np.empty(0, int),) * 3
        left, chosen = np.arange(len(a)), np.empty(0, np.int64)
        for _ in range(FORESTS):
            picked = spanning_links(a[left], b[left], like[left], nodes)
            chosen, left = np.append(chosen, left[picked]), np.delete(left, picked)
        return a[chosen], b[chosen], like[chosen]

    def links_of(table: pa.Table) -> pa.RecordBatch:
        band, cell, doc, component = (table.column(i).to_numpy() for i in range(4))
        signature = np.frombuffer(b"".join(table.column(4).to_pylist()), np.uint64).reshape(len(doc), -1)
        if not spanning:
            bands = table.column(5).combine_chunks().flatten().to_numpy().reshape(len(doc), -1)
        keys = np.cumsum(np.concatenate(([True], (band[1:] != band[:-1]) | (cell[1:] != cell[:-1]))))
        nodes, node = np.unique(doc, return_inverse=True)
        found, held = [], 0
        for i, j in pairs_of(keys):
            apart = component[i] != component[j]
            i, j = i[apart], j[apart]
            if not spanning:
                equal = bands[i] == bands[j]
                own = (bands[i, equal.argmax(axis=1)] == band[i]) | ~equal.any(axis=1)  # the latter for ids with several texts
                i, j = i[own], j[own]
            like = estimate(signature[i], signature[j])
            good = like >= least
            found.append((node[i[good]], node[j[good]], like[good]))
            held += len(found[-1][0])
            if spanning and held > PAIRS_HELD:
                found, held = [thinned(found, len(nodes))], 0
        if spanning:
            a, b, _ = thinned(found, len(nodes))
        else:
            a, b, _ = (np.concatenate(column) for column in zip(*found)) if found else (np.empty(0, int),) * 3
            chosen = np.unique(np.minimum(a, b) * len(nodes) + np.maximum(a, b), return_index=True)[1]
            a, b = a[chosen], b[chosen]
        a, b = nodes[a], nodes[b]
        return pa.RecordBatch.from_arrays([pa.array(np.minimum(a, b), pa.int64()), pa.array(np.maximum(a, b), pa.int64())], ["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, count = [], 0
        for batch in batches:
            held.append(batch)
            count += len(batch)
            if count >= 200_000:  # whole buckets only; the last one may go on
                table = pa.Table.from_batches(held).combine_chunks()
                band, cell = table.column(0).to_numpy(), table.column(1).to_numpy()
                cut = int(np.flatnonzero((band != band[-1]) | (cell != cell[-1]))[-1:].sum() + 1) if band[0] != band[-1] or cell[0] != cell[-1] else 0
                if cut:
                    yield links_of(table.slice(0, cut))
                held, count = table.slice(cut).to_batches(), len(table) - cut
        if count:
            yield links_of(pa.Table.from_batches(held).combine_chunks())

    columns = ["band", "cell", "doc_id", "component", "signature"] + ([] if spanning else ["bands"])
    return (members.select(*columns).repartition("band", "cell")
            .sortWithinPartitions("band", "cell").mapInArrow(run, "a bigint, b bigint").distinct())


def full_sets(docs: DataFrame) -> DataFrame:
    """``doc_id``, its ``signature``, and its whole set of ``shingles`` as sorted numbers; for texts with words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 500):
                part = batch.slice(start, 500)
                found = [(doc, s) for doc, s in zip(part.column(0), (shingles(t.as_py()) for t in part.column(1))) if len(s)]
                if found:
                    docs, sets = zip(*found)
                    signatures = packed(minima(np.concatenate(sets), np.cumsum([0, *map(len, sets[:-1])]), HASHES))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(docs, pa.int64()), pa.array([row.tobytes() for row in signatures], pa.binary()),
                         pa.array([s.view(np.int64) for s in sets], pa.list_(pa.int64()))],
                        ["doc_id", "signature", "shingles"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        run, "doc_id bigint, signature binary, shingles array<bigint>")


def confirmed(links: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The links whose full sets have at least ``percent`` percent of their union in common."""
    side = lambda name: sets.select(F.col("doc_id").alias(name), F.col("shingles").alias(f"{name}_set"))
    common = F.size(F.array_intersect("a_set", "b_set"))
    return links.join(side("a"), "a").join(side("b"), "b").where(
        100 * common >= percent * (F.size("a_set") + F.size("b_set") - common)).select("a", "b")


def near_duplicates(docs: DataFrame, percent: int = 75) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for every row of ``docs`` (``doc_id, text``; others are left out).

    Documents are linked if their shingle sets have at least ``percent`` percent of their union in common.
    ``component_id`` is the smallest id reachable over links, and that document is kept. A text without words is
    linked with nothing. Rows that repeat an id are one document, with the links of all its texts; a row without
    an id is linked with nothing and kept, with a NULL component.
    """
    spark, root = docs.sparkSession, new_work_root(docs.sparkSession, "neardup")
    stored = lambda df, name: (df.write.parquet(f"{root}/{name}"), spark.read.parquet(f"{root}/{name}"))[1]
    sketches = stored(sketch(docs), "sketches")
    full = sketches.where("n_shingles > 0 AND doc_id IS NOT NULL")
    classes = full.groupBy("set_id").agg(F.min("doc_id").alias("leader"), F.max("doc_id").alias("last"))
    leaders = full.join(classes.select(F.col("leader").alias("doc_id"), "set_id"), ["doc_id", "set_id"], "left_semi")
    members = shared_bands(leaders.select(F.explode("bands").alias("band"), "doc_id").distinct())
    shared = stored(members, "shared")
    ids = bounded_broadcast(shared.select("doc_id").distinct())
    sets = stored(full_sets(docs.join(ids, "doc_id", "left_semi")), "sets")

    signatures = sets.select("doc_id", "signature")

    # Estimates err by about 0.02; all but 1 of 1,000 links lie above this.
    least = percent / 100 - 0.065
    blocked = shared.withColumn("cell", F.floor(F.col("place") / BUCKET_BLOCK)).join(signatures, "doc_id")
    likely = candidate_links(blocked.withColumn("component", F.col("doc_id")), least, spanning=True)
    same = full.join(classes.where("leader < last").select("set_id", "leader"), "set_id").select(
        F.col("leader").alias("a"), F.col("doc_id").alias("b"))
    sure = stored(confirmed(likely, sets, percent), "sure")
    found = connect(sure)

    # What is still apart within a bucket is compared in full, block by block.
    placed = blocked.join(found.withColumnRenamed("node", "doc_id"), "doc_id", "left").withColumn(
        "component", F.coalesce("component", "doc_id"))
    split = placed.groupBy("band").agg(F.min("component").alias("low"), F.max("component").alias("high"),
                                       F.max("cell").alias("cells")).where("low < high").select("band", "cells")
    keys = leaders.select("doc_id", "bands").dropDuplicates(["doc_id"])
    grid = placed.join(split, "band").join(keys, "doc_id").withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), "cells"))).withColumn(
        "cell", F.least("cell", "other") * (F.col("cells") + 1) + F.greatest("cell", "other"))
    rest = confirmed(candidate_links(grid, least, spanning=False), sets, percent)
    components = connect(sure.union(rest).union(same))
    component = F.when(F.col("n_shingles") > 0, F.col("component"))
    return (sketches.select("doc_id", "n_shingles").join(components.withColumnRenamed("node", "doc_id"), "doc_id", "left")
            .select("doc_id", "n_shingles", F.coalesce(component, "doc_id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("component_id") == F.col("doc_id"), F.lit(True))))
