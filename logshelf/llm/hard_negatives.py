"""Hard negatives for contrastive training, from a secondary sort of scored pairs.

An anchor's positives are the rows of its label that score highest with it. Hard
negatives of a positive are rows of other labels whose score lies within a window
below the positive's. Scored pairs are keyed by (anchor, falling score, id) and
sorted in the shuffle, so one pass over an anchor's pairs opens a window at each
positive and hands out negatives as they come; no anchor's pairs are ever held.

Before the shuffle each task keeps of its pairs only those that can still be among
the first of a window, so what is shuffled grows with the anchors, not the pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK_ROWS, BLOCK_ANCHORS = 4096, 1024
HELD_BLOCKS = 32  # blocks of anchors that a task keeps results for at a time
BROADCAST_BYTES = 64 << 20
LARGEST = 1 << 26  # components beyond it could make products that 64 bits can't hold

PAIRS_DDL = "anchor_id bigint, score bigint, id bigint"
MINED_DDL = "anchor_id bigint, positive_id bigint, rank int, negative_id bigint, positive_score bigint, negative_score bigint"


def quantized(vector: Column, scale: int = 256) -> Column:
    """The vector in whole numbers, ``floor(scale * x)`` each; NULL if it holds a NULL or a value that isn't finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return F.when(finite, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def _changes(*columns: np.ndarray) -> np.ndarray:
    """Which rows differ from the one before them."""
    changed = np.ones(len(columns[0]), bool)
    changed[1:] = np.any([column[1:] != column[:-1] for column in columns], axis=0)
    return changed


class _Best:
    """Per slot the ``count`` best pairs seen with scores from ``low`` to ``high``: larger scores first, then smaller ids."""

    def __init__(self, low: np.ndarray, high: np.ndarray, count: int):
        self.low, self.high, self.count = low.copy(), high, count
        self.slot = self.score = self.id = np.zeros(0, np.int64)

    def add(self, slot: np.ndarray, score: np.ndarray, ids: np.ndarray) -> None:
        slot, score, ids = (np.concatenate(pair) for pair in ((self.slot, slot), (self.score, score), (self.id, ids)))
        order = np.lexsort((ids, -score, slot))
        slot, score, ids = slot[order], score[order], ids[order]
        once = _changes(slot, score, ids)
        slot, score, ids = slot[once], score[once], ids[once]
        first = np.flatnonzero(_changes(slot))
        place = np.arange(len(slot)) - np.repeat(first, np.diff([*first, len(slot)]))
        last = place == self.count - 1
        self.low[slot[last]] = score[last]  # what scores below the last of a full slot is of no use
        kept = place < self.count
        self.slot, self.score, self.id = slot[kept], score[kept], ids[kept]


def _scores(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of all rows of ``a`` and ``b``."""
    if a.shape[1] * int(np.abs(a).max()) * int(np.abs(b).max()) < 1 << 53:
        return (a.astype(float) @ b.astype(float).T).astype(np.int64)  # all sums are whole doubles
    return a @ b.T


def _pack_rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        for start in range(0, len(pdf), BLOCK_ROWS):
            part = pdf.iloc[start:start + BLOCK_ROWS]
            yield pd.DataFrame({"ids": [part["id"].to_numpy("<i8").tobytes()], "labels": [part["label"].to_numpy("<i8").tobytes()],
                                "vectors": [np.stack(part["vector"].to_numpy()).astype("<i8").tobytes()]})


def _pack_anchors(pdf: pd.DataFrame) -> pd.DataFrame:
    stacked = lambda column: np.stack(pdf[column].to_numpy()).astype("<i8").tobytes()
    return pd.DataFrame({"block": pdf["block"].iloc[:1], "anchor_ids": [pdf["id"].to_numpy("<i8").tobytes()],
                         "anchor_labels": [pdf["label"].to_numpy("<i8").tobytes()], "anchor_vectors": [stacked("vector")],
                         "low": [stacked("low")], "high": [stacked("high")]})


def _best_pairs(rows: DataFrame, anchors: DataFrame, blocks: int, width: int, count: int, alike: bool) -> DataFrame:
    """Each task's ``count`` best pairs per window of an anchor, with rows of the anchor's label or (not ``alike``) of others.

    ``anchors`` has ``id, label, vector`` and the arrays ``low`` and ``high``, one window each.
    """
    packed_anchors = anchors.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int")).groupBy("block").applyInPandas(
        _pack_anchors, "block int, anchor_ids binary, anchor_labels binary, anchor_vectors binary, low binary, high binary")
    if blocks * BLOCK_ANCHORS * (width + 16) * 8 <= BROADCAST_BYTES:
        packed_anchors = F.broadcast(packed_anchors)
    packed_rows = rows.mapInPandas(_pack_rows, "ids binary, labels binary, vectors binary").withColumn(
        "block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))

    def results(held: dict) -> Iterator[pd.DataFrame]:
        for anchor_ids, windows, best in held.values():
            anchor = anchor_ids[best.slot // windows]
            order = np.lexsort((best.id, best.score, anchor))
            out = [column[order] for column in (anchor, best.score, best.id)]
            once = _changes(*out)
            yield pd.DataFrame({name: column[once] for name, column in zip(("anchor_id", "score", "id"), out)})

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = {}
        for row in (row for pdf in batches for row in pdf.itertuples(index=False)):
            anchor_ids, anchor_labels = np.frombuffer(row.anchor_ids, "<i8"), np.frombuffer(row.anchor_labels, "<i8")
            low, high = (np.frombuffer(data, "<i8") for data in (row.low, row.high))
            windows = len(low) // len(anchor_ids)
            if row.block not in held:
                if len(held) == HELD_BLOCKS:
                    yield from results(held)
                    held.clear()
                held[row.block] = anchor_ids, windows, _Best(low, high, count)
            best = held[row.block][2]
            ids, labels = np.frombuffer(row.ids, "<i8"), np.frombuffer(row.labels, "<i8")
            vectors, anchor_vectors = (np.frombuffer(data, "<i8").reshape(-1, width) for data in (row.vectors, row.anchor_vectors))
            start, step = 0, 64  # short steps first: what they find spares most pairs of the later ones
            while start < len(ids):
                part = slice(start, start + step)
                score = _scores(anchor_vectors, vectors[part])
                fits = ((anchor_labels[:, None] == labels[None, part]) == alike) & (anchor_ids[:, None] != ids[None, part])
                for window in range(windows):
                    bounds = slice(window, None, windows)
                    i, j = np.nonzero(fits & (score >= best.low[bounds, None]) & (score <= high[bounds, None]))
                    if len(i):
                        best.add(i * windows + window, score[i, j], ids[part][j])
                start, step = start + step, 2 * step
        yield from results(held)

    return packed_rows.join(packed_anchors, "block").mapInPandas(search, PAIRS_DDL)


def _open_windows(count: int, low: int, high: int):
    """Negatives of each positive from pairs sorted by anchor, falling score, positives first, id."""

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        anchor, before, windows = None, None, []
        for pdf in batches:
            out = []
            for pair in zip(pdf["anchor_id"], pdf["score"], pdf["negative"], pdf["id"]):
                if pair == before:  # found by several tasks, or a repeated row
                    continue
                before = pair
                if pair[0] != anchor:
                    anchor, windows = pair[0], []
                _, score, negative, other = pair
                if not negative:
                    windows.append([other, score, 0])
                    continue
                for window in windows:
                    positive, top, given = window
                    if given < count and low * top <= 100 * score <= high * top:
                        window[2] += 1
                        out.append((anchor, positive, given + 1, other, top, score))
            yield pd.DataFrame(out, columns=["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"])

    return read


def mine(rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10, low: int = 30, high: int = 90) -> DataFrame:
    """For each anchor and each of its ``positives`` best rows of equal label, the first ``negatives`` hard negatives.

    ``rows`` has ``id``, an integer ``label`` and ``vector``, an array of whole numbers (see ``quantized``); other
    columns are left out. ``is_anchor`` picks the anchors. Scores are exact inner products; higher ones come first,
    ties by smaller id. A negative has another label and scores from ``low`` to ``high`` percent of its positive;
    a positive below zero has none.

    Rows with a NULL, with a component beyond 2^26 or with a vector of other than the most common length take no
    part. A repeated row counts once; of anchor rows with equal id the smallest (label, vector) counts. A row is never paired with its own id.
    An empty table gives no rows.
    """
    fine = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) <= LARGEST)) & (F.size("vector") > 0)
    rows = rows.withColumn("asks", F.coalesce(is_anchor, F.lit(False))).where(
        F.col("id").isNotNull() & F.col("label").isNotNull() & F.coalesce(fine, F.lit(False))).select(
        F.col("id").cast("bigint").alias("id"), F.col("label").cast("bigint").alias("label"), "vector", "asks")
    common = rows.groupBy(F.size("vector").alias("width")).agg(F.count(F.lit(1)).alias("rows"), F.sum(F.col("asks").cast("int")).alias("asking")) \
        .orderBy(F.desc("rows"), "width").first()
    if common is None or not common["asking"]:
        return rows.sparkSession.createDataFrame([], MINED_DDL)
    rows = rows.where(F.size("vector") == common["width"])
    blocks = -(-common["asking"] // BLOCK_ANCHORS)
    search = lambda anchors, count, alike: _best_pairs(rows.drop("asks"), anchors, blocks, common["width"], count, alike)

    anchors = rows.where("asks").groupBy("id").agg(F.min(F.struct("label", "vector")).alias("row")).select("id", "row.*")
    anywhere = anchors.withColumns({"low": F.array(F.lit(-(1 << 62))), "high": F.array(F.lit(1 << 62))})
    best = Window.partitionBy("anchor_id").orderBy(F.desc("score"), "id")
    found = search(anywhere, positives, True).distinct().withColumn("place", F.row_number().over(best)) \
        .where(F.col("place") <= positives).drop("place")

    # Windows in whole numbers; an anchor with fewer positives gets empty ones.
    windows = found.groupBy(F.col("anchor_id").alias("id")).agg(F.sort_array(F.collect_list("score")).alias("tops"))
    bound = lambda default, of: F.transform(F.sequence(F.lit(0), F.lit(positives - 1)), lambda i: F.coalesce(of(F.get("tops", i)), F.lit(default)))
    windowed = anchors.join(windows, "id").withColumns({
        "low": bound(1, lambda top: F.ceil(top * low / 100)), "high": bound(0, lambda top: F.floor(top * high / 100))})
    pairs = found.withColumn("negative", F.lit(0)).unionByName(search(windowed, negatives, False).withColumn("negative", F.lit(1)))
    key = F.struct("anchor_id", (-F.col("score")).alias("falling"), "negative", "id")
    return pairs.withColumn("key", key).repartition("anchor_id").sortWithinPartitions("key").drop("key").mapInPandas(
        _open_windows(negatives, low, high), MINED_DDL)
