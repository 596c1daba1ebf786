"""Nearest neighbours by cosine, with an adaptive scan of dimensions.

Vectors are grouped into lists around centroids, and a query probes the lists
nearest to it. Vectors are rotated at random, so that a few columns tell much
about the whole distance. Within a list, distances build up column block by
column block, and a test on the partial distance drops candidates that can
hardly beat the best ones known so far. What is left is scored exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logshelf.llm.storage import settled

COLUMN_BLOCK = 16
SLACK = 2.1  # how far an estimate from d columns may err: SLACK / sqrt(d)
BLOCK_VECTORS, BLOCK_QUERIES = 4096, 512

HITS_DDL = "query_id bigint, vec_id bigint, score double"


class Index(NamedTuple):
    """Centroids of the lists, a random rotation, and how many lists a query probes."""

    centroids: np.ndarray
    rotation: np.ndarray
    probes: int


def usable(vector: Column, size: int | None = None) -> Column:
    """Whether a vector takes part: not NULL, all components finite numbers, some not zero, of the right size."""
    fine = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < F.lit(float("inf"))) & ~F.isnan(x))
    used = vector.isNotNull() & (F.size(vector) > 0) & fine & F.exists(vector, lambda x: x != 0)
    return F.coalesce(used & (F.size(vector) == size) if size else used, F.lit(False))


def _unit(x: np.ndarray) -> np.ndarray:
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def fit_index(vectors: DataFrame, rows: int, sample_rows: int = 20_000, recall: float = 0.98, seed: int = 0,
              exact_rows: int = 2000) -> Index | None:
    """Fit lists on at most ``sample_rows`` vectors (``vec_id, vector``), picked by a hash of their id.

    ``rows`` is the size of the table. ``probes`` is the least number of lists that hold ``recall`` of the
    true neighbours of vectors in the sample. A table of up to ``exact_rows`` gets one list, so its search is exact;
    raise it to search a larger table exactly, in time that grows with the square of its rows.
    Vectors of other than the sample's most common size take no part. None for a table without vectors.
    """
    picked = (vectors.where(usable(F.col("vector"))).orderBy(F.xxhash64(F.lit(seed), "vec_id"), "vec_id").limit(sample_rows)
              .select(F.col("vector").cast("array<double>").alias("vector")).toPandas()["vector"])
    if not len(picked):
        return None
    width = int(picked.map(len).mode()[0])
    x = _unit(np.stack([v for v in picked if len(v) == width]))
    rng = np.random.default_rng(seed)
    rotation = np.linalg.qr(rng.standard_normal((width, width)))[0]
    lists = max(1, min(int(rows ** 0.5 / 2), len(x) // 40)) if rows > exact_rows else 1
    centroids = x[rng.choice(len(x), lists, replace=False)]
    for _ in range(10 if lists > 1 else 0):
        near = (x @ centroids.T).argmax(axis=1)
        sums = np.zeros_like(centroids)
        np.add.at(sums, near, x)
        empty = np.linalg.norm(sums, axis=1) < 1e-12
        sums[empty] = x[rng.choice(len(x), empty.sum())]
        centroids = _unit(sums)
    if lists == 1:
        return Index(centroids, rotation, 1)
    home = (x @ centroids.T).argmax(axis=1)
    asked = rng.choice(len(x), min(500, len(x)), replace=False)
    alike = x[asked] @ x.T
    alike[np.arange(len(asked)), asked] = -2
    near = np.argpartition(-alike, 5, axis=1)[:, :5]
    turn = np.argsort(np.argsort(-(x[asked] @ centroids.T), axis=1), axis=1)  # when each list is probed
    needed = np.sort(np.take_along_axis(turn, home[near], axis=1).ravel())
    return Index(centroids, rotation, int(needed[int(recall * (len(needed) - 1))]) + 1)


def _in_lists(rows: DataFrame, index: Index, turns: slice, most: int, names: tuple[str, str, str]) -> DataFrame:
    """Rows (id, vector, bound) gathered into blocks of one list each; ``turns`` picks lists by nearness."""

    def gather(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            if pdf.empty:
                continue
            x, ids, bound = np.stack(pdf["vector"].to_numpy()), pdf["id"].to_numpy(), pdf["bound"].to_numpy(float)
            near = np.argsort(-(_unit(x) @ index.centroids.T), axis=1, kind="stable")[:, turns]
            row, lists = np.repeat(np.arange(len(x)), near.shape[1]), near.ravel()
            order = np.argsort(lists, kind="stable")
            starts = np.flatnonzero(np.diff(lists[order], prepend=-1))
            blocks = [order[a + i:min(a + i + most, b)] for a, b in zip(starts, [*starts[1:], len(order)])
                      for i in range(0, b - a, most)]
            for k in range(0, len(blocks), 64):
                yield pd.DataFrame([(int(lists[b[0]]), ids[row[b]].tobytes(), x[row[b]].tobytes(), bound[row[b]].tobytes())
                                    for b in blocks[k:k + 64]], columns=["list", *names])

    return rows.mapInPandas(gather, "list int, " + ", ".join(f"{name} binary" for name in names))


def _search(index: Index, count: int):
    width = index.rotation.shape[0]

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for row in pdf.itertuples(index=False):
                queries, vectors = np.frombuffer(row.queries, "<i8"), np.frombuffer(row.ids, "<i8")
                a, b = (np.frombuffer(data, "<f8").reshape(-1, width) for data in (row.query_vectors, row.vectors))
                ra, rb = _unit(a) @ index.rotation, _unit(b) @ index.rotation
                # Squared distance of the worst of the best known; beyond it a candidate is of no use.
                reach = 2 - 2 * np.frombuffer(row.query_bounds, "<f8") + 1e-9
                i, j = np.nonzero(queries[:, None] != vectors[None, :])
                partial = np.zeros(len(i))
                for start in range(0, width, COLUMN_BLOCK):
                    stop = min(width, start + COLUMN_BLOCK)
                    if start == 0:
                        p, q = ra[:, :stop], rb[:, :stop]
                        whole = (p * p).sum(1)[:, None] + (q * q).sum(1)[None, :] - 2 * p @ q.T
                        partial = whole[i, j]
                    else:
                        step = ra[i, start:stop] - rb[j, start:stop]
                        partial = partial + np.einsum("ij,ij->i", step, step)
                    allowed = reach[i] * (stop / width) * ((1 + SLACK / stop ** 0.5) ** 2 if stop < width else 1)
                    alive = partial <= allowed
                    i, j, partial = i[alive], j[alive], partial[alive]
                if not len(i):
                    continue
                score = (a[i] * b[j]).sum(axis=1) / (np.sqrt((a * a).sum(axis=1))[i] * np.sqrt((b * b).sum(axis=1))[j])
                order = np.lexsort((vectors[j], -score, i))
                first = np.flatnonzero(np.diff(i[order], prepend=-1))
                place = np.arange(len(order)) - np.repeat(first, np.diff([*first, len(order)]))
                best = order[place < count]
                yield pd.DataFrame({"query_id": queries[i[best]], "vec_id": vectors[j[best]], "score": score[best]})

    return search


def nearest(vectors: DataFrame, queries: DataFrame, index: Index | None, count: int = 5) -> DataFrame:
    """The ``count`` nearest vectors found for each query: ``query_id, rank, vec_id, score``.

    Both tables have ``vec_id`` and ``vector``; a query never finds its own id. Rank 1 is nearest, ties go to the
    smaller id. Unusable vectors and rows without an id take no part. The nearest list is searched first and
    bounds the search of the others. A query that finds too few vectors in its lists looks through all others too.
    Without an index there are no rows.
    """
    if index is None:
        return vectors.sparkSession.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score double")
    fit = lambda df: df.where(F.col("vec_id").isNotNull() & usable(F.col("vector"), index.rotation.shape[0])).select(
        F.col("vec_id").alias("id"), F.col("vector").cast("array<double>").alias("vector"))
    unbounded = F.lit(-1.0).alias("bound")
    blocks = _in_lists(fit(vectors).select("*", unbounded), index, slice(0, 1), BLOCK_VECTORS, ("ids", "vectors", "unused")).drop("unused")
    asked = ("queries", "query_vectors", "query_bounds")

    def look(bounded: DataFrame, turns: slice) -> DataFrame:
        return _in_lists(bounded, index, turns, BLOCK_QUERIES, asked).join(blocks, "list").mapInPandas(_search(index, count), HITS_DDL)

    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = lambda hits: hits.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= count)

    def known(hits: DataFrame) -> DataFrame:
        """Queries with ``count`` hits, and the score of the last."""
        return hits.where(F.col("rank") == count).select(F.col("query_id").alias("id"), F.col("score").alias("bound"))

    found = ranked(look(fit(queries).select("*", unbounded), slice(0, 1)))
    if index.probes > 1:
        found = settled(found)
        bounded = fit(queries).join(known(found), "id", "left").withColumn("bound", F.coalesce("bound", F.lit(-1.0)))
        found = ranked(found.drop("rank").unionByName(look(bounded, slice(1, index.probes))))
    if index.probes < len(index.centroids):
        found = settled(found)
        short = fit(queries).join(known(found), "id", "left_anti").select("*", unbounded)
        if not short.isEmpty():
            found = ranked(found.drop("rank").unionByName(look(short, slice(index.probes, None))))
    return found.select("query_id", "rank", "vec_id", "score")
