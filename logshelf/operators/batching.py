"""Deterministic upload batches: cut each topic partition into reproducible batches.

Per topic partition, in offset order, a batch closes at the first row after
which its summed payload bytes reach ``max_bytes``, or its largest minus
smallest time reaches ``max_span_ms``; that row belongs to it and counting
restarts at the next row. The last batch of a partition stays open.

The rule is an ordered scan whose counter resets and discards the overshoot,
so it is not a running sum divided by the limit. Running it as one task per
topic partition would put a hot partition in a single task, so the scan is
split three ways:

1. Offsets are unique per topic partition, so fixed offset ranges (chunks)
   hold at most ``chunk_rows`` rows. Each chunk computes, for every row, where
   a batch starting there would end, and from that, for each possible entry
   row at its head, which batch is open at its end.
2. Only the head of each chunk (rows up to its first ``max_bytes`` of
   payload) is needed to continue a batch coming from earlier chunks, so a
   sequential pass over chunk summaries, which holds one summary at a time,
   settles every chunk's entry.
3. Each chunk then walks its batches from its entry and emits one segment per
   batch it touches; segments are summed into batches.

Only ``offset``, payload size and time go through Python, in Arrow batches.
They are shuffled by chunk once, for the first and the last pass alike, and
never by topic partition.
The result is the same under any input order or split of the input.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TP = ["topic", "partition"]
DEFAULT_CHUNK_ROWS = 1 << 20
OPEN = -1

BATCH_DDL = ("topic string, partition int, first_offset bigint, last_offset bigint, n_rows bigint, "
             "n_bytes bigint, span_ms bigint, closed boolean")

_SUMMARY_DDL = (
    "topic string, partition int, chunk bigint, n bigint, total_bytes bigint, t_min bigint, t_max bigint, "
    "head_cum array<bigint>, head_tmax array<bigint>, head_tmin array<bigint>, "
    "term_entry array<bigint>, term_open array<boolean>, term_start array<bigint>, term_bytes array<bigint>, "
    "term_tmin array<bigint>, term_tmax array<bigint>"
)

_ENTRY_DDL = ("topic string, partition int, chunk bigint, entry bigint, carry_start bigint, carry_close bigint, "
              "tail_closed boolean")

_ROW_DDL = "topic string, partition int, offset bigint, batch_offset bigint, batch_closed boolean"

_SEGMENT_DDL = ("topic string, partition int, batch_first bigint, seg_last bigint, n_rows bigint, "
                "n_bytes bigint, t_min bigint, t_max bigint, closes boolean")


def _next_starts(size: np.ndarray, t: np.ndarray, max_bytes: int | None, max_span: int | None) -> np.ndarray:
    """For each row i, the row after the one closing a batch started at i, or OPEN."""
    n = len(size)
    idx = np.arange(n)
    close = np.full(n, n, dtype=np.int64)
    if max_bytes is not None:
        cum = np.cumsum(size)
        before = cum - size
        close = np.minimum(close, np.searchsorted(cum, before + max_bytes, side="left"))
    if max_span is not None and n:
        levels = [(t, t)]
        k = 1
        while (1 << k) <= n:
            mx, mn = levels[-1]
            half = 1 << (k - 1)
            j = np.minimum(idx + half, n - 1)
            levels.append((np.maximum(mx, mx[j]), np.minimum(mn, mn[j])))
            k += 1
        end = idx.copy()
        cur_max, cur_min = t.copy(), t.copy()
        for k in range(len(levels) - 1, -1, -1):
            mx, mn = levels[k]
            cand = end + (1 << k)
            ok = cand <= n - 1
            p = np.minimum(end + 1, n - 1)
            new_max = np.maximum(cur_max, mx[p])
            new_min = np.minimum(cur_min, mn[p])
            ok &= (new_max - new_min) < max_span
            end = np.where(ok, cand, end)
            cur_max = np.where(ok, new_max, cur_max)
            cur_min = np.where(ok, new_min, cur_min)
        close = np.minimum(close, end + 1)
    return np.where(close < n, close + 1, OPEN)


def _sorted_chunk(pdf: pd.DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    pdf = pdf.sort_values("offset", kind="stable")
    return (pdf["offset"].to_numpy(np.int64), pdf["n_bytes"].to_numpy(np.int64),
            pdf["t"].to_numpy(np.int64))


def _summarize(max_bytes: int | None, max_span: int | None):
    def summarize(key, pdf):
        topic, partition, chunk = key
        off, size, t = _sorted_chunk(pdf)
        n = len(off)
        g = _next_starts(size, t, max_bytes, max_span)
        idx = np.arange(n)
        hop = np.where((g != OPEN) & (g < n), g, idx)
        for _ in range(int(np.ceil(np.log2(max(n, 2)))) + 1):
            hop = hop[hop]
        cum = np.cumsum(size)
        suffix_max = np.maximum.accumulate(t[::-1])[::-1]
        suffix_min = np.minimum.accumulate(t[::-1])[::-1]
        if max_bytes is not None and cum[-1] >= max_bytes:
            h = int(np.searchsorted(cum, max_bytes, side="left")) + 1
        else:
            h = n
        entries = np.arange(min(h + 1, n))
        term = hop[entries]
        # Neighbouring entries often end in the same batch: keep the first of each such run.
        first = np.flatnonzero(np.diff(term, prepend=-1))
        entries, term = entries[first], term[first]
        timed = h if max_span is not None else 0
        is_open = g[term] == OPEN
        before = cum - size
        return pd.DataFrame({
            "topic": [topic], "partition": [partition], "chunk": [chunk], "n": [n],
            "total_bytes": [int(cum[-1])], "t_min": [int(t.min())], "t_max": [int(t.max())],
            "head_cum": [cum[:h].tolist()],
            "head_tmax": [np.maximum.accumulate(t)[:timed].tolist()],
            "head_tmin": [np.minimum.accumulate(t)[:timed].tolist()],
            "term_entry": [entries.tolist()],
            "term_open": [is_open.tolist()],
            "term_start": [off[term].tolist()],
            "term_bytes": [(cum[-1] - before[term]).tolist()],
            "term_tmin": [suffix_min[term].tolist()],
            "term_tmax": [suffix_max[term].tolist()],
        })
    return summarize


def _settled(key: tuple, chunks: list[tuple]) -> pd.DataFrame:
    """The settled chunks of one topic partition, each with whether the batch open at its end closes later."""
    tail_closed = [False] * len(chunks)
    for k in range(len(chunks) - 2, -1, -1):
        _, next_entry, _, next_close = chunks[k + 1]
        tail_closed[k] = next_close >= 0 or (next_entry < 0 and tail_closed[k + 1])
    return pd.DataFrame([(*key, *chunk, closed) for chunk, closed in zip(chunks, tail_closed)],
                        columns=["topic", "partition", "chunk", "entry", "carry_start", "carry_close", "tail_closed"])


def _settle(max_bytes: int | None, max_span: int | None):
    """Walks summaries sorted by topic partition and chunk, carrying the open batch from chunk to chunk."""
    def closing_row(row, carry) -> int | None:
        _, c_bytes, c_min, c_max = carry
        h = j = len(row.head_cum)
        if max_bytes is not None:
            j = min(j, int(np.searchsorted(np.asarray(row.head_cum), max_bytes - c_bytes, side="left")))
        if max_span is not None:
            spans = np.maximum(np.asarray(row.head_tmax), c_max) - np.minimum(np.asarray(row.head_tmin), c_min)
            j = min(j, int(np.searchsorted(spans, max_span, side="left")))
        return j if j < h else None

    def settle(batches):
        key, carry, chunks = None, None, []
        for pdf in batches:
            for row in pdf.itertuples(index=False):
                if (row.topic, row.partition) != key:
                    if chunks:
                        yield _settled(key, chunks)
                    key, carry, chunks = (row.topic, row.partition), None, []
                entry = 0
                if carry is None:
                    chunks.append((row.chunk, 0, -1, -1))
                else:
                    close = closing_row(row, carry)
                    if close is None:
                        chunks.append((row.chunk, -1, carry[0], -1))
                        carry = (carry[0], carry[1] + row.total_bytes, min(carry[2], row.t_min),
                                 max(carry[3], row.t_max))
                        continue
                    entry = close + 1
                    chunks.append((row.chunk, entry, carry[0], close))
                carry = None
                if entry < row.n:
                    k = int(np.searchsorted(np.asarray(row.term_entry), entry, side="right")) - 1
                    if row.term_open[k]:
                        carry = (int(row.term_start[k]), int(row.term_bytes[k]), int(row.term_tmin[k]),
                                 int(row.term_tmax[k]))
        if chunks:
            yield _settled(key, chunks)
    return settle


def _segments(max_bytes: int | None, max_span: int | None):
    def segments(key, pdf, settled):
        topic, partition, chunk = key
        entry = int(settled["entry"].iloc[0])
        carry_start = int(settled["carry_start"].iloc[0])
        carry_close = int(settled["carry_close"].iloc[0])
        off, size, t = _sorted_chunk(pdf)
        n = len(off)
        g = _next_starts(size, t, max_bytes, max_span)
        out = []

        def emit(first_offset, a, b, closes):
            out.append((topic, partition, int(first_offset), int(off[b]), b - a + 1, int(size[a:b + 1].sum()),
                        int(t[a:b + 1].min()), int(t[a:b + 1].max()), closes))

        if carry_start >= 0:
            if entry < 0:
                emit(carry_start, 0, n - 1, False)
            else:
                emit(carry_start, 0, carry_close, True)
        s = entry
        while 0 <= s < n:
            nxt = int(g[s])
            if nxt == OPEN:
                emit(off[s], s, n - 1, False)
                break
            emit(off[s], s, nxt - 1, True)
            s = nxt
        return pd.DataFrame(out, columns=["topic", "partition", "batch_first", "seg_last", "n_rows", "n_bytes",
                                          "t_min", "t_max", "closes"])
    return segments


def _row_batches(max_bytes: int | None, max_span: int | None):
    def rows_of(key, pdf, settled):
        topic, partition, chunk = key
        entry = int(settled["entry"].iloc[0])
        carry_start = int(settled["carry_start"].iloc[0])
        carry_close = int(settled["carry_close"].iloc[0])
        tail_closed = bool(settled["tail_closed"].iloc[0])
        off, size, t = _sorted_chunk(pdf)
        n = len(off)
        g = _next_starts(size, t, max_bytes, max_span)
        first = np.empty(n, dtype=np.int64)
        closed = np.empty(n, dtype=bool)
        if carry_start >= 0:
            end = n - 1 if entry < 0 else carry_close
            first[:end + 1] = carry_start
            closed[:end + 1] = tail_closed if entry < 0 else True
        s = entry
        while 0 <= s < n:
            nxt = int(g[s])
            end = n - 1 if nxt == OPEN else nxt - 1
            first[s:end + 1] = off[s]
            closed[s:end + 1] = tail_closed if nxt == OPEN else True
            if nxt == OPEN:
                break
            s = nxt
        return pd.DataFrame({"topic": topic, "partition": partition, "offset": off, "batch_offset": first,
                             "batch_closed": closed})
    return rows_of


def _by_chunk(rows: DataFrame, max_bytes: int | None, max_span_ms: int | None, chunk_rows: int):
    """Rows grouped by chunk, together with each chunk's settled entry into the batch sequence."""
    if max_bytes is None and max_span_ms is None:
        raise ValueError("give a byte limit, a span limit, or both")
    if max_span_ms is not None and max_span_ms <= 0:
        raise ValueError("a span limit must be positive")
    if max_bytes is not None and max_bytes <= 0:
        raise ValueError("a byte limit must be positive")
    t = F.col("t").cast("bigint") if "t" in rows.columns else F.lit(0).cast("bigint")
    chunks = rows.select(*TP, F.col("offset").cast("bigint"), F.col("n_bytes").cast("bigint"), t.alias("t"),
                         F.floor(F.col("offset") / F.lit(chunk_rows)).cast("bigint").alias("chunk")
                         ).groupBy(*TP, "chunk")
    summaries = chunks.applyInPandas(_summarize(max_bytes, max_span_ms), _SUMMARY_DDL)
    settled = (summaries.repartition(*TP).sortWithinPartitions(*TP, "chunk")
               .mapInPandas(_settle(max_bytes, max_span_ms), _ENTRY_DDL))
    return chunks.cogroup(settled.groupBy(*TP, "chunk"))


def batch_of_rows(rows: DataFrame, max_bytes: int | None = None, max_span_ms: int | None = None,
                  chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """``topic, partition, offset, batch_offset, batch_closed`` for every row.

    Same inputs and rule as ``deterministic_batches``; the batch is named by
    its first offset, and ``batch_closed`` tells whether it has closed.
    """
    return _by_chunk(rows, max_bytes, max_span_ms, chunk_rows).applyInPandas(_row_batches(max_bytes, max_span_ms), _ROW_DDL)


def deterministic_batches(rows: DataFrame, max_bytes: int | None = None, max_span_ms: int | None = None,
                          chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """One row per batch: ``topic, partition, first_offset, last_offset, n_rows, n_bytes, span_ms, closed``.

    ``rows`` holds distinct ``topic, partition, offset, n_bytes`` and, for a
    span limit, ``t`` (epoch ms, not NULL). A limit of None is not applied;
    at least one is required.
    """
    segs = _by_chunk(rows, max_bytes, max_span_ms, chunk_rows).applyInPandas(
        _segments(max_bytes, max_span_ms), _SEGMENT_DDL)
    return segs.groupBy(*TP, "batch_first").agg(
        F.max("seg_last").alias("last_offset"),
        F.sum("n_rows").cast("bigint").alias("n_rows"),
        F.sum("n_bytes").cast("bigint").alias("n_bytes"),
        (F.max("t_max") - F.min("t_min")).cast("bigint").alias("span_ms"),
        F.max(F.col("closes").cast("int")).cast("boolean").alias("closed"),
    ).withColumnRenamed("batch_first", "first_offset").select(
        *TP, "first_offset", "last_offset", "n_rows", "n_bytes", "span_ms", "closed")


def sequential_batches(records: list[tuple[int, int, int]], max_bytes: int | None,
                       max_span_ms: int | None) -> list[tuple[int, int, int, int, int, bool]]:
    """The batching rule as a plain loop over ``(offset, n_bytes, t)`` of one partition.

    Returns ``(first, last, n_rows, n_bytes, span_ms, closed)`` per batch; used
    to check the distributed version.
    """
    out = []
    cur = None
    for off, size, t in sorted(records):
        if cur is None:
            cur = [off, off, 0, 0, t, t]
        cur[1] = off
        cur[2] += 1
        cur[3] += size
        cur[4] = min(cur[4], t)
        cur[5] = max(cur[5], t)
        if (max_bytes is not None and cur[3] >= max_bytes) or (
                max_span_ms is not None and cur[5] - cur[4] >= max_span_ms):
            out.append((cur[0], cur[1], cur[2], cur[3], cur[5] - cur[4], True))
            cur = None
    if cur is not None:
        out.append((cur[0], cur[1], cur[2], cur[3], cur[5] - cur[4], False))
    return out
