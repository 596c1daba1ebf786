"""Plans over the real small tables against plain-Python versions of the same rules."""

import pyarrow.parquet as pq
import pytest

from logshelf.operators.batching import sequential_batches
from logshelf.plans import files


def distinct_log(folder):
    rows = {}
    for r in pq.read_table(f"{folder}/log_messages.parquet").to_pylist():
        rows.setdefault((r["topic"], r["partition"], r["offset"]), r)
    return rows


@pytest.mark.parametrize("which", ["small", "odd"])
def test_deterministic_batches(spark, which, request):
    folder = request.getfixturevalue(which)
    by_tp = {}
    for (topic, part, off), r in distinct_log(folder).items():
        if r["timestamp"] is None:
            continue
        ms = int(r["timestamp"].timestamp() * 1000)
        by_tp.setdefault((topic, part), []).append((off, len(r["value"] or b""), ms))
    want = sorted(tp + b for tp, recs in by_tp.items() for b in sequential_batches(recs, 1_000_000, 3_600_000))
    got = sorted(tuple(r) for r in files.deterministic_batches(spark, folder).collect())
    assert got == want


def test_plan_files(spark, small):
    by_tp = {}
    for (topic, part, off), r in distinct_log(small).items():
        by_tp.setdefault((topic, part), []).append((off, len(r["value"] or b""), 0))
    want = {}
    for (topic, part), recs in by_tp.items():
        batches = sequential_batches(recs, 1_000_000, None)
        for first, last, *_ in batches:
            for off, size, _ in recs:
                if first <= off <= last:
                    seg = f"offset={off - off % 10_000_000}"
                    key = f"s3a://lake-archive-07/raw_logs/backup/{topic}/{seg}/1_{part}_{first:020d}"
                    entry = want.setdefault(key, [topic, seg, 1, part, first, off, off, 0, 0])
                    entry[5], entry[6] = min(entry[5], off), max(entry[6], off)
                    entry[7] += 1
                    entry[8] += size
    got = {r.path: [r.topic, r.segments, r.generation, r.partition, r.base_offset, r.min_offset, r.max_offset,
                    r.n_records, r.n_bytes] for r in files.plan_files(spark, small).collect()}
    assert got == want


def test_batches_do_not_depend_on_range_size(spark, small):
    from pyspark.sql import functions as F

    from logshelf.operators.batching import batch_of_rows, deterministic_batches
    from logshelf.sources.log import distinct_messages, read_log

    log = read_log(spark, small).where(F.col("timestamp").isNotNull())
    rows = distinct_messages(log.withColumn("n_bytes", F.coalesce(F.length("value"), F.lit(0)).cast("bigint")),
                             "n_bytes", F.unix_millis("timestamp").alias("t"))
    wide = sorted(tuple(r) for r in deterministic_batches(rows, 2_000, 600_000).collect())
    narrow = sorted(tuple(r) for r in deterministic_batches(rows, 2_000, 600_000, chunk_rows=7).collect())
    assert wide == narrow
    per_row_wide = sorted(tuple(r) for r in batch_of_rows(rows, 2_000).collect())
    per_row_narrow = sorted(tuple(r) for r in batch_of_rows(rows, 2_000, chunk_rows=5).collect())
    assert per_row_wide == per_row_narrow
