"""The split batching and error-budget scans against plain sequential loops."""

import random

import pytest

from logshelf.operators.batching import deterministic_batches, sequential_batches


def random_partitions(seed, parts=3):
    rng = random.Random(seed)
    rows = []
    for p in range(parts):
        off, t = rng.randint(0, 50), 1000
        for _ in range(rng.randint(30, 300)):
            off += 1 if rng.random() > 0.1 else rng.randint(2, 9)
            t += rng.randint(-5, 30)
            rows.append(("x", p, off, rng.choice([0, 1, 5, 10, 40, 120]), t))
    return rows


def expected_batches(rows, max_bytes, max_span):
    out = []
    for p in sorted({r[1] for r in rows}):
        recs = [(o, b, t) for (_, q, o, b, t) in rows if q == p]
        out += [("x", p) + b for b in sequential_batches(recs, max_bytes, max_span)]
    return sorted(out)


@pytest.mark.parametrize("max_bytes,max_span,chunk", [
    (100, None, 16), (100, None, 1 << 22), (None, 200, 16), (300, 150, 8), (1, None, 4), (10**9, None, 7),
    (100, 50, 3),
])
def test_batches_match_sequential_rule(spark, max_bytes, max_span, chunk):
    rows = random_partitions(7)
    df = spark.createDataFrame(rows, "topic string, partition int, offset bigint, n_bytes bigint, t bigint")
    got = sorted(tuple(r) for r in deterministic_batches(df, max_bytes, max_span, chunk_rows=chunk).collect())
    assert got == expected_batches(rows, max_bytes, max_span)


def test_batches_ignore_input_order(spark):
    rows = random_partitions(11)
    shuffled = rows[:]
    random.Random(3).shuffle(shuffled)
    a = spark.createDataFrame(rows, "topic string, partition int, offset bigint, n_bytes bigint, t bigint")
    b = spark.createDataFrame(shuffled, "topic string, partition int, offset bigint, n_bytes bigint, t bigint")
    assert sorted(deterministic_batches(a, 200, chunk_rows=8).collect()) == sorted(
        deterministic_batches(b.repartition(5), 200, chunk_rows=8).collect())


def test_batches_need_a_limit(spark):
    df = spark.createDataFrame([("x", 0, 1, 1, 1)], "topic string, partition int, offset bigint, n_bytes bigint, t bigint")
    with pytest.raises(ValueError):
        deterministic_batches(df)
    with pytest.raises(ValueError):
        deterministic_batches(df, max_span_ms=0)


@pytest.mark.parametrize("max_bytes,max_span,chunk", [(100, None, 16), (300, 150, 8), (100, 50, 3), (10**9, None, 7)])
def test_rows_get_their_batch(spark, max_bytes, max_span, chunk):
    from logshelf.operators.batching import batch_of_rows

    rows = random_partitions(9)
    df = spark.createDataFrame(rows, "topic string, partition int, offset bigint, n_bytes bigint, t bigint")
    got = {(r.partition, r.offset): (r.batch_offset, r.batch_closed)
           for r in batch_of_rows(df, max_bytes, max_span, chunk_rows=chunk).collect()}
    for _, p, first, last, *_, closed in expected_batches(rows, max_bytes, max_span):
        for (_, q, o, _, _) in rows:
            if q == p and first <= o <= last:
                assert got[(p, o)] == (first, closed)
    assert len(got) == len(rows)


def test_rows_are_shuffled_by_range_only(spark):
    df = spark.range(100).selectExpr("'x' AS topic", "0 AS partition", "id AS offset", "id AS n_bytes")
    plan = deterministic_batches(df, 200)._jdf.queryExecution().executedPlan().toString()
    assert "Join" not in plan
    assert "FlatMapCoGroupsInPandas" in plan
