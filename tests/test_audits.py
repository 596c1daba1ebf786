"""Audits with planted faults, the pairless as-of lookup against a brute force, and layout names."""

import random

import pytest
from pyspark.sql import functions as F

from logshelf.operators import audit, layout
from logshelf.sources import listing


def test_gaps_duplicates_and_counts(spark):
    # Made-up raw-copy records: a gap after 104, offset 106 stored twice, batch 105 one row short.
    offsets = [100, 101, 102, 103, 104, 107, 108, 106, 106, 109, 110, 111]
    rows = [("t", 0, o, 100 if o < 105 else 105 if o in (106, 107) else 109) for o in offsets]
    df = spark.createDataFrame(rows, "topic string, partition int, offset bigint, base_offset bigint")
    gaps = [tuple(r) for r in audit.offset_gaps(df, ["topic", "partition"], chunk=4).collect()]
    assert sorted(gaps) == [("t", 0, 106, 1)]
    dups = [tuple(r) for r in audit.repeated_values(df, ["topic", "partition"]).collect()]
    assert dups == [("t", 0, 106, 2)]
    counts = sorted(tuple(r) for r in audit.batch_count_mismatches(df, ["topic", "partition"]).collect())
    assert counts == [("t", 0, 105, 3)]


@pytest.mark.parametrize("chunk", [3, 1 << 20])
def test_asof_floor_matches_brute_force(spark, chunk):
    rng = random.Random(4)
    left = [("t", p, o) for p in range(3) for o in rng.sample(range(0, 200), 60)]
    right = [("t", p, b) for p in range(3) for b in rng.sample(range(0, 200), 8)]
    ldf = spark.createDataFrame(left, "topic string, partition int, offset bigint")
    rdf = spark.createDataFrame(right, "topic string, partition int, base bigint")
    got = {(r.partition, r.offset): r.found for r in
           audit.asof_floor(ldf, rdf, ["topic", "partition"], "offset", "base", "found", chunk=chunk).collect()}
    for _, p, o in left:
        candidates = [b for _, q, b in right if q == p and b <= o]
        assert got[(p, o)] == (max(candidates) if candidates else None)


def test_manifest_parsing(spark):
    # Made-up object keys covering hashed, temporary, marker and malformed names.
    keys = [
        ("s3a://bucket/raw_logs/backup/t/offset=0/1_2_00000000000000000100", 5),
        ("s3a://bucket/ab12/raw_logs/events/t/dt=2026-06-01/hr=01/1_0_00000000000000000007.gz", 6),
        ("s3a://bucket/raw_logs/events/t/dt=2026-06-01/hr=01/_SUCCESS", 0),
        ("s3a://bucket/raw_logs/events/t/dt=2026-06-01/hr=01/_temporary/0/1_0_1.gz", 1),
        ("s3a://bucket/raw_logs/events/t/dt=2026-06-01/hr=01/1_3_x123.gz", 1),
        ("s3a://bucket/raw_logs/events/t/dt=2026-06-01/", 0),
        ("s3a://bucket/raw_logs/events/t/1_0_5_extra.parquet.tmp", 2),
        ("s3a://bucket/raw_logs/backup/t/offset=0/1_2_00000000000000000100", 5),
    ]
    df = spark.createDataFrame(keys, "path string, length bigint")
    got = {r.path: r for r in listing.archive_manifest(df, "s3a://bucket/").collect()}
    assert len(got) == 3
    first = got[keys[0][0]]
    assert (first.layout, first.topic, first.segments, first.generation, first.partition, first.base_offset,
            first.extension) == ("backup", "t", "offset=0", 1, 2, 100, "")
    hashed = got[keys[1][0]]
    assert (hashed.segments, hashed.extension) == ("dt=2026-06-01/hr=01", ".gz")
    assert got[keys[6][0]].extension == ".parquet.tmp"


def test_file_names_templates_and_hash(spark):
    files = spark.createDataFrame(
        [("s3a://b/raw_logs/backup/t/offset=0/10_0_00000000000000000100", "t", "offset=0", 10, 0, 100)],
        "path string, topic string, segments string, generation int, partition int, base_offset bigint")
    named = layout.name_by_template(files, "{topic}/{partition}/{currentDate}/{generation}_{kafkaPartition}_{fmOffset}",
                                    "s3a://b/templated/", "2026-06-08T06:00:00Z")
    assert named.first().path == "s3a://b/templated/t/offset=0/20260608/10_0_00000000000000000100"
    with pytest.raises(ValueError):
        layout.name_by_template(files, "{folder}/{topic}", "s3a://b/", "2026-06-08T06:00:00Z")
    twice = files.unionByName(files.withColumn("path", F.lit("other")))
    clash = layout.name_by_template(twice, "{topic}", "s3a://b/", "2026-06-08T06:00:00Z")
    with pytest.raises(Exception):
        layout.assert_unique_paths(clash).collect()
    spread = layout.spread_by_hash(spark.createDataFrame([("t", "dt=2026-06-01/hr=01", "f.gz")],
                                                        "topic string, segments string, file string"),
                                   "raw_logs/events").first()
    import hashlib

    h = hashlib.md5(b"t/dt=2026-06-01/hr=01").hexdigest()[:4]
    assert spread.object_key == f"{h}/raw_logs/events/t/dt=2026-06-01/hr=01/f.gz"
