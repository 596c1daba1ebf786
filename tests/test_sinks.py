"""Exact-named archive files: written by tasks, read back by Spark and by the scans."""

import gzip
import os
from datetime import datetime

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from logshelf.sinks.files import write_files, write_typed_files
from logshelf.sources import archive_files


def rows(spark):
    # Made-up payloads: one holds a newline, one is NULL, one is empty.
    data = [("t", "dt=2026-06-01/hr=00", 0, 10, 10, b"a", b"k1", 1_000),
            ("t", "dt=2026-06-01/hr=00", 0, 10, 11, b"b\nc", None, 2_000),
            ("t", "dt=2026-06-01/hr=01", 0, 10, 12, None, b"", None),
            ("t", "dt=2026-06-01/hr=01", 1, 20, 20, b"", b"k2", 3_000)]
    return spark.createDataFrame(data, "topic string, segments string, partition int, batch_offset bigint, "
                                       "offset bigint, value binary, key binary, timestamp_ms bigint")


def test_gzip_text_names_and_bytes(spark, tmp_path):
    out = str(tmp_path / "text")
    stats = {r.path: r for r in write_files(rows(spark), out, "text", "gzip").collect()}
    path = os.path.join(out, "t", "dt=2026-06-01", "hr=00", "1_0_00000000000000000010.gz")
    assert stats[path].records == 2 and stats[path].min_offset == 10
    assert gzip.decompress(open(path, "rb").read()) == b"a\nb\nc\n"
    assert len(stats) == 3


@pytest.mark.parametrize("codec", ["gzip", "snappy", "lz4", "none"])
def test_hadoop_reads_text_codecs(spark, tmp_path, codec):
    out = str(tmp_path / codec)
    write_files(rows(spark), out, "text", codec).collect()
    lines = spark.read.option("recursiveFileLookup", "true").option("lineSep", "\n").text(out).count()
    assert lines == 5


@pytest.mark.parametrize("fmt", ["parquet", "orc"])
@pytest.mark.parametrize("codec", ["gzip", "snappy", "lz4", "none"])
def test_columnar_files_read_back(spark, tmp_path, fmt, codec):
    out = str(tmp_path / f"{fmt}-{codec}")
    write_files(rows(spark), out, fmt, codec).collect()
    back = spark.read.option("recursiveFileLookup", "true").format(fmt).load(out)
    assert sorted(r.offset for r in back.collect()) == [10, 11, 12, 20]


def test_sequence_files_scan_back(spark, tmp_path):
    out = str(tmp_path / "seq")
    write_files(rows(spark), out, "sequence", "zlib").collect()
    got = sorted((r.topic, r.partition, r.offset, bytes(r.value)) for r in archive_files.scan_sequence(spark, out).collect())
    assert got == [("t", 0, 10, b"a"), ("t", 0, 11, b"b\nc"), ("t", 0, 12, b""), ("t", 1, 20, b"")]
    hadoop = spark.sparkContext.sequenceFile(out + "/t/dt=2026-06-01/hr=00", "org.apache.hadoop.io.LongWritable",
                                             "org.apache.hadoop.io.BytesWritable").collect()
    assert [k for k, _ in hadoop] == [10, 11]


def test_keyed_sequence_files_scan_back(spark, tmp_path):
    from logshelf.sinks.keyed import record_key

    out = str(tmp_path / "keyed")
    keyed = rows(spark).withColumn("record_key", record_key(F.col("offset"), F.col("timestamp_ms"), F.col("key")))
    write_files(keyed, out, "keyed_sequence", "zlib").collect()
    got = {r.offset: r for r in archive_files.scan_keyed_sequence(spark, out).collect()}
    assert bytes(got[10].key) == b"k1" and bytes(got[11].key) == b"" and bytes(got[12].key) == b""
    assert got[12].timestamp is None and got[20].timestamp is not None
    assert bytes(got[11].value) == b"b\nc"


def test_delimited_scan_and_unterminated_tail(spark, tmp_path):
    out = str(tmp_path / "delim")
    write_files(rows(spark), out, "text", "none", extension="", delimiter=b"\n").collect()
    got = sorted((r.partition, r.row_index, r.offset, bytes(r.value))
                 for r in archive_files.scan_delimited(spark, out).collect())
    assert (0, 1, 11, b"b") in got and (0, 2, 12, b"c") in got
    bad = tmp_path / "bad" / "t"
    bad.mkdir(parents=True)
    (bad / "1_0_00000000000000000005").write_bytes(b"x\ny")
    with pytest.raises(Exception):
        archive_files.scan_delimited(spark, str(tmp_path / "bad")).collect()


def test_hive_layout_reads_back_with_partitions(spark, tmp_path):
    from logshelf.sinks.files import write_hive

    out = str(tmp_path / "hive")
    write_hive(rows(spark).drop("batch_offset"), out, "parquet", "snappy")
    back = spark.read.schema("offset bigint, topic_dir string, dt string, hr string").parquet(out)
    got = sorted((r.topic_dir, r.dt, r.hr, r.offset) for r in back.collect())
    assert got == [("t", "2026-06-01", "00", 10), ("t", "2026-06-01", "00", 11), ("t", "2026-06-01", "01", 12),
                   ("t", "2026-06-01", "01", 20)]
    text_out = str(tmp_path / "hive_text")
    write_hive(rows(spark).where(F.col("value").isNotNull()), text_out, "text", "gzip")
    lines = spark.read.text(text_out).count()
    assert lines == 4


def test_typed_files_keep_nesting_and_are_replaced_by_a_repeated_run(spark, tmp_path):
    schema = ("topic string, segments string, partition int, offset bigint, at timestamp, tags map<string,string>, "
              "lines array<struct<n:int,price:double>>")
    at = datetime(2024, 5, 1, 12, 30, 0, 5)
    rows = [("t", "dt=2024-05-01", 0, i, at if i % 2 else None, {"k": str(i)} if i % 3 else {},
             [Row(n=None, price=float("nan") if i == 4 else 0.5)] * (i % 4)) for i in range(25)]
    rows += [("t", "dt=2024-05-02", 1, 7, None, None, None)]
    data = spark.createDataFrame(rows, schema)
    root = str(tmp_path / "typed")
    for tasks in (1, 5):  # The second run places rows otherwise and still writes the same files.
        written = write_typed_files(data.repartition(tasks), root, offsets_per_file=10).collect()
        assert sorted((w.path.split("/typed/")[1], w.records) for w in written) == [
            ("t/dt=2024-05-01/1_0_00000000000000000000.parquet", 10),
            ("t/dt=2024-05-01/1_0_00000000000000000010.parquet", 10),
            ("t/dt=2024-05-01/1_0_00000000000000000020.parquet", 5),
            ("t/dt=2024-05-02/1_1_00000000000000000000.parquet", 1)]
    stored = spark.read.schema(schema).option("recursiveFileLookup", "true").parquet(root)
    assert sorted(map(str, stored.collect())) == sorted(map(str, data.collect()))
    assert write_typed_files(data.limit(0), str(tmp_path / "none")).collect() == []


def test_typed_rows_spread_thinly_over_offsets_share_files(spark, tmp_path):
    data = spark.range(40).selectExpr("'t' AS topic", "concat('dt=2024-05-0', id % 2 + 1) AS segments", "0 AS partition", "id * 1000 + 5 AS offset")
    written = write_typed_files(data.repartition(3), str(tmp_path / "thin"), offsets_per_file=15).collect()
    assert sorted((w.path.split("/thin/")[1], w.records) for w in written) == [
        ("t/dt=2024-05-01/1_0_00000000000000000000.parquet", 15), ("t/dt=2024-05-01/1_0_00000000000000030000.parquet", 5),
        ("t/dt=2024-05-02/1_0_00000000000000001005.parquet", 15), ("t/dt=2024-05-02/1_0_00000000000000031005.parquet", 5)]
    stored = spark.read.schema(data.schema).option("recursiveFileLookup", "true").parquet(str(tmp_path / "thin"))
    assert sorted(stored.collect()) == sorted(data.collect())
