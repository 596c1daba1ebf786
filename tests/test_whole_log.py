"""One stream over all topics stores what the reports of single topics say, and gives every payload back."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from logshelf.context import new_work_root
from logshelf.plans import payloads, routes, streams
from logshelf.sources.archive_files import scan_delimited
from logshelf.sources.log import distinct_messages, read_log
from logshelf.streaming.archive import archive_step, committed_progress, flush, rejected_index, stored_index

REPORTS = {
    "access_log": routes.text_directories, "audit_log": routes.json_iso_directories, "order_events": routes.json_date_directories,
    "telemetry": routes.channel_directories, "device_thrift": payloads.thrift_time_directories,
    "sensor_msgpack": payloads.msgpack_time_directories, "payments_avro": payloads.avro_epoch_directories,
    "user_profiles": routes.broker_time_directories,
}


def test_every_topic_is_stored_by_its_own_rules(spark, small):
    root = new_work_root(spark, "whole-log-test")
    spec = streams.whole_log_spec(spark, small)
    log = read_log(spark, small)
    for n in (0, 1, 1):  # the second micro-batch runs again, as after a failure, and holds some messages of the first
        part = log.where(F.pmod(F.xxhash64("topic", "partition", "offset"), F.lit(10)).between(*((0, 5) if n == 0 else (4, 9))))
        archive_step(spark, part, spec, f"{root}/out", f"{root}/state", f"{n:012d}", final=False)
    flush(spark, spec, f"{root}/out", f"{root}/state")
    stored = {(r.topic, r.partition, r.offset): r.segments for r in stored_index(spark, f"{root}/state").collect()}
    rejected = {(r.topic, r.partition, r.offset) for r in rejected_index(spark, f"{root}/state").collect()}
    messages = {(r.topic, r.partition, r.offset): r.value for r in distinct_messages(log, "value").collect()}
    assert stored.keys() | rejected == messages.keys() and not stored.keys() & rejected

    for topic, report in REPORTS.items():
        expected = {(r.topic, r.partition, r.offset): r.segments for r in report(spark, small).where(F.col("topic") == topic).collect()}
        assert {k: v for k, v in expected.items() if v is not None} == {k: v for k, v in stored.items() if k[0] == topic}

    files = spark.read.schema("offset bigint, value binary").option("recursiveFileLookup", "true").parquet(f"{root}/out").select(
        F.regexp_extract("_metadata.file_path", r"/out/([^/]+)/", 1).alias("topic"),
        F.regexp_extract("_metadata.file_name", r"^1_([0-9]+)_", 1).cast("int").alias("partition"), "offset", "value").collect()
    assert len(files) == len(stored)
    assert {(r.topic, r.partition, r.offset): r.value for r in files} == {k: messages[k] for k in stored}

    ends = {}
    for topic, partition, offset in messages:
        ends[topic, partition] = max(ends.get((topic, partition), 0), offset + 1)
    assert {(r.topic, r.partition): r.next_offset for r in committed_progress(spark, f"{root}/state").collect()} == ends


@pytest.mark.parametrize("split", [1, 2, 3, 7, 1000])
def test_text_files_read_in_splits_give_the_same_rows(spark, tmp_path, split):
    texts = {"1_0_00000000000000000100": b"a\n\nbc\r\n" + b"long row " * 9 + b"\n\n\nend\n", "1_1_00000000000000000007": b"\n",
             "1_2_00000000000000000000": b"", "1_3_00000000000000000005": b"\xff\xfe\nx\n"}
    (tmp_path / "logs").mkdir()
    for name, data in texts.items():
        (tmp_path / "logs" / name).write_bytes(data)
    got = sorted((r.topic, r.partition, r.row_index, r.offset, bytes(r.value)) for r in scan_delimited(spark, str(tmp_path), split_bytes=split).collect())
    assert got == [("logs", int(name[2]), i, int(name[4:]) + i, row) for name, data in texts.items() for i, row in enumerate(data.split(b"\n")[:-1])]


def test_an_unterminated_last_row_fails_the_scan(spark, tmp_path):
    (tmp_path / "logs").mkdir()
    (tmp_path / "logs" / "1_0_00000000000000000100").write_bytes(b"a\nb")
    with pytest.raises(Exception, match="unterminated last row"):
        scan_delimited(spark, str(tmp_path), split_bytes=2).collect()
