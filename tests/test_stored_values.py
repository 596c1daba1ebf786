"""What written files and decoded columns hold, against rows worked out by hand."""

from __future__ import annotations

import glob
import gzip
import math
import struct

from pyspark.sql import functions as F
from logshelf.plans import archive, files
from logshelf.plans.event_time import event_time_rows


def test_files_from_the_cut_over_day_on_change_only_their_bucket(spark, tmp_path):
    old, new = "s3a://lake-archive-07", "s3a://lake-archive-08"
    name = "1_3_00000000000000000042.gz"
    keys = [f"raw_logs/events/web_events/dt=2026-06-0{day}/hr=01/{name}" for day in (4, 5)]
    keys += ["ab12/" + key.replace("web_events", "telemetry") for key in keys] + [f"raw_logs/events/web_events/other/{name}"]
    table = spark.createDataFrame([(f"{old}/{key}", 1) for key in keys], "path string, length bigint")
    table.withColumn("modification_time", F.timestamp_seconds(F.lit(0))).write.parquet(f"{tmp_path}/archive_files.parquet")
    got = {r.path: tuple(r[1:]) for r in archive.cut_over_root(spark, str(tmp_path)).collect()}
    stays, moves = f"{old}/raw_logs", f"{new}/raw_logs"
    assert [got[f"{old}/{key}"] for key in keys] == [
        (stays, f"{old}/{keys[0]}", False), (moves, f"{new}/{keys[1]}", False),
        (stays, f"{old}/{keys[2]}", False), (moves, f"{new}/{keys[3]}", False), (None, None, True)]


def test_every_format_and_codec_holds_all_messages(spark, small, tmp_path):
    got = files.write_compressed(spark, small, out=str(tmp_path)).collect()
    stored = event_time_rows(spark, small, "value").where("NOT rejected")
    count = stored.count()
    assert len(got) == 12 and all(r.rows == count for r in got)
    assert {r.codec: r.extension for r in got} == {"gzip": ".gz", "snappy": ".snappy", "lz4": ".lz4", "none": ""}
    assert {r.codec: r.effective_codec for r in got if r.format == "orc"} == {"gzip": "zlib", "snappy": "snappy", "lz4": "lz4", "none": "none"}
    payloads = sorted(bytes(r.value) for r in stored.select("value").collect())
    for kind in ("parquet_gzip", "orc_snappy", "orc_none", "parquet_lz4"):
        back = spark.read.option("recursiveFileLookup", "true").format(kind.split("_")[0]).load(f"{tmp_path}/{kind}")
        assert sorted(bytes(r.value) for r in back.select("value").collect()) == payloads
    lines = b"".join(gzip.open(path).read() for path in glob.glob(f"{tmp_path}/text_gzip/**/*.gz", recursive=True))
    assert sorted(lines.split(b"\n")) == sorted(b"\n".join([*payloads, b""]).split(b"\n"))
