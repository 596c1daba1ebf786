"""Epoch unit detection, directory segments and text time parsing."""

from pyspark.sql import functions as F

from logshelf.functions.time import iso8601_ms, leading_datetime_ms, scale_epoch, time_segments


def test_epoch_units(spark):
    df = spark.createDataFrame([(1405911096,), (1405911096123,), (1405911096123000,), (1405911096123000000,),
                                (-5,), (None,)], "t bigint")
    got = [r[0] for r in df.select(scale_epoch(F.col("t"))).collect()]
    assert got == [1405911096000, 1405911096123, 1405911096123, 1405911096123, -5000, None]


def test_segments_utc_and_local(spark):
    df = spark.createDataFrame([(1405911096000,)], "ms bigint")
    row = df.select(time_segments(F.col("ms"), "hour").alias("utc"),
                    time_segments(F.col("ms"), "hour", "Asia/Kolkata").alias("ist"),
                    time_segments(F.col("ms"), "day").alias("day"),
                    time_segments(F.col("ms"), "minute").alias("minute")).first()
    assert row.utc == "dt=2014-07-21/hr=02"
    assert row.ist == "dt=2014-07-21/hr=08"
    assert row.day == "dt=2014-07-21"
    assert row.minute == "dt=2014-07-21/hr=02/min=51"


def test_segments_ignore_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([(1405911096000,)], "ms bigint")
        assert df.select(time_segments(F.col("ms"), "hour")).first()[0] == "dt=2014-07-21/hr=02"
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_iso8601(spark):
    cases = {
        "2014-07-30T10:53:20.001Z": 1406717600001,
        "2001-07-04Z": 994204800000,
        "2016-03-02T18:36:14+00:00": 1456943774000,
        "2006-01-02T23:59:59.999999999Z": 1136246399999,
        "2026-06-03T10:00:00+05:30": 1780461000000,
        "111-11111111": None,
        "2026-06-31T10:00:00Z": None,
        "2026-06-03T10:00:00": None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "s string")
    got = {r.s: r.ms for r in df.select("s", iso8601_ms(F.col("s")).alias("ms")).collect()}
    assert got == cases


def test_leading_datetime(spark):
    cases = {
        "2026-06-04 06:05:52": 1780553152000,
        "  2026-06-04 06:05:52.123 UTC": 1780553152000,
        "2026-06-31 00:00:00": None,
        "2026/06/04": None,
        "": None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "s string")
    got = {r.s: r.ms for r in df.select("s", leading_datetime_ms(F.col("s")).alias("ms")).collect()}
    assert got == cases
    ist = df.where(F.col("s") == "2026-06-04 06:05:52").select(leading_datetime_ms(F.col("s"), "Asia/Kolkata")).first()
    assert ist[0] == 1780553152000 - 5 * 3600 * 1000 - 30 * 60 * 1000
