"""Routers on small made-up envelopes, including malformed payloads."""

from pyspark.sql import functions as F

from logshelf.operators import routing
from logshelf.sources.log import ENVELOPE_DDL


def envelopes(spark, payloads, topic="t", timestamps=None):
    rows = []
    for i, p in enumerate(payloads):
        value = None if p is None else (p if isinstance(p, bytes) else p.encode("utf-8"))
        ts = None if timestamps is None else timestamps[i]
        rows.append((topic, 0, i, None, value, ts, []))
    return spark.createDataFrame(rows, ENVELOPE_DDL)


def by_offset(df, *cols):
    return [tuple(r[c] for c in cols) for r in df.orderBy("offset").collect()]


def test_json_epoch_units_and_failures(spark):
    payloads = [
        '{"timestamp": "1405911096"}',
        '{"timestamp": "1405911096123"}',
        '{"timestamp": "1405911096123.0"}',
        '{"timestamp": 1405911096123000}',
        '{"other": 1}',
        '{"timestamp": null}',
        "",
        None,
        "[1, 2]",
        '{"timestamp": "n/a"}',
        '{"timestamp": 17',
    ]
    df = envelopes(spark, payloads)
    lax = by_offset(routing.route_json_epoch(df, "timestamp", required=False, grain="day"), "event_ms", "rejected")
    assert lax == [(1405911096000, False), (1405911096123, False), (1405911096123, False),
                   (1405911096123, False), (0, False), (0, False), (None, True), (None, True),
                   (None, True), (None, True), (0, False)]
    strict = by_offset(routing.route_json_epoch(df, "timestamp", required=True), "rejected")
    assert [r[0] for r in strict][-1] is True
    assert [r[0] for r in strict][4] is False


def test_json_epoch_dotted_name_is_one_key(spark):
    df = envelopes(spark, ['{"a.b": 1405911096, "a": {"b": 1}}', '{"a": {"b": 1405911096}}'])
    whole = by_offset(routing.route_json_epoch(df, "a.b"), "event_ms")
    nested = by_offset(routing.route_json_epoch(df, "a.b", separator="."), "event_ms")
    assert whole == [(1405911096000,), (0,)]
    assert nested == [(1000,), (1405911096000,)]


def test_text_regex(spark):
    lines = ["10.0.0.1 - 1442960340 GET / 200 1 \"x\"", "10.0.0.1 - A1442960340 GET / 200 1",
             "bad", None, "10.0.0.1 - 1442960340 GET /\n", "a b 1442960340 c\nd"]
    got = by_offset(routing.route_text_regex(envelopes(spark, lines)), "event_ms", "rejected")
    assert got == [(1442960340000, False), (None, True), (None, True), (None, True),
                   (1442960340000, False), (None, True)]


def test_json_date(spark):
    payloads = ['{"created_at": "2014-10-25 01:02:03"}', '{"created_at": "  2026-06-04 06:05:52 UTC"}',
                '{"created_at": "2026-06-31 00:00:00"}', '{"created_at": "2026/06/04"}', "[]", None]
    got = by_offset(routing.route_json_date(envelopes(spark, payloads), "created_at"), "segments")
    assert [g[0] for g in got] == ["dt=2014-10-25", "dt=2026-06-04", "dt=1970-01-01", "dt=1970-01-01",
                                   "dt=1970-01-01", "dt=1970-01-01"]


def test_split_by_field(spark):
    payloads = ['{"type": "event1", "timestamp": "1405911096000"}', '{"type": "a/b", "timestamp": 1}',
                '{"timestamp": 1}', '{"type": "x"}', '{"type": "x", "timestamp": "soon"}', "7"]
    out = routing.split_json_by_field(envelopes(spark, payloads), "type", "timestamp", grain="day")
    got = by_offset(out, "split_value", "segments", "rejected")
    assert got[0] == ("event1", "event1/dt=2014-07-21", False)
    assert got[1] == ("a/b", "a/b/dt=1970-01-01", False)
    assert [g[2] for g in got[2:]] == [True, True, True, True]


def test_broker_time_and_offset(spark):
    from datetime import datetime, timezone

    ts = [datetime(2014, 7, 21, 2, 51, 36, tzinfo=timezone.utc), None]
    df = envelopes(spark, ["x", "y"], timestamps=ts)
    got = by_offset(routing.route_by_broker_time(df, "hour"), "event_ms", "segments")
    assert got == [(1405911096000, "dt=2014-07-21/hr=02"), (-1000, "dt=1969-12-31/hr=23")]
    big = spark.createDataFrame([("t", 0, 12_345_678_901, None, None, None, None)], ENVELOPE_DDL)
    assert routing.route_by_offset(big).first().segments == "offset=12340000000"


def test_telemetry_routes(spark):
    # Made-up telemetry events for the test.
    prefixes = spark.createDataFrame([("ME_WORKFLOW_SUMMARY", "summary"), ("DEFAULT", "raw")],
                                     "event_id string, prefix string")
    base = '"eid": "ME_WORKFLOW_SUMMARY", "ets": "2014-07-30 22:53:20"'
    payloads = [
        "{" + base + ', "derivedlocationdata": {"state": "Karnataka"}}',
        '{"eid": "IMPRESSION", "ets": "2014-10-25 00:00:00"}',
        '{"eid": "ME_WORKFLOW_SUMMARY", "ets": "2014/10/25"}',
        "{" + base + ', "context": {"channel": ""}}',
        "{" + base + ', "dimensions": {"channel": "test-channel"}}',
        '{"ets": 1406760800000}',
        "{" + base + ', "data": {"id": "t-1", "type": "form"}, "context": {"channel": "c/h"}}',
    ]
    df = envelopes(spark, payloads)
    event_type = [r[0] for r in by_offset(routing.route_by_event_type(df, prefixes), "segments")]
    assert event_type[:3] == ["summary/2014-07-31", "raw/2014-10-25", "raw/1970-01-01"]
    assert event_type[5] == "raw/1970-01-01"
    channel = [r[0] for r in by_offset(
        routing.route_by_channel(df, prefixes, channel_paths=("context.channel", "dimensions.channel",
                                                              )), "segments")]
    assert channel[3] == "summary/others/2014-07-31"
    assert channel[4] == "summary/test-channel/2014-07-31"
    assert channel[2] == "1970-01-01"
    tenant = [r[0] for r in by_offset(routing.route_by_tenant(df, prefixes), "segments")]
    assert tenant[6] == "t-1/form/ch/2014-07-31"
    assert tenant[0] == "1970-01-01"


def test_select_topics(spark):
    from logshelf.sources.log import select_topics

    df = spark.createDataFrame([(t, 0, 0, None, None, None, None) for t in ["web_events", "audit_log", "metrics_pb",
                                                                            "web_EVENTS"]], ENVELOPE_DDL)
    allowed = sorted(r.topic for r in select_topics(df, allow=r".*_(events|log)").collect())
    assert allowed == ["audit_log", "web_events"]
    named = sorted(r.topic for r in select_topics(df, names=["metrics_pb"], allow=".*").collect())
    assert named == ["metrics_pb"]
    denied = sorted(r.topic for r in select_topics(df, deny="metrics_pb").collect())
    assert denied == ["audit_log", "web_EVENTS", "web_events"]
    import pytest

    with pytest.raises(ValueError):
        select_topics(df, allow="a", deny="b")
    assert F is not None


def test_json_date_with_other_patterns(spark):
    payloads = ['{"d": "2014/10/25"}', '{"d": "02001.July.04 AD 12:08 PM"}', '{"d": "2006-01-02T15:04:05Z"}',
                '{"d": "11111111"}']
    patterns = ["yyyy/MM/d", "yyyyy.MMMMM.dd GGG hh:mm aaa", "yyyy-MM-dd'T'HH:mm:ss", "yyyy-MM-dd HH:mm:ss"]
    expected = ["dt=2014-10-25", "dt=2001-07-04", "dt=2006-01-02", "dt=1970-01-01"]
    for payload, pattern, want in zip(payloads, patterns, expected):
        df = envelopes(spark, [payload])
        assert routing.route_json_date(df, "d", in_pattern=pattern).first().segments == want


def test_normalize_envelopes(spark):
    from logshelf.sources.log import normalize_envelopes

    df = spark.createDataFrame([("t", 0, 1, None, None, None, None), ("t", 0, 2, b"k", b"v", None, [])],
                               ENVELOPE_DDL)
    rows = normalize_envelopes(df).orderBy("offset").collect()
    assert (bytes(rows[0].key), bytes(rows[0].value), rows[0].headers) == (b"", b"", [])
    assert (bytes(rows[1].key), bytes(rows[1].value)) == (b"k", b"v")
