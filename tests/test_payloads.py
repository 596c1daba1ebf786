"""Binary payload decoders and typed conversion on small made-up payloads."""

import json
import struct

import pytest
from pyspark.sql import functions as F
from logshelf.sources.log import ENVELOPE_DDL


def envelopes(spark, payloads, topic="t"):
    return spark.createDataFrame([(topic, 0, i, None, p, None, []) for i, p in enumerate(payloads)], ENVELOPE_DDL)


def by_offset(df, *cols):
    return [tuple(r[c] for c in cols) for r in df.orderBy("offset").collect()]


def mp_map(items):
    out = bytes([0x80 | len(items)])
    for k, v in items:
        out += bytes([0xA0 | len(k)]) + k.encode() + v
    return out


AVRO_V1 = json.dumps({"type": "record", "name": "P", "fields": [{"name": "id", "type": "long"},
                                                               {"name": "timestamp", "type": "long"}]})
AVRO_V2 = json.dumps({"type": "record", "name": "P", "fields": [
    {"name": "id", "type": "long"}, {"name": "timestamp", "type": "long"},
    {"name": "currency", "type": ["null", "string"]}, {"name": "settled_at", "type": ["null", "string"]}]})


THRIFT = ("enum Status { OK = 0, DEGRADED = 1, OFFLINE = 2 } struct DeviceStatus { 1: i64 timestamp, "
          "2: string device_id, 3: optional string firmware, 4: optional Status status }")


PROTO = "message Metric { string host = 1; uint64 timestamp = 2; double value = 3; }"


ORC = ("struct<user_id:bigint,name:string,age:int,score:double,tags:array<string>,attrs:map<string,string>,"
       "avatar:binary,balance:decimal(12,2),updated:timestamp,status:uniontype<int,string>>")


def test_values_are_carried_over_chunks(spark):
    from logshelf.operators.audit import carried_forward

    rows = spark.createDataFrame([("k", o, o // 10 if o in (3, 95) else None) for o in range(0, 200, 5)] + [("k", 3, 7)], "k string, o bigint, v bigint")
    got = {r.o: r.held and tuple(r.held) for r in carried_forward(rows, ["k"], "o", F.col("v"), "held", chunk=16).collect()}
    assert got == {o: None if o < 3 else (3, 7) if o < 95 else (95, 9) for o in [3, *range(0, 200, 5)]}
