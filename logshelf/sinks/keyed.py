"""Record keys of keyed sequence files, built with Spark expressions.

A record key is a MessagePack map: key 1 holds the offset, key 3 the broker
time in epoch milliseconds (when known), key 2 the message key as binary
(when not empty). Integers take their shortest MessagePack form. The bytes are
assembled with ``hex``/``unhex``/``concat``, so no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _be(v: Column, nbytes: int) -> Column:
    """The low ``nbytes`` bytes of a bigint, big-endian."""
    digits = 2 * nbytes
    return F.unhex(F.substring(F.lpad(F.hex(v), 16, "0"), 17 - digits, digits))


def msgpack_int(v: Column) -> Column:
    """Shortest MessagePack encoding of a bigint."""
    tag = F.unhex
    return (
        F.when((v >= 0) & (v <= 0x7F), _be(v, 1))
        .when((v >= -32) & (v < 0), _be(v, 1))
        .when((v > 0) & (v <= 0xFF), F.concat(tag(F.lit("CC")), _be(v, 1)))
        .when((v > 0) & (v <= 0xFFFF), F.concat(tag(F.lit("CD")), _be(v, 2)))
        .when((v > 0) & (v <= 0xFFFFFFFF), F.concat(tag(F.lit("CE")), _be(v, 4)))
        .when(v > 0, F.concat(tag(F.lit("CF")), _be(v, 8)))
        .when(v >= -128, F.concat(tag(F.lit("D0")), _be(v, 1)))
        .when(v >= -32768, F.concat(tag(F.lit("D1")), _be(v, 2)))
        .when(v >= -2147483648, F.concat(tag(F.lit("D2")), _be(v, 4)))
        .otherwise(F.concat(tag(F.lit("D3")), _be(v, 8)))
    )


def msgpack_bin(b: Column) -> Column:
    """MessagePack binary of a byte string."""
    n = F.length(b).cast("bigint")
    return (F.when(n <= 0xFF, F.concat(F.unhex(F.lit("C4")), _be(n, 1), b))
            .when(n <= 0xFFFF, F.concat(F.unhex(F.lit("C5")), _be(n, 2), b))
            .otherwise(F.concat(F.unhex(F.lit("C6")), _be(n, 4), b)))


def record_key(offset: Column, time_ms: Column, key: Column) -> Column:
    """The MessagePack map ``{1: offset, 3: time, 2: key}`` with absent entries left out."""
    has_time = time_ms.isNotNull()
    has_key = key.isNotNull() & (F.length(key) > 0)
    count = F.lit(1) + has_time.cast("int") + has_key.cast("int")
    header = _be((F.lit(0x80) + count).cast("bigint"), 1)
    one, two, three = F.unhex(F.lit("01")), F.unhex(F.lit("02")), F.unhex(F.lit("03"))
    empty = F.unhex(F.lit(""))
    time_entry = F.when(has_time, F.concat(three, msgpack_int(time_ms))).otherwise(empty)
    key_entry = F.when(has_key, F.concat(two, msgpack_bin(key))).otherwise(empty)
    return F.concat(header, one, msgpack_int(offset), time_entry, key_entry)
