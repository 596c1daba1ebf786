"""Replay archived columnar rows as payload bytes of their original wire format.

Rows read back from a Parquet (or Avro) archive are re-encoded as Protobuf,
Thrift or registry-framed Avro payloads, so they can be sent to a topic again
or compared byte for byte with the originals. The stored offset travels with
each row, so replayed messages keep their true offsets.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logshelf.functions import codecs

ENCODINGS = ("protobuf", "thrift", "avro")


def replay_payloads(rows: DataFrame, encoding: str, definition: str | dict[int, str]) -> DataFrame:
    """``topic, partition, offset, value`` with ``value`` re-encoded from the row's fields.

    ``definition`` is the message or struct text for Protobuf and Thrift, and
    ``schema_id -> Avro schema`` for Avro (rows need ``schema_id``).
    """
    if encoding not in ENCODINGS:
        raise ValueError(f"encoding must be one of {ENCODINGS}")
    fields = [c for c in rows.columns if c not in ("topic", "partition", "offset", "event_ms", "segments")]

    @F.pandas_udf("binary")
    def encode(record: pd.DataFrame) -> pd.Series:
        if encoding == "protobuf":
            cls = codecs.protobuf_message_class(definition)
            names = [f.name for f in cls.DESCRIPTOR.fields]
        elif encoding == "thrift":
            spec = codecs.thrift_struct_fields(definition)
        else:
            parsed = {sid: codecs.avro_fields(d) for sid, d in definition.items()}
        out = []
        for rec in record.to_dict("records"):
            rec = {k: (None if isinstance(v, float) and pd.isna(v) else v) for k, v in rec.items()}
            rec = {k: (v.item() if hasattr(v, "item") else v) for k, v in rec.items()}
            if encoding == "protobuf":
                msg = cls()
                for n in names:
                    if rec.get(n) is not None:
                        value = rec[n]
                        if n in ("timestamp",) and value < 0:
                            value += 1 << 64
                        setattr(msg, n, value)
                out.append(msg.SerializeToString())
            elif encoding == "thrift":
                out.append(codecs.thrift_encode(rec, spec))
            else:
                sid = int(rec["schema_id"])
                out.append(codecs.avro_framed(sid, rec, parsed[sid]))
        return pd.Series(out)

    return rows.select("topic", "partition", "offset", encode(F.struct(*fields)).alias("value"))
