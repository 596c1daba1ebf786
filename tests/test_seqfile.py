"""SequenceFile encoding: fixed vectors, round trips and Hadoop's own reader."""

import pytest

from logshelf.sinks import seqfile

RECORDS = [(23232, bytes([23, 45, 40, 10, 122])), (23233, bytes([2, 3, 4, 5])), (5_000_000_000, b""),
           (7, b"x" * 3000)]


@pytest.mark.parametrize("value", [0, 1, -1, 127, -112, 128, -113, 255, 256, 65535, 2**31, -(2**40), 2**62])
def test_vlong_round_trip(value):
    encoded = seqfile.write_vlong(value)
    assert seqfile.read_vlong(encoded, 0) == (value, len(encoded))


def test_vlong_fixed_bytes():
    assert seqfile.write_vlong(5) == b"\x05"
    assert seqfile.write_vlong(200) == b"\x8f\xc8"
    assert seqfile.write_vlong(-200) == b"\x87\xc7"


@pytest.mark.parametrize("compress", [True, False])
def test_hadoop_reads_our_files(spark, tmp_path, compress):
    data = seqfile.encode(((seqfile.encode_long(o), seqfile.encode_bytes(v)) for o, v in RECORDS),
                          seqfile.LONG_WRITABLE, seqfile.BYTES_WRITABLE, compress, "seed")
    assert data[:4] == b"SEQ\x06"
    path = tmp_path / "f"
    path.write_bytes(data)
    got = spark.sparkContext.sequenceFile(str(path), "org.apache.hadoop.io.LongWritable",
                                          "org.apache.hadoop.io.BytesWritable").collect()
    assert [(k, bytes(v)) for k, v in got] == RECORDS
    decoded = [(seqfile.unwrap_long(k), seqfile.unwrap_bytes(v)) for k, v in seqfile.decode(data)]
    assert decoded == RECORDS


def test_same_input_same_bytes():
    a = seqfile.encode([(b"k", b"v")], seqfile.BYTES_WRITABLE, seqfile.BYTES_WRITABLE, True, "name")
    b = seqfile.encode([(b"k", b"v")], seqfile.BYTES_WRITABLE, seqfile.BYTES_WRITABLE, True, "name")
    assert a == b
