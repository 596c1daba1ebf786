"""Very long texts: runs of blanks in packing, and texts full of made-up credentials in the search for secrets."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from logshelf.llm import packing, secrets

FOLDER = os.environ.get("TOKENIZER_DIR", "")


@pytest.mark.skipif(not FOLDER, reason="no tokenizer files")
def test_long_runs_of_blanks_are_packed(spark):
    texts = [" " * 1_000_000, "a" + "\n" * 300_000 + "b", "plain text. " * 20, "x" * 200_000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    tokenizer = Tokenizer.from_file(f"{FOLDER}/byte_bpe_50k.json")
    got = {}
    for piece in sorted(packing.pack_documents(docs, f"{FOLDER}/byte_bpe_50k.tiktoken").collect(), key=lambda p: (p.doc_id, p.start)):
        got[piece.doc_id] = got.get(piece.doc_id, b"") + piece.ids
    for i, text in enumerate(texts):
        expected = np.array(tokenizer.encode(text, add_special_tokens=False).ids + [0], "<u4")
        assert zlib.crc32(got[i]) == zlib.crc32(expected.tobytes())


def test_texts_full_of_secrets_are_searched_and_masked(spark):
    draw = random.Random(4)
    text = "é " + " ".join(f"{draw.getrandbits(128):032x}" for _ in range(60_000)) + " end"  # made-up hexadecimal keys
    docs = spark.createDataFrame([(1, text), (2, "nothing here"), (3, None)], "doc_id bigint, text string")
    scanned = secrets.scan(docs, secrets.rarity_limits(docs))
    got = {r.doc_id: r for r in scanned.select("record.doc_id", "spans", secrets.masked(F.col("record.text"), F.col("spans")).alias("masked")).collect()}
    assert [(s.start, s.end) for s in got[1].spans] == [(2 + 33 * i, 34 + 33 * i) for i in range(60_000)]
    assert got[1].masked == "é " + "[secret] " * 60_000 + "end"
    assert got[2].masked == "nothing here" and got[3].masked is None and not got[2].spans
