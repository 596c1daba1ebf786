"""Hard negatives, importance resampling and language profiles against plain Python versions, on odd rows."""

from __future__ import annotations

import collections
import hashlib
import math
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from logshelf.llm import hard_negatives, importance, language, queries

NAN, INF = float("nan"), float("inf")


def plain_negatives(rows):
    """All pairs, sorted anchor by anchor."""
    used = {}
    for vec_id, vector, label in rows:
        if label is None or vector is None or any(x is None or not math.isfinite(x) for x in vector):
            continue
        used[vec_id] = ((label + 1) % 10 if vec_id % 7 == 0 else label, np.array([math.floor(256 * x) for x in vector], object))
    out = []
    for anchor in (i for i in used if i % 100 == 0):
        label, vector = used[anchor]
        scored = sorted((-int(vector @ v), i, lab) for i, (lab, v) in used.items() if i != anchor)
        for top, positive, _ in [s for s in scored if s[2] == label][:5]:
            fits = [(s, i) for s, i, lab in scored if lab != label and 30 * -top <= 100 * -s <= 90 * -top][:10]
            out += [(anchor, positive, rank, i, -top, -s) for rank, (s, i) in enumerate(fits, 1)]
    return sorted(out)


def write(spark, tmp_path, **tables):
    for name, table in tables.items():
        table.write.parquet(f"{tmp_path}/{name}.parquet")
    return str(tmp_path)


def vectors(n, seed=1):
    rng = np.random.default_rng(seed)
    centres = rng.standard_normal((10, 8))
    return [(i, (centres[i % 10] + rng.standard_normal(8)).tolist(), i % 10) for i in range(n)]


def test_mined_negatives_equal_those_of_all_pairs(spark, tmp_path):
    rows = vectors(900)
    rows[3] = (3, None, 3)
    rows[4] = (4, [1.0] * 7 + [None], 4)
    rows[5] = (5, [NAN] + [1.0] * 7, 5)
    rows[6] = (6, [INF] + [1.0] * 7, 6)
    rows[8] = (8, rows[8][1], None)
    rows[300] = (300, [0.0] * 8, 0)  # all its scores are 0: ties throughout
    rows[200] = (200, [3000.0] * 8, 0)
    rows += [(1000 + i, rows[17][1], i % 3) for i in range(40)]  # copies of one vector
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, label int").withColumn("rank", F.lit("x"))
    got = queries.mined_negatives(spark, write(spark, tmp_path, embeddings=table.repartition(7)))
    assert sorted(map(tuple, got.collect())) == plain_negatives(rows)


def test_mined_negatives_do_not_depend_on_blocks(spark, monkeypatch):
    rows = vectors(600)
    table = spark.createDataFrame(rows, "id bigint, v array<double>, label int").select("id", "label", hard_negatives.quantized(F.col("v")).alias("vector"))
    once = table.union(table.limit(50))  # repeated rows count once
    expected = sorted(map(tuple, hard_negatives.mine(table, F.col("id") % 10 == 0).collect()))
    monkeypatch.setattr(hard_negatives, "BLOCK_ANCHORS", 8)
    monkeypatch.setattr(hard_negatives, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(hard_negatives, "HELD_BLOCKS", 2)
    assert sorted(map(tuple, hard_negatives.mine(once, F.col("id") % 10 == 0).collect())) == expected
    assert hard_negatives.mine(table.limit(0), F.lit(True)).count() == 0
    assert hard_negatives.mine(table, F.lit(None).cast("boolean")).count() == 0


def features(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return [zlib.crc32(f.encode()) % 10000 for f in words + [f"{a} {b}" for a, b in zip(words, words[1:])]]


ODD_TEXTS = [None, "", " \t\n", "One", "two words", "É ÉCOLE über-alles 中文 x\x00y", "a" * 255, "b" * 256 + " " + "c" * 700, "a b" * 3000,
             "UPPER lower 123 [x] {y} ~", "word " * 19, "word " * 20, "x" * 200 + " " + "y" * 100, "\x7f", "Z" * 100_000]


def test_feature_hashes_equal_those_of_each_feature():
    texts = [t or "" for t in ODD_TEXTS]
    data = np.frombuffer("".join(texts).encode(), np.uint8)
    bounds = np.cumsum([0] + [len(t.encode()) for t in texts])
    got = collections.defaultdict(list)
    for home, single, linked, double in importance.hashed_words(data, bounds):
        for h, s, more, d in zip(home.tolist(), single.tolist(), linked, double.tolist()):
            got[h] += [s % 10000] + [d % 10000] * bool(more)
    for i, text in enumerate(texts):
        assert sorted(got[i]) == sorted(features(text)), text[:50]


def test_long_texts_are_hashed_in_pieces(monkeypatch):
    text = " ".join(f"w{i % 977}" for i in range(30_000))
    data, bounds = np.frombuffer(text.encode(), np.uint8), np.array([0, len(text)])
    whole = collections.Counter(features(text))
    monkeypatch.setattr(importance, "WORD_BYTES", 1000)
    got = collections.Counter()
    for _, single, linked, double in importance.hashed_words(data, bounds):
        got.update((single % 10000).tolist())
        got.update((double[linked] % 10000).tolist())
    assert got == whole


def test_resampled_documents_equal_a_plain_version(spark, tmp_path):
    rng = np.random.default_rng(5)
    texts = ODD_TEXTS + [" ".join(f"t{x}" for x in rng.integers(0, 300, n)) for n in rng.integers(1, 90, 400)]
    target = [" ".join(f"t{x}" for x in rng.integers(0, 60, 50)) for _ in range(20)] + [None, ""]
    docs = spark.createDataFrame([(i, t, "s", 0) for i, t in enumerate(texts)], "doc_id bigint, text string, score string, rank int")
    bench = spark.createDataFrame([(t,) for t in target], "text string")
    folder = write(spark, tmp_path, documents=docs.repartition(5), benchmark=bench)
    source, wanted = (collections.Counter(f for t in many for f in features(t)) for many in (texts, target))
    s, t = source.total(), wanted.total()
    gain = lambda b: math.floor(1000 * math.log((wanted[b] + 1) * (s + 10000) / ((source[b] + 1) * (t + 10000))))
    expected = {}
    for i, text in enumerate(texts):
        found = features(text)
        weight = sum(map(gain, found)) // len(found) if found else 0
        h = int(hashlib.sha256(f"7:{i}".encode()).hexdigest()[:8], 16)
        expected[i] = [len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), None]
    able = sorted((i for i in expected if expected[i][0] >= 39), key=lambda i: (-expected[i][2], i))
    for rank, i in enumerate(able[:25 * len(able) // 100], 1):
        expected[i][3] = rank
    got = queries.resampled_documents(spark, folder).collect()
    assert {r.doc_id: list(r[1:]) for r in got} == expected and len(got) == len(texts)


def test_resampling_of_repeated_rows_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a few words " * 10)] * 40 + [(None, "more words " * 10)], "doc_id bigint, text string")
    got = importance.resample(docs, docs.limit(0)).collect()
    assert sorted(r["rank"] for r in got if r["rank"]) == list(range(1, 11)) and len(got) == 41
    assert importance.resample(docs.limit(0), docs).count() == 0


@pytest.fixture(scope="module")
def spoken(spark, data_root):
    return spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")


def test_languages_of_held_out_documents(spark, medium, spoken):
    got = queries.document_languages(spark, medium).join(spoken.select("doc_id", "lang", "text"), "doc_id").collect()
    held = [r for r in got if r.held_out and r.lang and len(re.findall("[^\\W\\d_]", r.text or "")) >= 20]
    assert len(got) == spoken.count() and len(held) > 200
    assert sum(r.lang_pred == r.lang for r in held) / len(held) > 0.97
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 3 == 1) and 0 <= r.score <= 1 for r in got)


def test_languages_of_odd_texts(spark, spoken):
    known = language.learn(spoken, F.lit(True))
    texts = [None, "", "123 !?", "\u0000", "The cat and the dog went with them to the house. " * 40_000, "中文字符", "a"]
    rows = spark.createDataFrame([(i, t, "zz") for i, t in enumerate(texts)], "doc_id bigint, text string, lang_pred string")
    got = [r.x for r in rows.select("doc_id", language.identify(F.col("text"), known).alias("x")).orderBy("doc_id").collect()]
    assert [r.lang_pred for r in got[:5]] == ["und"] * 4 + ["en"]
    assert all(r.lang_pred in known.languages for r in got[5:])
    nothing = language.learn(spoken.limit(0), F.lit(True))
    assert rows.select(language.identify(F.col("text"), nothing).alias("x")).where("x.lang_pred = 'und' AND x.score = 0").count() == len(texts)


def test_text_profiles_equal_sums_of_bound_letters():
    first, second, third = language.letter_vectors()
    texts = ["Ab, ba b", "", "ab  AB", "é"]
    code = lambda c: 1 + ord(c) % language.LETTERS if c.isalpha() else 0
    for text, got in zip(texts, language.profiles(texts)):
        spaced = re.sub(r"[^a-zé]+", " ", f" {text.lower()} ")
        total = np.zeros(language.WIDTH)
        for a, b, c in zip(spaced, spaced[1:], spaced[2:]):
            if b != " ":
                total += first[code(a)].astype(int) * second[code(b)] * third[code(c)]
        assert (total == got).all()
