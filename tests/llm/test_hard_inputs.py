"""Inputs that once gave too little or took too long: link lists, deep pages, tokens that always come together, lonely vectors."""

from __future__ import annotations

import time

import numpy as np
from pyspark.sql import functions as F

from logshelf.llm import extract, neighbours, urls


def test_lists_of_links_in_an_article_are_kept():
    story = [f"Paragraph {i} of the story, with a comma, and some more words to read." for i in range(8)]
    sources = [f"Source number {i}" for i in range(4)]
    page = ("<body><nav><ul><li><a href='/'>Home</a></li></ul></nav><article>" + "".join(f"<p>{p}</p>" for p in story)
            + "<h2>Sources</h2><ul>" + "".join(f"<li><a href='/{s}'>{s}</a></li>" for s in sources) + "</ul></article></body>")
    assert extract.main_blocks(page) == [*story, "Sources", *sources]


def test_deeply_nested_pages_take_time_by_their_size():
    begin = time.process_time()
    assert len(extract.main_blocks("<div>Some words, and more." * 50_000)) == 50_000
    extract.main_blocks("<div class='menu'><header>Some words" * 25_000 + "</p></section>" * 50_000)
    assert time.process_time() - begin < 20


def test_thirty_tokens_that_always_come_together_are_mined(spark):
    common = [f"part{chr(97 + i)}x" for i in range(26)] + ["one", "two", "three", "four"]
    rows = [("http://x.org/" + "/".join(common), True)] * 60 + [("http://y.org/rare/win", True)] * 5
    rows += [("http://y.org/rare/news", False), ("http://y.org/fine/win", False)] * 20
    mined = urls.mine_rules(spark.createDataFrame(rows, "url string, bad boolean"))
    assert {tuple(sorted(rule)) for rule in mined} == {(f"path:{word}",) for word in common} | {("host:x",), ("path:rare", "path:win")}


def test_every_query_gets_its_neighbours_however_small_its_lists(spark):
    rng = np.random.default_rng(2)
    x = np.repeat(np.eye(12), 60, axis=0) + 0.01 * rng.standard_normal((720, 12))
    x = np.concatenate([x, -np.eye(12)[:2]])  # far from all others
    vectors = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id bigint, vector array<double>")
    index = neighbours.Index(np.concatenate([np.eye(12), -np.eye(12)[:2]]), np.linalg.qr(rng.standard_normal((12, 12)))[0], 1)
    got = neighbours.nearest(vectors, vectors.where("vec_id >= 718"), index).collect()
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    for query in (718, 719, 720, 721):
        score = unit @ unit[query]
        score[query] = -2
        hits = sorted((r.rank, r.vec_id) for r in got if r.query_id == query)
        assert len(hits) == 5 and [h[0] for h in hits] == [1, 2, 3, 4, 5]
        assert np.allclose(sorted(score[[h[1] for h in hits]]), np.sort(score)[-5:])
    assert neighbours.nearest(vectors.limit(3), vectors.limit(3), index).where(F.col("rank") <= 2).count() == 6
