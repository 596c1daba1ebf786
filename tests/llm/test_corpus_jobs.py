"""The training-data jobs on small rows, against plain Python versions of what they promise."""

from __future__ import annotations

import collections
import hashlib
import os
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from logshelf.context import new_work_root
from logshelf.llm import extract, links, mixing, neardup, neighbours, packing, quality, secrets, sharding, urls, warc, words

WORD = re.compile(r"[^ \t-\r]+")
VOCABULARY = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.tiktoken")
PROSE = "the quick brown fox jumps over the lazy dog and runs far away from every single hunter in these old woods ".split()


def prose(seed: int, n: int) -> str:
    rng = np.random.default_rng(seed)
    return " ".join(f"{PROSE[i]}{j}" for i, j in zip(rng.integers(0, len(PROSE), n), rng.integers(0, 50, n)))


@pytest.fixture(scope="module")
def docs(spark):
    """Odd rows: NULLs, empty and blank texts, copies, a long text, and columns named like the jobs' own."""
    base = prose(1, 200)
    rows = [(1, base, "a"), (2, base, "a"), (3, base.upper(), "b"), (4, base + " one more end", None), (5, None, "a"), (6, "", "b"),
            (7, " \t\n", "c"), (8, "two words", "c"), (9, "TWO\twords ", "c"), (10, prose(2, 30_000), "a"), (11, "x\x1cy é\u00a0z", None)]
    rows += [(20 + i, prose(10 + i, 80), "a") for i in range(40)]
    return spark.createDataFrame([(i, t, s, len(t or ""), 7, "k") for i, t, s in rows],
                                 "doc_id bigint, text string, source string, n_chars bigint, shard int, record string")


def empty(docs):
    return docs.limit(0)


def test_word_counts_and_prefixes(docs):
    got = docs.select("text", words.count_words(F.col("text")).alias("n"), words.first_words(F.col("text"), F.lit(2)).alias("two")).collect()
    for text, n, two in got:
        assert n == len(WORD.findall(text or ""))
        assert text is None or WORD.findall(two) == WORD.findall(text)[:2]


def test_shards_hold_every_row_once_in_gapless_slots(spark, docs):
    for table in (docs, docs.union(docs.limit(3)), empty(docs)):
        path = new_work_root(spark, "shards-test")
        sharding.write_shards(table, path, "doc_id", 4, seed=3, weight=F.coalesce(F.length("text"), F.lit(0)), bucket_bytes=30_000)
        got = sharding.read_shards(spark, path, table.schema).collect()
        assert sorted((r.record for r in got), key=repr) == sorted(table.collect(), key=repr)
        slots = collections.defaultdict(list)
        for r in got:
            slots[r.shard].append(r.slot)
        assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_one_more_shard_only_takes_rows(spark):
    rows = spark.range(3000).select(sharding.shard_of(F.col("id"), 7).alias("a"), sharding.shard_of(F.col("id"), 8).alias("b")).collect()
    assert all(r.a == r.b or r.b == 7 for r in rows)
    assert min(collections.Counter(r.a for r in rows).values()) > 300


def test_mix_meets_capped_targets(docs):
    sized = docs.select("doc_id", "source", words.count_words(F.col("text")).alias("size"), mixing.draw(1, F.col("doc_id")).alias("draw"))
    out = mixing.take(sized, mixing.cuts(sized, (5.0, 2.0, 1.0), 1.5, 2.0), F.col("source"), F.col("draw"), F.col("size")).collect()
    sizes, taken = collections.Counter(), collections.Counter()
    for r in out:
        sizes[r.source] += r["size"]
        taken[r.source] += r.taken
        assert 0 <= r.taken <= 2 * r["size"]
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}
    target, open_, left = {}, set(order), 1.5 * sum(sizes.values())
    while True:  # share by weight, cap, share the excess again
        level = left / sum(weight[s] for s in open_)
        over = {s for s in open_ if weight[s] * level > 2 * sizes[s]}
        if not over:
            break
        for s in over:
            target[s] = 2.0 * sizes[s]
            left -= target[s]
        open_ -= over
    target |= {s: weight[s] * level for s in open_}
    for r in out:
        assert r.mix.target == pytest.approx(target[r.source])
    assert all(abs(taken[s] - target[s]) <= 1 for s in order)


def test_mixed_documents_follow_the_budget(docs):
    out = mixing.mixed(docs, words.count_words, (5.0, 2.0, 1.0), 1.5, 2.0)
    assert out.columns == docs.columns
    total = sum(len(WORD.findall(r.text)) for r in out.collect())
    assert abs(total - 1.5 * sum(len(WORD.findall(r.text or "")) for r in docs.collect())) <= 4
    assert mixing.mixed(empty(docs), words.count_words, (1.0,), 1.5, 2.0).count() == 0


def test_packing_keeps_every_token_once(docs):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(VOCABULARY.replace(".tiktoken", ".json"))
    tokenizer.encode_special_tokens = True  # a document that spells out a special token holds ordinary text
    docs = docs.union(docs.where("doc_id = 8").withColumns({"doc_id": F.lit(12), "text": F.lit("one<|endoftext|> two <|endoftext|>")}))
    pieces = packing.pack_documents(docs.coalesce(1), VOCABULARY).collect()
    parts, filled = collections.defaultdict(list), collections.defaultdict(list)
    for p in pieces:
        ids = np.frombuffer(p.ids, "<u4").tolist()
        parts[p.doc_id].append((p.start, ids, p.doc_tokens))
        filled[p.sequence_id].append((p.offset, len(ids)))
    for row in docs.collect():
        found = [i for _, ids, _ in sorted(parts[row.doc_id]) for i in ids]
        assert found == tokenizer.encode(row.text or "", add_special_tokens=False).ids + [0]
        assert {total for _, _, total in parts[row.doc_id]} == {len(found)}
    for spans in filled.values():
        spans.sort()
        assert [o for o, _ in spans] == np.cumsum([0] + [n for _, n in spans])[:-1].tolist()
    lengths = [sum(n for _, n in spans) for spans in filled.values()]
    assert max(lengths) <= 1024 and sum(lengths) > 0.97 * 1024 * (len(lengths) - 1)
    assert packing.pack_documents(empty(docs), VOCABULARY).count() == 0


def test_cuts_cost_as_little_as_by_trying_all():
    rng = np.random.default_rng(0)
    for _ in range(50):
        places = np.concatenate(([0], np.cumsum(rng.integers(1, 6, 12))))
        fines = rng.integers(0, 5, 13)
        cost = [0.0] + [np.inf] * 12
        for j in range(1, 13):
            cost[j] = min(cost[i] + 10 - (places[j] - places[i]) + fines[j] for i in range(j) if places[j] - places[i] <= 10)
        cuts = packing.choose_cuts(places, fines, 10)
        assert sum(10 - (places[b] - places[a]) + fines[b] for a, b in zip(cuts[:-1], cuts[1:])) == cost[-1]


def plain_statistics(text):
    found = WORD.findall(text or "")
    windows = collections.Counter(zip(found, found[1:], found[2:]))
    again = {i + k for i in range(len(found) - 2) if windows[tuple(found[i:i + 3])] > 1 for k in range(3)}
    lines = [line for line in (text or "").split("\n") if WORD.search(line)]
    return (len(found), sum(map(len, found)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(again))


def test_text_statistics(docs):
    for text in [r.text for r in docs.collect()] + ["a b c a b c\na b\n\na b\n #x|", "a a a a a"]:
        assert quality.text_statistics(text)[:5] == plain_statistics(text)


def test_learned_rules_find_junk_on_held_out_rows(spark):
    shout = lambda i: " ".join(w.upper() + "!!" for w in prose(i, 90).split())
    table = spark.createDataFrame([(i, shout(i) if i % 5 == 0 else prose(i, 90)) for i in range(400)], "doc_id bigint, text string")
    labels = spark.createDataFrame([(i, int(i % 5 > 0)) for i in range(200)] + [(None, 1), (999, 0), (3, None)], "doc_id bigint, quality int")
    rules = quality.fit_rules(table, labels)
    held = quality.judge(table.where("doc_id >= 200"), rules).select("record.doc_id", "kept").collect()
    assert rules and all(r.kept == (r.doc_id % 5 > 0) for r in held)
    assert quality.fit_rules(table, labels.limit(0)) == []


PAGE = """<!DOCTYPE html><html><head><title>No</title><style>p{}</style><script>var t="</p>";</script></head><body>
<nav><ul><li><a href="/">Home</a></li></ul></nav><div class="ad">Buy, now, this, fine, thing.</div>
<article><h1>Fish &amp; chips</h1><p><b>First line,<br>second&nbsp;line.<p>Another   paragraph, with commas, and <a href="x">a link</a>.</p>
<form><p>Your mail, please, here</p></form></article><section id="comments"><p>I disagree, strongly, with all, of it.</p></section>
<footer>&copy; someone, somewhere</footer></body></html>"""


def test_main_text_leaves_the_surroundings_out(spark):
    pages = spark.createDataFrame([(PAGE,), (None,), ("",), ("plain text",), (PAGE[:PAGE.index("Another") + 7],), ("<p>" * 3000,)], "html string")
    got = [r[0] for r in pages.select(extract.main_text(F.col("html"))).collect()]
    assert got[0] == "Fish & chips\n\nFirst line, second line.\n\nAnother paragraph, with commas, and a link."
    assert got[1:] == ["", "", "plain text", "Fish & chips\n\nFirst line, second line.\n\nAnother", ""]


def test_layout_wrappers_named_like_surroundings_keep_their_article():
    paragraphs = [f"Paragraph {i} of the story, with a comma, and some more words to read." for i in range(6)]
    story = "".join(f"<p>{p}</p>" for p in paragraphs)
    comments = "<div id='comments'>" + "<div class='comment'><p>I disagree, strongly, with all, of it.</p></div>" * 40 + "</div>"
    side = "<div class='sidebar'><p>Buy, now, this, fine, thing.</p></div>"
    for name in ("content-sidebar-wrap", "has-sidebar", "no-sidebar", "with-header"):
        for body in (f"<article>{story}</article>", f"<main><div class='with-header'>{story}</div></main>", f"<div>{story}</div>", story):
            assert extract.main_blocks(f"<body><div class='{name}'>{body}{side}</div></body>") == paragraphs
        assert extract.main_blocks(f"<body><div class='{name}'><article>{story}</article>{side}{comments}</div></body>") == paragraphs


def test_short_parts_of_an_article_are_kept():
    story = [f"Paragraph {i} of the story, with a comma, and some more words to read." for i in range(20)]
    body = "".join(f"<p>{p}</p>" for p in story)
    links = "<div><a href='/1'>One more story</a> <a href='/2'>And another one</a></div>"
    for tag in ("article", "main"):
        for inner in (f"<div class='body'>{body}</div>", f"<div><div class='body'>{body}</div></div>"):
            page = (f"<body><{tag}><header class='entry-header'><h1>Title</h1></header><div>In short.</div>{inner}"
                    f"<section><p>A short end.</p></section>{links}Bare words.</{tag}><div>Elsewhere.</div></body>")
            assert extract.main_blocks(page) == ["Title", "In short.", *story, "A short end.", "Bare words."]


def test_archives_round_trip(spark):
    same = "<p>é" + "x" * 2000
    rows = [(1, "http://a/1", same), (2, "http://a/2?q=ü x", same), (3, None, "small"), (4, "http://[bad", "small"), (5, "http://a/5", None),
            (6, "http://a/6", "WARC/1.1\r\n\r\nContent-Length: 9"), (None, "http://a/7", same)]
    pages = spark.createDataFrame([(*r, "k") for r in rows], "page_id bigint, url string, html string, digest string")
    path = new_work_root(spark, "warc-test")
    warc.write_archives(warc.mark_revisits(pages), path, "2024-05-01T00:00:00Z")
    captures = {}
    for c in warc.assemble(warc.read_archives(spark, path)).collect():
        facts = dict(line.split(": ") for line in bytes(c.metadata.payload).decode().splitlines())
        captures[int(facts["page"]) if "page" in facts else None] = (c, facts)
    assert len(captures) == len(rows)
    for page, _, html in rows:
        capture, facts = captures[page]
        payload = (html or "").encode()
        assert capture.response.headers["WARC-Payload-Digest"] == "sha1:" + hashlib.sha1(payload).hexdigest()
        assert int(facts["payloadLength"]) == len(payload) and capture.request.type == "request"
        assert (capture.response.type, facts.get("refersToPage")) == (("revisit", "2") if page == 1 else ("response", None))
        assert bytes(capture.response.payload) == (b"" if page == 1 else payload)


def test_large_records_stay_readable():
    body = os.urandom(1 << 20) * 17
    data = warc.gzip_member(warc.record("resource", "urn:x", "d", body, "t")) + warc.gzip_member(warc.record("resource", "urn:y", "d", b"", "t"))
    assert data[-1] == 0 and [len(b) for _, b in warc.parse_archive(data)] == [len(body), 0]
    assert zlib.decompress(data, wbits=31).startswith(b"WARC/1.1")


def test_address_rules_and_mined_rules(spark):
    rows = [("http://WWW.Example.com/en/x?y", "www.example.com/en/"), ("x://b.example.com/en/", "example.com/en/"), ("x://notexample.com/en/", "com/"),
            ("x://a.org/", None), (None, None), ("a.com/", None), ("x://example.com", None), ("x://com/en/", "com/")]
    rules = [urls.PathRule("allow", "com", "/"), urls.PathRule("block", "example.com", "/en/"), urls.PathRule("allow", "www.example.com", "/en/")]
    table = spark.createDataFrame([(u, r) for u, r in rows], "url string, expected string")
    host, path = urls.host_and_path(F.col("url"))
    for r in table.select("expected", urls.fitting_rule(host, path, rules).alias("got")).collect():
        assert (r.got and r.got.rule) == r.expected
    labelled = spark.createDataFrame([(f"http://{h}.org/{p}/{i}", h == "x" and p == "win") for i in range(50) for h in "xyz" for p in ("win", "news")],
                                     "url string, bad boolean")
    mined = urls.mine_rules(labelled)
    got = labelled.select("bad", urls.blocked(F.col("url"), mined).alias("blocked")).collect()
    assert mined and all(r.bad == r.blocked for r in got)
    assert urls.mine_rules(labelled.limit(0)) == []


def test_mined_rules_repeat_no_shorter_rule_and_are_all_kept(spark):
    # Ten tokens that always come together give 1023 rules; each of them alone says as much.
    common = "/".join(f"part{c}" for c in "abcdefghij")
    rows = [(f"http://x.org/{common}", True)] * 60 + [("http://y.org/rare/win", True)] * 5
    rows += [("http://y.org/rare/news", False), ("http://y.org/fine/win", False)] * 20
    labelled = spark.createDataFrame(rows, "url string, bad boolean")
    mined = urls.mine_rules(labelled)
    sets = [set(rule) for rule in mined]
    assert not any(a < b for a in sets for b in sets)
    assert {"path:rare", "path:win"} in sets
    got = labelled.select("bad", urls.blocked(F.col("url"), mined).alias("blocked")).collect()
    assert all(r.bad == r.blocked for r in got)


def test_neighbours_match_brute_force(spark):
    rng = np.random.default_rng(5)
    x = np.concatenate([rng.standard_normal((2500, 24)), rng.standard_normal(24) + 0.05 * rng.standard_normal((900, 24))]).astype("float32")
    x[7] = x[8]
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(9001, None), (9002, [0.0] * 24), (9003, [float("nan")] * 24), (9004, [None] * 24), (9005, [1.0])]
    table = spark.createDataFrame(rows, "vec_id bigint, vector array<float>")
    index = neighbours.fit_index(table, len(rows))
    got = collections.defaultdict(dict)
    for r in neighbours.nearest(table, table.where("vec_id % 50 = 0"), index).collect():
        got[r.query_id][r["rank"]] = (r.vec_id, r.score)
    unit = x.astype(float) / np.linalg.norm(x.astype(float), axis=1, keepdims=True)
    hits = 0
    for q in range(0, len(x), 50):
        like = unit @ unit[q]
        like[q] = -2
        best = sorted(range(len(x)), key=lambda i: (-like[i], i))[:5]
        assert sorted(got[q]) == [1, 2, 3, 4, 5]
        assert all(s == pytest.approx(like[v], abs=1e-12) for v, s in got[q].values())
        hits += len(set(best) & {v for v, _ in got[q].values()})
    assert hits >= 0.9 * 5 * len(got) and len(got) == len(range(0, len(x), 50))
    assert neighbours.nearest(table.limit(0), table.limit(0), neighbours.fit_index(table.limit(0), 0)).count() == 0


def test_near_duplicates_match_brute_force(spark, docs):
    sets = {}
    for r in docs.collect():
        found = WORD.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), r.text or ""))
        sets[r.doc_id] = {tuple(found[i:i + 5]) for i in range(max(1, len(found) - 4))} if found else set()
    component = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    component[a] = component[b] = min(component[a], component[b])
    got = neardup.near_duplicates(docs.union(docs.where("doc_id = 2"))).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == {i: (len(s), component[i]) for i, s in sets.items()}
    assert all(r.kept == (r.component_id == r.doc_id) for r in got)
    assert neardup.near_duplicates(empty(docs)).count() == 0


def test_components_of_a_long_chain(spark):
    chain = spark.range(1, 200).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b")).union(spark.createDataFrame([(500, 501), (7, 7)], "a bigint, b bigint"))
    assert {r.node: r.component for r in links.connect(chain).collect()} == {**dict.fromkeys(range(1, 201), 1), 500: 500, 501: 500}


def test_secrets_are_found_in_place(spark):
    # All credentials below are made up for this test.
    rng = np.random.default_rng(3)
    keys = ["".join(rng.choice(list("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"), 48)) for _ in range(12)]
    texts = ["é Password: 'abcdefghijkl' token=short api-key", "AKIAABCDEFGHIJKLMN AKIASHORT", "0123456789abcdef deadbeef", None, "",
             "password:token: abcdefghijklmn", "token = secret=abcdefghijkl 0123456789abcdef"] + [f"see {k} there" for k in keys]
    texts += [f"release-notes-for-version-{i}-of-the-handbook and plain words" for i in range(40)]
    docs = spark.createDataFrame([(i, t, "k") for i, t in enumerate(texts)], "doc_id bigint, text string, base string")
    assign = re.compile(secrets.ASSIGN, re.ASCII)
    limits = secrets.rarity_limits(docs)
    random = 0
    for r in secrets.scan(docs, limits).select("record", "base", "spans", secrets.masked(F.col("record.text"), F.col("spans")).alias("masked")).collect():
        text = r.record.text or ""
        expected = [(m.start(), 0, m.end()) for m in assign.finditer(text) if len(m[2]) >= 12]
        expected += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 18]
        expected += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16]
        assert [tuple(s) for s in r.base] == sorted(expected)
        assert set(map(tuple, r.base)) <= set(map(tuple, r.spans))
        extra = [s for s in r.spans if s.kind == 3]
        random += len(extra)
        assert not extra or 7 <= r.record.doc_id < 19
        assert r.record.text is None or all(text[s.start:s.end] not in r.masked for s in r.spans)
    assert random >= 10
    assert secrets.scan(docs.limit(0), secrets.rarity_limits(docs.limit(0))).count() == 0


def test_rare_secrets_of_every_encoding_are_found(spark):
    # All credentials below are made up for this test.
    rng = np.random.default_rng(8)
    lower, upper, digits = "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789"
    kinds = [(digits + "abcdef", 40), (digits + "ABCDEF", 64), (upper + "234567", 32), (digits + lower, 20),
             (upper + lower + digits + "+/", 40), (upper + lower + digits + "-_", 43)]
    keys = ["".join(rng.choice(list(alphabet), n)) for alphabet, n in kinds]

    def name() -> str:
        words = [PROSE[i] for i in rng.integers(0, len(PROSE), rng.integers(5, 12))] + [str(rng.integers(1, 3000))]
        joint = ("-", "_", "/", "")[rng.integers(0, 4)]
        return joint.join(w.title() if joint == "" else w for w in words)

    texts = [" ".join(name() for _ in range(20)) + " " + prose(i, 20) for i in range(400)]
    for i, key in enumerate(keys):
        texts[50 * i] += f" {key} and so on"
    docs = spark.createDataFrame([(t,) for t in texts], "text string").repartition(4)
    found = docs.select("text", F.explode(secrets.random_spans(F.col("text"), secrets.rarity_limits(docs))).alias("s")).collect()
    assert sorted(r.text[r.s.start:r.s.end] for r in found) == sorted(keys)


def test_tokens_that_fail_a_randomness_test_need_more_evidence(spark):
    # The tokens are made up for this test. Prose has the pairs of characters of none of them.
    tokens = {"k7xq2vz9wj4bh8mf3tdy": True, "zq7" * 7: False, "q7" * 5 + "x4" * 5: False, "0000000000qqqqqqqqqq": False}
    follows = secrets.pair_frequencies(spark.createDataFrame([(prose(1, 3000),)], "text string"))
    rows = spark.createDataFrame([(t,) for t in tokens], "token string").select("token", secrets.battery(F.col("token"), follows).alias("rarity"))
    assert {r.token: r.rarity < -3 for r in rows.collect()} == tokens
