"""Finding credentials in texts: known formats, and strings that look random.

Known formats are matched by pattern. Beyond them, every long token goes through
a battery of randomness tests over the alphabet of its encoding: chi-squared
uniformity, runs, and serial correlation. Their p-values tell how well the token
fits a random string. They are combined with how much likelier a random string is
to read like the token than ordinary writing, whose pairs of characters are counted
over the whole table. How strong that evidence has to be follows from all tokens of
like length in the table, so that the expected share of false reports stays below a rate.

Everything is built from Spark expressions. Positions count code points from 0.
"""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ASSIGN = (r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
# Runs below the least length can't hold a match, so the patterns ask for that length at once.
ACCESS = r"AKIA[A-Z0-9]{14,}"
HEX = r"[0-9a-f]{16,}"
KINDS = ("assign", "access", "hex", "random")

# Tokens worth testing: at least 20 characters of a text encoding.
TOKEN = r"[A-Za-z0-9+/_-]{20,}={0,2}"
KEYWORD_END = r"(?i)(password|passwd|secret|token|api_?key)=*\z"

# Inferred encodings, narrowest first: pattern and alphabet.
DIGITS, UPPER, LOWER = "0123456789", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
ENCODINGS = (
    (r"[0-9a-f]+", DIGITS + "abcdef"),
    (r"[0-9A-F]+", DIGITS + "ABCDEF"),
    (r"[A-Z2-7]+=*", UPPER + "234567"),
    (r"[0-9a-z]+", DIGITS + LOWER),
    (r"[A-Za-z0-9+/]+=*", UPPER + LOWER + DIGITS + "+/"),
    (r".+", UPPER + LOWER + DIGITS + "-_"),
)
MIXED = r"(?=.*[0-9])(?=.*[A-Za-z])"  # tokens of letters only or digits only are words and numbers
SYMBOLS = UPPER + LOWER + DIGITS + "+/-_"
BINS = 20  # per unit of log10 p
BLOCK = 256  # matches of a text that are put together at a time


class Rarity(NamedTuple):
    """What counts as rare in a table: per length class the largest log10 p, and log10 of how often each symbol follows each."""

    limits: dict[int, float]
    follows: str


def _let(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _blocks(items: Column) -> Column:
    """An array cut into arrays of ``BLOCK`` items, so that what grows item by item stays short."""
    return _let(items, lambda all: F.transform(F.sequence(F.lit(0), F.floor(F.size(all) / BLOCK)), lambda i: F.slice(
        all, (i * BLOCK + 1).cast("int"), F.lit(BLOCK))))


def _upto(sizes: Column) -> Column:
    """For each item the sum of the ones before it."""
    return F.aggregate(sizes, F.array(F.lit(0)), lambda sums, size: F.concat(sums, F.array(F.element_at(sums, -1) + size)))


def matches(text: Column, pattern: str, kind: str, keep=None, group: int = 2) -> Column:
    """All matches of ``pattern`` as ``array<struct<start, kind, end>>``; ``keep`` judges what ``group`` matched.

    The pieces between the matches give their positions. A match must not be empty. Time grows in proportion to the
    text and its matches, but for a small share.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    value = F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) if keep else found
    gaps = F.split(text, pattern, -1)
    parts = F.arrays_zip(F.transform(gaps, F.length).alias("gap"), found.alias("match"), value.alias("value"))
    none = F.array().cast("array<struct<start:int,kind:int,end:int,match:string,value:string>>")
    order = KINDS.index(kind)
    reach = lambda x: x["gap"] + F.length(x["match"])

    def place(block: Column, start: Column) -> Column:
        return F.aggregate(block, F.struct(start.alias("at"), none.alias("spans")), lambda state, x: F.struct(
            (state["at"] + reach(x)).alias("at"),
            F.concat(state["spans"], F.array(F.struct(
                (state["at"] + x["gap"]).alias("start"), F.lit(order).alias("kind"), (state["at"] + reach(x)).alias("end"),
                x["match"].alias("match"), x["value"].alias("value")))).alias("spans")))["spans"]

    # The last piece follows no match.
    placed = _let(_blocks(F.filter(parts, lambda x: x["match"].isNotNull())), lambda blocks: F.flatten(F.zip_with(
        blocks, F.slice(_upto(F.transform(blocks, lambda block: F.aggregate(block, F.lit(0), lambda n, x: n + reach(x)))), F.lit(1), F.size(blocks)), place)))
    kept = F.filter(placed, lambda s: keep(s["value"])) if keep else placed
    return F.when(text.rlike(pattern), kept).otherwise(none)


def base_spans(text: Column) -> Column:
    """Assignments of 12 or more characters, access key ids and hexadecimal strings."""
    return F.concat(matches(text, ASSIGN, "assign", lambda value: F.length(value) >= 12),
                    matches(text, ACCESS, "access"), matches(text, HEX, "hex"))


def pair_frequencies(texts: DataFrame, column: str = "text") -> str:
    """log10 of how often each symbol comes after each other one in all texts, joined by commas.

    The pair at hand doesn't count for itself, so a string that occurs once can't make its own pairs look
    ordinary. At most 66 * 66 rows reach the driver.
    """
    pairs = F.regexp_extract_all(F.col(column), F.lit(r"(?=([A-Za-z0-9+/_-]{2}))"), F.lit(1))
    seen = {row["pair"]: row["count"] for row in texts.select(F.explode(pairs).alias("pair")).groupBy("pair").count().collect()}
    firsts = {a: sum(seen.get(a + b, 0) for b in SYMBOLS) for a in SYMBOLS}
    return ",".join(f"{math.log10(max(seen.get(a + b, 0), 1) / (max(firsts[a], 1) - 1 + len(SYMBOLS))):.4f}"
                    for a in SYMBOLS for b in SYMBOLS)


def _count(text: Column, part: str) -> Column:
    return (F.length(text) - F.length(F.replace(text, F.lit(part), F.lit("")))) / len(part)


def written(body: Column, follows: str) -> Column:
    """log10 of the chance that writing goes on from a token's first symbol as the token does."""
    table = F.split(F.lit(follows), ",").cast("array<double>")
    places = F.transform(F.slice(F.split(body, ""), F.lit(1), F.length(body)), lambda c: F.position(c, F.lit(SYMBOLS)))
    return F.aggregate(places, F.struct(F.lit(0).alias("last"), F.lit(0.0).alias("sum")), lambda state, place: F.struct(
        place.alias("last"), (state["sum"] + F.when(state["last"] > 0, F.element_at(
            table, (state["last"] - 1) * len(SYMBOLS) + place)).otherwise(0.0)).alias("sum")))["sum"]


def battery(token: Column, follows: str) -> Column:
    """A bound on log10 of how often writing looks as random as the token, from all three tests; between -30 and 0.

    A token that is 1 / p times likelier as a random string than as writing comes up in writing with a chance
    of p at most (Markov's inequality), for all encodings together. Weighing that ratio by the tests' combined
    p-value, which is never above 1, keeps the bound true: a token that fails a test needs much more evidence.
    """
    body = F.rtrim(token, F.lit("="))
    length = F.length(body).cast("double")
    likely = written(body, follows) + math.log10(len(ENCODINGS))
    chosen = F
    for pattern, alphabet in ENCODINGS:
        size = len(alphabet)
        # Upper against lower half of the alphabet for runs, odd against even places for serial correlation.
        halves = F.translate(body, alphabet, "0" * (size // 2) + "1" * (size - size // 2))
        parity = F.translate(body, alphabet, ("01" * size)[:size])
        squares = F.aggregate(F.array_distinct(F.split(body, "")), F.lit(0.0), lambda total, c: total + F.pow(
            length - F.length(F.replace(body, c, F.lit(""))), 2))
        chi = squares * size / length - length
        free = size - 1
        high = _count(halves, "1")
        expected = 2 * high * (length - high) / length + 1
        spread = F.sqrt(F.greatest((expected - 1) * (expected - 2) / (length - 1), F.lit(1e-9)))
        runs = (_count(halves, "01") + _count(halves, "10") + 1 - expected) / spread
        turns = _count(parity, "01") + _count(parity, "10")
        serial = (2 * turns - (length - 1)) / F.sqrt(length - 1)
        # The cube root of chi-squared is nearly normal (Wilson and Hilferty).
        uniform = (F.cbrt(chi / free) - (1 - 2 / (9 * free))) / math.sqrt(2 / (9 * free))
        # The p-value of a normal deviate z is below exp(-z^2 / 2); the least of three counts three times.
        worst = F.greatest(F.abs(uniform), F.abs(runs), F.abs(serial))
        fit = F.least(math.log10(3) - worst * worst / 2 * math.log10(math.e), F.lit(0.0))
        result = F.greatest(F.least(likely + (length - 1) * math.log10(size) - fit, F.lit(0.0)), F.lit(-30.0))
        chosen = chosen.when(token.rlike(rf"\A{pattern}\z"), result)
    return chosen


def stratum(span: Column) -> Column:
    """Length class of a token; each is a factor of 1.4 wide, and all from 2^14 characters are one."""
    return F.least(F.floor(2 * F.log2((span["end"] - span["start"]).cast("double"))), F.lit(28)).cast("int")


def tested_tokens(text: Column, follows: str) -> Column:
    """Long mixed tokens outside assignments, with their test results: ``array<struct<start, kind, end, known, stratum, rarity>>``."""
    # Assignments are passed over as a whole. A token that holds another known format is marked, since that is reported as such.
    mixed = matches(text, f"{ASSIGN}|({TOKEN})", "random", lambda token: token.rlike(MIXED), group=3)
    known = lambda token: token.rlike(f"{ACCESS}|{HEX}") | token.rlike(KEYWORD_END)
    return F.transform(mixed, lambda s: F.struct(
        s["start"], s["kind"], s["end"], known(s["match"]).alias("known"), stratum(s).alias("stratum"), battery(s["match"], follows).alias("rarity")))


def rarity_limits(texts: DataFrame, column: str = "text", rate: float = 0.01) -> Rarity:
    """The table's pair frequencies and, per length class, the largest log10 p that keeps the false discovery rate below ``rate``.

    That is the largest p with at least p * tokens / rate tokens at or below it
    (Benjamini and Hochberg), found on counts in narrow bins of log p. At most 29 rows
    reach the driver.
    """
    follows = pair_frequencies(texts, column)
    found = texts.select(F.explode(tested_tokens(F.col(column), follows)).alias("t"))
    counts = found.groupBy("t.stratum", F.ceil(F.col("t.rarity") * BINS).alias("bin")).count()
    upto = Window.partitionBy("stratum").orderBy("bin")
    passed = counts.select("stratum", "bin", F.sum("count").over(upto).alias("below"),
                           F.sum("count").over(Window.partitionBy("stratum")).alias("all")) \
        .where(F.pow(F.lit(10.0), F.col("bin") / BINS) * F.col("all") <= rate * F.col("below"))
    return Rarity({row["stratum"]: row["limit"] / BINS
                   for row in passed.groupBy("stratum").agg(F.max("bin").alias("limit")).collect()}, follows)


def random_spans(text: Column, rarity: Rarity) -> Column:
    """Tokens that are rarer than their length class allows."""
    if not rarity.limits:
        return F.slice(tested_tokens(text, rarity.follows), F.lit(1), F.lit(0))

    def reported(span: Column) -> Column:
        bound = F
        for length_class, limit in rarity.limits.items():
            bound = bound.when(span["stratum"] == length_class, F.lit(limit))
        return F.coalesce(span["rarity"] <= bound, F.lit(False))

    return F.filter(tested_tokens(text, rarity.follows), reported)


def scan(docs: DataFrame, rarity: Rarity) -> DataFrame:
    """``docs`` as a struct column ``record``, with ``base`` and all ``spans`` of its whole ``text`` in order.

    Spans are ``struct<start, kind, end>`` with ``kind`` an index of ``KINDS``; a random token never overlaps a
    base span. A NULL or empty text has none. Texts may be long and full of secrets.
    """
    record = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("record")
    text = F.coalesce(F.col("record.text"), F.lit(""))
    bare = lambda s: F.struct(s["start"].alias("start"), s["kind"].alias("kind"), s["end"].alias("end"))
    scanned = docs.select(record).withColumn("base", F.array_sort(F.transform(base_spans(text), bare))) \
        .withColumn("more", F.transform(F.filter(random_spans(text, rarity), lambda s: ~s["known"]), bare))
    return scanned.select("record", "base", F.array_sort(F.concat("base", "more")).alias("spans"))


def listed(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.element_at(names, s["kind"] + 1), s["start"].cast("string"), s["end"].cast("string"))), ",")


def masked(text: Column, spans: Column, mask: str = "[secret]") -> Column:
    """The text with each stretch covered by spans, given in order, replaced by ``mask``; overlapping spans share one."""

    def fill(block: Column, start: Column, stop: Column) -> Column:
        # Cut the block's part out of the text first: finding a character takes time by its distance from the start.
        return _let(F.substring(text, start + 1, stop - start), lambda part: F.aggregate(
            block, F.struct(start.alias("at"), F.lit("").alias("text")), lambda s, x: F.struct(
                F.greatest(s["at"], x["end"]).alias("at"),
                F.when(x["start"] >= s["at"], F.concat(s["text"], F.substring(part, s["at"] - start + 1, x["start"] - s["at"]), F.lit(mask)))
                .otherwise(s["text"]).alias("text")))["text"])

    def join(blocks: Column) -> Column:
        ends = F.transform(blocks, lambda block: F.array_max(F.transform(block, lambda x: x["end"])))
        reached = F.aggregate(ends, F.array(F.lit(0)), lambda upto, end: F.concat(upto, F.array(F.greatest(F.element_at(upto, -1), end))))
        return _let(reached, lambda upto: F.concat(
            F.array_join(F.transform(blocks, lambda block, i: fill(block, F.get(upto, i), F.get(upto, i + 1))), ""),
            F.substring(text, F.element_at(upto, -1) + 1, F.length(text))))

    return F.when(F.size(spans) > 0, _let(_blocks(spans), join)).otherwise(text)
