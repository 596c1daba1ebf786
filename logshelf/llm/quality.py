"""Quality rules for documents: fixed ones, and a decision list learned from labels.

The list is learned by sequential covering. Each rule is a conjunction of
thresholds on text statistics: conditions are added while they make the rule
purer on two thirds of the labelled rows, then dropped from the end while that
helps on the remaining third. Covered rows are set aside and the next rule is
grown, until no rule is precise enough. The result is an ordered Spark
conditional expression that people can read and edit.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

STATISTICS_DDL = ("n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, "
                  "n_upper bigint, n_lower bigint, n_bangs bigint, n_distinct_words bigint")
SYMBOLS = b"#*$%&|<>"
UPPER, LOWER = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz"


def repeated_words(words: list[bytes]) -> tuple[int, int]:
    """Words that lie in a three-word window found twice or more, and the number of distinct words."""
    codes: dict[bytes, int] = {}
    ids = np.fromiter((codes.setdefault(w, len(codes)) for w in words), np.int64, len(words))
    if len(ids) < 4:
        return 0, len(codes)
    pairs = np.unique(ids[:-1] * len(codes) + ids[1:], return_inverse=True)[1]  # numbers stay below 2^63
    _, group, found = np.unique(pairs[:-1] * len(codes) + ids[2:], return_inverse=True, return_counts=True)
    again = found[group] > 1
    covered = np.zeros(len(ids), bool)
    for shift in range(3):
        covered[shift:len(again) + shift] |= again
    return int(covered.sum()), len(codes)


def text_statistics(text: str | None) -> tuple[int, ...]:
    """The statistics of one text, in the order of ``STATISTICS_DDL``; zeros for NULL."""
    text = text or ""
    data = text.encode()
    words = data.split()  # on ASCII blanks only, unlike str.split
    lines = [line for line in data.split(b"\n") if line.strip()]
    repeats, distinct = repeated_words(words)
    count = lambda chars: len(data) - len(data.translate(None, chars))
    return (len(words), len(text) - count(b" \t\n\x0b\x0c\r"), count(SYMBOLS), len(lines) - len(set(lines)), repeats,
            count(UPPER), count(LOWER), count(b"!"), distinct)


def _statistics(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    names = [field.split()[0] for field in STATISTICS_DDL.split(", ")]
    for batch in texts:
        yield pd.DataFrame([text_statistics(t) for t in batch], columns=names, dtype="int64")


def statistics(text: Column) -> Column:
    """Struct of whole-text statistics (see ``STATISTICS_DDL``)."""
    return F.pandas_udf(_statistics, STATISTICS_DDL)(text)


def base_failed(stats: Column) -> Column:
    """True for texts under 50 words, or with more than half of their words in repeated windows."""
    return (stats["n_words"] < 50) | (100 * stats["n_repeat_words"] > 50 * stats["n_words"])


# What rules may test: name, numerator, denominator.
RATIOS = (
    ("words", "n_words", None),
    ("chars_per_word", "word_chars", "n_words"),
    ("symbols_per_word", "n_symbols", "n_words"),
    ("bangs_per_word", "n_bangs", "n_words"),
    ("upper_share", "n_upper", "word_chars"),
    ("lower_share", "n_lower", "word_chars"),
    ("repeated_share", "n_repeat_words", "n_words"),
    ("distinct_share", "n_distinct_words", "n_words"),
    ("dup_lines", "n_dup_lines", None),
)


def ratio(stats: Column, name: str) -> Column:
    """One of ``RATIOS`` as an expression; a text without words has 0 for shares."""
    top, bottom = next((t, b) for n, t, b in RATIOS if n == name)
    return stats[top].cast("double") / (F.greatest(stats[bottom], F.lit(1)) if bottom else F.lit(1))


class Condition(NamedTuple):
    """``name <= limit`` or ``name > limit``."""

    name: str
    above: bool
    limit: float


Rule = tuple[Condition, ...]


def _matches(rule: Rule, table: dict[str, np.ndarray], n: int) -> np.ndarray:
    hit = np.ones(n, bool)
    for name, above, limit in rule:
        hit &= table[name] > limit if above else table[name] <= limit
    return hit


def _best_condition(table, bad, inside) -> tuple[float, Condition | None]:
    """The condition with the highest information gain for the rule that covers ``inside``."""
    p0, n0 = (bad & inside).sum(), (~bad & inside).sum()
    base, best = np.log2(p0 / (p0 + n0)), (1e-9, None)
    for name, values in table.items():
        order = np.argsort(values[inside], kind="stable")
        v, y = values[inside][order], bad[inside][order]
        p, n = np.cumsum(y), np.cumsum(~y)
        step = np.flatnonzero(v[1:] > v[:-1])  # a limit lies between two different values
        for above, ps, ns in ((False, p[step], n[step]), (True, p0 - p[step], n0 - n[step])):
            gain = ps * (np.log2(np.maximum(ps, 1e-9) / np.maximum(ps + ns, 1e-9)) - base)
            if len(gain) and gain.max() > best[0]:
                i = step[gain.argmax()]
                best = (float(gain.max()), Condition(name, above, float((v[i] + v[i + 1]) / 2)))
    return best


def learn_rules(table: dict[str, np.ndarray], bad: np.ndarray, precision: float = 0.97, least: int = 5,
                max_rules: int = 16, max_conditions: int = 4, seed: int = 0) -> list[Rule]:
    """Ordered rules that single out ``bad`` rows with at least ``precision`` on rows held back for pruning.

    A rule must cover ``least`` bad rows. Without bad or without good rows there are no rules.
    """
    rng = np.random.default_rng(seed)
    growing, rules, left = rng.random(len(bad)) < 2 / 3, [], np.ones(len(bad), bool)
    while len(rules) < max_rules and (bad & left & growing).sum() >= least and (~bad).any():
        rule, inside = (), left & growing
        while len(rule) < max_conditions and (~bad & inside).any():
            _, condition = _best_condition(table, bad, inside)
            if condition is None:
                break
            rule += (condition,)
            inside = left & growing & _matches(rule, table, len(bad))
        if not rule:
            break

        def worth(k: int) -> tuple[float, int]:
            hit = left & ~growing & _matches(rule[:k], table, len(bad))
            p, n = (bad & hit).sum(), (~bad & hit).sum()
            return ((p - n) / (p + n) if p + n else -1.0, -k)

        rule = rule[:max(range(1, len(rule) + 1), key=worth)]
        hit = left & _matches(rule, table, len(bad))
        p, n = (bad & hit).sum(), (~bad & hit).sum()
        held = hit & ~growing
        if p < least or p < precision * (p + n) or (bad & held).sum() < precision * held.sum():
            break
        rules.append(rule)
        left &= ~hit
    return rules


def rejected(stats: Column, rules: list[Rule]) -> Column:
    """The decision list as one ordered conditional: the number of the first rule that rejects, else NULL."""
    if not rules:
        return F.lit(None).cast("int")
    verdict = F
    for number, rule in enumerate(rules, 1):
        test = F.lit(True)
        for name, above, limit in rule:
            test &= ratio(stats, name) > limit if above else ratio(stats, name) <= limit
        verdict = verdict.when(test, F.lit(number))
    return verdict


def fit_rules(docs: DataFrame, labels: DataFrame, max_labelled: int = 20_000, **options) -> list[Rule]:
    """Learn rejecting rules from ``labels`` (``doc_id, quality``; 0 is bad) of ``docs`` (``doc_id, text``).

    At most ``max_labelled`` labelled documents are used, picked by a hash of
    their id; NULL labels and ids without a document are left out. Only the
    statistics of those documents reach the driver.
    """
    picked = (labels.where("quality IS NOT NULL AND doc_id IS NOT NULL").select("doc_id", "quality")
              .orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(max_labelled))
    rows = (docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id")
            .select("doc_id", "quality", statistics(F.col("text")).alias("stats")))
    table = (rows.select("doc_id", "quality", *[ratio(F.col("stats"), name).alias(name) for name, _, _ in RATIOS])
             .toPandas().sort_values(["doc_id", "quality"], kind="stable"))
    return learn_rules({name: table[name].to_numpy(float) for name, _, _ in RATIOS},
                       table["quality"].to_numpy() == 0, **options)


def judge(docs: DataFrame, rules: list[Rule]) -> DataFrame:
    """``docs`` as a struct column ``record``, with ``stats``, ``base_failed``, ``rule`` and ``kept``.

    A NULL or empty text has no words and fails the base rules.
    """
    record = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("record")
    judged = docs.select(record, statistics(F.col("text")).alias("stats"))
    return (judged.withColumn("base_failed", base_failed(F.col("stats")))
            .withColumn("rule", rejected(F.col("stats"), rules))
            .withColumn("kept", ~F.col("base_failed") & F.col("rule").isNull()))
