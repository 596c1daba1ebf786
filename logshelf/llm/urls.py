"""Filtering web addresses: fixed host and path rules, and rules mined from labels.

Spark's FP-growth finds combinations of address tokens that occur often among
labelled addresses. Combinations that nearly always come with a bad label become
blocking rules. An inverted index, from each rule's rarest token to the rule,
leaves few rules to test per address.
"""

from __future__ import annotations

import itertools
import json
from typing import NamedTuple

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logshelf.llm.storage import settled

PARTS = r"(?s)\A.*?://([^/?#]*)([^?#]*)"
BAD = "label:bad"


class PathRule(NamedTuple):
    """Allow or block ``host`` and its subdomains where the path starts with ``path``."""

    verdict: str
    host: str
    path: str


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host in lower-case ASCII letters, and path; both empty for NULL or an address without ``://``."""
    part = lambda group: F.coalesce(F.regexp_extract(url, PARTS, group), F.lit(""))
    return (F.translate(part(1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), part(2))


def fitting_rule(host: Column, path: Column, rules: list[PathRule]) -> Column:
    """Struct of ``rule`` and ``verdict`` of the longest fitting rule, or NULL. For short, hand-written lists."""
    chosen = F
    for rule in sorted(rules, key=lambda r: -len(r.host + r.path)):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        chosen = chosen.when(fits, F.struct(F.lit(rule.host + rule.path).alias("rule"), F.lit(rule.verdict).alias("verdict")))
    return chosen


def tokens(url: Column) -> Column:
    """Distinct tokens of an address: host labels and domains, path and query words; digits become ``0``."""
    host, path = host_and_path(url)
    plain = F.regexp_replace(path, "[0-9]+", "0")
    query = F.regexp_replace(F.regexp_extract(url, r"(?s)\?([^#]*)", 1), "[0-9]+", "0")
    named = lambda prefix, words: F.transform(F.filter(words, lambda w: w != ""), lambda w: F.concat(F.lit(prefix), w))
    return F.array_distinct(F.coalesce(F.concat(
        named("host:", F.split(host, r"\.")), named("path:", F.split(plain, "/")), named("query:", F.split(query, "&"))),
        F.array().cast("array<string>")))


def _twins(items: DataFrame, least: float) -> dict[str, list[str]]:
    """Tokens that occur in exactly the same addresses, by the first of them; rarer ones than ``least`` are left out.

    An address has few tokens, so few of them are that common.
    """
    seen = items.select(F.xxhash64("items").cast("decimal(38,0)").alias("address"), F.explode("items").alias("token")).where(F.col("token") != BAD)
    same = seen.groupBy("token").agg(F.count(F.lit(1)).alias("n"), F.sum("address").alias("where")).where(F.col("n") >= least)
    groups = same.groupBy("n", "where").agg(F.sort_array(F.collect_list("token")).alias("tokens")).where(F.size("tokens") > 1)
    return {row["tokens"][0]: row["tokens"] for row in groups.select("tokens").collect()}


def mine_rules(labelled: DataFrame, support: float = 0.002, confidence: float = 0.9) -> list[list[str]]:
    """Token combinations that predict a bad label, each with its rarest token first.

    ``labelled`` has ``url`` and boolean ``bad``. ``support`` is the least share of labelled addresses
    with the combination and a bad label, ``confidence`` the least share of bad ones among those with the
    combination. A combination that contains another rule is left out, as it blocks nothing more. No labels, no rules.
    Tokens that always occur together are mined as one, since n of them alone would give 2^n combinations.
    """
    items = labelled.where("url IS NOT NULL AND bad IS NOT NULL").select(F.concat(
        tokens(F.col("url")), F.when(F.col("bad"), F.array(F.lit(BAD))).otherwise(F.array().cast("array<string>"))).alias("items"))
    if items.isEmpty():
        return []
    twins = _twins(items, support * items.count())
    if twins:
        lookup = F.from_json(F.lit(json.dumps({token: first for first, group in twins.items() for token in group})), "map<string,string>")
        items = items.select(F.array_distinct(F.transform("items", lambda word: F.coalesce(F.try_element_at(lookup, word), word))).alias("items"))
    model = FPGrowth(itemsCol="items", minSupport=support, minConfidence=confidence).fit(items)
    found = settled(model.associationRules.where(F.col("consequent") == F.array(F.lit(BAD))).select("antecedent"))
    rules: list[list[str]] = []
    for size in sorted(row[0] for row in found.select(F.size("antecedent")).distinct().collect()):  # shorter rules first
        left = found.where(F.size("antecedent") == size).where(~_holds_rule(F.col("antecedent"), rules))
        rules += [sorted(row["antecedent"]) for row in left.collect()]
    words = sorted({word for rule in rules for word in rule})
    common = {row["item"]: row["freq"] for row in model.freqItemsets.where(F.size("items") == 1)
              .select(F.col("items")[0].alias("item"), "freq").where(F.col("item").isin(words)).collect()} if words else {}
    ordered = [sorted(rule, key=lambda word: (common[word], word)) for rule in rules]
    return [list(words) for rule in ordered for words in itertools.product(*[twins.get(word, [word]) for word in rule])]


def _holds_rule(own: Column, rules: list[list[str]]) -> Column:
    """Whether an array of tokens has all those of some rule; rules are found by their first token."""
    if not rules:
        return F.lit(False)
    index: dict[str, list[list[str]]] = {}
    for rare, *others in rules:
        index.setdefault(rare, []).append(others)
    lookup = F.from_json(F.lit(json.dumps(index)), "map<string,array<array<string>>>")
    return F.exists(own, lambda word: F.exists(
        F.coalesce(F.try_element_at(lookup, word), F.array().cast("array<array<string>>")),
        lambda others: F.size(F.array_except(others, own)) == 0))


def blocked(url: Column, rules: list[list[str]]) -> Column:
    """Whether an address has all tokens of some rule."""
    return _holds_rule(tokens(url), rules)
