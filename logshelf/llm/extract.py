"""Main text of web pages by scoring their element tree.

Each paragraph earns points for its length and commas and passes them to its
parent and, halved, to its grandparent. A container's points are discounted by
the share of its text that lies in links. The text blocks of the best container,
of the other parts of its article element, and of siblings that look like more of
the same article, form the main text.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

# Elements whose text is never part of an article.
SKIPPED = frozenset("script style noscript template head title nav footer aside form button select option textarea "
                    "iframe object svg canvas audio video dialog menu".split())
# Elements without content or end tag.
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
# Elements that continue the line they stand in; all others start a new block.
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s "
                   "samp small span strike strong sub sup time tt u var wbr".split())
# Elements that a new element of the second set closes, if left open.
CLOSED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th", "tr"},
             "th": {"td", "th", "tr"}, "option": {"option"}}
# Words in class and id attributes that mark what surrounds an article, or a layout wrapper around all of it.
BOILERPLATE = re.compile(
    r"(?:^|[^a-z])(?:ad|ads|advert\w*|banner|breadcrumbs?|comments?|cookies?|disqus|footer|header|masthead|menu|modal|nav|"
    r"navbar|navigation|newsletter|notice|popup|promo\w*|related|share|sharing|sidebar|social|sponsor\w*|subscribe|"
    r"toolbar|widget)(?![a-z])")
ROLES = frozenset(("navigation", "banner", "contentinfo", "complementary", "search", "alert", "dialog", "menu"))
PARAGRAPHS = frozenset(("p", "pre", "td", "li", "blockquote", "dd"))
HEADINGS = frozenset(("h1", "h2", "h3", "h4", "h5", "h6"))


class _Tree(HTMLParser):
    """Collects text blocks with the element each stands in; parents hold a parent number per element."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.tags, self.parents, self.open = ["html"], [-1], [0]
        self.counts = Counter(self.tags)  # open elements by tag
        self.skip_from = 0  # depth of the outermost skipped element that is open
        self.marked: set[int] = set()  # elements named like surroundings
        self.blocks: list[tuple[int, str, int]] = []  # element, text, characters in links
        self.text: list[str] = []
        self.linked = 0

    def end_block(self) -> None:
        text = " ".join("".join(self.text).split())
        if text:
            self.blocks.append((next(n for n in reversed(self.open) if self.tags[n] not in INLINE), text, self.linked))
        self.text, self.linked = [], 0

    def handle_starttag(self, tag, attrs) -> None:
        if tag in VOID:
            if tag == "br":
                self.text.append(" ")
            elif tag == "hr":
                self.end_block()
            return
        if tag not in INLINE:
            self.end_block()
            top = next((d for d in range(len(self.open) - 1, 0, -1) if self.tags[self.open[d]] not in INLINE), 0)
            if self.tags[self.open[top]] == "p" or tag in CLOSED_BY.get(self.tags[self.open[top]], ()):
                self.leave(top)
        self.tags.append(tag)
        self.parents.append(self.open[-1])
        self.open.append(len(self.tags) - 1)
        self.counts[tag] += 1
        if self.skip_from or tag in ("html", "body"):
            return
        known = dict(attrs)
        marks = f"{known.get('class') or ''} {known.get('id') or ''}".lower()
        if marks != " " and BOILERPLATE.search(marks):
            self.marked.add(len(self.tags) - 1)
        if tag not in ("article", "main") and (
                tag in SKIPPED or tag == "header" and not (self.counts["article"] or self.counts["main"])
                or "hidden" in known or known.get("role") in ROLES):
            self.skip_from = len(self.open) - 1

    def leave(self, depth: int) -> None:
        self.counts.subtract(self.tags[n] for n in self.open[depth:])
        del self.open[depth:]
        if self.skip_from >= depth:
            self.skip_from = 0

    def handle_endtag(self, tag) -> None:
        if tag not in INLINE:
            self.end_block()
        if not self.counts[tag]:
            return
        for depth in range(len(self.open) - 1, 0, -1):
            if self.tags[self.open[depth]] == tag:
                return self.leave(depth)
            if tag in INLINE and self.tags[self.open[depth]] not in INLINE:
                return

    def handle_data(self, data) -> None:
        if not self.skip_from:
            self.text.append(data)
            if self.counts["a"]:
                self.linked += len(data.strip())


def _above(tree: _Tree, node: int) -> Iterator[int]:
    """An element and all that it stands in, innermost first."""
    while node >= 0:
        yield node
        node = tree.parents[node]


def _below(tree: _Tree, own: dict[int, int]) -> list[int]:
    """Sums over each element and all within it; elements come before those they hold."""
    sums = [own.get(node, 0) for node in range(len(tree.tags))]
    for node in range(len(sums) - 1, 0, -1):
        sums[tree.parents[node]] += sums[node]
    return sums


def _innermost(tree: _Tree, chosen: set[int]) -> list[int]:
    """For each element the innermost of ``chosen`` around it, itself included, or -1."""
    found: list[int] = []
    for node, parent in enumerate(tree.parents):
        found.append(node if node in chosen else found[parent] if parent >= 0 else -1)
    return found


def _totals(pairs: Iterable[tuple[int, int]]) -> dict[int, int]:
    sums: dict[int, int] = {}
    for node, value in pairs:
        sums[node] = sums.get(node, 0) + value
    return sums


def surroundings(tree: _Tree) -> set[int]:
    """Elements named like surroundings that are no layout wrappers.

    A wrapper holds the page's article, or most of the article's or page's text without help of
    further elements named so; a list of comments has its text in such elements, each with little.
    """
    if not tree.marked:
        return set()
    plain = _totals((element, max(0, len(text) - links)) for element, text, links in tree.blocks if tree.tags[element] not in HEADINGS)
    inside, holder = _below(tree, plain), _innermost(tree, tree.marked)
    own = _totals((holder[node], size) for node, size in plain.items())  # text by the innermost element with such a name
    articles = [n for n, tag in enumerate(tree.tags) if tag in ("article", "main") and n not in tree.marked and inside[n] and inside[n] >= inside[0] / 10]
    article = max(articles, key=lambda n: (tree.tags[n] == "article", inside[n]), default=0)
    within = _innermost(tree, {article})
    wrappers = set(_above(tree, article))
    for node, size in own.items():
        if node >= 0 and size > inside[article] / 2 and within[node] >= 0:
            wrappers.update(_above(tree, node))
    return {n for n in tree.marked - wrappers if tree.tags[n] not in ("article", "main") and not (tree.tags[n] == "header" and within[n] >= 0)}


def main_blocks(html: str) -> list[str]:
    """The text blocks of a page's main text, in page order. Time grows in proportion to the page, however deep it nests."""
    tree = _Tree()
    tree.feed(html)
    tree.close()  # also takes what an unfinished tag leaves at the end of a cut page
    tree.end_block()
    outside = _innermost(tree, surroundings(tree))
    tree.blocks = [block for block in tree.blocks if outside[block[0]] < 0]
    length = _below(tree, _totals((element, len(text)) for element, text, _ in tree.blocks))
    linked = _below(tree, _totals((element, links) for element, _, links in tree.blocks))
    points: dict[int, float] = {}
    for element, text, _ in tree.blocks:
        if tree.tags[element] in HEADINGS:
            continue
        earned = min(len(text) / 25, 1) + text.count(",") + min(len(text) / 100, 3)
        parent = tree.parents[element] if tree.tags[element] in PARAGRAPHS and element else element
        points[parent] = points.get(parent, 0) + earned
        if parent and tree.parents[parent] >= 0:
            points[tree.parents[parent]] = points.get(tree.parents[parent], 0) + earned / 2
    if not points:
        return [text for _, text, _ in tree.blocks]
    density = lambda node: min(1.0, linked[node] / length[node])
    score = {node: earned * (1 - density(node)) for node, earned in points.items()}
    best = max(score, key=lambda node: (score[node], -node))
    filled = [node for node, size in enumerate(length) if size]
    kept = {best}
    for node in filled:  # siblings with like points, or plain paragraphs with hardly any links
        if node != best and best and tree.parents[node] == tree.parents[best]:
            if score.get(node, 0) >= max(10, score[best] / 5) or (
                    tree.tags[node] in PARAGRAPHS | HEADINGS and density(node) < 0.25):
                kept.add(node)
    # In an article, all parts beside the best one or beside what holds it belong to the text, however short.
    above = list(_above(tree, best))
    scope = next((above.index(n) for tag in ("article", "main") for n in above[1:] if tree.tags[n] == tag), 0)
    holders = set(above[1:scope + 1])
    kept.update(n for n in filled if tree.parents[n] in holders and n not in holders
                and (tree.tags[n] in HEADINGS | {"header"} or density(n) < 0.5 and n not in tree.marked))
    keeper = _innermost(tree, kept)
    return [text for element, text, _ in tree.blocks if keeper[element] >= 0 or element in holders]


def _extract(pages: Iterator[pd.Series]) -> Iterator[pd.Series]:
    for batch in pages:
        yield pd.Series(["\n\n".join(main_blocks(html)) if html else "" for html in batch], dtype=object)


def main_text(html: Column) -> Column:
    """Main text of a whole page; blocks are joined by an empty line. Empty for NULL or a page without text."""
    return F.pandas_udf(_extract, "string")(html)
