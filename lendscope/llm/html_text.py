"""Main text of web pages by site style trees.

The pages of a host are merged into one tree: a node is a place in the markup (the tags and classes
that lead to it), and it counts the contents and the layouts that the host's pages have there.
Boilerplate looks alike on page after page, so the entropy of both is low; an article's is high.
With few pages of a host, the entropy at the same place on other hosts counts as well.

What the markup declares is evidence in a node's importance: text in a marked article gains, other
text on such a page loses, and a declared menu, advert, form or comment section loses by the share of pages
that declare it, however long it is. A wrapper that holds the article doesn't count as declared, whatever its
name: without it next to nothing would be left of the page. Nodes of low importance are removed from each page.

Only hashes of blocks are aggregated, per host, place and content, so a host with a third of all
pages combines before the shuffle. Copies of a page count once.
"""

from __future__ import annotations

import re
from html import unescape
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from lendscope.llm.shared import stored, text_of

#: Least importance of a node that stays.
LEAST_IMPORTANCE = 0.3
#: Share of the article's marks, against entropy, in the importance of nodes on pages that have them.
MARKS_SHARE = 0.25
#: Weight of what is known from other hosts, in pages; and of full importance among those hosts.
OTHERS_WEIGHT = 0.5
#: Share of content, against layout, in a node's importance.
CONTENT_SHARE = 0.9
#: Least share of a page's text that an article has, next to wrappers that could hold it.
ARTICLE_SHARE = 0.05

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|title|svg|iframe)\b.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']++|\"[^\"]*\"|'[^']*')*+)>|<[!?/][^>]*>|[^<]+|<", re.S | re.I)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_CLASS = re.compile(r"\bclass\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_WORDS = re.compile(r"[a-z]+")
_DIGITS = re.compile(r"\d+")
_EMPTY_TAGS = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span "
    "strike strong sub sup time tt u var".split())
_MAIN_TAGS = frozenset("article main".split())
_WHOLE_TAGS = _MAIN_TAGS | {"html", "body"}
_NOISE_TAGS = frozenset("aside button dialog footer form menu nav select".split())
#: Declared boilerplate by their tag alone; a form or a named element can be a wrapper of the page.
_NEVER_WRAPPERS = _NOISE_TAGS - {"form"} | {"header"}
_NOISE_NAMES = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies "
    "disqus footer menu nav navbar navigation newsletter notice popup promo related share sharing sidebar social "
    "sponsor sponsored subscribe toolbar widget".split())
#: Open elements that the start of another one ends; every block ends a paragraph.
_CLOSES = {"body": {"head"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"},
           "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}


class Block(NamedTuple):
    """Text at a place of a page."""

    place: str
    text: str
    #: Whether it is in declared boilerplate.
    declared: bool
    #: Whether it is in a marked article; None if the page marks none.
    marked: bool | None


def page_blocks(html: str) -> list[Block]:
    """All visible blocks in page order; inline boilerplate follows the block that it interrupts."""
    found, parts, asides = [], [], []
    inline, inline_place, depth, inside = "", "", 0, []  # a declared inline element, its nesting and text
    tags = []  # of each declared element
    stack = [("", "", (), False)]  # tag, place, numbers of the declared elements around, in an article

    def add(place: str, texts: list[str], declared: tuple[int, ...], main: bool) -> None:
        if text := " ".join("".join(texts).split()):
            found.append((place, text, declared, main))

    def end_inline() -> None:
        nonlocal inline
        if inline:
            tags.append(inline)
            asides.append((inline_place, [*inside], (*stack[-1][2], len(tags) - 1), stack[-1][3]))
            inline = ""
            inside.clear()

    def flush() -> None:
        add(stack[-1][1], parts, *stack[-1][2:])
        for aside in asides:
            add(*aside)
        parts.clear()
        asides.clear()

    for token in _TOKEN.finditer(html):
        raw, closing, tag = token[0], token[2], (token[3] or "").lower()
        if inline:
            if tag == inline:
                depth += -1 if closing else 1
            elif closing and tag not in _INLINE_TAGS and any(tag == s[0] for s in stack):
                depth = 0
            if depth or tag == inline:
                if tag:
                    inside.append("" if tag in _INLINE_TAGS else " ")
                elif raw[0] != "<" or raw == "<":
                    inside.append(unescape(raw))
                if not depth:
                    end_inline()
                continue
            end_inline()
        if not tag:
            if raw[0] != "<" or raw == "<":
                parts.append(unescape(raw))
        elif tag == "br":
            parts.append(" ")
        elif tag in _INLINE_TAGS:
            if not closing and _is_noise(tag, token[4]):
                inline, inline_place, depth = tag, f"{stack[-1][1]}/{_node(tag, token[4])}", 1
        elif closing:
            flush()
            if at := next((i for i in range(len(stack) - 1, 0, -1) if stack[i][0] == tag), 0):
                del stack[at:]
        elif tag in _EMPTY_TAGS:
            if tag == "hr":
                flush()
        else:
            flush()
            if stack[-1][0] == "p" or stack[-1][0] in _CLOSES.get(tag, ()):
                stack.pop()
            _, place, declared, main = stack[-1]
            if _is_noise(tag, token[4]) or tag == "header" and not main:
                declared = (*declared, len(tags))
                tags.append(tag)
            stack.append((tag, f"{place}/{_node(tag, token[4])}", declared, main or tag in _MAIN_TAGS))
    end_inline()
    flush()
    marks, wrappers = any(main for *_, main in found), _wrappers(found, tags)
    return [Block(place, text, not wrappers.issuperset(declared), main if marks else None)
            for place, text, declared, main in found]


def _wrappers(found: list[tuple], tags: list[str]) -> set[int]:
    """The declared elements that hold the page's article: those without which nearly no text is left."""
    wrappers, inside = set(), [[] for _ in tags]
    around = [len(declared) for *_, declared, _ in found]  # declared elements that are no wrappers
    for at, (*_, declared, _) in enumerate(found):
        for i in declared:
            inside[i].append(at)
    size = [len(text) for _, text, *_ in found]
    free = [at for at, n in enumerate(around) if not n]
    left, marked = sum(size[at] for at in free), any(found[at][3] for at in free)
    for i in sorted(range(len(tags)), key=lambda i: -sum(size[at] for at in inside[i])):
        if marked or left >= ARTICLE_SHARE * sum(size):
            break
        if tags[i] in _NEVER_WRAPPERS:
            continue
        wrappers.add(i)
        for at in inside[i]:
            around[at] -= 1
            if not around[at]:
                left, marked = left + size[at], marked or found[at][3]
    return wrappers


def _node(tag: str, attributes: str) -> str:
    """The tag and its classes, whose numbers are often the page's own; a page has one html and body."""
    names = _CLASS.search(attributes) if attributes and tag not in ("html", "body") else None
    if not names:
        return tag
    return ".".join([tag, *sorted(_DIGITS.sub("0", "".join(filter(None, names.groups())).lower()).split())])


def _is_noise(tag: str, attributes: str) -> bool:
    if tag in _NOISE_TAGS:
        return True
    return bool(attributes) and tag not in _WHOLE_TAGS and any(
        not _NOISE_NAMES.isdisjoint(_WORDS.findall("".join(m).lower())) for m in _NAMES.findall(attributes))


BLOCKS = "array<struct<place: string, text: string, declared: boolean, marked: boolean>>"


def node_entropy(pages: DataFrame) -> DataFrame:
    """(host, place, pages, entropy, declared, marked) of each node in the hosts' style trees."""
    distinct = pages.select("host", F.xxhash64("blocks").alias("page"), "blocks").select(
        "host", "page", F.xxhash64(F.transform("blocks", lambda b: b["place"])).alias("layout"),
        F.explode("blocks").alias("b"))
    # Means, which copies of a page leave as they are.
    nodes = distinct.groupBy("host", F.col("b.place").alias("place"), "page").agg(
        F.min("layout").alias("layout"), F.avg(F.xxhash64("b.text").cast("decimal(20,0)")).alias("content"),
        F.avg(F.col("b.declared").cast("int")).alias("declared"),
        F.avg(F.col("b.marked").cast("int")).alias("marked"))

    def entropy(of: str, *others: Column) -> DataFrame:
        uses = nodes.groupBy("host", "place", of).agg(
            F.count(F.lit(1)).alias("n"), F.sum("declared").alias("declared"),
            F.sum("marked").alias("marked"), F.count("marked").alias("marks"))
        total = uses.groupBy("host", "place").agg(
            F.sum("n").alias("pages"), F.sum(F.col("n") * F.log("n")).alias("s"), *others)
        # One page tells nothing, and then the value has no weight.
        value = F.when(F.col("pages") > 1, 1 - F.col("s") / (F.col("pages") * F.log("pages"))).otherwise(1.0)
        return total.withColumn(f"{of}_entropy", value).drop("s")

    both = entropy("content", (F.sum("declared") / F.sum("n")).alias("declared"),
                   F.try_divide(F.sum("marked"), F.sum("marks")).alias("marked")).join(
        entropy("layout").drop("pages"), ["host", "place"])
    return both.select("host", "place", "pages", "declared", "marked", (
        CONTENT_SHARE * F.col("content_entropy") + (1 - CONTENT_SHARE) * F.col("layout_entropy")).alias("entropy"))


def low_importance(nodes: DataFrame, least_importance: float) -> DataFrame:
    """(host, low): the places of each host's style tree that are boilerplate."""
    # Each host has up to one vote on a place, however many pages it has.
    vote = 1 - 1 / F.col("pages")
    places = nodes.groupBy("place").agg(F.sum(vote).alias("votes"), F.sum(vote * F.col("entropy")).alias("voted"))
    elsewhere = ((F.col("voted") - vote * F.col("entropy") + OTHERS_WEIGHT)
                 / (F.col("votes") - vote + OTHERS_WEIGHT))
    entropy = (((F.col("pages") - 1) * F.col("entropy") + OTHERS_WEIGHT * elsewhere)
               / (F.col("pages") - 1 + OTHERS_WEIGHT))
    importance = (1 - F.col("declared")) * F.coalesce((1 - MARKS_SHARE) * entropy + MARKS_SHARE * F.col("marked"), entropy)
    return (nodes.join(places, "place").filter(importance < least_importance)
            .groupBy("host").agg(F.collect_set("place").alias("low")))


def main_text(pages: DataFrame, least_importance: float = LEAST_IMPORTANCE) -> DataFrame:
    """``pages`` with ``text``, the main text of the whole ``html``, in place of any such column.

    White space within a block becomes one space, and blocks are joined by newlines in page order.
    A NULL or empty page, or one that is all boilerplate, has the empty text; pages without a URL
    form one host.
    """
    @pandas_udf(BLOCKS)
    def blocks(html: pd.Series) -> pd.Series:
        return pd.Series([[b._asdict() for b in page_blocks(h)] for h in html])

    rest = [c for c in pages.columns if c not in ("html", "text")]
    host = F.coalesce(F.lower(F.regexp_extract(F.col("url"), r"^(?:[a-zA-Z][\w+.-]*:)?//([^/?#]*)", 1)), F.lit(""))
    parsed = stored(pages.select(F.struct(*rest).alias("page"), host.alias("host"),
                                 blocks(text_of("html")).alias("blocks")), "page_blocks")
    # Stored first, so that Spark knows their size: they are sent to all tasks only if they are small.
    nodes = stored(node_entropy(parsed), "site_nodes")
    low = stored(low_importance(nodes, least_importance), "site_boilerplate")
    kept = F.filter("blocks", lambda b: ~F.coalesce(F.array_contains("low", b["place"]), F.lit(False)))
    text = F.array_join(F.transform(kept, lambda b: b["text"]), "\n")
    return parsed.join(low, "host", "left").select("page.*", text.alias("text"))
