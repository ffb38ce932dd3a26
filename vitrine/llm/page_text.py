"""Main text of web pages.

A page is cut into flat blocks of text.  Each block is described by its words, the
share of them inside links, the same of the blocks before and after it, and the kind
of container that it stands in.  A decision tree, trained on a small table of blocks
labelled by hand, says which blocks belong to the article.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import lru_cache
from html import unescape

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.llm.common import read_table

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|title|template|noscript|iframe|object|svg|select|textarea|button)\b(?:\"[^\"]*\"|'[^']*'|[^'\">])*+>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<close>/?)(?P<tag>[a-zA-Z][^\s/>]*)(?P<attributes>(?:\"[^\"]*\"|'[^']*'|[^'\">])*+)>"
    r"|<[!?/][^>]*>", re.S | re.I)
#: Elements that run on within a line; all others start a new block.
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q ruby rt rp s samp "
                   "small span strike strong sub sup time tt u var wbr".split())
#: Block elements that hold no blocks.
LEAVES = frozenset("p h1 h2 h3 h4 h5 h6 br hr input meta link option base col source img wbr".split())
#: Elements whose end tags are often left out: the next such element ends them, unless one of the others holds it.
ENDED_BY = {"li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
            "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}), "tr": ({"tr", "td", "th"}, {"table"})}
ASIDE, NEUTRAL, ARTICLE = 0, 1, 2
ASIDE_TAGS = frozenset("nav footer aside form menu dialog head".split())
ARTICLE_TAGS = frozenset(("article", "main"))
ASIDE_NAMES = frozenset(
    "ad ads advert advertisement adverts alert banner blogroll breadcrumb breadcrumbs comment comments consent cookie cookies disclaimer "
    "discussion footer form gdpr login masthead menu modal nav navbar navigation newsletter notice pagination popup promo "
    "promotion related replies reply search share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split())
#: Words that say where or in what form an element stands, beside those that say what it is.
LAYOUT_NAMES = frozenset(
    "area bar block body bottom box button buttons col column container content entry group header holder icons inner item items left "
    "link links list main menu middle outer page panel parent post posts primary right row secondary section site slot text thread title "
    "top unit widget wrap wrapper".split())
NAME_WORDS = re.compile("|".join(sorted(ASIDE_NAMES | LAYOUT_NAMES, key=lambda w: (-len(w), w))))
#: Elements that hold the article or the page whatever they are called.
WHOLE_TAGS = frozenset("html body main article".split())
#: Names such as has-sidebar and no-ads tell what is around or missing, not what the element is.
ABOUT_OTHERS = re.compile(r"(?:has|no|with)[-_]")
NAMES = re.compile(r"(?:\b(?:class|id|role)\s*=\s*)(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)

#: Labelled blocks: words, share in links, words before, share in links before, words after, share in links after,
#: container (0 aside, 1 neutral, 2 article), and whether the block is main text.
LABELLED_BLOCKS = np.array([
    (6, 1.0, 0, 0.0, 5, 1.0, 0, 0), (1, 1.0, 1, 1.0, 1, 1.0, 0, 0), (14, 0.0, 4, 1.0, 9, 0.0, 0, 0), (60, 0.0, 12, 0.0, 48, 0.0, 0, 0),
    (9, 0.1, 70, 0.0, 0, 0.0, 0, 0), (25, 0.0, 80, 0.0, 30, 0.0, 0, 0), (120, 0.0, 3, 0.0, 90, 0.0, 0, 0), (3, 0.0, 2, 0.0, 5, 0.0, 0, 0),
    (8, 0.0, 14, 0.0, 60, 0.0, 2, 1), (75, 0.0, 8, 0.0, 40, 0.1, 2, 1), (1, 0.0, 50, 0.0, 30, 0.0, 2, 1), (2, 0.0, 3, 0.0, 10, 0.0, 2, 1),
    (30, 0.3, 60, 0.0, 20, 0.0, 2, 1), (150, 0.05, 90, 0.0, 9, 0.1, 2, 1), (12, 0.0, 6, 0.0, 0, 0.0, 2, 1), (4, 0.0, 1, 1.0, 2, 0.0, 2, 1),
    (3, 0.0, 40, 0.0, 0, 0.0, 2, 1), (1, 0.0, 5, 0.0, 0, 0.0, 2, 1), (2, 0.0, 9, 0.0, 1, 0.0, 2, 1), (6, 0.0, 70, 0.1, 8, 0.9, 2, 1),
    (5, 0.0, 0, 0.0, 1, 0.0, 2, 1), (7, 0.2, 30, 0.0, 0, 0.0, 2, 1), (2, 0.0, 7, 0.0, 5, 0.8, 2, 1), (1, 0.0, 0, 0.0, 0, 0.0, 2, 1),
    (5, 1.0, 40, 0.0, 6, 1.0, 2, 0), (7, 0.95, 7, 1.0, 5, 0.9, 2, 0), (3, 1.0, 55, 0.0, 70, 0.0, 2, 1), (12, 0.9, 9, 1.0, 0, 0.0, 2, 0),
    (45, 0.0, 8, 0.0, 60, 0.0, 1, 1), (90, 0.1, 45, 0.0, 30, 0.0, 1, 1), (25, 0.0, 70, 0.0, 4, 0.9, 1, 1), (200, 0.0, 2, 1.0, 3, 0.5, 1, 1),
    (9, 0.0, 3, 1.0, 55, 0.0, 1, 1), (6, 0.0, 80, 0.0, 45, 0.0, 1, 1), (10, 0.0, 60, 0.0, 35, 0.0, 1, 1), (28, 0.2, 30, 0.0, 40, 0.0, 1, 1),
    (26, 0.0, 2, 1.0, 26, 0.0, 1, 1), (24, 0.0, 26, 0.0, 1, 1.0, 1, 1), (18, 0.0, 40, 0.0, 0, 0.0, 1, 1), (15, 0.1, 1, 1.0, 2, 1.0, 1, 1),
    (9, 1.0, 25, 0.0, 0, 0.0, 2, 1), (6, 1.0, 60, 0.1, 20, 0.0, 2, 1), (14, 1.0, 0, 0.0, 25, 0.0, 2, 1), (2, 1.0, 25, 0.0, 25, 0.0, 2, 1),
    (11, 0.0, 60, 0.0, 0, 0.0, 1, 1), (4, 0.0, 40, 0.0, 0, 0.0, 1, 1), (1, 0.0, 25, 0.0, 0, 0.0, 1, 1), (7, 0.0, 25, 0.0, 2, 1.0, 1, 1),
    (60, 0.0, 10, 0.0, 0, 0.0, 2, 1), (40, 0.0, 12, 0.0, 0, 0.0, 1, 1), (12, 0.0, 12, 0.0, 0, 0.0, 2, 1), (9, 0.0, 40, 0.0, 5, 1.0, 2, 1),
    (10, 0.0, 0, 0.0, 4, 1.0, 2, 1), (3, 0.0, 30, 0.0, 6, 1.0, 2, 1), (4, 0.0, 60, 0.0, 3, 1.0, 2, 1), (1, 0.0, 25, 0.0, 2, 1.0, 2, 1),
    (6, 0.0, 0, 0.0, 4, 1.0, 2, 1), (5, 0.0, 8, 0.0, 6, 1.0, 2, 1), (40, 0.6, 30, 0.0, 20, 0.1, 2, 1), (20, 0.8, 25, 0.0, 25, 0.0, 2, 1),
    (25, 0.0, 0, 0.0, 3, 1.0, 2, 1), (60, 0.0, 3, 1.0, 0, 0.0, 2, 1), (30, 0.0, 5, 1.0, 6, 1.0, 2, 1), (25, 0.0, 0, 0.0, 3, 1.0, 1, 1),
    (1, 1.0, 0, 0.0, 1, 1.0, 1, 0), (1, 1.0, 1, 1.0, 25, 0.0, 1, 0), (1, 1.0, 25, 0.0, 0, 0.0, 1, 0), (1, 1.0, 0, 0.0, 1, 1.0, 2, 0),
    (4, 0.0, 2, 1.0, 3, 1.0, 1, 0), (8, 0.0, 5, 0.8, 6, 0.9, 1, 0), (3, 0.0, 0, 0.0, 4, 1.0, 1, 0), (5, 0.0, 9, 0.0, 0, 0.0, 1, 1),
    (20, 0.8, 10, 1.0, 12, 0.9, 1, 0), (35, 0.7, 50, 0.0, 8, 0.9, 1, 0), (2, 1.0, 60, 0.0, 40, 0.0, 1, 0), (6, 0.6, 4, 1.0, 7, 0.9, 1, 0),
])


@dataclass
class Node:
    """A test ``value[feature] <= limit`` with two branches, or a leaf with a verdict."""

    verdict: bool
    feature: int = -1
    limit: float = 0.0
    low: Node | None = None
    high: Node | None = None


def grow_tree(rows: np.ndarray, depth: int = 8) -> Node:
    """Decision tree by least Gini impurity; the last column is the label."""
    labels = rows[:, -1]
    node = Node(bool(labels.mean() >= 0.5))
    best = len(rows) * labels.mean() * (1 - labels.mean())
    if depth == 0 or best == 0:
        return node
    for feature in range(rows.shape[1] - 1):
        values = np.unique(rows[:, feature])
        for limit in (values[:-1] + values[1:]) / 2:
            low = rows[:, feature] <= limit
            impurity = sum(len(y) * y.mean() * (1 - y.mean()) for y in (labels[low], labels[~low]))
            if impurity < best - 1e-9:
                best, node.feature, node.limit = impurity, feature, float(limit)
    if node.feature >= 0:
        low = rows[:, node.feature] <= node.limit
        node.low, node.high = grow_tree(rows[low], depth - 1), grow_tree(rows[~low], depth - 1)
    return node


def decide(node: Node, values: tuple[float, ...]) -> bool:
    while node.low is not None:
        node = node.low if values[node.feature] <= node.limit else node.high
    return node.verdict


@lru_cache(maxsize=10_000)
def names_aside(name: str) -> bool:
    """Whether a class, id or role such as ad-7 or commentlist is made of words for asides.

    One other word tells of a subject: market-share and notice-periods name articles.
    """
    words = NAME_WORDS.findall(name)
    return not ASIDE_NAMES.isdisjoint(words) and sum(map(len, words)) == sum(map(str.isalpha, name))


def _is_aside(attributes: str) -> bool:
    return any(names_aside(name) for found in NAMES.finditer(attributes)
               for name in (found[1] or found[2] or found[3] or "").lower().split() if not ABOUT_OTHERS.match(name))


def _container(tag: str, attributes: str, outer: int) -> int:
    """Kind of the container that a tag opens inside another; nothing inside an aside is an article."""
    if outer == ASIDE or tag in ASIDE_TAGS or (tag == "header" and outer != ARTICLE):
        return ASIDE
    if attributes and tag not in WHOLE_TAGS and _is_aside(attributes):
        return ASIDE
    return ARTICLE if tag in ARTICLE_TAGS else outer


def page_blocks(html: str | None) -> list[tuple[str, int, float, int]]:
    """Flat text blocks in page order: text, words, share of them in links, container."""
    blocks: list[tuple[str, int, float, int]] = []
    parts: list[str] = []
    open_tags: list[tuple[str, int]] = [("", NEUTRAL)]
    state = {"linked": 0, "link": False, "kind": NEUTRAL}
    muted: list = []  # an inline aside: its tag, how often that is open, and the blocks around it

    def add(text: str) -> None:
        if text and not muted:
            text = unescape(text)
            parts.append(text)
            if state["link"]:
                state["linked"] += len(text.split())

    def end_block(kind: int) -> None:
        words = "".join(parts).split()
        if words:
            blocks.append((" ".join(words), len(words), min(1.0, state["linked"] / len(words)), state["kind"]))
        parts.clear()
        state.update(linked=0, kind=kind)

    html, at = html or "", 0
    for found in TOKEN.finditer(html):
        add(html[at:found.start()])
        at = found.end()
        tag = (found["tag"] or "").lower()
        if not tag:
            continue
        if muted and (tag == muted[0] or (found["close"] and tag not in INLINE and len(open_tags) <= muted[2])):
            muted[1] += -1 if found["close"] else 1
            if not muted[1] or tag != muted[0]:
                muted.clear()
        elif not muted and tag in INLINE and not found["close"] and found["attributes"] and _is_aside(found["attributes"]):
            muted[:] = tag, 1, len(open_tags)
        if tag == "a":
            state["link"] = not found["close"]
        elif tag == "br":
            parts.append(" ")
        elif tag in INLINE:
            continue
        elif found["close"]:
            names = [name for name, _ in open_tags]
            if tag not in LEAVES and tag in names:
                del open_tags[len(names) - 1 - names[::-1].index(tag):]
            end_block(open_tags[-1][1])
        else:
            ends, holders = ENDED_BY.get(tag, ((), ()))
            for at_tag in range(len(open_tags) - 1, 0, -1) if ends else ():
                if open_tags[at_tag][0] in holders:
                    break
                if open_tags[at_tag][0] in ends:
                    del open_tags[at_tag:]
                    if tag != "tr":
                        break
            kind = _container(tag, found["attributes"], open_tags[-1][1])
            if tag not in LEAVES:
                open_tags.append((tag, kind))
            end_block(kind)
    add(html[at:])
    end_block(NEUTRAL)
    return blocks


def main_text(html: str | None, tree: Node) -> str:
    """Main text of a page: its article blocks joined by one space; empty if there are none."""
    blocks = page_blocks(html)
    around = [("", 0, 0.0, NEUTRAL), *blocks, ("", 0, 0.0, NEUTRAL)]
    return " ".join(text for (_, w0, d0, _), (text, w, d, kind), (_, w1, d1, _) in zip(around, blocks, around[2:], strict=False)
                    if decide(tree, (w, d, w0, d0, w1, d1, kind)))


def with_main_text(pages: DataFrame, html: str = "html", name: str = "text") -> DataFrame:
    """Add the main text of each page as column ``name``, in place of one so named.  Missing pages have an empty text."""
    tree = grow_tree(LABELLED_BLOCKS)

    @F.pandas_udf("string")
    def extract(texts: pd.Series) -> pd.Series:
        return pd.Series([main_text(x, tree) for x in texts], dtype=object)

    return pages.withColumn(name, extract(F.col(html)))


def page_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Main text of every page and its length in characters."""
    pages = with_main_text(read_table(spark, source_dir, "pages").select("page_id", "url", "html"))
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
