"""Extract the main text of web pages from their HTML.

A page is cut into flat text blocks at its block-level tags. Each block is described by
its number of words and its link density, by those of the blocks before and after it, and
by the kind of region it stands in (article, page furniture, or neither). A decision
tree trained on a small table of labelled blocks tells content from the rest; the kept
blocks, in page order, are the text.

Pages are parsed whole and one by one inside Arrow batches; nothing is shuffled.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from trendlake.llm.page_examples import EXAMPLES

FURNITURE, OUTSIDE, ARTICLE = 0, 1, 2
#: Furniture by the name of its layout only: an article in it is one all the same.
LAYOUT = -1

#: Comments, whole elements whose content is never text, and single tags.
_MARKUP = re.compile(
    r"<!--.*?(?:-->|$)"
    r"|<(script|style|noscript|template|svg|iframe|title|select|textarea|button|object)\b[^>]*>.*?(?:</\1\s*>|$)"
    r"""|<(/?[a-z][\w:-]*)((?:[^>"']|"[^"]*"|'[^']*')*+)>|<(/?[a-z][\w:-]*)([^>]*)(?:>|$)"""
    r"|<[!?/][^>]*(?:>|$)", re.IGNORECASE | re.DOTALL)
_INLINE = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong"
    " sub sup time tt u var wbr".split())
_REGIONS = {
    "article": ARTICLE, "main": ARTICLE, "nav": FURNITURE, "footer": FURNITURE, "aside": FURNITURE,
    "form": FURNITURE, "dialog": FURNITURE, "menu": FURNITURE, "header": FURNITURE,
}
_CONTAINERS = frozenset(_REGIONS) | frozenset("div section ul ol table td li p details figure".split())
_NAME = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.IGNORECASE)
#: Names of page furniture, as whole words of a class, id or role. A class may also say that a
#: page has or lacks some part, or that it is open; that doesn't make it the part.
_FURNITURE_NAME = re.compile(
    r"(?<![a-z])(?<!\bhas-)(?<!\bwith-)(?<!\bno-)(?<!\bwithout-)"
    r"(?:ads?|advert\w*|banner|breadcrumbs?|complementary|contentinfo|cookies?|consent|disclaimer"
    r"|footer|header|masthead|menu|modal|nav|navbar|navigation|newsletter|notices?|pager|pagination|popup|promo\w*"
    r"|related|share|sharing|sidebar|signup|social|sponsor\w*|subscribe|toolbar|widget|(?P<talk>comments?|replies|reply))"
    r"(?![a-z])(?!-(?:open|closed|enabled|disabled|on|off|left|right|active|visible)\b)",
    re.IGNORECASE)


@dataclass
class Block:
    text: str
    words: int
    link_words: int
    region: int


def text_blocks(page: str) -> list[Block]:
    """The page's blocks in order, character references decoded and white space collapsed.
    Tags may be unclosed, misnested or cut off at the end."""
    blocks: list[Block] = []
    parts: list[tuple[bool, str]] = []
    open_tags: list[tuple[str, int]] = []
    region, in_link, at = OUTSIDE, False, 0

    def close_block() -> None:
        text = " ".join(html.unescape("".join(t for _, t in parts)).split())
        if text:
            links = sum(len(html.unescape(t).split()) for linked, t in parts if linked)
            blocks.append(Block(text, text.count(" ") + 1, links, max(region, FURNITURE)))
        parts.clear()

    for m in _MARKUP.finditer(page):
        if m.start() > at:
            parts.append((in_link, page[at:m.start()]))
        at = m.end()
        tag = (m[2] or m[4] or "").lower()
        if tag in ("br", "hr", "img"):
            parts.append((False, " "))
        elif tag in ("a", "/a"):
            in_link = tag == "a"
        elif tag and tag.lstrip("/") not in _INLINE:
            close_block()
            name = tag.lstrip("/")
            if name not in _CONTAINERS or (m[3] or m[5] or "").endswith("/"):
                continue
            if tag == name:
                open_tags.append((name, region))
                region = _region(name, m[3] or m[5] or "", region)
            elif any(name == n for n, _ in open_tags):
                while True:
                    opened, region = open_tags.pop()
                    if opened == name:
                        break
    if at < len(page):
        parts.append((in_link, page[at:]))
    close_block()
    return blocks


def _region(tag: str, attributes: str, around: int) -> int:
    names = " ".join(m[1] for m in _NAME.finditer(attributes)) if attributes else ""
    named = _FURNITURE_NAME.search(names) if names else None
    if named:
        return FURNITURE if named["talk"] or around == FURNITURE else LAYOUT
    if around == FURNITURE and tag != "main" or around == LAYOUT and tag not in ("main", "article"):
        return around if _REGIONS.get(tag) != FURNITURE else FURNITURE
    if tag == "header" and around == ARTICLE:
        return ARTICLE  # an article's own header holds its headline
    return _REGIONS.get(tag, around)


def block_features(blocks: list[Block]) -> np.ndarray:
    """A row per block: region, then words and link density of it, the one before and the
    one after (0 where there is none)."""
    if not blocks:
        return np.zeros((0, 7))
    own = np.array([(b.words, b.link_words / b.words) for b in blocks], float).reshape(-1, 2)
    edge = np.zeros((1, 2))
    region = np.array([[b.region] for b in blocks], float).reshape(-1, 1)
    return np.hstack([region, own, np.vstack([edge, own[:-1]]), np.vstack([own[1:], edge])])


#: A leaf is the answer; another node is (feature, threshold, node below or at it, node above).
Tree = bool | tuple[int, float, "Tree", "Tree"]


def grow_tree(x: np.ndarray, y: np.ndarray, depth: int = 5, least: int = 2) -> Tree:
    """A decision tree by smallest Gini impurity, with at least ``least`` rows in each leaf."""
    best = None
    if depth and 0 < y.sum() < len(y):
        for feature in range(x.shape[1]):
            values = np.unique(x[:, feature])
            for threshold in (values[1:] + values[:-1]) / 2:
                low = x[:, feature] <= threshold
                if least <= low.sum() <= len(y) - least:
                    impurity = sum(part.sum() * (1 - part.mean()) for part in (y[low], y[~low]))
                    if best is None or impurity < best[0] - 1e-12:
                        best = impurity, feature, float(threshold), low
    if best is None:
        return bool(2 * y.sum() >= len(y))
    _, feature, threshold, low = best
    below, above = (grow_tree(x[part], y[part], depth - 1, least) for part in (low, ~low))
    return below if isinstance(below, bool) and below == above else (feature, threshold, below, above)


def train_tree(examples: list[tuple[str, list[bool]]] = EXAMPLES) -> Tree:
    """A tree from pages and, for each of their blocks, whether it is content."""
    pages = [(block_features(text_blocks(page)), keep) for page, keep in examples]
    return grow_tree(np.vstack([x for x, _ in pages]), np.concatenate([np.array(k, float) for _, k in pages]))


def main_text(page: str | None, tree: Tree) -> str:
    """The content blocks of a page, joined by one space; '' if it has none or is missing."""
    blocks = text_blocks(page) if page else []
    kept = []
    for block, row in zip(blocks, block_features(blocks).tolist()):
        node = tree
        while not isinstance(node, bool):
            node = node[2] if row[node[0]] <= node[1] else node[3]
        if node:
            kept.append(block.text)
    return " ".join(kept)


def extract_text(page: Column, tree: Tree | None = None) -> Column:
    """Main text of an HTML column. Never null: a missing or empty page, and one without
    content, give ''."""
    tree = train_tree() if tree is None else tree

    @F.pandas_udf(StringType())
    def extract(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for pages in batches:
            yield pd.Series([main_text(p, tree) for p in pages], dtype=object)

    return extract(page)
