"""Extracting the main text of web pages.

A page is cut into flat text blocks.  A decision tree tells main text from the rest by each block's
number of words and link density, those of its two neighbours, and the kind of elements around it.  The
tree is grown from ``labelled_blocks``, typical blocks in all combinations.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from itertools import product
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class Block(NamedTuple):
    """Words and link density (share of words inside links) of a block and its neighbours, and whether
    it stands in an article or main element, in a menu, footer, form or the like, and in a part that only its name
    tells to be one."""

    words: int
    links: float
    words_before: int
    links_before: float
    words_after: int
    links_after: float
    in_article: int
    in_side: int
    in_named: int


#: Words and link density of made-up blocks: running text, menus and link lists, and short lines.
TEXT = [(25, 0.0), (25, 0.3), (60, 0.1), (120, 0.0), (300, 0.0), (300, 0.3)]
LINKS = [(2, 1.0), (12, 0.9), (25, 0.7), (60, 0.8), (300, 0.7)]
SHORT = [(1, 0.0), (4, 0.0), (4, 0.3), (12, 0.0), (12, 0.3)]


def labelled_blocks() -> list[tuple[Block, int]]:
    """Every made-up block between every two others, in each kind of place, with 1 for main text.

    Where no element tells, running text is main text whatever stands beside it, links never are, and a short
    line is if it stands beside a text of some words: a title, or a paragraph among short ones.  In an article only
    link lists of many words are left out; menus, forms and footers are left out whole.  Names are chosen freely, so
    long running text outweighs them.
    """

    def beside_text(*neighbours: tuple[int, float]) -> bool:
        return any(words >= 12 and links < 0.5 for words, links in neighbours)

    out = []
    around = [(0, 0.0), *TEXT, *LINKS, *SHORT]
    for own, before, after in product([*TEXT, *LINKS, *SHORT], around, around):
        plain = own in TEXT or (own in SHORT and beside_text(before, after))
        in_article = own not in LINKS or own[0] < 25
        long = own in TEXT and own[0] >= 120
        for article, side, named in product((0, 1), repeat=3):
            main = not side and (long if named else in_article if article else plain)
            out.append((Block(*own, *before, *after, article, side, named), int(main)))
    return out


def grow(rows: np.ndarray, labels: np.ndarray) -> tuple | int:
    """A decision tree: a label, or ``(feature, threshold, tree up to it, tree above it)``.

    Splits lower the Gini impurity most; of equal ones the first feature and threshold win.
    """
    if labels.min() == labels.max():
        return int(labels[0])
    best = None
    for feature in range(rows.shape[1]):
        values = np.unique(rows[:, feature])
        for threshold in (values[1:] + values[:-1]) / 2:
            low = rows[:, feature] <= threshold
            impurity = sum(side.sum() * labels[side].mean() * (1 - labels[side].mean()) for side in (low, ~low))
            if best is None or impurity < best[0] - 1e-12:
                best = (impurity, feature, float(threshold), low)
    if best is None:
        return int(labels.mean() >= 0.5)
    _, feature, threshold, low = best
    return feature, threshold, grow(rows[low], labels[low]), grow(rows[~low], labels[~low])


def trained_tree() -> tuple | int:
    blocks, labels = zip(*labelled_blocks(), strict=True)
    return grow(np.array(blocks, float), np.array(labels))


def is_main(tree: tuple | int, block: Block) -> bool:
    while isinstance(tree, tuple):
        feature, threshold, low, high = tree
        tree = low if block[feature] <= threshold else high
    return bool(tree)


#: Elements that end a button or select which is never closed.
BLOCKS = (
    "address|article|aside|blockquote|body|center|dd|details|dialog|div|dl|dt|fieldset|figure|footer|form|h[1-6]|header|hr|html|li|main|nav|ol|p|pre"
    "|section|table|tbody|td|tfoot|th|thead|tr|ul"
)
#: A comment; an empty element; an element whose content is no text of the page, closed or not; a tag; or another declaration.
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?:svg|iframe|object)\b[^>]*/>"
    r"|<(?P<hidden>script|style|title|noscript|template|textarea|svg|iframe|object)\b[^>]*(?:>.*?(?:</(?P=hidden)\b[^>]*(?:>|\Z)|\Z)|\Z)"
    r"|<(?P<control>select|button)\b[^>]*(?:>(?:[^<]*+(?:<(?!/?(?P=control)\b)[^<]*+)*+</(?P=control)\b[^>]*(?:>|\Z)"
    rf"|[^<]*+(?:<(?!/?(?:(?P=control)|{BLOCKS})\b)[^<]*+)*+)|\Z)"
    r"|<(?P<end>/?)(?P<name>[a-z][a-z0-9:-]*)(?P<rest>(?:[^\"'>]|\"[^\"]*\"|'[^']*')*)(?:>|\Z)"
    r"|<[!?/][^>]*(?:>|\Z)",
    re.IGNORECASE | re.DOTALL,
)
#: Elements that stay within a line of text; all others end a block.
INLINE = frozenset(
    "a abbr acronym audio b bdi bdo big br cite code data del dfn em font i img ins kbd label mark math meter output picture progress q rb rp rt rtc ruby"
    " s samp small source span strike strong sub sup time track tt u var video wbr".split()
)
#: The next start or end of a link.
LINK = re.compile(r"<(/?)a\b", re.IGNORECASE)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
SIDE_ELEMENTS = frozenset("nav footer aside form dialog menu".split())
#: Those whose articles are not the page's own; a form may be wrapped around a whole page.
TEASING = SIDE_ELEMENTS - {"form"}
COMMENTS = 2
#: Before a name that says what a part is, not what it lacks or stands beside.
NAME_START = r"(?:^|\s|(?<!\bno)(?<!\bhas)(?<!\bwith)(?<!\bwithout)[_-])"
SIDE_NAME = re.compile(
    NAME_START + r"(?:ads?|advert\w*|banner|sponsor\w*|promo\w*|cookies?|consent|notice|alert|popup|modal|sidebar|side|widget|menu|nav\w*|breadcrumbs?"
    r"|footer|related|share|sharing|social|newsletter|subscribe|signup|login|search|pagination|copyright|legal)(?:$|[\s_-])",
    re.IGNORECASE,
)
#: The head of a page, but not that of an article, which has its title.
HEAD_NAME = re.compile(NAME_START + r"(?<!\bentry-)(?<!\bpost-)(?<!\barticle-)(?:masthead|header)(?:$|[\s_-])", re.IGNORECASE)
#: Readers' comments are running text too, so their length says nothing.
COMMENTS_NAME = re.compile(NAME_START + r"(?:comments?(?!-(?:open|closed))|replies|respond|disqus)(?:$|[\s_-])", re.IGNORECASE)
NAMED = re.compile(r"\b(?:class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.IGNORECASE)


def text_blocks(page: str) -> Iterator[tuple[str, int, int, int, int, int]]:
    """``text, words, linked words, in article, in side, named part`` of each block that has text, in page order.

    Parts whose name tells a side part are numbered from 1; a block has the number of the innermost, or 0.
    """
    open_elements: list[tuple[str, int, int, int]] = []  # name, and what holds for blocks inside
    parts: list[str] = []
    linked = in_link = at = parts_named = 0
    around_link = 0  # open elements around a link
    closes = False  # whether the link has an end; only then it may hold whole blocks
    article_seen = False

    def closed() -> Iterator[tuple[str, int, int, int, int, int]]:
        text = " ".join("".join(parts).split())
        if text:
            _, *place = open_elements[-1] if open_elements else ("", 0, 0, 0)
            yield text, len(text.split(" ")), linked, *place

    for mark in MARKUP.finditer(page):
        if mark.start() > at:
            piece = html.unescape(page[at : mark.start()])
            parts.append(piece)
            linked += len(piece.split()) if in_link else 0
        at = mark.end()
        end, name, rest = mark["end"], (mark["name"] or "").lower(), mark["rest"]
        if not name:
            continue
        if name == "a":
            following = None if end else LINK.search(page, at)
            in_link, around_link, closes = not end, len(open_elements), bool(following and following[1])
        if name == "br":
            parts.append(" ")
        if name in INLINE:
            continue
        yield from closed()
        parts, linked = [], 0
        if end:
            names = [x[0] for x in open_elements]
            if name in names:
                del open_elements[len(names) - 1 - names[::-1].index(name) :]
        elif name == "p" and open_elements and open_elements[-1][0] == "p":
            open_elements.pop()
        in_link = in_link and closes and len(open_elements) >= around_link
        if not end and name not in VOID:
            _, article, side, named = open_elements[-1] if open_elements else ("", 0, 0, 0)
            called = " ".join(x.strip("\"'") for x in NAMED.findall(rest)) if rest.strip() else ""
            comments = bool(called) and name not in ("html", "body", "main") and bool(COMMENTS_NAME.search(called))
            if name == "main" or (name == "article" and not article_seen and not comments):
                # What surrounds the first article says nothing about it, unless it is a teaser in a menu or a comment.
                # Later ones are often teasers of other pages.
                inside = name == "article" and any(x[0] in TEASING or x[2] == COMMENTS for x in open_elements)
                side, named = side if inside else 0, 0
            article_seen = article_seen or name == "article"
            article = article or int(name in ("article", "main"))
            if comments:
                side = COMMENTS
            elif name in SIDE_ELEMENTS or (name == "header" and not article):
                side = side or 1
            elif called and name not in ("html", "body", "article", "main", "header"):
                if SIDE_NAME.search(called) or (not article and HEAD_NAME.search(called)):
                    parts_named += 1
                    named = parts_named
            open_elements.append((name, article, side, named))
    if at < len(page):
        piece = html.unescape(page[at:])
        parts.append(piece)
        linked += len(piece.split()) if in_link else 0
    yield from closed()


def main_text(page: str | None, tree: tuple | int) -> str:
    """The blocks that the tree takes for main text, joined by line ends.

    A named part with half of the page's words outside links is no side part but wrapped around the main text.
    """
    blocks = list(text_blocks(page or ""))
    sizes = [(0, 0.0), *((n, linked / n) for _, n, linked, *_ in blocks), (0, 0.0)]
    inside: Counter[int] = Counter()
    for _, n, linked, _, side, named in blocks:
        inside[named] += 0 if side else n - linked
    half = inside.total() / 2
    kept = []
    for k, (text, _, _, article, side, named) in enumerate(blocks, 1):
        if is_main(tree, Block(*sizes[k], *sizes[k - 1], *sizes[k + 1], article, int(side > 0), int(named > 0 and inside[named] < half))):
            kept.append(text)
    return "\n".join(kept)


def extracted(pages: DataFrame, html_col: str = "html", keep: tuple[str, ...] = ("page_id", "url")) -> DataFrame:
    """``keep``, ``text`` and ``n_chars`` for every row of ``pages``.

    Character references are decoded and white space inside a block becomes one space.  Markup may be
    unclosed or cut off.  A null or empty page has an empty text.  Repeated rows get equal results.  An
    empty table gives an empty result.  Columns not named are not read.
    """
    tree = trained_tree()

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = batch.pop("__page")
            text = [main_text(page if isinstance(page, str) else None, tree) for page in found]
            yield batch.assign(text=pd.Series(text, index=batch.index, dtype=object))

    chosen = pages.select(*(F.col(f"`{c}`").alias(c) for c in keep), F.col(html_col).cast("string").alias("__page"))
    schema = ", ".join(f"`{c}` {chosen.schema[c].dataType.simpleString()}" for c in keep) + ", text string"
    return chosen.mapInPandas(run, schema).withColumn("n_chars", F.length("text").cast("long"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return extracted(spark.read.parquet(f"{folder}/pages.parquet"))
