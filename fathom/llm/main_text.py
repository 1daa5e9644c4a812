"""The main text of web pages: the article without what surrounds it.

A page is cut into flat text blocks. Each block is described by its own number of words and share of
linked words, by those of the blocks before and after it, and by what the elements around it are
for (an article, or a menu, footer, form and so on). A decision tree, learned from a small table of
labelled pages, tells which blocks are main text.
"""

from __future__ import annotations

import html as entities
import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fathom.llm.decision_tree import Node, classify, fit_tree
from fathom.llm.labelled_pages import labelled_pages
from fathom.llm.tables import text_slices

SLICE_BYTES = 4 << 20

# Comments, elements whose content is never page text, tags (a quote only counts after "="), declarations.
_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|title|noscript|template|iframe|svg|textarea|select|button)\b(?:[^>=]|=\s*(?:\"[^\"]*\"|'[^']*')?)*+>"
    r".*?(?:</\1\b[^>]*>|\Z)"
    r"|<(/?)([a-z][a-z0-9:-]*)((?:[^>=]|=\s*(?:\"[^\"]*\"|'[^']*')?)*+)>"
    r"|<[!?/][^>]*>", re.IGNORECASE | re.DOTALL)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.IGNORECASE)

INLINE = set("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr q s samp small "
             "span strike strong sub sup time tt u var wbr".split())
VOID = set("area base br col embed hr input link meta param source track".split())
# An open element that a new one of the given kind ends.
ENDED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "td": {"td", "th"}, "th": {"td", "th"},
            "tr": {"td", "th", "tr"}}

UNKNOWN, MAIN, SIDE = 0, 1, 2
MAIN_NAMES = set("article main content post entry story".split())
# Elements, and words in class names, ids and roles, of what surrounds an article.
SIDE_NAMES = set(
    "ad ads advert advertisement adverts alert aside banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies copyright dialog disclaimer discussion disqus footer form gdpr login menu modal nav navbar "
    "navigation newsletter notice notices pager pagination popup promo promotion recommended related replies search share "
    "sharing sidebar signup social sponsor sponsored subscribe subscription toolbar widget".split())


class Block(NamedTuple):
    """White space in ``text`` is single spaces; ``at`` is where the block ends in the page."""

    text: str
    words: int
    linked: int
    zone: int
    at: int


@lru_cache(maxsize=4096)
def _named(tag: str, attributes: str) -> tuple[bool, bool, bool]:
    """Whether an element's names say that it is main text, something else, or a header."""
    names = {tag}
    if attributes and tag not in ("html", "body"):
        for value in _NAMES.findall(attributes):
            names.update(re.findall(r"[a-z]+", value.lower()))
    return not names.isdisjoint(MAIN_NAMES), not names.isdisjoint(SIDE_NAMES), "header" in names


def _zone(tag: str, attributes: str, outer: int) -> int:
    """What an element holds. A header within the article belongs to it; what is within a menu, a form
    or comments stays outside the article, but for ``main``, which never lies within those."""
    main, side, header = _named(tag, attributes)
    if tag == "main":
        return MAIN
    if side or outer == SIDE:
        return SIDE
    if main or outer == MAIN:
        return MAIN
    return SIDE if header else UNKNOWN


def text_blocks(page: str) -> list[Block]:
    """The text between the block-level tags of ``page``, in page order."""
    blocks: list[Block] = []
    open_tags: list[tuple[str, int]] = []
    count: Counter = Counter()
    pieces: list[str] = []
    linked, link_depth, start = 0, -1, 0

    def end_block(at: int) -> None:
        nonlocal linked
        if pieces:
            words = entities.unescape("".join(pieces)).split()
            if words:
                zone = open_tags[-1][1] if open_tags else UNKNOWN
                blocks.append(Block(" ".join(words), len(words), min(linked, len(words)), zone, at))
            pieces.clear()
        linked = 0

    def close() -> None:
        count[open_tags.pop()[0]] -= 1

    for found in _MARKUP.finditer(page):
        if found.start() > start:
            piece = page[start:found.start()]
            pieces.append(piece)
            if link_depth >= 0:
                linked += len(piece.split())
        start = found.end()
        tag = found[3]
        if tag is None:
            continue
        tag, ending = tag.lower(), bool(found[2])
        if tag == "br":
            pieces.append(" ")
        elif tag == "a":
            link_depth = -1 if ending else len(open_tags)
        elif tag not in INLINE:
            end_block(found.start())
            if tag in VOID:
                continue
            if ending:
                if count[tag]:
                    while open_tags[-1][0] != tag:
                        close()
                    close()
            else:
                if open_tags and open_tags[-1][0] == "p":
                    close()
                while open_tags and open_tags[-1][0] in ENDED_BY.get(tag, ()):
                    close()
                open_tags.append((tag, _zone(tag, found[4], open_tags[-1][1] if open_tags else UNKNOWN)))
                count[tag] += 1
            if len(open_tags) < link_depth:
                link_depth = -1
    pieces.append(page[start:])
    end_block(len(page))
    return blocks


def block_features(pages: list[list[Block]]) -> np.ndarray:
    """One row for each block: words and linked share of the block, the one before and the one after, and its zone."""
    rows = []
    for blocks in pages:
        own = [(b.words, b.linked / b.words) for b in blocks]
        around = [(0, 0.0), *own, (0, 0.0)]
        rows += [(*here, *around[i], *around[i + 2], blocks[i].zone == MAIN, blocks[i].zone == SIDE)
                 for i, here in enumerate(own)]
    return np.array(rows, float).reshape(-1, 8)


def learn_main_text(pages: list[list[tuple[str, bool]]] | None = None) -> Node:
    """The tree that tells main text from other blocks, learned from pages of labelled parts."""
    parsed, labels = [], []
    for parts in pages or labelled_pages():
        ends = np.cumsum([len(html) for html, _ in parts])
        blocks = text_blocks("".join(html for html, _ in parts))
        parsed.append(blocks)
        labels += [parts[int(np.searchsorted(ends, block.at))][1] for block in blocks]
    return fit_tree(block_features(parsed), np.array(labels))


def extract_main_text(pages: DataFrame, tree: Node | None = None) -> DataFrame:
    """``(page_id, url, text)`` for every row of ``pages(page_id, url, html)``.

    ``text`` is empty for a page without main text and for a null page. Character references are decoded,
    white space within a block is one space, and blocks are joined by one space. Other columns are ignored.
    """
    tree = tree or learn_main_text()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "html", SLICE_BYTES):
            parsed = [text_blocks(page or "") for page in batch["html"].to_pylist()]
            is_main = iter(classify(tree, block_features(parsed)).tolist())
            texts = [" ".join([block.text for block in blocks if next(is_main)]) for blocks in parsed]
            yield pa.RecordBatch.from_arrays([batch["page_id"], batch["url"], pa.array(texts, pa.string())],
                                             ["page_id", "url", "text"])

    return pages.select(F.col("page_id").cast("bigint").alias("page_id"), F.col("url").cast("string").alias("url"),
                        F.col("html").cast("string").alias("html")).mapInArrow(
        run, "page_id bigint, url string, text string")
