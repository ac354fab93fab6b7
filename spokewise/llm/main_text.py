"""The main text of web pages, found by how text is spread over their lines.

Markup is stripped so that each block element becomes a line.  The lengths of the
lines are summed over a sliding window; the article begins where the sum surges
and ends where it dives.  Marks that pages carry steer the lengths: text of
menus, adverts, forms and the like counts nothing, as do links, and lines of an
article element always count as dense.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from spokewise.llm.batches import freeing, slices

#: Lines of a window, and the characters in it from which text is dense.
WINDOW, DENSE = 3, 80

#: Elements that stay within a line.
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split())
#: Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that never hold article text.
ASIDE = frozenset("aside button datalist dialog footer form menu nav noscript object select svg template".split())
#: Elements whose class or id says nothing about their text, or that needn't be closed.
NEVER_ASIDE = INLINE | frozenset("html body main li dt dd tr td th option".split())
#: Beginnings of class names and ids of such parts.
NAMED = re.compile(
    r"(?:site-|page-|main-|top-)?(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|breadcrumbs?|comments?|commentlist|respond|disqus\w*|cookies?|consent|gdpr|footer|masthead"
    r"|menu|nav|navbar|navigation|newsletter|notice|notification|pagination|popup|modal|related|share|sharing|sidebar|social|subscribe|toolbar|widget)(?:[-_].*)?", re.I)
_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|title|textarea|iframe|xmp|noframes)\b.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][^\s/>]*)((?:[^>=]++|=\s*(?:\"[^\"]*(?:\"|\Z)|'[^']*(?:'|\Z))?)*+)(?:>|\Z)"
    r"|<[/!?][^>]*(?:>|\Z)", re.I | re.S)
_NAMES = re.compile(r"(?:^|\s)(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)


def _is_aside(tag: str, attributes: str) -> bool:
    if tag in ASIDE:
        return True
    if "=" not in attributes or tag in NEVER_ASIDE:
        return False
    return any(NAMED.fullmatch(name) for found in _NAMES.findall(attributes) for value in found for name in value.split())


def lines(html: str) -> Iterator[tuple[str, int, int]]:
    """Text of each line, its characters outside links, and its rank: 2 in an article element, 1 in the main element, else 0.

    A part that never holds article text counts as one empty line.
    """
    text: list[str] = []
    at = linked = depth = 0
    opened, seen = {"main": 0, "article": 0}, False
    aside, in_link = "", False

    def line() -> Iterator[tuple[str, int, int]]:
        nonlocal linked
        if found := " ".join(unescape("".join(text)).split()):
            yield found, max(0, len(found) - linked), 2 if opened["article"] else min(1, opened["main"])
        text.clear()
        linked = 0

    for m in _MARKUP.finditer(html):
        if not aside and m.start() > at:
            text.append(html[at : m.start()])
            linked += (m.start() - at) * in_link
        at = m.end()
        if m[3] is None:
            continue
        tag, closing = m[3].lower(), bool(m[2])
        if aside:
            if tag == aside:
                depth += -1 if closing else 1
                if depth == 0:
                    aside = ""
                    continue
            # A paragraph ends with the next block; and what an article starts in was never closed.
            if not (aside == "p" and tag not in INLINE or tag in opened and not closing and not seen):
                continue
            aside = ""
        if tag == "a":
            in_link = not closing and "href" in m[4].lower()
        if tag in INLINE:
            text.extend(" " * (tag == "br"))
            continue
        yield from line()
        if tag in opened:
            opened[tag] = max(0, opened[tag] + (-1 if closing else 1))
            seen = True
        if not closing and tag not in VOID and (_is_aside(tag, m[4]) or tag == "header" and not opened["article"]):
            yield "", 0, 0
            aside, depth = tag, 1
    if not aside:
        text.append(html[at:])
    yield from line()


def main_text(html: str | None) -> str:
    """The text between surge and dive of a page, one line per block."""
    found = list(lines(html or ""))
    rank = max((r for _, _, r in found), default=0)
    # Where the page marks its article, its lines are dense however short, and no others count.
    weight = np.array([(r == rank) * (DENSE + len(t)) if rank else n for t, n, r in found], np.int64)
    if not weight.any():
        return ""
    sums = np.convolve(weight, np.ones(WINDOW, np.int64))[WINDOW - 1 :]  # of each line and those after it
    surges = (weight > 0) & (sums >= min(DENSE, sums.max()))
    best, most, at = (0, 0), 0, 0
    while surges[at:].any():
        start = at + int(surges[at:].argmax())
        dives = sums[start:] == 0
        at = start + int(dives.argmax()) if dives.any() else len(found)
        if (total := int(weight[start:at].sum())) > most:
            best, most = (start, at), total
    return "\n".join(t for t, _, r in found[slice(*best)] if t and r == rank)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """page_id, url, text and n_chars of each row of `pages` (page_id, url, html).

    The text is the article's, with character references decoded, white space
    within a block reduced to one space, and blocks joined by line feeds; nothing
    is cut.  Pages without such text, null and empty ones have an empty text.
    Repeated rows give repeated results, and further columns are left out.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, text=2):
                text = pa.array([main_text(h) for h in part.column(2).to_pylist()], pa.string())
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), text], names=["page_id", "url", "text"])

    rows = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), F.col("html").cast("string"))
    return rows.mapInArrow(freeing(run), "page_id long, url string, text string").withColumn("n_chars", F.length("text").cast("long"))
