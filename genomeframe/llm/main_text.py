"""The main text of web pages, found by scoring the tree of their elements.

Every paragraph earns points for its length and its commas, less its share of
link text, and passes them to the elements around it. The element with most
points is the article; neighbours that score well beside it belong to it too.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|noscript|template|textarea|title|iframe|svg|select)\b[^>]*+>"
    r".*?(?:</(?P=raw)\b[^>]*+>|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-zA-Z][^\s/>]*+)"
    r"(?P<attributes>(?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+|[^>]*+)>"
    r"|<[!?/][^>]*+>", re.S | re.I)
NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q "
    "ruby rp rt s samp small span strike strong sub sup time tt u var wbr".split())
# Elements that never hold article text.
ASIDE_TAGS = frozenset("head nav header footer aside form button menu dialog".split())
# Words in class, id or role that mark menus, notices, adverts and reader comments.
ASIDE_WORDS = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies disqus footer header login masthead menu "
    "modal nav navbar navigation newsletter notice pagination popup promo promoted related "
    "respond search share sharing sidebar signup social sponsor sponsored subscribe toolbar "
    "widget".split())
# Part of a paragraph's points for its element, that one's parent, and so on.
PASSED_ON = (1.0, 0.5, 0.25, 0.125)
NEIGHBOUR_SHARE = 0.2


class Element:
    __slots__ = ("tag", "parent", "aside", "score")

    def __init__(self, tag: str, parent: "Element | None", aside: bool):
        self.tag, self.parent, self.aside, self.score = tag, parent, aside, 0.0

    def above(self) -> Iterator["Element"]:
        at = self
        while at is not None:
            yield at
            at = at.parent


def is_aside(tag: str, attributes: str) -> bool:
    if tag in ASIDE_TAGS:
        return True
    if "=" not in attributes or tag in ("html", "body", "article", "main"):
        return False
    named = " ".join("".join(m) for m in NAMES.findall(attributes)).lower()
    return any(word in ASIDE_WORDS for word in re.split(r"[^a-z]+", named))


def blocks_of(page: str) -> list[tuple[Element, str, int]]:
    """The page's text blocks outside menus and the like, in page order: the
    element that holds each, its text and how much of it is link text."""
    at = Element("", None, False)
    found: list[tuple[Element, str, int]] = []
    parts: list[str] = []
    opened: Counter[str] = Counter()
    linked = links = 0

    def close() -> None:
        nonlocal linked
        if parts:
            if text := " ".join("".join(parts).split()):
                found.append((at, text, linked))
            parts.clear()
        linked = 0

    def add(text: str) -> None:
        nonlocal linked
        if not at.aside:
            text = html.unescape(text) if "&" in text else text
            parts.append(text)
            linked += len(text) * bool(links)

    end = 0
    for token in TOKEN.finditer(page):
        if token.start() > end:
            add(page[end:token.start()])
        end = token.end()
        tag = (token["tag"] or "").lower()
        if not tag:
            continue
        if tag in INLINE:
            if tag == "br":
                add(" ")
            elif tag == "a":
                links = 0 if token["end"] else 1
            continue
        close()
        if tag in VOID:
            continue
        if token["end"]:
            while opened[tag]:
                opened[at.tag] -= 1
                at, closed = at.parent, at.tag
                if closed == tag:
                    break
            continue
        if at.tag == "p" or at.tag == tag == "li":
            opened[at.tag] -= 1
            at = at.parent
        opened[tag] += 1
        at = Element(tag, at, at.aside or is_aside(tag, token["attributes"]))
    add(page[end:])
    close()
    return found


def main_text(page: str | None) -> str:
    """The article's blocks in page order, one a line; empty if the page has none."""
    blocks = blocks_of(page or "")
    if not blocks:
        return ""
    for element, text, linked in blocks:
        points = (1 + text.count(",") + min(len(text) / 100, 3)) * (1 - linked / len(text))
        for share, above in zip(PASSED_ON, (element.parent or element).above()):
            above.score += points * share
    # Every element around a block once, those further inside first.
    around: dict[Element, bool] = {}
    for element, _, _ in blocks:
        for above in element.above():
            if above in around:
                break
            around[above] = False
    best = max(around, key=lambda e: e.score)

    belongs: dict[Element | None, bool] = {None: False}
    for element, _, _ in blocks:
        path = []
        while element not in belongs:
            path.append(element)
            element = element.parent
        for inner in reversed(path):
            neighbour = inner.parent is not None and inner.parent is best.parent
            belongs[inner] = (belongs[inner.parent] or inner is best
                              or neighbour and inner.score >= NEIGHBOUR_SHARE * best.score)
    return "\n".join(text for element, text, _ in blocks if belongs[element])


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``page_id, url, text, n_chars`` for every row of ``pages``.

    NULL and empty pages, and pages of menus alone, give an empty text. Repeated
    rows are read each; other columns are not read.
    """
    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(page) for page in batch.column("html").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()),
                 pa.array([len(t) for t in texts], pa.int64())],
                names=["page_id", "url", "text", "n_chars"])

    kind = pages.schema["page_id"].dataType.simpleString()
    return pages.select("page_id", "url", "html").mapInArrow(
        extract, f"page_id {kind}, url string, text string, n_chars bigint")
