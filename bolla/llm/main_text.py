"""The main text of web pages, without what their site repeats around it.

Site templates show by repetition: every page's element subtrees are hashed
and counted per host, and a subtree that recurs among many different articles
of the host is deleted.  Copies of one article count once, and the prose of an
article is never taken for a template, so copied and quoted text stays.  What
a page's own markup declares as menu, footer, advert or the like goes as well,
which covers hosts with few pages.
"""

from __future__ import annotations

import html
import re
from dataclasses import dataclass
from itertools import accumulate

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bolla.llm.storage import broadcast_checked, written

_TAG = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*>?|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']++|\"[^\"]*\"|'[^']*')*+)>|</?[a-zA-Z][^>]*(?:>|\Z)", re.S
)
_NAMES = re.compile(r"(?:^|\s)(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
_BREAK = "\0"

_VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
_RAW = frozenset("script style title textarea noscript template iframe svg object select button".split())
_PROSE = frozenset("p h1 h2 h3 h4 h5 h6 blockquote pre li dt dd td th tr figcaption".split())
_BOXES = frozenset("nav div section aside header footer form ul ol dl table figure fieldset details address".split())
_BLOCKS = _PROSE | _BOXES | frozenset("html head body article main hr tbody thead tfoot caption summary hgroup".split())

#: Elements that never belong to an article.
BOILERPLATE_TAGS = frozenset("head nav footer aside form".split())

#: Classes, ids and roles that mark an element as no part of the article.  They match whole: "no-sidebar" is none of them.
BOILERPLATE_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising ad-banner banner sponsored sponsor promo promotion cookie cookies cookie-banner "
    "cookie-notice consent gdpr notice sidebar complementary comment comments comment-list comments-area respond disqus disqus_thread "
    "menu menubar nav navbar navigation main-nav site-nav breadcrumb breadcrumbs footer site-footer site-header contentinfo share sharing "
    "share-buttons social related related-posts recommended newsletter subscribe subscription signup login search search-form popup modal "
    "dialog alert pagination pager".split()
)

#: An element that starts closes open ones of these kinds, up to the element that may hold both.
_CLOSES = {
    "li": ({"li"}, {"ul", "ol"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr"}, {"table"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
}


@dataclass(slots=True)
class Element:
    """An element with its places in the page's pieces of text and in its source."""

    tag: str
    names: frozenset
    first: int
    start: int
    last: int = 0
    end: int = 0


def _names(attributes: str) -> frozenset:
    if "=" not in attributes:
        return frozenset()
    values = (value for groups in _NAMES.findall(attributes) for value in groups)
    return frozenset(name for value in values for name in value.lower().split())


def parse(page: str) -> tuple[list[str], list[Element]]:
    """The pieces of text of a page, with breaks between its blocks, and its elements in order of their start."""
    pieces, elements, stack, at = [], [], [], 0

    def close(depth: int, where: int) -> None:
        while len(stack) > depth:
            element = stack.pop()
            if element.tag in _BLOCKS:
                pieces.append(_BREAK)
            element.last, element.end = len(pieces), where

    def close_open(kinds: set, holders: set, where: int) -> None:
        for depth in range(len(stack) - 1, -1, -1):
            if stack[depth].tag in kinds:
                return close(depth, where)
            if stack[depth].tag in holders:
                return None
        return None

    while found := _TAG.search(page, at):
        if found.start() > at:
            text = page[at : found.start()]
            pieces.append(html.unescape(text) if "&" in text else text)
        at = found.end()
        if not found[2]:
            continue
        tag = found[2].lower()
        if found[1]:
            for depth in range(len(stack) - 1, -1, -1):
                if stack[depth].tag == tag:
                    close(depth, at)
                    break
                if tag not in _BLOCKS and stack[depth].tag in _BLOCKS:
                    break
            continue
        if tag in _RAW:
            ending = re.compile(rf"</{re.escape(tag)}(?=[\s/>])[^>]*>?", re.I).search(page, at)
            at = ending.end() if ending else len(page)
            continue
        if tag in _VOID:
            pieces.append(_BREAK if tag == "hr" else " " if tag == "br" else "")
            continue
        if tag in _BLOCKS:
            if tag in _CLOSES:
                close_open(*_CLOSES[tag], found.start())
            close_open({"p"}, {"td", "th", "li", "div", "section", "article", "table"}, found.start())
            pieces.append(_BREAK)
        element = Element(tag, _names(found[3]), len(pieces), found.start())
        elements.append(element)
        stack.append(element)
    if at < len(page):
        pieces.append(html.unescape(page[at:]))
    close(0, len(page))
    return pieces, elements


def _declared(element: Element) -> bool:
    """Whether the page's own markup says that an element is no part of an article."""
    return element.tag not in ("html", "body") and (element.tag in BOILERPLATE_TAGS or not element.names.isdisjoint(BOILERPLATE_NAMES))


def _outermost_articles(elements: list[Element], boilerplate: set[int]) -> list[Element]:
    found, until = [], 0
    for element in elements:
        if element.first < until:
            continue
        if id(element) in boilerplate:
            until = max(until, element.last)
        elif element.tag in ("article", "main") or "main" in element.names and element.tag != "body":
            found.append(element)
            until = element.last
    return found


def _articles(pieces: list[str], elements: list[Element]) -> tuple[list[Element], set[int]]:
    """The outermost elements declared as the page's article, and the ids of the elements declared as none.

    If no article lies outside the latter, those that hold most of the page's text
    are none of them: some sites wrap whole pages in a form or in a misnamed box.
    """
    boilerplate = {id(e) for e in elements if _declared(e)}
    articles = _outermost_articles(elements, boilerplate)
    if articles or not boilerplate:
        return articles, boilerplate
    through = list(accumulate((len(piece.strip(" \t\r\n\0")) for piece in pieces), initial=0))
    boilerplate -= {id(e) for e in elements if 2 * (through[e.last] - through[e.first]) > through[-1]}
    return _outermost_articles(elements, boilerplate), boilerplate


def _inside(element: Element, holders: list[Element]) -> bool:
    return any(h.first <= element.first and element.last <= h.last and h is not element for h in holders)


def _around(element: Element, held: list[Element]) -> bool:
    return any(element.first <= h.first and h.last <= element.last for h in held)


def _subtree(page: str, element: Element) -> int:
    return xxhash.xxh64_intdigest(page[element.start : element.end].encode("utf-8", "replace")) - (1 << 63)


def _template_candidates(elements: list[Element], articles: list[Element]) -> list[Element]:
    """Elements that may belong to a template: boxes anywhere but around the article, and prose outside it."""
    return [
        e
        for e in elements
        if (e.tag in _BOXES or e.tag in _PROSE and not _inside(e, articles)) and not _around(e, articles)
    ]


def subtree_hashes(page: str | None) -> tuple[int, list[int]]:
    """A hash of the page's article, and those of the subtrees that may belong to a template."""
    if not page:
        return 0, []
    pieces, elements = parse(page)
    articles, _ = _articles(pieces, elements)
    prose = [piece for a in articles for piece in pieces[a.first : a.last]] or pieces
    context = xxhash.xxh64_intdigest("".join(prose).encode("utf-8", "replace")) - (1 << 63)
    return context, sorted({_subtree(page, e) for e in _template_candidates(elements, articles)})


def main_text(page: str | None, templates: frozenset = frozenset()) -> str:
    """The article's text: white space inside a block is one space, and blocks are joined by one space."""
    if not page:
        return ""
    pieces, elements = parse(page)
    articles, boilerplate = _articles(pieces, elements)
    candidates = {id(e) for e in _template_candidates(elements, articles)} if templates else ()
    kept = bytearray(len(pieces))
    for a in articles or [Element("", frozenset(), 0, 0, len(pieces))]:
        kept[a.first : a.last] = b"\1" * (a.last - a.first)
    for e in elements:
        if e.last <= e.first or e.tag in ("html", "body") or any(e is a for a in articles):
            continue
        declared = id(e) in boilerplate or e.tag == "header" and not _inside(e, articles)
        if declared and not _around(e, articles) or id(e) in candidates and _subtree(page, e) in templates:
            kept[e.first : e.last] = bytes(e.last - e.first)
    # A deleted element still parts the text before it from the text after it.
    text = "".join(piece if keep else _BREAK for piece, keep in zip(pieces, kept, strict=True))
    return " ".join(text.replace(_BREAK, " ").split())


def site_templates(pages: DataFrame, least_articles: int) -> DataFrame:
    """(host, templates) of ``pages`` (host, html): the subtrees found around ``least_articles`` different articles."""

    @F.arrow_udf("struct<context:bigint,subtrees:array<bigint>>")
    def hashes(texts: pa.Array) -> pa.Array:
        found = [subtree_hashes(t.as_py()) for t in texts]
        columns = [pa.array([f[0] for f in found], pa.int64()), pa.array([f[1] for f in found], pa.list_(pa.int64()))]
        return pa.StructArray.from_arrays(columns, ["context", "subtrees"])

    counted = (
        pages.select("host", hashes("html").alias("found"))
        .select("host", "found.context", F.explode("found.subtrees").alias("subtree"))
        .distinct()
        .groupBy("host", "subtree")
        .count()
    )
    return counted.filter(F.col("count") >= least_articles).groupBy("host").agg(F.collect_list("subtree").alias("templates"))


def extract_main_text(
    pages: DataFrame, id_column: str = "page_id", url_column: str = "url", html_column: str = "html", least_articles: int = 10
) -> DataFrame:
    """The main text of every page.

    Returns, per row of ``pages``: the id and url columns, ``text`` (empty if
    there is none) and ``n_chars``, its length in code points.

    A null or empty page has an empty text.  Pages without a url share one
    unnamed host.  Repeated ids and pages each keep their row.  Markup that is
    cut off or never closed is read as far as it goes.  An empty table gives an
    empty result; other columns are ignored.
    """
    host = F.coalesce(F.lower(F.regexp_extract(F.col(url_column), r"^[a-zA-Z][a-zA-Z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1)), F.lit(""))
    hosted = pages.select(
        F.col(id_column).alias("id"), F.col(url_column).alias("url"), F.col(html_column).alias("html"), host.alias("host")
    )
    templates = written(site_templates(hosted, least_articles), "templates")

    @F.arrow_udf("string")
    def extract(texts: pa.Array, known: pa.Array) -> pa.Array:
        return pa.array([main_text(t.as_py(), frozenset(k.as_py() or ())) for t, k in zip(texts, known, strict=True)], pa.string())

    found = hosted.join(broadcast_checked(templates), "host", "left").select("id", "url", extract("html", "templates").alias("text"))
    return found.select(
        F.col("id").alias(id_column), F.col("url").alias(url_column), "text", F.char_length("text").cast("long").alias("n_chars")
    )
