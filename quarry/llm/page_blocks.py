"""Text blocks of a web page with what surrounds them."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape
from typing import NamedTuple

TOKEN = re.compile(
    r"<!--.*?(?:-->|(\Z))"
    r"|<(script|style|noscript|template|textarea|select|svg|iframe|title)\b[^>]*>.*?(?:</\2\s*>|(\Z))"
    r"|<(/?)([a-z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>"
    r"|<(/?)([a-z][^\s/>]*)([^>]*)>"
    r"|<[!?/][^>]*>",
    re.IGNORECASE | re.DOTALL,
)
"""Comments, elements whose content isn't page text, tags, and declarations.

Groups 1 and 3 tell that a comment or such an element isn't closed.
"""

NAMES = re.compile(r"\b(class|id)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)
ROLE = re.compile(r"\brole\s*=\s*[\"']?\s*([a-z]+)", re.IGNORECASE)
HIDDEN = re.compile(r"(?:^|\s)hidden(?:\s|=|/|$)|display\s*:\s*none", re.IGNORECASE)
MAIN_MARK = "data-main"
"""Attribute that marks main text on pages for training."""

INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark nobr q"
    " rp rt ruby s samp small span strike strong sub sup time tt u var wbr input source".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
ARTICLE = frozenset("article main".split())
WRAPPERS = frozenset("html body article main".split())
FURNITURE = frozenset("nav footer aside form button dialog menu head".split())
FURNITURE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search"
    " status toolbar".split()
)
COMMENT_NAMES = frozenset("comment comments disqus replies responses".split())
"""Words that name what readers wrote."""

FURNITURE_NAMES = COMMENT_NAMES | frozenset(
    "ad ads advert advertisement adverts breadcrumb breadcrumbs cookie cookies footer gdpr login menu modal nav navbar navigation newsletter"
    " pager pagination popup promo promotion sidebar signup skip sponsor sponsored subscribe toolbar"
    " widget".split()
)
"""Words that speak for page furniture in the class or id of an element."""

DOUBTFUL_NAMES = frozenset(
    "alert banner consent dialog disclaimer discussion form notice notices notification recommended"
    " related reply respond search share sharing social subscription".split()
)
"""Words that name page furniture, but sections of articles too."""


class Named(NamedTuple):
    """An element whose name speaks for page furniture, and the next such one around it."""

    number: int
    comments: bool
    outer: Named | None


class Block(NamedTuple):
    """A run of text without a block-level tag inside.

    ``named`` is the innermost element around it whose name speaks for page furniture. ``doubtful``
    tells whether the name of one might.
    """

    text: str
    linked: int
    heading: bool
    in_article: bool
    in_furniture: bool
    marked: bool
    named: Named | None
    doubtful: bool
    title: bool


class Element(NamedTuple):
    """An open block-level element, with what it takes over from those around it."""

    tag: str
    heading: bool
    in_article: bool
    in_furniture: bool
    marked: bool
    named: Named | None
    doubtful: bool
    title: bool


def opened(tag: str, attributes: str, outer: Element, number: int) -> Element:
    """The element that a tag opens inside ``outer``; ``number`` differs for each."""
    furniture = tag in FURNITURE or tag == "header" and not outer.in_article
    named, doubtful = outer.named, outer.doubtful
    if attributes and not furniture and tag not in WRAPPERS:
        role = ROLE.search(attributes)
        furniture = bool(HIDDEN.search(attributes)) or role is not None and role[1].lower() in FURNITURE_ROLES
        if tag not in HEADINGS:
            names = " ".join("".join(x or "" for x in y.groups()[1:]) for y in NAMES.finditer(attributes))
            words = re.findall(r"[a-z]+", names.lower())
            if not FURNITURE_NAMES.isdisjoint(words):
                named = Named(number, not COMMENT_NAMES.isdisjoint(words), named)
            doubtful = doubtful or not DOUBTFUL_NAMES.isdisjoint(words)
    return Element(
        tag,
        tag in HEADINGS,
        outer.in_article or tag in ARTICLE,
        outer.in_furniture or furniture,
        outer.marked or MAIN_MARK in attributes,
        named,
        doubtful,
        tag == "h1",
    )


def page_blocks(html: str | None) -> Iterator[Block]:
    """The blocks of a page in order, with character references decoded and white space joined.

    End tags that open nothing are ignored, and an end tag closes what is still open inside its
    element. A paragraph ends where the next block-level element begins. Behind the last ``>`` there
    are no more tags. Time grows in proportion to the page, however broken it is.
    """
    html = html or ""
    stack = [Element("", False, False, False, False, None, False, False)]
    is_open: Counter[str] = Counter()
    parts: list[str] = []
    size = linked = position = 0
    link_start = -1
    last = html.rfind(">") + 1

    def add(text: str) -> None:
        nonlocal size
        parts.append(text)
        size += len(text)

    def finished() -> Iterator[Block]:
        nonlocal link_start, linked, size
        text = " ".join(unescape("".join(parts)).split())
        if text:
            inside = linked + (size - link_start if link_start >= 0 else 0)
            yield Block(text, inside, *stack[-1][1:])
        parts.clear()
        link_start, linked, size = (0 if link_start >= 0 else -1), 0, 0

    for token in TOKEN.finditer(html, 0, last):
        if token.start() > position:
            add(html[position : token.start()])
        position = token.end()
        if token[1] is not None or token[3] is not None:
            position = len(html)
        close, tag, attributes = token.group(4, 5, 6) if token[5] else token.group(7, 8, 9)
        if not tag:
            continue
        tag = tag.lower()
        if tag in INLINE:
            if tag == "a":
                if link_start >= 0:
                    linked += size - link_start
                link_start = -1 if close else size
            elif tag in ("br", "img", "input"):
                add(" ")
            continue
        yield from finished()
        if close:
            while is_open[tag]:
                closed = stack.pop().tag
                is_open[closed] -= 1
                if closed == tag:
                    break
        else:
            if stack[-1].tag == "p" or tag == stack[-1].tag == "li":
                is_open[stack.pop().tag] -= 1
            if tag not in VOID:
                stack.append(opened(tag, attributes, stack[-1], token.start()))
                is_open[tag] += 1
    comment = html.find("<!--", max(position, last))
    add(html[position : comment if comment >= 0 else len(html)])
    yield from finished()
