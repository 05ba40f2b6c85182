"""Extract a page's lines of text using the standard library's event-based HTML parser.

A line is the text of one block. No DOM tree is built: an element only tracks its parent and its
range of lines, so unclosed or deeply nested markup costs no more than well-formed markup.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

# HTML tags grouped by their role in text extraction.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
INVISIBLE_TAGS = frozenset(
    "audio button canvas datalist iframe noscript object script select style svg template "
    "textarea title video".split()
)
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
CONTAINER_TAGS = frozenset("article center div main td".split())
PROSE_TAGS = frozenset("blockquote dd dt h1 h2 h3 h4 h5 h6 li p pre".split())
BLOCK_TAGS = (BOILERPLATE_TAGS | CONTAINER_TAGS | PROSE_TAGS).union(
    "address br caption details dl fieldset figcaption figure hgroup hr legend ol section summary "
    "table tbody tfoot th thead tr ul".split()
)
ROOT_TAGS = frozenset(["html", "head", "body"])
# The open blocks that each start tag implicitly closes, since their end tags are optional.
IMPLIED_END_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}

# Keywords in a class, id or role that indicate boilerplate.
BOILERPLATE_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment "
    "comments complementary consent contentinfo cookie cookies dialog footer header masthead menu "
    "modal nav navbar navigation newsletter notice pagination popup promo related replies reply "
    "share sidebar social sponsor sponsored subscribe toolbar widget".split()
)
NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+")
# Classes like "category-social" or "has-sidebar" describe topic or layout, not the element's role.
MODIFIER_CLASS = re.compile(r"(?<!\S)(?:category|tag|topic|has|no|with|without)[-_]\S*")
HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
# Python rejects integer strings with thousands of digits, which are not valid code points anyway.
OVERLONG_CHAR_REF = re.compile(r"&#\d{100,};?")
# Matches comments, including endings that browsers accept but HTMLParser does not: "<!-->", "--!>".
COMMENT = re.compile(r"<!--(?:-?>|.*?--(?:!|\s*+)>)", re.DOTALL)
MARKUP_START = re.compile("<[A-Za-z/!?]")


@dataclass(eq=False)
class Element:
    """An HTML element spanning the lines from ``start`` to ``end`` (exclusive)."""

    tag: str
    names: str = ""
    parent: Element | None = None
    start: int = 0
    end: int = 0
    is_furniture: bool = False
    is_unseen: bool = False
    in_link: bool = False
    # The nearest enclosing block, or this element if it is itself a block.
    block: Element | None = None

    @property
    def kind(self) -> tuple:
        """Grouping key for siblings with the same role, ignoring digits in their names."""
        return self.parent, self.tag, *NAME_WORD.findall(self.names)


@dataclass
class Line:
    """A block's text, its link density and the number of tags since the previous line."""

    text: str
    link_share: float
    tags: int
    block: Element


class _LineParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.current = Element("")
        self.current.block = self.current
        self.blocks = [self.current]
        self.lines: list[Line] = []
        self._open: Counter[str] = Counter()
        self._texts: list[str] = []
        self._link_chars = self._tags = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCK_TAGS and not self.current.is_unseen:
            self._end_line()
        if tag in BLOCK_TAGS and tag != "br" and self.current.block.tag == "p":
            self._close("p")
        while self.current.block.tag in IMPLIED_END_TAGS.get(tag, ()):
            self._close(self.current.block.tag)
        self._tags += 1
        if tag not in VOID_TAGS and tag not in ROOT_TAGS:
            self._enter(tag, dict(attrs))

    def handle_endtag(self, tag: str) -> None:
        self._tags += 1
        if self._open[tag]:
            self._close(tag)

    def handle_data(self, data: str) -> None:
        if not self.current.is_unseen:
            self._texts.append(data)
            if self.current.in_link:
                self._link_chars += len(" ".join(data.split()))

    def parse_comment(self, i: int, report: bool = True) -> int:
        comment = COMMENT.match(self.rawdata, i)
        return comment.end() if comment else -1

    def parse_marked_section(self, i: int, report: bool = True) -> int:
        # Browsers parse ``<![...>`` as a comment, whereas HTMLParser raises on unknown keywords.
        return self.parse_bogus_comment(i)

    def close(self) -> None:
        # As in a browser, an unterminated tag or comment consumes the rest of the page. HTMLParser
        # would emit it as text and rescan the remaining input from every subsequent "<".
        if MARKUP_START.match(self.rawdata):
            self.rawdata = ""
        super().close()
        while self.current:
            self._leave()

    def _enter(self, tag: str, attributes: dict[str, str | None]) -> None:
        parent = self.current
        names = " ".join(filter(None, map(attributes.get, ("class", "id", "role"))))
        words = NAME_WORD.findall(MODIFIER_CLASS.sub("", names))
        boilerplate_hints = BOILERPLATE_NAMES.intersection(map(str.lower, words)) | (
            {tag} & BOILERPLATE_TAGS
        )
        if self._open["article"]:
            boilerplate_hints -= {"header"}
        is_hidden = "hidden" in attributes or HIDDEN_STYLE.search(
            attributes.get("style") or ""
        )

        self.current = element = Element(
            tag, names, parent, len(self.lines), block=parent.block
        )
        element.is_unseen = parent.is_unseen or tag in INVISIBLE_TAGS or bool(is_hidden)
        element.in_link = parent.in_link or (tag == "a" and "href" in attributes)
        self._open[tag] += 1
        if tag in BLOCK_TAGS:
            element.block, element.is_furniture = element, bool(boilerplate_hints)
            self.blocks.append(element)
        elif boilerplate_hints and not (self._open["pre"] or self._open["code"]):
            element.is_unseen = True

    def _close(self, tag: str) -> None:
        while self._leave().tag != tag:
            pass

    def _leave(self) -> Element:
        element = self.current
        if element.block is element and not element.is_unseen:
            self._end_line()
        element.end = len(self.lines)
        self._open[element.tag] -= 1
        self.current = element.parent
        return element

    def _end_line(self) -> None:
        if text := " ".join("".join(self._texts).split()):
            link_density = min(1.0, self._link_chars / len(text))
            self.lines.append(Line(text, link_density, self._tags, self.current.block))
            self._tags = 0
        self._texts, self._link_chars = [], 0


def parse_lines(html: str) -> tuple[list[Line], list[Element]]:
    """Return a page's visible lines and its blocks in document order, starting with the root."""
    parser = _LineParser()
    parser.feed(OVERLONG_CHAR_REF.sub("\ufffd", html.removeprefix("\ufeff")))
    parser.close()
    return parser.lines, parser.blocks
