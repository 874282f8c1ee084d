"""Parse HTML into text lines with markup statistics, using the standard library's event-based parser.

A line is the text between two block-level tags, so minification does not affect the result.
"""

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# Elements that contain prose directly, as opposed to grouping other blocks.
PROSE_TAGS = HEADING_TAGS | frozenset(
    "p pre blockquote li dt dd td th caption figcaption address summary".split()
)

_BOILERPLATE_TAGS = frozenset("nav aside header footer form menu dialog".split())
_CONTAINER_TAGS = frozenset(
    "html body main article section div center details fieldset figure hgroup "
    "ul ol dl table thead tbody tfoot tr".split()
)
_BLOCK_TAGS = PROSE_TAGS | _BOILERPLATE_TAGS | _CONTAINER_TAGS | {"br", "hr"}
_IGNORED_TAGS = frozenset(
    "title script style noscript template iframe object svg canvas audio video button select textarea".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)

# Open elements that each start tag closes implicitly.
_TERMS, _CELLS = {"dt", "dd"}, {"td", "th"}
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": _TERMS,
    "dd": _TERMS,
    "td": _CELLS,
    "th": _CELLS,
    "tr": {"tr", *_CELLS},
}

# Keywords in a class, id or role that identify page layout boilerplate and embedded widgets, respectively.
_LAYOUT_KEYWORDS = frozenset(
    "nav navbar navigation menu menubar topbar toolbar header masthead footer foot sidebar side aside rail widget "
    "contentinfo complementary search".split()
)
_WIDGET_KEYWORDS = frozenset(
    "ad ads advert adverts advertisement advertising adsbygoogle sponsor sponsored promo banner cookie cookies consent "
    "gdpr notice alert dialog modal popup newsletter subscribe signup login share sharing social related recommended "
    "breadcrumb breadcrumbs pagination pager comment comments reply replies respond discussion disqus copyright".split()
)

# Skip keyword matching on these tags and inside highlighted code, where attributes describe a topic or styling.
_KEYWORD_EXEMPT_TAGS = HEADING_TAGS | {"html", "body", "main"}

# Matches modifier classes such as "has-sidebar", which describe an element's contents or topic, not its role.
_QUALIFIER_RE = re.compile(
    r"(?:has|with|without|no|tag|category|is)[-_]|.*[-_](?:with|and|has)[-_]"
)
_NAME_WORD_RE = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_RE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_LONG_CHAR_REF_RE = re.compile("&#([0-9]{8,})")


@dataclass(eq=False, slots=True)
class Block:
    """A block-level element spanning the lines from ``first`` (inclusive) to ``end`` (exclusive).

    ``frame`` flags layout boilerplate and ``insert`` flags a widget, based on the element's own tag and attributes.
    """

    tag: str
    names: str
    parent: "Block | None"
    first: int
    frame: bool = False
    insert: bool = False
    end: int = 0


@dataclass(slots=True)
class Line:
    """A text line. ``tags`` counts tags since the previous line; ``link_share`` is the fraction of text in links."""

    text: str
    tags: int
    link_share: float
    block: Block


def parse_html_lines(html: str) -> tuple[list[Line], list[Block]]:
    """Return a page's visible lines and its blocks in document order. The first block spans the whole page."""
    # Drop a trailing unterminated tag: it is not text, and the parser would scan to the end from each "<" in it.
    unclosed = re.compile("<[A-Za-z/!?]").search(html, html.rfind(">") + 1)
    html = html[: unclosed.start()] if unclosed else html
    # Cap character references at eight digits, already beyond any code point, to avoid Python's int conversion limit.
    html = _LONG_CHAR_REF_RE.sub(
        lambda match: "&#" + (match[1].lstrip("0")[:8] or "0"), html
    )
    parser = _LineParser()
    parser.feed(html.removeprefix("﻿"))
    parser.close()
    return parser.lines, parser.blocks


def _extract_attribute_words(attributes: dict[str, str]) -> set[str]:
    names = " ".join(
        attributes.get(name, "") for name in ("class", "id", "role")
    ).split()
    return {
        word.lower()
        for name in names
        if not _QUALIFIER_RE.match(name)
        for word in _NAME_WORD_RE.findall(name)
    }


class _LineParser(HTMLParser):
    def __init__(self):
        super().__init__()
        self.lines: list[Line] = []
        self.blocks = [Block("html", "", None, 0)]
        self._block = self.blocks[0]
        # Stack of tracked open elements: (tag, block or None if inline, whether its text is hidden).
        self._open: list[tuple[str, Block | None, bool]] = []
        self._open_tags, self._unseen = Counter(), 0
        self._pieces, self._linked, self._tags = [], 0, 0

    def handle_starttag(self, tag, attrs):
        if tag in _BLOCK_TAGS:
            self._end_line()
            while tag != "br" and (
                self._block.tag == "p"
                or self._block.tag in _IMPLIED_END_TAGS.get(tag, ())
            ):
                self._close(self._block.tag)
        elif tag == "a" and self._open and self._open[-1][0] == "a":
            self._close("a")
        self._tags += 1
        if tag in _VOID_TAGS:
            return
        attributes = {name: value or "" for name, value in attrs}
        words = (
            _extract_attribute_words(attributes)
            if attributes
            and tag not in _KEYWORD_EXEMPT_TAGS
            and not self._open_tags["pre"]
            else set()
        )
        is_hidden = (
            tag in _IGNORED_TAGS
            or "hidden" in attributes
            or _HIDDEN_STYLE_RE.search(attributes.get("style", "")) is not None
        )
        block = self._new_block(tag, attributes, words) if tag in _BLOCK_TAGS else None
        is_hidden = is_hidden or (
            block is None and not words.isdisjoint(_WIDGET_KEYWORDS)
        )
        if tag != "a" or "href" in attributes:
            self._open.append((tag, block, is_hidden))
            self._open_tags[tag] += 1
            self._unseen += is_hidden

    def handle_endtag(self, tag):
        self._tags += 1
        if tag in _BLOCK_TAGS:
            self._end_line()
        if self._open_tags[tag] and tag not in ("html", "body"):
            self._close(tag)

    def handle_data(self, data):
        if not self._unseen:
            self._pieces.append(data)
            self._linked += len(data.strip()) if self._open_tags["a"] else 0

    def parse_marked_section(self, i, report=1):
        """Always treat ``<![`` as the start of a comment, as browsers do."""
        return self.parse_bogus_comment(i, report)

    def parse_comment(self, i, report=1):
        """Parse a comment, consuming the rest of the page if it is unterminated."""
        end = super().parse_comment(i, report)
        return len(self.rawdata) if end < 0 else end

    def close(self):
        super().close()
        self._end_line()
        while self._open:
            self._close(self._open[-1][0])
        self.blocks[0].end = len(self.lines)

    def _new_block(
        self, tag: str, attributes: dict[str, str], words: set[str]
    ) -> Block:
        tag = "main" if attributes.get("role") == "main" else tag
        keywords = words | {tag}
        if (
            self._open_tags["article"]
            or self._open_tags["main"]
            or not words.isdisjoint(("article", "entry", "post"))
        ):
            keywords.discard(
                "header"
            )  # An article header contains the title, so it is not boilerplate
        is_layout = not (
            keywords.isdisjoint(_LAYOUT_KEYWORDS)
            and keywords.isdisjoint(_BOILERPLATE_TAGS)
        )
        is_widget = not words.isdisjoint(_WIDGET_KEYWORDS)
        self._block = Block(
            tag,
            attributes.get("class", ""),
            self._block,
            len(self.lines),
            is_layout,
            is_widget,
        )
        self.blocks.append(self._block)
        return self._block

    def _close(self, tag: str) -> None:
        """Close the innermost open element with this tag, along with any open descendants."""
        closed_tag = None
        while closed_tag != tag:
            closed_tag, block, is_hidden = self._open.pop()
            self._open_tags[closed_tag] -= 1
            self._unseen -= is_hidden
            if block:
                self._end_line()
                block.end, self._block = len(self.lines), block.parent

    def _end_line(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            self.lines.append(
                Line(text, self._tags, min(self._linked / len(text), 1.0), self._block)
            )
            self._tags = 0
        self._pieces, self._linked = [], 0
