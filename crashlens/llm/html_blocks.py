"""A lenient HTML parser that extracts visible text blocks and their markup metadata."""

from __future__ import annotations

import re
from dataclasses import dataclass
from html import unescape
from typing import NamedTuple

_HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}

# Block-level elements, grouped by purpose: prose, page layout and boilerplate.
PROSE_TAGS = _HEADINGS | set(
    "p pre blockquote ul ol li dl dt dd table caption thead tbody tfoot tr th td figure figcaption "
    "address hgroup details summary".split()
)
_LAYOUT_TAGS = set("html body main article section div center fieldset".split())
_BOILERPLATE_TAGS = set("nav menu header footer aside form dialog".split())
_BLOCK_TAGS = PROSE_TAGS | _LAYOUT_TAGS | _BOILERPLATE_TAGS

# Void elements, raw text elements, and other elements that contribute no page text.
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_RAW_TAGS = "script style title textarea noscript noframes iframe".split()
_IGNORED_TAGS = set(
    "template svg canvas object audio video select datalist button".split()
)

# Open elements that each start tag implicitly closes. Every block tag also closes an open <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Keywords in a class, id or role that indicate menus, sidebars, notices, ads and reader comments.
_BOILERPLATE_KEYWORDS = set(
    "nav navbar navigation menu menubar breadcrumb breadcrumbs pagination pager toolbar topbar "
    "header masthead banner footer contentinfo copyright sidebar aside complementary widget "
    "related recommended share sharing social search login signup subscribe newsletter "
    "cookie cookies consent gdpr notice alert popup modal dialog "
    "ad ads advert adverts advertisement advertising sponsor sponsored promo "
    "comment comments commentlist reply replies respond discussion".split()
)

# Prefixes of modifier, topic and article header names, which are exempt from keyword matching.
_IGNORED_CLASS_PREFIXES = tuple(
    "has- with- no- tag- category- article-header entry-header post-header".split()
)

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    rf"|<(?P<raw>{'|'.join(_RAW_TAGS)})(?=[\s>])[^>]*(?:(?<=/)>|.*?(?:</(?P=raw)\b[^>]*>?|\Z))"
    r"|<[!?][^>]*>?"
    r"""|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*)(?P<rest>(?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)>?""",
    re.DOTALL | re.IGNORECASE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")

# As in browsers, elements nested beyond this depth are flattened. Their text is kept.
_MAX_DEPTH = 256


class Block(NamedTuple):
    """A span of text between block-level tags.

    ``classes`` holds the CSS classes of its element and all ancestors. ``containers`` lists the ids
    of enclosing layout elements, outermost first. ``article`` is the innermost article's id, or 0.
    """

    text: str
    tag: str
    classes: list[str]
    containers: list[int]
    article: int
    in_main: bool
    is_links: bool
    is_furniture: bool


@dataclass
class _Element:
    tag: str
    classes: list[str]
    containers: list[int]
    article: int = 0
    in_main: bool = False
    furniture: _Element | None = None
    is_unseen: bool = False
    is_link: bool = False
    wraps_page: bool = False

    def block(self, text: str, is_mostly_links: bool) -> Block:
        is_boilerplate = self.furniture is not None and not self.furniture.wraps_page
        context = self.classes, self.containers, self.article, self.in_main
        return Block(text, self.tag, *context, is_mostly_links, is_boilerplate)


def read_blocks(html: str) -> list[Block]:
    """Parse HTML into blocks in document order, decoding entities and collapsing whitespace."""
    parser = _BlockParser()
    position = 0
    for match in _MARKUP.finditer(html):
        if match.start() > position:
            parser.add_text(html[position : match.start()])
        position = match.end()
        _, closing_slash, tag, raw_attributes = match.groups()
        if closing_slash:
            parser.close(tag.lower())
        elif tag:
            parser.open(tag.lower(), raw_attributes)
    parser.add_text(html[position:])
    return parser.finish()


class _BlockParser:
    def __init__(self) -> None:
        self._open = [_Element("body", [], [0])]
        self._containers = 0
        self._pieces: list[str] = []
        self._linked = 0
        self._found: list[tuple[str, _Element, bool]] = []
        self._has_headline = False

    def add_text(self, text: str) -> None:
        element = self._open[-1]
        if not element.is_unseen:
            self._pieces.append(text := unescape(text))
            if element.is_link:
                self._linked += len(text.strip())

    def open(self, tag: str, raw_attributes: str) -> None:
        if tag == "br":
            self._pieces.append(" ")
        elif tag == "hr" or tag in _BLOCK_TAGS:
            self._end_block()
            while (
                block_tag := self._block().tag
            ) == "p" or block_tag in _IMPLIED_END_TAGS.get(tag, ()):
                self.close(block_tag)
        is_empty = tag in _VOID_TAGS or (
            raw_attributes.endswith("/") and tag in _IGNORED_TAGS
        )
        if not is_empty and len(self._open) < _MAX_DEPTH:
            self._open.append(self._new_element(tag, raw_attributes))

    def close(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
        for depth in range(len(self._open) - 1, 0, -1):
            if self._open[depth].tag == tag:
                del self._open[depth:]
                break
            if tag not in _BLOCK_TAGS and self._open[depth].tag in _BLOCK_TAGS:
                if tag not in _IGNORED_TAGS:
                    break

    def finish(self) -> list[Block]:
        self._end_block()
        return [
            element.block(text, is_mostly_links)
            for text, element, is_mostly_links in self._found
        ]

    def _block(self) -> _Element:
        return next(
            element for element in reversed(self._open) if element.tag in _BLOCK_TAGS
        )

    def _end_block(self) -> None:
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                self._found.append((text, self._block(), 2 * self._linked > len(text)))
            self._pieces, self._linked = [], 0

    def _new_element(self, tag: str, raw_attributes: str) -> _Element:
        parent = self._open[-1]
        attributes = {
            name: value.strip("\"'")
            for name, value in _ATTRIBUTE.findall(raw_attributes.lower())
        }
        element = _Element(
            tag,
            [*parent.classes, *attributes.get("class", "").split()],
            parent.containers,
            parent.article,
            parent.in_main,
            parent.furniture,
            parent.is_unseen or tag in _IGNORED_TAGS or _is_hidden(attributes),
            parent.is_link or (tag == "a" and "href" in attributes),
        )
        markers = _get_boilerplate_markers(tag, attributes)
        if parent.article:
            # A header inside an article contains the headline, so it isn't boilerplate.
            markers.discard("header")
        if tag not in _BLOCK_TAGS:
            element.is_unseen |= bool(markers) and self._block().tag not in PROSE_TAGS
            return element
        # Table cells can be layout containers, while sections without attributes only divide text.
        if tag == "td" or (tag not in PROSE_TAGS and (attributes or tag != "section")):
            self._containers += 1
            element.containers = [*parent.containers, self._containers]
        is_main = tag == "main" or attributes.get("role") == "main"
        if markers and not is_main and tag not in ("html", "body", "h1"):
            element.furniture = element
        elif tag == "article":
            element.article = element.containers[-1]
        element.in_main |= is_main
        if is_main or (tag == "h1" and parent.article and not self._has_headline):
            self._clear_wrappers()
        return element

    def _clear_wrappers(self) -> None:
        """Mark ancestors of the main content, such as a page-wide form, as non-boilerplate."""
        if not any(
            element.tag in _BOILERPLATE_TAGS - {"form", "header"}
            for element in self._open
        ):
            self._has_headline = True
            for element in self._open:
                element.wraps_page = True


def _is_hidden(attributes: dict[str, str]) -> bool:
    return "hidden" in attributes or bool(
        _HIDDEN_STYLE.search(attributes.get("style", ""))
    )


def _get_boilerplate_markers(tag: str, attributes: dict[str, str]) -> set[str]:
    markers = {tag} & _BOILERPLATE_TAGS
    # Skip heading ids, which are usually slugs of the heading text.
    for attribute in ("class", "role") if tag in _HEADINGS else ("class", "role", "id"):
        for name in attributes.get(attribute, "").split():
            if not name.startswith(_IGNORED_CLASS_PREFIXES):
                markers.update(
                    _BOILERPLATE_KEYWORDS.intersection(re.findall("[a-z]+", name))
                )
    return markers
