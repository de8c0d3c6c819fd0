"""Single-pass conversion of HTML to lines of text, tolerant of malformed markup.

Source line breaks are ignored, since many pages have none. Instead, each block of text becomes a
line and container boundaries become blank lines, as they would in pretty-printed HTML.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from html import unescape

# HTML elements, grouped by how they affect text flow.
_RAW_TEXT_TAGS = frozenset(
    "script style title textarea noscript noframes iframe template".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_CONTAINER_TAGS = frozenset(
    "article aside body center div footer form header main nav td".split()
)
_BLOCK_TAGS = _CONTAINER_TAGS.union(
    """address blockquote br caption dd details dialog dl dt fieldset figcaption figure h1 h2 h3 h4
    h5 h6 hgroup hr html legend li menu ol p pre section summary table th tr ul""".split()
)
_GROUPING_TAGS = _CONTAINER_TAGS - {"body"} | {"section"}
_NON_TEXT_TAGS = frozenset(
    "audio button canvas datalist map object select svg video".split()
)
_BOILERPLATE_TAGS = _NON_TEXT_TAGS.union("aside dialog footer header menu nav".split())
_LINK_LIST_TAGS = frozenset("div dl ol section ul".split())
_SIBLING_CLOSED_TAGS = frozenset("a dd dt li td th tr".split())

# Keywords in a class, id or role that mark an element as boilerplate.
_BOILERPLATE_KEYWORDS = frozenset(
    """ad ads adv advert adverts advertisement advertising adsbygoogle alert aside banner breadcrumb
    breadcrumbs comment comments complementary consent contentinfo cookie cookies copyright dialog
    discussion disqus foot footer gdpr login masthead menu modal nav navbar navigation newsletter
    notice pager pagination popup promo recommended related replies reply search share sharing side
    sidebar signup social sponsor sponsored subscribe toolbar topbar widget""".split()
)

_MARKUP_PATTERN = re.compile(
    r"""<!--.*?(?:-->|\Z)
      | <[!?][^>]*+>?
      | <(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)>?""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?"""
)
_NAME_PART_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_RAW_TEXT_END_PATTERNS = {
    name: re.compile(rf"</{name}\b[^>]*+>?|\Z", re.IGNORECASE)
    for name in _RAW_TEXT_TAGS
}
# Truncate long references: Python rejects thousands of digits, and code points need at most seven.
_NUMERIC_CHARREF_PATTERN = re.compile(r"&#0*+(\d{0,8})(?<=\d)\d*+")


@dataclass
class Line:
    """The text of one block, preceded by ``blanks`` blank lines.

    ``linked`` is the number of characters that are link text. ``closes`` holds the starting line
    number of each container within the body that ends on this line.
    """

    text: str
    linked: int
    blanks: int
    in_article: bool
    in_main: bool
    is_headline: bool
    closes: list[int] = field(default_factory=list)


def extract_page_lines(html: str, article_gap: int) -> list[Line]:
    """Return the page's lines, excluding scripts, styles and elements marked as boilerplate.

    ``article_gap`` blank lines surround an ``article`` or ``main``; an ``article`` has none inside.
    """
    parser, position = _PageParser(article_gap), 0
    while match := _MARKUP_PATTERN.search(html, position):
        parser.add_text(html[position : match.start()])
        position = match.end()
        closing_slash, name, attributes = match.groups("")
        name = name.lower()
        if closing_slash:
            parser.close(name)
        elif name in _RAW_TEXT_TAGS and not attributes.endswith("/"):
            position = _RAW_TEXT_END_PATTERNS[name].search(html, position).end()
        elif name:
            parser.open(name, attributes)
    parser.add_text(html[position:])
    return parser.finish()


@dataclass
class _Element:
    """An open element, with a snapshot of the parser state at its start tag."""

    name: str
    is_furniture: bool
    first_line: int
    first_part: int
    blanks: int
    chars: int
    linked: int
    links: int
    headlines: int


class _PageParser:
    """Accumulates lines of text and tracks the stack of open elements."""

    def __init__(self, article_gap: int) -> None:
        self._wide_gap = article_gap
        self._lines: list[Line] = []
        self._parts: list[tuple[str, bool]] = []
        self._stack: list[_Element] = []
        self._open: Counter[str] = Counter()
        self._blanks = self._chars = self._linked = self._links = self._headlines = 0

    def add_text(self, raw: str) -> None:
        if raw:
            text = (
                unescape(_NUMERIC_CHARREF_PATTERN.sub(r"&#0\1", raw))
                if "&" in raw
                else raw
            )
            in_link = self._open["a"] > 0
            visible_chars = len(text.strip())
            self._parts.append((text, in_link))
            self._chars += visible_chars
            self._linked += visible_chars * in_link

    def open(self, name: str, attributes: str) -> None:
        if (
            name in _SIBLING_CLOSED_TAGS
            and self._stack
            and self._stack[-1].name == name
        ):
            self.close(name)
        if name in _BLOCK_TAGS:
            if name != "br":
                self.close("p")
            self._end_line()
        if (
            name in _VOID_TAGS
            or attributes.endswith(("'/", '"/', " /"))
            or attributes == "/"
        ):
            return
        counts = self._blanks, self._chars, self._linked, self._links, self._headlines
        is_boilerplate = _is_boilerplate(name, attributes, self._in_article())
        offsets = len(self._lines), len(self._parts)
        self._stack.append(_Element(name, is_boilerplate, *offsets, *counts))
        self._open[name] += 1
        self._links += name == "a"
        self._headlines += name in ("h1", "main")

    def close(self, name: str) -> None:
        """Close the innermost ``name`` element and any unclosed elements inside it."""
        while self._open[name] and self._pop() != name:
            pass
        if name in _BLOCK_TAGS:
            self._end_line()

    def finish(self) -> list[Line]:
        while self._stack:
            self._pop()
        self._end_line()
        return self._lines

    def _in_article(self) -> bool:
        return self._open["article"] + self._open["main"] > 0

    def _end_line(self) -> None:
        if not self._parts:
            return
        if text := " ".join("".join(part for part, _ in self._parts).split()):
            link_chars = sum(
                len(part.strip()) for part, in_link in self._parts if in_link
            )
            flags = self._in_article(), self._open["main"] > 0, self._open["h1"] > 0
            self._lines.append(
                Line(text, min(link_chars, len(text)), self._blanks, *flags)
            )
            self._blanks = 0
        self._parts.clear()

    def _pop(self) -> str:
        element = self._stack.pop()
        if element.name in _BLOCK_TAGS:
            self._end_line()
        self._open[element.name] -= 1
        line_count = len(self._lines) - element.first_line
        if (
            self._is_menu(element)
            or element.is_furniture
            and not self._wraps_page(element)
        ):
            del self._lines[element.first_line :]
            del self._parts[0 if line_count else element.first_part :]
            self._blanks, self._chars, self._linked = (
                element.blanks,
                element.chars,
                element.linked,
            )
            self._links, self._headlines = element.links, element.headlines
        elif line_count:
            if element.name in _GROUPING_TAGS:
                self._lines[-1].closes.append(element.first_line)
            if element.name in _CONTAINER_TAGS and not self._open["article"]:
                gap = (
                    self._wide_gap
                    if element.name in ("article", "main")
                    else min(line_count, 2)
                )
                self._lines[element.first_line].blanks += gap
                self._blanks += gap
        return element.name

    def _is_menu(self, element: _Element) -> bool:
        """Return whether an element has at least three links and is mostly link text."""
        if element.name not in _LINK_LIST_TAGS or self._links - element.links < 3:
            return False
        return self._linked - element.linked >= 0.7 * (self._chars - element.chars)

    def _wraps_page(self, element: _Element) -> bool:
        """Return whether a form, or a class such as ``with-sidebar``, wraps the article itself."""
        has_body = (
            self._headlines > element.headlines
            and len(self._lines) > element.first_line + 1
        )
        non_link_chars = self._chars - element.chars - (self._linked - element.linked)
        return (
            element.name not in _BOILERPLATE_TAGS and has_body and non_link_chars >= 200
        )


def _is_boilerplate(name: str, attributes: str, in_article: bool) -> bool:
    """Return whether a tag's name or attributes mark its content as boilerplate.

    A header inside the article contains the headline, so it is not boilerplate.
    """
    if name in ("html", "body", "main"):
        return False
    if (
        name == "form"
        or name in _BOILERPLATE_TAGS
        and not (in_article and name == "header")
    ):
        return True
    for key, value in _ATTRIBUTE_PATTERN.findall(attributes):
        key = key.lower()
        if key == "hidden" or key == "style" and _HIDDEN_STYLE_PATTERN.search(value):
            return True
        if key in ("class", "id", "role"):
            parts = {part.lower() for part in _NAME_PART_PATTERN.findall(value)}
            if (
                not parts.isdisjoint(_BOILERPLATE_KEYWORDS)
                or "header" in parts
                and not in_article
            ):
                return True
    return False
