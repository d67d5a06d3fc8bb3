"""Strip HTML markup from a web page, producing one line per text block.

Pages are rarely well formed, so the parser never fails on malformed HTML: unclosed elements are closed with their
parent, and unmatched end tags are ignored. Running time is linear in the length of the page.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html import unescape

_MARKUP = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
           | (?P<raw>script|style|title|textarea|noscript|iframe)(?=[\s>]).*?(?:</(?P=raw)\s*>|\Z)
           | (?P<slash>/?)(?P<tag>[a-z][^\s/>]*)(?P<attributes>(?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)>?
           | [!?/][^>]*>? )""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")

# Layout containers (areas), block-level elements that split the text within an area, and void elements.
_AREAS = set("article aside body center dialog div footer form main nav td".split())
_BLOCKS = _AREAS | set(
    """address blockquote caption dd details dl dt fieldset figcaption figure h1 h2 h3 h4 h5 h6 header hgroup hr legend
    li menu ol p pre section summary table tbody tfoot th thead tr ul""".split()
)
_VOID = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_IMPLICITLY_CLOSED_TAGS = set("a dd dt li option td th tr".split())

# Tags, ARIA roles and class/id keywords that mark an element as boilerplate.
_BOILERPLATE_TAGS = set(
    "aside audio button canvas dialog footer menu nav object select svg template video".split()
)
_BOILERPLATE_ROLES = set(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)
_BOILERPLATE_WORDS = set(
    """ad ads adsbygoogle advert advertisement advertising adverts banner breadcrumb breadcrumbs comment commentlist
    comments consent cookie cookies copyright disqus foot footer gdpr masthead menu modal nav navbar navigation
    newsletter notice pager pagination popup promo recommended related replies reply respond share sharing sidebar
    signup social sponsor sponsored subscribe toolbar topbar widget""".split()
)
# Class names such as "has-sidebar" describe the surrounding layout, not the element itself.
_MODIFIER_WORDS = set("category has no tag with without".split())


@dataclass(eq=False, slots=True)
class Element:
    """An HTML element and its enclosing layout ``area``. An article and all its descendants form a single area."""

    tag: str
    parent: Element | None = None
    area: Element | None = None
    in_content: bool = False
    in_article: bool = False
    is_furniture: bool = False
    may_wrap_page: bool = False
    has_headline: bool = False
    chars: int = 0


@dataclass(slots=True)
class Line:
    """A block's decoded text and its non-link character count."""

    text: str
    plain_chars: int
    element: Element


def extract_content_lines(html: str) -> list[Line]:
    """Return the page's text blocks in order, excluding scripts, styles and elements marked as boilerplate."""
    parser, position = _PageParser(), 0
    for match in _MARKUP.finditer(html):
        if match.start() > position:
            parser.text(html[position : match.start()])
        position = match.end()
        if match["slash"]:
            parser.end(match["tag"].lower())
        elif match["tag"]:
            parser.start(match["tag"].lower(), match["attributes"])
    parser.text(html[position:])
    return parser.finish()


def _parse_attribute_hints(attributes: str) -> tuple[set[str], set[str]]:
    """Return an element's roles and its class/id keywords. Hidden elements get the role ``hidden``."""
    roles, keywords = set(), set()
    for name, value in _ATTRIBUTE.findall(attributes):
        name, value = name.lower(), value.strip("\"'")
        if name in ("class", "id"):
            for identifier in value.split():
                parts = [part.lower() for part in _NAME_PART.findall(identifier)]
                keywords.update(parts if _MODIFIER_WORDS.isdisjoint(parts) else ())
        elif name in ("role", "itemprop"):
            roles.update(value.lower().split())
        elif (
            name == "hidden"
            or name == "style"
            and "display:none" in value.lower().replace(" ", "")
        ):
            roles.add("hidden")
    return roles, keywords


class _PageParser:
    def __init__(self) -> None:
        root = Element("")
        root.area = root
        self._open, self._elements = [root], [root]
        self._open_tags: Counter[str] = Counter()
        self._lines: list[Line] = []
        self._pieces: list[str] = []
        self._link_chars = 0
        self._block = root
        self._muted_from: Element | None = None
        self._after_break = False

    def text(self, raw: str) -> None:
        if self._muted_from is None:
            self._pieces.append(text := unescape(raw))
            self._link_chars += (
                len(" ".join(text.split())) if self._open_tags["a"] else 0
            )
            self._after_break &= text.isspace()

    def start(self, tag: str, attributes: str) -> None:
        if tag == "br":
            # Treat a single <br> as whitespace; two in a row end the block.
            self._end_line() if self._after_break else self._pieces.append(" ")
            self._after_break = True
        if tag in _BLOCKS:
            self.end("p")
        if tag in _IMPLICITLY_CLOSED_TAGS and (tag == "a" or self._block.tag == tag):
            self.end(tag)
        if (
            tag in _VOID
            or attributes.endswith("/")
            and tag not in _BLOCKS
            and tag != "a"
        ):
            return
        element = self._element(tag, *_parse_attribute_hints(attributes))
        self._open.append(element)
        self._open_tags[tag] += 1
        if tag in _BLOCKS:
            self._block = element
            self._elements.append(element)
        elif element.is_furniture:
            self._muted_from = self._muted_from or element

    def _element(self, tag: str, roles: set[str], keywords: set[str]) -> Element:
        parent = self._block
        is_article = tag == "article" or "articlebody" in roles
        is_main = tag == "main" or "main" in roles
        element = Element(
            tag, parent, parent.area, parent.in_content or is_article or is_main
        )
        element.in_article = parent.in_article or is_article
        element.has_headline = tag == "h1" or is_main
        if (tag in _AREAS or is_article) and not parent.in_article:
            element.area = element
        is_explicit_boilerplate = (
            tag in _BOILERPLATE_TAGS
            or "hidden" in roles
            or not _BOILERPLATE_ROLES.isdisjoint(roles)
        )
        is_site_header = not parent.in_content and (
            tag == "header" or "header" in keywords
        )
        is_site_header = is_site_header and keywords.isdisjoint(
            ("article", "entry", "post")
        )
        is_likely_boilerplate = (
            is_site_header
            or tag == "form"
            or not _BOILERPLATE_WORDS.isdisjoint(keywords)
        )
        element.is_furniture = (
            is_explicit_boilerplate or is_likely_boilerplate
        ) and tag not in ("html", "body")
        element.may_wrap_page = not is_explicit_boilerplate
        return element

    def end(self, tag: str) -> None:
        if tag in _BLOCKS:
            self._end_line()
        while self._open_tags[tag]:
            if self._open[-1] is self._block:
                if tag not in _BLOCKS and self._block.tag in _AREAS:
                    return
                self._end_line()
                self._block = self._block.parent
            element = self._open.pop()
            self._open_tags[element.tag] -= 1
            if element is self._muted_from:
                self._muted_from = None
            if element.tag == tag:
                return

    def _end_line(self) -> None:
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                self._lines.append(
                    Line(text, max(len(text) - self._link_chars, 0), self._block)
                )
            self._pieces, self._link_chars, self._after_break = [], 0, False

    def finish(self) -> list[Line]:
        """Return non-boilerplate lines. Likely boilerplate is kept if it contains the headline and most of the text."""
        self._end_line()
        root, *descendants = self._elements
        for line in self._lines:
            line.element.chars += line.plain_chars
        for element in reversed(descendants):
            element.parent.chars += element.chars
            element.parent.has_headline |= element.has_headline
        for element in descendants:
            wraps_page = (
                element.may_wrap_page
                and element.has_headline
                and 2 * element.chars > root.chars
            )
            element.is_furniture = (
                element.parent.is_furniture or element.is_furniture and not wraps_page
            )
        return [line for line in self._lines if not line.element.is_furniture]
