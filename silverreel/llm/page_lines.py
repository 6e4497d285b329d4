"""Parse a web page into lines of visible text, one per block, and select the lines of its main article.

HTML is parsed leniently in a single pass: unclosed elements end with their parent or with the page,
and unmatched end tags are ignored.
"""

from __future__ import annotations

import html
import itertools
import re
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

# HTML tags grouped by their role in a page.
_NON_RENDERED_TAGS = "script|style|title|textarea|noscript|iframe"
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_INLINE_TAGS = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr q rp rt ruby s samp small span "
    "strike strong sub sup time tt u var wbr".split()
)
_PROSE_TAGS = frozenset("p h1 h2 h3 h4 h5 h6 blockquote pre".split())
_BOILERPLATE_TAGS = frozenset(
    "nav menu footer aside dialog button select svg template object video audio canvas".split()
)
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
}

# Keywords in a class, id or role attribute that indicate boilerplate.
_BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert adverts advertisement sponsor sponsored promo banner nav navbar navigation menu breadcrumb "
    "breadcrumbs pagination masthead footer contentinfo sidebar complementary widget related share social "
    "cookie cookies consent notice alert popup modal dialog newsletter subscribe signup login search".split()
)
_COMMENT_KEYWORDS = frozenset("comment comments reply replies".split())

_MARKUP_PATTERN = re.compile(
    rf"""<!--.*?(?:-->|\Z)
       | <(?P<unseen>{_NON_RENDERED_TAGS})(?=[\s/>]).*?(?:</(?P=unseen)\s*>|\Z)
       | <(?P<end>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?
       | <[!?/][^>]*+>?""",
    re.VERBOSE | re.DOTALL | re.IGNORECASE | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_NAME_WORD_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_OVERLONG_CHARREF_PATTERN = re.compile(
    "&#0*[1-9][0-9]{7,};?|&#0{8,}(?![0-9]);?|(?<=&#)0+(?=[1-9])"
)


@dataclass(slots=True, eq=False)
class Element:
    """An HTML element spanning the lines from ``first`` to ``end`` (exclusive).

    ``furniture`` flags definite boilerplate. ``doubt`` is the nearest suspected boilerplate element, self or ancestor:
    a form, a header or one with a boilerplate keyword. It counts as boilerplate unless it wraps the article.
    """

    tag: str
    parent: Element | None = None
    first: int = 0
    end: int = 0
    furniture: bool = False
    doubt: Element | None = None
    is_header: bool = False
    wraps_article: bool = False
    article: Element | None = None
    in_link: bool = False
    named: bool = False

    def outward(self) -> Iterator[Element]:
        element = self
        while element:
            yield element
            element = element.parent

    def total(self, prefix_sums: Sequence[int]) -> int:
        """Sum a per-line metric over the element's lines, given the metric's prefix sums."""
        return prefix_sums[self.end] - prefix_sums[self.first]


class Line(NamedTuple):
    """The text of one block, its line ``number`` in the page, and whether it consists entirely of link text."""

    text: str
    number: int
    block: Element
    linked: bool

    @property
    def is_doubted(self) -> bool:
        return self.block.doubt is not None and not self.block.doubt.wraps_article

    @property
    def is_furniture(self) -> bool:
        """Whether the markup alone identifies this line as boilerplate. A header may contain the article's title."""
        block = self.block
        if self.is_doubted and not (
            block.tag == "h1"
            and block.doubt.is_header
            and (block.article or not self.linked)
        ):
            return True
        return block.furniture or self.linked and block.tag not in _PROSE_TAGS

    @property
    def is_declared_prose(self) -> bool:
        """Whether the markup explicitly identifies this line as article body text."""
        return self.block.article is not None and (
            self.block.tag in _PROSE_TAGS or not self.block.named
        )


def _parse_attribute_hints(attributes: str) -> tuple[bool, set[str]]:
    """Return whether the attributes hide the element, and the keywords in its class, id and role."""
    hidden, keywords = False, set()
    for name, *value_groups in _ATTRIBUTE_PATTERN.findall(attributes):
        name, value = name.lower(), "".join(value_groups)
        if name in ("class", "id", "role"):
            keywords.update(word.lower() for word in _NAME_WORD_PATTERN.findall(value))
        hidden |= name == "hidden" or (name, value) == ("aria-hidden", "true")
        hidden |= name == "style" and _HIDDEN_STYLE_PATTERN.search(value) is not None
    return hidden, keywords


def _create_child_element(parent: Element, tag: str, attributes: str) -> Element:
    hidden, keywords = (
        _parse_attribute_hints(attributes)
        if attributes and tag not in ("html", "body")
        else (False, set())
    )
    element = Element(
        tag, parent, doubt=parent.doubt, article=parent.article, named=bool(keywords)
    )
    element.in_link = parent.in_link or tag == "a" and "href" in attributes.lower()
    if tag in ("article", "main"):
        keywords = set()
    # Treat a nested article as a comment on the outer one.
    is_comment = (
        tag == "article"
        and parent.article is not None
        or not keywords.isdisjoint(_COMMENT_KEYWORDS)
    )
    element.furniture = (
        parent.furniture or hidden or is_comment or tag in _BOILERPLATE_TAGS
    )
    is_suspect = tag == "form" or not keywords.isdisjoint(_BOILERPLATE_KEYWORDS)
    element.is_header = not is_suspect and "header" in (tag, *keywords)
    if is_suspect or element.is_header:
        element.doubt = element
    if tag == "article" and not is_comment:
        element.article = element
    return element


def _unescape_html(raw: str) -> str:
    if "&#" in raw:
        raw = _OVERLONG_CHARREF_PATTERN.sub(
            lambda match: "�" if match[0][0] == "&" else "", raw
        )
    return html.unescape(raw)


class _PageParser:
    """Track a page's open elements and collect its lines of text."""

    def __init__(self) -> None:
        self.lines: list[Line] = []
        self.doubts: list[Element] = []
        self._element = self._block = Element("")
        self._blocks: list[Element] = []
        self._open: Counter[str] = Counter()
        self._parts: list[str] = []
        self._linked = True

    def add_text(self, raw: str) -> None:
        self._parts.append(_unescape_html(raw))
        self._linked = self._linked and (self._element.in_link or raw.isspace())

    def end_line(self) -> None:
        if self._parts and (text := " ".join("".join(self._parts).split())):
            self.lines.append(Line(text, len(self.lines), self._block, self._linked))
        self._parts, self._linked = [], True

    def start(self, tag: str, attributes: str) -> None:
        if tag in _VOID_TAGS or attributes.endswith("/") and tag in ("svg", "path"):
            if tag in ("br", "hr"):
                self.end_line()
            return
        if tag == "a":
            self.end("a")
        elif tag not in _INLINE_TAGS and tag not in ("button", "select", "svg"):
            if self._block.tag == "p":
                self.end("p")
            if self._block.tag in _IMPLIED_END_TAGS.get(tag, ()):
                self.end(self._block.tag)
        element = self._element = _create_child_element(self._element, tag, attributes)
        self._open[tag] += 1
        if (
            tag not in _INLINE_TAGS
            or element.doubt is element
            or element.furniture > element.parent.furniture
        ):
            self.end_line()
            self._blocks.append(self._block)
            self._block, element.first = element, len(self.lines)
        if element.doubt is element:
            self.doubts.append(element)

    def end(self, tag: str) -> None:
        if not self._open[tag]:
            if tag not in _INLINE_TAGS:
                self.end_line()
            return
        while (
            tag not in _INLINE_TAGS
            or self._element is not self._block
            or self._block.tag in _INLINE_TAGS
        ):
            closed, self._element = self._element, self._element.parent
            self._open[closed.tag] -= 1
            if closed is self._block:
                self.end_line()
                self._block, closed.end = self._blocks.pop(), len(self.lines)
            if closed.tag == tag:
                return

    def end_page(self) -> None:
        self.end_line()
        for element in self._element.outward():
            element.end = len(self.lines)


def _prefix_sums(values: Iterable[int]) -> list[int]:
    return list(itertools.accumulate(values, initial=0))


def _mark_wrappers(lines: Sequence[Line], suspect_elements: Sequence[Element]) -> None:
    """Mark article wrappers that resemble boilerplate, such as a form around the page or a "has-sidebar" class.

    A wrapper encloses the ``article`` with the title, or contains a title and most of the text, or nearly all the text.
    """
    is_title = [line.block.tag == "h1" and not line.block.furniture for line in lines]
    if article := next(
        (
            line.block.article
            for line in itertools.compress(lines, is_title)
            if line.block.article
        ),
        None,
    ):
        for element in article.outward():
            element.wraps_article = True
    title_sums = _prefix_sums(is_title)
    length_sums = _prefix_sums(
        0 if line.linked or line.block.furniture else len(line.text) for line in lines
    )
    for element in suspect_elements:
        min_ratio, min_lines = (
            (0.5, 2)
            if element.total(title_sums) and not element.is_header
            else (0.9, 3)
        )
        if (
            element.total(length_sums) >= min_ratio * length_sums[-1]
            and element.end - element.first >= min_lines
        ):
            element.wraps_article |= article is None and element.tag != "header"


def extract_page_lines(page: str) -> list[Line]:
    """Extract a page's visible text block by block, decoding character references and collapsing whitespace."""
    parser, position = _PageParser(), 0
    for markup in _MARKUP_PATTERN.finditer(page):
        if markup.start() > position:
            parser.add_text(page[position : markup.start()])
        position = markup.end()
        if markup["end"]:
            parser.end(markup["tag"].lower())
        elif markup["tag"]:
            parser.start(markup["tag"].lower(), markup["attributes"])
    parser.add_text(page[position:])
    parser.end_page()
    _mark_wrappers(parser.lines, parser.doubts)
    return parser.lines


def select_article_lines(lines: Sequence[Line]) -> list[Line]:
    """Select the main article from a page's non-boilerplate lines.

    Prefer the ``article`` element containing the title, falling back to the smallest element with the
    title and a fifth of the remaining text. If the page has no title, use all its ``article``
    elements, or else the smallest element containing its longest line and half of the text.
    """
    titles = (line for line in lines if line.block.tag == "h1")
    title = min(
        titles,
        key=lambda line: (line.block.article is None, line.is_doubted),
        default=None,
    )
    if title and title.block.article:
        return [line for line in lines if line.block.article is title.block.article]
    if (title is None or title.is_doubted) and (
        article_lines := [line for line in lines if line.block.article]
    ):
        return article_lines
    lengths = {
        line.number: len(line.text)
        for line in lines
        if line is not title and not line.is_doubted
    }
    if not lengths:
        return [title] if title and not title.is_doubted else []

    anchor, min_ratio = (
        (title, 0.2) if title else (max(lines, key=lambda line: len(line.text)), 0.5)
    )
    ancestors = list((anchor.block.parent or anchor.block).outward())
    length_sums = _prefix_sums(
        lengths.get(number, 0) for number in range(ancestors[-1].end)
    )
    root = next(
        element
        for element in ancestors
        if element.total(length_sums) >= min_ratio * length_sums[-1]
    )
    return [
        line
        for line in lines
        if root.first <= line.number < root.end
        and (line is title or line.number in lengths)
    ]
