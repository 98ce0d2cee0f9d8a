"""Split a web page into blocks of visible text and classify each block by its markup.

The parser runs in linear time on any input and, like a browser, tolerates unclosed and unmatched tags, tags inside
scripts and comments, and truncated pages.
"""

import re
from collections import Counter
from enum import IntEnum
from functools import lru_cache
from html import unescape
from typing import NamedTuple


class Zone(IntEnum):
    """Confidence that a block is main content, based on its enclosing elements. ``FURNITURE`` marks boilerplate."""

    FURNITURE = 0
    PAGE = 1
    MAIN = 2
    ARTICLE = 3


class Block(NamedTuple):
    """Whitespace-normalized text between two block-level tags, with its element's single-word tag name."""

    tag: str
    text: str
    zone: Zone


# HTML tags grouped by layout behavior, and the tags, roles, classes and ids that indicate boilerplate.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_INLINE_TAGS = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr q rp rt ruby s samp small "
    "span strike strong sub sup time tt u var wbr".split()
)
_IMPLICITLY_CLOSED_TAGS = frozenset("dd dt li option td th tr".split())
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form menu nav object select svg template video".split()
)
_BOILERPLATE_NAMES = frozenset(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies dialog footer masthead menu modal nav navbar navigation newsletter notice pagination "
    "popup promo related replies search share sharing sidebar social sponsor sponsored subscribe widget".split()
)
# Class names with these prefixes describe content or layout rather than boilerplate, e.g. "has-sidebar" or "tag-social".
_DESCRIPTIVE_PREFIXES = ("category-", "has-", "no-", "tag-", "with-")

_MARKUP = re.compile(
    r"""<(?:
        !--.*?(?:-->|\Z)
      | (?P<raw>script|style|title|textarea|noscript|iframe)(?=[\s/>]).*?(?:</(?P=raw)\s*>|\Z)
      | (?P<slash>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?
      | [!?/][^>]*+>?
    )""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_OVERLONG_CHAR_REF = re.compile(r"&#0*+[0-9]{8,}+;?")
_LEADING_ZEROS = re.compile(r"&#0+(?=[0-9])")


def parse_blocks(html: str) -> list[Block]:
    """Return the page's non-empty blocks in document order, with character references decoded."""
    parser = _ParserState()
    position = 0
    for match in _MARKUP.finditer(html):
        if match.start() > position:
            parser.add_text(html[position : match.start()])
        position = match.end()
        _, slash, tag, attributes = match.groups()
        if slash:
            parser.close(tag.lower())
        elif tag:
            parser.open(tag.lower(), attributes)
    parser.add_text(html[position:])
    parser.end_block()
    return parser.blocks


class _Element(NamedTuple):
    tag: str
    zone: Zone
    block_tag: str
    block_zone: Zone


class _ParserState:
    """The stack of open elements and the text buffered since the last block-level tag."""

    def __init__(self) -> None:
        self.blocks: list[Block] = []
        self._stack = [_Element("", Zone.PAGE, "body", Zone.PAGE)]
        self._n_open: Counter[str] = Counter()
        self._parts: list[str] = []
        self._n_linked = 0

    def add_text(self, text: str) -> None:
        element = self._stack[-1]
        if element.zone == element.block_zone:
            text = _decode_entities(text) if "&" in text else text
            self._parts.append(text)
            self._n_linked += len(text.strip()) if self._n_open["a"] else 0

    def open(self, tag: str, attributes: str) -> None:
        is_inline = tag in _INLINE_TAGS
        if not is_inline:
            self.end_block()
            open_tag = self._stack[-1].block_tag
            if tag not in _VOID_TAGS and (
                open_tag == "p" or open_tag == tag and tag in _IMPLICITLY_CLOSED_TAGS
            ):
                self.close(open_tag)
        if tag in _VOID_TAGS or tag == "svg" and attributes.endswith("/"):
            return
        parent = self._stack[-1]
        zone = _classify_zone(
            tag,
            "" if tag == "a" and "class" not in attributes else attributes,
            parent.zone,
        )
        self._stack.append(
            _Element(
                tag,
                zone,
                *((parent.block_tag, parent.block_zone) if is_inline else (tag, zone))
            )
        )
        self._n_open[tag] += 1

    def close(self, tag: str) -> None:
        if tag not in _INLINE_TAGS:
            self.end_block()
        while self._n_open[tag]:
            if self._stack[-1].tag not in _INLINE_TAGS:
                self.end_block()
            closed_tag = self._stack.pop().tag
            self._n_open[closed_tag] -= 1
            if closed_tag == tag:
                break

    def end_block(self) -> None:
        if not self._parts:
            return
        element = self._stack[-1]
        text = " ".join("".join(self._parts).split())
        is_link_list = (
            element.block_zone < Zone.ARTICLE and 3 * self._n_linked > 2 * len(text)
        )
        if text:
            zone = Zone.FURNITURE if is_link_list else element.block_zone
            self.blocks.append(Block(element.block_tag.split()[0], text, zone))
        self._parts, self._n_linked = [], 0


def _decode_entities(text: str) -> str:
    if "&#" in text:
        text = _LEADING_ZEROS.sub("&#", _OVERLONG_CHAR_REF.sub("\ufffd", text))
    return unescape(text)


@lru_cache(maxsize=1024)
def _classify_zone(tag: str, attributes: str, outer: Zone) -> Zone:
    """Return an element's zone, given its parent's zone ``outer``."""
    attrs = {
        name: value.strip("\"'")
        for name, value in _ATTRIBUTE.findall(attributes.lower())
    }
    if tag in ("html", "body"):
        return outer
    if "hidden" in attrs or re.search(r"display\s*:\s*none", attrs.get("style", "")):
        return Zone.FURNITURE
    if tag == "main" or attrs.get("role") == "main" and tag not in _INLINE_TAGS:
        return max(outer, Zone.MAIN)
    labels = " ".join(attrs.get(name, "") for name in ("class", "id", "role")).split()
    relevant_labels = (
        label for label in labels if not label.startswith(_DESCRIPTIVE_PREFIXES)
    )
    names = {part for label in relevant_labels for part in re.split("[^a-z]", label)}
    is_page_header = outer < Zone.ARTICLE and (tag == "header" or "header" in names)
    if (
        outer == Zone.FURNITURE
        or tag in _BOILERPLATE_TAGS
        or is_page_header
        or names & _BOILERPLATE_NAMES
    ):
        return Zone.FURNITURE
    is_article = (
        tag == "article"
        or attrs.get("itemprop") == "articlebody"
        and tag not in _INLINE_TAGS
    )
    return Zone.ARTICLE if is_article else outer
