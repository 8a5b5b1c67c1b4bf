"""Parse possibly malformed HTML into leaf blocks: the runs of visible text between block-level tags."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from typing import NamedTuple

from marquee.functions.parsing import BYTE_ORDER_MARK
from marquee.llm.html_tokens import END, START, tokens

# Element categories from the HTML standard that determine text visibility and block boundaries.
TEXT_TAGS = frozenset(
    "p h1 h2 h3 h4 h5 h6 hgroup ul ol li dl dt dd blockquote pre figure figcaption "
    "table caption thead tbody tfoot tr th".split()
)
SECTION_TAGS = frozenset(
    "html body main article section div td center nav menu header footer aside address "
    "form fieldset legend dialog details summary hr".split()
)
_BLOCK_TAGS = TEXT_TAGS | SECTION_TAGS
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_CONTENT_TAGS = frozenset(
    "title script style noscript template iframe object svg canvas audio video select textarea button".split()
)
# Open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


@dataclass(slots=True, eq=False)
class Element:
    """An HTML element spanning page blocks ``[start, end)``. ``names`` concatenates its class, id and role."""

    tag: str
    names: str
    parent: Element | None
    start: int
    end: int = 0
    hidden: bool = False


class Block(NamedTuple):
    """A block's text, link character count and enclosing block-level element."""

    text: str
    link_chars: int
    element: Element


@dataclass
class Page:
    """A parsed page. ``elements`` lists its block-level elements, parents before children."""

    title: str = ""
    language: str | None = None
    blocks: list[Block] = field(default_factory=list)
    elements: list[Element] = field(default_factory=list)


def parse_page(html: str) -> Page:
    """Parse HTML into blocks, decoding character references and collapsing whitespace within each block."""
    parser = _PageParser()
    for kind, value, attributes in tokens(html.removeprefix(BYTE_ORDER_MARK)):
        if kind == START:
            parser.start(value, attributes)
        elif kind == END:
            parser.end(value)
        else:
            parser.text(value)
    return parser.finish()


class _PageParser:
    def __init__(self) -> None:
        root = Element("#root", "", None, start=0)
        self.page = Page(elements=[root])
        self._open = [root]
        self._open_blocks = [root]
        self._open_tags: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._link_chars = 0

    def start(self, tag: str, attrs: dict[str, str]) -> None:
        self._note_language(tag, attrs)
        if tag in _BLOCK_TAGS:
            self._end_block()
            tags_to_close = {"p", *_IMPLIED_END_TAGS.get(tag, ())}
            while (
                block := self._open_blocks[-1]
            ).tag in tags_to_close and block.hidden == self._open[-1].hidden:
                self.end(block.tag)
        if tag == "br":
            self.text(" ")
        if tag in _VOID_TAGS:
            return
        names = " ".join(
            attrs[name] for name in ("class", "id", "role") if name in attrs
        )
        hidden = (
            self._open[-1].hidden
            or tag in _NON_CONTENT_TAGS
            or (tag not in ("html", "body") and _is_hidden(attrs))
        )
        element = Element(
            tag, names, self._open_blocks[-1], len(self.page.blocks), hidden=hidden
        )
        self._open.append(element)
        self._open_tags[tag] += 1
        if tag in _BLOCK_TAGS:
            self._open_blocks.append(element)
            self.page.elements.append(element)

    def end(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
        # An inline end tag, as in <b><p></b>, does not close block elements opened inside it.
        can_close_blocks = tag in _BLOCK_TAGS or tag in _NON_CONTENT_TAGS
        while self._open_tags[tag] and (
            can_close_blocks or self._open[-1] is not self._open_blocks[-1]
        ):
            if self._close_innermost().tag == tag:
                break

    def text(self, data: str) -> None:
        if not self._open[-1].hidden:
            self._pieces.append(data)
            self._link_chars += len(data.strip()) if self._open_tags["a"] else 0
        elif self._open[-1].tag == "title" and not self.page.title:
            self.page.title = " ".join(data.split())

    def finish(self) -> Page:
        while self._open[-1].hidden:
            self._close_innermost()
        self._end_block()
        for element in self._open:
            element.end = len(self.page.blocks)
        return self.page

    def _close_innermost(self) -> Element:
        element = self._open.pop()
        element.end = len(self.page.blocks)
        self._open_tags[element.tag] -= 1
        if element is self._open_blocks[-1]:
            self._open_blocks.pop()
        return element

    def _end_block(self) -> None:
        if self._pieces and not self._open_blocks[-1].hidden:
            if text := " ".join("".join(self._pieces).split()):
                self.page.blocks.append(
                    Block(text, min(self._link_chars, len(text)), self._open_blocks[-1])
                )
            self._pieces, self._link_chars = [], 0

    def _note_language(self, tag: str, attrs: dict[str, str]) -> None:
        if tag == "html":
            self.page.language = attrs.get("lang") or attrs.get("xml:lang")
        elif (
            tag == "meta" and attrs.get("http-equiv", "").lower() == "content-language"
        ):
            self.page.language = self.page.language or attrs.get("content")


def _is_hidden(attrs: dict[str, str]) -> bool:
    hidden_by_style = (
        "style" in attrs and _HIDDEN_STYLE_PATTERN.search(attrs["style"]) is not None
    )
    return hidden_by_style or "hidden" in attrs or attrs.get("aria-hidden") == "true"
