"""Tokenize HTML into tags and text in linear time.

The standard library's parser takes quadratic time on some malformed pages and returns truncated tags as text.
Here, as in a browser, unterminated markup extends to the end of the page.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape

TEXT, START, END = range(3)

_MARKUP = re.compile(
    r"""<(?:
        (?P<slash>/?) (?P<tag>[A-Za-z][^\s/>]*+) (?P<attributes>(?: [^>=]++ | =\s*+(?:"[^"]*+"?|'[^']*+'?)? )*+) >?
        | !--(?: -?> | .*?(?:--!?>|\Z) )
        | [!?/][^>]*+>?
    )""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s/=]+)\s*+(?:=\s*+("[^"]*"|'[^']*'|\S*))?""")
# Elements whose content is raw text rather than markup.
_END_OF_RAW_TEXT = {
    tag: re.compile(rf"</{tag}(?=[\s/>])|\Z", re.IGNORECASE)
    for tag in ("script", "style", "title", "textarea", "iframe", "noscript")
}
# Python's integer string conversion limit rejects numbers with thousands of digits.
_OVERSIZED_CHAR_REFERENCE = re.compile(r"&#[0-9]{100,};?")


def tokens(html: str) -> Iterator[tuple[int, str, dict[str, str]]]:
    """Yield ``(kind, decoded text or tag name, attributes)`` tokens, skipping comments and declarations."""
    html = _OVERSIZED_CHAR_REFERENCE.sub("\N{REPLACEMENT CHARACTER}", html)
    position = 0
    while markup := _MARKUP.search(html, position):
        if markup.start() > position:
            yield TEXT, unescape(html[position : markup.start()]), {}
        position, (slash, tag, attributes) = markup.end(), markup.groups()
        if not tag:
            continue
        tag = tag.lower()
        if not slash:
            yield START, tag, {
                name.lower(): value.strip("\"'")
                for name, value in _ATTRIBUTE.findall(attributes)
            }
        if slash or attributes[-2:] in ("/", " /", '"/', "'/"):
            yield END, tag, {}
        elif tag in _END_OF_RAW_TEXT:
            start = position
            position = _END_OF_RAW_TEXT[tag].search(html, position).start()
            yield TEXT, unescape(html[start:position]), {}
    yield TEXT, unescape(html[position:]), {}
