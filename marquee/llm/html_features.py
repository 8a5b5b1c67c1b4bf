"""Block features for main-text extraction, derived from each block's ancestors, text and position in the page."""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from itertools import accumulate
from typing import NamedTuple

from marquee.llm.crf import Chain
from marquee.llm.html_blocks import TEXT_TAGS, Block, Element, Page

ARTICLE_TAGS = frozenset(("article", "main"))

# Keywords commonly used in tags, classes, ids and roles to identify the parts of a page.
CONTENT_NAMES = "article main content post entry story text prose".split()
BOILERPLATE_NAMES = {
    "menu": "nav navbar navigation menu breadcrumb breadcrumbs pagination pager toolbar topbar".split(),
    "header": "header masthead banner logo".split(),
    "footer": "footer foot contentinfo copyright legal colophon".split(),
    "sidebar": "aside sidebar side widget complementary related recommended popular trending teaser".split(),
    "advert": "ad ads advert adverts advertisement advertising sponsor sponsored promo promotion".split(),
    "notice": "dialog notice cookie cookies consent gdpr alert popup modal overlay paywall disclaimer".split(),
    "form": "form search login signup subscribe newsletter".split(),
    "comments": "comment comments reply replies responses discussion feedback".split(),
    "sharing": "share sharing social tags byline meta".split(),
}
_NAME_TO_PART = {
    name: part
    for part, names in {"content": CONTENT_NAMES, **BOILERPLATE_NAMES}.items()
    for name in names
}

_NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_BOILERPLATE_TEXT_PATTERN = re.compile(
    r"©|rights reserved|cookies|privacy policy|subscribe|sign up|log in|advertisement|sponsored"
)
_MAX_BOILERPLATE_CHARS = 300
_BLOCK_COUNT_THRESHOLD = 5
_RATIO_BIN_EDGES = (0, 0.1, 0.3, 0.6, 0.9)


class ElementContext(NamedTuple):
    """Context an element inherits from its ancestors. ``container`` is the nearest section with multiple blocks."""

    tags: frozenset[str]
    furniture: frozenset[str]
    nearest_part: str
    container: Element

    @property
    def is_marked_as_article(self) -> bool:
        """Whether the markup explicitly identifies this element as main text."""
        return bool(self.tags & ARTICLE_TAGS) and not self.furniture


def build_block_contexts(page: Page) -> list[ElementContext]:
    """Return the context of each block, in page order."""
    non_link_offsets = [
        0,
        *accumulate(len(block.text) - block.link_chars for block in page.blocks),
    ]
    headline_idx = _find_headline_index(page)
    root = page.elements[0]
    contexts = {root: ElementContext(frozenset(), frozenset(), "none", root)}
    for element in page.elements[1:]:
        tags, boilerplate, nearest_part, container = contexts[element.parent]
        names = (
            element.tag,
            *map(str.lower, _NAME_TOKEN_PATTERN.findall(element.names)),
        )
        parts = {_NAME_TO_PART[name] for name in names if name in _NAME_TO_PART}
        if (direct_boilerplate := parts - {"content"}) and not _wraps_article(
            element, headline_idx, non_link_offsets
        ):
            boilerplate = boilerplate | direct_boilerplate
            nearest_part = min(direct_boilerplate)
        elif "content" in parts:
            nearest_part = "content"
        if element.tag not in TEXT_TAGS and element.end - element.start > 1:
            container = element
        contexts[element] = ElementContext(
            tags | {element.tag}, boilerplate, nearest_part, container
        )
    return [contexts[block.element] for block in page.blocks]


def page_chain(page: Page) -> Chain:
    """Build the CRF chain: each block's features and whether it shares a container with the previous block."""
    contexts = build_block_contexts(page)
    weights: Counter[Element] = Counter()
    for block, context in zip(page.blocks, contexts):
        weights[context.container] += (
            0 if context.furniture else len(block.text) - block.link_chars
        )
    main_container = max(weights, key=weights.get, default=None)
    total_weight = max(weights.total(), 1)
    headline_idx = _find_headline_index(page)
    has_article_markup = any(context.is_marked_as_article for context in contexts)
    features = []
    for idx, (block, context) in enumerate(zip(page.blocks, contexts)):
        zone = (
            "before"
            if idx < main_container.start
            else "inside" if idx < main_container.end else "after"
        )
        features.append(
            [
                *_extract_markup_features(block, context),
                *_extract_text_features(block),
                f"marked={has_article_markup and bool(context.tags & ARTICLE_TAGS)},of={has_article_markup}",
                f"zone={zone},direct={context.container is main_container}",
                f"container_share={bisect_left(_RATIO_BIN_EDGES, weights[context.container] / total_weight)}",
                f"headline={'none' if headline_idx < 0 else (idx > headline_idx) - (idx < headline_idx)}",
                f"beside_headline={headline_idx >= 0 and contexts[headline_idx].container is context.container}",
            ]
        )
    containers = [context.container for context in contexts]
    return Chain(
        features,
        [
            int(current is previous)
            for current, previous in zip(containers, [None, *containers])
        ],
    )


def _wraps_article(
    element: Element, headline_idx: int, non_link_offsets: list[int]
) -> bool:
    """Detect article wrappers, where boilerplate hints (a "has-sidebar" class, a page-wide form) should be ignored."""
    if (
        element.tag in ("html", "body")
        or element.end - element.start
        == len(non_link_offsets) - 1
        > _BLOCK_COUNT_THRESHOLD
    ):
        return True
    contains_most_text = (
        2 * (non_link_offsets[element.end] - non_link_offsets[element.start])
        > non_link_offsets[-1]
    )
    is_article = element.tag in ARTICLE_TAGS or (
        contains_most_text and element.tag != "header"
    )
    return is_article and element.start <= headline_idx < element.end - 1


def _find_headline_index(page: Page) -> int:
    """Return the block index of the longest ``h1`` contained in the title, else the first ``h1``, else -1."""
    headings = [
        (idx, block.text)
        for idx, block in enumerate(page.blocks)
        if block.element.tag == "h1"
    ]
    return max(
        headings,
        key=lambda heading: len(heading[1]) * (heading[1] in page.title),
        default=(-1, ""),
    )[0]


def _extract_markup_features(block: Block, context: ElementContext) -> list[str]:
    return [
        f"tag={block.element.tag}",
        f"nearest_part={context.nearest_part}",
        f"furniture={bool(context.furniture)}",
        *(f"in_tag={tag}" for tag in sorted(context.tags - {"html", "body"})),
        *(f"in_part={part}" for part in sorted(context.furniture)),
    ]


def _extract_text_features(block: Block) -> list[str]:
    text = block.text
    return [
        f"length={min(len(text).bit_length(), 10)}",
        f"link_share={bisect_left(_RATIO_BIN_EDGES, block.link_chars / len(text))}",
        f"ends_sentence={text[-1] in '.!?。！？'}",
        f"small_print={len(text) <= _MAX_BOILERPLATE_CHARS and _BOILERPLATE_TEXT_PATTERN.search(text.lower()) is not None}",
    ]
