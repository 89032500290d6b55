"""Structural signals for when tags and names are uninformative: text lengths, comment threads and the headline."""

import math
from collections import Counter, defaultdict
from typing import NamedTuple

from shoplake.llm.extraction.dom import Block, Element, Page

CONTAINER_TAGS = frozenset(["article", "div", "section", "td"])
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Maximum length of a byline (author and date) or a reply link.
SIGNATURE_CHARS = 48


class HeadlinePath(NamedTuple):
    """The path from the headline to an element, as the number of containers exited (``up``) and entered (``down``)."""

    up: int
    down: int


class Outline:
    """Text statistics for each element that contains text.

    ``chars`` and ``linked`` count all characters and link characters; ``first`` and ``last`` are block indices.
    """

    def __init__(self, page: Page):
        self.page = page
        self.chars = Counter()
        self.linked = Counter()
        self.first: dict[Element | None, int] = {}
        self.last: dict[Element | None, int] = {}
        for index, (text, element, link_density) in enumerate(page.blocks):
            self._add(element, len(text), len(text) * link_density, index, index)
        for element in reversed(page.elements):
            if element in self.first:
                stats = (
                    self.chars[element],
                    self.linked[element],
                    self.first[element],
                    self.last[element],
                )
                self._add(element.parent, *stats)

    def _add(
        self,
        element: Element | None,
        chars: int,
        link_chars: float,
        first: int,
        last: int,
    ) -> None:
        self.chars[element] += chars
        self.linked[element] += link_chars
        self.first[element] = min(self.first.get(element, first), first)
        self.last[element] = max(self.last.get(element, last), last)

    def link_grade(self, element: Element) -> int:
        """Return the element's link density in tenths, rounded up and capped at 4."""
        return min(math.ceil(10 * self.linked[element] / self.chars[element]), 4)

    def opening(self, element: Element) -> str:
        """Return the type of the element's first block, or "alone" if it has only one block."""
        return (
            "alone"
            if self.first[element] == self.last[element]
            else _classify_block(self.page.blocks[self.first[element]])
        )

    def divisions(self) -> dict[Element, Element]:
        """Map each element to its nearest multi-block container (itself or an ancestor), falling back to the root."""
        nearest = {None: self.page.elements[0]}
        for element in self.page.elements:
            is_multi_block = element.tag in CONTAINER_TAGS and self.first.get(
                element
            ) != self.last.get(element)
            nearest[element] = element if is_multi_block else nearest[element.parent]
        return nearest

    def threads(self) -> set[Element]:
        """Return repeated siblings that start with a byline or link (comments, teasers), and their descendants."""
        sibling_groups = defaultdict(list)
        for element in self.page.elements:
            if (
                element.tag in ("article", "div", "li", "section")
                and element in self.first
            ):
                if (first_block_type := self.opening(element)) in (
                    "link",
                    "short",
                ) and self.link_grade(element) < 4:
                    sibling_groups[
                        element.parent, element.tag, first_block_type
                    ].append(element)
        # An element with the headline or most of the text is a layout column that happens to start like its sibling.
        headline_ancestors = get_self_and_ancestors(self.headline())
        thread_elements = {
            element
            for group in sibling_groups.values()
            if len(group) > 1
            and headline_ancestors.isdisjoint(group)
            and 2 * max(map(self.chars.get, group)) < self.chars[None]
            for element in group
        }
        for element in self.page.elements if thread_elements else ():
            if element.parent in thread_elements:
                thread_elements.add(element)
        return thread_elements

    def headline(self) -> Element | None:
        """Return the unlinked ``h1`` or ``h2`` closely followed by the most prose, or None if there is none."""
        blocks = self.page.blocks
        scores = {}
        prose_score = 0.0
        for text, element, link_density in reversed(blocks):
            if element.box.tag in ("h1", "h2") and not link_density:
                scores[element.box] = (prose_score + math.sqrt(len(text))) * (
                    4 if element.box.tag == "h1" else 1
                )
            prose_score = (
                0
                if element.box.tag == "h1"
                else (0.8 * prose_score + math.sqrt(len(text))) * (1 - link_density)
            )
        return max(scores, key=scores.get, default=None)

    def routes(self, start: Element) -> dict[Element, HeadlinePath]:
        """Return the path from ``start`` to every element. Wrapper containers that add no text are not counted."""
        paths, up, element = {}, 0, start
        while element:
            paths[element] = HeadlinePath(up, 0)
            up += (
                element is not start
                and self.chars[element.parent] > self.chars[element]
            )
            element = element.parent
        for element in self.page.elements:
            if element not in paths:
                up, down = paths[element.parent]
                adds_level = (
                    element.tag in CONTAINER_TAGS
                    and self.chars[element.parent] > self.chars[element]
                )
                paths[element] = HeadlinePath(up, down + adds_level)
        return paths


def get_self_and_ancestors(element: Element | None) -> set[Element]:
    path = set()
    while element:
        path.add(element)
        element = element.parent
    return path


def _classify_block(block: Block) -> str:
    if block.link_share > 0.5:
        return "link"
    if (tag := block.element.box.tag) in HEADING_TAGS:
        return "headline" if tag == "h1" else "heading"
    return "short" if len(block.text) <= SIGNATURE_CHARS and tag != "p" else "prose"
