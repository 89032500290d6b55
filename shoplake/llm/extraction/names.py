"""Infer page parts from element names (tags, classes, ids and roles), and flag names that are ambiguous.

A name such as "sidebar" identifies a part. The same word can also appear in "has-sidebar", on a whole-page wrapper,
or in the id of a section about sidebars. There it is only a hint, which the model weighs against the page structure.
Names missing from the keyword lists, such as those in other languages, are learned from the labelled pages.
"""

import re
from collections import Counter
from collections.abc import Collection, Iterable, Iterator
from typing import NamedTuple

from shoplake.llm.extraction.dom import BLOCK_LEVEL_TAGS, Element, Page
from shoplake.llm.extraction.outline import (
    HEADING_TAGS,
    Outline,
    get_self_and_ancestors,
)

# Keywords used in tags, classes, ids and roles, grouped by the page part they identify.
PART_WORDS = {
    "comments": "comment comments commentlist discussion disqus reply replies respond responses comentarios kommentare",
    "advert": "ad ads adv advert adverts advertisement advertising adsbygoogle promo promoted sponsor sponsored",
    "notice": "alert consent cookie cookies dialog disclaimer gdpr modal notice notification overlay popup",
    "form": "form fieldset login newsletter search signup subscribe subscription",
    "menu": "breadcrumb breadcrumbs crumbs menu menubar nav navbar navigation pager pagination skip toolbar",
    "extras": "author byline meta popular recommended related share sharing social tags teaser trending",
    "sidebar": "aside complementary rail side sidebar widget widgets",
    "footer": "bottom colophon contentinfo copyright foot footer legal",
    "header": "banner brand head header logo masthead top topbar",
    "article": "article entry post story",
    "main": "body content main text",
}
PART_OF_WORD = {
    word: part for part, words in PART_WORDS.items() for word in words.split()
}
CONTENT_PARTS = frozenset(["article", "main"])
SEMANTIC_TAGS = frozenset(
    "article aside dialog fieldset footer form header main menu nav search".split()
)

NAME_WORD_PATTERN = re.compile(r"[A-Za-z][a-z]+|[A-Z]{2,}(?![a-z])")
STEM_LENGTH = 5

# A name is learned as boilerplate if it appears on at least MIN_PAGES pages and wraps main text on at most
# MAX_MAIN_SHARE of them.
MIN_PAGES, MAX_MAIN_SHARE = 5, 0.02
LEARNED_PART = "learned"


class PartHint(NamedTuple):
    """A ``part`` suggested by the name of an element (``holder``), and the reason it is ambiguous (``doubt``)."""

    part: str
    doubt: str
    holder: Element


class ElementContext(NamedTuple):
    """An element's inherited state: enclosing tags and parts, the two innermost parts, the nearest names and hint."""

    tags: frozenset[str] = frozenset()
    parts: frozenset[str] = frozenset()
    inner: str = ""
    outer: str = ""
    region: Element | None = None
    names: tuple[str, ...] = ()
    outer_names: tuple[str, ...] = ()
    hint: PartHint | None = None


class NameFeatures(NamedTuple):
    """An element's name ``stems``, the ``parts`` its names match fully, and partial matches (``mentioned``)."""

    stems: tuple[str, ...]
    parts: set[str]
    mentioned: set[str]


def learn_boilerplate_names(
    examples: Iterable[tuple[Page, list[int]]],
) -> frozenset[str]:
    """Return the frequent element names that rarely wrap main text, given ``(page, block labels)`` pairs."""
    page_counts = Counter()
    main_text_counts = Counter()
    for page, labels in examples:
        content_elements = {
            block.element for block, label in zip(page.blocks, labels) if label
        }
        for element in reversed(page.elements):
            if element in content_elements:
                content_elements.add(element.parent)
        names = [
            ("-".join(words), element)
            for element in page.elements
            for words in _tokenize_names(element)
        ]
        page_counts.update({name for name, _ in names if name})
        main_text_counts.update(
            {name for name, element in names if element in content_elements}
        )
    frequent = {
        name: n_pages for name, n_pages in page_counts.items() if n_pages >= MIN_PAGES
    }
    return frozenset(
        name
        for name, n_pages in frequent.items()
        if main_text_counts[name] <= MAX_MAIN_SHARE * n_pages
    )


def build_contexts(
    outline: Outline, boilerplate_names: Collection[str] = ()
) -> dict[Element, ElementContext]:
    """Build the context of every element, using the learned ``boilerplate_names``."""
    elements = outline.page.elements
    name_features = {
        element: _extract_name_features(element, boilerplate_names)
        for element in elements
        if element.names or element.tag in SEMANTIC_TAGS
    }
    contexts = {None: ElementContext()}
    wrappers = _find_content_wrappers(outline, name_features)
    for element in elements:
        context = contexts[element.parent]
        if element.tag in BLOCK_LEVEL_TAGS:
            context = ElementContext(context.tags | {f"in:{element.tag}"}, *context[1:])
        if element in name_features and element in outline.first:
            (stems, parts, hinted_parts), ambiguity = name_features[
                element
            ], _get_ambiguity_reason(element, outline, wrappers)
            if ambiguity:
                parts, hinted_parts = parts & CONTENT_PARTS, hinted_parts | (
                    parts - CONTENT_PARTS
                )
            hint = (
                PartHint(
                    _highest_priority_part(hinted_parts),
                    ambiguity or "compound",
                    element,
                )
                if hinted_parts
                else context.hint
            )
            context = ElementContext(*context[:5], stems, context.names, hint)
            if parts:
                part = _highest_priority_part(parts)
                context = ElementContext(
                    context.tags,
                    context.parts | {part},
                    part,
                    context.inner,
                    element,
                    *context[5:],
                )
        contexts[element] = context
    return contexts


def _tokenize_names(element: Element) -> Iterator[list[str]]:
    for name in [*element.names.split(), *SEMANTIC_TAGS & {element.tag}]:
        yield [word.lower() for word in NAME_WORD_PATTERN.findall(name)]


def _extract_name_features(
    element: Element, boilerplate_names: Collection[str]
) -> NameFeatures:
    stems, parts, hinted_parts = set(), set(), set()
    for words in _tokenize_names(element):
        stems.update([f"name:{word[:STEM_LENGTH]}" for word in words])
        matched_parts = [PART_OF_WORD[word] for word in words if word in PART_OF_WORD]
        if len(matched_parts) < len(words) and "-".join(words) in boilerplate_names:
            parts.update(set(matched_parts) - CONTENT_PARTS or [LEARNED_PART])
        elif len(matched_parts) == len(words) or CONTENT_PARTS.issuperset(
            matched_parts
        ):
            parts.update(matched_parts)
        else:
            hinted_parts.update(matched_parts)
    return NameFeatures(tuple(sorted(stems)), parts, hinted_parts)


def _highest_priority_part(parts: set[str]) -> str:
    return next(part for part in (LEARNED_PART, *PART_WORDS) if part in parts)


def _get_ambiguity_reason(
    element: Element, outline: Outline, wrappers: set[Element]
) -> str | None:
    if element in wrappers:
        return "frame"
    is_section = (
        element.is_anchor
        and element.tag not in SEMANTIC_TAGS
        and outline.opening(element) == "heading"
    )
    return (
        "chapter"
        if is_section or (element.is_anchor and element.tag in HEADING_TAGS)
        else None
    )


def _find_content_wrappers(
    outline: Outline, name_features: dict[Element, NameFeatures]
) -> set[Element]:
    """Return the elements that wrap the main content.

    These are the ``main`` element, the article containing the headline, any element containing both the headline
    and most of the text, and all their ancestors. They are unlikely to be boilerplate regardless of their names,
    e.g. a form around the whole page or a wrapper named "sidebar-left".
    """
    elements = outline.page.elements
    headline = outline.headline()
    articles: dict[Element | None, Element | None] = {None: None}
    for element in elements:
        parts = name_features[element].parts if element in name_features else set()
        is_article = element.tag == "article" or {"article"} <= parts <= CONTENT_PARTS
        articles[element] = element if is_article else articles[element.parent]
    h1_article = next(
        filter(
            None, (articles[element] for element in elements if element.tag == "h1")
        ),
        None,
    )
    main = next((element for element in elements if element.tag == "main"), None)
    large_ancestors = {
        element
        for element in get_self_and_ancestors(headline)
        if 2 * outline.chars[element] > outline.chars[None]
    }
    return (
        get_self_and_ancestors(h1_article or articles[headline])
        | get_self_and_ancestors(main)
        | large_ancestors
    )
