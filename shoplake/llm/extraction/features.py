"""Feature extraction for each block, based on its ancestors, its text and its position on the page."""

import math
from collections import Counter
from collections.abc import Collection, Iterator
from typing import NamedTuple

from shoplake.llm.extraction.crf import Observation
from shoplake.llm.extraction.dom import Block, Element, Page
from shoplake.llm.extraction.names import CONTENT_PARTS, ElementContext, build_contexts
from shoplake.llm.extraction.outline import (
    CONTAINER_TAGS,
    Outline,
    get_self_and_ancestors,
)

# Keywords typical of notices, adverts and footers.
BOILERPLATE_KEYWORDS = [
    "©",
    "advertisement",
    "cookie",
    "copyright",
    "newsletter",
    "rights reserved",
    "sponsored",
    "subscribe",
]


class BlockLocation(NamedTuple):
    """A block's position relative to the main container (``zone``) and its category by zone and markup (``setting``)."""

    zone: str
    setting: str


def build_observations(
    page: Page, boilerplate_names: Collection[str] = ()
) -> list[Observation]:
    """Build one CRF observation per block: its relation to the previous block, and its features."""
    if not page.blocks:
        return []
    outline = Outline(page)
    contexts = build_contexts(outline, boilerplate_names)
    thread_elements = outline.threads()
    main_container = _find_main_container(page, contexts, outline, thread_elements)
    main_path = get_self_and_ancestors(main_container)
    branch_roots = _find_branch_roots(page, main_path)
    locations = list(_locate_blocks(page, contexts, main_container, branch_roots))
    page_parts = {
        context.inner
        for block in page.blocks
        if (context := contexts[block.element]).parts <= CONTENT_PARTS
    }
    h1_regions = {
        contexts[block.element].region
        for block in page.blocks
        if block.element.box.tag == "h1"
    }
    ambiguity_feature = (
        "rivals"
        if any(location.setting == "unclear" for location in locations)
        else "no rivals"
    )

    observations, previous = [], None
    for block, (zone, setting), layout_features in zip(
        page.blocks, locations, _layout_features(outline, thread_elements)
    ):
        context, box, branch = (
            contexts[block.element],
            block.element.box,
            branch_roots[block.element.box],
        )
        structural_features = [
            zone,
            ambiguity_feature,
            f"tag:{box.tag}",
            f"{context.inner}/headed:{context.region in h1_regions}",
            *layout_features,
        ]
        structural_features += [
            *_text_features(block),
            *[
                f"outside:{part}"
                for part in (page_parts & CONTENT_PARTS) - context.parts
            ],
        ]
        if zone != "core":
            structural_features += [
                f"{zone}/{box.tag}",
                f"branch links:{outline.link_grade(branch)}",
            ]
            structural_features += [
                f"branch depth:{min(box.depth - branch.depth, 3)}/{box.tag}",
                f"branch:{outline.opening(branch)}",
            ]
        features = [
            "bias",
            f"part:{context.inner}",
            f"part:{context.outer}>{context.inner}",
            f"part:{context.inner}/{box.tag}",
            f"part:{context.inner}/{zone}",
            *[f"under:{part}" for part in context.parts],
            *context.tags,
            *context.names,
            *context.outer_names,
            *_hint_features(block, context, zone, outline, main_path),
            setting,
            # Structural features matter more when markup and position are weak signals, so cross them with the setting.
            *[f"{setting}/{feature}" for feature in structural_features],
        ]
        if setting not in ("article", "furniture"):
            features += structural_features
        observations.append(
            (
                _classify_relation(previous, block.element, contexts, branch_roots),
                features,
            )
        )
        previous = block.element
    return observations


def _layout_features(
    outline: Outline, thread_elements: set[Element]
) -> Iterator[list[str]]:
    """Yield features for each block's enclosing container, thread membership and path from the headline."""
    containers = outline.divisions()
    headline = outline.headline()
    paths = outline.routes(headline) if headline else {}
    for index, block in enumerate(outline.page.blocks):
        box = block.element.box
        container = containers[box]
        features = [
            f"opens:{outline.opening(container)}",
            f"division links:{outline.link_grade(container)}",
        ]
        features += [f"thread:{box in thread_elements}"]
        if headline:
            (up, down), side = paths[box], (
                "before" if index < outline.first[headline] else "after"
            )
            path_feature = f"{side} {headline.tag}/up:{min(up, 2)}"
            features += [path_feature, f"{path_feature}/down:{min(down, 2)}"]
        yield features


def _locate_blocks(
    page: Page,
    contexts: dict[Element, ElementContext],
    main_container: Element,
    branch_roots: dict[Element, Element],
) -> Iterator[BlockLocation]:
    side = "before"
    for block in page.blocks:
        context = contexts[block.element]
        box = block.element.box
        branch = branch_roots[block.element.box]
        if branch is main_container or branch.parent is main_container:
            side = "after"
            zone = (
                "core"
                if box is branch or branch.tag not in CONTAINER_TAGS
                else "within"
            )
        else:
            zone = f"{side}{min(main_container.depth - branch.depth, 2)}"
        if not context.parts <= CONTENT_PARTS:
            yield BlockLocation(zone, "furniture")
        elif (
            context.inner == "article"
            and context.region is contexts[main_container].region
        ):
            yield BlockLocation(zone, "article")
        else:
            yield BlockLocation(zone, zone if zone in ("core", "within") else "unclear")


def _hint_features(
    block: Block,
    context: ElementContext,
    zone: str,
    outline: Outline,
    main_path: set[Element],
) -> list[str]:
    """Return features crossing an ambiguous ancestor name with the signals that support or contradict it."""
    if context.hint is None:
        return []
    part, reason, ancestor = context.hint
    signals = [
        "",
        part,
        zone,
        ancestor.tag,
        f"{outline.opening(ancestor)}/anchor:{ancestor.is_anchor}",
        f"links:{outline.link_grade(ancestor)}",
        f"depth:{min(block.element.box.depth - ancestor.depth, 2)}",
    ]
    return [
        f"hint:{reason}/around core:{ancestor in main_path}/{signal}"
        for signal in signals
    ]


def _find_main_container(
    page: Page,
    contexts: dict[Element, ElementContext],
    outline: Outline,
    thread_elements: set[Element],
) -> Element:
    """Return the container with the most prose.

    Text gets more weight if it is marked up as content, follows a headline or is outside any thread.
    """
    scores, headline_distance = Counter(), math.inf
    for block in page.blocks:
        context = contexts[block.element]
        box = block.element.box
        headline_distance = (
            0
            if box.tag == "h1" and not block.link_share
            else headline_distance + 1 + 3 * block.link_share
        )
        weight = (
            math.sqrt(len(block.text))
            * (1 - block.link_share)
            * (1 + 6 / (1 + headline_distance))
        )
        weight *= (
            (4 if context.inner else 1) if context.parts <= CONTENT_PARTS else 0.02
        )
        weight *= (0.2 if box in thread_elements else 1) * (0.3 if context.hint else 1)
        is_container = box is context.region or (
            box.tag in CONTAINER_TAGS and 2 * outline.chars[box] > outline.chars[None]
        )
        container = box.parent.box if box.parent and not is_container else box
        scores[container] += weight
        if container.parent:
            scores[container.parent.box] += weight / 2
    return max(scores, key=scores.get)


def _find_branch_roots(page: Page, main_path: set[Element]) -> dict[Element, Element]:
    """Map each element to the root of its subtree branching off ``main_path``.

    ``main_path`` runs from the document root to the main container. Elements on it map to themselves.
    """
    roots = {}
    for element in page.elements:
        roots[element] = (
            element
            if element in main_path or element.parent in main_path
            else roots[element.parent]
        )
    return roots


def _text_features(block: Block) -> list[str]:
    text = block.text
    link_bucket = round(4 * block.link_share)
    features = [f"length:{min(len(text).bit_length(), 10)}", f"links:{link_bucket}"]
    if text[-1] in ".!?…。":
        features.append("sentence")
    lower_text = text.lower()
    if keyword_features := [
        f"cue:{word}" for word in BOILERPLATE_KEYWORDS if word in lower_text
    ]:
        features += [*keyword_features, f"cue/{features[0]}"]
    return features


def _classify_relation(
    previous: Element | None,
    element: Element,
    contexts: dict[Element, ElementContext],
    branch_roots: dict[Element, Element],
) -> str:
    if previous is None:
        return "first"
    if contexts[previous].region is not contexts[element].region:
        return "other part"
    if previous.box.parent is element.box.parent:
        return "sibling"
    return (
        "same branch"
        if branch_roots[previous] is branch_roots[element]
        else "other branch"
    )
