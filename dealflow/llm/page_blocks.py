"""Split a web page into leaf text blocks, each with features derived from its DOM ancestors and its text."""

from __future__ import annotations

from collections import Counter, defaultdict
from typing import NamedTuple

from dealflow.llm.page_parts import BOILERPLATE_FEATURES, get_block_contexts
from dealflow.llm.page_reader import SUBHEADING_TAGS, Container, parse_page


class Block(NamedTuple):
    text: str
    features: list[str]


def extract_page_blocks(html: str) -> list[Block]:
    """Return the non-empty blocks in document order, with HTML entities decoded and whitespace collapsed."""
    leaves, regions = parse_page(html)
    leaves_with_context = list(zip(leaves, get_block_contexts(leaves, regions)))
    prose_chars, series_chars, h1_ids, teaser_ids, sibling_features = (
        Counter(),
        Counter(),
        set(),
        set(),
        defaultdict(set),
    )
    for (element, text, link_chars), context in leaves_with_context:
        container_id, parent_id, names = element.container
        if element.tag == "h1":
            h1_ids.add(container_id)
        elif (
            element.tag in SUBHEADING_TAGS
            and link_chars >= len(text)
            and container_id not in prose_chars
        ):
            teaser_ids.add(container_id)
        block_chars = max(0, len(text) - link_chars) * (
            context.nearest in ("none", "content")
        )
        prose_chars[container_id] += block_chars
        series_chars[parent_id, names] += block_chars
        sibling_features[container_id].add(
            "beside:links"
            if link_chars >= len(text) - 8 and link_chars
            else f"beside:{element.tag}"
        )
        sibling_features[container_id].update(["beside:copyright"] * ("©" in text))
    max_prose_chars = max(prose_chars.values(), default=0)
    max_series_chars = max(series_chars.values(), default=0)
    # A container that starts with a linked heading is a teaser for another page, unless it is the best content candidate.
    has_headline = any(
        2 * prose_chars[container_id] >= max_prose_chars for container_id in h1_ids
    )
    teaser_ids = {
        container_id
        for container_id in teaser_ids - h1_ids
        if has_headline or prose_chars[container_id] < max_prose_chars
    }
    content_leaves = [
        (element, context)
        for (element, _, _), context in leaves_with_context
        if context.nearest == "content"
        and BOILERPLATE_FEATURES.isdisjoint(context.marks)
        and element.container.number not in teaser_ids
    ]
    has_content_markup = bool(content_leaves)
    max_depth = max((context.content_depth for _, context in content_leaves), default=0)
    has_article = any(
        "tag:article" in element.ancestry for element, _ in content_leaves
    )
    blocks = []
    total_chars = max(1, prose_chars.total())
    prev_container = None
    for (element, text, link_chars), context in leaves_with_context:
        container_id, parent_id, names = element.container
        container_chars = prose_chars[container_id]
        headline = (
            "own"
            if container_id in h1_ids
            else "outer" if parent_id in h1_ids else bool(h1_ids)
        )
        features = [
            *element.ancestry,
            *context.marks,
            *(sibling_features[container_id] if container_id else ()),
            f"leaf:{element.tag}",
            f"nearest:{context.nearest}",
            f"nearest:{context.nearest}/declared:{has_content_markup}/inside:{'part:content' in context.marks}",
            f"innermost_content:{has_content_markup and context.content_depth >= max_depth}",
            f"outside_article:{has_article and 'tag:article' not in element.ancestry}",
            f"furniture:{not BOILERPLATE_FEATURES.isdisjoint(context.marks)}",
            f"prose_share:{4 * container_chars // total_chars}",
            f"richest:{0 < container_chars == max_prose_chars}",
            f"richest:{0 < container_chars == max_prose_chars}/headline:{headline}/nearest:{context.nearest in ('none', 'content')}",
            f"richest_series:{0 < series_chars[parent_id, names] == max_series_chars}/headline:{headline}",
            f"step:{_container_transition(prev_container, element.container)}/headline:{headline}",
            f"teaser:{container_id in teaser_ids}",
            f"length:{min(len(text).bit_length(), 9)}",
            f"linked:{min(4 * link_chars // len(text), 3)}",
            f"sentence:{text[-1] in '.!?。'}",
            f"copyright:{'©' in text}",
        ]
        blocks.append(Block(text, features))
        prev_container = element.container
    return blocks


def _container_transition(previous: Container | None, current: Container) -> str:
    """Classify the DOM relationship between the containers of two consecutive blocks."""
    if previous is None or previous.number == current.outer:
        return "down"
    if previous.outer == current.outer:
        return (
            "none"
            if previous == current
            else "along" if previous.names == current.names else "aside"
        )
    return "away"
