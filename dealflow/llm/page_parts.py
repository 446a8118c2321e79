"""Assign each text block to a page part based on the tags, classes and ids of its enclosing regions.

Names can be misleading: ``sidebar-right`` may wrap a whole page, and ``rail-bridge-approved`` may be an article about a
bridge. Features therefore also describe each named region's contents. A region that encloses the main content, or is a
section of it, has its inferred part overridden.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Mapping, Sequence
from math import log2
from typing import NamedTuple

from dealflow.llm.page_reader import (
    SUBHEADING_TAGS,
    PART_WORDS,
    Leaf,
    Region,
    tokenize_names,
)

# Features that place a block outside the article. A header may belong to the article, and a form may wrap the page.
BOILERPLATE_FEATURES = frozenset(f"part:{part}" for part in PART_WORDS) - {
    "part:content",
    "part:header",
    "part:form",
}

# Keywords from ``PART_WORDS`` that are rarely the topic of an article section.
_STRONG_BOILERPLATE_WORDS = frozenset(
    """comment comments replies respond disqus ad ads advert adverts advertisement sponsored promo newsletter subscribe
    sidebar widget related recommended share nav breadcrumb breadcrumbs pagination footer""".split()
)

_CONTENT_OR_NONE = frozenset(("none", "content"))

# Score adjustments for main content candidates. One point is equivalent to doubling the prose length.
_HEADLINE = 4
_LANDMARK = 3
_OTHER_NAME = -3
_COMMENTS = -2

# Maximum number of characters of unrelated text between a headline and its article.
_MAX_HEADLINE_DISTANCE = 400


class BlockContext(NamedTuple):
    """Features of a block's enclosing regions (``marks``), its ``nearest`` part and its content nesting depth."""

    marks: frozenset[str] = frozenset()
    nearest: str = "none"
    content_depth: int = 0


def get_block_contexts(
    leaves: Sequence[Leaf], regions: Sequence[Region]
) -> list[BlockContext]:
    """Return the context of each of a page's ``leaves``."""
    zones = {}
    for region in regions:
        zones[region] = zones[region.parent] if region.part == "content" else region
    leaves_by_zone: dict[Region, list[Leaf]] = {}
    prose_lengths = Counter()
    headline_counts = Counter()
    for leaf in leaves:
        leaves_by_zone.setdefault(zones[leaf.element.region], []).append(leaf)
        prose_lengths[leaf.element.region] += _prose(leaf)
        headline_counts[leaf.element.region] += leaf.element.tag == "h1"
    for region in reversed(regions[1:]):
        prose_lengths[region.parent] += prose_lengths[region]
        headline_counts[region.parent] += headline_counts[region]

    summaries = {
        region: f"share:{4 * prose_lengths[region] // max(1, prose_lengths[regions[0]])}/headline:{headline_counts[region] > 0}"
        for region in regions
    }
    contexts = _build_region_contexts(regions, summaries, {})
    overrides = dict.fromkeys(_find_content_wrappers(leaves, zones), "wrapper")
    for zone, zone_leaves in leaves_by_zone.items():
        if (
            zone.parent
            and zone not in overrides
            and _is_content_section(zone, zone_leaves, contexts[zone.parent])
        ):
            overrides[zone] = "chapter"
    if overrides:
        contexts = _build_region_contexts(regions, summaries, overrides)
    return [contexts[leaf.element.region] for leaf in leaves]


def _build_region_contexts(
    regions: Sequence[Region],
    summaries: Mapping[Region, str],
    overrides: Mapping[Region, str],
) -> dict:
    contexts = {regions[0]: BlockContext()}
    for region in regions[1:]:
        features, nearest, depth = contexts[region.parent]
        if region.tag == "main":
            # The <main> element is never boilerplate, regardless of how it or its ancestors are named.
            features = features & {"part:form"} | {"part:content"}
            nearest = "content"
        elif region in overrides:
            nearest = "content" if region.is_content else nearest
            features |= {
                f"{overrides[region]}/{summaries[region]}",
                *["part:content"] * region.is_content,
            }
        else:
            nearest = region.part
            source_feature = (
                f"named/{summaries[region]}"
                if region.by in ("class", "id")
                else f"declared_by:{region.by}"
            )
            features |= {f"part:{nearest}", *[source_feature] * (nearest != "content")}
        contexts[region] = BlockContext(features, nearest, depth + region.is_content)
    return contexts


def _find_content_wrappers(
    leaves: Sequence[Leaf], zones: Mapping[Region, Region]
) -> list[Region]:
    """Return the regions labelled as non-content that enclose the most article-like group of containers."""
    enclosing_parts = {None: frozenset()}
    explicit_boilerplate = set()
    for region in zones:
        enclosing_parts[region] = (
            frozenset()
            if region.tag == "main"
            else enclosing_parts[region.parent] | {region.part} - _CONTENT_OR_NONE
        )
        if region.parent in explicit_boilerplate or (
            region.by in ("tag", "title") and region.part not in _CONTENT_OR_NONE
        ):
            explicit_boilerplate.add(region)

    prose_lengths = Counter()
    scores = {}
    headline = None
    remaining_chars = 0
    for leaf in leaves:
        tag, ancestry, region, container, _ = leaf.element
        if tag == "h1":
            headline = leaf.element
            remaining_chars = _MAX_HEADLINE_DISTANCE
        elif _prose(leaf) and region not in explicit_boilerplate:
            # Boost prose that closely follows a headline, and don't penalize parts that also enclose that headline.
            penalized_parts = enclosing_parts[region] - (
                enclosing_parts[headline.region] if remaining_chars > 0 else frozenset()
            )
            score = (
                _HEADLINE * (remaining_chars > 0)
                + _OTHER_NAME * len(penalized_parts)
                + _COMMENTS * ("comments" in penalized_parts)
            )
            score += _LANDMARK * (not ancestry.isdisjoint(("tag:article", "tag:main")))
            group = zones[region], region, container.names
            prose_lengths[group], scores[group] = prose_lengths[group] + _prose(
                leaf
            ), max(score, scores.get(group, score))
            remaining_chars = remaining_chars - _prose(leaf) if penalized_parts else 0
        elif (
            leaf.linked >= len(leaf.text)
            and remaining_chars > 0
            and "tag:article" not in headline.ancestry
        ):
            remaining_chars = 0
    zone = max(
        prose_lengths,
        key=lambda group: log2(prose_lengths[group]) + scores[group],
        default=[None],
    )[0]
    wrappers = []
    while zone and zone.parent:
        wrappers.append(zone)
        zone = zones[zone.parent]
    return wrappers


def _is_content_section(
    zone: Region, leaves: Sequence[Leaf], parent_context: BlockContext
) -> bool:
    """Return whether a region is a prose section of the content whose class or id just reflects its topic."""
    if zone.by not in ("class", "id") or not parent_context.content_depth:
        return False
    first = leaves[0]
    matches_heading = (
        first.element.tag in SUBHEADING_TAGS
        and bool(zone.words)
        and zone.words <= tokenize_names(first.text)
    )
    is_anchor = zone.by == "id" and (
        zone.tag == "section" or zone.tag in SUBHEADING_TAGS
    )
    if not (
        matches_heading
        or (is_anchor and _STRONG_BOILERPLATE_WORDS.isdisjoint(zone.words))
    ):
        return False
    # Article subsections each have a heading, unlike the entries in a comment thread.
    containers = {
        leaf.element.container for leaf in leaves if leaf.element.tag == "p"
    } - {first.element.container}
    all_have_headings = containers <= {
        leaf.element.container for leaf in leaves if leaf.element.tag in SUBHEADING_TAGS
    }
    return all_have_headings and 3 * sum(leaf.linked for leaf in leaves) < sum(
        len(leaf.text) for leaf in leaves
    )


def _prose(leaf: Leaf) -> int:
    is_heading = leaf.element.tag == "h1" or leaf.element.tag in SUBHEADING_TAGS
    return 0 if is_heading else max(0, len(leaf.text) - leaf.linked)
