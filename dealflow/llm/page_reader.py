"""Parse HTML into leaf text blocks and regions whose tags or attributes identify a page part."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser
from typing import NamedTuple

# Elements that start a new block, and elements whose content is never rendered as page text.
BLOCK_TAGS = frozenset(
    """address article aside blockquote caption center dd details dialog div dl dt fieldset figcaption figure footer
    form h1 h2 h3 h4 h5 h6 header hgroup legend li main menu nav ol p pre search section summary table td th tr
    ul""".split()
)
NON_TEXT_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)

# Inline elements that pages use to hide text or embed an advert.
HIDEABLE_TAGS = frozenset("a b em font i ins label small span strong sub sup".split())

SUBHEADING_TAGS = frozenset("h2 h3 h4 h5 h6".split())

# Keywords in tag names, roles, classes and ids that commonly identify each page part. Earlier parts take precedence.
PART_WORDS = {
    "comments": "comment comments reply replies respond responses discussion disqus feedback reviews",
    "advert": "ad ads adv advert adverts advertisement advertising banner sponsor sponsored promo promotion",
    "notice": "notice cookie cookies consent gdpr alert alertdialog dialog modal popup overlay newsletter subscribe",
    "form": "form search login signup",
    "sidebar": "aside sidebar side rail widget complementary related recommended popular trending share social",
    "menu": "nav navbar navigation menu menubar breadcrumb breadcrumbs pagination pager toolbar tags",
    "footer": "footer foot contentinfo copyright legal colophon",
    "header": "header masthead topbar logo",
    "content": "article main content post entry story prose",
}

# Full headings that introduce a page part. Covers English, plus German, French and Spanish for comments.
_PART_TITLE = re.compile(
    r"""[\W\d]*(?:
        (?P<comments>(?:(?:readers?['’]?|user|your|all|no)\ )?(?:comments?|replies|kommentare|commentaires|comentarios)
            |(?:leave|add|post)\ a\ (?:comment|reply)|(?<=\d\ )(?:responses?|thoughts?|comments?)(?:\ (?:to|on)\ .*)?)
        |(?P<advert>advertisements?|sponsored(?:\ \w+)?)
        |(?P<sidebar>(?:related|more|popular|recent)\ (?:posts|articles|stories)|share\ this(?:\ \w+)?)
    )[\W\d]*""",
    re.IGNORECASE | re.VERBOSE,
)

_PART_OF_WORD = {
    word: part for part, words in PART_WORDS.items() for word in words.split()
}
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)

# Prefixes and suffixes attached to a keyword without a separator, as in ``topnav`` and ``commentlist``.
_AFFIX = re.compile(
    r"^(?:top|bottom|left|right|page|site|main|sub|user)|(?:bar|box|list|area|body|text|wrap(?:per)?)$"
)

# A character reference with more digits than Python will convert to an integer.
_OVERLONG_CHAR_REF = re.compile(r"&#[0-9]{600,};?")

# Start tags that implicitly close an element whose end tag is omitted. Any block element closes a paragraph.
_IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "tr": {"tr"},
    "p": BLOCK_TAGS,
}
_IMPLICITLY_CLOSED_BY |= dict.fromkeys(["td", "th"], {"td", "th", "tr"})

# Elements that group blocks rather than format a single block.
_CONTAINERS = frozenset(
    "article aside center dialog div footer form header main nav section td".split()
)

# Elements whose tag determines their part regardless of content. Forms are excluded, since one may wrap a whole page.
_LANDMARKS = frozenset("aside dialog footer header menu nav search".split())


class Container(NamedTuple):
    """A grouping element. Those sharing ``outer`` and ``names`` form a sibling group, like paragraphs or comments."""

    number: int
    outer: int
    names: str


@dataclass(frozen=True, eq=False)
class Region:
    """Identically named elements in one ``parent`` region, labelled as a ``part`` and possibly also as content.

    ``by`` records the source of the label: a tag or role, a class, an id alone, or the region's opening heading.
    """

    parent: Region | None
    tag: str
    part: str
    is_content: bool
    by: str
    words: frozenset[str]


class Element(NamedTuple):
    tag: str
    ancestry: frozenset[str]
    region: Region
    container: Container
    unseen: bool


class Leaf(NamedTuple):
    """A block's innermost ``element``, its ``text``, and the number of characters inside links (``linked``)."""

    element: Element
    text: str
    linked: int


def parse_page(html: str) -> tuple[list[Leaf], list[Region]]:
    """Return the non-empty blocks in document order, and the regions with each parent before its children."""
    return _LeafParser().read(html)


def tokenize_names(names: str) -> frozenset[str]:
    return frozenset(map(str.lower, _NAME_WORD.findall(names)))


def _infer_parts_from_names(names: str) -> set[str | None]:
    return {
        _PART_OF_WORD.get(word) or _PART_OF_WORD.get(_AFFIX.sub("", word))
        for word in tokenize_names(names)
    }


def _is_block(tag: str) -> bool:
    """Return whether ``tag`` is a block element or a custom element naming a page part, such as ``site-footer``."""
    return tag in BLOCK_TAGS or (
        "-" in tag and not _PART_OF_WORD.keys().isdisjoint(tag.split("-"))
    )


def _is_hidden(attributes: dict[str, str | None]) -> bool:
    return "hidden" in attributes or bool(
        _HIDDEN_STYLE.search(attributes.get("style") or "")
    )


def _is_inline_boilerplate(attributes: dict[str, str | None]) -> bool:
    """Return whether an inline element is hidden or an advert. Ignores the id, which may be just a link target."""
    return _is_hidden(attributes) or (
        "class" in attributes
        and "advert" in _infer_parts_from_names(attributes["class"] or "")
    )


class _LeafParser(HTMLParser):
    """HTML parser that collects leaves and regions, tolerating missing and unmatched tags."""

    CDATA_CONTENT_ELEMENTS = ("script", "style", "textarea")

    def read(self, html: str) -> tuple[list[Leaf], list[Region]]:
        self._regions, self._titled = {}, {}
        root = self._region(None, "body", "none", False, "tag", frozenset())
        self._open, self._open_tags = [
            Element("body", frozenset(), root, Container(0, -1, ""), False)
        ], Counter()
        self._leaves, self._pieces, self._linked, self._in_link, self._containers = (
            [],
            [],
            0,
            False,
            0,
        )
        # Anything still buffered after the trailing newline is an unterminated tag or comment, with no visible text.
        self.feed(_OVERLONG_CHAR_REF.sub("\N{REPLACEMENT CHARACTER}", html) + "\n")
        self._end_block()
        return self._leaves, list(self._regions.values())

    def parse_html_declaration(self, start: int) -> int:
        return self.parse_bogus_comment(start)

    def updatepos(self, start: int, end: int) -> int:
        """Skip line number tracking, which is not needed."""
        return end

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in HIDEABLE_TAGS:
            self._in_link |= tag == "a"
            # Track only inline boilerplate, plus nested tags of the same name so text resumes at the matching end tag.
            if self._open_tags[tag] or (attrs and _is_inline_boilerplate(dict(attrs))):
                self._push(self._open[-1]._replace(tag=tag, unseen=True))
        elif tag == "br":
            self.handle_data(" ")
        elif tag == "hr":
            self._end_block()
        elif tag in NON_TEXT_TAGS:
            self._push(self._open[-1]._replace(tag=tag, unseen=True))
        elif _is_block(tag):
            self.handle_endtag("title")
            self._end_block()
            while self._is_ended_by(tag):
                self._pop()
            if tag == "h1" or tag in SUBHEADING_TAGS:
                self._end_titled_part(tag)
            self._push(self._child(tag, dict(attrs)))

    def handle_endtag(self, tag: str) -> None:
        if tag == "a":
            self._in_link = False
        if self._open_tags[tag]:
            if _is_block(tag):
                self._end_block()
            while self._pop() != tag:
                pass

    def handle_data(self, data: str) -> None:
        if not self._open[-1].unseen:
            self._pieces.append(data)
            self._linked += len(data) * self._in_link

    def _is_ended_by(self, tag: str) -> bool:
        innermost = self._open[-1].tag
        return tag in _IMPLICITLY_CLOSED_BY.get(innermost, ()) or (
            innermost in HIDEABLE_TAGS and self._open_tags["p"] > 0
        )

    def _child(self, tag: str, attributes: dict[str, str | None]) -> Element:
        _, ancestry, region, container, hidden = self._open[-1]
        parts_by_source, words = {
            "tag": set(map(_PART_OF_WORD.get, tag.split("-")))
        }, frozenset()
        if attributes:
            classes, element_id, role, itemprop, label = (
                attributes.get(name) or ""
                for name in ("class", "id", "role", "itemprop", "aria-label")
            )
            # Ignore labels longer than two words: they are titles and do not identify the part.
            names = {
                "role": role,
                "class": f"{classes} {itemprop} {label * (label.count(' ') < 2)}",
                "id": element_id,
            }
            parts_by_source |= {
                source: _infer_parts_from_names(name) for source, name in names.items()
            }
        part = next(
            (
                part
                for part in PART_WORDS
                for parts in parts_by_source.values()
                if part in parts
            ),
            None,
        )
        if part:
            source = next(
                source for source, parts in parts_by_source.items() if part in parts
            )
            if source in ("class", "id"):
                words = tokenize_names(names[source])
            else:
                source = "tag" if source == "role" or tag in _LANDMARKS else "class"
            region = self._region(
                region,
                tag,
                part,
                any("content" in parts for parts in parts_by_source.values()),
                source,
                words,
            )
        if (
            tag in _CONTAINERS
            or "-" in tag
            or (part not in (None, "content") and tag not in SUBHEADING_TAGS)
        ):
            container = self._container(container, attributes.get("class") or "")
        return Element(
            tag,
            ancestry | {f"tag:{tag}"},
            region,
            container,
            hidden or _is_hidden(attributes),
        )

    def _region(self, *fields: object) -> Region:
        return self._regions.setdefault(fields, Region(*fields))

    def _container(self, parent: Container, names: str) -> Container:
        self._containers += 1
        return Container(self._containers, parent.number, names)

    def _begin_titled_part(self, part: str) -> None:
        """Start a new region and container for the current heading and the rest of its parent's content."""
        parent, heading = self._open[-2:]
        region = self._region(
            parent.region, heading.tag, part, False, "title", frozenset()
        )
        container = self._container(parent.container, part)
        self._titled.setdefault(len(self._open) - 1, (heading.tag, parent))
        self._open[-2:] = [
            element._replace(region=region, container=container)
            for element in (parent, heading)
        ]

    def _end_titled_part(self, heading_tag: str) -> None:
        """Close a part started by a heading on reaching a sibling heading of the same or higher rank."""
        if (
            len(self._open) in self._titled
            and heading_tag <= self._titled[len(self._open)][0]
        ):
            _, self._open[-1] = self._titled.pop(len(self._open))

    def _push(self, element: Element) -> None:
        self._open.append(element)
        self._open_tags[element.tag] += 1

    def _pop(self) -> str:
        self._titled.pop(len(self._open), None)
        tag = self._open.pop().tag
        self._open_tags[tag] -= 1
        return tag

    def _end_block(self) -> None:
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                if self._open[-1].tag in SUBHEADING_TAGS and (
                    title_match := _PART_TITLE.fullmatch(text)
                ):
                    self._begin_titled_part(title_match.lastgroup)
                self._leaves.append(Leaf(self._open[-1], text, self._linked))
                self._in_link = False
            self._pieces, self._linked = [], 0
