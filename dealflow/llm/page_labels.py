"""Generate labelled training pages from an unannotated crawl.

Pages that mark up their article provide weak labels. Training on those alone would overfit to a few sites' markup, so
their text is also used to generate synthetic pages in many common layouts, where the article's position is known. Some
layouts use misleading class names and ids, so the model learns how reliable those names are.
"""

from __future__ import annotations

from collections.abc import Sequence
from html import escape
from random import Random

from dealflow.llm.page_blocks import Block
from dealflow.llm.page_parts import BOILERPLATE_FEATURES
from dealflow.llm.page_reader import PART_WORDS

_NON_ARTICLE_FEATURES = BOILERPLATE_FEATURES | {"nearest:form", "teaser:True"}
_SEMANTIC_TAGS = {
    "menu": "nav",
    "header": "header",
    "footer": "footer",
    "sidebar": "aside",
    "form": "form",
}
_MISLEADING_WORDS = [
    word
    for part, words in PART_WORDS.items()
    if part != "content"
    for word in words.split()
]


def labels_from_markup(blocks: Sequence[Block]) -> list[bool]:
    """Flag the blocks inside ``article`` (falling back to ``main``), excluding boilerplate, forms and teasers."""
    for landmark in ("tag:article", "tag:main"):
        labels = [
            landmark in block.features
            and _NON_ARTICLE_FEATURES.isdisjoint(block.features)
            for block in blocks
        ]
        if any(labels):
            break
    return labels


class PageComposer:
    """Generates a page from ``words`` in a random layout that uses semantic tags, descriptive class names or neither.

    ``misleading_share`` is the fraction of elements wrapping the article whose class or id suggests a non-content part.
    """

    def __init__(
        self, words: Sequence[str], seed: int, misleading_share: float = 0.0
    ) -> None:
        self._words, self._random = words, Random(seed)
        self._style = self._random.choice(
            ["semantic", "semantic", "classes", "classes", "bare"]
        )
        self._box = self._random.choice(
            ["<div>{}</div>"] * 3 + ["<table><tr><td>{}</table>"]
        )
        self._declared = self._chance(0.8)
        self._paragraphs = self._random.choice(["plain"] * 6 + ["divs", "wrapped"])
        self._article_lines: list[str] = []
        self._unnamed_share = 0.0
        self._misleading_share = misleading_share

    def compose(self) -> tuple[str, str]:
        """Generate the page and return its HTML and main text."""
        article = self._article()
        if self._declared:
            self._unnamed_share = self._random.choice([0.0, 0.3, 1.0])
        top = self._some(
            self._notice, self._header, self._menu, self._advert, self._form
        )
        before_article = self._some(self._menu, self._sidebar, chance=0.2)
        after_article = self._some(
            self._advert, self._comments, self._sidebar, self._form
        )
        after_article += self._some(self._further_reading, chance=0.2)
        main_section = self._misnamed(
            before_article + self._misnamed(article) + after_article
        )
        if self._chance(0.4):
            main_section = self._part("content", main_section, "main")
        page = (
            top
            + main_section
            + self._some(self._footer, chance=0.9)
            + self._some(self._notice, chance=0.2)
        )
        if self._chance(0.3):
            # Some sites wrap the whole page in a form.
            page = (
                self._part("form", page)
                if self._declared and self._chance(0.2)
                else f"<div>{page}</div>"
            )
        return self._misnamed(page), "\n".join(self._article_lines)

    def _article(self) -> str:
        if self._paragraphs != "plain":
            return self._boxed_article()
        if self._style == "semantic" and self._chance(0.06):
            return f"<article>{self._line('span', 1, 30)}</article>"
        title = self._line("h1", 3, 12) if self._chance(0.85) else ""
        if title and self._style != "bare" and self._chance(0.2):
            title = self._part("header", title)
        body = self._line(
            "span" if self._declared and self._chance(0.1) else "p", *self._lead_words()
        )
        body += "".join(self._passage() for _ in range(self._random.randint(-2, 10)))
        if self._style != "bare" and self._chance(0.25):
            body = self._part("content", body, "section")
        elif self._style != "bare" and self._declared:
            body = self._misnamed(body)
        ending = (
            self._some(self._footer, self._comments, chance=0.2)
            if self._style != "bare"
            else ""
        )
        if not self._declared:
            return (
                f"<div>{title}{body}{ending}</div>"
                if self._chance(0.6)
                else title + body + ending
            )
        return self._part(
            "content",
            title + body + ending,
            self._random.choice(["article", "article", "main"]),
        )

    def _boxed_article(self) -> str:
        """Generate an article with each paragraph wrapped in its own container."""
        title = self._line(self._random.choice(["h1", "h1", "h1", "h2", "div"]), 3, 12)
        tag = "p" if self._paragraphs == "wrapped" else "span"
        wrapper = self._misnamed("<div>{}</div>")
        body = "".join(
            wrapper.format(self._line(tag, 10, 120))
            for _ in range(self._random.randint(2, 8))
        )
        return (
            self._part("content", title + body, "article")
            if self._chance(0.3)
            else f"<div>{title}{body}</div>"
        )

    def _lead_words(self) -> tuple[int, int]:
        return (
            (1, 10)
            if self._declared and self._style != "bare" and self._chance(0.2)
            else (15, 120)
        )

    def _passage(self) -> str:
        match self._random.choice(
            ["p"] * 7 + "loose short heading list quote table inset chapter".split()
        ):
            case "loose" if self._declared:
                return f"<hr>{self._line('span', 5, 120)}<hr>"
            case "short":
                return self._line(
                    self._random.choice(["p", "p", "pre", "figcaption"]), 1, 8
                )
            case "heading":
                return self._line(
                    self._random.choice(["h2", "h3", "h4"]), 1, 9
                ) + self._line("p", 10, 90)
            case "chapter" if self._style != "bare" and self._declared:
                title = f"{self._random.choice(_MISLEADING_WORDS)} in theory"
                self._article_lines.append(title)
                paragraphs = self._repeat(lambda: self._line("p", 5, 120))
                return f'<section id="{title.replace(" ", "-")}"><h2>{title}</h2>{paragraphs}</section>'
            case "list":
                tag = self._random.choice(["ul", "ol"])
                return f"<{tag}>{self._repeat(lambda: self._line('li', 1, 25))}</{tag}>"
            case "quote":
                return f"<blockquote>{self._line('p', 5, 50)}</blockquote>"
            case "table" if self._style != "bare":
                return f"<table><tr>{self._line('th', 1, 3)}{self._repeat(lambda: self._line('td', 1, 6))}</tr></table>"
            case "inset" if self._style != "bare":
                return self._random.choice(
                    [self._advert, self._sidebar, self._notice, self._form, self._menu]
                )()
        return self._line(
            "div" if self._style != "bare" and self._chance(0.08) else "p", 5, 140
        )

    def _line(self, tag: str, min_words: int, max_words: int) -> str:
        """Generate an article block, sometimes containing a link, and append its text to the main text."""
        words = self._prose(
            min_words, max_words, sentence=tag not in ("h1", "h2", "h3", "h4")
        ).split()
        self._article_lines.append(" ".join(words))
        n_link_words = self._random.randint(1, 4) if self._chance(0.15) else 0
        return f"<{tag}><a>{escape(' '.join(words[:n_link_words]))}</a> {escape(' '.join(words[n_link_words:]))}</{tag}>"

    def _header(self) -> str:
        site_name = self._text(self._random.choice(["h1", "h2", "div", "a"]), 1, 5)
        return self._part(
            "header",
            site_name + self._some(lambda: self._text("p", 3, 14), self._links),
        )

    def _menu(self) -> str:
        return self._part(
            "menu",
            self._some(lambda: self._text("h2", 1, 2), chance=0.2) + self._links(),
        )

    def _sidebar(self) -> str:
        return self._part(
            "sidebar",
            self._some(
                lambda: self._text("h3", 1, 4), self._links, self._teaser, chance=0.7
            ),
        )

    def _teaser(self) -> str:
        as_article = self._style == "semantic" and self._chance(0.3)
        return f"<article>{self._blurb()}</article>" if as_article else self._blurb()

    def _further_reading(self) -> str:
        tag = "article" if self._style == "semantic" else "div"
        teasers = self._repeat(
            lambda: f"<{tag}><h3>{self._text('a', 3, 9)}</h3>{self._text('p', 8, 25)}</{tag}>"
        )
        return f"<div>{teasers}</div>"

    def _advert(self) -> str:
        if self._style != "bare" and self._chance(0.15):
            return self._text("p", 4, 60).replace("<p>", '<p class="ad">')
        return self._part(
            "advert", self._blurb() + self._some(lambda: self._text("a", 1, 4))
        )

    def _notice(self) -> str:
        return self._part(
            "notice", self._blurb() + self._some(lambda: self._text("a", 1, 3))
        )

    def _form(self) -> str:
        return self._part("form", self._some(self._blurb) + self._text("label", 1, 4))

    def _footer(self) -> str:
        notice = self._random.choice(["<p>© {}</p>", "© {}"]).format(
            self._text("span", 1, 12)
        )
        return self._part(
            "footer", self._some(self._links, self._blurb, lambda: notice)
        )

    def _comments(self) -> str:
        tag = (
            self._random.choice(["div", "li", "article"])
            if self._style != "bare"
            else "div"
        )
        use_content_class = self._style != "bare" and self._chance(0.3)

        def build_comment() -> str:
            body = self._blurb() + self._some(self._blurb, chance=0.3)
            body = f'<div class="content">{body}</div>' if use_content_class else body
            return f"<{tag}>{self._some(lambda: self._text('div', 1, 4), chance=0.7)}{body}</{tag}>"

        if self._chance(0.15):
            return f"<section><h2>Comments</h2>{self._repeat(self._random.choice([build_comment, self._blurb]))}</section>"
        return self._part(
            "comments",
            self._some(lambda: self._text("h3", 1, 3)) + self._repeat(build_comment),
            "section",
        )

    def _links(self) -> str:
        if self._chance(0.3):
            return self._repeat(lambda: f"{self._text('a', 1, 3)} ")
        return f"<ul>{self._repeat(lambda: '<li>' + self._text('a', 1, 7))}</ul>"

    def _blurb(self) -> str:
        return self._text(
            self._random.choice(["p", "p", "span"]),
            4,
            25 if self._style == "bare" else 100,
        )

    def _part(self, part: str, inner_html: str, tag: str = "div") -> str:
        if self._style == "bare" or self._chance(self._unnamed_share):
            return self._box.format(inner_html)
        if part != "form" and self._chance(0.15):
            inner_html = f'<div class="content">{inner_html}</div>'
        tag = _SEMANTIC_TAGS.get(part, tag) if self._style == "semantic" else "div"
        attributes = (
            f' class="{PART_WORDS[part].split()[0]}"'
            if tag in ("div", "section")
            else ""
        )
        if part == "content" and self._chance(self._misleading_share):
            attributes += f' id="{self._random.choice(_MISLEADING_WORDS)}-explained"'
        return f"<{tag}{attributes}>{inner_html}</{tag}>"

    def _misnamed(self, inner_html: str) -> str:
        """Randomly wrap article content in a div whose class name suggests a non-content part."""
        if not self._chance(self._misleading_share):
            return inner_html
        return f'<div class="{self._random.choice(_MISLEADING_WORDS)}-wide">{inner_html}</div>'

    def _text(self, tag: str, min_words: int, max_words: int) -> str:
        return f"<{tag}>{escape(self._prose(min_words, max_words, sentence=max_words > 10))}</{tag}>"

    def _prose(self, min_words: int, max_words: int, sentence: bool) -> str:
        words = self._random.choices(
            self._words, k=self._random.randint(min_words, max_words)
        )
        return " ".join(words) + "." * self._chance(0.85 if sentence else 0.1)

    def _some(self, *builders, chance: float = 0.5) -> str:
        return "".join(builder() for builder in builders if self._chance(chance))

    def _repeat(self, builder) -> str:
        return "".join(builder() for _ in range(self._random.randint(1, 5)))

    def _chance(self, probability: float) -> bool:
        return self._random.random() < probability
