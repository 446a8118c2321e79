"""Tests for main-text extraction from HTML. All pages are synthetic."""

from __future__ import annotations

import re
from itertools import pairwise, product

import numpy as np
import pytest
from hypothesis import given, settings, strategies

from dealflow.llm.crf import ChainCrf, marginals
from dealflow.llm.extraction import (
    extract_main_text,
    label_blocks,
    main_text,
    train_extractor,
    train_extractor_on_crawl,
)
from dealflow.llm.page_blocks import extract_page_blocks
from dealflow.llm.page_labels import PageComposer
from dealflow.llm.page_reader import PART_WORDS
from tests.llm.corpus import generate_text, with_conflicting_columns
from tests.support import assert_same_rows, create_df

PAGE_SCHEMA = "page_id bigint, url string, html string"
FIRST, SECOND, THIRD, OTHER = (f"{generate_text(seed, 45)}." for seed in range(4))
ARTICLE_HTML = f"<h1>The headline</h1><p>{FIRST}</p><h2>A part</h2><p>{SECOND}</p><p>Short.</p><p>{THIRD}</p>"
ARTICLE_TEXT = f"The headline\n{FIRST}\nA part\n{SECOND}\nShort.\n{THIRD}"
NAV_LINKS_HTML = '<ul><li><a href="/">Home</a><li><a href="/a">About us</a><li><a href="/b">Contact</a></ul>'

LAYOUTS = {
    "semantic": f"""<header><h1>Site</h1><nav>{NAV_LINKS_HTML}</nav></header><div class="cookie-banner"><p>{OTHER}</p></div>
        <main><article>{ARTICLE_HTML}</article><section id="comments"><h2>Replies</h2><article><p>{OTHER}</p></article>
        </section></main><aside><p>{OTHER}</p></aside><form><label>Mail</label><input></form><footer>Bye</footer>""",
    "classes": f"""<div id="top-menu">{NAV_LINKS_HTML}</div><div class="page has-sidebar"><div class="postBody">{ARTICLE_HTML}</div>
        <div class="commentList"><div class="content"><p>{OTHER}</p><p>{OTHER}</p></div></div>
        <div class="sidebar"><h3>More</h3>{NAV_LINKS_HTML}</div></div><div class="site_footer">Imprint</div>""",
    "bare": f"""<div class="x1">{NAV_LINKS_HTML}</div><div class="x2">We use cookies.</div><div class="x3">{ARTICLE_HTML}</div>
        <div class="x4"><div><p>Nice post, thank you.</p></div><div><p>{OTHER}</p></div></div><div>© Site</div>""",
    "unnamed parts": f"<div>{NAV_LINKS_HTML}</div><div><p>{OTHER}</div><article>{ARTICLE_HTML}</article><p>{OTHER}<p>{OTHER}",
    "table": f"<table><tr><td>{NAV_LINKS_HTML}<td>{ARTICLE_HTML}<tr><td>© Site and others</table>",
    "insets": "<article>"
    + ARTICLE_HTML.replace(
        "<h2>", f'<div class="ad-slot"><p>{OTHER}</p></div><aside>{OTHER}</aside><h2>'
    )
    + f'<div class="share">{NAV_LINKS_HTML}</div><footer>Filed under news</footer></article>',
    "wrapped in a form": f'<form id="page"><nav>{NAV_LINKS_HTML}</nav><article>{ARTICLE_HTML}</article><footer>Bye</footer></form>',
    "custom elements": f"<cookie-notice><p>{OTHER}</p></cookie-notice><article>"
    + ARTICLE_HTML.replace(
        "<h2>", f"<inline-ad><p>{OTHER}</p></inline-ad><h2>"
    ).replace("Short", "<my-tip>Short</my-tip>")
    + f"<reader-comments><p>{OTHER}</p></reader-comments></article><site-footer>{OTHER}</site-footer>",
    "hidden words": ARTICLE_HTML.replace(
        "Short", 'Sh<span style="display: none">buy <span>it</span> now</span>ort'
    ).replace("</p><h2>", '<a href="/x" hidden>never closed<h2>'),
    "wrappers named after the layout": f"""<div class="content-sidebar-wrap"><div class="right-rail"><main>
        <article class="post comments-open">{ARTICLE_HTML}</article></main></div><aside>{OTHER}</aside></div>""",
    "run-together names": f"""<div id="topnav">{NAV_LINKS_HTML}</div><div id="cookiebar"><p>{OTHER}</div>
        <div id="maincontent">{ARTICLE_HTML}</div><div id="commentlist">{f"<p>{OTHER}" * 5}</div>""",
    "labels": f'<div itemprop="articleBody">{ARTICLE_HTML}</div><div aria-label="Comments">{f"<p>{OTHER}" * 5}</div>',
    "teasers": f'<div id="content">{ARTICLE_HTML}</div>'
    + f'<article><h3><a href="/">Next</a></h3><p>{OTHER}</article>' * 2,
    "divs for paragraphs": f"<div>{NAV_LINKS_HTML}</div><div>{ARTICLE_HTML.replace('p>', 'div>')}</div><div>© Site</div>",
    "nothing else": ARTICLE_HTML,
    "a page named after its sidebar": f"""<div class="site sidebar-right"><div class="menu">{NAV_LINKS_HTML}</div>
        <article>{ARTICLE_HTML}</article><div class="sidebar"><p>{OTHER}</p></div></div>""",
    "a blog as a widget": f"""<h1>Site</h1><div class="widget Blog"><article class="post">{ARTICLE_HTML}</article></div>
        <div class="widget Text"><p>{OTHER}</p></div>""",
    "a page builder": f'<main><article><div class="builder-widget-container">{ARTICLE_HTML}</div></article></main>',
    "a widget per block": "<main><article>"
    + re.sub("<[hp].*?</.*?>", r'<div class="builder-widget">\g<0></div>', ARTICLE_HTML)
    + f'<div class="share"><p>{OTHER}</p></div></article></main>',
    "a topic as a class": f'<main><article class="post topic-social-policy">{ARTICLE_HTML}</article></main>',
    "a title as an id": f'<main><article id="rail-bridge-approved">{ARTICLE_HTML}</article></main>',
    "inline adverts": "<article>"
    + ARTICLE_HTML.replace("Short", f'<span class="ad">{OTHER}</span>Short').replace(
        "<h2>",
        f'<ins class="advert"><div>{OTHER}</div></ins><span class="ad">Buy now</span><h2>',
    ),
    "titled comments": f"<article>{ARTICLE_HTML}<section><h2>Comments</h2><p>{OTHER}<p>{OTHER}</section></article>",
    "a titled inset": "<article>"
    + ARTICLE_HTML.replace("<h2>", f"<h3>Advertisement</h3><p>{OTHER}</p><h2>"),
}


@pytest.fixture(scope="module")
def model(spark):
    pages = [
        (
            page_id,
            None,
            f"<nav>{NAV_LINKS_HTML}</nav><article><p>{generate_text(page_id)}</p></article>",
        )
        for page_id in range(30)
    ]
    return train_extractor_on_crawl(create_df(spark, PAGE_SCHEMA, pages))


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_layouts_absent_from_crawl(model, layout):
    page = f"<!DOCTYPE html><html><head><title>Title</title><style>p {{}}</style></head><body>{LAYOUTS[layout]}"
    assert main_text(page, model) == ARTICLE_TEXT


@pytest.mark.parametrize(
    "page",
    [
        '<nav>{links}</nav><main><article id="{word}-explained">{article}</article></main><footer>Bye</footer>',
        '<article id="{word}">{article}</article><div class="comments"><p>{other}<p>{other}</div>',
        '<div class="page {word}-wide"><article>{article}</article><div class="sidebar"><p>{other}</div></div>',
        '<div class="{word}-layout"><div>{links}</div><div>{article}</div><div>© Site</div></div>',
    ],
)
def test_extracts_article_despite_misleading_ids_and_classes(model, page):
    keywords = " ".join(PART_WORDS.values()).split()
    pages = {
        keyword: page.format(
            word=keyword, article=ARTICLE_HTML, links=NAV_LINKS_HTML, other=OTHER
        )
        for keyword in keywords
    }
    assert [
        keyword
        for keyword, html in pages.items()
        if main_text(html, model) != ARTICLE_TEXT
    ] == []


@pytest.mark.parametrize(
    ("section", "title"),
    [
        (
            '<section id="discussion"><h2>Discussion</h2><p>{}</p></section>',
            "Discussion",
        ),
        (
            '<section id="discussion"><h2>What it means</h2><p>{}</p></section>',
            "What it means",
        ),
        (
            '<section id="related-work"><h2>Related work</h2><p>{}</p></section>',
            "Related work",
        ),
        ('<h2 id="cookie-recipes">Cookie recipes</h2><p>{}</p>', "Cookie recipes"),
        (
            '<section id="discussion"><h2>Discussion</h2><div><p>{0}</p></div><div><p>{0}</p></div></section>',
            None,
        ),
        ('<section id="comments"><h2>Have your say</h2><p>{}</p></section>', None),
        ("<h2>12 responses to “The headline”</h2><p>{}</p>", None),
    ],
)
def test_distinguishes_article_sections_from_reader_comments(model, section, title):
    expected = f"{ARTICLE_TEXT}\n{title}\n{OTHER}" if title else ARTICLE_TEXT
    assert (
        main_text(f"<article>{ARTICLE_HTML}{section.format(OTHER)}</article>", model)
        == expected
    )


@pytest.mark.parametrize(("misleading", "accuracy"), [(0.0, 0.985), (0.25, 0.96)])
def test_accuracy_on_held_out_pages(model, misleading, accuracy):
    sequences = [
        label_blocks(*PageComposer(FIRST.split(), seed, misleading).compose())
        for seed in range(10_000, 11_000)
    ]
    is_correct = [
        prediction == label
        for sequence in sequences
        for prediction, (_, label) in zip(
            model.decode([row[0] for row in sequence]), sequence
        )
    ]
    assert np.mean(is_correct) > accuracy


def test_handles_edge_case_pages(spark, model):
    malformed_html = (
        '<article><p>Fish &amp; <b>chi</b>ps&nbsp;&#233;\n\t for<br>two<script>s = "</p>"</script><!-- <p>no -->'
        f'<p hidden>Unseen<p>{FIRST}</i></div><![if x]></article><footer>Bye</footer><a href="cut off'
    )
    long_text = "\n".join(generate_text(seed, 30) for seed in range(3_000))
    cases = [
        (1, None, None, ""),
        (2, "u", "", ""),
        (None, "u", f"<nav>{NAV_LINKS_HTML}</nav>", ""),
        *[(3, "u", malformed_html, f"Fish & chips é for two\n{FIRST}")] * 2,
        (4, "u", "<article><p>" + long_text.replace("\n", "<p>"), long_text),
        (5, "u", "<div>" * 20_000 + ARTICLE_HTML, ARTICLE_TEXT),
        (
            7,
            "u",
            f"<article><p>{FIRST} &#{'9' * 5_000};",
            f"{FIRST} \N{REPLACEMENT CHARACTER}",
        ),
        (
            8,
            "u",
            "<nav>Menu</nav><article>Just this</article><footer>Bye</footer>",
            "Just this",
        ),
        (6, "u", f"{FIRST} AT&T", f"{FIRST} AT&T"),
    ]
    pages_df = with_conflicting_columns(
        create_df(spark, PAGE_SCHEMA, [case[:3] for case in cases])
    )
    assert_same_rows(
        extract_main_text(pages_df, model),
        [(page_id, url, text, len(text)) for page_id, url, _, text in cases],
    )


def test_extractor_learns_main_text_from_hand_labelled_pages(spark):
    def build_page(seed):
        return f"<article><p>{generate_text(seed)}</p></article><aside><p>{generate_text(seed + 1)}</p></aside>"

    labelled_df = create_df(
        spark,
        f"{PAGE_SCHEMA}, main_text string",
        [
            (page_id, None, build_page(page_id), generate_text(page_id + 1))
            for page_id in range(9)
        ],
    )
    assert main_text(build_page(50), train_extractor(labelled_df)) == generate_text(51)
    assert main_text(build_page(50), train_extractor(labelled_df.limit(0))) == ""


@settings(deadline=None, derandomize=True, database=None)
@given(
    strategies.lists(
        strategies.sampled_from(
            [*"</ <! <![ <? <!-- --> li svg &#".split(), *'<>pa&;"=x9 \0']
        )
    )
)
def test_parses_arbitrary_markup(fragments):
    assert all(block.text for block in extract_page_blocks("".join(fragments)))


def test_crf_inference_matches_brute_force():
    rng = np.random.default_rng(0)
    for _ in range(20):
        scores, transitions = rng.normal(size=5), rng.normal(size=(2, 2))
        paths = np.array(list(product([0, 1], repeat=5)))
        path_weights = np.exp(
            [
                path @ scores + sum(transitions[step] for step in pairwise(path))
                for path in paths
            ]
        )
        crf = ChainCrf(dict(zip("abcde", scores.tolist())), transitions.tolist())
        assert crf.decode(list("abcde")) == paths[path_weights.argmax()].tolist()
        node_marginals, transition_counts = marginals(
            np.append(scores, 9)[:, None], transitions, np.arange(6)[:, None] < 5
        )
        assert node_marginals[:5, 0] == pytest.approx(
            path_weights @ paths / path_weights.sum()
        )
        assert transition_counts[1, 1] == pytest.approx(
            path_weights
            @ (paths[:, 1:] * paths[:, :-1]).sum(axis=1)
            / path_weights.sum()
        )
