"""Extract the main text of web pages with a conditional random field that labels blocks as article or boilerplate."""

from __future__ import annotations

from collections.abc import Sequence
from difflib import SequenceMatcher
from functools import partial
from itertools import cycle

import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from dealflow.llm.arrays import map_texts
from dealflow.llm.columns import text_or_empty
from dealflow.llm.crf import Chain, ChainCrf
from dealflow.llm.page_blocks import extract_page_blocks
from dealflow.llm.page_labels import PageComposer, labels_from_markup
from dealflow.llm.training import balanced_sample

_FILLER_WORDS = "lorem ipsum dolor sit amet consectetur adipiscing elit sed do".split()
_WORDS_PER_BLOCK = 10

# One in three synthetic pages has misleading names in its markup.
_MISLEADING_SHARES = (0.0, 0.0, 0.25)


def train_extractor(
    labelled_pages: DataFrame, *, max_pages: int = 500, max_chars: int = 200_000
) -> ChainCrf:
    """Train an extractor on ``html`` labelled with ``main_text``, which has one line per article block.

    Samples at most ``max_pages`` pages of up to ``max_chars`` characters by ``page_id``. Rows with a null
    ``main_text`` are skipped, and a model trained on no data extracts no text.
    """
    valid_pages = labelled_pages.filter(F.length("main_text") <= max_chars)
    sample = _sample_pages(valid_pages, max_pages, max_chars, "main_text")
    return ChainCrf.fit([label_blocks(page.html, page.main_text) for page in sample])


def train_extractor_on_crawl(
    pages: DataFrame,
    *,
    max_pages: int = 200,
    max_chars: int = 200_000,
    composed_pages: int = 1_500,
) -> ChainCrf:
    """Train an extractor on unlabelled pages, with the sample limited as in ``train_extractor``.

    The training set combines the sampled pages whose markup identifies the article with ``composed_pages`` synthetic
    pages, which place words from the sample into other layouts.
    """
    sample = [
        extract_page_blocks(page.html)
        for page in _sample_pages(pages, max_pages, max_chars)
    ]
    chains = [
        [(block.features, label) for block, label in zip(blocks, labels)]
        for blocks in sample
        if any(labels := labels_from_markup(blocks))
    ]
    words = [
        word
        for blocks in sample
        for block in blocks
        for word in block.text.split()[:_WORDS_PER_BLOCK]
    ]
    words = [
        word for word in words if word.isalpha() and len(word) < 30
    ] or _FILLER_WORDS
    composers = map(
        partial(PageComposer, words), range(composed_pages), cycle(_MISLEADING_SHARES)
    )
    return ChainCrf.fit(
        chains + [label_blocks(*composer.compose()) for composer in composers]
    )


def extract_main_text(pages: DataFrame, model: ChainCrf) -> DataFrame:
    """Extract the article from each row's ``html`` and return ``page_id``, ``url``, ``text`` and ``n_chars``.

    Blocks are joined with ``\\n`` in page order. Within a block, HTML entities are decoded and whitespace, including
    ``<br>``, is collapsed to one space. Null or empty pages and pages with no article produce an empty string. Missing
    and unmatched tags are tolerated. Long pages are parsed in full, using memory proportional to their blocks. Rows
    are processed independently, so null and duplicate ids pass through. Other columns are ignored, and empty input
    returns no rows.
    """

    def extract_batch(batch: pa.Array) -> pa.Array:
        return pa.array(
            [main_text(html, model) for html in batch.to_pylist()], pa.string()
        )

    text = map_texts(F.make_valid_utf8(text_or_empty("html")), extract_batch, "string")
    return pages.select("page_id", "url", text.alias("text")).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def main_text(html: str, model: ChainCrf) -> str:
    blocks = extract_page_blocks(html)
    labels = model.decode([block.features for block in blocks])
    return "\n".join(block.text for block, is_main in zip(blocks, labels) if is_main)


def label_blocks(html: str, article: str) -> Chain:
    """Label blocks by sequence alignment with the article's lines, so an advert repeating a line is not mislabelled."""
    blocks = extract_page_blocks(html)
    lines: Sequence[str] = [" ".join(line.split()) for line in article.split("\n")]
    matches = SequenceMatcher(
        None, [block.text for block in blocks], lines, autojunk=False
    ).get_matching_blocks()
    matched_positions = {
        start + offset for start, _, size in matches for offset in range(size)
    }
    return [
        (block.features, position in matched_positions)
        for position, block in enumerate(blocks)
    ]


def _sample_pages(
    pages: DataFrame, max_pages: int, max_chars: int, *columns: str
) -> list[Row]:
    eligible_pages = pages.filter(F.length("html").between(1, max_chars))
    candidates = eligible_pages.select(
        F.col("page_id").alias("doc_id"), F.lit(0).alias("label"), "html", *columns
    )
    return balanced_sample(candidates, max_pages).collect()
