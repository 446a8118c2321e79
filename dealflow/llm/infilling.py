"""Fill-in-the-middle (FIM) examples (Bavarian et al., 2022), built by moving a text's middle span to the end.

This trains a left-to-right model to generate the middle from the prefix and suffix. The transform uses only built-in
functions and runs in the scan stage: one regex counts a text's units, and a second, built per row, captures its
prefix, middle and suffix in a single match.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import reduce
from itertools import permutations, product
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealflow.llm.columns import text_or_empty

PLAIN = "plain"
PREFIX_FIRST = "psm"
SUFFIX_FIRST = "spm"

# Texts are split on unit boundaries. A word includes its leading whitespace, and a line its trailing newline.
WORDS = r"[\x20\x09-\x0D]*+[^\x20\x09-\x0D]++|[\x20\x09-\x0D]++"
LINES = r"[^\n]*+\n|[^\n]++"
CHARACTERS = r"(?s:.)"


@dataclass(frozen=True)
class InfillRule:
    """FIM settings: transform ``percent`` of the texts, and put the suffix first in ``suffix_first_percent`` of those.

    ``unit`` is a Java regex without capturing groups whose matches must be non-empty and cover any text. ``markers``
    are the prefix, suffix and middle sentinels. Sampling is deterministic given ``seed`` and the document id.
    """

    unit: str = WORDS
    percent: int = 50
    suffix_first_percent: int = 80
    markers: tuple[str, str, str] = ("<P>", "<S>", "<M>")
    seed: int = 42

    def __post_init__(self) -> None:
        has_nested = any(
            inner in outer for inner, outer in permutations(self.markers, 2)
        )
        has_overlap = any(
            b.startswith(a[i:])
            for a, b in product(self.markers, repeat=2)
            for i in range(1, len(a))
        )
        if has_nested or has_overlap:
            raise ValueError("markers that can overlap would make an example ambiguous")


def fill_in_middle(documents: DataFrame, rule: InfillRule = InfillRule()) -> DataFrame:
    """Apply the FIM transform to a deterministic sample of the documents, returning one example per row.

    Returns ``doc_id``, the unit count ``n`` of ``text``, the example's ``form`` and ``output``, and the prefix and
    middle lengths in code points as ``prefix_chars`` and ``middle_chars`` (null for plain examples).

    Two split points are sampled from the n + 1 unit boundaries; if they are equal, the middle is empty. A text stays
    plain if it is null or empty (giving an empty output), already contains a marker, or has a null id. Rows are
    processed independently: duplicate rows give identical examples, other columns are ignored and empty input returns
    no rows. The regexes never backtrack or recurse, so time and memory are linear in the text length.
    """
    text = F.col("text")
    digest = F.sha2(
        F.concat(F.lit(f"{rule.seed}:"), F.col("doc_id").cast("string")), 256
    )
    hashed = documents.select(
        "doc_id", text_or_empty().alias("text"), digest.alias("digest")
    )
    random_values = [
        F.conv(F.substring("digest", start, 8), 16, 10).cast("long")
        for start in (1, 9, 17, 25)
    ]
    is_ineligible = reduce(
        or_, map(text.contains, rule.markers), (text == "") | F.isnull("digest")
    )
    form = (
        F.when(is_ineligible | (random_values[2] % 100 >= rule.percent), PLAIN)
        .when(random_values[3] % 100 < rule.suffix_first_percent, SUFFIX_FIRST)
        .otherwise(PREFIX_FIRST)
    )
    with_form = hashed.withColumns(
        {"n": F.regexp_count(text, F.lit(rule.unit)).cast("long"), "form": form}
    )
    splits = [value % (F.col("n") + 1) for value in random_values[:2]]
    is_fim = F.col("form") != PLAIN
    fim_text = F.regexp_replace(
        text,
        _build_split_pattern(rule.unit, F.least(*splits), F.greatest(*splits)),
        _build_replacement(rule),
    )
    prefix, middle, _ = _extract_parts(F.col("output"), F.col("form"), rule)
    return with_form.withColumn(
        "output", F.when(is_fim, fim_text).otherwise(text)
    ).select(
        "doc_id",
        "n",
        "form",
        F.when(is_fim, F.length(prefix)).cast("long").alias("prefix_chars"),
        F.when(is_fim, F.length(middle)).cast("long").alias("middle_chars"),
        "output",
    )


def restore_text(
    output: Column, form: Column, rule: InfillRule = InfillRule()
) -> Column:
    """Reconstruct the original text from the ``output`` and ``form`` returned by ``fill_in_middle``."""
    return F.when(form == PLAIN, output).otherwise(
        F.concat(*_extract_parts(output, form, rule))
    )


def _build_split_pattern(unit: str, middle_start: Column, middle_end: Column) -> Column:
    """Build the per-row regex that captures the prefix, middle and suffix.

    Quantifiers are possessive because Java runs those as a loop, while greedy ones use a stack frame per unit.
    """

    def capture_units(count: Column) -> Column:
        return F.concat(F.lit(f"((?:{unit}){{"), count.cast("string"), F.lit("}+)"))

    return F.concat(
        F.lit(r"\A"),
        capture_units(middle_start),
        capture_units(middle_end - middle_start),
        F.lit(r"((?s).*+)"),
    )


def _build_replacement(rule: InfillRule) -> Column:
    """Build the regex replacement that puts each of the three captured groups after its marker."""
    escaped = (re.sub(r"[\\$]", r"\\\g<0>", marker) for marker in rule.markers)
    prefix, suffix, middle = (
        f"{marker}${group}" for marker, group in zip(escaped, (1, 3, 2))
    )
    return F.when(F.col("form") == PREFIX_FIRST, prefix + suffix + middle).otherwise(
        suffix + prefix + middle
    )


def _extract_parts(
    output: Column, form: Column, rule: InfillRule
) -> tuple[Column, Column, Column]:
    """Extract the prefix, middle and suffix from a FIM example."""
    prefix_marker, suffix_marker, middle_marker = rule.markers

    def extract_between(opening: str, closing: str) -> Column:
        return F.substring_index(F.substring_index(output, closing, 1), opening, -1)

    is_prefix_first = form == PREFIX_FIRST
    return (
        F.when(
            is_prefix_first, extract_between(prefix_marker, suffix_marker)
        ).otherwise(extract_between(prefix_marker, middle_marker)),
        F.substring_index(output, middle_marker, -1),
        F.when(
            is_prefix_first, extract_between(suffix_marker, middle_marker)
        ).otherwise(extract_between(suffix_marker, prefix_marker)),
    )
