"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

from collections.abc import Iterable
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import create_df

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

# Syllables for each synthetic language.
SYLLABLES = {
    "aa": "th e an ing er wh st ly on re".split(),
    "bb": "sch ü ein ung pf keit ß au zu ver".split(),
    "cc": "ción ñ os ue rr ado qu ja í bo".split(),
}

# Column names that operators use internally, plus one that needs quoting.
CONFLICTING_COLUMN_NAMES = """key row score label size block shard slot fingerprint component_id n_lines lines dropped queue ids
owner position node vector _salt odd.name""".split()


def generate_text(seed: int, num_words: int = 80, lang: str = "aa") -> str:
    rng = Random(seed)
    words = (
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )
    return " ".join(word + rng.choice(["", "", "", "", "", ",", "."]) for word in words)


def create_documents_df(
    spark: SparkSession, documents: Iterable[tuple], partitions: int = 3
) -> DataFrame:
    """Create a DataFrame from (doc_id, text) tuples, optionally extended with language and source."""
    rows = [
        (*row, *("aa", "web")[len(row) - 2 :], row[1] and len(row[1]) or None)
        for row in documents
    ]
    return create_df(spark, DOCUMENT_SCHEMA, rows).coalesce(partitions)


EDGE_CASE_TEXTS = [
    (1, None),
    (2, ""),
    (3, " \n\t\r\n"),
    (4, "word"),
    (5, generate_text(5) + "\nA shared closing line"),
    (5, generate_text(5) + "\nA shared closing line"),
    (6, "\f a SHARED closing line\v\r\n" + generate_text(6), None, None),
    (7, "Ünïcödé 🚀 字\u00a0\u2028 \0 <|endoftext|>  two  spaces \n x"),
    (8, generate_text(8, 60_000)),
    (9, "x" * 30_000),
    (-(2**62), "12345 !?"),
    (None, generate_text(10) + "\nA shared closing line"),
]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*", *(F.lit("extra").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def create_edge_case_documents_df(spark: SparkSession) -> DataFrame:
    return with_conflicting_columns(create_documents_df(spark, EDGE_CASE_TEXTS))


def components_of(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node ID in its connected component, by merging sets."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components[src] |= components[dst]
            components.update(dict.fromkeys(components[dst], components[src]))
    return {node: min(component) for node, component in components.items()}
