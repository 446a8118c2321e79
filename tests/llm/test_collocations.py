"""Test collocation mining against a brute-force reference that counts and scores every n-gram."""

from __future__ import annotations

import logging
import re
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from random import Random

import numpy as np
from pyspark.sql import functions as F

from dealflow.llm import phrase_counts
from dealflow.llm.collocations import CollocationRule, dice_score, mine_collocations
from dealflow.llm.sieve import HashPrefilter
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    create_edge_case_documents_df,
)
from tests.support import assert_same_rows, create_df


def reference_ngram_counts(docs, max_words):
    counts_by_lang = {}
    for _, text, *rest in docs:
        lang = (*rest, "aa")[0]
        counts = counts_by_lang.setdefault("und" if lang is None else lang, Counter())
        for segment in re.split(rb"[.,;:!?\x0A-\x0D]", (text or "").encode().lower()):
            words = re.findall(rb"[^\x20\x09]+", segment)
            for size in range(1, max_words + 1):
                counts.update(zip(*(words[offset:] for offset in range(size))))
    return counts_by_lang


def reference_collocations(docs, rule):
    for lang, counts in reference_ngram_counts(docs, rule.max_words).items():
        candidates = {
            phrase
            for phrase, count in counts.items()
            if len(phrase) > 1 and count >= rule.min_count
        }
        subsumed = {
            longer[start:end]
            for longer in candidates
            for end in range(len(longer) + 1)
            for start in range(end)
            if end - start < len(longer)
            and 100 * counts[longer]
            >= rule.absorbed_percent * counts[longer[start:end]]
        }
        rows = []
        for phrase in candidates - subsumed:
            splits = [
                (k, counts[phrase[:k]], counts[phrase[k:]])
                for k in range(1, len(phrase))
            ]
            score, _, left_count, right_count = min(
                (2_000_000 * counts[phrase] // (x + y), k, x, y) for k, x, y in splits
            )
            rows.append(
                (-score, -counts[phrase], b" ".join(phrase), left_count, right_count)
            )
        total_words = sum(count for phrase, count in counts.items() if len(phrase) == 1)
        for rank, (score, count, phrase, left_count, right_count) in enumerate(
            sorted(rows)[: rule.top], 1
        ):
            yield lang, rank, phrase.decode(), -count, left_count, right_count, total_words, -score


def generate_texts_with_idioms(seed, num_docs=150):
    """Generate synthetic documents that mix common words with idioms, which are often truncated."""
    rng = Random(seed)
    common_words = ["the", "of", "A", "a", "É", "é", "ha", "￮", "🚀", "x y"]
    idioms = [
        rng.choices(common_words + [f"w{i}" for i in range(70)], k=rng.randint(2, 6))
        for _ in range(40)
    ]

    def generate_phrase():
        if rng.random() < 0.6:
            return rng.choices(common_words, k=rng.randint(1, 3))
        return rng.choice(idioms)[rng.random() < 0.15 : rng.choice([2, 3, 9, 9, 9, 9])]

    def generate_document_text():
        words = [word for _ in range(rng.randint(0, 40)) for word in generate_phrase()]
        return "".join(
            word + rng.choice([" "] * 60 + ["\t", "  ", ". ", ",", "\n", "\r", "?!"])
            for word in words
        )

    return [
        (
            doc_id,
            generate_document_text(),
            rng.choice(["aa", "aa", "aa", "bb", None, "und"]),
        )
        for doc_id in range(num_docs)
    ]


def test_collocations_match_brute_force(spark):
    rules = [
        CollocationRule(min_count=3),
        CollocationRule(min_count=5, top=12, widening=2),
        CollocationRule(min_count=4, top=40, max_words=5, absorbed_percent=50),
        CollocationRule(min_count=1, top=30, max_words=2),
    ]

    def assert_matches_reference(seed, rule):
        docs = generate_texts_with_idioms(seed)
        assert_same_rows(
            mine_collocations(create_documents_df(spark, docs), rule),
            reference_collocations(docs, rule),
        )

    with ThreadPoolExecutor(len(rules)) as pool:
        list(pool.map(assert_matches_reference, range(len(rules)), rules))


def test_breaks_ties_at_cutoff_score_and_prunes_low_scoring_prefixes(spark, caplog):
    # These phrases tie at the maximum score. The longest is found last but ranks first on count.
    frequencies = {"b c": 40, "d e": 40, "f g h": 41, "w x y z": 42}
    frequencies |= {
        f"the {first} {second}": 30 for first in range(20) for second in "pq"
    }
    docs = [
        (doc_id, f"{phrase}. " * count)
        for doc_id, (phrase, count) in enumerate(frequencies.items())
    ]
    with caplog.at_level(logging.INFO, "dealflow.llm.collocations"):
        result_df = mine_collocations(
            create_documents_df(spark, docs), CollocationRule(top=2, widening=1)
        )
    assert_same_rows(
        result_df.select("rank", "phrase", "score"),
        [(1, "w x y z", 1_000_000), (2, "f g h", 1_000_000)],
    )
    assert [
        record.args[0]
        for record in caplog.records
        if record.name.endswith("collocations")
    ] == [7, 3]


def test_overlapping_occurrences_count_and_subsumed_phrases_still_subsume_subphrases(
    spark,
):
    docs = [
        (1, "ha " * 33),
        (2, "p q r s, " * 64 + "p q r, " * 16 + "p q, " * 20),
        (3, "u v w. " * 29 + "u v. "),
    ]
    result_df = mine_collocations(create_documents_df(spark, docs)).select(
        "rank", "phrase", "a", "l", "r"
    )
    assert_same_rows(
        result_df,
        [
            (1, "u v", 30, 30, 30),
            (2, "ha ha ha ha", 30, 33, 31),
            (3, "p q r s", 64, 100, 64),
        ],
    )


def test_handles_edge_case_documents(spark):
    rule = CollocationRule(min_count=2, top=300)
    assert_same_rows(
        mine_collocations(create_edge_case_documents_df(spark), rule),
        reference_collocations(EDGE_CASE_TEXTS, rule),
    )
    assert (
        mine_collocations(create_documents_df(spark, [(1, None), (2, ". ,")])).collect()
        == []
    )


def test_text_chunking_and_saturated_prefilter_do_not_change_result(spark, monkeypatch):
    docs = [
        *generate_texts_with_idioms(9, 40),
        (99, "ha " * 300 + "y" * 200 + " " * 200 + "ha ha" + " " * 200, "aa"),
    ]
    saturated_prefilter = HashPrefilter(
        spark.sparkContext.broadcast(np.full(8 << 20, 255, np.uint8))
    )
    monkeypatch.setattr(phrase_counts, "BLOCK_BYTES", 40)
    monkeypatch.setattr(
        phrase_counts, "build_sieve", lambda hashes: saturated_prefilter
    )
    rule = CollocationRule(min_count=3, top=50)
    assert_same_rows(
        mine_collocations(create_documents_df(spark, docs), rule),
        reference_collocations(docs, rule),
    )


def test_scores_are_exact_beyond_64_bits(spark):
    counts = [
        (2**62, 2**62 + 1, 2**63 - 1),
        (10**18 - 1, 10**18, 10**18),
        (2**63 - 1,) * 3,
        (1, 3, 4),
    ]
    scores_df = create_df(spark, "a bigint, l bigint, r bigint", counts).select(
        dice_score(*map(F.col, "alr"))
    )
    assert_same_rows(
        scores_df,
        [
            (2_000_000 * count // (left_count + right_count),)
            for count, left_count, right_count in counts
        ],
    )
