"""Find the top collocations per language using best-first branch and bound.

Phrases form a prefix tree in which each child extends its parent by one word. A phrase's score is the minimum Dice
coefficient over its split points. No descendant occurs more often than its prefix, and all can be split after the same
first word, so those two counts give an upper bound on the score of the whole subtree. The search expands the prefixes
with the highest bounds first, in batches that each take one pass over the corpus, and stops when no bound reaches the
lowest score in its language's top results.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dealflow.llm import phrase_counts
from dealflow.operators.joins import (
    broadcast_if_small,
    enrich,
    join_required,
    keep_members,
)
from dealflow.operators.ranking import top_per_group
from dealflow.operators.rows import union_tables
from dealflow.sources.scratch import materialize

log = logging.getLogger(__name__)

# Fixed-point scale and maximum score, reached by words that only occur together.
SCORE_SCALE = 1_000_000

_MAX_BEAM_WIDTH = 1 << 62


@dataclass(frozen=True)
class CollocationRule:
    """Configuration for collocation mining.

    Candidates have 2 to ``max_words`` words and occur at least ``min_count`` times. A candidate is absorbed (dropped)
    if a longer one contains it and accounts for at least ``absorbed_percent`` of its occurrences. The ``top``
    remaining candidates are returned for each language.

    The beam width starts at ``top`` and is multiplied by ``widening`` in each iteration. This factor trades corpus
    passes against unnecessary counting, and never changes the result.
    """

    max_words: int = 4
    min_count: int = 30
    absorbed_percent: int = 80
    top: int = 2_000
    widening: int = 16


def mine_collocations(
    documents: DataFrame, rule: CollocationRule = CollocationRule()
) -> DataFrame:
    """Return the top phrases in ``text`` for each ``lang``.

    ``rank`` orders by ``score`` descending, then count ``a`` descending, then the bytes of ``phrase``. ``l`` and ``r``
    are the counts of the two sides of the lowest-scoring split (the leftmost on a tie), and ``n`` is the language's
    total word count. The score is 2a / (l + r) in millionths, rounded down using exact arithmetic.

    Words are delimited by spaces and tabs, A to Z are lower-cased, and no phrase crosses a line break or one of
    ``.,;:!?``. A null language becomes ``und``. Null and empty texts have no words, duplicate rows are each counted,
    other columns are ignored and empty input returns no rows. Very long texts are chunked without affecting counts.
    """

    def filter_frequent(counts: DataFrame) -> DataFrame:
        return materialize(counts.filter(F.col("a") >= rule.min_count))

    corpus = phrase_counts.as_corpus(documents)
    words = filter_frequent(phrase_counts.count_words(corpus))
    # Every single word has the maximum score as its upper bound, so expand them all in one pass.
    pairs = filter_frequent(phrase_counts.count_pairs(corpus, words))
    corpus = materialize(phrase_counts.prune_corpus(corpus, pairs, rule.max_words))
    nodes = materialize(_score_phrases(pairs, words, rule))
    beam_width = rule.top
    while True:
        beam_width = min(beam_width * rule.widening, _MAX_BEAM_WIDTH)
        candidates = _prune_candidates(nodes, rule.top, beam_width)
        beam = materialize(candidates.filter("is_next").select(nodes.columns))
        prefix_count = beam.count()
        if not prefix_count:
            return _rank_collocations(candidates, words, rule)
        log.info("growing %d prefixes", prefix_count)
        extensions = filter_frequent(
            phrase_counts.count_extensions(corpus, beam, rule.max_words)
        )
        children = _score_phrases(
            _get_child_phrases(extensions, beam),
            union_tables(words, pairs, extensions),
            rule,
        )
        remaining = candidates.filter(~F.col("is_next")).select(nodes.columns)
        nodes = materialize(
            union_tables(
                remaining, _drop_absorbed_phrases(beam, extensions, rule), children
            )
        )


def dice_score(joint_count: Column, left: Column, right: Column) -> Column:
    """Compute ``2 * joint_count / (left + right)`` in millionths, rounded down. Safe for any 64-bit counts."""
    return F.call_function(
        "div",
        _to_decimal(joint_count) * (2 * SCORE_SCALE),
        _to_decimal(left) + _to_decimal(right),
    )


def _score_phrases(
    phrases: DataFrame, counts: DataFrame, rule: CollocationRule
) -> DataFrame:
    """Score ``phrases`` and return them as search nodes. ``counts`` must contain all their prefixes and suffixes.

    A node is ``settled`` once it has been expanded and is known not to be absorbed. Maximum-length phrases are settled
    immediately. ``priority`` is a settled node's score, or otherwise the upper bound on the scores in its subtree.
    """
    split_points = range(1, rule.max_words)
    sides = [
        F.struct(
            F.lit(side).alias("side"),
            F.substring_index("phrase", " ", side).alias("part"),
        )
        for split_point in split_points
        for side in (split_point, -split_point)
    ]
    parts = phrases.select("lang", "phrase", "a", F.inline(F.array(*sides))).filter(
        F.abs("side") < _phrase_word_count()
    )
    part_counts = join_required(parts, counts.toDF("lang", "part", "f"), "lang", "part")

    def counts_by_length(sign: int) -> Column:
        return F.array(
            *(
                F.max(F.when(F.col("side") == sign * length, F.col("f")))
                for length in split_points
            )
        )

    def score_split(length: int) -> Column:
        left = F.get("lefts", length - 1)
        right = F.get("rights", _phrase_word_count() - length - 1)
        score = dice_score(F.col("a"), left, right).alias("score")
        return F.when(
            left.isNotNull(),
            F.struct(
                score, F.lit(length).alias("k"), left.alias("l"), right.alias("r")
            ),
        )

    grouped = part_counts.groupBy("lang", "phrase", "a").agg(
        counts_by_length(1).alias("lefts"), counts_by_length(-1).alias("rights")
    )
    scored = grouped.withColumn(
        "cut", F.array_min(F.array(*map(score_split, split_points)))
    )
    is_settled = _phrase_word_count() == rule.max_words
    upper_bound = dice_score(F.col("a"), F.col("lefts")[0], F.col("a"))
    priority = F.when(is_settled, F.col("cut.score")).otherwise(upper_bound)
    return scored.select(
        "lang",
        "phrase",
        "a",
        "cut.l",
        "cut.r",
        "cut.score",
        is_settled.alias("settled"),
        priority.alias("priority"),
    )


def _prune_candidates(nodes: DataFrame, top_k: int, beam_width: int) -> DataFrame:
    """Drop nodes outranked by at least ``top_k`` settled nodes in the same language.

    The best ``beam_width`` unsettled nodes, including ties, are flagged ``is_next``. Only each language's distinct
    priorities are sorted, and there are at most ``SCORE_SCALE`` + 1 of those.
    """
    is_settled = F.col("settled")
    priority = F.col("priority")
    histogram = nodes.groupBy("lang", priority).agg(
        F.count_if(is_settled).alias("done"), F.count_if(~is_settled).alias("open")
    )
    higher_priorities = (
        Window.partitionBy("lang")
        .orderBy(priority.desc())
        .rowsBetween(Window.unboundedPreceding, -1)
    )

    def priority_in_top(count_column: str, limit: int) -> Column:
        return F.when(
            F.coalesce(F.sum(count_column).over(higher_priorities), F.lit(0)) < limit,
            priority,
        )

    top_priorities = histogram.select(
        "lang",
        priority_in_top("done", top_k).alias("bar"),
        priority_in_top("open", beam_width).alias("reach"),
    )
    thresholds = materialize(
        top_priorities.groupBy("lang").agg(
            F.min("bar").alias("bar"), F.min("reach").alias("reach")
        )
    )
    candidates = nodes.join(broadcast_if_small(thresholds), "lang").filter(
        priority >= F.col("bar")
    )
    return candidates.select(
        *nodes.columns, (~is_settled & (priority >= F.col("reach"))).alias("is_next")
    )


def _get_child_phrases(extensions: DataFrame, beam: DataFrame) -> DataFrame:
    parents = beam.select("lang", F.col("phrase").alias("parent"))
    return keep_members(
        extensions.withColumn("parent", _drop_edge_word(1)), parents, "lang", "parent"
    )


def _drop_absorbed_phrases(
    beam: DataFrame, extensions: DataFrame, rule: CollocationRule
) -> DataFrame:
    """Drop the nodes in ``beam`` that are absorbed by a longer phrase, and mark the rest as settled.

    Checking one-word extensions is enough: if any longer phrase absorbs a node, so does a one-word extension, which
    occurs at least as often.
    """
    subphrases = extensions.select(
        "lang",
        F.explode(F.array(_drop_edge_word(1), _drop_edge_word(-1))).alias("phrase"),
        "a",
    )
    max_extension_counts = subphrases.groupBy("lang", "phrase").agg(
        F.max("a").alias("rival")
    )
    not_absorbed = F.isnull("rival") | (
        _to_decimal(F.col("rival")) * 100
        < _to_decimal(F.col("a")) * rule.absorbed_percent
    )
    unabsorbed_nodes = (
        enrich(beam, max_extension_counts, "lang", "phrase")
        .filter(not_absorbed)
        .select(beam.columns)
    )
    return unabsorbed_nodes.withColumns(
        {"settled": F.lit(True), "priority": F.col("score")}
    )


def _rank_collocations(
    settled_nodes: DataFrame, words: DataFrame, rule: CollocationRule
) -> DataFrame:
    totals = words.filter(F.col("phrase") == phrase_counts.ALL_WORDS).select(
        "lang", F.col("a").alias("n")
    )
    top_phrases = top_per_group(
        settled_nodes,
        ["lang"],
        [F.desc("score"), F.desc("a"), F.asc("phrase")],
        rule.top,
    )
    rank = F.col("place").cast("long").alias("rank")
    return top_phrases.join(totals, "lang").select(
        "lang", rank, "phrase", "a", "l", "r", "n", "score"
    )


def _phrase_word_count() -> Column:
    return F.size(F.split("phrase", " "))


def _drop_edge_word(side: int) -> Column:
    """Drop the phrase's last word if ``side`` is 1, or its first word if ``side`` is -1."""
    return F.call_function(
        "substring_index",
        F.col("phrase"),
        F.lit(" "),
        side * (_phrase_word_count() - 1),
    )


def _to_decimal(count: Column) -> Column:
    return count.cast("decimal(19, 0)")
