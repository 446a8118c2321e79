"""Detect benchmark contamination in documents, including copies with substituted numbers, names and units."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dealflow.llm.columns import row_key, text_bytes
from dealflow.llm.sieve import HashPrefilter, build_sieve
from dealflow.llm.templates import (
    BY_LINE,
    LITERAL,
    TEMPLATE_MODES,
    WITH_NAMES,
    WITH_NUMBERS,
    WORD,
    Template,
    extract_templates,
)
from dealflow.operators.joins import (
    broadcast_if_small,
    enrich,
    anti_join,
    join_required,
    keep_members,
)
from dealflow.operators.rows import conform, union_tables, tag
from dealflow.sources.scratch import materialize, materialize_all

log = logging.getLogger(__name__)

_SLOTS_TYPE = "array<struct<is_name: boolean, value: long, alias: long>>"
_ITEM_WINDOWS_SCHEMA = (
    f"item long, reading long, hash long, item_place long, item_slots {_SLOTS_TYPE}, size long, "
    "first_token long, last_token long, item_tokens long, loose boolean, probe boolean"
)
_DOCUMENT_WINDOWS_SCHEMA = f"key struct<doc_id: long, text_hash: long>, reading long, hash long, place long, slots {_SLOTS_TYPE}"

_WINDOW_KEY = ("reading", "hash")
_MAX_BROADCAST_WINDOWS = 200_000


@dataclass(frozen=True)
class ContaminationRule:
    """Thresholds for deciding whether a benchmark item has leaked into a document.

    Texts are compared in sliding windows of ``window`` template elements. An item has leaked if one consistent
    alignment matches at least ``min_tokens`` of its tokens, or all of them together reach ``min_coverage``. An item
    shorter than a window must match in full.

    A loose window (mostly placeholders) matches with substituted values only if a strict window (mostly words, or
    verbatim) anchors the item at that position, or if the item's full template matches and contains at least half a
    window of plain words.

    Some templates are prone to false positives in running text: those with fewer than ``min_elements`` elements, and
    those with fewer than ``min_tokens`` elements and fewer than ``min_content_words`` content words. Such an item
    matches running text only verbatim, and only if it has at least ``min_elements`` tokens. It matches a whole line
    at any length, and with substituted values if its words are informative. A single-token item must match the
    entire text.

    A window shared by more than ``common_above`` items, such as an instruction, is boilerplate. Items with the same
    boilerplate are compared with a document as one equivalence class, unless the document also shares other windows
    with them. This optimisation never changes the result.
    """

    window: int = 6
    min_tokens: int = 13
    min_coverage: float = 0.7
    min_elements: int = 4
    min_content_words: int = 3
    common_above: int = 32
    tokens_per_slip: int = 10


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    rule: ContaminationRule = ContaminationRule(),
) -> DataFrame:
    """Return one row per document and leaked benchmark item.

    The columns are ``doc_id``, ``item_id``, ``matched_tokens``, ``coverage`` (the fraction of the item matched) and
    ``reparameterised`` (whether the best alignment has substituted slot values).

    An alignment is consistent if the item's names map one-to-one onto the document's; numbers and units may change
    freely. The name check is waived for alignments with at most one substitution, or one per ``tokens_per_slip``
    tokens. Items with identical text are reported under the smallest ``item_id``. Null and empty texts never match.
    """
    return _detect_leaks(documents, benchmark, rule, each_item=True).select(
        "key.doc_id", "leak.*"
    )


def flag_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    rule: ContaminationRule = ContaminationRule(),
) -> DataFrame:
    """Flag each input row as contaminated or clean.

    Returns ``doc_id``, ``contaminated``, ``n_items`` (the number of leaked items) and the ``find_contamination``
    columns of the item with the highest coverage, which are 0, false or null for a clean row. Ties are broken by most
    matched tokens, then smallest id.

    The result depends only on a row's full ``text``, so null and duplicate ids pass through. Very long texts are
    processed in overlapping chunks of a few megabytes, with the same result. Other columns are ignored. An empty
    benchmark flags nothing, and empty input returns no rows.
    """
    leak = F.col("leak")
    worst_leaks = _get_worst_leaks(_detect_leaks(documents, benchmark, rule), "key")
    return enrich(documents.select(row_key().alias("key")), worst_leaks, "key").select(
        "key.doc_id",
        leak.isNotNull().alias("contaminated"),
        F.coalesce("n_items", F.lit(0)).alias("n_items"),
        "leak.item_id",
        F.coalesce("leak.matched_tokens", F.lit(0)).alias("matched_tokens"),
        F.coalesce("leak.coverage", F.lit(0.0)).alias("coverage"),
        F.coalesce("leak.reparameterised", F.lit(False)).alias("reparameterised"),
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    rule: ContaminationRule = ContaminationRule(),
) -> DataFrame:
    """Drop the rows that ``flag_contaminated`` would flag, preserving all columns."""
    contaminated_keys = materialize(
        _detect_leaks(documents, benchmark, rule).select("key").distinct()
    )
    keyed_rows = documents.select(row_key().alias("key"), F.struct("*").alias("row"))
    return keyed_rows.join(
        broadcast_if_small(contaminated_keys), "key", "left_anti"
    ).select("row.*")


def unmatchable_items(
    benchmark: DataFrame, rule: ContaminationRule = ContaminationRule()
) -> DataFrame:
    """Return the ``item_id`` and ``text`` of items that can never match because they have no word, number or unit."""
    hashed_items = benchmark.select(
        "item_id", "text", F.xxhash64(text_bytes()).alias("item")
    )
    return anti_join(hashed_items, _index_benchmark(benchmark, rule)[1], "item").drop(
        "item"
    )


def _index_benchmark(
    benchmark: DataFrame, rule: ContaminationRule
) -> tuple[DataFrame, DataFrame]:
    """Deduplicate the benchmark by text and return its items and their windows."""
    items = benchmark.groupBy(text_bytes().alias("text")).agg(
        F.min("item_id").alias("item_id")
    )
    items = materialize(items.withColumn("item", F.xxhash64("text")))
    return items, materialize(
        items.mapInArrow(
            partial(_generate_item_windows, rule=rule), _ITEM_WINDOWS_SCHEMA
        )
    )


def _detect_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    rule: ContaminationRule,
    each_item: bool = False,
) -> DataFrame:
    """Return each ``leak`` with its document ``key``. Without ``each_item``, a row may hold the worst of ``n_items``."""
    items, item_windows = _index_benchmark(benchmark, rule)
    if n_unmatchable := anti_join(items, item_windows, "item").count():
        log.warning(
            "%d different benchmark texts have no tokens and cannot be found; see unmatchable_items",
            n_unmatchable,
        )
    sizes = dict(item_windows.groupBy("reading").agg(F.collect_set("size")).collect())
    prefilter = partial(
        _generate_candidate_windows, sizes=sizes, sieve=build_sieve(item_windows)
    )
    candidates = documents.select(
        row_key().alias("key"), text_bytes().alias("text")
    ).mapInArrow(prefilter, _DOCUMENT_WINDOWS_SCHEMA)
    items = broadcast_if_small(items.drop("text"))

    window_counts = item_windows.groupBy(*_WINDOW_KEY, "loose").agg(
        F.count_distinct("item").alias("uses")
    )
    common_windows = window_counts.filter(F.col("uses") > rule.common_above)
    if common_windows.filter(~F.col("loose")).isEmpty():
        matches = _match_windows(candidates, item_windows, _join_windows)
        return _filter_leaks(
            _compute_overlaps(matches, rule).join(items, "item"), "key", rule
        )

    # Joining on boilerplate would pair every document containing it with every item containing it. To avoid that
    # fan-out, compare an item directly only with documents that share more with it, and with the rest via its class.
    candidates, boilerplate = materialize_all(
        candidates, keep_members(item_windows, common_windows, *_WINDOW_KEY)
    )
    members = materialize(
        _group_items_by_boilerplate(boilerplate, rule).join(items, "item")
    )
    selective_windows = union_tables(
        anti_join(item_windows, boilerplate, *_WINDOW_KEY), boilerplate.filter("probe")
    )
    selective_windows = materialize(
        keep_members(selective_windows, boilerplate, "item")
        .select("item", *_WINDOW_KEY)
        .distinct()
    )
    pairs = materialize(
        _join_windows(candidates, selective_windows).select("key", "item").distinct()
    )
    windows = materialize(
        union_tables(item_windows, _get_class_windows(boilerplate, members))
    )
    matches = _match_windows(
        candidates,
        windows,
        partial(_match_strict_windows, stock=boilerplate, pairs=pairs),
    )
    overlaps = materialize(_compute_overlaps(matches, rule))
    direct_leaks = _filter_leaks(overlaps.join(items, "item"), "key", rule)
    return union_tables(
        direct_leaks, _expand_class_leaks(overlaps, members, pairs, rule, each_item)
    )


def _compute_overlaps(matches: DataFrame, rule: ContaminationRule) -> DataFrame:
    """Aggregate the consistent alignments of each document and item into ``matched_tokens`` and the ``best`` one."""
    best_alignment = F.max(
        F.struct(
            F.size("tokens").alias("tokens"), (~F.col("changed")).alias("verbatim")
        )
    )
    return (
        _consistent_alignments(matches, rule)
        .groupBy("key", "item", "item_tokens")
        .agg(
            F.size(_collect_array_union("tokens")).cast("long").alias("matched_tokens"),
            best_alignment.alias("best"),
        )
    )


def _filter_leaks(overlaps: DataFrame, key: str, rule: ContaminationRule) -> DataFrame:
    coverage = F.col("matched_tokens") / F.col("item_tokens")
    leaks = overlaps.filter(
        (F.col("best.tokens") >= rule.min_tokens) | (coverage >= rule.min_coverage)
    )
    details = F.struct(
        "item_id",
        "matched_tokens",
        coverage.alias("coverage"),
        (~F.col("best.verbatim")).alias("reparameterised"),
    )
    return tag(conform(leaks, key, leak=details), n_items=1)


def _get_worst_leaks(leaks: DataFrame, key: str) -> DataFrame:
    leak = F.col("leak")
    worst_leak = F.min_by(
        leak, F.struct(-leak["coverage"], -leak["matched_tokens"], leak["item_id"])
    )
    return leaks.groupBy(key).agg(
        F.sum("n_items").alias("n_items"), worst_leak.alias("leak")
    )


def _match_windows(
    suspects: DataFrame, item_windows: DataFrame, match_strict: Callable[..., DataFrame]
) -> DataFrame:
    """Return the matching windows of each candidate document-item pair.

    Loose windows would match any numeric table, so they are joined only at offsets anchored by a strict window or
    the item's ``probe`` window.
    """
    strict_windows = item_windows.filter(~F.col("loose"))
    loose_windows = item_windows.filter("loose")
    if loose_windows.isEmpty():
        return match_strict(suspects, strict_windows)
    suspects = materialize(suspects)
    strict_matches = materialize(match_strict(suspects, strict_windows))
    anchors = union_tables(
        strict_matches, _join_windows(suspects, loose_windows.filter("probe"))
    )
    lookups = join_required(
        anchors.select("key", "item", "reading", _alignment_offset()).distinct(),
        loose_windows,
        "item",
        "reading",
    )
    lookups = lookups.withColumn("place", F.col("item_place") + F.col("shift")).drop(
        "shift"
    )
    return union_tables(
        strict_matches, join_required(suspects, lookups, "key", "place", *_WINDOW_KEY)
    )


def _join_windows(suspects: DataFrame, of_items: DataFrame) -> DataFrame:
    return suspects.join(
        broadcast_if_small(of_items, _MAX_BROADCAST_WINDOWS), list(_WINDOW_KEY)
    )


def _alignment_offset() -> Column:
    return (F.col("place") - F.col("item_place")).alias("shift")


def _match_strict_windows(
    suspects: DataFrame, firm: DataFrame, stock: DataFrame, pairs: DataFrame
) -> DataFrame:
    """Match the strict windows, joining boilerplate (``stock``) only for the given document-item ``pairs``."""
    non_boilerplate = materialize(
        anti_join(firm, stock, "item", "reading", "item_place")
    )
    lookups = join_required(pairs, stock.filter(~F.col("loose")), "item")
    return union_tables(
        _join_windows(suspects, non_boilerplate),
        join_required(suspects, lookups, "key", *_WINDOW_KEY),
    )


def _group_items_by_boilerplate(stock: DataFrame, rule: ContaminationRule) -> DataFrame:
    """Assign an ``item_class`` to each item whose boilerplate (``stock``) windows alone can reach a leak threshold.

    Items in a class have identical boilerplate windows, slot values and relative offsets.
    """
    offset = F.col("item_place") - F.min("item_place").over(
        Window.partitionBy("item", "reading")
    )
    start = F.min("first_token").over(Window.partitionBy("item"))
    first = F.col("first_token") - start
    last = F.col("last_token") - start
    fingerprints = stock.withColumn(
        "shape", F.xxhash64(*_WINDOW_KEY, "loose", offset, first, last, "item_slots")
    )
    item_classes = fingerprints.groupBy("item", "item_tokens").agg(
        F.xxhash64(F.sort_array(F.collect_list("shape"))).alias("item_class"),
        F.size(_collect_array_union(F.sequence("first_token", "last_token"))).alias(
            "reach"
        ),
    )
    covered_tokens = F.col("reach")
    can_leak = (covered_tokens >= rule.min_tokens) | (
        covered_tokens / F.col("item_tokens") >= rule.min_coverage
    )
    return item_classes.filter(can_leak).drop("reach")


def _get_class_windows(stock: DataFrame, members: DataFrame) -> DataFrame:
    """Represent each class as a synthetic item made of one member's boilerplate windows."""
    windows = join_required(
        stock, members.groupBy("item_class").agg(F.min("item").alias("item")), "item"
    )
    return windows.withColumns(
        {"item": F.col("item_class"), "probe": F.lit(False)}
    ).drop("item_class")


def _expand_class_leaks(
    overlaps: DataFrame,
    members: DataFrame,
    pairs: DataFrame,
    rule: ContaminationRule,
    each_item: bool,
) -> DataFrame:
    """Expand each document-class overlap to the class's ``members``, excluding those compared directly in ``pairs``.

    Most documents have the same overlap with a class, so members are evaluated once per distinct ``case``.
    """
    pairs_by_class = join_required(
        pairs, members.select("item", "item_class"), "item"
    ).groupBy("key", "item_class")
    compared_items = pairs_by_class.agg(
        F.sort_array(F.collect_list("item")).alias("compared")
    )
    class_overlaps = keep_members(
        overlaps.withColumnRenamed("item", "item_class"), members, "item_class"
    )
    case_key = F.struct("item_class", "matched_tokens", "best", "compared")
    cases = materialize(
        conform(
            enrich(class_overlaps, compared_items, "key", "item_class"),
            "key",
            case=case_key,
        )
    )
    member_overlaps = join_required(
        cases.select("case").distinct().select("case", "case.*"), members, "item_class"
    )
    leaks = _filter_leaks(
        member_overlaps.filter(
            F.isnull("compared") | ~F.array_contains("compared", F.col("item"))
        ),
        "case",
        rule,
    )
    return join_required(
        cases, leaks if each_item else _get_worst_leaks(leaks, "case"), "case"
    ).drop("case")


def _consistent_alignments(matches: DataFrame, rule: ContaminationRule) -> DataFrame:
    """Group window matches into alignments by offset and keep those with consistent slot values.

    Each alignment is evaluated both with its loose windows (``filled``) and without them, so that a conflict in the
    loose windows cannot hide a leak established by the strict windows alone.
    """
    slot_pairs = F.zip_with(
        "item_slots",
        "slots",
        lambda old, new: F.struct(old.alias("old"), new.alias("new")),
    )

    def aggregate_alignment(include_loose: bool) -> Column:
        is_included = F.lit(include_loose) | ~F.col("loose")
        return F.struct(
            F.lit(include_loose).alias("filled"),
            _collect_array_union(
                F.when(is_included, F.sequence("first_token", "last_token"))
            ).alias("tokens"),
            _collect_array_union(F.when(is_included, slot_pairs)).alias("fillings"),
        )

    matches_by_offset = matches.groupBy(
        "key", "item", "item_tokens", "reading", _alignment_offset()
    ).agg(
        F.bool_or(~F.col("loose")).alias("anchored"),
        F.array(aggregate_alignment(False), aggregate_alignment(True)).alias(
            "versions"
        ),
    )
    alignments = matches_by_offset.select("*", F.inline("versions")).drop("versions")
    alignments = alignments.filter(
        F.col("anchored") | (F.size("tokens") == F.col("item_tokens"))
    )
    value_pairs = F.transform(
        "fillings", lambda slot: F.array(slot["old"]["value"], slot["new"]["value"])
    )
    alignments = alignments.withColumns(
        {
            "names_agree": _is_name_mapping_consistent(
                F.filter("fillings", lambda slot: slot["old"]["is_name"])
            ),
            "changes": F.size(
                F.filter(F.array_distinct(value_pairs), lambda pair: pair[0] != pair[1])
            ),
        }
    )
    within_tolerance = F.col("changes") <= F.greatest(
        F.size("tokens") / rule.tokens_per_slip, F.lit(1)
    )
    is_consistent = F.col("names_agree") | within_tolerance
    is_changed = F.col("names_agree") & (F.col("changes") > 0)
    # The template mode that treats names as plain words cannot detect name conflicts, so it defers to WITH_NAMES.
    is_name_mode = F.col("reading") % BY_LINE == WITH_NAMES
    has_name_conflict = F.bool_or(is_name_mode & ~is_consistent).over(
        Window.partitionBy("key", "item", "filled")
    )
    flagged = alignments.withColumns(
        {
            "changed": is_changed,
            "consistent": is_consistent,
            "names_clash": has_name_conflict,
        }
    )
    return flagged.filter(
        F.col("consistent") & (is_name_mode | ~F.col("changed") | ~F.col("names_clash"))
    )


def _collect_array_union(arrays: Column | str) -> Column:
    return F.array_distinct(F.flatten(F.collect_set(arrays)))


def _is_name_mapping_consistent(names: Column) -> Column:
    """Check whether the mapping from ``old`` to ``new`` names is one-to-one.

    Two capitalised words are ambiguous: either a full name, or a sentence-initial word followed by a name. They
    resolve to the second word if it appears as a name elsewhere in the alignment.
    """

    def resolve_aliases(slots: Column) -> Column:
        return F.transform(
            slots,
            lambda name: F.when(
                F.array_contains(slots["value"], name["alias"]), name["alias"]
            ).otherwise(name["value"]),
        )

    old = resolve_aliases(names["old"])
    new = resolve_aliases(names["new"])
    n_pairs = F.size(
        F.array_distinct(
            F.zip_with(old, new, lambda old_name, new_name: F.array(old_name, new_name))
        )
    )
    return (F.size(F.array_distinct(old)) == n_pairs) & (
        F.size(F.array_distinct(new)) == n_pairs
    )


def _window_sizes(
    template: Template, reading: int, rule: ContaminationRule
) -> np.ndarray:
    """Return each item's window size in template mode ``reading``, or 0 if that mode would give false positives."""
    n_elements = np.bincount(template.owners)
    n_words, n_content = (
        np.bincount(template.owners, mask)
        for mask in (template.kinds == WORD, template.has_content)
    )
    is_short = n_elements < rule.min_tokens
    is_generic = (n_elements < min(rule.min_elements, rule.window)) | is_short & (
        n_content < rule.min_content_words
    )
    by_line, base_mode = divmod(reading, BY_LINE)
    if base_mode == LITERAL:
        is_generic = n_elements < min(rule.min_elements, rule.window)
    if not by_line:
        return np.minimum(n_elements, rule.window) * ~is_generic
    is_informative = {
        WITH_NUMBERS: (n_content > 0) | (n_words > 1),
        WITH_NAMES: (n_content > 0) & (n_words > 1),
        LITERAL: True,
    }
    return n_elements * (is_generic & is_informative[base_mode])


def _generate_item_windows(
    batches: Iterator[pa.RecordBatch], rule: ContaminationRule
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for mode, template in extract_templates(
            batch["text"].to_pylist(), TEMPLATE_MODES
        ):
            window_sizes = _window_sizes(template, mode, rule)
            if mode == WITH_NUMBERS:
                has_template = window_sizes > 0
            elif mode == LITERAL:
                window_sizes[has_template] = 0
            item_tokens = np.bincount(template.owners, template.token_counts).astype(
                np.int64
            )
            item_words = np.bincount(template.owners, template.kinds == WORD)
            for size in np.unique(window_sizes[window_sizes > 0]).tolist():
                windows = template.windows(size)
                size_mask = window_sizes[template.owners[windows.starts]] == size
                starts, hashes, word_counts, is_loose = (
                    column[size_mask] for column in windows
                )
                item_indices = template.owners[starts]
                ends = starts + size - 1
                yield pa.record_batch(
                    {
                        "item": batch["item"].take(item_indices),
                        "reading": np.full(len(starts), mode),
                        "hash": hashes,
                        "item_place": template.places[starts],
                        "item_slots": template.slots(starts, size),
                        "size": np.full(len(starts), size),
                        "first_token": template.first_tokens[starts],
                        "last_token": template.first_tokens[ends]
                        + template.token_counts[ends]
                        - 1,
                        "item_tokens": item_tokens[item_indices],
                        "loose": is_loose,
                        "probe": _mark_probe_windows(
                            item_indices, word_counts, is_loose
                        )
                        & (2 * item_words[item_indices] >= rule.window),
                    }
                )


def _mark_probe_windows(
    owners: np.ndarray, words: np.ndarray, loose: np.ndarray
) -> np.ndarray:
    """For each item with no strict window to anchor on, mark the loose window with the most ``words``."""
    order = np.lexsort((~loose, -words, owners))
    has_most_words = np.zeros(len(owners), bool)
    has_most_words[order[np.unique(owners[order], return_index=True)[1]]] = True
    return has_most_words & loose


def _generate_candidate_windows(
    batches: Iterator[pa.RecordBatch],
    sizes: Mapping[int, Sequence[int]],
    sieve: HashPrefilter,
) -> Iterator[pa.RecordBatch]:
    """Yield the document windows that pass the hash prefilter. Clean documents yield almost none."""
    max_window_size = max(map(max, sizes.values()), default=1)
    for batch in batches:
        for mode, template in extract_templates(
            (text.as_py() for text in batch["text"]), sizes, max_window_size
        ):
            for size in sizes[mode]:
                starts, hashes, *_ = template.windows(size)
                is_candidate = sieve.passes(hashes)
                starts = starts[is_candidate]
                yield pa.record_batch(
                    {
                        "key": batch["key"].take(template.owners[starts]),
                        "reading": np.full(len(starts), mode),
                        "hash": hashes[is_candidate],
                        "place": template.places[starts],
                        "slots": template.slots(starts, size),
                    }
                )
