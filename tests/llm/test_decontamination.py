"""Tests for benchmark decontamination. All benchmark items and person names are synthetic."""

from __future__ import annotations

import tracemalloc
from collections import defaultdict
from random import Random

import pytest

from dealflow.llm import decontamination, templates
from dealflow.llm.decontamination import (
    ContaminationRule,
    drop_contaminated,
    find_contamination,
    flag_contaminated,
    unmatchable_items,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    create_edge_case_documents_df,
    generate_text,
)
from tests.support import assert_same_rows, create_df, collect_sorted_rows

BENCHMARK_SCHEMA = "item_id bigint, text string"
QUESTION_TEMPLATE = "{0} buys {2} {4} of flour and gives {1} {3} {4} of it. How much flour does {0} still have, and how much has {1}?"
ORIGINAL_QUESTION = QUESTION_TEMPLATE.format("Alice", "Bob", 12, 5, "kg")
STOCK_PHRASE = "which of the following statements is most likely true"
PASSAGE = generate_text(77, 40, "bb")
BENCHMARK_ITEMS = [
    (1, ORIGINAL_QUESTION),
    (2, PASSAGE),
    (9, PASSAGE),
    (3, "Who painted the moon?"),
    (4, "Yes"),
    (5, None),
    (6, ""),
]
BENCHMARK_ITEMS += [(7, "17 + 4 = 21 and 3 x 9 or 8 y 2 z 1")]
FRUIT_TEMPLATE = "Alice has {} red apples and {} green pears in a basket. How many fruits are in the basket?".format
WALK_TEMPLATE = (
    "A hiker walks {} along the river and then {} up the hill. How far is that?".format
)
GIFT_TEMPLATE = "{0} {1} gave {2} {3} marbles and kept {4}. How many marbles did {1} own before meeting {2}?".format
BENCHMARK_ITEMS += [
    (10, FRUIT_TEMPLATE(3, 3)),
    (11, WALK_TEMPLATE("5 km", "2 km")),
    (12, "Who is the author of Hamlet?"),
]
BENCHMARK_ITEMS += [
    (13, GIFT_TEMPLATE("Recently", "Alice", "Bob", 4, 9)),
    (14, "Simplify 6/8"),
    (15, "Define entropy"),
]

# Case name -> (text, expected match). The match is (item_id, reparameterised), or None for uncontaminated text.
CASES = {
    "verbatim": (ORIGINAL_QUESTION, (1, False)),
    "other case and spacing": (
        PASSAGE.upper().replace(" ", "\n  ").replace(",", ""),
        (2, False),
    ),
    "lower case": (ORIGINAL_QUESTION.lower(), (1, False)),
    "other values": (
        QUESTION_TEMPLATE.format("Priya", "Chen", "3.5", "two", "pounds"),
        (1, True),
    ),
    "longer values": (
        QUESTION_TEMPLATE.format("Mary Ann", "Chen", "twenty five", "1,000", "oz"),
        (1, True),
    ),
    "part of an item": (" ".join(PASSAGE.split()[10:26]), (2, False)),
    "words put in": (
        " ".join(
            word + " um" * (i % 10 == 9) for i, word in enumerate(PASSAGE.split())
        ),
        (2, False),
    ),
    "short item": ("who painted the moon", (3, False)),
    "verbatim but for one word": (
        ORIGINAL_QUESTION.replace("Alice", "Carol", 1),
        (1, False),
    ),
    "one person becomes two": (
        QUESTION_TEMPLATE.format("Erin", "Chen", 7, 1, "kg").replace(
            "Erin", "Carol", 1
        ),
        None,
    ),
    "two people become one": (
        QUESTION_TEMPLATE.format("Dave", "Dave", 7, 1, "kg"),
        None,
    ),
    "a stock phrase": ("How much flour does a loaf need? Yes", None),
    "other sums": ("5 + 6 = 11, 12, 13, 14, 15, 16, 17, 18, 19, 20, 21, 22, 23", None),
    "equal numbers come apart": (FRUIT_TEMPLATE(3, 7), (10, True)),
    "equal units come apart": (WALK_TEMPLATE("9 km", "300 meters"), (11, True)),
    "a slight template in passing": (
        "We met Jane, who is the author of Gardening Basics, at the fair",
        None,
    ),
    "a slight item in passing": (
        "They asked who is the author of Hamlet and left",
        (12, False),
    ),
    "a slight template as a line": (
        "\nWho is the author of Gardening Basics?\n",
        (12, True),
    ),
    "a word before the name": (
        "and. " + GIFT_TEMPLATE("Recently", "Priya", "Chen", 5, 2),
        (13, True),
    ),
    "a word before a clashing name": (
        "and. " + GIFT_TEMPLATE("Recently", "Chen", "Chen", 5, 2),
        None,
    ),
    "two tokens as a line": ("\n  define ENTROPY.\r\n", (15, False)),
    "two tokens in passing": ("we define entropy\n", None),
    "two tokens as a line with another number": ("7\nSimplify 10/15\n8", (14, True)),
    "one token as a line": ("\nYes\n", None),
}


@pytest.fixture(scope="module")
def flags(spark):
    texts = [
        f"{generate_text(doc_id, 3_000)} {text} {generate_text(doc_id + 100)}"
        for doc_id, (text, _) in enumerate(CASES.values())
    ]
    rows = flag_contaminated(
        create_documents_df(spark, enumerate(texts)),
        create_df(spark, BENCHMARK_SCHEMA, BENCHMARK_ITEMS),
    ).collect()
    return {list(CASES)[row.doc_id]: row for row in rows}


@pytest.mark.parametrize("case", CASES)
def test_flags_expected_contamination(flags, case):
    row, expected = flags[case], CASES[case][1]
    assert (
        (row.item_id, row.reparameterised) if row.contaminated else None
    ) == expected


def test_each_leaked_item_is_listed_once(spark):
    docs_df = create_documents_df(
        spark, [(1, " ".join([ORIGINAL_QUESTION, PASSAGE, ORIGINAL_QUESTION]))]
    )
    matches_df = find_contamination(
        docs_df, create_df(spark, BENCHMARK_SCHEMA, BENCHMARK_ITEMS)
    )
    assert_same_rows(matches_df, [(1, 1, 25, 1.0, False), (1, 2, 40, 1.0, False)])


@pytest.mark.parametrize("common_above", [1, 32])
def test_detects_reparameterised_questions_that_are_mostly_slots(spark, common_above):
    format_payment = (
        "{} pays {} ${} for {} kg and {} ${} for {} kg. How much does she pay?".format
    )
    format_loan = "{} lends {} ${} over {} days or {} ${} over {} days".format
    original_values = ("Alice", "Bob", 12, 3, "Carol", 5, 2)
    new_values = ("Priya", "Chen", 40, 7, "Omar", 9, 4)
    shared_suffix_item = "Dave has 8 sacks of rice, 6 of salt, and pays $5 for 2 kg. How much does she pay?"
    items = [
        (1, format_payment(*original_values)),
        (2, format_loan(*original_values)),
        (3, shared_suffix_item),
        (4, f"{PASSAGE} 3 kg 4 m 5 g 3 l"),
    ]
    texts = [
        format_payment(*new_values),
        format_loan(*new_values),
        f"{PASSAGE} 3 kg 4 m 5 g 9 l",
        format_payment("Priya", "Priya", 40, 7, "Priya", 9, 4),
        format_loan("Priya", "Priya", 40, 7, "Priya", 9, 4),
        format_loan(*new_values).replace("lends", "owes"),
        "7 kg 8 m 9 g 7 l",
    ]
    docs_df = create_documents_df(
        spark,
        [
            (doc_id, f"{generate_text(doc_id)} {text} {generate_text(doc_id + 100)}")
            for doc_id, text in enumerate(texts)
        ],
    )
    matches_df = find_contamination(
        docs_df,
        create_df(spark, BENCHMARK_SCHEMA, items),
        ContaminationRule(common_above=common_above),
    )
    assert_same_rows(
        matches_df,
        [(0, 1, 20, 1.0, True), (1, 2, 15, 1.0, True), (2, 4, 48, 1.0, True)],
    )


def test_number_lists_match_on_literal_tokens(spark):
    numbers = [83, 12, 45, 7, 19, 64, 30, 51, 2, 98, 77, 5, 41]
    task = f"Sort ascending: {numbers}"
    series = "907, 311, 58, 4410"
    texts = [task, f"{task.upper()} {sorted(numbers)}", f"1. {series}", "907 311 58"]
    texts += [
        f"Sort ascending: {variant}"
        for variant in (sorted(numbers), [number + 1 for number in numbers])
    ]
    docs_df = create_documents_df(
        spark,
        [
            (doc_id, f"{generate_text(doc_id)} {text} {generate_text(doc_id + 100)}")
            for doc_id, text in enumerate(texts)
        ],
    )
    matches_df = find_contamination(
        docs_df,
        create_df(spark, BENCHMARK_SCHEMA, [(1, task), (2, series), (3, "907 311 58")]),
    )
    assert_same_rows(
        matches_df,
        [(0, 1, 15, 1.0, False), (1, 1, 15, 1.0, False), (2, 2, 4, 1.0, False)],
    )


def test_deferring_common_phrases_preserves_flagged_documents_and_item_specific_matches(
    spark,
):
    long_phrase = generate_text(3, 20, "bb")
    items = BENCHMARK_ITEMS + [
        (100 + i, f"{STOCK_PHRASE} {generate_text(i + 200, 3 + 4 * i, 'bb')}")
        for i in range(6)
    ]
    items += [
        (200 + i, f"{generate_text(i + 300, 9, 'bb')} {long_phrase} {STOCK_PHRASE}")
        for i in range(3)
    ]
    texts = [text for text, _ in CASES.values()] + [STOCK_PHRASE, long_phrase]
    texts += [
        " ".join(text.split()[:num_words])
        for _, text in items[len(BENCHMARK_ITEMS) :]
        for num_words in (12, 13, 99)
    ]
    docs_df = create_documents_df(spark, enumerate(texts))
    benchmark_df = create_df(spark, BENCHMARK_SCHEMA, items)
    baseline_table = find_contamination(
        docs_df, benchmark_df, ContaminationRule(common_above=10**9)
    ).toArrow()
    assert set(baseline_table["item_id"].to_pylist()) >= {
        item_id for item_id, _ in items[len(BENCHMARK_ITEMS) :]
    }
    baseline_rows = set(collect_sorted_rows(baseline_table))
    deferred_rows = set(
        collect_sorted_rows(
            find_contamination(docs_df, benchmark_df, ContaminationRule(common_above=1))
        )
    )
    assert deferred_rows <= baseline_rows and {row[0] for row in deferred_rows} == {
        row[0] for row in baseline_rows
    }
    shared_phrase_pairs = {
        (texts.index(text), 200 + i)
        for i in range(3)
        for text in texts
        if long_phrase in text
    }
    exact_match_pairs = {(texts.index(text), item_id) for item_id, text in items[-3:]}
    assert {
        row[:2] for row in baseline_rows - deferred_rows
    } <= shared_phrase_pairs - exact_match_pairs


@pytest.mark.parametrize(
    ("phrase", "is_leak"),
    [(STOCK_PHRASE, False), (f"{STOCK_PHRASE} {generate_text(1, 7, 'cc')}", True)],
)
def test_common_phrase_does_not_cause_join_explosion(
    spark, monkeypatch, phrase, is_leak
):
    items = [
        (
            item_id,
            f"{phrase} {generate_text(item_id, 29 if item_id == 50 else 30, 'bb')}",
        )
        for item_id in range(200)
    ]
    texts = [items[7][1]] + [
        f"{generate_text(seed)} {phrase} {generate_text(seed + 500)}"
        for seed in range(300)
    ]
    captured_args = []
    original_align = decontamination._consistent_alignments
    monkeypatch.setattr(
        decontamination,
        "_consistent_alignments",
        lambda *args: captured_args.extend(args) or original_align(*args),
    )
    flags_df = flag_contaminated(
        create_documents_df(spark, enumerate(texts)),
        create_df(spark, BENCHMARK_SCHEMA, items),
    )
    assert_same_rows(
        flags_df.select("item_id"), [(7,)] + [(50 if is_leak else None,)] * 300
    )
    assert captured_args[0].count() < 2 * len(phrase.split()) * len(texts)


def test_common_phrases_count_for_every_item_containing_them(spark):
    instruction = generate_text(1, 16, "cc")
    prefix = generate_text(2, 8, "cc")
    suffix = generate_text(3, 8, "cc")
    items = [
        (item_id, f"{instruction} {generate_text(item_id, 20 + item_id % 3, 'bb')}")
        for item_id in range(40)
    ]
    items += [
        (
            item_id,
            f"{prefix} {generate_text(item_id, 4 if item_id < 135 else 20, 'bb')} {suffix}",
        )
        for item_id in range(100, 140)
    ]
    docs_df = create_documents_df(
        spark,
        enumerate(
            [
                instruction,
                items[7][1],
                f"{prefix} {generate_text(9, 30)} {suffix}",
                prefix,
            ]
        ),
    )
    benchmark_df = create_df(spark, BENCHMARK_SCHEMA, items)
    expected = [(doc_id, item_id) for doc_id in (0, 1) for item_id in range(40)] + [
        (2, item_id) for item_id in range(100, 135)
    ]
    matches = find_contamination(docs_df, benchmark_df).toArrow()
    assert_same_rows(matches.select(["doc_id", "item_id"]), expected)
    assert_same_rows(
        matches,
        find_contamination(
            docs_df, benchmark_df, ContaminationRule(common_above=10**9)
        ),
    )
    flags_df = flag_contaminated(docs_df, benchmark_df).select(
        "doc_id", "n_items", "item_id"
    )
    assert_same_rows(flags_df, [(0, 40, 0), (1, 40, 7), (2, 35, 100), (3, 0, None)])


def test_matches_are_independent_of_common_phrase_threshold(spark):
    items = BENCHMARK_ITEMS + [
        (30, QUESTION_TEMPLATE.format("Dave", "Dave", 7, 1, "kg")),
        (31, FRUIT_TEMPLATE(4, 9)),
    ]
    items += [
        (
            40 + i,
            f"{generate_text(i, 3 + i, 'bb')} {STOCK_PHRASE} 3 kg {i % 2} m 5 g 3 l",
        )
        for i in range(4)
    ]
    texts = [text for text, _ in CASES.values()] + [
        STOCK_PHRASE,
        f"{STOCK_PHRASE} 9 kg 4 m 5 g 3 l",
        items[-1][1],
    ]
    docs_df = create_documents_df(spark, enumerate(texts))
    benchmark_df = create_df(spark, BENCHMARK_SCHEMA, items)
    assert_same_rows(
        *(
            find_contamination(
                docs_df, benchmark_df, ContaminationRule(common_above=threshold)
            )
            for threshold in (1, 10**9)
        )
    )


def reference_contamination_match(item_tokens, doc_tokens, rule=ContaminationRule()):
    """Return the matched token count and whether the best alignment is reparameterised, or None if there is no match.

    The inputs must not contain adjacent slots.
    """

    def normalize_token(word, mask_names):
        return (
            "#"
            if word.isdigit()
            else "@" if mask_names and word.istitle() else word.lower()
        )

    alignments = []
    for mask_names in (False, True):
        item_template, doc_template = (
            [normalize_token(word, mask_names) for word in words]
            for words in (item_tokens, doc_tokens)
        )
        positions_by_offset = defaultdict(set)
        for item_start in range(len(item_template) - rule.window + 1):
            for doc_start in range(len(doc_template) - rule.window + 1):
                if (
                    item_template[item_start : item_start + rule.window]
                    == doc_template[doc_start : doc_start + rule.window]
                ):
                    positions_by_offset[doc_start - item_start].update(
                        range(item_start, item_start + rule.window)
                    )
        for offset, positions in positions_by_offset.items():
            slot_pairs = {
                (item_tokens[pos], doc_tokens[pos + offset])
                for pos in positions
                if item_template[pos] in "#@"
            }
            name_pairs, num_changes = [
                pair for pair in slot_pairs if pair[0].istitle()
            ], sum(a != b for a, b in slot_pairs)
            names_consistent = all(
                len(set(side)) == len(name_pairs) for side in zip(*name_pairs)
            )
            is_valid = names_consistent or num_changes <= max(
                1, len(positions) / rule.tokens_per_slip
            )
            alignments.append(
                (mask_names, is_valid, names_consistent and num_changes > 0, positions)
            )
    has_name_conflict = any(
        mask_names and not is_valid for mask_names, is_valid, *_ in alignments
    )
    valid_alignments = [
        (len(positions), not is_reparameterised, positions)
        for mask_names, is_valid, is_reparameterised, positions in alignments
        if is_valid and (mask_names or not is_reparameterised or not has_name_conflict)
    ]
    num_matched = len(set().union(*(positions for *_, positions in valid_alignments)))
    max_length, is_verbatim = max(
        (row[:2] for row in valid_alignments), default=(0, True)
    )
    return (
        (num_matched, not is_verbatim)
        if max_length >= rule.min_tokens
        or num_matched / len(item_tokens) >= rule.min_coverage
        else None
    )


def test_generated_items_with_repeated_values_match_reference_implementation(
    spark, monkeypatch
):
    rng = Random(0)
    names = ["Ada", "Ben", "Cy", "Dot"]
    numbers = ["2", "3", "40"]
    words = generate_text(0, 400, "cc").replace(",", "").replace(".", "").split()

    def generate_phrase():
        return [
            *rng.choices(words, k=rng.randint(1, 4)),
            rng.choice(rng.choice([names, numbers])),
        ]

    def generate_variant(item):
        name_mapping = dict(zip(names, rng.choice([names, rng.sample(names, 4)])))
        mutation_rate = rng.choice([0, 0.1, 0.5])
        replacements = dict.fromkeys(names, names) | dict.fromkeys(numbers, numbers)
        tokens = [
            (
                rng.choice(replacements[w])
                if w in replacements and rng.random() < mutation_rate
                else name_mapping.get(w, w)
            )
            for w in item
        ]
        tokens = [
            word
            for token in tokens
            for word in [token, "um"][: 1 + (rng.random() < 0.03)]
        ]
        return [
            *rng.choices(words, k=9),
            *tokens[rng.choice([0, 0, 3, 8]) :],
            *rng.choices(words, k=9),
        ]

    items = [
        [word for _ in range(rng.randint(4, 8)) for word in generate_phrase()]
        for _ in range(20)
    ]
    texts = [generate_variant(rng.choice(items)) for _ in range(250)]
    expected = [
        (doc_id, item_id, *match)
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
        if (match := reference_contamination_match(item, text))
    ]
    assert 100 < len(expected) < 230
    monkeypatch.setattr(templates, "CHUNK_BYTES", 150)
    docs_df = create_documents_df(spark, enumerate(map(" ".join, texts)))
    benchmark_rows = enumerate(map(" ".join, items))
    assert_same_rows(
        find_contamination(
            docs_df, create_df(spark, BENCHMARK_SCHEMA, benchmark_rows)
        ).drop("coverage"),
        expected,
    )


def extract_all_windows(texts, overlap):
    for mode, template in templates.extract_templates(
        texts, templates.TEMPLATE_MODES, overlap
    ):
        for size in (1, 2, 6):
            starts, hashes, _, loose = template.windows(size)
            columns = (
                template.owners[starts],
                template.places[starts],
                template.first_tokens[starts],
                hashes,
                loose,
            )
            yield from (
                (mode, size, *row)
                for row in zip(
                    *columns, map(str, template.slots(starts, size).tolist())
                )
            )


@pytest.mark.parametrize("chunk_bytes", [1, 30, 200])
def test_chunked_and_unchunked_extraction_yield_same_windows(monkeypatch, chunk_bytes):
    rng = Random(1)
    tokens = [
        "Ada ",
        "Lee ",
        "7 ",
        "1,5",
        "kg ",
        "word ",
        "the ",
        "字",
        "\n",
        "  ",
        "; ",
    ]
    texts = [
        "".join(rng.choices(tokens, k=rng.choice([0, 1, 2, 150]))).encode()
        for _ in range(16)
    ]
    texts += [b"9 " * 300 + b"end", b" " * 500 + b"alone" + b" " * 500]
    expected = sorted(extract_all_windows(texts, None))
    monkeypatch.setattr(templates, "CHUNK_BYTES", chunk_bytes)
    assert sorted(extract_all_windows(texts, 6)) == expected


def test_peak_memory_does_not_grow_with_text_length(monkeypatch):
    def measure_peak_memory(text):
        tracemalloc.start()
        for _, template in templates.extract_templates(
            [text], [templates.WITH_NAMES], 6
        ):
            template.windows(6)
        _, peak_bytes = tracemalloc.get_traced_memory()
        tracemalloc.stop()
        return peak_bytes

    monkeypatch.setattr(templates, "CHUNK_BYTES", 50_000)
    page = generate_text(0, 10_000).encode()
    assert measure_peak_memory(page * 3) > measure_peak_memory(page * 30) / 1.5


def test_ties_resolve_to_lowest_item_id_and_single_token_items_must_match_whole_text(
    spark,
):
    items = [
        (5, generate_text(1, 20, "bb")),
        (3, generate_text(2, 20, "bb")),
        (4, generate_text(3, 20, "bb")),
        (9, "Yes"),
    ]
    docs_df = create_documents_df(
        spark, [(1, " ".join(text for _, text in items)), (2, " yes!\n")]
    )
    flags_df = flag_contaminated(docs_df, create_df(spark, BENCHMARK_SCHEMA, items))
    assert_same_rows(
        flags_df.select("doc_id", "n_items", "item_id"), [(1, 3, 3), (2, 1, 9)]
    )


def test_only_items_without_tokens_are_unmatchable(spark):
    benchmark_df = create_df(
        spark, BENCHMARK_SCHEMA, [*BENCHMARK_ITEMS, (20, "?!"), (21, "?!"), (22, "7")]
    )
    assert_same_rows(
        unmatchable_items(benchmark_df), [(5, None), (6, ""), (20, "?!"), (21, "?!")]
    )


def test_handles_edge_case_documents(spark):
    docs_df = create_edge_case_documents_df(spark)
    benchmark_df = create_df(
        spark,
        BENCHMARK_SCHEMA,
        [(None, generate_text(10)), (1, generate_text(5)), (2, None)],
    )
    expected = [(doc_id, doc_id in (None, 5)) for doc_id, *_ in EDGE_CASE_TEXTS]
    assert_same_rows(
        flag_contaminated(docs_df, benchmark_df).select("doc_id", "contaminated"),
        expected,
    )
    assert_same_rows(
        drop_contaminated(docs_df, benchmark_df), docs_df.filter("doc_id != 5")
    )
    assert drop_contaminated(docs_df, benchmark_df.limit(0)).count() == len(
        EDGE_CASE_TEXTS
    )
