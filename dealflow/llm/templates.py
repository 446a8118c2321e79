"""Build text templates by masking numbers, units and names with typed placeholders, and hash their sliding windows."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Collection, Iterable, Iterator
from dataclasses import dataclass
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from dealflow.llm.arrays import split_text

WORD, NUMBER, UNIT, NAME = range(4)

# Template modes (the ``reading`` parameter), all of which ignore punctuation and spacing. WITH_NUMBERS ignores case and
# leaves names unmasked. WITH_NAMES also masks capitalized words as names, which is a case-sensitive heuristic. LITERAL
# ignores case and treats every token as a word. Add ``BY_LINE`` to a mode to align its windows to whole lines.
WITH_NUMBERS, WITH_NAMES, LITERAL, BY_LINE = range(4)
TEMPLATE_MODES = range(2 * BY_LINE)

# Texts are processed in chunks of about this many bytes.
CHUNK_BYTES = 2 << 20

# English number words.
NUMBER_WORDS = """zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen
seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million billion
dozen""".split()

# Units of length, mass, volume, time, currency, etc. Full unit names also match with a plural "s".
UNIT_SYMBOLS = """mm cm m km ft yd mi mg g kg lb lbs oz ml l gal ms sec min h hr hrs usd eur gbp mph kph kw kwh kb mb
gb""".split()
UNIT_NAMES = """millimeter millimetre centimeter centimetre meter metre kilometer kilometre inch inches foot feet yard
mile milligram gram kilogram ounce pound ton tonne milliliter millilitre liter litre gallon pint quart cup second
minute hour day week month year cent dollar euro yen rupee peso percent degree acre hectare watt volt calorie""".split()
UNIT_SIGNS = "$€£¥₹%°"

# English words that often start a sentence but are not names, and pronouns that change when a name is swapped.
FUNCTION_WORDS = """a an the this that these those there it its i we you they and but or if then so as at by for from in
of on to with after before during since while when where what which who why how each every all some no is are was were
do does did can yesterday today tomorrow now later next last first finally also however meanwhile suppose""".split()
PRONOUNS = "he she him her his hers himself herself".split()

# Scripts written without spaces (kana and CJK ideographs) are tokenized per character.
_CJK_RANGES = "぀-ヿ㐀-鿿"
_TOKEN = re.compile(
    rf"[^\W\d_{_CJK_RANGES}]+|\d+(?:[.,:/]\d+)*|[{UNIT_SIGNS}{_CJK_RANGES}\n]"
)
_TOKEN_BOUNDARY = re.compile(rb'[\s!"();<>?\xe4-\xe9]')

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class Windows(NamedTuple):
    """Parallel arrays of each window's start index, hash, unmasked word count and ``loose`` flag."""

    starts: np.ndarray
    hashes: np.ndarray
    words: np.ndarray
    loose: np.ndarray


class _Tokens(NamedTuple):
    """Parallel arrays of each token's text index, line number, kind, unit and content-word flags, and hash."""

    owners: np.ndarray
    lines: np.ndarray
    kinds: np.ndarray
    may_be_unit: np.ndarray
    has_content: np.ndarray
    values: np.ndarray


@dataclass(frozen=True)
class Template:
    """The concatenated elements of several texts. An element is a word or a placeholder for a run of tokens.

    Parallel arrays hold each element's text index, position in that text, kind, content-word flag, literal value hash,
    alias (a name's second word), first token index and token count. Windows start only within the first ``settled``
    elements; the rest are carried over to the next chunk. ``lines`` is set only in ``BY_LINE`` modes.
    """

    owners: np.ndarray
    places: np.ndarray
    kinds: np.ndarray
    has_content: np.ndarray
    values: np.ndarray
    aliases: np.ndarray
    first_tokens: np.ndarray
    token_counts: np.ndarray
    settled: int
    lines: np.ndarray | None

    def windows(self, size: int) -> Windows:
        """Return every sliding window of ``size`` elements that lies within a single text.

        A window that is mostly placeholders is not selective enough, so it is emitted twice: once hashed on its literal
        values, and once as a ``loose`` window hashed on its placeholders. In ``BY_LINE`` modes, a window must span one
        or more whole lines, and a single-element window must span a whole text.
        """
        count = max(0, len(self.owners) - size + 1)
        is_word = self.kinds == WORD
        canonical = np.where(is_word, self.values, self.kinds.astype(np.uint64))
        masked = np.zeros(count, np.uint64)
        literal = np.zeros(count, np.uint64)
        n_words = np.zeros(count, np.int32)
        for span in (slice(offset, offset + count) for offset in range(size)):
            masked = (masked + canonical[span]) * _HASH_MULTIPLIER
            literal = (literal + self.values[span]) * _HASH_MULTIPLIER
            n_words += is_word[span]
        starts = np.flatnonzero(self.owners[:count] == self.owners[size - 1 :])
        starts = starts[: starts.searchsorted(self.settled)]
        is_selective = 2 * n_words >= size
        if self.lines is not None:
            bounds = (
                np.diff(self.lines, prepend=-1, append=-2) != 0
                if size > 1
                else np.append(self.places == 0, True)
            )
            starts = starts[bounds[starts] & bounds[starts + size]]
            is_selective = np.ones(count, bool)
        loose_starts = starts[~is_selective[starts]]
        hashes = np.append(
            np.where(is_selective, masked, literal)[starts], masked[loose_starts]
        ).view(np.int64)
        all_starts = np.append(starts, loose_starts)
        return Windows(
            all_starts,
            hashes,
            n_words[all_starts],
            np.repeat([False, True], [len(starts), len(loose_starts)]),
        )

    def slots(self, starts: np.ndarray, size: int) -> pa.ListArray:
        """Return each window's placeholders in order, as structs of ``is_name`` and hashed ``value`` and ``alias``."""
        element_indices = starts[:, None] + np.arange(size)
        is_slot = self.kinds[element_indices] != WORD
        slots = element_indices[is_slot]
        fields = [
            self.kinds[slots] == NAME,
            self.values[slots].view(np.int64),
            self.aliases[slots].view(np.int64),
        ]
        offsets = np.append(0, np.cumsum(is_slot.sum(axis=1))).astype(np.int32)
        return pa.ListArray.from_arrays(
            offsets, pa.StructArray.from_arrays(fields, ["is_name", "value", "alias"])
        )


def extract_templates(
    texts: Iterable[bytes], modes: Collection[int], max_window: int | None = None
) -> Iterator[tuple[int, Template]]:
    """Yield a (mode, template) pair for each of ``modes``, one chunk of the texts at a time.

    If ``max_window`` is set, a long text may be split across chunks. Its trailing elements are then carried over to
    the next chunk, so that every window of up to ``max_window`` elements is produced exactly once.
    """
    carryover = None
    token_offset = 0
    element_offsets = Counter()
    last_line = -1
    for tokens, partial_text_id in _iter_token_chunks(
        texts, may_cut=max_window is not None
    ):
        if carryover is not None:
            tokens = _Tokens(*map(np.concatenate, zip(carryover, tokens)))
        follows_number = (tokens.kinds[:-1] == NUMBER) & (
            tokens.owners[1:] == tokens.owners[:-1]
        )
        tokens.kinds[1:][tokens.may_be_unit[1:] & follows_number] = UNIT
        text_start = cutoff = len(tokens.owners)
        if partial_text_id is not None:
            # WITH_NAMES is the coarsest mode, so its element boundaries are valid in every other mode.
            text_start = tokens.owners.searchsorted(partial_text_id)
            starts = _find_element_starts(tokens, WITH_NAMES)[1]
            cutoff = max(
                text_start, starts[-max_window - 1] if len(starts) > max_window else 0
            )
        for mode in modes:
            template = _build_template(
                tokens, mode, cutoff, token_offset, element_offsets[mode], last_line
            )
            yield mode, template
            element_offsets[mode] = (
                template.places[template.settled] if cutoff < len(tokens.owners) else 0
            )
        token_offset = (cutoff - text_start + token_offset * (text_start == 0)) * (
            partial_text_id is not None
        )
        last_line = tokens.lines[cutoff - 1] if cutoff else last_line
        carryover = (
            None
            if partial_text_id is None
            else _Tokens(*(column[cutoff:] for column in tokens))
        )


def _find_element_starts(
    tokens: _Tokens, reading: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each token's kind under the given mode, and the indices of the tokens that start an element."""
    by_line, base_mode = divmod(reading, BY_LINE)
    as_word = {WITH_NUMBERS: tokens.kinds == NAME, WITH_NAMES: False, LITERAL: True}[
        base_mode
    ]
    kinds = np.where(as_word, WORD, tokens.kinds)
    groups = tokens.lines if by_line else tokens.owners
    is_start = np.ones(len(kinds), bool)
    is_start[1:] = (
        (kinds[1:] == WORD) | (kinds[1:] != kinds[:-1]) | (groups[1:] != groups[:-1])
    )
    return kinds, np.flatnonzero(is_start)


def _build_template(
    tokens: _Tokens,
    reading: int,
    cutoff: int,
    token_offset: int,
    element_offset: int,
    last_line: int,
) -> Template:
    """Build a chunk's template, finalized up to token ``cutoff``. Its first text may continue from earlier chunks."""
    kinds, starts = _find_element_starts(tokens, reading)
    text_ids, kinds, token_counts = (
        tokens.owners[starts],
        kinds[starts],
        np.diff(starts, append=len(kinds)),
    )
    text_offsets = np.flatnonzero(np.diff(text_ids, prepend=-1))
    text_starts = np.repeat(text_offsets, np.diff(text_offsets, append=len(text_ids)))
    # Key names on their first word, so that a full name and a later given name resolve to the same person.
    values = np.where(
        kinds == NAME, tokens.values[starts], np.add.reduceat(tokens.values, starts)
    )
    lines = tokens.lines[starts] if reading >= BY_LINE else None
    return Template(
        owners=text_ids,
        places=np.arange(len(text_ids))
        - text_starts
        + element_offset * (text_starts == 0),
        kinds=kinds,
        has_content=tokens.has_content[starts] & (kinds == WORD),
        values=values,
        aliases=tokens.values[starts + (token_counts > 1)],
        first_tokens=starts - starts[text_starts] + token_offset * (text_starts == 0),
        token_counts=token_counts,
        settled=starts.searchsorted(cutoff),
        lines=None if lines is None else np.where(lines == last_line, -1, lines),
    )


def _iter_token_chunks(
    texts: Iterable[bytes], may_cut: bool
) -> Iterator[tuple[_Tokens, int | None]]:
    """Yield tokens for about ``CHUNK_BYTES`` at a time, with the index of any text continuing into the next chunk."""
    segments, buffered_bytes, line_offset = [], 0, 0
    for text_id, text in enumerate(texts):
        for segment in (
            split_text(text, _TOKEN_BOUNDARY, CHUNK_BYTES) if may_cut else [text]
        ):
            if buffered_bytes >= CHUNK_BYTES:
                tokens, line_offset = _tokenize(segments, line_offset)
                yield tokens, text_id if segments[-1][0] == text_id else None
                segments, buffered_bytes = [], 0
            segments.append((text_id, segment))
            buffered_bytes += len(segment)
    yield _tokenize(segments, line_offset)[0], None


def _tokenize(
    segments: list[tuple[int, bytes]], line_offset: int
) -> tuple[_Tokens, int]:
    """Tokenize (text index, bytes) segments. Return the tokens and ``line_offset`` plus the line breaks seen."""
    matches = [
        _TOKEN.findall(segment.decode(errors="replace")) for _, segment in segments
    ]
    text_ids = np.repeat(
        np.array([text_id for text_id, _ in segments], np.int32),
        list(map(len, matches)),
    )
    encoded = pa.array(
        ["\n", *chain.from_iterable(matches)], pa.string()
    ).dictionary_encode()
    codes = encoded.indices.to_numpy()[1:]
    token_indices = np.flatnonzero(codes)
    lines = (
        line_offset
        + text_ids[token_indices]
        + token_indices
        - np.arange(len(token_indices))
    )
    features = (
        column[codes[token_indices]]
        for column in _extract_token_features(encoded.dictionary)
    )
    return _Tokens(text_ids[token_indices], lines, *features), line_offset + len(
        codes
    ) - len(token_indices)


def _extract_token_features(tokens: pa.Array) -> tuple[np.ndarray, ...]:
    """Return each distinct token's kind, unit-after-a-number flag, content-word flag and case-folded hash."""
    # Uppercase first so that letters with no uppercase form of their own fold consistently, such as ß and ss.
    folded = pc.replace_substring(pc.utf8_lower(pc.utf8_upper(tokens)), "ß", "ss")

    def is_in(*words: str) -> np.ndarray:
        return np.asarray(pc.is_in(folded, pa.array(words)))

    is_pronoun = is_in(*PRONOUNS)
    is_number = np.asarray(
        pc.utf8_is_decimal(pc.utf8_slice_codeunits(tokens, 0, 1))
    ) | is_in(*NUMBER_WORDS)
    has_content = ~is_in(*FUNCTION_WORDS) & ~is_pronoun
    is_name = np.asarray(pc.utf8_is_title(tokens)) & has_content
    kinds = np.select(
        [is_number, is_in(*UNIT_SIGNS), is_name], [NUMBER, UNIT, NAME], WORD
    ).astype(np.int8)
    normalized = (
        pc.if_else(is_pronoun, PRONOUNS[0], folded)
        .cast(pa.binary())
        .to_numpy(zero_copy_only=False)
    )
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, normalized), np.uint64, len(tokens)
    )
    return (
        kinds,
        is_in(*UNIT_SYMBOLS, *UNIT_NAMES, *(f"{name}s" for name in UNIT_NAMES)),
        has_content,
        hashes,
    )
