"""Normalize texts to templates by replacing numbers, names and units with typed placeholders."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from hazardlake.llm.arrays import mix64, span_hashes
from hazardlake.llm.words import DIGITS, Words, build_byte_class_table

LITERAL, NUMBER, UNIT, NAME = range(4)

# English numerals.
NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen
    sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety
    hundred thousand million billion dozen""".split()
# Units of length, mass, volume, time, money and a few others, by name and by symbol.
_METRIC_UNITS = "meter metre gram liter litre watt joule volt".split()
_OTHER_UNITS = """
    yard mile ounce pound ton tonne cup pint quart gallon second minute hour day week month year
    dollar cent euro rupee degree""".split()
_UNIT_FORMS = """
    inch inches foot feet yen percent mm cm m km ft yd mi mg g kg oz lb lbs ml l sec min h hr hrs
    mph kph usd eur gbp""".split()
_UNIT_NAMES = [
    *(
        prefix + unit
        for unit in _METRIC_UNITS
        for prefix in ("", "milli", "centi", "kilo")
    ),
    *_OTHER_UNITS,
]
UNIT_WORDS = [
    *(name + suffix for name in _UNIT_NAMES for suffix in ("", "s")),
    *_UNIT_FORMS,
]

_ASCII_SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())
_OTHER_SEPARATORS = r"[^\x00-\x7F\pL\pN\pM]"
_LETTERS_AND_DIGITS = build_byte_class_table(_ASCII_SEPARATORS, apart=DIGITS)
_PLACEHOLDERS = mix64(np.arange(1, 5))


@dataclass(frozen=True)
class Tokens:
    """Tokens for a batch of texts. The tokens of text ``i`` start at ``offsets[i]``.

    ``symbols`` are used for comparison: the word hash, or its placeholder where ``is_slot`` is set.
    ``values`` are the hashes of each token's underlying text.
    """

    symbols: np.ndarray
    values: np.ndarray
    is_slot: np.ndarray
    offsets: np.ndarray


def _classify_tokens(words: pa.Array, lowercased: pa.Array) -> np.ndarray:
    numerals, units = (
        pa.array(word_list, words.type) for word_list in (NUMBER_WORDS, UNIT_WORDS)
    )
    conditions = {
        NUMBER: pc.or_(pc.utf8_is_numeric(words), pc.is_in(lowercased, numerals)),
        UNIT: pc.is_in(lowercased, units),
        NAME: pc.not_equal(words, lowercased),
    }
    masks = [
        condition.to_numpy(zero_copy_only=False) for condition in conditions.values()
    ]
    return np.select(masks, list(conditions), LITERAL).astype(np.uint8)


def tokenize_literal_and_template(texts: pa.Array) -> tuple[Tokens, Tokens]:
    """Tokenize texts into lowercase runs of letters or digits, without and with placeholders.

    A word with an uppercase letter is a name unless it is a number or unit. Slots of the same type
    separated by a single character are merged, as in "1,200.50", "twenty-five" or "Mary Ann".
    """
    words = Words.of(
        pc.replace_substring_regex(texts, _OTHER_SEPARATORS, " "), _LETTERS_AND_DIGITS
    )
    vocab, word_ids = words.distinct()
    lowercased = pc.utf8_lower(vocab)
    hashes = Words.of(lowercased).hashes()[word_ids]
    token_types = _classify_tokens(vocab, lowercased)[word_ids]
    literal_tokens = Tokens(hashes, hashes, np.zeros(len(hashes), bool), words.offsets)

    is_boundary = np.ones(len(token_types) + 1, bool)
    has_wide_gap = words.starts[1:] - words.ends[:-1] > 1
    is_boundary[1:-1] = (
        (token_types[1:] == LITERAL)
        | (token_types[1:] != token_types[:-1])
        | has_wide_gap
    )
    is_boundary[words.offsets] = True
    bounds = np.flatnonzero(is_boundary)
    token_types = token_types[bounds[:-1]]
    values = hashes[bounds[:-1]]
    slots = np.flatnonzero(token_types)
    symbols = values.copy()
    symbols[slots] = _PLACEHOLDERS[token_types[slots]]
    values[slots] = span_hashes(hashes, bounds[slots], bounds[slots + 1])
    offsets = np.searchsorted(bounds, words.offsets)
    return literal_tokens, Tokens(symbols, values, token_types != LITERAL, offsets)
