"""Convert texts to templates with typed placeholders for numbers, names, units and pronouns."""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np

from assayer.llm.tokens import (
    HASH_BASE,
    DIGIT,
    HASH_BASE_INVERSE,
    LOWER,
    SYMBOL,
    UPPER,
    Tokens,
    mix,
    modular_powers,
    word_hashes,
)

# Token types. Every type except WORD is a slot and uses its type id as its placeholder.
WORD, NUMBER, NAME, UNIT, PRONOUN = range(5)
TYPE_BITS = 3
# Longer texts are tokenised in chunks of this size, extended to the next whitespace.
BLOCK_CHARS = 1 << 19
WHITE_SPACE = re.compile(r"\s|\Z")

# English numerals.
NUMERALS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen
    sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety
    hundred thousand million billion dozen
""".split()
# Units of length, mass, volume, time, speed, money and proportion.
UNITS = """
    mm cm m km meter meters metre metres centimeters centimetres kilometer kilometers kilometre
    kilometres inch inches foot feet ft yard yards mile miles
    mg g kg gram grams kilogram kilograms ounce ounces oz pound pounds lb lbs ton tons tonnes
    ml l liter liters litre litres cup cups pint pints gallon gallons
    second seconds minute minutes hour hours day days week weeks month months year years
    mph kph cent cents dollar dollars euro euros yen rupees $ € £ ¥ percent % degree degrees °
""".split()
# English pronouns that change along with a name.
PRONOUNS = "he him his himself she her hers herself".split()
# Common English words that are capitalised at the start of a sentence but are not names.
SENTENCE_OPENERS = """
    a after all an and as at before but by calculate compute determine do does each every find for
    from given he her his how if in is it let of on she so suppose that the their then there these
    they this to we what when where which while who why with you
""".split()


class TokenizedTexts(NamedTuple):
    """Per-token arrays for a batch of texts: text index, code point offsets, type and hash."""

    text: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    types: np.ndarray
    values: np.ndarray

    def windows(self, lengths: Sequence[int]) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each length with the rolling hash at every token, hashing slots by type only."""
        symbols = np.where(
            self.types == WORD, self.values, mix(self.types.astype(np.uint64))
        )
        prefix_sums = np.concatenate(
            [
                [np.uint64(0)],
                np.cumsum(symbols * modular_powers(HASH_BASE, len(symbols))),
            ]
        )
        inverses = modular_powers(HASH_BASE_INVERSE, len(prefix_sums))
        for length in lengths:
            yield length, mix(
                (prefix_sums[length:] - prefix_sums[:-length]) * inverses[:-length]
            )


@dataclass(frozen=True)
class Canonicaliser:
    """Classify tokens into template slots using configurable word lists.

    A number is a run of digits and numerals, a name is a run of capitalised words other than the
    ``openers``, and a unit or pronoun is any word or symbol on the corresponding list. Case,
    whitespace and all other symbols are ignored.
    """

    numerals: Sequence[str] = tuple(NUMERALS)
    units: Sequence[str] = tuple(UNITS)
    openers: Sequence[str] = tuple(SENTENCE_OPENERS)
    pronouns: Sequence[str] = tuple(PRONOUNS)

    @cached_property
    def _listed(self) -> list[np.ndarray]:
        return [
            *map(word_hashes, (self.numerals, self.units, self.openers, self.pronouns))
        ]

    def _membership(self, values: np.ndarray) -> np.ndarray:
        """Return a membership mask per word list. A low-bits lookup table rules out most values."""
        prefilter = np.zeros(1 << 16, bool)
        prefilter[np.concatenate(self._listed).astype(np.uint16)] = True
        candidates = np.flatnonzero(prefilter[values.astype(np.uint16)])
        is_member = np.zeros((len(self._listed), len(values)), bool)
        is_member[:, candidates] = [
            np.isin(values[candidates], hashes) for hashes in self._listed
        ]
        return is_member

    def _tokens(
        self, texts: Sequence[str], first_index: int, skipped: int
    ) -> list[np.ndarray]:
        """Return the ``TokenizedTexts`` columns plus a mask of the tokens that are unit symbols."""
        tokens = Tokens(texts, split_digits=True)
        values = tokens.hashes(ignore_case=True)
        is_symbol = tokens.kinds == SYMBOL
        is_numeral, is_unit, is_opener, is_pronoun = self._membership(values)
        is_name = (
            (tokens.classes[tokens.starts] == UPPER)
            & (tokens.kinds & LOWER > 0)
            & ~is_opener
        )
        slot_masks = [
            is_numeral | (tokens.kinds == DIGIT),
            is_unit,
            is_pronoun,
            is_name,
        ]
        types = np.select(slot_masks, [NUMBER, UNIT, PRONOUN, NAME]).astype(np.uint8)
        offset = tokens.bounds[tokens.text] - skipped
        positions = (
            tokens.text + first_index,
            tokens.starts - offset,
            tokens.ends - offset,
        )
        columns = (
            *(position.astype(np.int32) for position in positions),
            types,
            values,
            is_symbol,
        )
        return [column[~is_symbol | is_unit] for column in columns]

    def read(self, texts: Sequence[str]) -> tuple[TokenizedTexts, TokenizedTexts]:
        """Tokenise the texts and return their literal and template forms."""
        chunk_columns = (self._tokens(*chunk) for chunk in _iter_text_chunks(texts))
        *columns, is_symbol = map(np.concatenate, zip(*chunk_columns))
        literal = TokenizedTexts(*(column[~is_symbol] for column in columns))
        typed = TokenizedTexts(*columns)
        return literal._replace(
            types=np.zeros_like(literal.types)
        ), _merge_adjacent_slots(typed)


def _iter_text_chunks(texts: Sequence[str]) -> Iterator[tuple[Sequence[str], int, int]]:
    """Yield chunks to tokenise, each with the index of its first text and its character offset."""
    first_index = 0
    for index, text in enumerate(texts):
        if len(text) > BLOCK_CHARS:
            yield texts[first_index:index], first_index, 0
            first_index, start = index + 1, 0
            while start < len(text):
                end = WHITE_SPACE.search(text, start + BLOCK_CHARS).start()
                yield [text[start:end]], index, start
                start = end
    yield texts[first_index:], first_index, 0


def _merge_adjacent_slots(tokens: TokenizedTexts) -> TokenizedTexts:
    """Merge adjacent slots of the same type, as in "3.5" or "Mary Ann"."""
    text_ids, starts, ends, types, values = tokens
    is_continuation = np.zeros(len(types) + 1, bool)
    is_continuation[1:-1] = (
        (types[1:] != WORD)
        & (types[1:] == types[:-1])
        & (text_ids[1:] == text_ids[:-1])
    )
    first = np.flatnonzero(~is_continuation[:-1])
    last = np.flatnonzero(~is_continuation[1:])
    merged_hashes = np.add.reduceat(
        np.where(is_continuation[:-1], mix(values), values), first
    )
    return TokenizedTexts(
        text_ids[first], starts[first], ends[last], types[first], merged_hashes
    )
