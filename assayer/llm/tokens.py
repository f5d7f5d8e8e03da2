"""Vectorized tokenization of text batches using arrays of Unicode code points."""

import unicodedata
from collections.abc import Callable, Iterable, Sequence
from functools import cached_property

import numpy as np

# Character class bit flags; whitespace has no flag set.
LOWER = 1
UPPER = 2
DIGIT = 4
SYMBOL = 8
IDEOGRAPH = 16
LETTER = LOWER | UPPER
# An odd multiplier for bit mixing, and its inverse modulo 2 ** 64.
HASH_BASE = 0x9E3779B97F4A7C15
HASH_BASE_INVERSE = pow(HASH_BASE, -1, 1 << 64)


def mix(values: np.ndarray) -> np.ndarray:
    """Mix the bits of unsigned 64-bit values; 0 maps to 0."""
    values = (values ^ values >> 31) * np.uint64(HASH_BASE)
    return values ^ values >> 29


def modular_powers(base: int, count: int) -> np.ndarray:
    """Return ``base`` raised to the powers 1 through ``count``, modulo 2 ** 64."""
    return np.cumprod(np.broadcast_to(np.uint64(base), count))


def _character_class(character: str) -> int:
    category = unicodedata.category(character)
    if category == "Lo" and unicodedata.east_asian_width(character) == "W":
        return IDEOGRAPH
    if category[0] in "LM":
        return UPPER if category in ("Lu", "Lt") else LOWER
    if category[0] == "N":
        return DIGIT
    return 0 if character.isspace() else SYMBOL


class CodePointBuffer:
    """A flat array of code points for a batch of texts, with a newline after each text."""

    def __init__(self, texts: Sequence[str]):
        encoded = "\n".join([*texts, ""]).encode("utf-32-le")
        self.points = np.frombuffer(encoded, np.uint32).astype(np.intp)
        self.bounds = np.cumsum([0, *(len(text) + 1 for text in texts)])
        self._present = np.flatnonzero(np.bincount(self.points))

    def translate(self, map_fn: Callable[[str], int], dtype: type) -> np.ndarray:
        """Map each code point to a value, calling ``map_fn`` once per distinct character."""
        lookup = np.zeros(self._present.max(initial=0) + 1, dtype)
        lookup[self._present] = np.array(
            [map_fn(chr(point)) for point in self._present], dtype
        )
        return lookup.take(self.points)


class Tokens(CodePointBuffer):
    """Tokens in input order: alphanumeric runs, single symbols and single ideographs.

    With ``split_digits``, runs are also split at boundaries between letters and digits.
    """

    def __init__(self, texts: Sequence[str], split_digits: bool = False):
        super().__init__(texts)
        self.classes = self.translate(_character_class, np.uint8)
        continues_token = np.zeros(len(self.classes) + 1, bool)
        for class_mask in (LETTER, DIGIT) if split_digits else (LETTER | DIGIT,):
            in_class = self.classes & class_mask > 0
            continues_token[1:-1] |= in_class[1:] & in_class[:-1]
        non_whitespace = self.classes > 0
        self.starts = np.flatnonzero(non_whitespace & ~continues_token[:-1])
        self.ends = np.flatnonzero(non_whitespace & ~continues_token[1:]) + 1
        self.counts = np.diff(np.searchsorted(self.starts, self.bounds))
        self.text = np.repeat(np.arange(len(texts)), self.counts)

    def __len__(self) -> int:
        return len(self.starts)

    @cached_property
    def kinds(self) -> np.ndarray:
        """Bitmask of the character classes present in each token."""
        return np.bitwise_or.reduceat(self.classes, self.starts)

    def hashes(self, ignore_case: bool) -> np.ndarray:
        """Return a 64-bit hash of each token."""

        def encode_char(character: str) -> int:
            normalized = character.upper().lower() if ignore_case else character
            return 0 if character.isspace() else ord(normalized[0]) + 1

        terms = self.translate(encode_char, np.uint64) * modular_powers(
            HASH_BASE, len(self.points)
        )
        sums = np.add.reduceat(terms, self.starts)
        return mix(
            sums * modular_powers(HASH_BASE_INVERSE, len(self.points))[self.starts]
        )

    def earlier(self, values: np.ndarray, offset: int) -> np.ndarray:
        """Lag ``values`` by ``offset`` tokens within each text, padding the start with 0."""
        lagged = np.zeros_like(values)
        lagged[offset:] = values[:-offset] * (self.text[offset:] == self.text[:-offset])
        return lagged


def word_hashes(words: Iterable[str]) -> np.ndarray:
    """Return the distinct case-insensitive ``Tokens`` hashes of ``words``."""
    return np.unique(Tokens(list(words)).hashes(ignore_case=True))
