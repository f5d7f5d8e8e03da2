"""Word shingles and MinHash signatures for near-duplicate detection."""

from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property
from itertools import count

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import col, expr, least

from assayer.batches import batch_slices
from assayer.functions.randomness import Seed, create_rng

PARITY_WORDS = 8
SHINGLE_BATCH_SIZE = 1024
SIGNATURE_SCHEMA = (
    "digest binary, size bigint, halves array<bigint>, parity array<bigint>"
)


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and recall settings for near-duplicate detection.

    Texts are split into words on ASCII whitespace, with A-Z lowercased. A text's shingles are its
    distinct n-grams of ``words`` words; a shorter text forms a single shingle. Two texts are near
    duplicates if the Jaccard similarity of their shingle sets is at least ``threshold``.

    A *half* is a half-band of ``half_size`` MinHash values. Each pair of halves is the key of one
    LSH table, so ``m`` halves give ``m (m - 1) / 2`` tables. The number of halves is chosen so that
    the false negative rate for a pair exactly at the threshold is at most ``miss``.
    """

    words: int = 5
    threshold: float = 0.8
    half_size: int = 4
    miss: float = 1e-5
    seed: Seed = 0

    def __post_init__(self) -> None:
        if not (
            0 < self.threshold <= 1
            and self.miss > 0
            and min(self.words, self.half_size) > 0
        ):
            raise ValueError(
                "threshold must lie in (0, 1], and the other settings be positive"
            )

    @cached_property
    def ratio(self) -> Fraction:
        """The threshold as an exact fraction."""
        return Fraction(self.threshold).limit_denominator(10_000)

    @cached_property
    def halves(self) -> int:
        """The minimum number of half-bands that keeps the false negative rate within ``miss``."""
        p_match = self.threshold**self.half_size
        miss_rates = (
            (m, (1 - p_match) ** (m - 1) * (1 - p_match + m * p_match))
            for m in count(2)
        )
        return next(m for m, miss_rate in miss_rates if miss_rate <= self.miss)

    @cached_property
    def _multipliers(self) -> np.ndarray:
        shape = (2, self.halves * self.half_size)
        return (
            create_rng(f"minhash {self.seed}").integers(
                1 << 64, size=shape, dtype=np.uint64
            )
            | 1
        )

    def shingles(self, text: bytes) -> set[bytes]:
        """Return the text's shingle set, which is empty if the text has no words."""
        words = text.lower().split()
        shifted = (words[start:] for start in range(min(self.words, len(words))))
        return set(map(b" ".join, zip(*shifted)))

    def hashes(self, text: bytes) -> np.ndarray:
        """Return two independent 64-bit hashes for each shingle of a text."""
        digests = b"".join(map(xxhash.xxh3_128_digest, self.shingles(text)))
        return np.frombuffer(digests, np.uint64).reshape(-1, 2)

    def _signature(self, text: bytes) -> tuple:
        hashes = self.hashes(text)
        if not len(hashes):
            return None, 0, None, None
        perm_coeffs, band_coeffs = self._multipliers
        batches = batch_slices(len(hashes), SHINGLE_BATCH_SIZE)
        minhashes = np.min(
            [np.outer(perm_coeffs, hashes[b, 0]).min(axis=1) for b in batches], axis=0
        )
        halves = (
            ((minhashes ^ minhashes >> 32) * band_coeffs)
            .reshape(self.halves, -1)
            .sum(axis=1)
        )
        n_bits = 64 * PARITY_WORDS
        parity = np.packbits(
            np.bincount((hashes[:, 1] % n_bits).astype(int), minlength=n_bits) & 1
        )
        return (
            hashes.sum(axis=0).tobytes(),
            len(hashes),
            halves.view("i8"),
            parity.view("i8"),
        )

    def signatures(self, texts: pa.Array) -> list[tuple]:
        """Return the ``SIGNATURE_SCHEMA`` columns for a batch of texts.

        ``digest`` is a 128-bit fingerprint of the shingle set. Each shingle flips one bit of
        ``parity``, so the Hamming distance between two parities is a lower bound on the size of
        the sets' symmetric difference.
        """
        return list(zip(*map(self._signature, texts.to_pylist())))

    def are_linked(self, text_a: bytes, text_b: bytes) -> bool:
        """Return whether the exact Jaccard similarity of two texts meets the threshold."""
        shingles_a = self.shingles(text_a)
        shingles_b = self.shingles(text_b)
        overlap = len(shingles_a & shingles_b)
        return overlap > 0 and overlap >= self.ratio * (
            len(shingles_a) + len(shingles_b) - overlap
        )

    def may_be_linked(self, *overlap_bounds: str) -> Column:
        """Build a size and parity prefilter that rejects only pairs below the threshold."""
        hamming_sql = " + ".join(
            f"bit_count(parity_a[{word}] ^ parity_b[{word}])"
            for word in range(PARITY_WORDS)
        )
        parity_bound = expr(f"(size_a + size_b - ({hamming_sql})) div 2")
        max_overlap = least("size_a", "size_b", parity_bound, *overlap_bounds)
        num, denom = self.ratio.as_integer_ratio()
        return max_overlap * (num + denom) >= (col("size_a") + col("size_b")) * num
