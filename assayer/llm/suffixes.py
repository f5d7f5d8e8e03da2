"""Extract, serialise and sort the suffixes of a sparse suffix array.

In each substring of the target length, the position whose next few bytes have the lowest hash (the
minimizer) is its *anchor*. Equal substrings have their anchor at the same offset, so sorting only
the suffixes that start at anchors still groups all equal substrings together. Adjacent substrings
usually share an anchor: at a length of 50 bytes there is one suffix per 18 positions.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import zstandard
from numpy.lib.stride_tricks import sliding_window_view

SLAB_BYTES = 1 << 16
MAX_LEAD = 16
# A suffix represents the substrings that start between ``near`` and ``far`` bytes before it.
HEADER_DTYPE = np.dtype(
    [
        ("doc_id", "<i8"),
        ("variant", "<i8"),
        ("position", "<i4"),
        ("near", "<i2"),
        ("far", "<i2"),
    ]
)
# Odd multipliers for hash mixing.
MIX_32 = np.uint32(0x9E3779B1)
MIX_64 = np.uint64(0x9E3779B97F4A7C15)


class Suffixes(NamedTuple):
    """Suffix headers and their substring bytes, aligned at the anchor and zero-padded."""

    heads: np.ndarray
    text: np.ndarray

    def take(self, indices: np.ndarray) -> "Suffixes":
        """Select suffixes by index array or boolean mask."""
        return Suffixes(self.heads[indices], self.text[indices])

    @classmethod
    def concatenate(cls, chunks: list["Suffixes"]) -> "Suffixes":
        """Concatenate chunks of suffixes into one."""
        return cls(*map(np.concatenate, zip(*chunks)))


@dataclass(frozen=True)
class SuffixLayout:
    """The suffix memory layout for matching substrings of ``length`` bytes."""

    length: int

    @property
    def lead(self) -> int:
        """The number of bytes hashed to find an anchor; a power of two."""
        return min(MAX_LEAD, 1 << self.length.bit_length() - 1)

    @property
    def before(self) -> int:
        """The maximum number of bytes in a substring before its anchor."""
        return self.length - self.lead

    @property
    def key_type(self) -> str:
        """The NumPy dtype of ``keys``."""
        return f"S{self.length + 8}"

    def _anchors(self, chunk: np.ndarray) -> np.ndarray:
        """Return the anchor of the substring at each position, choosing the leftmost on ties."""
        hashes, width = chunk.astype(np.uint32), 1
        while width < self.lead:
            hashes = ((hashes[:-width] * MIX_32) ^ hashes[width:]) * MIX_32
            width = 2 * width
        minima = hashes.astype(np.uint64) << np.uint64(32) | np.arange(
            len(hashes), dtype=np.uint64
        )
        width = 1
        while step := min(width, self.before + 1 - width):
            minima = np.minimum(minima[:-step], minima[step:])
            width = width + step
        return minima.astype(np.uint32).astype(np.int64)

    def _used(self, heads: np.ndarray) -> np.ndarray:
        """Return a mask of the bytes around each anchor that belong to one of its substrings."""
        offsets = np.arange(-self.before, self.length, dtype=np.int16)
        far = heads["far"][:, None]
        near = heads["near"][:, None]
        return (offsets >= -far) & (offsets < self.length - near)

    def cut(
        self,
        data: np.ndarray,
        bounds: np.ndarray,
        doc_ids: np.ndarray,
        variants: np.ndarray,
    ) -> Iterator[Suffixes]:
        """Extract suffixes from the texts in ``data``, delimited by consecutive ``bounds``."""
        windows = sliding_window_view(
            np.pad(data, (self.before, self.length)), self.before + self.length
        )
        for offset in range(0, len(data) - self.length + 1, SLAB_BYTES):
            anchors = (
                self._anchors(data[offset : offset + SLAB_BYTES + self.length - 1])
                + offset
            )
            run_starts = np.flatnonzero(np.diff(anchors, prepend=-1))
            positions = anchors[run_starts]
            doc_idx = np.searchsorted(bounds, positions, "right") - 1
            first = np.maximum(run_starts + offset, bounds[doc_idx])
            last = np.append(run_starts[1:], len(anchors)) - 1 + offset
            last = np.minimum(last, bounds[doc_idx + 1] - self.length)
            fields = (
                doc_ids[doc_idx],
                variants[doc_idx],
                positions - bounds[doc_idx],
                positions - last,
                positions - first,
            )
            in_bounds = first <= last
            heads = np.empty(in_bounds.sum(), HEADER_DTYPE)
            for name, values in zip(HEADER_DTYPE.names, fields):
                heads[name] = values[in_bounds]
            yield Suffixes(heads, windows[positions[in_bounds]] * self._used(heads))

    def keys(self, suffixes: Suffixes) -> np.ndarray:
        """Return suffix sort keys, salted with a location hash so duplicates can span buckets."""
        salt = suffixes.heads["doc_id"].astype(np.uint64) * MIX_64
        salt = (salt ^ suffixes.heads["position"].astype(np.uint64)) * MIX_64
        salt_bytes = salt.astype(">u8").view(np.uint8).reshape(-1, 8)
        keys = np.hstack([suffixes.text[:, self.before :], salt_bytes])
        return keys.view(self.key_type).ravel()

    def pack(self, suffixes: Suffixes) -> tuple[bytes, bytes]:
        """Serialise and compress the headers and text for the shuffle."""
        byte_planes = suffixes.heads.view(np.uint8).reshape(-1, HEADER_DTYPE.itemsize).T
        text = suffixes.text[self._used(suffixes.heads)]
        return zstandard.compress(byte_planes.tobytes()), zstandard.compress(
            text.tobytes()
        )

    def unpack(self, packed_heads: bytes, packed_text: bytes) -> Suffixes:
        """Decompress and deserialise the output of ``pack``."""
        byte_planes = np.frombuffer(zstandard.decompress(packed_heads), np.uint8)
        heads = np.frombuffer(
            byte_planes.reshape(HEADER_DTYPE.itemsize, -1).T.tobytes(), HEADER_DTYPE
        )
        text = np.zeros((len(heads), self.before + self.length), np.uint8)
        text[self._used(heads)] = np.frombuffer(
            zstandard.decompress(packed_text), np.uint8
        )
        return Suffixes(heads, text)


def multikey_quicksort(strings: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    """Refine ``ranks`` by the rows of a byte matrix; equal rows with the same rank stay tied.

    A rank is the number of rows that sort earlier. Each step splits all unfinished partitions at
    once into rows less than, equal to and greater than an eight-byte pivot word. The equal rows
    advance to their next word, so no common prefix is compared twice.
    """
    num_rows, width = strings.shape
    words = np.zeros((num_rows, width // 8 + 1), ">u8")
    words.view(np.uint8)[:, :width] = strings
    ranks = ranks.copy()
    pivots = np.empty(num_rows, np.uint64)
    rows = np.random.default_rng(0).permutation(num_rows)
    partition = ranks[rows]
    depth = np.zeros(num_rows, np.int16)
    word = words[rows, 0].astype(np.uint64)
    while len(rows):
        pivots[partition] = word
        pivot = pivots[partition]
        greater, equal = word > pivot, word == pivot
        subpartition = 3 * partition + 2 * greater + equal
        sizes = np.bincount(subpartition)
        partition += (greater | equal) * sizes[3 * partition] + greater * sizes[
            subpartition - 1
        ]
        depth += equal
        done = (sizes[subpartition] == 1) | (depth == words.shape[1])
        ranks[rows[done]] = partition[done]
        advancing = np.flatnonzero(equal & ~done)
        word[advancing] = words[rows[advancing], depth[advancing]]
        active = np.flatnonzero(~done)
        rows = rows[active]
        partition = partition[active]
        depth = depth[active]
        word = word[active]
    return ranks


def common_prefix_lengths(strings: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Return the longest common prefix (LCP) length in bytes for each pair of rows."""
    return np.pad(strings != others, ((0, 0), (0, 1)), constant_values=True).argmax(
        axis=1
    )


class SortedStrings:
    """The dense ranks and LCP array of a byte matrix's rows, sorted within their groups."""

    def __init__(self, strings: np.ndarray, groups: np.ndarray):
        sizes = np.bincount(groups)
        ranks = multikey_quicksort(strings, (np.cumsum(sizes) - sizes)[groups])
        rank_counts = np.bincount(ranks)
        self.place = (np.cumsum(rank_counts > 0) - 1)[ranks]
        distinct = np.empty((self.place.max() + 1, strings.shape[1]), np.uint8)
        distinct[self.place] = strings
        self._shared = np.pad(common_prefix_lengths(distinct[1:], distinct[:-1]), 1)
        adjacent_lcp = np.maximum(
            self._shared[self.place], self._shared[self.place + 1]
        )
        self.longest_match = np.where(
            rank_counts[ranks] > 1, strings.shape[1], adjacent_lcp
        )

    def classes(self, length: int) -> np.ndarray:
        """Return an id per ``place``, shared by a group's rows with equal ``length``-byte prefixes."""
        return np.cumsum(self._shared < length)
