"""Exact-size random splits and folds that do not shuffle the rows.

The hash of each row's key defines a random order. Splitting that order at given ranks only needs
the hash values at those ranks, which a few histogram passes over the keys find. The split itself
is then a comparison that can be evaluated independently on any table with the key.
"""

import itertools
from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from fractions import Fraction
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_append,
    array_contains,
    array_position,
    coalesce,
    lit,
    shiftright,
    shiftrightunsigned,
    sort_array,
    when,
)

from assayer.functions.numbers import ColumnOrName, as_column, typed_literal
from assayer.functions.randomness import Seed, seeded_hash, uniform
from assayer.runtime import collect_bounded
from assayer.sizes import row_count

HASH_BITS = 63
FIRST_BITS = 8
BITS_PER_PASS = 11
SMALL_BUCKET = 2048
MAX_HISTOGRAM_CELLS = 2_000_000

PartSizes = Callable[[Mapping[Any, int]], Mapping[Any, Sequence[int]]]


def fraction_to_count(n: int, share: float | Fraction) -> int:
    """Return ``n * share`` rounded half to even, without floating-point error."""
    return round(n * Fraction(str(share)))


def random_parts(
    df: DataFrame,
    key: str,
    size_fn: PartSizes,
    seed: Seed,
    stratum: ColumnOrName | None = None,
) -> Column:
    """Return an expression that randomly assigns each stratum's rows to parts 0, 1, 2, ...

    ``size_fn`` receives the row count of every stratum and returns the exact sizes of its parts.
    Remaining rows get the index after the last part. Without ``stratum``, all rows belong to
    stratum 0. ``key`` must be unique.
    """
    group = lit(0) if stratum is None else as_column(stratum)
    key_hash = shiftrightunsigned(seeded_hash(seed, key), 64 - HASH_BITS)
    hashes_df = df.select(group.alias("stratum"), key_hash.alias("bits"))
    boundaries = _find_hash_boundaries(hashes_df, size_fn)

    # Pass the boundaries as data, not code, so every split reuses the same compiled expression.
    strata = typed_literal(list(boundaries), f"array<{hashes_df.dtypes[0][1]}>")
    null_index = list(boundaries).index(None) + 1 if None in boundaries else 0
    stratum_index = coalesce(array_position(strata, group), lit(null_index)).cast("int")
    stratum_bounds = typed_literal([[], *boundaries.values()], "array<array<bigint>>")[
        stratum_index
    ]
    part_id = (
        array_position(sort_array(array_append(stratum_bounds, key_hash)), key_hash) - 1
    )
    return part_id.cast("int")


def _find_hash_boundaries(
    hashes_df: DataFrame, size_fn: PartSizes
) -> dict[Any, list[int]]:
    """Return the hash of each part's last row per stratum, or -1 for leading empty parts."""
    shift = HASH_BITS - FIRST_BITS
    histogram = _histogram(hashes_df, shift, HASH_BITS)
    counts = {
        name: sum(n for _, n in buckets) for (name, _), buckets in histogram.items()
    }
    ranks = {
        name: list(itertools.accumulate(sizes))
        for name, sizes in size_fn(counts).items()
    }
    # Track each cut point as its hash prefix and its rank among the rows with that prefix.
    cuts = {}
    for name, cut_ranks in ranks.items():
        if cut_ranks and cut_ranks[-1] > counts.get(name, 0):
            raise ValueError(
                f"too few rows: {cut_ranks[-1]} are needed of {counts.get(name, 0)}"
            )
        cuts |= {(name, rank): (0, rank) for rank in cut_ranks if rank > 0}

    while cuts:
        located = {
            cut: _locate_rank(histogram[cut[0], prefix], pos)
            for cut, (prefix, pos) in cuts.items()
        }
        cuts = {cut: (prefix, pos) for cut, (prefix, pos, _) in located.items()}
        if shift == 0:
            break
        max_bucket_size = max(size for _, _, size in located.values())
        next_shift = (
            0 if max_bucket_size <= SMALL_BUCKET else max(shift - BITS_PER_PASS, 0)
        )
        prefixes = typed_literal(
            sorted({prefix for prefix, _ in cuts.values()}), "array<bigint>"
        )
        candidates_df = hashes_df.filter(
            array_contains(prefixes, shiftright("bits", shift))
        )
        histogram, shift = _histogram(candidates_df, next_shift, shift), next_shift
    return {
        name: [cuts[name, rank][0] if rank else -1 for rank in cut_ranks]
        for name, cut_ranks in ranks.items()
    }


def _histogram(hashes_df: DataFrame, shift: int, parent_shift: int) -> dict:
    """Count rows per hash prefix, sorted by prefix and grouped by stratum and parent prefix."""
    counts_df = hashes_df.groupBy("stratum", shiftright("bits", shift)).count()
    cells = collect_bounded(
        counts_df, MAX_HISTOGRAM_CELLS, "buckets; are the strata classes?"
    )
    histogram = defaultdict(list)
    for stratum, prefix, count in sorted(cells, key=lambda cell: cell[1]):
        histogram[stratum, prefix >> (parent_shift - shift)].append((prefix, count))
    return histogram


def _locate_rank(buckets: Sequence[tuple[int, int]], rank: int) -> tuple[int, int, int]:
    """Return ``(prefix, rank within bucket, bucket size)`` for the bucket containing ``rank``."""
    for prefix, count in buckets:
        if rank <= count:
            return prefix, rank, count
        rank -= count
    raise RuntimeError("the table changed while it was being split")


def sample_rows(df: DataFrame, key: str, count: int, seed: Seed) -> DataFrame:
    """Return ``count`` uniformly sampled rows (all rows if there are fewer) in random order."""
    random_value = uniform(seed, key)
    # Pre-filter so that each task does not send its own ``count`` rows to the final sort.
    threshold = (count + 8 * count**0.5 + 32) / max(row_count(df), 1)
    return df.filter(random_value < threshold).orderBy(random_value).limit(count)


def random_split(
    df: DataFrame,
    key: str,
    shares: Mapping[str, float],
    seed: Seed,
    rest: str = "train",
    stratum: str | None = None,
) -> DataFrame:
    """Add ``split``, giving each named split in turn its exact fraction of the remaining rows."""

    def get_part_sizes(n: int) -> list[int]:
        sizes: list[int] = []
        for share in shares.values():
            sizes.append(fraction_to_count(n - sum(sizes), share))
        return sizes

    part_id = random_parts(
        df,
        key,
        lambda counts: {c: get_part_sizes(n) for c, n in counts.items()},
        f"split:{seed}",
        stratum,
    )
    return df.withColumn("split", lit([*shares, rest])[part_id])


def stratified_split(
    df: DataFrame,
    key: str,
    label: str,
    share: float,
    seed: Seed,
    name: str = "holdout",
    rest: str = "train",
) -> DataFrame:
    """Add ``split``, set to ``name`` for the same fraction of every class, otherwise ``rest``."""
    return random_split(df, key, {name: share}, seed, rest, stratum=label)


def bernoulli_split(
    df: DataFrame, key: str, probability: float, seed: Seed, name: str = "test"
) -> DataFrame:
    """Add ``split``, set independently per row to ``name`` with ``probability``, else ``train``."""
    is_sampled = uniform(f"split:{seed}", key) < probability
    return df.withColumn("split", when(is_sampled, name).otherwise("train"))


def assign_folds(
    df: DataFrame,
    key: str,
    folds: int,
    seed: Seed,
    label: str | None = None,
    name: str = "fold",
) -> DataFrame:
    """Add a 0-based fold ID. Fold sizes differ by at most one, per class if ``label`` is given."""

    def get_part_sizes(counts: Mapping[Any, int]) -> dict[Any, list[int]]:
        return {
            c: [len(range(f, n, folds)) for f in range(folds - 1)]
            for c, n in counts.items()
        }

    return df.withColumn(
        name, random_parts(df, key, get_part_sizes, f"{name}:{seed}", label)
    )
