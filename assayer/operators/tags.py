"""Curation of multi-label tables in which each item has a sorted ``tags`` array."""

import itertools
from collections.abc import Iterator, Mapping, Sequence
from fractions import Fraction
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_intersect,
    bit_get,
    bit_or,
    coalesce,
    col,
    concat,
    count,
    count_if,
    desc,
    expr,
    flatten,
    lit,
    posexplode,
    row_number,
    size,
    sort_array,
    transform,
    try_element_at,
)

from assayer.batches import sum_batches
from assayer.functions.numbers import typed_literal, quoted, ratio, string_array_literal
from assayer.runtime import checkpoint, literal_table

MASK_BITS = 62
LOOK_AHEAD = 256


def collect_tags(
    df: DataFrame,
    key: str,
    flags: Sequence[str],
    *aggs: Column,
    only_if: Column | None = None,
) -> DataFrame:
    """Return one row per key with ``aggs`` and ``tags``, the flags equal to 1 in any of its rows.

    If ``only_if`` is given, only matching rows contribute tags. Flags are packed into bitmasks
    first, so a few integers per key are shuffled instead of a wide row.
    """
    chunks = list(itertools.batched(sorted(flags), MASK_BITS))
    mask_exprs = [
        f"aggregate(array({', '.join(map(quoted, reversed(chunk)))}), 0L, "
        "(mask, flag) -> 2 * mask + if(flag = 1, 1, 0))"
        for chunk in chunks
    ]
    include = lit(1) if only_if is None else only_if.cast("int")
    masks = [
        bit_or(include * expr(sql)).alias(f"_mask{i}")
        for i, sql in enumerate(mask_exprs)
    ]

    def decode_mask(i: int) -> Column:
        return F.filter(
            string_array_literal(chunks[i]),
            lambda _, bit: bit_get(f"_mask{i}", bit) == 1,
        )

    tags = concat(string_array_literal([]), *map(decode_mask, range(len(chunks))))
    tagged_df = df.groupBy(key).agg(*aggs, *masks).withColumn("tags", tags)
    return tagged_df.drop(*[f"_mask{i}" for i in range(len(chunks))])


def merge_tags(
    df: DataFrame, groups: Mapping[str, Sequence[str]], keep_unmapped: bool
) -> DataFrame:
    """Replace each tag with its mapped groups, dropping unmapped tags unless ``keep_unmapped``."""
    mapping = typed_literal(dict(groups), "map<string, array<string>>")

    def map_tag(tag: Column) -> Column:
        fallback = array(tag) if keep_unmapped else string_array_literal([])
        return coalesce(try_element_at(mapping, tag), fallback)

    merged = sort_array(array_distinct(flatten(transform("tags", map_tag))))
    return df.withColumn("tags", merged)


def split_untagged(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the items into tagged and untagged DataFrames."""
    return df.filter(size("tags") > 0), df.filter(size("tags") == 0)


def multi_hot_encode(tags_col: str, names: Sequence[str]) -> Column:
    """Return a boolean array indicating which of ``names`` appear in ``tags_col``."""
    return transform(
        string_array_literal(names), lambda name: array_contains(tags_col, name)
    )


def tag_shares(
    df: DataFrame, names: Sequence[str], min_share: float = 0.01
) -> DataFrame:
    """Compute each tag's ``items`` count, ``share`` of tagged items, ``kept`` and ``position``.

    A tag is kept if its share, rounded to four decimal places, is at least ``min_share``.
    """
    exploded_df = df.select(posexplode("tags").alias("place", "tag"))
    names_df = literal_table(
        df.sparkSession, [(None, n) for n in names], "place int, tag string"
    )
    # Each tagged item has exactly one tag at index 0, so ``firsts`` sums to the tagged item count.
    counts_df = (
        exploded_df.union(names_df)
        .groupBy("tag")
        .agg(count("place").alias("items"), count_if(col("place") == 0).alias("firsts"))
    )
    share = ratio("items", F.sum("firsts").over(Window.partitionBy()), 0)
    threshold = float(Fraction(str(min_share)) - Fraction(1, 20_000))
    position = row_number().over(Window.orderBy(desc("items"), desc("tag")))
    return counts_df.select("tag", "items", share.alias("share")).withColumns(
        {"kept": col("share") >= threshold, "position": position}
    )


def prune_rare_tags(df: DataFrame, shares_df: DataFrame) -> DataFrame:
    """Filter each item's tags to those that ``tag_shares`` marked as ``kept``."""
    frequent_tags = [
        row.tag for row in shares_df.filter("kept").select("tag").collect()
    ]
    return df.withColumn(
        "tags", array_intersect("tags", string_array_literal(frequent_tags))
    )


def _count_tag_sets(df: DataFrame) -> DataFrame:
    return df.groupBy("tags").count()


def _co_occurrence(
    sets: pa.RecordBatch, names: Sequence[str], unions: np.ndarray
) -> np.ndarray:
    """Count the items shared by each pair of tag groups in ``unions`` (a name-by-group matrix)."""
    encoded = np.zeros((len(sets), len(names) + 1))
    indices = pc.index_in(
        sets["tags"].flatten(), pa.array(names, pa.string())
    ).fill_null(len(names))
    encoded[
        np.repeat(np.arange(len(sets)), sets["tags"].value_lengths()),
        indices.to_numpy(),
    ] = 1
    membership = (encoded[:, :-1] @ unions > 0).astype(np.float64)
    return (membership * sets["count"].to_numpy()[:, None]).T @ membership


def tag_jaccard(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Compute the intersection size, union size and Jaccard index for every pair of tags.

    Each task multiplies its item-by-tag matrix with its transpose and emits one partial count
    per tag pair, so items are never exploded into tag pairs.
    """
    names = sorted(names)
    left, right = (
        indices.astype(np.int32) for indices in np.triu_indices(len(names), 1)
    )

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair_counts = np.zeros((len(names), len(names)), dtype=np.int64)
        for batch in batches:
            pair_counts += _co_occurrence(batch, names, np.eye(len(names))).astype(
                np.int64
            )
        n_both = pair_counts[left, right]
        n_either = pair_counts[left, left] + pair_counts[right, right] - n_both
        yield pa.record_batch(
            {"a": left, "b": right, "n_both": n_both, "n_either": n_either}
        )

    # A zero-count placeholder row ensures that a task runs even when the input is empty.
    placeholder_df = literal_table(
        df.sparkSession, [([], 0)], "tags array<string>, count bigint"
    )
    return (
        _count_tag_sets(df)
        .union(placeholder_df)
        .mapInArrow(count_partition, "a int, b int, n_both bigint, n_either bigint")
        .groupBy(
            *[
                string_array_literal(names)[col(side)].alias(f"tag_{side}")
                for side in "ab"
            ]
        )
        .agg(
            F.sum("n_both").alias("both_count"), F.sum("n_either").alias("either_count")
        )
        .withColumn("jaccard", ratio("both_count", "either_count", 0))
    )


class _Tag(NamedTuple):
    name: str
    members: frozenset[str]


def auto_merge_tags(
    df: DataFrame, names: Sequence[str], threshold: float = 0.3
) -> DataFrame:
    """Greedily merge the most similar pair of tags until no Jaccard index reaches ``threshold``.

    Returns ``(tag, members, items)``. Ties go to the earliest pair in the tag list, and merged
    tags are appended to that list. Each pass over the data also precomputes counts for likely
    merge candidates, so most merges need no additional pass.
    """
    names, min_jaccard = sorted(names), Fraction(str(threshold))
    sets_df = checkpoint(_count_tag_sets(df))
    tags = [_Tag(name, frozenset([name])) for name in names]
    index: dict[frozenset[str], int] = {}
    candidates: list[frozenset[str]] = []
    pair_counts = np.zeros((0, 0), dtype=np.int64)

    while True:
        if any(tag.members not in index for tag in tags):
            groups = dict.fromkeys(
                [tag.members for tag in tags] + candidates[:LOOK_AHEAD]
            )
            index = {members: i for i, members in enumerate(groups)}
            unions = np.array(
                [[name in members for members in index] for name in names], float
            )
            count_fn = partial(_co_occurrence, names=names, unions=unions)
            pair_counts = sum_batches(
                sets_df, count_fn, (len(index), len(index))
            ).astype(np.int64)
        positions = [index[tag.members] for tag in tags]
        counts = pair_counts[np.ix_(positions, positions)].tolist()
        similarities = {
            (a, b): Fraction(
                counts[a][b], max(counts[a][a] + counts[b][b] - counts[a][b], 1)
            )
            for a, b in itertools.combinations(range(len(tags)), 2)
            if counts[a][b] >= threshold * max(counts[a][a], counts[b][b]) / 2
        }
        ranked_pairs = sorted(similarities, key=similarities.get, reverse=True)
        if not ranked_pairs or similarities[ranked_pairs[0]] < min_jaccard:
            break
        candidates = [tags[a].members | tags[b].members for a, b in ranked_pairs]
        a, b = (tags[i] for i in ranked_pairs[0])
        tags = [tag for tag in tags if tag not in (a, b)] + [
            _Tag(f"{a.name}_{b.name}", candidates[0])
        ]

    rows = [(tag.name, sorted(tag.members), counts[i][i]) for i, tag in enumerate(tags)]
    schema = "tag string, members array<string>, items bigint"
    return literal_table(df.sparkSession, rows, schema)
