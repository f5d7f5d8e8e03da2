"""An exact edit-distance self-join that uses blocking to avoid comparing all pairs.

Two names are compared only if they share a blocking key, which any two within ``t`` edits do:

- If the longer name is short, both have a common deletion variant, formed by deleting ``t``
  characters from the longer one. The key covers most of the name, so common prefixes do not
  create large blocks.
- A long name has too many deletion variants. It is split into ``t + 1`` segments, one of which
  must appear unchanged in the other name at a nearby position (Li et al., "Pass-Join", 2011).

Keys are generated from rows with a ``name``, the ``length`` of the pair's longer name and the
number of edits ``allowed`` for that length.
"""

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    floor,
    greatest,
    least,
    levenshtein,
    lit,
    overlay,
    sequence,
    substr,
    when,
    xxhash64,
)

from assayer.operators.joins import lookup_join
from assayer.runtime import checkpoint
from assayer.sizes import store

MAX_VARIANTS = 1000
MAX_SHORT_LENGTH = 64


def _deletion_keys(df: DataFrame, max_edits: int) -> DataFrame:
    """Generate each name's deletion variants of ``length - allowed`` characters as ``piece``."""
    df = df.withColumns({"piece": col("name"), "place": lit(1).cast("bigint")})
    target_len = col("length") - col("allowed")
    too_long = F.length("piece") > target_len
    # Deleting from left to right enumerates each combination of positions exactly once.
    positions = sequence(
        "place", when(too_long, target_len + 1).otherwise(col("place"))
    )
    variant = overlay("piece", lit(""), "place", too_long.cast("int"))
    for _ in range(max_edits):
        df = df.withColumn("place", explode(positions)).withColumn("piece", variant)
    return df.withColumn("segment", lit(0))


def _segment_keys(df: DataFrame, shifted: bool) -> DataFrame:
    """Extract each ``segment`` as ``piece``; if ``shifted``, at every offset the edits allow."""
    length = col("length")
    max_edits = col("allowed")
    segment = col("segment")
    start, end = (floor(i * length / (max_edits + 1)) for i in (segment, segment + 1))
    min_pos = max_pos = start
    if shifted:
        name_len = F.length("name")
        remaining = max_edits - segment
        min_pos = greatest(
            start + greatest(-segment, name_len - length - remaining), lit(0)
        )
        max_pos = least(
            start + least(segment, name_len - length + remaining),
            name_len - (end - start),
        )
    return (
        df.withColumn("segment", explode(sequence(lit(0), max_edits)))
        .filter(min_pos <= max_pos)
        .withColumn("place", explode(sequence(min_pos, max_pos)))
        .withColumn("piece", substr("name", col("place") + 1, end - start))
    )


def _blocking_keys(df: DataFrame, tolerance: Fraction, shifted: bool) -> DataFrame:
    lengths = range(MAX_SHORT_LENGTH + 1)
    cutoff = max(
        n for n in lengths if math.comb(n, math.floor(n * tolerance)) <= MAX_VARIANTS
    )
    max_edits = floor(col("length") * tolerance.numerator / tolerance.denominator)
    df = df.withColumn("allowed", max_edits).filter("allowed > 0")
    deletions = _deletion_keys(
        df.filter(col("length") <= cutoff), math.floor(cutoff * tolerance)
    )
    segments = _segment_keys(df.filter(col("length") > cutoff), shifted)
    key = xxhash64("length", "segment", "piece").alias("key")
    return deletions.unionByName(segments).select("name", key)


def find_similar_names(
    df: DataFrame, column: str, min_similarity: float = 0.8
) -> DataFrame:
    """Return all pairs of distinct values with ``1 - edits / longer length >= min_similarity``."""
    if not 0.5 <= min_similarity <= 1:
        raise ValueError("min_similarity must lie between 0.5 and 1")
    tolerance = 1 - Fraction(str(min_similarity))
    names = checkpoint(
        df.select(col(column).alias("name")).filter("name <> ''").distinct()
    )
    name_len = F.length("name").cast("bigint")
    with_length = names.withColumn("length", name_len)
    index = store(
        _blocking_keys(with_length, tolerance, shifted=False).withColumnRenamed(
            "name", "longer"
        )
    )

    max_len = floor(
        name_len * tolerance.denominator / (tolerance.denominator - tolerance.numerator)
    )
    probes = names.withColumn("length", explode(sequence(name_len, max_len)))
    lengths = store(with_length.select("length").distinct())
    probes = lookup_join(probes, lengths, ["length"], ["name"], "left_semi")
    candidates = (
        lookup_join(
            _blocking_keys(probes, tolerance, shifted=True),
            index,
            ["key"],
            ["name"],
            "inner",
        )
        .filter((name_len < F.length("longer")) | (col("name") < col("longer")))
        .selectExpr("least(name, longer) as name_a", "greatest(name, longer) as name_b")
        .distinct()
    )
    # Filters are not pushed down through a generator, so each distinct pair is compared only once.
    scored = candidates.withColumn(
        "edits", explode(array(levenshtein("name_a", "name_b")))
    )
    edits = col("edits")
    length = greatest(F.length("name_a"), F.length("name_b"))
    matches = scored.filter(
        edits <= floor(length * float(tolerance.numerator) / tolerance.denominator)
    )
    return matches.withColumn("similarity", 1 - edits / length)
