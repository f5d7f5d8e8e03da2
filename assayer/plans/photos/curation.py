"""Ingestion and curation jobs for scraped posts and their tags.

A post may have been scraped several times, so rows are deduplicated by ``photo_id``. A photo has
a tag if that tag's column is 1 in any of its rows.
"""

from collections import defaultdict
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    count_if,
    explode,
    lit,
    size,
    substr,
)

from assayer.functions.fields import first_failed_check
from assayer.functions.numbers import quoted
from assayer.functions.randomness import Seed
from assayer.functions.text import ascii_lower
from assayer.operators import tags
from assayer.operators.images import validate_images
from assayer.operators.relational import is_complete, union_splits
from assayer.operators.sampling import class_sizes
from assayer.operators.spellings import find_similar_names
from assayer.operators.splits import random_split
from assayer.plans.photos.pictures import read_pictures
from assayer.runtime import checkpoint, collect_bounded, run_concurrently
from assayer.sources.delimited import read_delimited, read_header
from assayer.sources.delivery import OutputWriter
from assayer.sources.tables import read_table

KEY = "photo_id"
TAG_PREFIX = "tag_"
POST_FIELDS = (
    f"{KEY} string, account string, posted_at timestamp_ntz, caption string, hashtags string, "
    "likes int, comments int"
)
# Whether each grouping scheme keeps tags that are not mapped to a group.
KEEP_UNMAPPED_BY_SCHEME = {"broad": True, "dish": False}
MAX_GROUP_MEMBERS = 100_000
# Applied in order: each fraction is relative to the photos remaining after the previous split.
SPLIT_SHARES = {"test": 0.2, "validation": 0.3}


class Photos(NamedTuple):
    """One row per photo with its ``tags``, plus the sorted tag vocabulary."""

    rows: DataFrame
    names: list[str]


def tag_columns(posts: DataFrame) -> list[str]:
    """Return the sorted names of the binary tag columns."""
    return sorted(name for name in posts.columns if name.startswith(TAG_PREFIX))


def aggregate_photos(posts: DataFrame, complete_only: bool = False) -> Photos:
    """Aggregate posts by photo into ``n_rows``, ``complete_rows`` (no nulls) and ``tags``."""
    tag_names = tag_columns(posts)
    is_complete_row = is_complete(posts.columns)
    photos_df = tags.collect_tags(
        posts.filter(col(KEY).isNotNull()),
        KEY,
        tag_names,
        count("*").alias("n_rows"),
        count_if(is_complete_row).alias("complete_rows"),
        only_if=is_complete_row if complete_only else None,
    )
    return Photos(photos_df, tag_names)


def read_photos(spark: SparkSession, data: str) -> Photos:
    """Read all photos with their raw tags."""
    photos_df, tag_names = aggregate_photos(read_table(spark, data, "recipes"))
    return Photos(photos_df.select(KEY, "tags"), tag_names)


def with_file_name(photos_df: DataFrame) -> DataFrame:
    """Add each photo's image file name as ``file_name``."""
    return photos_df.withColumn("file_name", concat(KEY, lit(".png")))


def apply_tag_groups(photos: Photos, groups: DataFrame, scheme: str) -> Photos:
    """Map each photo's tags to their groups under the given scheme."""
    members = groups.filter(col("scheme") == scheme).select("tag", "group_name")
    groups_by_tag = defaultdict(list)
    for tag, group in collect_bounded(members, MAX_GROUP_MEMBERS, "group members"):
        groups_by_tag[tag].append(group)
    tag_names = {group for tag_groups in groups_by_tag.values() for group in tag_groups}
    if KEEP_UNMAPPED_BY_SCHEME[scheme]:
        tag_names |= set(photos.names) - set(groups_by_tag)
    return Photos(
        tags.merge_tags(photos.rows, groups_by_tag, KEEP_UNMAPPED_BY_SCHEME[scheme]),
        sorted(tag_names),
    )


def ingest_recipes(
    spark: SparkSession,
    csv: str,
    output: str | None = None,
    *,
    multi_line: bool | None = None,
) -> DataFrame:
    """Ingest the wide recipe CSV and write ``photos``, with one tag list per photo.

    Rows without a photo ID go to ``quarantine`` and the rest to ``recipes.parquet``, so the tag
    jobs can use the output as their data directory. ``multi_line`` is passed to ``read_delimited``.
    """
    writer = OutputWriter(spark, output, "recipes_ingest")
    tag_cols = [
        name for name in read_header(spark, csv, ";") if name.startswith(TAG_PREFIX)
    ]
    schema = ", ".join([POST_FIELDS, *[f"{quoted(name)} int" for name in tag_cols]])
    posts = read_delimited(spark, csv, ";", schema, multi_line)
    validated = writer.sort_out(
        "recipes", posts, first_failed_check({"missing_id": col(KEY).isNull()})
    )
    return writer.table(
        "photos", aggregate_photos(validated.filter("status = 'ok'")).rows
    )


def tag_group_merge(
    spark: SparkSession, data: str, output: str | None = None
) -> DataFrame:
    """Merge tags into each scheme's groups and write ``tagged`` and ``untagged`` photo tables."""
    photos_df, tag_names = read_photos(spark, data)
    photos = Photos(checkpoint(photos_df), tag_names)
    groups = read_table(spark, data, "tag_groups")
    merged = union_splits(
        {s: apply_tag_groups(photos, groups, s).rows for s in KEEP_UNMAPPED_BY_SCHEME},
        "scheme",
    )
    tagged, untagged = tags.split_untagged(merged)
    OutputWriter(spark, output, "tag_group_merge").tables(
        tagged=tagged, untagged=untagged.drop("tags")
    )
    return merged.withColumn("untagged", size("tags") == 0)


def tag_shares(
    spark: SparkSession,
    data: str,
    output: str | None = None,
    *,
    min_share: float = 0.01,
) -> DataFrame:
    """Compute tag frequencies and write ``photos`` with rare tags removed."""
    photos_df, tag_names = read_photos(spark, data)
    photos_df = checkpoint(photos_df)
    shares = checkpoint(tags.tag_shares(photos_df, tag_names, min_share))
    OutputWriter(spark, output, "tag_shares").table(
        "photos", tags.prune_rare_tags(photos_df, shares)
    )
    return shares.withColumnRenamed("items", "photos")


def tag_jaccard(spark: SparkSession, data: str) -> DataFrame:
    """Compute pairwise Jaccard similarity between tags to find merge candidates."""
    return tags.tag_jaccard(*read_photos(spark, data))


def tag_auto_merge(
    spark: SparkSession, data: str, *, threshold: float = 0.3
) -> DataFrame:
    """Iteratively merge the most similar tag pair until no pair reaches ``threshold``."""
    merged = tags.auto_merge_tags(*read_photos(spark, data), threshold)
    return merged.withColumnRenamed("items", "photos")


def similar_tag_spellings(
    spark: SparkSession, data: str, *, min_similarity: float = 0.8
) -> DataFrame:
    """Find all pairs of raw hashtags with similar spellings, based on edit distance."""
    tokens = read_table(spark, data, "recipes").select(
        explode(F.split("hashtags", " ")).alias("raw")
    )
    spelling = ascii_lower(substr("raw", lit(2))).alias("spelling")
    hashtags = tokens.filter(col("raw").startswith("#")).select(spelling)
    return find_similar_names(hashtags, "spelling", min_similarity)


class Manifest(NamedTuple):
    """Accepted photos with ``tags`` and ``split``, rejected photos, and retained tags' shares."""

    kept: DataFrame
    lost: DataFrame
    shares: dict[str, float]


def build_manifest(
    spark: SparkSession, data: str, files: DataFrame, seed: Seed
) -> Manifest:
    """Select and split the photos for training. See ``validate_images`` for the ``files`` format."""
    photos = aggregate_photos(read_table(spark, data, "recipes"), complete_only=True)
    photos_df, tag_names = apply_tag_groups(
        photos, read_table(spark, data, "tag_groups"), "broad"
    )
    checks = {"incomplete": col("complete_rows") == 0, "untagged": size("tags") == 0}
    status = first_failed_check(checks, otherwise="kept").alias("status")
    validated = checkpoint(
        with_file_name(photos_df).select(KEY, "file_name", status, "tags")
    )
    tagged = validated.filter("status = 'kept'").drop("status")
    shares, image_validation = run_concurrently(
        lambda: checkpoint(tags.tag_shares(validated, tag_names)),
        lambda: validate_images(tagged, files),
    )
    accepted = image_validation.kept.selectExpr(
        KEY, "file_name", "'kept' as status", "tags"
    )
    rejected = validated.filter("status <> 'kept'").unionByName(image_validation.lost)
    return Manifest(
        random_split(tags.prune_rare_tags(accepted, shares), KEY, SPLIT_SHARES, seed),
        rejected.select(KEY, "status"),
        dict(sorted(shares.filter("kept").select("tag", "share").collect())),
    )


def photo_training_manifest(
    spark: SparkSession,
    data: str,
    output: str | None = None,
    *,
    pictures: str | None = None,
    seed: Seed = 0,
) -> DataFrame:
    """Curate the posts into ``train``, ``validation`` and ``test`` manifests.

    Uses only complete rows, merges tags into broad groups and drops rare tags. Each photo needs a
    readable image in ``pictures`` (a directory or table) or, by default, in the data directory.
    Reports the retained tags as ``tags`` and the rejected photo counts as ``lost``.
    """
    writer = OutputWriter(spark, output, "photo_training_manifest")
    accepted, rejected, shares = build_manifest(
        spark, data, read_pictures(spark, data, pictures), seed
    )
    writer.tables(
        **{
            split: accepted.filter(col("split") == split).select("file_name", "tags")
            for split in ("train", *SPLIT_SHARES)
        }
    )
    writer.report("tags", shares)
    writer.report("lost", dict(sorted(class_sizes(rejected, "status").items())))
    return accepted.drop("file_name").unionByName(rejected, allowMissingColumns=True)
