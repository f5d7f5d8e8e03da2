"""Read image files as ``(file_name, modified_at, content)`` rows and decode them to pixels.

``content`` holds the original file bytes, which are decoded on the executors. Formats that have no
Python decoder available, such as JPEG without Pillow, fall back to Spark's ``image`` source. Its
raw pixels are stored in ``content`` after a short header and use the same downstream code path.
"""

import math
import re
import struct
from collections.abc import Iterator, Sequence
from importlib.util import find_spec

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    decode,
    format_string,
    lit,
    sha2,
    substring,
    substring_index,
    unhex,
    when,
)

from assayer.functions.text import file_extension
from assayer.operators.joins import lookup_join
from assayer.runtime import checkpoint, scratch_path
from assayer.sizes import store
from assayer.sources.codecs import PNG_SIGNATURE, decode_images
from assayer.sources.folders import list_files, read_files, write_files

IMAGE_SCHEMA = "file_name string, modified_at timestamp_ntz, content binary"
PIXEL_LIMIT_SETTING = "spark.assayer.maxPixels"

# Raw pixels are prefixed with a header: magic bytes, height, width and channel count.
RAW_PIXELS_MAGIC = b"\0BGR"
RAW_PIXELS_OFFSET = 16
# Number of leading bytes needed to detect an image's format and dimensions.
HEADER_BYTES = 34
# Signatures of formats that Python needs Pillow to decode: non-8-bit or interlaced PNG,
# non-24-bit BMP, JPEG, GIF, TIFF and WebP.
OTHER_FORMATS = (
    r"(?s)^(?:\x89PNG.{20}(?:[^\x08]|.{4}\x01)|BM.{26}[^\x18]"
    r"|\xff\xd8\xff|GIF8|II\*\x00|MM\x00\*|RIFF.{4}WEBP)"
)
# 16-bit greyscale PNG, where Spark's decoder would keep the wrong byte of each sample.
GREY_16BIT_PNG_PATTERN = r"(?s)^\x89PNG.{20}\x10[\x00\x04]"


def get_pixel_limit(spark: SparkSession) -> float:
    """Return the pixel limit that guards against decompression bombs (unlimited by default)."""
    return float(spark.conf.get(PIXEL_LIMIT_SETTING, None) or math.inf)


def _needs_spark_decoder() -> Column:
    """Return a predicate for whether ``content`` needs Spark's decoder, based on its header."""
    if find_spec("PIL"):
        return lit(False)
    header = decode(substring("content", 1, HEADER_BYTES), "ISO-8859-1")
    return coalesce(
        header.rlike(OTHER_FORMATS) & ~header.rlike(GREY_16BIT_PNG_PATTERN), lit(False)
    )


def _decode_with_spark(files: DataFrame) -> DataFrame:
    """Decode ``content`` to raw pixels, staging renamed copies because Spark skips hidden files."""
    spark = files.sparkSession
    staging_dir = scratch_path(files.sparkSession, "pictures")
    staged = files.withColumn("copy", sha2("file_name", 256))
    write_files(staged.selectExpr("copy as file_name", "content"), staging_dir)
    shape = format_string("%08x" * 3, "image.height", "image.width", "image.nChannels")
    pixels = concat(lit(RAW_PIXELS_MAGIC), unhex(shape), "image.data")
    images = spark.read.load(staging_dir, "image").select(
        substring_index("image.origin", "/", -1).alias("copy"),
        when(col("image.height") > 0, pixels).otherwise(lit(b"")).alias("content"),
    )
    metadata = store(staged.drop("content"))
    return lookup_join(images, metadata, ["copy"], ["copy"], "inner").select(
        *files.columns
    )


def ensure_decodable(files: DataFrame) -> DataFrame:
    """Pre-decode ``content`` that only Spark can read. ``files`` must be materialized."""
    fallback = files.filter(_needs_spark_decoder())
    return (
        files
        if fallback.isEmpty()
        else files.filter(~_needs_spark_decoder()).union(_decode_with_spark(fallback))
    )


def read_images(
    spark: SparkSession, location: str, extensions: Sequence[str] | None = None
) -> DataFrame:
    """Read images from a Parquet table (a path ending in ``.parquet``) or a folder of files.

    Every top-level file in a folder produces a row, regardless of name or size. If ``extensions``
    is given, files with other extensions are skipped without being opened.
    """
    location = str(location)
    extension_filter = (
        file_extension("file_name").isin(*extensions) if extensions else lit(True)
    )
    if location.rstrip("/").endswith(".parquet"):
        return (
            spark.read.schema(IMAGE_SCHEMA).parquet(location).filter(extension_filter)
        )
    headers = read_files(
        list_files(spark, location).filter(extension_filter), location, HEADER_BYTES
    )
    names = checkpoint(
        headers.select("file_name", _needs_spark_decoder().alias("is_rare"))
    )
    files = read_files(names.filter("not is_rare"), location)
    if not (fallback := names.filter("is_rare")).isEmpty():
        files = files.union(_decode_with_spark(read_files(fallback, location)))
    return files.drop("size_bytes")


def _parse_pixel_count(content: bytes) -> int:
    header = content[:HEADER_BYTES].ljust(HEADER_BYTES, b"\0")
    header_specs = (
        (PNG_SIGNATURE, ">II", 16),
        (b"BM", "<ii", 18),
        (RAW_PIXELS_MAGIC, ">II", 4),
    )
    for signature, struct_format, offset in header_specs:
        if header.startswith(signature):
            return abs(math.prod(struct.unpack_from(struct_format, header, offset)))
    return 0


def _parse_raw_pixels(content: bytes) -> np.ndarray | None:
    """Return Spark-decoded content as an RGB array, or None if it is not valid raw pixel data."""
    if not content.startswith(RAW_PIXELS_MAGIC) or len(content) <= RAW_PIXELS_OFFSET:
        return None
    height, width, channels = struct.unpack_from(">III", content, len(RAW_PIXELS_MAGIC))
    values = np.frombuffer(content, np.uint8, offset=RAW_PIXELS_OFFSET)
    if len(values) != height * width * channels:
        return None
    return values.reshape(height, width, channels)[
        ..., [2, 1, 0] if channels >= 3 else [0, 0, 0]
    ]


def decode_contents(
    contents: Sequence[bytes], max_pixels: float
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield the index and RGB array (height, width, 3) of each decodable image within the limit."""
    encoded = [b""] * len(contents)
    for index, content in enumerate(contents):
        if _parse_pixel_count(content) > max_pixels:
            continue
        if (image := _parse_raw_pixels(content)) is not None:
            yield index, image
        else:
            encoded[index] = content
    yield from decode_images(encoded)


def classify_decode_failure(header: bytes, max_pixels: float) -> str:
    """Return ``too_large``, ``unsupported_format`` or ``damaged`` based on the file header."""
    if _parse_pixel_count(header) > max_pixels:
        return "too_large"
    lacks_decoder = re.match(OTHER_FORMATS, header.decode("latin-1")) and not find_spec(
        "PIL"
    )
    return "unsupported_format" if lacks_decoder else "damaged"
