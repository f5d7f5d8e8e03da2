"""Read and write word vectors in the word2vec text format.

The first line contains the word count and the dimension. Each remaining line contains a word and
its vector values, separated by single spaces.
"""

import re
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    forall,
    get,
    inline,
    lit,
    rtrim,
    size,
    split,
    struct,
    when,
)

from assayer.runtime import literal_table

HEADER_PATTERN = "[0-9]+ [0-9]+"
WORD_PATTERN = r"(?U)\A\S+\z"
NUMERIC_CHARS_PATTERN = r"\A[-+.0-9eE ]+\z"


class WordVectorFile(NamedTuple):
    """A parsed file, with valid ``(word, vector)`` rows and malformed ``(line, problem)`` rows."""

    vectors: DataFrame
    malformed: DataFrame
    dimension: int


def read_word_vectors(spark: SparkSession, path: str) -> WordVectorFile:
    """Read a file or a folder of part files, validating each line against the header."""
    lines = spark.read.text(path).select(rtrim("value").alias("line"))
    line = col("line")
    header = lines.filter(line.rlike(rf"\A{HEADER_PATTERN}\z")).first()
    if header is None or not re.fullmatch(HEADER_PATTERN, header.line):
        raise ValueError(
            f"{path} has no header with the number of words and the dimension"
        )
    dimension = int(header.line.split()[1])

    parts = split(line, " ", 2)
    fields = lines.filter(line != header.line).select(
        line, parts[0].alias("word"), coalesce(get(parts, 1), lit("")).alias("values")
    )
    parsed = fields.withColumn("vector", split("values", " ").try_cast("array<float>"))
    all_finite = forall(
        "vector", lambda v: coalesce(F.abs(v) < float("inf"), lit(False))
    )
    error_reason = (
        when(~col("word").rlike(WORD_PATTERN), "bad_word")
        .when(size("vector") != dimension, "wrong_length")
        .when(~(col("values").rlike(NUMERIC_CHARS_PATTERN) & all_finite), "bad_number")
    )
    # The generator blocks predicate pushdown, so each line is parsed only once.
    validated = parsed.select(
        inline(array(struct("line", "word", "vector", error_reason.alias("problem"))))
    )
    return WordVectorFile(
        validated.filter(col("problem").isNull()).select("word", "vector"),
        validated.filter(col("problem").isNotNull()).select("line", "problem"),
        dimension,
    )


def write_word_vectors(vectors: DataFrame, path: str, dimension: int) -> None:
    """Write ``(word, vector)`` rows as text part files, with the header in the first file."""
    header = literal_table(
        vectors.sparkSession, [[f"{vectors.count()} {dimension}"]], "line string"
    )
    body = vectors.select(concat_ws(" ", "word", col("vector").cast("array<string>")))
    header.union(body).write.text(path)
