"""Helpers for building small synthetic test corpora."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from assayer.runtime import literal_table

# Column names that the operators use internally.
CONFLICTING_COLUMNS = "kept key row row_key text_hash count variant size draw good spans ids bad host".split()
SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wu".split()


def make_random_text(
    num_words: int, seed: int, syllables: list[str] = SYLLABLES
) -> str:
    """Generate a text of ``num_words`` random words."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(num_words)
    )


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names collide with the operators' internal columns, then repartition."""
    return df.withColumns(
        {name: lit("other") for name in CONFLICTING_COLUMNS}
    ).repartition(3)


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a documents DataFrame from ``(doc_id, text)`` rows."""
    return add_conflicting_columns(
        literal_table(spark, rows, "doc_id bigint, text string")
    )


def collect_by_id(df: DataFrame, id_col: str = "doc_id") -> dict:
    """Collect rows into a dict keyed by ``id_col``."""
    return {row[id_col]: row for row in df.collect()}


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows in the same order as ``tests.helpers.collect_sorted_tuples`` (nulls first)."""
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])
